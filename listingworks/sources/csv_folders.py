"""CSV directories in a portable format: RFC 4180 quoting, UTF-8 and a header in every file."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, make_valid_utf8, xxhash64
from pyspark.sql.types import StructType

from listingworks.functions.text import first_match
from listingworks.sources.folders import exists, write_file

# An explicit lineSep disables auto-detection, which would rewrite carriage returns inside values.
# charToEscapeQuoteEscaping is set because it defaults to NUL, which the reader would then drop from values.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable across tasks, so cap their size.
ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class CsvFolder:
    """A directory of CSV files. Values round-trip unchanged, except that empty strings become null."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read all files in the directory recursively."""
        reader = self.spark.read.schema(self.schema).options(
            multiLine=True, recursiveFileLookup=True, **_DIALECT
        )
        return reader.csv(self.path)

    def for_run(self, run_date: date, run_name: str) -> "CsvFolder":
        """Return a run's subdirectory. The date is in the path because modification times may change on copy."""
        return CsvFolder(
            self.spark, f"{self.path}/{run_date.isoformat()}/{run_name}", self.schema
        )

    def seal(self) -> None:
        """Write the ``_SEALED`` marker to indicate that the directory is complete."""
        write_file(self.spark, f"{self.path}/_SEALED", b"")

    def is_sealed(self) -> bool:
        """Return whether the completion marker exists. Overwriting the directory removes it."""
        return exists(self.spark, f"{self.path}/_SEALED")

    def files(self) -> DataFrame:
        """Return one row per raw file for recovery: ``file_id`` (path hash), ``written_on`` and ``content``."""
        files = self.spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True, pathGlobFilter="*.csv"
        )
        path_date = first_match(
            col("path"), r"/([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/[^/]+){1,2}\z"
        ).try_cast("date")
        return files.select(
            xxhash64("path").alias("file_id"),
            coalesce(path_date, col("modificationTime").cast("date")).alias(
                "written_on"
            ),
            make_valid_utf8(col("content").cast("string")).alias("content"),
        )

    def append(self, df: DataFrame) -> int:
        """Append rows as new files, leaving existing files unchanged, and return the number of rows written."""
        return self._write(df, "append")

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the directory and return the number of rows written."""
        return self._write(df, "overwrite")

    def _write(self, df: DataFrame, mode: str) -> int:
        observation = Observation()
        observed_df = df.to(self.schema).observe(observation, count("*").alias("rows"))
        observed_df.write.mode(mode).options(
            emptyValue="", maxRecordsPerFile=ROWS_PER_FILE, **_DIALECT
        ).csv(self.path)
        return observation.get["rows"]
