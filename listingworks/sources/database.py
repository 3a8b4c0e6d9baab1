"""Parallel JDBC reads and writes for SQL database tables."""

import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from listingworks.parallel import run_concurrently
from listingworks.scratch import new_workspace

log = logging.getLogger(__name__)

URL_SETTING = "spark.listingworks.jdbc.url"
ROWS_PER_BATCH = 10_000
WRITE_ATTEMPTS = 3


def configured_url(spark: SparkSession) -> str:
    """Return the JDBC URL from the session configuration.

    In local mode, fall back to a new embedded database using the Derby engine bundled with Spark. Derby runs in
    the driver process and opens no port, so it suits local testing but is unreachable from remote executors.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return url
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach."
        )
    db_path = urlparse(new_workspace(spark)).path
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{db_path}.log"
    )
    return f"jdbc:derby:{db_path};create=true"


@dataclass(frozen=True)
class DatabaseTable:
    """A database table with atomic writes.

    JDBC cannot represent dates from 5 to 14 October 1582 and stores them as the 15th.

    Attributes:
        key: Integer column used to partition reads. Not needed for small tables.
        properties: Additional JDBC options, such as ``user`` and ``password``.
        connections: Maximum number of concurrent connections per read or write.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    key: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def create(self, df: DataFrame) -> None:
        """Create the table if it does not exist, using the schema of ``df`` with all columns nullable."""
        self._write(
            self.spark.createDataFrame([], df.schema.toNullable()).limit(0), "ignore"
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's rows, creating it if needed. Grants and indexes are preserved."""
        write_tables_atomically(replacing=[(self, df)])

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if needed."""
        write_tables_atomically(appending=[(self, df)])

    def read(self) -> DataFrame:
        """Read the full table. If ``key`` is set, scan key ranges with similar row counts in parallel."""
        options = {
            **self.properties,
            "fetchsize": str(ROWS_PER_BATCH),
            "preferTimestampNTZ": "true",
        }
        return self.spark.read.jdbc(
            self.url, self.name, predicates=self._ranges() or None, properties=options
        )

    def _ranges(self) -> list[str]:
        if self.key is None:
            return []
        key = f'"{self.key}"'
        from_clause = f'FROM {self.name} WHERE "{self.key}" IS NOT NULL'
        with self._transaction() as statement:
            row_count = _query_scalar(statement, f"SELECT COUNT(*) {from_clause}")
            nth_key_sql = f"SELECT {key} {from_clause} ORDER BY {key} OFFSET {{}} ROWS FETCH FIRST 1 ROW ONLY"
            offsets = {
                row_count * partition // self.connections
                for partition in range(self.connections)
            } - {0}
            bounds = sorted(
                {
                    _query_scalar(statement, nth_key_sql.format(offset))
                    for offset in offsets
                }
            )
        inner_predicates = [
            f"{key} >= {start} AND {key} < {end}" for start, end in pairwise(bounds)
        ]
        return bounds and [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {bounds[-1]}",
        ]

    def _fill(self, df: DataFrame) -> None:
        """Load rows, retrying on a count mismatch. Tasks commit independently, so a task retry can add duplicates."""
        expected_count = df.count()
        for _ in range(WRITE_ATTEMPTS):
            self._write(df, "append")
            with self._transaction() as statement:
                if (
                    actual_count := _query_scalar(
                        statement, f"SELECT COUNT(*) FROM {self.name}"
                    )
                ) == expected_count:
                    return
                log.warning(
                    "%s holds %d rows in place of %d",
                    self.name,
                    actual_count,
                    expected_count,
                )
                statement.execute(f"DELETE FROM {self.name}")
        raise RuntimeError(
            f"{self.name} held a wrong number of rows after each of {WRITE_ATTEMPTS} loads."
        )

    def _drop(self) -> None:
        with self._transaction() as statement:
            statement.execute(f"DROP TABLE {self.name}")

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = (
            df.write.format("jdbc").mode(mode).options(url=self.url, **self.properties)
        )
        writer.save(
            dbtable=self.name, batchsize=ROWS_PER_BATCH, numPartitions=self.connections
        )

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    yield statement
                connection.commit()
            finally:
                connection.rollback()


TableWrite = tuple[DatabaseTable, DataFrame]


def write_tables_atomically(
    appending: Sequence[TableWrite] = (), replacing: Sequence[TableWrite] = ()
) -> None:
    """Write to multiple tables in one database atomically, so that a failure leaves their rows unchanged.

    Spark loads a staging table for each target, then a single database transaction copies the rows into the targets.
    """
    writes = [*appending, *replacing]
    statements = [f"DELETE FROM {table.name}" for table, _ in replacing]
    with ExitStack() as cleanup:
        load_tasks = []
        for table, df in writes:
            staging_table = replace(table, name=f"{table.name}_{uuid.uuid4().hex[:12]}")
            table.create(df)
            staging_table.create(df)
            cleanup.callback(staging_table._drop)
            load_tasks.append(partial(staging_table._fill, df))
            columns = ", ".join(f'"{column}"' for column in df.columns)
            statements.append(
                f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {staging_table.name}"
            )
        first_table, _ = writes[0]
        run_concurrently(first_table.spark, *load_tasks)
        with first_table._transaction() as statement:
            for sql in statements:
                statement.execute(sql)


def _query_scalar(statement, sql: str) -> int:
    with closing(statement.executeQuery(sql)) as result_set:
        result_set.next()
        return result_set.getLong(1)
