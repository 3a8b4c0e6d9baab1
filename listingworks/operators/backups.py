"""Recover records from raw CSV backups that may be corrupt."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, get, lit, nullif, posexplode, when

from listingworks.functions.csv_text import (
    parse_csv_fields,
    split_csv_records,
    has_unclosed_quote,
)
from listingworks.schemas import BACKUP_POSITION, RAW_FIELDS


def split_records(files: DataFrame) -> DataFrame:
    """Split files into one row per record with parsed ``fields``. Malformed records have a ``reason`` and raw text."""
    records = files.select(
        "file_id",
        "written_on",
        posexplode(split_csv_records(col("content"))).alias("record_pos", "record"),
    ).withColumn("fields", parse_csv_fields(col("record")))
    reason = (
        when(has_unclosed_quote(col("record")), "cut_off")
        .when(array_size("fields") < len(RAW_FIELDS), "too_few_fields")
        .when(array_size("fields") > len(RAW_FIELDS), "too_many_fields")
    )
    validated = records.withColumn("reason", reason)
    return validated.withColumn(
        "record", when(col("reason").isNotNull(), col("record"))
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return well-formed, non-header records with one column per raw field. Empty fields become null."""
    fields = col("fields")
    columns = [
        nullif(get(fields, position), lit("")).alias(name)
        for position, name in enumerate(RAW_FIELDS)
    ]
    valid_records = records.filter(
        col("reason").isNull() & (fields != lit(list(RAW_FIELDS)))
    )
    return valid_records.select(*BACKUP_POSITION.names, *columns)


def broken_records(records: DataFrame) -> DataFrame:
    """Return malformed records with their raw text and rejection reason."""
    return records.filter(col("reason").isNotNull()).select(
        *BACKUP_POSITION.names, "record", "reason"
    )
