"""Row builders and assertion helpers shared by the tests."""

import math
import uuid
from contextlib import contextmanager
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from listingworks.schemas import (
    CLEAN,
    INPUT_TABLES,
    RAW_FIELDS,
    STAGING,
    TEXT,
    build_schema,
)

RUN_TIME = datetime(2026, 3, 31, 2, 12)


def staged_row(id, **overrides):
    """Build a staging row whose defaults pass every cleaning rule, with optional field overrides."""
    return {
        **dict.fromkeys(RAW_FIELDS, "N/A"),
        "id": id,
        "category": "Maison",
        "title": "Maison calme",
        "price": "900000",
        "city": "Rabat",
        "district": "Agdal",
        "surface": "90",
        "link": f"https://site.example/vi/{id}.htm",
        "date_posted": "il y a 2 jours",
        "scraped_at": RUN_TIME,
        **overrides,
    }


def clean_row(id, price_dh=900_000, surface_m2=90, **overrides):
    """Build a row for the clean table, with optional field overrides."""
    return {
        **dict.fromkeys(CLEAN.names),
        "id": id,
        "category": "Maison",
        "title": "Maison calme",
        "price_dh": Decimal(price_dh),
        "city": "Rabat",
        "district": "Agdal",
        "surface_m2": surface_m2,
        "price_per_m2": unit_price(price_dh, surface_m2),
        "announcement_date": date(2025, 6, 1),
        "link": f"https://site.example/old/{id}.htm",
        "cleaned_at": datetime(2025, 6, 2, 2, 40, 1, 5),
        **overrides,
    }


def unit_price(price, surface):
    decimal_context = Context(prec=60, rounding=ROUND_HALF_UP)
    return decimal_context.quantize(
        decimal_context.divide(Decimal(price), surface), Decimal("1e-11")
    )


def create_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_staged_df(spark, *rows):
    return create_df(spark, rows, STAGING)


def create_clean_df(spark, *rows):
    return create_df(spark, rows, CLEAN)


def inject_first_attempt_failure(df):
    """Return the same rows, but fail each task's first attempt after it emits its output, forcing a retry."""

    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(fail_on_first_attempt, df.schema)


@contextmanager
def crashing_after(table_class, method, path_part=""):
    """Temporarily patch ``method`` to raise after writing to a table whose path contains ``path_part``."""
    original_method = getattr(table_class, method)

    def write_then_fail(table, *args):
        result = original_method(table, *args)
        if path_part in table.path:
            raise OSError("lost before the work was committed")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(table_class, method, write_then_fail)
        yield


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(result):
    """Collect a DataFrame as a list of dicts, or convert any other iterable of rows to a list."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def collect_sorted_values(result, *columns):
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    tuples = sorted(
        (tuple(row[name] for name in columns) for row in collect_rows(result)),
        key=_null_safe_sort_key,
    )
    return [values[0] for values in tuples] if len(columns) == 1 else tuples


@contextmanager
def session_settings(spark, settings):
    """Temporarily set Spark configs. They are unset on exit, so use only keys the session leaves at their defaults."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def counting_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    job_ids, job_group = [], uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)


def apply_to_texts(spark, column_fn, texts):
    """Apply a column function to each text and return the results in input order."""
    input_df = create_df(
        spark, ({"text": text} for text in texts), build_schema(text=TEXT)
    )
    # Coalesce to stop the optimizer from evaluating the expression on the local relation, so codegen is exercised.
    return (
        input_df.coalesce(1)
        .select(column_fn(col("text")))
        .toArrow()
        .column(0)
        .to_pylist()
    )


def assert_column_mapping(spark, column_fn, expected):
    """Assert that a column function maps each key of ``expected`` to its value."""
    assert dict(zip(expected, apply_to_texts(spark, column_fn, expected))) == expected


def run_sql(data_dir, sql, **table_overrides):
    """Run DuckDB SQL on the input tables. Arrow tables in ``table_overrides`` replace or add to the inputs."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES | table_overrides:
            table = (
                table_overrides[name]
                if name in table_overrides
                else pq.read_table(f"{data_dir}/{name}.parquet")
            )
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, including duplicates, in any order and within float tolerance."""
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_row_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _row_sort_key(row):
    return _null_safe_sort_key(
        float(f"{value:.6g}") if isinstance(value, float) else value
        for value in _prepend_non_float_values(row)
    )


def _prepend_non_float_values(row):
    values = [row[name] for name in sorted(row)]
    return [None if isinstance(value, float) else value for value in values] + values


def _null_safe_sort_key(values):
    return [(value is not None, value if value is not None else 0) for value in values]
