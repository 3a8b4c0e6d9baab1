"""Tests for table and CSV storage, saved page imports, database I/O and shared folder configuration."""

import csv
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from listingworks.operators.warehouse import build_facts
from listingworks.plans.load import export_clean
from listingworks.schemas import CLEAN, LONG, TEXT, build_schema
from listingworks.scratch import new_workspace, materialize_with_metric, shared_folder
from listingworks.sources.csv_folders import CsvFolder
from listingworks.sources.database import DatabaseTable, configured_url
from listingworks.sources.html_files import import_saved_pages
from listingworks.sources.inputs import Inputs
from listingworks.sources.store import Store
from listingworks.sources.tables import KeyedTable, Table
from tests.support import (
    assert_same_rows,
    create_clean_df,
    clean_row,
    inject_first_attempt_failure,
    create_df,
    read_rows,
    collect_sorted_values,
)

NOTES_SCHEMA = build_schema(id=LONG, note=TEXT)


def notes(spark, *pairs):
    return create_df(
        spark, ({"id": id, "note": note} for id, note in pairs), NOTES_SCHEMA
    )


def test_replace_accepts_self_referencing_and_empty_dataframes(spark, tmp_path):
    table = Table(spark, str(tmp_path / "été 100%"), NOTES_SCHEMA)
    table.append(notes(spark, (1, "a"), (2, "b")))
    table.replace(table.read().filter("id = 2"))
    assert collect_sorted_values(table.read(), "note") == ["b"]
    table.replace(table.read().filter("id = 3"))
    assert table.read().isEmpty()


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), NOTES_SCHEMA)
    table.replace(notes(spark, (1, "old")))
    failing_df = spark.range(8).withColumn(
        "note", when(col("id") < 7, "new").otherwise(raise_error("bad row"))
    )
    with pytest.raises(Exception, match="bad row"):
        table.replace(failing_df)
    assert collect_sorted_values(table.read(), "note") == ["old"]


def test_task_retries_do_not_duplicate_or_double_count_rows(spark, tmp_path):
    df = inject_first_attempt_failure(
        spark.range(0, 50_000, numPartitions=2).withColumn("note", lit("a"))
    )
    table = Table(spark, str(tmp_path / "table"), NOTES_SCHEMA)
    folder = CsvFolder(spark, str(tmp_path / "csv"), NOTES_SCHEMA)

    table.replace(df)
    table.append(df)

    assert table.read().count() == 100_000
    assert (
        folder.append(df)
        == folder.read().count()
        == materialize_with_metric(df, count("*"))[1]
        == 50_000
    )


def test_catalog_resolves_store_with_relative_path(spark, tmp_path):
    store = Store(spark, os.path.relpath(tmp_path), prefix="relative_")
    store.create_layers()
    store.clean.append(create_clean_df(spark, clean_row(1)))
    assert collect_sorted_values(
        spark.sql("SELECT id FROM relative_clean.annonces"), "id"
    ) == [1]


def test_upsert_rewrites_only_affected_shards(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        NOTES_SCHEMA,
        ["id"],
        coalesce(col("id") % 2, lit(0)).cast("int"),
    )
    table.upsert(notes(spark, (1, "a"), (2, "b"), (4, "c"), (None, "d")))
    unaffected_files = set((tmp_path / "shard=1").iterdir())

    table.upsert(notes(spark, (2, "B"), (6, "E"), (None, "D")))

    assert dict(collect_sorted_values(table.read(), "note", "id")) == {
        "a": 1,
        "B": 2,
        "c": 4,
        "D": None,
        "E": 6,
    }
    assert set((tmp_path / "shard=1").iterdir()) == unaffected_files


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('a ,"\\\r\n\t#é😀\x00', min_size=1), min_size=100))
@example(["N/A", "null", "\\N", '""', "\ufeffa", "x" * 2_000_000])
def test_csv_round_trips_arbitrary_text_with_spark_and_python_readers(spark, texts):
    folder = CsvFolder(spark, new_workspace(spark), build_schema(first=TEXT, last=TEXT))
    rows = [
        {"first": first, "last": last} for first, last in zip(texts, reversed(texts))
    ]

    assert folder.append(create_df(spark, rows, folder.schema)) == len(rows)

    assert_same_rows(folder.read(), rows)
    python_rows = []
    for path in Path(folder.path).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            csv.field_size_limit(10**7)
            python_rows += csv.DictReader(file)
    assert_same_rows(python_rows, rows)


def test_export_overwrites_previous_export_and_preserves_values(spark, store, data_dir):
    stored = read_rows(data_dir, "stored_listings")
    export_clean(store, create_clean_df(spark, clean_row(-999)))

    assert export_clean(store, Inputs(spark, data_dir).table("stored_listings")) == len(
        stored
    )

    expected = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in stored
    ]
    assert_same_rows(store.clean_export.read(), expected)
    headers = {
        path.read_text().partition("\n")[0]
        for path in Path(store.clean_export.path).glob("*.csv")
    }
    assert headers == {",".join(CLEAN.names)}


def test_import_saved_pages_is_idempotent_and_preserves_bytes(spark, tmp_path):
    page = "\ufeff<p>Été 😀\r\n\n</p>\r"
    files = {
        "7/1.html": page,
        "deep/-8/2.html": page,
        "7/3.html": "",
        "7/4.txt": "note",
        "7/index.html": page,
    }
    for name, content in files.items():
        path = tmp_path / "saved" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())

    for _ in range(2):
        pages = import_saved_pages(
            spark, str(tmp_path / "saved"), str(tmp_path / "table")
        ).read()

    size = len(page.encode())
    assert collect_sorted_values(pages, *pages.columns) == [
        (1, 7, page, size),
        (2, -8, page, size),
    ]


def test_database_load_is_retried_after_duplicate_task_commit(spark, monkeypatch):
    facts = build_facts(
        create_clean_df(spark, clean_row(1, city=None), clean_row(2, city=" Fès "))
    )
    table = DatabaseTable(spark, configured_url(spark), "facts", "id")
    write = DatabaseTable._write
    attempts = iter([facts.union(facts.limit(1)), facts])
    monkeypatch.setattr(
        DatabaseTable,
        "_write",
        lambda self, df, mode: write(
            self, next(attempts) if mode == "append" else df, mode
        ),
    )

    table.replace(facts)

    assert_same_rows(table.read(), facts)


def test_database_read_partitions_are_balanced_with_sparse_keys(spark):
    table = DatabaseTable(spark, configured_url(spark), "notes", "id")
    table.replace(
        notes(
            spark, *((id, "a") for id in [None, -(2**63), *range(77), 2**40, 2**63 - 1])
        )
    )
    assert collect_sorted_values(
        table.read().groupBy(spark_partition_id()).count(), "count"
    ) == [10] * 7 + [11]


@pytest.mark.parametrize("locate", [shared_folder, configured_url])
def test_cluster_does_not_fall_back_to_local_storage(locate):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="all executors"):
        locate(SimpleNamespace(conf={}, sparkContext=context))
