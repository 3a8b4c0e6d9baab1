"""Tests for small-file compaction of the clean table."""

import hashlib
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from listingworks.plans.clean import clean_batch
from listingworks.plans.compact import TableFileStats, compact_by_month
from listingworks.schemas import CLEAN
from listingworks.sources import tables
from tests.support import (
    RUN_TIME,
    assert_same_rows,
    create_clean_df,
    clean_row,
    create_staged_df,
    staged_row,
    collect_sorted_values,
)

NIGHTLY_BATCHES = [
    [
        clean_row(1, cleaned_at=datetime(2025, 1, 1), title=""),
        clean_row(2, cleaned_at=datetime(2025, 1, 1), city=None),
    ],
    [clean_row(3, cleaned_at=datetime(2025, 1, 31, 23, 59, 59, 999_999))] * 2,
    [clean_row(4, cleaned_at=datetime(2025, 2, 1))],
    [],
    [
        clean_row(5, cleaned_at=datetime(2025, 3, 31)),
        clean_row(6, cleaned_at=datetime(2025, 4, 1)),
    ],
]
LISTINGS = [row for batch in NIGHTLY_BATCHES for row in batch]


def append_batches(table, batches=NIGHTLY_BATCHES):
    for batch in batches:
        table.append(create_clean_df(table.spark, *batch).coalesce(1))


def get_file_layout(table):
    """Return sorted (month, file name, file size) tuples, one for each month present in each file."""
    file_metadata_df = table.read().select(
        F.month("cleaned_at").alias("month"),
        "_metadata.file_name",
        "_metadata.file_size",
    )
    return collect_sorted_values(file_metadata_df.distinct(), *file_metadata_df.columns)


def test_compaction_rewrites_only_fragmented_or_mixed_months_and_is_idempotent(
    spark, tmp_path
):
    table = tables.Table(spark, str(tmp_path / "été 100%"), CLEAN)
    append_batches(table)
    (february_file,) = (file for file in get_file_layout(table) if file[0] == 2)

    stats_before, stats_after = compact_by_month(table)

    compacted_files = get_file_layout(table)
    assert [month for month, _, _ in compacted_files] == [
        1,
        2,
        3,
        4,
    ] and february_file in compacted_files
    assert stats_before.files == 5 and stats_after == TableFileStats(
        4, sum(size for _, _, size in compacted_files)
    )
    assert_same_rows(table.read(), LISTINGS)
    assert (
        compact_by_month(table) == (stats_after, stats_after)
        and get_file_layout(table) == compacted_files
    )


def test_splits_large_files_and_merges_small_files_to_target_size(spark, store):
    target_bytes = 20_000
    large_file_rows = [
        clean_row(id, title=hashlib.sha512(str(id).encode()).hexdigest())
        for id in range(2000)
    ]
    small_file_rows = [
        clean_row(-id, cleaned_at=datetime(2025, 1, 1)) for id in range(1, 41)
    ]
    append_batches(store.clean, [large_file_rows])
    store.clean.append(
        create_clean_df(spark, *small_file_rows).repartitionById(
            len(small_file_rows), -col("id").cast("int") - 1
        )
    )

    compact_by_month(store.clean, target_bytes)

    files = get_file_layout(store.clean)
    assert all(size <= 2 * target_bytes for _, _, size in files)
    for month, file_count in Counter(month for month, _, _ in files).items():
        assert (
            file_count
            <= 1
            + 4
            * sum(size for file_month, _, size in files if file_month == month)
            / target_bytes
        )
    assert_same_rows(store.clean.read(), large_file_rows + small_file_rows)


@pytest.mark.parametrize("lost_file", ["_manifest.json", "/commits/"])
def test_failed_compaction_leaves_table_unchanged_and_can_be_retried(
    store, monkeypatch, lost_file
):
    append_batches(store.clean)
    files_before = store.clean.files()
    original_write_file = tables.write_file

    def write_or_fail(spark, path, content):
        if lost_file in path:
            raise OSError("lost before the work was committed")
        original_write_file(spark, path, content)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(tables, "write_file", write_or_fail)
        compact_by_month(store.clean)

    assert store.clean.files() == files_before
    assert_same_rows(store.clean.read(), LISTINGS)
    assert compact_by_month(store.clean)[1].files == 4
    assert_same_rows(store.clean.read(), LISTINGS)


def test_compacted_table_supports_append_recompaction_and_replace(spark, store):
    store.create_layers()
    append_batches(store.clean)
    compact_by_month(store.clean)

    clean_batch(
        store.clean,
        create_staged_df(spark, staged_row(7), staged_row(9, link=LISTINGS[0]["link"])),
        RUN_TIME,
    )
    append_batches(store.clean, [[clean_row(8, cleaned_at=datetime(2025, 1, 9))]])

    assert compact_by_month(store.clean)[1].files == 5
    assert collect_sorted_values(store.clean.read(), "id") == [
        1,
        2,
        3,
        3,
        4,
        5,
        6,
        7,
        8,
    ]
    assert_same_rows(spark.table(store.clean.name), store.clean.read())
    store.clean.replace(store.clean.read().filter("id = 1"))
    assert collect_sorted_values(store.clean.read(), "id") == [1]


def test_empty_table_compacts_to_zero_files(store):
    assert compact_by_month(store.clean) == (TableFileStats(0, 0), TableFileStats(0, 0))
    store.clean.truncate()
    assert (
        compact_by_month(store.clean)[1] == TableFileStats(0, 0)
        and store.clean.read().isEmpty()
    )
