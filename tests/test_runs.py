"""Tests for end-to-end pipeline runs, failure handling and recovery from backups."""

from collections import Counter
from datetime import datetime

import pytest

from listingworks.operators.cleaning import CONFLICT_REASONS
from listingworks.plans import load
from listingworks.plans.nightly import RunFailed, finish_run, run_nightly
from listingworks.plans.recover import rebuild_clean, restore_backups
from listingworks.queries import cleaning_sql, runs
from listingworks.schemas import PAGE_REPORT, STAGING
from listingworks.sources.csv_folders import CsvFolder
from listingworks.sources.inputs import Inputs
from listingworks.sources.store import Store
from listingworks.sources.tables import Table
from tests import brute_force
from tests.support import (
    RUN_TIME,
    create_arrow_table,
    assert_same_rows,
    create_clean_df,
    clean_row,
    crashing_after,
    read_rows,
    collect_rows,
    run_sql,
    create_staged_df,
    staged_row,
    collect_sorted_values,
)


def test_nightly_run_inserts_same_rows_as_brute_force(spark, data_dir):
    inserted = runs.nightly_run(spark, data_dir)

    stored = read_rows(data_dir, "stored_listings")
    expected = brute_force.expected_new_listings(
        data_dir, brute_force.nightly_records(data_dir), stored
    )
    assert_same_rows(inserted.drop("id"), expected)
    assert len(
        {*collect_sorted_values(inserted, "id"), *collect_sorted_values(stored, "id")}
    ) == len(expected) + len(stored)


def test_failed_load_preserves_staging_and_publishes_no_facts(
    spark, store, monkeypatch
):
    def fail(*_):
        raise OSError("disk full")

    store.staging.append(
        create_staged_df(spark, staged_row(1), staged_row(2, link=None))
    )
    with monkeypatch.context() as patch, pytest.raises(RunFailed) as exc_info:
        patch.setattr(load, "grow_dates", fail)
        finish_run(store, RUN_TIME)

    assert (exc_info.value.step, str(exc_info.value.__cause__)) == ("load", "disk full")
    assert [
        table.read().count() for table in (store.staging, store.clean, store.facts)
    ] == [2, 2, 0]
    finish_run(Store(spark, store.root, store.prefix), RUN_TIME)
    assert [
        table.read().count() for table in (store.staging, store.clean, store.facts)
    ] == [0, 2, 2]


def test_reconcile_warehouse_rewrites_only_stale_tables(spark, store):
    clean = create_clean_df(
        spark, *(clean_row(id, district=f"Sector {id}") for id in (1, 2))
    )
    load.refresh_facts(store, clean)
    load.refresh_features(store, create_clean_df(spark, clean_row(1), clean_row(2)))
    fact_files = store.facts.read().inputFiles()

    load.reconcile_warehouse(store, clean)

    assert store.facts.read().inputFiles() == fact_files
    for table in (store.locations, store.features):
        assert collect_sorted_values(table.read(), "district") == [
            "Sector 1",
            "Sector 2",
        ]


def test_page_report_has_status_and_counts_for_every_page(spark, odd_dir):
    report = collect_rows(runs.nightly_page_report(spark, odd_dir))

    tagged = brute_force.tagged_pages(odd_dir)
    records = brute_force.nightly_records(odd_dir)
    staged = create_arrow_table(
        ({**record, "id": 10**6 + index} for index, record in enumerate(records)),
        STAGING,
    )
    rejected = run_sql(
        odd_dir, cleaning_sql.QUARANTINE_REJECTED_ROWS, staged_listings=staged
    ).to_pylist()
    outcomes = {
        row["id"]
        - 10**6: "repeated" if row["reason"] in CONFLICT_REASONS else "rejected"
        for row in rejected
    }
    counts = Counter(
        (record["page_id"], outcomes.get(index, "inserted"))
        for index, record in enumerate(records)
    )
    statuses = {
        page["page_id"]: "after_stop" if page["cards"] else "empty" for page in tagged
    }
    statuses |= {
        page["page_id"]: "kept" for page in brute_force.pages_before_first_empty(tagged)
    }
    assert collect_sorted_values(report, "page_id") == collect_sorted_values(
        read_rows(odd_dir, "result_pages"), "page_id"
    )
    assert len(set(collect_sorted_values(report, "status"))) == 5
    for row in report:
        assert row["status"] == statuses.get(
            row["page_id"], "out_of_range" if row["category"] else "no_category"
        )
        expected = {
            outcome: counts[row["page_id"], outcome]
            for outcome in ("inserted", "repeated", "rejected")
        }
        assert row == row | expected | {"staged": sum(expected.values())}


def snapshot_store(store):
    """Return the sorted row representations of every dataset that a run persists."""
    outputs = [
        *store.tables.values(),
        store.raw_backup,
        store.clean_export,
        store.rejected_rows,
        store.fetches,
    ]
    return [
        sorted(map(repr, collect_rows(table.read())))
        for table in [*outputs, store.report("page_report", PAGE_REPORT)]
    ]


def test_run_resumed_from_crash_after_each_write_matches_uninterrupted_run(
    spark, store, odd_dir, tmp_path
):
    pages, categories = map(
        Inputs(spark, odd_dir).table, ("result_pages", "category_urls")
    )
    baseline_store = Store(
        spark, str(tmp_path / "undisturbed"), f"undisturbed_{store.prefix}"
    )
    run_nightly(baseline_store, pages, categories, RUN_TIME)
    crash_points = [
        (Table, "replace", "fetches"),
        (Table, "append", "raw_annonces"),
        (CsvFolder, "overwrite", "raw_backup"),
        (Table, "append", "clean/annonces"),
        (Table, "replace", "fact_annonces"),
        (CsvFolder, "overwrite", "clean_export"),
        (Table, "append", "rejected_rows"),
        (Table, "truncate", "fetches"),
    ]

    for crash_point in crash_points:
        with crashing_after(*crash_point), pytest.raises(RunFailed):
            run_nightly(store, pages, categories, RUN_TIME)
    finish_run(store, RUN_TIME)

    assert snapshot_store(store) == snapshot_store(baseline_store)
    assert (
        store.raw_backup.read().count()
        == store.clean.read().count() + store.rejected_rows.read().count()
    )


def test_rows_staged_by_previous_run_keep_original_dates(spark, store, empty_dir):
    store.staging.append(
        create_staged_df(spark, staged_row(1, date_posted="il y a 2 jours"))
    )
    empty_inputs = map(
        Inputs(spark, empty_dir).table, ("result_pages", "category_urls")
    )
    run_nightly(store, *empty_inputs, datetime(2026, 4, 5))
    assert collect_sorted_values(store.facts.read(), "date_key") == [20260329]


def test_restored_records_match_reference_parser(spark, data_dir):
    valid_records, _ = brute_force.backup_records(data_dir)
    assert_same_rows(runs.restore_raw_backup(spark, data_dir), valid_records)


def test_malformed_records_are_quarantined_with_source_file_id(spark, store, odd_dir):
    restore_backups(store, Inputs(spark, odd_dir).table("backup_files"))

    quarantined = collect_rows(store.broken_records.read())
    contents = {
        file["file_id"]: file["content"] for file in read_rows(odd_dir, "backup_files")
    }
    assert collect_sorted_values(quarantined, "file_id") == sorted(
        brute_force.backup_records(odd_dir)[1]
    )
    assert set(collect_sorted_values(quarantined, "reason")) == {
        "cut_off",
        "too_few_fields",
        "too_many_fields",
    }
    assert all(row["record"] in contents[row["file_id"]] for row in quarantined)
    assert_same_rows(runs.find_broken_backup_records(spark, odd_dir), quarantined)


def test_clean_table_is_rebuilt_in_daily_batches(spark, data_dir):
    rebuilt = runs.rebuild_clean_from_backup(spark, data_dir)

    valid, _ = brute_force.backup_records(data_dir)
    records = [
        {
            **record,
            "scraped_at": datetime.combine(record["written_on"], RUN_TIME.time()),
        }
        for record in valid
    ]
    expected = brute_force.expected_new_listings(data_dir, records, stored=[])
    assert_same_rows(rebuilt.drop("id"), expected)
    assert len(set(collect_sorted_values(rebuilt, "id"))) == len(expected)


def test_rebuild_raises_when_clean_table_is_not_empty(spark, store, odd_dir):
    store.clean.append(create_clean_df(spark, clean_row(1)))
    with pytest.raises(ValueError, match="not empty"):
        rebuild_clean(store, Inputs(spark, odd_dir).table("backup_files"))
