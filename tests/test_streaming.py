"""Tests for streaming jobs with incremental input, checkpoint restarts and batch replay."""

import os
import random
from contextlib import contextmanager
from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from listingworks.operators.warehouse import build_facts
from listingworks.plans.nightly import finish_run
from listingworks.queries import cleaning_sql, streams, streams_sql
from listingworks.schemas import INPUT_TABLES
from listingworks.sources.inputs import Inputs
from listingworks.sources.tables import BatchTable, KeyedTable, Table
from listingworks.streaming import ingest, listings, monitors
from listingworks.streaming.running import catch_up, start_stream
from tests import brute_force
from tests.support import (
    RUN_TIME,
    create_arrow_table,
    assert_same_rows,
    create_clean_df,
    clean_row,
    crashing_after,
    read_rows,
    run_sql,
    staged_row,
    collect_sorted_values,
)


class FileStreamSource:
    """A landing directory for one input table, and the checkpoint location of the job that reads it."""

    def __init__(self, spark, folder, name):
        self.landing = folder / f"{name}.parquet"
        self.checkpoint = str(folder / "checkpoint")
        self.landing.mkdir()
        self.schema = INPUT_TABLES[name]
        self.stream = Inputs(spark, str(folder)).stream(name)
        self.files = 0

    def land(self, rows):
        """Write a Parquet file with an mtime 30 days before the previous file's to simulate late arrival."""
        self.files += 1
        path = self.landing / f"{self.files}.parquet"
        modified_at = RUN_TIME - timedelta(30 * self.files)
        pq.write_table(create_arrow_table(rows, self.schema), path)
        os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))

    def run(self, job, batches, crash_after=None):
        """Run the job once per batch. If `crash_after` is set, fail the second run after that write, then retry."""
        for batch_index, rows in enumerate(batches):
            self.land(rows)
            if batch_index == 1 and crash_after:
                with crashing_after(*crash_after), pytest.raises(
                    StreamingQueryException, match="lost before"
                ):
                    catch_up(job, self.checkpoint)
            catch_up(job, self.checkpoint)


@contextmanager
def unreadable(folder):
    """Temporarily zero out a table's Parquet files so reads fail, and assert that they are not rewritten."""
    original_contents = {
        path: path.read_bytes() for path in Path(folder).rglob("*.parquet")
    }
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    assert original_contents and not any(
        any(path.read_bytes()) for path in original_contents
    )
    for path, content in original_contents.items():
        path.write_bytes(content)


def split_into_thirds(rows):
    size = len(rows) // 3 + 1
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def read_shuffled_rows(data_dir, name):
    rows = read_rows(data_dir, name)
    return random.Random(9).sample(rows, len(rows))


@pytest.fixture
def sightings(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "staged_listings")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def streamed_records(data_dir):
    pages = brute_force.tagged_pages(data_dir)
    fetched_at = {page["page_id"]: page["fetched_at"] for page in pages}
    records = brute_force.records_of(data_dir, pages)
    return [
        {**record, "scraped_at": fetched_at[record["page_id"]]} for record in records
    ]


def test_stream_extracts_records_from_all_tagged_pages(spark, data_dir):
    assert_same_rows(
        streams.stream_pages_to_records(spark, data_dir), streamed_records(data_dir)
    )


def test_cards_are_staged_exactly_once_across_restarts_and_loaded_into_facts(
    spark, store, tmp_path, odd_dir
):
    source = FileStreamSource(spark, tmp_path, "result_pages")
    records = streamed_records(odd_dir)
    job = ingest.extract_pages(
        source.stream, Inputs(spark, odd_dir).table("category_urls"), store
    )
    source.run(
        job,
        split_into_thirds(read_shuffled_rows(odd_dir, "result_pages")),
        crash_after=(Table, "append"),
    )
    assert_same_rows(store.traced_staging.read().drop("id", "extraction"), records)
    assert collect_sorted_values(store.staging.read(), "id") == list(
        range(1, len(records) + 1)
    )

    finish_run(store, RUN_TIME)

    expected = brute_force.expected_new_listings(
        odd_dir, [{**record, "scraped_at": RUN_TIME} for record in records], []
    )
    assert_same_rows(
        store.clean.read().join(store.facts.read().select("id"), "id").drop("id"),
        expected,
    )
    assert store.raw_backup.read().count() == len(records)


def test_backlog_is_processed_in_daily_runs_despite_failure(
    spark, store, tmp_path, odd_dir
):
    source = FileStreamSource(spark, tmp_path, "result_pages")
    backup_counter = count()
    crawl_times = {1: RUN_TIME - timedelta(3), 2: RUN_TIME, 3: RUN_TIME}
    source.land(
        {**page, "fetched_at": crawl_times[page["crawl_id"]]}
        for page in read_rows(odd_dir, "result_pages")
    )

    def fail_second_backup(step):
        if step == "backup" and next(backup_counter) == 1:
            raise OSError("disk full")

    categories = Inputs(spark, odd_dir).table("category_urls")
    job = ingest.run_daily(
        source.stream, categories, store, before_step=fail_second_backup
    )
    with pytest.raises(StreamingQueryException, match="backup step"):
        catch_up(job, source.checkpoint)
    catch_up(job, source.checkpoint)

    pages = brute_force.tagged_pages(odd_dir)
    records = []
    for run_time in sorted(set(crawl_times.values())):
        records += brute_force.nightly_records(
            odd_dir,
            [p for p in pages if crawl_times[p["crawl_id"]] == run_time],
            run_time,
        )
    assert_same_rows(
        store.clean.read().drop("id"),
        brute_force.expected_new_listings(odd_dir, records, []),
    )
    assert_same_rows(store.facts.read(), build_facts(store.clean.read()))
    assert (store.raw_backup.read().count(), store.staging.read().count()) == (
        len(records),
        0,
    )


def test_warehouse_is_loaded_at_startup_and_not_read_per_batch(spark, store, sightings):
    store.clean.append(create_clean_df(spark, clean_row(1)))
    job = ingest.load_incrementally(sightings.stream, store)
    assert [
        table.read().count() for table in (store.facts, store.features, store.locations)
    ] == [1, 1, 1]

    with unreadable(store.facts.path), unreadable(store.features.path):
        sightings.run(job, [[staged_row(2)]])

    assert collect_sorted_values(store.facts.read(), "id") == [1, 2]


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_new_links,
        streams.stream_price_drop_alerts,
        streams.stream_latest_sightings,
    ],
)
def test_batch_does_not_read_or_rewrite_existing_output(
    spark, tmp_path, sightings, output, query
):
    stored = [clean_row(id, 2_000_000, link=f"stored {id}") for id in (1, 2)]
    pq.write_table(
        create_arrow_table(stored, INPUT_TABLES["stored_listings"]),
        tmp_path / "stored_listings.parquet",
    )
    sightings.land([staged_row(11, link="stored 1"), staged_row(12)])
    initial_count = query(spark, str(tmp_path), output).count()
    sightings.land(
        [
            staged_row(13, link="stored 2"),
            staged_row(14),
            staged_row(15, link="stored 1"),
        ]
    )

    with unreadable(f"{output}/table"):
        result = query(spark, str(tmp_path), output)

    assert result.count() == 2 * initial_count > 0


def test_incremental_load_is_idempotent_on_replay(spark, store, sightings, odd_dir):
    staged = read_rows(odd_dir, "staged_listings")
    stored = read_rows(odd_dir, "stored_listings")
    all_days = sorted({row["scraped_at"].date() for row in staged})
    batches = [
        [row for row in staged if row["scraped_at"].date() in days]
        for days in split_into_thirds(all_days)
    ]
    store.clean.append(create_clean_df(spark, *stored))

    sightings.run(
        ingest.load_incrementally(sightings.stream, store),
        batches,
        crash_after=(Table, "append"),
    )

    expected = stored + run_sql(odd_dir, cleaning_sql.REPLAY_DAILY_RUNS).to_pylist()
    assert_same_rows(store.facts.read(), build_facts(create_clean_df(spark, *expected)))
    assert store.features.read().count() == len(expected)


def test_new_links_are_emitted_exactly_once(spark, sightings, output, odd_dir):
    new_links = BatchTable(spark, output, listings.NEW_LINKS)
    job = listings.emit_new_links(
        sightings.stream, Inputs(spark, odd_dir).table("stored_listings"), new_links
    )
    sorted_rows = sorted(
        read_rows(odd_dir, "staged_listings"), key=lambda row: row["id"]
    )
    sightings.run(
        job, split_into_thirds(sorted_rows), crash_after=(BatchTable, "write")
    )
    assert_same_rows(
        new_links.read(), run_sql(odd_dir, streams_sql.STREAM_NEW_LINKS).to_pylist()
    )


def test_price_drop_alerts_are_emitted_exactly_once(spark, sightings, output, odd_dir):
    alerts = BatchTable(spark, output, listings.PRICE_DROPS)
    job = listings.alert_price_drops(
        sightings.stream, Inputs(spark, odd_dir).table("stored_listings"), alerts
    )
    sightings.run(
        job,
        split_into_thirds(read_shuffled_rows(odd_dir, "staged_listings")),
        crash_after=(BatchTable, "write"),
    )
    assert_same_rows(
        alerts.read(),
        run_sql(odd_dir, streams_sql.STREAM_PRICE_DROP_ALERTS).to_pylist(),
    )


def test_late_and_replayed_sightings_are_counted_once(
    spark, sightings, output, odd_dir
):
    states = listings.listing_state_table(spark, output)
    job = listings.track_listings(sightings.stream, states, compact_every=2)
    sightings.run(
        job,
        split_into_thirds(read_shuffled_rows(odd_dir, "staged_listings")),
        crash_after=(Table, "append"),
    )
    assert_same_rows(
        states.read(), run_sql(odd_dir, streams_sql.STREAM_LATEST_SIGHTINGS).to_pylist()
    )


def test_late_rows_are_counted_in_their_event_time_window(
    spark, sightings, output, odd_dir
):
    intake = monitors.intake_table(spark, output)
    job = monitors.count_intake(sightings.stream, intake)
    sightings.run(
        job,
        split_into_thirds(read_shuffled_rows(odd_dir, "staged_listings")),
        crash_after=(KeyedTable, "upsert"),
    )
    assert_same_rows(
        intake.read(), run_sql(odd_dir, streams_sql.STREAM_INTAKE_WINDOWS).to_pylist()
    )


def test_late_rows_extend_and_merge_sessions(spark, sightings, output, odd_dir):
    sessions = Table(spark, output, monitors.CRAWL_SESSIONS)
    job = monitors.track_sessions(sightings.stream, sessions)
    sightings.run(
        job,
        split_into_thirds(read_shuffled_rows(odd_dir, "staged_listings")),
        crash_after=(Table, "replace"),
    )
    assert_same_rows(
        sessions.read(), run_sql(odd_dir, streams_sql.STREAM_CRAWL_SESSIONS).to_pylist()
    )


def test_market_summary_resumes_from_checkpoint_as_background_query(
    spark, tmp_path, output, odd_dir
):
    source = FileStreamSource(spark, tmp_path, "stored_listings")
    summary = Table(spark, output, monitors.MARKET_SUMMARY)
    job = monitors.track_market(source.stream, summary)
    *initial_batches, last_batch = split_into_thirds(
        read_shuffled_rows(odd_dir, "stored_listings")
    )
    source.run(job, initial_batches, crash_after=(Table, "replace"))
    source.land(last_batch)

    query = start_stream(job, source.checkpoint, "1 second")
    query.processAllAvailable()
    query.stop()

    assert_same_rows(
        summary.read(), run_sql(odd_dir, streams_sql.STREAM_MARKET_SUMMARY).to_pylist()
    )


def test_query_reusing_workspace_reads_only_new_files(
    spark, tmp_path, sightings, output
):
    sightings.land([staged_row(1, link="a")])
    streams.stream_latest_sightings(spark, str(tmp_path), output)
    # Corrupt the first file so that any attempt to reprocess it fails.
    (sightings.landing / "1.parquet").write_text("made-up damage")
    sightings.land([staged_row(2, link="a")])

    states = streams.stream_latest_sightings(spark, str(tmp_path), output)

    assert collect_sorted_values(states, "latest_id", "sightings") == [(2, 2)]
