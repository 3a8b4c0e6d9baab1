"""The end-to-end nightly pipeline: extract, back up, clean, load, export, report and purge."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingworks.config import DEFAULT_RULES, CleaningRules
from listingworks.operators.market import market_summary
from listingworks.operators.pages import crawl_health, page_report
from listingworks.parallel import run_concurrently
from listingworks.plans import extract, load
from listingworks.plans.clean import clean_batch, quarantine_uninserted_rows
from listingworks.schemas import LISTING_SOURCES
from listingworks.sources.html_files import import_fetches
from listingworks.sources.store import Store

log = logging.getLogger(__name__)

StepHook = Callable[[str], None]


class RunFailed(RuntimeError):
    """Raised when a run fails in ``step``. Staged data and the output of earlier steps remain in the store."""

    def __init__(self, step: str):
        super().__init__(f"The run failed in its {step} step, and staging was kept.")
        self.step = step


def run_nightly(
    store: Store,
    pages: DataFrame,
    categories: DataFrame,
    run_time: datetime,
    rules: CleaningRules = DEFAULT_RULES,
    before_step: StepHook | None = None,
    extraction: str | None = None,
) -> dict[str, DataFrame]:
    """Run the full pipeline on saved result pages and return the reports, keyed by name.

    Data left in staging by an earlier run is processed first, using its own run time. If it comes from a failed attempt
    of this run, the pages are not staged again. ``extraction`` names the run's backup folder and defaults to a new one.
    """
    if pending := extract.staged_extractions(store):
        reports = finish_run(
            store, max(row.run_time for row in pending), rules, before_step
        )
        if any(
            row.run_time == run_time and (row.extraction or "").startswith("nightly")
            for row in pending
        ):
            return reports
    with _step_context("extract", before_step):
        parsed = extract.read_pages(pages, categories.filter("enabled"))
        run_concurrently(
            store.spark, store.create_layers, lambda: store.fetches.replace(parsed)
        )
        records = extract.records_of(parsed, run_time)
        extract.stage_records(
            store, records, extraction or extract.new_extraction("nightly")
        )
    return finish_run(store, run_time, rules, before_step)


def run_saved_pages(
    store: Store,
    folder: str,
    manifest: DataFrame,
    categories: DataFrame,
    run_time: datetime,
) -> dict[str, DataFrame]:
    """Import HTML files with their manifest into the store's pages table, then call ``run_nightly`` on them."""
    return run_nightly(
        store,
        import_fetches(folder, manifest, f"{store.root}/pages"),
        categories,
        run_time,
    )


def finish_run(
    store: Store,
    run_time: datetime,
    rules: CleaningRules = DEFAULT_RULES,
    before_step: StepHook | None = None,
) -> dict[str, DataFrame]:
    """Process all staged data and return the reports, keyed by name. Also used to resume a failed run.

    Every step is idempotent and staging is truncated last, so resuming needs no state beyond the tables.
    ``before_step`` is called with each step's name, and may raise to abort the run at that step.

    Raises:
        RunFailed: If a step fails, with the underlying error as its cause.
    """
    step = partial(_step_context, before_step=before_step)
    with step("backup"):
        extract.back_up_staging(store)
    with step("clean"):
        validated = clean_batch(
            store.clean, store.traced_staging.read(), run_time, rules
        )
        clean = store.clean.read()
    with step("load"):
        load.load_warehouse(store, clean)
    with step("export"):
        load.export_clean(store, clean)
    with step("report"):
        warehouse_reports, batch_reports = run_concurrently(
            store.spark,
            lambda: _write_warehouse_reports(store, clean),
            lambda: _write_batch_reports(
                store,
                quarantine_uninserted_rows(
                    store.rejected_rows, validated, clean, run_time
                ),
            ),
        )
    with step("purge"):
        store.fetches.truncate()
        store.staging.truncate()
    return warehouse_reports | batch_reports


def last_staged_at(store: Store) -> datetime:
    """Return the run time to resume with, so relative dates like ``il y a 3 jours`` resolve against the crawl date."""
    return store.staging.read().agg(F.max("scraped_at")).first()[0] or datetime.now()


def _write_warehouse_reports(store: Store, clean: DataFrame) -> dict[str, DataFrame]:
    reports = {
        "market_summary": market_summary(clean),
        **load.build_validation_reports(store, clean),
    }
    return load.write_reports(store, reports)


def _write_batch_reports(store: Store, rejected: DataFrame) -> dict[str, DataFrame]:
    """Write a nightly run's page, crawl health and lineage reports. Other batches have no pages and are skipped."""
    fetches = store.fetches.read()
    join_keys = ["id", "scraped_at"]
    if fetches.isEmpty():
        return {}
    outcomes = store.traced_staging.read().join(
        rejected.select(*join_keys, "reason"), join_keys, "left"
    )
    reports = {
        "page_report": page_report(fetches, outcomes),
        "crawl_health": crawl_health(fetches.dropna(subset="listings")),
        "listing_sources": outcomes.filter("reason IS NULL").select(
            *LISTING_SOURCES.names
        ),
    }
    return load.write_reports(store, reports)


@contextmanager
def _step_context(name: str, before_step: StepHook | None) -> Iterator[None]:
    log.info("Starting the %s step", name)
    try:
        if before_step:
            before_step(name)
        yield
    except Exception as error:
        raise RunFailed(name) from error
