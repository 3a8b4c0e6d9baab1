"""Command-line interface. Each command runs one job and exits, so any scheduler can invoke it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from listingworks import schemas
from listingworks.config import CATEGORY_PAGE_LIMIT
from listingworks.operators.quality import verdicts
from listingworks.plans import load
from listingworks.plans.clean import (
    clean_backlog,
    clean_batch,
    merge_batch,
    quarantine_batch,
)
from listingworks.plans.compact import TARGET_FILE_BYTES, compact_by_month
from listingworks.plans.extract import stage_category
from listingworks.plans.nightly import (
    finish_run,
    last_staged_at,
    run_nightly,
    run_saved_pages,
)
from listingworks.plans.publish import (
    WarehouseVersions,
    database_tables,
    publish_warehouse,
)
from listingworks.plans.recover import import_clean_listings, rebuild_clean
from listingworks.queries import get_query_registry
from listingworks.session import build_session
from listingworks.sources.database import DatabaseTable
from listingworks.sources.folders import exists
from listingworks.sources.html_files import import_fetches, import_saved_pages
from listingworks.sources.inputs import read_parquet_stream
from listingworks.sources.store import Store
from listingworks.streaming.ingest import load_incrementally, run_daily
from listingworks.streaming.running import catch_up


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("listingworks").setLevel(logging.INFO)
    with build_session() as spark:
        options.command(spark, options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Run the parsed command with ``options.command(spark, options)``."""
    store_args = argparse.ArgumentParser(add_help=False)
    store_args.add_argument(
        "--store",
        required=True,
        help="root folder of the tables, CSV files and reports",
    )
    store_args.add_argument(
        "--prefix", default="", help="text to put before the layer names in the catalog"
    )
    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument(
        "--pages", required=True, help="Parquet table of saved result pages"
    )
    input_args.add_argument(
        "--categories", required=True, help="Parquet table of category addresses"
    )
    run_time_args = argparse.ArgumentParser(add_help=False)
    run_time_args.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )
    staged_time_args = argparse.ArgumentParser(add_help=False)
    staged_time_args.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="default: when the last row was staged",
    )
    database_args = argparse.ArgumentParser(add_help=False)
    database_args.add_argument(
        "--url",
        required=True,
        help="JDBC address; pass @FILE to read arguments from a file",
    )

    parser = argparse.ArgumentParser(
        prog="listingworks", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    nightly_parser = add_command(
        "nightly", _run_nightly, store_args, input_args, run_time_args
    )
    nightly_parser.add_argument(
        "--manifest",
        help="Parquet table of fetches; --pages is then a tree of HTML files",
    )
    add_command("daily", _run_daily, store_args, input_args)
    add_command("resume", _run_resume, store_args, staged_time_args)
    add_command("validate", _run_validate, store_args)
    add_command("export", _run_export, store_args)
    add_command("compact", _run_compact, store_args).add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES
    )
    add_command("publish", _run_publish, store_args, database_args)
    add_command("snapshot", _run_snapshot, store_args)
    add_command("adopt", _run_adopt, store_args, database_args).add_argument(
        "--table", required=True, help="name of the database table"
    )
    clean_parser = add_command("clean", _run_clean, store_args, staged_time_args)
    clean_parser.add_argument(
        "--mode", choices=["batch", "by-day", "merge"], default="batch"
    )
    add_command("quarantine", _run_quarantine, store_args, staged_time_args)
    stage_parser = add_command(
        "stage", _run_stage, store_args, input_args, run_time_args
    )
    stage_parser.add_argument("category")
    stage_parser.add_argument("--page-limit", type=int, default=CATEGORY_PAGE_LIMIT)
    add_command("catch-up", _run_catch_up, store_args).add_argument(
        "--landing", required=True, help="folder of daily deliveries"
    )
    add_command("rebuild", _run_rebuild, store_args).add_argument(
        "--backups", help="Parquet table of files; default: the store's own"
    )
    import_parser = add_command("import-pages", _run_import_pages)
    import_parser.add_argument("folder", help="tree of CRAWL_ID/PAGE_ID.html files")
    import_parser.add_argument(
        "--output", required=True, help="folder of the pages table"
    )
    import_parser.add_argument(
        "--manifest",
        help="Parquet table of fetches, without whose addresses no run can use the pages",
    )
    add_command("queries", _list_queries)
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(get_query_registry()),
        metavar="NAME",
        help="see the queries command",
    )
    query_parser.add_argument("--data", required=True, help="folder of input tables")
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; default: print its first rows",
    )
    return parser


def _run_nightly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the full pipeline on saved result pages: stage, clean, load the warehouse, export and report."""
    store = _open_store(spark, options)
    if options.manifest:
        manifest_df = _manifest(spark, options)
        _show_reports(
            run_saved_pages(
                store,
                options.pages,
                manifest_df,
                _read_categories(spark, options),
                options.run_time,
            )
        )
    else:
        _show_reports(
            run_nightly(
                store, *_read_pages_and_categories(spark, options), options.run_time
            )
        )


def _run_daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the nightly pipeline once for each day of pages that arrived since the last checkpoint."""
    store = _open_store(spark, options)
    pages_df = read_parquet_stream(spark, options.pages, schemas.RESULT_PAGES)
    catch_up(
        run_daily(pages_df, _read_categories(spark, options), store),
        f"{store.root}/checkpoints/pages",
    )


def _run_resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process the rows left in staging after a failed run or after staging individual categories."""
    store = _open_existing_store(spark, options)
    _show_reports(finish_run(store, options.run_time or last_staged_at(store)))


def _run_stage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the first result pages of one category to staging."""
    inputs = _read_pages_and_categories(spark, options)
    stage_category(
        _open_store(spark, options),
        *inputs,
        options.category,
        options.run_time,
        options.page_limit,
    ).show()


def _run_clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean staged rows without truncating staging: in one batch, in daily batches, or merging the latest prices."""
    store = _open_existing_store(spark, options)
    staged_df = store.traced_staging.read()
    run_time = options.run_time or last_staged_at(store)
    match options.mode:
        case "batch":
            clean_batch(store.clean, staged_df, run_time)
        case "by-day":
            clean_backlog(store.clean, staged_df)
        case "merge":
            merge_batch(store.clean, staged_df, run_time)
    load.load_warehouse(store, store.clean.read())


def _run_quarantine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Quarantine the staged rows that single-batch cleaning would reject, with their rejection reasons."""
    store = _open_existing_store(spark, options)
    run_time = options.run_time or last_staged_at(store)
    quarantine_batch(
        store.rejected_rows, store.staging.read(), store.clean.read(), run_time
    )


def _run_validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate the warehouse against the clean table and write the four validation reports."""
    store = _open_existing_store(spark, options)
    reports = load.write_reports(
        store, load.build_validation_reports(store, store.clean.read())
    )
    _show_reports({**reports, "verdicts": verdicts(reports)})


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the CSV export of the clean table."""
    store = _open_existing_store(spark, options)
    load.export_clean(store, store.clean.read())


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the clean table's small files into a few files per month."""
    before, after = compact_by_month(
        _open_existing_store(spark, options).clean, options.target_bytes
    )
    print(
        f"Before: {before.files} files, {before.bytes} bytes. After: {after.files} files, {after.bytes} bytes."
    )


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Atomically load all five warehouse tables into a SQL database."""
    publish_warehouse(
        database_tables(spark, options.url, {}),
        _open_existing_store(spark, options).clean.read(),
    )


def _run_snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Atomically publish the five warehouse tables as a new file-based snapshot."""
    store = _open_existing_store(spark, options)
    WarehouseVersions(spark, f"{store.root}/published").load(store.clean.read())


def _run_adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bootstrap a store from a clean table in a SQL database."""
    store = _open_store(spark, options)
    import_clean_listings(
        store, DatabaseTable(spark, options.url, options.table, "id").read()
    )
    load.load_warehouse(store, store.clean.read())


def _run_import_pages(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import saved HTML files into a Parquet table."""
    if options.manifest:
        import_fetches(options.folder, _manifest(spark, options), options.output)
    else:
        import_saved_pages(spark, options.folder, options.output)


def _run_catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean the staged rows delivered since the last checkpoint and load them into the warehouse."""
    store = _open_store(spark, options)
    deliveries_df = read_parquet_stream(spark, options.landing, schemas.STAGING)
    catch_up(
        load_incrementally(deliveries_df, store), f"{store.root}/checkpoints/deliveries"
    )


def _run_rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild a lost clean table and the warehouse from raw CSV backups."""
    store = _open_store(spark, options)
    if options.backups:
        backups_df = spark.read.schema(schemas.BACKUP_FILES).parquet(options.backups)
    else:
        backups_df = store.raw_backup.files()
    rebuild_clean(store, backups_df)
    load.load_warehouse(store, store.clean.read())


def _list_queries(_spark: SparkSession, _options: argparse.Namespace) -> None:
    """List the built-in queries and what each returns."""
    for name, query in get_query_registry().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    result_df = get_query_registry()[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _open_store(spark: SparkSession, options: argparse.Namespace) -> Store:
    store = Store(spark, options.store, options.prefix)
    store.create_layers()
    return store


def _open_existing_store(spark: SparkSession, options: argparse.Namespace) -> Store:
    # Fail on a mistyped path: treating it as an empty store would overwrite the published facts with no rows.
    if not exists(spark, Store(spark, options.store).clean.location):
        raise FileNotFoundError(f"There is no store at {options.store}.")
    return _open_store(spark, options)


def _read_pages_and_categories(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return spark.read.schema(schemas.RESULT_PAGES).parquet(
        options.pages
    ), _read_categories(spark, options)


def _read_categories(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return spark.read.schema(schemas.CATEGORY_URLS).parquet(options.categories)


def _manifest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return spark.read.schema(schemas.PAGE_MANIFEST).parquet(options.manifest)


def _show_reports(reports: Mapping[str, DataFrame]) -> None:
    for name, report_df in reports.items():
        print(name)
        report_df.show(truncate=False)
