"""Result pages saved as ``CRAWL_ID/PAGE_ID.html`` files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from listingworks.functions.text import first_match
from listingworks.operators.pages import require_addresses
from listingworks.schemas import RESULT_PAGES, SAVED_PAGES
from listingworks.sources.tables import Table

_PAGE_PATH = r"/(-?[0-9]+)/(-?[0-9]+)\.html\z"


def read_saved_pages(spark: SparkSession, html_dir: str) -> DataFrame:
    """Return one row per non-empty UTF-8 HTML file under ``html_dir``, with IDs parsed from its path.

    Files are read as bytes to preserve line endings and any byte order mark. Non-matching paths are skipped.
    """
    files = spark.read.format("binaryFile").load(
        html_dir, recursiveFileLookup=True, pathGlobFilter="*.html"
    )
    pages = files.filter(col("length") > 0).select(
        first_match(col("path"), _PAGE_PATH, 2).try_cast("bigint").alias("page_id"),
        first_match(col("path"), _PAGE_PATH, 1).try_cast("bigint").alias("crawl_id"),
        make_valid_utf8(col("content").cast("string")).alias("html"),
        col("length").alias("size_bytes"),
    )
    return pages.dropna(subset=["page_id", "crawl_id"])


def import_saved_pages(spark: SparkSession, html_dir: str, table_path: str) -> Table:
    """Insert new saved pages into a Parquet table, which is much faster to scan than many small files."""
    pages_table = Table(spark, table_path, SAVED_PAGES)
    pages_table.insert_missing(
        read_saved_pages(spark, html_dir).hint("rebalance"), ["page_id"]
    )
    return pages_table


def import_fetches(html_dir: str, manifest: DataFrame, table_path: str) -> DataFrame:
    """Import the fetches in a ``PAGE_MANIFEST`` and their HTML into a result pages table and return the stored rows.

    A fetch with a missing or empty file has null HTML and therefore yields no cards.

    Raises:
        ValueError: If a fetch has no URL or a file is not in the manifest. Raised before anything is written.
    """
    spark = manifest.sparkSession
    join_keys = ["page_id", "crawl_id"]
    fetches = manifest.join(read_saved_pages(spark, html_dir), join_keys, "full")
    require_addresses(fetches)
    pages_table = Table(spark, table_path, RESULT_PAGES)
    pages_table.insert_missing(fetches, join_keys)
    return pages_table.read().join(manifest, join_keys, "left_semi")
