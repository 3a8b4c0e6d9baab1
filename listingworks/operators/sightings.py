"""Reports on repeated sightings of a link: frequency, time on the market and price changes.

Sightings are aggregated per link or per link and day before any window or join. This limits skew: partial
aggregation reduces a hot key, such as a sponsored link, to a few rows within each task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lit,
    min_by,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
)

from listingworks.config import DEFAULT_RULES, CleaningRules
from listingworks.functions.dates import calendar_day
from listingworks.operators.fences import with_price
from listingworks.operators.joins import broadcast_if_small
from listingworks.operators.links import LINK_KEYS, latest_per_link, with_link_key


def deduplicate_sightings(staged: DataFrame) -> DataFrame:
    """Keep the lowest-id row per link, with its sighting count and time range. Rows without a link are all kept."""
    return (
        with_link_key(staged)
        .groupBy(*LINK_KEYS)
        .agg(
            F.min("id").alias("id"),
            min_by(struct("category", "title", "price"), "id").alias("first"),
            count("*").alias("sightings"),
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
        )
        .select("id", "link", "first.*", "sightings", "first_seen", "last_seen")
    )


def detect_price_changes(
    staged: DataFrame, stored: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return stored listings whose most recently scraped sale price differs from the stored price."""
    has_link = col("link").isNotNull()
    priced_sightings = with_price(staged).filter(
        has_link & (col("price_dh") > rules.price_floor)
    )
    latest_prices = latest_per_link(
        priced_sightings.select("id", "link", "scraped_at", "price_dh")
    ).select(
        *LINK_KEYS,
        col("price_dh").alias("latest_price"),
        col("scraped_at").alias("seen_at")
    )
    change = col("latest_price") - col("price_dh")
    return (
        with_link_key(stored.filter(has_link))
        .join(latest_prices, LINK_KEYS)
        .filter(change != 0)
        .select(
            "id",
            "link",
            col("price_dh").alias("stored_price"),
            "latest_price",
            change.alias("change_dh"),
            "seen_at",
        )
    )


def run_calendar(staged: DataFrame) -> DataFrame:
    """Return the distinct scrape dates as ``run_date``, with a zero-based ``run_no`` and the ``last_run_no``."""
    days = staged.select(calendar_day("scraped_at").alias("day")).distinct()
    sorted_days = days.agg(sort_array(collect_list("day")).alias("days"))
    indexed_days = posexplode("days").alias("run_no", "run_date")
    return broadcast_if_small(
        sorted_days.select(indexed_days, (array_size("days") - 1).alias("last_run_no"))
    )


def presence_spells(staged: DataFrame) -> DataFrame:
    """Return the streaks of consecutive runs in which each link was seen. Days without a run do not end a streak."""
    sightings = _days_seen(staged, LINK_KEYS, run_calendar(staged))
    # Gaps and islands: run number minus row number is constant within a streak, so it identifies the streak.
    streak_id = col("run_no") - row_number().over(
        Window.partitionBy(*LINK_KEYS).orderBy("run_no")
    )
    return (
        sightings.withColumn("spell", streak_id)
        .groupBy(*LINK_KEYS, "spell")
        .agg(
            F.min("run_date").alias("first_day"),
            F.max("run_date").alias("last_day"),
            count("*").cast("int").alias("run_days"),
            bool_or(col("run_no") == col("last_run_no")).alias("still_listed"),
        )
        .drop("link_key", "spell")
    )


def daily_churn(staged: DataFrame) -> DataFrame:
    """Count active, new, returning and churned links per run and category, relative to the previous run."""
    calendar = run_calendar(staged)
    run_no = col("run_no")
    last_seen_run = col("seen_before")
    sightings = _days_seen(staged, [*LINK_KEYS, "category"], calendar).withColumn(
        "seen_before",
        lag(run_no).over(Window.partitionBy(*LINK_KEYS, "category").orderBy(run_no)),
    )
    # Add a null-link placeholder per run and category, so runs with no sightings in a category are still reported.
    categories = staged.groupBy("category").agg(
        F.min(calendar_day("scraped_at")).alias("run_date")
    )
    all_runs = explode(sequence(lit(0), "last_run_no")).alias("run_no")
    placeholders = categories.join(calendar, "run_date").select("category", all_runs)
    run_counts = (
        sightings.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("category", "run_no")
        .agg(
            count("link").alias("links"),
            count(last_seen_run).alias("known"),
            count_if(last_seen_run == run_no - 1).alias("stayed"),
        )
    )
    prev_link_count = lag("links", 1, 0).over(
        Window.partitionBy("category").orderBy(run_no)
    )
    return run_counts.join(calendar, "run_no").select(
        "run_date",
        "category",
        "links",
        (col("links") - col("known")).alias("new_links"),
        (col("known") - col("stayed")).alias("returned_links"),
        (prev_link_count - col("stayed")).alias("gone_links"),
    )


def _days_seen(staged: DataFrame, keys: list[str], calendar: DataFrame) -> DataFrame:
    sightings = with_link_key(staged.filter("link IS NOT NULL"))
    return (
        sightings.select(*keys, calendar_day("scraped_at").alias("run_date"))
        .distinct()
        .join(calendar, "run_date")
    )
