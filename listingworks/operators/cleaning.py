"""Transform staged text into clean listings: parse, validate, deduplicate by link and exclude stored links.

A batch is the set of rows that share a run time. Outlier fences are computed per batch, so a multi-day backlog can
be cleaned in one job by giving each row the run time of its own day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, struct, when

from listingworks.config import DEFAULT_RULES, CleaningRules, SurfaceBand
from listingworks.functions import numbers
from listingworks.functions.dates import calendar_day, parse_posted_date
from listingworks.functions.phones import redact_title
from listingworks.functions.text import case_when, parse_digits
from listingworks.operators import links
from listingworks.operators.fences import price_fences
from listingworks.operators.joins import broadcast_if_small
from listingworks.schemas import CLEAN

# Cleaning funnel stages, mapped to the validation failures that reject a row at each stage.
FUNNEL_STAGES = {
    "valid": ("no_price", "no_surface", "no_date"),
    "above_floor": ("price_floor",),
    "within_fences": ("no_category", "below_fence", "above_fence"),
    "in_band": ("surface_band",),
}
# Rejection reasons for rows that pass validation but are duplicates.
CONFLICT_REASONS = ("repeated_link", "already_stored")
UPDATED_COLUMNS = ("price_dh", "surface_m2", "price_per_m2", "cleaned_at")


def type_rows(
    staged: DataFrame, run_time: Column, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse staged rows into the clean table's columns. Unparseable values become null; no rows are dropped."""
    return _parse_remaining_columns(_parse_required_columns(staged, run_time), rules)


def screen_rows(
    staged: DataFrame, run_time: Column, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Validate staged rows and add ``flaw``: the first rule a row fails, or null if it passes them all.

    Only price, surface and date are parsed here. The other fields are parsed later, for the few rows that get stored.
    """
    parsed = _parse_required_columns(staged, run_time)
    join_keys = ["cleaned_at", "category"]
    fences = price_fences(parsed, ["cleaned_at"], rules).select(
        *join_keys, "lower_bound", "upper_bound"
    )
    failed_rule = case_when(
        [
            (expr("price_dh IS NULL"), "no_price"),
            (expr("surface_m2 IS NULL OR surface_m2 <= 0"), "no_surface"),
            (expr("announcement_date IS NULL"), "no_date"),
            (expr(f"price_dh <= {rules.price_floor}"), "price_floor"),
            (expr("category IS NULL"), "no_category"),
            (expr("price_dh < lower_bound"), "below_fence"),
            (expr("price_dh > upper_bound"), "above_fence"),
            *(
                (_is_outside_surface_band(band), "surface_band")
                for band in rules.surface_bands
            ),
        ]
    )
    return parsed.join(broadcast_if_small(fences), join_keys, "left").withColumn(
        "flaw", failed_rule
    )


def new_listings(
    screened: DataFrame,
    stored: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    order_by: Sequence[str] = ("id",),
) -> DataFrame:
    """Return the rows to insert for one batch: the first valid row per link, unless its link or id is stored."""
    new_rows = links.exclude_known_links(
        links.first_per_link(_filter_valid_rows(screened, order_by), order_by), stored
    )
    return _parse_remaining_columns(
        links.exclude_known_ids(new_rows, stored), rules
    ).select(*CLEAN.names)


def new_listings_by_day(
    screened: DataFrame, stored: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that several batches would insert if run sequentially, computed without a loop.

    Each batch's first valid row per link is a candidate. Candidates whose id is already stored are dropped, so a
    later batch can still insert that link. The earliest remaining candidate is kept for each new link.
    """
    return _parse_remaining_columns(
        _accepted_by_day(_filter_valid_rows(screened), stored), rules
    ).select(*CLEAN.names)


def rejected_rows(
    staged: DataFrame,
    stored: DataFrame,
    run_time: Column,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the staged rows of one batch that ``new_listings`` rejects, unchanged except for an added ``reason``."""
    screened = screen_rows(staged, run_time, rules)
    deduplicated = _with_stored_matches(
        links.first_per_link(_filter_valid_rows(screened).select("id", "link")), stored
    )
    stored_flags = deduplicated.selectExpr(
        "id", "same_link IS NOT NULL OR id_is_taken AS is_stored"
    )
    return _with_rejection_reasons(screened, stored_flags).select(
        *staged.columns, "reason"
    )


def get_uninserted_rows(
    screened: DataFrame, inserted: DataFrame, order_by: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the screened rows missing from ``inserted``. Unlike ``rejected_rows``, this needs no stored history."""
    deduplicated = links.first_per_link(
        screened.filter("flaw IS NULL").select("link", *order_by), order_by
    )
    joined = deduplicated.join(inserted.selectExpr("id", "id AS same_id"), "id", "left")
    return _with_rejection_reasons(
        screened, joined.selectExpr("id", "same_id IS NULL AS is_stored")
    )


def cleaning_funnel(screened: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the rows staged, remaining after each stage and eligible for insertion, per run date and category."""
    inserted = _accepted_by_day(
        _filter_valid_rows(screened).select("id", "link", "category", "cleaned_at"),
        stored,
    )
    run_date = calendar_day("cleaned_at").alias("run_date")
    outcomes = screened.select(
        run_date, "category", coalesce("flaw", lit("passed")).alias("outcome")
    ).unionByName(
        inserted.select(run_date, "category", lit("inserted").alias("outcome"))
    )
    outcome = col("outcome")
    excluded_outcomes = ["inserted"]
    counts = [count_if(~outcome.isin(excluded_outcomes)).alias("staged")]
    for stage, failure_reasons in FUNNEL_STAGES.items():
        excluded_outcomes += failure_reasons
        counts.append(count_if(~outcome.isin(excluded_outcomes)).alias(stage))
    return outcomes.groupBy("run_date", "category").agg(
        *counts, count_if(outcome == "inserted").alias("inserted")
    )


def listing_changes(
    screened: DataFrame, stored: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Build the upsert change set from the latest valid row per link, as clean rows with an ``action``.

    A stored listing whose price or surface has changed is ``updated`` and keeps its stored id. A new link is
    ``inserted``, unless its id already exists. Rows with a null link are ignored.
    """
    latest = links.latest_per_link(
        _filter_valid_rows(screened, ["scraped_at"]).filter("link IS NOT NULL")
    )
    is_stored = expr("same_link IS NOT NULL")
    has_changed = expr(
        "price_dh <> same_link.price_dh OR surface_m2 <> same_link.surface_m2"
    )
    changes = (
        _with_stored_matches(latest, stored)
        .filter(when(is_stored, has_changed).otherwise(~col("id_is_taken")))
        .withColumn("id", coalesce("same_link.id", "id"))
    )
    action = when(is_stored, "updated").otherwise("inserted")
    return _parse_remaining_columns(changes, rules).select(
        *CLEAN.names, action.alias("action")
    )


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the clean table with ``listing_changes`` upserted. Updates change only price, surface and run time."""
    updates = changes.filter("action = 'updated'").select(
        "id", struct(*UPDATED_COLUMNS).alias("latest")
    )
    merged = stored.join(broadcast_if_small(updates), "id", "left").withColumns(
        {name: coalesce(f"latest.{name}", name) for name in UPDATED_COLUMNS}
    )
    return merged.drop("latest").unionByName(
        changes.filter("action = 'inserted'").drop("action")
    )


def _parse_required_columns(staged: DataFrame, run_time: Column) -> DataFrame:
    date_text = col("date_posted")
    parsed = staged.withColumns(
        {
            "cleaned_at": run_time,
            "price_dh": numbers.parse_price(col("price")),
            "surface_m2": numbers.parse_count(col("surface")),
            "date_number": parse_digits(date_text),
        }
    )
    posted_date = parse_posted_date(
        date_text, col("date_number"), calendar_day("cleaned_at")
    )
    return parsed.withColumn("announcement_date", posted_date).drop("date_number")


def _parse_remaining_columns(df: DataFrame, rules: CleaningRules) -> DataFrame:
    return df.withColumns(
        {
            "title": redact_title(col("title")),
            **{
                name: numbers.parse_count(col(name))
                for name in ("rooms", "bathrooms", "floor")
            },
            "property_age_years": numbers.property_age(
                col("build_year"), rules.age_year
            ),
            "price_per_m2": numbers.price_per_m2(col("price_dh"), col("surface_m2")),
        }
    )


def _filter_valid_rows(
    screened: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return valid rows, pruned to the columns needed to build a clean row plus ``extra_columns``."""
    required = {*CLEAN.names, "build_year", *extra_columns}
    return screened.filter("flaw IS NULL").drop(
        *(column for column in screened.columns if column not in required)
    )


def _with_rejection_reasons(screened: DataFrame, stored_flags: DataFrame) -> DataFrame:
    """Return rejected rows with a ``reason``, given an ``is_stored`` flag for the first valid row of each link."""
    conflict_reason = when(col("is_stored").isNull(), "repeated_link").when(
        col("is_stored"), "already_stored"
    )
    # Join on id, which is unique, rather than on link, which can be heavily skewed.
    flagged = screened.join(broadcast_if_small(stored_flags.distinct()), "id", "left")
    return flagged.withColumn("reason", coalesce("flaw", conflict_reason)).filter(
        "reason IS NOT NULL"
    )


def _accepted_by_day(valid_rows: DataFrame, stored: DataFrame) -> DataFrame:
    candidates = links.exclude_known_ids(
        links.first_per_link(valid_rows, within=["cleaned_at"]), stored
    )
    return links.exclude_known_links(
        links.first_per_link(candidates, ["cleaned_at"]), stored
    )


def _with_stored_matches(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``same_link`` (the matching stored listing, if any) and ``id_is_taken`` to rows deduplicated by link."""
    by_link = links.with_link_key(stored).select(
        *links.LINK_KEYS, expr("(id, price_dh, surface_m2) AS same_link")
    )
    joined = df.join(by_link, links.LINK_KEYS, "left").join(
        stored.selectExpr("id", "id AS same_id"), "id", "left"
    )
    return joined.withColumn("id_is_taken", expr("same_id IS NOT NULL"))


def _is_outside_surface_band(band: SurfaceBand) -> Column:
    limits = {"<=": band.above, "<": band.at_least, ">": band.at_most}
    violations = [
        f"surface_m2 {comparison} {limit}"
        for comparison, limit in limits.items()
        if limit is not None
    ]
    return (col("category") == band.category) & expr(" OR ".join(violations) or "false")
