"""Tests for physical plan properties that determine whether jobs scale to very large tables."""

import re

import pytest
from pyspark.sql.functions import expr, lit

from listingworks import scratch
from listingworks.functions.dates import nightly_run_time
from listingworks.operators import cleaning as cleaning_operators
from listingworks.operators import reposts, valuation, warehouse
from listingworks.operators.joins import BROADCAST_LIMIT_SETTING, broadcast_if_small
from listingworks.operators.links import history_touched_by
from listingworks.plans.clean import preview_batch
from listingworks.queries import cards, cleaning, history, market
from listingworks.sources.inputs import Inputs
from tests.support import (
    RUN_TIME,
    create_clean_df,
    clean_row,
    session_settings,
    create_staged_df,
    staged_row,
    collect_sorted_values,
)

# The JVM does not JIT-compile methods above this bytecode size, so they are interpreted for every row.
JIT_METHOD_LIMIT = 8000
NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plain_spark(spark):
    """Return a session with forced skew join optimization and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def replicate_row(row_df, count, **expressions):
    """Replicate a one-row DataFrame across partitions with ids from 0, setting columns from SQL expressions."""
    copies = row_df.withColumn(
        "id", expr(f"explode(sequence(0L, {count - 1}))")
    ).repartition(8)
    return copies.withColumns(
        {name: expr(sql) for name, sql in expressions.items()}
    ).checkpoint()


@pytest.mark.parametrize(
    "query",
    [
        cards.extract_listing_records,
        cleaning.parse_staged_rows,
        cleaning.price_fences,
        cleaning.clean_and_summarize,
        cleaning.cleaning_funnel,
        market.comparable_listings,
        market.district_price_percentiles,
        history.dedupe_sightings,
    ],
)
def test_core_plans_fit_jit_limit_and_avoid_unscalable_operators(
    spark, sample_dir, plan_of, query
):
    result = query(spark, sample_dir)
    result.collect()

    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan_of(result))
    assert (
        max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(result, "codegen")))
        )
        < JIT_METHOD_LIMIT
    )


def test_fences_scan_two_columns_once(spark, sample_dir, plan_of, monkeypatch):
    plans, original_pin = [], scratch.pin

    def capture_plan_and_pin(df):
        plans.append(plan_of(df))
        return original_pin(df)

    monkeypatch.setattr(scratch, "pin", capture_plan_and_pin)
    plans.append(plan_of(cleaning.price_fences(spark, sample_dir)))
    assert re.findall("ReadSchema: (.*)", "".join(plans)) == [
        "struct<category:string,price:string>"
    ]


def test_lookup_is_broadcast_only_within_size_limit(spark, plan_of):
    with session_settings(
        spark, {**NO_BROADCAST_CONF, BROADCAST_LIMIT_SETTING: "1000"}
    ):
        narrow, wide = (
            spark.range(10).withColumn("text", lit("x" * width)) for width in (10, 1000)
        )
        assert "BroadcastHashJoin" in plan_of(
            spark.range(100).join(broadcast_if_small(narrow), "id")
        )
        assert "BroadcastHashJoin" not in plan_of(
            spark.range(100).join(broadcast_if_small(wide), "id")
        )


@pytest.mark.parametrize(
    "operator",
    [
        valuation.comparables,
        valuation.underpriced,
        pytest.param(
            lambda clean: valuation.against_recent_market(clean, clean),
            id="against_recent_market",
        ),
        pytest.param(
            lambda clean: warehouse.with_presence(clean, clean, ["city"], "found"),
            id="with_presence",
        ),
        reposts.repost_clusters,
        reposts.repost_pairs,
    ],
)
def test_skewed_listings_trigger_skew_join_optimization(plain_spark, plan_of, operator):
    spark = plain_spark
    skewed_df = replicate_row(
        create_clean_df(spark, clean_row(0)),
        600,
        city="if(id % 3 > 0, city, string(id))",
    )
    with session_settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        result = operator(skewed_df)
        result.toArrow()
    assert "skew=true" in plan_of(result)


def test_skewed_category_triggers_skew_join_optimization_when_fences_exceed_broadcast_limit(
    plain_spark, plan_of
):
    spark = plain_spark
    staged = replicate_row(
        create_staged_df(spark, staged_row(0)),
        600,
        category="if(id % 3 > 0, category, string(id))",
    )
    with session_settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        result = cleaning_operators.screen_rows(staged, nightly_run_time("scraped_at"))
        result.toArrow()
    assert "skew=true" in plan_of(result)


def test_small_batch_filters_history_without_shuffle(plain_spark, plan_of, tmp_path):
    spark = plain_spark
    listing = create_clean_df(plain_spark, clean_row(0))
    replicate_row(listing, 100, link="if(id % 2 = 0, string(id), NULL)").write.parquet(
        f"{tmp_path}/clean"
    )
    stored = spark.read.parquet(f"{tmp_path}/clean")
    batch = create_staged_df(
        spark, staged_row(98, link="new"), staged_row(500, link="42")
    )

    filtered_df = history_touched_by(batch, stored)

    assert collect_sorted_values(filtered_df, "id", "link") == [
        (None, "42"),
        (98, None),
        (99, None),
    ]
    assert "GreaterThanOrEqual(id,98)" in plan_of(
        filtered_df
    ) and "hashpartitioning" not in plan_of(filtered_df)
    assert plan_of(preview_batch(batch, stored, RUN_TIME)).count("ReadSchema") == 2
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        assert (
            history_touched_by(batch, stored).filter("link IS NOT NULL").count() == 50
        )


def test_dimension_values_use_single_scan(plain_spark, sample_dir, plan_of):
    dimensions = warehouse.dimension_values(
        Inputs(plain_spark, sample_dir).table("stored_listings")
    )
    assert plan_of(dimensions).count("ReadSchema") == 1
