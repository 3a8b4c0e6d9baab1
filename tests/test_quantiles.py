"""Tests for exact, iterated and approximate statistics against NumPy and exact counts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from listingworks.operators import fences, quantiles, sketches
from listingworks.operators.stable_fences import compute_iterated_fences
from listingworks.queries import cleaning, history, market
from listingworks.schemas import DOUBLE, TEXT, build_schema
from tests.support import (
    assert_same_rows,
    counting_jobs,
    create_df,
    read_rows,
    collect_rows,
    create_staged_df,
    staged_row,
    collect_sorted_values,
)


@pytest.fixture(params=["sorted_whole", "by_ranges"])
def either_method(request, monkeypatch):
    if request.param == "by_ranges":
        monkeypatch.setattr(quantiles, "DIRECT_SORT_LIMIT", 0)


def sale_prices(staged):
    prices = defaultdict(list)
    for row in staged:
        price = int(re.sub("[^0-9]", "", row["price"] or "") or 0)
        if row["category"] is not None and 100_000 < price < 10**18:
            prices[row["category"]].append(float(price))
    return prices


def trim_outliers_iteratively(category, prices):
    remaining, iterations = prices, 0
    while True:
        q1, q3 = np.quantile(remaining, [0.25, 0.75]).tolist()
        lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inliers = [price for price in remaining if lower <= price <= upper]
        if len(inliers) == len(remaining):
            counts = {
                "prices": len(prices),
                "kept": len(remaining),
                "rounds": iterations,
            }
            return {
                "category": category,
                **counts,
                "lower_bound": lower,
                "upper_bound": upper,
            }
        remaining, iterations = inliers, iterations + 1


def assert_rank_is_close(estimate, values, probability, rank_error):
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values)
        <= (probability + rank_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (probability - rank_error) * len(values) - 1
    )


def test_exact_quantiles_match_numpy(spark, either_method):
    rng = random.Random(1)
    groups = {
        "single": [5.0],
        "far_apart": [0.0, 1e18],
        "constant": [7.0] * 50,
        "one_narrow_range": [1e9 + rng.random() for _ in range(501)],
        "both_signs": [float(rng.randrange(-40, 40)) for _ in range(1000)],
        None: [rng.lognormvariate(10, 3) for _ in range(333)],
    }
    rows = [
        {"name": name, "x": x}
        for name, values in groups.items()
        for x in [*values, None]
    ]
    probabilities = {"lowest": 0.0, "tenth": 0.1, "median": 0.5, "highest": 1.0}
    counts = quantiles.value_counts(
        create_df(spark, rows, build_schema(name=TEXT, x=DOUBLE)), ["name"], col("x")
    )
    expected = [
        {
            "name": name,
            "n": len(values),
            **{
                label: float(np.quantile(values, p))
                for label, p in probabilities.items()
            },
        }
        for name, values in groups.items()
    ]
    assert_same_rows(
        quantiles.exact_quantiles(counts, ["name"], probabilities), expected
    )


def test_iterated_fences_match_reference_implementation(spark, data_dir):
    expected = [
        trim_outliers_iteratively(*item)
        for item in sale_prices(read_rows(data_dir, "staged_listings")).items()
    ]
    assert_same_rows(cleaning.iterated_price_fences(spark, data_dir), expected)


def test_removed_outlier_stays_excluded_when_within_final_fences(spark):
    rng = random.Random(2)
    heavy_tailed = (10**8 + round(1e4 * rng.gauss() / rng.gauss()) for _ in range(3000))
    staged = [
        staged_row(id, category=f"kind {id % 300}", price=str(price))
        for id, price in enumerate(heavy_tailed)
    ]
    prices = sale_prices(staged)
    expected = [trim_outliers_iteratively(*item) for item in prices.items()]

    def count_within_final_fences(row):
        return sum(
            row["lower_bound"] <= price <= row["upper_bound"]
            for price in prices[row["category"]]
        )

    assert any(count_within_final_fences(row) > row["kept"] for row in expected)
    assert_same_rows(
        compute_iterated_fences(fences.with_price(create_staged_df(spark, *staged))),
        expected,
    )


def test_iterated_fences_job_count_is_bounded_for_wide_and_narrow_distributions(spark):
    rng = random.Random(3)
    offsets = {"wide": 10**6, "narrow": 10**15}
    samples = [
        (name, base + round(rng.lognormvariate(11, 1.5)))
        for name, base in offsets.items()
        for _ in range(5000)
    ]
    staged = [
        staged_row(id, category=name, price=str(price))
        for id, (name, price) in enumerate(samples)
    ]
    with counting_jobs(spark) as jobs:
        result = collect_rows(
            compute_iterated_fences(fences.with_price(create_staged_df(spark, *staged)))
        )
    assert_same_rows(
        result,
        [trim_outliers_iteratively(*item) for item in sale_prices(staged).items()],
    )
    assert len(jobs) < 35


def test_approximate_fences_are_within_rank_error(spark, data_dir):
    prices = sale_prices(read_rows(data_dir, "staged_listings"))
    estimates = collect_rows(cleaning.approx_price_fences(spark, data_dir))
    assert {row["category"]: row["prices"] for row in estimates} == {
        name: len(prices[name]) for name in prices
    }
    for row in estimates:
        assert_rank_is_close(row["q1"], prices[row["category"]], 0.25, 0.005)
        assert_rank_is_close(row["q3"], prices[row["category"]], 0.75, 0.005)
        assert row["upper_bound"] == row["q3"] + 1.5 * (row["q3"] - row["q1"])


def test_approximate_medians_are_within_rank_error(spark, data_dir):
    prices = defaultdict(list)
    for row in read_rows(data_dir, "stored_listings"):
        for month in (row["announcement_date"].replace(day=1), None):
            prices[row["city"], row["category"], month].append(
                float(row["price_per_m2"])
            )

    for row in collect_rows(market.approx_monthly_medians(spark, data_dir)):
        values = prices.pop((row["city"], row["category"], row["month_start"]))
        assert row["listings"] == len(values)
        assert_rank_is_close(row["p50"], values, 0.5, 0.01)
        assert_rank_is_close(row["p90"], values, 0.9, 0.01)
    assert not prices


def test_distinct_link_estimates_are_within_five_percent(spark, data_dir):
    links = defaultdict(list)
    for row in read_rows(data_dir, "staged_listings"):
        links[row["category"], row["scraped_at"].date()].append(row["link"])

    estimates = collect_rows(history.approx_distinct_links(spark, data_dir))

    assert len(estimates) == len(links)
    for row in estimates:
        daily_links = links[row["category"], row["run_date"]]
        days = [
            day
            for category, day in links
            if category == row["category"] and day <= row["run_date"]
        ]
        cumulative_links = [
            link for day in days for link in links[row["category"], day]
        ]
        assert row["records"] == len(daily_links)
        for estimate, observed in (
            (row["day_links"], daily_links),
            (row["links_so_far"], cumulative_links),
        ):
            exact = len(set(observed) - {None})
            assert abs(estimate - exact) <= 0.05 * exact


def test_sketches_from_same_day_batches_are_merged(spark):
    def build_summary(*links):
        return sketches.daily_link_summaries(
            create_staged_df(spark, *(staged_row(0, link=link) for link in links))
        )

    estimates = sketches.estimate_distinct_links(
        build_summary("a", "", None).union(build_summary("a", "b"))
    )
    assert collect_sorted_values(estimates, "records", "day_links", "links_so_far") == [
        (5, 3, 3)
    ]


def test_frequent_links_include_all_heavy_hitters_and_exclude_rare_links(
    spark, data_dir
):
    counts = Counter(
        row["link"]
        for row in read_rows(data_dir, "staged_listings")
        if row["link"] is not None
    )
    total = counts.total()

    estimates = collect_rows(history.approx_frequent_links(spark, data_dir))

    assert {row["link"] for row in estimates} >= {
        link for link, count in counts.items() if count >= 0.002 * total
    }
    for row in estimates:
        assert row["total_rows"] == total
        assert (
            counts[row["link"]]
            >= 0.001 * total
            >= abs(row["sightings"] - counts[row["link"]])
        )


def test_frequent_links_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    link = "CASE WHEN id % 3 = 0 THEN 'sponsored' WHEN id % 1500 IN (1, 2, 4) THEN 'borderline' ELSE string(id) END"
    estimates = collect_rows(
        sketches.frequent_links(
            spark.range(0, 600_000, numPartitions=6).selectExpr(f"{link} AS link")
        )
    )
    expected = {"sponsored": 200_000, "borderline": 1200}
    assert dict(collect_sorted_values(estimates, "link", "sightings")) == pytest.approx(
        expected, abs=600
    )
