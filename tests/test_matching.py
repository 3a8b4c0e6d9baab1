"""Tests for repost detection, spelling normalization, connected components and price history on edge cases."""

import random
import unicodedata
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import explode, lit, sequence

from listingworks.operators import graphs, reposts
from listingworks.operators.price_history import price_history
from listingworks.operators.spellings import canonical_spellings
from listingworks.queries import history_sql, matching, matching_sql
from listingworks.schemas import LONG, build_schema
from listingworks.sources.inputs import Inputs
from tests.odd_tables import write_tables
from tests.support import (
    RUN_TIME,
    assert_same_rows,
    create_clean_df,
    clean_row,
    create_df,
    read_rows,
    run_sql,
    staged_row,
    collect_sorted_values,
)


def plain(city):
    return "".join(
        c
        for c in unicodedata.normalize("NFD", city.lower())
        if not unicodedata.combining(c)
    ).strip(" ")


def within_one_edit(left, right):
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] in (right, right[1:]) or left == right[1:]


def brute_force_city_spellings(listings):
    counts = Counter(
        row["city"] for row in listings if row["city"] not in (None, "", "N/A")
    )
    ranked_cities = sorted(counts, key=lambda city: (-counts[city], city))
    canonical = {}
    for city in ranked_cities:
        target = next(
            candidate
            for candidate in ranked_cities
            if within_one_edit(plain(city), plain(candidate))
        )
        canonical[city] = canonical.get(target, city)
    return [
        {"city": city, "listings": counts[city], "usual_city": canonical[city]}
        for city in counts
    ]


def test_canonical_spellings_match_brute_force(spark, data_dir):
    expected = brute_force_city_spellings(read_rows(data_dir, "stored_listings"))
    assert_same_rows(matching.unify_place_spellings(spark, data_dir), expected)


def test_canonical_spellings_resolve_long_chains_and_ignore_transpositions(spark):
    rng = random.Random(3)
    chain = ["x" * length for length in range(6, 30) for _ in range(30 - length)]
    similar = [
        "".join(rng.choices("aÀb 😀", k=rng.randrange(1, 7))) for _ in range(300)
    ]
    listings = [
        clean_row(id, city=city)
        for id, city in enumerate([*chain, *similar, "Tanger", "Tanger", "Tagner"])
    ]
    assert_same_rows(
        canonical_spellings(create_clean_df(spark, *listings)),
        brute_force_city_spellings(listings),
    )


def test_long_names_are_compared_without_truncation(spark):
    name = "".join(random.Random(7).choices("abcdé", k=17_000))
    cities = [name, name, f"{name[:9000]}x{name[9001:]}", name[:-1], f"{name[:-2]}xx"]
    result = canonical_spellings(
        create_clean_df(
            spark, *(clean_row(id, city=city) for id, city in enumerate(cities))
        )
    )
    assert dict(collect_sorted_values(result, "city", "usual_city")) == dict(
        zip(cities, [name] * 4 + cities[4:])
    )


def test_reposts_in_salted_block_match_reference_sql(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reposts, "LISTINGS_PER_SALT", 100)
    rng = random.Random(4)
    random_cases = [
        (round(200_000 * 5 ** rng.random()), rng.randrange(500)) for _ in range(500)
    ]
    at_threshold = [(20**12 * 19**step // 20**step, 30 * step) for step in range(12)]
    past_threshold = [(4_000_000, 0), (3_799_999, 0), (4_000_000, 31)]
    listings = [
        clean_row(
            id,
            price,
            district=None,
            announcement_date=date(2025, 1, 1) + timedelta(day),
        )
        for id, (price, day) in enumerate(random_cases + at_threshold + past_threshold)
    ]
    data_dir = write_tables(tmp_path, stored_listings=listings)

    assert_same_rows(
        matching.repost_pairs(spark, data_dir),
        run_sql(data_dir, matching_sql.REPOST_PAIRS).to_pylist(),
    )
    expected_clusters = run_sql(data_dir, matching_sql.REPOST_CLUSTERS).to_pylist()
    assert_same_rows(matching.repost_clusters(spark, data_dir), expected_clusters)


def test_large_duplicate_group_is_clustered_without_pairwise_comparison(spark):
    duplicates = create_clean_df(spark, clean_row(0)).withColumn(
        "id", explode(sequence(lit(5), lit(200_004)))
    )
    clusters = (
        reposts.repost_clusters(duplicates).groupBy("property_id", "postings").count()
    )
    assert list(map(tuple, clusters.collect())) == [(5, 200_000, 200_000)]


def test_connected_components_of_shuffled_chains_and_cycles(spark):
    nodes = random.Random(5).sample(range(-500, 500), 400)
    chains = [nodes[:300], [*nodes[300:398], nodes[300]], nodes[398:] * 2, [777, 777]]
    edges = [
        {"node": a, "other": b} for chain in chains for a, b in zip(chain, chain[1:])
    ]

    roots = graphs.connected_components(
        create_df(spark, edges, build_schema(node=LONG, other=LONG))
    )

    expected = {
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    }
    assert collect_sorted_values(roots, "node", "root") == sorted(expected)


@pytest.mark.parametrize("slices", [1, 3, 60])
def test_price_history_is_independent_of_slice_boundaries(spark, tmp_path, slices):
    rng = random.Random(6)
    price_runs = [
        [str(rng.choice([1, 2, "N/A"]))] * rng.choice([1, 1, 1, 2, 40])
        for _ in range(80)
    ]
    links = ["hot"] * 60 + list("abcdefg")
    staged = [
        staged_row(
            id,
            price=price,
            link=rng.choice(links),
            scraped_at=RUN_TIME - timedelta(id // 200),
        )
        for id, price in enumerate(price for run in price_runs for price in run)
    ]
    data_dir = write_tables(tmp_path, staged_listings=staged)

    history = price_history(Inputs(spark, data_dir).table("staged_listings"), slices)

    assert_same_rows(
        history, run_sql(data_dir, history_sql.LISTING_PRICE_HISTORY).to_pylist()
    )
