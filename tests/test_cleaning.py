"""Tests for the cleaning jobs and warehouse load, using a small batch with hand-computed expected results."""

from datetime import datetime, timedelta

import pytest

from listingworks.config import CleaningRules, SurfaceBand
from listingworks.operators import audits, fences, market, quality, quantiles
from listingworks.operators.joins import BROADCAST_LIMIT_SETTING
from listingworks.plans import load
from listingworks.plans.clean import (
    clean_backlog,
    clean_batch,
    merge_batch,
    quarantine_batch,
)
from listingworks.queries import cleaning, cleaning_sql
from listingworks.queries.quality import find_orphan_facts
from listingworks.sources.inputs import Inputs
from tests.support import (
    RUN_TIME,
    assert_same_rows,
    create_clean_df,
    clean_row,
    read_rows,
    collect_rows,
    run_sql,
    session_settings,
    create_staged_df,
    staged_row,
    collect_sorted_values,
)

BATCH_COLUMNS = ("category", "link", "price", "surface", "city", "district")
BATCH = [
    ("Appartement", "a", "800000", "80", "Casablanca", "Maarif"),
    ("Appartement", "b", "900000", "60", "Casablanca", "Maarif"),
    ("Appartement", "c", "1000000", "19", "Casablanca", "Maarif"),
    ("Appartement", "d", "1100000", "100", "Rabat", None),
    ("Appartement", "a", "1200000", "100", "Casablanca", "Maarif"),
    ("Appartement", "e", "9000000", "200", "Rabat", "Agdal"),
    ("Appartement", "f", "100000", "50", "Rabat", "Agdal"),
    ("Appartement", "g", "N/A", "50", "Rabat", "Agdal"),
    ("Maison", None, "500000", "5", "Rabat", "Agdal"),
    ("Villa_Riad", "i", "2000000", "80", "Rabat", "Agdal"),
]


@pytest.fixture
def batch(spark):
    return create_staged_df(
        spark,
        *(
            staged_row(id, **dict(zip(BATCH_COLUMNS, row)))
            for id, row in enumerate(BATCH, 1)
        ),
    )


def test_iqr_fences_include_duplicate_and_invalid_rows(batch):
    apartment_fences_df = fences.price_fences(fences.with_price(batch)).filter(
        "category = 'Appartement'"
    )
    assert tuple(apartment_fences_df.first()) == (
        "Appartement",
        6,
        925_000,
        1_175_000,
        550_000,
        1_550_000,
    )


def test_batch_load_populates_reports_and_is_idempotent(store, batch):
    for _ in range(2):
        clean_batch(store.clean, batch, RUN_TIME)
        load.load_warehouse(store, store.clean.read())

    clean_df = store.clean.read()
    assert collect_sorted_values(clean_df, "id") == [1, 2, 4, 9]
    assert [
        table.read().count()
        for table in (store.locations, store.dates, store.categories)
    ] == [3, 1, 2]
    reports = {
        "summary": market.market_summary(clean_df),
        **load.build_validation_reports(store, clean_df),
    }
    assert {
        name: list(map(tuple, report.collect())) for name, report in reports.items()
    } == {
        "summary": [
            ("Casablanca", "Maarif", 2, 12_500),
            ("Rabat", None, 1, 11_000),
            ("Rabat", "Agdal", 1, 100_000),
        ],
        "layer_counts": [("Clean Layer", 4), ("Fact Table", 4)],
        "missing_districts": [("Casablanca", 2, 0, "0.00%"), ("Rabat", 2, 1, "50.00%")],
        "orphans": [(0,)],
        "price_sanity": [
            ("Fact Table", 500_000, 1_100_000, 825_000),
            ("ML OBT", 500_000, 1_100_000, 825_000),
        ],
    }


def test_validation_detects_inconsistent_warehouse(spark, store):
    clean_df = create_clean_df(
        spark, clean_row(1), clean_row(2, 2_000_000, district=None)
    )
    load.refresh_features(store, clean_df)
    load.refresh_facts(store, clean_df.filter("id = 1"))

    check_results = quality.verdicts(load.build_validation_reports(store, clean_df))

    assert dict(collect_sorted_values(check_results, "check_name", "passed")) == {
        **dict.fromkeys(
            ["row_count", "orphaned_records", "max_price", "avg_price"], False
        ),
        "min_price": True,
        "unknown_districts": None,
    }


def test_quarantine_stores_rejected_rows_unchanged_and_is_idempotent(
    spark, store, batch
):
    for _ in range(2):
        quarantine_batch(
            store.rejected_rows,
            batch,
            create_clean_df(spark, clean_row(50, link="b")),
            RUN_TIME,
        )

    rejected_df = store.rejected_rows.read()
    assert dict(collect_sorted_values(rejected_df, "id", "reason")) == {
        2: "already_stored",
        3: "surface_band",
        5: "repeated_link",
        6: "above_fence",
        7: "price_floor",
        8: "no_price",
        10: "surface_band",
    }
    assert_same_rows(rejected_df.drop("reason"), batch.filter("id NOT IN (1, 4, 9)"))


def test_logs_orphaned_record_count(spark, odd_dir, caplog):
    missing_location_count = sum(
        collect_sorted_values(find_orphan_facts(spark, odd_dir), "no_location")
    )
    assert (
        missing_location_count > 0
        and f"orphaned_records: {missing_location_count}" in caplog.messages
    )


def test_null_id_raises_value_error(spark, store):
    with pytest.raises(ValueError, match="1 rows of the batch have no id"):
        clean_batch(
            store.clean,
            create_staged_df(spark, staged_row(1), staged_row(None)),
            RUN_TIME,
        )


def test_extraction_audit_parses_locale_formatted_numbers(spark):
    texts = [
        "Étage 3\n650 000 DH",
        "1\u202f200 M²",
        "85,5 m²",
        "1.250.000,75dhs",
        "900 000 DH 90 m²",
        f"{'9' * 19} DH",
    ]
    staged_df = create_staged_df(
        spark, *(staged_row(id, details=text) for id, text in enumerate([*texts, None]))
    )
    mismatches_df = audits.find_extraction_mismatches(
        staged_df, create_clean_df(spark, clean_row(1))
    )
    expected = [
        (0, 650_000, False),
        (1, 1200, True),
        (2, 85.5, False),
        (3, 1_250_000.75, False),
    ]
    assert (
        collect_sorted_values(mismatches_df, "id", "written_value", "inserted")
        == expected
    )


def test_cleaning_rules_are_configurable(store, batch):
    rules = CleaningRules(
        price_floor=50_000,
        fence_width=100,
        surface_bands=(SurfaceBand("Maison", above=10),),
    )
    clean_batch(store.clean, batch, RUN_TIME, rules)
    assert collect_sorted_values(store.clean.read(), "id") == [1, 2, 3, 4, 6, 7, 10]


def test_backfill_matches_daily_runs(spark, store, odd_dir):
    inputs = Inputs(spark, odd_dir)
    staged_df = inputs.table("staged_listings")
    store.clean.append(inputs.table("stored_listings"))
    for day in sorted(
        {row["scraped_at"].date() for row in read_rows(odd_dir, "staged_listings")}
    ):
        clean_batch(
            store.clean,
            staged_df.filter(f"date(scraped_at) = '{day}'"),
            datetime.combine(day, RUN_TIME.time()),
        )
    daily_run_rows = collect_rows(store.clean.read())

    assert_same_rows(
        inputs.table("stored_listings").union(
            cleaning.replay_daily_runs(spark, odd_dir)
        ),
        daily_run_rows,
    )
    clean_backlog(store.clean, staged_df)
    assert_same_rows(store.clean.read(), daily_run_rows)


def test_upsert_applies_latest_price_and_preserves_other_columns(spark, store):
    store.clean.append(
        create_clean_df(
            spark, clean_row(1, link="a", title="Old title"), clean_row(2, link=None)
        )
    )
    staged_df = create_staged_df(
        spark,
        staged_row(11, link="a", price="800000", surface="80"),
        staged_row(12, link="a", price="850000", scraped_at=RUN_TIME - timedelta(1)),
        staged_row(13, link="b"),
        staged_row(2, link="c"),
    )

    assert collect_sorted_values(
        merge_batch(store.clean, staged_df, RUN_TIME), "id", "action"
    ) == [(1, "updated"), (13, "inserted")]
    assert merge_batch(store.clean, staged_df, RUN_TIME + timedelta(1)).isEmpty()
    assert collect_sorted_values(
        store.clean.read().filter("link = 'a'"),
        "id",
        "title",
        "price_per_m2",
        "cleaned_at",
    ) == [(1, "Old title", 10_000, RUN_TIME)]


def test_results_match_sql_with_broadcast_and_direct_sort_disabled(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(quantiles, "DIRECT_SORT_LIMIT", 0)
    with session_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        inserted_rows = collect_rows(cleaning.clean_staged_batch(spark, odd_dir))
    assert_same_rows(
        inserted_rows, run_sql(odd_dir, cleaning_sql.CLEAN_STAGED_BATCH).to_pylist()
    )
