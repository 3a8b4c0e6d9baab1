"""Models against held-out listings and against dense linear algebra."""

import math
import os
import random
from collections import Counter
from datetime import date
from pathlib import Path
from statistics import mean, median

import numpy as np
import pytest

from listingworks.models.price import PriceModel, evaluate_against_baseline
from listingworks.models.price_index import price_index
from listingworks.models.segments import segment_districts
from listingworks.models.title_category import TitleClassifier
from listingworks.queries import cleaning_sql, models, models_sql
from tests.support import (
    assert_same_rows,
    create_clean_df,
    clean_row,
    counting_jobs,
    read_rows,
    collect_rows,
    run_sql,
    collect_sorted_values,
)


def split_by_time(data_dir):
    listings = read_rows(data_dir, "stored_listings")
    earlier = [row for row in listings if row["cleaned_at"] < models.TEST_PERIOD_START]
    return earlier, [
        row for row in listings if row["cleaned_at"] >= models.TEST_PERIOD_START
    ]


def baseline_errors(training, later):
    def median_price(category):
        rows = [row for row in training if row["category"] == category] or training
        return median(row["price_dh"] for row in rows)

    guesses = {
        category: median_price(category)
        for category in {row["category"] for row in later}
    }
    return [abs(math.log(row["price_dh"] / guesses[row["category"]])) for row in later]


def model_errors(predictions):
    return [
        abs(math.log(float(row["price_dh"]) / row["predicted_price"]))
        for row in predictions
    ]


def least_squares_price_index(listings):
    months = [row["announcement_date"].replace(day=1) for row in listings]
    segments = [(row["city"], row["district"], row["category"]) for row in listings]
    counts = Counter(months)
    base = min(counts, key=lambda month: (-counts[month], month), default=None)
    connected, size = {base}, 0
    while size < len(connected):
        size = len(connected)
        connected.update(
            *(pair for pair in zip(months, segments) if not connected.isdisjoint(pair))
        )

    columns = {name: number for number, name in enumerate({*months, *segments})}
    design = np.zeros((len(listings), len(columns)))
    for row, (month, segment) in enumerate(zip(months, segments)):
        design[row, [columns[month], columns[segment]]] = 1
    effects = dict(
        zip(
            columns,
            np.linalg.lstsq(
                design, [math.log(row["price_per_m2"]) for row in listings]
            )[0],
        )
    )
    return [
        {
            "month_start": month,
            "listings": count,
            "price_index": (
                100 * math.exp(effects[month] - effects[base])
                if month in connected
                else None
            ),
        }
        for month, count in counts.items()
    ]


def test_the_price_model_beats_category_medians_on_later_listings(spark, sample_dir):
    predictions = collect_rows(models.train_price_model(spark, sample_dir))
    training, later = split_by_time(sample_dir)
    assert collect_sorted_values(
        predictions, "id", "price_dh"
    ) == collect_sorted_values(later, "id", "price_dh")
    assert mean(model_errors(predictions)) <= 0.75 * mean(
        baseline_errors(training, later)
    )


def test_the_reloaded_price_model_beats_category_medians_on_new_listings(
    spark, sample_dir
):
    scores = collect_rows(models.score_new_listings(spark, sample_dir))
    new = run_sql(sample_dir, cleaning_sql.CLEAN_STAGED_BATCH).to_pylist()
    assert collect_sorted_values(scores, "id", "price_dh") == collect_sorted_values(
        new, "id", "price_dh"
    )
    assert all(
        row["price_ratio"] == float(row["price_dh"]) / row["predicted_price"]
        for row in scores
    )
    assert median(model_errors(scores)) <= 0.75 * median(
        baseline_errors(read_rows(sample_dir, "stored_listings"), new)
    )


@pytest.mark.parametrize("training_size", [1, 60])
def test_predictions_are_finite_survive_saving_and_depend_on_features_alone(
    spark, tmp_path, training_size
):
    training = [
        clean_row(id, 500_000 + 9_000 * id, 50 + id, rooms=id % 4)
        for id in range(training_size)
    ]
    odd = {
        "surface_m2": 2**31 - 1,
        "category": "Parking",
        "city": None,
        "district": None,
        "rooms": -(2**31),
    }
    later = [clean_row(1, 200_000), clean_row(2, 9_000_000), clean_row(3, **odd)]
    model = PriceModel.fit(create_clean_df(spark, *training))
    model.save(spark, f"{tmp_path}/model")

    predictions = PriceModel.load(spark, f"{tmp_path}/model").predict(
        create_clean_df(spark, *later)
    )

    prices = dict(collect_sorted_values(predictions, "id", "predicted_price"))
    assert (
        prices[1]
        == prices[2]
        == pytest.approx(860_000 if training_size > 1 else 500_000, rel=0.02)
    )
    assert 0 < prices[3] < math.inf
    assert_same_rows(predictions, model.predict(create_clean_df(spark, *later)))
    expected = (
        len(later),
        mean(model_errors(collect_rows(predictions))),
        mean(baseline_errors(training, later)),
    )
    assert evaluate_against_baseline(
        predictions, create_clean_df(spark, *training)
    ).first() == pytest.approx(expected)


def test_models_without_training_rows_predict_null(spark, tmp_path):
    nothing = create_clean_df(spark)
    later = create_clean_df(spark, clean_row(1))
    PriceModel.fit(nothing).save(spark, f"{tmp_path}/model")
    assert collect_sorted_values(
        PriceModel.load(spark, f"{tmp_path}/model").predict(later), "predicted_price"
    ) == [None]
    assert collect_sorted_values(
        TitleClassifier.fit(nothing).predict(later), "predicted_category"
    ) == [None]


@pytest.mark.parametrize(
    "query",
    [
        models.train_price_model,
        models.score_new_listings,
        models.predict_category_from_title,
        models.segment_districts,
    ],
)
def test_model_queries_run_on_odd_and_empty_tables(spark, odd_dir, empty_dir, query):
    results = collect_rows(query(spark, odd_dir))
    assert results and all(None not in row.values() for row in results)
    assert query(spark, empty_dir).isEmpty()


def test_titles_halve_the_mistakes_of_guessing_the_most_frequent_category(
    spark, sample_dir, caplog
):
    caplog.set_level("INFO", models.__name__)
    predictions = collect_rows(models.predict_category_from_title(spark, sample_dir))
    training, later = split_by_time(sample_dir)
    ((most_frequent, _),) = Counter(row["category"] for row in training).most_common(1)
    assert collect_sorted_values(
        predictions, "id", "category"
    ) == collect_sorted_values(later, "id", "category")
    mistakes = sum(row["predicted_category"] != row["category"] for row in predictions)
    assert mistakes <= sum(row["category"] != most_frequent for row in later) / 2

    def accuracy_of(category):
        hits = [
            row["predicted_category"] == category
            for row in predictions
            if row["category"] == category
        ]
        return {
            "category": category,
            "listings": len(hits),
            "accuracy": sum(hits) / len(hits),
        }

    reported = [
        record.args[1] for record in caplog.records if record.name == models.__name__
    ]
    assert_same_rows(
        reported, map(accuracy_of, set(collect_sorted_values(later, "category")))
    )


def test_title_predictions_ignore_case_and_fall_back_to_the_most_frequent_category(
    spark,
):
    known = [
        ("Studio", "Appartement"),
        ("Duplex", "Appartement"),
        ("Propriété", "Villa_Riad"),
    ]
    training = create_clean_df(
        spark, *(clean_row(id, title=t, category=c) for id, (t, c) in enumerate(known))
    )
    expected = {"PROPRIÉTÉ": "Villa_Riad", "propriété": "Villa_Riad"} | dict.fromkeys(
        [None, "", "ملك"], "Appartement"
    )
    later = create_clean_df(
        spark,
        *(
            clean_row(id, title=title, category="Unseen")
            for id, title in enumerate(expected)
        ),
    )
    assert (
        dict(
            collect_sorted_values(
                TitleClassifier.fit(training).predict(later),
                "title",
                "predicted_category",
            )
        )
        == expected
    )


def test_a_single_category_without_any_title_is_still_learnt(spark):
    listings = create_clean_df(spark, clean_row(1, title=None))
    assert collect_sorted_values(
        TitleClassifier.fit(listings).predict(listings), "predicted_category"
    ) == ["Maison"]


def test_the_price_index_matches_dense_least_squares(spark, data_dir):
    expected = least_squares_price_index(read_rows(data_dir, "stored_listings"))
    assert_same_rows(models.mix_adjusted_price_index(spark, data_dir), expected)


def test_the_price_index_follows_chains_of_segments_and_leaves_islands_null(spark):
    pick = random.Random(8)
    months_of_city = {
        "A": [1, 2],
        "B": [2, 3, 3, 3],
        None: [3, 4],
        "D": [4, 5],
        "Island": [8, 9],
        "Alone": [12],
    }
    listings = [
        clean_row(
            0,
            pick.randrange(500_000, 2_000_000),
            city=city,
            announcement_date=date(2025, month, 9),
        )
        for city, months in months_of_city.items()
        for month in months
    ]
    assert_same_rows(
        price_index(create_clean_df(spark, *listings)),
        least_squares_price_index(listings),
    )


def test_the_price_index_over_many_months_takes_few_jobs(spark):
    pick = random.Random(9)
    days = [
        date(pick.randrange(1960, 2026), pick.randrange(1, 13), 1) for _ in range(3000)
    ]
    listings = [
        clean_row(
            id, pick.randrange(10**6, 10**7), city=str(id % 150), announcement_date=day
        )
        for id, day in enumerate(days)
    ]
    with counting_jobs(spark) as jobs:
        index = price_index(create_clean_df(spark, *listings))
    assert_same_rows(index, least_squares_price_index(listings))
    assert len(jobs) < 40


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_explain_most_of_the_spread_between_districts(spark, scale):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"]) / scale)
    districts = models.segment_districts(spark, data_dir).toPandas()
    traits = districts[["log_price", "log_surface"]]
    points = (traits - traits.mean()) / traits.std(ddof=0)
    within = (
        ((points - points.groupby(districts.segment).transform("mean")) ** 2)
        .sum()
        .sum()
    )

    assert set(districts.segment) <= set(range(5))
    assert within <= 0.45 * (points**2).sum().sum()
    expected = run_sql(data_dir, models_sql.DISTRICT_TRAITS).to_pylist()
    assert_same_rows(districts.drop(columns="segment").to_dict("records"), expected)


def test_fewer_districts_than_segments_are_numbered_from_the_cheapest(spark):
    prices = {"Dear": 3_000_000, "Cheap": 500_000, "Also cheap": 500_000}
    listings = [
        clean_row(0, price, district=name)
        for name, price in prices.items()
        for _ in range(5)
    ]
    segments = segment_districts(create_clean_df(spark, *listings))
    assert dict(collect_sorted_values(segments, "district", "segment")) == {
        "Cheap": 0,
        "Also cheap": 0,
        "Dear": 1,
    }
