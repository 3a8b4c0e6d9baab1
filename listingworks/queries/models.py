"""Queries for model training and scoring."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from listingworks.config import DEFAULT_RUN_TIME
from listingworks.functions.dates import timestamp_ntz_literal
from listingworks.functions.numbers import float_ratio
from listingworks.models import segments
from listingworks.models.elasticity import surface_elasticity
from listingworks.models.price import PriceModel, evaluate_against_baseline
from listingworks.models.price_index import price_index
from listingworks.models.title_category import TitleClassifier, accuracy_by_category
from listingworks.parallel import run_concurrently
from listingworks.queries.cleaning import incoming_listings
from listingworks.queries.workspace import create_scratch_table
from listingworks.schemas import DOUBLE, LONG, PRICE, build_schema
from listingworks.scratch import new_workspace, pin
from listingworks.sources.inputs import Inputs
from listingworks.sources.tables import Table

log = logging.getLogger(__name__)

# Listings cleaned at or after this time form the test set; earlier listings form the training set.
TEST_PERIOD_START = datetime(2026, 1, 1)
SCORES = build_schema(
    id=LONG, price_dh=PRICE, predicted_price=DOUBLE, price_ratio=DOUBLE
)


def train_price_model(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_PERIOD_START
) -> DataFrame:
    """Fit and save a price model, report its error against a baseline, and return test set predictions."""
    workspace = new_workspace(spark)
    train_df, test_df = _split_by_time(Inputs(spark, data_dir), test_from)
    model = PriceModel.fit(train_df)
    predictions = model.predict(test_df)
    run_concurrently(
        spark,
        lambda: model.save(spark, f"{workspace}/model"),
        lambda: _write_metrics(
            evaluate_against_baseline(predictions, train_df), f"{workspace}/errors"
        ),
    )
    return predictions.select("id", "price_dh", "predicted_price")


def score_new_listings(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Fit a price model on stored listings, save and reload it, then write and return scores for new listings."""
    inputs = Inputs(spark, data_dir)
    model_path = new_workspace(spark)
    new_listings, _ = run_concurrently(
        spark,
        lambda: incoming_listings(inputs, run_time),
        lambda: PriceModel.fit(inputs.table("stored_listings")).save(spark, model_path),
    )
    predictions = PriceModel.load(spark, model_path).predict(new_listings)
    scores = create_scratch_table(spark, SCORES)
    scores.append(
        predictions.withColumn(
            "price_ratio", float_ratio(col("price_dh"), col("predicted_price"))
        )
    )
    return scores.read()


def predict_category_from_title(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_PERIOD_START
) -> DataFrame:
    """Fit a category classifier on titles, report accuracy per category, and return test set predictions."""
    train_df, test_df = _split_by_time(Inputs(spark, data_dir), test_from)
    predictions = pin(
        TitleClassifier.fit(train_df)
        .predict(test_df)
        .select("id", "category", "predicted_category")
    )
    _write_metrics(
        accuracy_by_category(predictions), f"{new_workspace(spark)}/accuracy"
    )
    return predictions


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index adjusted for changes in the location and category mix."""
    return price_index(Inputs(spark, data_dir).table("stored_listings"))


def surface_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of price with respect to surface area for each city and category."""
    return surface_elasticity(Inputs(spark, data_dir).table("stored_listings"))


def segment_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster districts into five segments by price level and typical surface area."""
    return segments.segment_districts(Inputs(spark, data_dir).table("stored_listings"))


def _write_metrics(metrics: DataFrame, path: str) -> None:
    """Write evaluation metrics to a table and log them. Expects at most one row per category."""
    table = Table(metrics.sparkSession, path, metrics.schema)
    table.replace(metrics)
    for row in table.read().toLocalIterator():
        log.info("%s: %s", path, row.asDict())


def _split_by_time(inputs: Inputs, test_from: datetime) -> tuple[DataFrame, DataFrame]:
    clean_df = inputs.table("stored_listings")
    is_train = col("cleaned_at") < timestamp_ntz_literal(test_from)
    return clean_df.filter(is_train), clean_df.filter(~is_train)
