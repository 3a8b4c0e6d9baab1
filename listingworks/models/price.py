"""Predict asking prices from a listing's category, location, size and property attributes.

The model is a linear regression on log price. Category, city and district are target-encoded as premiums, which are
computed by aggregation and joined to the listings. They therefore add only three features regardless of cardinality,
and the regression is solved in a single pass.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    struct,
)

from listingworks.functions.places import district_or_unknown
from listingworks.operators.joins import Lookup, checkpoint_lookup
from listingworks.operators.market import DISTRICT_MARKET_KEYS
from listingworks.operators.quantiles import exact_quantiles, value_counts
from listingworks.parallel import run_concurrently
from listingworks.schemas import DOUBLE, TEXT, build_schema
from listingworks.scratch import pin
from listingworks.sources.folders import exists
from listingworks.sources.tables import Table

# Order matters: each premium is fitted on the residuals of the previous ones.
PREMIUM_KEYS = {
    "category_premium": ["category"],
    "city_premium": ["city"],
    "district_premium": ["city", "district"],
}
# Smoothing prior: shrinks each premium towards 0 as if this many average listings were added to its group.
PRIOR_LISTINGS = 3
# Values outside these ranges are data entry errors and are treated as missing.
PLAUSIBLE_COUNTS = {
    "rooms": (0, 20),
    "bathrooms": (0, 12),
    "floor": (-2, 40),
    "property_age_years": (-5, 150),
}
RIDGE_PENALTY = 1e-4
MAX_LOG_PRICE = 42.0


@dataclass(frozen=True)
class PriceModel:
    """A fitted price model. ``regression`` is None if there was no usable training data."""

    premiums: dict[str, Lookup]
    regression: LinearRegressionModel | None

    @classmethod
    def fit(cls, listings: DataFrame) -> "PriceModel":
        """Fit the model on clean listings."""
        valid_listings = listings.filter(
            (col("price_dh") > 0) & (col("surface_m2") > 0)
        )
        training = valid_listings.withColumns(
            {"district": district_or_unknown(), "label": log("price_dh")}
        )
        premiums = _fit_premiums(training)
        if premiums["category_premium"].rows.isEmpty():
            return cls(premiums, None)
        regression = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
        return cls(
            premiums,
            regression.fit(
                _with_features(training, premiums).select("features", "label")
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        """Load a model written by ``save``."""
        if not exists(spark, path):
            raise FileNotFoundError(f"There is no price model at {path}.")
        premiums = {
            name: Lookup(_premium_table(spark, path, name).read())
            for name in PREMIUM_KEYS
        }
        is_fitted = not premiums["category_premium"].rows.isEmpty()
        return cls(
            premiums,
            LinearRegressionModel.load(f"{path}/regression") if is_fitted else None,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. A saved model is never overwritten, since a job may be using it."""
        if exists(spark, path):
            raise FileExistsError(f"There is already something at {path}.")
        writes = [
            partial(_premium_table(spark, path, name).append, self.premiums[name].rows)
            for name in PREMIUM_KEYS
        ]
        if self.regression:
            writes.append(partial(self.regression.save, f"{path}/regression"))
        run_concurrently(spark, *writes)

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add a finite, positive ``predicted_price``. Unseen locations and categories are treated as average."""
        if self.regression is None:
            return listings.withColumn("predicted_price", lit(None).cast("double"))
        inputs = listings.withColumns(
            {"listing": struct(*listings.columns), "district": district_or_unknown()}
        )
        log_price = least(greatest("prediction", lit(0.0)), lit(MAX_LOG_PRICE))
        scored = self.regression.transform(_with_features(inputs, self.premiums))
        return scored.select("listing.*", exp(log_price).alias("predicted_price"))


def evaluate_against_baseline(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return the mean absolute log error of the model and of a baseline: the category's median training price."""
    counts = value_counts(training, ["category"], col("price_dh"))
    # A null category is the rollup over all categories, used as the fallback for categories unseen in training.
    exploded_counts = counts.withColumn(
        "category", explode(array("category", lit(None)))
    )
    rollup_counts = exploded_counts.groupBy("category", "value").agg(
        F.sum("weight").alias("weight")
    )
    medians = checkpoint_lookup(
        exact_quantiles(rollup_counts, ["category"], {"median": 0.5}).drop("n")
    )
    overall = medians.rows.filter(col("category").isNull()).first()

    def mean_abs_log_error(prediction: Column) -> Column:
        return avg(F.abs(log(prediction) - log("price_dh")))

    return predictions.join(medians.for_join(), "category", "left").agg(
        count("*").alias("listings"),
        mean_abs_log_error(col("predicted_price")).alias("model_error"),
        mean_abs_log_error(
            coalesce("median", lit(overall.median if overall else None))
        ).alias("baseline_error"),
    )


def _fit_premiums(training: DataFrame) -> dict[str, Lookup]:
    """Fit all premium lookup tables from a single aggregation of the listings by market."""
    weight = col("listings")
    residual = col("excess")
    markets = pin(
        training.groupBy(*DISTRICT_MARKET_KEYS).agg(
            count("*").alias("listings"),
            avg(col("label") - log("surface_m2")).alias("excess"),
        )
    )
    global_mean = (
        markets.agg(F.sum(weight * residual) / F.sum(weight)).first()[0] or 0.0
    )
    markets = markets.withColumn("excess", residual - global_mean)
    premiums = {}
    for name, keys in PREMIUM_KEYS.items():
        premium = F.sum(weight * residual) / (F.sum(weight) + PRIOR_LISTINGS)
        premiums[name] = checkpoint_lookup(
            markets.groupBy(*keys).agg(premium.alias(name))
        )
        markets = markets.join(premiums[name].for_join(), keys, "left").withColumn(
            "excess", residual - _coalesce_zero(name)
        )
    return premiums


def _with_features(listings: DataFrame, premiums: dict[str, Lookup]) -> DataFrame:
    for name, keys in PREMIUM_KEYS.items():
        listings = listings.join(premiums[name].for_join(), keys, "left")
    feature_exprs = ["ln(surface_m2)", *PREMIUM_KEYS]
    for name, (min_value, max_value) in PLAUSIBLE_COUNTS.items():
        is_in_range = f"{name} >= {min_value} AND {name} <= {max_value}"
        feature_exprs += [is_in_range, f"if({is_in_range}, {name}, 0)"]
    return listings.withColumn(
        "features", array_to_vector(array(*map(_coalesce_zero, feature_exprs)))
    )


def _coalesce_zero(expression: str) -> Column:
    return expr(f"coalesce(double({expression}), 0D)")


def _premium_table(spark: SparkSession, path: str, name: str) -> Table:
    return Table(
        spark,
        f"{path}/{name}",
        build_schema(**dict.fromkeys(PREMIUM_KEYS[name], TEXT), **{name: DOUBLE}),
    )
