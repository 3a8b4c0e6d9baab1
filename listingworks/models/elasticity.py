"""Estimate the elasticity of price with respect to surface area in each market."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, regr_intercept, regr_r2, regr_slope

from listingworks.operators.market import CITY_MARKET_KEYS


def surface_elasticity(clean_df: DataFrame, min_listings: int = 10) -> DataFrame:
    """Fit a least-squares regression of log price on log surface area for each city and category.

    An ``elasticity`` below 1 means that larger properties are cheaper per square metre. The fit uses built-in aggregates,
    so a market's listings are never shuffled to a single task. Markets with constant price or surface area are excluded.
    """
    log_price = log("price_dh")
    log_surface = log("surface_m2")
    has_variance = (F.min("price_dh") < F.max("price_dh")) & (
        F.min("surface_m2") < F.max("surface_m2")
    )
    return (
        clean_df.filter((col("price_dh") > 0) & (col("surface_m2") > 0))
        .groupBy(*CITY_MARKET_KEYS)
        .agg(
            count("*").alias("listings"),
            regr_intercept(log_price, log_surface).alias("intercept"),
            regr_slope(log_price, log_surface).alias("elasticity"),
            regr_r2(log_price, log_surface).alias("r2"),
            has_variance.alias("both_vary"),
        )
        .filter((col("listings") >= min_listings) & col("both_vary"))
        .drop("both_vary")
    )
