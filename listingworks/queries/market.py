"""Queries for market reporting and listing valuation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from listingworks.config import DEFAULT_RUN_TIME
from listingworks.operators import market, sketches, valuation
from listingworks.operators.warehouse import build_facts
from listingworks.queries.cleaning import incoming_listings
from listingworks.sources.inputs import Inputs


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count and mean price per square metre by city and district, largest markets first."""
    return market.market_summary(_read_clean(spark, data_dir))


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts and mean price per square metre by city and category, with month-over-month change."""
    return market.monthly_trend(_read_clean(spark, data_dir))


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up market totals by city, district and category, including the grand total."""
    return market.market_rollup(build_facts(_read_clean(spark, data_dir)))


def district_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact p10, p50 and p90 price per square metre by district and category."""
    return market.district_percentiles(_read_clean(spark, data_dir))


def approx_monthly_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentile of price per square metre, by month and overall."""
    return sketches.monthly_medians(_read_clean(spark, data_dir))


def top_districts_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three districts by mean price per square metre for each city and category."""
    return market.top_districts_by_unit_price(_read_clean(spark, data_dir))


def price_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share and cumulative share of listings in each price band, by city and category."""
    return market.price_bands(_read_clean(spark, data_dir))


def rolling_city_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day rolling listing count and mean price per square metre by city and category."""
    return market.rolling_prices(_read_clean(spark, data_dir))


def underpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings below 75% of their local median price per square metre (bargains or likely typos)."""
    return valuation.underpriced(_read_clean(spark, data_dir))


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's five nearest neighbours by surface area within its district and category."""
    return valuation.comparables(_read_clean(spark, data_dir))


def new_listings_against_market(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compare each newly cleaned listing with its local market over the 90 days before it was posted."""
    inputs = Inputs(spark, data_dir)
    return valuation.against_recent_market(
        incoming_listings(inputs, run_time), inputs.table("stored_listings")
    )


def _read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("stored_listings")
