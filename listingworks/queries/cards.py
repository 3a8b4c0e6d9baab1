"""Queries that extract raw fields from listing cards."""

from pyspark.sql import DataFrame, SparkSession

from listingworks.operators import extraction
from listingworks.sources.inputs import Inputs


def extract_listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 13 raw fields from each readable card that links to a listing."""
    cards = extraction.listing_cards(
        Inputs(spark, data_dir).text_table("listing_cards")
    )
    return extraction.extract_records(cards, keep=["card_id"])


def extract_title_and_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the line count, short title and date text from each readable card."""
    cards = extraction.with_title_and_date(_readable_cards(spark, data_dir))
    return cards.select("card_id", "line_count", "title", "date_posted")


def extract_price_and_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the price, surface area, bedrooms, bathrooms and floor from each readable card as strings."""
    cards = extraction.with_price_and_specs(_readable_cards(spark, data_dir))
    return cards.select("card_id", "price", "surface", "rooms", "bathrooms", "floor")


def extract_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the city and district from each readable card."""
    return extraction.with_location(_readable_cards(spark, data_dir)).select(
        "card_id", "city", "district"
    )


def _readable_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.readable_cards(
        Inputs(spark, data_dir).text_table("listing_cards")
    )
