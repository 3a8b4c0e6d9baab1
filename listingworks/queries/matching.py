"""Entity resolution queries for reposted listings and city name variants."""

from pyspark.sql import DataFrame, SparkSession

from listingworks.operators import reposts
from listingworks.operators.spellings import canonical_spellings
from listingworks.sources.inputs import Inputs


def repost_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of listings for the same property with similar posting dates and prices."""
    return reposts.repost_pairs(Inputs(spark, data_dir).table("stored_listings"))


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing a property ID based on its connected component of repost pairs."""
    return reposts.repost_clusters(Inputs(spark, data_dir).table("stored_listings"))


def unify_place_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city name variant to its canonical spelling."""
    return canonical_spellings(Inputs(spark, data_dir).table("stored_listings"))
