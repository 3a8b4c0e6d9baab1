"""Build the star schema and the flat feature table as projections of the clean table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, month, struct, year

from listingworks.functions.dates import date_key, month_name
from listingworks.functions.places import district_or_unknown
from listingworks.schemas import FACTS, FEATURES

LOCATION_KEY = ["city", "district"]
DATE_KEY = ["date_key"]
CATEGORY_KEY = ["category_name"]


def build_facts(clean: DataFrame) -> DataFrame:
    """Return one fact row per clean listing."""
    key_columns = {
        "date_key": date_key(col("announcement_date")),
        "district": district_or_unknown(),
    }
    return clean.withColumns(key_columns).select(*FACTS.names)


def build_features(clean: DataFrame) -> DataFrame:
    """Return one feature row per clean listing, without encoding, scaling or imputation."""
    return clean.withColumn("district", district_or_unknown()).select(*FEATURES.names)


def dimension_values(clean: DataFrame) -> DataFrame:
    """Return distinct locations, dates and categories in one scan, usable as ``clean`` in the dimension builders."""
    grouping_sets = [LOCATION_KEY, ["announcement_date"], ["category"]]
    return clean.groupingSets(
        grouping_sets, *(column for columns in grouping_sets for column in columns)
    ).count()


def build_location_dimension(clean: DataFrame) -> DataFrame:
    """Return the distinct locations. Listings with a null city are excluded, so their fact rows become orphans."""
    return (
        clean.filter(col("city").isNotNull())
        .select("city", district_or_unknown())
        .distinct()
    )


def build_date_dimension(clean: DataFrame) -> DataFrame:
    """Return the distinct announcement dates with their calendar attributes. Gaps are not filled."""
    date_col = col("announcement_date")
    return (
        clean.select(date_col)
        .dropna()
        .distinct()
        .select(
            date_key(date_col).alias("date_key"),
            date_col.alias("full_date"),
            year(date_col).alias("year"),
            month(date_col).alias("month"),
            month_name(date_col).alias("month_name"),
        )
    )


def build_category_dimension(clean: DataFrame) -> DataFrame:
    """Return the distinct non-null categories."""
    return clean.select(col("category").alias("category_name")).dropna().distinct()


def with_presence(
    df: DataFrame, lookup: DataFrame, keys: list[str], flag_name: str
) -> DataFrame:
    """Flag whether each row's key exists in ``lookup``. Duplicate lookup keys do not duplicate rows."""
    lookup_keys = _distinct_for_join(lookup.select(*keys)).withColumn(
        flag_name, lit(True)
    )
    return df.join(lookup_keys, keys, "left").select(
        *df.columns, col(flag_name).isNotNull().alias(flag_name)
    )


def join_dimensions(
    facts: DataFrame, locations: DataFrame, dates: DataFrame, categories: DataFrame
) -> DataFrame:
    """Left-join the dimensions to add ``full_date``, ``month_name``, ``location_found`` and ``category_found``."""
    with_dates = facts.join(_distinct_for_join(dates), DATE_KEY, "left").select(
        *facts.columns, "full_date", "month_name"
    )
    with_location_flag = with_presence(
        with_dates, locations, LOCATION_KEY, "location_found"
    )
    return with_presence(
        with_location_flag, categories.toDF("category"), ["category"], "category_found"
    )


def _distinct_for_join(df: DataFrame) -> DataFrame:
    """Deduplicate on a struct, since Spark cannot split a skewed key in a join that reuses an aggregate's shuffle."""
    return df.select(struct("*").alias("row")).distinct().select("row.*")
