"""Column expressions for city and district names."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from listingworks.config import NOT_FOUND, OTHER_DISTRICT, UNKNOWN_DISTRICT

PLACEHOLDERS = ("", NOT_FOUND, UNKNOWN_DISTRICT, OTHER_DISTRICT)


def district_or_unknown() -> Column:
    """Fill null ``district`` values with ``UNKNOWN_DISTRICT``, since the warehouse column is never null."""
    return coalesce("district", lit(UNKNOWN_DISTRICT)).alias("district")


def has_known_location() -> Column:
    """Check whether ``city`` and ``district`` both contain non-placeholder values."""
    return ~col("city").isin(*PLACEHOLDERS) & ~col("district").isin(*PLACEHOLDERS)


def normalise_place_name(name: Column) -> Column:
    """Lowercase a name, strip accents and trim spaces. Uses a UDF because Spark lacks Unicode decomposition."""

    def normalise(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text.lower())
        return "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        ).strip(" ")

    @arrow_udf("string")
    def normalise_udf(names: pa.Array) -> pa.Array:
        return pa.array(
            [text and normalise(text) for text in names.to_pylist()], pa.string()
        )

    return normalise_udf(name)
