"""Fuzzy matching of misspelt and differently cased city names to their canonical spelling."""

from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    monotonically_increasing_id,
)

from listingworks.config import NOT_FOUND
from listingworks.functions.places import normalise_place_name
from listingworks.operators.graphs import resolve_pointer_chains
from listingworks.scratch import pin


def canonical_spellings(clean: DataFrame) -> DataFrame:
    """Return each city spelling with its listing count and canonical spelling (``usual_city``).

    Each spelling points to the most frequent one within edit distance 1 after normalisation. The canonical spelling
    is the root of that pointer chain.
    """
    spellings = pin(
        clean.filter(~col("city").isin("", NOT_FOUND))
        .groupBy("city")
        .agg(count("*").alias("listings"))
        .orderBy(desc("listings"), "city")
        .withColumns(
            {
                "node": monotonically_increasing_id(),
                "plain": normalise_place_name(col("city")),
            }
        )
    )
    patterns = _wildcard_patterns(spellings)
    most_frequent = patterns.groupBy("pattern").agg(F.min("node").alias("favourite"))
    pointers = (
        patterns.join(most_frequent, "pattern")
        .groupBy("node")
        .agg(F.min("favourite").alias("target"))
    )
    canonical = spellings.select(
        col("node").alias("target"), col("city").alias("usual_city")
    )
    resolved = spellings.join(resolve_pointer_chains(pointers), "node")
    return resolved.join(canonical, "target").select("city", "listings", "usual_city")


def _wildcard_patterns(spellings: DataFrame) -> DataFrame:
    """Generate patterns for each normalised name by inserting or substituting a wildcard at every position.

    Two names are within edit distance 1 if and only if they share a pattern. All names sharing a pattern match each
    other, so an aggregation finds the most frequent one without pairwise comparisons. Each pattern is encoded as
    rolling hashes of the prefix and suffix around the wildcard, so generation is linear in the length of the name.
    """

    def update_digest(digest: bytes, character: str) -> bytes:
        return blake2b(digest + character.encode(), digest_size=16).digest()

    def build_patterns(name: str) -> list[bytes]:
        prefixes, suffixes = (
            list(accumulate(text, update_digest, initial=bytes(16)))
            for text in (name, name[::-1])
        )
        return [
            prefix + suffix
            for skip in (0, 1)
            for prefix, suffix in zip(prefixes, suffixes[::-1][skip:])
        ]

    @arrow_udf("array<binary>")
    def build_patterns_udf(names: pa.Array) -> pa.Array:
        return pa.array(map(build_patterns, names.to_pylist()), pa.list_(pa.binary()))

    return spellings.select(
        "node", explode(build_patterns_udf("plain")).alias("pattern")
    )
