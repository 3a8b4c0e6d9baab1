"""Sort-based exact text deduplication using only Spark's built-in functions.

This is a sample sort: normalised texts are range-partitioned on sampled splitters, each partition is sorted externally,
and every text is compared in full with the previous one. Digests are used for partitioning, never to test equality.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc_nulls_last,
    first,
    lag,
    last,
    lit,
    lower,
    lpad,
    row_number,
    rpad,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from listingworks.llm.runtime import save_table
from listingworks.parallel import shuffle_partitions

SAMPLES_PER_RANGE = 64
MAX_SAMPLES = 1_000_000
PREFIX_BYTES = 16
HASH_BYTES = 8
KEY_BYTES = PREFIX_BYTES + 2 * HASH_BYTES


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def group_equal_texts(
    docs: DataFrame,
    keep: str = "smallest",
    normalise: Callable[[Column], Column] = lower_ascii,
    ranges: int | None = None,
) -> DataFrame:
    """Group rows by normalised text and mark the one with the ``"smallest"`` or ``"largest"`` id as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's
    ``text_sha256``. Other columns are ignored. Null text is treated as empty, and texts are never truncated.
    Exactly one row per group is kept, even if rows are identical. Null ids sort last. Empty input produces empty
    output. ``ranges`` is the number of range partitions and defaults to the session's shuffle partition count.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(
            f"Unknown choice {keep!r}; keep the 'smallest' or the 'largest' id."
        )
    sort_order = asc_nulls_last if keep == "smallest" else desc_nulls_last
    ranges = ranges or shuffle_partitions(docs.sparkSession)
    splitters = _sample_splitters(docs, normalise, ranges)
    runs = save_table(
        _sort_into_runs(
            _normalise_and_hash(docs, normalise), splitters, sort_order("doc_id")
        )
    )

    # Merge runs of groups that span partitions. Each partition has at most two, which bounds the broadcast size.
    group_window = Window.partitionBy("seam")
    boundary_runs = runs.dropna(subset="seam").select(
        "range",
        "run",
        first("run_id")
        .over(group_window.orderBy(sort_order("run_id")))
        .alias("group_id"),
        F.sum("run_size").over(group_window).alias("group_size"),
        (
            row_number().over(group_window.orderBy(sort_order("run_id"), "range")) == 1
        ).alias("wins"),
    )
    return runs.join(broadcast(boundary_runs), ["range", "run"], "left").select(
        "doc_id",
        coalesce("group_id", "run_id").alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (col("opens") & coalesce("wins", lit(True))).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _normalise_and_hash(
    docs: DataFrame, normalise: Callable[[Column], Column]
) -> DataFrame:
    content = normalise(coalesce("text", lit(""))).cast("binary")
    return docs.select("doc_id", content.alias("content")).withColumn(
        "digest", unhex(sha2("content", 256))
    )


def _range_key(salt: Column | None = None) -> Column:
    """Build a fixed-width key: a text prefix, a digest to separate texts sharing it, and a salt to spread duplicates.

    ``repartitionByRange`` would sample whole texts as keys, and could not split a duplicate group for a window.
    """
    prefix = rpad(col("content"), PREFIX_BYTES, lit(b"\0"))
    salt = (
        unhex(lpad(F.hex(xxhash64("doc_id")), 2 * HASH_BYTES, "0"))
        if salt is None
        else salt
    )
    return concat(prefix, substring("digest", 1, HASH_BYTES), salt)


def _sample_splitters(
    docs: DataFrame, normalise: Callable[[Column], Column], ranges: int
) -> list[bytes]:
    fraction = min(
        1.0, min(SAMPLES_PER_RANGE * ranges, MAX_SAMPLES) / max(docs.count(), 1)
    )
    sample = _normalise_and_hash(
        docs.select("doc_id", "text").sample(fraction, seed=0), normalise
    )
    keys = sorted(bytes(key) for (key,) in sample.select(_range_key()).collect())
    return [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []


def _range_partition_id(key: Column, splitters: list[bytes]) -> Column:
    """Return the key's partition id (the number of splitters below it) using binary search."""
    packed_splitters = lit(b"".join(splitters))

    def advance(low: Column, step: Column) -> Column:
        splitter = substring(
            packed_splitters, (low + step - 1) * KEY_BYTES + 1, KEY_BYTES
        )
        return when(
            (low + step <= len(splitters)) & (splitter < key), low + step
        ).otherwise(low)

    steps = [2**power for power in reversed(range(max(len(splitters).bit_length(), 1)))]
    return aggregate(lit(steps), lit(0), advance)


def _sort_into_runs(
    hashed_docs: DataFrame, splitters: list[bytes], id_order: Column
) -> DataFrame:
    """Label runs of equal content in each partition. Runs that may span partitions store their content in ``seam``."""
    content_window = Window.partitionBy("range").orderBy("content", id_order)
    cumulative_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    min_partition, max_partition = (
        _range_partition_id(_range_key(lit(byte * HASH_BYTES)), splitters)
        for byte in (b"\x00", b"\xff")
    )
    flagged_docs = (
        hashed_docs.withColumn("range", _range_partition_id(_range_key(), splitters))
        .repartitionById(len(splitters) + 1, "range")
        .withColumn(
            "opens", ~lag("content").over(content_window).eqNullSafe(col("content"))
        )
        .withColumn("position", row_number().over(cumulative_window))
        .withColumn(
            "seam",
            when(col("opens") & (min_partition != max_partition), col("content")),
        )
        .drop("content")
    )
    run_start = when(
        col("opens"),
        struct(col("position").alias("run"), col("doc_id").alias("run_id")),
    )
    forward_fill_window = (
        Window.partitionBy("range")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        flagged_docs.withColumn(
            "head", last(run_start, ignorenulls=True).over(forward_fill_window)
        )
        .select("doc_id", "digest", "range", "opens", "seam", "head.*")
        .withColumn("run_size", count("*").over(Window.partitionBy("range", "run")))
    )
