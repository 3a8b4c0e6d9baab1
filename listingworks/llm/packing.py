"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Pieces that fill a whole sequence skip bin packing. The rest are distributed round-robin into groups of bounded size
with similar length distributions, and tasks pack each group by bin completion using only the lengths.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
)

from listingworks.llm import ragged
from listingworks.llm.bin_completion import pack
from listingworks.llm.runtime import (
    map_batches,
    map_groups,
    make_arrow_udf,
    save_table,
    sanitised_text,
)
from listingworks.llm.tokenizing import encode_texts, share_tokenizer

# Token ids stay serialised as binary until placement, so Spark copies them in bulk instead of element by element.
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACEMENTS_SCHEMA = "piece_id long, sequence_id long, offset long"
TOKEN_ID_DTYPE = np.dtype("<i4")


def pack_documents(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_path: str | None = None,
    group_size: int = 2**14,
    max_steps: int = 3_000_000,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and pack the pieces into the fewest sequences the search finds.

    Documents longer than ``capacity`` are split into full-length pieces, except that the first may be shorter. Returns
    one row per piece: ``doc_id``, ``piece``, ``start`` within the document, ``length``, ``ids``, ``sequence_id`` and
    ``offset`` within the sequence. ``max_steps`` limits the search in each group; all pieces are packed regardless.

    Other columns are ignored. Null and empty texts encode to just ``end_id``. Rows with null or duplicate ids are
    packed too, and pieces of equal length are placed in row order. Empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    split_batch = partial(
        _tokenize_and_split,
        share_tokenizer(docs.sparkSession, tokenizer_path),
        end_id,
        capacity,
    )
    pieces = map_batches(
        docs.select("doc_id", sanitised_text().alias("text")),
        split_batch,
        PIECES_SCHEMA,
    )
    # Materialise so that texts are tokenized only once and piece ids stay stable across task retries.
    pieces = save_table(pieces.withColumn("piece_id", monotonically_increasing_id()))

    full_pieces = pieces.filter(col("length") == capacity)
    short_pieces = pieces.filter(col("length") < capacity)
    num_groups = short_pieces.count() // group_size + 1
    group_id = pmod(
        monotonically_increasing_id() + F.hash(spark_partition_id()), lit(num_groups)
    )
    grouped = (
        short_pieces.select("piece_id", "length")
        .sortWithinPartitions("length", "piece_id")
        .withColumn("group", group_id)
    )
    place_batch = partial(_place_groups, capacity, max_steps)
    placements = map_groups(
        grouped,
        "group",
        place_batch,
        PLACEMENTS_SCHEMA,
        ["length", "piece_id"],
        num_groups,
    )
    full_sequences = full_pieces.withColumns(
        {"sequence_id": col("piece_id"), "offset": lit(0)}
    )
    packed = (
        short_pieces.join(placements, "piece_id")
        .unionByName(full_sequences)
        .drop("piece_id")
    )
    return packed.withColumn(
        "ids",
        make_arrow_udf(docs.sparkSession, _deserialise_token_ids, "array<int>")("ids"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``offsets`` for attention masking."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        flatten(parts["ids"]).alias("ids"),
        parts["doc_id"].alias("doc_ids"),
        parts["offset"].alias("offsets"),
    )


def _tokenize_and_split(
    tokenizer_name: str, end_id: int, capacity: int, batch: pa.RecordBatch
) -> pa.Table:
    ids = encode_texts(tokenizer_name, end_id, batch["text"])
    token_counts = ragged.list_sizes(ids)
    piece_counts = -(-token_counts // capacity)
    rows = ragged.parent_indices(piece_counts)
    piece_indices = ragged.ranges(np.zeros_like(piece_counts), piece_counts)
    ends = token_counts[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
    lengths = np.minimum(ends, capacity)
    return pa.table(
        {
            "doc_id": batch["doc_id"].take(rows),
            "piece": piece_indices,
            "start": ends - lengths,
            "length": lengths,
            "ids": ragged.as_binary(
                ragged.flatten(ids).astype(TOKEN_ID_DTYPE),
                TOKEN_ID_DTYPE.itemsize * ragged.sizes_to_bounds(lengths),
            ),
        }
    )


def _deserialise_token_ids(ids: pa.Array) -> pa.ListArray:
    data, bounds = ragged.from_binary(ids)
    return ragged.as_lists(data.view(TOKEN_ID_DTYPE), bounds // TOKEN_ID_DTYPE.itemsize)


def _place_groups(capacity: int, max_steps: int, pieces: pa.RecordBatch) -> pa.Table:
    group_ranges = pairwise(ragged.run_bounds(pieces["group"]))
    return pa.concat_tables(
        _place_group(capacity, max_steps, pieces[start:end])
        for start, end in group_ranges
    )


def _place_group(capacity: int, max_steps: int, pieces: pa.RecordBatch) -> pa.Table:
    """Assign pieces, sorted by length, to the slots of a packing plan. Each sequence uses its first piece's id."""
    lengths, counts = np.unique(pieces["length"], return_counts=True)
    plan = pack(dict(zip(lengths.tolist(), counts.tolist())), capacity, max_steps).plan
    slot_lengths = np.concatenate(
        [np.tile(pattern, repeats) for pattern, repeats in plan]
    )
    sizes = np.repeat(
        [len(pattern) for pattern, _ in plan], [repeats for _, repeats in plan]
    )
    piece_ids = np.empty(len(slot_lengths), np.int64)
    piece_ids[np.argsort(slot_lengths, kind="stable")] = pieces["piece_id"]
    first_slot = np.repeat(ragged.sizes_to_bounds(sizes)[:-1], sizes)
    starts = ragged.sizes_to_bounds(slot_lengths)[:-1]
    return pa.table(
        {
            "piece_id": piece_ids,
            "sequence_id": piece_ids[first_slot],
            "offset": starts - starts[first_slot],
        }
    )
