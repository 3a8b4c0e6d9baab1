"""Store token ids in a Parquet list column, laid out for predicate pushdown and column pruning.

Documents are sorted by id across shards. Each row stores its token range within its shard, so row group statistics
and the page index can locate a document or token offset without decoding unrelated ids. A small manifest, written
last, records each shard's offset in the global token stream.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from listingworks.llm import ragged
from listingworks.llm.runtime import map_partitions, sanitised_text
from listingworks.llm.tokenizing import encode_texts, share_tokenizer
from listingworks.operators.joins import broadcast_if_small
from listingworks.parallel import shuffle_partitions

TOKEN_COLUMNS = "shard_start long, shard_end long, ids array<int>"


@dataclass(frozen=True)
class WriteOptions:
    """Parquet write options. Use dictionary encoding for typical text and delta encoding for steadily increasing ids."""

    encoding: str = "dictionary"
    compression: str = "zstd"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options. Version 2 pages use delta encoding when there is no dictionary."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"Unknown encoding {self.encoding!r}; use 'dictionary' or 'delta'."
            )
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 * 2**20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenStore:
    """A tokenised corpus stored in a single directory."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs_df: DataFrame,
        end_id: int,
        tokenizer_path: str | None = None,
        metadata: Sequence[str] = (),
        layout: WriteOptions = WriteOptions(),
        shards: int | None = None,
    ) -> None:
        """Tokenise each text in full, append ``end_id`` and write the ids. The path must not already contain a store.

        The ``metadata`` columns are stored in a struct of that name. Null or empty text encodes to just ``end_id``.
        All rows are written: rows that share an id are adjacent in a deterministic order, and null ids sort last.
        Empty input produces an empty store. ``shards`` defaults to the session's shuffle partition count.
        """
        metadata_cols = [struct(*metadata).alias("metadata")] if metadata else []
        sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
        # Sort before tokenising, because the text is smaller than its token ids.
        sorted_df = (
            docs_df.select("doc_id", *metadata_cols, sanitised_text().alias("text"))
            .repartitionByRange(shards or shuffle_partitions(self.spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn("shard", spark_partition_id())
        )
        encode = partial(
            _encode_shard, share_tokenizer(self.spark, tokenizer_path), end_id
        )
        tokens_df = map_partitions(
            sorted_df,
            encode,
            f"{sorted_df.drop('text').schema.toDDL()}, {TOKEN_COLUMNS}",
        )
        tokens_df.write.options(**layout.writer_options()).parquet(
            f"{self.path}/tokens"
        )

        shard_sizes_df = (
            self._tokens()
            .groupBy("shard")
            .agg(F.max("shard_end").alias("shard_tokens"))
        )
        shard_base = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
            "shard_tokens"
        )
        shard_sizes_df.withColumn("shard_base", shard_base).write.parquet(
            f"{self.path}/manifest"
        )

    def read(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``start`` (global offset), ``n_tokens``, ``ids`` and any ``metadata``.

        Filtering on ``doc_id`` skips row groups and pages. No token data is read unless ``ids`` is selected.
        """
        return self._located(self._tokens())

    def read_range(self, start: int, end: int) -> DataFrame:
        """Return the rows of ``read`` that overlap the global token range ``[start, end)``, sliced to that range."""
        shard_base = col("shard_base")
        overlapping_df = self._manifest().filter(
            (shard_base < end) & (shard_base + col("shard_tokens") > start)
        )
        shard_info = struct("shard", "shard_base")
        first, last = overlapping_df.agg(F.min(shard_info), F.max(shard_info)).first()
        if first is None or start >= end:
            return self.read().limit(0)
        shard = col("shard")
        tokens_df = self._tokens().filter(
            shard.between(first.shard, last.shard)
            & ((shard > first.shard) | (col("shard_end") > start - first.shard_base))
            & ((shard < last.shard) | (col("shard_start") < end - last.shard_base))
        )
        return _slice_token_range(self._located(tokens_df), lit(start), lit(end))

    def _located(self, tokens_df: DataFrame) -> DataFrame:
        return tokens_df.join(broadcast_if_small(self._manifest()), "shard").select(
            "doc_id",
            (col("shard_base") + col("shard_start")).alias("start"),
            (col("shard_end") - col("shard_start")).alias("n_tokens"),
            *(name for name in ("ids", "metadata") if name in tokens_df.columns),
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/tokens")

    def _manifest(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/manifest")


def _encode_shard(
    tokenizer_name: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    token_offset = 0
    for batch in batches:
        ids = encode_texts(tokenizer_name, end_id, batch["text"])
        bounds = token_offset + ragged.sizes_to_bounds(ragged.list_sizes(ids))
        token_offset = bounds[-1]
        passthrough_cols = {
            name: batch[name] for name in batch.schema.names if name != "text"
        }
        yield pa.table(
            {
                **passthrough_cols,
                "shard_start": bounds[:-1],
                "shard_end": bounds[1:],
                "ids": ids,
            }
        )


def _slice_token_range(docs_df: DataFrame, start: Column, end: Column) -> DataFrame:
    slice_start = greatest("start", start)
    slice_length = least(col("start") + col("n_tokens"), end) - slice_start
    ids = F.slice(
        "ids", (slice_start - col("start") + 1).cast("int"), slice_length.cast("int")
    )
    return docs_df.withColumns(
        {"start": slice_start, "n_tokens": slice_length, "ids": ids}
    )
