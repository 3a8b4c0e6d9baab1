"""Predefined queries for the corpus operators, each with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. Where an operator returns
texts or token ids, its query returns their digests, so that two runs can be compared row by row.
"""

import hashlib
import zlib
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
)

from listingworks.llm import ragged
from listingworks.llm.bpe import BpeCodec
from listingworks.llm.exact_dedup import group_equal_texts
from listingworks.llm.impact_search import ImpactIndex, quantise
from listingworks.llm.jaccard_join import near_duplicate_groups
from listingworks.llm.line_dedup import remove_repeated_lines
from listingworks.llm.packing import pack_documents
from listingworks.llm.quality import QualityModel, is_held_out
from listingworks.llm.runtime import make_arrow_udf
from listingworks.llm.secret_scan import BASE_RULES, SecretLedger
from listingworks.llm.substring_dedup import remove_repeated_passages
from listingworks.llm.token_store import TokenStore
from listingworks.llm.words import normalise_whitespace
from listingworks.scratch import new_workspace
from listingworks.sources.inputs import repartition_if_small

QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2
QUERY_ID_STEP = 50


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full corpus, repartitioning small inputs to use all cores."""
    path = f"{data_dir}/documents.parquet"
    return repartition_if_small(spark.read.parquet(path), path)


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit a quality classifier on the labelled documents, excluding the holdout set."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return QualityModel.fit(docs, labels.filter(~is_held_out(col("doc_id"))))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word windows, and hash the remaining words."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir), window=20)
    text = normalise_whitespace(coalesce("text", lit("")))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(text, 256).alias("kept_sha256"),
        "removed_spans",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan with a new ledger and return, per document, counts and a digest of base-rule findings, plus all spans."""
    scanned = SecretLedger(spark, new_workspace(spark)).scan(
        read_documents(spark, data_dir)
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files with end-of-document id 0, and read back each document's offset and checksum."""
    store = TokenStore(spark, new_workspace(spark))
    store.write(read_documents(spark, data_dir), end_id=0)
    return store.read().select("doc_id", "start", "n_tokens", _ids_crc32(spark))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    codec = BpeCodec.for_corpus(docs)
    return codec.decode(codec.encode(docs)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        make_arrow_udf(spark, partial(_digest_ids, _sha256), "string")("ids").alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical texts, ignoring ASCII case, and mark the document with the largest id as the one to keep."""
    return group_equal_texts(read_documents(spark, data_dir), keep="largest")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences, and return each piece's position and checksum."""
    pieces = pack_documents(
        read_documents(spark, data_dir), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", _ids_crc32(spark), "sequence_id", "offset"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that match an earlier line exactly or within three edits."""
    deduplicated = remove_repeated_lines(read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "near_matches", "text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity of at least 0.75 on five-word shingles."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, with vectors quantised to 1/256."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 256).alias("vector")
    )
    return ImpactIndex.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), k=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_documents(spark, data_dir)
    scored = fit_quality_model(spark, docs, data_dir).score(docs)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), "score", predicted
    )


def _ids_crc32(spark: SparkSession) -> Column:
    return make_arrow_udf(spark, partial(_digest_ids, zlib.crc32), "long")("ids").alias(
        "ids_crc32"
    )


def _sha256(content: np.ndarray) -> str:
    return hashlib.sha256(content).hexdigest()


def _digest_ids(
    digest: Callable[[np.ndarray], int | str], ids: pa.ListArray
) -> pa.Array:
    """Hash each list of token ids, encoded as little-endian unsigned 32-bit integers."""
    values = ragged.flatten(ids).astype("<u4")
    return pa.array(
        [
            digest(values[start:end])
            for start, end in pairwise(ragged.sizes_to_bounds(ragged.list_sizes(ids)))
        ]
    )
