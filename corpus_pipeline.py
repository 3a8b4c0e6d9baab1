"""Pipeline that filters, deduplicates, redacts and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. ``sf_dir`` contains ``documents.parquet`` and ``labels.parquet``.

Null and empty texts are scored like any other; if they pass, they stay unchanged and are packed as just the end token.
Texts are never truncated. Deduplication keeps the smallest id, and rows with the same id or a null id are never
deduplicated against each other. Other columns may have any name and contain nulls. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from listingworks.llm.jaccard_join import drop_near_duplicates
from listingworks.llm.line_dedup import remove_repeated_lines
from listingworks.llm.packing import pack_documents
from listingworks.llm.queries import (
    QUALITY_THRESHOLD,
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    fit_quality_model,
    read_documents,
)
from listingworks.llm.runtime import save_table
from listingworks.llm.secret_scan import SecretLedger, redact
from listingworks.scratch import new_workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labelled examples, keep all documents."""
    scored_df = fit_quality_model(spark, docs, sf_dir).score(_pack_columns(docs))
    return _unpack_columns(scored_df.filter(col("score") >= QUALITY_THRESHOLD))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first, and drop documents that lose every line. Blank documents are kept."""
    deduped_df = remove_repeated_lines(_pack_columns(docs))
    return _update_char_count(
        _unpack_columns(
            deduped_df.filter(
                (col("n_removed") == 0) | (col("n_removed") < col("n_lines"))
            )
        )
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Rows with no words or no id are kept."""
    return _unpack_columns(drop_near_duplicates(_pack_columns(docs)))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a redaction marker. No rows are dropped."""
    return _update_char_count(
        _unpack_columns(
            redact(SecretLedger(spark, new_workspace(spark)).scan(_pack_columns(docs)))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    return pack_documents(docs, SEQUENCE_TOKENS, SEQUENCE_END_ID)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", keep_one_per_group),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each result as Parquet to the shared workspace and reading it back."""
    docs = read_documents(spark, sf_dir)
    workspace = new_workspace(spark)
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{workspace}/{name}")
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with columns that an operator adds."""
    return docs.select(
        "doc_id",
        "text",
        struct("*").withField("text", lit(None).cast("string")).alias("row"),
    )


def _unpack_columns(docs: DataFrame) -> DataFrame:
    """Restore the original columns from the ``row`` struct, keeping the current ``text``."""
    return docs.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` for non-null texts, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
