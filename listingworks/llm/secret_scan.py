"""Incrementally scan every version of every file for credentials, without rescanning identical content.

Blobs are content-addressed by SHA-256. An append-only ledger records which rule versions have scanned each blob,
along with the findings. A run scans only the pairs missing from the ledger, so matching cost scales with new content
and changed rules, not with history length or duplicate count. Every input version is still read and hashed.
"""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    first,
    flatten,
    inline,
    lit,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from listingworks.llm.runtime import (
    join_results,
    map_batches,
    make_arrow_udf,
    save_table,
    sanitised_text,
)
from listingworks.scratch import materialize_with_metric
from listingworks.sources.tables import Table

MAX_BROADCAST_BLOBS = 2**21

LEDGER_SCHEMA = (
    "blob binary, rule_versions array<string>, "
    "findings array<struct<rule_version: string, kind: string, start: int, end: int>>"
)
FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. The pattern must be valid in both Python's ``re`` and RE2; character classes are ASCII.

    Matching is leftmost and non-overlapping. Matches whose ``group`` is shorter than ``min_length`` are then dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @cached_property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        definition = f"{self.group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end offsets of each match, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Well-known formats: PEM private keys, JSON web tokens, vendor tokens with a fixed prefix, and passwords in URLs.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN[A-Z ]{1,20}PRIVATE KEY-----(?:[^-]*-----END[A-Z ]+-----|(?:\s+[\w+/=]{40,})*)",
    ),
    Rule(
        "web_token", r"eyJ[A-Za-z0-9_-]{8,1000}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*"
    ),
    Rule("vendor_token", r"(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"),
    Rule("url_password", r"://[^\s:/@]{1,100}:[^\s/@]{3,100}@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class SecretLedger:
    """A ledger of completed scans, stored in a Parquet directory. Concurrent writers are not supported.

    ``versions_df`` is any DataFrame with a ``text`` column; other columns, such as a path and a commit, are
    unconstrained. Null text is treated as the empty blob, and texts are scanned in full regardless of length.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        self.table = Table(spark, path, StructType.fromDDL(LEDGER_SCHEMA))
        self.rules = tuple(dict.fromkeys(rules))
        self._current = lit([rule.version for rule in self.rules]).cast("array<string>")

    def scan(self, versions_df: DataFrame) -> DataFrame:
        """Update the ledger and return its ``report``."""
        self.update(versions_df)
        return self.report(versions_df)

    def update(
        self, versions_df: DataFrame, max_broadcast_blobs: int = MAX_BROADCAST_BLOBS
    ) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count.

        Results are appended in a single commit, so a failed run writes nothing and is safe to retry. If at most
        ``max_broadcast_blobs`` blobs are pending, only their texts are shuffled. This affects performance only.
        """
        candidates_df = self._narrowed(
            _with_content_hash(versions_df.select("text")), max_broadcast_blobs
        )
        pending_df = self._due(
            candidates_df.groupBy("blob").agg(first(sanitised_text()).alias("text"))
        )
        scanned_df = map_batches(
            pending_df, partial(_scan_blobs, self.rules), LEDGER_SCHEMA
        )
        observation = Observation()
        self.table.append(
            scanned_df.observe(observation, F.sum(size("rule_versions")).alias("count"))
        )
        return observation.get["count"] or 0

    def report(self, versions_df: DataFrame) -> DataFrame:
        """Add each row's ``blob`` hash and the ``findings`` recorded for it under the current rules.

        Findings have a ``kind``, a ``start`` and an exclusive ``end`` in code points. They are sorted by start, then
        by rule order. Rows without findings get an empty array. All input rows are preserved, including duplicates.
        """
        findings_df = self.table.read().select("blob", inline("findings"))
        ranked_df = findings_df.withColumn(
            "rule", array_position(self._current, col("rule_version"))
        ).filter("rule > 0")
        sorted_spans = array_sort(collect_set(struct("start", "rule", "end", "kind")))
        findings = transform(
            sorted_spans, lambda span: struct(span.kind, span.start, span.end)
        ).cast(FINDINGS_SCHEMA)
        # Materialise first: AQE can split a skewed blob key only in a join between plain tables.
        blob_findings_df = save_table(
            ranked_df.groupBy("blob").agg(findings.alias("findings"))
        )
        joined_df = join_results(
            _with_content_hash(versions_df), blob_findings_df, "blob"
        )
        return joined_df.withColumn(
            "findings", coalesce("findings", array().cast(FINDINGS_SCHEMA))
        )

    def _due(self, blobs_df: DataFrame) -> DataFrame:
        """Filter distinct blobs to those not yet scanned by every current rule, adding the missing versions as ``due``."""
        scanned_df = (
            self.table.read()
            .groupBy("blob")
            .agg(flatten(collect_list("rule_versions")).alias("seen"))
        )
        pending = coalesce(array_except(self._current, "seen"), self._current)
        return (
            blobs_df.join(scanned_df, "blob", "left")
            .select(*blobs_df.columns, pending.alias("due"))
            .filter(size("due") > 0)
        )

    def _narrowed(self, hashed_df: DataFrame, max_broadcast_blobs: int) -> DataFrame:
        """Prefilter to a superset of the rows with pending blobs, shuffling only the content hashes."""
        if not self.table.read().inputFiles():
            return hashed_df
        keys_df = self._due(hashed_df.select("blob").distinct()).select(
            xxhash64("blob").alias("key")
        )
        keys_df, num_pending = materialize_with_metric(keys_df, count("*"))
        if num_pending > max_broadcast_blobs:
            return hashed_df
        return hashed_df.join(
            broadcast(keys_df), xxhash64("blob") == col("key"), "left_semi"
        )


def redact(scanned_df: DataFrame, marker: str = "[REDACTED]") -> DataFrame:
    """Replace the ``findings`` spans in ``text`` with ``marker``, merging overlapping spans. Null text stays null."""
    redact_udf = make_arrow_udf(
        scanned_df.sparkSession, partial(_redact_texts, marker), "string"
    )
    text_to_redact = when(size("findings") > 0, sanitised_text())
    return scanned_df.withColumn(
        "text", coalesce(redact_udf(text_to_redact, "findings"), "text")
    )


def _with_content_hash(versions_df: DataFrame) -> DataFrame:
    return versions_df.withColumn("blob", unhex(sha2(coalesce("text", lit("")), 256)))


def _scan_blobs(rules: Sequence[Rule], batch: pa.RecordBatch) -> pa.Table:
    """Run each blob's pending rules, prefiltering with RE2 so only matching texts are converted to Python strings."""
    findings = [[] for _ in range(len(batch))]
    rows = pc.list_parent_indices(batch["due"])
    pending_versions = batch["due"].flatten()
    for rule in rules:
        pending_rows = rows.filter(pc.equal(pending_versions, rule.version))
        for row in np.asarray(
            pending_rows.filter(
                pc.match_substring_regex(batch["text"].take(pending_rows), rule.pattern)
            )
        ):
            findings[row] += [
                {
                    "rule_version": rule.version,
                    "kind": rule.kind,
                    "start": start,
                    "end": end,
                }
                for start, end in rule.spans(batch["text"][row].as_py())
            ]
    return pa.table(
        {"blob": batch["blob"], "rule_versions": batch["due"], "findings": findings}
    )


def _redact_texts(marker: str, texts: pa.Array, findings: pa.ListArray) -> pa.Array:
    def redact_spans(text, spans):
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], marker]
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    pairs = zip(texts.to_pylist(), findings.to_pylist())
    return pa.array(
        [text and redact_spans(text, spans) for text, spans in pairs], pa.string()
    )
