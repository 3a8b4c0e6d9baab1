"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import re

import pytest

from listingworks.llm import queries
from listingworks.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    Rule,
    SecretLedger,
    redact,
)
from tests.llm.brute_force import sha256
from tests.llm.corpora import documents, sort_rows, collect_sorted_tuples
from tests.support import inject_first_attempt_failure, read_rows

ACCESS_KEY = "AKIA" + "X" * 16
HEX = "0123456789abcdef" * 2
TEXTS = [
    f"👩 é PassWord: 'hunter22' and token={HEX}",
    "password=short token=abc secret = secret=abc",
    'api_key"  =  "a.b-c_d" APIKEY:123456 passwd\t=abcdefgh ſecret=abcdefgh toKen=abcdefgh',
    f"{ACCESS_KEY} {ACCESS_KEY[:-1]} x{ACCESS_KEY}{ACCESS_KEY}y {ACCESS_KEY.lower()}",
    f"{HEX[:23]} {HEX[:24]}G{HEX.upper()} AKIA{'1' * 30}",
    "x " * 200_000 + "secret=at-the-very-end",
]


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans_by_row(scanned_df):
    scanned_rows = collect_sorted_tuples(scanned_df, "doc_id", "findings")
    return sort_rows(
        (doc_id, [tuple(span.values()) for span in spans])
        for doc_id, spans in scanned_rows
    )


def test_edge_case_rows_and_empty_tables(spark, tmp_path, rows):
    rows = rows and [*rows, *enumerate(TEXTS * 2, 100), (None, TEXTS[0])]
    scanned_df = SecretLedger(spark, str(tmp_path), BASE_RULES).scan(
        documents(spark, rows)
    )
    assert collect_spans_by_row(scanned_df) == sort_rows(
        (doc_id, reference_spans(text or "")) for doc_id, text in rows
    )


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, tmp_path):
    history = [(1, TEXTS[0]), (2, TEXTS[0]), (3, "clean")]
    ledger = SecretLedger(spark, str(tmp_path), BASE_RULES)
    assert (
        ledger.update(
            inject_first_attempt_failure(documents(spark, history).select("text"))
        )
        == 2 * 3
    )
    assert ledger.update(documents(spark, history)) == 0

    extended_df = documents(spark, [*history, (4, "clean"), (5, "beef1234")])
    assert ledger.update(extended_df) == 3
    new_rules_ledger = SecretLedger(
        spark, str(tmp_path), [*BASE_RULES[:2], Rule("hex", "[0-9a-f]{8,}")]
    )
    assert new_rules_ledger.update(extended_df) == 3
    assert dict(collect_spans_by_row(new_rules_ledger.report(extended_df)))[5] == [
        ("hex", 0, 8)
    ]
    assert dict(collect_spans_by_row(new_rules_ledger.report(extended_df)))[
        2
    ] == reference_spans(TEXTS[0])
    assert dict(collect_spans_by_row(ledger.report(extended_df)))[5] == []


def test_redaction_covers_all_formats_and_overlaps(spark, tmp_path):
    expected = {
        TEXTS[0]: "👩 é #' and #",
        "a -----BEGIN RSA PRIVATE KEY-----\nTUFERVVQ\n-----END RSA PRIVATE KEY----- b": "a # b",
        f"bearer eyJ{'X' * 9}.eyJ{'Y' * 9}.ZZZ, ghp_{'X' * 36}.": "bearer #, #.",
        "ftp://nobody:madeup@site.example/ http://site.example:80/a@b": "ftp#site.example/ http://site.example:80/a@b",
        "": "",
        None: None,
    }
    scanned_df = SecretLedger(spark, str(tmp_path), DEFAULT_RULES).scan(
        documents(spark, enumerate(expected))
    )
    assert collect_sorted_tuples(redact(scanned_df, "#"), "doc_id", "text") == list(
        enumerate(expected.values())
    )


def test_secret_findings_query_matches_reference(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        spans = reference_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (row["doc_id"], *counts, sha256(serialized_spans), serialized_spans)
        )
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(
        queries.secret_findings(spark, sample_dir), "*"
    ) == sort_rows(expected)


@pytest.mark.parametrize("max_broadcast_blobs", [0, 100])
def test_incremental_update_scans_only_new_blobs(spark, tmp_path, max_broadcast_blobs):
    history = [(doc_id, f"password = made-up-{doc_id % 20}") for doc_id in range(60)]
    extended_df = documents(
        spark,
        [
            *history,
            (60, "password = made-up-new"),
            (61, "password = made-up-new"),
            (62, None),
        ],
    )
    ledger = SecretLedger(spark, str(tmp_path))
    ledger.update(documents(spark, history))
    assert ledger.update(extended_df, max_broadcast_blobs) == 2 * len(ledger.rules)
    assert ledger.update(extended_df, max_broadcast_blobs) == 0
    report_rows = collect_sorted_tuples(
        ledger.report(extended_df), "doc_id", "findings"
    )
    assert {doc_id: len(findings) for doc_id, findings in report_rows} == dict.fromkeys(
        range(62), 1
    ) | {62: 0}
