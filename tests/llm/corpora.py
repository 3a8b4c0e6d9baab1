"""Small test corpora. All texts, including any credentials in them, are synthetic."""

import os
import random
from functools import cache

import pyarrow as pa
from tokenizers import Tokenizer

from tests.support import collect_rows

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    *(
        "score",
        "ids",
        "decoded",
        "blob",
        "findings",
        "n_words",
        "n_removed",
        "removed_spans",
        "n_lines",
    ),
    *(
        "near_matches",
        "row",
        "line",
        "key",
        "size",
        "start",
        "content",
        "digest",
        "shard",
        "other",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "ONE",
    "\tTabs\x0band\x0cfeeds\r\nand  two spaces ",
    "no break em　wide\x85next\x1cfile     end",
    "ÉCOLE école İstanbul ſ K 東京 مرحبا 👩‍👩‍👧 é \x00 � \U0001e6c0\U000323b0",
    "it's they'RE we'll 'd ''s 's'm I'vex !'t 12'll'",
    "a<|endoftext|>b \n <|endoftext|> <|endoftext|><|endoftext|>'s <|endof",
    "text|> 3.14 ½ ١٢٣ x²   \n\n\n  y ",
    "a" * 5001,
    "the same words " * 700,
]


def generate_text(rng, num_words, vocab_size=5000):
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng, items, num_edits, choices):
    """Return a copy of ``items`` with random insertions, deletions and substitutions."""
    items = list(items)
    for _ in range(num_edits):
        position = rng.randrange(len(items) + 1)
        items[position : position + rng.randrange(2)] = rng.choices(
            choices, k=rng.randrange(2)
        )
    return items


def build_edge_case_corpus():
    """Build a corpus of duplicated edge-case texts, a very long text, boundary ids, a duplicate row and null ids."""
    rng = random.Random(1)
    long_text = "\n".join(generate_text(rng, 40) for _ in range(1500))
    duplicate_text = generate_text(rng, 60)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, long_text, *EDGE_CASE_TEXTS, long_text[1000:] + " tail"]
        )
    )
    return [
        *rows,
        (-(2**63), duplicate_text),
        (-(2**63), duplicate_text),
        (2**63 - 1, duplicate_text),
        (None, duplicate_text),
        (None, None),
    ]


def documents(spark, rows):
    """Create a multi-partition DataFrame from ``(doc_id, text)`` pairs, with extra columns to test name collisions."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(["extra", None] * len(rows), pa.string())[: len(rows)]
            for name in CLASHING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def collect_sorted_tuples(df, *columns):
    """Collect the given columns as tuples in a deterministic order."""
    return sort_rows(tuple(row.values()) for row in collect_rows(df.select(*columns)))


def sort_rows(rows):
    return sorted(rows, key=repr)


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(tokenizer_path(name))


def library_ids(text, name="byte_bpe_50k.json"):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
