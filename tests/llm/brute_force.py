"""Brute-force reference implementations of the corpus operators, over lists of ``(doc_id, text)``."""

import hashlib
import re
import struct
from fractions import Fraction
from itertools import combinations


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def _deduplicate_by_id(rows):
    return sorted({doc_id: text for doc_id, text in rows if doc_id is not None}.items())


def find_duplicate_word_indices(rows, ngram_size):
    """Return the indices of the words covered by a previously seen n-gram, keyed by document id."""
    seen, removed = set(), {None: set()}
    for doc_id, text in _deduplicate_by_id(rows):
        words, removed[doc_id] = split_words(text), set()
        for start in range(len(words) - ngram_size + 1):
            ngram = tuple(words[start : start + ngram_size])
            if ngram in seen:
                removed[doc_id].update(range(start, start + ngram_size))
            seen.add(ngram)
    return removed


def edit_distance(left, right, limit=None):
    """Compute the Levenshtein distance, returning ``limit + 1`` early if a whole DP row exceeds ``limit``."""
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for diagonal, up, right_char in zip(previous_row, previous_row[1:], right):
            row.append(min(row[-1] + 1, up + 1, diagonal + (left_char != right_char)))
        if limit is not None and min(row) > limit:
            return limit + 1
        previous_row = row
    return previous_row[-1]


def find_duplicate_lines(rows, max_edits, min_length):
    """Map each id to its removed line numbers and its near-duplicates, each with its earliest match and distance."""
    first_occurrences = {}
    duplicates_by_id = {None: (set(), [])}
    for doc_id, text in _deduplicate_by_id(rows):
        removed, near_matches = duplicates_by_id[doc_id] = set(), []
        for line_no, line in enumerate((text or "").split("\n")):
            if line in first_occurrences:
                removed.add(line_no)
            elif split_words(line):
                for candidate, location in first_occurrences.items():
                    is_comparable = (
                        min(len(line), len(candidate)) >= min_length
                        and abs(len(line) - len(candidate)) <= max_edits
                    )
                    if (
                        is_comparable
                        and (distance := edit_distance(line, candidate, max_edits))
                        <= max_edits
                    ):
                        removed.add(line_no)
                        near_matches.append((line_no, *location, distance))
                        break
                first_occurrences[line] = (doc_id, line_no)
    return duplicates_by_id


def get_shingles(text, shingle_size):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def lowest_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_groups(rows, shingle_size=5, threshold="0.75"):
    shingles_by_id = {
        doc_id: get_shingles(text, shingle_size)
        for doc_id, text in _deduplicate_by_id(rows)
    }
    min_similarity = Fraction(threshold)
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            shingles_by_id.items(), 2
        )
        if (overlap := len(left & right))
        and overlap >= min_similarity * (len(left) + len(right) - overlap)
    ]
    roots = lowest_reachable(shingles_by_id, edges)
    return [
        (doc_id, len(get_shingles(text, shingle_size)), roots.get(doc_id))
        for doc_id, text in rows
    ]


def optimal_bin_count(sizes, capacity):
    """Compute the minimum number of bins by dynamic programming over all subsets."""
    best = [(0, capacity)] + [None] * (2 ** len(sizes) - 1)
    for subset in range(1, len(best)):
        transitions = (
            (*best[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        )
        best[subset] = min(
            (bins, load + size) if load + size <= capacity else (bins + 1, size)
            for bins, load, size in transitions
        )
    return best[-1][0]
