"""Compact the small files that nightly appends leave in the clean table into a few large files per month."""

import logging
from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    element_at,
    lit,
    pmod,
    trunc,
    xxhash64,
)

from listingworks.sources.tables import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20
MAX_PASSES = 4


class TableFileStats(NamedTuple):
    """A table's file count and total size in bytes."""

    files: int
    bytes: int


class _FileMonthStats(NamedTuple):
    """The row count for one month in one file."""

    file: str
    month: str
    rows: int


def compact_by_month(
    clean: Table, target_bytes: int = TARGET_FILE_BYTES
) -> tuple[TableFileStats, TableFileStats]:
    """Rewrite the ``cleaned_at`` months that need compaction, and return the file statistics before and after.

    A month is compact if it shares no file with another month, no multi-row file exceeds twice the target size, and it
    has at most ``1 + 4 * month_bytes / target_bytes`` files. Rows with a null ``cleaned_at`` form a separate group.
    The merged size of small files is only known after writing, so a month may need more than one pass. Each pass is
    atomic.
    """
    if target_bytes < 1:
        raise ValueError("The target size of a file must be positive.")
    before = _get_file_stats(clean)
    if all(_run_compaction_pass(clean, target_bytes) for _ in range(MAX_PASSES)):
        log.warning(
            "Stopped after %d passes. The target may be too small for the largest rows.",
            MAX_PASSES,
        )
    after = _get_file_stats(clean)
    log.info(
        "Compacted %s from %d files of %d bytes to %d files of %d bytes.",
        clean.path,
        *before,
        *after
    )
    return before, after


def _get_file_stats(table: Table) -> TableFileStats:
    file_sizes = table.files()
    return TableFileStats(len(file_sizes), sum(file_sizes.values()))


def _month_key() -> Column:
    return coalesce(
        trunc(col("cleaned_at").cast("date"), "month").cast("string"), lit("")
    )


def _run_compaction_pass(table: Table, target_bytes: int) -> bool:
    """Write each output file in its own task, sorted by id, and return whether any files were replaced."""
    file_sizes = table.files()
    stats = _collect_file_month_stats(table, list(file_sizes))
    file_counts = _target_file_counts(stats, file_sizes, target_bytes)
    files_to_replace = sorted(
        file_sizes.keys()
        - {stat.file for stat in stats if stat.month not in file_counts}
    )
    if not files_to_replace:
        return False
    compacted = None
    if file_counts:
        month_index = array_position(lit(list(file_counts)), _month_key()).cast("int")
        num_files, end_offset = (
            element_at(lit([*values]), month_index)
            for values in (file_counts.values(), accumulate(file_counts.values()))
        )
        partition_id = (end_offset - 1 - pmod(xxhash64("id"), num_files)).cast("int")
        compacted = (
            table.read_files(files_to_replace)
            .repartitionById(sum(file_counts.values()), partition_id)
            .sortWithinPartitions("id")
        )
    table.supersede(files_to_replace, compacted)
    return True


def _collect_file_month_stats(table: Table, files: list[str]) -> list[_FileMonthStats]:
    """Count rows per file and month, scanning only the ``cleaned_at`` column."""
    paths_by_name = {file.rpartition("/")[2]: file for file in files}
    counts = (
        table.read_files(files)
        .groupBy("_metadata.file_name", _month_key())
        .count()
        .collect()
        if files
        else []
    )
    return [
        _FileMonthStats(paths_by_name[name], month, row_count)
        for name, month, row_count in counts
    ]


def _target_file_counts(
    stats: list[_FileMonthStats], file_sizes: dict[str, int], target_bytes: int
) -> dict[str, int]:
    """Return the target file count for each month that needs compaction."""
    rows_per_file = Counter()
    stats_by_month = defaultdict(list)
    file_counts = {}
    for stat in stats:
        rows_per_file[stat.file] += stat.rows
        stats_by_month[stat.month].append(stat)
    for month, month_stats in stats_by_month.items():
        size_ratio = (
            sum(
                file_sizes[file] * row_count / rows_per_file[file]
                for file, _, row_count in month_stats
            )
            / target_bytes
        )
        has_mixed_months = any(
            row_count < rows_per_file[file] for file, _, row_count in month_stats
        )
        is_oversized = any(
            row_count > 1 and file_sizes[file] > 2 * target_bytes
            for file, _, row_count in month_stats
        )
        if has_mixed_months or is_oversized or len(month_stats) > 1 + 4 * size_ratio:
            file_counts[month] = ceil(size_ratio)
    return file_counts
