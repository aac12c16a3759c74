"""Corpus-wide deduplication of runs of consecutive lines, using winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). A *window* is a minimal run that meets the removal threshold: either a single line, or the
shortest qualifying run of two or more lines that starts or ends at a given line. Any two adjacent
lines in a qualifying run share a window inside that run. A window's fingerprint is its minimum line
hash, so identical windows are guaranteed to select the same one.

Positions are grouped by fingerprint, never joined pairwise. Each position is then extended to the
bounds of every window that selected it, the windows are regrouped by content, and all but the first
occurrence in each group are removed. Overlapping windows are merged into the full duplicate run. A
run that appears on a third of all pages therefore costs one row per occurrence, and a rare run is
found even if it contains a common line. Only built-in Spark expressions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_repeat,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starward.llm.documents import WHITESPACE, join_document_results, document_key
from starward.operators.joins import balanced_join
from starward.scratch import materialize_to_parquet


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Remove runs of lines from `text` that duplicate a run starting earlier in the corpus.

    A run qualifies if it has at least `min_lines` lines or `min_chars` characters. Lines are split
    on `\\n`, trimmed and compared by 128 bits of hash. Blank lines neither count towards nor break
    a run, and are removed only from inside one. Matches extend in both directions for as long as
    they agree with an earlier occurrence. The first occurrence of a line is never removed.

    Adds `removed_runs` (zero-based `first_line` and `last_line`) and `n_removed_lines`. Null and
    empty texts are unchanged, and a text with every line removed becomes empty. Documents are
    ordered by `document_key`: null ids sort last, and duplicate rows are treated as one document.
    Cost is linear in text length. Empty input gives empty output.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    hashed_docs = docs.select(document_key(), _hash_lines().alias("lines"))
    positions = materialize_to_parquet(
        _winnow(hashed_docs, min_lines, min_chars), "line-fingerprints"
    )
    duplicate_fingerprints = (
        positions.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    matches = balanced_join(
        positions,
        duplicate_fingerprints,
        ["fingerprint"],
        spread_by=["document", "numbers"],
    )
    duplicate_windows = _exclude_first_occurrences(
        materialize_to_parquet(_extend_matches(matches), "line-matches")
    )
    windows_by_doc = duplicate_windows.groupBy("document").agg(
        expr("sort_array(collect_set(struct(first_line, last_line))) AS windows")
    )
    with_runs = join_document_results(
        docs,
        windows_by_doc.select(
            "document", _merge_windows(col("windows")).alias("removed_runs")
        ),
    )
    runs = coalesce("removed_runs", array())
    return with_runs.withColumns(
        {
            "text": when(isnull("removed_runs"), col("text")).otherwise(
                _remove_duplicate_lines()
            ),
            "removed_runs": runs,
            "n_removed_lines": aggregate(
                runs, lit(0), lambda acc, run: acc + _line_count(run)
            ),
        }
    )


def _hash_lines() -> Column:
    """Hash non-blank lines: `hash` for fingerprinting, and an independent `check` for verifying."""
    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITESPACE)))
    hashed = transform(
        trimmed,
        lambda line, line_number: struct(
            xxhash64(line).alias("hash"),
            xxhash64(lit(1), line).alias("check"),
            length(line).alias("chars"),
            line_number.alias("number"),
        ),
    )
    return F.filter(hashed, lambda line: line["chars"] > 0)


def _winnow(hashed_docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return one row per fingerprint line, with its context and the windows that selected it."""
    lines, windows = col("lines"), col("windows")
    max_window_size = max(min_lines, 2)

    def meets_threshold(size: int, start: Column) -> Column:
        """Check whether a run is long enough to remove; null if it extends past the last line."""
        chars = sum(get(lines, start + offset)["chars"] for offset in range(size))
        return chars >= (min_chars if size < min_lines else 0)

    def is_window(size: int, start: Column) -> Column:
        if size <= 2:
            return meets_threshold(size, start)
        can_trim_either_end = meets_threshold(size - 1, start) & meets_threshold(
            size - 1, start + 1
        )
        return meets_threshold(size, start) & ~can_trim_either_end

    def build_windows_at(_: Column, start: Column) -> Column:
        sizes = array(
            *(
                when(is_window(size, start), size)
                for size in range(1, max_window_size + 1)
            )
        )
        return transform(
            F.filter(sizes, isnotnull), lambda size: build_window(size, start)
        )

    def build_window(size: Column, start: Column) -> Column:
        hashes = F.slice(lines, start + 1, size)["hash"]
        min_index = start + array_position(hashes, array_min(hashes)).cast("int") - 1
        return struct(
            start.alias("start"), size.alias("size"), min_index.alias("least")
        )

    def build_position(min_index: Column) -> Column:
        context_start = greatest(min_index - max_window_size + 1, lit(0))
        context_lines = F.slice(
            lines, context_start + 1, min_index + max_window_size - context_start
        )
        candidate_windows = flatten(
            F.slice(windows, context_start + 1, max_window_size)
        )
        matching_windows = F.filter(
            candidate_windows, lambda w: w["least"] == min_index
        )
        return struct(
            lines[min_index]["hash"].alias("fingerprint"),
            context_lines["number"].alias("numbers"),
            context_lines["check"].alias("checks"),
            transform(
                matching_windows,
                lambda w: struct(
                    (w["start"] - context_start).alias("start"), w["size"].alias("size")
                ),
            ).alias("windows"),
        )

    with_windows = hashed_docs.withColumn("windows", transform(lines, build_windows_at))
    selected_indices = array_distinct(flatten(windows)["least"])
    return with_windows.select(
        "document", inline(transform(selected_indices, build_position))
    )


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Expand each fingerprint match to one row per window, with its content hash and line range."""
    return matches.select("*", inline("windows")).selectExpr(
        "fingerprint",
        "xxhash64(slice(checks, start + 1, size)) AS content",
        "document",
        "numbers[start] AS first_line",
        "numbers[start + size - 1] AS last_line",
    )


def _exclude_first_occurrences(windows: DataFrame) -> DataFrame:
    # Join on the window's location, which is unique, to avoid skew from very common windows.
    join_keys = ["document", "first_line", "last_line"]
    first_occurrences = windows.groupBy("fingerprint", "content").agg(
        F.min(struct(*join_keys)).alias("first")
    )
    return windows.join(first_occurrences.select("first.*"), join_keys, "anti")


def _merge_windows(windows: Column) -> Column:
    """Merge sorted windows that overlap or are adjacent. Their end lines are non-decreasing."""

    def can_merge(left: Column, right: Column) -> Column:
        return coalesce(right["first_line"] <= left["last_line"] + 1, lit(False))

    run_starts = F.filter(
        windows, lambda window, i: ~can_merge(get(windows, i - 1), window)
    )
    run_ends = F.filter(
        windows, lambda window, i: ~can_merge(window, get(windows, i + 1))
    )
    return zip_with(
        run_starts, run_ends, lambda a, b: a.withField("last_line", b["last_line"])
    )


def _remove_duplicate_lines() -> Column:
    runs = col("removed_runs")

    def build_mask_segment(run: Column, i: Column) -> Column:
        n_kept = run["first_line"] - coalesce(get(runs, i - 1)["last_line"] + 1, lit(0))
        return concat(
            array_repeat(lit(False), n_kept), array_repeat(lit(True), _line_count(run))
        )

    removal_mask = flatten(transform(runs, build_mask_segment))
    lines = zip_with(
        split("text", "\n"),
        removal_mask,
        lambda line, is_removed: when(is_removed, None).otherwise(line),
    )
    return array_join(lines, "\n")


def _line_count(run: Column) -> Column:
    return run["last_line"] - run["first_line"] + 1
