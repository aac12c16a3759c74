"""Detect benchmark items in training documents, allowing substituted, inserted or deleted words.

The benchmark is indexed in blocks of bounded size, and one block at a time is broadcast for a scan
of all documents. Item-sized windows whose `walk_index` hashes collide with an item's become
candidates, which are then verified by exact word-level edit distance.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    octet_length,
    sort_array,
    struct,
)

from starward.llm.documents import join_document_results, document_key
from starward.llm.tasks import split_by_size, map_texts, sanitize_text
from starward.llm.walk_index import WalkIndex
from starward.llm.words import group_into_lists, extract_normalized_words, struct_array
from starward.operators.ordered import add_exclusive_prefix_sum
from starward.scratch import materialize_to_parquet
from starward.sources.frames import union_by_name

_LEAKS_SCHEMA = (
    "array<struct<item_id: long, edits: long, first_word: long, end_word: long>>"
)
_MAX_CELLS_PER_BATCH = 1 << 18


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = 0.15,
    target_recall: float = 0.95,
    min_words: int = 5,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add a `leaks` column listing the `benchmark` items (`item_id`, `text`) in each document.

    An item of `n` words matches if some passage is within `edit_rate * n` word edits of it,
    ignoring case and punctuation. Each leak reports the best passage's `edits`, `first_word` and
    exclusive `end_word`. There are no false positives and exact matches are never missed; at the
    maximum allowed edit distance, recall is about `target_recall` or higher.

    Items that are null or shorter than `min_words` words are skipped to avoid chance matches.
    Duplicate items count once. Each document is scanned independently and in full, so ids may be
    null or duplicated. A null or empty text, or an empty benchmark, produces no leaks.
    """
    if not (0 <= edit_rate < 0.5 and 0 < target_recall < 1):
        raise ValueError(
            "edit_rate must be from 0 to below 0.5, and target_recall between 0 and 1"
        )
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    offsets_df = add_exclusive_prefix_sum(
        items, ["item_id", "text"], octet_length("text") + 8, "bytes_before"
    )
    blocks_df = offsets_df.withColumn("block", expr(f"bytes_before DIV {block_bytes}"))
    block_ids = [
        block_id for (block_id,) in blocks_df.select("block").distinct().collect()
    ]

    def search_block(block_id: int) -> Column:
        block = (
            blocks_df.filter(col("block") == block_id).toArrow().sort_by("bytes_before")
        )
        finder = _LeakFinder(block, edit_rate, target_recall, min_words)
        finder_bc = docs.sparkSession.sparkContext.broadcast(finder)
        return map_texts(
            partial(_find_leaks_batch, finder_bc), _LEAKS_SCHEMA, batch_bytes=1 << 20
        )

    if len(block_ids) > 1:
        scans = (
            docs.select(document_key(), explode(search_block(i)).alias("leak"))
            for i in block_ids
        )
        leaks_df = union_by_name(
            materialize_to_parquet(scan, "leaks") for scan in scans
        )
        result_df = join_document_results(
            docs, leaks_df.groupBy("document").agg(collect_set("leak").alias("leaks"))
        )
    else:
        result_df = docs.withColumn(
            "leaks", search_block(*block_ids) if block_ids else lit(None)
        )
    leaks = coalesce("leaks", array().cast(_LEAKS_SCHEMA))
    return result_df.withColumn("leaks", sort_array(array_distinct(leaks)))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop documents in which `find_leaks` detects a leak, returning the other rows unchanged."""
    packed_df = docs.select(struct("*").alias("row"), "doc_id", "text")
    return (
        find_leaks(packed_df, benchmark, **options)
        .filter("size(leaks) = 0")
        .select("row.*")
    )


def _find_leaks_batch(finder: Broadcast, texts: pa.Array) -> pa.Array:
    return finder.value.search(texts)


class _LeakFinder:
    def __init__(
        self, items: pa.Table, edit_rate: float, target_recall: float, min_words: int
    ):
        words = extract_normalized_words(
            items["text"].combine_chunks().cast(pa.string()), digits=True
        )
        self._item_ids = items["item_id"].combine_chunks()
        self._vocabulary = words.values.unique()
        self._words = self._numbered(words.values)
        self._bounds = words.bounds
        self._sizes = np.diff(words.bounds)
        self._allowed = (self._sizes * edit_rate).astype(np.int64)
        vocab_size = len(self._vocabulary) + 1
        self._index = WalkIndex(
            self._words, words.bounds, vocab_size, edit_rate, target_recall, min_words
        )

    def search(self, texts: pa.Array) -> pa.Array:
        words, bounds = extract_normalized_words(texts, digits=True)
        word_ids = self._numbered(words)
        positions, items, offsets = self._index.candidates(word_ids)
        doc_idx = np.searchsorted(bounds, positions, "right") - 1
        windows = np.unique(
            [self._sizes[items], doc_idx, items, positions - offsets], axis=1
        )[1:]
        verified = [np.empty((5, 0), np.int64)]
        # Bucket windows by log2 of item length so that similar sizes are verified in one batch.
        bucket_ids = np.log2(self._sizes[windows[1]]).astype(int)
        for bucket in np.split(
            windows, np.flatnonzero(np.diff(bucket_ids)) + 1, axis=1
        ):
            for batch in split_by_size(self._sizes[bucket[1]], _MAX_CELLS_PER_BATCH):
                verified.append(self._verify(word_ids, bounds, *bucket[:, batch]))
        ranked = np.unique(np.hstack(verified), axis=1)
        _, best_idx = np.unique(ranked[:2], axis=1, return_index=True)
        doc_idx, items, edits, first, end = ranked[:, best_idx]
        leaks = struct_array(
            item_id=self._item_ids.take(items),
            edits=edits,
            first_word=first,
            end_word=end,
        )
        return group_into_lists(leaks, doc_idx, len(texts))

    def _numbered(self, words: pa.Array) -> np.ndarray:
        """Encode words as ids. Unknown words share one id, which can't affect distance to items."""
        word_ids = pc.index_in(words, self._vocabulary).fill_null(len(self._vocabulary))
        return word_ids.to_numpy().astype(np.intp)

    def _verify(
        self,
        word_ids: np.ndarray,
        bounds: np.ndarray,
        doc_idx: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Return the document, item, edits, first and end word of windows within the edit limit."""
        sizes = self._sizes[items]
        max_edits = self._allowed[items]
        left = np.maximum(starts - max_edits, bounds[doc_idx])
        widths = np.minimum(starts + sizes + max_edits, bounds[doc_idx + 1]) - left
        edits, first, end = _find_closest_passages(
            self._words.take(
                self._bounds[items] + np.arange(sizes.max())[:, None], mode="clip"
            ),
            sizes,
            word_ids.take(left + np.arange(widths.max())[:, None], mode="clip"),
            widths,
        )
        shift = left - bounds[doc_idx]
        return np.stack([doc_idx, items, edits, first + shift, end + shift])[
            :, edits <= max_edits
        ]


def _find_closest_passages(
    items: np.ndarray, sizes: np.ndarray, windows: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each column, find the passage in the window with the minimum edit distance to the item.

    Uses a variant of Sellers' algorithm where each cell encodes `edits * edit_cost + start`.
    """
    edit_cost = len(windows) + 1
    ends = np.arange(edit_cost)[:, None]
    cells = np.repeat(ends, len(sizes), axis=1)
    final_cells = cells.copy()
    for prefix_len, word in enumerate(items, start=1):
        diagonal = cells[:-1] + (windows != word) * edit_cost
        cells = cells + edit_cost
        cells[1:] = np.minimum(cells[1:], diagonal)
        cells = np.minimum.accumulate(cells - ends * edit_cost) + ends * edit_cost
        np.copyto(final_cells, cells, where=sizes == prefix_len)
    end = np.where(ends <= widths, final_cells, np.iinfo(np.int64).max).argmin(axis=0)
    return *np.divmod(final_cells[end, np.arange(len(sizes))], edit_cost), end
