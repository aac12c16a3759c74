"""Test that edited benchmark items are detected at the target recall with no false positives."""

from random import Random

import numpy as np

from starward.llm.decontamination import drop_contaminated, find_leaks
from starward.llm.walk_index import advance_random_walks
from starward.sources.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import values

ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}


def min_edit_distance(item: list[str], words: list[str]) -> int:
    """Return the minimum edit distance between `item` and any contiguous span of `words`."""
    row = [0] * (len(words) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[j] + 1)
            )
    return min(row)


def test_random_walks_mostly_match_after_single_deletion():
    random = np.random.default_rng(0)
    codes = random.integers(2**32, size=200, dtype=np.uint32)
    combined_codes = np.concatenate([codes, np.delete(codes, 5)])
    mismatch_counts = []
    for step_seeds in random.integers(2**32, size=(40, 200), dtype=np.uint32) | 1:
        positions = np.array([0, len(codes)])
        mismatches = 0
        for step_seed in step_seeds:
            positions = advance_random_walks(combined_codes, positions, [step_seed])
            mismatches += combined_codes[positions[0]] != combined_codes[positions[1]]
        mismatch_counts.append(mismatches)
    assert np.median(mismatch_counts) < 20


def test_meets_target_recall_without_false_positives(spark):
    random = Random(1)
    vocabulary = random_text(1, 3000).split()

    def sample_words(count: int) -> list[str]:
        return random.choices(
            vocabulary, [1 / rank for rank in range(1, 3001)], k=count
        )

    def apply_edits(item: list[str], num_edits: int) -> list[str]:
        item = list(item)
        for i in sorted(random.sample(range(len(item)), num_edits), reverse=True):
            item[i : i + 1] = random.choice(
                [[], sample_words(1), [item[i], *sample_words(1)]]
            )
        return item

    items = [sample_words(size) for size in [*range(8, 66, 2), 150]]
    cases = [
        (item_id, extra_edits)
        for item_id in range(len(items))
        for extra_edits in [0] * 15 + [3]
    ]
    texts, expected = [], set()
    for doc_id, (item_id, extra_edits) in enumerate(cases):
        max_edits = int(0.15 * len(items[item_id]))
        words = (
            sample_words(random.randrange(9))
            + apply_edits(items[item_id], max_edits + extra_edits)
            + sample_words(5)
        )
        texts.append(" ".join(words))
        if (distance := min_edit_distance(items[item_id], words)) <= max_edits:
            expected.add((doc_id, item_id, distance))
    texts += [" ".join(sample_words(300)) for _ in range(100)]

    benchmark_df = create_small_df(
        spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA
    )
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), benchmark_df, block_bytes=5000
    )
    actual = set(
        values(
            leaks_df.selectExpr("doc_id", "inline(leaks)"), "doc_id", "item_id", "edits"
        )
    )
    assert actual <= expected and len(actual) >= 0.95 * len(expected)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    passage = random_text(0, 40_000).split()[-12:]
    items = [
        (1, " | ".join(passage).upper()),
        *[(2, random_text(2, 10))] * 2,
        (None, random_text(1, 5)),
    ]
    items += [(3, None), (4, "x"), (5, "漢字かな é")]
    benchmark_df = with_clashing_columns(create_small_df(spark, items, ITEM_SCHEMA))
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    leaks_df = find_leaks(docs_df, benchmark_df).filter("size(leaks) > 0")
    assert values(leaks_df, "doc_id", "leaks") == [
        (10, [(1, 0, 39_988, 40_000)]),
        *[(20, [(2, 0, 0, 10)])] * 2,
        (None, [(None, 0, 0, 5)]),
    ]
    expected = [
        row
        for row in EDGE_CASE_ROWS
        if row[0] not in (10, 20) and row != (None, random_text(1, 60))
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (clean_df.columns, values(clean_df, "doc_id", "text")) == (
        docs_df.columns,
        sort_rows(expected),
    )


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "some text")])
    for items in ([], [(1, "")]):
        assert values(
            find_leaks(docs_df, create_small_df(spark, items, ITEM_SCHEMA)), "leaks"
        ) == [[]]
    assert find_leaks(
        documents(spark, []),
        create_small_df(spark, [(1, random_text(1, 9))], ITEM_SCHEMA),
    ).isEmpty()
