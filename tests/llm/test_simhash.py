"""Test SimHash fingerprints, similar pairs and groups against a brute-force all-pairs reference."""

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from starward.llm.pivot_join import find_similar_pairs
from starward.llm.simhash import drop_near_duplicates, near_duplicate_groups
from starward.sources.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import values


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    is_set = [
        2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        for bit in range(64)
    ]
    return signed(sum(value << bit for bit, value in enumerate(is_set)))


@pytest.mark.parametrize(("max_distance", "cell_limit"), [(0, 256), (2, 8), (3, 256)])
def test_finds_all_similar_pairs_with_skewed_cells(spark, max_distance, cell_limit):
    random = Random(1)
    centres = [0, 2**64 - 1, random.getrandbits(64)]
    bit_flips = [random.sample(range(64), random.randrange(5)) for _ in range(500)]
    fingerprints = {
        random.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }
    fingerprints = sorted(map(signed, fingerprints | set(range(40))))
    fingerprints_df = create_small_df(
        spark, [(fp,) for fp in fingerprints], {"fingerprint": "bigint"}
    )
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert (
        values(find_similar_pairs(fingerprints_df, max_distance, cell_limit))
        == expected
    )


def test_groups_duplicates_transitive_matches_and_edge_cases(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    words = random_text(5, 900).split()
    overlapping_texts = [" ".join(words[start : start + 800]) for start in range(60)]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*overlapping_texts, *["Two Words", "two\twords"] * 60], 100),
    ]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = []
    for row in fingerprints:
        matching_groups = [
            group
            for group in groups
            if any(hamming_distance(row[1], fp) <= 2 for _, fp in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            sum(matching_groups, [row])
        ]
    assert any(
        hamming_distance(a, b) > 2
        for group in groups
        for (_, a), (_, b) in combinations(group, 2)
    )

    docs_df = with_clashing_columns(documents(spark, rows))
    expected = [(*row, sort_rows(group)[0][0]) for group in groups for row in group]
    assert values(near_duplicate_groups(docs_df)) == sort_rows(expected)
    expected_deduped = sort_rows((sort_rows(group)[0][0], "mine") for group in groups)
    assert (
        values(drop_near_duplicates(docs_df), "doc_id", "fingerprint")
        == expected_deduped
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
