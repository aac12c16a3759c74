"""Test that winnowing removes the same duplicate line runs as a brute-force reference."""

from collections import defaultdict
from itertools import takewhile
from random import Random

import pytest

from starward.llm.documents import WHITESPACE
from starward.llm.line_dedup import remove_repeated_runs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import values


def brute_force_dedup(texts: list[str], min_lines: int, min_chars: int) -> list[str]:
    """Remove duplicate runs by extending a match from every earlier occurrence of each line."""
    occurrences, results = defaultdict(list), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        line_indices = [i for i, line in enumerate(lines) if line.strip(WHITESPACE)]
        nonblank_lines = [lines[i].strip(WHITESPACE) for i in line_indices]
        for start, line in enumerate(nonblank_lines):
            for earlier_lines, earlier_start in occurrences[line]:
                pairs = zip(nonblank_lines[start:], earlier_lines[earlier_start:])
                run = [
                    matched
                    for matched, _ in takewhile(lambda pair: pair[0] == pair[1], pairs)
                ]
                if len(run) >= min_lines or sum(map(len, run)) >= min_chars:
                    removed_indices.update(
                        range(
                            line_indices[start], line_indices[start + len(run) - 1] + 1
                        )
                    )
            occurrences[line].append((nonblank_lines, start))
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


@pytest.mark.parametrize(
    ("min_lines", "min_chars"), [(1, 200), (2, 200), (3, 200), (5, 12)]
)
def test_matches_brute_force_on_random_texts(spark, settings, min_lines, min_chars):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    random = Random(min_lines)
    lines = [*"abcde", "a\r", "  b", "", " ", "seven..", random_text(1, 60)]
    texts = [
        "\n".join(random.choices(lines, k=random.randrange(14))) for _ in range(300)
    ]
    texts += [f"page {i}\nhome\nabout\ncontact" for i in range(150)]
    deduped_df = remove_repeated_runs(
        documents(spark, enumerate(texts)), min_lines, min_chars
    )
    expected = brute_force_dedup(texts, min_lines, min_chars)
    assert values(deduped_df, "doc_id", "text") == list(enumerate(expected))


def test_extends_runs_in_both_directions_and_keeps_short_duplicates(spark):
    passage = random_text(1, 51)
    texts = ["a\nb\nc\nd\ne", "x\na\nb\n\nc\nd\ne\ny\na\nb", passage, f"own\n{passage}"]
    deduped_df = remove_repeated_runs(documents(spark, enumerate(texts)))
    assert values(deduped_df) == [
        (0, texts[0], [], 0),
        (1, "x\ny\na\nb", [(1, 6)], 6),
        (2, passage, [], 0),
        (3, "own", [(1, 1)], 1),
    ]


def test_removes_exact_duplicate_text_including_short_and_blank_lines(spark):
    texts = [
        f"{random_text(1, 60)}\nend",
        f"{random_text(2, 60)}\nthe\nend",
        f"title\n{random_text(3, 60)}\n\nend",
        f"{random_text(4, 60)}\n\n{random_text(5, 60)}\n\n{random_text(6, 60)}",
    ]
    deduped_df = remove_repeated_runs(documents(spark, enumerate(texts * 2)))
    assert values(deduped_df) == [
        *((doc_id, text, [], 0) for doc_id, text in enumerate(texts)),
        (4, "", [(0, 1)], 2),
        (5, "", [(0, 2)], 3),
        (6, "", [(0, 3)], 4),
        (7, "", [(0, 4)], 5),
    ]


def test_run_ends_when_no_single_earlier_occurrence_matches(spark):
    passage = random_text(1, 60)
    texts = [
        f"{passage}\na",
        f"{passage}\nb",
        f"{passage}\nb\na",
        f"{passage}\nb\na\nc",
    ]
    deduped_df = remove_repeated_runs(documents(spark, enumerate(texts)))
    assert values(deduped_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, "b"),
        (2, "a"),
        (3, "c"),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [*EDGE_CASE_ROWS, (None, random_text(3, 60))]
    deduped_df = remove_repeated_runs(with_clashing_columns(documents(spark, rows)))
    changed_texts = {(9, "line\n" * 3_000): "line\n", (None, random_text(3, 60)): ""}
    expected = [
        (row[0], changed_texts.get(row, row[1]), "mine", "mine") for row in rows
    ]
    assert values(deduped_df, "doc_id", "text", "document", "`a.b c`") == sort_rows(
        expected
    )
    assert remove_repeated_runs(documents(spark, [])).isEmpty()
