"""Test quality signals against a Python reference, and host filtering by smoothed failure rate."""

import re
from collections import Counter
from random import Random

import pytest

from starward.llm.host_quality import (
    evaluate_document_quality,
    filter_by_quality,
    add_quality_signals,
)
from starward.sources.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import values

SOURCE_DOC_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def site(source: str | None, num_passing: int, num_failing: int) -> list[tuple]:
    return [
        (None, text, source)
        for text in [random_text(1, 20)] * num_passing
        + [random_text(1, 19)] * num_failing
    ]


def test_quality_signals_match_reference(spark):
    random = Random(1)
    parts = [*["a ", "b "] * 8, "a\n", "\n", "é😀\t", "<#> ", "\r\n", " "]
    texts = ["".join(random.choices(parts, k=random.randrange(80))) for _ in range(400)]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    expected = sort_rows(
        (doc_id, *reference_counts(text or "")) for doc_id, text in rows
    )
    signals_df = add_quality_signals(with_clashing_columns(documents(spark, rows)))
    assert values(signals_df, "doc_id", *COUNT_COLUMNS) == expected


def test_drops_all_documents_from_low_quality_host_unless_sample_is_small(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [
        *(row for i in range(12) for row in site(f"site{i}.example", 18, 2)),
        *site("big.example", 270, 30),
        *site("https://user@WWW.Spam.example:8080/a?b", 3, 20),
        *site("spam.example", 3, 20),
        *site("small.example", 1, 2),
        *site(None, 1, 9),
        (1, None, ""),
    ]
    docs_df = with_clashing_columns(create_small_df(spark, rows, SOURCE_DOC_SCHEMA))
    evaluated_df = evaluate_document_quality(docs_df)
    outcomes = Counter(values(evaluated_df.filter("NOT base_failed"), "host", "kept"))
    assert [
        (host, count) for (host, is_kept), count in outcomes.items() if not is_kept
    ] == [("spam.example", 6)]
    rates = dict(values(evaluated_df, "host", "host_failure_rate"))
    assert rates["big.example"] == pytest.approx(0.1, abs=0.005) and rates[None] is None
    assert 0.2 < rates["small.example"] < 0.5 < 0.75 < rates["spam.example"] < 40 / 46

    filtered_df = filter_by_quality(docs_df)
    assert (evaluated_df.count(), filtered_df.columns) == (len(rows), docs_df.columns)
    assert (
        filtered_df.count()
        == evaluated_df.filter("kept").count()
        == 12 * 18 + 270 + 1 + 1
    )


def test_empty_input_returns_empty_result(spark):
    assert evaluate_document_quality(
        create_small_df(spark, [], SOURCE_DOC_SCHEMA)
    ).isEmpty()
