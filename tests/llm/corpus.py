"""Helpers for building small test corpora, and edge-case rows that every operator must handle."""

import os
from collections.abc import Iterable
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starward.llm.queries import tokenizer_path
from starward.sources.frames import create_small_df

# Column names that the operators use internally or add to their output.
CLASHING_NAMES = (
    *(
        "row",
        "document",
        "lines",
        "fields",
        "fingerprint",
        "count",
        "host",
        "score",
        "leaks",
    ),
    *(
        "secrets",
        "removed_runs",
        "n_words",
        "piece_ids",
        "lang_pred",
        "sha1",
        "_salt",
        "a.b c",
    ),
)


def random_text(seed: int, num_words: int, alphabet: str = ascii_lowercase) -> str:
    """Return `num_words` random words separated by spaces."""
    random = Random(seed)
    return " ".join(
        "".join(random.choices(alphabet, k=random.randint(3, 8)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "1234 ?!",
    "ÉCOLE İi straße 😀 漢字かな é  \x00end",
    "a" * 70_000,
    "la " * 40_000,
    "line\n" * 3_000,
    random_text(0, 40_000),
]
# Includes two null IDs, an exact duplicate row, and one ID with two different texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 1),
    (None, random_text(1, 60)),
    (None, None),
    *[(20, random_text(2, 60))] * 2,
    (21, random_text(3, 60)),
    (21, random_text(4, 60)),
]


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with `doc_id` and `text` columns."""
    return create_small_df(
        spark, list(rows), {"doc_id": "bigint", "text": "string"}
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("mine")))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sorted as `tests.support.values` sorts."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def vocabulary_file(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR isn't set")
    return tokenizer_path(name)
