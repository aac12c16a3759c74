"""Test forward-backward against exhaustive enumeration, and labelling accuracy on held-out text."""

from itertools import pairwise, product
from math import prod

import numpy as np
import pytest

from starward.llm.crf import forward_backward
from starward.llm.language_id import identify_languages, train_language_model
from starward.sources.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import values

# Synthetic languages with overlapping alphabets, so many words are ambiguous between two of them.
ALPHABETS = {"xa": "aeioklmn", "xb": "aeioklrs", "xc": "aeiomnrs"}
LABELLED_SCHEMA = {"text": "string", "lang": "string"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(seed, 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(60)
    ]
    rows += [(None, "xa"), ("123", "digits"), ("unlabelled", None), rows[0]]
    return train_language_model(
        with_clashing_columns(create_small_df(spark, rows, LABELLED_SCHEMA))
    )


def test_forward_backward_matches_enumeration():
    random = np.random.default_rng(0)
    potentials = random.random((10, 3))
    transitions = random.random((3, 3))
    bounds = np.array([0, 2, 2, 3, 8, 10])
    marginals = np.zeros((10, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        weights = {
            path: prod(potentials[index] for index in enumerate(path, start))
            * prod(transitions[label_pair] for label_pair in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        for path, weight in weights.items():
            for matrix, indices in (
                (marginals, enumerate(path, start)),
                (transition_counts, pairwise(path)),
            ):
                for index in indices:
                    matrix[index] += weight / sum(weights.values())
    actual = forward_backward(potentials, transitions, bounds, count_moves=True)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_labels_code_switched_words_using_context(spark, model):
    assert (model.chain.transitions.argmax(axis=1) == range(3)).all()
    segments = [("xa", 10), ("xb", 25), ("xc", 8)]
    texts = [
        " ".join(
            random_text(1000 * n + size, size, ALPHABETS[lang])
            for lang, size in segments
        )
        for n in range(1, 31)
    ]
    expected = [lang for lang, size in segments for _ in range(size)]
    rows = identify_languages(documents(spark, enumerate(texts)), model).collect()
    labels = [
        [lang for lang, start, end in row.lang_spans for _ in range(start, end)]
        for row in rows
    ]
    assert np.mean(np.array(labels) == expected) > 0.97
    assert all(row.lang_pred == "xb" and abs(row.score - 25 / 43) < 0.1 for row in rows)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (30, "́ 😀")]
    predictions = identify_languages(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 1 / 3 - 1e-6 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.lang_spans, row.row) == (
                "und",
                0,
                [],
                "mine",
            )
    assert identify_languages(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("a", "xa")], ("xa", 1))]
)
def test_handles_empty_or_single_row_training_data(spark, rows, expected):
    model = train_language_model(create_small_df(spark, rows, LABELLED_SCHEMA))
    predictions_df = identify_languages(documents(spark, [(1, "a b")]), model)
    assert values(predictions_df, "lang_pred", "score") == [expected]
