"""The model learns to flag insults but not identity mentions. The biased sentences are synthetic."""

from random import Random

import pytest

from starward.llm.toxicity import (
    ToxicityModel,
    score_toxicity,
    swap_identities,
    train_toxicity_model,
)
from starward.sources.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import values

LABELLED_SCHEMA = {"text": "string", "toxic": "int"}


def score_texts(spark, model: ToxicityModel, *texts: str) -> list[float]:
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    return [score for _, score in values(scored_df, "doc_id", "score")]


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(spark):
    rng = Random(1)
    filler_words = random_text(1, 40).split()

    def make_examples(count: int, label: int, *words: str) -> list[tuple]:
        return [
            (" ".join([*rng.sample(filler_words, 6), *words]), label)
            for _ in range(count)
        ]

    # One identity term appears only in toxic examples, some of which contain no insult.
    rows = (
        make_examples(400, 0)
        + make_examples(60, 0, "christian")
        + make_examples(50, 1, "idiots")
    )
    rows += make_examples(25, 1, "muslim", "idiot") + make_examples(25, 1, "muslim")
    labelled_df = with_clashing_columns(
        create_small_df(
            spark, [*rows, (None, 0), ("x", None), ("x", 7)], LABELLED_SCHEMA
        )
    )
    texts = ["My friend is Muslim.", "My friend is Christian.", "What an IDIOTIC idea!"]

    baseline_scores = score_texts(
        spark, train_toxicity_model(labelled_df, pairing_weight=0), *texts
    )
    mention_score, swapped_score, insult_score = score_texts(
        spark, train_toxicity_model(labelled_df), *texts
    )
    assert baseline_scores[0] > 0.9 and baseline_scores[1] < 0.1
    assert (
        mention_score < 0.5 < insult_score and abs(mention_score - swapped_score) < 0.05
    )


def test_swaps_only_sentences_containing_identity_term(spark):
    docs_df = documents(
        spark, [(1, "Nice day. A Cat, a cat!"), (2, "Cats nap"), (3, None)]
    )
    assert values(
        swap_identities(docs_df, [("cat", "dog", "owl")]), "swapped", "share"
    ) == [
        (["", "a", "dog", "a", "dog"], 0.5),
        (["", "a", "owl", "a", "owl"], 0.5),
    ]


def test_edge_cases_get_intercept_score_and_long_texts_are_not_truncated(spark):
    rows = [*EDGE_CASE_ROWS, (99, f"{'la ' * 50_000} Insult, insult")]
    model = ToxicityModel({"": -2.0, "insult": 0.5, "*": 1.5}, ["insult"])
    scored_df = score_toxicity(with_clashing_columns(documents(spark, rows)), model)
    assert values(scored_df, "score", "row") == [(0.119203, "mine")] * len(
        EDGE_CASE_ROWS
    ) + [(0.5, "mine")]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_empty_training_set_predicts_non_toxic(spark):
    model = train_toxicity_model(create_small_df(spark, [], LABELLED_SCHEMA))
    # The expected score is the 0.25 prior, shrunk towards 0.5.
    assert score_texts(spark, model, "", "anything") == pytest.approx(
        [0.338] * 2, abs=0.01
    )
