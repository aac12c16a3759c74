"""A toxicity classifier trained to be invariant to the identity groups a text mentions.

The model is a Spark ML logistic regression on binary bag-of-words features. It is regularised by
counterfactual logit pairing (Garg et al., 2019): identity terms in the labelled sentences are
swapped for others in the same group, and any change in the logit is penalised.

In a linear model that change is the logit of the *difference* between the two feature vectors.
Adding the difference once with each label gives a loss of `2 * log(cosh(change / 2))` plus a
constant, so the penalty can be expressed as extra training rows and needs no custom optimizer.
"""

import json
import math
from collections.abc import Iterable, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    flatten,
    from_json,
    lit,
    log,
    lower,
    split,
    struct,
    substring,
    transform,
    udf,
    when,
    zeroifnull,
)

from starward.scratch import materialize_to_parquet
from starward.sources.frames import create_small_df, union_by_name

# Groups of words that are interchangeable without affecting a sentence's toxicity.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("cisgender", "female", "male", "nonbinary", "trans", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("african", "american", "arab", "asian", "black", "european", "hispanic", "white"),
    ("africans", "americans", "arabs", "asians", "europeans", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

# Present in every text, so its weight is the intercept and it cancels in feature differences.
_BIAS_TERM = ""
# Indicator feature for texts that contain any term in the model's lexicon.
_ANY_INSULT_TERM = "*"
_STEM_SIZES = (4, 6)
# G-test critical values for p = 0.01 and p = 5e-8.
_LEAST_ASSOCIATION = 6.63
_LEXICON_ASSOCIATION = 30
_LEXICON_WEIGHT, _LEXICON_RATE = 0.5, 0.8
_ROWS_PER_FITTING_TASK = 200_000


class ToxicityModel(NamedTuple):
    """Term weights and a lexicon of terms that almost always indicate toxicity."""

    weights: dict[str, float]
    lexicon: list[str]


def train_toxicity_model(
    labelled_docs: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing_weight: float = 20.0,
    reg_strength: float = 0.5,
    vocabulary_size: int = 3000,
) -> ToxicityModel:
    """Train on the `text` and `toxic` columns, using all rows labelled 0 or 1.

    The features are the identity terms and the `vocabulary_size` terms most associated with
    toxicity. Relative to a weight of 1 per labelled row, each identity mention is weighted by
    `pairing_weight` and the elastic net penalty by `reg_strength`. Insults tend to co-occur, which
    splits their weight. So that a single insult is enough, a second fit adds an indicator for
    whether a text contains any insult that the first fit weighted highly.

    Null text is treated as empty, and duplicate rows each count. If the input is empty or has no
    toxic rows, the model classifies nothing as toxic.
    """
    examples = labelled_docs.filter("toxic IN (0, 1)").selectExpr(
        "text", "double(toxic) AS label"
    )
    predictive_terms, lexicon_candidates = _select_predictive_terms(
        examples, vocabulary_size
    )
    identity_features = {
        word[:size] for word in chain(*identity_terms) for size in (None, *_STEM_SIZES)
    }
    vocabulary = sorted(
        {_BIAS_TERM, _ANY_INSULT_TERM, *predictive_terms, *identity_features}
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "terms", "features", binary=True
    )

    def create_synthetic_rows(*rows: tuple[float, list[str], float]) -> DataFrame:
        schema = {"label": "double", "terms": "array<string>", "weight": "double"}
        return create_small_df(labelled_docs.sparkSession, rows, schema)

    observed = examples.select(
        "label", _extract_known_terms(vocabulary), lit(1.0).alias("weight")
    )
    # Empty texts with both labels keep the fit well defined on any input, with a non-toxic prior.
    prior = create_synthetic_rows((0.0, [_BIAS_TERM], 3.0), (1.0, [_BIAS_TERM], 1.0))
    penalties = _build_penalty_rows(
        swap_identities(examples, identity_terms), vocabulary, pairing_weight
    )
    training_rows = materialize_to_parquet(
        union_by_name([observed, prior, penalties]), "toxicity-examples"
    )
    row_count, total_weight = training_rows.agg(count("*"), F.sum("weight")).first()
    # Spark ML ignores constant features, which would include the bias term. This row gives it
    # non-zero variance and adds only a constant to the loss.
    training_rows = union_by_name(
        [training_rows, create_synthetic_rows((0.0, [], total_weight))]
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=reg_strength / (2 * total_weight),
        elasticNetParam=0.1,
        fitIntercept=False,
        standardization=False,
        maxIter=40,
    )

    def fit(lexicon: list[str]) -> ToxicityModel:
        terms = _with_any_insult(coalesce("terms", array()), lexicon)
        vectors = vectorizer.transform(training_rows.withColumn("terms", terms))
        vectors = vectors.withColumn("features", coalesce("difference", "features"))
        lr_model = regression.fit(
            vectors.coalesce(math.ceil(row_count / _ROWS_PER_FITTING_TASK))
        )
        weights = zip(vocabulary, lr_model.coefficients.toArray().tolist())
        return ToxicityModel(
            {term: weight for term, weight in weights if weight}, lexicon
        )

    high_weight_terms = {
        term for term, weight in fit([]).weights.items() if weight >= _LEXICON_WEIGHT
    }
    return fit(sorted(high_weight_terms & lexicon_candidates - identity_features))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability that the text is toxic.

    Features are binary, so an insult isn't diluted by a long text. Null or empty text scores the
    same as text with no known terms. Each row is scored independently and without truncation, so
    ids may be null or duplicated. Empty input gives empty output.
    """
    weight_map = from_json(lit(json.dumps(model.weights)), "map<string, double>")
    logit = aggregate(
        _with_any_insult(col("terms"), model.lexicon),
        lit(0.0),
        lambda acc, term: acc + zeroifnull(weight_map[term]),
    )
    terms = _extract_known_terms([*model.weights, *model.lexicon])
    rows = docs.drop("score").select(struct("*").alias("row"), terms)
    return rows.select("row.*", F.round(1 / (1 + exp(-logit)), 6).alias("score"))


def swap_identities(
    docs: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Pair each sentence's `words` with counterfactuals that have one identity term `swapped`.

    `share` sums to 1 over the counterfactuals for each sentence and term.
    """
    pairs = [
        (a, b, 1 / (len(g) - 1)) for g in identity_terms for a in g for b in g if a != b
    ]
    swaps = create_small_df(
        docs.sparkSession,
        pairs,
        {"term": "string", "peer": "string", "share": "double"},
    )
    swappable_terms = _array_literal({term for term, _, _ in pairs})
    matching_docs = docs.filter(arrays_overlap(_words("text"), swappable_terms))
    sentences = matching_docs.select(
        explode(split("text", r"[.!?\n]")).alias("sentence")
    )
    mentions = sentences.select(_words("sentence").alias("words")).withColumn(
        "term", explode(array_intersect("words", swappable_terms))
    )
    return mentions.join(broadcast(swaps), "term").selectExpr(
        "words",
        "transform(words, word -> if(word = term, peer, word)) AS swapped",
        "share",
    )


def _words(column_name: str) -> Column:
    return split(lower(coalesce(column_name, lit(""))), r"[^\p{L}\p{M}\p{N}]+")


def _expand_with_stems(words: Column) -> Column:
    """Add the bias term and each word's prefix stems, so that inflections share features."""
    forms = transform(
        array_append(words, _BIAS_TERM),
        lambda word: array(word, *(substring(word, 1, size) for size in _STEM_SIZES)),
    )
    return flatten(forms)


def _extract_known_terms(vocabulary: list[str]) -> Column:
    known_terms = F.filter(
        _expand_with_stems(_words("text")), lambda term: term.isin(vocabulary)
    )
    return array_distinct(known_terms).alias("terms")


def _with_any_insult(terms: Column, lexicon: list[str]) -> Column:
    has_insult = arrays_overlap(terms, _array_literal(lexicon))
    return when(has_insult, array_append(terms, _ANY_INSULT_TERM)).otherwise(terms)


def _array_literal(terms: Iterable[str]) -> Column:
    return from_json(lit(json.dumps(sorted(terms))), "array<string>")


def _select_predictive_terms(
    examples: DataFrame, limit: int
) -> tuple[set[str], set[str]]:
    """Return the top toxic terms by G-test, and the high-confidence subset of them."""
    terms = explode(array_distinct(_expand_with_stems(_words("text"))))
    by_term = examples.select("label", terms.alias("term")).groupBy("term")
    all_counts = by_term.agg(count("*").alias("n"), F.sum("label").alias("toxic"))
    counts = materialize_to_parquet(all_counts.filter("toxic > 1"), "toxicity-terms")
    totals = counts.filter(col("term") == _BIAS_TERM).first()
    if not totals or totals.toxic == totals.n:
        return set(), set()
    base_rate = totals.toxic / totals.n
    n = col("n")
    toxic = col("toxic")
    cells = ((toxic, n * base_rate), (n - toxic, n * (1 - base_rate)))
    g_statistic = 2 * sum(
        zeroifnull(observed * log(observed / expected)) for observed, expected in cells
    )
    significant_terms = counts.filter(
        (toxic > n * base_rate) & (g_statistic >= _LEAST_ASSOCIATION)
    )
    is_high_confidence = (g_statistic >= _LEXICON_ASSOCIATION) & (
        toxic >= _LEXICON_RATE * (n + 1)
    )
    top_terms = (
        significant_terms.withColumn("sure", is_high_confidence)
        .orderBy(g_statistic.desc(), "term")
        .take(limit)
    )
    return {row.term for row in top_terms}, {row.term for row in top_terms if row.sure}


def _build_penalty_rows(
    pairs: DataFrame, vocabulary: list[str], pairing_weight: float
) -> DataFrame:
    term_index = {term: i for i, term in enumerate(vocabulary)}

    @udf(VectorUDT())
    def encode_difference(removed: list[str], added: list[str]) -> SparseVector:
        signs = dict.fromkeys(removed, 1.0) | dict.fromkeys(added, -1.0)
        return SparseVector(
            len(term_index),
            {term_index[t]: sign for t, sign in signs.items() if t in term_index},
        )

    before = _expand_with_stems(col("words"))
    after = _expand_with_stems(col("swapped"))
    changes = pairs.groupBy(
        array_except(before, after).alias("lost"),
        array_except(after, before).alias("gained"),
    ).agg((F.sum("share") * pairing_weight / 2).alias("weight"))
    return changes.select(
        encode_difference("lost", "gained").alias("difference"),
        "weight",
        explode(lit([0.0, 1.0])).alias("label"),
    )
