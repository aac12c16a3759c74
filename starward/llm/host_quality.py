"""Document quality rules, and rejection of hosts with a high document failure rate.

The raw failure rate is noisy for hosts with few documents, so each rate is smoothed towards the
corpus mean with a beta prior. The prior strength is estimated from the between-host variance
(empirical Bayes, with the moment estimator of Kleinman, 1973).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
)

from starward.llm.documents import WHITESPACE, with_struct_fields
from starward.llm.tasks import map_texts
from starward.llm.words import (
    Words,
    sizes_to_offsets,
    offsets_to_parent_indices,
    split_on_whitespace,
    struct_array,
)
from starward.operators.joins import balanced_join
from starward.scratch import materialize_to_parquet

# Failure condition for each rule. Every rule contributes to the host's failure rate.
RULES = {
    "too_short": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_symbols": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
}
# A document that fails any of these rules is rejected regardless of its host.
BASE_RULES = ("too_short", "repeated_words")
REPEAT_WINDOW = 8

_SYMBOL_PATTERN = "[#*$%&|<>]"
_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
# Minimum and maximum prior strength, as an equivalent number of documents.
_PRIOR_STRENGTH_BOUNDS = (5.0, 1000.0)
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def evaluate_document_quality(
    docs: DataFrame, url_col: str = "source", max_rate: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `host`, the quality signals, `base_failed` and `kept` for each input row.

    `url_col` names the column holding a URL or host name. A document is kept if it passes the base
    rules and `evaluate_host_quality` doesn't reject its host. `host_failure_rate` is also included.

    Null or empty texts have no words and fail. Documents without a host are evaluated on the base
    rules only. Ids don't affect the result and may be null or duplicated; duplicate rows are each
    counted. Texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    signals = materialize_to_parquet(
        _compute_signals_with_host(docs, url_col), "quality-signals"
    )
    host_quality = evaluate_host_quality(signals, max_rate).select(
        "host", "host_failure_rate", "host_rejected"
    )
    joined = balanced_join(
        signals, host_quality, ["host"], "left", spread_by=["doc_id", "word_chars"]
    )
    is_kept = ~_fails_any_rule(*BASE_RULES) & ~col("host_rejected").eqNullSafe(True)
    return joined.withColumns(
        {"base_failed": _fails_any_rule(*BASE_RULES), "kept": is_kept}
    )


def filter_by_quality(
    docs: DataFrame, url_col: str = "source", max_rate: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that `evaluate_document_quality` keeps, unchanged.

    Signals are computed twice to avoid shuffling the texts when there are few rejected hosts.
    """
    host_quality = evaluate_host_quality(
        _compute_signals_with_host(docs, url_col), max_rate
    )
    rejected_hosts = materialize_to_parquet(
        host_quality.filter("host_rejected").select("host"), "rejected-hosts"
    )
    rows = docs.select(
        struct("*").alias("row"), extract_host(col(url_col)).alias("host")
    )
    host_filtered = balanced_join(
        rows, rejected_hosts, ["host"], "anti", spread_by=["row.doc_id", "row.text"]
    )
    with_signals = add_quality_signals(host_filtered.select("row", "row.text"))
    return with_signals.filter(~_fails_any_rule(*BASE_RULES)).select("row.*")


def add_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the quality rules. Words are split on ASCII whitespace.

    `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by `REPEAT_WINDOW`-grams that repeat within the text.
    """
    return with_struct_fields(
        docs,
        map_texts(
            _compute_signals_batch, ", ".join(f"{name} long" for name in _SIGNALS)
        ),
    )


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a URL or host name, without `www.`; null if there is none."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return nullif(regexp_extract(lower(url), pattern, 1), lit(""))


def evaluate_host_quality(signals: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Return each host's `n_documents`, smoothed per-rule and overall rates, and `host_rejected`.

    A host is rejected if both its smoothed and its observed failure rate exceed `max_rate`, so
    neither a few bad documents nor a high corpus-wide failure rate is enough to reject it.
    """
    failure_conditions = {name: _fails_any_rule(name) for name in RULES} | {
        "host_failure": _fails_any_rule(*RULES)
    }
    failure_counts = [
        count_if(condition).alias(name)
        for name, condition in failure_conditions.items()
    ]
    by_host = signals.filter("host IS NOT NULL").groupBy("host")
    host_counts = materialize_to_parquet(
        by_host.agg(count("*").alias("n_documents"), *failure_counts), "hosts"
    )
    doc_count = col("n_documents").cast("double")
    moments = host_counts.agg(
        *(
            _aggregate_moments(col(name), doc_count).alias(name)
            for name in failure_conditions
        )
    ).first()

    def smoothed_rate(name: str) -> Column:
        mean, strength = _estimate_beta_prior(moments[name])
        return F.round((col(name) + mean * strength) / (doc_count + strength), 6)

    is_rejected = (
        least(smoothed_rate("host_failure"), col("host_failure") / doc_count) > max_rate
    )
    rates = [smoothed_rate(name).alias(f"{name}_rate") for name in failure_conditions]
    return host_counts.select(
        "host", "n_documents", *rates, is_rejected.alias("host_rejected")
    )


def _aggregate_moments(failure_count: Column, doc_count: Column) -> Column:
    return struct(
        count("*").alias("hosts"),
        F.sum(doc_count).alias("documents"),
        F.sum(doc_count * doc_count).alias("squared_sizes"),
        F.sum(failure_count).alias("failures"),
        F.sum(failure_count / doc_count * failure_count).alias("squared_rates"),
    )


def _estimate_beta_prior(moments: Row) -> tuple[float, float]:
    """Estimate the mean and strength (alpha + beta) of the beta prior on host failure rates."""
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not moments.hosts:
        return 0.0, max_strength
    mean = moments.failures / moments.documents
    bernoulli_variance = mean * (1 - mean)
    excess_variance = (
        moments.squared_rates
        - mean * moments.failures
        - bernoulli_variance * (moments.hosts - 1)
    )
    max_excess = bernoulli_variance * (
        moments.documents
        - moments.squared_sizes / moments.documents
        - moments.hosts
        + 1
    )
    if min(excess_variance, max_excess) < 1e-9:
        return mean, max_strength
    return mean, min(max(max_excess / excess_variance - 1, min_strength), max_strength)


def _compute_signals_with_host(docs: DataFrame, url_col: str) -> DataFrame:
    with_host = docs.select("doc_id", extract_host(col(url_col)).alias("host"), "text")
    return add_quality_signals(with_host).drop("text")


def _fails_any_rule(*rules: str) -> Column:
    return expr(" OR ".join(f"({RULES[name]})" for name in rules))


def _compute_signals_batch(texts: pa.Array) -> pa.StructArray:
    words = split_on_whitespace(texts)
    split_texts = (text.split("\n") for text in texts.to_pylist())
    lines_per_text = [
        [line for line in lines if line.strip(WHITESPACE)] for lines in split_texts
    ]

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(word_values)[words.bounds])

    return struct_array(
        n_words=np.diff(words.bounds),
        word_chars=sum_per_text(pc.utf8_length(words.values).to_numpy()),
        n_symbols=pc.count_substring_regex(texts, _SYMBOL_PATTERN).cast(pa.int64()),
        n_dup_lines=np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        n_repeat_words=sum_per_text(_flag_repeated_ngrams(words)),
        n_lines=np.array([len(lines) for lines in lines_per_text]),
    )


def _flag_repeated_ngrams(words: Words) -> np.ndarray:
    """Flag words in n-grams that repeat within their text. Hash matches are verified exactly."""
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    text_indices = offsets_to_parent_indices(words.bounds)
    ngram_count = max(len(word_ids) - REPEAT_WINDOW + 1, 0)
    columns = [
        text_indices[:ngram_count],
        *(word_ids[i : i + ngram_count] for i in range(REPEAT_WINDOW)),
    ]
    hashes = np.zeros(ngram_count, np.uint64)
    for column in columns:
        hashes = hashes * _HASH_FACTOR + column.astype(np.uint64)
    starts = np.flatnonzero(
        text_indices[:ngram_count] == text_indices[len(word_ids) - ngram_count :]
    )
    starts = starts[_is_repeated(hashes[starts])]
    ngrams = np.stack([column[starts] for column in columns], axis=1)
    starts = starts[
        _is_repeated(ngrams.view(f"V{ngrams.itemsize * len(columns)}").ravel())
    ]
    is_flagged = np.zeros(len(word_ids), bool)
    for i in range(REPEAT_WINDOW):
        is_flagged[starts + i] = True
    return is_flagged


def _is_repeated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
