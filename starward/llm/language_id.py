"""Word- and document-level language identification, with support for code-switched text.

Spark builds each language's lexicon from word counts over all labelled documents. A conditional
random field (CRF) is then trained on a bounded sample of their passages, spliced together to
simulate code-switching. Tasks use it to label whole texts with the forward-backward algorithm.
"""

import random
from collections.abc import Iterator
from functools import partial
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from starward.llm.crf import LinearChainCRF
from starward.llm.documents import with_struct_fields
from starward.llm.tasks import split_by_size, map_batches, map_texts, sanitize_text
from starward.llm.words import (
    Words,
    sizes_to_offsets,
    group_into_lists,
    offsets_to_parent_indices,
    extract_normalized_words,
    struct_array,
)
from starward.scratch import materialize_to_parquet
from starward.sources.frames import create_small_df

UNDETERMINED = "und"
MAX_LANGUAGES = 256
PASSAGE_CHARS = 400

_MIN_LEXICON_COUNT = 3
_MAX_RUN_LENGTH = 30
_RUNS_PER_SENTENCE, _RUNS_PER_BATCH = 4, 128
_LEAST_EPOCHS, _LEAST_BATCHES = 2, 60
_RESULT_SCHEMA = (
    "lang_pred string, score double,"
    " lang_spans array<struct<lang: string, first_word: long, end_word: long>>"
)


class LanguageModel(NamedTuple):
    """A trained linear-chain CRF and its languages, in label order."""

    languages: list[str]
    chain: LinearChainCRF


def train_language_model(
    labelled_docs: DataFrame, rows_per_language: int = 500, lexicon_size: int = 20_000
) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring rows with a null in either or with no words.

    A lexicon holds the words with a relative frequency of at least `1 / lexicon_size` in their
    language, so at most `lexicon_size` words. Training uses at most `rows_per_language` passages
    per language on average, each `PASSAGE_CHARS` characters from anywhere in a text. Sampling is
    hash-based, so it is independent of row order, and duplicate texts yield a single passage.
    """
    texts = labelled_docs.filter("lang IS NOT NULL").select(
        "lang", sanitize_text().alias("text")
    )
    partial_counts = map_batches(
        texts, _count_words, "lang string, word string, n long, n_texts long"
    )
    word_counts = materialize_to_parquet(
        partial_counts.groupBy("lang", "word").agg(
            F.sum("n").alias("n"), F.sum("n_texts").alias("texts")
        ),
        "word-counts",
    )
    totals = (
        word_counts.filter("word IS NULL AND n > 0")
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    language_stats = create_small_df(
        labelled_docs.sparkSession,
        [(row.lang, label, row.n, row.texts) for label, row in enumerate(totals)],
        {
            "lang": "string",
            "label": "int",
            "all_words": "bigint",
            "all_texts": "bigint",
        },
    )
    is_frequent = f"n >= greatest(all_words / {lexicon_size}, {_MIN_LEXICON_COUNT})"
    frequent_words = (
        word_counts.filter("word IS NOT NULL")
        .join(broadcast(language_stats), "lang")
        .filter(is_frequent)
    )
    lexicon_table = frequent_words.select("label", "word").toArrow()
    lexicons = [
        lexicon_table.filter(pc.field("label") == label)["word"]
        for label in range(len(totals))
    ]
    crf = LinearChainCRF(
        [lexicon.combine_chunks().cast(pa.string()) for lexicon in lexicons]
    )
    texts_with_stats = texts.join(broadcast(language_stats), "lang")
    crf.fit(
        _generate_code_switched_batches(
            _sample_passages(texts_with_stats, rows_per_language, len(totals))
        )
    )
    return LanguageModel([row.lang for row in totals], crf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its `score`, and `lang_spans` of consecutive words in the same language.

    `lang_pred` has the highest mean probability over the words, and `score` is that mean; ties are
    broken by language name. Words are sequences of letters, and a span's `end_word` is exclusive.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model has
    no languages. Rows are processed in full and independently, so ids may be null or duplicated.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_struct_fields(
        docs,
        map_texts(
            partial(_identify_languages_batch, broadcast_model),
            _RESULT_SCHEMA,
            _get_batch_bytes(model),
        ),
    )


def _get_batch_bytes(model: LanguageModel) -> int:
    """Return the batch size in bytes, allowing for several values per word and language."""
    return (12 << 20) // max(len(model.languages), 4)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words by language. Null-word rows hold the totals of words and of texts with words."""
    for batch in batches:
        for chunk in split_by_size(pc.binary_length(batch["text"]).to_numpy(), 8 << 20):
            texts = batch["text"][chunk].cast(pa.string())
            languages = batch["lang"][chunk]
            for language in languages.unique():
                words = extract_normalized_words(
                    texts.filter(pc.equal(languages, language)), digits=False
                )
                distinct_words, counts = words.values.value_counts().flatten()
                n_texts = np.count_nonzero(np.diff(words.bounds))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(distinct_words) + 1),
                        "word": pa.concat_arrays(
                            [distinct_words, pa.nulls(1, pa.string())]
                        ),
                        "n": np.append(counts, len(words.values)),
                        "n_texts": np.append(np.zeros_like(counts), n_texts),
                    }
                )


def _sample_passages(
    texts: DataFrame, rows_per_language: int, language_count: int
) -> pa.Table:
    ranked = texts.withColumn("hash", xxhash64("text")).withColumn(
        "rank", expr(f"shiftrightunsigned(hash, 1) / {2.0**63}D * all_texts")
    )
    start = f"1 + pmod(hash, greatest(length(text) - {PASSAGE_CHARS}, 1))"
    sampled = ranked.filter(col("rank") <= rows_per_language).selectExpr(
        "rank", "label", f"substring(text, {start}, {PASSAGE_CHARS}) AS passage"
    )
    sorted_passages = sampled.distinct().orderBy("rank", "label")
    return sorted_passages.limit(rows_per_language * language_count).toArrow()


def _generate_code_switched_batches(
    passages: pa.Table,
) -> Iterator[tuple[Words, np.ndarray]]:
    """Yield batches of code-switched sentences built from short, shuffled runs of passage words."""
    words = extract_normalized_words(
        passages["passage"].combine_chunks().cast(pa.string()), digits=False
    )
    labels = passages["label"].to_numpy()[offsets_to_parent_indices(words.bounds)]
    rng, batch_count = random.Random(0), 0
    for epoch in count():
        if not len(labels) or (
            epoch >= _LEAST_EPOCHS and batch_count >= _LEAST_BATCHES
        ):
            return
        runs = []
        for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            while start < end:
                runs.append(
                    range(start, min(start + rng.randint(1, _MAX_RUN_LENGTH), end))
                )
                start = runs[-1].stop
        rng.shuffle(runs)
        for batch_start in range(0, len(runs), _RUNS_PER_BATCH):
            batch = runs[batch_start : batch_start + _RUNS_PER_BATCH]
            word_indices = np.fromiter(chain.from_iterable(batch), np.int64)
            starts = sizes_to_offsets([len(run) for run in batch])[
                :-1:_RUNS_PER_SENTENCE
            ]
            yield Words(
                words.values.take(word_indices), np.append(starts, len(word_indices))
            ), labels[word_indices]
            batch_count += 1


def _identify_languages_batch(shared: Broadcast, texts: pa.Array) -> pa.StructArray:
    languages, crf = shared.value
    is_classifiable = pc.and_(pc.match_substring_regex(texts, r"\pL"), bool(languages))
    words = extract_normalized_words(
        pc.if_else(is_classifiable, texts, ""), digits=False
    )
    text_indices = offsets_to_parent_indices(words.bounds)
    word_counts = np.diff(words.bounds)
    posteriors = crf.posteriors(words) if len(text_indices) else np.zeros((0, 1))
    posterior_sums = np.array(
        [np.bincount(text_indices, column, len(texts)) for column in posteriors.T],
        float,
    )
    label_names = pa.array([*languages, UNDETERMINED])

    word_labels = posteriors.argmax(axis=1)
    span_starts = np.flatnonzero(
        np.diff(text_indices * len(label_names) + word_labels, prepend=-1)
    )
    span_text_indices = text_indices[span_starts]
    spans = struct_array(
        lang=label_names.take(word_labels[span_starts]),
        first_word=span_starts - words.bounds[span_text_indices],
        end_word=np.append(span_starts, len(text_indices))[1:]
        - words.bounds[span_text_indices],
    )
    return struct_array(
        lang_pred=label_names.take(
            np.where(word_counts, posterior_sums.argmax(axis=0), len(languages))
        ),
        score=np.round(posterior_sums.max(axis=0) / np.maximum(word_counts, 1), 6),
        lang_spans=group_into_lists(spans, span_text_indices, len(texts)),
    )
