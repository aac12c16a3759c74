"""Test the corpus queries on sample data against SQL specs, Python references or held-out labels."""

import hashlib

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starward.llm import queries
from starward.specs import load_spec_sql
from tests.llm.corpus import sort_rows, vocabulary_file
from tests.llm.test_line_dedup import brute_force_dedup
from tests.llm.test_secret_scan import reference_scan
from tests.support import values


@pytest.fixture(scope="module")
def texts(spark, sample_dir) -> dict[int, str]:
    return dict(
        values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )


@pytest.mark.parametrize("query", [queries.warc_round_trip, queries.quality_verdicts])
def test_query_matches_sql_spec(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_spec_sql(query)).fetchall()
    assert values(query(spark, sample_dir)) == sort_rows(expected)


def test_line_dedup(spark, sample_dir, texts):
    expected = list(zip(texts, brute_force_dedup(list(texts.values()), 3, 200)))
    assert values(queries.line_dedup(spark, sample_dir), "doc_id", "text") == expected


def test_simhash_assigns_exact_duplicates_to_same_group(spark, sample_dir, texts):
    rows = values(queries.simhash_groups(spark, sample_dir))
    assert [doc_id for doc_id, *_ in rows] == list(texts)
    assert all(
        f"{int(simhash, 16):016x}" == simhash and group_id <= doc_id
        for doc_id, simhash, group_id in rows
    )
    assert len({(texts[doc_id], group_id) for doc_id, _, group_id in rows}) == len(
        set(texts.values())
    )


def test_secret_spans(spark, sample_dir, texts):
    def build_expected(text: str) -> tuple:
        spans = reference_scan(text)
        kinds = [span[0] for span in spans]
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = map(kinds.count, ("assign", "access", "hex"))
        return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized

    actual = values(queries.secret_spans(spark, sample_dir))
    assert actual == [(doc_id, *build_expected(text)) for doc_id, text in texts.items()]


def test_benchmark_leaks_match_injected_passages(spark, sample_dir, texts):
    items = values(queries.read_table(spark, sample_dir, "benchmark"), "text")
    expected_ids = [
        doc_id
        for doc_id, text in texts.items()
        if any(item.lower() in text.lower() for item in items)
    ]
    contaminated_df = queries.benchmark_leaks(spark, sample_dir).filter("contaminated")
    assert expected_ids and values(contaminated_df, "doc_id") == expected_ids


def test_both_encodings_cover_every_document(spark, sample_dir, texts):
    vocabulary_file(queries.PIECE_MODEL)
    doc_ids, offsets, sizes, _ = zip(
        *values(queries.token_file_round_trip(spark, sample_dir))
    )
    assert list(doc_ids) == list(texts) and offsets[-1] == sum(sizes[:-1])
    pieces_df = queries.sentence_piece_round_trip(spark, sample_dir)
    assert values(pieces_df.filter("round_trip"), "doc_id") == list(texts)


def test_language_accuracy_on_held_out_data(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    predictions_df = queries.language_predictions(spark, sample_dir)
    held_out_df = predictions_df.filter("held_out").join(docs_df, "doc_id")
    count, accuracy = held_out_df.agg(
        F.count("*"), expr("avg(int(lang = lang_pred))")
    ).first()
    assert 200 < count < 300 and accuracy > 0.98


def test_toxicity_recall_and_precision_on_held_out_data(spark, data_root):
    labels_df = queries.read_table(spark, data_root / "sf0.1", "labels")
    scored_df = queries.toxicity_scores(spark, data_root / "sf0.1").filter("held_out")
    outcomes = values(scored_df.join(labels_df, "doc_id"), "toxic", "predicted")
    true_pos, false_neg, false_pos = (
        outcomes.count(pair) for pair in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_pos / (true_pos + false_pos) > 0.95
    )
