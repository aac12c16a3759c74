"""Test that each pipeline stage removes the documents it targets and retains clean documents."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from starward.llm.queries import PIECE_MODEL
from starward.llm.stages import run_stages
from starward.scratch import materialize_to_parquet
from starward.sources.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    vocabulary_file,
    with_clashing_columns,
)
from tests.support import values

BENCHMARK_ITEM = random_text(50, 25)


def write_data_dir(spark, folder, rows: list[tuple]) -> str:
    docs_df = documents(spark, rows).selectExpr(
        "*", "'a' AS source", "bigint(length(text)) n_chars"
    )
    with_clashing_columns(docs_df).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = create_small_df(
        spark, [(1, BENCHMARK_ITEM)], {"item_id": "bigint", "text": "string"}
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path):
    shared_passage = random_text(51, 60)
    short_lines = random_text(52, 22).replace(" ", "\n", 1)
    injected_docs = {
        100: f"{random_text(53, 30)}\n{shared_passage}",
        101: f"{shared_passage}\n{random_text(54, 30)}",
        102: shared_passage,
        103: short_lines,
        104: short_lines.upper(),
        105: f"{random_text(55, 30)} {BENCHMARK_ITEM.replace(' ', ' edited ', 1)}",
    }
    folder = write_data_dir(spark, tmp_path, [*EDGE_CASE_ROWS, *injected_docs.items()])
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.filter("n_chars <> length(text)").isEmpty()
        )
        docs_df = materialize_to_parquet(stage(spark, docs_df, folder), name)
        ids_by_stage[name] = values(docs_df, "doc_id")
    assert ids_by_stage == {
        "quality_rules": [10, 20, 20, 21, 21, 100, 101, 102, 103, 104, 105, None],
        "line_dedup": [10, 20, 20, 21, 21, 100, 101, 103, 104, 105, None],
        "near_dedup": [10, 20, 21, 21, 100, 101, 103, 105, None],
        "decontamination": [10, 20, 21, 21, 100, 101, 103, None],
        "sentence_pieces": [10, 20, 21, 21, 100, 101, 103, None],
    }
    piece_ids = SentencePieceProcessor(model_file=vocabulary_file(PIECE_MODEL)).encode(
        random_text(54, 30)
    )
    assert values(docs_df.filter("doc_id = 101"), "piece_ids", "round_trip") == [
        (piece_ids, True)
    ]


def test_removes_exact_duplicates_entirely(spark, tmp_path):
    vocabulary_file(PIECE_MODEL)
    texts = [
        f"{random_text(60, 60)}\n{random_text(61, 4)}",
        f"{random_text(62, 60)}\n{random_text(63, 5)}\n\n{random_text(64, 3)}",
        random_text(52, 22),
    ]
    folder = write_data_dir(spark, tmp_path, list(enumerate(texts * 2)))
    assert values(corpus_pipeline.run(spark, folder), "doc_id") == [0, 1, 2]


def test_resumes_from_failed_stage(spark, tmp_path):
    folder = write_data_dir(spark, tmp_path, list(enumerate("abcdef")))
    output_dir = f"{tmp_path}/out"
    started_stages = []

    def make_filter_stage(name: str, condition: str) -> tuple:
        return name, lambda spark, df, folder: started_stages.append(name) or df.filter(
            condition
        )

    first_stage = make_filter_stage("first", "doc_id > 0")
    with pytest.raises(Exception, match="lost"):
        failing_stage = make_filter_stage(
            "second", "if(doc_id = 4, raise_error('lost'), true)"
        )
        run_stages(spark, [first_stage, failing_stage], folder, output_dir)
    result_df = run_stages(
        spark,
        [first_stage, make_filter_stage("second", "doc_id < 5")],
        folder,
        output_dir,
    )
    assert values(result_df, "doc_id") == [1, 2, 3, 4] and started_stages == [
        "first",
        "second",
        "second",
    ]
    with pytest.raises(FileExistsError):
        run_stages(spark, [first_stage], folder, output_dir)


def test_empty_input_returns_empty_result(spark, tmp_path):
    vocabulary_file(PIECE_MODEL)
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).isEmpty()
