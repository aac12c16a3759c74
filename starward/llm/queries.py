"""Queries that run each operator on a full table in a data directory, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha1,
    sha2,
    transform,
    when,
)

from starward.llm.decontamination import find_leaks
from starward.llm.host_quality import evaluate_document_quality
from starward.llm.language_id import identify_languages, train_language_model
from starward.llm.line_dedup import remove_repeated_runs
from starward.llm.secret_scan import BASE_RULES, find_secrets
from starward.llm.sentence_pieces import encode_pieces
from starward.llm.simhash import near_duplicate_groups
from starward.llm.token_files import read_token_files, write_token_files
from starward.llm.toxicity import score_toxicity, train_toxicity_model
from starward.llm.warc import sha1_to_base32, read_warc, write_warc
from starward.operators.joins import broadcast_if_small
from starward.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `pages`, `benchmark` or `labels`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from each document and report the removed line ranges."""
    return remove_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicates as revisits, and summarize the records read back."""
    output_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir, min_revisit_bytes=0)
    # A revisit record has no payload; its headers hold the size and digest of the original payload.
    is_response = col("record_type") == "response"
    declared_size = expr("bigint(http_headers['content-length'])")
    declared_digest = expr("substring_index(headers['warc-payload-digest'], ':', -1)")
    size = when(is_response, length("payload")).otherwise(declared_size)
    digest = when(is_response, sha1_to_base32(col("sha1"))).otherwise(declared_digest)
    records = read_warc(spark, output_dir).withColumn("sha1", sha1("payload"))
    return records.select(
        expr("bigint(headers['page-id']) AS page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        expr("bigint(headers['refers-to-page-id']) AS refers_to"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group (3-word shingles, within 2 bits)."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as range-coded token ids, then read back a summary of each one."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, tokenizer_path(BYTE_TOKENIZER), EOS_TOKEN_ID)
    return read_token_files(spark, output_dir, with_ids=False)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items, locations and edits."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).selectExpr(
        "doc_id", "size(leaks) > 0 AS contaminated", "size(leaks) AS n_leaks", "leaks"
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return check_piece_round_trip(
        read_table(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL)
    )


def check_piece_round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id`, `piece_ids`, `n_pieces` and `round_trip` (whether encoding is lossless)."""
    encoded = encode_pieces(docs.select("doc_id", "text"), model_path, verify=True)
    return encoded.selectExpr(
        "doc_id", "piece_ids", "size(piece_ids) AS n_pieces", "round_trip"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = train_language_model(docs.filter("NOT held_out").select("text", "lang"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(_assign_fold(5) != 0)
        .select("doc_id", "toxic")
    )
    labelled_docs = docs.join(
        broadcast_if_small(labels, labels.count(), row_bytes=48), "doc_id"
    )
    return score_toxicity(docs, train_toxicity_model(labelled_docs)).select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the base and host checks."""
    return evaluate_document_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold by hashing `doc_id`. Null ids get fold -1, which is never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds, lit(-1))
