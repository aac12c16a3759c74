"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve their input columns, whatever their names. Null texts are treated as empty,
ids may be null or duplicated, texts are never truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from starward.llm.decontamination import drop_contaminated
from starward.llm.host_quality import filter_by_quality
from starward.llm.line_dedup import remove_repeated_runs
from starward.llm.queries import (
    PIECE_MODEL,
    check_piece_round_trip,
    read_table,
    tokenizer_path,
)
from starward.llm.simhash import drop_near_duplicates
from starward.llm.stages import run_stages
from starward.scratch import new_scratch_path
from starward.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or from low-quality hosts."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated runs of lines, update `n_chars` and drop documents that become blank."""
    other_columns = struct("*").withField("text", lit("")).alias("row")
    deduped_df = remove_repeated_runs(docs.select(other_columns, "doc_id", "text"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    filtered_df = deduped_df.filter(
        (col("n_removed_lines") == 0) | col("text").rlike(r"\S")
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster and drop duplicate rows."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the data folder's `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token ids decode to the original text."""
    return check_piece_round_trip(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, writing each stage's output as Parquet to shared storage."""
    return run_stages(spark, STAGES, sf_dir, new_scratch_path(spark, "pipeline"))


def main(arguments: list[str] | None = None) -> None:
    """Write each stage's output to a persistent folder. Rerun to resume after a failure."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0], epilog=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="the folder for the stages' results"
    )
    args = parser.parse_args(arguments)
    run_stages(build_session(), STAGES, args.data, args.out)


if __name__ == "__main__":
    main()
