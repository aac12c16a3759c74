"""Document keys and helpers for joining results back to documents, regardless of other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64

WHITESPACE = " \t\n\x0b\x0c\r"


def document_key() -> Column:
    """Build the `document` column, the join and sort key for documents.

    Keys sort by `doc_id`, nulls last. Different texts with the same id are distinct documents,
    ordered by text hash. Rows with the same id and text are the same document.
    """
    return struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    ).alias("document")


def join_document_results(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join `docs` to `results_df`, which must have at most one row per `document`."""
    result_cols = [name for name in results_df.columns if name != "document"]
    return (
        _pack_with_document_key(docs.drop(*result_cols))
        .join(results_df, "document", "left")
        .select("row.*", *result_cols)
    )


def select_distinct_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of `docs` for each `document` key in `keys_df`."""
    # With `keys_df` on the left, deduplication reuses the join's shuffle of the texts.
    return (
        keys_df.join(_pack_with_document_key(docs), "document")
        .dropDuplicates(["document"])
        .select("row.*")
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting columns of the same name."""
    field_names = df.select(struct_col).schema[0].dataType.names
    packed_df = df.select(struct("*").alias("row"), struct_col.alias("fields"))
    return packed_df.withColumn("row", col("row").dropFields(*field_names)).select(
        "row.*", "fields.*"
    )


def _pack_with_document_key(docs: DataFrame) -> DataFrame:
    return docs.select(struct("*").alias("row"), document_key())
