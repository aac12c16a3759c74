"""Fuzzy matching of registrations with the same address and identical or near-identical names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starward.functions.text import full_name, normalize_match_key
from starward.operators.joins import splittable_join
from starward.operators.similarity import near_texts
from starward.scratch import checkpoint
from starward.sources.extracts import read_latest_extract
from starward.sources.frames import union_by_name

_ADDRESS_COLUMNS = ["zip_code", "address"]


def find_near_duplicates(patients: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return pairs of patients at the same address whose full names are within `max_edits` edits.

    Compares distinct names rather than patients and joins ids back only to matching names. This
    avoids an explosion of candidate pairs at a care home or a placeholder address.
    """
    candidates = patients.select(
        "patient_id",
        "zip_code",
        normalize_match_key("address").alias("address"),
        normalize_match_key(full_name()).alias("name"),
    ).dropna()
    shared_addresses = candidates.groupBy(*_ADDRESS_COLUMNS).count().filter("count > 1")
    candidates = checkpoint(
        splittable_join(candidates, shared_addresses, _ADDRESS_COLUMNS, "left_semi")
    )

    name_counts = candidates.groupBy(*_ADDRESS_COLUMNS, "name").count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        *_ADDRESS_COLUMNS, "name AS text_a", "name AS text_b"
    )
    fuzzy_matches = near_texts(
        name_counts.drop("count"), _ADDRESS_COLUMNS, "name", max_edits
    )
    pairs = union_by_name([exact_matches.withColumn("edits", lit(0)), fuzzy_matches])
    for side in "ab":
        id_lookup = candidates.withColumnsRenamed(
            {"name": f"text_{side}", "patient_id": f"id_{side}"}
        )
        pairs = splittable_join(pairs, id_lookup, [*_ADDRESS_COLUMNS, f"text_{side}"])
    return pairs.filter("edits > 0 OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS patient_id_a",
        "greatest(id_a, id_b) AS patient_id_b",
        "zip_code",
        "edits AS edit_distance",
    )


def patient_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate registrations in the latest extract, for the front desk to merge."""
    return find_near_duplicates(read_latest_extract(spark, data_dir, "patients"))
