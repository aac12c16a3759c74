"""Group near-duplicate documents by the SimHash of their word shingles (Charikar, 2002).

Fingerprints are deduplicated first, so any number of copies adds only one row to the search.
Similar pairs are found through a pivot distance table, and each connected component is a group.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starward.llm.documents import document_key, select_distinct_documents
from starward.llm.pivot_join import find_similar_pairs
from starward.llm.tasks import map_texts
from starward.operators.graph import connected_components
from starward.operators.joins import balanced_join
from starward.scratch import materialize_to_parquet

HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the `doc_id`, signed `fingerprint` and `component_id` of each input row.

    Documents are linked if the Hamming distance between their fingerprints is at most
    `max_distance`, and `component_id` is the smallest id in the connected component. Texts without
    words, including nulls, have fingerprint zero and are linked like any other.

    Rows with null ids are linked too; a group with only null ids has a null `component_id`.
    Duplicate rows share a group, and different texts with the same id are assigned independently.
    Texts are read in full, other columns are ignored, and empty input produces an empty result.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    representatives = _find_group_representatives(fingerprints, max_distance).select(
        "fingerprint", "leader"
    )
    grouped = balanced_join(
        fingerprints, representatives, ["fingerprint"], spread_by=["document"]
    )
    return grouped.selectExpr(
        "document.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row of `docs`, unchanged, per group from `near_duplicate_groups`.

    The row with the smallest `document_key` is kept, and only once even if it is duplicated.
    """
    representatives = _find_group_representatives(
        _materialize_fingerprints(docs, shingle_words), max_distance
    )
    return select_distinct_documents(
        docs, representatives.filter("first = leader").selectExpr("leader AS document")
    )


def simhash(shingle_words: int) -> Column:
    """Compute the fingerprint of `text` as the bitwise majority of its shingles' XXH64 hashes.

    A bit is set if it is set in over half of the hashes. Words are split on ASCII whitespace, with
    A to Z lowercased. A shingle is `shingle_words` words joined by spaces, or all the words if
    there are fewer. Every occurrence of a repeated shingle counts.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return map_texts(partial(_fingerprint_batch, shingle_words=shingle_words), "long")


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    contents = texts.cast(pa.binary()).to_pylist()
    return pa.array(
        [_compute_fingerprint(content, shingle_words) for content in contents],
        pa.int64(),
    )


def _compute_fingerprint(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints = docs.select(
        document_key(), simhash(shingle_words).alias("fingerprint")
    )
    return materialize_to_parquet(fingerprints, "simhashes")


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct `fingerprint` to its `first` document and group representative (`leader`)."""
    first_docs = fingerprints.groupBy("fingerprint").agg(
        F.min("document").alias("first")
    )
    first_docs = materialize_to_parquet(first_docs, "distinct-simhashes")
    non_roots = connected_components(find_similar_pairs(first_docs, max_distance))
    roots = non_roots.selectExpr("root AS node", "root").distinct()
    members = non_roots.union(roots).withColumnRenamed("node", "fingerprint")
    representatives = (
        members.join(first_docs, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("leader"))
    )
    assignments = balanced_join(
        members, representatives, ["root"], spread_by=["fingerprint"], counted=non_roots
    )
    return first_docs.join(assignments, "fingerprint", "left").selectExpr(
        "fingerprint", "first", "coalesce(leader, first) AS leader"
    )
