"""Hamming-distance similarity self-join of 64-bit fingerprints, using a pivot distance table.

The table holds each fingerprint's distances to 64 reference fingerprints, the pivots. By the
triangle inequality, the largest difference in any coordinate is a lower bound on the distance
between two fingerprints. Pairs whose bound exceeds the threshold are pruned, and the remaining
candidates are verified with the exact Hamming distance.

The pivots also provide blocking keys, so most pairs are never generated. Besides an origin there
are 16 pivot families, each differing from the origin only within its own four-bit block. A family's
coordinates, minus the origin's, depend only on that block. Fingerprints `d` bits apart therefore
differ in at most `d` families and can be matched by an equi-join on a *cell*: a bucket in which
some families are wildcards (the `open` mask) and the rest must match. Oversized cells are split
again on their wildcard families, so no pair is missed and no large group is self-joined.
"""

import json
import random
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    expr,
    from_json,
    greatest,
    lit,
    xxhash64,
)

from starward.operators.joins import balanced_join
from starward.scratch import materialize_to_parquet
from starward.sources.frames import union_by_name

_NUM_FAMILIES = 16
# Bits in which a family's pivots differ from the origin. Their distances determine all four bits.
_FAMILY_MASKS = (0b1011, 0b1101, 0b1110)
# Random pivots independent of the origin, used only to tighten the lower bound.
_NUM_FREE_PIVOTS = 15


def _to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def _generate_pivots() -> list[int]:
    rng = random.Random(0)
    origin, *free_pivots = (rng.getrandbits(64) for _ in range(1 + _NUM_FREE_PIVOTS))
    family_pivots = [
        origin ^ mask << 4 * family
        for mask in _FAMILY_MASKS
        for family in range(_NUM_FAMILIES)
    ]
    return [_to_signed_int64(pivot) for pivot in (origin, *family_pivots, *free_pivots)]


PIVOTS = _generate_pivots()


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, cell_limit: int = 256
) -> DataFrame:
    """Return all pairs `a` < `b` of `fingerprint` values at most `max_distance` bits apart.

    `cell_limit` affects only performance, never the result. Larger cells are split until only
    `max_distance` wildcard families remain, which leaves at most `16 ** max_distance` members.
    """
    if not 0 <= max_distance < _NUM_FAMILIES:
        raise ValueError(f"max_distance must be from 0 to {_NUM_FAMILIES - 1}")
    pivot_distances = materialize_to_parquet(
        _compute_pivot_distances(fingerprints), "pivot-distances"
    )
    # A set of families is encoded as a bitmask covering their four-bit blocks.
    members, wildcard_masks, pair_dfs = (
        pivot_distances.withColumn("open", expr("-1L")),
        {2**64 - 1},
        [],
    )
    while True:
        submasks_by_mask = {
            mask: _get_covering_subsets(mask, max_distance) for mask in wildcard_masks
        }
        cells, wildcard_masks = _split_cells(members, submasks_by_mask), set(
            chain(*submasks_by_mask.values())
        )
        cell_counts = cells.groupBy("cell", "open").count().filter("count > 1")
        is_oversized = (col("count") > cell_limit) & (
            bit_count("open") > 4 * max_distance
        )
        candidate_cells = materialize_to_parquet(
            cell_counts.select("cell", is_oversized.alias("crowded")), "pivot-cells"
        )
        cell_members = materialize_to_parquet(
            balanced_join(cells, candidate_cells, ["cell"], spread_by=["fingerprint"]),
            "pivot-members",
        )
        pair_dfs.append(
            _verify_candidate_pairs(cell_members.filter("NOT crowded"), max_distance)
        )
        members = cell_members.filter("crowded").select(*members.columns)
        if members.isEmpty():
            return union_by_name(pair_dfs).distinct()


def _compute_pivot_distances(fingerprints: DataFrame) -> DataFrame:
    """Compute each fingerprint's pivot `distances` and family `offsets` from its origin distance.

    Offsets range from -3 to 3. The first, second and third offsets of each family are packed into
    three longs, at the position of the family's four-bit block.
    """
    distances = (bit_count(col("fingerprint").bitwiseXOR(pivot)) for pivot in PIVOTS)
    offsets = f"""transform(sequence(0, {len(_FAMILY_MASKS) - 1}), member -> aggregate(
        reverse(slice(distances, 2 + member * {_NUM_FAMILIES}, {_NUM_FAMILIES})),
        0L, (packed, distance) -> shiftleft(packed, 4) | (distance - distances[0] + 3)))"""
    coordinates = array(*distances).cast("array<tinyint>").alias("distances")
    return fingerprints.select("fingerprint", coordinates).withColumn(
        "offsets", expr(offsets)
    )


def _get_covering_subsets(wildcard_mask: int, max_distance: int) -> list[int]:
    """Return submasks such that any `max_distance` wildcard families fall within one of them."""
    families = [
        0xF << 4 * family
        for family in range(_NUM_FAMILIES)
        if wildcard_mask >> 4 * family & 1
    ]
    n_groups = min(max_distance + 2, len(families))
    groups = [sum(families[start::n_groups]) for start in range(n_groups)]
    return [sum(subset) for subset in combinations(groups, max_distance)]


def _split_cells(
    members: DataFrame, submasks_by_mask: dict[int, list[int]]
) -> DataFrame:
    """Explode each member into one `cell` per submask of its wildcard mask."""
    signed_submasks = {
        _to_signed_int64(mask): list(map(_to_signed_int64, submasks))
        for mask, submasks in submasks_by_mask.items()
    }
    submask_lookup = from_json(
        lit(json.dumps(signed_submasks)), "map<string, array<long>>"
    )
    masked_offsets = (
        expr(f"offsets[{member}] & ~narrowed") for member in range(len(_FAMILY_MASKS))
    )
    return (
        members.withColumn(
            "narrowed", explode(submask_lookup[col("open").cast("string")])
        )
        .withColumns(
            {
                "cell": xxhash64("open", "narrowed", *masked_offsets),
                "open": col("narrowed"),
            }
        )
        .drop("narrowed")
    )


def _verify_candidate_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    left = members.selectExpr("cell", "fingerprint AS a", "distances AS from_a")
    right = members.selectExpr("cell", "fingerprint AS b", "distances AS from_b")
    candidates = (
        left.join(right, "cell")
        .filter("a < b")
        .filter(_distance_lower_bound() <= max_distance)
    )
    return candidates.filter(f"bit_count(a ^ b) <= {max_distance}").select("a", "b")


def _distance_lower_bound() -> Column:
    return greatest(
        *(expr(f"abs(from_a[{i}] - from_b[{i}])") for i in range(len(PIVOTS)))
    )
