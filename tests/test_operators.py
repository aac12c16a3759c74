"""Test operators against plain Python implementations on small random datasets."""

from collections import defaultdict
from decimal import Decimal
from itertools import accumulate
from random import Random
from statistics import median_low

import pytest
from pyspark.sql.functions import col, desc, lit

from starward.operators import graph
from starward.operators.integrity import Constraints
from starward.operators.keys import assign_surrogate_keys
from starward.operators.median import lower_median
from starward.operators.ordered import (
    add_previous_non_null,
    add_row_numbers,
    add_exclusive_prefix_sum,
)
from starward.operators.series import fill_missing_days
from starward.sources.frames import create_small_df
from tests.brute_force import exact_page_rank
from tests.support import DAY_1, DAY_2, DAY_3, DAY_4, values

pytestmark = pytest.mark.usefixtures("many_partitions")

ORDER_COLUMNS = ["owner", "position"]
EDGE_SCHEMA = {"source": "bigint", "target": "bigint", "weight": "bigint"}


@pytest.fixture
def ordered_rows() -> list[tuple]:
    """Return sorted rows skewed toward one owner, with a run of nulls longer than a partition."""
    rng = Random(1)
    owners = sorted(rng.choice([1, 5, 5, 5, 5, 9]) for _ in range(300))
    return [
        (owner, position, None if 60 < position < 200 else rng.choice([None, position]))
        for position, owner in enumerate(owners)
    ]


def make_shuffled_df(spark, rows):
    shuffled = Random(2).sample(rows, len(rows))
    return create_small_df(
        spark, shuffled, dict.fromkeys([*ORDER_COLUMNS, "value"], "bigint")
    )


def test_row_numbers_are_consecutive(spark, ordered_rows):
    result_df = add_row_numbers(
        make_shuffled_df(spark, ordered_rows), ORDER_COLUMNS, "number", after=40
    )
    assert values(result_df, "position", "number") == [(i, i + 41) for i in range(300)]


def test_exclusive_prefix_sum(spark, ordered_rows):
    result_df = add_exclusive_prefix_sum(
        make_shuffled_df(spark, ordered_rows), ORDER_COLUMNS, col("value"), "before"
    )
    expected = accumulate((value or 0 for *_, value in ordered_rows[:-1]), initial=0)
    assert values(result_df, "position", "before") == list(enumerate(expected))


def test_previous_non_null_crosses_partition_boundaries(spark, ordered_rows):
    result_df = add_previous_non_null(
        make_shuffled_df(spark, ordered_rows), ORDER_COLUMNS, col("value"), "before"
    )
    lagged_values = [None, *(value for *_, value in ordered_rows[:-1])]
    expected = accumulate(
        lagged_values, lambda last, value: last if value is None else value
    )
    assert values(result_df, "position", "before") == list(enumerate(expected))


def test_new_surrogate_keys_are_unique_above_last_key_and_order_independent(spark):
    df = spark.range(500).selectExpr("id", "if(id < 100, id + 1, NULL) AS key")
    keys = dict(values(assign_surrogate_keys(df, "key", ["id"], last_key=150)))
    assert [keys[existing_id] for existing_id in range(100)] == list(range(1, 101))
    assert (
        len(set(keys.values())) == 500
        and min(keys[new_id] for new_id in range(100, 500)) > 150
    )
    reordered_df = df.repartition(3).sortWithinPartitions(desc("id"))
    assert (
        dict(values(assign_surrogate_keys(reordered_df, "key", ["id"], last_key=150)))
        == keys
    )


def test_constraints_count_violations_per_rule(spark):
    columns = {"key": "bigint", "parent": "int", "flag": "int"}
    rows = [(1, 7, 0), (1, 8, 2), (2, 8, 3), (None, None, 1), (None, 7, 1)]
    constraints = Constraints(
        unique={"key": "key"},
        forbidden={"a bad flag": "flag NOT IN (0, 1)", "a negative key": "key < 0"},
        references={"parent": spark.range(5, 8).toDF("parent")},
    )
    expected = [("a bad flag", 2), ("a repeated key", 2), ("an unknown parent", 2)]
    assert (
        values(constraints.violations(create_small_df(spark, rows, columns)))
        == expected
    )


def test_fill_missing_days_fills_gaps_and_pads_both_ends(spark):
    columns = {"name": "string", "day": "date", "count": "int"}
    daily_df = create_small_df(
        spark, [("a", DAY_1, 5), ("a", DAY_3, 6), ("b", DAY_2, 7)], columns
    )
    expected = [("a", DAY_1, 5), ("a", DAY_2, None), ("a", DAY_3, 6), ("b", DAY_2, 7)]
    assert values(fill_missing_days(daily_df, ["name"], "day")) == expected
    padded_df = fill_missing_days(
        daily_df, ["name"], "day", first=lit(DAY_1), last=lit(DAY_4)
    )
    assert [count for *_, count in values(padded_df)] == [
        5,
        None,
        6,
        None,
        None,
        7,
        None,
        None,
    ]


def test_lower_median_is_exact(spark):
    rng = Random(3)
    centres = [0, -7, 120, 10**14]
    rows = [
        (group, rng.choice(centres) + Decimal(rng.randint(-9, 9)) / 10_000)
        for group in rng.choices(range(30), [200, *[1] * 29], k=1000)
    ]
    amounts = defaultdict(list)
    for group, amount in rows:
        amounts[group].append(amount)
    rows_with_nulls = [*rows, (0, None), (99, None)]
    charges_df = create_small_df(
        spark, rows_with_nulls, {"owner": "int", "amount": "decimal(19,4)"}
    )
    medians = dict(values(lower_median(charges_df, ["owner"], "amount", "median")))
    assert medians == {
        group: median_low(group_amounts) for group, group_amounts in amounts.items()
    }


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(5).sample(range(100, 400), 300)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 600))]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7)]
    roots_df = graph.connected_components(
        create_small_df(spark, edges, {"a": "bigint", "b": "bigint"})
    )
    star_roots = dict.fromkeys([*range(501, 600), 999], 500)
    assert (
        dict(values(roots_df))
        == {2: 1, 3: 1} | dict.fromkeys(range(101, 400), 100) | star_roots
    )


@pytest.mark.parametrize("busy_node_edges", [graph.BUSY_NODE_EDGES, 2])
def test_page_rank_converges_to_exact_solution(spark, monkeypatch, busy_node_edges):
    monkeypatch.setattr(graph, "BUSY_NODE_EDGES", busy_node_edges)
    rng = Random(6)
    weights = {tuple(rng.sample(range(12), 2)): rng.randint(1, 9) for _ in range(40)}
    # Add a dangling node, a two-node cycle with no exit, and an isolated node.
    weights |= {(0, 20): 5, (1, 30): 1, (30, 31): 1, (31, 30): 1, (40, 40): 0}
    edges_df = create_small_df(
        spark, [(*edge, weight) for edge, weight in weights.items()], EDGE_SCHEMA
    )
    scores = dict(values(graph.page_rank(edges_df)))
    expected = exact_page_rank(weights)
    assert scores.keys() == expected.keys()
    assert sum(abs(scores[node] - expected[node]) for node in expected) < 1e-9
