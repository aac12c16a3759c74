"""Connected components and PageRank, implemented with iterative joins and aggregations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from starward.operators.joins import balanced_join, splittable_join
from starward.scratch import checkpoint_and_measure, observe, materialize_to_parquet

# PageRank iterations per query. Higher values need fewer checkpoints but slow query optimization.
_STEPS_PER_CHECKPOINT = 6
# Out-degree above which a node is treated as skewed and its edges are split across tasks.
BUSY_NODE_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected edges (`a`, `b`) to `root`, its component's minimum node.

    Root nodes are excluded from the output. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so a long chain converges
    in a logarithmic number of iterations. Joins are salted for high-degree nodes, and neighbours
    are aggregated to a minimum rather than collected.
    """
    links = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    links, num_changed = _checkpoint_links(
        links.distinct().withColumn("moved", lit(True))
    )
    while num_changed:
        links, num_changed = _checkpoint_links(_small_star(_large_star(links), links))
    return links.selectExpr("high AS node", "low AS root")


def _checkpoint_links(links: DataFrame) -> tuple[DataFrame, int]:
    # Write to Parquet for accurate size statistics. A checkpoint would keep the planner's
    # estimate, which every self-join squares.
    observed, observation = observe(links, moved=count_if("moved"))
    return (
        materialize_to_parquet(observed.drop("moved"), "links"),
        observation.get["moved"],
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's low endpoint with that node's minimum neighbour, if it is lower."""
    min_neighbours = (
        links.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return balanced_join(
        links, min_neighbours, ["low"], "left", spread_by=["high"]
    ).selectExpr(
        "high",
        "low AS origin",
        "coalesce(least, low) AS low",
        "least IS NOT NULL AS moved",
    )


def _small_star(links: DataFrame, materialized_links: DataFrame) -> DataFrame:
    """Link each node and all its lower neighbours to the minimum among them.

    `materialized_links` has the same high endpoints and is cheaper to count.
    """
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("least"))
    joined = balanced_join(
        links,
        min_neighbours,
        ["high"],
        spread_by=["origin"],
        counted=materialized_links,
    )
    relinked = joined.selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low <> least AS moved",
    )
    return relinked.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of every `node`, with an L1 error below `tolerance`.

    `edges` has `source`, `target` and `weight`; a zero-weight edge only adds its endpoints as
    nodes. Each node distributes its score in proportion to its outgoing weights, and dangling nodes
    distribute theirs uniformly over all nodes.

    The scores are proportional to the solution of `x = 1 + damping * inflow(x)`, in which dangling
    nodes contribute nothing. Solving it needs no global aggregation within an iteration, so several
    iterations run as one query.
    """
    links, graph_stats = _build_weighted_links(edges, damping)
    is_skewed = (graph_stats["greatest_degree"] or 0) > BUSY_NODE_EDGES
    ranks = links.filter("is_self").selectExpr("source AS node", "1D AS x")
    if not graph_stats["nodes"]:
        return ranks.withColumnRenamed("x", "score")

    metrics = {
        "total": graph_stats["nodes"],
        "kept": graph_stats["nodes"] - graph_stats["passed_on"],
    }
    iteration_bound = math.log(tolerance * (1 - damping) / 4) / math.log(damping)
    for _ in range(math.ceil(2 * iteration_bound / _STEPS_PER_CHECKPOINT)):
        # Rescale so the undistributed rank sums to the node count, as it does at convergence.
        ranks = ranks.select(
            "node", (col("x") * (graph_stats["nodes"] / metrics["kept"])).alias("x")
        )
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranks = _update_ranks(
                links, ranks.selectExpr("node AS source", "x"), is_skewed
            )
        ranks, metrics = checkpoint_and_measure(
            ranks,
            total=F.sum("x"),
            kept=expr("sum(x * (1 - passed_on))"),
            change=expr("sum(abs(x - previous))"),
        )
        if (
            2 * metrics["change"] * damping / (1 - damping)
            <= tolerance * metrics["total"]
        ):
            return ranks.select("node", (col("x") / metrics["total"]).alias("score"))
    raise ArithmeticError(
        f"PageRank can't reach a tolerance of {tolerance} in double precision"
    )


def _build_weighted_links(edges: DataFrame, damping: float) -> tuple[DataFrame, dict]:
    """Return the edges plus a self-loop per node, along with graph statistics.

    Each edge's `share` is its damped transition probability.
    """
    endpoints = edges.selectExpr(
        "inline(array(struct(source, weight), struct(target AS source, 0L AS weight)))"
    )
    nodes = endpoints.groupBy("source").agg(
        expr("sum(weight) AS out_weight"), expr("count_if(weight > 0) AS degree")
    )
    out_edges = splittable_join(
        edges.filter("weight > 0"), nodes, ["source"]
    ).selectExpr(
        "source",
        "target",
        f"{damping}D * weight / out_weight AS share",
        "false AS is_self",
    )
    self_loops = nodes.selectExpr(
        "source",
        "source AS target",
        "0D AS share",
        "true AS is_self",
        f"if(degree > 0, {damping}D, 0D) AS passed_on",
        "degree",
    )
    return checkpoint_and_measure(
        out_edges.unionByName(self_loops, allowMissingColumns=True),
        nodes=count_if("is_self"),
        passed_on=F.sum("passed_on"),
        greatest_degree=F.max("degree"),
    )


def _update_ranks(links: DataFrame, ranks: DataFrame, is_skewed: bool) -> DataFrame:
    if is_skewed:
        contributions = splittable_join(links, ranks, ["source"])
    else:
        # Ranks are already partitioned by node, so an iteration costs one shuffle and no sort.
        contributions = links.join(ranks.hint("shuffle_hash"), "source")
    return contributions.groupBy(expr("target AS node")).agg(
        expr("1 + sum(x * share) AS x"),
        expr("max(x) FILTER (WHERE is_self) AS previous"),
        expr("max(passed_on) AS passed_on"),
    )
