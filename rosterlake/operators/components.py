"""Connected components using randomized contraction.

In each iteration, every node selects the node with the lowest hash among itself and its neighbours as its root, and
the graph is contracted onto those roots. The graph shrinks by a constant factor each time, so even a long chain needs
only a logarithmic number of iterations, and converged components drop out. See Bögeholz, Brand and Todor,
"In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import stack_rows
from rosterlake.operators.joins import Lookup, lookup_join
from rosterlake.storage.scratch import materialize, write_scratch

EDGE_COLUMNS = ("node", "neighbour")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component`` (minimum node) and component ``size``.

    Nodes that only have self-loops are excluded.
    """
    # Write the edges to Parquet so Spark sees their actual size. A checkpoint would keep the planner's estimate,
    # which each iteration's joins multiply until planning takes longer than execution.
    edges, edge_count = write_scratch(_symmetrize_edges(edges_df.toDF(*EDGE_COLUMNS)))
    root_mappings = []
    while edge_count:
        root_lookup = Lookup.measure(_pick_roots(edges, seed=len(root_mappings)))
        root_mappings.append(root_lookup.rows)
        edges, edge_count = write_scratch(_contract_edges(edges, root_lookup))
    if not root_mappings:
        return edges.select(
            "node",
            F.col("node").alias("component"),
            F.lit(0).cast("bigint").alias("size"),
        )

    roots = materialize(_resolve_roots(root_mappings))
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots, components, ["root"], "inner").drop("root")


def _pick_roots(edges: DataFrame, seed: int) -> DataFrame:
    node, neighbour = (
        F.struct(F.xxhash64(name, F.lit(seed)).alias("rank"), F.col(name).alias("id"))
        for name in EDGE_COLUMNS
    )
    return edges.groupBy("node").agg(
        F.least(node, F.min(neighbour))["id"].alias("root")
    )


def _contract_edges(edges: DataFrame, root_lookup: Lookup) -> DataFrame:
    """Map both endpoints of each edge to their roots by mapping one endpoint and reversing the edge, twice."""
    contracted = edges.filter("node < neighbour")
    for _ in EDGE_COLUMNS:
        contracted = (
            root_lookup.join(contracted, ["node"], "inner")
            .select("neighbour", "root")
            .toDF(*EDGE_COLUMNS)
        )
    return _symmetrize_edges(contracted)


def _resolve_roots(root_mappings: list[DataFrame]) -> DataFrame:
    """Resolve each node's final root by composing the per-iteration mappings, starting from the last (smallest)."""
    roots = root_mappings[-1]
    for mapping in reversed(root_mappings[:-1]):
        joined = lookup_join(
            mapping, roots.toDF("root", "final_root"), ["root"], "left"
        )
        roots = joined.select("node", F.coalesce("final_root", "root").alias("root"))
    return roots


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("node != neighbour")
        .select(stack_rows(EDGE_COLUMNS, EDGE_COLUMNS, EDGE_COLUMNS[::-1]))
        .distinct()
    )
