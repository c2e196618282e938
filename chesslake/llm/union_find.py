"""Connected components via distributed union-find, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chesslake.llm.tables import broadcast_if_small, materialize_to_storage


def with_root(
    df: DataFrame, roots: DataFrame, node_column: str, name: str
) -> DataFrame:
    """Set column ``name`` to the root of ``node_column``, or the node itself if not in ``roots``."""
    root_lookup = roots.select(
        F.col("node").alias(node_column), F.col("root").alias("_root")
    )
    return (
        df.join(root_lookup, node_column, "left")
        .withColumn(name, F.coalesce("_root", node_column))
        .drop("_root")
    )


def _build_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.filter("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
    return materialize_to_storage(edges.distinct())


def _hook_and_compress(edges: DataFrame) -> DataFrame:
    """Hook each node to its minimum smaller neighbour, then compress paths by pointer jumping."""
    forest = materialize_to_storage(
        edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    )
    while True:
        parents = broadcast_if_small(forest)
        grandparents = with_root(forest, parents, "root", "grandparent")
        if grandparents.filter("grandparent != root").isEmpty():
            return parents
        forest = materialize_to_storage(
            grandparents.selectExpr("node", "grandparent AS root")
        )


def find_roots(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the minimum node of its connected component.

    ``pairs`` holds the edges in columns ``a`` and ``b``; self-loops and edges with a null endpoint
    are ignored. A tree that does not merge in one iteration must merge in the next, so the number
    of iterations is logarithmic. The result can be passed directly to :func:`with_root`.
    """
    edges, forests = _build_edges(pairs), []
    while not edges.isEmpty():
        forests.append(forest := _hook_and_compress(edges))
        edges = _build_edges(
            with_root(with_root(edges, forest, "a", "a"), forest, "b", "b")
        )
    if len(forests) == 1:
        return forests[0]
    roots = edges.toDF("node", "root")
    for forest in forests:
        roots = forest.unionByName(with_root(roots, forest, "root", "root"))
    return broadcast_if_small(materialize_to_storage(roots))
