"""Find the root of every node in a forest of arbitrary depth."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.storage.scratch import materialize


def with_roots(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Add each node's ``root`` and ``depth``. A root has a null parent and depth 0.

    Node IDs must be unique and the graph must be acyclic. Uses pointer jumping, which takes about
    log2(max depth) iterations and materializes only the nodes still being resolved. ``nodes`` is
    scanned several times, so pass in a materialized DataFrame.
    """
    has_parent = F.col(parent_col).isNotNull()
    roots = nodes.where(~has_parent).withColumns(
        {"root": F.col(node_col), "depth": F.lit(0)}
    )
    unresolved = nodes.where(has_parent).withColumns(
        {"root": F.col(parent_col), "depth": F.lit(1), "_arrived": F.lit(False)}
    )
    resolved: list[DataFrame] = []
    while not unresolved.isEmpty():
        non_roots = reduce(DataFrame.unionByName, resolved, unresolved)
        ancestors = non_roots.selectExpr(
            f"`{node_col}` AS root",
            "root AS _next",
            "depth AS _steps",
            "_arrived AS _final",
        )
        advanced = unresolved.join(ancestors, "root", "left").select(
            *nodes.columns,
            F.coalesce("_next", "root").alias("root"),
            (F.col("depth") + F.coalesce("_steps", F.lit(0))).alias("depth"),
            F.coalesce("_final", F.lit(True)).alias("_arrived"),
        )
        materialized = materialize(advanced, "forest")
        resolved.append(materialized.where("_arrived"))
        unresolved = materialized.where("NOT _arrived")
    return reduce(
        DataFrame.unionByName, [df.drop("_arrived") for df in resolved], roots
    )
