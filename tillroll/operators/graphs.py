"""Connected components and PageRank on undirected graphs stored as ``source, target`` edge lists.

Every iteration is materialized to shared storage, which truncates the lineage and limits the cost of a lost
executor to one iteration. Only counts and sums are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from tillroll.operators.joins import Lookup
from tillroll.operators.skew import SALT_COLUMN, KeySalter, repartition_by_keys
from tillroll.workspace import materialize, release

_HOPS_PER_JOB = 3
_MAX_ITERATIONS = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its smallest node. That node itself is omitted.

    Each pass points every node at its smallest neighbour, resolves the pointers to their roots and contracts
    the trees into single nodes. Two passes at least halve the node count, and pointer jumping shortens paths
    exponentially, so even long chains converge in few iterations.
    """
    remaining = Lookup(_canonicalize_edges(edges))
    roots_by_pass = []
    while remaining.rows:
        parents = remaining.frame.groupBy(col("source").alias("node")).agg(
            F.min("target").alias("component")
        )
        roots = _resolve_roots(Lookup(parents))
        remaining = Lookup(
            _canonicalize_edges(
                _remap_nodes(
                    _remap_nodes(remaining.frame, "source", roots), "target", roots
                )
            )
        )
        roots_by_pass.append(roots)
    # Work backwards from the last, smallest pass so that each node is processed only once.
    components = (
        roots_by_pass.pop()
        if roots_by_pass
        else remaining.select("source AS node", "target AS component")
    )
    for roots in reversed(roots_by_pass):
        components = Lookup(
            _remap_nodes(roots.frame, "component", components).union(components.frame)
        )
    return components.frame


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "greatest(source, target) AS source", "least(source, target) AS target"
    )
    return ordered.filter("source != target").distinct()


def _remap_nodes(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    joined = mapping.select(f"node AS {column}", "component AS _next").attach(
        df, [column]
    )
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")


def _resolve_roots(parents: Lookup) -> Lookup:
    while True:
        ancestors = parents.frame
        for _ in range(_HOPS_PER_JOB):
            ancestors = _remap_nodes(
                ancestors.withColumn("before", col("component")), "component", parents
            )
        parents = Lookup(ancestors, moved=expr("count_if(component != before)"))
        if not parents.measured["moved"]:
            return parents.select("node", "component")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each ``node``'s ``degree``, ``strength`` and weighted PageRank ``score``; scores average 1.

    ``edges`` must contain each edge once, with a positive ``weight``. With ``score = strength * level``, PageRank
    on an undirected graph is the symmetric, positive definite system

        strength(a) * level(a) - damping * sum(weight(a, b) * level(b)) = 1 - damping

    which the conjugate gradient method solves in far fewer passes over the edges than power iteration. The
    Chronopoulos and Gear (1989) variant is used because it needs only one action per pass. Iteration stops
    when the residuals guarantee that every score's relative error is within ``tolerance``.
    """
    directed_edges = materialize(edges).selectExpr(
        "stack(2, source, target, target, source) AS (node, other)", "weight"
    )
    nodes = Lookup(
        directed_edges.groupBy("node").agg(
            count("*").alias("degree"), F.sum("weight").alias("strength")
        )
    )
    if nodes.is_small:
        return _solve_conjugate_gradient(
            nodes.frame, directed_edges, None, damping, tolerance
        )
    # Partition the edges once, salting high-degree nodes, so that each pass shuffles only per-node values.
    salter = KeySalter(directed_edges, ["node"])
    salted_edges = (
        repartition_by_keys(salter.split(directed_edges), "node", SALT_COLUMN)
        .sortWithinPartitions("node", SALT_COLUMN)
        .persist()
    )
    try:
        return _solve_conjugate_gradient(
            nodes.frame, salted_edges, salter, damping, tolerance
        )
    finally:
        salted_edges.unpersist()


def _solve_conjugate_gradient(
    nodes: DataFrame,
    edges: DataFrame,
    salter: KeySalter | None,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Solve the PageRank system with the conjugate gradient method.

    The ``course`` column is the search direction. ``image`` and ``course_image`` are the products of the system
    matrix with the preconditioned residual and the search direction, respectively.
    """
    node_cols = ("node", "degree", "strength")
    initial_exprs = (
        "0D AS level",
        f"{1 - damping!r}D AS residual",
        "0D AS image",
        "0D AS course",
        "0D AS course_image",
    )
    state = Lookup(nodes.selectExpr(*node_cols, *initial_exprs))
    norm, momentum, step_size = None, 0.0, 0.0
    for _ in range(_MAX_ITERATIONS):
        direction = f"(residual / strength + {momentum!r}D * course)"
        direction_matvec = f"(image + {momentum!r}D * course_image)"
        updated = state.select(
            *node_cols,
            f"level + {step_size!r}D * {direction} AS level",
            f"residual - {step_size!r}D * {direction_matvec} AS residual",
            f"{direction} AS course",
            f"{direction_matvec} AS course_image",
        )
        inflow = (
            updated.select("node", "residual / strength AS share")
            .attach(edges, ["node"], "inner", salting=salter)
            .groupBy(col("other").alias("node"))
            .agg(expr("sum(weight * share) AS inflow"))
        )
        residual_matvec = expr(f"residual - {damping!r}D * inflow")
        previous_df = state.frame
        state = Lookup(
            updated.frame.join(inflow, "node")
            .withColumn("image", residual_matvec)
            .drop("inflow"),
            norm=expr("sum(residual * residual / strength)"),
            curvature=expr("sum(image * residual / strength)"),
            worst=expr("coalesce(max(abs(residual)), 0D)"),
        )
        release(previous_df)
        if state.measured["worst"] <= tolerance * (1 - damping):
            return state.frame.selectExpr(*node_cols, "strength * level AS score")
        previous_norm = norm
        norm = state.measured["norm"]
        curvature = state.measured["curvature"]
        if previous_norm is not None:
            momentum = norm / previous_norm
            curvature -= momentum * norm / step_size
        step_size = norm / curvature
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {_MAX_ITERATIONS} iterations"
    )
