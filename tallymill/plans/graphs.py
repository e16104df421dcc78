"""Algorithms on undirected graphs.

Each iteration is materialized, so losing an executor only recomputes one iteration.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.plans.joins import lookup_join
from tallymill.plans.kernels import label_components
from tallymill.plans.limits import EDGES_PER_TASK
from tallymill.plans.scratch import ScratchTable, stores_result

_MAX_ITERATIONS = 200


def symmetrize_pairs(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Emit each pair ``a, b`` in both directions, keeping ``extra_cols``."""
    reversed_pair = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return pairs.select(
        F.inline(F.array(F.struct("a", "b"), reversed_pair)), *extra_cols
    )


def find_component_roots(input_edges: DataFrame) -> ScratchTable:
    """Map each ``node`` of the edges ``a, b`` to an arbitrary ``root`` representing its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node
    merges into the node with the lowest hash among itself and its neighbours. The graph shrinks by
    a constant factor on average, so even a long chain needs only O(log n) iterations. A single
    task labels the remaining graph once it has at most ``EDGES_PER_TASK`` edges.
    """
    contractions: list[ScratchTable] = []
    edges = ScratchTable(input_edges.select("a", "b"))
    while edges.extent().rows > EDGES_PER_TASK.of(input_edges.sparkSession):
        neighbourhoods = symmetrize_pairs(edges.rows).withColumn(
            "b", F.explode(F.array("a", "b"))
        )
        min_hash_node = F.min(F.struct(F.xxhash64("b", F.lit(len(contractions))), "b"))[
            "b"
        ].alias("root")
        contractions.append(
            ScratchTable(
                neighbourhoods.groupBy(F.col("a").alias("node")).agg(min_hash_node)
            )
        )
        contracted_edges = _relabel(
            _relabel(edges.rows, "a", contractions[-1]), "b", contractions[-1]
        )
        remaining_edges = ScratchTable(
            contracted_edges.where(F.col("a") != F.col("b")).distinct()
        )
        edges.discard()
        edges = remaining_edges
    schema = edges.rows.toDF("node", "root").schema
    roots = ScratchTable(edges.rows.coalesce(1).mapInArrow(label_components, schema))
    edges.discard()

    # Compose the mappings in reverse, smallest first, so the full node set is processed only once.
    while contractions:
        mapping = contractions.pop().rows.withColumnRenamed("root", "via")
        roots = ScratchTable(
            _relabel(mapping, "via", roots).withColumnRenamed("via", "root")
        )
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component, size`` for edges ``a, b``. A component's ID is its minimum node."""
    roots = find_component_roots(edges)
    components = roots.rows.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots.rows, components, ["root"]).drop("root")


def _relabel(df: DataFrame, column: str, roots: ScratchTable) -> DataFrame:
    joined = lookup_join(
        df, roots.select(F.col("node").alias(column), "root"), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")


def page_rank(
    nodes: DataFrame,
    propagate: Callable[[ScratchTable, Column], DataFrame],
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute PageRank as ``id, score`` for symmetric weights, within a relative ``tolerance``.

    ``propagate(vector, value)`` multiplies by the weight matrix W and returns ``id, received``.
    With D as the weighted degree matrix, scores are proportional to Dx, where
    (D - damping * W)x = 1. This system is symmetric, so the conjugate gradient method solves it in
    far fewer passes over the edges than power iteration. The Chronopoulos-Gear variant used here
    needs one pass per iteration.
    """

    @stores_result
    def compute_product(
        vector: ScratchTable, columns: dict[str, Column], value: Column
    ) -> DataFrame:
        node_state = vector.rows.select(
            "id", *(column.alias(name) for name, column in columns.items())
        )
        sums = [
            F.zeroifnull(F.sum(name)).alias(name) for name in [*columns, "received"]
        ]
        combined = node_state.unionByName(
            propagate(vector, value), allowMissingColumns=True
        )
        return combined.groupBy("id").agg(*sums)

    def update_state(
        vector: ScratchTable, columns: dict[str, Column], value: Column
    ) -> ScratchTable:
        """Materialize ``columns`` and ``received`` (W times ``value``), then discard ``vector``."""
        result = compute_product(vector, columns, value)
        vector.discard()
        return result

    weight = F.col("weight")
    residual = F.col("residual")
    preconditioned_residual = residual / weight
    preconditioned_matvec = residual - damping * F.col("received")

    # Isolated nodes get weight 1, so they receive only the uniform teleport contribution.
    state = update_state(ScratchTable(nodes.select("id")), {}, F.lit(1.0))
    weighted_degree = F.coalesce(F.nullifzero("received"), F.lit(1.0))
    columns = dict.fromkeys(["x", "direction", "image"], F.lit(0.0))
    columns |= {"weight": weighted_degree, "residual": F.lit(1.0)}
    prev_rho, alpha = float("inf"), 1.0
    for _ in range(_MAX_ITERATIONS):
        state = update_state(state, columns, columns["residual"] / columns["weight"])
        max_residual, rho, curvature, total_score = state.rows.agg(
            F.max(F.abs(residual)),
            F.sum(residual * preconditioned_residual),
            F.sum(preconditioned_matvec * preconditioned_residual),
            F.sum(F.col("x") * weight),
        ).first()
        if max_residual is None or max_residual <= tolerance:
            return state.rows.select(
                "id", (F.col("x") * weight / total_score).alias("score")
            )

        beta = rho / prev_rho
        prev_rho = rho
        alpha = rho / (curvature - beta * rho / alpha)
        direction = preconditioned_residual + beta * F.col("direction")
        direction_matvec = preconditioned_matvec + beta * F.col("image")
        columns = {
            "x": F.col("x") + alpha * direction,
            "direction": direction,
            "image": direction_matvec,
            "weight": weight,
            "residual": residual - alpha * direction_matvec,
        }
    raise RuntimeError(f"the scores did not converge in {_MAX_ITERATIONS} passes")
