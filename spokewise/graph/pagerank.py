"""Weighted PageRank on the station graph, estimating where bikes tend to end up."""

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.graph.links import get_self_loop_value, build_station_edges, get_vertices
from spokewise.operators.counts import sum_trips_over
from spokewise.storage.scratch import materialize

_STEPS_PER_CYCLE = 10


def station_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each station's PageRank `score`. Scores sum to 1, with L1 error at most `tolerance`.

    The scores are proportional to the solution of x = (1 - damping) + damping * (flow into the
    station), so dangling nodes (stations without departures) need no special handling.

    Power iteration converges slowly when the graph has isolated clusters. Each cycle of iterations
    is therefore followed by reduced rank extrapolation (Sidi, 2008), which finds the linear
    combination of iterates with the smallest residual. This needs about a quarter of the shuffles.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and below 1")
    flow = F.coalesce(
        F.try_divide(F.col("trips") * damping, sum_trips_over("station")), F.lit(0.0)
    )
    edges = materialize(
        build_station_edges(trips).select("station", "target", flow.alias("flow"))
    )
    scores = get_vertices(edges).withColumn("score", F.lit(1.0))
    residual = float("inf")
    while True:
        history = materialize(_run_iteration_cycle(scores, edges, damping))
        previous_residual = residual
        scores, residual, total = _best_estimate(history)
        if 2 * damping * residual <= tolerance * (1 - damping) * total:
            return scores.withColumn("score", F.try_divide("score", F.lit(total)))
        if residual >= previous_residual:
            raise RuntimeError(
                f"PageRank did not converge: rounding errors exceed {tolerance}"
            )


def _run_iteration_cycle(
    scores: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Run one cycle and return each station's initial score and its score after each iteration."""
    history = scores.withColumnRenamed("score", "x0")
    previous_iterates = []
    for step in range(_STEPS_PER_CYCLE):
        previous_iterates.append(get_self_loop_value(f"x{step}").alias(f"x{step}"))
        score = 1 - damping + F.sum(F.col("flow") * F.col(f"x{step}"))
        contributions = history.join(edges, "station").groupBy("target")
        history = contributions.agg(*previous_iterates, score.alias(f"x{step + 1}"))
        history = history.withColumnRenamed("target", "station")
    return history


def _best_estimate(history: DataFrame) -> tuple[DataFrame, float, float]:
    """Return (scores, residual, score sum) for the better of the extrapolation and last iterate."""
    iterates = [F.col(name) for name in history.columns[1:]]
    deltas = [after - before for before, after in pairwise(iterates)]
    weights = _compute_extrapolation_weights(history, deltas)

    def weighted_sum(columns: list[Column]) -> Column:
        return sum(column * weight for column, weight in zip(columns, weights))

    candidates = [
        (iterates[-1], deltas[-1]),
        (weighted_sum(iterates[1:]), weighted_sum(deltas)),
    ]
    agg_exprs = [
        F.array(_sum_or_zero(F.abs(delta)), _sum_or_zero(score))
        for score, delta in candidates
    ]
    metrics = history.agg(*agg_exprs).first()
    best_index = min(range(len(candidates)), key=lambda i: metrics[i][0])
    return (
        history.select("station", candidates[best_index][0].alias("score")),
        *metrics[best_index],
    )


def _compute_extrapolation_weights(
    history: DataFrame, deltas: list[Column]
) -> list[float]:
    """Compute weights that sum to 1 and minimize the L2 norm of the weighted sum of `deltas`."""
    gram_entries = (
        history.select(F.array(*deltas).alias("changes"))
        .select("changes", F.posexplode("changes").alias("row", "left"))
        .select("row", "left", F.posexplode("changes").alias("column", "right"))
        .groupBy("row", "column")
        .agg(F.sum(F.col("left") * F.col("right")))
    )
    gram = np.zeros((len(deltas), len(deltas)))
    for row, column, product in gram_entries.collect():
        gram[row, column] = product
    norms = np.sqrt(np.diag(gram))
    if not norms.all():
        return [0.0] * (len(deltas) - 1) + [1.0]
    regularized_gram = gram / np.outer(norms, norms) + 1e-14 * np.eye(len(deltas))
    weights = np.linalg.solve(regularized_gram, 1 / norms) / norms
    return (weights / weights.sum()).tolist()


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0.0))
