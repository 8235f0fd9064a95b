"""Model fitting helpers that raise an error if training does not converge."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

MAX_ITERATIONS = 500


def require_convergence(model_name: str, iterations: int) -> None:
    if iterations >= MAX_ITERATIONS:
        raise RuntimeError(f"{model_name} has not converged in {iterations} iterations")


def k_means(points: DataFrame, count: int, seed: int, tolerance: float) -> KMeansModel:
    """Fit k-means on the ``features`` column until no centroid moves more than ``tolerance``."""
    # The default solver fails if there are fewer distinct points than clusters.
    estimator = KMeans(
        k=count, seed=seed, maxIter=MAX_ITERATIONS, tol=tolerance, solver="row"
    )
    model = estimator.fit(points)
    require_convergence("k-means", model.summary.numIter)
    return model
