"""Summaries with bounded error: distinct counts, quantiles and heavy hitters.

Each is combined map-side, so a shuffle carries partial results (a quantile
sketch, a partial count, deduplicated pairs) rather than raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def distinct_buyers_per_movie(movie_orders: DataFrame, method: str = "hll", log_buckets: int = 14) -> DataFrame:
    """movie_id, buyers: distinct subscribers per movie, as a double.

    ``hll`` (the default) shuffles one sketch per movie and task. Small audiences are kept as short lists and counted nearly
    exactly; a sketch never exceeds about ``2 ** log_buckets`` bytes. With 14, estimates are off by 0.8% on average, so 5% is
    six times that. A movie whose orders name no subscriber has 0 buyers. ``exact`` shuffles every different pair of
    movie and subscriber.
    """
    if method == "exact":
        buyers = F.countDistinct("subscriber_id")
    elif method == "hll":
        buyers = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("subscriber_id", log_buckets)), F.lit(0))
    else:
        raise ValueError(f"method must be 'exact' or 'hll', got {method!r}")
    return movie_orders.groupBy("movie_id").agg(buyers.cast("double").alias("buyers"))


def balance_quantiles(subscribers: DataFrame, probabilities: Sequence[float] = QUANTILE_PROBABILITIES,
                      accuracy: int = 10000) -> DataFrame:
    """p, balance: values of the data whose rank is within n / accuracy of p * n."""
    probs = [float(p) for p in probabilities]
    picked = subscribers.agg(F.percentile_approx("balance", probs, accuracy).alias("q"))
    return picked.select(F.posexplode("q").alias("i", "balance")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("balance").cast("decimal(10,2)").alias("balance"))


def heavy_hitter_movies(movie_orders: DataFrame, share: float = 0.005) -> DataFrame:
    """movie_id, orders_estimate for movies with at least ``share`` of all orders.

    Counts per movie are combined map-side (one partial count per movie and
    task) and the threshold is a scalar over the table, so the estimates are
    exact and no movie above the threshold is missed.
    """
    total = movie_orders.agg(F.count(F.lit(1))).scalar()
    counts = movie_orders.groupBy("movie_id").agg(F.count(F.lit(1)).alias("orders_estimate"))
    return counts.where(F.col("orders_estimate") >= total * F.lit(share))
