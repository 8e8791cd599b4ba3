"""Approximate summaries against exact answers, and models against held-out rows."""

import os

import pytest
from pyspark.sql import functions as F

from subledger.operators import sketches
from subledger.plans.common import open_snapshot


@pytest.fixture(scope="module")
def snap(spark):
    return open_snapshot(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.mark.parametrize("method", ["exact", "hll"])
def test_distinct_buyers_within_five_percent(snap, method):
    orders = snap.table("movie_orders")
    est = {r["movie_id"]: r["buyers"] for r in sketches.distinct_buyers_per_movie(orders, method).collect()}
    pairs = {(r["movie_id"], r["subscriber_id"]) for r in orders.select("movie_id", "subscriber_id").collect()}
    exact = {}
    for movie, _ in pairs:
        exact[movie] = exact.get(movie, 0) + 1
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_are_data_values_within_rank_error(snap):
    subscribers = snap.table("subscribers")
    values = sorted(r["balance"] for r in subscribers.select("balance").collect())
    n = len(values)
    got = sketches.balance_quantiles(subscribers).orderBy("p").collect()
    assert [r["p"] for r in got] == list(sketches.QUANTILE_PROBABILITIES)
    previous = None
    for r in got:
        first = values.index(r["balance"])
        last = n - 1 - values[::-1].index(r["balance"])
        target = r["p"] * n
        assert first - 0.01 * n <= target <= last + 1 + 0.01 * n
        assert previous is None or r["balance"] >= previous
        previous = r["balance"]


def test_heavy_hitters_match_brute_force(snap):
    orders = snap.table("movie_orders")
    n = orders.count()
    counts = {r["movie_id"]: r["c"] for r in orders.groupBy("movie_id").agg(F.count("*").alias("c")).collect()}
    got = {r["movie_id"]: r["orders_estimate"] for r in sketches.heavy_hitter_movies(orders).collect()}
    assert {m for m, c in counts.items() if c >= 0.005 * n} <= set(got)
    assert all(counts[m] >= 0.0025 * n and abs(got[m] - counts[m]) <= 0.0005 * n for m in got)


def test_small_and_missing_audiences(spark):
    made = spark.createDataFrame([(1, 5), (1, 6), (1, 5), (2, None)], "movie_id long, subscriber_id long")
    got = {r["movie_id"]: r["buyers"] for r in sketches.distinct_buyers_per_movie(made).collect()}
    assert got == {1: 2.0, 2: 0.0}
