"""Recursive walks as a frontier loop.

Spark's recursive CTEs cannot deduplicate with ``UNION``, so recursion is a
loop of joins on the driver's plan: each round joins only the rows found in the
previous round (the frontier) to the edges, removes rows already found with an
anti join, and cuts the plan's lineage in the shared checkpoint folder so the
plan stays small however deep the walk goes. The walk stops when a round finds
nothing, so cycles end it too.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.session import cut_lineage


def package_walk(packages: DataFrame, seed: str = "tv", link: str = "id", pattern: str = "tv") -> DataFrame:
    """Packages reachable from those named ``seed``.

    A package joins the result when its ``link`` column equals the id of a
    package found in the previous round, it was not found before and its name
    matches the LIKE ``pattern``. Returns id, name, monthly_price, depth (the
    round that first found it). ``link='id'`` is the self-join walk whose result
    is the seed rows; ``link='parent_id'`` walks the package tree downwards.
    """
    nodes = packages.select("id", "name", "monthly_price", F.col(link).alias("__link"))
    found = nodes.where(F.col("name") == F.lit(seed)).select("id", "name", "monthly_price", F.lit(0).alias("depth"))
    frontier = found.select("id")
    depth = 0
    while not frontier.isEmpty():
        depth += 1
        step = nodes.where(F.col("name").like(pattern)).join(
            frontier.select(F.col("id").alias("__link")), "__link", "left_semi")
        fresh = step.join(found.select("id"), "id", "left_anti").select(
            "id", "name", "monthly_price", F.lit(depth).alias("depth")).dropDuplicates(["id"])
        fresh = cut_lineage(fresh)
        # Every piece of ``found`` is a written table, so the union never recomputes earlier rounds.
        found = found.unionByName(fresh)
        frontier = fresh.select("id")
    return found


def transitive_closure(edges: DataFrame, src: str, dst: str, starts: Iterable[str] | None = None) -> DataFrame:
    """All (src, dst, hops) pairs reachable over one or more ``edges`` rows, or only those from ``starts``.

    ``hops`` is the fewest edges on a path. Semi-naive evaluation: each round
    extends only the pairs first found in the previous round, so every pair is
    joined once. Repeated edges count once. Edges and pairs are shuffled, never
    broadcast: each round would send them through the driver again.
    """
    base = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()
    step_edges = cut_lineage(base)
    found = step_edges.withColumn("hops", F.lit(1))
    if starts is not None:
        found = found.where(F.col("src").isin(list(starts)))
    frontier = found
    hops = 1
    while not frontier.isEmpty():
        hops += 1
        extended = frontier.select("src", F.col("dst").alias("mid")).join(
            step_edges.select(F.col("src").alias("mid"), "dst").hint("merge"), "mid").select("src", "dst").distinct()
        fresh = cut_lineage(extended.join(found.hint("merge"), ["src", "dst"], "left_anti").withColumn("hops", F.lit(hops)))
        # Every piece of ``found`` is a written table, so the union never recomputes earlier rounds.
        found = found.unionByName(fresh)
        frontier = fresh
    return found


def role_closure(role_members: DataFrame, members: Iterable[str] | None = None) -> DataFrame:
    """member, role, hops: every role a member belongs to, directly or through nesting.

    With ``members``, only their roles are followed.
    """
    closure = transitive_closure(role_members, "member", "role", members)
    return closure.select(F.col("src").alias("member"), F.col("dst").alias("role"), F.col("hops").cast("int"))
