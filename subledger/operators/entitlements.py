"""Entitlement audit: who may do what, from GRANT/REVOKE events and role memberships.

Nothing here enforces privileges; the operators answer questions about them.
Events are expanded to one row per table and single privilege, replayed by
taking the latest event per (grantee, table, privilege), and inherited through
the transitive role closure.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.operators.recursion import role_closure
from subledger.schema import OPERATIONAL_TABLES

# The four privileges ALL stands for.
PRIVILEGES = ("SELECT", "INSERT", "UPDATE", "DELETE")
ALL_WORDS = ("ALL", "ALL PRIVILEGES")


def _objects(obj):
    tables = F.array(*[F.lit(t) for t in OPERATIONAL_TABLES])
    return F.when(obj == F.lit("*"), tables).otherwise(F.array(F.lower(obj)))


def _privileges(priv):
    norm = F.upper(priv)
    return F.when(norm.isin(*ALL_WORDS), F.array(*[F.lit(p) for p in PRIVILEGES])).otherwise(F.array(norm))


def expand_grants(acl_events: DataFrame) -> DataFrame:
    """seq, action, grantee, object, privilege: one row per event, table and privilege."""
    return acl_events.select(
        "seq", F.upper("action").alias("action"), "grantee",
        F.explode(_objects(F.col("object"))).alias("object"), F.col("privilege")).select(
        "seq", "action", "grantee", "object", F.explode(_privileges(F.col("privilege"))).alias("privilege"))


def current_grants(acl_events: DataFrame) -> DataFrame:
    """Direct privileges left after replaying events in ``seq`` order."""
    latest = expand_grants(acl_events).groupBy("grantee", "object", "privilege").agg(
        F.max_by("action", "seq").alias("action"), F.max("seq").alias("granted_seq"))
    return latest.where(F.col("action") == F.lit("GRANT")).select("grantee", "object", "privilege", "granted_seq")


def effective_from(grants: DataFrame, closure: DataFrame) -> DataFrame:
    """principal, object, privilege, direct from direct grants and a (member, role) closure.

    Both grow with the number of principals, so neither is broadcast.
    """
    direct = grants.select(F.col("grantee").alias("principal"), "object", "privilege", F.lit(True).alias("direct"))
    inherited = closure.select("member", "role").join(
        grants.select(F.col("grantee").alias("role"), "object", "privilege").hint("merge"), "role").select(
        F.col("member").alias("principal"), "object", "privilege", F.lit(False).alias("direct"))
    return direct.unionByName(inherited).groupBy("principal", "object", "privilege").agg(
        F.max("direct").alias("direct"))


def effective_privileges(acl_events: DataFrame, role_members: DataFrame,
                         principals: Iterable[str] | None = None) -> DataFrame:
    """What each principal may do, or only each of ``principals``, whose roles alone are then followed."""
    effective = effective_from(current_grants(acl_events), role_closure(role_members, principals))
    return effective if principals is None else effective.where(F.col("principal").isin(list(principals)))


def without_role(acl_events: DataFrame, role_members: DataFrame, role: str) -> DataFrame:
    """Effective privileges once ``role`` is dropped (a what-if report)."""
    events = acl_events.where(F.col("grantee") != F.lit(role))
    members = role_members.where((F.col("role") != F.lit(role)) & (F.col("member") != F.lit(role)))
    return effective_privileges(events, members)


def check_privileges(spark: SparkSession, requests: Iterable[tuple[str, str, str]],
                     effective: DataFrame) -> DataFrame:
    """principal, object, privilege (as asked), allowed for each request.

    Object and privilege ignore case; 'ALL' asks for all four privileges.
    Unknown principals or tables answer false.
    """
    asked = spark.createDataFrame([(i, *r) for i, r in enumerate(requests)],
                                  "__req long, principal string, object string, privilege string")
    needed = asked.select("__req", F.col("principal").alias("p"), F.lower("object").alias("o"),
                          F.explode(_privileges(F.col("privilege"))).alias("v"))
    held = effective.select(F.col("principal").alias("p"), F.col("object").alias("o"),
                            F.col("privilege").alias("v"), F.lit(1).alias("__held"))
    answers = needed.join(held, ["p", "o", "v"], "left").groupBy("__req").agg(
        (F.count(F.lit(1)) == F.count("__held")).alias("allowed"))
    return asked.join(answers, "__req").select("principal", "object", "privilege", "allowed")


def entitlement_summary(effective: DataFrame) -> DataFrame:
    return effective.groupBy("object", "privilege").agg(
        F.count(F.lit(1)).alias("principals"),
        F.count(F.when(~F.col("direct"), F.lit(1))).alias("inherited_only"))
