"""Entitlement audit jobs over acl_events and role_members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subledger.operators import entitlements, recursion
from subledger.plans.common import open_snapshot

# Two default checks, both expected to hold on the operator's grants.
DEFAULT_REQUESTS = (("seller", "services", "SELECT"), ("moderator_role", "services", "INSERT"))
# The default role to drop; no such role exists, so the report equals the current privileges.
DEFAULT_DROPPED_ROLE = "author_role"

_EXPANDED = """
WITH e AS (
  SELECT seq, upper(action) AS action, grantee,
         unnest(CASE WHEN object = '*' THEN ['subscribers', 'services', 'packages', 'movies', 'subscriptions',
                                             'movie_orders', 'payments'] ELSE [lower(object)] END) AS object,
         privilege AS raw_privilege
  FROM acl_events),
x AS (
  SELECT seq, action, grantee, object,
         unnest(CASE WHEN upper(raw_privilege) IN ('ALL', 'ALL PRIVILEGES')
                     THEN ['SELECT', 'INSERT', 'UPDATE', 'DELETE'] ELSE [upper(raw_privilege)] END) AS privilege
  FROM e)
"""
# One row per event, table and single privilege.
EXPAND_GRANTS_SQL = _EXPANDED + "SELECT seq, action, grantee, object, privilege FROM x"
_CURRENT = _EXPANDED + """,
g AS (SELECT grantee, object, privilege, arg_max(action, seq) AS action, max(seq) AS granted_seq
      FROM x GROUP BY grantee, object, privilege),
cur AS (SELECT grantee, object, privilege, granted_seq FROM g WHERE action = 'GRANT')
"""
# Direct privileges after replaying grants and revokes.
CURRENT_GRANTS_SQL = _CURRENT + "SELECT * FROM cur"
_CLOSURE = """
clo(member, role, hops) AS (
  SELECT DISTINCT member, role, 1 FROM {members}
  UNION
  SELECT c.member, r.role, c.hops + 1 FROM clo c JOIN {members} r ON r.member = c.role
  WHERE c.hops < (SELECT count(*) FROM {members})),
closure AS (SELECT member, role, CAST(min(hops) AS INTEGER) AS hops FROM clo GROUP BY member, role)
"""
# Every role each member reaches, with the fewest hops.
ROLE_CLOSURE_SQL = "WITH RECURSIVE " + _CLOSURE.format(members="role_members") + "SELECT * FROM closure"
_EFFECTIVE = """,
eff AS (
  SELECT principal, object, privilege, bool_or(direct) AS direct FROM (
    SELECT grantee AS principal, object, privilege, true AS direct FROM cur
    UNION ALL
    SELECT c.member, g.object, g.privilege, false FROM closure c JOIN cur g ON g.grantee = c.role) u
  GROUP BY principal, object, privilege)
"""
# Privileges held directly or through roles.
EFFECTIVE_PRIVILEGES_SQL = (_CURRENT.replace("WITH e AS", "WITH RECURSIVE e AS") + ","
                            + _CLOSURE.format(members="role_members") + _EFFECTIVE + "SELECT * FROM eff")
# Held-or-not answers to the two default requests.
CHECK_PRIVILEGES_SQL = EFFECTIVE_PRIVILEGES_SQL.rsplit("SELECT * FROM eff", 1)[0] + """
SELECT q.principal, q.object, q.privilege, EXISTS (
  SELECT 1 FROM eff WHERE eff.principal = q.principal AND eff.object = lower(q.object)
  AND eff.privilege = upper(q.privilege)) AS allowed
FROM (VALUES ('seller', 'services', 'SELECT'), ('moderator_role', 'services', 'INSERT')) q(principal, object, privilege)
"""
# Effective privileges with the (absent) role 'author_role' dropped.
WITHOUT_ROLE_SQL = (_CURRENT.replace("WITH e AS", "WITH RECURSIVE e AS").replace(
    "FROM acl_events)", "FROM acl_events WHERE grantee <> 'author_role')") + ", rm AS (SELECT * FROM role_members "
    "WHERE role <> 'author_role' AND member <> 'author_role'), " + _CLOSURE.format(members="rm") + _EFFECTIVE
    + "SELECT * FROM eff")
# Principals per table and privilege, and how many hold it only through roles.
ENTITLEMENT_SUMMARY_SQL = EFFECTIVE_PRIVILEGES_SQL.rsplit("SELECT * FROM eff", 1)[0] + """
SELECT object, privilege, count(*) AS principals, count(*) FILTER (WHERE NOT direct) AS inherited_only
FROM eff GROUP BY object, privilege
"""


def expand_grants(spark: SparkSession, root: str) -> DataFrame:
    """Grant and revoke events as one row per table and single privilege."""
    return entitlements.expand_grants(open_snapshot(spark, root).table("acl_events"))


def current_grants(spark: SparkSession, root: str) -> DataFrame:
    """Direct privileges left after replaying every event in order."""
    return entitlements.current_grants(open_snapshot(spark, root).table("acl_events"))


def role_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every role each member belongs to, directly or through nesting."""
    return recursion.role_closure(open_snapshot(spark, root).table("role_members"))


def _effective(snap) -> DataFrame:
    return entitlements.effective_privileges(snap.table("acl_events"), snap.table("role_members"))


def effective_privileges(spark: SparkSession, root: str) -> DataFrame:
    """Privileges each principal holds directly or through its roles."""
    return _effective(open_snapshot(spark, root))


def check_privileges(spark: SparkSession, root: str, requests=DEFAULT_REQUESTS) -> DataFrame:
    """Answer (principal, table, privilege) requests against the effective privileges."""
    snap, asked = open_snapshot(spark, root), {principal for principal, _, _ in requests}
    effective = entitlements.effective_privileges(snap.table("acl_events"), snap.table("role_members"), asked)
    return entitlements.check_privileges(spark, requests, effective)


def without_role(spark: SparkSession, root: str, role: str = DEFAULT_DROPPED_ROLE) -> DataFrame:
    """Effective privileges as they would be with a role dropped (changes nothing)."""
    snap = open_snapshot(spark, root)
    return entitlements.without_role(snap.table("acl_events"), snap.table("role_members"), role)


def entitlement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Principals holding each table privilege, and how many only through roles."""
    return entitlements.entitlement_summary(_effective(open_snapshot(spark, root)))
