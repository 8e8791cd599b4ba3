"""Entitlements on a small scenario of grants, a revoke and role memberships."""

import random

import pytest

from subledger.operators import entitlements, recursion

# Made-up principals and events, shaped like an operator's grant script.
EVENTS = [
    (1, "GRANT", "dba", None, "*", "ALL"),
    (2, "GRANT", "client", None, "payments", "SELECT"),
    (3, "grant", "client", None, "payments", "insert"),
    (4, "GRANT", "client", None, "PAYMENTS", "UPDATE"),
    (5, "GRANT", "seller", None, "services", "ALL PRIVILEGES"),
    (6, "GRANT", "delivery", None, "movie_orders", "SELECT"),
    (7, "GRANT", "delivery", None, "movie_orders", "UPDATE"),
    (8, "GRANT", "admin_role", None, "*", "ALL"),
    (9, "GRANT", "moderator_role", None, "services", "SELECT"),
    (10, "GRANT", "moderator_role", None, "services", "INSERT"),
    (11, "GRANT", "moderator_role", None, "services", "UPDATE"),
    (12, "Revoke", "moderator_role", None, "services", "UPDATE"),
    (13, "REVOKE", "nobody", None, "services", "DELETE"),
]
MEMBERS = [("delivery", "client"), ("moderator_role", "seller"), ("moderator_role", "seller")]


@pytest.fixture(scope="module")
def acl(spark):
    events = spark.createDataFrame(EVENTS, "seq long, action string, grantee string, host string, object string, "
                                           "privilege string")
    members = spark.createDataFrame(MEMBERS, "role string, member string")
    return events, members


def test_expand_grants(acl):
    expanded = entitlements.expand_grants(acl[0])
    assert expanded.where("seq = 1").count() == 28
    assert {tuple(r) for r in expanded.where("seq = 3").select("action", "object", "privilege").collect()} == {
        ("GRANT", "payments", "INSERT")}


def test_current_grants_replay_revokes(acl):
    current = {(r["grantee"], r["object"], r["privilege"]) for r in entitlements.current_grants(acl[0]).collect()}
    assert ("moderator_role", "services", "UPDATE") not in current
    assert ("moderator_role", "services", "INSERT") in current
    assert not any(g == "nobody" for g, _, _ in current)


def test_checks(acl, spark):
    effective = entitlements.effective_privileges(*acl)
    requests = [("seller", "services", "SELECT"), ("moderator_role", "services", "INSERT"),
                ("moderator_role", "services", "UPDATE"), ("seller", "services", "UPDATE"),
                ("client", "movie_orders", "SELECT"), ("ghost", "services", "SELECT"), ("dba", "Movies", "ALL"),
                ("client", "payments", "ALL")]
    got = [r["allowed"] for r in entitlements.check_privileges(spark, requests, effective).orderBy("principal",
                                                                                                    "object",
                                                                                                    "privilege")
           .collect()]
    want = dict(zip(requests, [True, True, False, True, True, False, True, False]))
    ordered = sorted(requests)
    assert got == [want[r] for r in ordered]


def test_without_unknown_role_changes_nothing(acl):
    before = sorted(map(tuple, entitlements.effective_privileges(*acl).collect()))
    after = sorted(map(tuple, entitlements.without_role(*acl, "author_role").collect()))
    assert before == after
    dropped = entitlements.without_role(*acl, "delivery").collect()
    assert not any(r["principal"] == "delivery" for r in dropped)
    assert not any(r["principal"] == "client" and r["object"] == "movie_orders" for r in dropped)


def brute_force_closure(edges):
    # Breadth-first search from every member, in plain Python.
    out = {}
    members = {m for _, m in edges}
    parents = {}
    for role, member in edges:
        parents.setdefault(member, set()).add(role)
    for start in members:
        seen, frontier, hops = {}, {start}, 0
        while frontier:
            hops += 1
            nxt = set()
            for node in frontier:
                for role in parents.get(node, ()):
                    if role not in seen:
                        seen[role] = hops
                        nxt.add(role)
            frontier = nxt
        for role, h in seen.items():
            out[(start, role)] = h
    return out


def test_role_closure_matches_brute_force_with_cycles(spark):
    rng = random.Random(3)
    names = [f"n{i}" for i in range(25)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(60)] + [("n1", "n1"), ("n2", "n3"), ("n3", "n2")]
    df = spark.createDataFrame(edges, "role string, member string")
    got = {(r["member"], r["role"]): r["hops"] for r in recursion.role_closure(df).collect()}
    assert got == brute_force_closure(edges)
    assert all(h >= 1 for h in got.values())


def test_asked_principals_have_the_same_privileges_as_in_the_full_report(acl):
    events, members = acl
    everyone = entitlements.effective_privileges(events, members).collect()
    for principal in {r["principal"] for r in everyone}:
        asked = entitlements.effective_privileges(events, members, [principal]).collect()
        assert sorted(asked) == sorted(r for r in everyone if r["principal"] == principal)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_role_closure_broadcasts_no_table(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(recursion, "cut_lineage", lambda df, cut=recursion.cut_lineage: plans.append(plan_of(df)) or cut(df))
    members = spark.createDataFrame([("b", "a"), ("c", "b"), ("d", "c")], "role string, member string")
    assert recursion.role_closure(members).count() == 6
    assert len(plans) == 4 and not any("Broadcast" in p for p in plans)


def test_effective_privileges_broadcast_no_table(acl):
    assert "Broadcast" not in plan_of(entitlements.effective_privileges(*acl))


def test_without_role_broadcasts_no_table(acl):
    assert "Broadcast" not in plan_of(entitlements.without_role(*acl, "seller"))


def test_entitlement_summary_broadcasts_no_table(acl):
    assert "Broadcast" not in plan_of(entitlements.entitlement_summary(entitlements.effective_privileges(*acl)))
