"""Merging of connected accounts on hand-made tables. All rows are made up."""

import random

import pytest

from subledger.operators.accounts import connected_accounts
from subledger.plans.accounts import merge_accounts
from subledger.sources.snapshots import Snapshot, latest_snapshot
from tests.fixtures import M, SUBSCRIBERS, frame, ids, store


def test_connected_accounts_match_brute_force(spark):
    random.seed(3)
    chain = [(n + 1, n) for n in range(100, 140)]
    links = chain + [(random.randrange(60), random.randrange(60)) for _ in range(40)] + [(7, 7), (5, None)]
    group = {n: {n} for pair in links if None not in pair for n in pair}
    for a, b in links * 2:
        if b is not None and group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[a]:
                group[n] = group[a]
    found = connected_accounts(spark.createDataFrame(links, "a int, b int"))
    assert {r["id"]: r["kept_id"] for r in found.collect()} == {n: min(g) for n, g in group.items()}


def test_merge_moves_balances_and_rows(spark, root):
    # 3 and 2 are both tied to 1; 99 doesn't exist, so 5 stays as it is.
    pairs = spark.createDataFrame([(3, 2), (2, 3), (2, 1), (3, 2), (5, 99), (4, 4)], "a long, b long")
    report = merge_accounts(spark, root, pairs)
    assert sorted(map(tuple, report.collect())) == [(2, 1, M("2060.01"), 3), (3, 1, M("2060.01"), 5)]
    before, after = Snapshot.open(spark, root), latest_snapshot(spark)
    people = {r["id"]: r for r in after.table("subscribers").collect()}
    assert sorted(people) == [1, 4, 5]
    assert (people[1]["name"], people[1]["balance"], people[1]["suspended"]) == ("Ada", M("2060.01"), True)
    assert people[1]["last_payment_date"] is None
    assert people[5]["balance"] == M("59.99")
    kept = {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}
    for name in ("subscriptions", "movie_orders", "payments"):
        expected = {r["id"]: r.asDict() | {"subscriber_id": kept[r["subscriber_id"]]} for r in before.table(name).collect()}
        assert {r["id"]: r.asDict() for r in after.table(name).collect()} == expected
    assert merge_accounts(spark, after.root, pairs).count() == 0


def test_too_large_a_balance_changes_nothing(spark, root):
    rich = [r[:4] + (M("99999999.00"),) + r[5:] for r in SUBSCRIBERS]
    store(spark, root, "subscribers", frame(spark, "subscribers", rich))
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        merge_accounts(spark, root, spark.createDataFrame([(1, 2)], "a long, b long"))
    assert latest_snapshot(spark) is None
    assert ids(Snapshot.open(spark, root).table("subscribers")) == [1, 2, 3, 4, 5]
