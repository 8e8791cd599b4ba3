"""The pair-free overlap count against a pairwise count in plain Python."""

import datetime as dt
import random

from subledger.operators.analytics import overlapping_subscriptions
from tests.fixtures import frame


def brute_force(rows):
    out = {}
    for a in rows:
        if a[5] < a[4]:
            continue
        n = sum(1 for b in rows if b[0] != a[0] and b[1] == a[1] and b[2] == a[2] and b[4] <= b[5]
                and b[4] <= a[5] and a[4] <= b[5])
        if n:
            out[a[0]] = n
    return out


def test_random_periods_match_pairwise_count(spark):
    rng = random.Random(11)
    day0 = dt.date(2022, 1, 1)
    rows = []
    for i in range(400):
        start = day0 + dt.timedelta(days=rng.randint(0, 60))
        # Mostly short periods, some touching, some ending before they start (made up for the test).
        end = start + dt.timedelta(days=rng.choice([-3, 0, 0, 1, 5, 10, 30]))
        rows.append((i + 1, rng.randint(1, 6), rng.randint(1, 3), None, start, end))
    rows.append((1000, 1, 1, None, day0, day0))
    rows.append((1001, 1, 1, None, day0, day0))
    got = {r["id"]: r["overlaps"] for r in overlapping_subscriptions(frame(spark, "subscriptions", rows)).collect()}
    assert got == brute_force(rows)


def test_month_expansion_matches_day_by_day_rule(spark):
    from subledger.operators.billing import month_starts_in_force

    rng = random.Random(5)
    rows = []
    for i in range(300):
        # Made-up periods around the year, some open-ended, some inverted.
        start = dt.date(2021, 6, 1) + dt.timedelta(days=rng.randint(0, 800))
        end = None if i % 17 == 0 else start + dt.timedelta(days=rng.randint(-40, 400))
        rows.append((i + 1, 1, 1, None, start, end))
    df = frame(spark, "subscriptions", rows)
    got = {(r["id"], r["month"]) for r in month_starts_in_force(df, 2022).collect()}
    want = set()
    for sid, _, _, _, start, end in rows:
        for month in range(1, 13):
            d = dt.date(2022, month, 1)
            if start <= d and (end is None or end >= d):
                want.add((sid, d))
    assert got == want
