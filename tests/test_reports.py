"""Report operators on the hand-made edge fixture."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from subledger.operators import aggregates, filters, joins, recursion
from tests.fixtures import frame, ids, tables


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


def test_filters(t):
    subs, movies = t["subscribers"], t["movies"]
    assert ids(filters.high_balance_or_suspended(subs)) == [2, 3]
    assert ids(filters.by_address_and_phone(subs)) == [2]
    assert ids(filters.movies_by_title(movies)) == [1]
    assert ids(filters.movies_released_between(movies)) == [1, 2]
    assert ids(filters.movies_in_genres(movies)) == [1]


def test_above_average_uses_exact_mean(t):
    assert ids(filters.above_average_balance(t["subscribers"])) == [1, 2]


def test_above_average_equal_to_mean_is_not_kept(spark):
    # Mean of 1.00, 2.00, 3.00 is exactly 2.00.
    rows = [(i, f"n{i}", "a", f"p{i}", Decimal(f"{i}.00"), None, False, None) for i in (1, 2, 3)]
    assert ids(filters.above_average_balance(frame(spark, "subscribers", rows))) == [3]


def test_can_afford_every_service(t, spark):
    assert ids(filters.can_afford_every_service(t["subscribers"], t["services"])) == [1, 2, 3]
    empty = t["services"].where(F.lit(False))
    assert ids(filters.can_afford_every_service(t["subscribers"], empty)) == [1, 2, 3, 4, 5]


def test_low_price_follows_the_code_not_the_comment(t):
    out = joins.low_price_subscriptions(t["subscriptions"], t["services"], t["packages"])
    assert [r["id"] for r in out.collect()] == [2, 3]


def test_high_value_orders_test_list_price_and_sort_newest_first(t):
    out = joins.high_value_movie_orders(t["movie_orders"], t["subscribers"], t["movies"])
    assert [r["id"] for r in out.collect()] == [4, 2, 1]


def test_subscriber_services_keeps_people_without_subscriptions(t):
    out = joins.subscriber_services(t["subscribers"], t["subscriptions"], t["services"]).collect()
    assert len(out) == 7
    assert sorted(r["subscriber_id"] for r in out if r["service_name"] is None) == [4, 5]


def test_exists_and_any(t):
    assert ids(joins.subscribers_with_subscription(t["subscribers"], t["subscriptions"])) == [1, 2, 3]
    assert ids(joins.subscribers_matching_any(t["subscribers"], t["subscriptions"])) == [1, 2, 3]


def test_matches_any_with_a_real_inner_column(t):
    # Subscribers whose balance equals the price of one of their subscribed services.
    subs = t["subscribers"].alias("s")
    inner = t["subscriptions"].join(t["services"].select(F.col("id").alias("service_id"), "monthly_price"),
                                    "service_id").alias("x")
    out = joins.matches_any(subs, inner, F.col("x.subscriber_id") == F.col("s.id"), F.col("s.balance"),
                            F.col("x.monthly_price"))
    assert ids(out.select("s.id")) == [3]


def test_aggregates(t):
    assert aggregates.average_service_price(t["services"]).first()[0] == Decimal("34.997500")
    genres = {r["genre"]: r["num_movies"] for r in aggregates.movies_per_genre(t["movies"]).collect()}
    assert genres == {"drama": 1, "Drama": 1, "adult": 1, None: 1}
    summary = {r["service_id"]: (r["subscribers_count"], r["avg_balance"])
               for r in aggregates.service_balance_summary(t["subscriptions"], t["subscribers"]).collect()}
    assert summary == {1: (2, Decimal("1000.000000")), 2: (2, Decimal("530.000000")),
                       3: (1, Decimal("1000.010000"))}


def test_average_of_empty_catalogue_is_null(t):
    assert aggregates.average_service_price(t["services"].where(F.lit(False))).first()[0] is None


def test_crosstab_has_null_cells_and_sums_to_monthly_starts(t):
    cross = {r["service_id"]: r for r in aggregates.monthly_starts_crosstab(t["subscriptions"]).collect()}
    assert sorted(cross) == [1, 2]
    assert cross[1]["Jan"] == 1 and cross[1]["Jul"] == 1 and cross[1]["Feb"] is None
    monthly = aggregates.monthly_starts(t["subscriptions"]).collect()
    per_service = {}
    for r in monthly:
        per_service[r["service_id"]] = per_service.get(r["service_id"], 0) + r["subscribers_count"]
    for service, row in cross.items():
        assert sum(v for k, v in row.asDict().items() if k != "service_id" and v is not None) == per_service[service]


def test_package_walks(t):
    closure = recursion.package_walk(t["packages"], seed="tv", link="id", pattern="tv")
    assert ids(closure) == [1]
    subtree = {r["id"]: r["depth"] for r in recursion.package_walk(t["packages"], "tv", "parent_id", "%").collect()}
    assert subtree == {1: 0, 2: 1, 3: 2}


def test_package_walk_ends_on_cycles_and_self_loops(spark):
    rows = [(1, "tv", None, Decimal("1.00"), 2), (2, "a", None, Decimal("1.00"), 1),
            (3, "b", None, Decimal("1.00"), 3), (4, "c", None, Decimal("1.00"), 3), (5, "d", None, Decimal("1.00"), 2)]
    packages = frame(spark, "packages", rows)
    walk = {r["id"]: r["depth"] for r in recursion.package_walk(packages, "tv", "parent_id", "%").collect()}
    assert walk == {1: 0, 2: 1, 5: 2}
    assert ids(recursion.package_walk(packages, "b", "parent_id", "%")) == [3, 4]


def test_catalogue_price_points_removes_duplicates(t, spark):
    services = frame(spark, "services", [(1, "tv", None, Decimal("1.00")), (2, "tv", None, Decimal("1.00")),
                                         (3, "TV", None, Decimal("1.00"))])
    packages = frame(spark, "packages", [(1, "tv", None, Decimal("1.00"), None)])
    out = sorted(tuple(r) for r in aggregates.catalogue_price_points(services, packages).collect())
    assert out == [("TV", Decimal("1.00")), ("tv", Decimal("1.00"))]


def test_order_price_exceptions(t, spark):
    from subledger.operators.analytics import order_price_exceptions

    got = {r["id"]: r["kind"] for r in order_price_exceptions(t["movie_orders"], t["movies"]).collect()}
    assert got == {3: "above_list"}
    # A made-up free order.
    free = frame(spark, "movie_orders", [(9, 1, 1, dt.date(2023, 2, 1), Decimal("0.00"))])
    assert [r["kind"] for r in order_price_exceptions(free, t["movies"]).collect()] == ["free"]


def test_expiring_subscriptions_include_the_first_day(t):
    from subledger.operators.analytics import expiring_subscriptions

    out = expiring_subscriptions(t["subscriptions"], t["subscribers"], t["services"], "2023-09-01").collect()
    assert [(r["id"], r["subscriber_name"], r["service_name"]) for r in out] == [(4, "Bo", "Trial")]
