"""Physical plan checks: no Python in the hot path, no Cartesian products, pruned and pushed-down scans."""

import os

import pytest

from subledger.plans import analytics, billing, reports, screening

REPORTS = [billing.monthly_charges, screening.payment_summary, screening.underpaying_subscribers,
           reports.high_value_movie_orders, reports.low_price_subscriptions, reports.service_balance_summary,
           analytics.subscriber_account_statement, analytics.movie_sales_by_genre_month,
           analytics.top_movies_per_month, analytics.overlapping_subscriptions, analytics.late_rows_report]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_no_python_no_cartesian_no_single_partition(spark, root, job):
    df = job(spark, root)
    df.write.format("noop").mode("overwrite").save()
    text = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad
    assert "SinglePartition" not in text


def test_filters_reach_the_scan(spark, root):
    text = plan_text(reports.movies_released_between(spark, root))
    assert "PushedFilters: [IsNotNull(release_date), GreaterThanOrEqual(release_date" in text
    text = plan_text(reports.new_york_non_us_phone(spark, root))
    assert "StringStartsWith(address,New York)" in text


def test_scans_read_only_needed_columns(spark, root):
    text = plan_text(reports.average_service_price(spark, root))
    assert "ReadSchema: struct<monthly_price:decimal(10,2)>" in text
    text = plan_text(billing.monthly_charges(spark, root))
    assert "ucr" not in text and "dcr" not in text


def test_top_k_is_limited_before_the_shuffle(spark, root):
    df = analytics.top_movies_per_month(spark, root)
    df.write.format("noop").mode("overwrite").save()
    assert "WindowGroupLimit" in plan_text(df)


def test_batch_screening_filters_history_before_aggregating(spark, root):
    df = screening.screen_arrears(spark, root)
    df.write.format("noop").mode("overwrite").save()
    text = plan_text(df)
    semi = text.find("LeftSemi")
    partial = text.find("partial_max(payment_date")
    assert semi != -1 and partial != -1
    # The plan prints top-down: the semi join sits below (after) the partial aggregate.
    assert partial < semi
