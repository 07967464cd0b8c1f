"""Physical-plan checks: pushdown, column pruning and no Python in the JVM pipelines."""

from __future__ import annotations

import contextlib
import io

import pytest

from shoplake.plans import commerce, events, lakehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

LAZY_JOBS = [
    lakehouse.run_silver_orders, lakehouse.run_daily_orders, lakehouse.run_customer_metrics,
    lakehouse.run_product_performance, lakehouse.run_payment_metrics, lakehouse.run_inventory_summary,
    lakehouse.run_analytics_summary, lakehouse.run_recent_daily_orders, lakehouse.run_popular_products,
    lakehouse.run_period_summary, lakehouse.run_leaderboards, lakehouse.run_latest_events,
    lakehouse.run_query_raw_events, lakehouse.run_event_type_summary, lakehouse.run_fact_kpis,
    lakehouse.run_revenue_growth, lakehouse.run_revenue_to_date, lakehouse.run_top_products_by_name,
    events.run_daily_sales_summary, events.run_customer_segments, events.run_sales_kpis, events.run_sales_by_period,
    events.run_cohort_retention, events.run_new_vs_returning, events.run_behaviour_facts,
    events.run_active_customers, events.run_conversion_rate,
    commerce.run_validate_products, commerce.run_search_products, commerce.run_bulk_lookup,
    commerce.run_resync_catalog, commerce.run_restore_stock, commerce.run_price_orders, commerce.run_order_totals,
    commerce.run_order_lifecycle, commerce.run_payment_requests, commerce.run_notification_outbox,
    commerce.run_product_sales, commerce.run_best_sellers, commerce.run_list_orders, commerce.run_page_info,
    commerce.run_payment_lifecycle, commerce.run_net_payments, commerce.run_replay_carts, commerce.run_cart_totals,
    commerce.run_onboard_customers, commerce.run_default_addresses, commerce.run_resolve_users,
    commerce.run_user_conflicts, commerce.run_overdue_reservations, commerce.run_compensation_metrics,
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__.removeprefix("run_"))
def test_no_python_in_plan(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_ledger_is_the_python_fold(spark, sf001):
    from shoplake.operators.inventory import ledger_log

    items = spark.read.parquet(f"{sf001}/inventory_items.parquet")
    moves = spark.read.parquet(f"{sf001}/stock_movements.parquet")
    assert "MapInPandas" in plan_of(ledger_log(items, moves))


def test_type_filter_reaches_the_bronze_scan(spark, sf001):
    plan = plan_of(lakehouse.run_silver_orders(spark, sf001))
    assert "EqualTo(EventType,OrderEvent)" in plan


def test_date_range_and_status_reach_the_order_scan(spark, sf001):
    plan = plan_of(commerce.run_list_orders(spark, sf001))
    assert "EqualTo(Status,Shipped)" in plan and "GreaterThanOrEqual(CreatedAt" in plan
    assert "Notes" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_stream_jobs_read_only_the_body(spark, sf001):
    plan = plan_of(events.run_sales_by_period(spark, sf001))
    assert "ReadSchema: struct<Body:binary>" in plan


def test_top_k_is_distributed(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(lakehouse.run_popular_products(spark, sf001))
