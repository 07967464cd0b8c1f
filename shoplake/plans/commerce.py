"""Business-rule jobs over the shop's operational tables.

Each ``run_*`` function reads the tables it needs from a folder, applies the
rule with its documented parameters and returns the result; rules that
update a table (stock balances, the customer store, the catalog snapshot)
also write the new table under the session's shared work root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import (api, baskets, capture, carts, catalog, customers, inventory, listing, measures, monitoring,
                                orders, payments, silver)
from shoplake.session import apply_job_settings, run_folder
from shoplake.sources import envelopes
from shoplake.sources.sinks import replace_table, write_table
from shoplake.sources.tables import read_layer, read_table

AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
JUNE_END_NOON = dt.datetime(2026, 6, 30, 12, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, tables_dir, name)


def catalog_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.product_snapshot(_t(spark, tables_dir, "product_log"))


def run_product_snapshot(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild the catalog from the whole log and replace the table at ``target`` (by default a new one)."""
    return replace_table(catalog_snapshot(spark, tables_dir), target or run_folder(spark, "catalog_snapshot"))


def run_validate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.validate_products(_t(spark, tables_dir, "product_log"))


def run_search_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.search_products(catalog_snapshot(spark, tables_dir), term="lamp|kettle", category=None,
                                   min_price="20.00", max_price="200.00", page=1, size=10)


def run_bulk_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = _t(spark, tables_dir, "checkout_requests").select(F.explode("Items").alias("l")) \
        .select("l.ProductId")
    return catalog.bulk_lookup(keys, catalog_snapshot(spark, tables_dir))


def run_resync_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    copies = silver.silver_products(_t(spark, tables_dir, "bronze_events"))
    return catalog.resync_catalog(catalog_snapshot(spark, tables_dir), copies)


def run_init_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.init_inventory(_t(spark, tables_dir, "product_log"), _t(spark, tables_dir, "inventory_items"))


def run_restore_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _t(spark, tables_dir, "order_docs").where(F.col("Status") == "Cancelled")
    return catalog.restore_stock(api.order_lines(docs), catalog_snapshot(spark, tables_dir))


def run_price_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.price_orders(_t(spark, tables_dir, "checkout_requests"), catalog_snapshot(spark, tables_dir))


def run_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_totals(_t(spark, tables_dir, "order_docs"))


def run_order_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_lifecycle(_t(spark, tables_dir, "order_docs"), _t(spark, tables_dir, "order_updates"))


def run_payment_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.payment_requests(_t(spark, tables_dir, "order_docs"), "USD")


def run_notification_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.notification_outbox(_t(spark, tables_dir, "order_docs"), _t(spark, tables_dir, "payment_log"))


def run_orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.orphan_orders(_t(spark, tables_dir, "order_docs"), _t(spark, tables_dir, "customer_docs"))


def run_erase_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase inactive customers: rewrite the customer store without them, blank their orders' personal fields."""
    custs = _t(spark, tables_dir, "customer_docs")
    listed = custs.where(F.col("IsActive") == F.lit(False))
    erased, kept = orders.erase_customers(_t(spark, tables_dir, "order_docs"), custs, listed)
    write_table(kept, run_folder(spark, "customer_store"))
    return erased.select("Id", "CustomerId", "CustomerEmail", "CustomerName", "Notes", "TotalAmount", "Status",
                         "CreatedAt")


def run_daily_order_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.daily_order_outcomes(_t(spark, tables_dir, "order_docs"))


def run_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.product_sales(api.order_lines(_t(spark, tables_dir, "order_docs")), "month")


def run_best_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.best_sellers(_t(spark, tables_dir, "order_docs"), JUNE_END_NOON, "month", 10)


LISTING = dict(customer=None, status="Shipped", start=dt.date(2026, 3, 1), end=dt.date(2026, 3, 31), page=2, size=25)


def run_list_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.list_orders(_t(spark, tables_dir, "order_docs"), **LISTING)


def run_page_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.page_info(_t(spark, tables_dir, "order_docs"), **LISTING)


def run_order_completion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.order_completion_rate(_t(spark, tables_dir, "order_docs"), "Completed")


def payment_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.payment_lifecycle(_t(spark, tables_dir, "payment_log"))


def run_payment_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.payment_states(payment_states(spark, tables_dir))


def run_net_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.net_payments(payment_states(spark, tables_dir))


def run_payment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.payment_history(payment_states(spark, tables_dir))


def run_reconcile_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.reconcile_payments(_t(spark, tables_dir, "order_docs"), payment_states(spark, tables_dir))


def cart_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carts.replay_carts(_t(spark, tables_dir, "cart_log"), _t(spark, tables_dir, "order_docs"))


def run_replay_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cart_lines(spark, tables_dir)


def run_cart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carts.cart_totals(cart_lines(spark, tables_dir), 0.08)


def run_onboard_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.onboard_customers(_t(spark, tables_dir, "customer_docs"))


def run_apply_customer_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply sign-ups and profile changes; the new store and the refused commands are written as tables."""
    updated, refused = customers.apply_commands(_t(spark, tables_dir, "customer_docs"),
                                                _t(spark, tables_dir, "customer_commands"))
    folder = run_folder(spark, "customer_commands")
    write_table(updated, f"{folder}/customers")
    write_table(refused, f"{folder}/refused")
    return read_layer(spark, f"{folder}/customers").drop("Addresses")


def run_default_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.default_addresses(_t(spark, tables_dir, "customer_docs"))


def run_resolve_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = _t(spark, tables_dir, "checkout_requests").select(F.col("CustomerEmail").alias("LoginKey"))
    return customers.resolve_users(keys, _t(spark, tables_dir, "user_accounts"))


def run_user_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.user_conflicts(_t(spark, tables_dir, "user_accounts"))


def run_inventory_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.inventory_status(_t(spark, tables_dir, "inventory_items"))


def run_filter_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.filter_stock(_t(spark, tables_dir, "inventory_items"), "lamp", "low")


def run_overdue_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.overdue_reservations(_t(spark, tables_dir, "stock_movements"), AS_OF, 30)


def run_fulfil_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark reservations fulfilled and write the inventory items with lowered balances."""
    out, updated = inventory.fulfil_reservations(_t(spark, tables_dir, "stock_movements"),
                                                 _t(spark, tables_dir, "payment_log"),
                                                 _t(spark, tables_dir, "inventory_items"))
    write_table(updated, run_folder(spark, "inventory_items"))
    return out


def ledger(spark: SparkSession, tables_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the per-movement ledger log under ``folder`` and return (items, log)."""
    items = _t(spark, tables_dir, "inventory_items")
    log_path = f"{folder}/ledger_log"
    write_table(inventory.ledger_log(items, _t(spark, tables_dir, "stock_movements")), log_path)
    return items, read_layer(spark, log_path)


def run_inventory_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, log = ledger(spark, tables_dir, run_folder(spark, "inventory_ledger"))
    return inventory.inventory_ledger(items, log)


def run_inventory_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, log = ledger(spark, tables_dir, run_folder(spark, "inventory_ledger"))
    return inventory.inventory_turnover(items, log, inventory.inventory_ledger(items, log))


def run_daily_stock_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock of every item on each day of the first half of 2026."""
    items, log = ledger(spark, tables_dir, run_folder(spark, "inventory_ledger"))
    return inventory.daily_stock_history(items, log, dt.date(2026, 1, 1), dt.date(2026, 6, 30))


def run_allocate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocate stock to checkout requests; final availability per product is written beside."""
    result, available = inventory.allocate_orders(_t(spark, tables_dir, "checkout_requests"),
                                                  _t(spark, tables_dir, "inventory_items"))
    write_table(available, run_folder(spark, "available_stock"))
    return result


def run_compensation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.compensation_metrics(_t(spark, tables_dir, "order_docs"), _t(spark, tables_dir, "order_updates"),
                                       _t(spark, tables_dir, "stock_movements"))


def run_analytics_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four fact tables and the envelope feed; return all facts."""
    facts = {
        "OrderEvent": capture.order_facts(_t(spark, tables_dir, "order_docs")),
        "PaymentEvent": capture.payment_facts(_t(spark, tables_dir, "payment_log")),
        "ProductEvent": capture.product_facts(_t(spark, tables_dir, "product_log")),
        "InventoryEvent": capture.inventory_facts(_t(spark, tables_dir, "stock_movements")),
    }
    folder = run_folder(spark, "analytics_capture")
    for name, df in facts.items():
        write_table(df, f"{folder}/facts/{name}")
    written = read_layer(spark, f"{folder}/facts/*")
    write_table(capture.encode_envelopes(written), f"{folder}/envelopes")
    return written.select(*capture.FACT_COLUMNS)


def run_inventory_ledger_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock movement with its outcome, the reason when refused, and the balances after it."""
    _, log = ledger(spark, tables_dir, run_folder(spark, "inventory_ledger"))
    return log


def run_available_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Available quantity per product after all accepted checkout requests are reserved."""
    _, available = inventory.allocate_orders(_t(spark, tables_dir, "checkout_requests"),
                                             _t(spark, tables_dir, "inventory_items"))
    return available


def run_list_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All customers in order of sign-up, a hundred to a page."""
    customers_by_age = listing.number_pages(_t(spark, tables_dir, "customer_docs"), ["CreatedAt", "Id"], 100)
    return customers_by_age.select("Page", "Position", "Id", "Email", "FirstName", "LastName", "PhoneNumber",
                                   "CreatedAt", "IsActive")


def run_refresh_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.refresh_alerts(_t(spark, tables_dir, "refresh_runs"), AS_OF)


def run_order_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.order_anomalies(_t(spark, tables_dir, "order_docs"))


def run_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.demand_forecast(_t(spark, tables_dir, "order_docs"), AS_OF.date())


def run_reorder_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to buy so that stock covers the week from ``AS_OF``."""
    return inventory.reorder_plan(_t(spark, tables_dir, "inventory_items"), run_demand_forecast(spark, tables_dir))


def run_product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.product_history(_t(spark, tables_dir, "product_log"))


def run_order_line_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_line_facts(_t(spark, tables_dir, "order_docs"), run_product_history(spark, tables_dir))


def run_churn_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.churn_scores(_t(spark, tables_dir, "order_docs"), _t(spark, tables_dir, "customer_docs"), AS_OF)


def run_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.bought_together(_t(spark, tables_dir, "order_docs"))


def run_place_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn checkout requests into orders; the orders and the catalog stock left are written as tables."""
    folder = run_folder(spark, "placed_orders")
    requests = _t(spark, tables_dir, "checkout_requests")
    write_table(catalog_snapshot(spark, tables_dir), f"{folder}/catalog")
    products = read_layer(spark, f"{folder}/catalog")
    write_table(orders.price_orders(requests, products), f"{folder}/priced")
    outcome, placed, left = inventory.place_orders(requests, read_layer(spark, f"{folder}/priced"), products)
    write_table(outcome, f"{folder}/outcome")
    write_table(placed, f"{folder}/orders")
    write_table(left, f"{folder}/stock")
    return read_layer(spark, f"{folder}/outcome")


def run_recover_lost_facts(spark: SparkSession, tables_dir: str, bronze: str | None = None) -> DataFrame:
    """Append the facts that never arrived to the table at ``bronze``, by default a copy of the landed events.

    The lost facts are written before they are appended. If a run stops between
    the two, the next one finds them again; those that have arrived are not repeated.
    """
    folder = run_folder(spark, "recovered_facts")
    bronze = bronze or write_table(_t(spark, tables_dir, "bronze_events"), f"{folder}/bronze")
    facts = (capture.order_facts(_t(spark, tables_dir, "order_docs"))
             .unionByName(capture.payment_facts(_t(spark, tables_dir, "payment_log")))
             .unionByName(capture.product_facts(_t(spark, tables_dir, "product_log"))))
    write_table(capture.lost_facts(facts, read_layer(spark, bronze)), f"{folder}/lost")
    lost = read_layer(spark, f"{folder}/lost")
    write_table(capture.as_bronze(lost), bronze, mode="append")
    return lost.drop("Data")


def run_export_customer_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything stored about each customer, written in order of customer.

    A customer's records so lie in one stretch of the files, and reading those of one customer skips the rest.
    """
    people = _t(spark, tables_dir, "customer_docs")
    found = customers.customer_export(people, {
        "profile": (people, "Id", "Id"),
        "order": (_t(spark, tables_dir, "order_docs"), "CustomerId", "Id"),
        "payment": (_t(spark, tables_dir, "payment_log"), "UserId", "Seq"),
        "cart": (_t(spark, tables_dir, "cart_log"), "CustomerId", "Seq"),
    }, envelopes.envelopes(_t(spark, tables_dir, "hub_messages")))
    order = ["CustomerId", "Source", "RecordId"]
    path = run_folder(spark, "customer_export")
    write_table(found.repartitionByRange(*order).sortWithinPartitions(*order), path)
    return read_layer(spark, path)
