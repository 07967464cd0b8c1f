"""Independent statements of the jobs' results in DuckDB SQL.

Each constant restates one job over the raw tables (registered as views
under their table names, session time zone UTC) without sharing any code
with the Spark implementation; the tests run both and compare the rows.
"""

# Silver fact tables: parse by JSON path, drop null keys, keep one copy per key.
SILVER_ORDERS_CTE = """
silver_orders AS (
  SELECT EventTimestamp, EventProcessedUtcTime, PartitionId, EventEnqueuedUtcTime,
         OrderId, CustomerId, TotalAmount, Status, ItemCount
  FROM (
    SELECT *, row_number() OVER (PARTITION BY OrderId, EventTimestamp
              ORDER BY EventEnqueuedUtcTime, EventProcessedUtcTime, PartitionId, Data) AS rn
    FROM (
      SELECT "Timestamp" AS EventTimestamp, EventProcessedUtcTime, PartitionId, EventEnqueuedUtcTime, Data,
             CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.OrderId') END AS OrderId,
             CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.CustomerId') END AS CustomerId,
             CASE WHEN json_valid(Data) THEN TRY_CAST(json_extract(Data, '$.TotalAmount') AS DECIMAL(18,2)) END
               AS TotalAmount,
             CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.Status') END AS Status,
             CASE WHEN json_valid(Data) THEN TRY_CAST(json_extract(Data, '$.ItemCount') AS INTEGER) END AS ItemCount
      FROM bronze_events WHERE EventType = 'OrderEvent') t
    WHERE OrderId IS NOT NULL) r
  WHERE rn = 1)
"""

SILVER_PAYMENTS_CTE = """
silver_payments AS (
  SELECT EventTimestamp, EventProcessedUtcTime, PartitionId, EventEnqueuedUtcTime,
         PaymentId, OrderId, Amount, Status, PaymentMethod
  FROM (
    SELECT *, row_number() OVER (PARTITION BY PaymentId, EventTimestamp
              ORDER BY EventEnqueuedUtcTime, EventProcessedUtcTime, PartitionId, Data) AS rn
    FROM (
      SELECT "Timestamp" AS EventTimestamp, EventProcessedUtcTime, PartitionId, EventEnqueuedUtcTime, Data,
             CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.PaymentId') END AS PaymentId,
             CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.OrderId') END AS OrderId,
             CASE WHEN json_valid(Data) THEN TRY_CAST(json_extract(Data, '$.Amount') AS DECIMAL(18,2)) END AS Amount,
             CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.Status') END AS Status,
             CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.PaymentMethod') END AS PaymentMethod
      FROM bronze_events WHERE EventType = 'PaymentEvent') t
    WHERE PaymentId IS NOT NULL) r
  WHERE rn = 1)
"""

SILVER_PRODUCTS_CTE = """
silver_products AS (
  SELECT EventTimestamp, EventProcessedUtcTime, PartitionId, EventEnqueuedUtcTime,
         ProductId, ProductName, Category, Price, ProductEventType
  FROM (
    SELECT *, row_number() OVER (PARTITION BY ProductId, EventTimestamp
              ORDER BY EventEnqueuedUtcTime, EventProcessedUtcTime, PartitionId, Data) AS rn
    FROM (
      SELECT "Timestamp" AS EventTimestamp, EventProcessedUtcTime, PartitionId, EventEnqueuedUtcTime, Data,
             CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.ProductId') END AS ProductId,
             CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.Name') END AS ProductName,
             CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.Category') END AS Category,
             CASE WHEN json_valid(Data) THEN TRY_CAST(json_extract(Data, '$.Price') AS DECIMAL(18,2)) END AS Price,
             CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.EventType') END AS ProductEventType
      FROM bronze_events WHERE EventType = 'ProductEvent') t
    WHERE ProductId IS NOT NULL) r
  WHERE rn = 1)
"""

SILVER_INVENTORY_CTE = """
silver_inventory AS (
  SELECT EventTimestamp, EventProcessedUtcTime, PartitionId, EventEnqueuedUtcTime,
         ProductId, OrderId, QuantityChange, QuantityAfter, InventoryEventType
  FROM (
    SELECT *, row_number() OVER (PARTITION BY ProductId, OrderId, EventTimestamp
              ORDER BY EventEnqueuedUtcTime, EventProcessedUtcTime, PartitionId, Data) AS rn
    FROM (
      SELECT "Timestamp" AS EventTimestamp, EventProcessedUtcTime, PartitionId, EventEnqueuedUtcTime, Data,
             CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.ProductId') END AS ProductId,
             CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.OrderId') END AS OrderId,
             CASE WHEN json_valid(Data) THEN TRY_CAST(json_extract(Data, '$.QuantityChange') AS INTEGER) END
               AS QuantityChange,
             CASE WHEN json_valid(Data) THEN TRY_CAST(json_extract(Data, '$.QuantityAfter') AS INTEGER) END
               AS QuantityAfter,
             CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.EventType') END AS InventoryEventType
      FROM bronze_events WHERE EventType = 'InventoryEvent') t
    WHERE ProductId IS NOT NULL) r
  WHERE rn = 1)
"""

SILVER_CTES = ",".join([SILVER_ORDERS_CTE, SILVER_PAYMENTS_CTE, SILVER_PRODUCTS_CTE, SILVER_INVENTORY_CTE])


def _with(body: str, *extra: str) -> str:
    """Prefix the silver CTEs (and further ``name AS (...)`` CTEs) to ``body``."""
    return "WITH " + ",".join([SILVER_CTES, *extra]) + "\n" + body


def _mean(col: str, scale: int, unit: int = 100, to: str | None = None) -> str:
    """Exact half-up rounded mean of a column whose values are multiples of 1/``unit``."""
    s = f"sum(({col}) * {unit})::HUGEINT"
    c = f"count({col})"
    f = 10 ** scale
    num = f"(2 * {s} * {f} + {c} * {unit})"
    neg = f"(-2 * {s} * {f} + {c} * {unit})"
    den = f"(2 * {c} * {unit})"
    expr = (f"(CASE WHEN {c} = 0 THEN NULL WHEN {s} >= 0 THEN ({num} // {den}) "
            f"ELSE -({neg} // {den}) END)::DECIMAL(38,0) / {f}")
    return f"({expr})::{to or f'DECIMAL(18,{scale})'}"



SILVER_ORDERS_SQL = _with("SELECT * FROM silver_orders")
SILVER_PAYMENTS_SQL = _with("SELECT * FROM silver_payments")
SILVER_PRODUCTS_SQL = _with("SELECT * FROM silver_products")
SILVER_INVENTORY_SQL = _with("SELECT * FROM silver_inventory")

DAILY_ORDERS_BODY = f"""
SELECT date_trunc('day', EventTimestamp) AS order_date, count(*) AS total_orders,
       sum(TotalAmount) AS total_revenue, {_mean('TotalAmount', 2)} AS avg_order_value,
       sum(ItemCount)::BIGINT AS total_items, {_mean('ItemCount', 2, 1, 'DOUBLE')} AS avg_items_per_order
FROM silver_orders GROUP BY 1
"""
DAILY_ORDERS_SQL = _with(DAILY_ORDERS_BODY)
DAILY_CTE = f"daily AS ({DAILY_ORDERS_BODY})"

ORDER_STATUS_SUMMARY_SQL = _with(f"""
SELECT Status, count(*) AS order_count, sum(TotalAmount) AS total_amount, {_mean('TotalAmount', 2)} AS avg_amount
FROM silver_orders GROUP BY Status
""")

PRODUCT_PERFORMANCE_BODY = f"""
SELECT ProductId, ProductName, Category, count(*) AS event_count, {_mean('Price', 2)} AS avg_price,
       min(Price) AS min_price, max(Price) AS max_price
FROM silver_products GROUP BY ProductId, ProductName, Category
"""
PRODUCT_PERFORMANCE_SQL = _with(PRODUCT_PERFORMANCE_BODY)

CATEGORY_PERFORMANCE_SQL = _with(f"""
SELECT Category, count(ProductId) AS product_count, {_mean('Price', 2)} AS avg_price
FROM silver_products GROUP BY Category
""")

PAYMENT_METRICS_BODY = f"""
SELECT Status, PaymentMethod, count(*) AS payment_count, sum(Amount) AS total_amount,
       {_mean('Amount', 2)} AS avg_amount
FROM silver_payments GROUP BY Status, PaymentMethod
"""
PAYMENT_METRICS_SQL = _with(PAYMENT_METRICS_BODY)

DAILY_PAYMENTS_BODY = """
SELECT date_trunc('day', EventTimestamp) AS payment_date, Status, count(*) AS payment_count,
       sum(Amount) AS total_amount
FROM silver_payments GROUP BY 1, 2
"""
DAILY_PAYMENTS_SQL = _with(DAILY_PAYMENTS_BODY)

INVENTORY_SUMMARY_BODY = f"""
SELECT ProductId, count(*) AS transaction_count, sum(QuantityChange)::BIGINT AS total_quantity_change,
       {_mean('QuantityAfter', 2, 1, 'DOUBLE')} AS avg_quantity_after,
       min(QuantityAfter) AS min_quantity, max(QuantityAfter) AS max_quantity
FROM silver_inventory GROUP BY ProductId
"""
INVENTORY_SUMMARY_SQL = _with(INVENTORY_SUMMARY_BODY)

CUSTOMER_METRICS_BODY = f"""
SELECT CustomerId, count(*) AS total_orders, sum(TotalAmount) AS lifetime_value,
       {_mean('TotalAmount', 2)} AS avg_order_value, sum(ItemCount)::BIGINT AS total_items_purchased
FROM silver_orders GROUP BY CustomerId
"""
CUSTOMER_METRICS_SQL = _with(CUSTOMER_METRICS_BODY)
CUSTOMER_METRICS_CTE = f"customer_metrics AS ({CUSTOMER_METRICS_BODY})"

ANALYTICS_SUMMARY_SQL = _with("""
SELECT (SELECT count(*) FROM silver_orders) AS TotalOrders,
       (SELECT count(*) FROM silver_payments) AS TotalPayments,
       (SELECT count(*) FROM silver_payments WHERE Status = 'succeeded') AS SuccessfulPayments,
       (SELECT coalesce(sum(Amount), 0)::DECIMAL(28,2) FROM silver_payments WHERE Status = 'succeeded')
         AS TotalRevenue,
       (SELECT count(*) FROM silver_products) AS TotalProducts,
       (SELECT count(*) FROM silver_inventory) AS TotalInventoryReservations
""")

RECENT_DAILY_ORDERS_SQL = _with("""
SELECT EventTimestamp::DATE AS "Date", count(*) AS OrderCount,
       coalesce(sum(TotalAmount), 0)::DECIMAL(28,2) AS TotalAmount
FROM silver_orders WHERE EventTimestamp >= TIMESTAMPTZ '2026-06-24 00:00:00+00' GROUP BY 1
""")

RECENT_DAILY_REVENUE_SQL = _with("""
SELECT EventTimestamp::DATE AS "Date", coalesce(sum(Amount), 0)::DECIMAL(28,2) AS Revenue, count(*) AS PaymentCount
FROM silver_payments
WHERE Status = 'succeeded' AND EventTimestamp >= TIMESTAMPTZ '2026-06-24 00:00:00+00' GROUP BY 1
""")

POPULAR_PRODUCTS_SQL = _with("""
SELECT row_number() OVER (ORDER BY TotalQuantity DESC, ProductId)::INTEGER AS "Rank", ProductId,
       ReservationCount, TotalQuantity
FROM (SELECT ProductId, count(*) AS ReservationCount, coalesce(sum(abs(QuantityChange)), 0)::BIGINT AS TotalQuantity
      FROM silver_inventory WHERE InventoryEventType = 'Reserved' GROUP BY ProductId)
ORDER BY TotalQuantity DESC, ProductId LIMIT 10
""")

PERIOD_SUMMARY_SQL = _with("""
SELECT count(*) AS TotalOrders, coalesce(sum(TotalAmount), 0)::DECIMAL(28,2) AS TotalRevenue,
       CASE WHEN count(*) = 0 THEN 0
            ELSE ((2 * coalesce(sum(TotalAmount * 100), 0)::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(38,0) / 100
       END::DECIMAL(28,2) AS AverageOrderValue,
       count(DISTINCT CustomerId) AS UniqueCustomers
FROM silver_orders WHERE EventTimestamp::DATE BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
""")

LATEST_EVENTS_SQL = """
SELECT row_number() OVER (ORDER BY "Timestamp" DESC, EventEnqueuedUtcTime DESC, PartitionId, EventType, Data)::INTEGER
         AS Position, EventType, "Timestamp", Data, EventEnqueuedUtcTime, PartitionId
FROM bronze_events
ORDER BY "Timestamp" DESC, EventEnqueuedUtcTime DESC, PartitionId, EventType, Data LIMIT 10
"""

QUERY_RAW_EVENTS_SQL = """
SELECT "Timestamp",
       CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.OrderId') END AS OrderId,
       CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.CustomerId') END AS CustomerId,
       CASE WHEN json_valid(Data) THEN TRY_CAST(json_extract_string(Data, '$.TotalAmount') AS DECIMAL(18,2)) END
         AS TotalAmount
FROM bronze_events WHERE EventType = 'OrderEvent'
"""

EVENT_TYPE_SUMMARY_SQL = _with("""
SELECT * FROM (
  SELECT 'OrderEvent' AS EventType, count(*) AS EventCount, max(EventTimestamp) AS LatestEvent FROM silver_orders
  UNION ALL SELECT 'PaymentEvent', count(*), max(EventTimestamp) FROM silver_payments
  UNION ALL SELECT 'ProductEvent', count(*), max(EventTimestamp) FROM silver_products
  UNION ALL SELECT 'InventoryEvent', count(*), max(EventTimestamp) FROM silver_inventory)
WHERE EventCount > 0
""")

FACT_KPIS_SQL = _with("""
SELECT o.n AS TotalOrders, p.ok_rev::DECIMAL(28,2) AS SuccessfulRevenue,
       CASE WHEN o.n = 0 THEN 0
            ELSE ((2 * (p.ok_rev * 100)::HUGEINT + o.n) // (2 * o.n))::DECIMAL(38,0) / 100 END::DECIMAL(28,2)
         AS RevenuePerOrder,
       CASE WHEN p.all_n = 0 THEN 0 ELSE p.ok_n / p.all_n END::DOUBLE AS SuccessRate,
       p.all_rev::DECIMAL(28,2) AS AllRevenue,
       CASE WHEN o.n = 0 OR p.all_rev IS NULL THEN NULL
            WHEN p.all_rev >= 0 THEN ((2 * (p.all_rev * 100)::HUGEINT + o.n) // (2 * o.n))::DECIMAL(38,0) / 100
            ELSE -((-2 * (p.all_rev * 100)::HUGEINT + o.n) // (2 * o.n))::DECIMAL(38,0) / 100 END::DECIMAL(28,2)
         AS AllRevenuePerOrder
FROM (SELECT count(*) AS n FROM silver_orders) o,
     (SELECT coalesce(sum(CASE WHEN Status = 'succeeded' THEN Amount END), 0) AS ok_rev,
             count(*) FILTER (WHERE Status = 'succeeded') AS ok_n, count(*) AS all_n, sum(Amount) AS all_rev
      FROM silver_payments) p
""")

REVENUE_KPIS_SQL = _with(f"""
SELECT sum(total_revenue)::DECIMAL(28,2) AS TotalRevenue, sum(total_orders)::BIGINT AS TotalOrders,
       {_mean('avg_order_value', 2)} AS AvgOrderValue
FROM daily
""", DAILY_CTE)

REVENUE_GROWTH_SQL = _with("""
SELECT d.order_date, d.total_revenue::DECIMAL(28,2) AS Revenue, p.total_revenue::DECIMAL(28,2) AS PreviousRevenue,
       CASE WHEN p.total_revenue IS NULL OR p.total_revenue = 0 OR d.total_revenue IS NULL THEN 0.0
            ELSE (d.total_revenue::DOUBLE - p.total_revenue::DOUBLE) / p.total_revenue::DOUBLE END AS Growth
FROM daily d LEFT JOIN daily p ON p.order_date = d.order_date - INTERVAL 1 DAY
""", DAILY_CTE)

REVENUE_TO_DATE_SQL = _with("""
SELECT d.order_date, d.total_revenue::DECIMAL(28,2) AS Revenue,
       (SELECT sum(e.total_revenue) FROM daily e
        WHERE date_trunc('month', e.order_date) = date_trunc('month', d.order_date)
          AND e.order_date <= d.order_date)::DECIMAL(28,2) AS MonthToDate
FROM daily d
""", DAILY_CTE)

PAYMENT_KPIS_SQL = _with("""
SELECT coalesce(sum(payment_count) FILTER (WHERE Status = 'Completed'), 0)::BIGINT AS SuccessfulPayments,
       coalesce(sum(payment_count), 0)::BIGINT AS AllPayments,
       CASE WHEN coalesce(sum(payment_count), 0) = 0 THEN 0
            ELSE coalesce(sum(payment_count) FILTER (WHERE Status = 'Completed'), 0) / sum(payment_count) END::DOUBLE
         AS SuccessRate,
       sum(total_amount)::DECIMAL(28,2) AS TotalVolume
FROM pm
""", f"pm AS ({PAYMENT_METRICS_BODY})")

CUSTOMER_KPIS_SQL = _with(f"""
SELECT count(*) AS CustomerCount, {_mean('lifetime_value', 2, 100, 'DECIMAL(28,2)')} AS AvgLifetimeValue
FROM customer_metrics
""", CUSTOMER_METRICS_CTE)

TOP_SHARE_VALUE_SQL = _with("""
SELECT count(*) FILTER (WHERE v >= cut) AS TopCustomers,
       sum(v) FILTER (WHERE v >= cut)::DECIMAL(28,2) AS TopValue, sum(v)::DECIMAL(28,2) AS TotalValue
FROM (SELECT lifetime_value AS v,
             (SELECT lifetime_value FROM customer_metrics WHERE lifetime_value IS NOT NULL
              ORDER BY lifetime_value DESC
              LIMIT 1 OFFSET (SELECT ceil(count(*) * 0.1)::BIGINT - 1 FROM customer_metrics
                              WHERE lifetime_value IS NOT NULL)) AS cut
      FROM customer_metrics WHERE lifetime_value IS NOT NULL)
""", CUSTOMER_METRICS_CTE)

TOP_PRODUCTS_BY_NAME_SQL = _with("""
SELECT ProductName, QuantitySold, "Rank" FROM (
  SELECT ProductName, QuantitySold, (rank() OVER (ORDER BY QuantitySold DESC))::INTEGER AS "Rank" FROM (
    SELECT n.ProductName, (-sum(i.QuantityChange))::BIGINT AS QuantitySold
    FROM silver_inventory i JOIN (
      SELECT ProductId, ProductName FROM (
        SELECT ProductId, ProductName, row_number() OVER (PARTITION BY ProductId
               ORDER BY EventTimestamp DESC, ProductName NULLS LAST) AS rn FROM silver_products) WHERE rn = 1) n
    ON i.ProductId = n.ProductId
    GROUP BY n.ProductName))
WHERE "Rank" <= 10
""")

ORDERS_VS_PAYMENTS_SQL = _with("""
SELECT d.order_date, d.total_orders, d.total_revenue, p.PaymentCount, p.PaymentAmount
FROM daily d LEFT JOIN (SELECT payment_date, sum(payment_count)::BIGINT AS PaymentCount,
                               sum(total_amount)::DECIMAL(28,2) AS PaymentAmount
                        FROM dp GROUP BY payment_date) p ON p.payment_date = d.order_date
""", DAILY_CTE, f"dp AS ({DAILY_PAYMENTS_BODY})")

PRODUCTS_VS_INVENTORY_SQL = _with("""
SELECT pp.ProductId, pp.ProductName, pp.Category, pp.event_count, pp.avg_price, s.transaction_count,
       s.total_quantity_change
FROM pp LEFT JOIN inv s ON s.ProductId = pp.ProductId
""", f"pp AS ({PRODUCT_PERFORMANCE_BODY})", f"inv AS ({INVENTORY_SUMMARY_BODY})")

LTV_HISTOGRAM_SQL = _with("""
SELECT (floor(lifetime_value / 100.00) * 100)::DECIMAL(28,2) AS BinStart, count(*) AS Customers
FROM customer_metrics GROUP BY 1
""", CUSTOMER_METRICS_CTE)

LEADERBOARDS_SQL = _with("""
SELECT Board, "Rank", "Key", Label, "Value" FROM (
  SELECT 'products' AS Board, ProductId AS "Key", ProductName AS Label, event_count::DECIMAL(28,2) AS "Value",
         row_number() OVER (ORDER BY event_count DESC NULLS LAST, ProductId NULLS FIRST, ProductName NULLS FIRST)::INTEGER
           AS "Rank"
  FROM pp
  UNION ALL
  SELECT 'stock_movers', ProductId, NULL, transaction_count::DECIMAL(28,2),
         row_number() OVER (ORDER BY transaction_count DESC NULLS LAST, ProductId NULLS FIRST)::INTEGER FROM inv
  UNION ALL
  SELECT 'customers', CustomerId, NULL, lifetime_value::DECIMAL(28,2),
         row_number() OVER (ORDER BY lifetime_value DESC NULLS LAST, CustomerId NULLS FIRST)::INTEGER
  FROM customer_metrics)
WHERE "Rank" <= 20
""", f"pp AS ({PRODUCT_PERFORMANCE_BODY})", f"inv AS ({INVENTORY_SUMMARY_BODY})", CUSTOMER_METRICS_CTE)

BRONZE_TO_SILVER_SQL = _with("""
SELECT t.table_name, coalesce(b.bronze_rows, 0)::BIGINT AS bronze_rows,
       coalesce(b.null_key_rows, 0)::BIGINT AS null_key_rows, s.silver_rows::BIGINT AS silver_rows,
       s.null_measure_rows::BIGINT AS null_measure_rows
FROM (VALUES ('orders', 'OrderEvent', 'OrderId'), ('payments', 'PaymentEvent', 'PaymentId'),
             ('products', 'ProductEvent', 'ProductId'), ('inventory', 'InventoryEvent', 'ProductId'))
       t(table_name, event_type, key_field)
LEFT JOIN (
  SELECT EventType, count(*) AS bronze_rows,
         count(*) FILTER (WHERE (CASE WHEN json_valid(Data) THEN json_extract_string(Data,
           '$.' || CASE EventType WHEN 'PaymentEvent' THEN 'PaymentId' WHEN 'OrderEvent' THEN 'OrderId'
                                  ELSE 'ProductId' END) END) IS NULL) AS null_key_rows
  FROM bronze_events GROUP BY EventType) b ON b.EventType = t.event_type
JOIN (
  SELECT 'orders' AS table_name, count(*) AS silver_rows, count(*) FILTER (WHERE TotalAmount IS NULL)
    AS null_measure_rows FROM silver_orders
  UNION ALL SELECT 'payments', count(*), count(*) FILTER (WHERE Amount IS NULL) FROM silver_payments
  UNION ALL SELECT 'products', count(*), count(*) FILTER (WHERE Price IS NULL) FROM silver_products
  UNION ALL SELECT 'inventory', count(*), count(*) FILTER (WHERE QuantityAfter IS NULL) FROM silver_inventory
) s ON s.table_name = t.table_name
""")

SILVER_TO_GOLD_SQL = _with(f"""
SELECT 'daily_orders' AS table_name, count(*) AS row_count FROM ({DAILY_ORDERS_BODY})
UNION ALL SELECT 'order_status_summary', count(*) FROM (SELECT Status FROM silver_orders GROUP BY Status)
UNION ALL SELECT 'product_performance', count(*) FROM ({PRODUCT_PERFORMANCE_BODY})
UNION ALL SELECT 'category_performance', count(*) FROM (SELECT Category FROM silver_products GROUP BY Category)
UNION ALL SELECT 'payment_metrics', count(*) FROM ({PAYMENT_METRICS_BODY})
UNION ALL SELECT 'daily_payments', count(*) FROM ({DAILY_PAYMENTS_BODY})
UNION ALL SELECT 'inventory_summary', count(*) FROM ({INVENTORY_SUMMARY_BODY})
UNION ALL SELECT 'customer_metrics', count(*) FROM ({CUSTOMER_METRICS_BODY})
""")

COMPACT_BRONZE_SQL = """
SELECT * FROM bronze_events WHERE "Timestamp" >= TIMESTAMPTZ '2026-04-02 00:00:00+00'
"""

STREAMING_SILVER_SQL = SILVER_ORDERS_SQL
INCREMENTAL_SILVER_REFRESH_SQL = _with("""
SELECT * FROM (
  SELECT * FROM silver_orders_first
  UNION ALL
  SELECT * FROM silver_orders_second)
""", SILVER_ORDERS_CTE.replace("silver_orders AS", "silver_orders_first AS")
     .replace("WHERE EventType = 'OrderEvent'",
              "WHERE EventType = 'OrderEvent' AND EventEnqueuedUtcTime < TIMESTAMPTZ '2026-04-01 00:00:00+00'"),
     SILVER_ORDERS_CTE.replace("silver_orders AS", "silver_orders_second AS")
     .replace("WHERE EventType = 'OrderEvent'",
              "WHERE EventType = 'OrderEvent' AND \"Timestamp\" > (SELECT max(EventTimestamp) FROM silver_orders_first)"))


def all_sql() -> dict[str, str]:
    """Every statement, keyed by the job it restates."""
    return {name[:-4].lower(): sql for name, sql in globals().items()
            if name.endswith("_SQL") and isinstance(sql, str)}

# The analytics stream: unwrap the bus wrapper, parse the envelope.
MESSAGES_CTE = """
msg AS (
  SELECT PartitionId, SequenceNumber, "Offset", EnqueuedTime, b,
         CASE WHEN b IS NOT NULL AND json_valid(b) AND json_type(b) = 'OBJECT' THEN b END AS obj
  FROM (SELECT *, try(decode(Body)) AS b FROM hub_messages)),
unwrapped AS (
  SELECT PartitionId, SequenceNumber, "Offset", EnqueuedTime, obj,
         coalesce(obj IS NOT NULL AND json_type(json_extract(obj, '$.message')) = 'OBJECT', false) AS wrapped,
         CASE WHEN obj IS NOT NULL AND json_type(json_extract(obj, '$.message')) = 'OBJECT'
              THEN json_extract(obj, '$.message')::VARCHAR ELSE obj END AS payload
  FROM msg),
messages AS (
  SELECT PartitionId, SequenceNumber, "Offset", EnqueuedTime,
         CASE WHEN obj IS NOT NULL THEN wrapped END AS Wrapped,
         json_extract_string(payload, '$.EventType') AS EventType,
         TRY_CAST(json_extract_string(payload, '$.EventTime') AS TIMESTAMPTZ) AS EventTime,
         json_extract_string(payload, '$.Data') AS Data,
         json_extract_string(payload, '$.PartitionKey') AS PartitionKey,
         CASE WHEN obj IS NULL THEN 'unparsable' END AS RejectReason
  FROM unwrapped),
env AS (SELECT * FROM messages WHERE RejectReason IS NULL)
"""


def _j(field: str, cast: str | None = None) -> str:
    expr = f"CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.{field}') END"
    return f"TRY_CAST({expr} AS {cast})" if cast else expr


SALES_CTE = f"""
raw_sales AS (
  SELECT {_j('Id')} AS Id, {_j('Timestamp', 'TIMESTAMPTZ')} AS "Timestamp", {_j('OrderId')} AS OrderId,
         {_j('CustomerId')} AS CustomerId,
         CASE WHEN json_valid(Data) THEN TRY_CAST(json_extract(Data, '$.TotalAmount') AS DECIMAL(18,2)) END
           AS TotalAmount,
         CASE WHEN json_valid(Data) THEN TRY_CAST(json_extract(Data, '$.TaxAmount') AS DECIMAL(18,2)) END
           AS TaxAmount,
         CASE WHEN json_valid(Data) THEN TRY_CAST(json_extract(Data, '$.ItemCount') AS INTEGER) END AS ItemCount,
         {_j('PaymentMethod')} AS PaymentMethod, {_j('Region')} AS Region, EventTime
  FROM env WHERE EventType = 'OrderCreated'),
sales AS (
  SELECT Id, "Timestamp", OrderId, CustomerId, TotalAmount, TaxAmount, ItemCount, PaymentMethod, Region, EventTime
  FROM (SELECT *, row_number() OVER (PARTITION BY OrderId ORDER BY "Timestamp", Id, EventTime) AS rn
        FROM raw_sales WHERE TotalAmount > 0 AND CustomerId IS NOT NULL) WHERE rn = 1)
"""


def _hub(body: str, *extra: str) -> str:
    return "WITH " + ",".join([MESSAGES_CTE, SALES_CTE, *extra]) + "\n" + body


UNWRAP_BUS_MESSAGES_SQL = _hub("""
SELECT PartitionId, SequenceNumber, Wrapped, EventType, EventTime, Data, PartitionKey, RejectReason FROM messages
""")

STREAM_TO_BRONZE_SQL = _hub("""
SELECT EventType, EventTime, Data, PartitionKey, EnqueuedTime, "Offset", SequenceNumber, PartitionId,
       year(EventTime)::INTEGER AS "year", month(EventTime)::INTEGER AS "month", day(EventTime)::INTEGER AS "day"
FROM env WHERE EventType IS NOT NULL AND EventTime IS NOT NULL
""")

ROUTE_TYPED_STREAMS_SQL = _hub("""
SELECT 'sales' AS table_name, count(*) FILTER (WHERE EventType = 'OrderCreated') AS row_count FROM env
UNION ALL SELECT 'product_views', count(*) FILTER (WHERE EventType = 'ProductView') FROM env
UNION ALL SELECT 'cart_events', count(*) FILTER (WHERE EventType IN ('AddToCart', 'RemoveFromCart')) FROM env
""")

DAILY_SALES_SUMMARY_BODY = f"""
SELECT "Timestamp"::DATE AS "Date", Region, PaymentMethod, count(*) AS OrderCount,
       sum(TotalAmount)::DECIMAL(28,2) AS TotalRevenue, sum(TaxAmount)::DECIMAL(28,2) AS TotalTax,
       {_mean('TotalAmount', 6, 100, 'DECIMAL(22,6)')} AS AverageOrderValue,
       sum(ItemCount)::BIGINT AS TotalItemsSold
FROM sales GROUP BY 1, 2, 3
"""
DAILY_SALES_SUMMARY_SQL = _hub(DAILY_SALES_SUMMARY_BODY)

CUSTOMER_SEGMENTS_BODY = f"""
SELECT CustomerId, count(*) AS TotalOrders, sum(TotalAmount)::DECIMAL(28,2) AS LifetimeValue,
       min("Timestamp") AS FirstOrderDate, max("Timestamp") AS LastOrderDate,
       {_mean('TotalAmount', 6, 100, 'DECIMAL(22,6)')} AS AverageOrderValue,
       (DATE '2026-07-01' - min("Timestamp")::DATE)::INTEGER AS DaysSinceFirstOrder,
       (DATE '2026-07-01' - max("Timestamp")::DATE)::INTEGER AS DaysSinceLastOrder,
       CASE WHEN count(*) >= 10 THEN 'VIP' WHEN count(*) >= 5 THEN 'Loyal' WHEN count(*) >= 2 THEN 'Repeat'
            ELSE 'New' END AS CustomerSegment
FROM sales GROUP BY CustomerId
"""
CUSTOMER_SEGMENTS_SQL = _hub(CUSTOMER_SEGMENTS_BODY)

SALES_KPIS_SQL = _hub("""
SELECT Dimension, "Value", Revenue, Orders,
       CASE WHEN Orders = 0 THEN NULL
            WHEN Revenue >= 0 THEN ((2 * (Revenue * 100)::HUGEINT + Orders) // (2 * Orders))::DECIMAL(38,0) / 100
            ELSE -((-2 * (Revenue * 100)::HUGEINT + Orders) // (2 * Orders))::DECIMAL(38,0) / 100
       END::DECIMAL(28,2) AS RevenuePerOrder
FROM (
  SELECT 'Date' AS Dimension, strftime("Date", '%Y-%m-%d') AS "Value", sum(TotalRevenue)::DECIMAL(28,2) AS Revenue,
         sum(OrderCount)::BIGINT AS Orders FROM dss GROUP BY 2
  UNION ALL SELECT 'Region', Region, sum(TotalRevenue)::DECIMAL(28,2), sum(OrderCount)::BIGINT FROM dss GROUP BY 2
  UNION ALL SELECT 'PaymentMethod', PaymentMethod, sum(TotalRevenue)::DECIMAL(28,2), sum(OrderCount)::BIGINT
  FROM dss GROUP BY 2)
""", f"dss AS ({DAILY_SALES_SUMMARY_BODY})")

SALES_BY_PERIOD_SQL = _hub("""
SELECT 'day' AS Grain, "Timestamp"::DATE AS PeriodStart, count(*) AS Orders, sum(TotalAmount)::DECIMAL(28,2) AS Revenue
FROM sales GROUP BY 2
UNION ALL SELECT 'week', date_trunc('week', "Timestamp")::DATE, count(*), sum(TotalAmount)::DECIMAL(28,2)
FROM sales GROUP BY 2
UNION ALL SELECT 'month', date_trunc('month', "Timestamp")::DATE, count(*), sum(TotalAmount)::DECIMAL(28,2)
FROM sales GROUP BY 2
""")

CUSTOMER_MONTHS_CTE = """
cm AS (
  SELECT DISTINCT CustomerId, date_trunc('month', "Timestamp")::DATE AS m FROM sales),
firsts AS (SELECT CustomerId, min(m) AS fm FROM cm GROUP BY CustomerId)
"""

COHORT_RETENTION_SQL = _hub("""
SELECT a.fm AS CohortMonth, a.k AS MonthOffset, a.n AS Customers, s.n AS CohortSize,
       (a.n / s.n)::DOUBLE AS Retention
FROM (SELECT f.fm, (datediff('month', f.fm, c.m))::INTEGER AS k, count(*) AS n
      FROM cm c JOIN firsts f USING (CustomerId) GROUP BY 1, 2) a
JOIN (SELECT fm, count(*) AS n FROM firsts GROUP BY fm) s ON s.fm = a.fm
""", CUSTOMER_MONTHS_CTE)

NEW_VS_RETURNING_SQL = _hub("""
SELECT c.m AS "Month", count(*) FILTER (WHERE c.m = f.fm) AS NewCustomers,
       count(*) FILTER (WHERE c.m > f.fm) AS ReturningCustomers,
       (SELECT count(*) FROM sales s WHERE date_trunc('month', s."Timestamp")::DATE = c.m) AS Orders
FROM cm c JOIN firsts f USING (CustomerId) GROUP BY c.m
""", CUSTOMER_MONTHS_CTE)

RFM_SCORES_SQL = _hub("""
SELECT CustomerId, r::INTEGER AS R, f::INTEGER AS F, m::INTEGER AS M,
       r::INTEGER::VARCHAR || f::INTEGER::VARCHAR || m::INTEGER::VARCHAR AS RFM
FROM (SELECT CustomerId,
             1 + floor(5 * (rank() OVER (ORDER BY -DaysSinceLastOrder) - 1) / count(*) OVER ()) AS r,
             1 + floor(5 * (rank() OVER (ORDER BY TotalOrders) - 1) / count(*) OVER ()) AS f,
             1 + floor(5 * (rank() OVER (ORDER BY LifetimeValue) - 1) / count(*) OVER ()) AS m
      FROM seg)
""", f"seg AS ({CUSTOMER_SEGMENTS_BODY})")

ACTIVE_CUSTOMERS_SQL = _hub("""
SELECT EventTime::DATE AS "Day", count(DISTINCT c) AS ActiveCustomers
FROM (SELECT EventTime, CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.CustomerId') END AS c FROM env)
WHERE c IS NOT NULL AND EventTime IS NOT NULL GROUP BY 1
""")

CONVERSION_RATE_SQL = _hub("""
SELECT ProductId, count(*) FILTER (WHERE k = 1) AS Views, count(*) FILTER (WHERE k = 2) AS Adds,
       count(*) FILTER (WHERE k = 3) AS Purchases,
       CASE WHEN count(*) FILTER (WHERE k = 1) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE k = 3) / count(*) FILTER (WHERE k = 1) * 100 END::DOUBLE AS ConversionRate
FROM (
  SELECT CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.ProductId') END AS ProductId,
         CASE EventType WHEN 'ProductView' THEN 1 ELSE 2 END AS k
  FROM env WHERE EventType IN ('ProductView', 'AddToCart')
  UNION ALL
  SELECT ProductId, 3 FROM (SELECT DISTINCT Id, unnest(Items).ProductId AS ProductId FROM order_docs)
  WHERE ProductId IS NOT NULL)
WHERE ProductId IS NOT NULL GROUP BY ProductId
""")

CONVERSION_FUNNEL_SQL = _hub("""
SELECT date_trunc('hour', EventTime) AS WindowStart,
       CASE EventType WHEN 'ProductView' THEN 'View' WHEN 'AddToCart' THEN 'AddToCart' ELSE 'Purchase' END AS Stage,
       CASE EventType WHEN 'ProductView' THEN 1 WHEN 'AddToCart' THEN 2 ELSE 3 END AS StageOrder,
       count(*) AS EventCount
FROM env WHERE EventType IN ('ProductView', 'AddToCart', 'OrderCreated') AND EventTime IS NOT NULL
GROUP BY 1, 2, 3
""")

SALES_PER_MINUTE_SQL = _hub(f"""
SELECT date_trunc('minute', EventTime) AS BinStart, sum(TotalAmount)::DECIMAL(28,2) AS Revenue,
       count(*) AS OrderCount, {_mean('TotalAmount', 2)} AS AvgOrderValue
FROM raw_sales WHERE EventTime IS NOT NULL GROUP BY 1
""")

TOP_VIEWED_SQL = _hub("""
SELECT WindowStart, "Rank", ProductId, ProductName, ViewCount FROM (
  SELECT *, row_number() OVER (PARTITION BY WindowStart ORDER BY ViewCount DESC, ProductId NULLS FIRST,
                               ProductName NULLS FIRST)::INTEGER AS "Rank"
  FROM (SELECT date_trunc('hour', EventTime) AS WindowStart,
               CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.ProductId') END AS ProductId,
               CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.ProductName') END AS ProductName,
               count(*) AS ViewCount
        FROM env WHERE EventType = 'ProductView' AND EventTime IS NOT NULL GROUP BY 1, 2, 3))
WHERE "Rank" <= 10
""")

ABANDONED_CARTS_SQL = _hub("""
SELECT a.CustomerId, a.ProductId, a.EventTime,
       ((epoch(date_trunc('minute', TIMESTAMPTZ '2026-07-01 00:00:00+00'))
         - epoch(date_trunc('minute', a.EventTime))) / 60)::BIGINT AS MinutesSinceAbandonment
FROM (SELECT DISTINCT CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.CustomerId') END AS CustomerId,
             CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.ProductId') END AS ProductId, EventTime
      FROM env WHERE EventType = 'AddToCart') a
WHERE a.CustomerId IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM env o
  WHERE o.EventType = 'OrderCreated'
    AND (CASE WHEN json_valid(o.Data) THEN json_extract_string(o.Data, '$.CustomerId') END) = a.CustomerId
    AND o.EventTime >= a.EventTime AND o.EventTime <= a.EventTime + INTERVAL 30 MINUTE)
""")

RUNNING_METRICS_SQL = """
SELECT CreatedAt::DATE AS "Date", count(*) AS Orders, sum(TotalAmount)::DECIMAL(28,2) AS Revenue,
       sum(coalesce((SELECT sum(coalesce(u.Quantity, 0)) FROM unnest(Items) AS t(u)), 0))::BIGINT AS Units
FROM order_docs WHERE Status = 'Delivered' GROUP BY 1
"""

# Operational tables.
ORDER_LINES_CTE = """
order_lines AS (
  SELECT Id, CustomerId, CreatedAt, l.ProductId AS ProductId, l.Quantity AS Quantity, l.TotalPrice AS TotalPrice
  FROM (SELECT Id, CustomerId, CreatedAt, unnest(Items) AS l FROM order_docs)
  WHERE l.ProductId IS NOT NULL)
"""

PAYMENT_REQUESTS_SQL = """
SELECT Id AS OrderId, CustomerId AS UserId, TotalAmount AS Amount, 'USD' AS Currency,
       CASE WHEN reason IS NULL THEN 'Pending' ELSE 'Rejected' END AS Status, reason AS Reason
FROM (SELECT *, CASE WHEN Id IS NULL OR regexp_matches(Id, '^\\s*$') THEN 'blank_order_id'
                     WHEN CustomerId IS NULL OR regexp_matches(CustomerId, '^\\s*$') THEN 'blank_user_id'
                     WHEN TotalAmount < 0 THEN 'negative_amount' END AS reason
      FROM order_docs)
"""

NOTIFICATION_OUTBOX_SQL = """
SELECT 'ORDER_CONFIRMATION' AS "Type", Id AS OrderId, CustomerId AS Recipient,
       'Order Confirmation - Order #' || Id AS Subject, 'PENDING' AS Status, CreatedAt
FROM order_docs
UNION ALL
SELECT 'PAYMENT_SUCCESS', OrderId, UserId, 'Payment Successful - Order #' || OrderId, 'PENDING', "At"
FROM payment_log WHERE Action = 'Complete'
UNION ALL
SELECT 'PAYMENT_FAILED', OrderId, UserId, 'Payment Failed - Order #' || OrderId, 'PENDING', "At"
FROM payment_log WHERE Action = 'Fail'
"""

ORPHAN_ORDERS_SQL = """
SELECT o.Id, o.CustomerId, o.CreatedAt FROM order_docs o
WHERE NOT EXISTS (SELECT 1 FROM customer_docs c WHERE c.Id = o.CustomerId)
"""

ERASE_CUSTOMERS_SQL = """
SELECT o.Id, o.CustomerId,
       CASE WHEN e.Id IS NULL THEN o.CustomerEmail END AS CustomerEmail,
       CASE WHEN e.Id IS NULL THEN o.CustomerName END AS CustomerName,
       CASE WHEN e.Id IS NULL THEN o.Notes END AS Notes, o.TotalAmount, o.Status, o.CreatedAt
FROM order_docs o LEFT JOIN (SELECT DISTINCT Id FROM customer_docs WHERE NOT IsActive) e ON e.Id = o.CustomerId
"""

DAILY_ORDER_OUTCOMES_SQL = """
SELECT CreatedAt::DATE AS "Date", count(*) AS TotalOrders,
       count(*) FILTER (WHERE Status = 'Delivered') AS CompletedOrders,
       count(*) FILTER (WHERE Status = 'Cancelled') AS CancelledOrders,
       count(*) FILTER (WHERE Status = 'Failed') AS FailedOrders,
       coalesce(sum(TotalAmount) FILTER (WHERE Status = 'Delivered'), 0)::DECIMAL(28,2) AS TotalRevenue,
       CASE WHEN count(*) FILTER (WHERE Status = 'Delivered') = 0 THEN 0
            ELSE ((2 * (sum(TotalAmount) FILTER (WHERE Status = 'Delivered') * 100)::HUGEINT
                   + count(*) FILTER (WHERE Status = 'Delivered'))
                  // (2 * count(*) FILTER (WHERE Status = 'Delivered')))::DECIMAL(38,0) / 100
       END::DECIMAL(28,2) AS AverageOrderValue
FROM order_docs GROUP BY 1
"""

PRODUCT_SALES_SQL = "WITH " + ORDER_LINES_CTE + """
SELECT ProductId, date_trunc('month', CreatedAt)::DATE AS PeriodStart, count(DISTINCT Id) AS TotalOrders,
       sum(Quantity)::BIGINT AS TotalQuantitySold, sum(TotalPrice)::DECIMAL(28,2) AS TotalRevenue,
       count(DISTINCT CustomerId) AS UniqueCustomers
FROM order_lines GROUP BY 1, 2
"""

BEST_SELLERS_SQL = "WITH " + ORDER_LINES_CTE + """
SELECT row_number() OVER (ORDER BY UnitsSold DESC, Revenue DESC, ProductId)::INTEGER AS "Rank", ProductId,
       UnitsSold, Orders, Revenue
FROM (SELECT ProductId, sum(Quantity)::BIGINT AS UnitsSold, count(DISTINCT Id) AS Orders,
             sum(TotalPrice)::DECIMAL(28,2) AS Revenue
      FROM order_lines
      WHERE CreatedAt >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND CreatedAt < TIMESTAMPTZ '2026-07-01 00:00:00+00'
      GROUP BY ProductId)
ORDER BY UnitsSold DESC, Revenue DESC, ProductId LIMIT 10
"""

LISTING_FILTER = """
FROM order_docs WHERE Status = 'Shipped' AND CreatedAt::DATE BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
"""

LIST_ORDERS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY CreatedAt DESC, Id)::INTEGER AS Position, Id, CustomerId, Status, TotalAmount,
         CreatedAt
  {LISTING_FILTER})
WHERE Position BETWEEN 26 AND 50
"""

PAGE_INFO_SQL = f"""
SELECT count(*) AS TotalCount, ceil(count(*) / 25)::BIGINT AS TotalPages, true AS HasPrevious,
       2 < ceil(count(*) / 25) AS HasNext
{LISTING_FILTER}
"""

ORDER_COMPLETION_RATE_SQL = """
SELECT count(*) FILTER (WHERE Status = 'Completed') AS CompletedOrders, count(*) AS AllOrders,
       CASE WHEN count(*) = 0 THEN 0 ELSE count(*) FILTER (WHERE Status = 'Completed') / count(*) END::DOUBLE
         AS CompletionRate
FROM order_docs
"""

INVENTORY_STATUS_SQL = """
SELECT ProductId, ProductName, QuantityOnHand, QuantityReserved, QuantityOnHand - QuantityReserved AS AvailableQuantity,
       QuantityOnHand - QuantityReserved <= ReorderLevel AS IsLowStock
FROM inventory_items
"""

FILTER_STOCK_SQL = """
SELECT ProductId, ProductName, QuantityOnHand, QuantityOnHand - QuantityReserved AS AvailableQuantity
FROM inventory_items
WHERE contains(lower(ProductName), 'lamp') AND QuantityOnHand <> 0
  AND QuantityOnHand - QuantityReserved > 0 AND QuantityOnHand - QuantityReserved <= 10
"""

OVERDUE_RESERVATIONS_SQL = """
SELECT r.MovementId, r.OrderId, r.ProductId, r.Quantity, r.At + INTERVAL 30 MINUTE AS ExpiresAt
FROM stock_movements r
WHERE r.Kind = 'Reserve' AND r.At + INTERVAL 30 MINUTE < TIMESTAMPTZ '2026-07-01 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM stock_movements c
                  WHERE c.Kind IN ('Fulfil', 'Release') AND c.OrderId = r.OrderId AND c.ProductId = r.ProductId
                    AND c.At >= r.At)
"""

FULFIL_RESERVATIONS_SQL = """
SELECT r.MovementId, r.OrderId, r.ProductId, r.Quantity,
       CASE WHEN p.At IS NULL THEN 'Reserved' ELSE 'Fulfilled' END AS Status, p.At AS FulfilledAt,
       p.At IS NOT NULL AND NOT EXISTS (SELECT 1 FROM inventory_items i WHERE i.ProductId = r.ProductId) AS Skipped
FROM stock_movements r
LEFT JOIN (SELECT OrderId, "At" FROM (SELECT OrderId, "At", row_number() OVER (PARTITION BY OrderId ORDER BY "At", Seq) AS rn
                                    FROM payment_log WHERE Action = 'Complete') WHERE rn = 1) p
  ON p.OrderId = r.OrderId
WHERE r.Kind = 'Reserve'
"""

VALIDATE_PRODUCTS_SQL = """
SELECT Seq, ProductId, len(errs) = 0 AS Valid, errs AS Errors, coalesce(Description, '') AS Description,
       coalesce(Category, '') AS Category, coalesce(ImageUrl, '') AS ImageUrl
FROM (SELECT *, list_filter([
        CASE WHEN Action = 'Updated' AND (ProductId IS NULL OR regexp_matches(ProductId, '^\\s*$')) THEN 'blank_id' END,
        CASE WHEN Name IS NULL OR regexp_matches(Name, '^\\s*$') THEN 'blank_name' END,
        CASE WHEN Price IS NULL OR Price <= 0 THEN 'non_positive_price' END,
        CASE WHEN StockQuantity < 0 THEN 'negative_stock' END], lambda x: x IS NOT NULL) AS errs
      FROM product_log WHERE Action IN ('Created', 'Updated'))
"""

INIT_INVENTORY_SQL = """
SELECT ProductId, Name AS ProductName, StockQuantity AS QuantityOnHand, 0 AS QuantityReserved, 10 AS ReorderLevel,
       50 AS ReorderQuantity, "At" AS CreatedAt
FROM (SELECT *, row_number() OVER (PARTITION BY ProductId ORDER BY "At", Seq) AS rn
      FROM product_log WHERE Action = 'Created') c
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM inventory_items i WHERE i.ProductId = c.ProductId)
"""

ONBOARD_CUSTOMERS_SQL = """
WITH s AS (
  SELECT Id, CreatedAt, lower(trim(Email)) AS NormalizedEmail,
         CASE WHEN NOT coalesce(regexp_matches(lower(trim(Email)), '^[^@\\s]+@[^@\\s]+\\.[^@\\s]+$'), false)
                THEN 'invalid_email'
              WHEN FirstName IS NULL OR regexp_matches(FirstName, '^\\s*$') THEN 'blank_first_name'
              WHEN LastName IS NULL OR regexp_matches(LastName, '^\\s*$') THEN 'blank_last_name'
              WHEN length(FirstName) > 100 OR length(LastName) > 100 THEN 'name_too_long'
              WHEN length(PhoneNumber) > 20 THEN 'phone_too_long' END AS static
  FROM customer_docs)
SELECT Id, NormalizedEmail, reason IS NULL AS Accepted, reason AS Reason
FROM (SELECT *, coalesce(static, CASE WHEN EXISTS (
        SELECT 1 FROM s e WHERE e.static IS NULL AND e.NormalizedEmail = s.NormalizedEmail
          AND (e.CreatedAt < s.CreatedAt OR (e.CreatedAt = s.CreatedAt AND e.Id < s.Id))) THEN 'duplicate_email' END)
        AS reason FROM s)
"""

DEFAULT_ADDRESSES_SQL = """
WITH a AS (
  SELECT Id AS CustomerId, u.a AS addr, u.i AS i
  FROM (SELECT Id, unnest(list_transform(Addresses, lambda x, i: {'a': x, 'i': i})) AS u FROM customer_docs)),
v AS (
  SELECT * FROM a
  WHERE NOT (addr.Street IS NULL OR regexp_matches(addr.Street, '^\\s*$')
          OR addr.City IS NULL OR regexp_matches(addr.City, '^\\s*$')
          OR addr.PostalCode IS NULL OR regexp_matches(addr.PostalCode, '^\\s*$')
          OR addr.Country IS NULL OR regexp_matches(addr.Country, '^\\s*$')))
SELECT CustomerId, chosen.Id AS AddressId, chosen.City AS City, chosen.Country AS Country,
       n::INTEGER AS ValidAddresses
FROM (SELECT CustomerId, count(*) AS n,
             coalesce(arg_max(addr, i) FILTER (WHERE coalesce(addr.IsDefault, false)), arg_min(addr, i)) AS chosen
      FROM v GROUP BY CustomerId)
"""

RESOLVE_USERS_SQL = """
WITH k AS (SELECT DISTINCT CustomerEmail AS LoginKey FROM checkout_requests WHERE CustomerEmail IS NOT NULL),
e AS (SELECT k.LoginKey, arg_min(u.Id, (u.CreatedAt, u.Id)) AS uid FROM k JOIN user_accounts u
      ON lower(u.Email) = lower(k.LoginKey) GROUP BY k.LoginKey),
n AS (SELECT k.LoginKey, arg_min(u.Id, (u.CreatedAt, u.Id)) AS uid FROM k JOIN user_accounts u
      ON lower(u.Username) = lower(k.LoginKey) GROUP BY k.LoginKey)
SELECT k.LoginKey, coalesce(e.uid, n.uid) AS UserId,
       CASE WHEN e.uid IS NOT NULL THEN 'email' WHEN n.uid IS NOT NULL THEN 'username' END AS MatchedBy
FROM k LEFT JOIN e USING (LoginKey) LEFT JOIN n USING (LoginKey)
"""

USER_CONFLICTS_SQL = """
SELECT Id, CASE WHEN by_email IS NOT NULL THEN 'email' ELSE 'username' END AS Reason,
       coalesce(by_email, by_name) AS ConflictWith
FROM (
  SELECT u.Id,
         (SELECT arg_min(p.Id, (p.CreatedAt, p.Id)) FROM user_accounts p
          WHERE lower(p.Email) = lower(u.Email) AND (p.CreatedAt < u.CreatedAt OR (p.CreatedAt = u.CreatedAt AND p.Id < u.Id)))
           AS by_email,
         (SELECT arg_min(p.Id, (p.CreatedAt, p.Id)) FROM user_accounts p
          WHERE lower(p.Username) = lower(u.Username)
            AND (p.CreatedAt < u.CreatedAt OR (p.CreatedAt = u.CreatedAt AND p.Id < u.Id))) AS by_name
  FROM user_accounts u)
WHERE by_email IS NOT NULL OR by_name IS NOT NULL
"""

ORDER_TOTALS_SQL = """
SELECT o.Id AS OrderId, coalesce(m.n, 0)::INTEGER AS LineCount, coalesce(m.units, 0)::BIGINT AS Units,
       coalesce(m.total, 0)::DECIMAL(28,2) AS TotalAmount, coalesce(m.total, 0) = o.TotalAmount AS Matches
FROM order_docs o LEFT JOIN (
  SELECT Id, count(*) AS n, sum(q) AS units, sum(price * q) AS total
  FROM (SELECT Id, ProductId, arg_min(UnitPrice, i) AS price, sum(Quantity) AS q
        FROM (SELECT Id, u.l.ProductId AS ProductId, u.l.UnitPrice AS UnitPrice, u.l.Quantity AS Quantity, u.i AS i
              FROM (SELECT Id, unnest(list_transform(Items, lambda x, i: {'l': x, 'i': i})) AS u FROM order_docs))
        WHERE Quantity > 0 GROUP BY Id, ProductId)
  GROUP BY Id) m ON m.Id = o.Id
"""

ANALYTICS_CAPTURE_SQL = """
SELECT 'OrderEvent' AS FactType, sha256('OrderEvent:' || Id) AS Id, CreatedAt AS EventTimestamp, Id AS OrderId,
       CustomerId, TotalAmount, 'Created' AS Status, coalesce(len(Items), 0)::INTEGER AS ItemCount,
       NULL::VARCHAR AS PaymentId, NULL::DECIMAL(18,2) AS Amount, NULL::VARCHAR AS PaymentMethod,
       NULL::VARCHAR AS ProductId, NULL::VARCHAR AS ProductName, NULL::VARCHAR AS Category,
       NULL::DECIMAL(18,2) AS Price, NULL::INTEGER AS QuantityChange, NULL::INTEGER AS QuantityAfter,
       NULL::VARCHAR AS EventType
FROM order_docs
UNION ALL
SELECT 'PaymentEvent', sha256('PaymentEvent:' || Seq::VARCHAR), "At", OrderId, NULL, NULL, 'Completed', NULL,
       PaymentId, Amount, Currency, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM payment_log WHERE Action = 'Complete'
UNION ALL
SELECT 'ProductEvent', sha256('ProductEvent:' || Seq::VARCHAR), "At", NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       ProductId, Name, 'Uncategorized', Price, NULL, NULL, 'Created'
FROM product_log WHERE Action = 'Created'
UNION ALL
SELECT 'InventoryEvent', sha256('InventoryEvent:' || MovementId::VARCHAR), "At", OrderId, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, ProductId, NULL, NULL, NULL, -Quantity, 0, 'Reserved'
FROM stock_movements WHERE Kind = 'Reserve'
"""

# The catalog snapshot, replayed event by event with a recursive CTE.
SNAPSHOT_CTE = """
pev AS (
  SELECT *, row_number() OVER (PARTITION BY ProductId ORDER BY "At", Seq)::INTEGER AS i FROM product_log),
pst AS (
  SELECT DISTINCT ProductId, 0 AS i, false AS present, NULL::VARCHAR AS Name, NULL::VARCHAR AS Description,
         NULL::DECIMAL(18,2) AS Price, NULL::INTEGER AS StockQuantity, NULL::VARCHAR AS Category,
         NULL::VARCHAR AS ImageUrl, NULL::BOOLEAN AS IsActive, NULL::TIMESTAMPTZ AS CreatedAt,
         NULL::TIMESTAMPTZ AS UpdatedAt
  FROM product_log
  UNION ALL
  SELECT s.ProductId, e.i,
         CASE WHEN e.Action IN ('Created', 'Updated') THEN true WHEN e.Action = 'Deleted' THEN false
              ELSE s.present END,
         CASE WHEN e.Action IN ('Created', 'Updated') THEN e.Name ELSE s.Name END,
         CASE WHEN e.Action IN ('Created', 'Updated') THEN e.Description ELSE s.Description END,
         CASE WHEN e.Action IN ('Created', 'Updated') THEN e.Price ELSE s.Price END,
         CASE WHEN e.Action IN ('Created', 'Updated') OR (e.Action = 'StockUpdated' AND s.present)
              THEN e.StockQuantity ELSE s.StockQuantity END,
         CASE WHEN e.Action IN ('Created', 'Updated') THEN e.Category ELSE s.Category END,
         CASE WHEN e.Action IN ('Created', 'Updated') THEN e.ImageUrl ELSE s.ImageUrl END,
         CASE WHEN e.Action = 'Created' THEN coalesce(e.IsActive, true)
              WHEN e.Action = 'Updated' AND NOT s.present THEN true
              WHEN e.Action = 'Activated' AND s.present THEN true
              WHEN e.Action = 'Deactivated' AND s.present THEN false
              ELSE s.IsActive END,
         CASE WHEN e.Action = 'Created' OR (e.Action = 'Updated' AND NOT s.present) THEN e."At"
              ELSE s.CreatedAt END,
         CASE WHEN e.Action IN ('Created', 'Updated') THEN e."At"
              WHEN e.Action IN ('StockUpdated', 'Activated', 'Deactivated') AND s.present THEN e."At"
              ELSE s.UpdatedAt END
  FROM pst s JOIN pev e ON e.ProductId = s.ProductId AND e.i = s.i + 1),
catalog AS (
  SELECT s.ProductId, Name, Description, Price, StockQuantity, Category, ImageUrl, IsActive, CreatedAt, UpdatedAt
  FROM pst s JOIN (SELECT ProductId, max(i) AS last FROM pev GROUP BY ProductId) m
    ON m.ProductId = s.ProductId AND s.i = m.last
  WHERE s.present)
"""


def _cat(body: str, *extra: str) -> str:
    return "WITH RECURSIVE " + ",".join([SNAPSHOT_CTE, *extra]) + "\n" + body


PRODUCT_SNAPSHOT_SQL = _cat("SELECT * FROM catalog")

SEARCH_PRODUCTS_SQL = _cat("""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY Name, ProductId)::INTEGER AS Position, ProductId, Name, Category, Price
  FROM catalog
  WHERE IsActive AND (coalesce(regexp_matches(Name, 'lamp|kettle', 'i'), false)
                      OR coalesce(regexp_matches(Description, 'lamp|kettle', 'i'), false))
    AND Price >= 20.00 AND Price <= 200.00)
WHERE Position BETWEEN 1 AND 10
""")

BULK_LOOKUP_SQL = _cat("""
SELECT k.ProductId, c.ProductId IS NOT NULL AS "Exists", c.IsActive AS Active
FROM (SELECT DISTINCT unnest(Items).ProductId AS ProductId FROM checkout_requests) k
LEFT JOIN catalog c ON c.ProductId = k.ProductId
WHERE k.ProductId IS NOT NULL
""")

RESYNC_CATALOG_SQL = "WITH RECURSIVE " + ",".join([SNAPSHOT_CTE, SILVER_PRODUCTS_CTE]) + """
SELECT c.ProductId, c.Name, c.Price, c.StockQuantity,
       CASE WHEN cp.ProductId IS NULL THEN 'missing' ELSE 'stale' END AS Reason
FROM catalog c
LEFT JOIN (SELECT ProductId, ProductName, Price FROM (
             SELECT *, row_number() OVER (PARTITION BY ProductId ORDER BY EventTimestamp DESC, EventEnqueuedUtcTime)
               AS rn FROM silver_products) WHERE rn = 1) cp ON cp.ProductId = c.ProductId
WHERE c.IsActive AND (cp.ProductId IS NULL OR cp.ProductName IS DISTINCT FROM c.Name
                      OR cp.Price IS DISTINCT FROM c.Price)
"""

RESTORE_STOCK_SQL = _cat("""
SELECT r.ProductId, r.units AS RestoredUnits, c.ProductId IS NOT NULL AS Known,
       c.StockQuantity AS StockBefore, (c.StockQuantity + r.units)::BIGINT AS StockAfter
FROM (SELECT l.ProductId AS ProductId, sum(l.Quantity)::BIGINT AS units
      FROM (SELECT unnest(Items) AS l FROM order_docs WHERE Status = 'Cancelled')
      WHERE l.ProductId IS NOT NULL GROUP BY 1) r
LEFT JOIN catalog c ON c.ProductId = r.ProductId
""")

PRICE_ORDERS_SQL = _cat("""
SELECT q.RequestId, err IS NULL AS Accepted, err AS Error, errline::INTEGER AS ErrorLine,
       coalesce(len(q.Items), 0)::INTEGER AS LineCount,
       CASE WHEN err IS NULL THEN t.total END::DECIMAL(28,2) AS TotalAmount
FROM (
  SELECT r.RequestId, r.Items,
         coalesce(r.req_err, f.line_err) AS err, CASE WHEN r.req_err IS NULL THEN f.pos END AS errline
  FROM (SELECT RequestId, Items,
               CASE WHEN CustomerId IS NULL OR regexp_matches(CustomerId, '^\\s*$') THEN 'blank_customer_id'
                    WHEN CustomerEmail IS NULL OR regexp_matches(CustomerEmail, '^\\s*$') THEN 'blank_email'
                    WHEN CustomerName IS NULL OR regexp_matches(CustomerName, '^\\s*$') THEN 'blank_name'
                    WHEN coalesce(len(Items), 0) = 0 THEN 'no_items' END AS req_err
        FROM checkout_requests) r
  LEFT JOIN (
    SELECT RequestId, arg_min(e, pos) AS line_err, min(pos) AS pos FROM (
      SELECT l.RequestId, l.pos,
             CASE WHEN l.ProductId IS NULL OR regexp_matches(l.ProductId, '^\\s*$') THEN 'blank_product'
                  WHEN l.Quantity IS NULL OR l.Quantity <= 0 THEN 'bad_quantity'
                  WHEN c.ProductId IS NULL THEN 'unknown_product'
                  WHEN NOT coalesce(c.IsActive, false) THEN 'inactive_product' END AS e
      FROM (SELECT RequestId, u.l.ProductId AS ProductId, u.l.Quantity AS Quantity, u.i - 1 AS pos
            FROM (SELECT RequestId, unnest(list_transform(Items, lambda x, i: {'l': x, 'i': i})) AS u
                  FROM checkout_requests)) l
      LEFT JOIN catalog c ON c.ProductId = l.ProductId)
    WHERE e IS NOT NULL GROUP BY RequestId) f ON f.RequestId = r.RequestId) q
LEFT JOIN (
  SELECT RequestId, sum(c.Price * l.Quantity) AS total
  FROM (SELECT RequestId, unnest(Items) AS l FROM checkout_requests) x
  JOIN catalog c ON c.ProductId = x.l.ProductId GROUP BY RequestId) t ON t.RequestId = q.RequestId
""")

ORDER_LIFECYCLE_SQL = """
WITH RECURSIVE u AS (
  SELECT *, row_number() OVER (PARTITION BY OrderId ORDER BY "At", Seq)::INTEGER AS i FROM order_updates
  WHERE OrderId IN (SELECT Id FROM order_docs)),
st AS (
  SELECT Id AS OrderId, 0 AS i, 'Pending' AS s, NULL::VARCHAR AS r, 0 AS n FROM order_docs
  UNION ALL
  SELECT st.OrderId, u.i, x.ns, x.nr, st.n + CASE WHEN x.ns IS DISTINCT FROM st.s THEN 1 ELSE 0 END
  FROM st JOIN u ON u.OrderId = st.OrderId AND u.i = st.i + 1,
  LATERAL (SELECT
    CASE WHEN u.Kind = 'PaymentProcessed' AND st.s = 'Pending' THEN 'Confirmed'
         WHEN u.Kind = 'ReservationFailed' AND st.s IN ('Pending', 'Confirmed') THEN 'Cancelled'
         WHEN u.Kind = 'StatusUpdated' THEN u.Status ELSE st.s END AS ns,
    CASE WHEN u.Kind = 'ReservationFailed' AND st.s IN ('Pending', 'Confirmed') THEN u.Reason ELSE st.r END AS nr) x)
SELECT OrderId, s AS Status, r AS CancellationReason, n::INTEGER AS Changes
FROM (SELECT *, row_number() OVER (PARTITION BY OrderId ORDER BY i DESC) AS rn FROM st) WHERE rn = 1
"""

PAYMENT_REPLAY_CTE = """
pe AS (
  SELECT *, row_number() OVER (PARTITION BY PaymentId ORDER BY "At", Seq)::INTEGER AS i FROM payment_log),
ps AS (
  SELECT DISTINCT PaymentId, 0 AS i, false AS ex, NULL::VARCHAR AS Status, NULL::VARCHAR AS OrderId,
         NULL::VARCHAR AS UserId, NULL::DECIMAL(18,2) AS Amount, NULL::VARCHAR AS Currency,
         NULL::TIMESTAMPTZ AS CompletedAt, NULL::VARCHAR AS FailureReason, NULL::TIMESTAMPTZ AS CreatedAt,
         0::BIGINT AS Accepted, 0::BIGINT AS Rejected
  FROM payment_log
  UNION ALL
  SELECT p.PaymentId, e.i, p.ex OR (x.ok AND e.Action = 'Create'),
         CASE WHEN x.ok THEN CASE e.Action WHEN 'Create' THEN 'Pending' WHEN 'Process' THEN 'Processing'
                                           WHEN 'Complete' THEN 'Completed' WHEN 'Fail' THEN 'Failed'
                                           WHEN 'Cancel' THEN 'Cancelled' WHEN 'Refund' THEN 'Refunded' END
              ELSE p.Status END,
         CASE WHEN x.ok AND e.Action = 'Create' THEN e.OrderId ELSE p.OrderId END,
         CASE WHEN x.ok AND e.Action = 'Create' THEN e.UserId ELSE p.UserId END,
         CASE WHEN x.ok AND e.Action = 'Create' THEN e.Amount ELSE p.Amount END,
         CASE WHEN x.ok AND e.Action = 'Create' THEN upper(e.Currency) ELSE p.Currency END,
         CASE WHEN x.ok AND e.Action = 'Complete' THEN e."At" ELSE p.CompletedAt END,
         CASE WHEN x.ok AND e.Action = 'Fail' THEN e.Reason ELSE p.FailureReason END,
         CASE WHEN x.ok AND e.Action = 'Create' THEN e."At" ELSE p.CreatedAt END,
         p.Accepted + CASE WHEN x.ok THEN 1 ELSE 0 END, p.Rejected + CASE WHEN x.ok THEN 0 ELSE 1 END
  FROM ps p JOIN pe e ON e.PaymentId = p.PaymentId AND e.i = p.i + 1,
  LATERAL (SELECT CASE
      WHEN e.Action = 'Create' THEN NOT p.ex
      WHEN NOT p.ex THEN false
      WHEN e.Action = 'Process' THEN p.Status = 'Pending'
                                     AND NOT (e.IntentId IS NULL OR regexp_matches(e.IntentId, '^\\s*$'))
      WHEN e.Action = 'Complete' THEN p.Status = 'Processing'
      WHEN e.Action = 'Fail' THEN p.Status NOT IN ('Completed', 'Refunded')
                                  AND NOT (e.Reason IS NULL OR regexp_matches(e.Reason, '^\\s*$'))
      WHEN e.Action = 'Cancel' THEN p.Status IN ('Pending', 'Processing')
      WHEN e.Action = 'Refund' THEN p.Status = 'Completed'
                                    AND NOT (e.Reason IS NULL OR regexp_matches(e.Reason, '^\\s*$'))
      ELSE false END AS ok) x),
payments AS (
  SELECT p.* FROM ps p JOIN (SELECT PaymentId, max(i) AS last FROM pe GROUP BY 1) m
    ON m.PaymentId = p.PaymentId AND p.i = m.last
  WHERE p.ex)
"""

PAYMENT_LIFECYCLE_SQL = "WITH RECURSIVE " + PAYMENT_REPLAY_CTE + """
SELECT PaymentId, OrderId, UserId, Amount, Currency, Status, CompletedAt, FailureReason, Accepted, Rejected
FROM payments
"""

NET_PAYMENTS_SQL = "WITH RECURSIVE " + PAYMENT_REPLAY_CTE + """
SELECT Currency, sum(Amount)::DECIMAL(28,2) AS Charged,
       coalesce(sum(Amount) FILTER (WHERE Status = 'Refunded'), 0)::DECIMAL(28,2) AS Refunded,
       (sum(Amount) - coalesce(sum(Amount) FILTER (WHERE Status = 'Refunded'), 0))::DECIMAL(28,2) AS Net,
       trunc((sum(Amount) - coalesce(sum(Amount) FILTER (WHERE Status = 'Refunded'), 0)) * 100)::BIGINT AS NetMinor
FROM payments WHERE Status IN ('Completed', 'Refunded') GROUP BY Currency
"""

PAYMENT_HISTORY_SQL = "WITH RECURSIVE " + PAYMENT_REPLAY_CTE + """
SELECT f.UserId, row_number() OVER (PARTITION BY f.UserId ORDER BY p.CreatedAt DESC, p.PaymentId)::INTEGER AS Position,
       p.PaymentId, p.CreatedAt, p.Status
FROM payments p JOIN (SELECT PaymentId, UserId FROM pe WHERE i = 1) f ON f.PaymentId = p.PaymentId
"""

CART_REPLAY_CTE = """
ce AS (
  SELECT CustomerId, Action, ProductId, ProductName, Price, Quantity, "At", 0 AS o, Seq FROM cart_log
  UNION ALL
  SELECT CustomerId, 'Order', NULL, NULL, NULL, NULL, CreatedAt, 1, 0 FROM order_docs
  WHERE CustomerId IN (SELECT CustomerId FROM cart_log)),
cei AS (SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY "At", o, Seq)::INTEGER AS i FROM ce),
cs AS (
  SELECT DISTINCT CustomerId, 0 AS i,
         MAP {}::MAP(VARCHAR, STRUCT(ProductName VARCHAR, Price DECIMAL(18,2), Quantity INTEGER)) AS lines
  FROM cart_log
  UNION ALL
  SELECT c.CustomerId, e.i,
    CASE
      WHEN e.Action IN ('Clear', 'Order') THEN MAP {}::MAP(VARCHAR, STRUCT(ProductName VARCHAR, Price DECIMAL(18,2), Quantity INTEGER))
      WHEN e.ProductId IS NULL THEN c.lines
      WHEN e.Action = 'Add' AND e.Price > 0 AND e.Quantity > 0 THEN
        CASE WHEN c.lines[e.ProductId] IS NOT NULL
             THEN map_concat(c.lines, MAP {e.ProductId: {'ProductName': c.lines[e.ProductId].ProductName,
                                                     'Price': c.lines[e.ProductId].Price,
                                                     'Quantity': c.lines[e.ProductId].Quantity + e.Quantity}})
             ELSE map_concat(c.lines, MAP {e.ProductId: {'ProductName': e.ProductName, 'Price': e.Price,
                                                     'Quantity': e.Quantity}}) END
      WHEN e.Action = 'Update' AND e.Quantity > 0 AND c.lines[e.ProductId] IS NOT NULL THEN
        map_concat(c.lines, MAP {e.ProductId: {'ProductName': c.lines[e.ProductId].ProductName,
                                           'Price': c.lines[e.ProductId].Price, 'Quantity': e.Quantity}})
      WHEN e.Action = 'Remove' AND c.lines[e.ProductId] IS NOT NULL THEN
        map_from_entries(list_filter(map_entries(c.lines), lambda x: x.key <> e.ProductId))
      ELSE c.lines END
  FROM cs c JOIN cei e ON e.CustomerId = c.CustomerId AND e.i = c.i + 1),
cart_lines AS (
  SELECT c.CustomerId, u.key AS ProductId, u.value.ProductName AS ProductName, u.value.Price AS Price,
         u.value.Quantity AS Quantity
  FROM (SELECT c.* FROM cs c JOIN (SELECT CustomerId, max(i) AS last FROM cei GROUP BY 1) m
          ON m.CustomerId = c.CustomerId AND c.i = m.last) c,
       unnest(map_entries(c.lines)) AS t(u))
"""

REPLAY_CARTS_SQL = "WITH RECURSIVE " + CART_REPLAY_CTE + "SELECT * FROM cart_lines"

CART_TOTALS_SQL = "WITH RECURSIVE " + CART_REPLAY_CTE + """
SELECT CustomerId, sum(Price * Quantity)::DECIMAL(28,2) AS Subtotal, sum(Quantity)::BIGINT AS Units,
       round(sum(Price * Quantity) * 0.08, 2)::DECIMAL(28,2) AS Tax, 0::DECIMAL(18,2) AS Shipping,
       (sum(Price * Quantity) + round(sum(Price * Quantity) * 0.08, 2))::DECIMAL(28,2) AS Total
FROM cart_lines GROUP BY CustomerId
"""

LEDGER_CTE = """
mv AS (
  SELECT m.*, row_number() OVER (PARTITION BY m.ProductId ORDER BY m."At", m.MovementId)::INTEGER AS i
  FROM stock_movements m WHERE m.ProductId IN (SELECT ProductId FROM inventory_items)),
lg AS (
  SELECT ProductId, 0 AS i, QuantityOnHand::BIGINT AS oh, QuantityReserved::BIGINT AS rs, 0::BIGINT AS acc,
         0::BIGINT AS rej, NULL::VARCHAR AS kind, NULL::INTEGER AS q, false AS ok
  FROM inventory_items
  UNION ALL
  SELECT l.ProductId, m.i,
         l.oh + CASE WHEN NOT x.ok THEN 0 WHEN m.Kind IN ('Restock', 'Adjust') THEN m.Quantity
                     WHEN m.Kind = 'Fulfil' THEN -m.Quantity ELSE 0 END,
         l.rs + CASE WHEN NOT x.ok THEN 0 WHEN m.Kind = 'Reserve' THEN m.Quantity
                     WHEN m.Kind IN ('Release', 'Fulfil') THEN -m.Quantity ELSE 0 END,
         l.acc + CASE WHEN x.ok THEN 1 ELSE 0 END, l.rej + CASE WHEN x.ok THEN 0 ELSE 1 END, m.Kind, m.Quantity, x.ok
  FROM lg l JOIN mv m ON m.ProductId = l.ProductId AND m.i = l.i + 1,
  LATERAL (SELECT coalesce(CASE
      WHEN m.Kind = 'Reserve' THEN m.Quantity > 0 AND m.Quantity <= l.oh - l.rs
      WHEN m.Kind IN ('Release', 'Fulfil') THEN m.Quantity > 0 AND m.Quantity <= l.rs
      WHEN m.Kind = 'Restock' THEN m.Quantity > 0
      WHEN m.Kind = 'Adjust' THEN m.Quantity <> 0 AND m.Reason IS NOT NULL
                                  AND NOT regexp_matches(m.Reason, '^\\s*$') AND length(m.Reason) <= 500
                                  AND (m.Quantity > 0 OR -m.Quantity <= l.oh - l.rs)
      ELSE false END, false) AS ok) x),
final_ledger AS (
  SELECT l.ProductId, l.oh, l.rs, l.acc, l.rej FROM lg l
  JOIN (SELECT ProductId, max(i) AS last FROM lg GROUP BY 1) m ON m.ProductId = l.ProductId AND m.last = l.i)
"""

INVENTORY_LEDGER_SQL = "WITH RECURSIVE " + LEDGER_CTE + """
SELECT ProductId, oh::INTEGER AS QuantityOnHand, rs::INTEGER AS QuantityReserved, acc AS Accepted, rej AS Rejected
FROM final_ledger
"""

INVENTORY_TURNOVER_SQL = "WITH RECURSIVE " + LEDGER_CTE + """
SELECT i.ProductId, coalesce(u.units, 0)::BIGINT AS UnitsFulfilled, i.QuantityOnHand AS OpeningOnHand,
       f.oh::INTEGER AS ClosingOnHand,
       CASE WHEN (i.QuantityOnHand + f.oh) / 2 = 0 THEN NULL
            ELSE coalesce(u.units, 0) / ((i.QuantityOnHand + f.oh) / 2) END::DOUBLE AS Turnover
FROM inventory_items i JOIN final_ledger f ON f.ProductId = i.ProductId
LEFT JOIN (SELECT ProductId, sum(q) AS units FROM lg WHERE ok AND kind = 'Fulfil' GROUP BY 1) u
  ON u.ProductId = i.ProductId
"""

DAILY_STOCK_HISTORY_SQL = "WITH RECURSIVE " + LEDGER_CTE + """,
moved AS (
  SELECT l.*, m."At"::DATE AS day FROM lg l JOIN mv m ON m.ProductId = l.ProductId AND m.i = l.i),
calendar AS (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS Day)
SELECT i.ProductId, c.Day, coalesce(e.oh, i.QuantityOnHand)::INTEGER AS OnHand,
       coalesce(e.rs, i.QuantityReserved)::INTEGER AS Reserved, coalesce(s.received, 0)::BIGINT AS Received,
       coalesce(s.shipped, 0)::BIGINT AS Shipped, coalesce(s.adjusted, 0)::BIGINT AS Adjusted,
       coalesce(e.oh, i.QuantityOnHand) - coalesce(e.rs, i.QuantityReserved) <= 0 AS SoldOut
FROM inventory_items i CROSS JOIN calendar c
LEFT JOIN LATERAL (SELECT max_by(m.oh, m.i) AS oh, max_by(m.rs, m.i) AS rs FROM moved m
                   WHERE m.ProductId = i.ProductId AND m.day <= c.Day) e ON true
LEFT JOIN (SELECT ProductId, day, sum(q) FILTER (kind = 'Restock') AS received,
                  sum(q) FILTER (kind = 'Fulfil') AS shipped, sum(q) FILTER (kind = 'Adjust') AS adjusted
           FROM moved WHERE ok GROUP BY 1, 2) s ON s.ProductId = i.ProductId AND s.day = c.Day
"""

BEHAVIOUR_FACTS_SQL = "WITH " + MESSAGES_CTE + """
SELECT ProductId, coalesce(ProductName, 'Unknown') AS ProductName, coalesce(Category, 'Uncategorized') AS Category,
       CustomerId, ViewedAt,
       coalesce(SessionId, 'generated-session-' || sha256(PartitionId::VARCHAR || ':' || SequenceNumber::VARCHAR))
         AS SessionId,
       coalesce(Source, 'Direct') AS Source
FROM (SELECT PartitionId, SequenceNumber,
             CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.ProductId') END AS ProductId,
             CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.ProductName') END AS ProductName,
             CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.Category') END AS Category,
             CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.CustomerId') END AS CustomerId,
             TRY_CAST(CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.ViewedAt') END AS TIMESTAMPTZ)
               AS ViewedAt,
             CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.SessionId') END AS SessionId,
             CASE WHEN json_valid(Data) THEN json_extract_string(Data, '$.Source') END AS Source
      FROM env WHERE EventType = 'ProductView')
"""

LAYER_HEALTH_SQL = _with(f"""
SELECT 'silver' AS layer, 'orders' AS table_name, count(*) AS row_count, max(EventTimestamp) AS latest_event,
       CASE WHEN count(*) = 0 THEN 'empty' END AS alert FROM silver_orders
UNION ALL SELECT 'silver', 'payments', count(*), max(EventTimestamp), CASE WHEN count(*) = 0 THEN 'empty' END
FROM silver_payments
UNION ALL SELECT 'silver', 'products', count(*), max(EventTimestamp), CASE WHEN count(*) = 0 THEN 'empty' END
FROM silver_products
UNION ALL SELECT 'silver', 'inventory', count(*), max(EventTimestamp), CASE WHEN count(*) = 0 THEN 'empty' END
FROM silver_inventory
UNION ALL SELECT 'gold', table_name, row_count, NULL, NULL FROM (
  SELECT 'daily_orders' AS table_name, count(*) AS row_count FROM ({DAILY_ORDERS_BODY})
  UNION ALL SELECT 'order_status_summary', count(*) FROM (SELECT Status FROM silver_orders GROUP BY Status)
  UNION ALL SELECT 'product_performance', count(*) FROM ({PRODUCT_PERFORMANCE_BODY})
  UNION ALL SELECT 'category_performance', count(*) FROM (SELECT Category FROM silver_products GROUP BY Category)
  UNION ALL SELECT 'payment_metrics', count(*) FROM ({PAYMENT_METRICS_BODY})
  UNION ALL SELECT 'daily_payments', count(*) FROM ({DAILY_PAYMENTS_BODY})
  UNION ALL SELECT 'inventory_summary', count(*) FROM ({INVENTORY_SUMMARY_BODY})
  UNION ALL SELECT 'customer_metrics', count(*) FROM ({CUSTOMER_METRICS_BODY}))
""")

INVENTORY_LEDGER_LOG_SQL = """
WITH RECURSIVE mv AS (
  SELECT m.*, row_number() OVER (PARTITION BY m.ProductId ORDER BY m."At", m.MovementId)::INTEGER AS i
  FROM stock_movements m WHERE m.ProductId IN (SELECT ProductId FROM inventory_items)),
lg AS (
  SELECT ProductId, 0 AS i, NULL::BIGINT AS MovementId, QuantityOnHand::BIGINT AS oh,
         QuantityReserved::BIGINT AS rs, NULL::VARCHAR AS why
  FROM inventory_items
  UNION ALL
  SELECT l.ProductId, m.i, m.MovementId,
         l.oh + CASE WHEN x.why IS NOT NULL THEN 0 WHEN m.Kind IN ('Restock', 'Adjust') THEN m.Quantity
                     WHEN m.Kind = 'Fulfil' THEN -m.Quantity ELSE 0 END,
         l.rs + CASE WHEN x.why IS NOT NULL THEN 0 WHEN m.Kind = 'Reserve' THEN m.Quantity
                     WHEN m.Kind IN ('Release', 'Fulfil') THEN -m.Quantity ELSE 0 END,
         x.why
  FROM lg l JOIN mv m ON m.ProductId = l.ProductId AND m.i = l.i + 1,
  LATERAL (SELECT CASE
      WHEN m.Quantity IS NULL THEN 'invalid_quantity'
      WHEN m.Kind = 'Reserve' THEN CASE WHEN m.Quantity <= 0 THEN 'invalid_quantity'
                                        WHEN m.Quantity > l.oh - l.rs THEN 'insufficient_available' END
      WHEN m.Kind IN ('Release', 'Fulfil') THEN CASE WHEN m.Quantity <= 0 THEN 'invalid_quantity'
                                                     WHEN m.Quantity > l.rs THEN 'insufficient_reserved' END
      WHEN m.Kind = 'Restock' THEN CASE WHEN m.Quantity <= 0 THEN 'invalid_quantity' END
      WHEN m.Kind = 'Adjust' THEN CASE WHEN m.Quantity = 0 THEN 'invalid_quantity'
                                       WHEN m.Reason IS NULL OR regexp_matches(m.Reason, '^\\s*$') THEN 'missing_reason'
                                       WHEN length(m.Reason) > 500 THEN 'reason_too_long'
                                       WHEN m.Quantity < 0 AND -m.Quantity > l.oh - l.rs THEN 'insufficient_available'
                                  END
      ELSE 'unknown_kind' END AS why) x)
SELECT m.MovementId, m.ProductId, m.Kind, m.Quantity, m."At", l.why IS NULL AS Accepted, l.why AS RejectReason,
       l.oh AS OnHandAfter, l.rs AS ReservedAfter
FROM lg l JOIN mv m ON m.MovementId = l.MovementId
UNION ALL
SELECT MovementId, ProductId, Kind, Quantity, "At", false, 'unknown_product', NULL, NULL
FROM stock_movements WHERE ProductId NOT IN (SELECT ProductId FROM inventory_items)
"""

BOUGHT_TOGETHER_SQL = """
WITH lines AS (
  SELECT DISTINCT Id, l.ProductId AS p FROM (SELECT Id, unnest(Items) AS l FROM order_docs) WHERE l.ProductId IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM lines GROUP BY p)
SELECT a.p AS ProductId,
       row_number() OVER (PARTITION BY a.p ORDER BY count(*) DESC, b.p)::INTEGER AS "Rank",
       b.p AS OtherProductId, count(*) AS OrdersTogether, count(*) / any_value(na.n)::DOUBLE AS Confidence,
       count(*) / any_value(na.n)::DOUBLE / (any_value(nb.n)::DOUBLE / (SELECT count(DISTINCT Id) FROM lines)) AS Lift
FROM lines a JOIN lines b ON a.Id = b.Id AND a.p <> b.p JOIN n na ON na.p = a.p JOIN n nb ON nb.p = b.p
GROUP BY a.p, b.p
"""

VISIT_FACTS_SQL = _hub(f"""
SELECT v.CustomerId, v.VisitStart, v.VisitEnd, v.Source, v.Views, v.Adds, count(s.CustomerId) AS Orders,
       coalesce(sum(s.TotalAmount), 0)::DECIMAL(28,2) AS Revenue
FROM visits v LEFT JOIN sales s ON s.CustomerId = v.CustomerId AND s.EventTime BETWEEN v.VisitStart AND v.VisitEnd
GROUP BY ALL
""", f"""
seen AS (SELECT DISTINCT EventType, EventTime, Data, {_j('CustomerId')} AS CustomerId,
                coalesce({_j('Source')}, 'Direct') AS Source
         FROM env WHERE EventTime IS NOT NULL
           AND EventType IN ('ProductView', 'AddToCart', 'RemoveFromCart', 'OrderCreated')),
breaks AS (SELECT *, coalesce(EventTime - lag(EventTime) OVER w > INTERVAL 30 MINUTE, false)::INTEGER AS fresh
           FROM seen WHERE CustomerId IS NOT NULL WINDOW w AS (PARTITION BY CustomerId ORDER BY EventTime)),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY CustomerId ORDER BY EventTime) AS visit FROM breaks),
visits AS (SELECT CustomerId, min(EventTime) AS VisitStart, max(EventTime) AS VisitEnd,
                  (min((EventTime, Source)) FILTER (EventType = 'ProductView'))[2] AS Source,
                  count(*) FILTER (EventType = 'ProductView') AS Views, count(*) FILTER (EventType = 'AddToCart') AS Adds
           FROM numbered GROUP BY CustomerId, visit)""")

RECOVER_LOST_FACTS_SQL = _with("""
SELECT FactType, FactKey, arg_min(t, (t, Seq)) AS EventTimestamp, arg_min(Amount, (t, Seq)) AS Amount
FROM (SELECT 'OrderEvent' AS FactType, Id AS FactKey, CreatedAt AS t, 0 AS Seq, TotalAmount AS Amount FROM order_docs
      WHERE Id NOT IN (SELECT OrderId FROM silver_orders)
      UNION ALL
      SELECT 'PaymentEvent', PaymentId, "At", Seq, Amount FROM payment_log
      WHERE Action = 'Complete' AND PaymentId NOT IN (SELECT PaymentId FROM silver_payments)
      UNION ALL
      SELECT 'ProductEvent', ProductId, "At", Seq, Price FROM product_log
      WHERE Action = 'Created' AND ProductId NOT IN (SELECT ProductId FROM silver_products))
GROUP BY FactType, FactKey
""")
