"""Expected results stated in SQL (DuckDB dialect) for queries SQL can state exactly.

Each constant is one SELECT over the landed tables registered as views under their
own names (`purchase_orders`, `order_lines`, `order_payments`, `customers`,
`products`, `sellers`). They restate the parse rules and the star-schema
derivations independently of the Spark code, and the test suite compares the
Spark jobs with them. Surrogate keys are open values, so queries that output them
have no constant here; the others identify customers by their natural id.
"""

from __future__ import annotations

# Whitespace stripped from both ends of text: space, tab, LF, VT, FF, CR.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _ts(x: str) -> str:
    s = _strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') AND substr({s}, 1, 4) <> '0000' "
        f"THEN try_cast(replace({s}, 'T', ' ') AS TIMESTAMP) END)"
    )


def _dec(x: str, precision: int = 18) -> str:
    s = _strip(x)
    cut = f"regexp_replace({s}, '^(-?[0-9]+)(\\.[0-9]{{0,3}})?[0-9]*$', '\\1\\2')"
    return f"(CASE WHEN regexp_full_match({s}, '-?[0-9]+(\\.[0-9]+)?') THEN try_cast(round(try_cast({cut} AS DECIMAL(38,3)), 2) AS DECIMAL({precision},2)) END)"


def _int(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '-?[0-9]+(\\.[0-9]+)?') THEN try_cast(trunc(try_cast({s} AS DECIMAL(38,6))) AS INTEGER) END)"


def _pct(part: str, whole: str) -> str:
    return f"(CASE WHEN {whole} > 0 THEN round_even(100.0 * {part} / {whole}, 2) END)"


def _mean(total: str, n: str, scale: int) -> str:
    """Mean rounded half away from zero in integer units (exact)."""
    units = f"CAST(abs({total}) * {10 ** scale} AS HUGEINT)"
    return f"(CASE WHEN {n} > 0 THEN sign({total}) * ((2 * {units} + {n}) // (2 * {n})) / {10 ** scale} END)"


def _round_even_4(x: str) -> str:
    """Half-to-even rounding to 4 places that treats a double within 1e-7 of a tie as the tie."""
    r = f"(({x}) * 10000)"
    return (
        f"((CASE WHEN abs({r} - floor({r}) - 0.5) < 1e-7 "
        f"THEN (CASE WHEN CAST(floor({r}) AS BIGINT) % 2 = 0 THEN floor({r}) ELSE floor({r}) + 1 END) "
        f"ELSE round({r}) END) / 10000)"
    )


def _zip(x: str) -> str:
    return f"(CASE WHEN length({x}) < 5 THEN lpad({x}, 5, '0') ELSE {x} END)"


ORDER_TS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
_ORDER_STATE = "order_id, customer_id, order_status, " + ", ".join(ORDER_TS) + ", loaded_at"
_ORDER_CLEAN = _ORDER_STATE + ", order_year, order_month, order_day_of_week, order_hour"
_ITEM_CLEAN = "order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, loaded_at, total_item_value, freight_ratio"


def _desc(cols: str) -> str:
    return ", ".join(f"{c.strip()} DESC NULLS LAST" for c in cols.split(","))


def _asc(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in cols.split(","))


_CTE_CLEAN_ORDERS = f"""
co_parsed AS (
  SELECT order_id, customer_id, lower({_strip('order_status')}) AS order_status,
         {', '.join(f'{_ts(c)} AS {c}' for c in ORDER_TS)},
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM purchase_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
),
clean_orders AS (
  SELECT *, CAST(year(order_purchase_timestamp) AS INTEGER) AS order_year,
         CAST(month(order_purchase_timestamp) AS INTEGER) AS order_month,
         CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS order_day_of_week,
         CAST(hour(order_purchase_timestamp) AS INTEGER) AS order_hour
  FROM co_parsed
)"""

_CTE_CLEAN_ITEMS = f"""
ci_parsed AS (
  SELECT order_id, CAST(order_item_id AS INTEGER) AS order_item_id, product_id, seller_id, shipping_limit_date,
         coalesce({_dec('price')}, 0::DECIMAL(18,2)) AS price,
         coalesce({_dec('freight_value')}, 0::DECIMAL(18,2)) AS freight_value,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM order_lines
),
clean_items AS (
  SELECT *, CAST(price + freight_value AS DECIMAL(18,2)) AS total_item_value,
         CASE WHEN price + freight_value <> 0 THEN {_round_even_4("CAST(freight_value AS DOUBLE) / CAST(price + freight_value AS DOUBLE)")} END AS freight_ratio
  FROM ci_parsed
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND price >= 0
)"""

_CTE_CLEAN_CUSTOMERS = f"""
cc_norm AS (
  SELECT customer_id, customer_unique_id, {_zip('customer_zip_code_prefix')} AS customer_zip_code_prefix,
         lower({_strip('customer_city')}) AS customer_city, lower({_strip('customer_state')}) AS customer_state,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM customers WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
),
clean_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at ASC,
           {_asc('customer_unique_id, customer_zip_code_prefix, customer_city, customer_state')}) AS rn
    FROM cc_norm) WHERE rn = 1
)"""

_PRODUCT_COUNTS = ["product_name_lenght", "product_description_lenght", "product_photos_qty"]
_PRODUCT_SIZES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]

_CTE_CLEAN_PRODUCTS = f"""
cp_parsed AS (
  SELECT product_id, lower({_strip("coalesce(product_category_name, 'unknown')")}) AS product_category_name,
         {', '.join(f'{_int(c)} AS {c}' for c in _PRODUCT_COUNTS)},
         {', '.join(f'{_dec(c, 12)} AS {c}' for c in _PRODUCT_SIZES)},
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM products
),
cp_vol AS (
  SELECT *, CAST(round(product_length_cm * product_height_cm * product_width_cm, 2) AS DECIMAL(24,2)) AS product_volume_cm3 FROM cp_parsed
),
clean_products AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY loaded_at ASC,
           {_asc('product_category_name, ' + ', '.join(_PRODUCT_COUNTS + _PRODUCT_SIZES) + ', product_volume_cm3')}) AS rn
    FROM cp_vol) WHERE rn = 1
)"""

_CTE_FACTS = f"""
{_CTE_CLEAN_ORDERS},
{_CTE_CLEAN_ITEMS},
{_CTE_CLEAN_CUSTOMERS},
latest_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_desc('loaded_at, customer_id, order_status, ' + ', '.join(ORDER_TS) + ', order_year, order_month, order_day_of_week, order_hour')}) AS rn
    FROM clean_orders) WHERE rn = 1
),
latest_items AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY {_desc('loaded_at, product_id, seller_id, shipping_limit_date, price, freight_value, total_item_value, freight_ratio')}) AS rn
    FROM clean_items) WHERE rn = 1
),
item_totals AS (
  SELECT order_id, count(*) AS total_items, CAST(sum(price) AS DECIMAL(18,2)) AS total_revenue,
         CAST(sum(freight_value) AS DECIMAL(18,2)) AS total_freight
  FROM latest_items GROUP BY order_id
),
facts AS (
  SELECT o.*, coalesce(t.total_items, 0) AS total_items, t.total_revenue, t.total_freight,
         CAST(t.total_revenue + t.total_freight AS DECIMAL(18,2)) AS total_order_value,
         CASE WHEN c.customer_id IS NOT NULL THEN o.customer_id END AS customer_ref,
         CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
         CAST(o.order_delivered_customer_date AS DATE) AS delivered_date,
         CAST(CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_purchase_timestamp AS DATE) AS INTEGER) AS delivery_days,
         CAST(o.order_delivered_customer_date AS DATE) <= CAST(o.order_estimated_delivery_date AS DATE) AS is_delivered_on_time
  FROM latest_orders o LEFT JOIN item_totals t USING (order_id)
  LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
),
calendar AS (
  SELECT CAST(d AS DATE) AS full_date FROM (
    SELECT unnest(generate_series(min(x), max(x), INTERVAL 1 DAY)) AS d FROM (
      SELECT CAST(order_purchase_timestamp AS DATE) AS x FROM clean_orders
      UNION ALL SELECT CAST(order_delivered_customer_date AS DATE) FROM clean_orders) WHERE x IS NOT NULL)
)"""

CLEANED_ORDERS = f"WITH {_CTE_CLEAN_ORDERS} SELECT {_ORDER_CLEAN} FROM clean_orders"
CLEANED_ORDER_ITEMS = f"WITH {_CTE_CLEAN_ITEMS} SELECT {_ITEM_CLEAN} FROM clean_items"
CLEANED_CUSTOMERS = f"WITH {_CTE_CLEAN_CUSTOMERS} SELECT * FROM clean_customers"
CLEANED_PRODUCTS = (
    f"WITH {_CTE_CLEAN_PRODUCTS} SELECT product_id, product_category_name, {', '.join(_PRODUCT_COUNTS + _PRODUCT_SIZES)}, loaded_at, product_volume_cm3 FROM clean_products"
)

ORDER_CURRENT_STATE = f"WITH {_CTE_FACTS} SELECT {_ORDER_STATE} FROM latest_orders"
ORDER_ITEMS_CURRENT_STATE = f"WITH {_CTE_FACTS} SELECT {_ITEM_CLEAN} FROM latest_items"

CUSTOMER_CURRENT_STATE = f"""
WITH n AS (
  SELECT customer_id, customer_unique_id, {_zip('customer_zip_code_prefix')} AS customer_zip_code_prefix,
         lower({_strip('customer_city')}) AS customer_city, lower({_strip('customer_state')}) AS customer_state,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM customers WHERE customer_id IS NOT NULL)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_desc('loaded_at, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state')}) AS rn FROM n)
WHERE rn = 1"""

DIM_DATE = f"""
WITH {_CTE_FACTS}
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, strftime(full_date, '%B') AS month_name,
       CAST(weekofyear(full_date) AS INTEGER) AS week, CAST(day(full_date) AS INTEGER) AS day_of_month,
       CAST(isodow(full_date) - 1 AS INTEGER) AS day_of_week, strftime(full_date, '%A') AS day_name,
       isodow(full_date) >= 6 AS is_weekend, false AS is_holiday
FROM calendar"""

_DAILY_SELECT = f"""
  SELECT c.full_date AS report_date,
         CAST(coalesce(a.total_orders, 0) AS BIGINT) AS total_orders,
         CAST(coalesce(a.delivered_orders, 0) AS BIGINT) AS delivered_orders,
         CAST(coalesce(a.cancelled_orders, 0) AS BIGINT) AS cancelled_orders,
         CAST(coalesce(a.gross_revenue, 0) AS DECIMAL(14,2)) AS gross_revenue,
         CAST(coalesce(a.total_freight, 0) AS DECIMAL(14,2)) AS total_freight,
         CAST(coalesce(a.net_revenue, 0) AS DECIMAL(14,2)) AS net_revenue,
         CAST({_mean('a.value_sum', 'a.value_n', 2)} AS DECIMAL(14,2)) AS avg_order_value,
         CAST(coalesce(a.unique_customers, 0) AS BIGINT) AS unique_customers
  FROM calendar c LEFT JOIN (
    SELECT purchase_date, count(*) AS total_orders,
           count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
           count(*) FILTER (WHERE order_status = 'canceled') AS cancelled_orders,
           sum(total_revenue) AS gross_revenue, sum(total_freight) AS total_freight,
           sum(total_revenue - total_freight) AS net_revenue,
           sum(total_order_value) AS value_sum, count(total_order_value) AS value_n,
           count(DISTINCT customer_ref) AS unique_customers
    FROM facts WHERE purchase_date IS NOT NULL GROUP BY purchase_date) a ON a.purchase_date = c.full_date"""

DAILY_REVENUE_FULL_HISTORY = f"WITH {_CTE_FACTS} {_DAILY_SELECT}"
DAILY_REVENUE_LAST_90_DAYS = (
    f"WITH {_CTE_FACTS} SELECT *, TIMESTAMP '2022-01-01 00:00:00' AS updated_at FROM ({_DAILY_SELECT}) "
    "WHERE report_date >= DATE '2021-06-30' - INTERVAL 90 DAY"
)

_CTE_DELIVERED_ITEMS = f"""
{_CTE_FACTS},
{_CTE_CLEAN_PRODUCTS},
delivered_items AS (
  SELECT i.order_id, i.product_id, i.seller_id, i.price, i.freight_value, i.total_item_value AS total_value,
         date_trunc('month', f.purchase_date) AS report_month, f.purchase_date, f.delivery_days, f.is_delivered_on_time
  FROM latest_items i JOIN facts f ON i.order_id = f.order_id
  JOIN calendar c ON c.full_date = f.purchase_date
  WHERE f.order_status = 'delivered'
),
category_items AS (
  SELECT d.*, p.product_category_name AS category_name
  FROM delivered_items d JOIN clean_products p ON d.product_id = p.product_id
)"""

CATEGORY_PERFORMANCE = f"""
WITH {_CTE_DELIVERED_ITEMS}
SELECT CAST(report_month AS DATE) AS report_month, category_name,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders, CAST(count(*) AS BIGINT) AS units_sold,
       CAST(round(sum(total_value), 2) AS DECIMAL(14,2)) AS gross_revenue,
       CAST({_mean('sum(price)', 'count(price)', 2)} AS DECIMAL(14,2)) AS avg_price,
       CAST(round(avg(CASE WHEN total_value <> 0 THEN CAST(freight_value AS DOUBLE) / CAST(total_value AS DOUBLE) END), 4) AS DECIMAL(6,4)) AS avg_freight_ratio
FROM category_items GROUP BY report_month, category_name"""


def _cohort(identity: str) -> str:
    return f"""
WITH {_CTE_FACTS},
base AS (
  SELECT {identity} AS customer, date_trunc('month', f.purchase_date) AS order_month, f.total_revenue
  FROM facts f JOIN clean_customers c ON f.customer_id = c.customer_id
  WHERE f.purchase_date IS NOT NULL
),
per_month AS (SELECT customer, order_month, sum(total_revenue) AS revenue FROM base GROUP BY ALL),
firsts AS (SELECT customer, min(order_month) AS cohort_month FROM per_month GROUP BY customer),
cells AS (
  SELECT cohort_month, order_month, count(*) AS active_customers, sum(revenue) AS cohort_revenue
  FROM per_month JOIN firsts USING (customer) GROUP BY ALL
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY ALL)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(order_month AS DATE) AS order_month,
       CAST(cohort_size AS BIGINT) AS cohort_size, CAST(active_customers AS BIGINT) AS active_customers,
       CAST({_mean('active_customers', 'cohort_size', 4)} AS DECIMAL(6,4)) AS retention_rate,
       CAST(round(cohort_revenue, 2) AS DECIMAL(14,2)) AS cohort_revenue
FROM cells JOIN sizes USING (cohort_month)"""


CUSTOMER_COHORT_BY_ACCOUNT = _cohort("c.customer_id")
CUSTOMER_COHORT_BY_PERSON = _cohort("c.customer_unique_id")

CUSTOMER_FIRST_ORDER = f"""
WITH {_CTE_FACTS}
SELECT c.customer_id, c.customer_unique_id, CAST(date_trunc('month', min(f.purchase_date)) AS DATE) AS cohort_month
FROM facts f JOIN clean_customers c ON f.customer_id = c.customer_id
WHERE f.purchase_date IS NOT NULL GROUP BY c.customer_id, c.customer_unique_id"""

_CTE_SELLERS = f"""
sellers_clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT seller_id, {_zip('seller_zip_code_prefix')} AS zip_code_prefix, lower({_strip('seller_city')}) AS city,
           lower({_strip('seller_state')}) AS state, CAST(loaded_at AS TIMESTAMP) AS loaded_at,
           row_number() OVER (PARTITION BY seller_id ORDER BY loaded_at ASC,
             {_zip('seller_zip_code_prefix')} ASC NULLS FIRST, lower({_strip('seller_city')}) ASC NULLS FIRST,
             lower({_strip('seller_state')}) ASC NULLS FIRST) AS rn
    FROM sellers WHERE seller_id IS NOT NULL) WHERE rn = 1
)"""

SELLER_SCORECARD = f"""
WITH {_CTE_DELIVERED_ITEMS}, {_CTE_SELLERS}
SELECT CAST(report_month AS DATE) AS report_month, d.seller_id,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(round(sum(total_value), 2) AS DECIMAL(14,2)) AS total_revenue,
       CAST({_mean('sum(delivery_days)', 'count(delivery_days)', 2)} AS DECIMAL(6,2)) AS avg_delivery_days,
       CAST({_mean('count(*) FILTER (WHERE is_delivered_on_time)', 'count(*)', 4)} AS DECIMAL(6,4)) AS on_time_rate
FROM delivered_items d JOIN sellers_clean s ON d.seller_id = s.seller_id
GROUP BY report_month, d.seller_id"""

TOP_SELLERS_PER_MONTH = f"""
WITH perf AS ({SELLER_SCORECARD})
SELECT * FROM (
  SELECT report_month, seller_id, total_revenue, total_orders,
         CAST(rank() OVER (PARTITION BY report_month ORDER BY total_revenue DESC) AS INTEGER) AS sales_rank
  FROM perf) WHERE sales_rank <= 10"""

CATEGORY_REVENUE_ROLLUP = f"""
WITH {_CTE_DELIVERED_ITEMS},
r AS (
  SELECT CAST(year(purchase_date) AS INTEGER) AS year, category_name, total_value, order_id FROM category_items
)
SELECT CASE grouping(year, category_name) WHEN 0 THEN 'category' WHEN 1 THEN 'year' ELSE 'total' END AS level,
       year, category_name, CAST(sum(total_value) AS DECIMAL(18,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS units, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM r GROUP BY ROLLUP (year, category_name)"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH {_CTE_DELIVERED_ITEMS},
per AS (SELECT category_name, product_id, count(*) AS units, sum(total_value) AS revenue FROM category_items GROUP BY ALL)
SELECT * FROM (
  SELECT category_name, product_id, CAST(units AS BIGINT) AS units, CAST(revenue AS DECIMAL(18,2)) AS revenue,
         CAST(rank() OVER (PARTITION BY category_name ORDER BY units DESC) AS INTEGER) AS product_rank
  FROM per) WHERE product_rank <= 5"""

ORDER_STATUS_FUNNEL = f"""
WITH {_CTE_FACTS},
m AS (SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS order_month, order_status, count(*) AS orders
      FROM facts WHERE purchase_date IS NOT NULL GROUP BY ALL)
SELECT order_month, order_status, CAST(orders AS BIGINT) AS orders,
       orders / sum(orders) OVER (PARTITION BY order_month) AS month_share FROM m"""

DELIVERY_SLA_BREACHES = f"""
WITH {_CTE_FACTS}
SELECT f.order_id, f.order_status, c.customer_state, f.delivery_days,
       CAST(CAST(f.order_delivered_customer_date AS DATE) - CAST(f.order_estimated_delivery_date AS DATE) AS INTEGER) AS days_late
FROM facts f LEFT JOIN clean_customers c ON f.customer_ref = c.customer_id
WHERE f.is_delivered_on_time = false"""

STATE_DELIVERY_PERFORMANCE = f"""
WITH {_CTE_FACTS}
SELECT c.customer_state AS state, CAST(date_trunc('month', f.delivered_date) AS DATE) AS delivery_month,
       CAST(count(*) AS BIGINT) AS orders, avg(CAST(f.delivery_days AS DOUBLE)) AS avg_delivery_days,
       count(*) FILTER (WHERE f.is_delivered_on_time) / count(*) AS on_time_rate
FROM facts f JOIN clean_customers c ON f.customer_id = c.customer_id
WHERE f.order_status = 'delivered' AND f.delivery_days IS NOT NULL
GROUP BY ALL"""

CUSTOMER_RFM = f"""
WITH {_CTE_FACTS}
SELECT c.customer_unique_id, min(f.purchase_date) AS first_order_date, max(f.purchase_date) AS last_order_date,
       CAST(DATE '2021-06-30' - max(f.purchase_date) AS INTEGER) AS recency_days,
       CAST(count(*) AS BIGINT) AS frequency, CAST(sum(f.total_order_value) AS DECIMAL(18,2)) AS monetary
FROM facts f JOIN clean_customers c ON f.customer_id = c.customer_id
WHERE f.order_status = 'delivered' AND f.purchase_date <= DATE '2021-06-30'
GROUP BY c.customer_unique_id"""

_CTE_PAYMENTS = f"""
payments_latest AS (
  SELECT order_id, payment_sequential, lower({_strip('payment_type')}) AS payment_type,
         coalesce({_dec('payment_value')}, 0::DECIMAL(18,2)) AS payment_value
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY
               {_desc('loaded_at, payment_type, payment_installments, payment_value')}) AS rn FROM order_payments)
  WHERE rn = 1
)"""

PAYMENT_RECONCILIATION = f"""
WITH {_CTE_FACTS}, {_CTE_PAYMENTS},
paid AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(18,2)) AS paid_total FROM payments_latest GROUP BY order_id)
SELECT f.order_id, f.total_order_value AS items_total, p.paid_total,
       CAST(p.paid_total - f.total_order_value AS DECIMAL(18,2)) AS difference,
       CASE WHEN p.paid_total IS NULL THEN 'no_payment' WHEN f.total_items = 0 THEN 'no_items'
            WHEN abs(p.paid_total - f.total_order_value) <= 0.05 THEN 'match' ELSE 'mismatch' END AS reconciliation
FROM facts f LEFT JOIN paid p USING (order_id)"""

PAYMENT_TYPE_MIX = f"""
WITH {_CTE_FACTS}, {_CTE_PAYMENTS},
m AS (
  SELECT CAST(date_trunc('month', f.purchase_date) AS DATE) AS payment_month, p.payment_type,
         count(*) AS payments, CAST(sum(p.payment_value) AS DECIMAL(18,2)) AS total_value
  FROM payments_latest p JOIN facts f USING (order_id) WHERE f.purchase_date IS NOT NULL GROUP BY ALL
)
SELECT payment_month, payment_type, CAST(payments AS BIGINT) AS payments, total_value,
       CASE WHEN sum(total_value) OVER (PARTITION BY payment_month) <> 0
            THEN CAST(total_value AS DOUBLE) / CAST(sum(total_value) OVER (PARTITION BY payment_month) AS DOUBLE) END AS value_share
FROM m"""

ORDER_STATUS_HISTORY = f"""
WITH {_CTE_CLEAN_ORDERS},
v AS (SELECT DISTINCT * FROM clean_orders),
h AS (
  SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, loaded_at, order_status,
         lag(order_status) OVER w AS previous_status
  FROM v WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at ASC NULLS FIRST, order_status ASC NULLS FIRST,
         {_asc('customer_id, ' + ', '.join(ORDER_TS) + ', order_year, order_month, order_day_of_week, order_hour')})
)
SELECT * FROM h"""

ORDER_STATUS_TRANSITIONS = f"""
WITH h AS ({ORDER_STATUS_HISTORY})
SELECT previous_status AS from_status, order_status AS to_status, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM h WHERE previous_status IS NOT NULL AND previous_status <> order_status GROUP BY ALL"""

LATE_ARRIVAL_REPORT = f"""
WITH r AS (SELECT {_ts('order_purchase_timestamp')} AS p, CAST(loaded_at AS TIMESTAMP) AS l FROM purchase_orders),
b AS (
  SELECT CAST(date_trunc('month', p) AS DATE) AS purchase_month,
         CASE WHEN p IS NULL THEN 'unknown'
              WHEN floor(epoch(l - p) / 86400) <= 1 THEN '0-1'
              WHEN floor(epoch(l - p) / 86400) <= 7 THEN '2-7'
              WHEN floor(epoch(l - p) / 86400) <= 30 THEN '8-30'
              WHEN floor(epoch(l - p) / 86400) <= 90 THEN '31-90' ELSE 'over_90' END AS bucket
  FROM r)
SELECT purchase_month, bucket, CAST(count(*) AS BIGINT) AS rows FROM b GROUP BY ALL"""

SURROGATE_KEYS = """
WITH a AS (SELECT customer_id, min(loaded_at) AS first_landed FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id),
old AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS k FROM a WHERE first_landed < TIMESTAMP '2020-07-01'),
top AS (SELECT coalesce(max(k), 0) AS m FROM old),
fresh AS (SELECT customer_id, (SELECT m FROM top) + row_number() OVER (ORDER BY customer_id) AS k
          FROM a WHERE first_landed >= TIMESTAMP '2020-07-01')
SELECT customer_id, CAST(k AS BIGINT) AS customer_key FROM old UNION ALL SELECT customer_id, CAST(k AS BIGINT) FROM fresh"""

CUSTOMER_HISTORY = f"""
WITH n AS (
  SELECT customer_id, CAST(loaded_at AS TIMESTAMP) AS loaded_at, customer_unique_id,
         {_zip('customer_zip_code_prefix')} AS zip_code_prefix, lower({_strip('customer_city')}) AS city,
         lower({_strip('customer_state')}) AS state
  FROM customers WHERE customer_id IS NOT NULL),
t AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, loaded_at ORDER BY {_asc('customer_unique_id, zip_code_prefix, city, state')}) AS rn FROM n)
  WHERE rn = 1),
c AS (
  SELECT *, lag(struct_pack(customer_unique_id, zip_code_prefix, city, state)) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS prev
  FROM t),
v AS (
  SELECT * FROM c WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(customer_unique_id, zip_code_prefix, city, state))
SELECT customer_id, loaded_at AS valid_from, customer_unique_id, zip_code_prefix, city, state,
       lead(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS valid_to,
       lead(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at) IS NULL AS is_current
FROM v"""

NULL_SHARES = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE "{c}" IS NULL) AS BIGINT) AS null_rows,
       {_pct(f'count(*) FILTER (WHERE "{c}" IS NULL)', 'count(*)')} AS null_pct,
       coalesce(100.0 * count(*) FILTER (WHERE "{c}" IS NULL) / nullif(count(*), 0) <= 5.0, false) AS passed FROM {t}"""
    for t, cols in {
        "purchase_orders": ["order_id", "customer_id", "order_status"] + ORDER_TS + ["loaded_at"],
        "order_lines": ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value", "loaded_at"],
        "order_payments": ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value", "loaded_at"],
        "customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state", "loaded_at"],
        "products": ["product_id", "product_category_name"] + _PRODUCT_COUNTS + _PRODUCT_SIZES + ["loaded_at"],
        "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", "loaded_at"],
    }.items()
    for c in cols
)

_KEYS = {
    "purchase_orders": "order_id",
    "order_lines": "order_id, order_item_id",
    "order_payments": "order_id, payment_sequential",
    "customers": "customer_id",
    "products": "product_id",
    "sellers": "seller_id",
}

KEY_DUPLICATES = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_count,
       {_pct('coalesce(sum(n - 1), 0)', 'sum(n)')} AS duplicate_pct, coalesce(sum(n - 1), 0) = 0 AS passed
       FROM (SELECT count(*) AS n FROM {t} GROUP BY {k})"""
    for t, k in _KEYS.items()
)

_REFS = [
    ("order_lines", "order_id", "purchase_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "seller_id", "sellers", "seller_id"),
    ("purchase_orders", "customer_id", "customers", "customer_id"),
    ("order_payments", "order_id", "purchase_orders", "order_id"),
]

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{c}.{cc}' AS reference, CAST(count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM {p} WHERE {p}.{pc} IS NOT DISTINCT FROM x.{cc})) AS BIGINT) AS orphan_count,
       {_pct(f'count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{pc} IS NOT DISTINCT FROM x.{cc}))', 'count(*)')} AS orphan_pct,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{pc} IS NOT DISTINCT FROM x.{cc})) = 0 AS passed
       FROM {c} x"""
    for c, cc, p, pc in _REFS
)

VALUE_RANGES = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE v < {lo}) AS BIGINT) AS violations,
       CAST(min(v) AS DOUBLE) AS min_value, CAST(max(v) AS DOUBLE) AS max_value, count(*) FILTER (WHERE v < {lo}) = 0 AS passed
       FROM (SELECT {expr} AS v FROM {t})"""
    for t, c, expr, lo in [
        ("order_lines", "price", _dec("price"), 0),
        ("order_lines", "freight_value", _dec("freight_value"), 0),
        ("order_payments", "payment_value", _dec("payment_value"), 0),
        ("order_payments", "payment_installments", "payment_installments", 1),
    ]
)

QUALITY_SUITE = f"""
WITH {_CTE_CLEAN_ORDERS}, {_CTE_CLEAN_ITEMS},
o AS (SELECT count(*) AS n, count(*) FILTER (WHERE order_id IS NULL) AS a, count(*) FILTER (WHERE customer_id IS NULL) AS b,
             count(*) - count(DISTINCT coalesce(order_id, chr(0) || 'null')) AS d FROM clean_orders),
i AS (SELECT count(*) AS n, count(*) FILTER (WHERE order_id IS NULL) AS a, count(*) FILTER (WHERE product_id IS NULL) AS b,
             count(*) FILTER (WHERE price < 0) AS c,
             count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM clean_orders x WHERE x.order_id IS NOT DISTINCT FROM clean_items.order_id)) AS f
      FROM clean_items),
rows AS (
  SELECT 'orders' AS dataset, 'null_order_id' AS check_name, a AS failing, n, 'null' AS kind FROM o
  UNION ALL SELECT 'orders', 'null_customer_id', b, n, 'null' FROM o
  UNION ALL SELECT 'orders', 'duplicate_order_id', d, n, 'zero' FROM o
  UNION ALL SELECT 'order_items', 'null_order_id', a, n, 'null' FROM i
  UNION ALL SELECT 'order_items', 'null_product_id', b, n, 'null' FROM i
  UNION ALL SELECT 'order_items', 'price_non_negative', c, n, 'zero' FROM i
  UNION ALL SELECT 'order_items', 'order_items_fk_orders', f, n, 'zero' FROM i)
SELECT dataset, check_name, CAST(failing AS BIGINT) AS failing_rows, {_pct('failing', 'n')} AS failing_pct,
       CAST(n AS BIGINT) AS total_rows,
       CASE WHEN kind = 'null' THEN coalesce(100.0 * failing / nullif(n, 0) <= 5.0, false) ELSE failing = 0 END AS passed
FROM rows"""

def _hours(a: str, b: str) -> str:
    return f"(epoch({b}) - epoch({a})) / 3600.0"


FULFILMENT_STAGE_DURATIONS = f"""
WITH {_CTE_FACTS}
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS order_month, CAST(count(*) AS BIGINT) AS orders,
       avg({_hours('order_purchase_timestamp', 'order_approved_at')}) AS avg_hours_to_approval,
       avg({_hours('order_approved_at', 'order_delivered_carrier_date')}) AS avg_hours_to_carrier,
       avg({_hours('order_delivered_carrier_date', 'order_delivered_customer_date')}) AS avg_hours_in_transit,
       avg(CAST(delivery_days AS DOUBLE)) AS avg_days_to_delivery
FROM facts WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL"""

REPEAT_PURCHASE_RATE = f"""
WITH {_CTE_FACTS},
p AS (
  SELECT c.customer_unique_id, date_trunc('month', min(f.purchase_date)) AS first_month, count(*) AS n
  FROM facts f JOIN clean_customers c ON f.customer_id = c.customer_id
  WHERE f.order_status = 'delivered' AND f.purchase_date IS NOT NULL GROUP BY ALL)
SELECT CAST(first_month AS DATE) AS first_month, CAST(count(*) AS BIGINT) AS persons,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_persons,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM p GROUP BY ALL"""

# Facts without their surrogate keys (keys are open values), for tests.
FACT_ORDERS_WITHOUT_KEYS = f"""
WITH {_CTE_FACTS}
SELECT order_id, CAST(strftime(purchase_date, '%Y%m%d') AS INTEGER) AS order_date_key,
       CAST(strftime(delivered_date, '%Y%m%d') AS INTEGER) AS delivery_date_key, order_status,
       CAST(total_items AS BIGINT) AS total_items, total_revenue, total_freight, total_order_value,
       delivery_days, is_delivered_on_time
FROM facts"""

FACT_ORDER_ITEMS_WITHOUT_KEYS = f"""
WITH {_CTE_FACTS}
SELECT order_id, order_item_id, price, freight_value, total_item_value AS total_value FROM latest_items"""


_RAW_COLUMNS = {
    "purchase_orders": ["order_id", "customer_id", "order_status"] + ORDER_TS + ["loaded_at"],
    "order_lines": ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value", "loaded_at"],
    "order_payments": ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value", "loaded_at"],
    "customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state", "loaded_at"],
    "products": ["product_id", "product_category_name"] + _PRODUCT_COUNTS + _PRODUCT_SIZES + ["loaded_at"],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", "loaded_at"],
}
_DATASET = {"purchase_orders": "orders", "order_lines": "order_items", "customers": "customers", "products": "products", "sellers": "sellers", "order_payments": "order_payments"}

_NA = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def _na(x: str) -> str:
    markers = ", ".join("'" + m + "'" for m in _NA)
    return f"(CASE WHEN {x} IN ({markers}) THEN NULL ELSE {x} END)"


LANDED_CSV_ORDER_LINES = "SELECT " + ", ".join(
    f"{_na(f'CAST({c} AS VARCHAR)')} AS {c}" for c in ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]
) + " FROM order_lines"

EXTRACT_REPORT = " UNION ALL ".join(f"SELECT '{d}' AS dataset, CAST(count(*) AS BIGINT) AS rows, 'loaded' AS status FROM {t}" for t, d in _DATASET.items())

TRANSFORM_REPORT = f"""
WITH {_CTE_CLEAN_ORDERS}, {_CTE_CLEAN_ITEMS}, {_CTE_CLEAN_CUSTOMERS}, {_CTE_CLEAN_PRODUCTS}
SELECT 'orders' AS dataset, (SELECT count(*) FROM purchase_orders) AS input_rows, (SELECT count(*) FROM clean_orders) AS output_rows
UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM clean_items)
UNION ALL SELECT 'customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM clean_customers)
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM clean_products)
UNION ALL SELECT 'sellers', (SELECT count(*) FROM sellers), (SELECT count(*) FROM sellers)
UNION ALL SELECT 'order_payments', (SELECT count(*) FROM order_payments), (SELECT count(*) FROM order_payments)"""

STAGING_LOAD_REPORT = f"""
SELECT dataset AS table_name, CAST(output_rows AS BIGINT) AS rows_loaded, 'success' AS status, CAST(NULL AS VARCHAR) AS error
FROM ({TRANSFORM_REPORT})"""

CONFORMED_ORDER_ITEMS = f"""
WITH {_CTE_CLEAN_ITEMS}
SELECT order_id, order_item_id, product_id, seller_id, {_ts('shipping_limit_date')} AS shipping_limit_date,
       try_cast(price AS DECIMAL(10,2)) AS price, try_cast(freight_value AS DECIMAL(10,2)) AS freight_value, loaded_at
FROM clean_items"""

FIRST_ARRIVAL_ORDER_LINES = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY loaded_at ASC,
         {_asc('product_id, seller_id, shipping_limit_date, price, freight_value')}) AS rn
  FROM order_lines WHERE order_id IS NOT NULL) WHERE rn = 1"""

LATE_OR_TIMELESS_ORDERS = f"""
WITH r AS (SELECT order_id, order_purchase_timestamp, CAST(loaded_at AS TIMESTAMP) AS loaded_at, {_ts('order_purchase_timestamp')} AS p FROM purchase_orders)
SELECT order_id, order_purchase_timestamp, loaded_at,
       CAST(CASE WHEN p IS NOT NULL THEN floor((epoch(loaded_at) - epoch(p)) / 86400) END AS INTEGER) AS lag_days,
       CASE WHEN p IS NULL THEN 'no_event_time' ELSE 'late' END AS reason
FROM r WHERE p IS NULL OR epoch(loaded_at) - epoch(p) > 30 * 86400"""

HOURLY_ORDER_COUNTS = f"""
WITH r AS (SELECT DISTINCT order_id, date_trunc('hour', {_ts('order_purchase_timestamp')}) AS h FROM purchase_orders WHERE order_id IS NOT NULL)
SELECT CAST(h AS TIMESTAMP) AS window_start, CAST(h + INTERVAL 1 HOUR AS TIMESTAMP) AS window_end, CAST(count(*) AS BIGINT) AS orders
FROM r WHERE h IS NOT NULL GROUP BY h"""

LINES_WITH_FIRST_ORDER = f"""
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at ASC,
           {_asc('customer_id, order_status, ' + ', '.join(ORDER_TS))}) AS rn
    FROM purchase_orders WHERE order_id IS NOT NULL) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM order_lines WHERE order_id IS NOT NULL)
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.price, CAST(l.loaded_at AS TIMESTAMP) AS line_loaded_at,
       o.customer_id, {_ts('o.order_purchase_timestamp')} AS order_purchase_timestamp
FROM l JOIN o USING (order_id)"""

RUNNING_DAILY_VALUE = f"""
WITH {_CTE_FACTS},
items AS (SELECT order_id, count(*) AS n, sum(price) AS p, sum(freight_value) AS f FROM latest_items GROUP BY order_id)
SELECT o.purchase_date, CAST(count(*) AS BIGINT) AS orders, CAST(coalesce(sum(i.n), 0) AS BIGINT) AS items,
       CAST(coalesce(sum(i.p), 0) AS DECIMAL(18,2)) AS gross_value, CAST(coalesce(sum(i.f), 0) AS DECIMAL(18,2)) AS freight_value
FROM (SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date FROM latest_orders) o
LEFT JOIN items i USING (order_id)
WHERE o.purchase_date IS NOT NULL GROUP BY o.purchase_date"""

PRODUCT_HISTORY = f"""
WITH {_CTE_CLEAN_PRODUCTS},
n AS (SELECT product_id, loaded_at, product_category_name AS category_name, product_weight_g AS weight_g,
             product_volume_cm3 AS volume_cm3, product_photos_qty AS photos_qty FROM cp_vol WHERE product_id IS NOT NULL),
t AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, loaded_at ORDER BY {_asc('category_name, weight_g, volume_cm3, photos_qty')}) AS rn FROM n)
  WHERE rn = 1),
c AS (SELECT *, lag(struct_pack(category_name, weight_g, volume_cm3, photos_qty)) OVER (PARTITION BY product_id ORDER BY loaded_at) AS prev FROM t),
v AS (SELECT * FROM c WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(category_name, weight_g, volume_cm3, photos_qty))
SELECT product_id, loaded_at AS valid_from, category_name, weight_g, volume_cm3, photos_qty,
       lead(loaded_at) OVER (PARTITION BY product_id ORDER BY loaded_at) AS valid_to,
       lead(loaded_at) OVER (PARTITION BY product_id ORDER BY loaded_at) IS NULL AS is_current
FROM v"""

QUALITY_SUMMARY = f"""
WITH s AS ({QUALITY_SUITE})
SELECT dataset, bool_and(passed) AS passed, CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT) AS failed_checks,
       CAST(max(total_rows) AS BIGINT) AS total_rows
FROM s GROUP BY dataset"""


def _bad_value(table: str) -> str:
    conds = []
    for c in {"purchase_orders": ORDER_TS, "order_lines": ["shipping_limit_date"]}.get(table, []):
        conds.append(f"({c} IS NOT NULL AND {_ts(c)} IS NULL)")
    for c in {"order_lines": ["price", "freight_value"], "order_payments": ["payment_value"]}.get(table, []):
        conds.append(f"({c} IS NOT NULL AND {_dec(c)} IS NULL)")
    if table == "products":
        conds += [f"({c} IS NOT NULL AND {_int(c)} IS NULL)" for c in _PRODUCT_COUNTS]
        conds += [f"({c} IS NOT NULL AND {_dec(c, 12)} IS NULL)" for c in _PRODUCT_SIZES]
    return " OR ".join(conds) if conds else "false"


def _landing_day(t: str, cols: list[str]) -> str:
    """Exact repeats are groups of rows equal in every column (NULL equal to NULL)."""
    return f"""SELECT '{t}' AS table_name, d AS landing_date, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_key_rows,
       CAST(sum(n - 1) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(n) FILTER (WHERE bad), 0) AS BIGINT) AS bad_value_rows
       FROM (SELECT CAST(any_value(loaded_at) AS DATE) AS d, any_value({cols[0]}) AS k, bool_or({_bad_value(t)}) AS bad, count(*) AS n
             FROM {t} GROUP BY {', '.join(cols)}) GROUP BY d"""


LANDING_DAY_QUALITY = " UNION ALL ".join(_landing_day(t, cols) for t, cols in _RAW_COLUMNS.items())

_LENGTHS = {
    "purchase_orders": {"order_id": 50, "customer_id": 50, "order_status": 20},
    "order_lines": {"order_id": 50, "product_id": 50, "seller_id": 50},
    "order_payments": {"order_id": 50, "payment_type": 30},
    "customers": {"customer_id": 50, "customer_unique_id": 50, "customer_zip_code_prefix": 10, "customer_city": 100, "customer_state": 5},
    "products": {"product_id": 50, "product_category_name": 100},
    "sellers": {"seller_id": 50, "seller_zip_code_prefix": 10, "seller_city": 100, "seller_state": 5},
}
_NOT_NULL = {"purchase_orders": ["customer_id"], "order_lines": ["product_id"]}
_PRECISION = {"order_lines": {"price": 18, "freight_value": 18}, "order_payments": {"payment_value": 18}, "products": {c: 12 for c in _PRODUCT_SIZES}}


def _constraints(t: str) -> str:
    keys = _KEYS[t]
    first = keys.split(",")[0].strip()
    any_null = " OR ".join(f"{k.strip()} IS NULL" for k in keys.split(","))
    parts = [
        f"""SELECT '{t}' AS table_name, '{first}' AS column_name, 'primary_key' AS rule,
            CAST(coalesce(sum(CASE WHEN nk THEN n ELSE n - 1 END), 0) AS BIGINT) AS violations
            FROM (SELECT bool_or({any_null}) AS nk, count(*) AS n FROM {t} GROUP BY {keys})"""
    ]
    for c in _NOT_NULL.get(t, []):
        parts.append(f"SELECT '{t}', '{c}', 'not_null', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM {t}")
    for c, n in _LENGTHS[t].items():
        parts.append(f"SELECT '{t}', '{c}', 'max_length', CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) FROM {t}")
    for c, p in _PRECISION.get(t, {}).items():
        parts.append(f"SELECT '{t}', '{c}', 'precision', CAST(count(*) FILTER (WHERE abs({_dec(c, p)}) >= 100000000) AS BIGINT) FROM {t}")
    return " UNION ALL ".join(parts)


STAGING_CONSTRAINTS = " UNION ALL ".join(_constraints(t) for t in _KEYS)


def _quarantine(t: str) -> str:
    first = _RAW_COLUMNS[t][0]
    null_key = f"{first} IS NULL"
    if t == "order_lines":
        null_key += " OR product_id IS NULL"
    if t == "purchase_orders":
        null_key += " OR customer_id IS NULL"
    cases = [f"WHEN {null_key} THEN 'null_key'"]
    if t == "purchase_orders":
        cases.append("WHEN " + " OR ".join(f"({c} IS NOT NULL AND {_ts(c)} IS NULL)" for c in ORDER_TS) + " THEN 'bad_timestamp'")
    money = {"order_lines": ["price", "freight_value"], "order_payments": ["payment_value"]}.get(t, [])
    if money:
        cases.append("WHEN " + " OR ".join(f"({c} IS NOT NULL AND NOT regexp_full_match({_strip(c)}, '-?[0-9]+(\\.[0-9]+)?'))" for c in money) + " THEN 'bad_number'")
        cases.append("WHEN " + " OR ".join(f"coalesce({_dec(c)} < 0, false)" for c in money) + " THEN 'negative_amount'")
        cases.append(f"WHEN NOT EXISTS (SELECT 1 FROM purchase_orders p WHERE p.order_id IS NOT DISTINCT FROM x.order_id) THEN 'orphan'")
    return f"SELECT '{t}' AS table_name, CASE {' '.join(cases)} END AS reason FROM {t} x"


QUARANTINE_COUNTS = f"""
WITH r AS ({' UNION ALL '.join(_quarantine(t) for t in _RAW_COLUMNS)})
SELECT table_name, reason, CAST(count(*) AS BIGINT) AS rows FROM r WHERE reason IS NOT NULL GROUP BY ALL"""

SELLER_DELIVERY_SLA = f"""
WITH {_CTE_FACTS}, {_CTE_SELLERS},
pairs AS (
  SELECT DISTINCT i.seller_id, i.order_id FROM latest_items i JOIN sellers_clean s ON i.seller_id = s.seller_id),
d AS (
  SELECT p.seller_id, CAST(date_trunc('month', f.purchase_date) AS DATE) AS report_month, f.is_delivered_on_time
  FROM pairs p JOIN facts f ON p.order_id = f.order_id
  WHERE f.order_status = 'delivered' AND f.is_delivered_on_time IS NOT NULL AND f.purchase_date IS NOT NULL)
SELECT report_month, seller_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE NOT is_delivered_on_time) AS BIGINT) AS late_orders,
       count(*) FILTER (WHERE NOT is_delivered_on_time) / count(*) AS late_share
FROM d GROUP BY ALL"""

PAYMENT_INSTALLMENT_PROFILE = f"""
WITH {_CTE_FACTS}, {_CTE_PAYMENTS},
pl AS (
  SELECT order_id, payment_sequential, payment_installments
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY
               {_desc('loaded_at, payment_type, payment_installments, payment_value')}) AS rn FROM order_payments)
  WHERE rn = 1),
r AS (
  SELECT CAST(date_trunc('month', f.purchase_date) AS DATE) AS payment_month, p.payment_type, pl.payment_installments, p.payment_value
  FROM payments_latest p JOIN pl USING (order_id, payment_sequential) JOIN facts f USING (order_id)
  WHERE f.purchase_date IS NOT NULL)
SELECT payment_month, payment_type, CAST(count(*) AS BIGINT) AS payments,
       avg(CAST(payment_installments AS DOUBLE)) AS avg_installments,
       count(*) FILTER (WHERE payment_installments > 1) / count(*) AS multi_installment_share,
       CAST(sum(payment_value) AS DECIMAL(18,2)) AS total_value
FROM r GROUP BY ALL"""

# Query name -> SQL stating its expected result.
def _as_of(alias: str, history: str, key: str) -> str:
    """Numbered versions of each sold line's key: the latest that had begun by the purchase, else the first."""
    return f"""{alias} AS (
  SELECT s.order_id, s.order_item_id, h.*, row_number() OVER (PARTITION BY s.order_id, s.order_item_id
         ORDER BY h.valid_from <= s.purchased_at DESC, CASE WHEN h.valid_from <= s.purchased_at THEN -epoch_us(h.valid_from) ELSE epoch_us(h.valid_from) END) AS rn
  FROM sold s JOIN ({history}) h USING ({key}))"""


SALES_AS_OF_PURCHASE = f"""
WITH {_CTE_FACTS},
sold AS (
  SELECT i.order_id, i.order_item_id, i.product_id, o.customer_id, o.order_purchase_timestamp AS purchased_at, i.total_item_value AS total_value
  FROM latest_items i JOIN latest_orders o USING (order_id) WHERE o.order_purchase_timestamp IS NOT NULL),
{_as_of('b', CUSTOMER_HISTORY, 'customer_id')},
{_as_of('p', PRODUCT_HISTORY, 'product_id')}
SELECT s.order_id, s.order_item_id, s.purchased_at, s.total_value, b.customer_unique_id, b.zip_code_prefix, b.city, b.state,
       b.valid_from AS customer_valid_from, p.category_name, p.weight_g, p.valid_from AS product_valid_from
FROM sold s LEFT JOIN b ON b.rn = 1 AND b.order_id = s.order_id AND b.order_item_id = s.order_item_id
LEFT JOIN p ON p.rn = 1 AND p.order_id = s.order_id AND p.order_item_id = s.order_item_id"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_CTE_DELIVERED_ITEMS},
baskets AS (SELECT DISTINCT order_id, product_id FROM category_items),
each_one AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, CAST(p.n AS BIGINT) AS orders_together, CAST(a.n AS BIGINT) AS orders_a, CAST(b.n AS BIGINT) AS orders_b,
       CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN each_one a ON a.product_id = product_a JOIN each_one b ON b.product_id = product_b"""

SELLER_CANCELLATION_RATE = f"""
WITH {_CTE_FACTS}, {_CTE_SELLERS},
sold AS (SELECT DISTINCT order_id, seller_id FROM latest_items JOIN sellers_clean USING (seller_id)),
counts AS (
  SELECT date_trunc('month', f.purchase_date) AS report_month, seller_id, count(*) AS total,
         count(*) FILTER (WHERE f.order_status IN ('canceled', 'unavailable')) AS ended
  FROM sold JOIN facts f USING (order_id) WHERE f.purchase_date IS NOT NULL GROUP BY ALL)
SELECT CAST(report_month AS DATE) AS report_month, seller_id, CAST(total AS BIGINT) AS total_orders, CAST(ended AS BIGINT) AS cancelled_orders,
       CAST({_mean('ended', 'total', 4)} AS DECIMAL(6,4)) AS cancellation_rate
FROM counts"""

SUSPICIOUS_PRICES = f"""
WITH {_CTE_FACTS},
ranked AS (
  SELECT product_id, price, row_number() OVER (PARTITION BY product_id ORDER BY price) AS i, count(*) OVER (PARTITION BY product_id) AS n
  FROM latest_items WHERE price > 0 AND product_id IS NOT NULL),
typical AS (
  SELECT product_id, CAST((min(price) + max(price)) * 0.5 AS DECIMAL(20,3)) AS typical_price
  FROM ranked WHERE i IN ((n + 1) // 2, n // 2 + 1) GROUP BY product_id)
SELECT order_id, order_item_id, product_id, price, typical_price
FROM latest_items JOIN typical USING (product_id) WHERE price >= 10 * typical_price OR 10 * price <= typical_price"""

REVENUE_RESTATEMENTS = f"""
WITH {_CTE_FACTS},
landed AS (SELECT loaded_at FROM purchase_orders UNION ALL SELECT loaded_at FROM order_lines),
known AS (
  SELECT unnest(generate_series(date_trunc('month', min(loaded_at)) + INTERVAL 1 MONTH, date_trunc('month', max(loaded_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS known_on
  FROM landed),
o AS (
  SELECT known_on, order_id, order_status, date_trunc('month', order_purchase_timestamp) AS report_month FROM known JOIN clean_orders ON loaded_at < known_on
  QUALIFY row_number() OVER (PARTITION BY known_on, order_id ORDER BY {_desc('loaded_at, customer_id, order_status, ' + ', '.join(ORDER_TS))}) = 1),
i AS (
  SELECT known_on, order_id, total_item_value FROM known JOIN clean_items ON loaded_at < known_on
  QUALIFY row_number() OVER (PARTITION BY known_on, order_id, order_item_id ORDER BY {_desc('loaded_at, product_id, seller_id, shipping_limit_date, price, freight_value')}) = 1),
sold AS (
  SELECT report_month, known_on, count(DISTINCT order_id) AS orders, sum(total_item_value) AS revenue
  FROM o JOIN i USING (known_on, order_id) WHERE order_status = 'delivered' GROUP BY ALL),
months AS (SELECT DISTINCT date_trunc('month', order_purchase_timestamp) AS report_month FROM clean_orders WHERE order_purchase_timestamp IS NOT NULL),
shown AS (
  SELECT m.report_month, k.known_on, coalesce(s.orders, 0) AS orders, CAST(coalesce(s.revenue, 0) AS DECIMAL(18,2)) AS revenue
  FROM months m JOIN known k ON k.known_on > m.report_month LEFT JOIN sold s ON s.report_month = m.report_month AND s.known_on = k.known_on)
SELECT CAST(report_month AS DATE) AS report_month, CAST(known_on AS DATE) AS known_on, CAST(orders AS BIGINT) AS orders, revenue,
       CAST(revenue - lag(revenue) OVER (PARTITION BY report_month ORDER BY known_on) AS DECIMAL(18,2)) AS restated
FROM shown"""

REPORTED_REVENUE_AUDIT = f"""
WITH {_CTE_FACTS}, {_CTE_CLEAN_PRODUCTS},
landed AS (
  SELECT coalesce({_dec('price')}, 0) AS price, coalesce({_dec('price')}, 0) + coalesce({_dec('freight_value')}, 0) AS value, order_id, product_id FROM order_lines),
steps AS (
  SELECT 'dropped' AS outcome, value, 1 AS n FROM landed WHERE order_id IS NULL OR product_id IS NULL OR price < 0
  UNION ALL SELECT 'superseded', total_item_value, 1 FROM clean_items
  UNION ALL SELECT 'superseded', -total_item_value, -1 FROM latest_items
  UNION ALL SELECT CASE WHEN f.order_id IS NULL THEN 'unknown_order' WHEN f.purchase_date IS NULL THEN 'no_purchase_date'
                        WHEN f.order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
                        WHEN p.product_id IS NULL THEN 'unknown_product' ELSE 'reported' END, i.total_item_value, 1
  FROM latest_items i LEFT JOIN facts f ON f.order_id = i.order_id LEFT JOIN clean_products p ON p.product_id = i.product_id)
SELECT o.outcome, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, CAST(coalesce(sum(value), 0) AS DECIMAL(28,2)) AS value
FROM (SELECT unnest(['dropped', 'superseded', 'unknown_order', 'no_purchase_date', 'not_delivered', 'unknown_product', 'reported']) AS outcome) o
LEFT JOIN steps s ON s.outcome = o.outcome GROUP BY o.outcome"""

ROLLING_ACTIVE_CUSTOMERS = f"""
WITH {_CTE_FACTS},
bought AS (
  SELECT c.customer_unique_id AS person, f.purchase_date AS day, min(f.purchase_date) OVER (PARTITION BY c.customer_unique_id) AS first_day
  FROM facts f JOIN clean_customers c ON c.customer_id = f.customer_id WHERE f.purchase_date IS NOT NULL)
SELECT full_date AS report_date, CAST(count(DISTINCT person) AS BIGINT) AS active_persons,
       CAST(count(DISTINCT CASE WHEN first_day > full_date - 30 THEN person END) AS BIGINT) AS new_persons, CAST(count(person) AS BIGINT) AS orders
FROM calendar LEFT JOIN bought ON day <= full_date AND day > full_date - 30 GROUP BY full_date"""

# Columns of the staging tables by cleaned dataset, each with the condition that a value fits.
_TEXT = lambda n: lambda c: f"length({c}) <= {n}"
_ANY = lambda c: "true"
_CENTS = lambda c: f"abs({c}) < 100000000"
_STAGED = {
    "orders": ("clean_orders", {"order_id": _TEXT(50), "customer_id": _TEXT(50), "order_status": _TEXT(20), **dict.fromkeys([*ORDER_TS, "loaded_at"], _ANY)}),
    "order_items": (
        "clean_items",
        {"order_id": _TEXT(50), "order_item_id": _ANY, "product_id": _TEXT(50), "seller_id": _TEXT(50), "shipping_limit_date": lambda c: f"{_ts(c)} IS NOT NULL", "price": _CENTS, "freight_value": _CENTS, "loaded_at": _ANY},
    ),
    "customers": (
        "clean_customers",
        {"customer_id": _TEXT(50), "customer_unique_id": _TEXT(50), "customer_zip_code_prefix": _TEXT(10), "customer_city": _TEXT(100), "customer_state": _TEXT(5), "loaded_at": _ANY},
    ),
    "products": (
        "clean_products",
        {"product_id": _TEXT(50), "product_category_name": _TEXT(100), **dict.fromkeys(_PRODUCT_COUNTS, _ANY), **dict.fromkeys(_PRODUCT_SIZES, _CENTS), "loaded_at": _ANY},
    ),
    "sellers": ("sellers", {"seller_id": _TEXT(50), "seller_zip_code_prefix": _TEXT(10), "seller_city": _TEXT(100), "seller_state": _TEXT(5), "loaded_at": _ANY}),
    "order_payments": (
        "order_payments",
        {"order_id": _TEXT(50), "payment_sequential": _ANY, "payment_type": _TEXT(30), "payment_installments": _ANY, "payment_value": lambda c: f"{_dec(c, 10)} IS NOT NULL", "loaded_at": _ANY},
    ),
}
STAGED_VALUES = f"WITH {_CTE_CLEAN_ORDERS}, {_CTE_CLEAN_ITEMS}, {_CTE_CLEAN_CUSTOMERS}, {_CTE_CLEAN_PRODUCTS} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {fits(c)}) AS BIGINT) AS filled,
       CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND NOT coalesce({fits(c)}, false)) AS BIGINT) AS misfits FROM {source}"""
    for name, (source, columns) in _STAGED.items()
    for c, fits in columns.items()
)

TYPED_CSV_PAYMENTS = "SELECT order_id, payment_sequential, " + f"{_na('payment_type')} AS payment_type, payment_installments, {_na('payment_value')} AS payment_value, CAST(loaded_at AS TIMESTAMP) AS loaded_at FROM order_payments"

def _monthly(until: str) -> str:
    """Current lines with their purchase month, of the rows landed before a time."""
    landed = ", ".join(f"{t} AS (SELECT * FROM landed_{t} WHERE loaded_at < TIMESTAMP '{until}')" for t in ("purchase_orders", "order_lines"))
    return f"""(WITH {landed}, {_CTE_FACTS}
  SELECT i.order_id, i.order_item_id, i.price, i.freight_value, i.total_item_value, CAST(date_trunc('month', f.purchase_date) AS DATE) AS order_month
  FROM latest_items i LEFT JOIN facts f USING (order_id))"""


CHANGED_MONTHS = f"""
WITH landed_purchase_orders AS (SELECT * FROM purchase_orders), landed_order_lines AS (SELECT * FROM order_lines),
before AS (SELECT * FROM {_monthly('2021-06-01')}), after AS (SELECT * FROM {_monthly('9999-01-01')}),
added AS (SELECT order_month, count(*) AS n FROM (SELECT * FROM after EXCEPT ALL SELECT * FROM before) GROUP BY ALL),
lost AS (SELECT order_month, count(*) AS n FROM (SELECT * FROM before EXCEPT ALL SELECT * FROM after) GROUP BY ALL),
counts AS (
  SELECT order_month, sum(b) AS b, sum(a) AS a FROM (
    SELECT order_month, 1 AS b, 0 AS a FROM before UNION ALL SELECT order_month, 0, 1 FROM after) GROUP BY ALL)
SELECT c.order_month, CAST(b AS BIGINT) AS rows_before, CAST(a AS BIGINT) AS rows_after, CAST(coalesce(x.n, 0) AS BIGINT) AS changed_rows,
       x.n IS NOT NULL OR y.n IS NOT NULL AS rewritten
FROM counts c LEFT JOIN added x ON x.order_month IS NOT DISTINCT FROM c.order_month LEFT JOIN lost y ON y.order_month IS NOT DISTINCT FROM c.order_month"""

BY_QUERY = {
    "clean_orders": CLEANED_ORDERS,
    "clean_order_items": CLEANED_ORDER_ITEMS,
    "clean_customers": CLEANED_CUSTOMERS,
    "clean_products": CLEANED_PRODUCTS,
    "order_current_state": ORDER_CURRENT_STATE,
    "order_items_current_state": ORDER_ITEMS_CURRENT_STATE,
    "customer_current_state": CUSTOMER_CURRENT_STATE,
    "dim_date": DIM_DATE,
    "daily_revenue": DAILY_REVENUE_LAST_90_DAYS,
    "daily_revenue_full_history": DAILY_REVENUE_FULL_HISTORY,
    "category_performance": CATEGORY_PERFORMANCE,
    "customer_first_order": CUSTOMER_FIRST_ORDER,
    "customer_cohort": CUSTOMER_COHORT_BY_ACCOUNT,
    "customer_cohort_by_person": CUSTOMER_COHORT_BY_PERSON,
    "top_sellers_per_month": TOP_SELLERS_PER_MONTH,
    "category_revenue_rollup": CATEGORY_REVENUE_ROLLUP,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY,
    "order_status_funnel": ORDER_STATUS_FUNNEL,
    "delivery_sla_breaches": DELIVERY_SLA_BREACHES,
    "state_delivery_performance": STATE_DELIVERY_PERFORMANCE,
    "customer_rfm": CUSTOMER_RFM,
    "payment_reconciliation": PAYMENT_RECONCILIATION,
    "payment_type_mix": PAYMENT_TYPE_MIX,
    "order_status_history": ORDER_STATUS_HISTORY,
    "order_status_transitions": ORDER_STATUS_TRANSITIONS,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "surrogate_keys": SURROGATE_KEYS,
    "scd2_merge": CUSTOMER_HISTORY,
    "check_nulls": NULL_SHARES,
    "check_duplicates": KEY_DUPLICATES,
    "check_referential_integrity": ORPHAN_REFERENCES,
    "check_value_ranges": VALUE_RANGES,
    "quality_suite": QUALITY_SUITE,
    "fulfilment_stage_durations": FULFILMENT_STAGE_DURATIONS,
    "quality_summary": QUALITY_SUMMARY,
    "seller_delivery_sla": SELLER_DELIVERY_SLA,
    "payment_installment_profile": PAYMENT_INSTALLMENT_PROFILE,
    "check_constraints": STAGING_CONSTRAINTS,
    "landing_day_quality": LANDING_DAY_QUALITY,
    "validate_and_quarantine": QUARANTINE_COUNTS,
    "product_history_scd2": PRODUCT_HISTORY,
    "transform_all": TRANSFORM_REPORT,
    "load_staging": STAGING_LOAD_REPORT,
    "conform_schema": CONFORMED_ORDER_ITEMS,
    "incremental_daily_revenue": DAILY_REVENUE_FULL_HISTORY,
    "write_table": CLEANED_ORDERS,
    "upsert": ORDER_CURRENT_STATE,
    "stream_orders_to_staging": CLEANED_ORDERS,
    "stream_restart_from_checkpoint": CLEANED_ORDERS,
    "stream_order_status_upsert": ORDER_CURRENT_STATE,
    "stream_dedupe_order_lines": FIRST_ARRIVAL_ORDER_LINES,
    "stream_late_row_quarantine": LATE_OR_TIMELESS_ORDERS,
    "stream_hourly_order_counts": HOURLY_ORDER_COUNTS,
    "stream_lines_orders_join": LINES_WITH_FIRST_ORDER,
    "stream_daily_revenue": RUNNING_DAILY_VALUE,
    "repeat_purchase_rate": REPEAT_PURCHASE_RATE,
    "sales_as_of_purchase": SALES_AS_OF_PURCHASE,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
    "seller_cancellation_rate": SELLER_CANCELLATION_RATE,
    "reported_revenue_audit": REPORTED_REVENUE_AUDIT,
    "suspicious_prices": SUSPICIOUS_PRICES,
    "revenue_restatements": REVENUE_RESTATEMENTS,
    "rolling_active_customers": ROLLING_ACTIVE_CUSTOMERS,
    "conform_staging_tables": STAGED_VALUES,
    "update_partitioned_facts": CHANGED_MONTHS,
}
