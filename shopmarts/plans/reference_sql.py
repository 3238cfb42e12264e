"""Reference SQL for the jobs, written independently for DuckDB.

Each constant computes one job's result over views named after the raw
tables (``shop_orders``, ``order_items`` ...).  The tests run the job in
Spark and the constant in DuckDB over the same files and compare the rows.
DuckDB divides decimals as doubles, so every rounded ratio here is computed
in 128-bit integers (``_div``) to stay exact.
"""

from __future__ import annotations

_UNITS = {0: "1", 1: "0.1", 2: "0.01", 4: "0.0001", 6: "0.000001"}


def _div(n: str, d: str, k: int) -> str:
    """n / d rounded half away from zero to k places, NULL unless d > 0."""
    big_n = f"CAST(CAST(({n}) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    big_d = f"CAST(CAST(({d}) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    q = f"((2 * abs({big_n}) * {10 ** k} + {big_d}) // (2 * {big_d}))"
    return (f"(CASE WHEN ({d}) > 0 THEN CAST(sign({big_n}) * {q} AS DECIMAL(38,0)) "
            f"* {_UNITS[k]} END)")


def _growth(cur: str, prior: str) -> str:
    return f"CAST({_div(f'100 * (({cur}) - ({prior}))', prior, 2)} AS DECIMAL(18,2))"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


COUNTED = "order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'returned')"

STAGED = f"""
orders_d AS (SELECT DISTINCT * FROM shop_orders),
items_d AS (SELECT DISTINCT * FROM order_items),
line_sums AS (
  SELECT order_id, sum(line_total) AS line_sum, sum(quantity) AS line_units
  FROM items_d GROUP BY order_id),
staged AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.order_status,
         CAST(COALESCE(l.line_sum, o.order_total) AS DECIMAL(18,2)) AS order_total,
         o.campaign_id, o.created_at, o.updated_at,
         CAST(COALESCE(l.line_units, 0) AS BIGINT) AS total_units
  FROM orders_d o LEFT JOIN line_sums l ON l.order_id = o.order_id),
counted AS (SELECT * FROM staged WHERE {COUNTED})""".strip()

CUSTOMER_TOTALS = f"""
cust_totals AS (
  SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
         CAST(date_diff('day', max(order_date), DATE '2025-01-01') AS INTEGER)
           AS days_since_last_order,
         CAST(count(*) AS BIGINT) AS total_orders,
         CAST(sum(order_total) AS DECIMAL(18,2)) AS total_order_value
  FROM counted GROUP BY customer_id)""".strip()


def _band(metric: str, value: str) -> str:
    return (f"COALESCE((SELECT max(r.score) FROM rfm_thresholds r WHERE r.metric = '{metric}' "
            f"AND {value} >= r.min_value AND {value} <= r.max_value), 1)")


CUSTOMER_MART = f"""
cust_base AS (
  SELECT c.customer_id, c.name AS customer_name, c.email, c.segment AS customer_segment,
         c.signup_date, CAST(COALESCE(t.total_orders, 0) AS BIGINT) AS total_orders,
         CAST(COALESCE(t.total_order_value, 0) AS DECIMAL(18,2)) AS lifetime_value,
         CAST({_div('t.total_order_value', 't.total_orders', 6)} AS DECIMAL(18,6))
           AS average_order_value,
         t.first_order_date, t.last_order_date, t.days_since_last_order
  FROM shop_customers c LEFT JOIN cust_totals t ON t.customer_id = c.customer_id),
cust_scores AS (
  SELECT b.*,
         CAST({_band('recency', 'b.days_since_last_order')} AS INTEGER) AS recency_score,
         CAST({_band('frequency', 'b.total_orders')} AS INTEGER) AS frequency_score,
         CAST({_band('monetary', 'b.lifetime_value')} AS INTEGER) AS monetary_score
  FROM cust_base b),
customer_mart AS (
  SELECT customer_id, customer_name, email, customer_segment, signup_date, total_orders,
         lifetime_value, average_order_value, first_order_date, last_order_date,
         days_since_last_order, recency_score, frequency_score, monetary_score,
         CAST({_div('recency_score + frequency_score + monetary_score', '3', 1)}
              AS DECIMAL(3,1)) AS rfm_score,
         COALESCE(days_since_last_order <= 90, false) AS is_active
  FROM cust_scores)""".strip()

PRODUCT_MART = f"""
counted_lines AS (
  SELECT i.* FROM items_d i WHERE i.order_id IN (SELECT order_id FROM counted)),
prod_totals AS (
  SELECT i.product_id, CAST(sum(i.quantity) AS BIGINT) AS total_units_sold,
         CAST(count(DISTINCT i.order_id) AS BIGINT) AS total_orders,
         CAST(sum(i.line_total) AS DECIMAL(18,2)) AS total_revenue,
         CAST(sum(i.line_total - i.quantity * p.unit_cost) AS DECIMAL(18,2)) AS total_profit,
         CAST({_div('sum(i.quantity * i.unit_price)', 'sum(i.quantity)', 6)} AS DECIMAL(18,6))
           AS average_unit_price
  FROM counted_lines i LEFT JOIN shop_products p ON p.product_id = i.product_id
  GROUP BY i.product_id),
pp_base AS (
  SELECT p.product_id, p.product_name, p.sku, p.category, p.subcategory, p.is_active,
         CAST(COALESCE(t.total_units_sold, 0) AS BIGINT) AS total_units_sold,
         CAST(COALESCE(t.total_orders, 0) AS BIGINT) AS total_orders,
         CAST(COALESCE(t.total_revenue, 0) AS DECIMAL(18,2)) AS total_revenue,
         CAST(COALESCE(t.total_profit, 0) AS DECIMAL(18,2)) AS total_profit,
         t.average_unit_price
  FROM shop_products p LEFT JOIN prod_totals t ON t.product_id = p.product_id),
product_mart AS (
  SELECT *, CAST({_div('100 * total_profit', 'total_revenue', 2)} AS DECIMAL(18,2))
              AS profit_margin_pct,
         CAST(dense_rank() OVER (PARTITION BY category ORDER BY total_revenue DESC) AS INTEGER)
           AS category_rank
  FROM pp_base)""".strip()

CALENDAR = """
cal AS (
  SELECT CAST(d AS DATE) AS date_key
  FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) g(d))"""\
    .strip()

DAY_TOTALS = f"""
day_totals AS (
  SELECT order_date AS date_key, CAST(count(*) AS BIGINT) AS total_orders,
         CAST(sum(order_total) AS DECIMAL(18,2)) AS total_revenue,
         CAST(sum(total_units) AS BIGINT) AS total_units,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
  FROM counted GROUP BY order_date)""".strip()

DAILY = f"""
{CALENDAR},
{DAY_TOTALS},
daily_base AS (
  SELECT c.date_key, dayname(c.date_key) AS day_of_week_name,
         monthname(c.date_key) AS month_name, CAST(year(c.date_key) AS INTEGER) AS year,
         isodow(c.date_key) IN (6, 7) AS is_weekend,
         COALESCE(t.total_orders, 0) AS total_orders,
         CAST(COALESCE(t.total_revenue, 0) AS DECIMAL(18,2)) AS total_revenue,
         COALESCE(t.total_units, 0) AS total_units,
         COALESCE(t.unique_customers, 0) AS unique_customers,
         CAST({_div('t.total_revenue', 't.total_orders', 6)} AS DECIMAL(18,6))
           AS average_order_value
  FROM cal c LEFT JOIN day_totals t ON t.date_key = c.date_key),
daily AS (
  SELECT *,
         CAST(sum(total_revenue) OVER (PARTITION BY year ORDER BY date_key
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2))
           AS cumulative_revenue_ytd,
         {_growth('total_revenue', 'lag(total_revenue, 365) OVER (ORDER BY date_key)')}
           AS yoy_growth_pct
  FROM daily_base)""".strip()

WEEKLY = f"""
weeks AS (
  SELECT CAST(date_trunc('week', date_key) AS DATE) AS week_start_date,
         CAST(sum(total_orders) AS BIGINT) AS total_orders,
         CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue,
         CAST(sum(total_units) AS BIGINT) AS total_units,
         CAST(sum(unique_customers) AS BIGINT) AS unique_customers, count(*) AS n_days
  FROM daily GROUP BY 1),
weekly AS (
  SELECT week_start_date, CAST(week_start_date + INTERVAL 6 DAY AS DATE) AS week_end_date,
         CAST(week(week_start_date) AS INTEGER) AS week_number,
         CAST(year(week_start_date) AS INTEGER) AS year,
         total_orders, total_revenue, total_units, unique_customers,
         CAST({_div('total_revenue', 'n_days', 6)} AS DECIMAL(18,6)) AS average_daily_revenue,
         {_growth('total_revenue', 'lag(total_revenue) OVER (ORDER BY week_start_date)')}
           AS wow_growth_pct
  FROM weeks)""".strip()

MONTHLY = f"""
months AS (
  SELECT CAST(date_trunc('month', date_key) AS DATE) AS month_start_date,
         CAST(sum(total_orders) AS BIGINT) AS total_orders,
         CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue,
         CAST(sum(total_units) AS BIGINT) AS total_units,
         CAST(sum(unique_customers) AS BIGINT) AS unique_customers, count(*) AS n_days
  FROM daily GROUP BY 1),
monthly AS (
  SELECT month_start_date, CAST(month(month_start_date) AS INTEGER) AS month,
         monthname(month_start_date) AS month_name,
         CAST(quarter(month_start_date) AS INTEGER) AS quarter,
         CAST(year(month_start_date) AS INTEGER) AS year,
         total_orders, total_revenue, total_units, unique_customers,
         CAST({_div('total_revenue', 'n_days', 6)} AS DECIMAL(18,6)) AS average_daily_revenue,
         {_growth('total_revenue', 'lag(total_revenue) OVER (ORDER BY month_start_date)')}
           AS mom_growth_pct
  FROM months)""".strip()

FACT_ORDERS = """
fact_o AS (
  SELECT s.* FROM staged s
  WHERE s.customer_id IN (SELECT customer_id FROM shop_customers)
    AND s.order_date >= DATE '2022-01-01' AND s.order_date < DATE '2025-01-01')""".strip()

FIRST_TOUCH = """
touch_ranked AS (
  SELECT customer_id, campaign_id, order_date,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_date, campaign_id) AS rn
  FROM fact_o WHERE campaign_id IS NOT NULL),
touches AS (SELECT customer_id, campaign_id, order_date AS touch_date
            FROM touch_ranked WHERE rn = 1)""".strip()

CAMPAIGN_MART = f"""
{FACT_ORDERS},
{FIRST_TOUCH},
per_customer AS (
  SELECT customer_id, count(*) AS n_orders, sum(order_total) AS revenue
  FROM fact_o GROUP BY customer_id),
acquired AS (
  SELECT t.campaign_id, t.customer_id, pc.n_orders, pc.revenue, m.lifetime_value
  FROM touches t JOIN per_customer pc ON pc.customer_id = t.customer_id
  LEFT JOIN customer_mart m ON m.customer_id = t.customer_id),
per_campaign AS (
  SELECT campaign_id, count(*) AS customers_acquired, sum(n_orders) AS total_orders,
         sum(revenue) AS total_revenue, sum(lifetime_value * n_orders) AS ltv_w,
         sum(n_orders) AS ltv_n
  FROM acquired GROUP BY campaign_id),
campaign_mart AS (
  SELECT c.campaign_id, c.campaign_name, c.channel, c.start_date AS campaign_start_date,
         c.end_date AS campaign_end_date, c.budget AS campaign_budget,
         CAST(COALESCE(p.customers_acquired, 0) AS BIGINT) AS customers_acquired,
         CAST(COALESCE(p.total_orders, 0) AS BIGINT) AS total_orders,
         CAST(COALESCE(p.total_revenue, 0) AS DECIMAL(18,2)) AS total_revenue,
         CAST({_div('p.ltv_w', 'p.ltv_n', 6)} AS DECIMAL(18,6)) AS average_customer_ltv,
         CAST({_div('c.budget', 'COALESCE(p.customers_acquired, 0)', 2)} AS DECIMAL(18,2))
           AS cost_per_acquisition,
         CAST(CASE
           WHEN c.budget > 0 AND COALESCE(p.total_revenue, 0) > 0 THEN
             {_div('100 * (p.total_revenue - c.budget)', 'c.budget', 2)}
           WHEN c.budget > 0 AND COALESCE(p.total_revenue, 0) = 0 THEN -100
         END AS DECIMAL(18,2)) AS return_on_investment_pct,
         (c.end_date IS NULL OR c.end_date >= DATE '2025-01-01') AS is_active
  FROM campaign_metadata c LEFT JOIN per_campaign p ON p.campaign_id = c.campaign_id)""".strip()

SEGMENT_RULE = """CASE WHEN rfm_score >= 4.5 THEN 'vip' WHEN rfm_score >= 3.5 THEN 'active'
  WHEN rfm_score >= 2.5 AND days_since_last_order > 90 THEN 'at-risk'
  WHEN total_orders = 1 THEN 'new' WHEN rfm_score < 2.5 THEN 'dormant' ELSE 'other' END"""

STAGE_CUSTOMERS = """
SELECT customer_id, email, name AS customer_name, signup_date, segment AS customer_segment,
       state, country, updated_at AS source_updated_at
FROM shop_customers"""

STAGE_PRODUCTS = f"""
SELECT product_id, product_name, sku, category, subcategory, unit_cost, list_price, is_active,
       CAST(COALESCE({_div('100 * (list_price - unit_cost)', 'list_price', 2)}, 0)
            AS DECIMAL(18,2)) AS profit_margin_pct,
       updated_at AS source_updated_at
FROM shop_products"""

STAGE_ORDERS = _with(STAGED) + """
SELECT order_id, customer_id, order_date, order_status, order_total, campaign_id, created_at,
       updated_at AS source_updated_at
FROM staged"""

STAGE_ORDER_ITEMS = """
WITH items_d AS (SELECT DISTINCT * FROM order_items)
SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.discount,
       i.line_total, CAST(i.line_total - i.quantity * p.unit_cost AS DECIMAL(18,2)) AS line_profit
FROM items_d i LEFT JOIN shop_products p ON p.product_id = i.product_id"""

CUSTOMER_ORDER_TOTALS = _with(STAGED, CUSTOMER_TOTALS) + f"""
SELECT customer_id, first_order_date, last_order_date, days_since_last_order, total_orders,
       total_order_value,
       CAST({_div('total_order_value', 'total_orders', 6)} AS DECIMAL(18,6)) AS average_order_value
FROM cust_totals"""

PRODUCT_SALES_TOTALS = _with(STAGED, PRODUCT_MART) + """
SELECT product_id, total_units_sold, total_orders, total_revenue, total_profit, average_unit_price
FROM prod_totals"""

DAILY_ORDER_TOTALS = _with(STAGED, DAY_TOTALS) + f"""
SELECT date_key, total_orders, total_revenue, total_units, unique_customers,
       CAST({_div('total_revenue', 'total_orders', 6)} AS DECIMAL(18,6)) AS average_order_value
FROM day_totals"""

DIM_CUSTOMERS = f"""
WITH buyers AS (SELECT DISTINCT customer_id FROM shop_orders WHERE {COUNTED})
SELECT md5(CAST(c.customer_id AS VARCHAR)) AS customer_key, c.customer_id,
       c.name AS customer_name, c.email, c.segment AS customer_segment, c.state, c.country,
       c.signup_date, b.customer_id IS NOT NULL AS is_active
FROM shop_customers c LEFT JOIN buyers b ON b.customer_id = c.customer_id"""

DIM_PRODUCTS = f"""
SELECT md5(CAST(product_id AS VARCHAR)) AS product_key, product_id, product_name, sku, category,
       subcategory, unit_cost, list_price,
       CAST(COALESCE({_div('100 * (list_price - unit_cost)', 'list_price', 2)}, 0)
            AS DECIMAL(18,2)) AS profit_margin_pct,
       is_active, updated_at AS source_updated_at
FROM shop_products"""

FACT_ORDERS_TABLE = _with(STAGED, FACT_ORDERS) + """
SELECT order_id, md5(CAST(customer_id AS VARCHAR)) AS customer_key, order_date AS date_key,
       order_date, order_status, order_total, campaign_id, created_at
FROM fact_o"""

FACT_ITEMS = """
fact_i AS (
  SELECT i.order_item_id, i.order_id, md5(CAST(i.product_id AS VARCHAR)) AS product_key,
         md5(CAST(o.customer_id AS VARCHAR)) AS customer_key, o.order_date, i.quantity,
         i.unit_price, i.discount, i.line_total,
         CAST(i.line_total - i.quantity * p.unit_cost AS DECIMAL(18,2)) AS line_profit
  FROM (SELECT DISTINCT * FROM order_items) i
  JOIN (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders) o
    ON o.order_id = i.order_id
  JOIN shop_products p ON p.product_id = i.product_id
  WHERE o.customer_id IN (SELECT customer_id FROM shop_customers))""".strip()

FACT_ORDER_ITEMS = _with(FACT_ITEMS) + "SELECT * FROM fact_i"

RFM_SCORES = _with(STAGED, CUSTOMER_TOTALS, CUSTOMER_MART) + """
SELECT customer_id, days_since_last_order AS recency_days, total_orders AS frequency,
       lifetime_value AS monetary, recency_score, frequency_score, monetary_score, rfm_score
FROM customer_mart"""

CUSTOMER_ANALYTICS = _with(STAGED, CUSTOMER_TOTALS, CUSTOMER_MART) + "SELECT * FROM customer_mart"

PRODUCT_PERFORMANCE = _with(STAGED, PRODUCT_MART) + """
SELECT product_id, product_name, sku, category, subcategory, is_active, total_units_sold,
       total_orders, total_revenue, total_profit, average_unit_price, profit_margin_pct,
       category_rank
FROM product_mart"""

ORDERS_DAILY = _with(STAGED, DAILY) + """
SELECT date_key, day_of_week_name, month_name, year, is_weekend, total_orders, total_revenue,
       total_units, unique_customers, average_order_value, cumulative_revenue_ytd, yoy_growth_pct
FROM daily"""

ORDERS_WEEKLY = _with(STAGED, DAILY, WEEKLY) + "SELECT * FROM weekly"

ORDERS_MONTHLY = _with(STAGED, DAILY, MONTHLY) + "SELECT * FROM monthly"

FIRST_TOUCH_TABLE = _with(STAGED, FACT_ORDERS, FIRST_TOUCH) + "SELECT * FROM touches"

LAST_TOUCH_TABLE = _with(STAGED, FACT_ORDERS) + """
SELECT customer_id, campaign_id, order_date AS touch_date FROM (
  SELECT customer_id, campaign_id, order_date,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY order_date DESC, campaign_id ASC) AS rn
  FROM fact_o WHERE campaign_id IS NOT NULL) WHERE rn = 1"""

MARKETING_ATTRIBUTION = (_with(STAGED, CUSTOMER_TOTALS, CUSTOMER_MART, CAMPAIGN_MART)
                         + "SELECT * FROM campaign_mart")

TOP_CUSTOMERS_BY_LTV = _with(STAGED, CUSTOMER_TOTALS, CUSTOMER_MART) + """
SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC, customer_id) AS INTEGER) AS ltv_rank,
       customer_id, customer_name, email, customer_segment, total_orders, lifetime_value,
       average_order_value, rfm_score, days_since_last_order, is_active
FROM customer_mart WHERE lifetime_value > 0
ORDER BY lifetime_value DESC, customer_id LIMIT 10"""

PRODUCT_SALES_TRENDS = _with(STAGED, PRODUCT_MART) + """
SELECT product_id, product_name, sku, category, subcategory, total_units_sold, total_revenue,
       total_profit, total_orders, average_unit_price, profit_margin_pct, category_rank, is_active,
       CASE WHEN profit_margin_pct IS NULL THEN 'Unclassified'
            WHEN total_revenue >= 10000 AND profit_margin_pct >= 30 THEN 'Star Product'
            WHEN total_revenue >= 10000 THEN 'Volume Driver'
            WHEN profit_margin_pct >= 30 THEN 'Niche Product'
            ELSE 'Low Performer' END AS performance_classification
FROM product_mart WHERE total_revenue > 0
ORDER BY total_revenue DESC, product_id LIMIT 50"""

CAMPAIGN_ROI_ANALYSIS = _with(STAGED, CUSTOMER_TOTALS, CUSTOMER_MART, CAMPAIGN_MART) + f"""
SELECT campaign_id, campaign_name, channel, campaign_start_date, campaign_end_date, is_active,
       campaign_budget, customers_acquired, total_orders, total_revenue, average_customer_ltv,
       cost_per_acquisition, return_on_investment_pct,
       CASE WHEN return_on_investment_pct IS NULL THEN 'No Conversions'
            WHEN return_on_investment_pct >= 200 THEN 'Highly Profitable'
            WHEN return_on_investment_pct >= 100 THEN 'Profitable'
            WHEN return_on_investment_pct >= 0 THEN 'Break-Even to Modest'
            WHEN return_on_investment_pct >= -50 THEN 'Loss-Making'
            ELSE 'Severe Loss' END AS roi_classification,
       CAST({_div('average_customer_ltv', 'cost_per_acquisition', 2)} AS DECIMAL(18,2))
         AS ltv_to_cac_ratio
FROM campaign_mart"""

CUSTOMER_ORDER_SPAN = f"""
WITH c AS (SELECT DISTINCT * FROM shop_orders WHERE {COUNTED})
SELECT customer_id, min(created_at) AS first_order_at, max(created_at) AS last_order_at,
       CAST(floor(epoch_us(max(created_at) - min(created_at)) / 86400000000.0) AS BIGINT)
         AS order_span_days
FROM c GROUP BY customer_id"""

REVENUE_WITH_TAX = _with(STAGED) + """
SELECT order_id, order_total, CAST(order_total * CAST(1.0000 AS DECIMAL(9,4)) AS DECIMAL(24,6))
         AS order_total_with_tax
FROM staged"""

RFM_SEGMENTS = _with(STAGED, CUSTOMER_TOTALS, CUSTOMER_MART) + f"""
SELECT customer_id, rfm_score, total_orders, days_since_last_order, {SEGMENT_RULE} AS rfm_segment
FROM customer_mart"""

AT_RISK_CUSTOMERS = _with(STAGED, CUSTOMER_TOTALS, CUSTOMER_MART) + """
SELECT customer_id, customer_name, email, customer_segment, lifetime_value, total_orders,
       days_since_last_order, rfm_score
FROM customer_mart WHERE customer_segment = 'at-risk' AND lifetime_value > 1000"""

CUSTOMER_MONTH_PIVOT = _with(STAGED) + "SELECT customer_id, " + ", ".join(
    f"CAST(COALESCE(sum(order_total) FILTER (WHERE month(order_date) = {m}), 0) "
    f"AS DECIMAL(18,2)) AS month_{m:02d}" for m in range(1, 13)) + """
FROM staged GROUP BY customer_id"""

TOP_ACTIVE_PRODUCTS = _with(STAGED, PRODUCT_MART) + """
SELECT product_id, product_name, category, total_revenue, total_units_sold, profit_margin_pct,
       overall_rank FROM (
  SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS overall_rank
  FROM product_mart)
WHERE is_active ORDER BY total_revenue DESC, product_id LIMIT 10"""

CATEGORY_PRODUCTS = _with(STAGED, PRODUCT_MART) + """
SELECT product_id, product_name, subcategory, total_revenue, total_units_sold, profit_margin_pct,
       category_rank
FROM product_mart WHERE category = 'Kitchen & Dining'"""

LOW_VOLUME_PRODUCTS = _with(STAGED, PRODUCT_MART) + """
SELECT product_id, product_name, category, category_rank, total_units_sold, total_revenue
FROM product_mart WHERE category_rank <= 5 AND total_units_sold < 100"""

RECENT_DAILY_TREND = _with(STAGED, DAILY) + """
SELECT date_key, total_orders, total_revenue, unique_customers, average_order_value,
       yoy_growth_pct
FROM daily WHERE date_key >= DATE '2024-12-02'"""

MONTHLY_TREND_FROM_YEAR = _with(STAGED, DAILY, MONTHLY) + """
SELECT month_start_date, year, month, total_orders, total_revenue, average_daily_revenue,
       mom_growth_pct
FROM monthly WHERE year >= 2024"""

MONTHLY_YOY_SUMMARY = _with(STAGED, DAILY) + f"""
SELECT year, CAST(month(date_key) AS INTEGER) AS month,
       CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue,
       CAST({_div('sum(yoy_growth_pct)', 'count(yoy_growth_pct)', 6)} AS DECIMAL(18,6))
         AS avg_yoy_growth_pct
FROM daily GROUP BY year, month(date_key)"""


def _period(trunc: str, key: str) -> str:
    return f"""
periods AS (SELECT DISTINCT CAST(date_trunc('{trunc}', date_key) AS DATE) AS {key} FROM cal),
per AS (
  SELECT CAST(date_trunc('{trunc}', order_date) AS DATE) AS {key},
         CAST(count(*) AS BIGINT) AS total_orders,
         CAST(sum(order_total) AS DECIMAL(18,2)) AS total_revenue,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
  FROM counted WHERE order_date >= DATE '2022-01-01' AND order_date < DATE '2025-01-01'
  GROUP BY 1),
period_metrics AS (
  SELECT p.{key}, COALESCE(t.total_orders, 0) AS total_orders,
         CAST(COALESCE(t.total_revenue, 0) AS DECIMAL(18,2)) AS total_revenue,
         COALESCE(t.unique_customers, 0) AS unique_customers,
         CAST({_div('t.total_revenue', 't.total_orders', 6)} AS DECIMAL(18,6))
           AS average_order_value
  FROM periods p LEFT JOIN per t ON t.{key} = p.{key})""".strip()


WEEKLY_PERIOD_METRICS = _with(STAGED, CALENDAR, _period("week", "week_start_date")) + \
    "SELECT * FROM period_metrics"

MONTHLY_PERIOD_METRICS = _with(STAGED, CALENDAR, _period("month", "month_start_date")) + f"""
SELECT m.*, {_growth('m.total_revenue', 'p.total_revenue')} AS yoy_growth_pct
FROM period_metrics m LEFT JOIN period_metrics p
  ON p.month_start_date = CAST(m.month_start_date - INTERVAL 1 YEAR AS DATE)"""

TOP_CAMPAIGNS = _with(STAGED, CUSTOMER_TOTALS, CUSTOMER_MART, CAMPAIGN_MART) + """
SELECT CAST(row_number() OVER (ORDER BY return_on_investment_pct DESC NULLS LAST, campaign_id)
            AS INTEGER) AS roi_rank,
       campaign_id, campaign_name, channel, customers_acquired, total_revenue,
       return_on_investment_pct
FROM campaign_mart WHERE customers_acquired > 0
ORDER BY return_on_investment_pct DESC NULLS LAST, campaign_id LIMIT 5"""

CHANNEL_PERFORMANCE = _with(STAGED, CUSTOMER_TOTALS, CUSTOMER_MART, CAMPAIGN_MART) + f"""
SELECT channel, CAST(count(*) AS BIGINT) AS campaign_count,
       CAST(sum(campaign_budget) AS DECIMAL(18,2)) AS total_budget,
       CAST(sum(customers_acquired) AS BIGINT) AS customers_acquired,
       CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue,
       CAST({_div('sum(return_on_investment_pct)', 'count(return_on_investment_pct)', 2)}
            AS DECIMAL(18,2)) AS avg_roi_pct
FROM campaign_mart GROUP BY channel"""

RFM_SEGMENT_SUMMARY = _with(STAGED, CUSTOMER_TOTALS, CUSTOMER_MART) + f"""
SELECT rfm_segment, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(lifetime_value) AS DECIMAL(18,2)) AS total_lifetime_value,
       CAST({_div('sum(rfm_score)', 'count(*)', 6)} AS DECIMAL(18,6)) AS avg_rfm_score,
       CAST({_div('sum(days_since_last_order)', 'count(days_since_last_order)', 6)}
            AS DECIMAL(18,6)) AS avg_days_since_last_order
FROM (SELECT *, {SEGMENT_RULE} AS rfm_segment FROM customer_mart) GROUP BY rfm_segment"""

CATEGORY_MONTHLY_REVENUE = _with(FACT_ITEMS) + f"""
SELECT p.category, CAST(date_trunc('month', f.order_date) AS DATE) AS month_start_date,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.line_total) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(f.line_profit) AS DECIMAL(18,2)) AS profit
FROM fact_i f
JOIN (SELECT DISTINCT order_id, order_status FROM shop_orders) o ON o.order_id = f.order_id
JOIN shop_products p ON md5(CAST(p.product_id AS VARCHAR)) = f.product_key
WHERE o.{COUNTED.replace(' AND ', ' AND o.')}
GROUP BY 1, 2"""

DAY_OF_WEEK_SEASONALITY = _with(STAGED, DAILY) + f"""
, per AS (
  SELECT isodow(date_key) AS day_of_week, min(day_of_week_name) AS day_of_week_name,
         count(*) AS days, sum(total_revenue) AS rev
  FROM daily GROUP BY 1),
tot AS (SELECT sum(rev) AS all_rev, sum(days) AS all_days FROM per)
SELECT CAST(day_of_week AS INTEGER) AS day_of_week, day_of_week_name,
       CAST(days AS BIGINT) AS days,
       CAST({_div('rev', 'days', 6)} AS DECIMAL(18,6)) AS avg_daily_revenue,
       CAST({_div('rev * all_days', 'days * all_rev', 4)} AS DECIMAL(18,4)) AS seasonality_index
FROM per, tot"""

ACQUIRED_CUSTOMER_PROFILE = (_with(STAGED, CUSTOMER_TOTALS, CUSTOMER_MART, FACT_ORDERS,
                                   FIRST_TOUCH) + f"""
SELECT t.campaign_id, {SEGMENT_RULE.replace('rfm_score', 'm.rfm_score')
                       .replace('days_since_last_order', 'm.days_since_last_order')
                       .replace('total_orders', 'm.total_orders')} AS rfm_segment,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(m.lifetime_value) AS DECIMAL(18,2)) AS total_lifetime_value
FROM touches t JOIN customer_mart m ON m.customer_id = t.customer_id
GROUP BY 1, 2""")

CHECK_NOT_NULL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({k} AS BIGINT) AS row_key, "
    f"CAST(count(*) AS BIGINT) AS n_rows FROM {t} WHERE {c} IS NULL GROUP BY {k}"
    for t, k, cols in [
        ("shop_customers", "customer_id",
         ["customer_id", "email", "name", "signup_date", "country", "updated_at"]),
        ("shop_orders", "order_id",
         ["order_id", "customer_id", "order_date", "order_status", "order_total", "created_at",
          "updated_at"]),
        ("order_items", "order_item_id",
         ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount",
          "line_total"]),
        ("shop_products", "product_id",
         ["product_id", "product_name", "sku", "category", "unit_cost", "list_price",
          "is_active", "updated_at"])]
    for c in cols)

CHECK_UNIQUE = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"CAST(count(*) AS BIGINT) AS n_rows FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} "
    f"HAVING count(*) > 1"
    for t, c in [("shop_customers", "customer_id"), ("shop_orders", "order_id"),
                 ("order_items", "order_item_id"), ("shop_products", "product_id"),
                 ("shop_products", "sku")])

CHECK_ACCEPTED_VALUES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"CAST(count(*) AS BIGINT) AS n_rows FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({v}) "
    f"GROUP BY {c}"
    for t, c, v in [
        ("shop_customers", "segment", "'new', 'active', 'at-risk', 'dormant', 'vip'"),
        ("shop_orders", "order_status",
         "'pending', 'processing', 'shipped', 'delivered', 'cancelled', 'returned'"),
        ("campaign_metadata", "channel",
         "'email', 'social', 'search', 'display', 'affiliate', 'direct'")])

CHECK_RELATIONSHIPS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS BIGINT) AS value, "
    f"CAST(count(*) AS BIGINT) AS n_rows FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) "
    f"GROUP BY {c}"
    for t, c, p, pc in [("shop_orders", "customer_id", "shop_customers", "customer_id"),
                        ("order_items", "order_id", "shop_orders", "order_id"),
                        ("order_items", "product_id", "shop_products", "product_id")])

CHECK_EXPRESSION = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{rule}' AS rule, CAST({k} AS BIGINT) AS row_key, "
    f"CAST(count(*) AS BIGINT) AS n_rows FROM {t} WHERE NOT ({rule}) GROUP BY {k}"
    for t, k, rule in [
        ("shop_orders", "order_id", "order_total >= 0"),
        ("shop_products", "product_id", "unit_cost >= 0"),
        ("shop_products", "product_id", "list_price >= unit_cost"),
        ("order_items", "order_item_id", "quantity > 0"),
        ("order_items", "order_item_id", "unit_price >= 0"),
        ("order_items", "order_item_id", "discount >= 0"),
        ("order_items", "order_item_id", "line_total >= 0")])

CHECK_ORDER_TOTALS = """
WITH o AS (SELECT DISTINCT order_id, order_total FROM shop_orders),
l AS (SELECT order_id, sum(line_total) AS s FROM (SELECT DISTINCT * FROM order_items)
      GROUP BY order_id)
SELECT o.order_id, o.order_total, CAST(COALESCE(l.s, 0) AS DECIMAL(18,2)) AS line_items_total,
       CAST(o.order_total - COALESCE(l.s, 0) AS DECIMAL(18,2)) AS difference
FROM o LEFT JOIN l ON l.order_id = o.order_id
WHERE abs(o.order_total - COALESCE(l.s, 0)) > 0.01"""

CHECK_CUSTOMER_LTV = _with(STAGED, CUSTOMER_TOTALS, CUSTOMER_MART) + """
, ord AS (SELECT customer_id, sum(order_total) AS v FROM counted GROUP BY customer_id)
SELECT COALESCE(m.customer_id, o.customer_id) AS customer_id,
       CAST(COALESCE(m.lifetime_value, 0) AS DECIMAL(18,2)) AS mart_lifetime_value,
       CAST(COALESCE(o.v, 0) AS DECIMAL(18,2)) AS orders_lifetime_value,
       CAST(COALESCE(m.lifetime_value, 0) - COALESCE(o.v, 0) AS DECIMAL(18,2)) AS difference
FROM customer_mart m FULL OUTER JOIN ord o ON o.customer_id = m.customer_id
WHERE abs(COALESCE(m.lifetime_value, 0) - COALESCE(o.v, 0)) > 0.01"""

CHECK_NO_NEGATIVE_REVENUE = (_with(STAGED, CUSTOMER_TOTALS, CUSTOMER_MART, PRODUCT_MART, DAILY,
                                   WEEKLY, MONTHLY, CAMPAIGN_MART) + " UNION ALL ".join(
    f"SELECT '{m}' AS model_name, CAST({k} AS VARCHAR) AS record_id, '{f}' AS field_name, "
    f"CAST({f} AS DECIMAL(18,6)) AS field_value FROM {src} WHERE {f} < 0"
    for m, src, k, f in [
        ("customer_analytics", "customer_mart", "customer_id", "lifetime_value"),
        ("customer_analytics", "customer_mart", "customer_id", "average_order_value"),
        ("product_performance", "product_mart", "product_id", "total_revenue"),
        ("orders_daily", "daily", "date_key", "total_revenue"),
        ("orders_weekly", "weekly", "week_start_date", "total_revenue"),
        ("orders_monthly", "monthly", "month_start_date", "total_revenue"),
        ("marketing_attribution", "campaign_mart", "campaign_id", "total_revenue")]))

CHECK_NO_FUTURE_ORDERS = """
SELECT DISTINCT order_id, customer_id, order_date,
       CAST(date_diff('day', DATE '2025-01-01', order_date) AS INTEGER) AS days_in_future
FROM shop_orders WHERE order_date > DATE '2025-01-01'"""

CHECK_CAMPAIGN_DATES = """
SELECT campaign_id, campaign_name, start_date, end_date,
       CAST(date_diff('day', start_date, end_date) AS INTEGER) AS campaign_duration_days
FROM campaign_metadata WHERE end_date < start_date"""

CHECK_DAILY_TOTALS = _with(STAGED, DAILY, FACT_ORDERS) + f"""
, f AS (SELECT order_date AS date_key, sum(order_total) AS v FROM fact_o WHERE {COUNTED}
        GROUP BY 1)
SELECT COALESCE(d.date_key, f.date_key) AS date_key,
       CAST(COALESCE(d.total_revenue, 0) AS DECIMAL(18,2)) AS daily_revenue,
       CAST(COALESCE(f.v, 0) AS DECIMAL(18,2)) AS fact_revenue,
       CAST(COALESCE(d.total_revenue, 0) - COALESCE(f.v, 0) AS DECIMAL(18,2)) AS difference
FROM daily d FULL OUTER JOIN f ON f.date_key = d.date_key
WHERE COALESCE(d.total_revenue, 0) <> COALESCE(f.v, 0)"""

CHECK_YTD_MONOTONIC = _with(STAGED, DAILY) + """
SELECT date_key, cumulative_revenue_ytd, previous_cumulative FROM (
  SELECT date_key, cumulative_revenue_ytd,
         lag(cumulative_revenue_ytd) OVER (PARTITION BY year ORDER BY date_key)
           AS previous_cumulative
  FROM daily)
WHERE cumulative_revenue_ytd < previous_cumulative"""

CHECK_BUSINESS_RULES = (_with(STAGED, CUSTOMER_TOTALS, CUSTOMER_MART, PRODUCT_MART,
                              CAMPAIGN_MART) + """
, r AS (
  SELECT 'line_total = quantity x unit_price - discount' AS rule, CAST(count(*) AS BIGINT) AS n
  FROM items_d WHERE line_total <> quantity * unit_price - discount
  UNION ALL
  SELECT 'discount <= quantity x unit_price', count(*) FROM items_d
  WHERE discount > quantity * unit_price
  UNION ALL
  SELECT 'total_profit <= total_revenue', count(*) FROM product_mart
  WHERE total_profit > total_revenue
  UNION ALL
  SELECT 'total_orders >= customers_acquired', count(*) FROM campaign_mart
  WHERE total_orders < customers_acquired
  UNION ALL
  SELECT 'category_rank unique within category', count(*) FROM (
    SELECT category, category_rank FROM product_mart GROUP BY 1, 2 HAVING count(*) > 1))
SELECT rule, CAST(n AS BIGINT) AS failures,
       CASE WHEN n = 0 THEN 'pass'
            WHEN rule = 'category_rank unique within category' THEN 'warn'
            ELSE 'error' END AS status
FROM r""")

SOURCE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ["shop_customers", "customer_updates", "shop_products", "product_updates",
              "shop_orders", "order_items"])

SOURCE_FRESHNESS = """
WITH m AS (
  SELECT 'shop_customers' AS table_name, max(updated_at) AS max_loaded_at FROM shop_customers
  UNION ALL SELECT 'shop_orders', max(updated_at) FROM shop_orders
  UNION ALL SELECT 'shop_products', max(updated_at) FROM shop_products)
SELECT table_name, max_loaded_at,
       CAST(epoch_us(TIMESTAMP '2025-01-01 00:00:00' - max_loaded_at) / 3600000000.0 AS DOUBLE)
         AS age_hours,
       CASE WHEN max_loaded_at IS NULL
              OR epoch_us(TIMESTAMP '2025-01-01 00:00:00' - max_loaded_at) > 48 * 3600000000
            THEN 'error'
            WHEN epoch_us(TIMESTAMP '2025-01-01 00:00:00' - max_loaded_at) > 24 * 3600000000
            THEN 'warn' ELSE 'pass' END AS status
FROM m"""


def _history_sql(base: str, changes: str, key: str, cols: list[str], out_cols: str) -> str:
    col_list = ", ".join(cols)
    return f"""
WITH base AS (SELECT DISTINCT {col_list} FROM {base}),
ch AS (SELECT DISTINCT {col_list} FROM {changes}),
first_open AS (SELECT {key}, max(updated_at) AS open_from FROM base GROUP BY {key}),
versions AS (
  SELECT * FROM base
  UNION ALL
  SELECT ch.* FROM ch LEFT JOIN first_open f ON f.{key} = ch.{key}
  WHERE f.open_from IS NULL OR ch.updated_at > f.open_from),
h AS (
  SELECT *, updated_at AS valid_from,
         lead(updated_at) OVER (PARTITION BY {key} ORDER BY updated_at) AS valid_to
  FROM versions)
SELECT {out_cols} FROM h"""


_CUSTOMER_COLS = ["customer_id", "email", "name", "signup_date", "segment", "state", "country",
                  "updated_at"]
_PRODUCT_COLS = ["product_id", "product_name", "sku", "category", "subcategory", "unit_cost",
                 "list_price", "is_active", "updated_at"]

CUSTOMER_SNAPSHOT = _history_sql(
    "shop_customers", "customer_updates", "customer_id", _CUSTOMER_COLS,
    "customer_id, email, name AS customer_name, signup_date, segment AS customer_segment, "
    "state, country, updated_at, valid_from, valid_to")

PRODUCT_SNAPSHOT = _history_sql(
    "shop_products", "product_updates", "product_id", _PRODUCT_COLS,
    ", ".join(_PRODUCT_COLS) + ", valid_from, valid_to")

CUSTOMER_SEGMENT_AT_ORDER = f"""
WITH versions AS ({CUSTOMER_SNAPSHOT.strip()}),
o AS (SELECT DISTINCT order_id, customer_id, order_date, order_status FROM shop_orders)
SELECT o.order_id, o.customer_id, o.order_date, o.order_status,
       v.customer_segment AS segment_at_order, v.valid_from AS version_valid_from
FROM o JOIN versions v ON v.customer_id = o.customer_id
  AND v.valid_from <= CAST(o.order_date AS TIMESTAMP)
  AND (v.valid_to IS NULL OR CAST(o.order_date AS TIMESTAMP) < v.valid_to)"""

SEGMENT_REVENUE_AT_ORDER = f"""
WITH versions AS ({CUSTOMER_SNAPSHOT.strip()}),
{STAGED}
SELECT v.customer_segment AS segment_at_order, CAST(year(s.order_date) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(s.order_total) AS DECIMAL(18,2)) AS revenue
FROM counted s JOIN versions v ON v.customer_id = s.customer_id
  AND v.valid_from <= CAST(s.order_date AS TIMESTAMP)
  AND (v.valid_to IS NULL OR CAST(s.order_date AS TIMESTAMP) < v.valid_to)
GROUP BY 1, 2"""

PRODUCT_COST_AT_SALE = f"""
WITH versions AS ({PRODUCT_SNAPSHOT.strip()}),
i AS (SELECT DISTINCT * FROM order_items),
o AS (SELECT DISTINCT order_id, order_date FROM shop_orders)
SELECT i.order_item_id, i.order_id, i.product_id, o.order_date, i.quantity, i.line_total,
       v.unit_cost AS unit_cost_at_sale,
       CAST(i.line_total - i.quantity * v.unit_cost AS DECIMAL(18,2)) AS line_profit_at_sale
FROM i JOIN o ON o.order_id = i.order_id
LEFT JOIN versions v ON v.product_id = i.product_id
  AND v.valid_from <= CAST(o.order_date AS TIMESTAMP)
  AND (v.valid_to IS NULL OR CAST(o.order_date AS TIMESTAMP) < v.valid_to)"""

INCREMENTAL_FACT = _with(FACT_ITEMS) + """
, ids AS (SELECT DISTINCT order_item_id FROM order_items),
s AS (SELECT order_item_id AS s FROM ids ORDER BY order_item_id
      LIMIT 1 OFFSET (SELECT CAST(ceil(count(*) / 2.0) AS BIGINT) - 1 FROM ids)),
run1 AS (SELECT * FROM fact_i WHERE order_item_id <= (SELECT s FROM s)),
added AS (SELECT * FROM fact_i WHERE order_id > (SELECT max(order_id) FROM run1)),
run2 AS (SELECT * FROM run1 WHERE order_item_id NOT IN (SELECT order_item_id FROM added)
         UNION ALL SELECT * FROM added)"""

FACT_ORDER_ITEMS_INCREMENTAL = INCREMENTAL_FACT + "SELECT * FROM run2"

CHECK_INCREMENTAL_PARITY = INCREMENTAL_FACT + """
SELECT 'missing' AS side, * FROM (SELECT * FROM fact_i EXCEPT ALL SELECT * FROM run2)
UNION ALL
SELECT 'extra' AS side, * FROM (SELECT * FROM run2 EXCEPT ALL SELECT * FROM fact_i)"""

PRODUCT_CATEGORY_COVERAGE = _with(STAGED, PRODUCT_MART) + """
SELECT m.category, c.category_id IS NOT NULL AS in_lookup, c.category_id,
       CAST(count(*) AS BIGINT) AS products, CAST(count(*) FILTER (WHERE m.is_active) AS BIGINT)
         AS active_products,
       CAST(sum(m.total_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM product_mart m LEFT JOIN product_categories c ON c.category_name = m.category
GROUP BY m.category, c.category_id"""

CUSTOMER_SIGNUP_COHORTS = _with(STAGED) + f"""
, cells AS (
  SELECT CAST(date_trunc('month', c.signup_date) AS DATE) AS cohort_month,
         CAST(date_diff('month', date_trunc('month', c.signup_date),
                        date_trunc('month', o.order_date)) AS INTEGER) AS months_since_signup,
         count(DISTINCT o.customer_id) AS active_customers,
         CAST(sum(o.order_total) AS DECIMAL(18,2)) AS revenue
  FROM counted o JOIN shop_customers c ON c.customer_id = o.customer_id
  WHERE date_trunc('month', o.order_date) >= date_trunc('month', c.signup_date)
  GROUP BY 1, 2),
sizes AS (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month,
                 count(*) AS cohort_size FROM shop_customers GROUP BY 1)
SELECT x.cohort_month, x.months_since_signup, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(x.active_customers AS BIGINT) AS active_customers, x.revenue,
       CAST(sum(x.revenue) OVER (PARTITION BY x.cohort_month ORDER BY x.months_since_signup
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2))
         AS cumulative_revenue,
       CAST({_div('100 * x.active_customers', 's.cohort_size', 2)} AS DECIMAL(18,2))
         AS retention_pct
FROM cells x JOIN sizes s ON s.cohort_month = x.cohort_month"""

REPEAT_PURCHASE_RATE = _with(STAGED) + f"""
, firsts AS (SELECT customer_id, min(order_date) AS first_date FROM counted GROUP BY 1),
per AS (
  SELECT f.customer_id, f.first_date,
         count(*) FILTER (WHERE o.order_date <= f.first_date + INTERVAL 90 DAY) AS n
  FROM firsts f JOIN counted o ON o.customer_id = f.customer_id GROUP BY 1, 2)
SELECT CAST(date_trunc('month', first_date) AS DATE) AS first_order_month,
       CAST(count(*) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
       CAST({_div('100 * count(*) FILTER (WHERE n >= 2)', 'count(*)', 2)} AS DECIMAL(18,2))
         AS repeat_rate_pct,
       last_day(date_trunc('month', first_date)) + 90 < DATE '2025-01-01' AS is_complete
FROM per GROUP BY date_trunc('month', first_date)"""

BASKET_AFFINITY = _with(STAGED) + """
, held AS (
  SELECT DISTINCT c.order_id, p.category
  FROM counted c JOIN order_items i ON i.order_id = c.order_id
  JOIN shop_products p ON p.product_id = i.product_id),
single AS (SELECT category, count(*) AS n FROM held GROUP BY 1)
SELECT a.category AS category_a, b.category AS category_b,
       any_value(sa.n) AS orders_a, any_value(sb.n) AS orders_b, count(*) AS orders_both,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM held)
         / (any_value(sa.n)::DOUBLE * any_value(sb.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.category < b.category
JOIN single sa ON sa.category = a.category JOIN single sb ON sb.category = b.category
GROUP BY 1, 2"""

CAMPAIGN_TOUCH_OVERLAP = _with(STAGED, FACT_ORDERS, FIRST_TOUCH) + """
, last_ranked AS (
  SELECT customer_id, campaign_id,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY order_date DESC, campaign_id ASC) AS rn
  FROM fact_o WHERE campaign_id IS NOT NULL),
rev AS (SELECT customer_id, sum(order_total) AS r FROM fact_o GROUP BY 1)
SELECT f.campaign_id AS first_touch_campaign_id, l.campaign_id AS last_touch_campaign_id,
       CAST(count(*) AS BIGINT) AS customers, CAST(sum(rev.r) AS DECIMAL(18,2)) AS revenue
FROM touches f JOIN last_ranked l ON l.customer_id = f.customer_id AND l.rn = 1
JOIN rev ON rev.customer_id = f.customer_id
GROUP BY 1, 2"""

PRICE_VERSION_SALES = f"""
WITH versions AS ({PRODUCT_SNAPSHOT.strip()}),
i AS (SELECT DISTINCT * FROM order_items),
o AS (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE {COUNTED}),
s AS (
  SELECT v.product_id, v.valid_from, count(*) AS lines, sum(i.quantity) AS units,
         sum(i.line_total) AS revenue
  FROM i JOIN o ON o.order_id = i.order_id
  JOIN versions v ON v.product_id = i.product_id
   AND v.valid_from <= CAST(o.order_date AS TIMESTAMP)
   AND (v.valid_to IS NULL OR CAST(o.order_date AS TIMESTAMP) < v.valid_to)
  GROUP BY 1, 2)
SELECT v.product_id, v.valid_from, v.valid_to, v.list_price, v.unit_cost,
       CAST(COALESCE(s.lines, 0) AS BIGINT) AS lines, CAST(COALESCE(s.units, 0) AS BIGINT) AS units,
       CAST(COALESCE(s.revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM versions v LEFT JOIN s ON s.product_id = v.product_id AND s.valid_from = v.valid_from"""

def _dq_rows() -> list[str]:
    out = []
    not_null = {
        "shop_customers": ["customer_id", "email", "name", "signup_date", "country", "updated_at"],
        "shop_orders": ["order_id", "customer_id", "order_date", "order_status", "order_total",
                        "created_at", "updated_at"],
        "order_items": ["order_item_id", "order_id", "product_id", "quantity", "unit_price",
                        "discount", "line_total"],
        "shop_products": ["product_id", "product_name", "sku", "category", "unit_cost",
                          "list_price", "is_active", "updated_at"]}
    for t, cols in not_null.items():
        for c in cols:
            out.append(f"SELECT '{t}', '{c}', 'not_null', count(*) FILTER (WHERE {c} IS NULL), "
                       f"false FROM {t}")
    for t, c in [("shop_customers", "customer_id"), ("shop_orders", "order_id"),
                 ("order_items", "order_item_id"), ("shop_products", "product_id"),
                 ("shop_products", "sku")]:
        out.append(f"SELECT '{t}', '{c}', 'unique', (SELECT count(*) FROM (SELECT {c} FROM {t} "
                   f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)), false")
    for t, c, v in [("shop_customers", "segment", "'new', 'active', 'at-risk', 'dormant', 'vip'"),
                    ("shop_orders", "order_status", "'pending', 'processing', 'shipped', "
                     "'delivered', 'cancelled', 'returned'")]:
        out.append(f"SELECT '{t}', '{c}', 'accepted_values', count(DISTINCT {c}) FILTER "
                   f"(WHERE {c} NOT IN ({v})), false FROM {t}")
    for t, c, p, pc in [("shop_orders", "customer_id", "shop_customers", "customer_id"),
                        ("order_items", "order_id", "shop_orders", "order_id"),
                        ("order_items", "product_id", "shop_products", "product_id")]:
        out.append(f"SELECT '{t}', '{c}', 'relationships', count(*) FILTER (WHERE {c} IS NOT NULL "
                   f"AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)), false FROM {t}")
    for t, c, rule, warn in [("shop_orders", "order_total", "order_total >= 0", "false"),
                             ("shop_products", "unit_cost", "unit_cost >= 0", "false"),
                             ("shop_products", "list_price", "list_price >= unit_cost", "true"),
                             ("order_items", "quantity", "quantity > 0", "false"),
                             ("order_items", "unit_price", "unit_price >= 0", "false"),
                             ("order_items", "discount", "discount >= 0", "false"),
                             ("order_items", "line_total", "line_total >= 0", "false")]:
        out.append(f"SELECT '{t}', '{c}', 'expression', count(*) FILTER (WHERE NOT ({rule})), "
                   f"{warn} FROM {t}")
    return out


DATA_QUALITY_REPORT = (
    "SELECT table_name, column_name, test_name, CAST(n AS BIGINT) AS failures, "
    "CASE WHEN n = 0 THEN 'pass' WHEN warn THEN 'warn' ELSE 'error' END AS status FROM ("
    + " UNION ALL ".join(_dq_rows())
    + ") AS r(table_name, column_name, test_name, n, warn)")

CUSTOMER_REACTIVATIONS = _with(STAGED) + """
, days AS (SELECT customer_id, order_date, sum(order_total) AS rev FROM counted GROUP BY 1, 2),
gaps AS (
  SELECT customer_id, order_date, rev,
         lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS prev_day
  FROM days)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS return_month,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS returning_customers,
       CAST(count(*) AS BIGINT) AS returns, CAST(sum(rev) AS DECIMAL(18,2)) AS returning_revenue
FROM gaps WHERE date_diff('day', prev_day, order_date) > 180
GROUP BY 1"""

# Job name -> reference SQL.
ORDER_STATUS_DURATIONS = """
WITH h AS (SELECT DISTINCT * FROM order_status_history),
n AS (SELECT *, row_number() OVER w AS i, lag(order_status) OVER w AS before FROM h
      WINDOW w AS (PARTITION BY order_id ORDER BY changed_at)),
s AS (SELECT *, epoch_us(lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at))
             - epoch_us(changed_at) AS us
      FROM n WHERE i = 1 OR order_status IS DISTINCT FROM before)
SELECT order_status, count(us) AS finished_stays, count(*) - count(us) AS open_stays,
       avg(us) / 3.6e9 AS average_hours, max(us) / 3.6e9 AS longest_hours
FROM s GROUP BY order_status"""

FULFILMENT_CYCLE_TIMES = """
WITH o AS (SELECT DISTINCT order_id, created_at FROM shop_orders),
e AS (SELECT o.order_id, created_at,
        (SELECT min(changed_at) FROM order_status_history h
         WHERE h.order_id = o.order_id AND order_status = 'shipped') AS shipped,
        (SELECT min(changed_at) FROM order_status_history h
         WHERE h.order_id = o.order_id AND order_status = 'delivered') AS delivered FROM o),
t AS (SELECT order_id, CASE WHEN shipped >= created_at THEN epoch_us(shipped) - epoch_us(created_at) END AS s,
        CASE WHEN delivered >= shipped THEN epoch_us(delivered) - epoch_us(shipped) END AS d FROM e),
c AS (SELECT DISTINCT order_id, category FROM order_items JOIN shop_products USING (product_id))
SELECT category, count(s) AS orders_shipped, avg(s) / 3.6e9 AS average_hours_to_ship,
       count(d) AS orders_delivered, avg(d) / 3.6e9 AS average_hours_to_deliver
FROM t JOIN c USING (order_id) GROUP BY category HAVING count(s) + count(d) > 0"""

PRODUCT_RETURNS = f"""
WITH l AS (SELECT i.*, order_status FROM (SELECT DISTINCT * FROM order_items) i
           JOIN (SELECT DISTINCT order_id, order_status FROM shop_orders
                 WHERE order_status IN ('returned', 'delivered')) USING (order_id)),
p AS (SELECT product_id, category,
        coalesce((SELECT sum(quantity) FROM l WHERE l.product_id = s.product_id), 0) AS u,
        coalesce((SELECT sum(quantity) FROM l WHERE l.product_id = s.product_id
                  AND order_status = 'returned'), 0) AS r,
        coalesce((SELECT sum(line_total) FROM l WHERE l.product_id = s.product_id
                  AND order_status = 'returned'), 0) AS v FROM shop_products s),
c AS (SELECT category, sum(u) AS cu, sum(r) AS cr FROM p GROUP BY category)
SELECT product_id, p.category, CAST(u AS BIGINT) AS units_received, CAST(r AS BIGINT) AS units_returned,
       CAST(v AS DECIMAL(18,2)) AS revenue_returned,
       CAST({_div('100 * r', 'u', 2)} AS DECIMAL(18,2)) AS return_rate_pct,
       CAST({_div('100 * cr', 'cu', 2)} AS DECIMAL(18,2)) AS category_return_rate_pct
FROM p JOIN c ON p.category IS NOT DISTINCT FROM c.category"""

REFERENCE_SQL = {
    "stage_customers": STAGE_CUSTOMERS,
    "stage_products": STAGE_PRODUCTS,
    "stage_orders": STAGE_ORDERS,
    "stage_order_items": STAGE_ORDER_ITEMS,
    "customer_order_totals": CUSTOMER_ORDER_TOTALS,
    "product_sales_totals": PRODUCT_SALES_TOTALS,
    "daily_order_totals": DAILY_ORDER_TOTALS,
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "fact_orders": FACT_ORDERS_TABLE,
    "fact_order_items": FACT_ORDER_ITEMS,
    "rfm_scores": RFM_SCORES,
    "customer_analytics": CUSTOMER_ANALYTICS,
    "product_performance": PRODUCT_PERFORMANCE,
    "orders_daily": ORDERS_DAILY,
    "orders_weekly": ORDERS_WEEKLY,
    "orders_monthly": ORDERS_MONTHLY,
    "first_touch": FIRST_TOUCH_TABLE,
    "last_touch": LAST_TOUCH_TABLE,
    "marketing_attribution": MARKETING_ATTRIBUTION,
    "top_customers_by_ltv": TOP_CUSTOMERS_BY_LTV,
    "product_sales_trends": PRODUCT_SALES_TRENDS,
    "campaign_roi_analysis": CAMPAIGN_ROI_ANALYSIS,
    "customer_order_span": CUSTOMER_ORDER_SPAN,
    "revenue_with_tax": REVENUE_WITH_TAX,
    "rfm_segments": RFM_SEGMENTS,
    "at_risk_customers": AT_RISK_CUSTOMERS,
    "customer_month_pivot": CUSTOMER_MONTH_PIVOT,
    "top_active_products": TOP_ACTIVE_PRODUCTS,
    "category_products": CATEGORY_PRODUCTS,
    "low_volume_products": LOW_VOLUME_PRODUCTS,
    "recent_daily_trend": RECENT_DAILY_TREND,
    "monthly_trend_from_year": MONTHLY_TREND_FROM_YEAR,
    "monthly_yoy_summary": MONTHLY_YOY_SUMMARY,
    "weekly_period_metrics": WEEKLY_PERIOD_METRICS,
    "monthly_period_metrics": MONTHLY_PERIOD_METRICS,
    "top_campaigns": TOP_CAMPAIGNS,
    "channel_performance": CHANNEL_PERFORMANCE,
    "rfm_segment_summary": RFM_SEGMENT_SUMMARY,
    "category_monthly_revenue": CATEGORY_MONTHLY_REVENUE,
    "day_of_week_seasonality": DAY_OF_WEEK_SEASONALITY,
    "product_category_coverage": PRODUCT_CATEGORY_COVERAGE,
    "customer_signup_cohorts": CUSTOMER_SIGNUP_COHORTS,
    "repeat_purchase_rate": REPEAT_PURCHASE_RATE,
    "basket_affinity": BASKET_AFFINITY,
    "campaign_touch_overlap": CAMPAIGN_TOUCH_OVERLAP,
    "price_version_sales": PRICE_VERSION_SALES,
    "customer_reactivations": CUSTOMER_REACTIVATIONS,
    "acquired_customer_profile": ACQUIRED_CUSTOMER_PROFILE,
    "check_not_null": CHECK_NOT_NULL,
    "check_unique": CHECK_UNIQUE,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "check_relationships": CHECK_RELATIONSHIPS,
    "check_expression": CHECK_EXPRESSION,
    "check_order_totals": CHECK_ORDER_TOTALS,
    "check_customer_ltv": CHECK_CUSTOMER_LTV,
    "check_no_negative_revenue": CHECK_NO_NEGATIVE_REVENUE,
    "check_no_future_orders": CHECK_NO_FUTURE_ORDERS,
    "check_campaign_dates": CHECK_CAMPAIGN_DATES,
    "check_daily_totals": CHECK_DAILY_TOTALS,
    "check_ytd_monotonic": CHECK_YTD_MONOTONIC,
    "check_business_rules": CHECK_BUSINESS_RULES,
    "data_quality_report": DATA_QUALITY_REPORT,
    "order_status_durations": ORDER_STATUS_DURATIONS,
    "fulfilment_cycle_times": FULFILMENT_CYCLE_TIMES,
    "product_returns": PRODUCT_RETURNS,
    "source_row_counts": SOURCE_ROW_COUNTS,
    "source_freshness": SOURCE_FRESHNESS,
    "customer_snapshot": CUSTOMER_SNAPSHOT,
    "product_snapshot": PRODUCT_SNAPSHOT,
    "customer_segment_at_order": CUSTOMER_SEGMENT_AT_ORDER,
    "segment_revenue_at_order": SEGMENT_REVENUE_AT_ORDER,
    "product_cost_at_sale": PRODUCT_COST_AT_SALE,
    "fact_order_items_incremental": FACT_ORDER_ITEMS_INCREMENTAL,
}

INVENTORY_TURNOVER = """
WITH counted AS (
  SELECT DISTINCT order_id, year(order_date) AS year FROM shop_orders
  WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'returned')),
sold AS (
  SELECT product_id, year, sum(quantity) AS sold
  FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items) JOIN counted USING (order_id)
  GROUP BY ALL),
levels AS (
  SELECT product_id, year(count_date) AS year, sum(units_on_hand) AS units, count(*) AS n
  FROM (SELECT DISTINCT * FROM stock_counts) WHERE units_on_hand IS NOT NULL GROUP BY ALL),
per AS (
  SELECT l.product_id, l.year, p.category, p.unit_cost, coalesce(s.sold, 0)::BIGINT AS units_sold, units, n,
    CASE WHEN units > 0 THEN round(coalesce(s.sold, 0) * n::DOUBLE / units, 4)::DECIMAL(18,4) END AS turnover
  FROM levels l JOIN shop_products p USING (product_id) LEFT JOIN sold s USING (product_id, year)),
cats AS (
  SELECT year, category, sum(units_sold * unit_cost::DOUBLE) AS cost, sum(units::DOUBLE / n * unit_cost::DOUBLE) AS held
  FROM per GROUP BY ALL)
SELECT product_id, year::INT AS year, category, units_sold, round(units::DOUBLE / n, 6)::DECIMAL(18,6) AS average_stock,
  turnover, CASE WHEN held > 0 THEN cost / held END AS category_turnover,
  CASE WHEN turnover IS NOT NULL THEN dense_rank() OVER (
    PARTITION BY year, category ORDER BY turnover NULLS LAST) END::INT AS slow_rank
FROM per JOIN cats USING (year, category)"""

MONTHLY_REVENUE_RESTATEMENT = """
WITH counted AS (
  SELECT DISTINCT order_id, order_date, created_at,
    date_trunc('month', order_date) + INTERVAL 1 MONTH + INTERVAL 1 DAY AS closes
  FROM shop_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'returned')),
lines AS (
  SELECT c.*, i.line_total, coalesce(created_at < closes AND loaded_at < closes, false) AS known
  FROM (SELECT DISTINCT order_item_id, order_id, line_total FROM order_items) i
  JOIN counted c USING (order_id) LEFT JOIN order_item_loads USING (order_item_id)),
months AS (
  SELECT date_trunc('month', order_date)::DATE AS month_start_date,
    coalesce(sum(line_total) FILTER (known), 0)::DECIMAL(18,2) AS revenue_at_close,
    count(DISTINCT order_id) FILTER (NOT known) AS late_orders, count(*) FILTER (NOT known) AS late_lines,
    coalesce(sum(line_total) FILTER (NOT known), 0)::DECIMAL(18,2) AS late_revenue
  FROM lines GROUP BY 1)
SELECT *, (revenue_at_close + late_revenue)::DECIMAL(18,2) AS restated_revenue,
  CASE WHEN revenue_at_close > 0 THEN round(100 * late_revenue::DOUBLE / revenue_at_close::DOUBLE, 2)::DECIMAL(18,2)
  END AS restatement_pct
FROM months"""

REFERENCE_SQL |= {"inventory_turnover": INVENTORY_TURNOVER,
                  "monthly_revenue_restatement": MONTHLY_REVENUE_RESTATEMENT}

MULTI_TOUCH_ATTRIBUTION = """
WITH facts AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.campaign_id, coalesce(l.total, o.order_total) AS value
  FROM (SELECT DISTINCT order_id, customer_id, order_date, campaign_id, order_total FROM shop_orders) o
  LEFT JOIN (SELECT order_id, sum(line_total) AS total
             FROM (SELECT DISTINCT order_item_id, order_id, line_total FROM order_items) GROUP BY 1) l USING (order_id)
  WHERE customer_id IN (SELECT customer_id FROM shop_customers)
    AND order_date >= DATE '2022-01-01' AND order_date < DATE '2025-01-01'),
pairs AS (
  SELECT f.order_id, f.value, t.campaign_id, count(t.order_id) OVER (PARTITION BY f.order_id) AS n,
    row_number() OVER (PARTITION BY f.order_id ORDER BY t.order_date, t.campaign_id) AS from_first,
    row_number() OVER (PARTITION BY f.order_id ORDER BY t.order_date DESC, t.campaign_id) AS from_last
  FROM facts f LEFT JOIN (SELECT * FROM facts WHERE campaign_id IS NOT NULL) t
    ON t.customer_id = f.customer_id AND t.order_date <= f.order_date)
SELECT campaign_id, count(DISTINCT order_id) AS orders,
  coalesce(sum(value) FILTER (from_first = 1), 0)::DECIMAL(18,2) AS first_touch_revenue,
  coalesce(sum(value) FILTER (from_last = 1), 0)::DECIMAL(18,2) AS last_touch_revenue,
  sum(value::DOUBLE / greatest(n, 1)) AS shared_revenue
FROM pairs GROUP BY 1"""

SALES_CUBE = """
WITH lines AS (
  SELECT date_trunc('month', o.order_date)::DATE AS month_start_date, p.category, c.segment, m.channel,
    o.order_id, o.customer_id, i.quantity, i.line_total
  FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity, line_total FROM order_items) i
  JOIN (SELECT DISTINCT order_id, customer_id, order_date, campaign_id FROM shop_orders
        WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'returned')) o USING (order_id)
  LEFT JOIN shop_products p USING (product_id) LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
  LEFT JOIN campaign_metadata m ON m.campaign_id = o.campaign_id)
SELECT concat_ws(',', CASE WHEN grouping(month_start_date) = 0 THEN 'month_start_date' END,
    CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(segment) = 0 THEN 'segment' END,
    CASE WHEN grouping(channel) = 0 THEN 'channel' END) AS grouped_by,
  month_start_date, category, segment, channel, count(DISTINCT order_id) AS orders,
  count(DISTINCT customer_id) AS customers, sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(18,2) AS revenue
FROM lines GROUP BY CUBE (month_start_date, category, segment, channel) HAVING count(*) > 0"""

REVENUE_CHANGE_DRIVERS = """
WITH sold AS (
  SELECT category, product_id, year(order_date) AS y, sum(quantity)::BIGINT AS u, sum(line_total) AS r
  FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity, line_total FROM order_items)
  JOIN (SELECT DISTINCT order_id, order_date FROM shop_orders
        WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'returned')) USING (order_id)
  JOIN shop_products USING (product_id) GROUP BY ALL),
years AS (SELECT unnest([2023, 2024]) AS year),
per AS (
  SELECT year, category, product_id, coalesce(sum(u) FILTER (y = year), 0) AS u1,
    coalesce(sum(u) FILTER (y = year - 1), 0) AS u0, coalesce(sum(r) FILTER (y = year), 0) AS r1,
    coalesce(sum(r) FILTER (y = year - 1), 0) AS r0
  FROM sold JOIN years ON y IN (year, year - 1) GROUP BY ALL),
same AS (
  SELECT year, category, sum((sign(((r0) * 100)::HUGEINT * (u1 - u0)::HUGEINT)
      * ((2 * abs(((r0) * 100)::HUGEINT * (u1 - u0)::HUGEINT) + (u0)::HUGEINT) // (2 * (u0)::HUGEINT)))::DECIMAL(18,0) * 0.01) AS quantity,
    ((sign(((sum(r0)) * 100)::HUGEINT * (sum(u1 - u0))::HUGEINT)
      * ((2 * abs(((sum(r0)) * 100)::HUGEINT * (sum(u1 - u0))::HUGEINT) + (sum(u0))::HUGEINT) // (2 * (sum(u0))::HUGEINT)))::DECIMAL(18,0) * 0.01)::DECIMAL(18,2) AS volume, sum(r1 - r0) AS change
  FROM per WHERE u1 > 0 AND u0 > 0 GROUP BY ALL),
totals AS (SELECT year, category, sum(r1) AS r1, sum(r0) AS r0 FROM per GROUP BY ALL)
SELECT year::INT AS year, category, r1::DECIMAL(18,2) AS revenue, r0::DECIMAL(18,2) AS previous_revenue,
  (r1 - r0 - coalesce(change, 0))::DECIMAL(18,2) AS assortment_effect, coalesce(volume, 0)::DECIMAL(18,2) AS volume_effect,
  coalesce(quantity - volume, 0)::DECIMAL(18,2) AS mix_effect, coalesce(change - quantity, 0)::DECIMAL(18,2) AS price_effect
FROM totals LEFT JOIN same USING (year, category)"""

REFERENCE_SQL |= {"multi_touch_attribution": MULTI_TOUCH_ATTRIBUTION, "sales_cube": SALES_CUBE,
                  "revenue_change_drivers": REVENUE_CHANGE_DRIVERS}

QUARANTINE_BAD_ROWS = """
WITH customers AS (
  SELECT 'shop_customers' AS t, customer_id AS id, unnest([
    CASE WHEN email IS NULL THEN 'email.not_null' END,
    CASE WHEN segment NOT IN ('new', 'active', 'at-risk', 'dormant', 'vip') THEN 'segment.accepted_values' END]) AS rule
  FROM shop_customers),
products AS (
  SELECT 'shop_products', product_id, unnest([
    CASE WHEN unit_cost < 0 THEN 'unit_cost.expression' END,
    CASE WHEN sku IN (SELECT sku FROM shop_products GROUP BY 1 HAVING count(DISTINCT product_id) > 1)
      THEN 'sku.unique' END]) AS rule
  FROM shop_products),
orders AS (
  SELECT 'shop_orders', order_id, unnest([
    CASE WHEN order_status IS NULL THEN 'order_status.not_null' END,
    CASE WHEN order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'returned')
      THEN 'order_status.accepted_values' END,
    CASE WHEN order_total < 0 THEN 'order_total.expression' END,
    CASE WHEN customer_id NOT IN (SELECT customer_id FROM shop_customers)
      OR customer_id IN (SELECT id FROM customers WHERE rule IS NOT NULL) THEN 'customer_id.relationships' END]) AS rule
  FROM shop_orders),
items AS (
  SELECT 'order_items', order_item_id, unnest([
    CASE WHEN discount IS NULL THEN 'discount.not_null' END, CASE WHEN discount < 0 THEN 'discount.expression' END,
    CASE WHEN quantity <= 0 THEN 'quantity.expression' END, CASE WHEN unit_price < 0 THEN 'unit_price.expression' END,
    CASE WHEN line_total < 0 THEN 'line_total.expression' END,
    CASE WHEN order_id NOT IN (SELECT order_id FROM shop_orders)
      OR order_id IN (SELECT order_id FROM orders WHERE rule IS NOT NULL) THEN 'order_id.relationships' END,
    CASE WHEN product_id NOT IN (SELECT product_id FROM shop_products)
      OR product_id IN (SELECT product_id FROM products WHERE rule IS NOT NULL) THEN 'product_id.relationships' END]) AS rule
  FROM order_items)
SELECT DISTINCT t AS table_name, id AS row_id, split_part(rule, '.', 1) AS column_name, split_part(rule, '.', 2) AS test_name
FROM (FROM customers UNION ALL FROM products UNION ALL FROM orders UNION ALL FROM items) WHERE rule IS NOT NULL"""

REFERENCE_SQL |= {"quarantine_bad_rows": QUARANTINE_BAD_ROWS}
