"""Plain SQL statements of what the sales jobs compute.

They run on any engine that has the input tables as views under their
names (the tests use DuckDB) and serve as independent statements of the
results: return matching here is a direct pair join, unlike the
pair-free Spark plan.
"""

BASE_LINES = """
SELECT min(line_id) AS line_id, invoice_no, stock_code, description, quantity,
       invoice_ts, unit_price, customer_id, country
FROM invoice_lines
WHERE description IS NOT NULL AND customer_id IS NOT NULL
GROUP BY invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country
"""

RETURN_STATUS = f"""
WITH base AS ({BASE_LINES}),
pairs AS (
  SELECT r.line_id AS rid, -r.quantity AS need, p.line_id AS pid, p.quantity AS pq
  FROM base r JOIN base p
    ON r.customer_id = p.customer_id AND r.stock_code = p.stock_code
   AND p.quantity > 0 AND p.invoice_ts < r.invoice_ts
  WHERE r.quantity < 0
),
agg AS (
  SELECT rid, count(*) AS n, max(pid) AS any_pid,
         max(CASE WHEN pq >= need THEN pid END) AS cover
  FROM pairs GROUP BY rid
)
SELECT r.line_id, r.customer_id, r.stock_code, r.quantity, -r.quantity AS need,
       coalesce(a.n, 0) AS candidates,
       CASE WHEN a.n = 1 THEN a.any_pid WHEN a.n >= 2 THEN a.cover END AS chosen
FROM base r LEFT JOIN agg a ON a.rid = r.line_id
WHERE r.quantity < 0
"""

CLEAN_SALES = f"""
WITH base AS ({BASE_LINES}),
status AS ({RETURN_STATUS}),
cancel AS (
  SELECT chosen AS line_id, arg_max(need, line_id) AS quantity_cancelled
  FROM status WHERE chosen IS NOT NULL GROUP BY chosen
)
SELECT b.line_id, b.invoice_no, b.stock_code, b.description, b.quantity, b.invoice_ts,
       b.unit_price, b.customer_id, b.country,
       CAST(coalesce(c.quantity_cancelled, 0) AS BIGINT) AS quantity_cancelled,
       CAST(b.unit_price * (b.quantity - coalesce(c.quantity_cancelled, 0)) AS DECIMAL(38, 4)) AS net_amount
FROM base b LEFT JOIN cancel c ON c.line_id = b.line_id
WHERE b.quantity > 0
  AND NOT regexp_matches(b.stock_code, '^[A-Za-z]')
  AND (b.unit_price IS NULL OR b.unit_price <> 0)
"""

UNMATCHED_RETURNS = f"""
SELECT line_id, customer_id, stock_code, quantity,
       CASE WHEN candidates = 0 THEN 'no_candidate' ELSE 'too_small' END AS reason,
       CAST(candidates AS BIGINT) AS candidates
FROM ({RETURN_STATUS}) s WHERE chosen IS NULL
"""

RETURN_CANDIDATES = f"""
WITH base AS ({BASE_LINES})
SELECT r.line_id AS return_line_id, p.line_id AS purchase_line_id, r.customer_id, r.stock_code,
       r.quantity AS return_quantity, p.quantity AS purchase_quantity
FROM base r JOIN base p
  ON r.customer_id = p.customer_id AND r.stock_code = p.stock_code
 AND p.quantity > 0 AND p.invoice_ts < r.invoice_ts
WHERE r.quantity < 0
"""

NEGATIVE_LINES = f"""
SELECT line_id, invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country,
       CASE WHEN starts_with(invoice_no, 'C') THEN 0 ELSE 1 END AS is_adjustment
FROM ({BASE_LINES}) b WHERE quantity < 0
"""

BASKET_SIZES = f"""
SELECT customer_id, invoice_no, count(*) AS lines,
       CASE WHEN starts_with(invoice_no, 'C') THEN 1 ELSE 0 END AS cancelled
FROM ({BASE_LINES}) b GROUP BY customer_id, invoice_no
"""

CANCELLATION_RATE = f"""
WITH baskets AS (SELECT DISTINCT customer_id, invoice_no FROM ({BASE_LINES}) b)
SELECT count(*) AS baskets,
       count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS cancelled_baskets,
       100.0 * count(*) FILTER (WHERE starts_with(invoice_no, 'C')) / count(*) AS cancellation_pct
FROM baskets
"""

SERVICE_CODE_COUNT = f"""
SELECT count(DISTINCT stock_code) AS service_codes
FROM ({BASE_LINES}) b WHERE quantity > 0 AND regexp_matches(stock_code, '^[A-Za-z]')
"""

CUSTOMERS_BY_COUNTRY = f"""
SELECT country, count(DISTINCT customer_id) AS customers FROM ({CLEAN_SALES}) s GROUP BY country
"""

ORDERS_BY_COUNTRY = f"""
SELECT country, count(DISTINCT invoice_no) AS orders FROM ({CLEAN_SALES}) s GROUP BY country
"""

REVENUE_BY_COUNTRY = f"""
SELECT country, CAST(sum(net_amount) AS DECIMAL(38, 4)) AS revenue FROM ({CLEAN_SALES}) s GROUP BY country
"""

REVENUE_BY_MONTH = f"""
SELECT CAST(month(invoice_ts) AS INTEGER) AS month, CAST(sum(net_amount) AS DECIMAL(38, 4)) AS revenue
FROM ({CLEAN_SALES}) s GROUP BY 1
"""

ORDERS_BY_WEEKDAY = f"""
SELECT dayname(invoice_ts) AS weekday, count(DISTINCT invoice_no) AS orders FROM ({CLEAN_SALES}) s GROUP BY 1
"""

WEEKDAY_COVERAGE = f"""
WITH days(weekday) AS (VALUES ('Monday'), ('Tuesday'), ('Wednesday'), ('Thursday'), ('Friday'), ('Saturday'), ('Sunday')),
seen AS (SELECT DISTINCT dayname(invoice_ts) AS weekday FROM ({CLEAN_SALES}) s)
SELECT d.weekday, s.weekday IS NOT NULL AS seen FROM days d LEFT JOIN seen s USING (weekday)
"""

ORDERS_BY_DATE_HOUR = f"""
SELECT CAST(invoice_ts AS DATE) AS date, CAST(hour(invoice_ts) AS INTEGER) AS hour,
       count(DISTINCT invoice_no) AS orders
FROM ({CLEAN_SALES}) s GROUP BY 1, 2
"""

MEAN_ORDERS_BY_HOUR = f"""
SELECT hour, avg(orders) AS mean_orders, count(*) AS days FROM ({ORDERS_BY_DATE_HOUR}) t GROUP BY hour
"""

CALENDAR_PARTS = f"""
SELECT line_id, CAST(month(invoice_ts) AS INTEGER) AS month, dayname(invoice_ts) AS weekday,
       CAST(hour(invoice_ts) AS INTEGER) AS hour, CAST(invoice_ts AS DATE) AS date, net_amount
FROM ({CLEAN_SALES}) s
"""

RFM = f"""
SELECT customer_id,
       CAST(floor(date_diff('microsecond', max(invoice_ts), TIMESTAMP '2011-12-10 00:00:00') / 86400000000.0) AS BIGINT) AS recency,
       count(DISTINCT invoice_no) AS frequency,
       CAST(sum(net_amount) AS DECIMAL(38, 4)) AS monetary
FROM ({CLEAN_SALES}) s GROUP BY customer_id
"""

RFM_BY_LINES = """
SELECT customer_id,
       CAST(floor(date_diff('microsecond', max(invoice_ts), TIMESTAMP '2011-12-10 00:00:00') / 86400000000.0) AS BIGINT) AS recency,
       count(*) AS frequency,
       CAST(sum(quantity * unit_price) AS DECIMAL(38, 4)) AS monetary
FROM invoice_lines WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY customer_id
"""

CUSTOMER_FEATURES_FROM_LINES = """
SELECT customer_id,
       CAST(sum(quantity * unit_price) AS DOUBLE) AS total_spend,
       count(DISTINCT invoice_no) AS num_transactions,
       floor(date_diff('microsecond', min(invoice_ts), max(invoice_ts)) / 86400000000.0) / 30.0 AS frequency,
       count(DISTINCT stock_code) AS unique_categories
FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

RFM_QUANTILES = f"""
WITH r AS ({RFM}),
long AS (
  SELECT 'recency' AS measure, CAST(recency AS DOUBLE) AS v FROM r
  UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM r
  UNION ALL SELECT 'monetary', CAST(monetary AS DOUBLE) FROM r
)
SELECT measure, 0.25 AS q, quantile_cont(v, 0.25) AS value FROM long WHERE v IS NOT NULL GROUP BY measure
UNION ALL SELECT measure, 0.5, quantile_cont(v, 0.5) FROM long WHERE v IS NOT NULL GROUP BY measure
UNION ALL SELECT measure, 0.75, quantile_cont(v, 0.75) FROM long WHERE v IS NOT NULL GROUP BY measure
UNION ALL SELECT measure, 0.95, quantile_cont(v, 0.95) FROM long WHERE v IS NOT NULL GROUP BY measure
"""

TRIM_OUTLIERS = f"""
WITH r AS (SELECT * FROM ({RFM}) x WHERE monetary IS NOT NULL),
lim AS (SELECT quantile_cont(CAST(frequency AS DOUBLE), 0.95) AS fl,
               quantile_cont(CAST(monetary AS DOUBLE), 0.95) AS ml FROM r)
SELECT customer_id, recency, frequency, monetary FROM r, lim
WHERE CAST(frequency AS DOUBLE) <= fl AND CAST(monetary AS DOUBLE) <= ml
"""

TOP_CUSTOMERS = f"""
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, monetary DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, recency, frequency, monetary
FROM ({RFM}) r
"""

PREVIEW_LINES = "SELECT * FROM invoice_lines ORDER BY line_id LIMIT 10"

DISTINCT_COUNTS = """
SELECT 'line_id' AS column_name, count(DISTINCT line_id) AS distinct_values FROM invoice_lines
UNION ALL SELECT 'invoice_no', count(DISTINCT invoice_no) FROM invoice_lines
UNION ALL SELECT 'stock_code', count(DISTINCT stock_code) FROM invoice_lines
UNION ALL SELECT 'description', count(DISTINCT description) FROM invoice_lines
UNION ALL SELECT 'quantity', count(DISTINCT quantity) FROM invoice_lines
UNION ALL SELECT 'invoice_ts', count(DISTINCT invoice_ts) FROM invoice_lines
UNION ALL SELECT 'unit_price', count(DISTINCT unit_price) FROM invoice_lines
UNION ALL SELECT 'customer_id', count(DISTINCT customer_id) FROM invoice_lines
UNION ALL SELECT 'country', count(DISTINCT country) FROM invoice_lines
UNION ALL SELECT 'export_file', count(DISTINCT export_file) FROM invoice_lines
"""

TABLE_SHAPE = """
SELECT 'invoice_lines' AS table_name, count(*) AS row_count, 10 AS column_count FROM invoice_lines
UNION ALL SELECT 'customer_features', count(*), 7 FROM customer_features
UNION ALL SELECT 'segment_labels', count(*), 3 FROM segment_labels
UNION ALL SELECT 'feature_uploads', count(*), 9 FROM feature_uploads
UNION ALL SELECT 'questions', count(*), 3 FROM questions
"""
