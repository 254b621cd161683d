"""Reference SQL for the table-folder jobs, written for DuckDB.

Each constant states, in plain SQL over the source tables (registered as
views under their own names), what one job in :mod:`tillroll.plans.from_tables`
returns.  The test suite runs them in DuckDB and compares the results with
the Spark jobs.  Money follows the same rules as the library: line values are
exact decimals rounded half-up to cents, sums are sums of cents, and means
are rounded half-up with integer arithmetic, ``(2 * sum + n) // (2 * n)``.
The run time is the jobs' default run time.
"""

RUN_TS = "TIMESTAMP '2026-01-01 06:00:00'"


def is_nan(column: str) -> str:
    """NaN test that also catches NaN payloads DuckDB's isnan() misses."""
    return f"(CAST({column} AS VARCHAR) ILIKE '%nan%')"


VALID = f"quantity > 0 AND price > 0 AND NOT {is_nan('price')} AND NOT isinf(price)"
RUN_DATE = "DATE '2026-01-01'"

# bronze: rows of .csv landing files with lineage columns.
BRONZE_CTE = f"""
bronze AS (
  SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country,
         {RUN_TS} AS _ingestion_timestamp, source_file AS _source_file, {RUN_DATE} AS _ingestion_date
  FROM invoice_lines
  WHERE ends_with(source_file, '.csv')
)"""

# cleaned: valid lines with customer id and description filled.
CLEANED_CTE = f"""
cleaned AS (
  SELECT invoice, stockcode, COALESCE(description, 'NO DESCRIPTION') AS description, quantity,
         invoicedate, price,
         COALESCE(TRY_CAST(CASE WHEN {is_nan('customer_id')} THEN NULL ELSE trunc(customer_id) END AS INTEGER), -1)
           AS customer_id,
         country, _ingestion_timestamp, _source_file, _ingestion_date
  FROM bronze
  WHERE {VALID}
)"""

# silver: one row per business key, with the derived columns.
SILVER_CTE = f"""
unique_lines AS (
  SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country,
         min(_ingestion_timestamp) AS _ingestion_timestamp, min(_source_file) AS _source_file,
         min(_ingestion_date) AS _ingestion_date
  FROM cleaned
  GROUP BY ALL
),
silver AS (
  SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country,
         _ingestion_timestamp, _source_file, _ingestion_date,
         CAST(round(CAST(quantity AS DECIMAL(38, 8)) * TRY_CAST(price AS DECIMAL(24, 8)), 2) AS DOUBLE) AS line_total,
         CAST(year(invoicedate) AS INTEGER) AS invoice_year,
         CAST(month(invoicedate) AS INTEGER) AS invoice_month,
         CAST(day(invoicedate) AS INTEGER) AS invoice_day,
         CAST(hour(invoicedate) AS INTEGER) AS invoice_hour,
         CAST(dayofweek(invoicedate) + 1 AS INTEGER) AS day_of_week,
         COALESCE(starts_with(invoice, 'C'), false) AS is_cancelled,
         {RUN_TS} AS _silver_timestamp
  FROM unique_lines
)"""

# lines: non-cancelled silver lines with the line value in cents.
LINES_CTE = """
lines AS (
  SELECT *, CAST(round(CAST(line_total AS DECIMAL(20, 2)) * 100) AS BIGINT) AS cents
  FROM silver WHERE NOT is_cancelled
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


SILVER_WITH = _with(BRONZE_CTE, CLEANED_CTE, SILVER_CTE)
LINES_WITH = _with(BRONZE_CTE, CLEANED_CTE, SILVER_CTE, LINES_CTE)


def half_up(num: str, den: str) -> str:
    """SQL for num / den rounded half-up to an integer (num >= 0, den > 0)."""
    return f"((2 * ({num}) + ({den})) // (2 * ({den})))"


SALES_BY_COUNTRY_BODY = f"""
SELECT country,
       CAST(count(invoice) AS BIGINT) AS total_transactions,
       CAST(count(DISTINCT invoice) AS BIGINT) AS unique_invoices,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(sum(quantity) AS BIGINT) AS total_items_sold,
       CAST(sum(cents) AS DOUBLE) / 100 AS total_revenue,
       CAST({half_up('sum(cents)', 'count(*)')} AS DOUBLE) / 100 AS avg_transaction_value,
       CAST({half_up('100 * sum(quantity)', 'count(*)')} AS DOUBLE) / 100 AS avg_items_per_transaction,
       min(invoicedate) AS first_purchase_date,
       max(invoicedate) AS last_purchase_date,
       CAST({half_up('sum(cents)', 'count(DISTINCT customer_id)')} AS DOUBLE) / 100 AS revenue_per_customer,
       {RUN_TS} AS _gold_timestamp
FROM lines
GROUP BY country
"""

SALES_BY_COUNTRY_SQL = LINES_WITH + SALES_BY_COUNTRY_BODY + "ORDER BY total_revenue DESC, country NULLS LAST"

PRODUCTS_CTE = f"""
products AS (
  SELECT stockcode, description,
         CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
         sum(cents) AS cents,
         CAST(sum(cents) AS DOUBLE) / 100 AS total_revenue,
         CAST(count(DISTINCT invoice) AS BIGINT) AS times_purchased,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_buyers,
         CAST({half_up('CAST(sum(TRY_CAST(price AS DECIMAL(24, 8))) * 100000000 AS HUGEINT)',
                       'count(*) * 1000000')} AS DOUBLE) / 100 AS avg_price,
         CAST(count(DISTINCT country) AS BIGINT) AS countries_sold
  FROM lines
  GROUP BY stockcode, description
),
ranked AS (
  SELECT stockcode, description, total_quantity_sold, total_revenue, times_purchased, unique_buyers,
         avg_price, countries_sold,
         CAST(rank() OVER (ORDER BY total_quantity_sold DESC) AS INTEGER) AS rank_by_quantity,
         CAST(rank() OVER (ORDER BY cents DESC) AS INTEGER) AS rank_by_revenue
  FROM products
)"""

TOP_PRODUCTS_SQL = (LINES_WITH + "," + PRODUCTS_CTE + f"""
SELECT *, {RUN_TS} AS _gold_timestamp FROM ranked
ORDER BY rank_by_revenue, stockcode NULLS LAST, description NULLS LAST""")

BEST_PRODUCTS_SQL = (LINES_WITH + "," + PRODUCTS_CTE + """
SELECT * FROM ranked
ORDER BY rank_by_revenue, stockcode NULLS LAST, description NULLS LAST
LIMIT 20""")

DAILY_CTE = f"""
daily AS (
  SELECT CAST(invoicedate AS DATE) AS date,
         CAST(count(DISTINCT invoice) AS BIGINT) AS total_orders,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
         CAST(sum(quantity) AS BIGINT) AS total_items,
         CAST(sum(cents) AS DOUBLE) / 100 AS daily_revenue,
         CAST({half_up('sum(cents)', 'count(*)')} AS DOUBLE) / 100 AS avg_order_value,
         CAST(count(DISTINCT stockcode) AS BIGINT) AS unique_products_sold,
         CAST(count(DISTINCT country) AS BIGINT) AS countries_with_orders
  FROM lines
  GROUP BY CAST(invoicedate AS DATE)
),
daily_labelled AS (
  SELECT *, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, dayname(date) AS day_name,
         CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year,
         {RUN_TS} AS _gold_timestamp
  FROM daily
)"""

DAILY_TRENDS_SQL = LINES_WITH + "," + DAILY_CTE + "\nSELECT * FROM daily_labelled ORDER BY date NULLS FIRST"

WEEKDAY_SUMMARY_SQL = LINES_WITH + "," + DAILY_CTE + f"""
SELECT day_name,
       CAST({half_up('sum(CAST(round(daily_revenue * 100) AS BIGINT))', 'count(*)')} AS DOUBLE) / 100 AS avg_revenue,
       CAST({half_up('sum(total_orders)', 'count(*)')} AS DOUBLE) AS avg_orders
FROM daily_labelled
WHERE date IS NOT NULL
GROUP BY day_name, day_of_week
ORDER BY day_of_week"""

REFERENCE_DATE_SQL = LINES_WITH + "\nSELECT max(invoicedate) AS reference_date FROM lines"

RFM_CTE = f"""
rfm AS (
  SELECT customer_id,
         CAST(date_diff('day', CAST(max(invoicedate) AS DATE),
                        CAST((SELECT max(invoicedate) FROM lines) AS DATE)) AS INTEGER) AS recency_days,
         CAST(count(DISTINCT invoice) AS BIGINT) AS frequency,
         CAST(sum(cents) AS DOUBLE) / 100 AS monetary_value,
         CAST(count(*) AS BIGINT) AS total_items_purchased,
         CAST({half_up('sum(cents)', 'count(*)')} AS DOUBLE) / 100 AS avg_order_value,
         min(invoicedate) AS first_purchase,
         max(invoicedate) AS last_purchase,
         CAST(count(DISTINCT country) AS BIGINT) AS countries_purchased_from
  FROM lines
  WHERE customer_id <> -1
  GROUP BY customer_id
)"""

CUSTOMER_RFM_SQL = LINES_WITH + "," + RFM_CTE + "\nSELECT * FROM rfm ORDER BY customer_id"

TOP_CUSTOMERS_SQL = LINES_WITH + "," + RFM_CTE + "\nSELECT * FROM rfm ORDER BY monetary_value DESC, customer_id LIMIT 20"

# Exact discrete quartile: the smallest value with at least p * n values at or below it.
CUTS_CTE = """
measures AS (
  SELECT 'recency_days' AS measure, CAST(recency_days AS DOUBLE) AS value FROM rfm WHERE recency_days IS NOT NULL
  UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM rfm
  UNION ALL SELECT 'monetary_value', monetary_value FROM rfm
),
cumulative AS (
  SELECT measure, value,
         count(*) OVER (PARTITION BY measure ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         count(*) OVER (PARTITION BY measure) AS n
  FROM measures
),
found AS (
  SELECT measure,
         min(value) FILTER (WHERE le >= 0.25 * n) AS q1,
         min(value) FILTER (WHERE le >= 0.5 * n) AS q2,
         min(value) FILTER (WHERE le >= 0.75 * n) AS q3
  FROM cumulative GROUP BY measure
),
cuts AS (
  SELECT m.measure, f.q1, f.q2, f.q3
  FROM (VALUES ('recency_days'), ('frequency'), ('monetary_value')) m(measure)
  LEFT JOIN found f USING (measure)
)"""

QUARTILE_CUTS_EXACT_SQL = LINES_WITH + "," + RFM_CTE + "," + CUTS_CTE + "\nSELECT * FROM cuts ORDER BY measure"

CUSTOMER_METRICS_EXACT_SQL = LINES_WITH + "," + RFM_CTE + "," + CUTS_CTE + f""",
wide AS (
  SELECT max(q1) FILTER (WHERE measure = 'recency_days') AS r1, max(q2) FILTER (WHERE measure = 'recency_days') AS r2,
         max(q3) FILTER (WHERE measure = 'recency_days') AS r3,
         max(q1) FILTER (WHERE measure = 'frequency') AS f1, max(q2) FILTER (WHERE measure = 'frequency') AS f2,
         max(q3) FILTER (WHERE measure = 'frequency') AS f3,
         max(q1) FILTER (WHERE measure = 'monetary_value') AS m1, max(q2) FILTER (WHERE measure = 'monetary_value') AS m2,
         max(q3) FILTER (WHERE measure = 'monetary_value') AS m3
  FROM cuts
),
scored AS (
  SELECT rfm.*,
         CAST(CASE WHEN recency_days <= r1 THEN 4 WHEN recency_days <= r2 THEN 3
                   WHEN recency_days <= r3 THEN 2 ELSE 1 END AS INTEGER) AS r_score,
         CAST(CASE WHEN frequency >= f3 THEN 4 WHEN frequency >= f2 THEN 3
                   WHEN frequency >= f1 THEN 2 ELSE 1 END AS INTEGER) AS f_score,
         CAST(CASE WHEN monetary_value >= m3 THEN 4 WHEN monetary_value >= m2 THEN 3
                   WHEN monetary_value >= m1 THEN 2 ELSE 1 END AS INTEGER) AS m_score
  FROM rfm CROSS JOIN wide
)
SELECT customer_id, recency_days, frequency, monetary_value, total_items_purchased, avg_order_value,
       first_purchase, last_purchase, countries_purchased_from, r_score, f_score, m_score,
       CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score,
       CASE WHEN r_score + f_score + m_score >= 10 THEN 'Champions'
            WHEN r_score + f_score + m_score >= 8 THEN 'Loyal Customers'
            WHEN r_score + f_score + m_score >= 6 THEN 'Potential Loyalists'
            WHEN r_score + f_score + m_score >= 4 THEN 'At Risk'
            ELSE 'Lost' END AS customer_segment,
       {RUN_TS} AS _gold_timestamp
FROM scored
ORDER BY customer_id"""

TOP_COUNTRIES_SILVER_SQL = SILVER_WITH + """
SELECT country, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(CAST(line_total AS DECIMAL(20, 2))) AS DOUBLE) AS total_revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM silver WHERE NOT is_cancelled
GROUP BY country
ORDER BY total_revenue DESC, country NULLS LAST
LIMIT 10"""

TOP_COUNTRIES_GOLD_SQL = LINES_WITH + ", sales AS (" + SALES_BY_COUNTRY_BODY + """)
SELECT country, total_revenue, unique_customers, revenue_per_customer
FROM sales ORDER BY total_revenue DESC, country NULLS LAST LIMIT 5"""

GOLD_RECONCILIATION_SQL = LINES_WITH + ", sales AS (" + SALES_BY_COUNTRY_BODY + ")," + PRODUCTS_CTE + "," + DAILY_CTE + """,
totals AS (
  SELECT (SELECT sum(cents) FROM lines) AS s_c, (SELECT sum(quantity) FROM lines) AS s_u,
         (SELECT sum(CAST(round(total_revenue * 100) AS BIGINT)) FROM sales) AS c_c,
         (SELECT sum(total_items_sold) FROM sales) AS c_u,
         (SELECT sum(CAST(round(total_revenue * 100) AS BIGINT)) FROM products) AS p_c,
         (SELECT sum(total_quantity_sold) FROM products) AS p_u,
         (SELECT sum(CAST(round(daily_revenue * 100) AS BIGINT)) FROM daily) AS d_c,
         (SELECT sum(total_items) FROM daily) AS d_u
)
SELECT 'revenue' AS measure, CAST(s_c AS DOUBLE) / 100 AS silver, CAST(c_c AS DOUBLE) / 100 AS by_country,
       CAST(p_c AS DOUBLE) / 100 AS by_product, CAST(d_c AS DOUBLE) / 100 AS by_day,
       (s_c = c_c AND s_c = p_c AND s_c = d_c) AS agree
FROM totals
UNION ALL
SELECT 'units', CAST(s_u AS DOUBLE), CAST(c_u AS DOUBLE), CAST(p_u AS DOUBLE), CAST(d_u AS DOUBLE),
       (s_u = c_u AND s_u = p_u AND s_u = d_u)
FROM totals"""

SILVER_BUILD_SQL = SILVER_WITH + "\nSELECT * FROM silver"

SILVER_PARTITIONS_SQL = SILVER_WITH + """
SELECT invoice_year, invoice_month, CAST(count(*) AS BIGINT) AS row_count
FROM silver GROUP BY ALL ORDER BY invoice_year NULLS FIRST, invoice_month NULLS FIRST"""

SAMPLE_ROWS_SQL = SILVER_WITH + """
SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country
FROM silver
ORDER BY invoice NULLS FIRST, stockcode NULLS FIRST, description NULLS FIRST, quantity NULLS FIRST,
         invoicedate NULLS FIRST, price NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST
LIMIT 10"""

GOLD_BUILD_SQL = LINES_WITH + """
SELECT 'sales_by_country' AS table_name, CAST(count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS row_count FROM lines
UNION ALL SELECT 'top_products', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT stockcode, description FROM lines)
UNION ALL SELECT 'customer_metrics', CAST(count(DISTINCT customer_id) FILTER (WHERE customer_id <> -1) AS BIGINT) FROM lines
UNION ALL SELECT 'daily_trends', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT CAST(invoicedate AS DATE) FROM lines)"""

INCREMENTAL_SILVER_MERGE_SQL = SILVER_WITH + """
SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country,
       line_total, invoice_year, invoice_month, is_cancelled
FROM silver"""

# The copy path's rows under silver spellings, through the same cleaning rules.
_COPY_CLEANED = """
copied AS (
  SELECT invoice, stock_code AS stockcode, description, quantity, invoice_date AS invoicedate, price,
         customer_id, country, CAST(NULL AS TIMESTAMP) AS _ingestion_timestamp,
         CAST(NULL AS VARCHAR) AS _source_file, CAST(NULL AS DATE) AS _ingestion_date
  FROM copied_lines
)"""

SILVER_FROM_COPY_SQL = (_with(_COPY_CLEANED, CLEANED_CTE.replace("FROM bronze", "FROM copied"), SILVER_CTE) + """
SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country,
       line_total, invoice_year, invoice_month, is_cancelled
FROM silver""")

SILVER_BOTH_WRITERS_SQL = (_with(BRONZE_CTE, _COPY_CLEANED, """
both_writers AS (
  SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country,
         CAST(NULL AS TIMESTAMP) AS _ingestion_timestamp, CAST(NULL AS VARCHAR) AS _source_file,
         CAST(NULL AS DATE) AS _ingestion_date FROM bronze
  UNION ALL SELECT * FROM copied
)""", CLEANED_CTE.replace("FROM bronze", "FROM both_writers"), SILVER_CTE) + """
SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country,
       line_total, is_cancelled
FROM silver""")

BRONZE_COLUMN_TYPES = [
    ("invoice", "string"), ("stockcode", "string"), ("description", "string"), ("quantity", "int"),
    ("invoicedate", "timestamp_ntz"), ("price", "double"), ("customer_id", "double"),
    ("country", "string"), ("_ingestion_timestamp", "timestamp"), ("_source_file", "string"),
    ("_ingestion_date", "date"),
]

BRONZE_PROFILE_SQL = _with(BRONZE_CTE) + """
SELECT CAST(c.ordinal AS INTEGER) AS ordinal, c.column_name, c.data_type,
       CAST((SELECT count(*) FROM bronze) AS BIGINT) AS row_count, CAST(11 AS INTEGER) AS column_count
FROM (VALUES """ + ", ".join(f"({i}, '{n}', '{t}')" for i, (n, t) in enumerate(BRONZE_COLUMN_TYPES, 1)) + """)
     c(ordinal, column_name, data_type)
ORDER BY ordinal"""

NULL_COUNTS_SQL = _with(BRONZE_CTE) + "\nSELECT " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {n} IS NULL) AS BIGINT) AS {n}" for n, _ in BRONZE_COLUMN_TYPES) + " FROM bronze"

NULL_REPORT_SQL = _with(BRONZE_CTE) + ", counts AS (" + " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, CAST(count(*) FILTER (WHERE {n} IS NULL) AS BIGINT) AS null_count, "
    f"count(*) AS n FROM bronze" for n, _ in BRONZE_COLUMN_TYPES) + f""")
SELECT column_name, null_count, CAST({half_up('10000 * null_count', 'n')} AS DOUBLE) / 100 AS null_pct
FROM counts WHERE null_count > 0 ORDER BY column_name"""

DUPLICATE_COUNT_SQL = _with(BRONZE_CTE) + """
SELECT CAST(t AS BIGINT) AS total_rows, CAST(d AS BIGINT) AS distinct_rows, CAST(t - d AS BIGINT) AS duplicates,
       CAST(t - b AS BIGINT) AS business_duplicates
FROM (SELECT (SELECT count(*) FROM bronze) AS t,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze)) AS d,
             (SELECT count(*) FROM (SELECT DISTINCT invoice, stockcode, description, quantity, invoicedate,
                                             price, customer_id, country FROM bronze)) AS b)"""

CLEANING_FUNNEL_SQL = _with(BRONZE_CTE, CLEANED_CTE, SILVER_CTE) + f"""
SELECT CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_in - valid AS BIGINT) AS invalid_removed,
       CAST(valid AS BIGINT) AS valid_rows, CAST(no_customer AS BIGINT) AS valid_without_customer,
       CAST(valid - rows_out AS BIGINT) AS duplicates_removed, CAST(rows_out AS BIGINT) AS rows_out,
       CAST(rows_in - rows_out AS BIGINT) AS reduction,
       CASE WHEN rows_in = 0 THEN NULL
            ELSE CAST({half_up('1000 * (rows_in - rows_out)', 'rows_in')} AS DOUBLE) / 10 END AS reduction_pct
FROM (SELECT (SELECT count(*) FROM bronze) AS rows_in,
             (SELECT count(*) FROM bronze WHERE {VALID}) AS valid,
             (SELECT count(*) FROM bronze WHERE {VALID} AND customer_id IS NULL) AS no_customer,
             (SELECT count(*) FROM silver) AS rows_out)"""

DEDUP_ROWS_SQL = _with(BRONZE_CTE) + """
SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country,
       min(_ingestion_timestamp) AS _ingestion_timestamp, min(_source_file) AS _source_file,
       min(_ingestion_date) AS _ingestion_date
FROM bronze GROUP BY ALL"""

ROWS_PER_SOURCE_FILE_SQL = _with(BRONZE_CTE) + """
SELECT regexp_extract(_source_file, '([^/]+)$', 1) AS source_file, CAST(count(*) AS BIGINT) AS row_count,
       min(invoicedate) AS first_invoice_at, max(invoicedate) AS last_invoice_at,
       max(_ingestion_date) AS ingestion_date
FROM bronze GROUP BY 1 ORDER BY 1"""

VALID_LINES_SQL = f"""
SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country, source_file
FROM invoice_lines
WHERE ends_with(source_file, '.csv') AND {VALID}"""

FILE_MANIFEST_SQL = """
SELECT path, name, size_bytes, CAST(size_bytes AS DOUBLE) / 1048576 AS size_mb, modified_at
FROM landing_listing ORDER BY path"""

LANDING_VALIDATION_SQL = """
WITH wanted AS (SELECT DISTINCT name FROM landing_listing WHERE ends_with(name, '.csv')),
     sizes AS (SELECT name, max(size_bytes) AS size_bytes FROM landing_listing GROUP BY name)
SELECT w.name, s.size_bytes IS NOT NULL AS present, s.size_bytes, COALESCE(s.size_bytes >= 1, false) AS usable
FROM wanted w LEFT JOIN sizes s USING (name) ORDER BY w.name"""

COLUMN_NAME_MAP_SQL = """
SELECT 'invoice_lines' AS table_name, column_name AS source_name,
       lower(regexp_replace(column_name, '[ .-]', '_', 'g')) AS normalized_name
FROM (DESCRIBE invoice_lines)
UNION ALL
SELECT 'copied_lines', column_name, lower(regexp_replace(column_name, '[ .-]', '_', 'g'))
FROM (DESCRIBE copied_lines)"""

COUNTRY_VARIANTS_SQL = _with(BRONZE_CTE) + """,
spelled AS (
  SELECT upper(trim(country)) AS canonical, country, count(*) AS n
  FROM bronze WHERE country IS NOT NULL GROUP BY ALL
)
SELECT canonical, CAST(count(*) AS BIGINT) AS spellings, CAST(sum(n) AS BIGINT) AS lines,
       arg_min(country, (-n, country)) AS main_spelling
FROM spelled GROUP BY canonical HAVING count(*) > 1
ORDER BY lines DESC, canonical"""

DESCRIPTION_VARIANTS_SQL = _with(BRONZE_CTE) + """,
texts AS (
  SELECT stockcode, description, count(*) AS n
  FROM bronze WHERE stockcode IS NOT NULL AND description IS NOT NULL GROUP BY ALL
)
SELECT stockcode, CAST(count(*) AS BIGINT) AS descriptions,
       CAST(count(DISTINCT upper(trim(description))) AS BIGINT) AS folded_descriptions,
       CAST(sum(n) AS BIGINT) AS lines, arg_min(description, (-n, description)) AS main_description
FROM texts GROUP BY stockcode HAVING count(*) > 1
ORDER BY lines DESC, stockcode"""

LATE_LINES_SQL = """
WITH rows AS (SELECT * FROM invoice_lines WHERE ends_with(source_file, '.csv')),
files AS (SELECT source_file, min(landed_at) AS landed_at FROM rows GROUP BY source_file),
arrivals AS (SELECT DISTINCT landed_at FROM files),
ordered AS (SELECT landed_at, lag(landed_at) OVER (ORDER BY landed_at) AS previous_landed_at FROM arrivals),
per_file AS (SELECT f.source_file, f.landed_at, o.previous_landed_at FROM files f JOIN ordered o USING (landed_at))
SELECT p.source_file, p.landed_at, p.previous_landed_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE r.invoicedate < timezone('UTC', p.previous_landed_at)) AS BIGINT) AS late_rows,
       min(r.invoicedate) AS earliest_invoice_at
FROM rows r JOIN per_file p USING (source_file)
GROUP BY p.source_file, p.landed_at, p.previous_landed_at
ORDER BY p.landed_at, p.source_file"""

# Query name -> reference SQL, for every table-folder job whose result is
# fully determined by its inputs.
NET_SALES_SQL = SILVER_WITH + f""",
back AS (
  SELECT DISTINCT invoice, stockcode, COALESCE(description, 'NO DESCRIPTION') AS description, quantity, invoicedate,
         price, COALESCE(TRY_CAST(CASE WHEN {is_nan('customer_id')} THEN NULL ELSE trunc(customer_id) END AS INTEGER), -1)
           AS customer_id, country
  FROM bronze
  WHERE starts_with(invoice, 'C') AND quantity < 0 AND price > 0 AND NOT {is_nan('price')} AND NOT isinf(price)
),
flows AS (
  SELECT date_trunc('month', invoicedate) AS month, stockcode, quantity AS sold,
         CAST(line_total AS DECIMAL(20, 2)) AS gross, 0 AS returned, 0 AS refunds
  FROM silver WHERE NOT is_cancelled
  UNION ALL
  SELECT date_trunc('month', invoicedate), stockcode, 0, 0, -quantity,
         round(CAST(-quantity AS DECIMAL(38, 8)) * CAST(price AS DECIMAL(24, 8)), 2) FROM back
)
SELECT CAST(month AS DATE) AS month, stockcode, CAST(sum(sold) AS BIGINT) AS units_sold,
       CAST(sum(gross) AS DOUBLE) AS gross_revenue, CAST(sum(returned) AS BIGINT) AS units_returned,
       CAST(sum(refunds) AS DOUBLE) AS refunds, CAST(sum(gross) - sum(refunds) AS DOUBLE) AS net_revenue
FROM flows GROUP BY month, stockcode"""

COHORT_RETENTION_SQL = LINES_WITH + """,
purchases AS (
  SELECT customer_id, date_trunc('month', invoicedate) AS month, cents,
         min(date_trunc('month', invoicedate)) OVER (PARTITION BY customer_id) AS cohort
  FROM lines WHERE customer_id != -1 AND invoicedate IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS size FROM purchases GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       size AS cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / size AS retention, CAST(sum(cents) AS DOUBLE) / 100 AS revenue
FROM purchases JOIN sizes USING (cohort) GROUP BY cohort, month, size"""

BOUGHT_TOGETHER_SQL = LINES_WITH + """,
items AS (SELECT DISTINCT invoice, stockcode FROM lines WHERE invoice IS NOT NULL AND stockcode IS NOT NULL),
total AS (SELECT count(DISTINCT invoice) AS n FROM items),
products AS (SELECT stockcode, count(*) AS n FROM items GROUP BY stockcode),
pairs AS (
  SELECT a.stockcode, b.stockcode AS with_stockcode, count(*) AS baskets
  FROM items a JOIN items b ON a.invoice = b.invoice AND a.stockcode != b.stockcode GROUP BY ALL
)
SELECT pairs.stockcode, with_stockcode, baskets, baskets / total.n AS support, baskets / a.n AS confidence,
       (baskets / a.n) / (b.n / total.n) AS lift
FROM pairs CROSS JOIN total JOIN products a ON a.stockcode = pairs.stockcode
JOIN products b ON b.stockcode = with_stockcode
WHERE baskets * 100 >= total.n"""

UNICODE_VARIANTS_SQL = SILVER_WITH + """,
forms AS (SELECT *, nfc_normalize(description) AS composed FROM silver),
keys AS (
  SELECT composed, count(*) AS merged FROM (
    SELECT DISTINCT composed, invoice, stockcode, quantity, invoicedate, price, customer_id, country FROM forms)
  GROUP BY composed
)
SELECT composed AS description, count(DISTINCT description) AS spellings, count(*) AS line_count,
       count(*) - any_value(merged) AS rows_merged
FROM forms JOIN keys USING (composed) GROUP BY composed HAVING count(DISTINCT description) > 1"""


# Every month's customers are scored from all lines up to its end.
SEGMENT_MOVES_SQL = LINES_WITH + """,
dated AS (SELECT *, date_trunc('month', invoicedate) AS own_month FROM lines WHERE customer_id != -1 AND invoicedate IS NOT NULL),
states AS (
  SELECT m.month, customer_id, CAST(date_diff('day', CAST(max(invoicedate) AS DATE), last_day(m.month)) AS DOUBLE) AS recency,
         CAST(count(DISTINCT invoice) AS DOUBLE) AS frequency, CAST(sum(cents) AS DOUBLE) / 100 AS monetary
  FROM (SELECT DISTINCT own_month AS month FROM dated) m JOIN dated ON own_month <= m.month GROUP BY m.month, customer_id
),
measured AS (
  SELECT month, customer_id, 'r' AS measure, recency AS value FROM states
  UNION ALL SELECT month, customer_id, 'f', frequency FROM states
  UNION ALL SELECT month, customer_id, 'm', monetary FROM states
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY month, measure ORDER BY value) AS le,
         count(*) OVER (PARTITION BY month, measure) AS n FROM measured
),
quartiles AS (
  SELECT month, measure, min(value) FILTER (WHERE le >= 0.25 * n) AS q1, min(value) FILTER (WHERE le >= 0.5 * n) AS q2,
         min(value) FILTER (WHERE le >= 0.75 * n) AS q3
  FROM ranked GROUP BY month, measure
),
totals AS (
  SELECT month, customer_id, sum(CASE WHEN measure = 'r'
           THEN 4 - CAST(value > q1 AS INT) - CAST(value > q2 AS INT) - CAST(value > q3 AS INT)
           ELSE 1 + CAST(value >= q1 AS INT) + CAST(value >= q2 AS INT) + CAST(value >= q3 AS INT) END) AS score
  FROM measured JOIN quartiles USING (month, measure) GROUP BY month, customer_id
),
named AS (
  SELECT month, customer_id, CASE WHEN score >= 10 THEN 'Champions' WHEN score >= 8 THEN 'Loyal Customers'
           WHEN score >= 6 THEN 'Potential Loyalists' WHEN score >= 4 THEN 'At Risk' ELSE 'Lost' END AS to_segment
  FROM totals
),
moves AS (SELECT *, lag(to_segment) OVER (PARTITION BY customer_id ORDER BY month) AS from_segment FROM named)
SELECT CAST(month AS DATE) AS month, from_segment, to_segment, count(*) AS customers
FROM moves GROUP BY month, from_segment, to_segment"""

STAR_SCHEMA_SQL = f"""WITH loaded AS (
  SELECT landed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AS early, invoice, stockcode,
         COALESCE(description, 'NO DESCRIPTION') AS description, quantity, invoicedate, price,
         COALESCE(TRY_CAST(CASE WHEN {is_nan('customer_id')} THEN NULL ELSE trunc(customer_id) END AS INTEGER), -1)
           AS customer_id, country
  FROM invoice_lines WHERE ends_with(source_file, '.csv') AND {VALID}
),
members AS (
  SELECT early, unnest([
    {{'t': 'dim_product', 'm': CAST(row(stockcode, description) AS VARCHAR)}},
    {{'t': 'dim_customer', 'm': CAST(row(customer_id) AS VARCHAR)}},
    {{'t': 'dim_country', 'm': CAST(row(country) AS VARCHAR)}},
    {{'t': 'dim_date', 'm': CAST(row(CAST(invoicedate AS DATE)) AS VARCHAR)}},
    {{'t': 'fact_sales', 'm': CAST(row(invoice, stockcode, description, quantity, invoicedate, price, customer_id, country)
                                 AS VARCHAR)}}]) AS x
  FROM loaded
)
SELECT x.t AS table_name, count(DISTINCT x.m) FILTER (WHERE early) AS rows_first, count(DISTINCT x.m) AS rows_final,
       CASE WHEN x.t != 'fact_sales' THEN 0 END AS keys_changed
FROM members GROUP BY x.t"""

REFERENCE_SQL = {
    "segment_moves": SEGMENT_MOVES_SQL,
    "star_schema": STAR_SCHEMA_SQL,
    "net_sales": NET_SALES_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "bought_together": BOUGHT_TOGETHER_SQL,
    "unicode_variants": UNICODE_VARIANTS_SQL,
    "sales_by_country": SALES_BY_COUNTRY_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "daily_trends": DAILY_TRENDS_SQL,
    "reference_date": REFERENCE_DATE_SQL,
    "customer_rfm": CUSTOMER_RFM_SQL,
    "quartile_cuts_exact": QUARTILE_CUTS_EXACT_SQL,
    "customer_metrics_exact": CUSTOMER_METRICS_EXACT_SQL,
    "weekday_summary": WEEKDAY_SUMMARY_SQL,
    "top_countries_silver": TOP_COUNTRIES_SILVER_SQL,
    "top_countries_gold": TOP_COUNTRIES_GOLD_SQL,
    "best_products": BEST_PRODUCTS_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "gold_reconciliation": GOLD_RECONCILIATION_SQL,
    "sample_rows": SAMPLE_ROWS_SQL,
    "silver_build": SILVER_BUILD_SQL,
    "silver_partitions": SILVER_PARTITIONS_SQL,
    "gold_build": GOLD_BUILD_SQL,
    "incremental_silver_merge": INCREMENTAL_SILVER_MERGE_SQL,
    "silver_from_copy": SILVER_FROM_COPY_SQL,
    "silver_both_writers": SILVER_BOTH_WRITERS_SQL,
    "bronze_profile": BRONZE_PROFILE_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "null_report": NULL_REPORT_SQL,
    "duplicate_count": DUPLICATE_COUNT_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "dedup_rows": DEDUP_ROWS_SQL,
    "rows_per_source_file": ROWS_PER_SOURCE_FILE_SQL,
    "valid_lines": VALID_LINES_SQL,
    "file_manifest": FILE_MANIFEST_SQL,
    "landing_validation": LANDING_VALIDATION_SQL,
    "column_name_map": COLUMN_NAME_MAP_SQL,
    "country_variants": COUNTRY_VARIANTS_SQL,
    "description_variants": DESCRIPTION_VARIANTS_SQL,
    "late_lines": LATE_LINES_SQL,
}
