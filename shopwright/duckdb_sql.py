"""What the jobs return, stated as DuckDB SQL over the same tables.

Each ``*_SQL`` constant is one statement over views named like the
tables (``customer_feed``, ``order_feed``, ``wh_orders``, ...). They are
written independently of the Spark plans -- window functions where the
plans use aggregates and joins -- and serve as a second, plain statement
of each result, for testing.
"""

# Unicode white space as a character-class body (RE2 has no Unicode \s),
# and the same plus the four ASCII information separators for trimming.
_UNI_WS = r"\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_TRIM_WS = _UNI_WS + r"\x1c-\x1f"

_NA = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
       "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")


def _na(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_NA}) THEN NULL ELSE {c} END)"


def _tr(c: str) -> str:
    return f"regexp_replace({c}, '^[{_TRIM_WS}]+|[{_TRIM_WS}]+$', '', 'g')"


def _clean_text(c: str) -> str:
    return _tr(_na(c))


def _num(c: str) -> str:
    return (f"TRY_CAST(round_even(CASE WHEN regexp_full_match({c}, "
            r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({c} AS DECIMAL(38,18)) END, 6) AS DECIMAL(18,6))")


def _date(c: str) -> str:
    return ("COALESCE("
            rf"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({c}, '%Y-%m-%d') END, "
            rf"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({c}, '%m/%d/%Y') END, "
            rf"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') THEN try_strptime({c}, '%d-%b-%Y') END, "
            rf"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({c}, '%d/%m/%Y') END"
            ")::DATE")


def _date_fmt(c: str) -> str:
    return ("CASE "
            rf"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL THEN 1 "
            rf"WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime({c}, '%m/%d/%Y') IS NOT NULL THEN 2 "
            rf"WHEN regexp_full_match({c}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') AND try_strptime({c}, '%d-%b-%Y') IS NOT NULL THEN 3 "
            rf"WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime({c}, '%d/%m/%Y') IS NOT NULL THEN 4 "
            "END")


def _case_map(c: str, pairs: dict) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in pairs.items())
    return f"(CASE lower({c}) {whens} END)"


_COUNTRY = {"u.s.a": "United States", "usa": "United States", "us": "United States",
            "united states": "United States", "ca": "Canada", "canada": "Canada",
            "uk": "United Kingdom", "united kingdom": "United Kingdom", "de": "Germany",
            "germany": "Germany", "in": "India", "india": "India"}
_CATEGORY = {"apparel": "Apparel", "electronics": "Electronics", "books": "Books",
             "toys": "Toys", "home": "Home"}
_STATUS = {"pending": "Pending", "shipped": "Shipped", "delivered": "Delivered",
           "cancelled": "Cancelled"}

_EMAIL = rf"[^@{_UNI_WS}]+@[^@{_UNI_WS}]+\.[^@{_UNI_WS}]+"

# ------------------------------------------------------------------ CTEs

_CUSTOMERS_CTE = f"""
c0 AS (
  SELECT line_no,
         {_clean_text('customer_id')} AS customer_id,
         {_clean_text('name')} AS name,
         lower({_clean_text('email')}) AS email,
         {_case_map(_clean_text('country'), _COUNTRY)} AS country,
         {_date(_clean_text('signup_date'))} AS signup_date
  FROM customer_feed),
c1 AS (
  SELECT *, CASE WHEN email IS NULL OR NOT regexp_full_match(email, '{_EMAIL}') THEN 'malformed email'
                 WHEN country IS NULL THEN 'unknown country' END AS r1
  FROM c0),
c2 AS (
  SELECT *, CASE WHEN r1 IS NOT NULL THEN r1
                 WHEN row_number() OVER (PARTITION BY customer_id, r1 IS NULL ORDER BY line_no) > 1
                 THEN 'duplicate customer_id' END AS r2
  FROM c1),
c3 AS (
  SELECT *, CASE WHEN r2 IS NOT NULL THEN r2
                 WHEN row_number() OVER (PARTITION BY email, r2 IS NULL ORDER BY line_no) > 1
                 THEN 'duplicate email' END AS reason
  FROM c2),
clean_c AS (SELECT customer_id, name, email, country, signup_date FROM c3 WHERE reason IS NULL)"""

_PRODUCTS_CTE = f"""
p0 AS (
  SELECT line_no,
         {_clean_text('product_id')} AS product_id,
         {_clean_text('product_name')} AS product_name,
         {_case_map(_clean_text('category'), _CATEGORY)} AS category,
         {_num(_tr("replace(" + _na('price') + ", '$', '')"))} AS price
  FROM product_feed),
p1 AS (
  SELECT *, CASE WHEN price IS NULL OR price <= 0 THEN 'invalid price'
                 WHEN category IS NULL THEN 'unrecognised category' END AS r1
  FROM p0),
p2 AS (
  SELECT *, CASE WHEN r1 IS NOT NULL THEN r1
                 WHEN row_number() OVER (PARTITION BY product_id, r1 IS NULL ORDER BY line_no) > 1
                 THEN 'duplicate product_id' END AS reason
  FROM p1),
clean_p AS (SELECT product_id, product_name, category, price FROM p2 WHERE reason IS NULL)"""

_ORDER_TEXT = ", ".join(f"{_na(c)} AS {c}" for c in
                        ("order_id", "customer_id", "product_id", "quantity", "order_date",
                         "amount", "status"))

_STAGED_CTE = f"""
feed AS (SELECT {_ORDER_TEXT}, source_file, file_mtime, line_no FROM order_feed),
firstv AS (SELECT source_file, min(file_mtime) AS fm FROM order_feed GROUP BY source_file),
ledger AS (SELECT filename, min(CAST(timezone('UTC', loaded_at) AS DATE)) AS d
           FROM file_ledger GROUP BY filename),
staged AS (
  SELECT f.*, l.d IS NULL AS new_in_run, l.d AS load_day
  FROM feed f JOIN firstv v ON f.source_file = v.source_file AND f.file_mtime = v.fm
  LEFT JOIN ledger l ON l.filename = f.source_file)"""

_ORDERS_CTE = f"""
o0 AS (
  SELECT source_file, file_mtime, line_no, new_in_run, load_day,
         {_tr('order_id')} AS order_id, {_tr('customer_id')} AS customer_id,
         {_tr('product_id')} AS product_id,
         {_case_map(_tr('status'), _STATUS)} AS status,
         {_date(_tr('order_date'))} AS order_date,
         {_num(_tr('quantity'))} AS quantity,
         {_num(_tr("replace(" + _tr('amount') + ", '$', '')"))} AS amount
  FROM staged),
o1 AS (
  SELECT o0.*, row_number() OVER (PARTITION BY order_id
                                  ORDER BY new_in_run, load_day, source_file, line_no) AS rn,
         cc.customer_id IS NOT NULL AS c_found, cp.price AS price
  FROM o0
  LEFT JOIN (SELECT DISTINCT customer_id FROM clean_c) cc ON cc.customer_id = o0.customer_id
  LEFT JOIN clean_p cp ON cp.product_id = o0.product_id),
o2 AS (
  SELECT *, COALESCE(CAST(amount AS DECIMAL(38,12)), CAST(price * quantity AS DECIMAL(38,12))) AS amount_exact
  FROM o1),
o3 AS (
  SELECT *, CASE WHEN rn > 1 THEN 'duplicate order_id'
                 WHEN quantity IS NULL OR quantity < 1 THEN 'invalid quantity'
                 WHEN NOT c_found THEN 'unknown customer_id'
                 WHEN price IS NULL THEN 'unknown product_id'
                 WHEN status IS NULL THEN 'unknown status'
                 WHEN amount_exact IS NULL THEN 'missing amount after recompute' END AS reason
  FROM o2),
clean_o AS (
  SELECT order_id, customer_id, product_id, CAST(trunc(quantity) AS BIGINT) AS quantity,
         order_date, CAST(round_even(amount_exact, 2) AS DECIMAL(18,2)) AS amount, status,
         source_file
  FROM o3 WHERE reason IS NULL)"""

_EVENTS_CTE = """
e0 AS (
  SELECT rec_no, user_id, event, to_timestamp(floor(ts_ms / 1000)) AS event_ts, page,
         CASE WHEN user_id IS NULL OR user_id NOT IN (SELECT customer_id FROM clean_c WHERE customer_id IS NOT NULL)
              THEN 'unknown user_id' END AS reason
  FROM web_event_feed),
clean_e AS (SELECT rec_no, user_id, event, event_ts, page FROM e0 WHERE reason IS NULL)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_ALL = _with(_CUSTOMERS_CTE, _PRODUCTS_CTE, _STAGED_CTE, _ORDERS_CTE, _EVENTS_CTE)

# ------------------------------------------------------------ statements

SCAN_CSV_TEXT_SQL = f"SELECT {_ORDER_TEXT}, source_file, file_mtime, line_no FROM order_feed"

TRIM_STRINGS_SQL = ("SELECT " + ", ".join(f"{_clean_text(c)} AS {c}" for c in
                    ("customer_id", "name", "email", "country", "signup_date"))
                    + ", line_no FROM customer_feed")

NORMALIZE_EMAIL_SQL = f"SELECT line_no, lower({_clean_text('email')}) AS email FROM customer_feed"

NORMALIZE_COUNTRY_SQL = (f"SELECT line_no, {_case_map(_clean_text('country'), _COUNTRY)} AS country "
                         "FROM customer_feed")

NORMALIZE_CATEGORY_SQL = (f"SELECT line_no, {_case_map(_clean_text('category'), _CATEGORY)} "
                          "AS category FROM product_feed")

NORMALIZE_STATUS_SQL = (f"SELECT source_file, file_mtime, line_no, "
                        f"{_case_map(_clean_text('status'), _STATUS)} AS status FROM order_feed")

STANDARDIZE_DATES_SQL = (f"SELECT source_file, file_mtime, line_no, "
                         f"{_date(_clean_text('order_date'))} AS order_date FROM order_feed")

STANDARDIZE_PRICES_SQL = _with(_PRODUCTS_CTE) + " SELECT line_no, price FROM p0"

COERCE_QUANTITY_SQL = (f"SELECT source_file, file_mtime, line_no, "
                       f"{_num(_clean_text('quantity'))} AS quantity FROM order_feed")

_AMOUNT = _num(_tr("replace(" + _clean_text('amount') + ", '$', '')"))

COERCE_AMOUNT_SQL = f"SELECT source_file, file_mtime, line_no, {_AMOUNT} AS amount FROM order_feed"

FINALIZE_MEASURES_SQL = f"""
SELECT source_file, file_mtime, line_no, CAST(trunc(q) AS BIGINT) AS quantity,
       CAST(round_even(a, 2) AS DECIMAL(18,2)) AS amount
FROM (SELECT source_file, file_mtime, line_no, {_num(_clean_text('quantity'))} AS q,
             {_AMOUNT} AS a FROM order_feed)
WHERE q IS NOT NULL AND a IS NOT NULL"""

EPOCH_TO_TIMESTAMP_SQL = ("SELECT rec_no, to_timestamp(floor(ts_ms / 1000)) AS event_ts "
                          "FROM web_event_feed")

VALUES_OUTSIDE_DOMAIN_SQL = f"""
SELECT DISTINCT {_clean_text('status')} AS value FROM order_feed
WHERE {_clean_text('status')} IS NULL
   OR {_clean_text('status')} NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')"""

REJECT_MALFORMED_EMAIL_SQL = _with(_CUSTOMERS_CTE) + """
SELECT line_no, email, CASE WHEN r1 = 'malformed email' THEN r1 END AS reason FROM c1"""

REJECT_UNKNOWN_COUNTRY_SQL = _with(_CUSTOMERS_CTE) + """
SELECT line_no, country, CASE WHEN country IS NULL THEN 'unknown country' END AS reason FROM c0"""

REJECT_INVALID_PRICE_SQL = _with(_PRODUCTS_CTE) + """
SELECT line_no, price, CASE WHEN price IS NULL OR price <= 0 THEN 'invalid price' END AS reason
FROM p0"""

REJECT_UNKNOWN_CATEGORY_SQL = _with(_PRODUCTS_CTE) + """
SELECT line_no, category, CASE WHEN category IS NULL THEN 'unrecognised category' END AS reason
FROM p0"""

REJECT_INVALID_QUANTITY_SQL = f"""
SELECT source_file, file_mtime, line_no, q AS quantity,
       CASE WHEN q IS NULL OR q < 1 THEN 'invalid quantity' END AS reason
FROM (SELECT source_file, file_mtime, line_no, {_num(_clean_text('quantity'))} AS q FROM order_feed)"""

REJECT_UNKNOWN_STATUS_SQL = f"""
SELECT source_file, file_mtime, line_no, s AS status,
       CASE WHEN s IS NULL THEN 'unknown status' END AS reason
FROM (SELECT source_file, file_mtime, line_no,
             {_case_map(_clean_text('status'), _STATUS)} AS s FROM order_feed)"""

REJECT_MISSING_AMOUNT_SQL = f"""
SELECT source_file, file_mtime, line_no, CAST(amt AS DECIMAL(38,6)) AS amount,
       CASE WHEN amt IS NULL THEN 'missing amount after recompute' END AS reason
FROM (SELECT o.source_file, o.file_mtime, o.line_no,
             COALESCE(CAST(o.a AS DECIMAL(38,12)), CAST(p.price * o.q AS DECIMAL(38,12))) AS amt
      FROM (SELECT source_file, file_mtime, line_no, {_clean_text('product_id')} AS product_id,
                   {_num(_clean_text('quantity'))} AS q, {_AMOUNT} AS a FROM order_feed) o
      LEFT JOIN wh_products p ON p.product_id = o.product_id
      WHERE o.q >= 1)"""

DEDUP_CUSTOMER_ID_SQL = _with(_CUSTOMERS_CTE) + " SELECT line_no, customer_id, r2 AS reason FROM c2"

DEDUP_CUSTOMER_EMAIL_SQL = _with(_CUSTOMERS_CTE) + " SELECT line_no, email, reason FROM c3"

DEDUP_PRODUCT_ID_SQL = _with(_PRODUCTS_CTE) + " SELECT line_no, product_id, reason FROM p2"

DEDUP_ORDER_ID_SQL = _with(_CUSTOMERS_CTE, _PRODUCTS_CTE, _STAGED_CTE, _ORDERS_CTE) + """
SELECT source_file, line_no, order_id,
       CASE WHEN rn > 1 THEN 'duplicate order_id' END AS reason FROM o1"""

ORDERS_CUSTOMER_FK_SQL = _with(_CUSTOMERS_CTE, _PRODUCTS_CTE, _STAGED_CTE, _ORDERS_CTE) + """
SELECT source_file, line_no, customer_id,
       CASE WHEN NOT c_found THEN 'unknown customer_id' END AS reason FROM o1"""

ORDERS_PRODUCT_FK_SQL = _with(_CUSTOMERS_CTE, _PRODUCTS_CTE, _STAGED_CTE, _ORDERS_CTE) + """
SELECT source_file, line_no, product_id,
       CASE WHEN price IS NULL THEN 'unknown product_id' END AS reason FROM o1"""

EVENTS_USER_FK_SQL = _with(_CUSTOMERS_CTE, _EVENTS_CTE) + " SELECT rec_no, user_id, reason FROM e0"

IMPUTE_AMOUNT_SQL = _with(_CUSTOMERS_CTE, _PRODUCTS_CTE, _STAGED_CTE, _ORDERS_CTE) + """
SELECT source_file, line_no, CAST(amount_exact AS DECIMAL(38,6)) AS amount,
       (amount IS NULL AND amount_exact IS NOT NULL) AS imputed FROM o2"""

STAR_JOIN_SQL = """
SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.amount, o.status,
       c.country, p.category
FROM wh_orders o JOIN wh_customers c ON c.customer_id = o.customer_id
JOIN wh_products p ON p.product_id = o.product_id"""

CLEAN_CUSTOMERS_SQL = _with(_CUSTOMERS_CTE) + " SELECT * FROM clean_c"

CLEAN_PRODUCTS_SQL = _with(_PRODUCTS_CTE) + " SELECT * FROM clean_p"

CLEAN_ORDERS_SQL = _with(_CUSTOMERS_CTE, _PRODUCTS_CTE, _STAGED_CTE, _ORDERS_CTE) + \
    " SELECT * FROM clean_o"

CLEAN_WEB_EVENTS_SQL = _with(_CUSTOMERS_CTE, _EVENTS_CTE) + " SELECT * FROM clean_e"

SCAN_WITH_LINEAGE_SQL = _with(_STAGED_CTE) + """
SELECT order_id, customer_id, product_id, quantity, order_date, amount, status, source_file,
       file_mtime, line_no,
       row_number() OVER (ORDER BY new_in_run, load_day, source_file, line_no) AS staged_pos
FROM staged"""

PENDING_FILES_SQL = """
SELECT source_file, min(file_mtime) AS first_mtime, count(DISTINCT file_mtime) AS versions,
       count(*) FILTER (WHERE file_mtime = fm) AS data_rows
FROM (SELECT *, min(file_mtime) OVER (PARTITION BY source_file) AS fm FROM order_feed)
WHERE source_file NOT IN (SELECT filename FROM file_ledger)
GROUP BY source_file"""

REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, count(o.order_id) AS order_count,
       CAST(round(sum(o.amount), 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sign(sum(o.amount)) * ((abs(CAST(sum(o.amount) * 100 AS HUGEINT)) * 2 + count(o.amount))
            // (count(o.amount) * 2)) / 100 AS DECIMAL(38,2)) AS avg_order_value
FROM wh_orders o JOIN wh_products p ON p.product_id = o.product_id
GROUP BY p.category ORDER BY total_revenue DESC, category"""

TOP_CUSTOMERS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC, customer_id) AS INTEGER) AS rank, *
  FROM (SELECT c.customer_id, c.name, c.country, count(o.order_id) AS order_count,
               CAST(round(sum(o.amount), 2) AS DECIMAL(38,2)) AS lifetime_value,
               max(o.order_date) AS last_order_date
        FROM wh_orders o JOIN wh_customers c ON c.customer_id = o.customer_id
        GROUP BY c.customer_id, c.name, c.country))
WHERE rank <= 10 ORDER BY rank"""

DAILY_ORDER_TREND_SQL = """
SELECT order_date, count(*) AS orders, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM wh_orders GROUP BY order_date ORDER BY order_date"""

REVENUE_BY_COUNTRY_SQL = """
SELECT c.country, count(o.order_id) AS orders,
       CAST(round(sum(o.amount), 2) AS DECIMAL(38,2)) AS revenue
FROM wh_orders o JOIN wh_customers c ON c.customer_id = o.customer_id
GROUP BY c.country ORDER BY revenue DESC, country"""

ORDER_STATUS_BREAKDOWN_SQL = """
SELECT status, count(*) AS count, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS value
FROM wh_orders GROUP BY status ORDER BY count DESC, status"""

_REJECTS = """
rejects AS (
  SELECT 'rej_customers' AS table_name, reason FROM c3 WHERE reason IS NOT NULL
  UNION ALL SELECT 'rej_products', reason FROM p2 WHERE reason IS NOT NULL
  UNION ALL SELECT 'rej_orders', reason FROM o3 WHERE reason IS NOT NULL
  UNION ALL SELECT 'rej_web_events', reason FROM e0 WHERE reason IS NOT NULL)"""

REJECTS_SUMMARY_SQL = _ALL + "," + _REJECTS + """
SELECT table_name, reason, count(*) AS rows FROM rejects GROUP BY table_name, reason"""

REJECT_RATE_BY_FILE_SQL = _with(_CUSTOMERS_CTE, _PRODUCTS_CTE, _STAGED_CTE, _ORDERS_CTE) + """,
per AS (SELECT source_file, reason, count(*) AS n FROM o3 GROUP BY source_file, reason),
top AS (SELECT source_file, reason AS top_reason FROM (
          SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY n DESC, reason) AS k
          FROM per WHERE reason IS NOT NULL) WHERE k = 1)
SELECT p.source_file, CAST(sum(n) AS BIGINT) AS staged_rows,
       CAST(coalesce(sum(n) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS clean_rows,
       CAST(coalesce(sum(n) FILTER (WHERE reason IS NOT NULL), 0) AS BIGINT) AS rejected_rows,
       CAST(coalesce(sum(n) FILTER (WHERE reason IS NOT NULL), 0) AS DOUBLE) / sum(n) AS reject_share,
       any_value(t.top_reason) AS top_reason
FROM per p LEFT JOIN top t ON t.source_file = p.source_file
GROUP BY p.source_file"""

GATE_NON_EMPTY_SQL = _ALL + """
SELECT 'customers' AS subject, count(*) AS observed, count(*) > 0 AS passed FROM clean_c
UNION ALL SELECT 'products', count(*), count(*) > 0 FROM clean_p
UNION ALL SELECT 'orders', count(*), count(*) > 0 FROM clean_o
UNION ALL SELECT 'web_events', count(*), count(*) > 0 FROM clean_e"""

GATE_MIN_ROWS_SQL = """
SELECT 'min_rows_customers' AS gate, count(*) AS observed, count(*) >= 10 AS passed FROM wh_customers
UNION ALL SELECT 'min_rows_products', count(*), count(*) >= 5 FROM wh_products
UNION ALL SELECT 'min_rows_orders', count(*), count(*) >= 10 FROM wh_orders"""

GATE_NULL_PRIMARY_KEYS_SQL = """
SELECT 'wh_customers.customer_id' AS subject, count(*) FILTER (WHERE customer_id IS NULL) AS observed,
       count(*) FILTER (WHERE customer_id IS NULL) = 0 AS passed FROM wh_customers
UNION ALL SELECT 'wh_products.product_id', count(*) FILTER (WHERE product_id IS NULL),
       count(*) FILTER (WHERE product_id IS NULL) = 0 FROM wh_products
UNION ALL SELECT 'wh_orders.order_id', count(*) FILTER (WHERE order_id IS NULL),
       count(*) FILTER (WHERE order_id IS NULL) = 0 FROM wh_orders"""

GATE_ORPHAN_FOREIGN_KEYS_SQL = """
SELECT subject, observed, observed = 0 AS passed FROM (
  SELECT 'wh_orders.customer_id' AS subject,
         (SELECT count(*) FROM wh_orders WHERE customer_id NOT IN (SELECT customer_id FROM wh_customers)) AS observed
  UNION ALL SELECT 'wh_orders.product_id',
         (SELECT count(*) FROM wh_orders WHERE product_id NOT IN (SELECT product_id FROM wh_products))
  UNION ALL SELECT 'wh_web_events.user_id',
         (SELECT count(*) FROM wh_web_events WHERE user_id NOT IN (SELECT customer_id FROM wh_customers)))"""

GATE_AMOUNTS_POSITIVE_SQL = """
SELECT count(*) FILTER (WHERE amount <= 0) AS observed,
       count(*) FILTER (WHERE amount <= 0) = 0 AS passed FROM wh_orders"""

GATE_QUANTITY_POSITIVE_SQL = """
SELECT count(*) FILTER (WHERE quantity < 1) AS observed,
       count(*) FILTER (WHERE quantity < 1) = 0 AS passed FROM wh_orders"""

GATE_DUPLICATE_ORDER_IDS_SQL = """
SELECT count(*) AS observed, count(*) = 0 AS passed
FROM (SELECT order_id FROM wh_orders GROUP BY order_id HAVING count(*) > 1)"""

GATE_STATUS_VALUES_SQL = """
SELECT count(*) AS observed, count(*) = 0 AS passed
FROM (SELECT DISTINCT status FROM wh_orders
      WHERE status IS NULL OR status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled'))"""

GATE_TOTALS_RECONCILE_SQL = """
SELECT CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS observed,
       coalesce(round(sum(amount), 2) > 0, false) AS passed FROM wh_orders"""

GATE_REJECTS_HAVE_ROWS_SQL = _ALL + "," + _REJECTS + """
SELECT count(*) AS observed, count(*) > 0 AS passed FROM rejects"""

_PROFILE_PARTS = []
for _table, _cols, _csv in (
        ("customer_feed", ("customer_id", "name", "email", "country", "signup_date"), True),
        ("product_feed", ("product_id", "product_name", "category", "price"), True),
        ("order_feed", ("order_id", "customer_id", "product_id", "quantity", "order_date",
                        "amount", "status"), True),
        ("web_event_feed", ("user_id", "event", "ts_ms", "page"), False)):
    for _c in _cols:
        _v = f"CAST({_c} AS VARCHAR)"
        _miss = f"({_v} IS NULL OR {_v} IN ({_NA}))" if _csv else f"({_v} IS NULL)"
        _fmt = _date_fmt(_tr(_v))
        _PROFILE_PARTS.append(f"""
SELECT '{_table}' AS table_name, '{_c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {_miss}) AS missing,
       CAST(count(*) FILTER (WHERE {_miss}) AS DOUBLE) / count(*) AS missing_share,
       count(DISTINCT CASE WHEN NOT {_miss} THEN {_v} END) AS distinct_values,
       count(*) FILTER (WHERE regexp_matches({_v}, '^[{_TRIM_WS}]|[{_TRIM_WS}]$')) AS padded,
       count(*) FILTER (WHERE starts_with({_tr(_v)}, '$')) AS dollar,
       count(*) FILTER (WHERE {_fmt} = 1) AS iso_dates,
       count(*) FILTER (WHERE {_fmt} = 2) AS us_dates,
       count(*) FILTER (WHERE {_fmt} = 3) AS mon_dates,
       count(*) FILTER (WHERE {_fmt} = 4) AS dayfirst_dates
FROM {_table}""")

PROFILE_COLUMNS_SQL = " UNION ALL ".join(_PROFILE_PARTS)

UPSERT_SQL = _with(_CUSTOMERS_CTE, _PRODUCTS_CTE, _STAGED_CTE, _ORDERS_CTE) + """
SELECT order_id, customer_id, product_id, quantity, order_date, amount, status FROM wh_orders
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM clean_o WHERE order_id IS NOT NULL)
UNION ALL
SELECT order_id, customer_id, product_id, quantity, order_date, amount, status FROM clean_o"""

LOAD_ORDERS_SQL = UPSERT_SQL

LOAD_CUSTOMERS_SQL = _with(_CUSTOMERS_CTE) + """
SELECT * FROM wh_customers w
WHERE NOT EXISTS (SELECT 1 FROM clean_c b WHERE b.customer_id = w.customer_id)
  AND NOT EXISTS (SELECT 1 FROM clean_c b WHERE b.email = w.email)
UNION ALL SELECT * FROM clean_c"""

LOAD_PRODUCTS_SQL = _with(_PRODUCTS_CTE) + """
SELECT * FROM wh_products w
WHERE NOT EXISTS (SELECT 1 FROM clean_p b WHERE b.product_id = w.product_id)
UNION ALL SELECT * FROM clean_p"""

SURROGATE_KEY_SQL = _with(_CUSTOMERS_CTE, _EVENTS_CTE) + """
SELECT rec_no, CAST((SELECT coalesce(max(id), 0) FROM wh_web_events)
                    + row_number() OVER (ORDER BY rec_no) AS BIGINT) AS id
FROM clean_e"""

LOAD_WEB_EVENTS_SQL = _with(_CUSTOMERS_CTE, _EVENTS_CTE) + """
SELECT CAST((SELECT coalesce(max(id), 0) FROM wh_web_events)
            + row_number() OVER (ORDER BY rec_no) AS BIGINT) AS id,
       user_id, event, event_ts, page
FROM clean_e
UNION ALL
SELECT id, user_id, event, event_ts, page FROM wh_web_events
WHERE NOT EXISTS (SELECT 1 FROM clean_e)"""



# ------------------------------------------------- staging and whole runs

STAGE_CUSTOMERS_SQL = ("SELECT " + ", ".join(f"{_na(c)} AS {c}" for c in
                       ("customer_id", "name", "email", "country", "signup_date"))
                       + ", line_no FROM customer_feed")

STAGE_PRODUCTS_SQL = ("SELECT " + ", ".join(f"{_na(c)} AS {c}" for c in
                      ("product_id", "product_name", "category", "price"))
                      + ", line_no FROM product_feed")

STAGE_WEB_EVENTS_SQL = "SELECT user_id, event, ts_ms, page, rec_no FROM web_event_feed"

EXTRACT_ALL_SQL = """
WITH firstv AS (SELECT source_file, min(file_mtime) AS fm FROM order_feed GROUP BY source_file),
fresh AS (SELECT f.source_file FROM order_feed f JOIN firstv v
          ON f.source_file = v.source_file AND f.file_mtime = v.fm
          WHERE f.source_file NOT IN (SELECT filename FROM file_ledger))
SELECT 'customers' AS source, (SELECT count(*) FROM customer_feed) AS rows_staged,
       CAST(NULL AS BIGINT) AS files_staged
UNION ALL SELECT 'products', (SELECT count(*) FROM product_feed), NULL
UNION ALL SELECT 'orders', (SELECT count(*) FROM fresh), (SELECT count(DISTINCT source_file) FROM fresh)
UNION ALL SELECT 'web_events', (SELECT count(*) FROM web_event_feed), NULL"""

TRANSFORM_ALL_SQL = _ALL + """
SELECT 'customers' AS entity, coalesce(reason, 'clean') AS outcome, count(*) AS rows FROM c3 GROUP BY 2
UNION ALL SELECT 'products', coalesce(reason, 'clean'), count(*) FROM p2 GROUP BY 2
UNION ALL SELECT 'orders', coalesce(reason, 'clean'), count(*) FROM o3 GROUP BY 2
UNION ALL SELECT 'web_events', coalesce(reason, 'clean'), count(*) FROM e0 GROUP BY 2"""

_CANDIDATES = """,
cand_c AS (
  SELECT * FROM wh_customers w
  WHERE NOT EXISTS (SELECT 1 FROM clean_c b WHERE b.customer_id = w.customer_id)
    AND NOT EXISTS (SELECT 1 FROM clean_c b WHERE b.email = w.email)
  UNION ALL SELECT * FROM clean_c),
cand_p AS (
  SELECT * FROM wh_products w
  WHERE NOT EXISTS (SELECT 1 FROM clean_p b WHERE b.product_id = w.product_id)
  UNION ALL SELECT * FROM clean_p),
cand_o AS (
  SELECT order_id, customer_id, product_id, quantity, order_date, amount, status FROM wh_orders
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM clean_o WHERE order_id IS NOT NULL)
  UNION ALL
  SELECT order_id, customer_id, product_id, quantity, order_date, amount, status FROM clean_o),
cand_e AS (
  SELECT user_id, event, event_ts, page FROM clean_e
  UNION ALL
  SELECT user_id, event, event_ts, page FROM wh_web_events WHERE NOT EXISTS (SELECT 1 FROM clean_e))"""

# The four merged tables of a load: cand_c, cand_p, cand_o and cand_e.
MERGED = _ALL + _CANDIDATES

LOAD_ALL_SQL = _ALL + _CANDIDATES + """
SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM clean_c) AS rows_written,
       (SELECT count(*) FROM cand_c) AS rows_after
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM clean_p), (SELECT count(*) FROM cand_p)
UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM clean_o), (SELECT count(*) FROM cand_o)
UNION ALL SELECT 'fct_web_events', (SELECT count(*) FROM clean_e), (SELECT count(*) FROM cand_e)"""

_REQUIRED = (("dim_customers", "cand_c", ("name", "email", "country")),
             ("dim_products", "cand_p", ("product_name", "category", "price")),
             ("fact_orders", "cand_o", ("customer_id", "product_id", "quantity", "order_date",
                                        "amount", "status")),
             ("fct_web_events", "cand_e", ("user_id", "event", "event_ts")))

SCHEMA_CONTRACT_SQL = _ALL + _CANDIDATES + " " + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
    f"count(*) FILTER (WHERE {col} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {col} IS NULL) = 0 AS ok FROM {cte}"
    for table, cte, cols in _REQUIRED for col in cols)

REVENUE_AFTER_LOAD_SQL = _ALL + _CANDIDATES + """
SELECT p.category, count(o.order_id) AS order_count,
       CAST(round(sum(o.amount), 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sign(sum(o.amount)) * ((abs(CAST(sum(o.amount) * 100 AS HUGEINT)) * 2 + count(o.amount))
            // (count(o.amount) * 2)) / 100 AS DECIMAL(38,2)) AS avg_order_value
FROM cand_o o JOIN cand_p p ON p.product_id = o.product_id
GROUP BY p.category"""

GATE_SUITE_SQL = _ALL + "," + _REJECTS + """,
g AS (
  SELECT 1 AS position, 'min_rows_customers' AS gate, (SELECT count(*) >= 10 FROM wh_customers) AS passed
  UNION ALL SELECT 2, 'min_rows_products', (SELECT count(*) >= 5 FROM wh_products)
  UNION ALL SELECT 3, 'min_rows_orders', (SELECT count(*) >= 10 FROM wh_orders)
  UNION ALL SELECT 4, 'no_null_primary_keys',
    (SELECT count(*) = 0 FROM wh_customers WHERE customer_id IS NULL)
    AND (SELECT count(*) = 0 FROM wh_products WHERE product_id IS NULL)
    AND (SELECT count(*) = 0 FROM wh_orders WHERE order_id IS NULL)
  UNION ALL SELECT 5, 'no_orphan_foreign_keys',
    (SELECT count(*) = 0 FROM wh_orders WHERE customer_id NOT IN (SELECT customer_id FROM wh_customers))
    AND (SELECT count(*) = 0 FROM wh_orders WHERE product_id NOT IN (SELECT product_id FROM wh_products))
    AND (SELECT count(*) = 0 FROM wh_web_events WHERE user_id NOT IN (SELECT customer_id FROM wh_customers))
  UNION ALL SELECT 6, 'amounts_positive', (SELECT count(*) = 0 FROM wh_orders WHERE amount <= 0)
  UNION ALL SELECT 7, 'quantity_positive', (SELECT count(*) = 0 FROM wh_orders WHERE quantity < 1)
  UNION ALL SELECT 8, 'no_duplicate_order_ids',
    (SELECT count(*) = 0 FROM (SELECT order_id FROM wh_orders GROUP BY order_id HAVING count(*) > 1))
  UNION ALL SELECT 9, 'status_values',
    (SELECT count(*) = 0 FROM (SELECT DISTINCT status FROM wh_orders
     WHERE status IS NULL OR status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')))
  UNION ALL SELECT 10, 'totals_reconcile',
    (SELECT coalesce(round(sum(amount), 2) > 0, false) FROM wh_orders)
  UNION ALL SELECT 11, 'rejects_have_rows', (SELECT count(*) > 0 FROM rejects))
SELECT CAST(position AS INTEGER) AS position, gate, passed FROM g
WHERE position <= coalesce((SELECT min(position) FROM g WHERE NOT passed), 11)"""

REPORT_TABLES_SQL = _ALL + "," + _REJECTS + """
SELECT CAST(1 AS INTEGER) AS position, 'revenue_by_category' AS report,
       (SELECT count(DISTINCT p.category) FROM wh_orders o JOIN wh_products p USING (product_id)) AS rows
UNION ALL SELECT 2, 'top_customers',
       (SELECT least(10, count(DISTINCT c.customer_id)) FROM wh_orders o JOIN wh_customers c USING (customer_id))
UNION ALL SELECT 3, 'daily_order_trend', (SELECT count(*) FROM (SELECT DISTINCT order_date FROM wh_orders))
UNION ALL SELECT 4, 'revenue_by_country',
       (SELECT count(DISTINCT c.country) FROM wh_orders o JOIN wh_customers c USING (customer_id))
UNION ALL SELECT 5, 'order_status_breakdown', (SELECT count(*) FROM (SELECT DISTINCT status FROM wh_orders))
UNION ALL SELECT 6, 'rejects_summary',
       (SELECT count(*) FROM (SELECT DISTINCT table_name, reason FROM rejects))"""



def _gates_over(c: str, p: str, o: str, e: str) -> str:
    return f""",
cg AS (
  SELECT 1 AS position, 'min_rows_customers' AS gate, (SELECT count(*) >= 10 FROM {c}) AS passed
  UNION ALL SELECT 2, 'min_rows_products', (SELECT count(*) >= 5 FROM {p})
  UNION ALL SELECT 3, 'min_rows_orders', (SELECT count(*) >= 10 FROM {o})
  UNION ALL SELECT 4, 'no_null_primary_keys',
    (SELECT count(*) = 0 FROM {c} WHERE customer_id IS NULL)
    AND (SELECT count(*) = 0 FROM {p} WHERE product_id IS NULL)
    AND (SELECT count(*) = 0 FROM {o} WHERE order_id IS NULL)
  UNION ALL SELECT 5, 'no_orphan_foreign_keys',
    (SELECT count(*) = 0 FROM {o} WHERE customer_id NOT IN (SELECT customer_id FROM {c}))
    AND (SELECT count(*) = 0 FROM {o} WHERE product_id NOT IN (SELECT product_id FROM {p}))
    AND (SELECT count(*) = 0 FROM {e} WHERE user_id NOT IN (SELECT customer_id FROM {c}))
  UNION ALL SELECT 6, 'amounts_positive', (SELECT count(*) = 0 FROM {o} WHERE amount <= 0)
  UNION ALL SELECT 7, 'quantity_positive', (SELECT count(*) = 0 FROM {o} WHERE quantity < 1)
  UNION ALL SELECT 8, 'no_duplicate_order_ids',
    (SELECT count(*) = 0 FROM (SELECT order_id FROM {o} GROUP BY order_id HAVING count(*) > 1))
  UNION ALL SELECT 9, 'status_values',
    (SELECT count(*) = 0 FROM (SELECT DISTINCT status FROM {o}
     WHERE status IS NULL OR status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')))
  UNION ALL SELECT 10, 'totals_reconcile', (SELECT coalesce(round(sum(amount), 2) > 0, false) FROM {o})
  UNION ALL SELECT 11, 'rejects_have_rows', (SELECT count(*) > 0 FROM rejects))"""


_CONTRACT_NULLS = " + ".join(
    f"(SELECT count(*) FROM {cte} WHERE {col} IS NULL)"
    for _, cte, cols in _REQUIRED for col in cols)

ETL_END_TO_END_SQL = _ALL + "," + _REJECTS + _CANDIDATES + _gates_over(
    "cand_c", "cand_p", "cand_o", "cand_e") + f""",
counts AS (SELECT (SELECT count(*) FROM clean_c) AS cc, (SELECT count(*) FROM clean_p) AS cp,
                  (SELECT count(*) FROM clean_o) AS co, (SELECT count(*) FROM clean_e) AS ce),
verdict AS (
  SELECT CASE WHEN least(cc, cp, co, ce) = 0 THEN 'failed_quality_gate'
              WHEN ({_CONTRACT_NULLS}) > 0 THEN 'failed'
              WHEN EXISTS (SELECT 1 FROM cg WHERE NOT passed) THEN 'failed_quality_gate'
              ELSE 'success' END AS status, * FROM counts)
SELECT status,
       CASE WHEN status = 'failed_quality_gate' AND least(cc, cp, co, ce) > 0
            THEN (SELECT gate FROM cg WHERE NOT passed ORDER BY position LIMIT 1) END AS failed_gate,
       cc AS customers_clean, cp AS products_clean, co AS orders_clean, ce AS web_events_clean
FROM verdict"""

LATE_FILES_SQL = """
SELECT source_file, file_date, first_mtime, lag_days, rows FROM (
  SELECT v.source_file, CAST(try_strptime(regexp_extract(v.source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1),
                                     '%Y-%m-%d') AS DATE) AS file_date,
         v.fm AS first_mtime,
         date_diff('day', CAST(try_strptime(regexp_extract(v.source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1),
                                     '%Y-%m-%d') AS DATE), CAST(timezone('UTC', v.fm) AS DATE)) AS lag_days,
         (SELECT count(*) FROM order_feed f WHERE f.source_file = v.source_file
                                               AND f.file_mtime = v.fm) AS rows
  FROM (SELECT source_file, min(file_mtime) AS fm FROM order_feed GROUP BY source_file) v)
WHERE lag_days > 1"""

REJECTS_BY_DAY_SQL = _with(_CUSTOMERS_CTE, _PRODUCTS_CTE, _STAGED_CTE, _ORDERS_CTE) + """
SELECT order_date, reason, count(*) AS rows FROM o3 WHERE reason IS NOT NULL
GROUP BY order_date, reason"""

# Post-load gates in the order they run.
_GATES = ("min_rows_customers", "min_rows_products", "min_rows_orders", "no_null_primary_keys",
          "no_orphan_foreign_keys", "amounts_positive", "quantity_positive",
          "no_duplicate_order_ids", "status_values", "totals_reconcile", "rejects_have_rows")

AUDIT_HISTORY_SQL = f"""
WITH r AS (
  SELECT *, count(*) FILTER (WHERE status = 'success') OVER (ORDER BY started_at, run_id) AS successes
  FROM run_log)
SELECT run_id, started_at, status,
       CASE WHEN status = 'failed_quality_gate' AND load_counts IS NOT NULL
            THEN list_filter([{", ".join(f"'{g}'" for g in _GATES)}],
                             lambda g: NOT list_contains(gates_passed, g))[1] END AS failed_gate,
       transform_counts.customers AS customers_clean, transform_counts.products AS products_clean,
       transform_counts.orders AS orders_clean, transform_counts.web_events AS web_events_clean,
       count(*) FILTER (WHERE status <> 'success')
         OVER (PARTITION BY successes ORDER BY started_at, run_id) AS failures_in_row
FROM r"""

BROWSE_TO_ORDER_SQL = f"""
WITH interest AS (
  SELECT e.user_id, p.product_id, p.category,
         min(CAST(timezone('UTC', e.event_ts) AS DATE)) AS first_day
  FROM wh_web_events e JOIN wh_products p ON e.page = '/product/' || p.product_id
  WHERE lower({_tr('e.event')}) = 'view' GROUP BY ALL),
outcome AS (
  SELECT i.category, count(o.customer_id) > 0 AS converted, sum(o.amount) AS revenue
  FROM interest i LEFT JOIN wh_orders o ON o.customer_id = i.user_id
   AND o.product_id = i.product_id AND o.order_date >= i.first_day
  GROUP BY i.user_id, i.product_id, i.category)
SELECT category, count(*) AS interests, count(*) FILTER (WHERE converted) AS converted,
       count(*) FILTER (WHERE converted) / count(*) AS conversion,
       coalesce(sum(revenue), 0) AS revenue
FROM outcome GROUP BY category"""

CUSTOMER_IDENTITIES_SQL = _with(_CUSTOMERS_CTE).replace("WITH", "WITH RECURSIVE", 1) + f""",
records AS (SELECT customer_id, email FROM wh_customers WHERE customer_id IS NOT NULL
            UNION SELECT customer_id, email FROM c0 WHERE customer_id IS NOT NULL),
linked AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
           FROM records a JOIN records b ON a.email = b.email
           WHERE regexp_full_match(a.email, '{_EMAIL}')),
reach AS (SELECT DISTINCT customer_id AS id, customer_id AS other FROM records
          UNION SELECT r.id, l.b FROM reach r JOIN linked l ON l.a = r.other),
ids AS (SELECT id, min(other) AS identity_id, count(*) AS n FROM reach GROUP BY id),
spent AS (SELECT i.identity_id, sum(o.amount) AS v FROM ids i JOIN wh_orders o
          ON o.customer_id = i.id GROUP BY i.identity_id)
SELECT id AS customer_id, identity_id, n AS id_count, coalesce(v, 0) AS identity_value
FROM ids LEFT JOIN spent USING (identity_id)"""

STALE_ORDERS_SQL = _with(_CUSTOMERS_CTE, _PRODUCTS_CTE, _STAGED_CTE, _ORDERS_CTE) + """
SELECT w.order_id, w.customer_id, w.order_date, w.amount, w.status,
       coalesce(o.reason, 'not in the files') AS cause
FROM wh_orders w LEFT JOIN o3 o ON o.order_id = w.order_id AND o.rn = 1
WHERE w.order_id IS NOT NULL
  AND w.order_id NOT IN (SELECT order_id FROM clean_o WHERE order_id IS NOT NULL)"""


def _changes(table: str, before: str, after: str, key: str, columns: tuple) -> str:
    differing = ", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in columns)
    return f"""
SELECT * FROM (
  SELECT '{table}' AS table_name, coalesce(a.{key}, b.{key}) AS row_key,
         CASE WHEN b.{key} IS NULL THEN 'added' WHEN a.{key} IS NULL THEN 'removed'
              ELSE 'changed' END AS change,
         CASE WHEN a.{key} IS NULL OR b.{key} IS NULL THEN []
              ELSE list_filter([{differing}], lambda c: c IS NOT NULL) END AS changed_columns
  FROM (SELECT * FROM {before} WHERE {key} IS NOT NULL) b
  FULL JOIN (SELECT * FROM {after} WHERE {key} IS NOT NULL) a ON a.{key} = b.{key})
WHERE change <> 'changed' OR len(changed_columns) > 0"""


WAREHOUSE_CHANGES_SQL = _ALL + _CANDIDATES + " UNION ALL ".join((
    _changes("dim_customers", "wh_customers", "cand_c", "customer_id",
             ("name", "email", "country", "signup_date")),
    _changes("dim_products", "wh_products", "cand_p", "product_id",
             ("product_name", "category", "price")),
    _changes("fact_orders", "wh_orders", "cand_o", "order_id",
             ("customer_id", "product_id", "quantity", "order_date", "amount", "status"))))

MISSED_CORRECTIONS_SQL = f"""
WITH v AS (SELECT source_file, min(file_mtime) AS first, max(file_mtime) AS last FROM order_feed
           GROUP BY source_file HAVING min(file_mtime) < max(file_mtime)),
r AS (SELECT f.source_file, f.file_mtime = v.last AS later, v.last AS rewritten_at, f.line_no,
             {_clean_text('order_id')} AS order_id, {_clean_text('customer_id')} AS customer_id,
             {_clean_text('product_id')} AS product_id, {_num(_clean_text('quantity'))} AS quantity,
             {_date(_clean_text('order_date'))} AS order_date,
             {_num(_tr("replace(" + _clean_text('amount') + ", '$', '')"))} AS amount,
             {_case_map(_clean_text('status'), _STATUS)} AS status
      FROM order_feed f JOIN v USING (source_file) WHERE f.file_mtime IN (v.first, v.last)),
one AS (SELECT * FROM r WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY source_file, later, order_id ORDER BY line_no) = 1)
""" + _changes("", "(SELECT *, source_file || chr(10) || order_id AS k FROM one WHERE NOT later)",
               "(SELECT *, source_file || chr(10) || order_id AS k FROM one WHERE later)", "k",
               ("customer_id", "product_id", "quantity", "order_date", "amount", "status"))
MISSED_CORRECTIONS_SQL = MISSED_CORRECTIONS_SQL.replace(
    "SELECT * FROM (", "SELECT split_part(row_key, chr(10), 1) AS source_file, split_part(row_key, chr(10), 2) AS order_id, "
    "change, changed_columns, (SELECT last FROM v WHERE source_file = split_part(row_key, chr(10), 1)) AS rewritten_at\nFROM (", 1)

PURCHASE_PATHS_SQL = f"""
WITH e AS (SELECT user_id, lower({_tr('event')}) AS event, event_ts, page, min(id) AS id
           FROM wh_web_events GROUP BY ALL),
j AS (SELECT *, count(*) FILTER (WHERE event = 'purchase') OVER (
        PARTITION BY user_id ORDER BY event_ts, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n FROM e),
s AS (SELECT * FROM j QUALIFY row_number() OVER (PARTITION BY user_id, n, event ORDER BY event_ts, id) = 1),
p AS (SELECT user_id, string_agg(event, ' > ' ORDER BY event_ts, id) AS path,
             epoch_us(max(event_ts)) - epoch_us(min(event_ts)) AS micros
      FROM s GROUP BY user_id, n HAVING bool_or(event = 'purchase'))
SELECT path, count(*) AS purchases, count(DISTINCT user_id) AS customers, sum(micros) / count(*) / 1000000 AS avg_seconds
FROM p GROUP BY path"""

# Groups grow by one product at a time, in the order of ids.
BOUGHT_TOGETHER_SQL = """
WITH RECURSIVE b AS (SELECT DISTINCT customer_id, product_id FROM wh_orders),
t AS (SELECT count(DISTINCT customer_id) AS n FROM b),
p AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id
      HAVING count(*) >= 2 AND count(*) * 100 >= (SELECT n FROM t)),
g AS (SELECT [product_id] AS ids, n, n / (SELECT n FROM t) AS chance FROM p
      UNION ALL
      SELECT list_append(g.ids, p.product_id), k.n, g.chance * p.n / (SELECT n FROM t)
      FROM g JOIN p ON p.product_id > g.ids[-1], LATERAL (
        SELECT count(*) AS n FROM (SELECT customer_id FROM b WHERE list_contains(g.ids, b.product_id)
                                   OR b.product_id = p.product_id
                                   GROUP BY customer_id HAVING count(*) = len(g.ids) + 1)) k
      WHERE k.n >= 2 AND k.n * 100 >= (SELECT n FROM t))
SELECT array_to_string(ids, ',') AS products, len(ids) AS size, n AS customers, n / (SELECT n FROM t) AS share,
       n / (SELECT n FROM t) / chance AS lift
FROM g WHERE len(ids) > 1"""

LIVE_REVENUE_SQL = f"""
WITH r AS (SELECT {_clean_text('order_id')} AS order_id, {_clean_text('product_id')} AS product_id,
                  {_num(_clean_text('quantity'))} AS quantity, {_date(_clean_text('order_date'))} AS order_date,
                  {_num(_tr("replace(" + _clean_text('amount') + ", '$', '')"))} AS amount,
                  {_case_map(_clean_text('status'), _STATUS)} AS status, file_mtime, source_file, line_no
           FROM order_feed),
u AS (SELECT r.order_id, r.order_date, file_mtime, source_file, line_no, CAST(round_even(coalesce(
               CAST(r.amount AS DECIMAL(38,12)), CAST(p.price * r.quantity AS DECIMAL(38,12))), 2) AS DECIMAL(18,2)) AS amount
      FROM r LEFT JOIN wh_products p USING (product_id)
      WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND quantity >= 1 AND status IS NOT NULL),
o AS (SELECT *, count(*) OVER (PARTITION BY order_id) > count(*) OVER (PARTITION BY order_id, order_date, amount) AS corrected
      FROM u WHERE amount IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_mtime DESC, source_file DESC, line_no DESC) = 1)
SELECT order_date, count(*) AS orders, sum(amount) AS revenue, count(*) FILTER (WHERE corrected) AS corrected
FROM o GROUP BY order_date"""

# Statement per job name, for tests and tooling.
BY_QUERY = {name[:-4].lower(): sql for name, sql in list(globals().items())
            if name.endswith("_SQL") and isinstance(sql, str)}
