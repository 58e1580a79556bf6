"""Independent SQL statements of what several reports return, for checking the Spark jobs.

The statements run in DuckDB over the source tables registered as views under their own
names (``offline_feed``, ``online_feed``, ``file_registry``, ...). They restate the
cleansing rules directly in SQL rather than reusing any Spark code.
"""

from __future__ import annotations

from strata.retail import spec

_DATE_SHAPES = [("[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"), ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y")]
_TS_SHAPES = [("[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}", "%d-%m-%Y %H:%M"),
              ("[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}", "%d/%m/%Y %H:%M")]


def _expr(c: str, mode: str) -> str:
    t = f"trim({c})"
    if mode == spec.TRIM:
        return f"coalesce(nullif({t}, ''), 'n.a.')"
    if mode == spec.LOWER:
        return f"coalesce(nullif(lower({t}), ''), 'n.a.')"
    if mode == spec.TOKEN:
        return f"coalesce(nullif(replace(lower({t}), ' ', '_'), ''), 'n.a.')"
    if mode == spec.DATE:
        whens = " ".join(f"WHEN regexp_full_match({t}, '{s}') THEN CAST(try_strptime({t}, '{f}') AS DATE)"
                         for s, f in _DATE_SHAPES)
        return f"CASE {whens} END"
    if mode == spec.TIMESTAMP:
        whens = " ".join(f"WHEN regexp_full_match({t}, '{s}') THEN CAST(try_strptime({t}, '{f}') AS TIMESTAMP)"
                         for s, f in _TS_SHAPES)
        return f"CASE {whens} END"
    if mode == spec.SIGNED_INT:
        return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"
    if mode == spec.UNSIGNED_INT:
        return f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"
    if mode == spec.MONEY:
        return (f"CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') "
                f"THEN TRY_CAST({t} AS DECIMAL(10,2)) END")
    raise ValueError(mode)


def _clean_cte(channel: str) -> str:
    cols = ",\n    ".join(f"{_expr(src, mode)} AS {dst}" for src, dst, mode in spec.clean_spec(channel))
    return (f"clean_{channel} AS (\n  SELECT\n    {cols},\n    file_name AS source_file_name\n"
            f"  FROM {channel}_feed f\n  WHERE NOT EXISTS (SELECT 1 FROM file_registry r "
            f"WHERE r.source_system = '{channel}' AND r.file_name = f.file_name "
            f"AND r.status = 'DONE'))")


CLEAN_CTES = "WITH " + ",\n".join(_clean_cte(ch) for ch in ("offline", "online"))

NEW_FILE_INTAKE = """
WITH files AS (
  SELECT 'offline' AS source_system, file_name, count(*) AS rows FROM offline_feed GROUP BY file_name
  UNION ALL
  SELECT 'online', file_name, count(*) FROM online_feed GROUP BY file_name)
SELECT f.source_system, f.file_name, f.rows,
       coalesce(r.status <> 'DONE', true) AS admitted, r.status AS registry_status
FROM files f LEFT JOIN file_registry r
  ON r.source_system = f.source_system AND r.file_name = f.file_name
"""

DQ_SOURCE_BALANCE = CLEAN_CTES + """
SELECT 'offline' AS source_system, count(*) AS rows, count(DISTINCT source_file_name) AS files
FROM clean_offline
UNION ALL
SELECT 'online', count(*), count(DISTINCT source_file_name) FROM clean_online
"""

DQ_SALES_FORMULA = CLEAN_CTES + """,
checks AS (
  SELECT 'clean_offline' AS table_name, quantity, unit_price, discount_applied, total_sales FROM clean_offline
  UNION ALL
  SELECT 'clean_online', quantity, unit_price, discount_applied, total_sales FROM clean_online)
SELECT table_name,
  count(*) FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
                   AND discount_applied IS NOT NULL AND total_sales IS NOT NULL) AS checked,
  count(*) FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
                   AND discount_applied IS NOT NULL AND total_sales IS NOT NULL
                   AND abs(total_sales - (quantity * unit_price - discount_applied)) > 0.01) AS failures
FROM checks GROUP BY table_name
"""

DQ_FUTURE_DATES = CLEAN_CTES + """
SELECT 'clean_offline' AS table_name,
  count(*) FILTER (WHERE transaction_dt > TIMESTAMP '2024-07-02 00:00:00') AS future_sales,
  count(*) FILTER (WHERE birth_of_dt > DATE '2024-07-01') AS future_births
FROM clean_offline
UNION ALL
SELECT 'clean_online',
  count(*) FILTER (WHERE transaction_dt > TIMESTAMP '2024-07-02 00:00:00'),
  count(*) FILTER (WHERE birth_of_dt > DATE '2024-07-01')
FROM clean_online
"""


def _cardinality(exact: bool) -> str:
    def cnt(c):
        return f"count(DISTINCT {c})" if exact else f"CAST(count(DISTINCT {c}) AS DOUBLE)"
    base = ["transaction_id", "transaction_dt", "customer_id", "product_id", "promotion_id",
            "delivery_id"]
    typ = "BIGINT" if exact else "DOUBLE"
    off = ", ".join([cnt(c) + f" AS distinct_{c}" for c in base]
                    + [cnt("store_location") + " AS distinct_store_location",
                       cnt("employee_name") + " AS distinct_employee_name",
                       f"CAST(NULL AS {typ}) AS distinct_engagement_id"])
    on = ", ".join([cnt(c) for c in base] + [f"CAST(NULL AS {typ})", f"CAST(NULL AS {typ})",
                                             cnt("engagement_id")])
    return (CLEAN_CTES + f"\nSELECT 'offline' AS source_system, count(*) AS total_rows, {off} "
            f"FROM clean_offline\nUNION ALL\nSELECT 'online', count(*), {on} FROM clean_online\n")


PROFILE_CARDINALITY = _cardinality(True)

PROFILE_GRAIN = CLEAN_CTES + """,
g AS (
  SELECT 'offline' AS source_system, transaction_id, count(*) AS n,
         count(DISTINCT product_id) AS p, count(DISTINCT delivery_id) AS d,
         count(DISTINCT promotion_id) AS pr, count(DISTINCT store_location) AS s,
         count(DISTINCT employee_name) AS e
  FROM clean_offline GROUP BY transaction_id
  UNION ALL
  SELECT 'online', transaction_id, count(*), count(DISTINCT product_id),
         count(DISTINCT delivery_id), count(DISTINCT promotion_id), NULL, NULL
  FROM clean_online GROUP BY transaction_id)
SELECT source_system, count(*) AS transactions, sum(n - 1) AS surplus_lines,
  count(*) FILTER (WHERE p > 1) AS multi_product, count(*) FILTER (WHERE d > 1) AS multi_delivery,
  count(*) FILTER (WHERE pr > 1) AS multi_promotion,
  CASE WHEN source_system = 'offline' THEN count(*) FILTER (WHERE s > 1) END AS multi_store,
  CASE WHEN source_system = 'offline' THEN count(*) FILTER (WHERE e > 1) END AS multi_employee
FROM g GROUP BY source_system
"""

PROFILE_MULTI_VALUED = CLEAN_CTES + """
SELECT count(*) AS transactions, count(*) FILTER (WHERE d > 1) AS multi_valued
FROM (SELECT transaction_id, count(DISTINCT engagement_id) AS d FROM clean_online
      GROUP BY transaction_id)
"""

PROFILE_DUPLICATE_GROUPS = CLEAN_CTES + """
SELECT source_system, count(*) AS duplicate_groups, sum(n - 1) AS surplus_rows FROM (
  SELECT 'offline' AS source_system, count(*) AS n FROM clean_offline
  GROUP BY transaction_id, transaction_dt, customer_id, product_id, quantity, unit_price,
           discount_applied, total_sales, payment_method, promotion_id, delivery_id, store_location
  HAVING count(*) > 1
  UNION ALL
  SELECT 'online', count(*) FROM clean_online
  GROUP BY transaction_id, transaction_dt, customer_id, product_id, quantity, unit_price,
           discount_applied, total_sales, payment_method, promotion_id, delivery_id, engagement_id
  HAVING count(*) > 1)
GROUP BY source_system
"""

PROFILE_TOP_REPEATED = CLEAN_CTES + """,
g AS (
  SELECT 'offline' AS source_system, transaction_id, count(*) AS lines,
         count(DISTINCT product_id) AS products, count(DISTINCT delivery_id) AS deliveries,
         count(DISTINCT promotion_id) AS promotions
  FROM clean_offline WHERE transaction_id <> 'n.a.' GROUP BY transaction_id
  UNION ALL
  SELECT 'online', transaction_id, count(*), count(DISTINCT product_id),
         count(DISTINCT delivery_id), count(DISTINCT promotion_id)
  FROM clean_online WHERE transaction_id <> 'n.a.' GROUP BY transaction_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY source_system
                 ORDER BY lines DESC, transaction_id) AS INTEGER) AS rank FROM g)
SELECT source_system, rank, transaction_id, lines, products, deliveries, promotions
FROM r WHERE rank <= 20
"""

PROFILE_EMPLOYEE_LOAD = CLEAN_CTES + """
SELECT count(*) AS employees, min(n) AS min_lines, max(n) AS max_lines,
       CAST(round(avg(n)::DECIMAL(30,10), 2) AS DECIMAL(20,2)) AS mean_lines,
       CAST(round(stddev_pop(n)::DECIMAL(30,10), 2) AS DECIMAL(20,2)) AS stddev_lines
FROM (SELECT employee_name, employee_hire_date, count(*) AS n FROM clean_offline
      WHERE employee_name <> 'n.a.' GROUP BY employee_name, employee_hire_date)
"""


def _key(*parts: str) -> str:
    return "concat_ws('-', " + ", ".join(f"coalesce(CAST({p} AS VARCHAR), 'n.a.')"
                                         for p in parts) + ")"


_TAGS = {ch: f"'{spec.SOURCE_SYSTEM[ch]}' AS source_system, '{spec.SOURCE_TABLE[ch]}' AS source_table"
         for ch in ("offline", "online")}
_RUN = "TIMESTAMP '2024-07-01 00:00:00' AS insert_dt"

MAP_CUSTOMERS = CLEAN_CTES + "\nSELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT customer_id AS customer_id_nk, gender, marital_status, birth_of_dt, membership_dt, "
    f"customer_zip_code, customer_city, customer_state, last_purchase_dt, "
    f"{_key('gender', 'marital_status', 'birth_of_dt', 'membership_dt', 'customer_zip_code', 'customer_city', 'customer_state')} "
    f"AS customer_src_id, {_TAGS[ch]}, {_RUN} FROM clean_{ch} WHERE customer_id <> 'n.a.'"
    for ch in ("offline", "online")) + ")\n"

MAP_PRODUCTS = CLEAN_CTES + "\nSELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT product_id AS product_id_nk, "
    f"{_key('product_name', 'product_category', 'product_brand', 'product_material')} AS product_src_id, "
    f"product_category, product_name, product_brand, product_stock, product_material, "
    f"product_manufacture_dt, product_expiry_dt, {_TAGS[ch]}, {_RUN} "
    f"FROM clean_{ch} WHERE product_id <> 'n.a.'" for ch in ("offline", "online")) + ")\n"


def _ts_text(c: str) -> str:
    return f"coalesce(strftime({c}, '%Y-%m-%d %H:%M:%S') || '+00', '1900-01-01 00:00:00')"


def _lines(ch: str) -> str:
    off = ch == "offline"
    actor = "employee_name" if off else "engagement_id"
    sig = ("md5(concat_ws('|', " + ", ".join([
        f"'{spec.SOURCE_SYSTEM[ch]}'", f"'{spec.SOURCE_TABLE[ch]}'", "transaction_id",
        _ts_text("transaction_dt"), "customer_id", "product_id", "promotion_id", "delivery_id",
        actor, _ts_text("promotion_start_dt"), _ts_text("promotion_end_dt")]) + "))")
    if off:
        extra = ("'n.a.' AS engagement_id_nk, employee_name AS employee_name_nk, employee_hire_date, "
                 "customer_city, customer_state, store_zip_code, store_city, store_state, "
                 "store_location AS store_location_nk")
        store_src = (f"CASE WHEN store_location = 'n.a.' THEN 'n.a.' ELSE "
                     f"{_key('store_location', 'store_city', 'store_state')} END")
        city_src = (f"CASE WHEN store_city <> 'n.a.' AND store_state <> 'n.a.' THEN "
                    f"{_key('store_city', 'store_state')} ELSE "
                    f"{_key('customer_city', 'customer_state')} END")
        emp_src = ("CASE WHEN employee_name = 'n.a.' THEN 'n.a.' ELSE employee_name || '-' || "
                   "coalesce(CAST(employee_hire_date AS VARCHAR), '1900-01-01') END")
    else:
        extra = ("engagement_id AS engagement_id_nk, 'n.a.' AS employee_name_nk, "
                 "DATE '1900-01-01' AS employee_hire_date, customer_city, customer_state, "
                 "'n.a.' AS store_zip_code, 'n.a.' AS store_city, 'n.a.' AS store_state, "
                 "'n.a.' AS store_location_nk")
        store_src = "'n.a.'"
        city_src = _key("customer_city", "customer_state")
        emp_src = "'n.a.'"
    return (
        f"SELECT transaction_id, transaction_dt, total_sales, payment_method, quantity, unit_price, "
        f"discount_applied, day_of_week, coalesce(week_of_year, -1) AS week_of_year, "
        f"coalesce(month_of_year, -1) AS month_of_year, customer_id AS customer_id_nk, "
        f"product_id AS product_id_nk, promotion_id AS promotion_id_nk, delivery_id AS delivery_id_nk, "
        f"{extra}, product_name, product_category, product_brand, product_material, promotion_type, "
        f"promotion_channel, promotion_start_dt, promotion_end_dt, delivery_type, shipping_partner, "
        f"{_key('gender', 'marital_status', 'birth_of_dt', 'membership_dt', 'customer_zip_code', 'customer_city', 'customer_state')} AS customer_src_id, "
        f"{_key('product_name', 'product_category', 'product_brand', 'product_material')} AS product_src_id, "
        f"{_key('promotion_type', 'promotion_id')} AS promotion_src_id, "
        f"{_key('delivery_type', 'shipping_partner')} AS delivery_src_id, "
        f"{store_src} AS store_src_id, {city_src} AS city_src_id, {emp_src} AS employee_src_id, "
        f"{sig} AS row_sig, {_TAGS[ch]}, {_RUN} "
        f"FROM clean_{ch} WHERE transaction_id <> 'n.a.' AND transaction_dt IS NOT NULL")


_TX_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in [
    "transaction_id", "transaction_dt", "total_sales", "payment_method", "quantity", "unit_price",
    "discount_applied", "day_of_week", "week_of_year", "month_of_year", "customer_id_nk",
    "product_id_nk", "promotion_id_nk", "delivery_id_nk", "engagement_id_nk", "employee_name_nk",
    "employee_hire_date", "customer_city", "customer_state", "store_zip_code", "store_city",
    "store_state", "store_location_nk", "product_name", "product_category", "product_brand",
    "product_material", "promotion_type", "promotion_channel", "promotion_start_dt",
    "promotion_end_dt", "delivery_type", "shipping_partner", "customer_src_id", "product_src_id",
    "promotion_src_id", "delivery_src_id", "store_src_id", "city_src_id", "employee_src_id",
    "source_system", "source_table", "insert_dt"])

MAP_TRANSACTIONS = CLEAN_CTES + ",\nlines AS (\n" + _lines("offline") + "\nUNION ALL\n" + \
    _lines("online") + ")\nSELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY row_sig " \
    f"ORDER BY {_TX_ORDER}) = 1\n"

REFERENCE_SQL = {
    "new_file_intake": NEW_FILE_INTAKE,
    "dq_source_balance": DQ_SOURCE_BALANCE,
    "dq_sales_formula": DQ_SALES_FORMULA,
    "dq_future_dates": DQ_FUTURE_DATES,
    "profile_cardinality": PROFILE_CARDINALITY,
    "profile_grain": PROFILE_GRAIN,
    "profile_multi_valued": PROFILE_MULTI_VALUED,
    "profile_duplicate_groups": PROFILE_DUPLICATE_GROUPS,
    "profile_top_repeated": PROFILE_TOP_REPEATED,
    "profile_employee_load": PROFILE_EMPLOYEE_LOAD,
    "map_customers": MAP_CUSTOMERS,
    "map_products": MAP_PRODUCTS,
    "map_transactions": MAP_TRANSACTIONS,
}
