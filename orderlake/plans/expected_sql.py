"""Independent statements of what several jobs return, as DuckDB SQL.

The tests run these over the same Parquet tables (registered as views
under their table names) and compare them with the Spark jobs.  They state
results directly from the rules, without the Spark plans' techniques.
"""

# Silver: every bronze row, four columns cast, order_date kept as wall clock.
_SILVER = """
SELECT CASE WHEN order_id BETWEEN -2147483648 AND 2147483647 THEN CAST(order_id AS INTEGER) END AS order_id,
       customer_name, product_name,
       CASE WHEN quantity BETWEEN -2147483648 AND 2147483647 THEN CAST(quantity AS INTEGER) END AS quantity,
       CAST(price AS DOUBLE) AS price, order_date
FROM order_snapshots
"""

_GOLD_OF = """
SELECT product_name, CAST(sum(quantity) AS BIGINT) AS total_quantity, avg(price) AS avg_price,
       count(order_id) AS total_orders
FROM ({rows}) AS s GROUP BY product_name
"""

_LATEST = """
SELECT snapshot_id, order_id, customer_name, product_name, quantity, price, order_date
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY snapshot_id DESC) AS rn
      FROM order_snapshots) AS r WHERE rn = 1
"""

SOURCE_ROWS = """
SELECT order_id, customer_name, product_name, quantity, price, order_date FROM shop_orders
"""

LANDED_SNAPSHOT = """
SELECT '20260328120000' AS snapshot_id, order_id, customer_name, product_name,
       CAST(quantity AS BIGINT) AS quantity, price, order_date
FROM shop_orders
"""

SILVER_ROWS = _SILVER

GOLD_FROM_ALL_SNAPSHOTS = _GOLD_OF.format(rows=_SILVER)

NEWEST_COPY_PER_ORDER = _LATEST

GOLD_FROM_NEWEST_COPIES = _GOLD_OF.format(
    rows=_SILVER.replace("FROM order_snapshots", f"FROM ({_LATEST}) AS l"))

GOLD_PER_SNAPSHOT = """
SELECT snapshot_id, product_name, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       avg(CAST(price AS DOUBLE)) AS avg_price, count(order_id) AS total_orders
FROM (SELECT DISTINCT * FROM order_snapshots) AS s GROUP BY snapshot_id, product_name
"""

LAYER_ROW_COUNTS = """
SELECT 'source' AS table_name, count(*) AS n_rows FROM shop_orders
UNION ALL SELECT 'bronze', count(*) FROM order_snapshots
UNION ALL SELECT 'silver', count(*) FROM order_snapshots
UNION ALL SELECT 'gold', count(DISTINCT product_name) + max(CASE WHEN product_name IS NULL THEN 1 ELSE 0 END)
          FROM order_snapshots
"""

FIRST_FIVE_SILVER_ROWS = f"""
SELECT * FROM ({_SILVER}) AS s
ORDER BY order_id NULLS FIRST, customer_name NULLS FIRST, product_name NULLS FIRST,
         quantity NULLS FIRST, price NULLS FIRST, order_date NULLS FIRST
LIMIT 5
"""

FIRST_TWENTY_GOLD_ROWS = f"""
SELECT * FROM ({GOLD_FROM_ALL_SNAPSHOTS}) AS g ORDER BY product_name NULLS FIRST LIMIT 20
"""

PRICES_OUT_OF_RANGE = """
SELECT order_id, customer_name, product_name, quantity, price, order_date FROM shop_orders
WHERE NOT coalesce(price BETWEEN 0 AND 100000, false)
"""

# Upload conforming: trim, then strict patterns before casting.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_CONFORMED_UPLOADS = f"""
SELECT file_name, line_no,
  CASE WHEN regexp_full_match(trim(order_id, {_WS}), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(order_id, {_WS}) AS INTEGER) END AS order_id,
  customer_name, product_name,
  CASE WHEN regexp_full_match(trim(quantity, {_WS}), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(quantity, {_WS}) AS INTEGER) END AS quantity,
  CASE WHEN regexp_full_match(trim(price, {_WS}), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(price, {_WS}) AS DOUBLE) END AS price,
  CASE WHEN regexp_full_match(trim(order_date, {_WS}),
         '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?)?')
       THEN TRY_CAST(replace(trim(order_date, {_WS}), 'T', ' ') AS TIMESTAMP) END AS order_date,
  order_date AS raw_order_date
FROM order_uploads
"""

CONFORMED_UPLOADS = f"""
SELECT file_name, line_no, order_id, customer_name, product_name, quantity, price, order_date
FROM ({_CONFORMED_UPLOADS}) AS u
"""

_UPLOAD_RULES = [
    ("price > 0", "count(*) FILTER (WHERE NOT coalesce(price > 0 AND NOT isnan(price), false))"),
    ("quantity > 0", "count(*) FILTER (WHERE NOT coalesce(quantity > 0, false))"),
    ("order_id is not null", "count(*) FILTER (WHERE order_id IS NULL)"),
    ("timestamp format valid",
     "count(*) FILTER (WHERE raw_order_date IS NOT NULL AND order_date IS NULL)"),
]
_CONSTRAINT_RULES = [
    ("order_id unique", "count(order_id) - count(DISTINCT order_id)"),
    ("order_id not null", "count(*) FILTER (WHERE order_id IS NULL)"),
    ("customer_name not null", "count(*) FILTER (WHERE customer_name IS NULL)"),
    ("product_name not null", "count(*) FILTER (WHERE product_name IS NULL)"),
    ("quantity not null", "count(*) FILTER (WHERE quantity IS NULL)"),
    ("price not null", "count(*) FILTER (WHERE price IS NULL)"),
    ("customer_name length <= 255", "count(*) FILTER (WHERE length(customer_name) > 255)"),
    ("product_name length <= 255", "count(*) FILTER (WHERE length(product_name) > 255)"),
    ("price fits decimal(10,2)", "count(*) FILTER (WHERE round(abs(price), 2) > 99999999.99)"),
]


def _report(rows: str, rules: list[tuple[str, str]]) -> str:
    parts = [f"SELECT '{name}' AS check_name, "
             f"CASE WHEN {expr} = 0 THEN 'PASS' ELSE 'FAIL' END AS status, "
             f"CAST({expr} AS BIGINT) AS violations FROM ({rows}) AS t" for name, expr in rules]
    return "\nUNION ALL\n".join(parts)


PRICE_POSITIVE_CHECK = _report(_CONFORMED_UPLOADS, _UPLOAD_RULES[0:1])
QUANTITY_POSITIVE_CHECK = _report(_CONFORMED_UPLOADS, _UPLOAD_RULES[1:2])
ORDER_ID_PRESENT_CHECK = _report(_CONFORMED_UPLOADS, _UPLOAD_RULES[2:3])
TIMESTAMP_VALID_CHECK = _report(_CONFORMED_UPLOADS, _UPLOAD_RULES[3:4])
SOURCE_CONTRACT_CHECKS = _report(_CONFORMED_UPLOADS, _CONSTRAINT_RULES)
UPLOAD_REPORT = _report(_CONFORMED_UPLOADS, _UPLOAD_RULES + _CONSTRAINT_RULES)
SILVER_REPORT = _report(
    _SILVER.replace("order_date\nFROM", "order_date, CAST(NULL AS VARCHAR) AS raw_order_date\nFROM"),
    _UPLOAD_RULES + _CONSTRAINT_RULES)

GOLD_CHECKS = f"""
WITH g AS ({GOLD_FROM_ALL_SNAPSHOTS}),
c AS (SELECT count(*) FILTER (WHERE total_quantity IS NULL) AS null_v,
             count(*) FILTER (WHERE NOT coalesce(avg_price BETWEEN 0 AND 100000 AND NOT isnan(avg_price), false)) AS range_v
      FROM g)
SELECT 'Schema Check' AS check_name, 'PASS' AS status, CAST(0 AS BIGINT) AS violations,
       'All required columns are present.' AS message
UNION ALL
SELECT 'Null Check', CASE WHEN null_v = 0 THEN 'PASS' ELSE 'FAIL' END, null_v,
       CASE WHEN null_v = 0 THEN 'No empty values (NULL).'
            ELSE 'NULL values detected in total_quantity column.' END FROM c
UNION ALL
SELECT 'Price Range Check', CASE WHEN range_v = 0 THEN 'PASS' ELSE 'FAIL' END, range_v,
       CASE WHEN range_v = 0 THEN 'All prices in valid range.'
            ELSE 'Found ' || range_v || ' invalid prices!' END FROM c
"""

UPLOAD_REJECTIONS = f"""
SELECT file_name, line_no, reason FROM (
  SELECT file_name, line_no, CASE
    WHEN order_id IS NULL THEN 'order_id'
    WHEN customer_name IS NULL OR length(customer_name) > 255 THEN 'customer_name'
    WHEN product_name IS NULL OR trim(product_name, {_WS}) = '' THEN 'product_name'
    WHEN NOT coalesce(quantity > 0, false) THEN 'quantity'
    WHEN NOT coalesce(price > 0 AND NOT isnan(price) AND price <= 99999999.99, false) THEN 'price'
    WHEN raw_order_date IS NOT NULL AND order_date IS NULL THEN 'order_date'
  END AS reason
  FROM ({_CONFORMED_UPLOADS}) AS u) AS r
WHERE reason IS NOT NULL
"""

MERGED_UPLOAD_ORDERS = f"""
SELECT order_id, customer_name, product_name, quantity, price, order_date, file_name, line_no
FROM (
  SELECT u.*, row_number() OVER (
    PARTITION BY order_id
    ORDER BY CAST(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.csv$', 1) AS DATE) DESC,
             file_name DESC, line_no DESC) AS rn
  FROM ({_CONFORMED_UPLOADS}) AS u
  WHERE (file_name, line_no) NOT IN (SELECT file_name, line_no FROM ({UPLOAD_REJECTIONS}) AS x)
) AS ranked WHERE rn = 1
"""

HOLDOUT_SPLIT = f"""
SELECT product_name, total_quantity, avg_price, total_orders,
       row_number() OVER (ORDER BY coalesce(md5('42:' || product_name), '~'), product_name NULLS LAST)
         <= ceil(count(*) OVER () * 0.2) AS is_test
FROM ({GOLD_FROM_ALL_SNAPSHOTS}) AS g
"""

_SNAP_SEQ = """
SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id) AS seq
FROM (SELECT DISTINCT snapshot_id FROM order_snapshots) AS d
"""

SNAPSHOT_DIFFS = f"""
WITH seq AS ({_SNAP_SEQ}),
rows AS (SELECT snapshot_id, count(*) AS n FROM order_snapshots GROUP BY snapshot_id),
held AS (SELECT DISTINCT ON (o.order_id, o.snapshot_id) o.*, s.seq FROM order_snapshots o
         JOIN seq s USING (snapshot_id)),
pairs AS (
  SELECT cur.snapshot_id, cur.order_id, prev.order_id AS prev_order,
         (prev.order_id IS NOT NULL AND NOT (
            cur.customer_name IS NOT DISTINCT FROM prev.customer_name AND
            cur.product_name IS NOT DISTINCT FROM prev.product_name AND
            cur.quantity IS NOT DISTINCT FROM prev.quantity AND
            cur.price IS NOT DISTINCT FROM prev.price AND
            cur.order_date IS NOT DISTINCT FROM prev.order_date)) AS changed
  FROM held cur LEFT JOIN held prev ON prev.order_id = cur.order_id AND prev.seq = cur.seq - 1),
removed AS (
  SELECT nxt.snapshot_id, count(*) AS n
  FROM held p JOIN seq nxt ON nxt.seq = p.seq + 1
  LEFT JOIN held c ON c.order_id = p.order_id AND c.seq = p.seq + 1
  WHERE c.order_id IS NULL GROUP BY nxt.snapshot_id)
SELECT r.snapshot_id, r.n AS rows,
       coalesce((SELECT count(*) FROM pairs p WHERE p.snapshot_id = r.snapshot_id AND p.prev_order IS NULL), 0) AS new_orders,
       coalesce((SELECT n FROM removed m WHERE m.snapshot_id = r.snapshot_id), 0) AS removed_orders,
       coalesce((SELECT count(*) FROM pairs p WHERE p.snapshot_id = r.snapshot_id AND p.changed), 0) AS changed_orders
FROM rows r
"""

ORDER_VERSIONS = f"""
WITH seq AS ({_SNAP_SEQ}),
held AS (SELECT DISTINCT ON (o.order_id, o.snapshot_id) o.*, s.seq FROM order_snapshots o
         JOIN seq s USING (snapshot_id)),
marked AS (
  SELECT *, CASE WHEN lag(seq) OVER w = seq - 1
             AND lag(customer_name) OVER w IS NOT DISTINCT FROM customer_name
             AND lag(product_name) OVER w IS NOT DISTINCT FROM product_name
             AND lag(quantity) OVER w IS NOT DISTINCT FROM quantity
             AND lag(price) OVER w IS NOT DISTINCT FROM price
             AND lag(order_date) OVER w IS NOT DISTINCT FROM order_date THEN 0 ELSE 1 END AS starts
  FROM held WINDOW w AS (PARTITION BY order_id ORDER BY seq)),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY order_id ORDER BY seq) AS run FROM marked)
SELECT order_id, min(snapshot_id) AS first_snapshot_id, max(snapshot_id) AS last_snapshot_id,
       any_value(quantity) AS quantity, any_value(price) AS price
FROM runs GROUP BY order_id, run
"""

LATE_ARRIVING_ORDERS = """
WITH snaps AS (SELECT DISTINCT snapshot_id, strptime(snapshot_id, '%Y%m%d%H%M%S') AS t FROM order_snapshots),
firsts AS (SELECT order_id, min(snapshot_id) AS first_snapshot_id,
                  arg_min(order_date, snapshot_id) AS order_date
           FROM order_snapshots GROUP BY order_id)
SELECT f.order_id, f.order_date, f.first_snapshot_id,
       (SELECT count(*) FROM snaps s WHERE s.t >= f.order_date
          AND s.t < strptime(f.first_snapshot_id, '%Y%m%d%H%M%S')) AS missed_snapshots
FROM firsts f
WHERE f.order_date IS NOT NULL AND (SELECT count(*) FROM snaps s WHERE s.t >= f.order_date
          AND s.t < strptime(f.first_snapshot_id, '%Y%m%d%H%M%S')) >= 1
"""

SNAPSHOT_VS_SOURCE = """
WITH newest AS (SELECT DISTINCT ON (order_id) * FROM order_snapshots
                WHERE snapshot_id = (SELECT max(snapshot_id) FROM order_snapshots))
SELECT coalesce(n.order_id, s.order_id) AS order_id,
       CASE WHEN n.order_id IS NULL THEN 'only_in_source'
            WHEN s.order_id IS NULL THEN 'only_in_snapshot'
            ELSE 'changed' END AS status
FROM newest n FULL OUTER JOIN shop_orders s ON n.order_id = s.order_id
WHERE n.order_id IS NULL OR s.order_id IS NULL OR NOT (
  n.customer_name IS NOT DISTINCT FROM s.customer_name AND
  n.product_name IS NOT DISTINCT FROM s.product_name AND
  n.quantity IS NOT DISTINCT FROM CAST(s.quantity AS BIGINT) AND
  n.price IS NOT DISTINCT FROM s.price AND
  n.order_date IS NOT DISTINCT FROM s.order_date)
"""

PRODUCT_NAME_VARIANTS = """
WITH names AS (
  SELECT product_name, count(*) AS orders,
         regexp_replace(trim(lower(nfc_normalize(product_name))), '\\s+', ' ', 'g') AS normalized_name
  FROM shop_orders WHERE product_name IS NOT NULL GROUP BY product_name)
SELECT normalized_name, product_name, orders FROM names
WHERE normalized_name IN (SELECT normalized_name FROM names GROUP BY normalized_name HAVING count(*) >= 2)
"""

# Change events: a usable payload is valid UTF-8 holding one JSON object.
_EVENTS = """
SELECT partition, "offset", "timestamp", key, value, txt,
       CASE WHEN ok THEN json_extract_string(j, '$.op') END AS op,
       CASE WHEN ok THEN json_type(j, '$.op') END AS op_type,
       CASE WHEN ok THEN TRY_CAST(json_extract(j, '$.source.lsn') AS BIGINT) END AS lsn,
       CASE WHEN ok THEN TRY_CAST(json_extract(j, '$.source.ts_ms') AS BIGINT) END AS ts_ms,
       CASE WHEN ok THEN json_type(j, '$.source.ts_ms') END AS ts_ms_type,
       CASE WHEN ok THEN json_type(j, '$.after') END AS after_type,
       CASE WHEN ok THEN TRY_CAST(json_extract(j, '$.after.order_id') AS BIGINT) END AS a_order_id,
       CASE WHEN ok THEN json_extract_string(j, '$.after.customer_name') END AS a_customer_name,
       CASE WHEN ok THEN json_extract_string(j, '$.after.product_name') END AS a_product_name,
       CASE WHEN ok THEN TRY_CAST(json_extract(j, '$.after.quantity') AS INTEGER) END AS a_quantity,
       CASE WHEN ok THEN json_extract_string(j, '$.after.price') END AS a_price,
       CASE WHEN ok THEN TRY_CAST(json_extract(j, '$.after.order_date') AS BIGINT) END AS a_order_date,
       CASE WHEN ok THEN TRY_CAST(json_extract(j, '$.before.order_id') AS BIGINT) END AS b_order_id,
       ok AS is_object,
       CASE WHEN ok THEN EXISTS (SELECT 1 FROM (SELECT unnest(json_keys(json_extract(j, '$.after'))) AS k) AS ks
                                 WHERE json_type(json_extract(j, '$.after'), '$.' || '"' || k || '"') <> 'NULL')
       END AS after_has_value
FROM (SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(CASE WHEN json_valid(txt) THEN txt END) END = 'OBJECT', false) AS ok,
             CASE WHEN json_valid(txt) THEN txt END::JSON AS j
      FROM (SELECT *, TRY(decode(value)) AS txt FROM order_change_records) AS d) AS p
"""

_CENTS = """(CASE WHEN regexp_full_match({p}, '([A-Za-z0-9+/]{{4}})*([A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?')
                 AND octet_length(from_base64({p})) BETWEEN 1 AND 8
  THEN CAST(('0x' || hex(from_base64({p})))::UHUGEINT AS HUGEINT)
       - CASE WHEN substr(hex(from_base64({p})), 1, 1) IN ('8', '9', 'A', 'B', 'C', 'D', 'E', 'F')
              THEN CAST(pow(2, 8 * octet_length(from_base64({p}))) AS HUGEINT) ELSE 0 END END)"""


def _price(p: str) -> str:
    return f"CAST({_CENTS.format(p=p)} AS DOUBLE) / 100"


INSPECTED_EVENTS = f"""
SELECT op, a_order_id AS order_id, a_product_name AS product_name, a_price AS price
FROM ({_EVENTS}) AS e WHERE is_object AND op IN ('c', 'r') AND after_has_value
"""

DECODED_EVENTS = f"""
SELECT op, CASE WHEN a_order_id BETWEEN -2147483648 AND 2147483647 THEN CAST(a_order_id AS INTEGER) END AS order_id,
       a_customer_name AS customer_name, a_product_name AS product_name, a_quantity AS quantity,
       {_price('a_price')} AS price, make_timestamp(a_order_date) AS order_date
FROM ({_EVENTS}) AS e WHERE is_object AND op IN ('c', 'r') AND after_has_value
"""

MALFORMED_FLAGS = f"""
SELECT partition, "offset", CASE WHEN op_type = 'VARCHAR' THEN op END AS op,
       value IS NOT NULL AND NOT coalesce(is_object, false) AS is_malformed
FROM ({_EVENTS}) AS e
"""

_USABLE = f"""
SELECT *, CASE WHEN op = 'd' THEN b_order_id ELSE a_order_id END AS order_key
FROM ({_EVENTS}) AS e
WHERE is_object AND op IN ('r', 'c', 'u', 'd') AND lsn IS NOT NULL
  AND (CASE WHEN op = 'd' THEN b_order_id ELSE a_order_id END) IS NOT NULL
"""

CURRENT_ORDERS = f"""
SELECT CAST(order_key AS INTEGER) AS order_id, a_customer_name AS customer_name,
       a_product_name AS product_name, a_quantity AS quantity, {_price('a_price')} AS price,
       make_timestamp(a_order_date) AS order_date
FROM (SELECT *, row_number() OVER (PARTITION BY order_key ORDER BY lsn DESC) AS rn FROM ({_USABLE}) AS u) AS r
WHERE rn = 1 AND op <> 'd'
"""

GOLD_FROM_CHANGES = _GOLD_OF.format(rows=CURRENT_ORDERS)

ORDER_HISTORY = f"""
SELECT CAST(order_key AS INTEGER) AS order_id, lsn, op, make_timestamp(ts_ms * 1000) AS valid_from,
       make_timestamp(next_ts * 1000) AS valid_to, a_quantity AS quantity, {_price('a_price')} AS price
FROM (SELECT *, lead(ts_ms) OVER (PARTITION BY order_key ORDER BY lsn) AS next_ts
      FROM (SELECT DISTINCT ON (order_key, lsn) * FROM ({_USABLE}) AS u) AS d) AS h
WHERE op IN ('r', 'c', 'u')
"""

CHANGE_QUARANTINE = f"""
SELECT partition, "offset", reason FROM (
  SELECT partition, "offset", CASE
    WHEN NOT coalesce(is_object, false) THEN 'malformed'
    WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'missing_op'
    WHEN op IN ('r', 'c', 'u') AND a_order_id IS NULL THEN 'missing_image'
    WHEN op = 'd' AND b_order_id IS NULL THEN 'missing_image'
    WHEN a_price IS NOT NULL AND NOT regexp_full_match(a_price, '([A-Za-z0-9+/]{{4}})*([A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?')
      THEN 'bad_price'
  END AS reason
  FROM ({_EVENTS}) AS e WHERE value IS NOT NULL) AS q
WHERE reason IS NOT NULL
"""

DUPLICATE_DELIVERIES = """
SELECT arg_min(partition, (epoch_us("timestamp"), partition, "offset")) AS partition,
       arg_min("offset", (epoch_us("timestamp"), partition, "offset")) AS first_offset,
       count(*) AS copies,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS delay_seconds
FROM order_change_records WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY key, value HAVING count(*) >= 2
"""

CAPTURE_LAG = f"""
SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, op, count(*) AS events,
       avg(epoch_ms("timestamp") - ts_ms) AS avg_lag_ms, max(epoch_ms("timestamp") - ts_ms) AS max_lag_ms
FROM ({_EVENTS}) AS e
WHERE is_object AND op IN ('r', 'c', 'u', 'd') AND ts_ms_type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
GROUP BY 1, 2
"""

CHANGES_VS_SOURCE = f"""
SELECT coalesce(c.order_id, s.order_id) AS order_id,
       CASE WHEN s.order_id IS NULL THEN 'only_in_changes'
            WHEN c.order_id IS NULL THEN 'only_in_source' ELSE 'changed' END AS status
FROM ({CURRENT_ORDERS}) AS c FULL OUTER JOIN shop_orders s ON c.order_id = s.order_id
WHERE c.order_id IS NULL OR s.order_id IS NULL OR NOT (
  c.customer_name IS NOT DISTINCT FROM s.customer_name AND
  c.product_name IS NOT DISTINCT FROM s.product_name AND
  c.quantity IS NOT DISTINCT FROM s.quantity AND
  CAST(round(c.price * 100) AS BIGINT) IS NOT DISTINCT FROM CAST(s.price * 100 AS BIGINT) AND
  c.order_date IS NOT DISTINCT FROM s.order_date)
"""

GOLD_FROM_ALL_SNAPSHOTS_AND_SOURCE = _GOLD_OF.format(rows=_SILVER.replace(
    "FROM order_snapshots",
    "FROM (SELECT * FROM order_snapshots WHERE snapshot_id <> '20260328120000' UNION ALL "
    "SELECT '20260328120000', order_id, customer_name, product_name, CAST(quantity AS BIGINT), "
    "price, order_date FROM shop_orders) AS b"))

CHANGE_LOG_TEXT = """
SELECT TRY(decode(value)) AS json_value FROM order_change_records
"""

DISTINCT_DECODED_EVENTS = DECODED_EVENTS.replace(
    "SELECT op, CASE", "SELECT CASE").replace(
    "FROM ({_EVENTS}) AS e", "FROM ({_EVENTS}) AS e").replace(
    "WHERE is_object AND op IN ('c', 'r') AND after_has_value",
    "WHERE is_object AND op IN ('c', 'r') AND after_has_value "
    "QUALIFY row_number() OVER (PARTITION BY value ORDER BY partition, \"offset\") = 1")

WEEKLY_PRODUCT_DEMAND = f"""
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week, product_name,
       CAST(sum(quantity) AS BIGINT) AS units, count(order_id) AS orders, avg(price) AS avg_price
FROM ({_SILVER.replace("FROM order_snapshots", f"FROM ({_LATEST}) AS l")}) AS s
WHERE order_date IS NOT NULL
GROUP BY 1, 2
"""


def _split_of(gold: str) -> str:
    return f"""
SELECT product_name, total_quantity, avg_price, total_orders,
       row_number() OVER (ORDER BY coalesce(md5('42:' || product_name), '~'), product_name NULLS LAST)
         <= ceil(count(*) OVER () * 0.2) AS is_test
FROM ({gold}) AS g
"""


def _fit_of(split: str) -> str:
    """Least squares on the training rows; a constant feature gives slope 0 and the mean label."""
    return f"""
SELECT CASE WHEN var_pop(avg_price) = 0 THEN 0.0 ELSE regr_slope(total_quantity, avg_price) END AS slope,
       CASE WHEN var_pop(avg_price) = 0 THEN avg(total_quantity)
            ELSE regr_intercept(total_quantity, avg_price) END AS intercept,
       count(*) AS n_train
FROM ({split}) AS s WHERE NOT is_test
"""


def _training_run(gold: str) -> str:
    split = _split_of(gold)
    return f"""
WITH s AS ({split}), fit AS ({_fit_of(split)}),
t AS (SELECT CAST(s.total_quantity AS DOUBLE) AS y, f.intercept + f.slope * s.avg_price AS p
      FROM s, fit f WHERE s.is_test),
m AS (SELECT count(*) AS n, avg((y - p) * (y - p)) AS mse, sum((y - p) * (y - p)) AS ss_res,
             sum((y - (SELECT avg(y) FROM t)) * (y - (SELECT avg(y) FROM t))) AS ss_tot FROM t)
SELECT 'LinearRegression' AS model_type, slope, intercept, mse,
       CASE WHEN n <= 1 THEN 0.0 WHEN ss_tot = 0 THEN CASE WHEN ss_res = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - ss_res / ss_tot END AS r2,
       n_train, n AS n_test
FROM fit, m
"""


TRAINING_RUN = _training_run(GOLD_FROM_ALL_SNAPSHOTS)

DEDUPLICATED_TRAINING_RUN = _training_run(GOLD_FROM_NEWEST_COPIES)

HOLDOUT_PREDICTIONS = f"""
WITH s AS ({HOLDOUT_SPLIT}), fit AS ({_fit_of(HOLDOUT_SPLIT)})
SELECT product_name, avg_price, total_quantity, f.intercept + f.slope * avg_price AS prediction
FROM s, fit f WHERE s.is_test
"""

GOLD_SCORES = f"""
WITH s AS ({HOLDOUT_SPLIT}), fit AS ({_fit_of(HOLDOUT_SPLIT)})
SELECT product_name, avg_price, total_quantity, f.intercept + f.slope * avg_price AS prediction,
       total_quantity - (f.intercept + f.slope * avg_price) AS residual
FROM s, fit f
"""

# Scoring requests: the first row per request_id, its body checked rule by rule.
_NUMBERS = "('UBIGINT', 'BIGINT', 'DOUBLE')"
_REQUESTS = f"""
WITH first AS (
  SELECT request_id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
    FROM price_requests) AS r WHERE rn = 1),
j AS (SELECT request_id, body, CASE WHEN json_valid(body) THEN body END::JSON AS js FROM first),
k AS (
  SELECT request_id, body, js,
         coalesce(json_type(js) = 'OBJECT', false) AS is_obj,
         coalesce(json_exists(js, '$.dataframe_split'), false) AS has_split,
         coalesce(json_exists(js, '$.dataframe_records'), false) AS has_records,
         json_extract(js, '$.dataframe_split.columns') AS cols,
         json_extract(js, '$.dataframe_split.data[*]') AS data_rows,
         json_extract(js, '$.dataframe_records[*]') AS record_rows,
         json_extract(js, '$.dataframe_split.data') AS data,
         json_extract(js, '$.dataframe_records') AS records
  FROM j),
r AS (
  SELECT *, CASE
    WHEN body IS NULL OR body = '' THEN 'missing_body'
    WHEN NOT is_obj THEN 'malformed_json'
    WHEN has_split = has_records THEN 'unknown_format'
    WHEN has_split AND NOT coalesce(json_type(cols) = 'ARRAY' AND json_array_length(cols) = 1
                                    AND json_type(cols, '$[0]') = 'VARCHAR'
                                    AND json_extract_string(cols, '$[0]') = 'avg_price', false)
      THEN 'wrong_columns'
    WHEN NOT has_split AND json_type(records) = 'ARRAY' AND coalesce(list_bool_or(list_transform(
           record_rows, lambda x: NOT coalesce(json_exists(x, '$.avg_price'), false))), false)
      THEN 'wrong_columns'
    WHEN coalesce(CASE WHEN has_split THEN CASE WHEN json_type(data) = 'ARRAY' THEN json_array_length(data) END
                       ELSE CASE WHEN json_type(records) = 'ARRAY' THEN json_array_length(records) END END, 0) = 0
      THEN 'empty_data'
    WHEN has_split AND coalesce(list_bool_or(list_transform(data_rows, lambda x: NOT coalesce(
           json_type(x) = 'ARRAY' AND json_array_length(x) = 1 AND json_type(x, '$[0]') IN {_NUMBERS},
           false))), false)
      THEN 'bad_value'
    WHEN NOT has_split AND coalesce(list_bool_or(list_transform(record_rows, lambda x: NOT coalesce(
           json_type(x, '$.avg_price') IN {_NUMBERS}, false))), false)
      THEN 'bad_value'
  END AS reason
  FROM k)
"""

REJECTED_REQUESTS = f"""{_REQUESTS}
SELECT request_id, reason FROM r WHERE reason IS NOT NULL
"""

REQUEST_SCORES = f"""{_REQUESTS},
fit AS ({_fit_of(HOLDOUT_SPLIT)}),
prices AS (
  SELECT request_id,
         CASE WHEN has_split THEN list_transform(data_rows, lambda x: CAST(json_extract(x, '$[0]') AS DOUBLE))
              ELSE list_transform(record_rows, lambda x: CAST(json_extract(x, '$.avg_price') AS DOUBLE)) END AS p
  FROM r WHERE reason IS NULL),
exploded AS (
  SELECT request_id, unnest(p) AS avg_price, unnest(generate_series(0, len(p) - 1)) AS position
  FROM prices)
SELECT request_id, CAST(position AS INTEGER) AS position, avg_price,
       f.intercept + f.slope * avg_price AS prediction
FROM exploded, fit f
"""

# Snapshots on every Monday within the events' commit times, by trying each event at each landing.
SNAPSHOTS_FROM_CHANGES = f"""
WITH u AS (SELECT *, make_timestamp(ts_ms * 1000) AS committed FROM ({_USABLE}) AS e WHERE ts_ms IS NOT NULL),
landings AS (SELECT unnest(generate_series(date_trunc('week', min(committed)) + INTERVAL 7 DAY, max(committed), INTERVAL 7 DAY)) AS landed FROM u),
newest AS (SELECT landed, u.*, row_number() OVER (PARTITION BY landed, order_key ORDER BY lsn DESC) AS rn
           FROM landings JOIN u ON committed <= landed)
SELECT strftime(landed, '%Y%m%d%H%M%S') AS snapshot_id, order_key AS order_id, a_customer_name AS customer_name,
       a_product_name AS product_name, CAST(a_quantity AS BIGINT) AS quantity,
       CAST({_CENTS.format(p='a_price')} AS DECIMAL(20, 0)) / 100 AS price, make_timestamp(a_order_date) AS order_date
FROM newest WHERE rn = 1 AND op <> 'd'
"""

HOURLY_SALES = f"""
SELECT date_trunc('hour', make_timestamp(ts_ms * 1000)) AS hour, count(*) AS orders, CAST(sum(a_quantity) AS BIGINT) AS units,
       coalesce(sum(a_quantity * {_price('a_price')}), 0) AS revenue
FROM (SELECT DISTINCT ts_ms, value, a_quantity, a_price FROM ({_USABLE}) AS e WHERE op = 'c' AND ts_ms IS NOT NULL) AS c
GROUP BY hour
"""

CANCELLED_SALES = f"""
WITH u AS ({_USABLE}),
newest AS (SELECT order_key, arg_max(op, lsn) AS op FROM u GROUP BY order_key),
valued AS (SELECT *, {_price('a_price')} AS price, row_number() OVER (PARTITION BY order_key ORDER BY lsn DESC) AS rn FROM u WHERE op <> 'd')
SELECT a_product_name AS product_name, count(*) FILTER (WHERE n.op = 'd') AS cancelled_orders,
       CAST(coalesce(sum(a_quantity) FILTER (WHERE n.op = 'd'), 0) AS BIGINT) AS cancelled_units,
       coalesce(sum(a_quantity * price) FILTER (WHERE n.op = 'd'), 0) AS cancelled_value,
       count(*) FILTER (WHERE n.op = 'd') / count(*) AS cancelled_share
FROM valued JOIN newest AS n USING (order_key) WHERE rn = 1
GROUP BY a_product_name HAVING cancelled_orders > 0
"""

# Scoring per day of the first row of each request, with the price range of the training rows.
DAILY_SCORING = f"""
WITH days AS (SELECT request_id, CAST(min(received_at) AT TIME ZONE 'UTC' AS DATE) AS day FROM price_requests GROUP BY request_id),
bad AS ({REJECTED_REQUESTS}), scored AS ({REQUEST_SCORES}),
trained AS (SELECT min(avg_price) AS lo, max(avg_price) AS hi FROM ({HOLDOUT_SPLIT}) AS s WHERE NOT is_test)
SELECT day, count(DISTINCT d.request_id) AS requests, count(DISTINCT b.request_id) AS rejected_requests, count(s.avg_price) AS prices,
       count(*) FILTER (WHERE s.avg_price < lo OR s.avg_price > hi) AS outside_training,
       count(*) FILTER (WHERE s.prediction < 0) AS negative_predictions, avg(s.avg_price) AS avg_price, avg(s.prediction) AS avg_prediction
FROM days AS d LEFT JOIN bad AS b USING (request_id) LEFT JOIN scored AS s ON s.request_id = d.request_id, trained
GROUP BY day
"""


def _lines(rows: str, key: str, x: str, y: str) -> str:
    """Least-squares lines per key; a constant x gives slope 0 and the mean of y."""
    same_x, same_y = f"min({x}) = max({x})", f"min({y}) = max({y})"
    return f"""
SELECT {key}, count(*) AS n, CASE WHEN {same_x} THEN 0.0 ELSE regr_slope({y}, {x}) END AS slope,
       CASE WHEN {same_x} THEN avg({y}) ELSE regr_intercept({y}, {x}) END AS intercept,
       CASE WHEN {same_y} THEN 1.0 WHEN {same_x} THEN 0.0 ELSE pow(corr({y}, {x}), 2) END AS r2
FROM ({rows}) AS l GROUP BY {key}
"""


PRICE_RESPONSE = f"""
SELECT product_name, n AS weeks, slope, intercept, r2 FROM ({_lines(f'''
  SELECT product_name, date_trunc('week', order_date) AS week, sum(quantity) AS units,
         CAST(sum(price) * 100 AS DOUBLE) / (100 * count(*)) AS price
  FROM ({_LATEST}) AS o WHERE order_date IS NOT NULL GROUP BY ALL''', 'product_name', 'price', 'units')}) AS f WHERE n >= 3
"""

BACKTEST = f"""
WITH g AS ({GOLD_PER_SNAPSHOT}), f AS ({_lines(GOLD_PER_SNAPSHOT, 'snapshot_id', 'avg_price', 'total_quantity')}),
s AS (SELECT snapshot_id, lead(snapshot_id) OVER (ORDER BY snapshot_id) AS next_snapshot_id FROM (SELECT DISTINCT snapshot_id FROM g) AS d),
p AS (SELECT s.*, slope, intercept, total_quantity AS y, intercept + slope * avg_price AS p
      FROM s JOIN f USING (snapshot_id) JOIN g ON g.snapshot_id = next_snapshot_id)
SELECT snapshot_id, next_snapshot_id, slope, intercept, count(*) AS n_products, avg((y - p) * (y - p)) AS mse,
       CASE WHEN count(*) = 1 THEN 0.0 WHEN min(y) = max(y) THEN CASE WHEN max(abs(y - p)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM p GROUP BY snapshot_id, next_snapshot_id, slope, intercept
"""


def _normalized(name: str) -> str:
    return f"regexp_replace(trim(lower(nfc_normalize({name}))), '\\s+', ' ', 'g')"


# Four times the cents, whose interpolated quartiles are whole numbers.
UNUSUAL_PRICES = f"""
WITH o AS (SELECT *, {_normalized('product_name')} AS name, CAST(price * 400 AS BIGINT) AS p FROM shop_orders),
q AS (SELECT name, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.5) AS q2, quantile_cont(p, 0.75) AS q3 FROM o GROUP BY name)
SELECT order_id, product_name, price, q2 / 400 AS median_price
FROM o JOIN q USING (name) WHERE p < q1 - 3 * (q3 - q1) OR p > q3 + 3 * (q3 - q1)
"""

CHANNEL_SALES = f"""
WITH o AS (
  SELECT 1 AS online, product_name, quantity, CAST(price AS DOUBLE) AS price FROM shop_orders
  UNION ALL SELECT 0, product_name, quantity, price FROM ({MERGED_UPLOAD_ORDERS}) AS m),
n AS (SELECT {_normalized('product_name')} AS normalized_name, product_name, count(*) AS orders,
             count(*) FILTER (WHERE online = 1) AS online_orders, count(*) FILTER (WHERE online = 0) AS store_orders,
             sum(quantity * online) AS online_units, sum(quantity * (1 - online)) AS store_units, sum(quantity * price) AS revenue
      FROM o GROUP BY product_name)
SELECT normalized_name, first(product_name ORDER BY orders DESC, encode(product_name)) AS product_name,
       CAST(sum(online_orders) AS BIGINT) AS online_orders, CAST(sum(store_orders) AS BIGINT) AS store_orders,
       CAST(sum(online_units) AS BIGINT) AS online_units, CAST(sum(store_units) AS BIGINT) AS store_units, sum(revenue) AS revenue
FROM n GROUP BY normalized_name
"""

# Rejected upload rows whose fields are rewritten and then judged by the same rules.
_REPAIRED_FIELDS = f"""(
SELECT file_name, line_no, customer_name, product_name,
       regexp_replace(trim(order_id, {_WS}), '^#', '') AS order_id,
       regexp_replace(trim(quantity, {_WS}), '^([+-]?[0-9]+)\\.0+$', '\\1') AS quantity,
       CASE WHEN NOT contains(price, '.') THEN regexp_replace(trim(ltrim(trim(price, {_WS}), '€'), {_WS}), ',([0-9][0-9])$', '.\\1')
            WHEN regexp_matches(price, '[0-9],[0-9][0-9][0-9][.,]') THEN replace(ltrim(trim(price, {_WS}), '€'), ',', '')
            ELSE ltrim(trim(price, {_WS}), '€') END AS price,
       regexp_replace(trim(order_date, {_WS}), '^(..)/(..)/(....) (..:..)$', '\\3-\\2-\\1 \\4:00') AS order_date
FROM order_uploads WHERE (file_name, line_no) IN (SELECT file_name, line_no FROM ({UPLOAD_REJECTIONS}) AS x))"""
REPAIRED_UPLOADS = f"""
WITH u AS ({_CONFORMED_UPLOADS.replace("FROM order_uploads", f"FROM {_REPAIRED_FIELDS} AS f")})
SELECT file_name, line_no, order_id, customer_name, product_name, quantity, price, order_date FROM u
WHERE order_id IS NOT NULL AND length(customer_name) <= 255 AND trim(product_name, {_WS}) <> '' AND quantity > 0
  AND price > 0 AND price <= 99999999.99 AND (raw_order_date IS NULL OR order_date IS NOT NULL)
"""

# Every product of gold over the replayed orders, predicted unless a value of gold fails a check.
CHANGE_PREDICTIONS = f"""
WITH s AS ({_split_of(GOLD_FROM_CHANGES)}), fit AS ({_fit_of(_split_of(GOLD_FROM_CHANGES))}),
g AS (SELECT bool_and(total_quantity IS NOT NULL AND coalesce(avg_price BETWEEN 0 AND 100000, false)) AS good FROM s)
SELECT product_name, total_quantity, avg_price, total_orders, CASE WHEN good THEN intercept + slope * avg_price END AS prediction
FROM s, fit, g
"""

# Field paths of the events, found by descending from each object to its members.
EVENT_FIELDS = f"""
WITH RECURSIVE e AS (SELECT "timestamp", partition, "offset", txt::JSON AS j FROM ({_EVENTS}) AS v WHERE is_object),
f AS (
  SELECT "timestamp", partition, "offset", k AS path, json_extract(j, '$."' || k || '"') AS j
  FROM (SELECT *, unnest(json_keys(j)) AS k FROM e) AS top
  UNION ALL
  SELECT "timestamp", partition, "offset", path || '.' || k, json_extract(j, '$."' || k || '"')
  FROM (SELECT *, unnest(json_keys(j)) AS k FROM f WHERE json_type(j) = 'OBJECT') AS inner_fields)
SELECT path, CASE json_type(j) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                               WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS records, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM f GROUP BY ALL
"""

CUSTOMER_RETENTION = f"""
WITH o AS (SELECT DISTINCT {_normalized('customer_name')} AS customer, CAST(date_trunc('week', order_date) AS DATE) AS week
           FROM shop_orders WHERE order_date IS NOT NULL),
c AS (SELECT customer, min(week) AS cohort_week FROM o GROUP BY customer),
n AS (SELECT cohort_week, count(*) AS cohort_customers FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_customers, count(*) AS active_customers,
       count(*) / cohort_customers AS retention
FROM o JOIN c USING (customer) JOIN n USING (cohort_week) GROUP BY cohort_week, week, cohort_customers
"""

BOUGHT_TOGETHER = f"""
WITH b AS (SELECT DISTINCT {_normalized('customer_name')} AS customer, {_normalized('product_name')} AS product FROM shop_orders),
n AS (SELECT product, count(*) AS buyers FROM b GROUP BY product)
SELECT x.product AS product_a, y.product AS product_b, nx.buyers AS buyers_a, ny.buyers AS buyers_b, count(*) AS common_buyers,
       count(*) * (SELECT count(DISTINCT customer) FROM b) / (nx.buyers * ny.buyers) AS lift
FROM b AS x JOIN b AS y ON x.customer = y.customer AND encode(x.product) < encode(y.product)
JOIN n AS nx ON nx.product = x.product JOIN n AS ny ON ny.product = y.product GROUP BY x.product, y.product, nx.buyers, ny.buyers
"""

REDACTED_SNAPSHOTS = """
SELECT snapshot_id, order_id, CASE WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN '[deleted]' ELSE customer_name END AS customer_name,
       product_name, quantity, price, order_date
FROM order_snapshots
"""
