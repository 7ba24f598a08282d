"""Reference SQL (DuckDB dialect) stating what the report queries return.

Each query is written independently of the DataFrame code - window
functions where the operators use aggregates, string functions where they
use column helpers - over the landed tables registered as views under their
own names (``order_pages``, ``export_rows``, ``inventory_pages``,
``machine_sites``, ``product_aliases``). The test suite runs each one in
DuckDB and compares it with the Spark result as a multiset of rows.
"""

from __future__ import annotations

_TRIM = r"'^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'"

# Landed order pages flattened, keyed, reduced to the last version per key,
# normalised, and the timed subset: the API sales book.
API_BOOK_CTES = rf"""
raw AS (
  SELECT page_id, batch_id, page, position,
         o.uuid AS uuid, o.ddbh AS ddbh, o.zfsj AS zfsj, o.cjsj AS cjsj, o.jqbh AS jqbh,
         o.jqmc AS jqmc, o.shmc AS shmc, o.extend2 AS extend2, o.extend5 AS extend5,
         o.spzj AS spzj, o.zfje AS zfje, o.ddzj AS ddzj, o.spsl AS spsl,
         o.showchzt AS showchzt, o.zffs AS zffs, o.dsfjybh AS dsfjybh
  FROM (
    SELECT page_id, batch_id, page,
           generate_subscripts(data.data, 1) - 1 AS position,
           unnest(data.data) AS o
    FROM order_pages
    WHERE code IS DISTINCT FROM 'S9999' AND data IS NOT NULL AND data.data IS NOT NULL
  )
),
keyed AS (
  SELECT *,
         CASE WHEN uuid IS NOT NULL AND uuid <> '' THEN uuid
              WHEN ddbh IS NOT NULL AND ddbh <> '' THEN ddbh
              ELSE '' END AS order_key
  FROM raw
),
store AS (
  SELECT * EXCLUDE (rn, page_id)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_key
                                     ORDER BY batch_id DESC, page DESC, position DESC) AS rn
        FROM keyed)
  WHERE rn = 1
),
prep AS (
  SELECT *,
    CASE WHEN zfsj IS NOT NULL AND zfsj <> '' THEN zfsj
         WHEN cjsj IS NOT NULL AND cjsj <> '' THEN cjsj ELSE '' END AS time_text,
    CASE WHEN spzj IS NOT NULL THEN spzj
         WHEN zfje IS NOT NULL AND zfje <> ''
              AND coalesce(TRY_CAST(zfje AS DECIMAL(38,10)) <> 0, true) THEN zfje
         WHEN ddzj IS NOT NULL AND ddzj <> ''
              AND coalesce(TRY_CAST(ddzj AS DECIMAL(38,10)) <> 0, true) THEN ddzj
         ELSE '0' END AS price_text,
    regexp_replace(coalesce(extend5, ''), {_TRIM}) AS pnum,
    CASE WHEN extend2 IS NULL THEN ''
         WHEN strpos(extend2, ':') > 0
           THEN regexp_replace(regexp_extract(extend2, '(?s)^(.*):[^:]*$', 1), {_TRIM})
         ELSE regexp_replace(extend2, {_TRIM}) END AS pname,
    CASE WHEN extend2 IS NOT NULL AND strpos(extend2, ':') > 0
           THEN regexp_replace(regexp_extract(extend2, '(?s):([^:]*)$', 1), {_TRIM})
         ELSE '' END AS lane
  FROM store
),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(left(time_text, 19),
                                '\d{{4}}-\d{{1,2}}-\d{{1,2}} \d{{1,2}}:\d{{1,2}}:\d{{1,2}}')
         THEN try_strptime(left(time_text, 19), '%Y-%m-%d %H:%M:%S') END AS pt
  FROM prep
),
orders AS (
  SELECT t.order_key,
    coalesce(t.ddbh, '') AS order_number,
    t.pt AS payment_time,
    CAST(t.pt AS DATE) AS order_date,
    CAST(hour(t.pt) AS INTEGER) AS hour,
    strftime(t.pt, '%A') AS weekday,
    coalesce(t.jqbh, '') AS machine_code,
    coalesce(s.location, '') AS location,
    t.pname AS product_name,
    CASE WHEN t.pnum = '' THEN '' WHEN length(t.pnum) >= 4 THEN t.pnum
         ELSE lpad(t.pnum, 4, '0') END AS product_number,
    CASE WHEN t.lane = '' THEN '' WHEN length(t.lane) >= 3 THEN t.lane
         ELSE lpad(t.lane, 3, '0') END AS cargo_lane,
    TRY_CAST(t.price_text AS DECIMAL(12,2)) AS price_eur,
    CASE WHEN t.spsl IS NULL OR t.spsl = '' THEN 0
         WHEN regexp_full_match(t.spsl, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(t.spsl) AS INTEGER)
         END AS quantity,
    CASE WHEN t.showchzt IS NULL OR t.showchzt = '' THEN ''
         WHEN starts_with(t.showchzt, '已出货') THEN 'Goods Shipped'
         WHEN starts_with(t.showchzt, '出货失败') THEN 'Shipment failed'
         WHEN starts_with(t.showchzt, '未出货') THEN 'Not shipped'
         ELSE t.showchzt END AS shipping_status,
    'api' AS source_file,
    t.time_text, t.price_text, t.spsl
  FROM timed t LEFT JOIN machine_sites s ON s.machine_code = coalesce(t.jqbh, '')
),
book AS (
  SELECT order_number, payment_time, order_date, hour, weekday, machine_code, location,
         product_name, product_number, cargo_lane, price_eur, quantity, shipping_status,
         source_file
  FROM orders WHERE payment_time IS NOT NULL
),
shipped AS (SELECT * FROM book WHERE shipping_status = 'Goods Shipped'),
machines AS (
  SELECT machine_code, location, count(*) AS order_lines FROM book GROUP BY 1, 2
),
labels AS (
  SELECT machine_code,
         CASE WHEN location <> '' THEN location ELSE 'Automāts ' || machine_code END AS label
  FROM machines
)
"""

# The dense daily series through a given last day: every machine of the
# book on every day from the first shipped day to max(last shipped, through).
_SERIES = """
span AS (
  SELECT min(order_date) AS first_day, max(order_date) AS last_day FROM shipped
),
days AS (
  SELECT CAST(d AS DATE) AS order_date
  FROM span, generate_series(CAST(first_day AS TIMESTAMP),
                             CAST({end} AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
  WHERE first_day IS NOT NULL
),
daily AS (
  SELECT order_date, machine_code, sum(price_eur) AS rev, count(*) AS cnt
  FROM shipped GROUP BY 1, 2
),
series AS (
  SELECT d.order_date, l.machine_code, l.label,
         CAST(coalesce(x.rev, 0) AS DECIMAL(22,2)) AS rev, coalesce(x.cnt, 0) AS cnt
  FROM days d CROSS JOIN labels l
  LEFT JOIN daily x ON x.order_date = d.order_date AND x.machine_code = l.machine_code
)
"""

SERIES_THROUGH_TODAY = _SERIES.format(end="greatest(last_day, DATE '2025-10-02')")
SERIES_TO_LAST_SALE = _SERIES.format(end="last_day")

EXPORT_BOOK_CTES = r"""
ex_lines AS (SELECT * FROM export_rows WHERE row_index >= 2),
ex_dedup AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_number
                                     ORDER BY source_file, row_index) AS rn
        FROM ex_lines)
  WHERE rn = 1
),
ex_timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(payment_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}(:\d{1,2})?')
           THEN try_strptime(payment_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
         WHEN regexp_full_match(payment_time, '\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{1,2}(:\d{1,2})?')
           THEN try_strptime(payment_time, ['%Y/%m/%d %H:%M:%S', '%Y/%m/%d %H:%M'])
         END AS pt
  FROM ex_dedup
),
ex_book AS (
  SELECT coalesce(e.order_number, '') AS order_number,
    e.pt AS payment_time, CAST(e.pt AS DATE) AS order_date,
    CAST(hour(e.pt) AS INTEGER) AS hour, strftime(e.pt, '%A') AS weekday,
    coalesce(e.machine_code, '') AS machine_code, coalesce(s.location, '') AS location,
    coalesce(e.product_name, '') AS product_name,
    coalesce(e.product_number, '') AS product_number,
    coalesce(e.cargo_lane, '') AS cargo_lane,
    TRY_CAST(e.commodity_price AS DECIMAL(12,2)) AS price_eur,
    CASE WHEN regexp_full_match(e.quantity, '\s*[+-]?\d+\s*')
         THEN TRY_CAST(trim(e.quantity) AS INTEGER) END AS quantity,
    coalesce(e.shipping_status, '') AS shipping_status,
    e.source_file
  FROM ex_timed e LEFT JOIN machine_sites s ON s.machine_code = coalesce(e.machine_code, '')
)
"""

STOCK_CTES = r"""
stock_raw AS (
  SELECT page_id, snapshot_id, page, position,
         s.jqbh AS jqbh, s.jqmc AS jqmc, s.spbh AS spbh, s.spmc AS spmc, s.sptxm AS sptxm,
         s.kcsl AS kcsl, s.kcrl AS kcrl, s.sjkysl AS sjkysl, s.dwmc AS dwmc, s.dwid AS dwid
  FROM (
    SELECT page_id, snapshot_id, page,
           generate_subscripts(rows, 1) - 1 AS position, unnest(rows) AS s
    FROM (SELECT *, CASE WHEN len(data.list) > 0 THEN data.list ELSE data.data END AS rows
          FROM inventory_pages
          WHERE code IS DISTINCT FROM 'S9999' AND data IS NOT NULL)
    WHERE rows IS NOT NULL
  )
),
stock_norm AS (
  SELECT r.snapshot_id, r.page, r.position, r.page_id,
         coalesce(r.jqbh, '') AS machine_code,
         CASE WHEN s.location IS NOT NULL AND s.location <> '' THEN s.location
              ELSE 'Automāts ' || coalesce(r.jqbh, '') END AS label,
         r.spbh AS product_code, r.spmc AS product_name,
         coalesce(r.kcsl, 0) AS remaining, coalesce(r.kcrl, 0) AS capacity
  FROM stock_raw r LEFT JOIN machine_sites s ON s.machine_code = coalesce(r.jqbh, '')
),
stock AS (
  SELECT machine_code, label, product_code, product_name, remaining, capacity
  FROM (SELECT *, row_number() OVER (PARTITION BY machine_code, product_code
                                     ORDER BY page DESC, position DESC) AS rn
        FROM stock_norm
        WHERE snapshot_id = (SELECT max(snapshot_id) FROM stock_norm))
  WHERE rn = 1
)
"""

SOLD7 = """
sold7 AS (
  SELECT machine_code, product_name, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS qty
  FROM shipped
  WHERE order_date >= (SELECT max(order_date) FROM book) - INTERVAL 6 DAY
  GROUP BY 1, 2
)
"""

# Store of pages landed before the cutoff, and batch of those landed after.
SPLIT_CTES = """
early_keyed AS (
  SELECT k.* FROM keyed k JOIN order_pages p USING (page_id)
  WHERE p.fetched_at < TIMESTAMP '2025-07-01 00:00:00'
),
late_keyed AS (
  SELECT k.* FROM keyed k JOIN order_pages p USING (page_id)
  WHERE p.fetched_at >= TIMESTAMP '2025-07-01 00:00:00'
),
early AS (
  SELECT * EXCLUDE (rn, page_id) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_key
                                 ORDER BY batch_id DESC, page DESC, position DESC) AS rn
    FROM early_keyed) WHERE rn = 1
),
late AS (
  SELECT * EXCLUDE (rn, page_id) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_key
                                 ORDER BY batch_id DESC, page DESC, position DESC) AS rn
    FROM late_keyed) WHERE rn = 1
),
merged AS (
  SELECT * FROM late
  UNION ALL
  SELECT * FROM early WHERE order_key NOT IN (SELECT order_key FROM late)
)
"""

_BOOK_COLS = """order_number, payment_time, order_date, hour, weekday, machine_code, location,
  product_name, product_number, cargo_lane, price_eur, quantity, shipping_status, source_file"""

_RAW_COLS = """order_key, uuid, ddbh, zfsj, cjsj, jqbh, jqmc, shmc, extend2, extend5, spzj,
  zfje, ddzj, spsl, showchzt, zffs, dsfjybh"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip().rstrip(",") for c in ctes) + "\n"


DAILY_MACHINE_SALES = _with(API_BOOK_CTES) + """
SELECT order_date, machine_code, CAST(sum(price_eur) AS DECIMAL(22,2)) AS rev, count(*) AS cnt
FROM shipped GROUP BY 1, 2
"""

DAY_PRODUCT_SALES = _with(API_BOOK_CTES) + """
SELECT order_date, machine_code, location, product_name,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS qty,
       CAST(sum(price_eur) AS DECIMAL(22,2)) AS rev
FROM shipped GROUP BY 1, 2, 3, 4
"""

HOURLY_SALES = _with(API_BOOK_CTES) + """
SELECT order_date, hour, count(*) AS cnt, CAST(sum(price_eur) AS DECIMAL(22,2)) AS rev
FROM shipped GROUP BY 1, 2
"""

DAILY_TOTALS = _with(API_BOOK_CTES) + """
SELECT order_date, count(*) AS cnt, CAST(sum(price_eur) AS DECIMAL(22,2)) AS rev
FROM shipped GROUP BY 1
"""

REGISTER_BOOK = _with(API_BOOK_CTES) + """
SELECT order_date, count(*) AS orders, CAST(sum(price_eur) AS DECIMAL(22,2)) AS rev
FROM shipped GROUP BY 1
"""

WEEKDAY_DEMAND = _with(API_BOOK_CTES) + """
SELECT weekday, count(*) AS cnt, CAST(sum(price_eur) AS DECIMAL(22,2)) AS rev,
       count(*) / (SELECT count(*) FROM shipped) AS share
FROM shipped GROUP BY 1
"""

MACHINE_DIMENSION = _with(API_BOOK_CTES) + "SELECT * FROM machines\n"

LATEST_BOOK_DAY = _with(API_BOOK_CTES) + "SELECT max(order_date) AS latest_day FROM book\n"

SALES_OVERVIEW = _with(API_BOOK_CTES) + """
SELECT (SELECT min(order_date) FROM shipped) AS first_day,
       (SELECT max(order_date) FROM shipped) AS last_day,
       (SELECT CAST(coalesce(sum(price_eur), 0) AS DECIMAL(22,2)) FROM shipped) AS total_revenue,
       (SELECT count(DISTINCT machine_code) FROM book) AS machines
"""

UNITS_SOLD_TRAILING = _with(API_BOOK_CTES, SOLD7) + "SELECT * FROM sold7\n"

ATTACH_LOCATIONS = _with(API_BOOK_CTES) + """
SELECT m.machine_code, coalesce(s.location, '') AS location,
       CASE WHEN coalesce(s.location, '') <> '' THEN s.location
            ELSE 'Automāts ' || m.machine_code END AS label
FROM (SELECT DISTINCT machine_code FROM book) m
LEFT JOIN machine_sites s ON s.machine_code = m.machine_code
"""

ATTACH_SHORT_NAMES = _with(API_BOOK_CTES) + """
SELECT g.product_name, coalesce(a.short_name, g.product_name) AS display_name, g.qty, g.rev
FROM (SELECT product_name, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS qty,
             CAST(sum(price_eur) AS DECIMAL(22,2)) AS rev
      FROM shipped GROUP BY 1) g
LEFT JOIN product_aliases a ON a.product_name = g.product_name
"""

SHIPPED_ORDERS = _with(API_BOOK_CTES) + "SELECT * FROM shipped\n"

ORDERS_ON_DAY = _with(API_BOOK_CTES) + "SELECT * FROM book WHERE order_date = DATE '2025-09-27'\n"

ORDERS_BETWEEN = _with(API_BOOK_CTES) + """
SELECT * FROM book WHERE order_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
"""

DROP_UNTIMED_ORDERS = _with(API_BOOK_CTES) + "SELECT * FROM book\n"

NORMALIZE_API_ORDERS = _with(API_BOOK_CTES) + f"SELECT order_key, {_BOOK_COLS} FROM orders\n"

DEDUP_API_ORDERS = _with(API_BOOK_CTES) + f"SELECT {_RAW_COLS}, batch_id, page, position FROM store\n"

READ_ORDER_PAGES = _with(API_BOOK_CTES) + "SELECT * FROM raw\n"

UPSERT_ORDERS = _with(API_BOOK_CTES, SPLIT_CTES) + f"SELECT {_RAW_COLS}, batch_id, page, position FROM merged\n"

DAY_SALES_ROLLUP = _with(API_BOOK_CTES) + """
, d AS (SELECT * FROM shipped WHERE order_date = DATE '2025-09-27')
SELECT 'product' AS level, machine_code, location, product_name,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS qty,
       CAST(sum(price_eur) AS DECIMAL(22,2)) AS rev, CAST(NULL AS BIGINT) AS machines_sold
FROM d GROUP BY machine_code, location, product_name
UNION ALL
SELECT 'machine', machine_code, location, NULL,
       CAST(coalesce(sum(quantity), 0) AS BIGINT), CAST(sum(price_eur) AS DECIMAL(22,2)), NULL
FROM d GROUP BY machine_code, location
UNION ALL
SELECT 'total', NULL, NULL, NULL, CAST(coalesce(sum(quantity), 0) AS BIGINT),
       CAST(sum(price_eur) AS DECIMAL(22,2)), count(DISTINCT machine_code)
FROM d HAVING count(*) > 0
""".replace("\n, d AS", ",\nd AS", 1)

TODAY_MACHINE_REPORT = DAY_SALES_ROLLUP.replace(
    "order_date = DATE '2025-09-27'", "order_date = (SELECT max(order_date) FROM book)")

DAY_PRODUCT_TOTALS = _with(API_BOOK_CTES) + """,
d AS (SELECT * FROM shipped WHERE order_date = (SELECT max(order_date) FROM book))
SELECT product_name, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS qty,
       CAST(sum(price_eur) AS DECIMAL(22,2)) AS rev
FROM d GROUP BY 1
UNION ALL
SELECT NULL, CAST(coalesce(sum(quantity), 0) AS BIGINT),
       CAST(coalesce(sum(price_eur), 0) AS DECIMAL(22,2))
FROM d
"""

DENSE_DAILY_SERIES = _with(API_BOOK_CTES, SERIES_THROUGH_TODAY) + "SELECT * FROM series\n"

MACHINE_SALES_CHART = _with(API_BOOK_CTES, SERIES_TO_LAST_SALE) + "SELECT * FROM series\n"

TRAILING_DAYS_SERIES = _with(API_BOOK_CTES, SERIES_THROUGH_TODAY) + """
SELECT * FROM series
WHERE order_date > (SELECT max(order_date) FROM series) - INTERVAL 21 DAY
"""

DASHBOARD_VIEW = _with(API_BOOK_CTES, SERIES_THROUGH_TODAY) + """,
t AS (SELECT * FROM series
      WHERE order_date > (SELECT max(order_date) FROM series) - INTERVAL 21 DAY)
SELECT * FROM t
UNION ALL
SELECT order_date, NULL, NULL, CAST(sum(rev) AS DECIMAL(22,2)), sum(cnt) FROM t GROUP BY 1
"""

WEEKLY_MACHINE_SALES = _with(API_BOOK_CTES, SERIES_THROUGH_TODAY) + """
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, machine_code, label,
       CAST(sum(rev) AS DECIMAL(22,2)) AS rev, CAST(sum(cnt) AS BIGINT) AS cnt
FROM series GROUP BY 1, 2, 3
"""

SERIES_WITH_TOTAL = _with(API_BOOK_CTES, SERIES_THROUGH_TODAY) + """,
b AS (
  SELECT 'day' AS grain, order_date AS bucket, machine_code, rev, cnt FROM series
  UNION ALL
  SELECT 'week', CAST(date_trunc('week', order_date) AS DATE), machine_code, rev, cnt FROM series
)
SELECT grain, bucket, machine_code, CAST(sum(rev) AS DECIMAL(22,2)) AS rev,
       CAST(sum(cnt) AS BIGINT) AS cnt
FROM b GROUP BY 1, 2, 3
UNION ALL
SELECT grain, bucket, NULL, CAST(sum(rev) AS DECIMAL(22,2)), CAST(sum(cnt) AS BIGINT)
FROM b GROUP BY 1, 2
"""

MACHINE_KPIS = _with(API_BOOK_CTES, SERIES_TO_LAST_SALE) + """
SELECT machine_code, label, CAST(sum(rev) AS DECIMAL(22,2)) AS rev,
       CAST(sum(cnt) AS BIGINT) AS cnt
FROM series GROUP BY 1, 2
UNION ALL
SELECT NULL, NULL, CAST(sum(rev) AS DECIMAL(22,2)), CAST(sum(cnt) AS BIGINT)
FROM series HAVING count(*) > 0
"""

DENSE_HOURLY_PROFILE = _with(API_BOOK_CTES) + """
SELECT d.order_date, CAST(h.hour AS INTEGER) AS hour, coalesce(x.cnt, 0) AS cnt,
       CAST(coalesce(x.rev, 0) AS DECIMAL(22,2)) AS rev
FROM (SELECT DISTINCT order_date FROM shipped) d
CROSS JOIN range(0, 24) AS h(hour)
LEFT JOIN (SELECT order_date, hour, count(*) AS cnt, sum(price_eur) AS rev
           FROM shipped GROUP BY 1, 2) x
  ON x.order_date = d.order_date AND x.hour = h.hour
"""

DAY_MACHINE_CARDS = _with(API_BOOK_CTES) + """
SELECT l.machine_code, l.label, coalesce(x.qty, 0) AS qty,
       CAST(coalesce(x.rev, 0) AS DECIMAL(22,2)) AS rev
FROM labels l
LEFT JOIN (SELECT machine_code, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS qty,
                  sum(price_eur) AS rev
           FROM shipped WHERE order_date = (SELECT max(order_date) FROM book)
           GROUP BY 1) x ON x.machine_code = l.machine_code
"""

RANK_MACHINE_PRODUCTS = _with(API_BOOK_CTES) + """
SELECT order_date, machine_code, product_name, qty, rev,
       CAST(row_number() OVER (PARTITION BY order_date, machine_code
                               ORDER BY qty DESC, product_name) AS INTEGER) AS sort_rank
FROM (SELECT order_date, machine_code, product_name,
             CAST(coalesce(sum(quantity), 0) AS BIGINT) AS qty,
             CAST(sum(price_eur) AS DECIMAL(22,2)) AS rev
      FROM shipped GROUP BY 1, 2, 3)
"""

RANK_DAY_PRODUCTS = _with(API_BOOK_CTES) + """
SELECT order_date, product_name, qty, rev,
       CAST(row_number() OVER (PARTITION BY order_date
                               ORDER BY qty DESC, product_name) AS INTEGER) AS sort_rank
FROM (SELECT order_date, product_name, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS qty,
             CAST(sum(price_eur) AS DECIMAL(22,2)) AS rev
      FROM shipped GROUP BY 1, 2)
"""

INGEST_WATERMARK = _with(API_BOOK_CTES) + r"""
SELECT least(coalesce(max(d) - INTERVAL 1 DAY, DATE '2025-04-01'), DATE '2025-10-02')::DATE AS since
FROM (SELECT CASE WHEN regexp_full_match(left(coalesce(nullif(zfsj, ''), nullif(cjsj, '')), 10),
                                         '\d{4}-\d{2}-\d{2}')
                  THEN try_strptime(left(coalesce(nullif(zfsj, ''), nullif(cjsj, '')), 10),
                                    '%Y-%m-%d')::DATE END AS d
      FROM store)
"""

INGEST_WINDOW_COUNTS = _with(API_BOOK_CTES) + r""",
w AS (
  SELECT DISTINCT window_start, window_end FROM (
    SELECT CAST(s AS DATE) AS window_start,
           least(CAST(s AS DATE) + 6, DATE '2025-10-02') AS window_end
    FROM generate_series(TIMESTAMP '2025-09-01', TIMESTAMP '2025-10-02', INTERVAL 7 DAY) AS g(s)
    UNION ALL
    SELECT DATE '2025-10-01', DATE '2025-10-02')
),
dated AS (
  SELECT order_key,
         CASE WHEN regexp_full_match(left(coalesce(nullif(zfsj, ''), nullif(cjsj, '')), 10),
                                     '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(left(coalesce(nullif(zfsj, ''), nullif(cjsj, '')), 10),
                                '%Y-%m-%d')::DATE END AS d
  FROM store
)
SELECT w.window_start, w.window_end,
       (SELECT count(DISTINCT order_key) FROM dated
        WHERE d BETWEEN w.window_start AND w.window_end) AS orders
FROM w
"""

REJECTED_API_ORDERS = _with(API_BOOK_CTES) + r"""
SELECT order_key, 'no_time' AS reason FROM orders WHERE time_text = ''
UNION ALL
SELECT order_key, 'bad_time' FROM orders WHERE time_text <> '' AND payment_time IS NULL
UNION ALL
SELECT order_key, 'bad_price' FROM orders WHERE price_eur IS NULL
UNION ALL
SELECT order_key, 'bad_quantity' FROM orders
WHERE spsl IS NOT NULL AND spsl <> '' AND quantity IS NULL
"""

ORDER_VERSION_CHANGES = _with(API_BOOK_CTES) + r""",
v AS (
  SELECT k.order_key, k.batch_id, k.page, k.position,
    CASE WHEN k.showchzt IS NULL OR k.showchzt = '' THEN ''
         WHEN starts_with(k.showchzt, '已出货') THEN 'Goods Shipped'
         WHEN starts_with(k.showchzt, '出货失败') THEN 'Shipment failed'
         WHEN starts_with(k.showchzt, '未出货') THEN 'Not shipped'
         ELSE k.showchzt END AS status,
    CASE WHEN regexp_full_match(left(coalesce(nullif(k.zfsj, ''), nullif(k.cjsj, ''), ''), 19),
                                '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN CAST(try_strptime(left(coalesce(nullif(k.zfsj, ''), nullif(k.cjsj, ''), ''), 19),
                                '%Y-%m-%d %H:%M:%S') AS DATE) END AS d
  FROM keyed k
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY order_key ORDER BY batch_id, page, position) AS a,
            row_number() OVER (PARTITION BY order_key
                               ORDER BY batch_id DESC, page DESC, position DESC) AS z,
            count(*) OVER (PARTITION BY order_key) AS versions
  FROM v
)
SELECT f.order_key, f.versions, f.status AS first_status, l.status AS last_status,
       f.d AS first_date, l.d AS last_date,
       NOT (f.status IS NOT DISTINCT FROM l.status AND f.d IS NOT DISTINCT FROM l.d) AS changed
FROM r f JOIN r l ON f.order_key = l.order_key AND f.a = 1 AND l.z = 1
WHERE f.versions >= 2
"""

TOUCHED_BOOK_DATES = _with(API_BOOK_CTES, SPLIT_CTES) + r""",
norm AS (
  SELECT 'old' AS side, order_key,
    CASE WHEN regexp_full_match(left(coalesce(nullif(zfsj, ''), nullif(cjsj, ''), ''), 19),
                                '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN try_strptime(left(coalesce(nullif(zfsj, ''), nullif(cjsj, ''), ''), 19),
                           '%Y-%m-%d %H:%M:%S') END AS pt,
    e.* EXCLUDE (order_key)
  FROM early e
  UNION ALL
  SELECT 'new', order_key,
    CASE WHEN regexp_full_match(left(coalesce(nullif(zfsj, ''), nullif(cjsj, ''), ''), 19),
                                '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN try_strptime(left(coalesce(nullif(zfsj, ''), nullif(cjsj, ''), ''), 19),
                           '%Y-%m-%d %H:%M:%S') END,
    m.* EXCLUDE (order_key)
  FROM merged m
),
rows AS (
  SELECT side, CAST(pt AS DATE) AS order_date, order_key, uuid, ddbh, zfsj, cjsj, jqbh, extend2,
         extend5, spzj, zfje, ddzj, spsl, showchzt
  FROM norm WHERE pt IS NOT NULL
),
old_rows AS (SELECT * EXCLUDE (side) FROM rows WHERE side = 'old'),
new_rows AS (SELECT * EXCLUDE (side) FROM rows WHERE side = 'new')
SELECT DISTINCT order_date FROM (
  (SELECT * FROM old_rows EXCEPT ALL SELECT * FROM new_rows)
  UNION ALL
  (SELECT * FROM new_rows EXCEPT ALL SELECT * FROM old_rows)
)
"""

READ_EXPORTS = "SELECT * EXCLUDE (x) FROM (SELECT *, 0 AS x FROM export_rows) WHERE row_index >= 2\n"

UNION_EXPORTS = READ_EXPORTS

DEDUP_EXPORTS = _with(EXPORT_BOOK_CTES) + "SELECT * FROM ex_dedup\n"

NORMALIZE_EXPORT_ORDERS = _with(EXPORT_BOOK_CTES) + "SELECT * FROM ex_book\n"

REBUILD_BOOK_FROM_EXPORTS = NORMALIZE_EXPORT_ORDERS

BOOK_IN_TIME_ORDER = _with(EXPORT_BOOK_CTES) + """
SELECT *, row_number() OVER (ORDER BY payment_time ASC NULLS LAST, order_number, source_file)
          AS sort_rank
FROM ex_book
"""

EXPORT_AUDIT = _with(EXPORT_BOOK_CTES) + r"""
SELECT (SELECT count(*) FROM ex_lines) AS raw_rows,
       (SELECT count(*) FROM ex_book) AS kept_rows,
       (SELECT count(*) FROM ex_lines) - (SELECT count(*) FROM ex_book) AS duplicate_rows,
       (SELECT min(order_date) FROM ex_book) AS first_day,
       (SELECT max(order_date) FROM ex_book) AS last_day,
       (SELECT count(DISTINCT machine_code) FROM ex_book) AS machines,
       (SELECT count(DISTINCT product_name) FROM ex_book) AS products,
       (SELECT CAST(coalesce(sum(price_eur), 0) AS DECIMAL(22,2)) FROM ex_book
        WHERE shipping_status = 'Goods Shipped') AS shipped_revenue,
       (SELECT count(*) FROM ex_dedup
        WHERE (commodity_price IS NOT NULL AND commodity_price <> ''
               AND TRY_CAST(commodity_price AS DOUBLE) IS NULL)
           OR (quantity IS NOT NULL AND quantity <> '' AND TRY_CAST(quantity AS DOUBLE) IS NULL)
       ) AS bad_amounts
"""

READ_INVENTORY_PAGES = _with(STOCK_CTES) + "SELECT * FROM stock_raw\n"

NORMALIZE_INVENTORY = _with(STOCK_CTES) + "SELECT * FROM stock_norm\n"

LATEST_INVENTORY = _with(STOCK_CTES) + "SELECT * FROM stock\n"

STOCK_STATUS = _with(STOCK_CTES) + """
SELECT *, CASE WHEN remaining = 0 THEN 'out'
               WHEN capacity <> 0 AND remaining / capacity <= 0.25 THEN 'low'
               ELSE 'ok' END AS status
FROM stock
"""

RESTOCK_LIST = _with(STOCK_CTES) + """
SELECT *, capacity - remaining AS shortage FROM stock WHERE capacity - remaining > 0
"""

LOW_STOCK_FIRST = _with(STOCK_CTES) + """
SELECT *, CAST(row_number() OVER (PARTITION BY machine_code
                                  ORDER BY remaining, product_name NULLS LAST,
                                           product_code NULLS LAST) AS INTEGER) AS sort_rank
FROM stock
"""

LOCATIONS_FROM_INVENTORY = _with(STOCK_CTES) + f"""
SELECT machine_code, site FROM (
  SELECT jqbh AS machine_code, regexp_replace(dwmc, {_TRIM}) AS site,
         row_number() OVER (PARTITION BY jqbh
                            ORDER BY snapshot_id DESC, page DESC, position DESC) AS rn
  FROM stock_raw
  WHERE jqbh IS NOT NULL AND dwmc IS NOT NULL AND regexp_replace(dwmc, {_TRIM}) <> '')
WHERE rn = 1
"""

STOCK_WITH_SALES = _with(API_BOOK_CTES, STOCK_CTES, SOLD7) + """
SELECT s.*, coalesce(x.qty, 0) AS sold7
FROM stock s LEFT JOIN sold7 x
  ON x.machine_code = s.machine_code AND x.product_name = s.product_name
"""

DAYS_OF_COVER = _with(API_BOOK_CTES, STOCK_CTES, SOLD7) + """
SELECT *, CASE WHEN sold7 > 0 THEN remaining / daily_sold END AS days_of_cover
FROM (SELECT s.*, coalesce(x.qty, 0) AS sold7, coalesce(x.qty, 0) / 7.0 AS daily_sold
      FROM stock s LEFT JOIN sold7 x
        ON x.machine_code = s.machine_code AND x.product_name = s.product_name)
"""

SHIPMENT_FAILURE_RATE = _with(API_BOOK_CTES) + """
SELECT order_date, machine_code, count(*) AS orders,
       count(*) FILTER (WHERE shipping_status = 'Goods Shipped') AS shipped,
       count(*) FILTER (WHERE shipping_status = 'Shipment failed') AS failed,
       count(*) FILTER (WHERE shipping_status = 'Not shipped') AS not_shipped,
       (count(*) FILTER (WHERE shipping_status = 'Shipment failed')) / count(*) AS failed_share
FROM book GROUP BY 1, 2
"""

IDLE_MACHINES = _with(API_BOOK_CTES) + """
SELECT machine_code, last_sale_day, idle_days
FROM (SELECT m.machine_code, l.last_sale_day,
             datediff('day', l.last_sale_day, (SELECT max(order_date) FROM book)) AS idle_days
      FROM (SELECT DISTINCT machine_code FROM book) m
      LEFT JOIN (SELECT machine_code, max(order_date) AS last_sale_day FROM shipped GROUP BY 1) l
        USING (machine_code))
WHERE idle_days IS NULL OR idle_days >= 1
"""

PRODUCT_MIX_SHIFT = _with(API_BOOK_CTES) + """,
mix AS (
  SELECT product_name,
         CAST(coalesce(sum(quantity) FILTER (
              WHERE order_date >= (SELECT max(order_date) FROM book) - INTERVAL 6 DAY), 0) AS BIGINT)
           AS recent_qty,
         CAST(coalesce(sum(quantity) FILTER (
              WHERE order_date < (SELECT max(order_date) FROM book) - INTERVAL 6 DAY), 0) AS BIGINT)
           AS prior_qty
  FROM shipped
  WHERE order_date >= (SELECT max(order_date) FROM book) - INTERVAL 34 DAY
  GROUP BY 1
),
shares AS (
  SELECT product_name, recent_qty, prior_qty,
         recent_qty / nullif((SELECT sum(recent_qty) FROM mix), 0) AS recent_share,
         prior_qty / nullif((SELECT sum(prior_qty) FROM mix), 0) AS prior_share
  FROM mix
)
SELECT *, recent_share - prior_share AS share_change FROM shares
"""

MACHINE_UPTIME_GAPS = _with(API_BOOK_CTES) + """,
active AS (SELECT DISTINCT machine_code, order_date FROM book),
grid AS (
  SELECT f.machine_code, CAST(g.d AS DATE) AS order_date
  FROM (SELECT machine_code, min(order_date) AS first_day FROM active GROUP BY 1) f,
       LATERAL (SELECT unnest(generate_series(CAST(f.first_day AS TIMESTAMP),
                                              CAST((SELECT max(order_date) FROM book) AS TIMESTAMP),
                                              INTERVAL 1 DAY)) AS d) g
),
idle AS (SELECT g.* FROM grid g ANTI JOIN active a USING (machine_code, order_date)),
runs AS (
  SELECT machine_code, order_date,
         order_date - CAST(row_number() OVER (PARTITION BY machine_code ORDER BY order_date) AS INTEGER) AS run
  FROM idle
)
SELECT machine_code, min(order_date) AS gap_start, max(order_date) AS gap_end, count(*) AS gap_days
FROM runs GROUP BY machine_code, run
"""

LANE_SALES = _with(API_BOOK_CTES) + """
SELECT machine_code, cargo_lane, count(*) AS cnt,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS qty,
       CAST(sum(price_eur) AS DECIMAL(22,2)) AS rev,
       count(DISTINCT product_name) AS products
FROM shipped GROUP BY 1, 2
"""

WEEKDAY_HOUR_PROFILE = _with(API_BOOK_CTES) + """
SELECT weekday, hour, count(*) AS cnt, CAST(sum(price_eur) AS DECIMAL(22,2)) AS rev
FROM shipped GROUP BY 1, 2
"""

REFRESH_STOCK_VIEW = _with(API_BOOK_CTES, STOCK_CTES, SOLD7) + """
SELECT s.*, coalesce(x.qty, 0) AS sold7,
       CASE WHEN s.remaining = 0 THEN 'out'
            WHEN s.capacity <> 0 AND s.remaining / s.capacity <= 0.25 THEN 'low'
            ELSE 'ok' END AS status
FROM stock s LEFT JOIN sold7 x
  ON x.machine_code = s.machine_code AND x.product_name = s.product_name
"""

REFRESH_ORDER_BOOK = DROP_UNTIMED_ORDERS
STREAM_ORDER_BOOK = DROP_UNTIMED_ORDERS
WRITE_BOOK = DROP_UNTIMED_ORDERS

STREAM_STOCK_VIEW = REFRESH_STOCK_VIEW

STREAM_SALES_BUCKETS = _with(API_BOOK_CTES) + """
SELECT 'hour' AS grain, CAST(order_date AS TIMESTAMP) + to_hours(hour) AS bucket_start,
       CAST(NULL AS VARCHAR) AS machine_code, count(*) AS cnt,
       CAST(sum(price_eur) AS DECIMAL(22,2)) AS rev
FROM shipped GROUP BY order_date, hour
UNION ALL
SELECT 'day', CAST(order_date AS TIMESTAMP), machine_code, count(*),
       CAST(sum(price_eur) AS DECIMAL(22,2))
FROM shipped GROUP BY order_date, machine_code
UNION ALL
SELECT 'week', CAST(date_trunc('week', order_date) AS TIMESTAMP), machine_code, count(*),
       CAST(sum(price_eur) AS DECIMAL(22,2))
FROM shipped GROUP BY date_trunc('week', order_date), machine_code
"""

WRITE_RAW_STORE = _with(API_BOOK_CTES) + f"""
SELECT {_RAW_COLS}, '2025-10-02' AS fetched_through FROM store
"""

LATE_ARRIVALS = _with(API_BOOK_CTES) + """,
ok_pages AS (SELECT * FROM order_pages WHERE code IS DISTINCT FROM 'S9999'),
batches AS (
  SELECT batch_id, min(fetched_at) AS fetch_time,
         min(TRY_CAST(request.starttime AS TIMESTAMP)) AS w_start,
         max(TRY_CAST(request.endtime AS TIMESTAMP)) AS w_end
  FROM ok_pages GROUP BY 1
),
seen AS (
  SELECT k.order_key, k.batch_id, p.fetched_at
  FROM keyed k JOIN ok_pages p USING (page_id)
),
first_seen AS (SELECT order_key, min(fetched_at) AS first_fetched_at FROM seen GROUP BY 1),
timed_orders AS (
  SELECT o.order_key, o.payment_time, f.first_fetched_at
  FROM orders o JOIN first_seen f USING (order_key)
  WHERE o.payment_time IS NOT NULL
)
SELECT t.order_key, t.payment_time, t.first_fetched_at, count(DISTINCT b.batch_id) AS missed_batches
FROM timed_orders t JOIN batches b
  ON t.payment_time BETWEEN b.w_start AND b.w_end
 AND t.payment_time < b.fetch_time AND b.fetch_time < t.first_fetched_at
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.order_key = t.order_key AND s.batch_id = b.batch_id)
GROUP BY 1, 2, 3
"""

REFRESH_SUMMARY = _with(API_BOOK_CTES, SPLIT_CTES) + r""",
mprep AS (
  SELECT *,
    CASE WHEN zfsj IS NOT NULL AND zfsj <> '' THEN zfsj
         WHEN cjsj IS NOT NULL AND cjsj <> '' THEN cjsj ELSE '' END AS tt,
    CASE WHEN spzj IS NOT NULL THEN spzj
         WHEN zfje IS NOT NULL AND zfje <> ''
              AND coalesce(TRY_CAST(zfje AS DECIMAL(38,10)) <> 0, true) THEN zfje
         WHEN ddzj IS NOT NULL AND ddzj <> ''
              AND coalesce(TRY_CAST(ddzj AS DECIMAL(38,10)) <> 0, true) THEN ddzj
         ELSE '0' END AS ptxt
  FROM merged
),
mbook AS (
  SELECT CAST(try_strptime(left(tt, 19), '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date,
    CASE WHEN showchzt IS NOT NULL AND starts_with(showchzt, '已出货') THEN 'Goods Shipped'
         ELSE 'other' END AS status,
    TRY_CAST(ptxt AS DECIMAL(12,2)) AS price_eur
  FROM mprep
  WHERE regexp_full_match(left(tt, 19), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
    AND try_strptime(left(tt, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT (SELECT count(*) FROM merged) AS total_orders,
       (SELECT count(*) FROM late WHERE order_key NOT IN (SELECT order_key FROM early)) AS new_orders,
       (SELECT min(order_date) FROM mbook) AS first_day,
       (SELECT max(order_date) FROM mbook) AS last_day,
       (SELECT CAST(coalesce(sum(price_eur), 0) AS DECIMAL(22,2)) FROM mbook
        WHERE status = 'Goods Shipped') AS shipped_revenue,
       DATE '2025-10-02' AS fetched_through,
       (SELECT count(*) FROM mprep
        WHERE TRY_CAST(ptxt AS DECIMAL(12,2)) IS NULL
           OR (spsl IS NOT NULL AND spsl <> '' AND NOT regexp_full_match(spsl, '\s*[+-]?\d+\s*'))
       ) AS bad_amounts
"""

REFUNDS_DUE = _with(API_BOOK_CTES, EXPORT_BOOK_CTES) + r""",
candidates AS (
  SELECT o.order_number, o.payment_time, o.machine_code, o.location, o.product_name, o.price_eur,
         o.shipping_status, o.source_file
  FROM orders o JOIN store s USING (order_key)
  WHERE NOT (o.shipping_status = 'Not shipped' AND coalesce(s.zfsj, '') = '')
  UNION ALL
  SELECT order_number, payment_time, machine_code, location, product_name, price_eur, shipping_status, source_file
  FROM ex_book
  WHERE order_number <> '' AND order_number NOT IN (SELECT order_number FROM orders)
)
SELECT order_number, payment_time, machine_code,
       CASE WHEN location <> '' THEN location ELSE 'Automāts ' || machine_code END AS label,
       product_name, price_eur AS amount, shipping_status, source_file
FROM candidates c
WHERE shipping_status IN ('Shipment failed', 'Not shipped') AND price_eur > 0
  AND (order_number = '' OR (
    NOT EXISTS (SELECT 1 FROM orders o WHERE o.order_number = c.order_number
                AND (o.shipping_status = 'Goods Shipped' OR starts_with(o.shipping_status, '已退款')))
    AND NOT EXISTS (SELECT 1 FROM ex_lines e WHERE e.order_number = c.order_number
                    AND (e.shipping_status IN ('Goods Shipped', 'Refunded') OR e.refund_time <> ''))))
"""

BACKFILL_PLAN = _with(API_BOOK_CTES, EXPORT_BOOK_CTES).replace("WITH", "WITH RECURSIVE", 1) + r""",
gap_orders AS (
  SELECT order_date, order_number NOT IN (SELECT order_number FROM orders) AS missing
  FROM ex_book e
  WHERE order_number <> '' AND order_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.order_number = e.order_number AND o.shipping_status <> 'Not shipped')
    AND (order_number NOT IN (SELECT order_number FROM orders)
         OR order_number IN (SELECT order_number FROM ex_lines
                             WHERE shipping_status IN ('Goods Shipped', 'Shipment failed', 'Refunded')
                               AND order_number IS NOT NULL))
),
starts AS (
  SELECT min(order_date) AS d FROM gap_orders
  UNION ALL
  SELECT (SELECT min(order_date) FROM gap_orders WHERE order_date > s.d + 6) FROM starts s WHERE s.d IS NOT NULL
)
SELECT strftime(s.d, '%Y-%m-%d 00:00:00') AS starttime, strftime(max(g.order_date), '%Y-%m-%d 23:59:59') AS endtime,
       count(DISTINCT g.order_date) AS gap_days, count(*) FILTER (WHERE missing) AS missing,
       count(*) FILTER (WHERE NOT missing) AS stale
FROM starts s JOIN gap_orders g ON g.order_date BETWEEN s.d AND s.d + 6
GROUP BY s.d
"""

STOCKOUTS = _with(API_BOOK_CTES, STOCK_CTES) + """,
taken AS (
  SELECT snapshot_id, min(fetched_at) AS t, lead(min(fetched_at)) OVER (ORDER BY snapshot_id) AS next_t
  FROM inventory_pages GROUP BY 1
),
line_stock AS (
  SELECT machine_code, product_name, snapshot_id, CAST(sum(remaining) AS BIGINT) AS stock
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id, machine_code, product_code
                                     ORDER BY page DESC, position DESC) AS rn FROM stock_norm)
  WHERE rn = 1 GROUP BY 1, 2, 3
),
line_sales AS (
  SELECT l.machine_code, l.product_name, l.snapshot_id, l.stock, s.payment_time,
         sum(s.quantity) OVER (PARTITION BY l.machine_code, l.product_name, l.snapshot_id ORDER BY s.payment_time) AS so_far
  FROM line_stock l JOIN taken t USING (snapshot_id)
  JOIN shipped s ON s.machine_code = l.machine_code AND s.product_name = l.product_name
    AND s.payment_time >= t.t AND (t.next_t IS NULL OR s.payment_time < t.next_t)
),
emptied AS (
  SELECT l.*, t.next_t, CASE WHEN l.stock <= 0 THEN t.t ELSE
           (SELECT min(x.payment_time) FROM line_sales x
            WHERE x.machine_code = l.machine_code AND x.product_name = l.product_name
              AND x.snapshot_id = l.snapshot_id AND x.so_far >= x.stock) END AS emptied_at
  FROM line_stock l JOIN taken t USING (snapshot_id)
),
refilled AS (
  SELECT e.*, (SELECT min(x.payment_time) FROM line_sales x
               WHERE x.machine_code = e.machine_code AND x.product_name = e.product_name
                 AND x.snapshot_id = e.snapshot_id AND x.payment_time > e.emptied_at) AS next_sale_at
  FROM emptied e WHERE emptied_at IS NOT NULL
)
SELECT machine_code, product_name, snapshot_id, stock, emptied_at, next_sale_at,
       epoch(coalesce(next_sale_at, next_t) - emptied_at) / 3600 AS empty_hours
FROM refilled
"""

# Every fetch day's book is rebuilt from the pages landed until then.
REVENUE_REVISIONS = _with(API_BOOK_CTES) + r""",
fetches AS (SELECT batch_id, CAST(min(fetched_at) AS DATE) AS fetch_day FROM order_pages GROUP BY 1),
fetch_days AS (SELECT DISTINCT fetch_day FROM fetches),
replayed AS (
  SELECT d.fetch_day, k.*
  FROM fetch_days d JOIN fetches f ON f.fetch_day <= d.fetch_day JOIN keyed k USING (batch_id)
  QUALIFY row_number() OVER (PARTITION BY d.fetch_day, k.order_key
                             ORDER BY k.batch_id DESC, k.page DESC, k.position DESC) = 1
),
sold AS (
  SELECT fetch_day, CAST(try_strptime(tt, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date,
    TRY_CAST(CASE WHEN spzj IS NOT NULL THEN spzj
         WHEN zfje <> '' AND coalesce(TRY_CAST(zfje AS DECIMAL(38,10)) <> 0, true) THEN zfje
         WHEN ddzj <> '' AND coalesce(TRY_CAST(ddzj AS DECIMAL(38,10)) <> 0, true) THEN ddzj
         ELSE '0' END AS DECIMAL(12,2)) AS price_eur
  FROM (SELECT *, left(coalesce(nullif(zfsj, ''), nullif(cjsj, ''), ''), 19) AS tt FROM replayed)
  WHERE starts_with(showchzt, '已出货') AND regexp_full_match(tt, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
    AND try_strptime(tt, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
books AS (
  SELECT o.order_date, d.fetch_day, coalesce(sum(s.price_eur), 0) AS rev,
         lag(coalesce(sum(s.price_eur), 0)) OVER (PARTITION BY o.order_date ORDER BY d.fetch_day) AS before
  FROM (SELECT DISTINCT order_date FROM sold) o CROSS JOIN fetch_days d
  LEFT JOIN sold s ON s.order_date = o.order_date AND s.fetch_day = d.fetch_day
  GROUP BY 1, 2
),
reported AS (
  SELECT *, min(fetch_day) FILTER (WHERE fetch_day > order_date) OVER (PARTITION BY order_date) AS reported_on FROM books
)
SELECT order_date, reported_on, CAST(max(rev) FILTER (WHERE fetch_day = reported_on) AS DECIMAL(22,2)) AS reported_revenue,
       CAST(arg_max(rev, fetch_day) AS DECIMAL(22,2)) AS revenue,
       count(*) FILTER (WHERE fetch_day > reported_on AND rev <> before) AS revisions,
       coalesce(max(fetch_day) FILTER (WHERE fetch_day > reported_on AND rev <> before), reported_on) AS settled_on
FROM reported GROUP BY order_date, reported_on
"""

BOUGHT_TOGETHER = _with(API_BOOK_CTES) + """,
paced AS (
  SELECT machine_code, payment_time, product_name,
         coalesce(payment_time - lag(payment_time) OVER (PARTITION BY machine_code ORDER BY payment_time)
                  > INTERVAL 120 SECOND, true) AS opens
  FROM shipped WHERE machine_code <> ''
),
visits AS (
  SELECT machine_code, product_name,
         sum(opens::INT) OVER (PARTITION BY machine_code ORDER BY payment_time
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
  FROM paced
),
held AS (SELECT DISTINCT machine_code, visit, product_name AS p FROM visits WHERE product_name <> ''),
totals AS (SELECT p, count(*) AS n FROM held GROUP BY 1)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS visits, any_value(x.n) AS a_visits, any_value(y.n) AS b_visits,
       count(*)::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT machine_code, visit FROM visits))
         / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.machine_code = b.machine_code AND a.visit = b.visit AND a.p < b.p
JOIN totals x ON x.p = a.p JOIN totals y ON y.p = b.p
GROUP BY 1, 2
"""


def all_queries() -> dict[str, str]:
    """Reference SQL by query name, for every query whose result it states."""
    return {name.lower(): value for name, value in globals().items()
            if name.isupper() and isinstance(value, str) and value.lstrip().startswith(("WITH", "SELECT"))
            and name not in {"API_BOOK_CTES", "EXPORT_BOOK_CTES", "STOCK_CTES", "SOLD7",
                             "SPLIT_CTES", "SERIES_THROUGH_TODAY", "SERIES_TO_LAST_SALE"}}
