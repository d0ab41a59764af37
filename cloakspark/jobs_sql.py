"""DuckDB statements that state what some jobs of :mod:`cloakspark.jobs` return.

Each statement reads the input tables as views named after them (``reconciled_orders``, ``browse_events``,
``product_snapshots``, ``file_listing``, ``people``) and returns the job's rows, in any order. They serve as
independent checks: a second engine computing the same result by plain SQL.

Murmur3 over a bigint is written as arithmetic: the value's two 32-bit little-endian words are mixed with the
Murmur3 x86_32 constants, starting from seed 42, finished with the byte length 8 and the final avalanche.
"""

from __future__ import annotations


def murmur3_bigint_relation(source: str, column: str) -> str:
    """A relation ``(x, token)`` with the Murmur3 token of every distinct value ``x`` of ``source.column``."""
    return f"""(
  WITH src AS (SELECT DISTINCT {column} AS x FROM {source}),
  blocks AS (
    SELECT x, [(x & 4294967295)::HUGEINT, ((x >> 32) & 4294967295)::HUGEINT] AS w FROM src WHERE x IS NOT NULL),
  mixed AS (
    SELECT x, list_transform(list_transform(w, lambda v: v * 3432918353 % 4294967296),
      lambda v: (v * 32768 % 4294967296 + v // 131072) * 461845907 % 4294967296) AS ks FROM blocks),
  folded AS (
    SELECT x, xor(list_reduce(list_prepend(42::HUGEINT, ks), lambda h, v:
      ((xor(h, v) * 8192 % 4294967296 + xor(h, v) // 524288) * 5 + 3864292196) % 4294967296), 8::HUGEINT) AS h1
    FROM mixed),
  f1 AS (SELECT x, xor(h1, h1 // 65536) * 2246822507 % 4294967296 AS h2 FROM folded),
  f2 AS (SELECT x, xor(h2, h2 // 8192) * 3266489909 % 4294967296 AS h3 FROM f1)
  SELECT x, ((xor(h3, h3 // 65536) + 2147483648) % 4294967296 - 2147483648)::INTEGER AS token FROM f2
  UNION ALL SELECT NULL AS x, 42 AS token
)"""


ROOT_PREFIX = "/data/deid/incoming/"

DEDUPE_BROWSE_RETRIES = """
SELECT * EXCLUDE (source_file) FROM browse_events
QUALIFY row_number() OVER (PARTITION BY event_uuid) = 1
"""

DEDUPE_ORDER_REPLAYS = """
SELECT * EXCLUDE (source_file) FROM reconciled_orders
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""

LATEST_ORDER_VERSIONS = """
SELECT * EXCLUDE (source_file) FROM reconciled_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC, observed_date DESC, "offset" DESC) = 1
"""

FLATTEN_LINE_ITEMS = """
SELECT * EXCLUDE (line_items, source_file, li), li.quantity AS quantity, li.sku AS product_id,
       li.total_price AS total_price
FROM (SELECT *, unnest(line_items) AS li FROM reconciled_orders)
"""

DISTINCT_IDENTIFIERS = """
SELECT customer_id, count(*) AS n_rows FROM browse_events WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

SCAN_BY_EXTENSION = """
SELECT path,
       CASE WHEN suffix(path, '.csv') THEN 'csv' WHEN suffix(path, '.parquet') THEN 'parquet'
            WHEN suffix(path, '.avro') THEN 'avro' END AS format,
       suffix(path, '.csv') OR suffix(path, '.parquet') OR suffix(path, '.avro') AS readable
FROM file_listing
"""

SCAN_PATH_FILTERED = f"""
SELECT path, is_dir FROM file_listing
WHERE starts_with(path, '{ROOT_PREFIX}') AND length(path) > {len(ROOT_PREFIX)}
  AND strpos(substr(path, {len(ROOT_PREFIX) + 1}), '/') = 0
"""

SCAN_RECURSIVE = f"""
SELECT path, CASE WHEN suffix(path, '.csv') THEN 'csv' WHEN suffix(path, '.parquet') THEN 'parquet'
                  ELSE 'avro' END AS extension
FROM file_listing
WHERE NOT is_dir AND starts_with(path, '{ROOT_PREFIX}')
  AND (suffix(path, '.csv') OR suffix(path, '.parquet') OR suffix(path, '.avro'))
"""

AUDIT_BEFORE_AFTER = f"""
SELECT o."offset", o.order_id, o.contact_id, t.token AS contact_token
FROM reconciled_orders o JOIN {murmur3_bigint_relation('reconciled_orders', 'contact_id')} t
  ON o.contact_id IS NOT DISTINCT FROM t.x
"""

EXPORT_ORDERS_MURMUR3 = f"""
SELECT t.token AS contact_id, o.event_date, o.sku AS product_id
FROM (SELECT contact_id, event_date, unnest(line_items).sku AS sku FROM reconciled_orders) o
JOIN {murmur3_bigint_relation('reconciled_orders', 'contact_id')} t ON o.contact_id IS NOT DISTINCT FROM t.x
"""

EXPORT_ORDERS_LATEST = f"""
WITH latest AS ({LATEST_ORDER_VERSIONS})
SELECT o.order_id, t.token AS contact_id, o.event_date, o.sku AS product_id
FROM (SELECT order_id, contact_id, event_date, unnest(line_items).sku AS sku FROM latest) o
JOIN {murmur3_bigint_relation('latest', 'contact_id')} t ON o.contact_id IS NOT DISTINCT FROM t.x
"""

_ALL_CONTACTS = "(SELECT contact_id FROM reconciled_orders UNION ALL SELECT contact_id FROM browse_events)"

TOKEN_COLLISIONS_CONTACTS = f"""
SELECT t.token, count(*) AS n_ids, min(t.x) AS min_id, max(t.x) AS max_id
FROM {murmur3_bigint_relation(_ALL_CONTACTS, 'contact_id')} t
WHERE t.x IS NOT NULL GROUP BY t.token HAVING count(*) >= 2
"""

TOKEN_JOIN_COVERAGE = f"""
WITH o AS (SELECT DISTINCT contact_id AS x FROM reconciled_orders),
     b AS (SELECT DISTINCT contact_id AS x FROM browse_events),
     t AS {murmur3_bigint_relation(_ALL_CONTACTS, 'contact_id')},
     ot AS (SELECT DISTINCT t.token FROM o JOIN t ON o.x IS NOT DISTINCT FROM t.x),
     bt AS (SELECT DISTINCT t.token FROM b JOIN t ON b.x IS NOT DISTINCT FROM t.x)
SELECT (SELECT count(x) FROM o) AS order_contacts,
       (SELECT count(x) FROM b) AS browse_contacts,
       (SELECT count(*) FROM o JOIN b ON o.x = b.x) AS shared_contacts,
       (SELECT count(*) FROM ot) AS order_tokens,
       (SELECT count(*) FROM bt) AS browse_tokens,
       (SELECT count(*) FROM ot JOIN bt ON ot.token = bt.token) AS shared_tokens
"""

VIEW_TO_PURCHASE_BY_TOKEN = f"""
WITH t AS {murmur3_bigint_relation(_ALL_CONTACTS, 'contact_id')},
views AS (
  SELECT t.token AS contact_token, b.value AS product_id
  FROM browse_events b JOIN t ON b.contact_id IS NOT DISTINCT FROM t.x WHERE b.value IS NOT NULL),
buys AS (
  SELECT t.token AS contact_token, o.sku AS product_id
  FROM (SELECT contact_id, unnest(line_items).sku AS sku FROM reconciled_orders) o
  JOIN t ON o.contact_id IS NOT DISTINCT FROM t.x WHERE o.sku IS NOT NULL)
SELECT contact_token, product_id, sum(v)::BIGINT AS views, sum(p)::BIGINT AS purchases
FROM (SELECT *, 1 AS v, 0 AS p FROM views UNION ALL SELECT *, 0 AS v, 1 AS p FROM buys)
GROUP BY contact_token, product_id
"""

DAY_ORDINAL_TIMESTAMPS = f"""
WITH t AS {murmur3_bigint_relation('browse_events', 'contact_id')},
rows AS (
  SELECT t.token AS contact_token, (b.event_date AT TIME ZONE 'UTC')::DATE AS event_day, b.event_date,
         b.value AS product_id
  FROM browse_events b JOIN t ON b.contact_id IS NOT DISTINCT FROM t.x)
SELECT contact_token, event_day,
       (rank() OVER (PARTITION BY contact_token, event_day ORDER BY event_date))::INTEGER AS day_ordinal,
       product_id
FROM rows
"""

EXPORT_PRODUCTS_TRIMMED = "SELECT product_id, title, description FROM product_snapshots"

EXPORT_PRODUCTS_PASSTHROUGH = "SELECT * EXCLUDE (source_file) FROM product_snapshots"

_CHILDREN = SCAN_PATH_FILTERED

EXPORT_DIRECTORY_TRIMMED = f"""
WITH e AS ({_CHILDREN}),
routed AS (
  SELECT path,
    CASE WHEN strpos(path, 'product_snapshots') > 0 AND suffix(path, '.csv') THEN 'products'
         WHEN strpos(path, 'product_reconciled-orders') > 0 AND suffix(path, '.parquet') THEN 'orders'
         WHEN strpos(path, 'browse-data_processed') > 0 AND suffix(path, '.avro') THEN 'browse' END AS kind,
    suffix(path, '.csv') OR suffix(path, '.parquet') OR suffix(path, '.avro') AS known
  FROM e),
acted AS (
  SELECT path, kind, CASE WHEN kind IS NOT NULL THEN 'exported' WHEN known THEN 'error' ELSE 'skipped' END AS action,
         CASE WHEN kind IS NOT NULL THEN replace(path, '/', '_') END AS output_name
  FROM routed),
rowcounts AS (
  SELECT source_file AS f, count(*) AS n, 'products' AS kind FROM product_snapshots GROUP BY 1
  UNION ALL SELECT source_file, sum(len(line_items)), 'orders' FROM reconciled_orders
    WHERE line_items IS NOT NULL GROUP BY 1
  UNION ALL SELECT source_file, count(*), 'browse' FROM browse_events GROUP BY 1),
per_entry AS (
  SELECT a.path, sum(r.n) AS n FROM acted a JOIN rowcounts r
    ON r.kind = a.kind AND (r.f = a.path OR starts_with(r.f, a.path || '/')) GROUP BY a.path),
blocked AS (SELECT bool_or(action = 'error') AS b FROM acted)
SELECT a.path, a.kind,
       CASE WHEN (SELECT b FROM blocked) AND a.action = 'exported' THEN 'blocked' ELSE a.action END AS action,
       a.output_name,
       CASE WHEN a.action = 'exported' AND NOT (SELECT b FROM blocked) THEN coalesce(p.n, 0) END::BIGINT
         AS rows_written
FROM acted a LEFT JOIN per_entry p ON p.path = a.path
"""

# The run of a day takes what waits unless an unroutable file arrived that day.
EXPORT_DIRECTORY_DAILY = f"""
WITH routed AS ({EXPORT_DIRECTORY_TRIMMED}),
entries AS (
  SELECT r.* REPLACE (CASE WHEN r.kind IS NOT NULL THEN 'exported' ELSE r.action END AS action),
    (l.modified AT TIME ZONE 'UTC')::DATE AS day
  FROM routed r JOIN file_listing l USING (path)),
clear AS (
  SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM entries
  EXCEPT SELECT day FROM entries WHERE action = 'error'),
timed AS (
  SELECT *, CASE WHEN action = 'exported' THEN (SELECT min(c.day) FROM clear c WHERE c.day >= e.day) ELSE day END AS run_day
  FROM entries e),
sizes AS (
  SELECT source_file, count(*) AS n FROM product_snapshots GROUP BY 1
  UNION ALL SELECT source_file, count(*) FROM browse_events GROUP BY 1
  UNION ALL SELECT source_file, sum(coalesce(len(line_items), 0)) FROM reconciled_orders GROUP BY 1)
SELECT path, kind, CASE WHEN run_day IS NULL THEN 'blocked' ELSE action END AS action, run_day,
  CASE WHEN action = 'exported' AND run_day IS NOT NULL THEN output_name END AS output_name,
  CASE WHEN action = 'exported' AND run_day IS NOT NULL THEN coalesce(
    (SELECT sum(n) FROM sizes WHERE source_file = path OR starts_with(source_file, path || '/')), 0) END::BIGINT AS rows_written
FROM timed
"""

PURCHASE_REIDENTIFICATION_RISK = f"""
WITH bought AS (
  SELECT DISTINCT t.token AS contact_token, event_date::DATE AS day, item.sku AS product_id
  FROM (SELECT contact_id, event_date, unnest(line_items) AS item FROM reconciled_orders WHERE contact_id IS NOT NULL)
  JOIN {murmur3_bigint_relation("reconciled_orders", "contact_id")} t ON t.x = contact_id
  WHERE item.sku IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY day, product_id) AS size FROM bought)
SELECT contact_token, count(*) AS n_purchases, count(*) FILTER (size = 1) AS n_unique, min(size) AS smallest_group
FROM sized GROUP BY contact_token
"""

URL_IDENTIFIER_LEAKS = """
WITH asked AS (
  SELECT row_number() OVER () AS row, contact_id, split_part(url, '#', 1) AS bare FROM browse_events),
pieces AS (
  SELECT row, contact_id, unnest(string_split(substr(bare, strpos(bare, '?') + 1), '&')) AS piece
  FROM asked WHERE strpos(bare, '?') > 0),
pairs AS (
  SELECT row, contact_id, split_part(piece, '=', 1) AS parameter,
    CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, strpos(piece, '=') + 1) ELSE '' END AS value
  FROM pieces WHERE piece <> ''),
singles AS (
  SELECT parameter, value, min(contact_id) AS contact FROM pairs GROUP BY ALL HAVING count(DISTINCT contact_id) = 1)
SELECT parameter, n_rows, n_values, coalesce(n_single, 0) AS n_single, coalesce(n_exposed, 0) AS n_exposed
FROM (SELECT parameter, count(DISTINCT row) AS n_rows, count(DISTINCT value) AS n_values FROM pairs GROUP BY parameter)
LEFT JOIN (SELECT parameter, count(*) AS n_single, count(DISTINCT contact) AS n_exposed FROM singles GROUP BY parameter)
  USING (parameter)
"""

PRODUCT_REFERENCE_GAPS = """
WITH used AS (
  SELECT item.sku AS product_id, 1 AS o, 0 AS b FROM (SELECT unnest(line_items) AS item FROM reconciled_orders)
  UNION ALL SELECT value, 0, 1 FROM browse_events),
known AS (
  SELECT product_id, translate(trim(product_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM product_snapshots WHERE product_id IS NOT NULL)
SELECT product_id, sum(o)::BIGINT AS order_rows, sum(b)::BIGINT AS browse_rows,
  (SELECT min(k.product_id) FROM known k WHERE k.key =
    translate(trim(u.product_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS catalogue_id
FROM used u WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM known) GROUP BY product_id
"""

PURCHASES_WITH_TITLES = f"""
WITH items AS ({EXPORT_ORDERS_MURMUR3}),
titles AS (
  SELECT product_id, try_cast(snapshot_date AS DATE) AS titled, min(title) AS title FROM product_snapshots
  WHERE title IS NOT NULL AND regexp_full_match(snapshot_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') GROUP BY ALL),
nearest AS (
  SELECT product_id, day, arg_min({{'title': title, 'titled': titled}}, (titled > day)::INT * 10000000 + abs(titled - day)) AS t
  FROM (SELECT DISTINCT product_id, event_date::DATE AS day FROM items) JOIN titles USING (product_id)
  WHERE titled IS NOT NULL GROUP BY ALL)
SELECT contact_id, event_date, i.product_id, t.title AS title, t.titled AS snapshot_date
FROM items i LEFT JOIN nearest n ON n.product_id = i.product_id AND n.day = event_date::DATE
"""

EXPORT_ORDERS_K_ANONYMOUS = f"""
WITH bought AS (
  SELECT DISTINCT t.token AS contact_token, event_date::DATE AS day, item.sku AS product_id
  FROM (SELECT contact_id, event_date, unnest(line_items) AS item FROM reconciled_orders WHERE contact_id IS NOT NULL)
  JOIN {murmur3_bigint_relation("reconciled_orders", "contact_id")} t ON t.x = contact_id
  WHERE item.sku IS NOT NULL),
d AS (SELECT *, count(DISTINCT contact_token) OVER (PARTITION BY product_id, day) AS n FROM bought),
w AS (
  SELECT contact_token, product_id, day, date_trunc('week', day)::DATE AS start,
    count(DISTINCT contact_token) OVER (PARTITION BY product_id, date_trunc('week', day)) AS n FROM d WHERE n < 5),
m AS (
  SELECT contact_token, product_id, day, date_trunc('month', day)::DATE AS start,
    count(DISTINCT contact_token) OVER (PARTITION BY product_id, date_trunc('month', day)) AS n FROM w WHERE n < 5),
a AS (SELECT contact_token, product_id, count(DISTINCT contact_token) OVER (PARTITION BY product_id) AS n FROM m WHERE n < 5)
SELECT contact_token, product_id, 'day' AS period, day AS period_start FROM d WHERE n >= 5
UNION ALL SELECT contact_token, product_id, 'week', start FROM w WHERE n >= 5
UNION ALL SELECT contact_token, product_id, 'month', start FROM m WHERE n >= 5
UNION ALL SELECT contact_token, product_id, 'all', NULL FROM a WHERE n >= 5
"""

# Statements by job name.
STATEMENTS = {
    "purchases_with_titles": PURCHASES_WITH_TITLES,
    "export_orders_k_anonymous": EXPORT_ORDERS_K_ANONYMOUS,
    "export_directory_daily": EXPORT_DIRECTORY_DAILY,
    "purchase_reidentification_risk": PURCHASE_REIDENTIFICATION_RISK,
    "url_identifier_leaks": URL_IDENTIFIER_LEAKS,
    "product_reference_gaps": PRODUCT_REFERENCE_GAPS,
    "dedupe_browse_retries": DEDUPE_BROWSE_RETRIES,
    "dedupe_order_replays": DEDUPE_ORDER_REPLAYS,
    "latest_order_versions": LATEST_ORDER_VERSIONS,
    "flatten_line_items": FLATTEN_LINE_ITEMS,
    "distinct_identifiers": DISTINCT_IDENTIFIERS,
    "scan_by_extension": SCAN_BY_EXTENSION,
    "scan_path_filtered": SCAN_PATH_FILTERED,
    "scan_recursive": SCAN_RECURSIVE,
    "audit_before_after": AUDIT_BEFORE_AFTER,
    "export_orders_murmur3": EXPORT_ORDERS_MURMUR3,
    "export_orders_latest": EXPORT_ORDERS_LATEST,
    "token_collisions_contacts": TOKEN_COLLISIONS_CONTACTS,
    "token_join_coverage": TOKEN_JOIN_COVERAGE,
    "view_to_purchase_by_token": VIEW_TO_PURCHASE_BY_TOKEN,
    "day_ordinal_timestamps": DAY_ORDINAL_TIMESTAMPS,
    "export_products_trimmed": EXPORT_PRODUCTS_TRIMMED,
    "export_products_passthrough": EXPORT_PRODUCTS_PASSTHROUGH,
    "export_directory_trimmed": EXPORT_DIRECTORY_TRIMMED,
}
