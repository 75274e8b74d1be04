"""Reference SQL (DuckDB dialect) for reports over delivered rows and file listings.

Statements read the delivered tables and listings registered as views under their own names.
"""

CHECK_COUNTRY_SQL = """
SELECT warehouse_id, ingest_date, country_code FROM warehouses
WHERE country_code IS NOT NULL AND country_code <> '' AND country_code NOT IN ('ES', 'PT', 'FR')
"""

_PATTERNS = [
    ("warehouses", "warehouses", "warehouse_id", "WH-[0-9]{3}"),
    ("routes", "routes", "route_id", "RT-[0-9]{4}"),
    ("orders", "shipping_orders", "order_id", "ORD-[0-9]{8}-[0-9]{5}"),
    ("orders", "shipping_orders", "customer_id", "CUST-[0-9]{5}"),
    ("orders", "shipping_orders", "destination_postal_code", "[0-9]{5}"),
    ("shipments", "shipments", "shipment_id", "SHP-[0-9]{8}-[0-9]{5}"),
    ("delivery_events", "delivery_events", "event_id",
     "[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"),
]

CHECK_ID_PATTERNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity}' AS entity, '{field}' AS field_name, ingest_date,
       CAST(count(*) FILTER (WHERE {field} IS NOT NULL AND {field} <> '') AS BIGINT) AS checked_values,
       CAST(count(*) FILTER (WHERE {field} IS NOT NULL AND {field} <> ''
                                   AND NOT regexp_full_match({field}, '{pattern}')) AS BIGINT) AS mismatches
FROM {table} GROUP BY ingest_date"""
    for entity, table, field, pattern in _PATTERNS
)

_KEYS = [("warehouses", "warehouses", "warehouse_id"), ("routes", "routes", "route_id"),
         ("orders", "shipping_orders", "order_id"), ("shipments", "shipments", "shipment_id"),
         ("delivery_events", "delivery_events", "event_id")]

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity}' AS entity, ingest_date, {key} AS record_key, CAST(sum(n) AS BIGINT) AS copies,
       CAST(count(*) AS BIGINT) AS versions
FROM (SELECT t.*, count(*) AS n FROM {table} t WHERE {key} IS NOT NULL AND {key} <> '' GROUP BY ALL)
GROUP BY ingest_date, {key} HAVING sum(n) >= 2"""
    for entity, table, key in _KEYS
)

CROSS_DAY_REDELIVERIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity}' AS entity, {key} AS record_key, CAST(count(DISTINCT ingest_date) AS BIGINT) AS days,
       min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date, CAST(count(*) AS BIGINT) AS rows
FROM {table} WHERE {key} IS NOT NULL AND {key} <> '' GROUP BY {key} HAVING count(DISTINCT ingest_date) >= 2"""
    for entity, table, key in _KEYS[2:]
)

LATE_ARRIVING_EVENTS_SQL = """
SELECT ingest_date, CAST(date_diff('day', CAST(ts AS DATE), ingest_date) AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS events
FROM (SELECT ingest_date,
             CASE WHEN regexp_full_match(event_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                  THEN try_strptime(event_ts, '%Y-%m-%dT%H:%M:%SZ') END AS ts
      FROM delivery_events)
WHERE ts IS NOT NULL GROUP BY 1, 2
"""

_ENTITY_KEY = r"(warehouses|routes|orders|shipments|delivery_events)/ingest_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+"
_MANIFEST_KEY = r"_manifests/errors_manifest_([0-9]{8})\.json"

_LOCAL_FILES = f"""
local_files AS (
  SELECT file_key, size_bytes, 'manifest' AS entity,
         CAST(try_strptime(regexp_extract(file_key, '{_MANIFEST_KEY}', 1), '%Y%m%d') AS DATE) AS ingest_date
  FROM landing_files WHERE regexp_full_match(file_key, '{_MANIFEST_KEY}')
  UNION ALL
  SELECT file_key, size_bytes, regexp_extract(file_key, '{_ENTITY_KEY}', 1),
         CAST(try_strptime(regexp_extract(file_key, '{_ENTITY_KEY}', 2), '%Y-%m-%d') AS DATE)
  FROM landing_files WHERE regexp_full_match(file_key, '{_ENTITY_KEY}')),
files AS (SELECT * FROM local_files WHERE ingest_date IS NOT NULL)"""

LANDING_INVENTORY_SQL = f"""
WITH {_LOCAL_FILES},
days AS (SELECT DISTINCT ingest_date FROM files WHERE entity <> 'manifest'),
expected AS (SELECT ingest_date, e.entity FROM days,
  (VALUES ('warehouses'), ('routes'), ('orders'), ('shipments'), ('delivery_events'), ('manifest')) e(entity)),
per AS (SELECT ingest_date, entity, count(*) AS files, sum(size_bytes) AS total_bytes FROM files GROUP BY 1, 2)
SELECT x.ingest_date, x.entity, CAST(coalesce(p.files, 0) AS BIGINT) AS files,
       CAST(coalesce(p.total_bytes, 0) AS BIGINT) AS total_bytes,
       CASE WHEN coalesce(p.files, 0) = 0 AND x.entity = 'manifest' THEN 'warning'
            WHEN coalesce(p.files, 0) = 0 THEN 'error' ELSE 'ok' END AS severity
FROM expected x LEFT JOIN per p ON p.ingest_date = x.ingest_date AND p.entity = x.entity
"""

CHANGED_FILES_SQL = f"""
WITH {_LOCAL_FILES}
SELECT f.file_key, f.size_bytes, o.size_bytes AS stored_size_bytes,
       CASE WHEN o.object_key IS NULL THEN 'new' WHEN o.size_bytes <> f.size_bytes THEN 'changed'
            ELSE 'unchanged' END AS status
FROM files f LEFT JOIN bucket_objects o ON o.object_key = 'landing/' || f.file_key
"""

REINGEST_CHANGED_DAYS_SQL = f"""
WITH {_LOCAL_FILES},
d AS (SELECT f.ingest_date, f.entity,
             CASE WHEN o.object_key IS NULL THEN 'new' WHEN o.size_bytes <> f.size_bytes THEN 'changed'
                  ELSE 'unchanged' END AS status
      FROM files f LEFT JOIN bucket_objects o ON o.object_key = 'landing/' || f.file_key
      WHERE f.entity <> 'manifest')
SELECT ingest_date, entity, CAST(count(*) FILTER (WHERE status = 'new') AS BIGINT) AS new_files,
       CAST(count(*) FILTER (WHERE status = 'changed') AS BIGINT) AS changed_files,
       CAST(count(*) AS BIGINT) AS total_files
FROM d GROUP BY 1, 2 HAVING count(*) FILTER (WHERE status IN ('new', 'changed')) > 0
"""
