"""Reference SQL (DuckDB dialect) for the cleansed layers, the star schema and the reports on it.

The statements read the delivered tables registered as views under their own names
(``warehouses``, ``routes``, ``shipping_orders``, ``shipments``, ``delivery_events``) and state
the cleansing rules independently of the Spark operators, so tests can compare both.
"""

INT_RE = "[+-]?[0-9]+"
DOUBLE_RE = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)"
TS_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
DATE_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _int(c):
    return f"(CASE WHEN regexp_full_match({c}, '{INT_RE}') THEN TRY_CAST({c} AS INTEGER) END)"


def _dbl(c):
    return f"(CASE WHEN regexp_full_match({c}, '{DOUBLE_RE}') THEN TRY_CAST({c} AS DOUBLE) END)"


def _ts(c):
    return f"(CASE WHEN regexp_full_match({c}, '{TS_RE}') THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ') END)"


def _date(c):
    return f"(CASE WHEN regexp_full_match({c}, '{DATE_RE}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"


def _bool(c):
    return f"(CASE WHEN lower({c}) IN ('true', '1') THEN TRUE WHEN lower({c}) IN ('false', '0') THEN FALSE END)"


def _present(c):
    return f"({c} IS NOT NULL AND {c} <> '')"


def _req(c, typed=None):
    """E01 when missing; E07 when present but unreadable (typed fields only)."""
    items = [f"CASE WHEN NOT {_present(c)} THEN 'E01:{c}' END"]
    if typed:
        items.append(f"CASE WHEN {_present(c)} AND {typed} IS NULL THEN 'E07:{c}' END")
    return items


def _dedup(table, key, cols):
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in cols)
    return f"""
    SELECT {", ".join(cols)}, ingest_date,
           count(*) OVER (PARTITION BY ingest_date, {key}) AS copies,
           row_number() OVER (PARTITION BY ingest_date, {key} ORDER BY {order}) AS rn
    FROM {table} WHERE {_present(key)}
    UNION ALL
    SELECT {", ".join(cols)}, ingest_date, 1 AS copies, 1 AS rn FROM {table} WHERE NOT {_present(key)}"""


WH_COLS = ["warehouse_id", "name", "city", "province", "country_code", "capacity_packages", "opened_date", "is_active"]
RT_COLS = ["route_id", "origin_warehouse_id", "destination_city", "destination_province", "distance_km",
           "expected_transit_hours", "carrier"]
OD_COLS = ["order_id", "customer_id", "order_ts", "origin_warehouse_id", "destination_city",
           "destination_postal_code", "num_packages", "total_weight_kg", "declared_value_eur", "service_level"]
SH_COLS = ["shipment_id", "order_id", "route_id", "planned_departure_ts", "planned_delivery_ts",
           "actual_departure_ts", "actual_delivery_ts", "status", "cost_eur"]
EV_COLS = ["event_id", "shipment_id", "event_ts", "event_type", "location_city", "notes"]


def _reasons(items):
    return "list_filter([" + ", ".join(items) + "], lambda x: x IS NOT NULL)"


def _range(typed, field, low=None, high=None, double=False):
    bad = []
    if double:
        bad.append(f"isnan({typed}) OR isinf({typed})")
    if low is not None:
        bad.append(f"{typed} <= {low}")
    if high is not None:
        bad.append(f"{typed} > {high}")
    return f"CASE WHEN {typed} IS NOT NULL AND ({' OR '.join(bad)}) THEN 'E04:{field}' END"


def _enum(c, values):
    vals = ", ".join(f"'{v}'" for v in values)
    return f"CASE WHEN {_present(c)} AND {c} NOT IN ({vals}) THEN 'E06:{c}' END"


_WH_REASONS = _reasons(
    _req("warehouse_id") + _req("name") + _req("city") + _req("province") + _req("country_code")
    + _req("capacity_packages", _int("capacity_packages")) + _req("opened_date", _date("opened_date"))
    + _req("is_active", _bool("is_active"))
    + [_range(_int("capacity_packages"), "capacity_packages", low=0)]
)
_RT_REASONS = _reasons(
    _req("route_id") + _req("origin_warehouse_id") + _req("destination_city") + _req("destination_province")
    + _req("distance_km", _dbl("distance_km")) + _req("expected_transit_hours", _int("expected_transit_hours"))
    + _req("carrier")
    + [_enum("carrier", ["TransIberia", "RapidCargo", "EuroLink", "LogiFast"])]
    + [_range(_dbl("distance_km"), "distance_km", 0, 5000, double=True),
       _range(_int("expected_transit_hours"), "expected_transit_hours", 0, 168)]
)
_OD_REASONS = _reasons(
    _req("order_id") + _req("customer_id") + _req("order_ts", _ts("order_ts")) + _req("origin_warehouse_id")
    + _req("destination_city") + _req("destination_postal_code") + _req("num_packages", _int("num_packages"))
    + _req("total_weight_kg", _dbl("total_weight_kg")) + _req("service_level")
    + [_enum("service_level", ["standard", "express", "same_day"])]
    + [_range(_int("num_packages"), "num_packages", 0, 200),
       _range(_dbl("total_weight_kg"), "total_weight_kg", 0, 5000, double=True)]
)
_SH_REASONS = _reasons(
    _req("shipment_id") + _req("order_id") + _req("route_id")
    + _req("planned_departure_ts", _ts("planned_departure_ts")) + _req("planned_delivery_ts", _ts("planned_delivery_ts"))
    + _req("status") + _req("cost_eur", _dbl("cost_eur"))
    + [_enum("status", ["created", "in_transit", "delivered", "delayed", "lost", "returned"])]
    + [_range(_dbl("cost_eur"), "cost_eur", low=0, double=True)]
    + [f"CASE WHEN {_ts('planned_delivery_ts')} <= {_ts('planned_departure_ts')} THEN 'E05:planned_delivery_ts' END",
       f"CASE WHEN {_ts('actual_delivery_ts')} <= {_ts('actual_departure_ts')} THEN 'E05:actual_delivery_ts' END"]
)
_EV_REASONS = _reasons(
    _req("event_id") + _req("shipment_id") + _req("event_ts", _ts("event_ts")) + _req("event_type")
    + _req("location_city")
    + [_enum("event_type", ["pickup", "depart_warehouse", "in_transit", "arrival_hub", "out_for_delivery",
                            "delivered", "delivery_failed", "returned"])]
)


def _fk(alias, col, parent_valid, parent_key):
    return (f"LEFT JOIN (SELECT DISTINCT ingest_date AS pd, {parent_key} AS pk FROM {parent_valid}) {alias} "
            f"ON {alias}.pd = t.ingest_date AND {alias}.pk = t.{col}")


def _e03(alias, col):
    return f"CASE WHEN {_present('t.' + col)} AND {alias}.pk IS NULL THEN 'E03:{col}' END"


# Cleansed layers of every entity: ``*_tagged`` has the surviving rows with their reasons and
# copies, ``*_valid`` the typed valid rows.
CLEANSED_LAYERS_SQL = f"""
WITH
wh_surv AS (SELECT * FROM ({_dedup('warehouses', 'warehouse_id', WH_COLS)}) WHERE rn = 1),
wh_tagged AS (SELECT *, {_WH_REASONS} AS reasons FROM wh_surv),
wh_valid AS (
  SELECT warehouse_id, name, city, province, country_code, {_int('capacity_packages')} AS capacity_packages,
         {_date('opened_date')} AS opened_date, {_bool('is_active')} AS is_active, ingest_date
  FROM wh_tagged WHERE len(reasons) = 0),
rt_surv AS (SELECT * FROM ({_dedup('routes', 'route_id', RT_COLS)}) WHERE rn = 1),
rt_tagged AS (
  SELECT t.*, list_concat({_RT_REASONS}, list_filter([{_e03('p1', 'origin_warehouse_id')}], lambda x: x IS NOT NULL)) AS reasons
  FROM rt_surv t {_fk('p1', 'origin_warehouse_id', 'wh_valid', 'warehouse_id')}),
rt_valid AS (
  SELECT route_id, origin_warehouse_id, destination_city, destination_province, {_dbl('distance_km')} AS distance_km,
         {_int('expected_transit_hours')} AS expected_transit_hours, carrier, ingest_date
  FROM rt_tagged WHERE len(reasons) = 0),
od_surv AS (SELECT * FROM ({_dedup('shipping_orders', 'order_id', OD_COLS)}) WHERE rn = 1),
od_tagged AS (
  SELECT t.*, list_concat({_OD_REASONS}, list_filter([{_e03('p1', 'origin_warehouse_id')}], lambda x: x IS NOT NULL)) AS reasons
  FROM od_surv t {_fk('p1', 'origin_warehouse_id', 'wh_valid', 'warehouse_id')}),
od_valid AS (
  SELECT order_id, customer_id, {_ts('order_ts')} AS order_ts, origin_warehouse_id, destination_city,
         destination_postal_code, {_int('num_packages')} AS num_packages, {_dbl('total_weight_kg')} AS total_weight_kg,
         {_dbl('declared_value_eur')} AS declared_value_eur, service_level, ingest_date
  FROM od_tagged WHERE len(reasons) = 0),
sh_surv AS (SELECT * FROM ({_dedup('shipments', 'shipment_id', SH_COLS)}) WHERE rn = 1),
sh_tagged AS (
  SELECT t.*, list_concat({_SH_REASONS},
         list_filter([{_e03('p1', 'order_id')}, {_e03('p2', 'route_id')}], lambda x: x IS NOT NULL)) AS reasons
  FROM sh_surv t {_fk('p1', 'order_id', 'od_valid', 'order_id')} {_fk('p2', 'route_id', 'rt_valid', 'route_id')}),
sh_valid AS (
  SELECT shipment_id, order_id, route_id, {_ts('planned_departure_ts')} AS planned_departure_ts,
         {_ts('planned_delivery_ts')} AS planned_delivery_ts, {_ts('actual_departure_ts')} AS actual_departure_ts,
         {_ts('actual_delivery_ts')} AS actual_delivery_ts, status, {_dbl('cost_eur')} AS cost_eur, ingest_date
  FROM sh_tagged WHERE len(reasons) = 0),
ev_surv AS (SELECT * FROM ({_dedup('delivery_events', 'event_id', EV_COLS)}) WHERE rn = 1),
ev_tagged AS (
  SELECT t.*, list_concat({_EV_REASONS}, list_filter([{_e03('p1', 'shipment_id')}], lambda x: x IS NOT NULL)) AS reasons
  FROM ev_surv t {_fk('p1', 'shipment_id', 'sh_valid', 'shipment_id')}),
ev_valid AS (
  SELECT event_id, shipment_id, {_ts('event_ts')} AS event_ts, event_type, location_city,
         NULLIF(notes, '') AS notes, ingest_date
  FROM ev_tagged WHERE len(reasons) = 0),
fact AS (
  SELECT s.shipment_id, s.order_id, s.route_id, o.customer_id, o.origin_warehouse_id, o.destination_city,
         r.carrier, o.service_level, s.status, s.planned_departure_ts, s.planned_delivery_ts,
         s.actual_departure_ts, s.actual_delivery_ts, o.num_packages, o.total_weight_kg, r.distance_km,
         r.expected_transit_hours, s.cost_eur,
         CAST(date_diff('second', s.planned_delivery_ts, s.actual_delivery_ts) AS DOUBLE) / 3600.0 AS delivery_delay_hours,
         CAST(date_diff('second', s.actual_departure_ts, s.actual_delivery_ts) AS DOUBLE) / 3600.0 AS actual_transit_hours,
         s.actual_delivery_ts <= s.planned_delivery_ts AS on_time,
         coalesce(s.status IN ('delayed', 'lost', 'returned'), FALSE) AS is_incident,
         strftime(s.ingest_date, '%Y-%m-%d') AS _ingest_date, s.ingest_date
  FROM sh_valid s
  LEFT JOIN rt_valid r ON r.ingest_date = s.ingest_date AND r.route_id = s.route_id
  LEFT JOIN od_valid o ON o.ingest_date = s.ingest_date AND o.order_id = s.order_id),
dim_rt AS (
  SELECT r.route_id, r.origin_warehouse_id, w.city AS origin_city, w.province AS origin_province,
         r.destination_city, r.destination_province, r.distance_km, r.expected_transit_hours, r.carrier,
         strftime(r.ingest_date, '%Y-%m-%d') AS _ingest_date, r.ingest_date
  FROM rt_valid r LEFT JOIN wh_valid w ON w.ingest_date = r.ingest_date AND w.warehouse_id = r.origin_warehouse_id)
"""


def _round(expr, places):
    scale = 10 ** places
    return f"(sign({expr}) * floor(abs({expr}) * {scale} + 0.5) / {scale} + 0.0)"


def _pct(num, den, places=1):
    return _round(f"(CAST({num} AS DOUBLE) * 100.0 / CAST({den} AS DOUBLE))", places)


KPI_CARRIER_PERFORMANCE_SQL = CLEANSED_LAYERS_SQL + f"""
SELECT carrier, CAST(count(*) AS BIGINT) AS total_shipments,
       CAST(count(*) FILTER (WHERE on_time) AS BIGINT) AS on_time_deliveries,
       {_pct('count(*) FILTER (WHERE on_time)', 'count(*)')} AS on_time_pct,
       {_round('avg(delivery_delay_hours)', 2)} AS avg_delay_hours,
       {_round('avg(cost_eur)', 2)} AS avg_cost_eur
FROM fact GROUP BY carrier
"""

KPI_WAREHOUSE_INCIDENTS_SQL = CLEANSED_LAYERS_SQL + f"""
SELECT f.origin_warehouse_id, w.city AS warehouse_city, CAST(count(*) AS BIGINT) AS total_shipments,
       CAST(count(*) FILTER (WHERE f.is_incident) AS BIGINT) AS incidents,
       {_pct('count(*) FILTER (WHERE f.is_incident)', 'count(*)')} AS incident_pct
FROM fact f LEFT JOIN wh_valid w ON w.ingest_date = f.ingest_date AND w.warehouse_id = f.origin_warehouse_id
GROUP BY f.origin_warehouse_id, w.city
"""

KPI_STATUS_BY_SERVICE_SQL = CLEANSED_LAYERS_SQL + """
SELECT service_level, status, CAST(count(*) AS BIGINT) AS shipments FROM fact GROUP BY service_level, status
"""

KPI_SLOWEST_ROUTES_SQL = CLEANSED_LAYERS_SQL + f"""
, g AS (
  SELECT d.route_id, d.origin_city, d.destination_city, d.carrier, CAST(count(*) AS BIGINT) AS delivered_shipments,
         {_round('avg(f.actual_transit_hours)', 1)} AS avg_transit_hours,
         {_round('avg(d.expected_transit_hours)', 1)} AS expected_transit_hours,
         {_round('avg(f.delivery_delay_hours)', 2)} AS avg_delay_hours
  FROM fact f JOIN dim_rt d ON d.ingest_date = f.ingest_date AND d.route_id = f.route_id
  WHERE f.actual_delivery_ts IS NOT NULL
  GROUP BY d.route_id, d.origin_city, d.destination_city, d.carrier HAVING count(*) >= 2)
SELECT * FROM g
ORDER BY avg_delay_hours DESC NULLS LAST, route_id ASC NULLS LAST, origin_city ASC NULLS LAST,
         destination_city ASC NULLS LAST, carrier ASC NULLS LAST
LIMIT 10
"""

KPI_SERVICE_LEVEL_PUNCTUALITY_SQL = CLEANSED_LAYERS_SQL + f"""
SELECT service_level, CAST(count(*) AS BIGINT) AS total_shipments,
       CAST(count(actual_delivery_ts) AS BIGINT) AS delivered_shipments,
       CAST(count(*) FILTER (WHERE on_time) AS BIGINT) AS on_time_deliveries,
       {_pct('count(*) FILTER (WHERE on_time)', 'count(*)')} AS on_time_pct,
       {_round('avg(delivery_delay_hours)', 2)} AS avg_delay_hours
FROM fact GROUP BY service_level
"""

CARRIER_DAILY_ON_TIME_SQL = CLEANSED_LAYERS_SQL + f"""
, d AS (SELECT carrier, ingest_date, count(*) AS n, count(*) FILTER (WHERE on_time) AS k FROM fact GROUP BY 1, 2)
SELECT a.carrier, a.ingest_date, CAST(a.n AS BIGINT) AS total_shipments, CAST(a.k AS BIGINT) AS on_time_deliveries,
       {_pct('a.k', 'a.n')} AS on_time_pct,
       {_pct('sum(b.k)', 'sum(b.n)')} AS trailing_7d_on_time_pct
FROM d a JOIN d b ON b.carrier = a.carrier AND b.ingest_date BETWEEN a.ingest_date - INTERVAL 6 DAY AND a.ingest_date
GROUP BY a.carrier, a.ingest_date, a.n, a.k
"""

DELAY_PERCENTILES_BY_CARRIER_SQL = CLEANSED_LAYERS_SQL + """
, v AS (SELECT carrier, delivery_delay_hours AS x,
               row_number() OVER (PARTITION BY carrier ORDER BY delivery_delay_hours) AS rk,
               count(*) OVER (PARTITION BY carrier) AS n
        FROM fact WHERE delivery_delay_hours IS NOT NULL)
SELECT carrier, CAST(max(n) AS BIGINT) AS delivered_shipments,
       max(x) FILTER (WHERE rk = CAST(ceil(n * 0.5) AS BIGINT)) AS p50_delay_hours,
       max(x) FILTER (WHERE rk = CAST(ceil(n * 0.9) AS BIGINT)) AS p90_delay_hours,
       max(x) FILTER (WHERE rk = CAST(ceil(n * 0.99) AS BIGINT)) AS p99_delay_hours
FROM v GROUP BY carrier
"""

FACT_SHIPMENTS_SQL = CLEANSED_LAYERS_SQL + """
SELECT * EXCLUDE (ingest_date) FROM fact
"""

DIM_ROUTE_SQL = CLEANSED_LAYERS_SQL + """
SELECT * EXCLUDE (ingest_date) FROM dim_rt
"""

DIM_WAREHOUSE_SQL = CLEANSED_LAYERS_SQL + """
SELECT * EXCLUDE (ingest_date), strftime(ingest_date, '%Y-%m-%d') AS _ingest_date FROM wh_valid
"""

QUARANTINE_RECORDS_SQL = CLEANSED_LAYERS_SQL + """
SELECT 'warehouses' AS entity, ingest_date, warehouse_id AS record_key, reasons AS error_reasons FROM wh_tagged WHERE len(reasons) > 0
UNION ALL SELECT 'routes', ingest_date, route_id, reasons FROM rt_tagged WHERE len(reasons) > 0
UNION ALL SELECT 'orders', ingest_date, order_id, reasons FROM od_tagged WHERE len(reasons) > 0
UNION ALL SELECT 'shipments', ingest_date, shipment_id, reasons FROM sh_tagged WHERE len(reasons) > 0
UNION ALL SELECT 'delivery_events', ingest_date, event_id, reasons FROM ev_tagged WHERE len(reasons) > 0
"""

CLEANSE_COUNTS_SQL = CLEANSED_LAYERS_SQL + """
, c AS (
  SELECT 'warehouses' AS entity, ingest_date, copies, len(reasons) = 0 AS ok FROM wh_tagged
  UNION ALL SELECT 'routes', ingest_date, copies, len(reasons) = 0 FROM rt_tagged
  UNION ALL SELECT 'orders', ingest_date, copies, len(reasons) = 0 FROM od_tagged
  UNION ALL SELECT 'shipments', ingest_date, copies, len(reasons) = 0 FROM sh_tagged
  UNION ALL SELECT 'delivery_events', ingest_date, copies, len(reasons) = 0 FROM ev_tagged)
SELECT entity, ingest_date, CAST(sum(copies) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS valid_rows,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS quarantined_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS duplicates_removed
FROM c GROUP BY entity, ingest_date
"""

CUSTOMER_SHIPPING_SUMMARY_SQL = CLEANSED_LAYERS_SQL + """
SELECT customer_id, CAST(count(*) AS BIGINT) AS shipments, CAST(count(actual_delivery_ts) AS BIGINT) AS delivered_shipments,
       CAST(count(*) FILTER (WHERE on_time) AS BIGINT) AS on_time_deliveries, sum(cost_eur) AS total_cost_eur,
       CAST(count(*) FILTER (WHERE is_incident) AS BIGINT) AS incidents
FROM fact GROUP BY customer_id
"""

WAREHOUSE_DAILY_UTILISATION_SQL = CLEANSED_LAYERS_SQL + f"""
, d AS (SELECT origin_warehouse_id, ingest_date, count(*) AS orders, sum(num_packages) AS packages
        FROM od_valid GROUP BY 1, 2)
SELECT d.origin_warehouse_id, d.ingest_date, CAST(d.orders AS BIGINT) AS orders, CAST(d.packages AS BIGINT) AS packages,
       w.capacity_packages, {_round('(CAST(d.packages AS DOUBLE) * 100.0 / w.capacity_packages)', 2)} AS utilisation_pct
FROM d LEFT JOIN wh_valid w ON w.ingest_date = d.ingest_date AND w.warehouse_id = d.origin_warehouse_id
"""

DESTINATION_DAILY_DEMAND_SQL = CLEANSED_LAYERS_SQL + """
SELECT destination_city, ingest_date, CAST(count(*) AS BIGINT) AS orders, CAST(sum(num_packages) AS BIGINT) AS packages,
       sum(total_weight_kg) AS total_weight_kg
FROM od_valid GROUP BY destination_city, ingest_date
"""

ORDERS_WITHOUT_SHIPMENTS_SQL = CLEANSED_LAYERS_SQL + """
SELECT o.order_id, o.ingest_date, o.customer_id, o.service_level, o.order_ts FROM od_valid o
WHERE NOT EXISTS (SELECT 1 FROM sh_valid s WHERE s.order_id = o.order_id)
"""

CHECK_EVENT_LIFECYCLE_SQL = CLEANSED_LAYERS_SQL + """
SELECT e.event_id, e.ingest_date, e.shipment_id, e.event_ts,
       CASE WHEN s.actual_departure_ts IS NULL THEN 'no_departure'
            WHEN e.event_ts < s.actual_departure_ts THEN 'before_departure'
            ELSE 'after_delivery' END AS violation
FROM ev_valid e JOIN sh_valid s ON s.ingest_date = e.ingest_date AND s.shipment_id = e.shipment_id
WHERE s.actual_departure_ts IS NULL OR e.event_ts < s.actual_departure_ts
   OR (s.actual_delivery_ts IS NOT NULL AND e.event_ts > s.actual_delivery_ts)
"""

CHECK_BOUND_MODES_SQL = CLEANSED_LAYERS_SQL + """
SELECT 'orders' AS entity, order_id AS record_key, ingest_date, 'declared_value_eur' AS field_name,
       declared_value_eur AS value
FROM od_valid WHERE declared_value_eur < 0 OR isnan(declared_value_eur)
UNION ALL
SELECT 'routes', route_id, ingest_date, 'distance_km', distance_km FROM rt_valid WHERE distance_km >= 5000
"""

DQ_ORDERS_RULESET_SQL = CLEANSED_LAYERS_SQL + """
, r AS (
  SELECT 1 AS rule_no, 'complete' AS rule_type, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS failed_rows FROM od_valid
  UNION ALL SELECT 2, 'complete', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM od_valid
  UNION ALL SELECT 3, 'complete', 'order_ts', count(*) FILTER (WHERE order_ts IS NULL) FROM od_valid
  UNION ALL SELECT 4, 'unique', 'order_id', coalesce(sum(n), 0) FROM (
      SELECT count(*) AS n FROM od_valid WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
  UNION ALL SELECT 5, 'in_set', 'service_level', count(*) FILTER (WHERE service_level NOT IN ('standard', 'express', 'same_day')) FROM od_valid
  UNION ALL SELECT 6, 'greater_than', 'total_weight_kg', count(*) FILTER (WHERE NOT (total_weight_kg > 0)) FROM od_valid
  UNION ALL SELECT 7, 'greater_than', 'num_packages', count(*) FILTER (WHERE NOT (num_packages > 0)) FROM od_valid)
SELECT CAST(rule_no AS INTEGER) AS rule_no, rule_type, column_name, CAST(failed_rows AS BIGINT) AS failed_rows,
       failed_rows = 0 AS passed,
       CAST((SELECT count(*) FILTER (WHERE failed_rows = 0) FROM r) AS DOUBLE) / 7 AS score
FROM r
"""

DELAY_ATTRIBUTION_SQL = CLEANSED_LAYERS_SQL + """
SELECT origin_warehouse_id, carrier, count(*) AS deliveries, count(*) FILTER (WHERE d + t > 0) AS late_deliveries,
       count(*) FILTER (WHERE d + t > 0 AND t <= 0) AS late_by_departure,
       count(*) FILTER (WHERE d + t > 0 AND d <= 0) AS late_by_transit,
       count(*) FILTER (WHERE d > 0 AND t > 0) AS late_by_both,
       CAST(sum(d) AS BIGINT) AS departure_delay_seconds, CAST(sum(t) AS BIGINT) AS transit_overrun_seconds
FROM (SELECT *, epoch(actual_departure_ts) - epoch(planned_departure_ts) AS d,
             epoch(actual_delivery_ts) - epoch(actual_departure_ts) - epoch(planned_delivery_ts) + epoch(planned_departure_ts) AS t
      FROM fact WHERE actual_departure_ts IS NOT NULL AND actual_delivery_ts IS NOT NULL)
GROUP BY origin_warehouse_id, carrier
"""

_ONCE_PER_EVENT = """, ev_once AS (
  SELECT *, CASE event_type WHEN 'pickup' THEN 1 WHEN 'depart_warehouse' THEN 2 WHEN 'in_transit' THEN 3 WHEN 'arrival_hub' THEN 3
                 WHEN 'out_for_delivery' THEN 4 WHEN 'returned' THEN 6 ELSE 5 END AS stage
  FROM ev_valid QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY shipment_id, event_ts, event_type, location_city) = 1)
"""

EVENT_DWELL_BY_CITY_SQL = CLEANSED_LAYERS_SQL + _ONCE_PER_EVENT + """
SELECT location_city, event_date, count(*) AS waits,
       CAST(max(wait) FILTER (WHERE k = CAST(ceil(n / 2) AS BIGINT)) AS BIGINT) AS median_wait_seconds
FROM (SELECT *, row_number() OVER (PARTITION BY location_city, event_date ORDER BY wait) AS k,
             count(*) OVER (PARTITION BY location_city, event_date) AS n
      FROM (SELECT location_city, CAST(event_ts AS DATE) AS event_date,
                   epoch(lead(event_ts) OVER (PARTITION BY shipment_id ORDER BY event_ts, stage, event_id)) - epoch(event_ts) AS wait
            FROM ev_once) WHERE wait IS NOT NULL)
GROUP BY location_city, event_date
"""

OVERDUE_SHIPMENTS_SQL = CLEANSED_LAYERS_SQL + _ONCE_PER_EVENT + """
, as_of AS (SELECT CAST(max(ingest_date) + 1 AS TIMESTAMP) AS t FROM shipments)
SELECT f.shipment_id, customer_id, carrier, service_level, status, planned_delivery_ts,
       (epoch(t) - epoch(planned_delivery_ts)) / 3600 AS hours_overdue, e.location_city AS last_location_city
FROM (SELECT * FROM fact QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY ingest_date DESC) = 1) f
CROSS JOIN as_of
LEFT JOIN (SELECT * FROM ev_once
           QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY event_ts DESC, stage DESC, event_id) = 1) e USING (shipment_id)
WHERE actual_delivery_ts IS NULL AND status IN ('created', 'in_transit', 'delayed') AND planned_delivery_ts < t
"""
