"""Reference SQL (DuckDB dialect) for the reports whose result SQL can state.

Each constant is a self-contained query over the raw exports registered as
views under their table names. They restate each report's definition
independently of the Spark operators, and the tests compare both on the same
exports. Reports without an exact SQL statement (sketches, dense keys over
ties, written jobs) have none.
"""

from __future__ import annotations

PRIMARY_CARRIERS = ", ".join(str(c) for c in range(41001, 41013))
MONITORED_CARRIERS = PRIMARY_CARRIERS + ", 41900"


def _company_key(c: str) -> str:
    x = f"regexp_replace(trim({c}), '\\.0$', '')"
    return f"(CASE WHEN length({x}) < 2 THEN lpad({x}, 2, '0') ELSE {x} END)"


def _padded(c: str) -> str:
    x = f"trim({c})"
    return f"(CASE WHEN length({x}) < 2 THEN lpad({x}, 2, '0') ELSE {x} END)"


def _customer_key(c: str) -> str:
    return f"coalesce(regexp_replace(trim({c}), '\\.0$', ''), '(null)')"


def _integral(c: str) -> str:
    d = f"try_cast(trim(CAST({c} AS VARCHAR)) AS DOUBLE)"
    return (f"(CASE WHEN {d} IS NOT NULL AND NOT isnan({d}) AND abs({d}) < 9e18 "
            f"AND {d} = floor({d}) THEN CAST({d} AS BIGINT) END)")


def _plate_key(c: str) -> str:
    x = f"regexp_replace(upper(coalesce({c}, '')), '[^A-Z0-9]', '', 'g')"
    return f"(CASE WHEN {x} = '' THEN '(sem placa)' ELSE {x} END)"


def _dsum(c: str, scale: int, places: int) -> str:
    """Sum taken exactly in decimals at the value's scale, rounded half-even."""
    return f"CAST(round_even(sum(CAST({c} AS DECIMAL(18, {scale}))), {places}) AS DOUBLE)"


def _month(d: str) -> str:
    return f"strftime({d}, '%Y-%m')"


CLEAN_ROUTES_SQL = f"""
SELECT row_seq, route_id, CAST(day AS DATE) AS day, {_month('CAST(day AS DATE)')} AS month,
       coalesce(weight, 0) AS weight, coalesce(weight, 0) * 1.1 AS adjusted_weight,
       coalesce(capacity, 0) AS capacity, coalesce(freight, 0) AS freight,
       coalesce(stops, 0) AS stops, coalesce(distance_band, 0) AS distance_band,
       upper(trim(vehicle_type)) AS vehicle_type, upper(trim(route_tag)) AS route_tag,
       upper(trim(driver_tag)) AS driver_tag
FROM routes WHERE route_id IS NOT NULL AND day IS NOT NULL
"""

CLEAN_PARTNER_ROUTES_SQL = f"""
SELECT row_seq, route_id, CAST(day AS DATE) AS day, {_month('CAST(day AS DATE)')} AS month,
       coalesce(weight, 0) AS adjusted_weight, coalesce(capacity, 0) AS capacity,
       coalesce(freight, 0) AS freight, coalesce(stops, 0) AS stops,
       upper(trim(vehicle_type)) AS vehicle_type
FROM partner_routes WHERE day IS NOT NULL
"""

COMBINED_ROUTES_CTE = f"""
combined AS (
  SELECT 'primary' AS operation, row_seq, route_id, day, month, adjusted_weight, capacity, freight,
         stops, distance_band, vehicle_type, route_tag, driver_tag
  FROM ({CLEAN_ROUTES_SQL})
  UNION ALL
  SELECT 'partner', row_seq, route_id, day, month, adjusted_weight, capacity, freight, stops,
         NULL, vehicle_type, NULL, NULL
  FROM ({CLEAN_PARTNER_ROUTES_SQL})
)"""

COMBINE_OPERATIONS_SQL = f"""
WITH {COMBINED_ROUTES_CTE}
SELECT operation, row_seq, day, adjusted_weight, distance_band FROM combined
"""

SEGMENT_ROUTES_SQL = f"""
WITH {COMBINED_ROUTES_CTE},
tags AS (
  SELECT row_seq, operation, coalesce(distance_band, 0) AS band,
         operation = 'primary' AND route_tag = 'VESPERTINA' AS afternoon,
         driver_tag = 'TL' AS tl, operation = 'primary' AND route_tag = 'FRESCAL' AS fresh
  FROM combined
)
SELECT row_seq, operation, 'near' AS segment FROM tags WHERE band IN (1, 2)
UNION ALL SELECT row_seq, operation, 'far' FROM tags WHERE band >= 3
UNION ALL SELECT row_seq, operation, 'afternoon' FROM tags WHERE afternoon
UNION ALL SELECT row_seq, operation, 'afternoon_tl' FROM tags WHERE afternoon AND tl
UNION ALL SELECT row_seq, operation, 'fresh' FROM tags WHERE fresh
"""

ROUTE_KPIS_SQL = f"""
WITH {COMBINED_ROUTES_CTE},
g AS (
  SELECT month, vehicle_type, sum(adjusted_weight) AS weight, sum(capacity) AS capacity,
         sum(freight) AS freight, sum(stops) AS stops, count(route_id) AS vehicles
  FROM combined WHERE month IS NOT NULL AND vehicle_type IS NOT NULL GROUP BY month, vehicle_type
)
SELECT CAST(NULL AS DATE) AS day, month, vehicle_type, CAST(NULL AS VARCHAR) AS operation,
       weight, capacity, freight, stops, vehicles,
       CASE WHEN weight > 0 THEN freight / weight ELSE 0 END AS cost_per_kg,
       CASE WHEN capacity > 0 THEN 100 * weight / capacity ELSE 0 END AS occupancy,
       CASE WHEN vehicles > 0 THEN stops / vehicles ELSE 0 END AS stops_per_vehicle,
       CASE WHEN vehicles > 0 THEN weight / vehicles ELSE 0 END AS weight_per_vehicle
FROM g
"""

ROUTE_TOTALS_SQL = f"""
WITH {COMBINED_ROUTES_CTE},
t AS (
  SELECT coalesce(sum(adjusted_weight), 0) AS w, coalesce(sum(capacity), 0) AS c,
         coalesce(sum(freight), 0) AS f, count(*) AS n, coalesce(sum(stops), 0) AS s,
         coalesce({_dsum('adjusted_weight', 4, 2)}, 0) AS w2, coalesce({_dsum('capacity', 3, 2)}, 0) AS c2,
         coalesce({_dsum('freight', 2, 2)}, 0) AS f2
  FROM combined
)
SELECT w2 AS weight, c2 AS capacity, f2 AS freight,
       CAST(n AS BIGINT) AS vehicles, CAST(s AS BIGINT) AS stops,
       round_even(CASE WHEN w > 0 THEN f / w ELSE 0 END, 4) AS cost_per_kg,
       round_even(CASE WHEN c > 0 THEN 100 * w / c ELSE 0 END, 2) AS occupancy,
       84.0 AS occupancy_target, 0.67 AS cost_target
FROM t
"""

VEHICLE_TYPE_TABLE_SQL = f"""
WITH {COMBINED_ROUTES_CTE},
g AS (
  SELECT vehicle_type, sum(adjusted_weight) AS weight, sum(capacity) AS capacity,
         sum(freight) AS freight, sum(stops) AS stops, count(route_id) AS vehicles
  FROM combined WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type
  UNION ALL
  SELECT 'TOTAL', coalesce(sum(adjusted_weight), 0), coalesce(sum(capacity), 0),
         coalesce(sum(freight), 0), coalesce(sum(stops), 0), count(route_id)
  FROM combined
)
SELECT vehicle_type, weight, capacity, freight, stops, CAST(vehicles AS BIGINT) AS vehicles,
       CASE WHEN weight > 0 THEN freight / weight ELSE 0 END AS cost_per_kg,
       CASE WHEN capacity > 0 THEN 100 * weight / capacity ELSE 0 END AS occupancy
FROM g
"""

SHIFT_PERFORMANCE_SQL = f"""
WITH r AS ({CLEAN_ROUTES_SQL}),
s AS (
  SELECT coalesce(sum(adjusted_weight), 0) AS tw, coalesce(sum(capacity), 0) AS tc,
         coalesce(sum(freight), 0) AS tf,
         coalesce(sum(adjusted_weight) FILTER (WHERE route_tag = 'VESPERTINA'), 0) AS aw,
         coalesce(sum(capacity) FILTER (WHERE route_tag = 'VESPERTINA'), 0) AS ac,
         coalesce(sum(freight) FILTER (WHERE route_tag = 'VESPERTINA'), 0) AS af
  FROM r
),
x AS (
  SELECT 'afternoon' AS shift, aw AS weight, ac AS capacity, af AS freight FROM s
  UNION ALL SELECT 'daytime', tw - aw, tc - ac, tf - af FROM s
)
SELECT shift, weight, capacity, freight,
       CASE WHEN capacity <> 0 THEN 100 * weight / capacity END AS occupancy,
       CASE WHEN weight <> 0 THEN freight / weight END AS cost_per_kg
FROM x
"""

SCOPE_INVOICES_SQL = f"""
SELECT row_seq, company, invoice_no, CAST(ship_date AS DATE) AS day,
       {_month('CAST(ship_date AS DATE)')} AS month, {_customer_key('customer_code')} AS customer_key,
       carrier_code, carrier_name, plate, gross_weight
FROM invoices
WHERE state = 'SP' AND carrier_code IN ({PRIMARY_CARRIERS}) AND {_company_key('company')} = '09'
"""

NORMALIZE_INVOICE_KEYS_SQL = f"""
SELECT row_seq, {_company_key('company')} AS company_key, {_integral('customer_code')} AS customer_no,
       {_plate_key('plate')} AS plate_key
FROM invoices
"""

SCOPE_REDELIVERY_OCCURRENCES_SQL = f"""
SELECT row_seq, invoice_no, CAST(logged_at AS DATE) AS day, {_customer_key('customer_code')} AS customer_key,
       reason, carrier_code, net_weight
FROM occurrences
WHERE {_padded('company')} = '09' AND state = 'SP' AND reason_code = 2014
"""

CLEAN_FLEET_SQL = f"""
SELECT row_seq, CAST(day AS DATE) AS day, {_month('CAST(day AS DATE)')} AS month, carrier_name,
       upper(trim(vehicle_type)) AS vehicle_type
FROM fleet_offered WHERE day IS NOT NULL
"""


def _load_orders(table: str) -> str:
    day = ("coalesce(CAST(ship_date AS DATE), CASE WHEN ship_serial IS NOT NULL AND NOT isnan(ship_serial) "
           "THEN DATE '1899-12-30' + CAST(floor(ship_serial) AS INTEGER) END)")
    t = "trim(truck_no)"
    num = f"try_cast({t} AS DOUBLE)"
    truck = (f"coalesce(CASE WHEN {_integral(t)} IS NOT NULL THEN CAST({_integral(t)} AS VARCHAR) "
             f"WHEN {num} IS NOT NULL AND NOT isnan({num}) THEN CAST({num} AS VARCHAR) END, upper({t}))")
    return f"""
SELECT row_seq, day, {_month('day')} AS month, truck, customer, city, state, weight,
       strftime(day, '%Y-%m-%d') || '|' || truck AS vehicle_key,
       strftime(day, '%Y-%m-%d') || '|' || truck || '|' || customer AS delivery_key
FROM (
  SELECT row_seq, {day} AS day, {truck} AS truck,
         coalesce(upper(trim(customer_name)), '') AS customer, coalesce(upper(trim(city)), '') AS city,
         coalesce(upper(trim(state)), '') AS state, coalesce(weight, 0) AS weight
  FROM {table}
) WHERE day IS NOT NULL AND truck IS NOT NULL
"""


CLEAN_LOAD_ORDERS_SQL = _load_orders("dedicated_orders")
PLANNED_ORDERS_SQL = _load_orders("planned_orders")

CLEAN_PENDING_SQL = """
SELECT row_seq, customer, city, state, weight FROM (
  SELECT row_seq, coalesce(upper(trim(customer_name)), '') AS customer,
         coalesce(upper(trim(city)), '') AS city, coalesce(upper(trim(state)), '') AS state,
         round_even(coalesce(weight_num,
                             try_cast(replace(replace(trim(weight_text), '.', ''), ',', '.') AS DOUBLE),
                             0), 2) AS weight
  FROM pending_deliveries
) WHERE customer <> '' AND (city <> '' OR state <> '')
"""

CLEAN_MANIFESTS_SQL = f"""
SELECT row_seq, CAST(ship_date AS DATE) AS day, {_month('CAST(ship_date AS DATE)')} AS month,
       trim(manifest_no) AS manifest_no, upper(trim(vehicle_model)) AS vehicle_model,
       upper(trim(city)) AS city, coalesce(gross_weight, 0) AS gross_weight,
       coalesce(vehicles, 0) AS vehicles, coalesce(dedicated_freight, 0) AS dedicated_freight,
       coalesce(shared_freight, 0) AS shared_freight,
       coalesce(shared_freight, 0) - coalesce(dedicated_freight, 0) AS saving
FROM manifests WHERE ship_date IS NOT NULL
"""

SAVINGS_SUMMARY_SQL = f"""
WITH m AS ({CLEAN_MANIFESTS_SQL}),
t AS (
  SELECT coalesce(sum(shared_freight), 0) AS shared_freight,
         coalesce(sum(dedicated_freight), 0) AS dedicated_freight,
         coalesce(sum(saving), 0) AS saving, coalesce(sum(gross_weight), 0) AS weight,
         coalesce(sum(vehicles), 0) AS vehicles, count(*) AS manifests
  FROM m
)
SELECT shared_freight, dedicated_freight, saving, weight, vehicles, CAST(manifests AS BIGINT) AS manifests,
       CASE WHEN weight > 0 THEN saving / weight ELSE 0 END AS saving_per_kg,
       CASE WHEN shared_freight <> 0 THEN 100 * saving / shared_freight ELSE 0 END AS saving_pct
FROM t
"""

SAVINGS_BY_MODEL_SQL = f"""
WITH m AS ({CLEAN_MANIFESTS_SQL}),
g AS (
  SELECT vehicle_model, sum(saving) AS saving, sum(shared_freight) AS shared_freight,
         sum(dedicated_freight) AS dedicated_freight, sum(vehicles) AS vehicles, count(*) AS manifests
  FROM m GROUP BY vehicle_model
),
top AS (SELECT max(abs(saving)) AS top FROM g)
SELECT vehicle_model, CAST(row_number() OVER (ORDER BY saving DESC, vehicle_model) AS INTEGER) AS rank,
       saving, shared_freight, dedicated_freight, vehicles, CAST(manifests AS BIGINT) AS manifests,
       CASE WHEN top > 0 THEN 100 * abs(saving) / top ELSE 0 END AS share
FROM g, top
UNION ALL
SELECT 'TOTAL', NULL, coalesce(sum(saving), 0), coalesce(sum(shared_freight), 0),
       coalesce(sum(dedicated_freight), 0), coalesce(sum(vehicles), 0), CAST(count(*) AS BIGINT), NULL
FROM m
"""

TOP_SAVING_CITIES_SQL = f"""
WITH m AS ({CLEAN_MANIFESTS_SQL}),
g AS (
  SELECT city, sum(saving) AS saving, sum(shared_freight) AS shared_freight,
         sum(dedicated_freight) AS dedicated_freight
  FROM m WHERE city IS NOT NULL GROUP BY city HAVING sum(saving) > 0
)
SELECT CAST(row_number() OVER (ORDER BY saving DESC, city) AS INTEGER) AS rank, city, saving,
       shared_freight, dedicated_freight
FROM g ORDER BY saving DESC, city LIMIT 12
"""

FREIGHT_SAVINGS_JOB_SQL = f"""
WITH m AS ({CLEAN_MANIFESTS_SQL})
SELECT month, {_dsum('saving', 2, 2)} AS saving, {_dsum('dedicated_freight', 2, 2)} AS dedicated_freight,
       {_dsum('shared_freight', 2, 2)} AS shared_freight, {_dsum('gross_weight', 3, 1)} AS weight,
       CAST(sum(vehicles) AS BIGINT) AS vehicles, CAST(count(*) AS BIGINT) AS manifests
FROM m GROUP BY month
"""

EXCLUDE_INTERNAL_SQL = """
SELECT row_seq FROM invoices
WHERE customer_name IS NULL OR upper(trim(customer_name)) NOT IN (
  'LATVALE CD LEST', 'LATVALE CD SUL', 'LATVALE F SERRA', 'LATVALE MATRIZ',
  'LATVALE UN BAUR', 'LATVALE UN OURO')
"""

REGIONS_CTE = """
regions(state, region) AS (VALUES
  ('AC', 'Norte'), ('AM', 'Norte'), ('AP', 'Norte'), ('PA', 'Norte'), ('RO', 'Norte'),
  ('RR', 'Norte'), ('TO', 'Norte'),
  ('AL', 'Nordeste'), ('BA', 'Nordeste'), ('CE', 'Nordeste'), ('MA', 'Nordeste'),
  ('PB', 'Nordeste'), ('PE', 'Nordeste'), ('PI', 'Nordeste'), ('RN', 'Nordeste'), ('SE', 'Nordeste'),
  ('DF', 'Centro-Oeste'), ('GO', 'Centro-Oeste'), ('MS', 'Centro-Oeste'), ('MT', 'Centro-Oeste'),
  ('ES', 'Sudeste'), ('MG', 'Sudeste'), ('RJ', 'Sudeste'), ('SP', 'Sudeste'),
  ('PR', 'Sul'), ('RS', 'Sul'), ('SC', 'Sul'),
  ('US', 'Exterior'))"""

ADD_REGION_SQL = f"""
WITH {REGIONS_CTE},
s AS (SELECT DISTINCT coalesce(trim(state), '--') AS state FROM invoices)
SELECT s.state, coalesce(r.region, '(SEM REGIÃO)') AS region FROM s LEFT JOIN regions r USING (state)
"""

UNMAPPED_VALUES_SQL = f"""
WITH {REGIONS_CTE}
SELECT DISTINCT 'internal_name' AS kind, upper(trim(customer_name)) AS value FROM invoices
WHERE starts_with(upper(trim(customer_name)), 'LATVALE') AND upper(trim(customer_name)) NOT IN (
  'LATVALE CD LEST', 'LATVALE CD SUL', 'LATVALE F SERRA', 'LATVALE MATRIZ',
  'LATVALE UN BAUR', 'LATVALE UN OURO')
UNION ALL
SELECT DISTINCT 'state', coalesce(trim(state), '--') FROM invoices
WHERE coalesce(trim(state), '--') NOT IN (SELECT state FROM regions)
"""

CARRIER_NAME_LOOKUP_SQL = """
SELECT carrier_code, carrier_name FROM (
  SELECT carrier_code, carrier_name, row_number() OVER (PARTITION BY carrier_code ORDER BY row_seq) AS rn
  FROM invoices WHERE carrier_code IS NOT NULL AND carrier_name IS NOT NULL
) WHERE rn = 1
"""

DEPARTURES_CTE = f"""
dep AS (
  SELECT company_key, invoice_no, customer_no, day, row_seq, carrier_code, plate FROM (
    SELECT {_company_key('company')} AS company_key, invoice_no, {_integral('customer_code')} AS customer_no,
           CAST(ship_date AS DATE) AS day, row_seq, carrier_code, {_plate_key('plate')} AS plate,
           row_number() OVER (PARTITION BY {_company_key('company')}, invoice_no,
                              {_integral('customer_code')}, CAST(ship_date AS DATE) ORDER BY row_seq) AS rn
    FROM invoices
    WHERE {_company_key('company')} IS NOT NULL AND invoice_no IS NOT NULL
      AND {_integral('customer_code')} IS NOT NULL AND ship_date IS NOT NULL AND carrier_code IS NOT NULL
  ) WHERE rn = 1
)"""

DEPARTURES_TABLE_JOB_SQL = f"WITH {DEPARTURES_CTE} SELECT * FROM dep"

MATCH_DEPARTURE_SQL = f"""
WITH {DEPARTURES_CTE},
inc AS (
  SELECT row_seq, {_padded('company')} AS company_key, invoice_no, {_integral('customer_code')} AS customer_no,
         CAST(logged_at AS DATE) AS day
  FROM occurrences
),
m AS (
  SELECT inc.row_seq, dep.day AS departure_day, dep.carrier_code AS departure_carrier,
         dep.plate AS departure_plate,
         row_number() OVER (PARTITION BY inc.row_seq ORDER BY dep.day DESC) AS rn
  FROM inc JOIN dep ON inc.company_key = dep.company_key AND inc.invoice_no = dep.invoice_no
   AND inc.customer_no = dep.customer_no AND date_diff('day', dep.day, inc.day) BETWEEN 0 AND 7
)
SELECT inc.row_seq, m.departure_day, m.departure_carrier, m.departure_plate
FROM inc LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (row_seq)
"""

ATTRIBUTION_CTE = f"""
{DEPARTURES_CTE},
inc AS (
  SELECT row_seq, {_padded('company')} AS company_key, invoice_no, {_integral('customer_code')} AS customer_no,
         CAST(logged_at AS DATE) AS day, {_customer_key('customer_code')} AS customer_key, customer_code,
         reason, carrier_code AS own_code, net_weight
  FROM occurrences
  WHERE {_padded('company')} IN ('09', '30') AND state = 'SP' AND reason_code = 2014
),
m AS (
  SELECT inc.row_seq, dep.day AS departure_day, dep.carrier_code AS dcar, dep.plate AS dplate,
         row_number() OVER (PARTITION BY inc.row_seq ORDER BY dep.day DESC) AS rn
  FROM inc JOIN dep ON inc.company_key = dep.company_key AND inc.invoice_no = dep.invoice_no
   AND inc.customer_no = dep.customer_no AND date_diff('day', dep.day, inc.day) BETWEEN 0 AND 7
),
names AS ({CARRIER_NAME_LOOKUP_SQL}),
att AS (
  SELECT inc.*, m.departure_day, coalesce(m.dcar, inc.own_code) AS carrier_code,
         coalesce(m.dplate, '(sem placa)') AS plate
  FROM inc LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (row_seq)
),
named AS (
  SELECT att.*, CASE WHEN n.carrier_name IS NOT NULL THEN n.carrier_name
                     WHEN att.carrier_code IS NOT NULL THEN 'COD ' || CAST(att.carrier_code AS VARCHAR)
                     ELSE '(sem transportadora)' END AS cname
  FROM att LEFT JOIN names n ON att.carrier_code = n.carrier_code
),
red AS (
  SELECT row_seq, CASE WHEN company_key = '09' THEN 'primary' ELSE 'partner' END AS operation, day,
         {_month('day')} AS month, customer_key, reason, carrier_code,
         CASE WHEN cname = 'CD NORTE' THEN 'FROTA PARCEIRA' ELSE cname END AS carrier_name, plate,
         net_weight, customer_code
  FROM named WHERE carrier_code IN ({MONITORED_CARRIERS})
)"""

REDELIVERY_ATTRIBUTION_SQL = f"""
WITH {ATTRIBUTION_CTE}
SELECT row_seq, operation, day, month, customer_key, reason, carrier_code, carrier_name, plate, net_weight
FROM red
"""

ATTRIBUTE_REDELIVERIES_STREAM_SQL = f"""
WITH {ATTRIBUTION_CTE}
SELECT row_seq, operation, day, customer_key, reason, carrier_code, carrier_name, plate FROM red
"""

CHANNEL_LOOKUP_CTE = f"""
channels AS (
  SELECT customer_no, channel FROM (
    SELECT {_integral('customer_code')} AS customer_no, channel,
           row_number() OVER (PARTITION BY {_integral('customer_code')} ORDER BY row_seq) AS rn
    FROM customer_channels WHERE {_integral('customer_code')} IS NOT NULL
  ) WHERE rn = 1
)"""

ADD_CHANNEL_SQL = f"""
WITH {ATTRIBUTION_CTE}, {CHANNEL_LOOKUP_CTE}
SELECT red.row_seq, coalesce(c.channel, '(sem cadastro)') AS channel
FROM red LEFT JOIN channels c ON {_integral('red.customer_code')} = c.customer_no
"""

SCOPED_CTE = f"""
sc AS (
  SELECT 'primary' AS operation, row_seq, CAST(ship_date AS DATE) AS day,
         {_month('CAST(ship_date AS DATE)')} AS month, {_customer_key('customer_code')} AS customer_key,
         carrier_name, {_plate_key('plate')} AS plate_key, customer_code
  FROM invoices
  WHERE state = 'SP' AND carrier_code IN ({PRIMARY_CARRIERS}) AND {_company_key('company')} = '09'
  UNION ALL
  SELECT 'partner', row_seq, CAST(ship_date AS DATE), {_month('CAST(ship_date AS DATE)')},
         {_customer_key('customer_code')},
         CASE WHEN carrier_name = 'CD NORTE' THEN 'FROTA PARCEIRA' ELSE carrier_name END,
         {_plate_key('plate')}, customer_code
  FROM invoices
  WHERE state = 'SP' AND carrier_code IN ({MONITORED_CARRIERS}) AND {_company_key('company')} = '30'
)"""

DELIVERY_COUNTS_CTE = f"""
{SCOPED_CTE},
per_op AS (
  SELECT 'all' AS grain, CAST(NULL AS DATE) AS day, CAST(NULL AS VARCHAR) AS month,
         CAST(NULL AS VARCHAR) AS carrier_name, operation,
         count(DISTINCT CAST(day AS VARCHAR) || '|' || customer_key) AS n
  FROM sc WHERE day IS NOT NULL GROUP BY operation
  UNION ALL SELECT 'day', day, NULL, NULL, operation, count(DISTINCT customer_key)
  FROM sc WHERE day IS NOT NULL GROUP BY day, operation
  UNION ALL SELECT 'month', NULL, month, NULL, operation,
         count(DISTINCT CAST(day AS VARCHAR) || '|' || customer_key)
  FROM sc WHERE day IS NOT NULL GROUP BY month, operation
  UNION ALL SELECT 'carrier', NULL, NULL, carrier_name, operation,
         count(DISTINCT CAST(day AS VARCHAR) || '|' || customer_key)
  FROM sc WHERE day IS NOT NULL AND carrier_name IS NOT NULL GROUP BY carrier_name, operation
  UNION ALL SELECT 'day_carrier', day, NULL, carrier_name, operation, count(DISTINCT customer_key)
  FROM sc WHERE day IS NOT NULL AND carrier_name IS NOT NULL GROUP BY day, carrier_name, operation
),
dc AS (
  SELECT grain, day, month, carrier_name, CAST(sum(n) AS BIGINT) AS deliveries
  FROM per_op GROUP BY grain, day, month, carrier_name
)"""

DELIVERY_COUNTS_SQL = f"""
WITH {DELIVERY_COUNTS_CTE}
SELECT grain, day, month, carrier_name, deliveries FROM dc
"""

REDELIVERY_COUNTS_CTE = f"""
{ATTRIBUTION_CTE},
rd AS (SELECT day, month, carrier_name, reason, customer_key FROM red WHERE day IS NOT NULL),
rc AS (
  SELECT 'all' AS grain, CAST(NULL AS DATE) AS day, CAST(NULL AS VARCHAR) AS month,
         CAST(NULL AS VARCHAR) AS carrier_name, CAST(NULL AS VARCHAR) AS reason,
         count(DISTINCT CAST(day AS VARCHAR) || '|' || customer_key) AS redeliveries FROM rd
  UNION ALL SELECT 'day', day, NULL, NULL, NULL, count(DISTINCT customer_key) FROM rd GROUP BY day
  UNION ALL SELECT 'month', NULL, month, NULL, NULL,
         count(DISTINCT CAST(day AS VARCHAR) || '|' || customer_key) FROM rd GROUP BY month
  UNION ALL SELECT 'carrier', NULL, NULL, carrier_name, NULL,
         count(DISTINCT CAST(day AS VARCHAR) || '|' || customer_key)
  FROM rd WHERE carrier_name IS NOT NULL GROUP BY carrier_name
  UNION ALL SELECT 'reason', NULL, NULL, NULL, reason,
         count(DISTINCT CAST(day AS VARCHAR) || '|' || customer_key)
  FROM rd WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL SELECT 'carrier_reason', NULL, NULL, carrier_name, reason,
         count(DISTINCT CAST(day AS VARCHAR) || '|' || customer_key)
  FROM rd WHERE carrier_name IS NOT NULL AND reason IS NOT NULL GROUP BY carrier_name, reason
  UNION ALL SELECT 'day_carrier', day, NULL, carrier_name, NULL, count(DISTINCT customer_key)
  FROM rd WHERE carrier_name IS NOT NULL GROUP BY day, carrier_name
  UNION ALL SELECT 'day_reason', day, NULL, NULL, reason, count(DISTINCT customer_key)
  FROM rd WHERE reason IS NOT NULL GROUP BY day, reason
  UNION ALL SELECT 'day_carrier_reason', day, NULL, carrier_name, reason, count(DISTINCT customer_key)
  FROM rd WHERE carrier_name IS NOT NULL AND reason IS NOT NULL GROUP BY day, carrier_name, reason
)"""

REDELIVERY_COUNTS_SQL = f"""
WITH {REDELIVERY_COUNTS_CTE}
SELECT grain, day, month, carrier_name, reason, CAST(redeliveries AS BIGINT) AS redeliveries FROM rc
"""

DAILY_REDELIVERIES_STREAM_SQL = f"""
WITH {REDELIVERY_COUNTS_CTE}
SELECT day, carrier_name, CAST(redeliveries AS BIGINT) AS redeliveries FROM rc WHERE grain = 'day_carrier'
"""

REDELIVERY_WEIGHT_BANDS_SQL = f"""
WITH {ATTRIBUTION_CTE},
d AS (
  SELECT day, customer_key, sum(coalesce(net_weight, 0)) AS weight
  FROM red WHERE reason = 'FORA DE HORARIO' AND day IS NOT NULL GROUP BY day, customer_key
)
SELECT day, CASE WHEN weight <= 20 THEN '0 a 20 kg' WHEN weight <= 50 THEN '21 a 50 kg'
                 WHEN weight <= 100 THEN '51 a 100 kg' ELSE '+ 101 kg' END AS band,
       CAST(count(*) AS BIGINT) AS deliveries, sum(weight) AS weight
FROM d GROUP BY ALL
"""

REDELIVERY_RATE_BY_CARRIER_SQL = f"""
WITH {REDELIVERY_COUNTS_CTE}, {DELIVERY_COUNTS_CTE}
SELECT r.carrier_name, CAST(r.redeliveries AS BIGINT) AS redeliveries,
       CAST(coalesce(d.deliveries, 0) AS BIGINT) AS deliveries,
       CASE WHEN coalesce(d.deliveries, 0) > 0 THEN round_even(100.0 * r.redeliveries / d.deliveries, 2)
            ELSE 0 END AS rate
FROM (SELECT * FROM rc WHERE grain = 'carrier') r
LEFT JOIN (SELECT * FROM dc WHERE grain = 'carrier') d ON r.carrier_name = d.carrier_name
"""

REDELIVERY_RATE_BY_PERIOD_SQL = f"""
WITH {REDELIVERY_COUNTS_CTE}, {DELIVERY_COUNTS_CTE},
r AS (SELECT grain, day, month, redeliveries FROM rc WHERE grain IN ('all', 'day', 'month')),
d AS (SELECT grain, day, month, deliveries FROM dc WHERE grain IN ('all', 'day', 'month')),
j AS (
  SELECT coalesce(r.grain, d.grain) AS grain, coalesce(r.day, d.day) AS day,
         coalesce(r.month, d.month) AS month, CAST(coalesce(r.redeliveries, 0) AS BIGINT) AS redeliveries,
         CAST(coalesce(d.deliveries, 0) AS BIGINT) AS deliveries
  FROM r FULL JOIN d ON r.grain = d.grain AND r.day IS NOT DISTINCT FROM d.day
   AND r.month IS NOT DISTINCT FROM d.month
)
SELECT grain, day, month, redeliveries, deliveries,
       CASE WHEN deliveries > 0 THEN round(100.0 * redeliveries / deliveries, 2) ELSE 0 END AS rate
FROM j
"""

REASON_SHARE_SQL = f"""
WITH {REDELIVERY_COUNTS_CTE},
r AS (SELECT reason, redeliveries FROM rc WHERE grain = 'reason'),
t AS (SELECT sum(redeliveries) AS total FROM r)
SELECT reason, CAST(redeliveries AS BIGINT) AS redeliveries,
       CASE WHEN total > 0 THEN round_even(100.0 * redeliveries / total, 2) ELSE 0 END AS share
FROM r, t
"""

TOP_REASONS_SQL = f"""
WITH s AS ({REASON_SHARE_SQL})
SELECT CAST(row_number() OVER (ORDER BY redeliveries DESC, reason) AS INTEGER) AS rank, reason,
       redeliveries, share
FROM s ORDER BY redeliveries DESC, reason LIMIT 8
"""

TOP_CARRIER_REASONS_SQL = f"""
WITH {REDELIVERY_COUNTS_CTE},
p AS (SELECT carrier_name, reason, redeliveries FROM rc WHERE grain = 'carrier_reason')
SELECT CAST(row_number() OVER (ORDER BY redeliveries DESC, carrier_name, reason) AS INTEGER) AS rank,
       carrier_name, reason, CAST(redeliveries AS BIGINT) AS redeliveries
FROM p ORDER BY redeliveries DESC, carrier_name, reason LIMIT 50
"""

MONTHLY_REDELIVERY_ROLLUP_SQL = f"""
WITH {REDELIVERY_COUNTS_CTE},
d AS (
  SELECT regexp_replace(grain, '^day_', '') AS grain,
         CASE WHEN trim(carrier_name) = '' THEN 'N/A' ELSE carrier_name END AS carrier_name,
         CASE WHEN trim(reason) = '' THEN 'N/A' ELSE reason END AS reason, redeliveries
  FROM rc WHERE grain IN ('day_carrier', 'day_reason', 'day_carrier_reason')
)
SELECT grain, carrier_name, reason, CAST(sum(redeliveries) AS BIGINT) AS redeliveries FROM d GROUP BY ALL
"""

FLAGGED_CTE = f"""
{ATTRIBUTION_CTE}, {SCOPED_CTE},
flagged AS (
  SELECT sc.* FROM sc WHERE EXISTS (
    SELECT 1 FROM red WHERE red.operation = sc.operation AND red.carrier_name = sc.carrier_name
      AND red.plate = sc.plate_key)
)"""

INVOICES_OF_FLAGGED_TRUCKS_SQL = f"""
WITH {FLAGGED_CTE}
SELECT row_seq, carrier_name, plate_key FROM flagged
"""

BY_PLATE_CTE = f"""
{FLAGGED_CTE},
r AS (
  SELECT carrier_name, plate, reason, sum(n) AS redeliveries FROM (
    SELECT operation, carrier_name, plate, reason,
           count(DISTINCT CAST(day AS VARCHAR) || '|' || customer_key) AS n
    FROM red WHERE day IS NOT NULL GROUP BY ALL) GROUP BY ALL
),
d AS (
  SELECT carrier_name, plate, sum(n) AS deliveries FROM (
    SELECT operation, carrier_name, plate_key AS plate,
           count(DISTINCT CAST(day AS VARCHAR) || '|' || customer_key) AS n
    FROM flagged WHERE day IS NOT NULL GROUP BY ALL) GROUP BY ALL
),
bp AS (
  SELECT r.carrier_name, r.plate, r.reason, CAST(r.redeliveries AS BIGINT) AS redeliveries,
         CAST(coalesce(d.deliveries, 0) AS BIGINT) AS deliveries
  FROM r LEFT JOIN d ON r.carrier_name = d.carrier_name AND r.plate = d.plate
)"""

REDELIVERY_BY_PLATE_SQL = f"""
WITH {BY_PLATE_CTE}
SELECT carrier_name, plate, reason, redeliveries, deliveries,
       CASE WHEN deliveries > 0 THEN 100.0 * redeliveries / deliveries END AS rate
FROM bp
"""

RANKED_PLATE_REPORT_SQL = f"""
WITH {BY_PLATE_CTE},
t AS (
  SELECT carrier_name, plate, CAST(sum(redeliveries) AS BIGINT) AS redeliveries,
         CAST(max(deliveries) AS BIGINT) AS deliveries
  FROM bp GROUP BY carrier_name, plate
),
x AS (SELECT *, CASE WHEN deliveries > 0 THEN 100.0 * redeliveries / deliveries END AS rate FROM t)
SELECT CAST(row_number() OVER (ORDER BY redeliveries DESC, coalesce(rate, 0) DESC, carrier_name, plate)
            AS BIGINT) AS rank,
       carrier_name, plate, redeliveries, deliveries, rate
FROM x
"""

FLEET_CTE = """
fo AS (SELECT CAST(day AS DATE) AS day, strftime(CAST(day AS DATE), '%Y-%m') AS month, carrier_name,
              upper(trim(vehicle_type)) AS vehicle_type FROM fleet_offered WHERE day IS NOT NULL),
fu AS (SELECT CAST(day AS DATE) AS day, strftime(CAST(day AS DATE), '%Y-%m') AS month, carrier_name,
              upper(trim(vehicle_type)) AS vehicle_type FROM fleet_used WHERE day IS NOT NULL)"""


def _fleet_grain(name: str, keys: list[str]) -> str:
    cols = ", ".join(keys)
    nn = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    sel = ", ".join(
        (f"o.{k}" if k in keys else f"CAST(NULL AS {'DATE' if k == 'day' else 'VARCHAR'})") + f" AS {k}"
        for k in ("day", "month", "carrier_name", "vehicle_type"))
    on = " AND ".join(f"o.{k} = u.{k}" for k in keys)
    return f"""
  SELECT '{name}' AS grain, {sel}, o.n AS offered, coalesce(u.n, 0) AS used
  FROM (SELECT {cols}, count(*) AS n FROM fo WHERE {nn} GROUP BY {cols}) o
  LEFT JOIN (SELECT {cols}, count(*) AS n FROM fu WHERE {nn} GROUP BY {cols}) u ON {on}"""


FLEET_UTILISATION_SQL = f"""
WITH {FLEET_CTE},
g AS ({' UNION ALL '.join([
    _fleet_grain('carrier', ['carrier_name']),
    _fleet_grain('vehicle_type', ['vehicle_type']),
    _fleet_grain('day', ['day']),
    _fleet_grain('month', ['month']),
    _fleet_grain('day_carrier', ['day', 'carrier_name']),
    _fleet_grain('day_vehicle', ['day', 'vehicle_type']),
])})
SELECT grain, day, month, carrier_name, vehicle_type, CAST(offered AS BIGINT) AS offered,
       CAST(used AS BIGINT) AS used, CAST(offered - used AS BIGINT) AS idle,
       round_even(100.0 * used / offered, 2) AS utilisation
FROM g
"""

FLEET_TOTALS_SQL = f"""
WITH {FLEET_CTE},
t AS (SELECT (SELECT count(*) FROM fo) AS offered, (SELECT count(*) FROM fu) AS used)
SELECT CAST(offered AS BIGINT) AS offered, CAST(used AS BIGINT) AS used,
       CASE WHEN offered > 0 THEN round_even(100.0 * used / offered, 2) ELSE 0 END AS utilisation
FROM t
"""

DEDICATED_TOTALS_SQL = f"""
WITH o AS ({CLEAN_LOAD_ORDERS_SQL})
SELECT 'all' AS grain, CAST(NULL AS DATE) AS day, CAST(NULL AS VARCHAR) AS month,
       coalesce({_dsum('weight', 3, 2)}, 0) AS weight, CAST(count(DISTINCT vehicle_key) AS BIGINT) AS vehicles,
       CAST(count(DISTINCT delivery_key) AS BIGINT) AS deliveries FROM o
UNION ALL
SELECT 'day', day, NULL, {_dsum('weight', 3, 2)}, count(DISTINCT vehicle_key), count(DISTINCT delivery_key)
FROM o GROUP BY day
UNION ALL
SELECT 'month', NULL, month, {_dsum('weight', 3, 2)}, count(DISTINCT vehicle_key),
       count(DISTINCT delivery_key)
FROM o GROUP BY month
"""

PLANNED_DELIVERIES_SQL = f"""
WITH o AS ({PLANNED_ORDERS_SQL}),
f AS (SELECT delivery_key, day, customer, city, state,
             row_number() OVER (PARTITION BY delivery_key ORDER BY row_seq) AS rn FROM o),
w AS (SELECT delivery_key, {_dsum('weight', 3, 2)} AS weight FROM o GROUP BY delivery_key)
SELECT f.delivery_key, f.day, f.customer, f.city, f.state, w.weight
FROM f JOIN w USING (delivery_key) WHERE rn = 1
"""

BACKLOG_TOTALS_SQL = f"""
SELECT 'pending' AS kind, CAST(count(*) AS BIGINT) AS deliveries, coalesce(sum(weight), 0) AS weight
FROM ({CLEAN_PENDING_SQL})
UNION ALL
SELECT 'planned', CAST(count(*) AS BIGINT), coalesce(sum(weight), 0) FROM ({PLANNED_DELIVERIES_SQL})
"""

VOLUME_ROWS_CTE = f"""
vr AS (
  SELECT CAST(ship_date AS DATE) AS day, {_company_key('company')} AS company,
         coalesce(CAST(carrier_code AS VARCHAR),
                  'S/' || coalesce(trim(carrier_name), '(SEM TRANSPORTADORA)')) AS carrier_key,
         coalesce(trim(carrier_name), '(SEM TRANSPORTADORA)') AS carrier_label,
         coalesce(CAST({_integral('customer_code')} AS VARCHAR), trim(customer_code), '') AS customer_key,
         coalesce(trim(customer_name), '(SEM NOME)') AS customer_label,
         coalesce(trim(state), '--') AS state, coalesce(trim(city), '(SEM CIDADE)') AS city,
         coalesce(gross_weight, 0) AS gross_weight, coalesce(goods_value, 0) AS goods_value
  FROM invoices
  WHERE ship_date IS NOT NULL AND upper(coalesce(trim(customer_name), '(SEM NOME)')) NOT IN (
    'LATVALE CD LEST', 'LATVALE CD SUL', 'LATVALE F SERRA', 'LATVALE MATRIZ',
    'LATVALE UN BAUR', 'LATVALE UN OURO')
),
fact AS (
  SELECT day, company, carrier_key, carrier_label, customer_key, customer_label, state, city,
         CAST(count(*) AS BIGINT) AS invoices, {_dsum('gross_weight', 3, 3)} AS weight,
         {_dsum('goods_value', 2, 2)} AS value
  FROM vr GROUP BY ALL
)"""

NATIONAL_VOLUME_JOB_SQL = f"""
WITH {VOLUME_ROWS_CTE}
SELECT * FROM fact
"""

VOLUME_SUMMARY_SQL = f"""
WITH {VOLUME_ROWS_CTE}, {REGIONS_CTE},
f AS (SELECT fact.*, coalesce(r.region, '(SEM REGIÃO)') AS region FROM fact LEFT JOIN regions r USING (state))
SELECT 'none' AS group_by, CAST(NULL AS VARCHAR) AS group_value, CAST(sum(invoices) AS BIGINT) AS invoices,
       sum(weight) AS weight, sum(value) AS value,
       CAST(count(DISTINCT CAST(day AS VARCHAR) || '|' || customer_key || '|' || carrier_key) AS BIGINT) AS deliveries
FROM f
UNION ALL
SELECT 'region', region, sum(invoices), sum(weight), sum(value),
       count(DISTINCT CAST(day AS VARCHAR) || '|' || customer_key || '|' || carrier_key) FROM f GROUP BY region
UNION ALL
SELECT 'state', state, sum(invoices), sum(weight), sum(value),
       count(DISTINCT CAST(day AS VARCHAR) || '|' || customer_key || '|' || carrier_key) FROM f GROUP BY state
UNION ALL
SELECT 'carrier_key', carrier_key, sum(invoices), sum(weight), sum(value),
       count(DISTINCT CAST(day AS VARCHAR) || '|' || customer_key || '|' || carrier_key) FROM f GROUP BY carrier_key
UNION ALL
SELECT 'company', company, sum(invoices), sum(weight), sum(value),
       count(DISTINCT CAST(day AS VARCHAR) || '|' || customer_key || '|' || carrier_key) FROM f GROUP BY company
"""

CARRIER_DIMENSION_SQL = f"""
WITH {VOLUME_ROWS_CTE},
p AS (SELECT DISTINCT carrier_key, carrier_label FROM vr),
s AS (SELECT carrier_label FROM p GROUP BY carrier_label HAVING count(*) > 1)
SELECT CAST(row_number() OVER (ORDER BY p.carrier_label, p.carrier_key) - 1 AS BIGINT) AS carrier_idx,
       p.carrier_key, p.carrier_label,
       CASE WHEN s.carrier_label IS NOT NULL THEN p.carrier_label || ' (' || p.carrier_key || ')'
            ELSE p.carrier_label END AS label
FROM p LEFT JOIN s USING (carrier_label)
"""

LOCATION_DIMENSION_SQL = f"""
WITH {VOLUME_ROWS_CTE}, {REGIONS_CTE},
l AS (SELECT DISTINCT customer_key, customer_label, state, city FROM vr)
SELECT CAST(row_number() OVER (ORDER BY customer_label, city, customer_key, state) - 1 AS BIGINT)
         AS location_idx,
       customer_key, customer_label, l.state, city, coalesce(r.region, '(SEM REGIÃO)') AS region
FROM l LEFT JOIN regions r USING (state)
"""

LAND_EXPORTS_SQL = """
SELECT row_seq, strftime(CAST(ship_date AS DATE), '%Y-%m') AS month FROM invoices
"""

TOTAL_WITH_DEDICATED_SQL = f"""
WITH r AS ({CLEAN_ROUTES_SQL}), o AS ({CLEAN_LOAD_ORDERS_SQL}),
s AS (SELECT month AS period, count(*) AS sv, sum(stops) AS sd, sum(adjusted_weight) AS sw,
             sum(capacity) AS cap, sum(freight) AS fr FROM r GROUP BY month),
d AS (SELECT month AS period, count(DISTINCT vehicle_key) AS dv, count(DISTINCT delivery_key) AS dd,
             sum(weight) AS dw FROM o GROUP BY month),
j AS (SELECT coalesce(s.period, d.period) AS period, coalesce(sv, 0) AS sv, coalesce(dv, 0) AS dv,
             coalesce(sd, 0) AS sd, coalesce(dd, 0) AS dd, coalesce(sw, 0) AS sw, coalesce(dw, 0) AS dw,
             coalesce(cap, 0) AS cap, coalesce(fr, 0) AS fr
      FROM s FULL JOIN d ON s.period = d.period)
SELECT period, CAST(sv AS BIGINT) AS shared_vehicles, CAST(dv AS BIGINT) AS dedicated_vehicles,
       CAST(sv + dv AS BIGINT) AS total_vehicles, sd AS shared_deliveries,
       CAST(dd AS BIGINT) AS dedicated_deliveries, sd + dd AS total_deliveries,
       sw AS shared_weight, dw AS dedicated_weight, sw + dw AS total_weight,
       CASE WHEN cap > 0 THEN 100 * sw / cap ELSE 0 END AS occupancy,
       CASE WHEN sw > 0 THEN fr / sw ELSE 0 END AS cost_per_kg
FROM j WHERE period IS NOT NULL
"""


SQL: dict[str, str] = {
    "clean_routes": CLEAN_ROUTES_SQL,
    "clean_partner_routes": CLEAN_PARTNER_ROUTES_SQL,
    "combine_operations": COMBINE_OPERATIONS_SQL,
    "segment_routes": SEGMENT_ROUTES_SQL,
    "scope_invoices": SCOPE_INVOICES_SQL,
    "normalize_invoice_keys": NORMALIZE_INVOICE_KEYS_SQL,
    "scope_redelivery_occurrences": SCOPE_REDELIVERY_OCCURRENCES_SQL,
    "clean_fleet": CLEAN_FLEET_SQL,
    "clean_load_orders": CLEAN_LOAD_ORDERS_SQL,
    "clean_pending": CLEAN_PENDING_SQL,
    "clean_manifests": CLEAN_MANIFESTS_SQL,
    "freight_savings_job": FREIGHT_SAVINGS_JOB_SQL,
    "carrier_name_lookup": CARRIER_NAME_LOOKUP_SQL,
    "departures_table_job": DEPARTURES_TABLE_JOB_SQL,
    "match_departure": MATCH_DEPARTURE_SQL,
    "redelivery_attribution": REDELIVERY_ATTRIBUTION_SQL,
    "attribute_redeliveries_stream": ATTRIBUTE_REDELIVERIES_STREAM_SQL,
    "add_channel": ADD_CHANNEL_SQL,
    "delivery_counts": DELIVERY_COUNTS_SQL,
    "redelivery_counts": REDELIVERY_COUNTS_SQL,
    "daily_redeliveries_stream": DAILY_REDELIVERIES_STREAM_SQL,
    "redelivery_weight_bands": REDELIVERY_WEIGHT_BANDS_SQL,
    "redelivery_rate_by_carrier": REDELIVERY_RATE_BY_CARRIER_SQL,
    "redelivery_rate_by_period": REDELIVERY_RATE_BY_PERIOD_SQL,
    "reason_share": REASON_SHARE_SQL,
    "top_reasons": TOP_REASONS_SQL,
    "top_carrier_reasons": TOP_CARRIER_REASONS_SQL,
    "monthly_redelivery_rollup": MONTHLY_REDELIVERY_ROLLUP_SQL,
    "invoices_of_flagged_trucks": INVOICES_OF_FLAGGED_TRUCKS_SQL,
    "redelivery_by_plate": REDELIVERY_BY_PLATE_SQL,
    "ranked_plate_report": RANKED_PLATE_REPORT_SQL,
    "national_volume_job": NATIONAL_VOLUME_JOB_SQL,
    "volume_summary": VOLUME_SUMMARY_SQL,
    "carrier_dimension": CARRIER_DIMENSION_SQL,
    "location_dimension": LOCATION_DIMENSION_SQL,
    "land_exports": LAND_EXPORTS_SQL,
    "land_invoices_stream": LAND_EXPORTS_SQL,
}


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _areas_cte() -> str:
    from freightlens import config

    zones = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in config.CAPITAL_ZONES.items())
    display = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in config.CITY_DISPLAY_NAMES.items())
    particles = _sql_list(config.NAME_PARTICLES)
    digits = "regexp_replace(regexp_replace(trim(coalesce(postcode, '')), '\\.0$', ''), '[^0-9]', '', 'g')"
    padded = f"(CASE WHEN length({digits}) < 8 THEN lpad({digits}, 8, '0') ELSE {digits} END)"
    title = ("array_to_string(list_transform(string_split(regexp_replace(lower(trim(city_n)), '\\s+', ' ', 'g'), ' '), "
             f"lambda w, i: CASE WHEN i > 1 AND w IN ({particles}) THEN w ELSE upper(w[1]) || w[2:] END), ' ')")
    return f"""
geo AS (
  SELECT 'primary' AS operation, row_seq, CAST(ship_date AS DATE) AS day, {_customer_key('customer_code')} AS customer_key,
         invoice_no, gross_weight, upper(trim(city)) AS city_n, substr({padded}, 1, 2) AS zone_code
  FROM invoices
  WHERE state = 'SP' AND carrier_code IN ({PRIMARY_CARRIERS}) AND {_company_key('company')} = '09'
  UNION ALL
  SELECT 'partner', row_seq, CAST(ship_date AS DATE), {_customer_key('customer_code')}, invoice_no, gross_weight,
         upper(trim(city)), substr({padded}, 1, 2)
  FROM invoices WHERE state = 'SP' AND carrier_code = 41900
),
areas AS (
  SELECT *,
    CASE WHEN city_n IN ({_sql_list(config.CAPITAL_NAMES)}) THEN 'Capital'
         WHEN city_n IN ({_sql_list(config.COAST_CITIES)}) THEN 'Litoral'
         WHEN city_n IN ({_sql_list(config.METRO_CITIES)}) THEN 'RMSP' ELSE 'Interior' END AS block,
    CASE WHEN city_n IN ({_sql_list(config.CAPITAL_NAMES)}) THEN coalesce(CASE zone_code {zones} END, 'Sem CEP')
         ELSE coalesce(CASE city_n {display} END, {title}) END AS area
  FROM geo
)"""


CLASSIFY_AREA_SQL = f"""
WITH {_areas_cte()}
SELECT row_seq, block, area FROM areas
"""

DELIVERIES_BY_AREA_SQL = f"""
WITH {_areas_cte()}
SELECT operation, day, block, area, CAST(count(DISTINCT customer_key) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices,
       CAST(round_even(sum(CAST(coalesce(gross_weight, 0) AS DECIMAL(18, 3))), 2) AS DOUBLE) AS weight
FROM areas WHERE day IS NOT NULL GROUP BY operation, day, block, area
"""

REDELIVERY_BY_CHANNEL_SQL = f"""
WITH {ATTRIBUTION_CTE}, {CHANNEL_LOOKUP_CTE}, {SCOPED_CTE},
rch AS (
  SELECT red.day, coalesce(c.channel, '(sem cadastro)') AS channel, red.customer_key, red.net_weight
  FROM red LEFT JOIN channels c ON {_integral('red.customer_code')} = c.customer_no WHERE red.day IS NOT NULL
),
r AS (SELECT day, channel, count(DISTINCT customer_key) AS redeliveries, sum(coalesce(net_weight, 0)) AS weight
      FROM rch GROUP BY day, channel),
ich AS (
  SELECT sc.operation, sc.day, coalesce(c.channel, '(sem cadastro)') AS channel, sc.customer_key
  FROM sc LEFT JOIN channels c ON {_integral('sc.customer_code')} = c.customer_no WHERE sc.day IS NOT NULL
),
d AS (SELECT day, channel, sum(n) AS deliveries FROM (
        SELECT operation, day, channel, count(DISTINCT customer_key) AS n FROM ich GROUP BY ALL) GROUP BY ALL)
SELECT r.day, r.channel, CAST(r.redeliveries AS BIGINT) AS redeliveries, r.weight,
       CAST(coalesce(d.deliveries, 0) AS BIGINT) AS deliveries
FROM r LEFT JOIN d ON r.day = d.day AND r.channel = d.channel
"""

ROUTE_KPI_CUBE_SQL = f"""
WITH {COMBINED_ROUTES_CTE},
tagged AS (
  SELECT *, coalesce(distance_band, 0) AS band FROM combined
),
scoped AS (
  SELECT operation AS scope, * FROM tagged
  UNION ALL SELECT 'combined', * FROM tagged
  UNION ALL SELECT 'near', * FROM tagged WHERE band IN (1, 2)
  UNION ALL SELECT 'far', * FROM tagged WHERE band >= 3
  UNION ALL SELECT 'afternoon', * FROM tagged WHERE operation = 'primary' AND route_tag = 'VESPERTINA'
  UNION ALL SELECT 'afternoon_tl', * FROM tagged
    WHERE operation = 'primary' AND route_tag = 'VESPERTINA' AND driver_tag = 'TL'
  UNION ALL SELECT 'fresh', * FROM tagged WHERE operation = 'primary' AND route_tag = 'FRESCAL'
),
g AS (
  SELECT scope, 'day' AS grain, day, CAST(NULL AS VARCHAR) AS month, CAST(NULL AS VARCHAR) AS vehicle_type,
         sum(adjusted_weight) AS weight, sum(capacity) AS capacity, sum(freight) AS freight, sum(stops) AS stops,
         count(route_id) AS vehicles
  FROM scoped WHERE day IS NOT NULL AND scope NOT IN ('near', 'far') GROUP BY scope, day
  UNION ALL
  SELECT scope, 'month', NULL, month, NULL, sum(adjusted_weight), sum(capacity), sum(freight), sum(stops),
         count(route_id)
  FROM scoped WHERE month IS NOT NULL AND scope NOT IN ('near', 'far') GROUP BY scope, month
  UNION ALL
  SELECT scope, 'vehicle_type', NULL, NULL, vehicle_type, sum(adjusted_weight), sum(capacity), sum(freight),
         sum(stops), count(route_id)
  FROM scoped WHERE vehicle_type IS NOT NULL GROUP BY scope, vehicle_type
  UNION ALL
  SELECT scope, 'day_vehicle', day, NULL, vehicle_type, sum(adjusted_weight), sum(capacity), sum(freight),
         sum(stops), count(route_id)
  FROM scoped WHERE day IS NOT NULL AND vehicle_type IS NOT NULL GROUP BY scope, day, vehicle_type
  UNION ALL
  SELECT scope, 'month_vehicle', NULL, month, vehicle_type, sum(adjusted_weight), sum(capacity), sum(freight),
         sum(stops), count(route_id)
  FROM scoped WHERE month IS NOT NULL AND vehicle_type IS NOT NULL GROUP BY scope, month, vehicle_type
)
SELECT scope, grain, day, month, vehicle_type, weight, capacity, freight, stops,
       CAST(vehicles AS BIGINT) AS vehicles,
       CASE WHEN weight > 0 THEN freight / weight ELSE 0 END AS cost_per_kg,
       CASE WHEN capacity > 0 THEN 100 * weight / capacity ELSE 0 END AS occupancy
FROM g
"""

SCORE_TARGETS_SQL = f"""
WITH k AS ({ROUTE_KPIS_SQL})
SELECT day, month, vehicle_type, operation, round(occupancy, 0) >= 84 AS occupancy_pass,
       round(cost_per_kg, 2) <= 0.67 AS cost_pass,
       CASE WHEN occupancy >= 84 THEN 'high' WHEN occupancy >= 60 THEN 'mid' ELSE 'low' END AS occupancy_tier,
       occupancy - 84 AS occupancy_gap, cost_per_kg - 0.67 AS cost_gap
FROM k
"""

CARRIER_REDELIVERY_SCORECARD_SQL = f"""
WITH {REDELIVERY_COUNTS_CTE}, {DELIVERY_COUNTS_CTE}, {FLEET_CTE},
d AS (SELECT strftime(day, '%Y-%m') AS month, carrier_name, sum(deliveries) AS deliveries
      FROM dc WHERE grain = 'day_carrier' GROUP BY ALL),
r AS (SELECT strftime(day, '%Y-%m') AS month, carrier_name, sum(redeliveries) AS redeliveries
      FROM rc WHERE grain = 'day_carrier' GROUP BY ALL),
o AS (SELECT day, carrier_name, count(*) AS offered FROM fo
      WHERE day IS NOT NULL AND carrier_name IS NOT NULL GROUP BY ALL),
u AS (SELECT day, carrier_name, count(*) AS used FROM fu
      WHERE day IS NOT NULL AND carrier_name IS NOT NULL GROUP BY ALL),
f AS (SELECT strftime(o.day, '%Y-%m') AS month, o.carrier_name, sum(o.offered) AS offered,
             sum(coalesce(u.used, 0)) AS used
      FROM o LEFT JOIN u ON o.day = u.day AND o.carrier_name = u.carrier_name GROUP BY ALL),
k AS (SELECT month, carrier_name FROM d UNION SELECT month, carrier_name FROM r
      UNION SELECT month, carrier_name FROM f),
j AS (
  SELECT k.month, k.carrier_name, CAST(coalesce(d.deliveries, 0) AS BIGINT) AS deliveries,
         CAST(coalesce(r.redeliveries, 0) AS BIGINT) AS redeliveries,
         CAST(coalesce(f.offered, 0) AS BIGINT) AS offered, CAST(coalesce(f.used, 0) AS BIGINT) AS used
  FROM k LEFT JOIN d USING (month, carrier_name) LEFT JOIN r USING (month, carrier_name)
  LEFT JOIN f USING (month, carrier_name)
)
SELECT month, carrier_name, deliveries, redeliveries,
       CASE WHEN deliveries <> 0 THEN 100.0 * redeliveries / deliveries END AS redelivery_rate,
       offered, used, CASE WHEN offered <> 0 THEN 100.0 * used / offered END AS utilisation
FROM j
"""

MONTHLY_OPERATIONS_SUMMARY_SQL = f"""
WITH {COMBINED_ROUTES_CTE}, {REDELIVERY_COUNTS_CTE}, {DELIVERY_COUNTS_CTE}, {FLEET_CTE},
rk AS (SELECT month, sum(adjusted_weight) AS w, sum(capacity) AS c, sum(freight) AS f
       FROM combined WHERE month IS NOT NULL GROUP BY month),
k AS (SELECT month, CASE WHEN c > 0 THEN 100 * w / c ELSE 0 END AS occupancy,
             CASE WHEN w > 0 THEN f / w ELSE 0 END AS cost_per_kg FROM rk),
rp AS (
  SELECT coalesce(r.month, d.month) AS month, coalesce(r.redeliveries, 0) AS redeliveries,
         coalesce(d.deliveries, 0) AS deliveries
  FROM (SELECT month, redeliveries FROM rc WHERE grain = 'month') r
  FULL JOIN (SELECT month, deliveries FROM dc WHERE grain = 'month') d ON r.month = d.month
),
fl AS (SELECT o.month, o.n AS offered, coalesce(u.n, 0) AS used,
              round_even(100.0 * coalesce(u.n, 0) / o.n, 2) AS utilisation
       FROM (SELECT month, count(*) AS n FROM fo GROUP BY month) o
       LEFT JOIN (SELECT month, count(*) AS n FROM fu GROUP BY month) u ON o.month = u.month),
sv AS (SELECT month, saving FROM ({FREIGHT_SAVINGS_JOB_SQL})),
months AS (SELECT month FROM k UNION SELECT month FROM rp UNION SELECT month FROM fl UNION SELECT month FROM sv)
SELECT months.month, k.occupancy, k.cost_per_kg, CAST(coalesce(rp.deliveries, 0) AS BIGINT) AS deliveries,
       CAST(coalesce(rp.redeliveries, 0) AS BIGINT) AS redeliveries,
       CASE WHEN rp.month IS NULL THEN NULL WHEN rp.deliveries > 0
            THEN round(100.0 * rp.redeliveries / rp.deliveries, 2) ELSE 0 END AS redelivery_rate,
       CAST(coalesce(fl.offered, 0) AS BIGINT) AS offered, CAST(coalesce(fl.used, 0) AS BIGINT) AS used,
       fl.utilisation, sv.saving
FROM months LEFT JOIN k USING (month) LEFT JOIN rp USING (month) LEFT JOIN fl USING (month)
LEFT JOIN sv USING (month)
WHERE months.month IS NOT NULL
"""

LATEST_PERIOD_SQL = f"""
WITH {COMBINED_ROUTES_CTE},
days AS (
  SELECT DISTINCT 'route' AS dataset, day FROM combined WHERE day IS NOT NULL
  UNION ALL SELECT 'savings', day FROM ({CLEAN_MANIFESTS_SQL}) WHERE day IS NOT NULL
),
top AS (SELECT dataset, max(strftime(day, '%Y-%m')) AS m FROM days GROUP BY dataset)
SELECT dataset, day, strftime(day, '%Y-%m') AS month FROM days JOIN top USING (dataset)
WHERE strftime(day, '%Y-%m') = top.m
"""

DIMENSION_VALUES_SQL = f"""
WITH {COMBINED_ROUTES_CTE}, {ATTRIBUTION_CTE},
ds AS (
  SELECT 'route' AS dataset, day FROM combined
  UNION ALL SELECT 'redelivery', day FROM red
  UNION ALL SELECT 'fleet', CAST(day AS DATE) FROM fleet_offered
  UNION ALL SELECT 'savings', CAST(ship_date AS DATE) FROM manifests
),
b AS (SELECT dataset, min(day) AS first_day, max(day) AS last_day FROM ds WHERE day IS NOT NULL GROUP BY dataset),
v AS (SELECT DISTINCT dataset, 'month' AS kind, strftime(day, '%Y-%m') AS value FROM ds WHERE day IS NOT NULL
      UNION SELECT DISTINCT dataset, 'day', strftime(day, '%Y-%m-%d') FROM ds WHERE day IS NOT NULL)
SELECT v.dataset, v.kind, v.value, b.first_day, b.last_day FROM v JOIN b USING (dataset)
"""

AREA_DELIVERIES_BY_MONTH_SQL = f"""
WITH {_areas_cte()}
SELECT operation, strftime(day, '%Y-%m') AS month, block, area,
       CAST(count(DISTINCT CAST(day AS VARCHAR) || '|' || customer_key) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices,
       CAST(round_even(sum(CAST(coalesce(gross_weight, 0) AS DECIMAL(18, 3))), 2) AS DOUBLE) AS weight
FROM areas WHERE day IS NOT NULL GROUP BY ALL
"""

OUT_OF_HOURS_BY_CHANNEL_SQL = REDELIVERY_BY_CHANNEL_SQL.replace(
    "WHERE red.day IS NOT NULL", "WHERE red.day IS NOT NULL AND red.reason = 'FORA DE HORARIO'")

SAVINGS_BY_CITY_SQL = f"""
WITH m AS ({CLEAN_MANIFESTS_SQL}),
g AS (
  SELECT city, sum(saving) AS saving, sum(shared_freight) AS shared_freight,
         sum(dedicated_freight) AS dedicated_freight, sum(gross_weight) AS weight, count(*) AS manifests
  FROM m GROUP BY city
),
top AS (SELECT max(abs(saving)) AS top FROM g)
SELECT city, saving, shared_freight, dedicated_freight, weight, CAST(manifests AS BIGINT) AS manifests,
       CASE WHEN top > 0 THEN 100 * abs(saving) / top ELSE 0 END AS share
FROM g, top
UNION ALL
SELECT 'TOTAL', coalesce(sum(saving), 0), coalesce(sum(shared_freight), 0), coalesce(sum(dedicated_freight), 0),
       coalesce(sum(gross_weight), 0), CAST(count(*) AS BIGINT), NULL
FROM m
"""

RELATIVE_TO_MAX_SQL = f"""
WITH t AS ({VEHICLE_TYPE_TABLE_SQL}),
top AS (SELECT max(abs(weight)) AS top FROM t WHERE vehicle_type IS NULL OR vehicle_type <> 'TOTAL')
SELECT CASE WHEN top > 0 THEN 100 * abs(weight) / top ELSE 0 END AS pct FROM t, top
"""

QUALITY_REPORT_SQL = f"""
WITH {DEPARTURES_CTE},
inc AS (
  SELECT row_seq, {_padded('company')} AS company_key, invoice_no, {_integral('customer_code')} AS customer_no,
         CAST(logged_at AS DATE) AS day, carrier_code AS own_code
  FROM occurrences
  WHERE {_padded('company')} IN ('09', '30') AND state = 'SP' AND reason_code = 2014
),
m AS (
  SELECT DISTINCT inc.row_seq, first_value(dep.carrier_code) OVER (
           PARTITION BY inc.row_seq ORDER BY dep.day DESC) AS dcar
  FROM inc JOIN dep ON inc.company_key = dep.company_key AND inc.invoice_no = dep.invoice_no
   AND inc.customer_no = dep.customer_no AND date_diff('day', dep.day, inc.day) BETWEEN 0 AND 7
),
names AS ({CARRIER_NAME_LOOKUP_SQL}),
att AS (
  SELECT inc.row_seq, m.row_seq IS NULL AS unmatched, m.row_seq IS NULL AND inc.own_code IS NOT NULL AS own,
         coalesce(m.dcar, inc.own_code) AS code
  FROM inc LEFT JOIN m USING (row_seq)
),
flags AS (
  SELECT att.*, n.carrier_name IS NULL AND code IS NOT NULL AS unnamed,
         coalesce(code IN ({MONITORED_CARRIERS}), false) AS monitored
  FROM att LEFT JOIN names n ON att.code = n.carrier_code
),
internal AS (
  SELECT * FROM invoices WHERE ship_date IS NOT NULL AND upper(trim(customer_name)) IN (
    'LATVALE CD LEST', 'LATVALE CD SUL', 'LATVALE F SERRA', 'LATVALE MATRIZ', 'LATVALE UN BAUR',
    'LATVALE UN OURO')
),
offered_carriers AS (SELECT DISTINCT carrier_name FROM fleet_offered WHERE day IS NOT NULL AND carrier_name IS NOT NULL)
SELECT 'incidents_unmatched' AS "check", CAST(count(*) FILTER (WHERE unmatched) AS BIGINT) AS count,
       CAST(NULL AS DOUBLE) AS weight, CAST(NULL AS DOUBLE) AS value FROM flags
UNION ALL SELECT 'incidents_own_code', count(*) FILTER (WHERE own), NULL, NULL FROM flags
UNION ALL SELECT 'incidents_unnamed', count(*) FILTER (WHERE unnamed), NULL, NULL FROM flags
UNION ALL SELECT 'incidents_unmonitored', count(*) FILTER (WHERE NOT monitored), NULL, NULL FROM flags
UNION ALL SELECT 'non_integer_customer_codes', count(*) FILTER (
    WHERE try_cast(trim(customer_code) AS DOUBLE) IS NOT NULL AND NOT isnan(try_cast(trim(customer_code) AS DOUBLE))
      AND try_cast(trim(customer_code) AS DOUBLE) <> floor(try_cast(trim(customer_code) AS DOUBLE))), NULL, NULL
  FROM invoices
UNION ALL SELECT 'missing_carrier_codes', count(*) FILTER (WHERE carrier_code IS NULL), NULL, NULL FROM invoices
UNION ALL SELECT 'internal_excluded', count(*), coalesce(sum(coalesce(gross_weight, 0)), 0),
  coalesce(sum(coalesce(goods_value, 0)), 0) FROM internal
UNION ALL SELECT 'bad_dates_invoices', count(*) FILTER (WHERE ship_date IS NULL), NULL, NULL FROM invoices
UNION ALL SELECT 'bad_dates_occurrences', count(*) FILTER (WHERE logged_at IS NULL), NULL, NULL FROM occurrences
UNION ALL SELECT 'bad_dates_routes', count(*) FILTER (WHERE day IS NULL), NULL, NULL FROM routes
UNION ALL SELECT 'bad_dates_manifests', count(*) FILTER (WHERE ship_date IS NULL), NULL, NULL FROM manifests
UNION ALL SELECT 'bad_dates_fleet_offered', count(*) FILTER (WHERE day IS NULL), NULL, NULL FROM fleet_offered
UNION ALL SELECT 'bad_dates_fleet_used', count(*) FILTER (WHERE day IS NULL), NULL, NULL FROM fleet_used
UNION ALL SELECT 'used_without_offer', count(*), NULL, NULL FROM fleet_used u
  WHERE u.day IS NOT NULL AND (u.carrier_name IS NULL OR u.carrier_name NOT IN (SELECT carrier_name FROM offered_carriers))
"""

CARRIER_RANKING_SQL = f"""
WITH r AS ({REDELIVERY_RATE_BY_CARRIER_SQL})
SELECT CAST(row_number() OVER (ORDER BY redeliveries DESC, carrier_name) AS BIGINT) AS rank,
       carrier_name, redeliveries, deliveries, rate
FROM r
"""

FLEET_RANKING_SQL = f"""
WITH f AS ({FLEET_UTILISATION_SQL})
SELECT CAST(row_number() OVER (ORDER BY offered DESC, carrier_name) AS BIGINT) AS rank,
       carrier_name, offered, used, idle, utilisation
FROM f WHERE grain = 'carrier'
"""

FLEET_PERIOD_TABLE_SQL = f"""
WITH f AS ({FLEET_UTILISATION_SQL}),
d AS (SELECT carrier_name, offered, used FROM f WHERE grain = 'day_carrier'),
t AS (
  SELECT carrier_name, CAST(sum(offered) AS BIGINT) AS offered, CAST(sum(used) AS BIGINT) AS used
  FROM d GROUP BY carrier_name
  UNION ALL
  SELECT 'TOTAL', CAST(coalesce(sum(offered), 0) AS BIGINT), CAST(coalesce(sum(used), 0) AS BIGINT) FROM d
),
u AS (SELECT *, CASE WHEN offered > 0 THEN round_even(100.0 * used / offered, 2) END AS utilisation FROM t)
SELECT carrier_name, offered, used, offered - used AS idle, utilisation, utilisation >= 80 AS meets_target,
       CASE WHEN utilisation >= 90 THEN 'high' WHEN utilisation >= 70 THEN 'mid'
            WHEN utilisation IS NOT NULL THEN 'low' END AS utilisation_tier
FROM u
"""

SQL.update({
    "carrier_ranking": CARRIER_RANKING_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "out_of_hours_by_channel": OUT_OF_HOURS_BY_CHANNEL_SQL,
    "redelivery_by_channel": REDELIVERY_BY_CHANNEL_SQL,
    "dimension_values": DIMENSION_VALUES_SQL,
})


_OPERATION_GRAINS = {
    "all": [], "day": ["day"], "month": ["month"], "carrier": ["carrier_name"], "day_carrier": ["day", "carrier_name"],
    "reason": ["reason"], "carrier_reason": ["carrier_name", "reason"], "day_reason": ["day", "reason"],
    "day_carrier_reason": ["day", "carrier_name", "reason"],
}


def _operation_grain(grain: str, keys: list[str]) -> str:
    known = "".join(f" AND {k} IS NOT NULL" for k in keys)
    by = ", ".join(["operation", *keys])
    same = " AND ".join(f"r.{k} = d.{k}" for k in ["operation", *keys])

    def shown(of: str) -> str:
        return ", ".join(f"{of.format(k=k)} AS {k}" if k in keys else
                         f"CAST(NULL AS {'DATE' if k == 'day' else 'VARCHAR'}) AS {k}"
                         for k in ("day", "month", "carrier_name", "reason"))

    counted = "SELECT {by}, count(DISTINCT (day, customer_key)) AS n FROM {table} WHERE day IS NOT NULL{known} GROUP BY {by}"
    red = counted.format(by=by, table="red", known=known)
    if "reason" in keys:
        share = ("round_even(100.0 * n / sum(n) OVER (PARTITION BY operation), 2)" if grain == "reason"
                 else "CAST(NULL AS DOUBLE)")
        return (f"SELECT operation, '{grain}' AS grain, {shown('{k}')}, n AS redeliveries, CAST(NULL AS BIGINT) AS deliveries, "
                f"CAST(NULL AS DOUBLE) AS rate, {share} AS share FROM ({red})")
    dlv = counted.format(by=by, table="sc", known=known)
    if grain == "all":
        every = "(SELECT unnest(['primary', 'partner']) AS operation)"
        red, dlv = (f"SELECT operation, coalesce(n, 0) AS n FROM {every} LEFT JOIN ({x}) USING (operation)" for x in (red, dlv))
    r, d = "coalesce(r.n, 0)", "coalesce(d.n, 0)"
    return (f"SELECT coalesce(r.operation, d.operation) AS operation, '{grain}' AS grain, {shown('coalesce(r.{k}, d.{k})')}, "
            f"{r} AS redeliveries, {d} AS deliveries, "
            f"CASE WHEN {d} > 0 THEN round_even(100.0 * {r} / {d}, 2) ELSE 0 END AS rate, CAST(NULL AS DOUBLE) AS share "
            f"FROM ({red}) r {'LEFT' if grain == 'carrier' else 'FULL'} JOIN ({dlv}) d ON {same}")


OPERATION_REDELIVERY_JOB_SQL = f"WITH {ATTRIBUTION_CTE}, {SCOPED_CTE}\n" + "\nUNION ALL ".join(
    _operation_grain(grain, keys) for grain, keys in _OPERATION_GRAINS.items())

CHANNEL_REDELIVERY_HISTORY_SQL = f"""
WITH {ATTRIBUTION_CTE}, {CHANNEL_LOOKUP_CTE}, {SCOPED_CTE},
rch AS (SELECT red.*, coalesce(c.channel, '(sem cadastro)') AS channel
        FROM red LEFT JOIN channels c ON {_integral('red.customer_code')} = c.customer_no WHERE red.day IS NOT NULL),
ich AS (SELECT sc.*, coalesce(c.channel, '(sem cadastro)') AS channel
        FROM sc LEFT JOIN channels c ON {_integral('sc.customer_code')} = c.customer_no WHERE sc.day IS NOT NULL),
d AS (SELECT operation, day, channel, count(DISTINCT customer_key) AS n FROM ich GROUP BY ALL),
figures AS (
  SELECT operation, day, channel, n AS deliveries, 0 AS redeliveries, 0.0 AS weight FROM d
  UNION ALL SELECT 'combined', day, channel, n, 0, 0.0 FROM d
  UNION ALL SELECT operation, day, channel, 0, count(DISTINCT customer_key), sum(coalesce(net_weight, 0)) FROM rch GROUP BY ALL
  UNION ALL SELECT 'combined', day, channel, 0, count(DISTINCT customer_key), sum(coalesce(net_weight, 0)) FROM rch GROUP BY ALL
)
SELECT operation, day, channel, CAST(sum(deliveries) AS BIGINT) AS deliveries,
       CAST(sum(redeliveries) AS BIGINT) AS redeliveries, sum(CAST(weight AS DOUBLE)) AS weight
FROM figures GROUP BY operation, day, channel
"""

TRUCK_REDELIVERY_HISTORY_SQL = f"""
WITH {ATTRIBUTION_CTE}, {SCOPED_CTE},
r AS (SELECT * FROM red WHERE day IS NOT NULL AND reason IS NOT NULL)
SELECT operation, 'redelivery' AS kind, day, carrier_name, plate, reason, count(DISTINCT customer_key) AS count
FROM r GROUP BY ALL
UNION ALL
SELECT operation, 'delivery', day, carrier_name, plate_key, NULL, count(DISTINCT customer_key)
FROM sc WHERE day IS NOT NULL AND (operation, carrier_name, plate_key) IN (SELECT (operation, carrier_name, plate) FROM r)
GROUP BY ALL
"""

VEHICLE_TYPE_TABLE_BY_OPERATION_SQL = f"""
WITH {COMBINED_ROUTES_CTE},
rows AS (
  SELECT operation, vehicle_type, false AS is_total, adjusted_weight, capacity, freight, stops, route_id
  FROM combined WHERE vehicle_type IS NOT NULL
  UNION ALL SELECT operation, 'TOTAL', true, adjusted_weight, capacity, freight, stops, route_id FROM combined
  UNION ALL SELECT unnest(['primary', 'partner']), 'TOTAL', true, 0, 0, 0, 0, NULL
),
s AS (SELECT operation, vehicle_type, is_total, sum(adjusted_weight) AS weight, sum(capacity) AS capacity,
             sum(freight) AS freight, CAST(sum(stops) AS DOUBLE) AS stops, count(route_id) AS vehicles
      FROM rows GROUP BY ALL)
SELECT *, CASE WHEN weight > 0 THEN freight / weight ELSE 0 END AS cost_per_kg,
       CASE WHEN capacity > 0 THEN 100 * weight / capacity ELSE 0 END AS occupancy,
       CASE WHEN vehicles > 0 THEN stops / vehicles ELSE 0 END AS stops_per_vehicle,
       CASE WHEN vehicles > 0 THEN weight / vehicles ELSE 0 END AS weight_per_vehicle
FROM s
"""

FILTER_CHOICES_SQL = f"""
WITH {ATTRIBUTION_CTE},
r AS (SELECT * FROM red WHERE day IS NOT NULL AND reason IS NOT NULL)
SELECT DISTINCT 'vehicle_model' AS filter, CAST(NULL AS VARCHAR) AS parent, upper(trim(vehicle_model)) AS value
FROM manifests WHERE ship_date IS NOT NULL AND vehicle_model IS NOT NULL
UNION ALL SELECT DISTINCT 'carrier', NULL, carrier_name FROM r
UNION ALL SELECT DISTINCT 'reason', NULL, reason FROM r
UNION ALL SELECT DISTINCT 'reason', carrier_name, reason FROM r
"""

REPEAT_DEPARTURES_SQL = f"""
WITH {DEPARTURES_CTE},
trips AS (SELECT *, lag(day) OVER w AS previous_day, lag(carrier_code) OVER w AS previous_carrier_code
          FROM dep WINDOW w AS (PARTITION BY company_key, invoice_no, customer_no ORDER BY day)),
inc AS (SELECT {_padded('company')} AS company_key, invoice_no, {_integral('customer_code')} AS customer_no,
               CAST(logged_at AS DATE) AS day FROM occurrences WHERE reason_code = 2014),
logged AS (
  SELECT DISTINCT company_key, invoice_no, customer_no,
         (SELECT max(dep.day) FROM dep WHERE dep.company_key = inc.company_key AND dep.invoice_no = inc.invoice_no
            AND dep.customer_no = inc.customer_no AND dep.day BETWEEN inc.day - 7 AND inc.day) AS previous_day
  FROM inc
)
SELECT company_key, invoice_no, customer_no, t.day, previous_day,
       CAST(date_diff('day', previous_day, t.day) AS INTEGER) AS days_between, carrier_code, previous_carrier_code,
       (company_key, invoice_no, customer_no, previous_day) IN (
         SELECT (company_key, invoice_no, customer_no, previous_day) FROM logged WHERE previous_day IS NOT NULL) AS logged
FROM trips t WHERE previous_day IS NOT NULL
"""

REPEATED_INVOICE_ROWS_SQL = """
WITH s AS (SELECT * EXCLUDE (row_seq), min(row_seq) AS first_row_seq, count(*) AS copies FROM invoices GROUP BY ALL)
SELECT first_row_seq, company, invoice_no, copies, (copies - 1) * coalesce(gross_weight, 0) AS extra_weight,
       (copies - 1) * coalesce(goods_value, 0) AS extra_value
FROM s WHERE copies > 1
"""

_SERIAL_DAY_MISSING = "(ship_serial IS NULL OR NOT isfinite(ship_serial) OR NOT floor(ship_serial) BETWEEN -693593 AND 2958465)"

REJECTED_EXPORT_ROWS_SQL = f"""
SELECT 'invoices' AS table_name, row_seq, 'no_date' AS fault FROM invoices WHERE ship_date IS NULL
UNION ALL SELECT 'manifests', row_seq, 'no_date' FROM manifests WHERE ship_date IS NULL
UNION ALL SELECT 'occurrences', row_seq, 'no_date' FROM occurrences WHERE logged_at IS NULL
UNION ALL SELECT 'routes', row_seq, 'no_date' FROM routes WHERE day IS NULL
UNION ALL SELECT 'routes', row_seq, 'no_id' FROM routes WHERE route_id IS NULL
UNION ALL SELECT 'partner_routes', row_seq, 'no_date' FROM partner_routes WHERE day IS NULL
UNION ALL SELECT 'fleet_offered', row_seq, 'no_date' FROM fleet_offered WHERE day IS NULL
UNION ALL SELECT 'fleet_used', row_seq, 'no_date' FROM fleet_used WHERE day IS NULL
UNION ALL SELECT 'dedicated_orders', row_seq, 'no_date' FROM dedicated_orders WHERE ship_date IS NULL AND {_SERIAL_DAY_MISSING}
UNION ALL SELECT 'planned_orders', row_seq, 'no_date' FROM planned_orders WHERE ship_date IS NULL AND {_SERIAL_DAY_MISSING}
UNION ALL SELECT 'dedicated_orders', row_seq, 'no_truck' FROM dedicated_orders WHERE truck_no IS NULL
UNION ALL SELECT 'planned_orders', row_seq, 'no_truck' FROM planned_orders WHERE truck_no IS NULL
UNION ALL SELECT 'pending_deliveries', row_seq, 'no_customer' FROM pending_deliveries
WHERE coalesce(trim(customer_name), '') = ''
UNION ALL SELECT 'pending_deliveries', row_seq, 'no_place' FROM pending_deliveries
WHERE coalesce(trim(city), '') = '' AND coalesce(trim(state), '') = ''
"""



def _in_latest(rows: str) -> str:
    """The rows of the latest day, and again those of its month, marked by ``period`` with its ``period_value``."""
    return f"""(
  SELECT p.period, CASE p.period WHEN 'day' THEN strftime(l.day, '%Y-%m-%d') ELSE strftime(l.day, '%Y-%m') END AS period_value, x.*
  FROM {rows} x, (VALUES ('day'), ('month')) p(period), (SELECT max(day) AS day FROM {rows}) l
  WHERE x.day = l.day OR (p.period = 'month' AND strftime(x.day, '%Y-%m') = strftime(l.day, '%Y-%m')))"""


def _trip_page(page: str, tag: str) -> str:
    return f"""
  SELECT '{page}' AS page, period, period_value, unnest(['vehicles', 'deliveries', 'weight', 'occupancy', 'cost_per_kg']) AS measure,
         unnest([count(route_id), sum(stops), sum(adjusted_weight),
                 CASE WHEN sum(capacity) > 0 THEN 100 * sum(adjusted_weight) / sum(capacity) ELSE 0 END,
                 CASE WHEN sum(adjusted_weight) > 0 THEN sum(freight) / sum(adjusted_weight) ELSE 0 END]) AS value
  FROM {_in_latest(tag)} GROUP BY period, period_value"""


DAILY_DIGEST_JOB_SQL = f"""
WITH {REDELIVERY_RATE_BY_PERIOD_SQL.strip().removeprefix('WITH').rpartition('SELECT grain')[0].rstrip()},
rates AS (SELECT *, CASE WHEN deliveries > 0 THEN round(100.0 * redeliveries / deliveries, 2) ELSE 0 END AS rate FROM j),
trips AS ({CLEAN_ROUTES_SQL}), orders AS ({CLEAN_LOAD_ORDERS_SQL}),
late AS (SELECT * FROM trips WHERE route_tag = 'VESPERTINA'), fresh AS (SELECT * FROM trips WHERE route_tag = 'FRESCAL'),
shared AS (
  SELECT period, period_value, count(*) AS n, sum(stops) AS stops, sum(adjusted_weight) AS weight, sum(capacity) AS capacity,
         sum(freight) AS freight
  FROM {_in_latest('trips')} GROUP BY ALL
),
own AS (
  SELECT period, count(DISTINCT vehicle_key) AS n, count(DISTINCT delivery_key) AS stops, coalesce(sum(o.weight), 0) AS weight
  FROM shared s LEFT JOIN orders o ON starts_with(strftime(o.day, '%Y-%m-%d'), s.period_value) GROUP BY period
),
last_red AS (SELECT max(day) AS day FROM red),
{FLEET_CTE},
last_fleet AS (SELECT max(day) AS day FROM fo),
offers AS (SELECT period, period_value, count(*) AS offered FROM {_in_latest('fo')} GROUP BY ALL),
fleet AS (
  SELECT period, period_value, offered,
         (SELECT count(*) FROM fu WHERE starts_with(strftime(fu.day, '%Y-%m-%d'), offers.period_value)) AS used
  FROM offers
)
SELECT page, period, period_value, measure, CAST(value AS DOUBLE) AS value FROM (
  SELECT 'route' AS page, period, period_value, unnest(['vehicles', 'deliveries', 'weight', 'occupancy', 'cost_per_kg']) AS measure,
         unnest([s.n + o.n, s.stops + o.stops, s.weight + o.weight,
                 CASE WHEN capacity > 0 THEN 100 * s.weight / capacity ELSE 0 END,
                 CASE WHEN s.weight > 0 THEN freight / s.weight ELSE 0 END]) AS value
  FROM shared s JOIN own o USING (period)
  UNION ALL {_trip_page('afternoon', 'late')} UNION ALL {_trip_page('fresh', 'fresh')}
  UNION ALL
  SELECT 'redelivery', grain, coalesce(strftime(rates.day, '%Y-%m-%d'), rates.month),
         unnest(['redeliveries', 'deliveries', 'rate']), unnest([redeliveries, deliveries, rate])
  FROM rates, last_red l
  WHERE (grain = 'day' AND rates.day = l.day) OR (grain = 'month' AND rates.month = strftime(l.day, '%Y-%m'))
  UNION ALL
  SELECT 'fleet', period, period_value, unnest(['offered', 'used', 'idle', 'utilisation']),
         unnest([offered, used, offered - used, round_even(100.0 * used / offered, 2)]) FROM fleet
)
"""

VOLUME_PAGE_JOB_SQL = f"""
WITH {REGIONS_CTE}, {VOLUME_ROWS_CTE},
placed AS (SELECT fact.*, strftime(day, '%Y-%m') AS month, coalesce(region, '(SEM REGIÃO)') AS region
           FROM fact LEFT JOIN regions USING (state))
SELECT coalesce(nullif(concat_ws('_', CASE WHEN grouping(month) = 0 THEN 'month' END,
                                 CASE WHEN grouping(company) = 0 THEN 'company' END,
                                 CASE WHEN grouping(region) = 0 THEN 'region' END), ''), 'all') AS grain,
       month, company, region, CAST(coalesce(sum(invoices), 0) AS BIGINT) AS invoices, coalesce(sum(weight), 0) AS weight,
       coalesce(sum(value), 0) AS value, count(DISTINCT (day, customer_key, carrier_key)) AS deliveries
FROM placed GROUP BY CUBE (month, company, region)
"""

CUSTOMER_REDELIVERIES_SQL = f"""
WITH {ATTRIBUTION_CTE}, {SCOPED_CTE}, channels AS (
  SELECT {_integral('customer_code')} AS customer_no, min(row_seq) AS row_seq FROM customer_channels GROUP BY 1),
r AS (SELECT * FROM red WHERE day IS NOT NULL AND customer_key <> '(null)'),
why AS (SELECT operation, customer_key, reason, count(DISTINCT day) AS n FROM r WHERE reason IS NOT NULL GROUP BY ALL),
main AS (SELECT operation, customer_key, reason AS main_reason FROM why
         QUALIFY row_number() OVER (PARTITION BY operation, customer_key ORDER BY n DESC, reason) = 1),
d AS (SELECT operation, customer_key, count(DISTINCT day) AS deliveries FROM sc GROUP BY ALL),
nm AS (SELECT sc.operation, sc.customer_key, trim(i.customer_name) AS customer_name FROM sc JOIN invoices i USING (row_seq)
       WHERE i.customer_name IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY sc.operation, sc.customer_key ORDER BY row_seq DESC) = 1),
t AS (SELECT operation, customer_key, count(DISTINCT day) AS redeliveries, max(day) AS last_day FROM r GROUP BY ALL)
SELECT operation, customer_key, customer_name, coalesce(cc.channel, '(sem cadastro)') AS channel,
       coalesce(deliveries, 0) AS deliveries, redeliveries, 100.0 * redeliveries / nullif(deliveries, 0) AS rate, main_reason, last_day
FROM t LEFT JOIN d USING (operation, customer_key) LEFT JOIN nm USING (operation, customer_key)
LEFT JOIN main USING (operation, customer_key) LEFT JOIN channels ch ON ch.customer_no = {_integral('customer_key')}
LEFT JOIN customer_channels cc ON cc.row_seq = ch.row_seq
"""

LOGGING_DELAY_SQL = f"""
WITH {DEPARTURES_CTE},
inc AS (SELECT row_seq, {_padded('company')} AS company_key, invoice_no, {_integral('customer_code')} AS customer_no,
               CAST(logged_at AS DATE) AS day, carrier_code AS own
        FROM occurrences WHERE {_padded('company')} IN ('09', '30') AND state = 'SP' AND reason_code = 2014),
n AS (SELECT inc.row_seq, date_diff('day', dep.day, inc.day) AS late, dep.carrier_code
      FROM inc JOIN dep USING (company_key, invoice_no, customer_no) WHERE inc.day IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY inc.row_seq ORDER BY late < 0, abs(late)) = 1)
SELECT CASE company_key WHEN '09' THEN 'primary' ELSE 'partner' END AS operation, CAST(late AS INTEGER) AS days_late,
       count(*) AS incidents, coalesce(late BETWEEN 0 AND 7, false) AS within_limit,
       count(*) FILTER (own <> n.carrier_code) AS other_carrier
FROM inc LEFT JOIN n USING (row_seq) GROUP BY ALL
"""

REDELIVERY_BY_AREA_SQL = f"""
WITH {_areas_cte().replace("WHERE state = 'SP' AND carrier_code = 41900", "").replace(
    f"WHERE state = 'SP' AND carrier_code IN ({PRIMARY_CARRIERS}) AND {_company_key('company')} = '09'", "")},
place AS (SELECT row_seq, block, area FROM areas WHERE operation = 'primary'),
{ATTRIBUTION_CTE}, {SCOPED_CTE},
behind AS (SELECT inc.row_seq, arg_max(dep.row_seq, dep.day) AS departure FROM inc JOIN dep USING (company_key, invoice_no, customer_no)
           WHERE dep.day BETWEEN inc.day - 7 AND inc.day GROUP BY inc.row_seq),
d AS (SELECT operation, month, block, area, count(DISTINCT (day, customer_key)) AS n
      FROM sc JOIN place USING (row_seq) WHERE day IS NOT NULL GROUP BY ALL),
r AS (SELECT operation, month, block, area, count(DISTINCT (day, customer_key)) AS n
      FROM red LEFT JOIN behind b USING (row_seq) LEFT JOIN place p ON p.row_seq = b.departure WHERE day IS NOT NULL GROUP BY ALL)
SELECT coalesce(d.operation, r.operation) AS operation, coalesce(d.month, r.month) AS month, coalesce(d.block, r.block) AS block,
       coalesce(d.area, r.area) AS area, coalesce(d.n, 0) AS deliveries, coalesce(r.n, 0) AS redeliveries,
       100.0 * coalesce(r.n, 0) / d.n AS rate
FROM d FULL JOIN r ON d.operation = r.operation AND d.month = r.month AND d.block IS NOT DISTINCT FROM r.block
 AND d.area IS NOT DISTINCT FROM r.area
"""

REDELIVERY_COST_SQL = f"""
WITH {ATTRIBUTION_CTE}, {COMBINED_ROUTES_CTE},
back AS (SELECT operation, carrier_name, red.day, red.customer_key, invoice_no, max(coalesce(red.net_weight, 0)) AS weight
         FROM red JOIN inc USING (row_seq) WHERE red.day IS NOT NULL GROUP BY ALL),
kg AS (SELECT operation, month, CASE WHEN sum(adjusted_weight) > 0 THEN sum(freight) / sum(adjusted_weight) ELSE 0 END AS cost_per_kg
       FROM combined WHERE month IS NOT NULL GROUP BY ALL),
g AS (SELECT operation, {_month('day')} AS month, carrier_name, count(DISTINCT (day, customer_key)) AS redeliveries, sum(weight) AS weight
      FROM back GROUP BY ALL)
SELECT operation, month, carrier_name, redeliveries, weight, cost_per_kg, weight * cost_per_kg AS cost
FROM g LEFT JOIN kg USING (operation, month)
"""

SCHEDULE_INVOICE_CHECK_JOB_SQL = f"""
WITH {COMBINED_ROUTES_CTE}, {SCOPED_CTE},
t AS (SELECT operation, day, count(*) AS trips, sum(stops) AS stops, sum(adjusted_weight) AS w FROM combined
      WHERE day IS NOT NULL GROUP BY ALL),
i AS (SELECT operation, sc.day, count(DISTINCT customer_key) AS deliveries,
             count(DISTINCT plate_key) FILTER (plate_key <> '(sem placa)') AS trucks, sum(coalesce(gross_weight, 0)) AS w
      FROM sc JOIN invoices USING (row_seq) WHERE sc.day IS NOT NULL GROUP BY ALL)
SELECT operation, day, coalesce(trips, 0) AS trips, coalesce(trucks, 0) AS trucks, coalesce(stops, 0) AS stops,
       coalesce(deliveries, 0) AS deliveries, coalesce(t.w, 0) AS scheduled_weight, coalesce(i.w, 0) AS invoiced_weight,
       CASE WHEN trips IS NULL THEN 'schedule' WHEN deliveries IS NULL THEN 'invoices' END AS missing
FROM t FULL JOIN i USING (operation, day)
"""

SQL.update({
    "customer_redeliveries": CUSTOMER_REDELIVERIES_SQL,
    "logging_delay": LOGGING_DELAY_SQL,
    "redelivery_by_area": REDELIVERY_BY_AREA_SQL,
    "redelivery_cost": REDELIVERY_COST_SQL,
    "schedule_invoice_check_job": SCHEDULE_INVOICE_CHECK_JOB_SQL,
    "daily_digest_job": DAILY_DIGEST_JOB_SQL,
    "volume_page_job": VOLUME_PAGE_JOB_SQL,
    "rejected_export_rows": REJECTED_EXPORT_ROWS_SQL,
    "operation_redelivery_job": OPERATION_REDELIVERY_JOB_SQL,
    "channel_redelivery_history": CHANNEL_REDELIVERY_HISTORY_SQL,
    "truck_redelivery_history": TRUCK_REDELIVERY_HISTORY_SQL,
    "vehicle_type_table_by_operation": VEHICLE_TYPE_TABLE_BY_OPERATION_SQL,
    "filter_choices": FILTER_CHOICES_SQL,
    "repeat_departures": REPEAT_DEPARTURES_SQL,
    "repeated_invoice_rows": REPEATED_INVOICE_ROWS_SQL,
})


def all_sql() -> dict[str, str]:
    """Report name -> reference SQL."""
    return dict(SQL)
