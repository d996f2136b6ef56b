"""Reference SQL of the site jobs for DuckDB, by the plainest way: every device is compared
with every gas reading of the hour, and every device with each other one."""

from __future__ import annotations

from airlake.plans.reference_sql import GAS_SQL, GOLD_SQL, HOURLY_SQL, SCORING_SQL

GOLD_NEAREST_GAS_SQL = (
    "WITH "
    + HOURLY_SQL
    + ","
    + GAS_SQL
    + """,
pos AS (
  SELECT location_name, name, date_trunc('hour', reading_time) AS hour_timestamp,
    avg(location_latitude) FILTER (NOT (location_latitude = 0 AND location_longitude = 0)) AS lat,
    avg(location_longitude) FILTER (NOT (location_latitude = 0 AND location_longitude = 0)) AS lon
  FROM silver GROUP BY 1, 2, 3
),
pairs AS (
  SELECT p.location_name, p.name, p.hour_timestamp, g.*,
    round(2 * 6371 * asin(sqrt(least(1, pow(sin((radians(g.latitude) - radians(lat)) / 2), 2)
      + cos(radians(lat)) * cos(radians(g.latitude)) * pow(sin((radians(g.longitude) - radians(lon)) / 2), 2)))), 3) AS distance_km
  FROM pos p JOIN gas_silver g ON date_trunc('hour', g.timestamp) = p.hour_timestamp
  WHERE lat IS NOT NULL AND g.latitude IS NOT NULL AND g.longitude IS NOT NULL
),
near AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY location_name, name, hour_timestamp
    ORDER BY distance_km, timestamp DESC, carbon_monoxide DESC NULLS LAST, nitrogen_dioxide DESC NULLS LAST,
      ozone DESC NULLS LAST, sulphur_dioxide DESC NULLS LAST) = 1
),
enriched AS (
  SELECT h.location_name, h.name, h.hour_timestamp, h.date, h.avg_pm1_0, h.avg_pm2_5, h.avg_pm10_0, n.distance_km,
    CASE WHEN n.distance_km IS NULL THEN g.carbon_monoxide ELSE n.carbon_monoxide END AS carbon_monoxide,
    CASE WHEN n.distance_km IS NULL THEN g.nitrogen_dioxide ELSE n.nitrogen_dioxide END AS nitrogen_dioxide,
    CASE WHEN n.distance_km IS NULL THEN g.ozone ELSE n.ozone END AS ozone,
    CASE WHEN n.distance_km IS NULL THEN g.sulphur_dioxide ELSE n.sulphur_dioxide END AS sulphur_dioxide
  FROM hourly h LEFT JOIN gas_hour g ON h.hour_timestamp = g.hour_timestamp
  LEFT JOIN near n ON n.location_name = h.location_name AND n.name = h.name AND n.hour_timestamp = h.hour_timestamp
)"""
    + SCORING_SQL
    + " SELECT g.*, e.distance_km FROM gold g JOIN enriched e USING (location_name, name, hour_timestamp)"
)

# Gold with null for what was not measured.
_MEASURED = {"pm25_index": "avg_pm2_5", "pm10_index": "avg_pm10_0", "no2_index": "nitrogen_dioxide",
             "ozone_index": "ozone", "so2_index": "sulphur_dioxide", "co_index": "carbon_monoxide"}
_LABELS = ["PM2.5", "PM10", "NO2", "O3", "SO2", "CO"]
MEASURED_SQL = (
    GOLD_SQL
    + ", parts AS (SELECT location_name, name, hour_timestamp, "
    + ", ".join(f"CASE WHEN {value} IS NOT NULL THEN {index} END AS {index}" for index, value in _MEASURED.items())
    + f" FROM gold), measured AS (SELECT *, greatest({', '.join(_MEASURED)}) AS aqi, CASE "
    + " ".join(f"WHEN {index} = greatest({', '.join(_MEASURED)}) THEN {i}" for i, index in enumerate(_MEASURED))
    + " END AS main FROM parts)"
)
SITE_POLLUTION_EPISODES_SQL = (
    "WITH "
    + MEASURED_SQL
    + f""",
hours AS (
  SELECT location_name, hour_timestamp, sum(aqi) / count(*) AS v FROM measured WHERE aqi IS NOT NULL GROUP BY 1, 2 HAVING v > 100
),
starts AS (
  SELECT location_name, hour_timestamp AS start_hour FROM hours h WHERE NOT EXISTS (
    SELECT 1 FROM hours b WHERE b.location_name = h.location_name AND b.hour_timestamp = h.hour_timestamp - INTERVAL 1 HOUR)
),
runs AS (
  SELECT h.*, (SELECT max(start_hour) FROM starts s WHERE s.location_name = h.location_name AND s.start_hour <= h.hour_timestamp) AS start_hour
  FROM hours h
),
mains AS (
  SELECT r.location_name, r.start_hour, m.main, count(*) AS n FROM runs r JOIN measured m
  ON m.location_name = r.location_name AND m.hour_timestamp = r.hour_timestamp AND m.aqi IS NOT NULL GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY r.location_name, r.start_hour ORDER BY n DESC, m.main) = 1
)
SELECT r.location_name, r.start_hour, max(r.hour_timestamp) AS end_hour, count(*) AS hours,
  floor(max(v) * 100 + 0.5 + 1e-9) / 100 AS peak_aqi, arg_min(r.hour_timestamp, (-v, r.hour_timestamp)) AS peak_hour,
  {_LABELS}[any_value(m.main) + 1] AS dominant_pollutant
FROM runs r JOIN mains m ON m.location_name = r.location_name AND m.start_hour = r.start_hour GROUP BY 1, 2"""
)

_SITE = "lower(trim(nfc_normalize(location_name), ' \t\n\r'))"
DEVICE_PEER_DEVIATION_SQL = (
    "WITH "
    + HOURLY_SQL
    + f""",
own AS (
  SELECT {_SITE} AS site, name, date_trunc('hour', reading_time) AS hour,
    floor(sum(CAST(CAST(pms7003Measurement_pm25Atmo AS VARCHAR) AS DECIMAL(20, 6))) / count(*) * 100 + 0.5 + 1e-9) / 100 AS v
  FROM silver WHERE pms7003Measurement_pm25Atmo IS NOT NULL GROUP BY 1, 2, 3
),
gaps AS (
  SELECT a.site, a.name, a.hour, any_value(a.v) - median(b.v) AS gap
  FROM own a JOIN own b ON a.site = b.site AND a.hour = b.hour AND a.name <> b.name GROUP BY 1, 2, 3
)
SELECT site, name, count(*) AS hours, round(median(gap) + sign(median(gap)) * 1e-9, 4) AS median_deviation,
  round(median(abs(gap)) + 1e-9, 4) AS median_abs_deviation FROM gaps GROUP BY 1, 2"""
)
