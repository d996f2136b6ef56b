"""Reference SQL, in DuckDB's dialect, for the jobs whose result SQL can state.

The tests run these statements over the same raw tables (registered as views
under their table names) and compare them with the Spark jobs. They are
written independently of the Spark expressions: typing by regular expression,
exact means by integer arithmetic on values scaled to 6 decimals, and the
scales as CASE ladders.
"""

from __future__ import annotations

DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _num(col: str) -> str:
    t = f"trim({col}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') THEN TRY_CAST({t} AS DOUBLE) END"


def _whole(col: str) -> str:
    t = f"trim({col}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def _mean2(x: str) -> str:
    """Exact mean of non-negative or negative doubles, half away from zero, 2 places."""
    k = f"sum(CAST(CAST(CAST({x} AS VARCHAR) AS DECIMAL(24,13)) * 10000000000000 AS HUGEINT))"
    n = f"count({x})"
    return (
        f"(sign({k}) * ((2 * abs({k}) + {n} * 100000000000::HUGEINT) // (2 * nullif({n}, 0) * 100000000000::HUGEINT)) / 100e0)"
    )


TYPED_SENSOR_SQL = f"""
typed AS (
  SELECT file_id,
    {_whole('time_nano')} AS time_nano,
    {_num('location_latitude')} AS location_latitude,
    {_num('location_longitude')} AS location_longitude,
    nullif(location_name, '') AS location_name,
    nullif(name, '') AS name,
    {_num('pms7003Measurement_pm10Atmo')} AS pms7003Measurement_pm10Atmo,
    {_num('pms7003Measurement_pm25Atmo')} AS pms7003Measurement_pm25Atmo,
    {_num('pms7003Measurement_pm100Atmo')} AS pms7003Measurement_pm100Atmo,
    {_num('bmp280Measurement_temperature')} AS bmp280Measurement_temperature,
    {_num('bmp280Measurement_pressure')} AS bmp280Measurement_pressure,
    {_num('dht11Measurement_humidity')} AS dht11Measurement_humidity
  FROM sensor_readings
)"""

SILVER_SENSOR_SQL = (
    TYPED_SENSOR_SQL
    + """,
silver AS (
  SELECT file_id, time_nano, location_latitude, location_longitude, location_name, name,
    pms7003Measurement_pm10Atmo, pms7003Measurement_pm25Atmo, pms7003Measurement_pm100Atmo,
    make_timestamp((time_nano - ((time_nano % 1000) + 1000) % 1000) // 1000) AS reading_time,
    CAST(make_timestamp((time_nano - ((time_nano % 1000) + 1000) % 1000) // 1000) AS DATE) AS date
  FROM typed
  WHERE time_nano IS NOT NULL AND location_latitude IS NOT NULL AND location_longitude IS NOT NULL
    AND location_name IS NOT NULL AND name IS NOT NULL
)"""
)

HOURLY_SQL = (
    SILVER_SENSOR_SQL
    + f""",
hourly AS (
  SELECT location_name, name, date_trunc('hour', reading_time) AS hour_timestamp,
    CAST(date_trunc('hour', reading_time) AS DATE) AS date,
    {_mean2('pms7003Measurement_pm10Atmo')} AS avg_pm1_0,
    {_mean2('pms7003Measurement_pm25Atmo')} AS avg_pm2_5,
    {_mean2('pms7003Measurement_pm100Atmo')} AS avg_pm10_0
  FROM silver GROUP BY 1, 2, 3
)"""
)

GAS_SQL = """
gas_norm AS (
  SELECT latitude, longitude, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone,
    CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
      THEN try_strptime(time, '%Y-%m-%dT%H:%M') END AS timestamp
  FROM gas_snapshots
),
gas_silver AS (
  SELECT DISTINCT latitude, longitude, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone,
    timestamp, CAST(timestamp AS DATE) AS date
  FROM gas_norm
),
gas_hour AS (
  SELECT hour_timestamp, CAST(hour_timestamp AS DATE) AS date,
    carbon_monoxide, nitrogen_dioxide, ozone, sulphur_dioxide
  FROM (
    SELECT *, date_trunc('hour', timestamp) AS hour_timestamp,
      row_number() OVER (PARTITION BY date_trunc('hour', timestamp)
        ORDER BY timestamp DESC, carbon_monoxide DESC NULLS LAST, nitrogen_dioxide DESC NULLS LAST,
                 ozone DESC NULLS LAST, sulphur_dioxide DESC NULLS LAST) AS rn
    FROM gas_silver WHERE timestamp IS NOT NULL
  ) WHERE rn = 1
)"""


def _scale(x: str, bands: list[tuple[float, float, float, float]], cap: float) -> str:
    parts = " ".join(
        f"WHEN {x} <= {chi} THEN round((({ihi}e0 - {ilo}e0) / ({chi}e0 - {clo}e0)) * ({x} - {clo}e0) + {ilo}e0)"
        for clo, chi, ilo, ihi in bands
    )
    return f"(CASE {parts} ELSE {cap}e0 END)"


PM25_SQL_EXPR = _scale("avg_pm2_5", [(0, 12.0, 0, 50), (12.1, 35.4, 51, 100), (35.5, 55.4, 101, 150)], 200)
PM10_SQL_EXPR = _scale("avg_pm10_0", [(0, 54, 0, 50), (55, 154, 51, 100), (155, 254, 101, 150)], 200)
NO2_SQL_EXPR = _scale("(nitrogen_dioxide * 0.5314)", [(0, 53, 0, 50), (54, 100, 51, 100)], 150)
O3_SQL_EXPR = _scale(
    "(ozone * 0.5094)", [(0, 54, 0, 50), (55, 70, 51, 100), (71, 85, 101, 150), (86, 105, 151, 200)], 201
)
CO_SQL_EXPR = _scale("(carbon_monoxide / 1000.0e0)", [(0, 4.4, 0, 50), (4.5, 9.4, 51, 100)], 150)
SO2_SQL_EXPR = _scale("(sulphur_dioxide * 0.3816)", [(0, 35, 0, 50), (36, 75, 51, 100), (76, 185, 101, 150)], 200)

# Scores the rows of ``enriched`` (means and gases per device and hour) as ``gold``.
SCORING_SQL = f""",
scored AS (
  SELECT *, {PM25_SQL_EXPR} AS pm25_index, {PM10_SQL_EXPR} AS pm10_index, {NO2_SQL_EXPR} AS no2_index,
    {SO2_SQL_EXPR} AS so2_index, {O3_SQL_EXPR} AS ozone_index, {CO_SQL_EXPR} AS co_index
  FROM enriched
),
final AS (
  SELECT *, greatest(pm25_index, pm10_index, no2_index, so2_index, ozone_index, co_index) AS final_aqi FROM scored
),
gold AS (
  SELECT location_name, name, hour_timestamp, avg_pm1_0, avg_pm2_5, avg_pm10_0,
    carbon_monoxide, nitrogen_dioxide, ozone, sulphur_dioxide,
    pm25_index, pm10_index, no2_index, so2_index, ozone_index, co_index, final_aqi,
    CASE WHEN final_aqi <= 50 THEN 'Good' WHEN final_aqi <= 100 THEN 'Moderate'
         WHEN final_aqi <= 150 THEN 'Unhealthy for Sensitive Groups' ELSE 'Unhealthy' END AS aqi_health_category,
    CASE WHEN pm25_index = final_aqi THEN 'PM2.5' WHEN pm10_index = final_aqi THEN 'PM10'
         WHEN no2_index = final_aqi THEN 'NO2' WHEN ozone_index = final_aqi THEN 'O3'
         WHEN so2_index = final_aqi THEN 'SO2' WHEN co_index = final_aqi THEN 'CO' END AS dominant_pollutant,
    date
  FROM final
)"""

GOLD_SQL = (
    HOURLY_SQL
    + ","
    + GAS_SQL
    + """,
enriched AS (
  SELECT h.location_name, h.name, h.hour_timestamp, h.date, h.avg_pm1_0, h.avg_pm2_5, h.avg_pm10_0,
    g.carbon_monoxide, g.nitrogen_dioxide, g.ozone, g.sulphur_dioxide
  FROM hourly h LEFT JOIN gas_hour g ON h.hour_timestamp = g.hour_timestamp
)"""
    + SCORING_SQL
)


HOURLY_PARTICLE_MEANS_SQL = "WITH " + HOURLY_SQL + " SELECT * FROM hourly"
GAS_READING_PER_HOUR_SQL = "WITH " + GAS_SQL + " SELECT * FROM gas_hour"
HOURLY_GAS_ENRICH_SQL = "WITH " + GOLD_SQL + " SELECT * FROM enriched"
GOLD_AQI_SQL = "WITH " + GOLD_SQL + " SELECT * FROM gold"
GAS_HOUR_GAPS_SQL = (
    "WITH "
    + HOURLY_SQL
    + ","
    + GAS_SQL
    + """ SELECT hour_timestamp, count(*) AS sensor_hours FROM hourly
    WHERE hour_timestamp NOT IN (SELECT hour_timestamp FROM gas_hour) GROUP BY 1"""
)
PM25_SUB_INDEX_SQL = (
    "WITH " + HOURLY_SQL + f" SELECT location_name, name, hour_timestamp, avg_pm2_5, {PM25_SQL_EXPR} AS pm25_index FROM hourly"
)
PM10_SUB_INDEX_SQL = (
    "WITH " + HOURLY_SQL + f" SELECT location_name, name, hour_timestamp, avg_pm10_0, {PM10_SQL_EXPR} AS pm10_index FROM hourly"
)
NO2_SUB_INDEX_SQL = "WITH " + GAS_SQL + f" SELECT hour_timestamp, nitrogen_dioxide, {NO2_SQL_EXPR} AS no2_index FROM gas_hour"
OZONE_SUB_INDEX_SQL = "WITH " + GAS_SQL + f" SELECT hour_timestamp, ozone, {O3_SQL_EXPR} AS ozone_index FROM gas_hour"
CO_SUB_INDEX_SQL = "WITH " + GAS_SQL + f" SELECT hour_timestamp, carbon_monoxide, {CO_SQL_EXPR} AS co_index FROM gas_hour"
SO2_SUB_INDEX_SQL = "WITH " + GAS_SQL + f" SELECT hour_timestamp, sulphur_dioxide, {SO2_SQL_EXPR} AS so2_index FROM gas_hour"
GAS_UNIT_CONVERSION_SQL = (
    "WITH "
    + GAS_SQL
    + """ SELECT hour_timestamp, carbon_monoxide / 1000.0e0 AS co_mg, ozone * 0.5094 AS ozone_ppb,
    nitrogen_dioxide * 0.5314 AS no2_ppb, sulphur_dioxide * 0.3816 AS so2_ppb FROM gas_hour"""
)
AQI_FINAL_CATEGORY_DOMINANT_SQL = (
    "WITH " + GOLD_SQL + """ SELECT final_aqi, aqi_health_category, dominant_pollutant, count(*) AS hours
    FROM gold GROUP BY 1, 2, 3"""
)
LATEST_AQI_SQL = (
    "WITH "
    + GOLD_SQL
    + """ SELECT location_name, name, hour_timestamp, final_aqi, aqi_health_category, dominant_pollutant
    FROM gold ORDER BY date DESC, hour_timestamp DESC, location_name, name LIMIT 1"""
)
LATEST_GASES_SQL = (
    "WITH "
    + GAS_SQL
    + """ SELECT timestamp, carbon_monoxide, ozone, sulphur_dioxide, nitrogen_dioxide FROM gas_silver
    WHERE timestamp IS NOT NULL
    ORDER BY timestamp DESC, carbon_monoxide DESC NULLS LAST, nitrogen_dioxide DESC NULLS LAST,
      ozone DESC NULLS LAST, sulphur_dioxide DESC NULLS LAST, latitude, longitude LIMIT 1"""
)
LATEST_AQI_PER_LOCATION_SQL = (
    "WITH "
    + GOLD_SQL
    + """ SELECT location_name, name, hour_timestamp, final_aqi, aqi_health_category, dominant_pollutant
    FROM (SELECT *, row_number() OVER (PARTITION BY location_name ORDER BY hour_timestamp DESC, name) AS rn FROM gold)
    WHERE rn = 1"""
)

WINDOW_START = "TIMESTAMP '2025-03-30 00:00:00'"
WINDOW_SQL = GOLD_SQL + f""",
win AS (SELECT * FROM gold WHERE hour_timestamp >= {WINDOW_START}),
occ AS (
  SELECT location_name, dominant_pollutant, final_aqi, hour_timestamp, pm25_index, pm10_index, no2_index,
    so2_index, ozone_index, co_index, count(*) AS occurrence_count
  FROM win GROUP BY ALL
),
pollutant_rank AS (
  SELECT * FROM (VALUES ('PM2.5', 0), ('PM10', 1), ('NO2', 2), ('O3', 3), ('SO2', 4), ('CO', 5)) t(p, r)
)"""

GOLD_TRAILING_WINDOW_SQL = (
    "WITH " + WINDOW_SQL + """ SELECT location_name, name, hour_timestamp, final_aqi, aqi_health_category,
    dominant_pollutant, date FROM win"""
)
POLLUTANT_OCCURRENCES_SQL = "WITH " + WINDOW_SQL + " SELECT * FROM occ"
_AVERAGES = ", ".join(
    f"{_mean2(c)} AS avg_{n}"
    for c, n in [
        ("final_aqi", "final_aqi"),
        ("pm25_index", "pm25_index"),
        ("pm10_index", "pm10_index"),
        ("no2_index", "no2_index"),
        ("so2_index", "so2_index"),
        ("ozone_index", "ozone_index"),
        ("co_index", "co_index"),
    ]
)
LOCATION_INDEX_AVERAGES_SQL = (
    "WITH " + WINDOW_SQL + f" SELECT location_name, {_AVERAGES} FROM occ GROUP BY location_name"
)
LOCATION_PERIOD_SQL = (
    "WITH " + WINDOW_SQL + """ SELECT location_name, min(hour_timestamp) AS start_date,
    max(hour_timestamp) AS end_date FROM win GROUP BY 1"""
)
_TOP_SQL = """
top AS (
  SELECT location_name, dominant_pollutant, occurrence_count FROM (
    SELECT o.*, row_number() OVER (PARTITION BY location_name ORDER BY occurrence_count DESC, r.r) AS rn
    FROM occ o JOIN pollutant_rank r ON o.dominant_pollutant = r.p
  ) WHERE rn = 1
)"""
LOCATION_TOP_POLLUTANT_SQL = "WITH " + WINDOW_SQL + "," + _TOP_SQL + " SELECT * FROM top"
LOCATION_SUMMARY_SQL = (
    "WITH "
    + WINDOW_SQL
    + ","
    + _TOP_SQL
    + f""",
avgs AS (SELECT location_name, {_AVERAGES}, min(hour_timestamp) AS start_date, max(hour_timestamp) AS end_date
  FROM occ GROUP BY location_name)
SELECT a.location_name, a.avg_final_aqi, t.dominant_pollutant, a.start_date, a.end_date,
  a.avg_pm25_index, a.avg_pm10_index, a.avg_no2_index, a.avg_so2_index, a.avg_ozone_index, a.avg_co_index
FROM avgs a JOIN top t USING (location_name)"""
)
LOCATION_SUMMARY_MODE_SQL = (
    "WITH "
    + WINDOW_SQL
    + f""",
counts AS (SELECT location_name, dominant_pollutant, count(*) AS n FROM win GROUP BY 1, 2),
top AS (
  SELECT location_name, dominant_pollutant, n FROM (
    SELECT c.*, row_number() OVER (PARTITION BY location_name ORDER BY n DESC, r.r) AS rn
    FROM counts c JOIN pollutant_rank r ON c.dominant_pollutant = r.p
  ) WHERE rn = 1
),
avgs AS (SELECT location_name, {_AVERAGES}, min(hour_timestamp) AS start_date, max(hour_timestamp) AS end_date
  FROM win GROUP BY location_name)
SELECT a.location_name, a.avg_final_aqi, t.dominant_pollutant, t.n AS occurrence_count, a.start_date, a.end_date,
  a.avg_pm25_index, a.avg_pm10_index, a.avg_no2_index, a.avg_so2_index, a.avg_ozone_index, a.avg_co_index
FROM avgs a JOIN top t USING (location_name)"""
)
HOURLY_CATEGORY_COUNTS_SQL = (
    "WITH " + GOLD_SQL + """ SELECT location_name, date, aqi_health_category, count(*) AS device_hours
    FROM gold GROUP BY 1, 2, 3"""
)
DAILY_LOCATION_AQI_SQL = (
    "WITH "
    + GOLD_SQL
    + f""" SELECT location_name, date, {_mean2('final_aqi')} AS avg_final_aqi, max(final_aqi) AS max_final_aqi,
    count(*) AS device_hours, count(DISTINCT name) AS devices FROM gold GROUP BY 1, 2"""
)
_BAND = """CASE WHEN {v} <= 100 THEN 'Moderate' WHEN {v} <= 150 THEN 'Unhealthy for Sensitive Groups'
  ELSE 'Unhealthy' END"""
HOURLY_THRESHOLD_WARNINGS_SQL = (
    "WITH "
    + GOLD_SQL
    + """, long AS (
  SELECT location_name, name, hour_timestamp, 'PM2.5' AS pollutant, pm25_index AS index_value FROM gold
  UNION ALL SELECT location_name, name, hour_timestamp, 'PM10', pm10_index FROM gold
  UNION ALL SELECT location_name, name, hour_timestamp, 'NO2', no2_index FROM gold
  UNION ALL SELECT location_name, name, hour_timestamp, 'O3', ozone_index FROM gold
  UNION ALL SELECT location_name, name, hour_timestamp, 'SO2', so2_index FROM gold
  UNION ALL SELECT location_name, name, hour_timestamp, 'CO', co_index FROM gold)
SELECT location_name, name, hour_timestamp, pollutant, index_value, """
    + _BAND.format(v="index_value")
    + """ AS band FROM long WHERE index_value > 50"""
)
REPORT_WARNINGS_SQL = (
    "WITH s AS ("
    + LOCATION_SUMMARY_SQL
    + """), long AS (
  SELECT location_name, 'avg_final_aqi' AS measure, avg_final_aqi AS value FROM s
  UNION ALL SELECT location_name, 'avg_pm25_index', avg_pm25_index FROM s
  UNION ALL SELECT location_name, 'avg_pm10_index', avg_pm10_index FROM s
  UNION ALL SELECT location_name, 'avg_no2_index', avg_no2_index FROM s
  UNION ALL SELECT location_name, 'avg_so2_index', avg_so2_index FROM s
  UNION ALL SELECT location_name, 'avg_ozone_index', avg_ozone_index FROM s
  UNION ALL SELECT location_name, 'avg_co_index', avg_co_index FROM s)
SELECT location_name, measure, value, """
    + _BAND.format(v="value")
    + """ AS band FROM long WHERE value > 50"""
)

_TYPED_COLUMNS = """time_nano, location_latitude, location_longitude, location_name, name,
  pms7003Measurement_pm10Atmo, pms7003Measurement_pm25Atmo, pms7003Measurement_pm100Atmo,
  bmp280Measurement_temperature, bmp280Measurement_pressure, dht11Measurement_humidity"""
SENSOR_SCHEMA_CONFORM_SQL = "WITH " + TYPED_SENSOR_SQL + f" SELECT {_TYPED_COLUMNS} FROM typed"
_READ_TS = "make_timestamp((time_nano - ((time_nano % 1000) + 1000) % 1000) // 1000)"
SENSOR_INCOMPLETE_DROP_SQL = (
    "WITH "
    + TYPED_SENSOR_SQL
    + f""" SELECT CAST({_READ_TS} AS DATE) AS date,
    count(*) FILTER (WHERE time_nano IS NOT NULL AND location_latitude IS NOT NULL
      AND location_longitude IS NOT NULL AND location_name IS NOT NULL AND name IS NOT NULL) AS kept_rows,
    count(*) FILTER (WHERE NOT (time_nano IS NOT NULL AND location_latitude IS NOT NULL
      AND location_longitude IS NOT NULL AND location_name IS NOT NULL AND name IS NOT NULL)) AS dropped_rows
    FROM typed GROUP BY 1"""
)
SENSOR_READING_TIME_SQL = (
    "WITH "
    + TYPED_SENSOR_SQL
    + f""" SELECT time_nano, {_READ_TS} AS reading_time, date_trunc('hour', {_READ_TS}) AS hour_timestamp,
    CAST({_READ_TS} AS DATE) AS date, CAST(hour({_READ_TS}) AS INTEGER) AS hour_of_day
    FROM typed WHERE time_nano IS NOT NULL"""
)
SENSOR_REJECTED_ROWS_SQL = (
    "WITH "
    + TYPED_SENSOR_SQL.replace("SELECT file_id,", "SELECT file_id, time_nano AS raw_time_nano, name AS raw_name,")
    + """ SELECT t.file_id, f.object_key, raw_time_nano, raw_name,
    CASE WHEN t.time_nano IS NULL THEN 'time_nano' WHEN location_latitude IS NULL THEN 'location_latitude'
      WHEN location_longitude IS NULL THEN 'location_longitude' WHEN location_name IS NULL THEN 'location_name'
      WHEN t.name IS NULL THEN 'name' END AS reason
    FROM typed t LEFT JOIN sensor_files f ON t.file_id = f.file_id
    WHERE t.time_nano IS NULL OR location_latitude IS NULL OR location_longitude IS NULL
      OR location_name IS NULL OR t.name IS NULL"""
)
GAS_SNAPSHOT_NORMALIZE_SQL = (
    "WITH "
    + GAS_SQL
    + """ SELECT latitude, longitude, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone, timestamp,
    CAST(timestamp AS DATE) AS date FROM gas_norm"""
)
GAS_SNAPSHOT_DISTINCT_SQL = (
    "WITH "
    + GAS_SQL
    + """ SELECT latitude, longitude, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone, timestamp,
    CAST(timestamp AS DATE) AS date, count(*) AS copies FROM gas_norm GROUP BY ALL"""
)
GAS_SILVER_SQL = "WITH " + GAS_SQL + " SELECT * FROM gas_silver"
SILVER_SENSOR_ROWS_SQL = (
    "WITH "
    + SILVER_SENSOR_SQL
    + """ SELECT time_nano, location_latitude, location_longitude, location_name, name,
    pms7003Measurement_pm10Atmo, pms7003Measurement_pm25Atmo, pms7003Measurement_pm100Atmo, reading_time, date
    FROM silver"""
)
SENSOR_LATE_FILES_SQL = (
    "WITH "
    + SILVER_SENSOR_SQL
    + """, per_file AS (SELECT file_id, max(reading_time) AS last_reading, count(DISTINCT date) AS dates
      FROM silver GROUP BY 1)
    SELECT f.file_id, f.object_key, f.arrived_at, p.last_reading,
      (epoch_us(f.arrived_at) - epoch_us(p.last_reading)) / 3600000000.0 AS lag_hours, p.dates
    FROM sensor_files f JOIN per_file p USING (file_id)
    WHERE epoch_us(f.arrived_at) - epoch_us(p.last_reading) > 24 * 3600000000"""
)
GAS_HOUR_CONFLICTS_SQL = (
    "WITH "
    + GAS_SQL
    + """ SELECT date_trunc('hour', timestamp) AS hour_timestamp, count(*) AS readings,
    count(DISTINCT (carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone)) AS variants,
    min(carbon_monoxide) AS co_min, max(carbon_monoxide) AS co_max
    FROM gas_silver WHERE timestamp IS NOT NULL GROUP BY 1
    HAVING count(DISTINCT (carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone)) > 1"""
)
SENSOR_DUPLICATE_READINGS_SQL = (
    "WITH "
    + SILVER_SENSOR_SQL
    + """, rows_ AS (SELECT time_nano, location_latitude, location_longitude, location_name, name,
      pms7003Measurement_pm10Atmo, pms7003Measurement_pm25Atmo, pms7003Measurement_pm100Atmo, reading_time, date,
      count(*) AS n FROM silver GROUP BY ALL)
    SELECT name, date, sum(n) AS rows, sum(n) - count(*) AS duplicate_rows FROM rows_ GROUP BY 1, 2
    HAVING sum(n) - count(*) > 0"""
)
DEVICE_READING_COVERAGE_SQL = (
    "WITH "
    + SILVER_SENSOR_SQL
    + """ SELECT name, date, count(*) AS readings, count(DISTINCT date_trunc('hour', reading_time)) AS hours,
    count(*) FILTER (WHERE pms7003Measurement_pm25Atmo IS NULL) AS pm25_missing,
    count(DISTINCT location_name) AS locations FROM silver GROUP BY 1, 2"""
)
REFRESH_DATES_FROM_ARRIVALS_SQL = (
    "WITH "
    + SILVER_SENSOR_SQL
    + ","
    + GAS_SQL
    + """, s AS (SELECT s.date, count(*) AS n FROM silver s JOIN sensor_files f USING (file_id)
      WHERE f.arrived_at > TIMESTAMPTZ '2025-03-25 00:00:00+00' AND s.date IS NOT NULL GROUP BY 1),
    g AS (SELECT CAST(try_strptime(time, '%Y-%m-%dT%H:%M') AS DATE) AS date, count(*) AS n
      FROM gas_snapshots
      WHERE CAST(ingested_at AS TIMESTAMPTZ) > TIMESTAMPTZ '2025-03-25 00:00:00+00'
        AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
        AND try_strptime(time, '%Y-%m-%dT%H:%M') IS NOT NULL
      GROUP BY 1)
    SELECT coalesce(s.date, g.date) AS date, coalesce(s.n, 0) AS sensor_rows, coalesce(g.n, 0) AS gas_rows
    FROM s FULL JOIN g ON s.date = g.date"""
)
SENSOR_HEADER_PROFILE_SQL = """
WITH per_file AS (
  SELECT f.file_id, f.header, (SELECT count(*) FROM sensor_readings r WHERE r.file_id = f.file_id) AS n
  FROM sensor_files f
),
h AS (SELECT header, count(*) AS files, sum(n) AS lines FROM per_file GROUP BY header),
bronze AS (SELECT ['time_nano', 'location_latitude', 'location_longitude', 'location_name', 'name',
  'pms7003Measurement_pm10Atmo', 'pms7003Measurement_pm25Atmo', 'pms7003Measurement_pm100Atmo',
  'bmp280Measurement_temperature', 'bmp280Measurement_pressure', 'dht11Measurement_humidity'] AS b)
SELECT header, files, lines,
  list_filter(b, lambda x: NOT list_contains(coalesce(string_split(header, ','), []), x)) AS missing,
  list_filter(coalesce(string_split(header, ','), []), lambda x: NOT list_contains(b, x)) AS extra
FROM h, bronze"""

OBJECT_KEY_REBASE_SQL = """
SELECT object_key, 'bronze/sensor/' || CASE WHEN starts_with(object_key, 'uploads/sensors/')
  THEN substr(object_key, 17) ELSE object_key END AS dest_key
FROM source_objects"""
_DAYS = """days AS (SELECT CAST(d AS DATE) AS day, strftime(d, '%d-%m-%Y') AS folder
  FROM range(TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-31', INTERVAL 1 DAY) t(d))"""
DAY_OBJECT_SELECT_SQL = (
    "WITH "
    + _DAYS
    + """ SELECT day, object_key FROM source_objects JOIN days
    ON starts_with(object_key, 'uploads/sensors/' || folder || '/') WHERE NOT ends_with(object_key, '/')"""
)
MISSING_OBJECTS_SQL = (
    "WITH r AS ("
    + OBJECT_KEY_REBASE_SQL
    + """) SELECT r.object_key, r.dest_key, s.size_bytes FROM r JOIN source_objects s USING (object_key)
    WHERE NOT ends_with(r.object_key, '/') AND r.dest_key NOT IN (SELECT object_key FROM landed_objects)"""
)
SENSOR_OBJECT_SYNC_SQL = (
    "WITH "
    + _DAYS
    + """, c AS (SELECT day, object_key, 'bronze/sensor/' || substr(object_key, 17) AS dest_key, size_bytes
      FROM source_objects JOIN days ON starts_with(object_key, 'uploads/sensors/' || folder || '/')
      WHERE NOT ends_with(object_key, '/'))
    SELECT day, object_key, dest_key,
      CASE WHEN dest_key IN (SELECT object_key FROM landed_objects) THEN 'exists' ELSE 'copied' END AS status,
      size_bytes FROM c"""
)
_WS = r"[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(col: str) -> str:
    return f"regexp_replace(coalesce({col}, ''), '^{_WS}+|{_WS}+$', '', 'g')"


SQL_REQUEST_PREPARE_SQL = f"""
WITH s AS (SELECT request_id, {_strip('database')} AS db, {_strip('table_name')} AS tb, {_strip('query')} AS q
  FROM sql_requests),
e AS (SELECT *, CASE WHEN db = '' THEN 'database is required' WHEN tb = '' THEN 'table is required'
  WHEN q = '' THEN 'query is required' END AS error FROM s)
SELECT request_id, error IS NULL AS valid, error, db AS database, tb AS table_name,
  CASE WHEN error IS NULL THEN replace(q, '{{table}}', tb) END AS prepared_query
FROM e"""
_FLAT = """flat AS (
  SELECT response_id, requested_at AS ingested_at,
    CAST(json_extract(body, '$.latitude') AS DOUBLE) AS latitude,
    CAST(json_extract(body, '$.longitude') AS DOUBLE) AS longitude,
    json_extract_string(body, '$.current.time') AS time,
    CAST(json_extract(body, '$.current.carbon_monoxide') AS DOUBLE) AS carbon_monoxide,
    CAST(json_extract(body, '$.current.nitrogen_dioxide') AS DOUBLE) AS nitrogen_dioxide,
    CAST(json_extract(body, '$.current.sulphur_dioxide') AS DOUBLE) AS sulphur_dioxide,
    CAST(json_extract(body, '$.current.ozone') AS DOUBLE) AS ozone
  FROM gas_responses
  WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
)"""
GAS_RESPONSE_FLATTEN_SQL = "WITH " + _FLAT + " SELECT * FROM flat"
GAS_RESPONSE_LANDING_SQL = (
    "WITH "
    + _FLAT
    + """ SELECT response_id,
    'bronze/open_meteo/' || strftime(ingested_at, '%d-%m-%Y') || '/weather_' || strftime(ingested_at, '%H-%M')
      || '.json' AS object_key,
    CAST(ingested_at AS DATE) AS ingest_day, ingested_at, latitude, longitude, time, carbon_monoxide,
    nitrogen_dioxide, sulphur_dioxide, ozone FROM flat"""
)
GAS_RESPONSE_OUTCOMES_SQL = (
    "WITH "
    + _FLAT
    + """ SELECT CAST(g.requested_at AS DATE) AS date, g.status_code,
    CASE WHEN f.response_id IS NULL THEN 'rejected' WHEN f.time IS NULL THEN 'no_current' ELSE 'stored' END
      AS outcome, count(*) AS responses
    FROM gas_responses g LEFT JOIN flat f USING (response_id) GROUP BY ALL"""
)
GOLD_AQI_REFRESH_SQL = (
    "WITH d AS ("
    + REFRESH_DATES_FROM_ARRIVALS_SQL
    + "), "
    + GOLD_SQL.lstrip()
    + " SELECT * FROM gold WHERE date IN (SELECT date FROM d)"
)
GOLD_AQI_STREAM_SQL = (
    "WITH "
    + GOLD_SQL
    + """ SELECT location_name, name, hour_timestamp, avg_pm2_5, avg_pm10_0, final_aqi, aqi_health_category,
    dominant_pollutant, date FROM gold"""
)
SENSOR_CLOCK_DRIFT_SQL = (
    "WITH "
    + SILVER_SENSOR_SQL
    + r""", fh AS (
  SELECT file_id, try_strptime(regexp_extract(object_key, '(\d{2}-\d{2}-\d{4})/[^/]+/(\d{2})-(\d{2})_[^/]*$', 1)
      || ' ' || regexp_extract(object_key, '(\d{2}-\d{2}-\d{4})/[^/]+/(\d{2})-(\d{2})_[^/]*$', 2), '%d-%m-%Y %H') AS file_hour
  FROM sensor_files),
g AS (SELECT s.name, f.file_hour, (epoch_us(f.file_hour) - epoch_us(s.reading_time)) / 3600000000.0 AS gap
  FROM silver s JOIN fh f USING (file_id))
SELECT name, CAST(file_hour AS DATE) AS date, count(*) AS readings, count(*) FILTER (WHERE gap > 1) AS slow_readings,
  max(gap) FILTER (WHERE gap > 1) AS max_slow_hours, count(*) FILTER (WHERE gap < -2) AS fast_readings,
  max(-gap - 1) FILTER (WHERE gap < -2) AS max_fast_hours
FROM g GROUP BY 1, 2"""
)
SITE_HOUR_OF_DAY_PROFILE_SQL = (
    "WITH "
    + GOLD_SQL
    + f""" SELECT location_name, CAST(hour(hour_timestamp) AS INTEGER) AS hour_of_day, count(*) AS device_hours,
    {_mean2('final_aqi')} AS avg_final_aqi, max(final_aqi) AS max_final_aqi FROM gold GROUP BY 1, 2"""
)
GAS_STATION_AGREEMENT_SQL = r"""
WITH g AS (
  SELECT nullif(regexp_extract(object_key, '([^/]+)/\d{2}-\d{2}-\d{4}/weather_[^/]*$', 1), '') AS station,
    latitude, longitude, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone,
    CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
      THEN try_strptime(time, '%Y-%m-%dT%H:%M') END AS timestamp
  FROM gas_snapshots
)
SELECT date_trunc('hour', timestamp) AS hour_timestamp, count(*) AS readings, count(DISTINCT station) AS stations,
  count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN (latitude, longitude) END) AS cells,
  max(carbon_monoxide) - min(carbon_monoxide) AS carbon_monoxide_spread,
  max(nitrogen_dioxide) - min(nitrogen_dioxide) AS nitrogen_dioxide_spread,
  max(sulphur_dioxide) - min(sulphur_dioxide) AS sulphur_dioxide_spread,
  max(ozone) - min(ozone) AS ozone_spread
FROM g WHERE timestamp IS NOT NULL GROUP BY 1"""
GOLD_COVERAGE_GAPS_SQL = (
    "WITH "
    + GOLD_SQL
    + """, h AS (SELECT DISTINCT location_name, hour_timestamp AS t FROM gold),
    n AS (SELECT location_name, t, (SELECT min(t) FROM h b WHERE b.location_name = a.location_name AND b.t > a.t) AS u
      FROM h a)
    SELECT location_name, t + INTERVAL 1 HOUR AS first_missing_hour, u - INTERVAL 1 HOUR AS last_missing_hour,
      (epoch_us(u) - epoch_us(t)) // 3600000000 - 1 AS hours_missing
    FROM n WHERE u > t + INTERVAL 1 HOUR"""
)
PM_RATIO_ANOMALIES_SQL = (
    "WITH "
    + SILVER_SENSOR_SQL
    + """ SELECT name, date, count(*) AS readings,
    count(*) FILTER (WHERE pms7003Measurement_pm25Atmo > pms7003Measurement_pm100Atmo) AS pm25_above_pm10,
    count(*) FILTER (WHERE pms7003Measurement_pm10Atmo > pms7003Measurement_pm25Atmo) AS pm1_above_pm25
    FROM silver GROUP BY 1, 2
    HAVING count(*) FILTER (WHERE pms7003Measurement_pm25Atmo > pms7003Measurement_pm100Atmo) > 0
      OR count(*) FILTER (WHERE pms7003Measurement_pm10Atmo > pms7003Measurement_pm25Atmo) > 0"""
)
DEVICE_LOCATION_MOVES_SQL = (
    "WITH "
    + SILVER_SENSOR_SQL
    + """, d AS (SELECT name, date, count(*) AS readings, count(*) - count(fix) AS no_fix_readings,
      count(DISTINCT location_name) AS sites,
      min(location_latitude * fix) AS lat_min, max(location_latitude * fix) AS lat_max,
      min(location_longitude * fix) AS lon_min, max(location_longitude * fix) AS lon_max
      FROM (SELECT *, CASE WHEN location_latitude * location_longitude <> 0 THEN 1 END AS fix FROM silver) GROUP BY 1, 2),
    s AS (SELECT *, round(sqrt(power((lon_max - lon_min) * 111.32 * cos(radians((lat_max + lat_min) / 2.0)), 2)
      + power((lat_max - lat_min) * 111.32, 2)), 3) AS spread_km FROM d)
    SELECT * FROM s WHERE spread_km > 1.0"""
)
MEASURED_SQL = """, measured AS (SELECT location_name, date, hour_timestamp, pollutant, value, gas FROM gold,
  LATERAL (VALUES ('PM2.5', avg_pm2_5, pm25_index, 0), ('PM10', avg_pm10_0, pm10_index, 0),
    ('NO2', nitrogen_dioxide, no2_index, 1), ('O3', ozone, ozone_index, 1), ('SO2', sulphur_dioxide, so2_index, 1),
    ('CO', carbon_monoxide, co_index, 1)) m(pollutant, measurement, value, gas) WHERE measurement IS NOT NULL)"""
SITE_DAILY_EXCEEDANCE_HOURS_SQL = (
    "WITH "
    + GOLD_SQL
    + MEASURED_SQL
    + """, m AS (SELECT location_name, hour_timestamp, max(value) AS worst, max(gas) AS gas FROM measured GROUP BY 1, 2),
    h AS (SELECT DISTINCT location_name, date, hour_timestamp FROM gold)
    SELECT location_name, date, count(*) AS hours, count(*) FILTER (WHERE coalesce(gas, 0) = 0) AS hours_without_gas,
      count(*) FILTER (WHERE worst > 50) AS hours_above_50, count(*) FILTER (WHERE worst > 100) AS hours_above_100,
      count(*) FILTER (WHERE worst > 150) AS hours_above_150
    FROM h LEFT JOIN m USING (location_name, hour_timestamp) GROUP BY 1, 2"""
)
SITE_POLLUTANT_TREND_SQL = (
    "WITH "
    + GOLD_SQL
    + MEASURED_SQL
    + f""", d AS (SELECT location_name, pollutant, date, {_mean2('value')} AS mean_index, count(*) AS device_hours
      FROM measured GROUP BY 1, 2, 3)
    SELECT d.location_name, d.pollutant, d.date, d.mean_index, p.mean_index AS previous_mean_index,
      round(d.mean_index - p.mean_index, 2) AS change, d.device_hours
    FROM d LEFT JOIN d p ON p.location_name = d.location_name AND p.pollutant = d.pollutant AND p.date = d.date - 1"""
)
