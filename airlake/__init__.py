"""airlake: an air-quality lake on Spark.

Particle sensors upload CSV files and a gas feed stores JSON snapshots. The
package turns both into a bronze, silver and gold Parquet lake, scores an
hourly Air Quality Index per sensor and serves summaries, warnings, reports,
latest-value lookups and read-only ad-hoc SQL.

Layout:

* ``functions`` -- Column expressions: text parsing, UTC time keys, exact
  decimal rounding, the AQI breakpoint scales.
* ``operators`` -- DataFrame to DataFrame transforms for each layer.
* ``sources`` -- reading and writing the lake, object sync, the gas API
  answers and the ad-hoc SQL tool.
* ``streaming`` -- incremental ingest and continuously maintained tables.
* ``plans`` -- runnable jobs that read the raw tables from a folder and
  return a DataFrame.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
