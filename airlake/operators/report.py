"""The daily report: summary rows as text, warnings, the report payload and a
templated four-section report per site.

The summary holds one row per site, so everything here is bounded by the
number of sites, not by the number of readings. Per-site work (rendering a
report, one payload per site) stays parallel across sites; only the combined
payload gathers all sites into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.functions.aqi import health_category, warning_band
from airlake.schemas import SUMMARY_COLUMNS

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
FULL_DATE_TEXT = "EEEE, d MMMM yyyy, HH:mm 'UTC'"
MEASURES = [
    "avg_final_aqi",
    "avg_pm25_index",
    "avg_pm10_index",
    "avg_no2_index",
    "avg_so2_index",
    "avg_ozone_index",
    "avg_co_index",
]
# Display name of each summary measure in report text.
MEASURE_NAMES = {
    "avg_final_aqi": "overall AQI",
    "avg_pm25_index": "PM2.5 index",
    "avg_pm10_index": "PM10 index",
    "avg_no2_index": "NO2 index",
    "avg_so2_index": "SO2 index",
    "avg_ozone_index": "O3 index",
    "avg_co_index": "CO index",
}
# Health advice for each category of the site's average AQI (our own wording).
HEALTH_TIPS = {
    "Good": "Air quality is good. Outdoor activity is fine for everyone.",
    "Moderate": "Air quality is acceptable. Unusually sensitive people should consider shorter or lighter outdoor exertion.",
    "Unhealthy for Sensitive Groups": "People with heart or lung disease, older adults and children should reduce prolonged or heavy outdoor exertion.",
    "Unhealthy": "Everyone should reduce prolonged or heavy outdoor exertion; sensitive groups should avoid it and keep windows closed.",
}

# What each pollutant does and how to avoid it (our own wording).
POLLUTANT_TIPS = {
    "PM2.5": "Fine particles can cause coughing, tight chest and irritated eyes. Close windows, run an air filter and stay away from smoke and busy roads.",
    "PM10": "Coarse dust can irritate nose and throat and worsen asthma. Avoid dusty roads and building sites, and wet-wipe instead of sweeping.",
    "NO2": "Nitrogen dioxide can inflame the airways. Avoid heavy traffic and unvented gas stoves, and keep asthma medicine at hand.",
    "O3": "Ozone can cause sore throat and shortness of breath. It peaks on sunny afternoons, so exercise in the morning.",
    "SO2": "Sulphur dioxide can narrow the airways within minutes. Stay away from industrial plumes and coal or oil smoke.",
    "CO": "Carbon monoxide can cause headache, dizziness and nausea. Avoid running engines and unvented heaters, and seek fresh air if symptoms start.",
}


def as_text(c: Column, dtype: str) -> Column:
    """One summary value as report text: shortest double form with at least one
    decimal, ``yyyy-MM-dd HH:mm:ss`` timestamps, text unchanged, null as ``""``."""
    if dtype == "double":
        text = c.cast("string")
    elif dtype == "timestamp":
        text = F.date_format(c, TIMESTAMP_TEXT)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def summary_as_text(summary: DataFrame) -> DataFrame:
    """The summary with every one of its columns as text."""
    types = dict(summary.dtypes)
    return summary.select(*[as_text(F.col(c), types[c]).alias(c) for c in summary.columns])


def _object(summary: DataFrame) -> Column:
    types = dict(summary.dtypes)
    return F.struct(*[as_text(F.col(c), types[c]).alias(c) for c in SUMMARY_COLUMNS])


def report_payload(summary: DataFrame) -> DataFrame:
    """One row: the JSON array of all summary rows as string-valued objects,
    sorted by site name in code-point order, and the number of objects."""
    entries = summary.select(F.struct(F.col("location_name").alias("k"), _object(summary).alias("o")).alias("e"))
    return entries.agg(F.array_sort(F.collect_list("e")).alias("entries")).select(
        F.to_json(F.transform("entries", lambda e: e["o"])).alias("payload"),
        F.size("entries").cast("int").alias("locations"),
    )


def report_payload_by_location(summary: DataFrame) -> DataFrame:
    """One payload per site: a JSON array with that site's object only."""
    return summary.select("location_name", F.to_json(F.array(_object(summary))).alias("payload"))


def report_warnings(summary: DataFrame, threshold: float = 50) -> DataFrame:
    """Each site and measure whose average is strictly above ``threshold``, with its band."""
    long = summary.unpivot("location_name", MEASURES, "measure", "value")
    return long.where(F.col("value") > F.lit(float(threshold))).select(
        "location_name", "measure", "value", warning_band("value").alias("band")
    )


def _lookup(c: Column, texts: dict[str, str]) -> Column:
    """The text for the value of ``c``; null for any other value."""
    return F.coalesce(*[F.when(c == F.lit(key), F.lit(text)) for key, text in texts.items()])


def _num(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("n/a"))


def render_report(summary: DataFrame, threshold: float = 50) -> DataFrame:
    """One templated report per site: time period, warnings (or an all-clear),
    summary and health tips. Headings are followed by two newlines and sections
    by three; only numbers present in the summary appear in the text. Above the
    threshold, the tips include those for the site's dominant pollutant."""
    lines = [
        F.when(
            F.col(m) > F.lit(float(threshold)),
            F.format_string(f"- {MEASURE_NAMES[m]}: average %s, %s.", F.col(m).cast("string"), warning_band(m)),
        )
        for m in MEASURES
    ]
    warning_text = F.coalesce(
        F.nullif(F.concat_ws("\n", *lines), F.lit("")),
        F.lit(f"No average exceeded the warning threshold of {threshold:g}. All clear."),
    )
    category = health_category("avg_final_aqi")
    period = F.format_string(
        "From %s to %s.",
        F.date_format("start_date", FULL_DATE_TEXT),
        F.date_format("end_date", FULL_DATE_TEXT),
    )
    summary_text = F.format_string(
        "%s: average AQI %s (%s), dominant pollutant %s. Average sub-indices: PM2.5 %s, PM10 %s, NO2 %s, SO2 %s, O3 %s, CO %s.",
        F.col("location_name"),
        _num("avg_final_aqi"),
        F.coalesce(category, F.lit("n/a")),
        F.coalesce(F.col("dominant_pollutant"), F.lit("n/a")),
        _num("avg_pm25_index"),
        _num("avg_pm10_index"),
        _num("avg_no2_index"),
        _num("avg_so2_index"),
        _num("avg_ozone_index"),
        _num("avg_co_index"),
    )
    tips = F.concat_ws(
        " ",
        F.coalesce(_lookup(category, HEALTH_TIPS), F.lit("No readings in this period.")),
        F.when(F.col("avg_final_aqi") > F.lit(float(threshold)), _lookup(F.col("dominant_pollutant"), POLLUTANT_TIPS)),
    )
    text = F.concat(
        F.lit("Time period\n\n"), period, F.lit("\n\n\n"),
        F.lit("Warnings\n\n"), warning_text, F.lit("\n\n\n"),
        F.lit("Summary\n\n"), summary_text, F.lit("\n\n\n"),
        F.lit("Health tips\n\n"), tips,
    )
    return summary.select("location_name", text.alias("text"))


NO_SITES_TEXT = "No site reported readings in this period."
