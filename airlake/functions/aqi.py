"""The project's Air Quality Index: unit conversion, six sub-indices, final AQI,
health category and dominant pollutant.

Each sub-index is piecewise linear. For a concentration ``x`` the first band
with ``x <= c_hi`` gives ``round(((i_hi - i_lo) / (c_hi - c_lo)) * (x - c_lo) + i_lo)``
computed in doubles in that order and rounded half away from zero. Above the
last band the index is a flat cap. Values between two bands fall into the upper
band, so a scale may dip there, and negative input gives a negative index.

With ``missing="cap"`` (the default) a null concentration fails every band test
and scores the cap, as an hour without a gas reading is scored at its worst.
With ``missing="null"`` it scores null instead.

The scale is this project's own; CO in mg/m3 is read as ppm and every value
is a one-hour figure, so it is not a regulatory AQI.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scale:
    """A sub-index scale: bands of ``(c_lo, c_hi, i_lo, i_hi)`` and the cap above them."""

    bands: tuple[tuple[float, float, float, float], ...]
    cap: float


# Breakpoint tables, concentration band c_lo..c_hi -> index band i_lo..i_hi.
# PM2.5 and PM10 in ug/m3, NO2, O3 and SO2 in ppb, CO in mg/m3.
PM25_SCALE = Scale(((0.0, 12.0, 0, 50), (12.1, 35.4, 51, 100), (35.5, 55.4, 101, 150)), 200)
PM10_SCALE = Scale(((0, 54, 0, 50), (55, 154, 51, 100), (155, 254, 101, 150)), 200)
NO2_SCALE = Scale(((0, 53, 0, 50), (54, 100, 51, 100)), 150)
OZONE_SCALE = Scale(
    ((0, 54, 0, 50), (55, 70, 51, 100), (71, 85, 101, 150), (86, 105, 151, 200)), 201
)
CO_SCALE = Scale(((0.0, 4.4, 0, 50), (4.5, 9.4, 51, 100)), 150)
SO2_SCALE = Scale(((0, 35, 0, 50), (36, 75, 51, 100), (76, 185, 101, 150)), 200)

# Conversion factors from ug/m3: CO is divided by 1000 to mg/m3; the others are
# multiplied to reach ppb.
CO_DIVISOR = 1000.0
OZONE_TO_PPB = 0.5094
NO2_TO_PPB = 0.5314
SO2_TO_PPB = 0.3816

# Dominant-pollutant labels in tie-break priority order, with their index columns.
POLLUTANT_PRIORITY = [
    ("PM2.5", "pm25_index"),
    ("PM10", "pm10_index"),
    ("NO2", "no2_index"),
    ("O3", "ozone_index"),
    ("SO2", "so2_index"),
    ("CO", "co_index"),
]
POLLUTANT_LABELS = [p for p, _ in POLLUTANT_PRIORITY]

# Health categories by upper bound of the final AQI; anything above is "Unhealthy".
CATEGORY_BOUNDS = [
    (50, "Good"),
    (100, "Moderate"),
    (150, "Unhealthy for Sensitive Groups"),
]
TOP_CATEGORY = "Unhealthy"

MISSING_MODES = ("cap", "null")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sub_index(x: Column | str, scale: Scale, missing: str = "cap") -> Column:
    """Score concentration ``x`` on ``scale`` (see the module docstring)."""
    if missing not in MISSING_MODES:
        raise ValueError(f"missing must be one of {MISSING_MODES}, got {missing!r}")
    x = _col(x)
    expr = None
    for c_lo, c_hi, i_lo, i_hi in scale.bands:
        slope = (float(i_hi) - float(i_lo)) / (float(c_hi) - float(c_lo))
        value = F.round(F.lit(slope) * (x - F.lit(float(c_lo))) + F.lit(float(i_lo)), 0)
        cond = x <= F.lit(float(c_hi))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    expr = expr.otherwise(F.lit(float(scale.cap)))
    if missing == "null":
        expr = F.when(x.isNotNull(), expr)
    return expr


def co_mg(c: Column | str = "carbon_monoxide") -> Column:
    return _col(c) / F.lit(CO_DIVISOR)


def ozone_ppb(c: Column | str = "ozone") -> Column:
    return _col(c) * F.lit(OZONE_TO_PPB)


def no2_ppb(c: Column | str = "nitrogen_dioxide") -> Column:
    return _col(c) * F.lit(NO2_TO_PPB)


def so2_ppb(c: Column | str = "sulphur_dioxide") -> Column:
    return _col(c) * F.lit(SO2_TO_PPB)


def convert_units() -> dict[str, Column]:
    """Gas concentrations in the units the scales use, from ug/m3 columns."""
    return {
        "co_mg": co_mg(),
        "ozone_ppb": ozone_ppb(),
        "no2_ppb": no2_ppb(),
        "so2_ppb": so2_ppb(),
    }


def pm25_index(c: Column | str = "avg_pm2_5", missing: str = "cap") -> Column:
    return sub_index(c, PM25_SCALE, missing)


def pm10_index(c: Column | str = "avg_pm10_0", missing: str = "cap") -> Column:
    return sub_index(c, PM10_SCALE, missing)


def no2_index(c: Column | str = "nitrogen_dioxide", missing: str = "cap") -> Column:
    """NO2 sub-index from a concentration in ug/m3."""
    return sub_index(no2_ppb(c), NO2_SCALE, missing)


def ozone_index(c: Column | str = "ozone", missing: str = "cap") -> Column:
    """O3 sub-index from a concentration in ug/m3."""
    return sub_index(ozone_ppb(c), OZONE_SCALE, missing)


def co_index(c: Column | str = "carbon_monoxide", missing: str = "cap") -> Column:
    """CO sub-index from a concentration in ug/m3."""
    return sub_index(co_mg(c), CO_SCALE, missing)


def so2_index(c: Column | str = "sulphur_dioxide", missing: str = "cap") -> Column:
    """SO2 sub-index from a concentration in ug/m3."""
    return sub_index(so2_ppb(c), SO2_SCALE, missing)


def final_aqi(*indices: Column | str) -> Column:
    """Largest non-null sub-index."""
    cols = [_col(c) for c in (indices or [c for _, c in POLLUTANT_PRIORITY])]
    return F.greatest(*cols)


def health_category(aqi: Column | str = "final_aqi") -> Column:
    """Four-level label of an AQI value; null stays null."""
    aqi = _col(aqi)
    expr = None
    for bound, label in CATEGORY_BOUNDS:
        cond = aqi <= F.lit(float(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(aqi.isNotNull(), expr.otherwise(F.lit(TOP_CATEGORY)))


# Warning bands by upper bound; a warned value above the last bound is "Unhealthy".
WARNING_BANDS = [(100, "Moderate"), (150, "Unhealthy for Sensitive Groups")]


def warning_band(value: Column | str) -> Column:
    """Band of a value that exceeded the warning threshold; null stays null."""
    value = _col(value)
    expr = None
    for bound, label in WARNING_BANDS:
        cond = value <= F.lit(float(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(value.isNotNull(), expr.otherwise(F.lit(TOP_CATEGORY)))


def dominant_pollutant(aqi: Column | str = "final_aqi") -> Column:
    """First pollutant, in priority order, whose sub-index equals the AQI."""
    aqi = _col(aqi)
    expr = None
    for label, column in POLLUTANT_PRIORITY:
        cond = F.col(column) == aqi
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def pollutant_rank(c: Column | str = "dominant_pollutant") -> Column:
    """Tie-break rank of a pollutant label: 0 for PM2.5 up to 5 for CO."""
    c = _col(c)
    expr = None
    for i, label in enumerate(POLLUTANT_LABELS):
        cond = c == F.lit(label)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(POLLUTANT_LABELS)))


def score_indices(df, missing: str = "cap"):
    """Add the six sub-indices, final AQI, category and dominant pollutant.

    ``df`` carries ``avg_pm2_5``, ``avg_pm10_0`` and the four gases in ug/m3.
    """
    df = df.withColumns(
        {
            "pm25_index": pm25_index("avg_pm2_5", missing),
            "pm10_index": pm10_index("avg_pm10_0", missing),
            "no2_index": no2_index("nitrogen_dioxide", missing),
            "so2_index": so2_index("sulphur_dioxide", missing),
            "ozone_index": ozone_index("ozone", missing),
            "co_index": co_index("carbon_monoxide", missing),
        }
    )
    df = df.withColumn("final_aqi", final_aqi())
    return df.withColumns(
        {
            "aqi_health_category": health_category("final_aqi"),
            "dominant_pollutant": dominant_pollutant("final_aqi"),
        }
    )
