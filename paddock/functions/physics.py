"""Agro-meteorological formulas as column expressions.

Temperatures are in degrees C, pressures in kPa, wind in m/s, radiation in
MJ/m2.  Operand order follows the published formulas so floating-point
results are stable across engines.  Division uses ``try_divide`` so a
degenerate input gives NULL rather than an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of the daily forcing and evapotranspiration formulas.
SOIL_LAYER_MM = 100.0          # each probe depth stands for 100 mm of soil
LUX_PER_WM2 = 120.0            # illuminance to irradiance: W/m2 = lux / 120
FIRST_INTERVAL_S = 600.0       # interval charged to a probe's first reading
LUX_TO_RS = 0.0079             # lux to W/m2 factor of the ET0 radiation term
DEFAULT_EXPOSURE_S = 8.0       # exposure seconds of the ET0 radiation term
NET_RADIATION_FACTOR = 0.77    # Rn = 0.77 * Rs (albedo 0.23)
PSYCHROMETRIC_GAMMA = 0.066    # kPa per degree C


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def soil_water_mm(vwc_pct: Column | str, depth_mm: float = SOIL_LAYER_MM) -> Column:
    """Water depth in mm held by a layer: ``vwc_pct * depth_mm / 100``."""
    return _col(vwc_pct) * F.lit(depth_mm) / F.lit(100.0)


def saturation_vapour_pressure(t: Column | str) -> Column:
    """Tetens: ``es = 0.6108 * exp(17.27 * T / (T + 237.3))`` in kPa."""
    t = _col(t)
    return F.lit(0.6108) * F.exp(F.try_divide(F.lit(17.27) * t, t + F.lit(237.3)))


def vapour_curve_slope(es: Column | str, t: Column | str) -> Column:
    """``Delta = 4098 * es / (T + 237.3)^2`` in kPa per degree C."""
    return F.try_divide(F.lit(4098.0) * _col(es), F.pow(_col(t) + F.lit(237.3), F.lit(2.0)))


def runoff(precipitation: Column | str, gain: Column | str) -> Column:
    """Daily runoff in mm: on a rainy day with a known gain, ``max(0, P - max(gain, 0))``.

    NULL on dry days and when the soil-moisture gain is unknown.  The guard
    matters: ``greatest`` skips NULL, so without it a day with no gain would
    report all of its rain as runoff.
    """
    p, g = _col(precipitation), _col(gain)
    return F.when(
        (p > F.lit(0.0)) & g.isNotNull(),
        F.greatest(F.lit(0.0), p - F.greatest(g, F.lit(0.0))),
    )


def solar_radiation_rs(lux: Column | str, exposure_seconds: float = DEFAULT_EXPOSURE_S) -> Column:
    """``Rs = lux * 0.0079 * exposure_seconds / 1e6`` in MJ/m2.

    With the default of 8 s the radiation term all but vanishes from ET0;
    ``exposure_seconds=86400`` integrates a whole day of exposure instead.
    """
    return _col(lux) * F.lit(LUX_TO_RS) * F.lit(float(exposure_seconds)) / F.lit(1e6)


def penman_monteith_et0(
    delta: Column | str, rn: Column | str, gamma: Column | str,
    t: Column | str, u2: Column | str, es: Column | str, ea: Column | str,
) -> Column:
    """FAO-56 Penman-Monteith reference ET0 in mm/day, no soil-heat term.

    ``(0.408 * Delta * Rn + g * (900 / (T + 273)) * u2 * (es - ea)) / (Delta + g * (1 + 0.34 * u2))``
    """
    delta, rn, gamma = _col(delta), _col(rn), _col(gamma)
    t, u2, es, ea = _col(t), _col(u2), _col(es), _col(ea)
    numerator = (
        F.lit(0.408) * delta * rn
        + gamma * F.try_divide(F.lit(900.0), t + F.lit(273.0)) * u2 * (es - ea)
    )
    return F.try_divide(numerator, delta + gamma * (F.lit(1.0) + F.lit(0.34) * u2))
