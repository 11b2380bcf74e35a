"""Health formulas, status rules and rule ladders as column expressions.

All thresholds are the maintenance team's rules; comparisons are strict unless noted.
Inputs are doubles (decimals are cast right after the scan).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcare.registry import BY_NAME, DEFAULT_HEALTH, DEFAULT_RATE


def _c(x: Column | str | float) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def pos(x: Column) -> Column:
    """max(0, x) for a non-null x."""
    return F.greatest(F.lit(0.0), x)


def clip(x: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


# --- health score formulas (the models' target) -------------------------------------------

def battery_health(voltage="voltage", temperature="temperature", resistance="internal_resistance", soc="soc") -> Column:
    """100 - 10(12-V)+ - 2(T-40)+ - 200(R-0.08)+ - 0.5(30-soc)+, clipped to 0..100."""
    v, t, r, s = _c(voltage), _c(temperature), _c(resistance), _c(soc)
    raw = (
        F.lit(100.0) - 10 * pos(12 - v) - 2 * pos(t - 40) - 200 * pos(r - 0.08) - 0.5 * pos(30 - s)
    )
    return clip(raw, 0.0, 100.0)


def generator_health(oil="oil_pressure", coolant="coolant_temp", vibration="vibration") -> Column:
    """100 - 2(40-oil)+ - 3(coolant-90)+ - 5(vibration-7)+, clipped to 0..100."""
    o, c, v = _c(oil), _c(coolant), _c(vibration)
    return clip(F.lit(100.0) - 2 * pos(40 - o) - 3 * pos(c - 90) - 5 * pos(v - 7), 0.0, 100.0)


def solar_health(ratio="performance_ratio", efficiency="efficiency") -> Column:
    """performance_ratio * 100 (not clipped); without a ratio, efficiency * 500 clipped to 0..100."""
    r, e = _c(ratio), _c(efficiency)
    return F.when(r.isNotNull(), r * 100.0).otherwise(clip(e * 500.0, 0.0, 100.0))


def health_formula(type_name: str, cols: dict | None = None) -> Column:
    """Health score expression over the columns of the type's sensor table (or the given columns)."""
    c = cols or {}
    if type_name == "battery":
        return battery_health(
            c.get("voltage", "voltage"), c.get("temperature", "temperature"),
            c.get("internal_resistance", "internal_resistance"), c.get("soc", "soc"),
        )
    if type_name == "generator":
        return generator_health(
            c.get("oil_pressure", "oil_pressure"), c.get("coolant_temp", "coolant_temp"), c.get("vibration", "vibration")
        )
    if type_name == "solar_panel":
        return solar_health(c.get("performance_ratio", "performance_ratio"), c.get("efficiency", "efficiency"))
    return F.lit(DEFAULT_HEALTH)


# --- remaining useful life ----------------------------------------------------------------

def rate_of(type_col: Column | str) -> Column:
    """Degradation rate (health points per day) of a canonical type column."""
    t = _c(type_col)
    expr = None
    for name, eq in BY_NAME.items():
        expr = F.when(t == name, F.lit(eq.rate)) if expr is None else expr.when(t == name, F.lit(eq.rate))
    return expr.otherwise(F.lit(DEFAULT_RATE))


def remaining_life(health: Column | str, rate: Column | float, threshold: float = 70.0) -> Column:
    """Days until health reaches the threshold at the type's rate; 0 at or below it."""
    h = _c(health)
    return F.when(h > threshold, (h - threshold) / _c(rate)).otherwise(F.lit(0.0))


# --- reading status labels ----------------------------------------------------------------

#: Per type the limits of a normal reading: (measurement, side that is bad, limit, status), worst status first.
STATUS_LIMITS = {
    "battery": (("soc", "below", 25.0, "critical"), ("temperature", "above", 40.0, "warning"),
                ("internal_resistance", "above", 0.08, "degraded")),
    "generator": (("oil_pressure", "below", 35.0, "critical"), ("coolant_temp", "above", 90.0, "warning"),
                  ("vibration", "above", 8.0, "degraded")),
    "solar_panel": (("performance_ratio", "below", 0.7, "poor"),),
}


def outside(value: Column | str, side: str, limit: float) -> Column:
    """Whether a value is on the bad side of its limit."""
    return _c(value) < limit if side == "below" else _c(value) > limit


def _status_by_limits(type_name: str) -> Column:
    return F.coalesce(*[F.when(outside(m, side, limit), status) for m, side, limit, status in STATUS_LIMITS[type_name]],
                      F.lit("normal"))


def battery_status() -> Column:
    return _status_by_limits("battery")


def generator_status() -> Column:
    return _status_by_limits("generator")


def solar_status() -> Column:
    r = F.col("performance_ratio")
    return F.when(r > 0.9, "excellent").when(r > 0.8, "good").when(r > 0.7, "fair").otherwise("poor")


def status_rule(type_name: str) -> Column:
    return {"battery": battery_status, "generator": generator_status, "solar_panel": solar_status}[type_name]()


# --- dashboard ladders --------------------------------------------------------------------

def health_band(health: Column | str) -> Column:
    h = _c(health)
    return F.when(h >= 80, "excellent").when(h >= 60, "good").otherwise("poor")


#: Maintenance priorities: (name, health below, rul below, days until the job), most urgent first.
PRIORITIES = (
    ("CRITICAL", 60.0, 7.0, 1),
    ("HIGH", 70.0, 14.0, 3),
    ("MEDIUM", 80.0, 30.0, 7),
)
LOWEST_PRIORITY = ("LOW", 30)


def priority(health: Column | str, rul: Column | str) -> Column:
    h, r = _c(health), _c(rul)
    expr = None
    for name, hb, rb, _ in PRIORITIES:
        cond = (h < hb) | (r < rb)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(LOWEST_PRIORITY[0])


def priority_rank(prio: Column | str) -> Column:
    p = _c(prio)
    expr = None
    for i, (name, *_rest) in enumerate(PRIORITIES):
        expr = F.when(p == name, F.lit(i)) if expr is None else expr.when(p == name, F.lit(i))
    return expr.otherwise(F.lit(len(PRIORITIES)))


def priority_days(prio: Column | str) -> Column:
    p = _c(prio)
    expr = None
    for name, _h, _r, days in PRIORITIES:
        expr = F.when(p == name, F.lit(days)) if expr is None else expr.when(p == name, F.lit(days))
    return expr.otherwise(F.lit(LOWEST_PRIORITY[1]))


# --- risk ---------------------------------------------------------------------------------

def risk_score(health: Column | str, rate: Column | str, rul: Column | str) -> Column:
    """0.4(100-h)+ + 0.3 min(100, 50|rate|) + 0.3 clip((365-rul)/3.65, 0, 100)."""
    h, d, r = _c(health), _c(rate), _c(rul)
    return (
        0.4 * pos(100 - h)
        + 0.3 * F.least(F.lit(100.0), 50 * F.abs(d))
        + 0.3 * F.greatest(F.lit(0.0), F.least(F.lit(100.0), (365 - r) / 3.65))
    )


def risk_level(risk: Column | str) -> Column:
    r = _c(risk)
    return (
        F.when(r >= 70, "critical").when(r >= 50, "high").when(r >= 30, "medium").when(r >= 15, "low")
        .otherwise("very_low")
    )


#: Savings credited per component by risk level; any other level saves the default.
SAVINGS_BY_RISK = {"critical": 4000, "high": 2500}
DEFAULT_SAVINGS = 300


def savings(level: Column | str) -> Column:
    lv = _c(level)
    expr = None
    for name, amount in SAVINGS_BY_RISK.items():
        expr = F.when(lv == name, F.lit(amount)) if expr is None else expr.when(lv == name, F.lit(amount))
    return expr.otherwise(F.lit(DEFAULT_SAVINGS)).cast("long")


def round_half_up(x: Column, digits: int) -> Column:
    """Round half away from zero (Spark's ``round``), as a double."""
    return F.round(x, digits).cast("double")
