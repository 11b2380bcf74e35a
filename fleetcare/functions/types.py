"""Canonical equipment type of free-text type names.

Alerts, work orders and health snapshots spell the type in many ways ('batteries',
' Battery Bank ', 'Diesel Gen', ...). Every type-keyed job maps them through
:func:`canonical_type` on read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Exact spellings (after lower-casing and trimming) and the canonical type they name.
EXACT_NAMES = {
    "solar_panels": "solar_panel",
    "solar_panel": "solar_panel",
    "batteries": "battery",
    "battery": "battery",
    "generators": "generator",
    "generator": "generator",
    "wind_turbines": "wind_turbine",
    "wind_turbine": "wind_turbine",
}

#: Fallback rules, tried in this order: a name containing the fragment gets the type.
CONTAINS_RULES = (("solar", "solar_panel"), ("batter", "battery"), ("gen", "generator"))


def canonical_type(col: Column | str) -> Column:
    """Canonical type of a free-text type column; null when nothing matches."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.lower(F.trim(c, F.lit(" \t")))
    expr = None
    for raw, canon in EXACT_NAMES.items():
        expr = F.when(t == F.lit(raw), F.lit(canon)) if expr is None else expr.when(t == F.lit(raw), F.lit(canon))
    for frag, canon in CONTAINS_RULES:
        expr = expr.when(t.contains(frag), F.lit(canon))
    return expr.otherwise(F.lit(None).cast("string"))
