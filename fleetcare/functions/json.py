"""JSON helpers for the logged feature values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Variant type names that hold a number.
NUMERIC_VARIANT = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def numeric_json_map(text: Column | str) -> Column:
    """A JSON object text as map<string, double> of its numeric entries; null if not a JSON object."""
    c = F.col(text) if isinstance(text, str) else text
    as_map = F.try_variant_get(F.try_parse_json(c), "$", "map<string,variant>")
    numeric = F.map_filter(as_map, lambda k, v: F.schema_of_variant(v).rlike(NUMERIC_VARIANT))
    return F.transform_values(numeric, lambda k, v: F.try_variant_get(v, "$", "double"))


def json_string_array(text: Column | str) -> Column:
    """The elements of a JSON array as strings; null for anything that is not exactly one JSON array.

    Parsers stop after the first value. What follows it would have to be valid inside both an
    array and an object to go unnoticed here, and nothing but white space is.
    """
    text = F.col(text) if isinstance(text, str) else text
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(alone, F.try_variant_get(member, "$.v", "array<string>"))
