"""Strictly typed access to JSON text through Spark's VARIANT type.

``schema_of_variant`` tells JSON ``true``, ``5``, ``5.0`` and ``"5"`` apart, which
casting alone does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def parse(text: Column) -> Column:
    """VARIANT of the text, NULL when it is not valid JSON."""
    return F.try_parse_json(text)


def kind(v: Column) -> Column:
    """JSON type name of a variant (OBJECT<...>, ARRAY<...>, STRING, BOOLEAN, BIGINT, VOID...)."""
    return F.schema_of_variant(v)


def field(v: Column, name: str) -> Column:
    """Sub-variant of an object field; NULL when absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_json_null(v: Column) -> Column:
    """Absent field or explicit JSON null."""
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def is_boolean(v: Column) -> Column:
    return F.coalesce(kind(v) == "BOOLEAN", F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(kind(v).rlike(_INTEGER_TYPES), F.lit(False))


def is_numeric(v: Column) -> Column:
    return F.coalesce(kind(v).rlike(_NUMBER_TYPES), F.lit(False))


def is_string_list(v: Column) -> Column:
    """A JSON array whose every element is a string (a null element fails)."""
    items = F.try_variant_get(v, "$", "array<variant>")
    return F.coalesce(
        kind(v).startswith("ARRAY") & F.forall(items, lambda x: F.coalesce(kind(x) == "STRING", F.lit(False))),
        F.lit(False),
    )


def as_string(v: Column) -> Column:
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    return F.when(is_numeric(v), F.try_variant_get(v, "$", "double"))


def as_boolean(v: Column) -> Column:
    return F.when(is_boolean(v), F.try_variant_get(v, "$", "boolean"))


def as_string_list(v: Column) -> Column:
    return F.when(is_string_list(v), F.try_variant_get(v, "$", "array<string>"))
