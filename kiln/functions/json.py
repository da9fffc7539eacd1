"""Column helpers for typed access into JSON text.

JSON is parsed once into a VARIANT; a field's JSON type is read with
``schema_of_variant``.  The variant form normalises number literals (``1.0`` is
stored as an integral decimal), so tests that depend on how a number was
*written* also look at the field's raw text, which ``from_json`` with a string
field returns unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(text: Column) -> Column:
    """VARIANT of the JSON text, NULL when the text is not JSON."""
    return F.try_parse_json(text)


def is_object_text(text: Column) -> Column:
    """True when the text's first non-blank character opens a JSON object."""
    return text.rlike(r"^[ \t\n\r]*\{")


def field(v: Column, name: str) -> Column:
    """The VARIANT of a top-level field; SQL NULL when the field is absent."""
    return F.variant_get(v, "$." + _path_key(name), "variant")


def field_type(v: Column, name: str) -> Column:
    """JSON type of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, OBJECT<..>,
    ARRAY<..>, or VOID for a JSON null.  NULL when the field is absent."""
    return F.schema_of_variant(field(v, name))


def _known(test: Column) -> Column:
    # An absent field has a NULL type; every type test is false for it.
    return F.coalesce(test, F.lit(False))


def is_number(t: Column) -> Column:
    return _known(t.isin(*INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"))


def is_string(t: Column) -> Column:
    return _known(t == F.lit("STRING"))


def is_boolean(t: Column) -> Column:
    return _known(t == F.lit("BOOLEAN"))


def is_integer_literal(t: Column, raw: Column) -> Column:
    """A number written without fraction or exponent."""
    integral_type = t.isin(*INTEGER_TYPES) | (t.startswith("DECIMAL(") & t.endswith(",0)"))
    return _known(integral_type & ~raw.rlike("[.eE]"))


def get(v: Column, name: str, type_name: str) -> Column:
    """Field cast to a Spark type; NULL when absent or not castable."""
    return F.try_variant_get(v, "$." + _path_key(name), type_name)


def _path_key(name: str) -> str:
    if name.replace("_", "").isalnum():
        return name
    return "['" + name.replace("'", "\\'") + "']"
