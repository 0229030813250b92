"""Typed access to fields of JSON payloads.

Payloads are parsed once into a ``VARIANT``; each field is then read only when
its JSON type is the expected one, so ``"12"`` is not an integer and ``12`` is
not a string.  A missing field, JSON ``null`` or a value of another type gives
null for that field alone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON whitespace around a top-level object.
_OPENS_OBJECT = r"^[ \t\r\n]*\{"
_CLOSES_OBJECT = r"\}[ \t\r\n]*$"

# Name of the number that follows an object, to tell that nothing else does.
_MARK = "_mark_after_object"


def payload_text(value: Column) -> Column:
    """The payload bytes viewed as text, byte for byte (no replacement of bad UTF-8)."""
    return value.cast("string")


def is_utf8(text: Column) -> Column:
    """True when ``text`` holds well-formed UTF-8."""
    return F.is_valid_utf8(text)


def _last_values(text: Column, names: Iterable[str]) -> Column:
    """The members ``names`` of the JSON object in ``text``, the last one where a key is repeated; null as in ``parse_object``."""
    mark = F.xxhash64(text)
    schema = f"array<struct<{', '.join(f'{name} variant' for name in names)}, {_MARK} bigint>>"
    listed = F.concat(F.lit("["), text, F.lit(f',{{"{_MARK}":'), mark.cast("string"), F.lit("}]"))
    alone = F.transform(
        F.array(F.from_json(listed, schema, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})),
        lambda both: F.when((F.size(both) == 2) & (F.get(both, F.lit(1))[_MARK] == mark), F.to_variant_object(F.get(both, F.lit(0)))),
    )
    return alone[0]


def parse_object(text: Column, names: Iterable[str]) -> Column:
    """The JSON object held in ``text`` as a variant, or null.

    Null for malformed JSON, blank text, a top-level value that is not an
    object (array, string, number) and an object followed by other text.  An
    object that repeats a key has only its members ``names``, each with its last value.
    """
    # The parser ignores what follows a value.  In a list with the text's own hash as the second
    # element, anything after the object breaks the list or moves the hash.
    mark = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    alone = F.transform(
        F.array(listed),
        lambda both: F.when(F.try_variant_get(both, "$[1]", "bigint") == mark, F.try_variant_get(both, "$[0]", "variant")),
    )[0]
    # The parser for variants refuses repeated keys, so what it returns nothing for is parsed once more.
    return F.when(text.rlike(_OPENS_OBJECT) & text.rlike(_CLOSES_OBJECT), F.coalesce(alone, _last_values(text, names)))


def _member(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def json_type(obj: Column, name: str) -> Column:
    """JSON type of member ``name``: ``STRING``, ``BIGINT``, ``DOUBLE``, ``DECIMAL(p,s)``,
    ``BOOLEAN``, ``OBJECT<...>``, ``ARRAY<...>``, ``VOID`` for JSON null, or null when absent."""
    return F.schema_of_variant(_member(obj, name))


def is_json_integer(obj: Column, name: str) -> Column:
    """True when member ``name`` is a JSON integer that fits a 64-bit long."""
    return F.coalesce(json_type(obj, name) == F.lit("BIGINT"), F.lit(False))


def is_json_string(obj: Column, name: str) -> Column:
    """True when member ``name`` is a JSON string."""
    return F.coalesce(json_type(obj, name) == F.lit("STRING"), F.lit(False))


def is_absent_or_null(obj: Column, name: str) -> Column:
    """True when member ``name`` is missing or JSON null."""
    kind = json_type(obj, name)
    return kind.isNull() | (kind == F.lit("VOID"))


def json_string(obj: Column, name: str) -> Column:
    """Member ``name`` when it is a JSON string (escapes decoded), else null."""
    return F.when(is_json_string(obj, name), F.try_variant_get(obj, f"$.{name}", "string"))


def json_integer(obj: Column, name: str) -> Column:
    """Member ``name`` when it is a JSON integer, else null."""
    return F.when(is_json_integer(obj, name), F.try_variant_get(obj, f"$.{name}", "bigint"))


def json_number(obj: Column, name: str) -> Column:
    """Member ``name`` as a double when it is any JSON number, else null."""
    kind = json_type(obj, name)
    is_number = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(obj, f"$.{name}", "double"))
