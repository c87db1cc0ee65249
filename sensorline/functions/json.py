"""Column expressions for strict JSON handling, all evaluated inside the JVM.

Spark's JSON reader (Jackson) is told to be strict: no single quotes, no bare
NaN or Infinity, no comments or leading zeros. Like a streaming JSON reader it
stops after the first value, so text after a complete value is ignored unless
a check below says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt"

STRICT = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "columnNameOfCorruptRecord": CORRUPT,
}

# Python dict literals: single-quoted strings, otherwise JSON numbers.
DICT_LITERAL = dict(STRICT, allowSingleQuotes="true")

# JSON as Python's json module reads it: bare NaN, Infinity and -Infinity are numbers.
WITH_NON_NUMERIC = dict(STRICT, allowNonNumericNumbers="true")

NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def utf8_text(value: Column) -> Column:
    """Binary payload as text; null unless the bytes are valid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def parse_with_corrupt(text: Column, ddl: str, options: dict[str, str] = STRICT) -> Column:
    """from_json with an extra corrupt-record field, so bad records stay visible."""
    return F.from_json(text, f"{ddl}, {CORRUPT} string", options)


def variant_type(v: Column) -> Column:
    """Type name of a variant value ('STRING', 'BIGINT', 'VOID' for JSON null, ...)."""
    return F.schema_of_variant(v)


def variant_is_string(v: Column) -> Column:
    return variant_type(v) == F.lit("STRING")


def variant_is_number(v: Column) -> Column:
    return variant_type(v).rlike(NUMERIC_VARIANT)


def variant_string(v: Column) -> Column:
    """The value if it is a JSON string, else null."""
    return F.when(variant_is_string(v), F.variant_get(v, "$", "string"))


def variant_double(v: Column) -> Column:
    """The value if it is a JSON number, else null."""
    return F.when(variant_is_number(v), F.variant_get(v, "$", "double"))


def is_json_object(text: Column, options: dict[str, str] = STRICT) -> Column:
    """True when text starts (after white space) with one well-formed JSON object."""
    parsed = F.from_json(text, f"{CORRUPT} string", options)
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def starts_with_json_value(text: Column) -> Column:
    """True when text starts (after white space) with one well-formed strict JSON value."""
    return F.try_parse_json(text).isNotNull()


def only_whitespace_after_value(text: Column, options: dict[str, str] = STRICT) -> Column:
    """True when text holds exactly one JSON value with nothing but white space around it.

    Jackson ignores what follows the first value, so the text is parsed twice
    inside wrappers: as the only element of an array and as the value of an
    object field that another field follows. Something after the value other than
    white space breaks at least one of them: a ']' breaks the object, a '}' hides
    the field that follows, and a ',' adds a second array element.
    """
    arr = F.from_json(F.concat(F.lit("["), text, F.lit("\n]")), "array<string>", options)
    obj = F.from_json(F.concat(F.lit('{"v":'), text, F.lit('\n,"end":1}')), f"v string, end int, {CORRUPT} string", options)
    return (F.size(arr) == 1) & F.coalesce(obj["end"] == 1, F.lit(False)) & obj[CORRUPT].isNull()


def outside_quotes(text: Column) -> Column:
    """text without its quoted strings, single- or double-quoted."""
    return F.regexp_replace(text, r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\"""", "")


def top_level_fields(text: Column) -> Column:
    """Sorted, distinct top-level field names of a JSON object (code-point order)."""
    return F.array_sort(F.array_distinct(F.json_object_keys(text)))
