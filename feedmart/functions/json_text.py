"""Column expressions that tell what JSON type a value in a document text has.

Spark's JSON readers stop after the first complete value, so ``{"a": 1} trailing`` parses, and
they hand out a string and an object alike as text. :func:`is_json_object` therefore reads a
document inside an array that ends with a seal, which is only found if the document ends where
it should. :func:`signed_json` puts a sign in front of every string, so that a string holding
JSON never passes for an object, an array, a number or a boolean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Options that make Spark's JSON parser reject the non-standard forms it accepts by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
STRING_SIGN = "~"
_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def _is_json(text: Column | str, opening: str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    seal = F.sha2(text, 256)
    sealed = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]')), "array<string>", STRICT_JSON)
    return F.coalesce(text.rlike(r"^[ \t\r\n]*" + opening) & (F.get(sealed, F.lit(1)) == seal), F.lit(False))


def is_json_object(text: Column | str) -> Column:
    """Whether ``text`` is exactly one standard JSON object, repeated keys allowed; never null."""
    return _is_json(text, r"\{")


def is_json_value(text: Column | str) -> Column:
    """Whether ``text`` is exactly one standard JSON value of any type; never null."""
    return _is_json(text, r"[^ \t\r\n]")


def signed_json(text: Column | str) -> Column:
    """The same JSON with ``STRING_SIGN`` in front of every string, keys included."""
    return F.regexp_replace(text, _STRING, f'"{STRING_SIGN}$1"')


def json_fields(signed: Column, *names: str) -> Column:
    """A struct with the texts of the named fields of a signed object; null for any other type."""
    return F.from_json(signed, ", ".join(f"`{STRING_SIGN}{n}` string" for n in names), STRICT_JSON)


def field(fields: Column, name: str) -> Column:
    """One field of :func:`json_fields`, still signed."""
    return fields[STRING_SIGN + name]


def string_value(signed: Column) -> Column:
    """The string as written; null if the value has another type."""
    return F.when(signed.startswith(STRING_SIGN), F.substring(signed, 2, 2**31 - 1))


def plain_text(signed: Column) -> Column:
    """A string as written, any other value as its JSON text."""
    return F.coalesce(string_value(signed), signed)


def integer_value(signed: Column, ddl_type: str = "bigint") -> Column:
    """The value of a JSON integer that fits ``ddl_type``, else null."""
    return F.when(signed.rlike(r"^-?[0-9]+\z"), signed.try_cast(ddl_type))


def boolean_value(signed: Column) -> Column:
    """The value of a JSON boolean, else null."""
    return F.when(signed.isin("true", "false"), signed == "true")
