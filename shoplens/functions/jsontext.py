"""JSON text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: From the end of the last match: strings and other characters up to the next separator.
UP_TO_SEPARATOR = r'\G((?:"(?:[^"\\]|\\.)*+"|[^",:])*+)([,:])'


def spaced_json(text: Column) -> Column:
    """Compact JSON text in the log's style: a blank after each ``,`` and ``:`` outside strings."""
    return F.regexp_replace(text, UP_TO_SEPARATOR, "$1$2 ")


def whole_json(text: Column) -> Column:
    """``text`` if it is one JSON value and nothing else, otherwise null.

    Spark's parsers ignore what follows a value. So the text is read as the only element of
    an array and as the only field of an object; nothing but a single value fits both.
    """
    element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    field = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(element & field & F.try_parse_json(text).isNotNull(), text)


def merged_objects(first: Column, second: Column) -> Column:
    """JSON text of an object with the fields of both objects; those of ``second`` win."""
    inner = F.regexp_replace(second, r"^\s*\{\s*", "")
    comma = F.when(first.rlike(r"^\s*\{\s*\}\s*$") | inner.startswith("}"), F.lit("")).otherwise(F.lit(","))
    # Of a repeated name the parser keeps the last field.
    return F.to_json(F.parse_json(F.concat(F.regexp_replace(first, r"\}\s*$", ""), comma, inner)))
