"""Cutting passages out of texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Passages of a text: first code point, and the one after the last.
SPANS = "array<struct<start:int,stop:int>>"


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without its ``spans``, which are in order and don't overlap. Texts without any are left as they are."""
    last = F.size(spans)
    pieces = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.substring(
            text,
            F.when(i > 0, F.get(spans, i - 1)["stop"]).otherwise(0) + 1,
            F.when(i < last, F.get(spans, i)["start"]).otherwise(F.length(text))
            - F.when(i > 0, F.get(spans, i - 1)["stop"]).otherwise(0),
        ),
    )
    return F.when(last > 0, F.array_join(pieces, "")).otherwise(text)
