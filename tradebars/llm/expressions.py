"""Column expressions over spans, implemented with built-in Spark functions.

A span is a struct of ``start`` and ``end`` that represents a zero-based, half-open interval.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradebars.functions.arrays import let

SPANS_TYPE = "array<struct<start:int,end:int>>"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of the spans, which must not overlap."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the n + 1 possibly empty gaps around n sorted, disjoint spans in ``[0, length)``."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    return F.zip_with(starts, F.concat(spans["start"], F.array(length)), span)


def segments_outside_spans(text: Column, byte_spans: Column) -> Column:
    """Return the substrings of ``text`` outside the given sorted, disjoint UTF-8 byte spans."""
    return let(
        text.cast("binary"),
        lambda data: F.transform(
            complement_spans(byte_spans, F.length(data)),
            lambda gap: F.substring(
                data, gap["start"] + 1, gap["end"] - gap["start"]
            ).cast("string"),
        ),
    )
