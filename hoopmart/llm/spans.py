"""Text spans, represented as sorted, disjoint, half-open ``[start, stop)`` intervals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, struct, zip_with

from hoopmart.llm.corpus import select_keyed_rows

SPANS_SCHEMA = "array<struct<start: int, stop: int>>"


def with_covered_spans(
    docs_df: DataFrame, windows_df: DataFrame, window: int, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the maximal spans covered by windows of length ``window``.

    ``windows_df`` is a materialized table keyed by ``doc``, whose ``spans`` are the ranges of
    window start positions.
    """
    spans, extension = col("spans"), window - 1

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(later.start > earlier.stop + extension, lit(True))

    merged_spans = zip_with(
        F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span)),
        F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1))),
        lambda first, last: struct(
            first.start.alias("start"), (last.stop + extension).alias("stop")
        ),
    )
    covered_df = windows_df.select("doc", merged_spans.alias("covered"))
    joined_df = select_keyed_rows(docs_df.drop(output_col)).join(
        covered_df.hint("merge"), "doc", "left"
    )
    return joined_df.select(
        "row.*", coalesce("covered", array().cast(SPANS_SCHEMA)).alias(output_col)
    )


def split_outside_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> list[bytes]:
    """Return the parts of ``text`` before, between and after ``spans``."""
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return [text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])]
