"""Column expressions shared by all operators: document keys, text and word tokenization."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def text() -> Column:
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    return text().cast("binary")


def words(text_col: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text_col, lit(f"{NON_WHITESPACE_PATTERN}+"), 0)


def to_hex64(value: Column) -> Column:
    """Format a 64-bit integer as 16 lowercase hex digits."""
    return lower(lpad(F.hex(value), 16, "0"))


def doc_key() -> Column:
    """Build a binary document key that sorts by ``doc_id``, nulls last, then by text hash.

    The key is never null and distinguishes texts that share an id, so it is a safe join key.
    """
    unsigned_id = coalesce(col("doc_id").cast("long"), lit(0)).bitwiseXOR(lit(-(2**63)))
    null_flag = when(isnull("doc_id"), "01").otherwise("00")
    return unhex(concat(null_flag, to_hex64(unsigned_id), to_hex64(xxhash64(text()))))


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select each document's key as ``doc`` and its UTF-8 bytes as ``text``."""
    return docs_df.select(doc_key().alias("doc"), text_bytes().alias("text"))


def select_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Select each document's key as ``doc``, nesting its columns in ``row`` to avoid collisions."""
    return docs_df.select(doc_key().alias("doc"), struct("*").alias("row"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores until it does not collide with a column of ``df``."""
    return (
        unique_column_name(df, f"{name}_")
        if name in map(str.lower, df.columns)
        else name
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, which is evaluated once per row even if used in a loop."""
    return transform(array(value), body)[0]
