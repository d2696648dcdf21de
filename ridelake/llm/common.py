"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACKED = "packed_row"


def text_or_empty(column: str = "text") -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8_bytes(column: Column) -> Column:
    """Bytes of the text in UTF-8, as a long."""
    return F.octet_length(column).cast("bigint")


def pack(df: DataFrame, **working: Column) -> DataFrame:
    """Put a whole row into one struct column, beside named working columns.

    An input may hold any further columns; inside the struct their names can't
    clash with an operator's own.
    """
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(PACKED),
                     *[column.alias(name) for name, column in working.items()])


def unpack(df: DataFrame, columns: Sequence[str], **added: Column) -> DataFrame:
    """Undo ``pack``: the original ``columns``, then the ``added`` ones.

    An original column whose name an added one takes (in any case) gives way.
    """
    taken = {name.lower() for name in added}
    return df.select(*[F.col(f"{PACKED}.`{c}`") for c in columns if c.lower() not in taken],
                     *[column.alias(name) for name, column in added.items()])


def broadcast_up_to(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast if ``df`` has at most ``max_rows`` rows.

    A larger side keeps its shuffle join, whose hot keys adaptive execution
    splits. ``df`` should be stored already: it is counted here.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
