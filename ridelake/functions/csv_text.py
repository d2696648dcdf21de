"""Splitting delimited text lines into fields, inside the JVM.

A field is either enclosed in double quotes -- inside which a comma is
literal and ``""`` stands for one quote -- or runs to the next comma. The
split is one ``regexp_extract_all``; the quoted alternative is written as an
unrolled loop with possessive quantifiers so that very long fields (notes of
many thousand characters) match in linear time without deep recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match: a field starts the line or directly follows a comma
# (a look-behind, so an empty first field is not skipped).
FIELD_PATTERN = r'(?:^|(?<=,))("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return (files written with CRLF endings)."""
    return F.when(line.contains("\r"), F.regexp_replace(line, r"\r$", "")).otherwise(line)


def split_fields(line: Column) -> Column:
    """array<string> of the raw fields of ``line``, quotes still in place.

    Without any quotes every comma separates, which needs no pattern."""
    return F.when(line.contains('"'), F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)).otherwise(F.split(line, ",", -1))


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.octet_length(field) >= 2)
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def split_unquoted(line: Column) -> Column:
    """array<string> of unquoted field values of ``line``."""
    return F.transform(split_fields(line), unquote)


def empty_to_null(value: Column) -> Column:
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)
