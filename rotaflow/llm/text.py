"""Word and character measures shared by the corpus operators, as plain column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: the space and the characters from tab (0x09) to carriage return (0x0D).
WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_RUN = "[\\x20\\x09-\\x0D]+"


def whole_text(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; none for null or blank text."""
    trimmed = F.btrim(whole_text(text), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WHITE_SPACE_RUN))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character stays as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once per row, however often it is used.

    Inside a lambda, Spark would compute an outer expression anew for every array element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
