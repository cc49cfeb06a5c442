"""Column helpers for words, lines and letter case, free of Python functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The six ASCII white-space characters that separate words.
WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.

    For a text of single-byte characters that is what ``lower`` does, at a
    fraction of the cost of a character table.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def strip(text: Column) -> Column:
    """Remove ASCII white space at both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def words(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space; none for NULL."""
    stripped = strip(F.coalesce(text, F.lit("")))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, r"[\x09-\x0D ]+"))


def lines(text: Column) -> Column:
    """The parts between newlines; one empty line for NULL or an empty text."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def as_row(docs: DataFrame) -> DataFrame:
    """All columns of a table as the single column ``_row``, so that no name of theirs can clash with a working column."""
    return docs.select(F.struct("*").alias("_row"))


def from_row(docs: DataFrame, *added: str) -> DataFrame:
    """The columns inside ``_row`` again, and the ``added`` ones, which replace columns of the same name."""
    lower = {a.lower() for a in added}
    own = [F.col("_row").getField(f.name).alias(f.name) for f in docs.schema["_row"].dataType if f.name.lower() not in lower]
    return docs.select(*own, *added)
