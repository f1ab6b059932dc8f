"""Column expressions on texts that several operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words: ASCII white space.
WORD_GAP = r"[\x20\x09-\x0D]+"


def whole_text(text: Column) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(text.cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    slow = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(slow)


def words(text: Column) -> Column:
    """The words between runs of ASCII white space; none for a blank text."""
    return F.filter(F.split(text, WORD_GAP), lambda w: w != "")


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where ``body`` loops over it."""
    return F.get(F.transform(F.array(value), body), 0)
