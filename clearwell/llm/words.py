"""Words of a text as Spark columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: All ASCII characters but digits and letters end a word.
PUNCTUATION = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else, whatever the locale."""
    return F.translate(text, UPPER, UPPER.lower())


def split_words(text: Column) -> Column:
    """Words of lower-cased text; NULL has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), PUNCTUATION), "")


def positions(words: Column, wanted: Callable[[Column], Column]) -> Column:
    """Positions, from 0, of the words that a condition holds for."""
    return F.filter(F.transform(words, lambda w, i: F.when(wanted(w), i)), lambda i: i.isNotNull())
