"""Word splitting shared by the corpus operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Python's ``bytes.split()`` cuts at exactly these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Words in a text as a long; null counts as empty."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def folded_words(text: str | None) -> list[bytes]:
    """UTF-8 words with only A-Z lower-cased."""
    return (text or "").encode("utf-8").lower().split()


# Capitals of the Latin alphabets and their small forms, white space, and the signs that are dropped.
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"
BREAKS = "\t\n\x0b\x0c\r"
SIGNS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»„“”‚‘’–—…¡¿·"


def plain_text(text: Column) -> Column:
    """Lower case without punctuation, with white space as spaces."""
    return F.translate(text, CAPITALS + BREAKS + SIGNS, CAPITALS.lower() + " " * len(BREAKS))


def plain_words(plain: Column) -> Column:
    """The words of a ``plain_text``."""
    return F.array_remove(F.split(plain, " "), "")


def unused_name(table: DataFrame, stem: str) -> str:
    """``stem``, with as many underscores as it takes to differ from every column."""
    taken = {name.lower() for name in table.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem
