"""Text expressions: Unicode stripping, substrings and name suffixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's Unicode-aware \s: every White_Space character, U+3000 and U+00A0 included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_text(c: Column) -> Column:
    """Strip Unicode white space at both ends; null stays null.

    ``trim`` only removes ASCII spaces, so page cells padded with U+3000 or
    newlines need the regex form.
    """
    return F.regexp_replace(c, _EDGE_SPACE, "")


def drop_last_char(c: Column) -> Column:
    """The text without its last character, whatever that character is."""
    return F.substring(c, F.lit(1), F.greatest(F.char_length(c) - 1, F.lit(0)))


def short_area_name(c: Column) -> Column:
    """A prefecture's short name: its name with the last character removed.

    Only one character goes, so a long suffix such as an autonomous prefecture's
    is only partly removed.
    """
    return drop_last_char(c)


def station_query_name(c: Column) -> Column:
    """The geocoder keyword for a seed: the name followed by the station suffix."""
    return F.concat(c, F.lit("站"))


def substrings(c: Column) -> Column:
    """All distinct non-empty substrings of a string, as an array.

    Turns "A contains B" into the equi-join "B is one of A's substrings", so name
    matching shuffles on a hash key instead of running a nested-loop join.
    Names are short (tens of characters), so the array stays small.
    """
    return F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(c), F.lit(1))),
        lambda i: F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(c) - i + 1, F.lit(1))),
            lambda n: F.substring(c, i, n),
        ),
    )))


def code_points(c: Column) -> Column:
    """The characters of a string, in order (one element per code point)."""
    return F.regexp_extract_all(c, F.lit("(?s)(.)"), 1)
