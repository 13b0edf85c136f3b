"""Text normalisation rules for names of places and vehicles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word boundary for title case: any character that is not a letter, a
# decimal digit or an apostrophe starts a new word.
WORD_BREAK = r"(?<=[^\p{L}\p{Nd}'])"


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other blanks stay."""
    return F.trim(col)


def title_case(col: Column) -> Column:
    """Lower-case, then upper-case each letter at the start or after a word break.

    ``sedro-woolley`` becomes ``Sedro-Woolley`` and ``o'dell`` becomes
    ``O'dell``; a tab restarts capitalisation. Spark's ``initcap`` only
    restarts after white space, so the text is split after every break,
    each piece gets its first character upper-cased, and the pieces are
    joined again.
    """
    pieces = F.split(F.lower(col), WORD_BREAK, -1)
    capped = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    return F.array_join(capped, "")


def normalize_city(col: Column) -> Column:
    """City rule shared by vehicles and stations: trim spaces, then title case."""
    return title_case(trim_spaces(col))
