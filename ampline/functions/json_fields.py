"""Access to positional JSON records.

A raw vehicle record is the text of a JSON array. Parsing it once with
``from_json(..., "array<string>")`` gives every element as text: strings
verbatim, numbers in their JSON spelling (``2021`` and ``"2021"`` both become
``"2021"``), objects and arrays as JSON text and JSON null as SQL NULL.
``get`` returns NULL past the end of the array instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARRAY_OF_TEXT = "array<string>"


def json_array(col: Column | str) -> Column:
    """Parse JSON array text into ``array<string>``; NULL when not an array."""
    return F.from_json(F.col(col) if isinstance(col, str) else col, ARRAY_OF_TEXT)


def position(arr: Column | str, index: int) -> Column:
    """Zero-based element of a parsed array; NULL when absent or JSON null."""
    return F.get(F.col(arr) if isinstance(arr, str) else arr, F.lit(index))


def whole_number(text: Column) -> Column:
    """Whole number written as JSON text or number, as bigint.

    Read through ``decimal(38,0)`` so ``12.5`` rounds like a SQL number cast
    instead of truncating; text that is not a number becomes NULL.
    """
    return text.try_cast("decimal(38,0)").cast("bigint")
