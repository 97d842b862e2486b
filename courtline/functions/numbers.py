"""Numeric column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as scraped pages print it: '12', '12.3', '.456', '-1.2', '-.021'.
DECIMAL_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
INTEGER_TEXT = r"^-?[0-9]+$"


def round_half_even(c: Column, places: int) -> Column:
    """x * 10^places rounded to the nearest integer (halves to even), divided back.

    Equal to numpy's ``round``; ``F.round`` rounds halves up and ``F.bround``
    works on the decimal value, so both differ on values such as 0.575.
    """
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def cell_to_double(c: Column) -> Column:
    """Scraped text to double: '' is 0, decimal text is parsed, anything else is NULL.

    Spark's own cast would also take 'NaN', 'Infinity', '1e3' and '1d' for numbers.
    """
    return F.when(c == "", F.lit(0.0)).when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def cell_to_int(c: Column) -> Column:
    """Scraped text to int: '' is 0, an integer is parsed, anything else NULL."""
    return F.when(c == "", F.lit(0)).when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def is_number_cell(c: Column) -> Column:
    """True when a scraped cell is '' or strict decimal text ('12', '.456', '-1.2')."""
    return (c == "") | c.rlike(DECIMAL_TEXT)
