"""Reproducible samples, drawn by a hash of each row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def among_first(number: Column, share: Column | float) -> Column:
    """True for about this share of all rows: those with the smallest 64-bit hashes `number`."""
    return number.cast("double") <= F.lit(-(2.0**63)) + share * F.lit(2.0**64)
