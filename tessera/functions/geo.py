"""Snapping coordinates to a grid and labelling grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.numbers import decimal_or_null


def grid_cell(coordinate_text: Column | str, decimals: int = 1) -> Column:
    """Coordinate text read as a number and rounded half away from zero; NULL when not numeric."""
    return F.round(decimal_or_null(coordinate_text), decimals)


def cell_label(lon: Column | str, lat: Column | str) -> Column:
    """Text ``(lon, lat)`` in shortest decimal form; NULL if either value is NULL."""
    lo = F.col(lon) if isinstance(lon, str) else lon
    la = F.col(lat) if isinstance(lat, str) else lat
    return F.concat(F.lit("("), lo.cast("string"), F.lit(", "), la.cast("string"), F.lit(")"))
