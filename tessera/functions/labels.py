"""Labelling values by ranges or by position in a list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(conditions: Sequence[tuple[Column, str]], default: str) -> Column:
    """The label of the first condition that holds; ``default`` otherwise, NULL inputs included."""
    out = None
    for cond, label in conditions:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def ordinal(c: Column | str, labels: Sequence[str]) -> Column:
    """1-based position of a label in ``labels``; NULL for NULL or unknown labels."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.array_position(F.array(*[F.lit(x) for x in labels]), col), F.lit(0)).cast("int")
