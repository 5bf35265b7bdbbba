"""Fields of storage-node log lines, extracted with the JVM regex engine (no Python per row).

A line looks like ``yyMMdd HHmmss <pid> <LEVEL> <component>: <message>``. Each field is the
first match of its pattern's group 1, or ``''`` when nothing matches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field name -> pattern whose first group is the value.
LOG_FIELD_PATTERNS = {
    "log_date": r"^(\d{6})",
    "log_time": r"^\d{6}\s(\d{6})",
    "log_level": r"\d+\s+\d+\s+\d+\s+(\w+)",
    "component": r"\s([\w\.$]+):",
    "block_id": r"(blk_-?\d+)",
    "source": r"(/[\d\.]+:\d+)",
    "hostname": r"/([\d\.]+):\d+",
    "block_size": r"size\s+(\d+)",
}


def log_field(value: Column | str, name: str) -> Column:
    """One named field of a log line, ``''`` when absent (``block_size`` is a long, NULL when absent)."""
    v = F.col(value) if isinstance(value, str) else value
    out = F.regexp_extract(v, LOG_FIELD_PATTERNS[name], 1)
    if name == "block_size":
        return out.try_cast("long")
    return out


def extract_fields(df: DataFrame, value: str, names: list[str] | Mapping[str, str]) -> DataFrame:
    """Add log fields as columns; ``names`` may map output column names to field names."""
    pairs = names.items() if isinstance(names, Mapping) else [(n, n) for n in names]
    return df.withColumns({out: log_field(value, field) for out, field in pairs})
