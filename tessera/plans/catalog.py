"""Every named job by name, for the command line and for callers that pick jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import fares, hotspots, log_archive, log_health, logs, pickups, posts, raters, ratings, reports, similar_titles, trips

Job = Callable[[SparkSession, str], DataFrame]
PREFIXES = ("posts_", "ratings_", "trips_", "fares_", "logs_")


def jobs() -> dict[str, Job]:
    """Name -> job of ``(spark, data_dir)``, collected from the workload modules."""
    out: dict[str, Job] = {}
    for module in (posts, hotspots, ratings, similar_titles, raters, trips, pickups, fares, logs, log_archive, log_health, reports):
        for name, fn in vars(module).items():
            if not (name.startswith(PREFIXES) and inspect.isfunction(fn) and fn.__module__ == module.__name__):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                out[name] = fn
    return dict(sorted(out.items()))
