"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from calibrant.plans import classifiers, curves, forecasts, motor, news

Job = Callable[[SparkSession, str], DataFrame]

SUBJECTS = (forecasts, classifiers, curves, motor, news)
JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in SUBJECTS for name in module.__all__
}
