"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from keelson import streaming
from keelson.plans import (
    analysis,
    feed,
    incremental,
    kpis,
    layers,
    marts,
    metrics,
    models,
    normalized,
    quality,
)

PACKAGES = (
    layers,
    kpis,
    metrics,
    feed,
    incremental,
    normalized,
    quality,
    marts,
    analysis,
    models,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
