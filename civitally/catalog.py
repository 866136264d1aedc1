"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from civitally.plans import (
    air_quality,
    business,
    feeds,
    forecasts,
    integers,
    matrix,
    modelling,
    network,
    upkeep,
    zones,
)
from civitally.streaming import feeds as feed_streams
from civitally.streaming import files, monitor, predictions
from civitally.streaming import zones as zone_streams

Job = Callable[..., DataFrame]

_TRAFFIC_MODULES = [feeds, zones, upkeep, network, forecasts]
_STREAMING_MODULES = [monitor, zone_streams, feed_streams, predictions, files]
_OTHER_MODULES = [air_quality, integers, matrix, business, modelling]


def get_all_jobs() -> dict[str, Job]:
    """Return all city and business jobs, keyed by name."""
    return discover_jobs(*_TRAFFIC_MODULES, *_STREAMING_MODULES, *_OTHER_MODULES)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find the public functions in ``modules`` that require only ``spark`` and ``data_dir``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if not name.startswith("_")
        and _is_job(member)
        and member.__module__ == module.__name__
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    params = inspect.signature(member).parameters.values()
    return [param.name for param in params if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]
