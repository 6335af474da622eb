"""Discovery of the jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from cashtally import jobs, models, plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return public functions whose first two parameters are `spark` and `source`, by name."""
    registry = {}
    for package in (plans, jobs, streaming, models):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            registry |= inspect.getmembers(
                importlib.import_module(module.name), _is_job
            )
    return dict(sorted(registry.items()))


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    )
