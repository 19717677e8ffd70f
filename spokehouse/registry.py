"""The jobs that can be run by name."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("analytics", "incremental", "models", "plans", "quality", "streaming")

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Offer a function on the command line under its own name.

    A job takes the session, and then either `data_dir`, a folder of Parquet exports, or `source`,
    which may also be a warehouse that a load has filled. A job that saves tables takes the
    `warehouse` to save them in, and uses a scratch one when it is given none.
    """
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Every warehouse job, by name."""
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"spokehouse.{name}")
        for module in pkgutil.iter_modules(
            package.__path__, prefix=f"{package.__name__}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
