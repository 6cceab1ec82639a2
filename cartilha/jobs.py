"""Job discovery: find the public functions that require only ``spark`` and ``data_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from cartilha import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(name: str, function: Job) -> bool:
    signature = inspect.signature(function)
    required = [p.name for p in signature.parameters.values() if p.default is p.empty]
    if (
        required != ["spark", "data_dir"]
        or signature.return_annotation is not DataFrame
    ):
        return False
    # Functions named NAME_table only load a job's input.
    return not name.startswith("_") and not name.endswith("_table")


def discover_jobs() -> dict[str, Job]:
    """Return the jobs in the ``plans`` and ``streaming`` packages, sorted by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    jobs = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(name, function)
    }
    return dict(sorted(jobs.items()))
