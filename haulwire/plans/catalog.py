"""Job discovery."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from haulwire import plans

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return this package's public functions whose only positional parameters are ``spark`` and ``tables_dir``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            arg_spec = inspect.getfullargspec(function)
            if (
                arg_spec.args == ["spark", "tables_dir"]
                and not arg_spec.varargs
                and not name.startswith("_")
            ):
                jobs[name] = function
    return jobs
