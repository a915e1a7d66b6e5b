"""Job discovery.

A job is a public function in ``plans`` or ``streaming`` whose first parameter is ``spark``.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from cartwright import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package, module and definition order."""
    modules = (
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if not name.startswith("_") and _is_job_function(module, member)
    }


def _is_job_function(module: ModuleType, member: object) -> bool:
    is_defined_in_module = (
        inspect.isfunction(member) and member.__module__ == module.__name__
    )
    return is_defined_in_module and list(inspect.signature(member).parameters)[:1] == [
        "spark"
    ]
