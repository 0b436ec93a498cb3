"""Predefined reports and jobs on the payment tables.

Each takes a SparkSession and the folder containing the tables (see ``rarelens.sources.tables``) and
returns a DataFrame. Jobs that persist results write to a new scratch folder; call the functions in
``rarelens.plans`` and ``rarelens.streaming`` directly to choose the output path.

Many queries have a matching ``*_SQL`` constant: a DuckDB reference implementation that the tests
compare results against.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil

from rarelens.queries.common import Query


def catalogue() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    module_names = (
        f"{__name__}.{module_info.name}"
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: member
        for module in map(importlib.import_module, module_names)
        for name, member in vars(module).items()
        if inspect.isfunction(member) and hasattr(member, "schema")
    }
