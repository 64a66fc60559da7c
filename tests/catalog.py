"""Registry of all library queries, keyed by name."""

import inspect
from importlib import import_module
from pathlib import Path

QUERY_PACKAGES = (
    "sources",
    "plans",
    "quality",
    "jobs",
    "serving",
    "streaming",
    "analytics",
)

QUERIES = {
    name: function
    for module in (
        import_module(f"tillhouse.{package}.queries") for package in QUERY_PACKAGES
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

QUERIES_WITH_SQL = [
    name
    for name, query in QUERIES.items()
    if (Path(inspect.getfile(query)).parent / f"sql/{name}.sql").exists()
]
