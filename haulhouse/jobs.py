"""Discover the built-in jobs and the reference SQL that defines most of their expected results."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("ingest", "layers", "plans", "streaming", "audits", "reports", "models")


@cache
def find_jobs() -> dict[str, Job]:
    """Return all public functions taking (spark, data_dir), except the `read_*` input readers."""
    jobs = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"haulhouse.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and not name.startswith(("_", "read_"))
                    and list(inspect.signature(member).parameters)
                    == ["spark", "data_dir"]
                ):
                    jobs[name] = member
    return jobs


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_reference_sql(name: str) -> bool:
    """Return whether a job has reference SQL. Estimates and fitted models have none."""
    return name in _find_sql_files()


def load_reference_sql(name: str) -> str:
    """Load a DuckDB reference query over the input tables, written for clarity rather than scale.

    Each query lives in the `sql` folder next to the code it describes. `${other}` inlines another
    query as a subquery.
    """
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_reference_sql(match[1])})", sql
    )
