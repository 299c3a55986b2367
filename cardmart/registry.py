"""Registry of queries by name, used by the CLI and tests."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

SUBJECTS = (
    "plans.ingest",
    "plans.modelling",
    "plans.audit",
    "plans.quality",
    "plans.risk",
    "plans.market",
    "plans.identity",
    "plans.maintenance",
    "streaming",
    "plans.learning",
    "plans.steps",
)

Query = Callable[..., DataFrame]


def get_subject_queries(subject: str) -> dict[str, Query]:
    """Return the public functions of a subject's ``queries`` module, in definition order."""
    module = import_module(f"cardmart.{subject}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes ``(spark, data_dir)`` and optional parameters."""
    return {
        name: query
        for subject in SUBJECTS
        for name, query in get_subject_queries(subject).items()
    }
