"""Discover the runnable queries, jobs and streams by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from takerate.streaming.live_table import LiveTable


def discover_batch_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public plans, jobs and models that map ``(spark, source, ...)`` to a DataFrame."""
    return {
        name: member
        for name, member in _iter_public_members(
            "takerate.plans", "takerate.jobs", "takerate.models"
        )
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
        and inspect.signature(member).return_annotation == "DataFrame"
    }


def discover_stream_commands() -> dict[str, type[LiveTable]]:
    """Return the stream classes by command name, e.g. ``stream_rate_alerts`` for ``RateAlerts``."""
    return {
        "stream" + re.sub("[A-Z]", r"_\g<0>", name).lower(): member
        for name, member in _iter_public_members("takerate.streaming")
        if inspect.isclass(member)
        and issubclass(member, LiveTable)
        and member is not LiveTable
    }


def _iter_public_members(*packages: str) -> Iterator[tuple[str, object]]:
    for package in map(importlib.import_module, packages):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    not name.startswith("_")
                    and getattr(member, "__module__", None) == module_info.name
                ):
                    yield name, member
