"""Whole jobs over a folder of landed tables: `job(spark, tables_dir) -> DataFrame`."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

_MODULES = ["charts", "chart_trends", "dashboard", "daily_chart", "listens", "listen_trends",
            "streams", "artist_graph", "chart_totals", "chart_listens"]


def jobs() -> dict[str, Callable]:
    """Every public plan function whose first two parameters are (spark, tables_dir), by name."""
    found = {}
    for name in _MODULES:
        module = importlib.import_module(f"encore.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fname.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[fname] = fn
    return found
