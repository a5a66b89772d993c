"""Catalog of plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from threadmill.plans import (
    graph,
    history,
    ingest,
    models,
    profiling,
    reports,
    streaming,
)

Plan = Callable[..., DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, so new plans need no registration."""
    return {
        name: plan
        for module in (ingest, profiling, reports, history, streaming, graph, models)
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
