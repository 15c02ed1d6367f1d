"""Registry of plans by name, and the reference SQL used to verify their results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from postflow.plans.consumers import queries as consumers
from postflow.plans.health import queries as health
from postflow.plans.ingestion import queries as ingestion
from postflow.plans.insights import queries as insights
from postflow.plans.learning import queries as learning
from postflow.plans.live_views import queries as live_views
from postflow.plans.upkeep import queries as upkeep

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: plan
    for module in (ingestion, consumers, upkeep, health, insights, live_views, learning)
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}


def load_reference_sql(plan: Plan) -> str | None:
    """Return the DuckDB query that computes the plan's result from the dataset, or None if there is no SQL equivalent.

    Reads ``<plan name>.sql`` from the plan's package and prepends the shared definitions in ``terms.sql``.
    """
    query_file = (
        resources.files(inspect.getmodule(plan).__package__) / f"{plan.__name__}.sql"
    )
    if not query_file.is_file():
        return None
    definitions_file = resources.files(__package__) / "terms.sql"
    return f"{definitions_file.read_text('utf-8')}\nSELECT * FROM (\n{query_file.read_text('utf-8')}\n)"
