"""Helpers for computing and logging job metrics at runtime."""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger("postflow")


def log_metrics(event: str, **figures: object) -> None:
    """Log metrics as one line of JSON. Handlers can also read them from the log record's ``figures`` attribute."""
    logger.info(
        "%s %s",
        event,
        json.dumps(figures, default=str),
        extra={"event": event, "figures": figures},
    )


def count_where(df: DataFrame, **conditions: Column) -> dict[str, int]:
    """Count the rows that match each named condition, in a single pass."""
    return (
        df.agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .first()
        .asDict()
    )
