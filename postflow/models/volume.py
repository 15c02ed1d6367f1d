"""Forecast the feed's baseline hourly volume to detect unusually low-volume hours."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.instants import (
    HOUR_MS,
    bucket_start,
    to_epoch_ms,
    utc_day,
    utc_hour,
)
from postflow.operators.parsing import get_first_deliveries

LOW_VOLUME_RATIO = 0.5
_SATURDAY = 5


def compute_hourly_volume(
    records: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count deduplicated posts by event time, returning ``n_posts`` for every ``hour_ms`` in ``[start, end)``."""
    start_ms = to_epoch_ms(start)
    end_ms = to_epoch_ms(end)
    if start_ms % HOUR_MS:
        raise ValueError(f"{start} is not the start of an hour")
    hour_ms = bucket_start(F.col("timestamp_ms"), HOUR_MS).alias("hour_ms")
    counts = (
        get_first_deliveries(records, "timestamp_ms")
        .groupBy(hour_ms)
        .agg(F.count("*").alias("n_posts"))
    )
    hours = records.sparkSession.range(start_ms, end_ms, HOUR_MS).toDF("hour_ms")
    return hours.join(counts, "hour_ms", "left").fillna(0)


def forecast_volume(volume: DataFrame, forecast_from: datetime) -> DataFrame:
    """Forecast volume from ``forecast_from`` onwards using the earlier hours, and flag ``low`` hours.

    The forecast is the baseline count for that hour of the day times a weekday or weekend factor.
    Both are medians, which makes them robust to past spikes and outages.
    """
    hour_ms = F.col("hour_ms")
    is_historical = hour_ms < to_epoch_ms(forecast_from)
    historical_count = F.when(is_historical, F.col("n_posts"))
    hour_window = Window.partitionBy(utc_hour(hour_ms))
    day_type_window = Window.partitionBy(F.weekday(utc_day(hour_ms)) >= _SATURDAY)
    expected = F.zeroifnull("usual") * F.coalesce("level", F.lit(1.0))
    return (
        volume.withColumn("usual", F.median(historical_count).over(hour_window))
        .withColumn(
            "level",
            F.median(F.try_divide(historical_count, "usual")).over(day_type_window),
        )
        .where(~is_historical)
        .select(
            F.timestamp_millis(hour_ms).alias("hour_start"),
            "n_posts",
            expected.alias("expected"),
            (F.col("n_posts") < expected * LOW_VOLUME_RATIO).alias("low"),
        )
    )
