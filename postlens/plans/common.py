"""Shared inputs of the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources import tables


def posts(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Each status once (first delivery), with only ``columns`` carried through the de-duplication."""
    return tables.unique_statuses(tables.statuses(spark, folder), *columns)


def geo_posts(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Each status once (first delivery) whose geotag has both coordinates, not NaN, with ``lat, lon``.

    Extra ``columns`` of deliveries that cannot be placed are blanked before the de-duplication
    shuffle: such a status is dropped afterwards anyway, so its text never needs to be exchanged.
    """
    raw = tables.statuses(spark, folder)
    lat, lon = F.col("geo.lat"), F.col("geo.lon")
    placeable = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    narrowed = raw.select(
        "status_id",
        "received_at",
        lat.alias("lat"),
        lon.alias("lon"),
        *[F.when(placeable, F.col(c)).alias(c) for c in columns],
    )
    first = tables.unique_statuses(narrowed, "lat", "lon", *columns)
    located = first.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))
    return tables.declare_located(located)
