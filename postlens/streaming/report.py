"""What became of every post of a run: counted, late, or in a window that is still open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.sampling import DEFAULT_SEED, draw_key
from postlens.functions.time import window_end, window_start
from postlens.operators.quality import arrival_watermarks
from postlens.sources.files import child_names
from postlens.streaming.arrivals import DELAY_SECONDS, advance, first_deliveries, newest_micros
from postlens.streaming.feed import run, wait


def stream_run_report(
    spark: SparkSession,
    feed: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    seed: int = DEFAULT_SEED,
    k: int = 10,
    seconds: int = 60,
) -> DataFrame:
    """One row per window that any post of the feed belongs to, after all runs over this ``checkpoint``.

    ``counted`` and ``late`` are its posts by their first delivery, ``geotagged`` the counted ones with a geotag, and
    ``preview`` holds ``k`` draws with replacement from these. ``still_open`` windows end after the final watermark.
    A batch adds its own part of each window to ``table``, so late posts find their window however old it is. The
    previews of all windows are printed at the end of the run.
    """
    drawn = [f"draw_{d}" for d in range(1, k + 1)]

    def write(batch: DataFrame, batch_id: int) -> None:
        before = newest_micros(spark, table, batch_id - 1)
        newest = advance(batch, before)
        if newest is None:
            return
        marked = arrival_watermarks(batch, DELAY_SECONDS, newest_micros=before)
        with first_deliveries(spark, marked, batch_id, f"{checkpoint}/ids") as new:
            first = new.withColumn("window_start", window_start("created_at", seconds))
            late = F.coalesce(window_end("window_start", seconds) <= F.col("watermark"), F.lit(False))
            posts = first.select("window_start", "status_id", late.alias("late"), (~late & F.col("tagged")).alias("shown"))
            draws = [
                F.min(F.when(F.col("shown"), F.struct(draw_key(seed, "status_id", draw=d).alias("key"), "status_id"))).alias(name)
                for d, name in enumerate(drawn, 1)
            ]
            parts = posts.groupBy("window_start").agg(
                F.count_if(~F.col("late")).alias("counted"), F.count_if("late").alias("late"), F.count_if("shown").alias("geotagged"), *draws
            )
            parts.write.mode("overwrite").parquet(f"{table}/{batch_id}/newest={newest}")

    posts = feed.select("status_id", "created_at", "received_at", F.col("geo").isNotNull().alias("tagged"))
    wait(run(posts.writeStream.option("checkpointLocation", f"{checkpoint}/progress").foreachBatch(write), trigger))
    last = max(map(int, child_names(spark, table)), default=None)
    draw = "struct<key: bigint, status_id: bigint>"
    schema = "window_start timestamp, counted long, late long, geotagged long, " + ", ".join(f"{name} {draw}" for name in drawn)
    parts = spark.createDataFrame([], schema)
    if last is not None:
        parts = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(table)
    final = F.timestamp_micros(F.lit((newest_micros(spark, table, last) or 0) - DELAY_SECONDS * 1_000_000) if last is not None else F.lit(0))
    report = parts.groupBy("window_start").agg(
        *[F.sum(c).alias(c) for c in ("counted", "late", "geotagged")],
        F.array_compact(F.array(*[F.min(name)["status_id"] for name in drawn])).alias("preview"),
    ).select("window_start", "counted", "late", "geotagged", (window_end("window_start", seconds) > final).alias("still_open"), "preview")
    for row in report.orderBy("window_start").toLocalIterator():
        print(f"{row['window_start']}: {row['preview']}{' (open)' if row['still_open'] else ''}")
    return report
