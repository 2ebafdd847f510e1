"""Market days for which a symbol has no usable bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.prices import is_complete


def price_gaps(raw: DataFrame, dim_ticker: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row per longest run of successive market days without a complete bar.

    A symbol is looked at from its first complete bar to its last one, or to the latest
    market day while it is active.  Market days are numbered, so a gap is a jump between
    the numbers of two bars that follow each other; days without a bar never become rows.
    ``incomplete_days`` counts the days of a gap for which only incomplete bars landed.
    """
    days = dim_date.select("trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("day"))  # bounded by the calendar
    seen = (raw.where("ticker is not null").groupBy(F.col("ticker").alias("symbol"), "trade_date").agg(F.bool_or(is_complete()).alias("usable"))
            .join(F.broadcast(days), "trade_date"))
    # Each complete bar opens a stretch, which the incomplete days up to the next one belong to.
    order = Window.partitionBy("symbol").orderBy("day")
    stretches = (seen.withColumn("stretch", F.count_if("usable").over(order)).where("stretch > 0").groupBy("symbol", "stretch")
                 .agg(F.min("day").alias("bar"), F.count_if(~F.col("usable")).alias("incomplete_days")))
    latest = days.agg(F.max("day").alias("latest"))
    active = dim_ticker.where("is_active").select("symbol", F.lit(True).alias("is_active"))
    ends = F.coalesce(F.lead("bar").over(Window.partitionBy("symbol").orderBy("stretch")), F.when(F.col("is_active"), F.col("latest") + 1))
    gaps = (stretches.join(active, "symbol", "left").join(F.broadcast(latest)).withColumn("next", ends).where("next > bar + 1"))
    at = lambda name: F.broadcast(days.select(F.col("trade_date").alias(name), F.col("day").alias(f"{name}_day")))
    return (gaps.join(at("gap_start"), F.col("gap_start_day") == F.col("bar") + 1).join(at("gap_end"), F.col("gap_end_day") == F.col("next") - 1)
            .select("symbol", "gap_start", "gap_end", (F.col("next") - F.col("bar") - 1).cast("bigint").alias("missing_days"),
                    "incomplete_days", (F.col("next") > F.col("latest")).alias("is_open")))
