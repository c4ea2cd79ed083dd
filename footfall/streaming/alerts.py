"""Alert when a day's running quarantine rate exceeds a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.ratios import exceeds_percent
from footfall.operators.cleaning import classify_lines
from footfall.operators.dedupe import dedupe_last
from footfall.operators.quality import QUARANTINE_LIMIT_PCT, count_lines
from footfall.rules import CleaningRules
from footfall.runtime import cached, repartition_if_needed
from footfall.sources.layers import Layer, get_partition_values
from footfall.streaming.runner import Schedule


def status_layer(root: str) -> Layer:
    """Return the layer of daily running counts, with one row per drop file, partitioned by day and micro-batch."""
    columns = "day date, source_file string, lines_so_far bigint, quarantined_so_far bigint, alert boolean"
    return Layer(root, f"{columns}, micro_batch bigint", ("day", "micro_batch"))


def get_latest_status(status: DataFrame) -> DataFrame:
    """Return the latest ``status_layer`` row for each file, since a file's parts can span several batches."""
    return dedupe_last(status, ["day", "source_file"], ["micro_batch"]).drop(
        "micro_batch"
    )


def stream_quarantine_alert(
    lines: DataFrame,
    status: Layer,
    schedule: Schedule,
    rules: CleaningRules = CleaningRules(),
    limit_pct: float = QUARANTINE_LIMIT_PCT,
) -> StreamingQuery:
    """Append a row to a ``status_layer`` for each file. Files must arrive in file name order."""
    running_window = Window.partitionBy("day").orderBy("source_file")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            count_lines(
                classify_lines(repartition_if_needed(batch), rules),
                by=["day", "source_file"],
            )
        ) as file_counts:
            previous_status = status.read(
                batch.sparkSession, get_partition_values(file_counts, "day")
            ).filter(f"micro_batch < {batch_id}")
            # Seed the running sums with totals from previous batches, in a row whose null source_file sorts first.
            previous_totals = previous_status.groupBy("day").agg(
                F.max("lines_so_far").alias("lines"),
                F.max("quarantined_so_far").alias("quarantined"),
            )
            running_totals = file_counts.unionByName(
                previous_totals, allowMissingColumns=True
            ).withColumns(
                {
                    f"{metric}_so_far": F.sum(metric).over(running_window)
                    for metric in ("lines", "quarantined")
                }
            )
            alert = exceeds_percent("quarantined_so_far", "lines_so_far", limit_pct)
            rows = running_totals.filter("source_file IS NOT NULL")
            status.write(
                rows.withColumns({"alert": alert, "micro_batch": lit(batch_id)})
            )

    return schedule.start(lines, process_batch)
