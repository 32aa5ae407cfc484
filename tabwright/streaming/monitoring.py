"""Streaming model monitoring over the score log.

Scores can arrive arbitrarily late and must still be counted once, so these streams have no watermark and their state
grows with the log. State is kept in a persisted table or in RocksDB, never on the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    struct,
    try_divide,
    when,
)

from tabwright import founders as fd
from tabwright.functions import confusion
from tabwright.functions.values import is_probability
from tabwright.operators.metrics import DEFAULT_THRESHOLD, confusion_counts
from tabwright.operators.reshape import get_latest_records
from tabwright.plans.inputs import SCORE_KEYS, SCORE_ORDER, read_labels
from tabwright.runtime import materialize
from tabwright.sources.batch_tables import UpsertTable
from tabwright.sources.output import JobOutput
from tabwright.sources.tables import Source
from tabwright.streaming.arrivals import read_stream
from tabwright.streaming.runner import run_foreach_batch

METRICS_SCHEMA = (
    "model string, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double"
)
DAILY_SCHEMA = "model string, score_date date, n_events bigint, n_invalid bigint, n_left bigint, mean_score double"


def stream_confusion_matrix(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each model's confusion counts and accuracy in ``metrics`` as newer scores supersede older ones.

    Counts are updated incrementally: each batch adds its upserted scores and retracts the ones they supersede. The
    ``counted_scores`` table is the stream's only state.
    """
    out = JobOutput(spark, output)
    log = read_stream(source, fd.SCORE_LOG, out, max_files_per_batch)
    labels = materialize(read_labels(spark, source))
    state_schema = f"{fd.ID} bigint, model string, target int, score double, scored_at timestamp_ntz, score_id bigint"
    state = UpsertTable(spark, out.path("counted_scores"), state_schema, SCORE_KEYS)
    metrics = UpsertTable(
        spark, out.path("metrics"), METRICS_SCHEMA, ["model"], snapshot_every=1
    )

    def upsert_batch(batch_id: int, batch_df: DataFrame) -> None:
        latest = get_latest_records(batch_df, SCORE_KEYS, SCORE_ORDER).join(
            labels, fd.ID
        )
        version = struct(*SCORE_ORDER, "score")
        existing = state.read(before=batch_id).select(
            *SCORE_KEYS, version.alias("known")
        )
        is_newer = col("known").isNull() | (version > col("known"))
        state.write(
            batch_id,
            latest.join(existing, list(SCORE_KEYS), "left")
            .filter(is_newer)
            .drop("known"),
        )
        # A snapshot also contains unchanged scores, whose additions and retractions cancel out.
        upserted = state.read_batch(batch_id)
        retracted = state.read(before=batch_id, keys=upserted)
        signed = upserted.withColumn("sign", lit(1)).unionByName(
            retracted.withColumn("sign", lit(-1))
        )
        deltas = confusion_counts(signed, ["model"], weight=col("sign"))
        totals = (
            deltas.unionByName(metrics.read(before=batch_id).drop("accuracy"))
            .groupBy("model")
            .agg(*[F.sum(cell).alias(cell) for cell in confusion.CONFUSION_CELLS])
        )
        metrics.write(batch_id, totals.withColumn("accuracy", confusion.accuracy()))

    run_foreach_batch(
        log.filter(is_probability(col("score"))), out, upsert_batch, has_state=False
    )
    return metrics.read()


def stream_daily_predictions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each model's daily counts of events, invalid scores and predicted leavers in ``daily_predictions``.

    Events are deduplicated with an aggregation, which unlike ``dropDuplicates`` combines duplicates before the shuffle.
    An event is new if its first and last batch times are equal. Each batch merges its new events into the daily totals.
    """
    out = JobOutput(spark, output)
    log = read_stream(source, fd.SCORE_LOG, out, max_files_per_batch)
    daily = UpsertTable(
        spark, out.path("daily_predictions"), DAILY_SCHEMA, ["model", "score_date"]
    )
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    new_events = (
        log.withColumn("batch_time", current_timestamp())
        .groupBy(log.columns)
        .agg(is_new)
        .filter("is_new")
    )

    def upsert_batch(batch_id: int, batch_df: DataFrame) -> None:
        valid_score = when(is_probability(col("score")), col("score"))
        deltas = batch_df.groupBy(
            "model", col("scored_at").cast("date").alias("score_date")
        ).agg(
            count("*").alias("n_events"),
            count_if(valid_score.isNull()).alias("n_invalid"),
            count_if(valid_score >= DEFAULT_THRESHOLD).alias("n_left"),
            avg(valid_score).alias("mean_score"),
        )
        n_valid = col("n_events") - col("n_invalid")
        totals = [
            F.sum(name).alias(name) for name in ("n_events", "n_invalid", "n_left")
        ]
        mean = try_divide(F.sum(n_valid * col("mean_score")), F.sum(n_valid)).alias(
            "mean_score"
        )
        merged = (
            deltas.unionByName(daily.read(before=batch_id, keys=deltas))
            .groupBy(daily.keys)
            .agg(*totals, mean)
        )
        daily.write(batch_id, merged)

    run_foreach_batch(new_events, out, upsert_batch)
    return daily.read()
