"""A persistent store of the latest score for each model and founder."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tabwright import founders as fd
from tabwright.functions.values import is_probability
from tabwright.operators.reshape import get_latest_records
from tabwright.plans.inputs import SCORE_KEYS, SCORE_ORDER
from tabwright.runtime import materialize
from tabwright.sources import files
from tabwright.sources.batch_tables import UpsertTable
from tabwright.sources.output import JobOutput
from tabwright.sources.tables import Source, locate, read_table


class ScoreStore:
    """Manages the ``current_scores`` and ``quarantine`` tables in an output directory.

    Merging is idempotent and does not depend on the order of the batches.
    """

    def __init__(self, out: JobOutput):
        self.current = UpsertTable(
            out.spark, out.path("current_scores"), fd.SCORE_LOG.ddl, SCORE_KEYS
        )
        self.quarantine = UpsertTable(
            out.spark, out.path("quarantine"), fd.SCORE_LOG.ddl, ["score_id"]
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert rows that have a new key or are newer than the stored row, and quarantine invalid scores."""
        is_valid = is_probability(col("score"))
        self.quarantine.append(batch_df.filter(~is_valid).dropDuplicates(["score_id"]))

        incoming_df = materialize(
            get_latest_records(batch_df.filter(is_valid), SCORE_KEYS, SCORE_ORDER)
        )
        ordering_key = struct(*SCORE_ORDER)
        stored_df = self.current.read(keys=incoming_df).select(
            *SCORE_KEYS, ordering_key.alias("stored")
        )
        joined_df = incoming_df.join(stored_df, list(SCORE_KEYS), "left")
        self.current.append(
            joined_df.filter(col("stored").isNull() | (ordering_key > col("stored")))
        )


def _build_period_filters(score_log_df: DataFrame, n_periods: int) -> list[Column]:
    """Build range filters that split the score log into equal-length periods and are pushed down to the scan."""
    scored_at = col("scored_at")
    min_ts, max_ts = score_log_df.agg(F.min(scored_at), F.max(scored_at)).first()
    if min_ts is None:
        return []
    bounds = [
        lit(str(min_ts + (max_ts - min_ts) * i / n_periods)).cast("timestamp_ntz")
        for i in range(n_periods)
    ]
    return [
        *((scored_at >= start) & (scored_at < end) for start, end in pairwise(bounds)),
        scored_at >= bounds[-1],
    ]


def current_scores_upsert(
    spark: SparkSession, source: Source, output: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Upsert the score log into the store in time-based batches. A restart on the same log skips completed batches."""
    score_log_df = read_table(spark, source, fd.SCORE_LOG)
    out = JobOutput(spark, output)
    store = ScoreStore(out)
    fingerprint = files.compute_fingerprint(spark, locate(spark, source, fd.SCORE_LOG))
    for batch_number, period_filter in enumerate(
        _build_period_filters(score_log_df, n_batches), 1
    ):
        marker_path = out.path(f"merged/{fingerprint}_{batch_number}_of_{n_batches}")
        if not files.exists(spark, marker_path):
            store.merge(score_log_df.filter(period_filter))
            files.write_text(spark, marker_path, "")
    return store.current.read().select(*SCORE_KEYS, "score_id", "score")
