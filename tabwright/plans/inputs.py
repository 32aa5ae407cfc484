"""Input readers shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabwright import founders as fd
from tabwright.functions import founder_columns as fc
from tabwright.functions.values import is_probability
from tabwright.operators.ensembles import pivot_scores
from tabwright.operators.reshape import get_latest_records, tagged_union
from tabwright.runtime import collect_bounded
from tabwright.sources.tables import MissingInputError, Source, locate, read_table

MAX_MODELS = 1_000
SCORE_KEYS = (fd.ID, "model")
SCORE_ORDER = ("scored_at", "score_id")


def read_train(spark: SparkSession, source: Source) -> DataFrame:
    """Read the raw training table."""
    return read_table(spark, source, fd.TRAIN)


def read_test(spark: SparkSession, source: Source) -> DataFrame:
    """Read the test table of founders to score."""
    return read_table(spark, source, fd.TEST)


def read_founders(spark: SparkSession, source: Source) -> DataFrame:
    """Union train and test with an ``is_train`` flag and encode the label as ``target``."""
    if locate(spark, source, fd.TRAIN) == locate(spark, source, fd.TEST):
        raise MissingInputError(
            f"{fd.TRAIN.name} and {fd.TEST.name} must be two tables, but {source} is one."
        )
    combined_df = tagged_union(
        read_train(spark, source), read_test(spark, source), fd.STATUS, fd.UNKNOWN
    )
    return combined_df.withColumn("target", fc.target())


def read_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return one ``(founder_id, target)`` row per labelled founder."""
    return (
        read_train(spark, source)
        .filter(fc.is_labelled())
        .groupBy(fd.ID)
        .agg(F.max(fc.target()).alias("target"))
    )


def read_valid_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Read the score log records whose score is a valid probability."""
    return read_table(spark, source, fd.SCORE_LOG).filter(is_probability(col("score")))


def read_current_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest valid score log record for each founder and model."""
    return get_latest_records(read_valid_scores(spark, source), SCORE_KEYS, SCORE_ORDER)


def read_labelled_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``(model, target, score)`` for the latest scores of labelled founders."""
    scores_df = read_current_scores(spark, source)
    return scores_df.join(read_labels(spark, source), fd.ID).select(
        "model", "target", "score"
    )


def read_aligned_scores(
    spark: SparkSession, source: Source, models: Sequence[str]
) -> DataFrame:
    """Pivot the given models' latest scores into ``scores``, one row per founder, using a single shuffle."""
    return pivot_scores(read_valid_scores(spark, source), [fd.ID], models, SCORE_ORDER)


def read_model_configs(spark: SparkSession, source: Source) -> list[Row]:
    """Collect the model configs, sorted by ``config_order``."""
    configs = collect_bounded(
        read_table(spark, source, fd.MODEL_CONFIGS), MAX_MODELS, "configured models"
    )
    return sorted(configs, key=lambda config: config.config_order)
