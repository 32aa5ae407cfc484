"""Streaming inference: score new founders and incrementally update the majority vote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright import founders as fd
from tabwright.functions import founder_columns as fc
from tabwright.learning.logistic import Logistic, LogisticModel
from tabwright.operators.metrics import DEFAULT_THRESHOLD
from tabwright.plans.baselines import MODEL_FILE
from tabwright.plans.recipes import PREPARATION_FILE, prepare_train_only
from tabwright.plans.submissions import tally_votes
from tabwright.preparation.recipe import FittedRecipe
from tabwright.sources import files
from tabwright.sources.batch_tables import UpsertTable
from tabwright.sources.output import JobOutput
from tabwright.sources.tables import Source
from tabwright.streaming.arrivals import read_stream
from tabwright.streaming.runner import run_available_now, run_foreach_batch


def score_with_stored_model(founders: DataFrame, model_dir: str) -> DataFrame:
    """Score raw founder rows, batch or streaming, with the fitted recipe and logistic model saved in ``model_dir``."""
    spark = founders.sparkSession
    features = FittedRecipe.load(
        spark, files.join(model_dir, PREPARATION_FILE)
    ).transform(founders)
    scored = LogisticModel.load(spark, files.join(model_dir, MODEL_FILE)).transform(
        features
    )
    return scored.select(fd.ID, "score", fc.predict_status_inclusive(DEFAULT_THRESHOLD))


def stream_founder_scoring(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Append a score for each incoming founder to ``predictions``, exactly once.

    The first run fits the model and saves it to ``scorer``. Later runs load it, so the same model scores all founders.
    """
    out = JobOutput(spark, output)
    founders = read_stream(source, fd.TEST, out, max_files_per_batch)
    model_dir = out.path("scorer")
    if not files.is_complete(spark, model_dir):
        prepared = prepare_train_only(spark, source)
        prepared.preparation.save(spark, files.join(model_dir, PREPARATION_FILE))
        Logistic().fit(prepared.examples()).save(
            spark, files.join(model_dir, MODEL_FILE)
        )
        files.write_text(spark, files.join(model_dir, files.SUCCESS_MARKER), "")

    scored = score_with_stored_model(founders, model_dir)
    run_available_now(
        scored.writeStream.format("parquet").option("path", out.path("predictions")),
        out,
    )
    return spark.read.schema(scored.schema).parquet(out.path("predictions"))


def stream_hard_vote(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each founder's vote counts and majority label into ``votes`` as the four models' label rows arrive."""
    out = JobOutput(spark, output)
    vote_counts = tally_votes(
        read_stream(source, fd.SUBMISSION_ROWS, out, max_files_per_batch)
    )
    votes = UpsertTable(spark, out.path("votes"), vote_counts.schema, [fd.ID])
    run_foreach_batch(vote_counts, out, votes.write)
    return votes.read()
