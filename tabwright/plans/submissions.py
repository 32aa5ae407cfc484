"""Jobs that export label files, audit them and combine them by majority vote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwright import founders as fd
from tabwright.functions import founder_columns as fc
from tabwright.operators.ensembles import hard_vote
from tabwright.operators.label_audit import audit_label_files
from tabwright.operators.metrics import DEFAULT_THRESHOLD
from tabwright.plans.inputs import read_current_scores
from tabwright.sources.label_files import read_all_label_files, read_label_files
from tabwright.sources.output import JobOutput
from tabwright.sources.tables import Source, read_table

FILE_PREFIX = "submission"
VOTING_MODELS = ("GradientBoosting", "RandomForest", "SVM", "NeuralNetwork")


def submission_name(model: str | None = None) -> str:
    """Return the name of a model's label file."""
    return f"{FILE_PREFIX}_{model}.csv" if model else f"{FILE_PREFIX}.csv"


VOTING_FILES = tuple(map(submission_name, VOTING_MODELS))


def write_submission(
    out: JobOutput, predictions_df: DataFrame, model: str | None = None
) -> None:
    """Write founder IDs and predicted statuses as a label file."""
    out.csv(submission_name(model), predictions_df.select(fd.ID, fd.STATUS))


def publish_predictions(out: JobOutput, predictions_df: DataFrame) -> DataFrame:
    """Save the predictions, and write the test rows (all rows if ``is_train`` is absent) as the submission."""
    stored_df = out.table("predictions", predictions_df)
    write_submission(
        out,
        (
            stored_df.filter("is_train = 0")
            if "is_train" in stored_df.columns
            else stored_df
        ),
    )
    return stored_df


def tally_votes(labels_df: DataFrame) -> DataFrame:
    """Return each founder's vote counts and majority label across the four voting files. Ties count as retained."""
    votes_df = hard_vote(labels_df, fd.ID, "file_name", VOTING_FILES, fc.target() == 1)
    return votes_df.select(
        fd.ID,
        "n_votes",
        col("n_positive").alias("n_left"),
        fc.status(col("is_positive")),
    )


def hard_vote_submission(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Combine four models' label files into one submission by majority vote, matching rows on founder ID."""
    labels_df = read_label_files(spark, source, fd.SUBMISSION_ROWS, VOTING_FILES)
    return publish_predictions(JobOutput(spark, output), tally_votes(labels_df))


def submission_files_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check label files against the template for duplicates, conflicts, invalid labels and unknown or missing IDs."""
    labels_df = read_all_label_files(spark, source, fd.SUBMISSION_ROWS, FILE_PREFIX)
    return audit_label_files(
        labels_df, read_table(spark, source, fd.SUBMISSION_TEMPLATE), fd.ID, fc.target()
    )


def submission_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    model: str = "boost_leaf",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Export one model's stored scores as a submission for the template's founders, and report the unscored count."""
    scores_df = read_current_scores(spark, source).filter(col("model") == model)
    template_ids_df = read_table(spark, source, fd.SUBMISSION_TEMPLATE).select(fd.ID)
    out = JobOutput(spark, output)
    predictions_df = publish_predictions(
        out,
        template_ids_df.join(scores_df, fd.ID, "left").select(
            fd.ID, "score", fc.predict_status_inclusive(threshold)
        ),
    )
    out.report(
        "summary",
        model=model,
        n_without_score=predictions_df.filter("score is null").count(),
    )
    return predictions_df
