"""Jobs that clean, union and split the founder tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tabwright import founders as fd
from tabwright.functions import founder_columns as fc
from tabwright.operators import cleaning, reshape, splits
from tabwright.plans.inputs import read_founders, read_labels, read_train
from tabwright.preparation import founder_recipes
from tabwright.runtime import run_concurrently
from tabwright.sources.output import JobOutput
from tabwright.sources.tables import Source

COLUMNS_WITH_MISSING_VALUES = (
    fd.REVENUE,
    fd.DEPENDENTS,
    fd.STARTUP_AGE,
    fd.WORK_LIFE,
    fd.SATISFACTION,
    fd.TEAM_SIZE,
    fd.STATUS,
)
UNUSED_COLUMNS = (fd.VISIBILITY, fd.INNOVATION)


def clean_founders(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the cleaned training table: deduplicate, drop invalid ages, impute missing values and encode the label."""
    job_output = JobOutput(spark, output)
    cleaned_df = job_output.table(
        "clean_founders", founder_recipes.clean_training_data(read_train(spark, source))
    )
    preview = [row.asDict() for row in reshape.preview(cleaned_df, fd.ID).collect()]
    job_output.report(
        "summary",
        n_rows=cleaned_df.count(),
        n_columns=len(cleaned_df.columns),
        preview=preview,
    )
    return cleaned_df


def validity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the founders that cleaning drops for an invalid age or tenure, with the rejection reason."""
    violations_df = cleaning.rule_violations(
        read_train(spark, source), fc.validation_rules()
    )
    return violations_df.groupBy(fd.ID, fd.AGE, fd.TENURE, "reason").agg(
        count("*").alias("n_rows")
    )


def complete_cases(spark: SparkSession, source: Source) -> DataFrame:
    """Return the training rows with no missing values in the commonly incomplete columns."""
    return cleaning.complete_cases(
        read_train(spark, source).select(fd.ID, *COLUMNS_WITH_MISSING_VALUES),
        COLUMNS_WITH_MISSING_VALUES,
    )


def duplicate_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate training records, including those with different IDs, which full-row deduplication misses."""
    duplicates_df = cleaning.duplicate_groups(read_train(spark, source), fd.ID)
    return duplicates_df.withColumnsRenamed(
        {"first_key": "first_founder_id", "n_keys": "n_founders"}
    )


def tagged_union(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Union train and test with an ``is_train`` flag and drop unused columns; also write each split separately."""
    combined_df = reshape.drop_columns(
        read_founders(spark, source), [*UNUSED_COLUMNS, "target"]
    )
    job_output = JobOutput(spark, output)
    named_splits = zip(("train", "test"), reshape.split_by_flag(combined_df, fd.STATUS))
    run_concurrently(
        spark, lambda named_split: job_output.table(*named_split), named_splits
    )
    leading_columns = [fd.ID, reshape.IS_TRAIN]
    return combined_df.select(
        *leading_columns, *combined_df.drop(*leading_columns).columns
    )


def stratified_split(
    spark: SparkSession, source: Source, seed: int = splits.SEED
) -> DataFrame:
    """Return a reproducible, stratified 80/20 holdout split of the labelled founders."""
    return splits.stratified_split(read_labels(spark, source), fd.ID, seed=seed)


def stratified_kfold(
    spark: SparkSession, source: Source, seed: int = splits.SEED
) -> DataFrame:
    """Assign the labelled founders to five reproducible, shuffled, stratified folds."""
    return splits.stratified_folds(read_labels(spark, source), fd.ID, seed=seed)
