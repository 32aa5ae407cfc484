"""Jobs that build feature tables from the founder tables, one per preprocessing recipe."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabwright import founders as fd
from tabwright.functions import founder_columns as fc
from tabwright.learning.examples import Examples, deduplicate_with_weights
from tabwright.operators.reshape import IS_TRAIN
from tabwright.operators.splits import stratified_folds, stratified_split
from tabwright.plans.inputs import read_founders, read_train
from tabwright.preparation import founder_recipes
from tabwright.preparation.recipe import FittedRecipe, Recipe
from tabwright.runtime import run_concurrently, materialize, union_all
from tabwright.sources.output import JobOutput
from tabwright.sources.tables import Source

PREPARATION_FILE = "preparation.json"


@dataclass(frozen=True)
class PreparedDataset:
    """A fitted recipe with its raw training rows and the raw test or holdout rows to score.

    ``is_clean`` indicates that the training rows are already labelled and deduplicated, which avoids a shuffle.
    """

    preparation: FittedRecipe
    raw_train: DataFrame
    raw_unseen: DataFrame | None = None
    is_clean: bool = False

    def train(self) -> DataFrame:
        """Return the features of all training rows."""
        return self.preparation.transform(self.raw_train)

    def unseen(self) -> DataFrame:
        """Return the features of the test or holdout rows."""
        return self.preparation.transform(self.raw_unseen)

    def labelled(self) -> DataFrame:
        """Return one raw row per labelled founder, with its occurrence count as ``weight``."""
        return (
            self.raw_train
            if self.is_clean
            else deduplicate_with_weights(self.raw_train, fd.ID)
        )

    def examples(
        self, n_folds: int | None = None, founders: DataFrame | None = None
    ) -> Examples:
        """Build training examples from the ``labelled`` rows, or from the subset given in ``founders``.

        Rows are deduplicated and assigned to folds before the recipe is applied, which shuffles far less data.
        """
        founders = self.labelled() if founders is None else founders
        if n_folds:
            founders = stratified_folds(materialize(founders), fd.ID, n_folds=n_folds)
        return Examples.of(self.preparation.transform(founders), fd.ID)


def prepare(spark: SparkSession, source: Source, recipe: Recipe) -> PreparedDataset:
    """Fit a recipe for scoring the test table."""
    founders_df = read_founders(spark, source)
    train_df = founders_df.filter(f"{IS_TRAIN} = 1")
    test_df = founders_df.filter(f"{IS_TRAIN} = 0")
    return PreparedDataset(recipe.fit(founders_df), train_df, test_df)


def prepare_train_only(spark: SparkSession, source: Source) -> PreparedDataset:
    """Fit the ``TRAIN_FITTED`` recipe, which does not need the test table."""
    train_df = read_train(spark, source).withColumns(
        {IS_TRAIN: lit(1), "target": fc.target()}
    )
    return PreparedDataset(founder_recipes.TRAIN_FITTED.fit(train_df), train_df)


def prepare_holdout(spark: SparkSession, source: Source) -> PreparedDataset:
    """Clean the training table and hold out 20% of it to evaluate models fitted on the rest."""
    labelled_df = founder_recipes.clean_training_data(read_train(spark, source)).filter(
        "target is not null"
    )
    split_df = materialize(stratified_split(labelled_df, fd.ID))
    fitted_recipe = founder_recipes.CLEAN_HOLDOUT.fit(split_df)
    return PreparedDataset(
        fitted_recipe,
        split_df.filter("not is_holdout"),
        split_df.filter("is_holdout"),
        is_clean=True,
    )


def _write_features(
    spark: SparkSession,
    dataset: PreparedDataset,
    output: str | None,
    unseen: str = "test",
) -> DataFrame:
    out = JobOutput(spark, output)
    out.report("feature_names", names=dataset.preparation.feature_names())
    dataset.preparation.save(spark, out.path(PREPARATION_FILE))
    table_builders = {
        "train_features": dataset.train,
        f"{unseen}_features": dataset.unseen,
    }
    return union_all(
        run_concurrently(
            spark, lambda name: out.table(name, table_builders[name]()), table_builders
        )
    )


def recipe_train_fitted(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write features using medians, scaling and categories fitted on train only, and save these for new data."""
    return _write_features(
        spark, prepare(spark, source, founder_recipes.TRAIN_FITTED), output
    )


def recipe_clean_holdout(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the cleaned training table as scaled features, with a stratified 80/20 split."""
    return _write_features(
        spark, prepare_holdout(spark, source), output, unseen="holdout"
    )


def recipe_keep_all_rows(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write features built from all attributes for every train and test row."""
    return _write_features(
        spark, prepare(spark, source, founder_recipes.KEEP_ALL_ROWS), output
    )


def recipe_pruned(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write features with uninformative attributes dropped and revenue log-transformed."""
    return _write_features(
        spark, prepare(spark, source, founder_recipes.PRUNED), output
    )


def recipe_interactions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write features that include revenue efficiency, prior experience and burnout."""
    return _write_features(
        spark, prepare(spark, source, founder_recipes.INTERACTIONS), output
    )


def recipe_log_revenue(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write features with log-transformed revenue and neutral defaults for unknown values."""
    return _write_features(
        spark, prepare(spark, source, founder_recipes.LOG_REVENUE), output
    )
