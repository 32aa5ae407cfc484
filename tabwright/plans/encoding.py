"""Jobs that run each preprocessing step in isolation so that its effect can be inspected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    lit,
    when,
)

from tabwright import founders as fd
from tabwright.functions import founder_columns as fc
from tabwright.functions.values import finite
from tabwright.operators.reshape import IS_TRAIN, unpivot_text_values
from tabwright.operators.running_totals import running_totals
from tabwright.plans.inputs import read_founders, read_test, read_train
from tabwright.preparation.founder_recipes import (
    FIVE_ONE_HOT_COLUMNS,
    MISSING_RATING_DEFAULTS,
)
from tabwright.preparation.level_table import CategoryIndex
from tabwright.preparation.steps import Imputer, CategoryEncoder, Scaler
from tabwright.runtime import materialize
from tabwright.sources.output import JobOutput
from tabwright.sources.tables import Source

RATING_PREFIXES = dict(
    zip(
        fd.RATING_COLUMNS,
        ("work_life", "satisfaction", "performance", "reputation", "visibility"),
    )
)


def derived_features(spark: SparkSession, source: Source) -> DataFrame:
    """Derive age, tenure and overtime features from the raw train and test values."""
    return read_founders(spark, source).select(
        fd.ID,
        IS_TRAIN,
        fc.age_at_founding().alias("age_at_founding"),
        fc.tenure_ratio().alias("tenure_ratio"),
        fc.unhappy_overtime().alias("unhappy_overtime"),
        fc.clipped_age().alias("clipped_age"),
        fc.start_age().alias("start_age"),
    )


def interaction_features(spark: SparkSession, source: Source) -> DataFrame:
    """Derive revenue, experience and burnout features for train and test after median imputation."""
    founders_df = read_founders(spark, source)
    return (
        Imputer(medians=[fd.REVENUE, fd.STARTUP_AGE])
        .fit(founders_df)
        .transform(founders_df)
        .select(
            fd.ID,
            IS_TRAIN,
            fc.log_revenue().alias("log_revenue"),
            fc.revenue_efficiency().alias("revenue_efficiency"),
            fc.prior_experience().alias("prior_experience"),
            fc.satisfaction_score().alias("satisfaction_score"),
            fc.burnout_index().alias("burnout_index"),
        )
    )


def impute_missing(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing values per row in train and test, then impute them with the median, mode or 'Unknown'."""
    numeric_columns = (fd.REVENUE, fd.STARTUP_AGE, fd.DEPENDENTS)
    string_columns = (fd.TEAM_SIZE, *MISSING_RATING_DEFAULTS)
    missing_flags = [
        value.isNull().cast("int")
        for value in (*map(finite, numeric_columns), *map(col, string_columns))
    ]
    founders_df = read_founders(spark, source).select(
        fd.ID,
        IS_TRAIN,
        *numeric_columns,
        *string_columns,
        sum(missing_flags).alias("n_missing"),
    )
    imputer = Imputer(
        [fd.REVENUE, fd.STARTUP_AGE],
        [fd.DEPENDENTS, fd.TEAM_SIZE],
        MISSING_RATING_DEFAULTS,
    )
    return imputer.fit(founders_df).transform(founders_df)


def approx_median_impute(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing revenue with an approximate median computed in a single scan of the training set."""
    imputer = Imputer(medians=[fd.REVENUE], rank_error=0.0002).fit(
        read_train(spark, source)
    )
    was_missing = finite(fd.REVENUE).isNull().alias("was_missing")
    return imputer.transform(
        read_founders(spark, source).select(fd.ID, IS_TRAIN, was_missing, fd.REVENUE)
    )


def encode_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Encode the five ratings on both shared scales, 0-5 and 0-4."""
    return read_train(spark, source).select(
        fd.ID,
        *[
            fc.rating_0_5(name).alias(f"{prefix}_0_5")
            for name, prefix in RATING_PREFIXES.items()
        ],
        *[
            fc.rating_0_4(name).alias(f"{prefix}_0_4")
            for name, prefix in RATING_PREFIXES.items()
        ],
    )


def encode_flags_stage(spark: SparkSession, source: Source) -> DataFrame:
    """Encode the Yes/No flags, the startup stage and the label as numbers."""
    flags = [fc.flag_code(name).alias(name) for name in fd.FLAG_COLUMNS]
    return read_train(spark, source).select(
        fd.ID, *flags, fc.stage_code(fd.STAGE).alias(fd.STAGE), fc.target()
    )


def encode_ordinal(spark: SparkSession, source: Source) -> DataFrame:
    """Ordinal-encode each rating using its own category order."""
    return read_train(spark, source).select(
        fd.ID, *[fc.ordinal_code(name).alias(name) for name in fd.RATING_COLUMNS]
    )


def one_hot(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """One-hot encode the nominal test columns using the training categories, which are written to ``levels``."""
    encoder = CategoryEncoder(fd.NOMINAL_COLUMNS).fit(read_train(spark, source))
    JobOutput(spark, output).report("levels", **encoder.levels)
    indicators = concat(*fd.NOMINAL_COLUMNS).cast("array<int>").alias("indicators")
    encoded_df = encoder.transform(read_test(spark, source)).select(fd.ID, indicators)
    return encoded_df.withColumn(
        "n_unseen", len(fd.NOMINAL_COLUMNS) - array_size(array_remove("indicators", 0))
    )


def sparse_one_hot(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the nonzero indices of ``one_hot`` as ``positions``; ``levels`` is a table to support any cardinality."""
    encoder = CategoryIndex.fit(read_train(spark, source), fd.NOMINAL_COLUMNS)
    JobOutput(spark, output).table("levels", encoder.levels)
    encoded_df = encoder.with_positions(
        read_test(spark, source).select(fd.ID, *fd.NOMINAL_COLUMNS)
    )
    n_unseen = (len(fd.NOMINAL_COLUMNS) - array_size("positions")).alias("n_unseen")
    return encoded_df.select(
        fd.ID, "positions", lit(encoder.n_levels).alias("n_levels"), n_unseen
    )


def dummies_drop_first(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return each row's active dummy names, using train and test categories, and write all names to ``dummies``.

    Encoding a row needs only each column's first category and the dummy count, so any cardinality is supported.
    """
    founders_df = read_founders(spark, source)
    categories_df = materialize(
        unpivot_text_values(founders_df, FIVE_ONE_HOT_COLUMNS).distinct()
    )
    first_categories = dict(
        categories_df.groupBy("column_name").agg(F.min("value")).collect()
    )

    def build_dummy_name(name: str, category: Column) -> Column:
        return when(
            category != lit(first_categories.get(name)),
            concat(lit(f"{name}_"), category),
        )

    dummy_name = coalesce(
        *[
            when(col("column_name") == name, build_dummy_name(name, col("value")))
            for name in FIVE_ONE_HOT_COLUMNS
        ]
    )
    column_no = array_position(lit(list(FIVE_ONE_HOT_COLUMNS)), col("column_name"))
    dummies_df = categories_df.select(
        column_no.alias("column_no"), dummy_name.alias("name")
    ).na.drop()
    indexed_df = running_totals(
        dummies_df, [], ["column_no", "name"], {"place": lit(1)}
    ).select("place", "name")
    n_dummies = lit(
        JobOutput(spark, output).table("dummies", indexed_df).count()
    ).alias("n_dummies")
    active_dummies = array_compact(
        array(*[build_dummy_name(name, col(name)) for name in FIVE_ONE_HOT_COLUMNS])
    ).alias("active_dummies")
    return founders_df.select(fd.ID, IS_TRAIN, active_dummies, n_dummies)


def standard_scale(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Standardise the numeric test columns with the training means and standard deviations, written to ``scales``."""
    scaler = Scaler(exclude=[fd.ID]).fit(read_train(spark, source))
    scales = {
        name: moments and dict(zip(("mean", "deviation"), moments))
        for name, moments in scaler.moments.items()
    }
    JobOutput(spark, output).report("scales", **scales)
    return scaler.transform(read_test(spark, source).select(fd.ID, *fd.NUMERIC_COLUMNS))


def unmapped_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Find categories that the encoders would silently map to a default, with their train and test row counts.

    ``problem`` is 'no_code' for a value missing from the column's code mapping, otherwise 'test_only' for a
    category that is never seen in training.
    """
    code_mappings = {
        **dict.fromkeys(fd.RATING_COLUMNS, fd.RATING_CODES_0_5),
        **dict.fromkeys(fd.FLAG_COLUMNS, fd.FLAG_CODES),
        fd.STAGE: fd.STAGE_CODES,
    }
    is_unmapped = coalesce(
        *[
            when(col("column_name") == name, ~col("category").isin(*codes))
            for name, codes in code_mappings.items()
        ]
    )
    return (
        unpivot_text_values(
            read_founders(spark, source), fd.CATEGORICAL_COLUMNS, keep=[IS_TRAIN]
        )
        .groupBy("column_name", col("value").alias("category"))
        .agg(F.sum(IS_TRAIN).alias("n_train"), F.sum(1 - col(IS_TRAIN)).alias("n_test"))
        .withColumn(
            "problem",
            when(is_unmapped, "no_code").when(col("n_train") == 0, "test_only"),
        )
        .filter("problem is not null")
    )
