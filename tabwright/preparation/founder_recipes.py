"""Six preprocessing recipes that transform founder rows into model features. Step order affects the result."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabwright import founders as fd
from tabwright.functions import founder_columns as fc
from tabwright.operators.cleaning import keep_valid
from tabwright.operators.reshape import IS_TRAIN
from tabwright.preparation.recipe import Recipe
from tabwright.preparation.steps import (
    Assembler,
    Imputer,
    SelectColumns,
    EstimatorStep,
    CategoryEncoder,
    Scaler,
    TransformerStep,
)
from tabwright.runtime import materialize

# Columns that pass through a recipe and never become features.
PASSTHROUGH_COLUMNS = (
    fd.ID,
    "line_id",
    IS_TRAIN,
    "target",
    "is_holdout",
    "weight",
    "fold",
)
_TRAIN_FILTER = f"{IS_TRAIN} = 1"


@dataclass(eq=False)
class DeriveColumns(TransformerStep):
    """Add or replace columns. ``features`` maps each column name to a function name in ``founder_columns``."""

    features: Mapping[str, str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: getattr(fc, function_name)()
                for name, function_name in self.features.items()
            }
        )


@dataclass(eq=False)
class EncodeColumns(TransformerStep):
    """Encode string columns as numbers, using the ``founder_columns`` function named by ``coder``."""

    coder: str
    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: getattr(fc, self.coder)(name) for name in self.columns}
        )


def _derive_features(*features: str) -> DeriveColumns:
    return DeriveColumns({name: name for name in features})


def _select_attributes_except(*excluded_columns: str) -> SelectColumns:
    return SelectColumns(
        [name for name in fd.ATTRIBUTE_COLUMNS if name not in excluded_columns],
        PASSTHROUGH_COLUMNS,
    )


def _one_hot_encode_and_scale(
    one_hot_columns: Sequence[str], fit_where: str = _TRAIN_FILTER
) -> list[TransformerStep | EstimatorStep | tuple]:
    return [
        EncodeColumns("stage_code", [fd.STAGE]),
        (
            Scaler(PASSTHROUGH_COLUMNS, fit_where),
            CategoryEncoder(one_hot_columns, drop_first=True, scale_where=fit_where),
        ),
        Assembler(PASSTHROUGH_COLUMNS),
    ]


_FOUR_RATINGS = (fd.WORK_LIFE, fd.SATISFACTION, fd.PERFORMANCE, fd.REPUTATION)
_TWO_FLAGS = (fd.OVERTIME, fd.REMOTE)
_RAW_FEATURES = ("age_at_founding", "tenure_ratio", "unhappy_overtime")
_SIX_ONE_HOT_COLUMNS = (
    fd.GENDER,
    fd.EDUCATION,
    fd.PERSONAL_STATUS,
    fd.ROLE,
    fd.TEAM_SIZE,
    fd.LEADERSHIP,
)
FIVE_ONE_HOT_COLUMNS = (
    fd.GENDER,
    fd.ROLE,
    fd.EDUCATION,
    fd.PERSONAL_STATUS,
    fd.TEAM_SIZE,
)

# Missingness in self-reported well-being ratings is informative, so missing values get their own category.
MISSING_RATING_DEFAULTS = {fd.WORK_LIFE: fd.UNKNOWN, fd.SATISFACTION: fd.UNKNOWN}
_IMPUTER_WITH_TEAM_SIZE = Imputer(
    [fd.REVENUE, fd.STARTUP_AGE, fd.DEPENDENTS], [fd.TEAM_SIZE], MISSING_RATING_DEFAULTS
)
_NUMERIC_IMPUTER = Imputer(medians=[fd.REVENUE, fd.STARTUP_AGE], modes=[fd.DEPENDENTS])


def clean_training_data(train_df: DataFrame) -> DataFrame:
    """Drop duplicates and rows with invalid ages, impute missing values, and derive ``start_age`` and ``target``."""
    valid_df = materialize(keep_valid(train_df, fc.validation_rules()).dropDuplicates())
    imputed_df = _IMPUTER_WITH_TEAM_SIZE.fit(valid_df).transform(valid_df)
    return imputed_df.select(
        fd.ID, *fd.ATTRIBUTE_COLUMNS, fc.start_age().alias("start_age"), fc.target()
    )


TRAIN_FITTED = Recipe(
    _derive_features(*_RAW_FEATURES),
    SelectColumns(
        [*fd.NUMERIC_COLUMNS, *_RAW_FEATURES, *fd.RATING_COLUMNS, *fd.NOMINAL_COLUMNS],
        PASSTHROUGH_COLUMNS,
    ),
    Imputer(medians=[*fd.NUMERIC_COLUMNS, *_RAW_FEATURES], drop_empty=True),
    (Scaler(PASSTHROUGH_COLUMNS), CategoryEncoder(fd.NOMINAL_COLUMNS)),
    EncodeColumns("ordinal_code", fd.RATING_COLUMNS),
    Assembler(PASSTHROUGH_COLUMNS),
    fit_where=_TRAIN_FILTER,
)
"""Fit on training rows only, so it can also be applied to new data. Only the numeric features are scaled."""

CLEAN_HOLDOUT = Recipe(
    SelectColumns([*fd.ATTRIBUTE_COLUMNS, "start_age"], PASSTHROUGH_COLUMNS),
    EncodeColumns("rating_0_5", fd.RATING_COLUMNS),
    EncodeColumns("flag_code", fd.FLAG_COLUMNS),
    *_one_hot_encode_and_scale(FIVE_ONE_HOT_COLUMNS, fit_where="not is_holdout"),
)
"""Fit on the labelled rows from ``clean_training_data``. Requires an ``is_holdout`` column."""

KEEP_ALL_ROWS = Recipe(
    _select_attributes_except(),
    _IMPUTER_WITH_TEAM_SIZE,
    DeriveColumns({fd.AGE: "clipped_age", "start_age": "start_age"}),
    EncodeColumns("rating_0_5", fd.RATING_COLUMNS),
    EncodeColumns("flag_code", fd.FLAG_COLUMNS),
    *_one_hot_encode_and_scale(FIVE_ONE_HOT_COLUMNS),
)
"""Fit on the union of train and test. Ages are clipped rather than filtered, as every test row needs a prediction."""

PRUNED = Recipe(
    _select_attributes_except(
        fd.ROLE, fd.LEADERSHIP, fd.VISIBILITY, fd.INNOVATION, fd.TEAM_SIZE
    ),
    _NUMERIC_IMPUTER,
    DeriveColumns(
        {fd.REVENUE: "log_revenue", fd.AGE: "clipped_age", "start_age": "start_age"}
    ),
    EncodeColumns("rating_0_5", _FOUR_RATINGS),
    EncodeColumns("flag_code", _TWO_FLAGS),
    *_one_hot_encode_and_scale([fd.GENDER, fd.EDUCATION, fd.PERSONAL_STATUS]),
)
"""Fit on the union of train and test. Drops the attributes that show no association with churn."""

INTERACTIONS = Recipe(
    _select_attributes_except(fd.VISIBILITY, fd.INNOVATION),
    _NUMERIC_IMPUTER,
    _derive_features(
        "revenue_efficiency", "prior_experience", "satisfaction_score", "burnout_index"
    ),
    EncodeColumns("rating_0_4", _FOUR_RATINGS),
    EncodeColumns("flag_code", _TWO_FLAGS),
    *_one_hot_encode_and_scale(_SIX_ONE_HOT_COLUMNS),
)
"""Fit on the union of train and test. Adds pairwise interaction features."""

LOG_REVENUE = Recipe(
    _select_attributes_except(fd.VISIBILITY, fd.INNOVATION),
    _NUMERIC_IMPUTER,
    DeriveColumns({fd.REVENUE: "log_revenue"}),
    EncodeColumns("rating_0_4", _FOUR_RATINGS),
    EncodeColumns("flag_code_or_no", _TWO_FLAGS),
    *_one_hot_encode_and_scale(_SIX_ONE_HOT_COLUMNS),
)
"""Fit on the union of train and test. Unknown ratings default to neutral and unknown flags to No. Adds no features."""
