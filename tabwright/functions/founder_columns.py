"""Row-level expressions over the founder columns: category encodings, derived features and validation rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    log1p,
    try_divide,
    try_subtract,
    when,
)

from tabwright import founders as fd
from tabwright.functions.values import clip_lower, finite, lookup

# Avoids division by zero in the tenure ratio for a startup founded this year.
TENURE_EPSILON = 1e-6


def target() -> Column:
    """Encode the target: 1 if the founder left, 0 if they stayed, null for any other status."""
    return lookup(col(fd.STATUS), fd.TARGET_CODES).alias("target")


def is_labelled() -> Column:
    """Check whether the status exactly matches one of the two class labels."""
    return col(fd.STATUS).isin(fd.LEFT, fd.STAYED)


def status(will_leave: Column) -> Column:
    """Convert a boolean prediction to a status label, preserving nulls."""
    return when(will_leave, fd.LEFT).when(~will_leave, fd.STAYED).alias(fd.STATUS)


def predict_status_inclusive(threshold: Column | float) -> Column:
    """Predict the status from the ``score`` column. A score equal to the threshold predicts ``Left``."""
    return status(col("score") >= threshold)


def predict_status_exclusive(neutral_score: float) -> Column:
    """Predict the status from the ``score`` column. A score equal to ``neutral_score`` predicts ``Stayed``."""
    return status(col("score") > neutral_score)


def flag_code(name: str) -> Column:
    """Encode No as 0, Yes as 1 and anything else as null."""
    return lookup(col(name), fd.FLAG_CODES)


def flag_code_or_no(name: str) -> Column:
    """Encode Yes as 1 and anything else as 0."""
    return lookup(col(name), fd.FLAG_CODES, default=fd.FLAG_CODES["No"])


def stage_code(name: str) -> Column:
    """Encode the startup stage from 1 to 4. Unknown stages default to 1."""
    return lookup(col(name), fd.STAGE_CODES, default=fd.STAGE_CODES["Entry"])


def rating_0_5(name: str) -> Column:
    """Encode a rating from 0 to 5, ranking unknown values lowest (0)."""
    return lookup(
        col(name), fd.RATING_CODES_0_5, default=fd.RATING_CODES_0_5[fd.UNKNOWN]
    )


def rating_0_4(name: str) -> Column:
    """Encode a rating from 0 to 4, treating unknown values as neutral (2)."""
    return lookup(
        col(name), fd.RATING_CODES_0_4, default=fd.RATING_CODES_0_4[fd.UNKNOWN]
    )


def ordinal_code(name: str) -> Column:
    """Ordinal-encode a rating, using -1 for unlisted values. Null is also -1 unless the levels include ``MISSING``."""
    level_codes = {level: code for code, level in enumerate(fd.RATING_LEVELS[name])}
    return lookup(coalesce(name, lit(fd.MISSING)), level_codes, default=-1)


def clipped_age() -> Column:
    """Return the age, clipped to a lower bound of ``MIN_AGE``."""
    return clip_lower(col(fd.AGE), fd.MIN_AGE)


def prior_experience() -> Column:
    """Return the age on joining the startup, computed from the raw age."""
    return try_subtract(fd.AGE, fd.TENURE)


def start_age() -> Column:
    """Return the age on joining the startup, computed from the clipped age."""
    return try_subtract(clipped_age(), fd.TENURE)


def age_at_founding() -> Column:
    """Return the founder's age when the startup was founded."""
    return finite(fd.AGE) - finite(fd.STARTUP_AGE)


def tenure_ratio() -> Column:
    """Return the founder's tenure as a fraction of the startup's age."""
    return try_divide(finite(fd.TENURE), finite(fd.STARTUP_AGE) + TENURE_EPSILON)


def unhappy_overtime() -> Column:
    """Return the overtime flag weighted by dissatisfaction, or null if satisfaction is unknown."""
    return flag_code_or_no(fd.OVERTIME) * lookup(
        col(fd.SATISFACTION), fd.DISSATISFACTION_SCORES
    )


def log_revenue() -> Column:
    """Return ln(1 + revenue) to reduce right skew, or null where it is undefined."""
    return log1p(fd.REVENUE)


def revenue_efficiency() -> Column:
    """Return log revenue divided by (startup age + 1)."""
    return try_divide(log_revenue(), col(fd.STARTUP_AGE) + 1)


def satisfaction_score() -> Column:
    """Encode satisfaction from 0 to 4. Nulls are treated as neutral, but unmapped values return null."""
    return lookup(coalesce(fd.SATISFACTION, lit(fd.UNKNOWN)), fd.RATING_CODES_0_4)


def burnout_index() -> Column:
    """Return the overtime flag weighted inversely by satisfaction."""
    return flag_code(fd.OVERTIME) / (satisfaction_score() + 1)


def validation_rules() -> dict[str, Column]:
    """Return the ordered conditions that a valid founder record must satisfy, keyed by failure reason."""
    return {
        "age_missing": col(fd.AGE).isNotNull(),
        "under_18": col(fd.AGE) >= fd.MIN_AGE,
        "tenure_missing": col(fd.TENURE).isNotNull(),
        "started_before_16": try_subtract(fd.AGE, lit(fd.MIN_START_AGE))
        >= col(fd.TENURE),
    }
