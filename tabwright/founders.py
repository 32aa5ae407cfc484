"""Table schemas, column groups and category encodings for the founder-retention dataset."""

from __future__ import annotations

from tabwright.sources.csv_lines import LINE_COLUMNS
from tabwright.sources.tables import Table

ID = "founder_id"
STATUS = "retention_status"
LEFT = "Left"
STAYED = "Stayed"
UNKNOWN = "Unknown"
MISSING = "Missing"

AGE = "founder_age"
TENURE = "years_with_startup"
REVENUE = "monthly_revenue_generated"
DEPENDENTS = "num_dependents"
STARTUP_AGE = "years_since_founding"
WORK_LIFE = "work_life_balance_rating"
SATISFACTION = "venture_satisfaction"
PERFORMANCE = "startup_performance_rating"
REPUTATION = "startup_reputation"
VISIBILITY = "founder_visibility"
GENDER = "founder_gender"
ROLE = "founder_role"
OVERTIME = "working_overtime"
EDUCATION = "education_background"
PERSONAL_STATUS = "personal_status"
STAGE = "startup_stage"
TEAM_SIZE = "team_size_category"
REMOTE = "remote_operations"
LEADERSHIP = "leadership_scope"
INNOVATION = "innovation_support"

NUMERIC_TYPES = {
    AGE: "bigint",
    TENURE: "bigint",
    REVENUE: "double",
    "funding_rounds_led": "bigint",
    "distance_from_investor_hub": "bigint",
    DEPENDENTS: "double",
    STARTUP_AGE: "double",
}
NUMERIC_COLUMNS = tuple(NUMERIC_TYPES)
RATING_COLUMNS = (WORK_LIFE, SATISFACTION, PERFORMANCE, REPUTATION, VISIBILITY)
NOMINAL_COLUMNS = (
    GENDER,
    ROLE,
    OVERTIME,
    EDUCATION,
    PERSONAL_STATUS,
    STAGE,
    TEAM_SIZE,
    REMOTE,
    LEADERSHIP,
    INNOVATION,
)
FLAG_COLUMNS = (OVERTIME, REMOTE, LEADERSHIP, INNOVATION)
CATEGORICAL_COLUMNS = RATING_COLUMNS + NOMINAL_COLUMNS
ATTRIBUTE_COLUMNS = NUMERIC_COLUMNS + CATEGORICAL_COLUMNS

TEST = Table(
    "founders_test",
    {ID: "bigint", **NUMERIC_TYPES, **dict.fromkeys(CATEGORICAL_COLUMNS, "string")},
    "test",
)
TRAIN = Table("founders_train", {**TEST.columns, STATUS: "string"}, "train")
CSV_LINES = Table("founder_csv_lines", LINE_COLUMNS)
SUBMISSION_TEMPLATE = Table(
    "submission_template", {ID: "bigint", STATUS: "string"}, "sample_submission"
)
SUBMISSION_ROWS = Table(
    "submission_rows", {ID: "bigint", "file_name": "string", STATUS: "string"}
)
SCORE_LOG = Table(
    "model_scores",
    {
        "score_id": "bigint",
        ID: "bigint",
        "model": "string",
        "score": "double",
        "scored_at": "timestamp_ntz",
    },
)
MODEL_CONFIGS = Table(
    "model_configs",
    {"model": "string", "config_order": "int", "blend_weight": "double"},
)

MIN_AGE = 18
MIN_START_AGE = 16

# Category-to-code mappings. Unmapped values get the mapping's default, or null.
TARGET_CODES = {STAYED: 0, LEFT: 1}
FLAG_CODES = {"No": 0, "Yes": 1}
STAGE_CODES = {"Entry": 1, "Mid": 2, "Senior": 3, "Growth": 3, "Established": 4}
RATING_CODES_0_5 = {
    UNKNOWN: 0,
    "Low": 1,
    "Poor": 1,
    "Below Average": 2,
    "Fair": 3,
    "Medium": 3,
    "Average": 3,
    "Good": 4,
    "High": 4,
    "Very High": 5,
    "Excellent": 5,
}
RATING_CODES_0_4 = {
    UNKNOWN: 2,
    "Low": 0,
    "Poor": 0,
    "Below Average": 1,
    "Fair": 2,
    "Medium": 2,
    "Average": 2,
    "Good": 3,
    "High": 3,
    "Very High": 4,
    "Excellent": 4,
}

# Dissatisfaction weight for each satisfaction level.
DISSATISFACTION_SCORES = {"Low": 1.0, "Medium": 0.5, "High": 0.0, "Very High": 0.0}

# Levels of each rating column, in ordinal encoding order.
RATING_LEVELS = {
    WORK_LIFE: ("Poor", "Fair", "Good", "Excellent", MISSING),
    SATISFACTION: ("Low", "Medium", "High", "Very High", MISSING),
    PERFORMANCE: ("Below Average", "Low", "Average", "High", "Excellent"),
    REPUTATION: ("Low", "Moderate", "High", "Excellent"),
    VISIBILITY: ("Low", "Medium", "High", "Very High"),
}
