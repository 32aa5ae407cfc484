"""Small tables of edge-case rows. All content, including the malformed CSV, is synthetic test data."""

import random
from datetime import datetime, timedelta

from tabwright import founders as fd
from tabwright.plans.submissions import VOTING_FILES
from tabwright.sources.tables import Table
from tests.helpers import write_table

NAN, INF = float("nan"), float("inf")
MODELS = ("logistic", "mlp", "nbayes", "boost_leaf", "boost_sampled", "boost_depth")
RATING_TEXTS = (*fd.RATING_CODES_0_5, "Moderate", "Missing", "High ", "low", None)
FLAG_TEXTS = ("Yes", "No", "Yes", "No", "yes", None)

VALUES_BY_COLUMN = {
    fd.AGE: (None, 0, 17, 18, 120, *range(25, 60)),
    fd.TENURE: (None, 50, *range(10)),
    fd.REVENUE: (
        None,
        NAN,
        INF,
        -INF,
        -1.0,
        -7.5,
        0.0,
        9e6,
        *(137.25 * step for step in range(1, 40)),
    ),
    "funding_rounds_led": (0, 0, 0, 0, 0, 0, 0, 0, 1, 9),
    "distance_from_investor_hub": (7,),
    fd.DEPENDENTS: (None, NAN, 0.0, 1.0, 2.0),
    fd.STARTUP_AGE: (None, NAN, -1.0, 0.0, -1e-6, 3.0, 8.0, 21.0),
    **dict.fromkeys(fd.RATING_COLUMNS, RATING_TEXTS),
    fd.GENDER: ("Female", "female", "Male", None),
    fd.ROLE: (
        "CEO",
        "ceo",
        "Gérant",
        "Gérant",
        "ＣEO",
        "\U0001f680",
        "a.b`c",
        "${x}'\\",
        "x" * 700,
        "",
    ),
    fd.OVERTIME: FLAG_TEXTS,
    fd.EDUCATION: ("School",),
    fd.PERSONAL_STATUS: (None,),
    fd.STAGE: (*fd.STAGE_CODES, "entry", None),
    fd.TEAM_SIZE: ("Small", "Large", " ", None),
    fd.REMOTE: FLAG_TEXTS,
    fd.LEADERSHIP: ("Yes", "No"),
    fd.INNOVATION: FLAG_TEXTS,
    fd.STATUS: (*[fd.LEFT, fd.STAYED] * 8, "left", fd.UNKNOWN, None),
}

CSV_FILES = {
    "shuffled.csv": [
        'founder_role,"founder_id",comment,monthly_revenue_generated,founder_age',
        '"VP, ""Sales""",1,fine,1.5e3,+40',
        '"VP, ""Sales""",1,fine,1.5e3,+40',
        ' CEO ,"2","NA","",-0',
        "short,3",
        "",
        " ",
        '"' + "long, " * 20_000 + '",4',
        "CEO,5,x,1,2,too many",
        '"unclosed,6',
        'in"side,7',
        '"after"wards,8',
        "CEO,9,x,12k,40",
        "CEO,10,x,1e999,40",
        "CEO,11,x,1,40.0",
        "CEO,12,x, 1,40",
        "CEO,9223372036854775808",
        "CEO,-9223372036854775808,x,#N/A N/A,",
        "CEO,null",
        'founder_role,"founder_id",comment,monthly_revenue_generated,founder_age',
    ],
    "header only.csv": ["founder_id,founder_age"],
    "tidy+1.csv": [
        "founder_id,founder_age,num_dependents,empty",
        "20,30,1,",
        "21,,99999999999999999999,NA",
    ],
}


def build_csv_line_rows():
    numbered_lines = [
        (name, line_no, text)
        for name, lines in CSV_FILES.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return [
        dict(zip(fd.CSV_LINES.columns, (line_id, *line)))
        for line_id, line in enumerate(numbered_lines)
    ]


def _generate_scores(rng, founder_ids):
    score_values = (
        None,
        NAN,
        -0.1,
        1.5,
        0.0,
        0.005,
        0.01,
        0.5,
        0.99,
        1.0,
        *(step / 32 for step in range(32)),
    )
    events = [(founder_id, model) for founder_id in founder_ids for model in MODELS] * 2
    events += [(founder_ids[0], "mlp")] * len(events) + [
        (founder_ids[1], "retired"),
        (-5, "MLP"),
    ]
    return [
        {
            "score_id": score_id,
            fd.ID: founder_id,
            "model": model,
            "score": rng.choice(score_values),
            "scored_at": datetime(2026, 3, 28, 23, 59, 59)
            + timedelta(seconds=rng.choice((0, 1, 9000, 86400))),
        }
        for score_id, (founder_id, model) in enumerate(events)
    ]


def write_edge_case_tables(output_dir):
    """Write all input tables, skewed so one founder has a third of the training rows and half of the score log."""
    rng = random.Random(7)
    founders = [
        {
            fd.ID: 2**40 + 3 * i,
            **{name: rng.choice(values) for name, values in VALUES_BY_COLUMN.items()},
        }
        for i in range(160)
    ]
    train, test = founders[:120], founders[120:]
    test[0][fd.ROLE], test[1][fd.LEADERSHIP] = "Advisor", None
    near_duplicates = [{**train[5], fd.ID: 1}]
    near_duplicates += [
        {**train[6], fd.ID: 2, fd.DEPENDENTS: NAN},
        {**train[6], fd.ID: 3, fd.DEPENDENTS: None},
    ]
    write_table(
        output_dir, fd.TRAIN, train + [train[0]] * 60 + train[1:4] + near_duplicates
    )
    write_table(output_dir, fd.TEST, test)
    write_table(
        output_dir,
        fd.SUBMISSION_TEMPLATE,
        [{**founder, fd.STATUS: fd.STAYED} for founder in test],
    )
    write_table(output_dir, fd.CSV_LINES, build_csv_line_rows())

    scores = _generate_scores(rng, [founder[fd.ID] for founder in founders])
    write_table(output_dir, fd.SCORE_LOG, scores + scores[::9])
    weights = (1.0, None, 0.0, 3.0, INF, 2.5)
    configs = [
        dict(zip(fd.MODEL_CONFIGS.columns, row))
        for row in zip(MODELS, (6, 5, 4, 3, 2, 1), weights)
    ]
    write_table(output_dir, fd.MODEL_CONFIGS, configs)

    labels = [
        {
            fd.ID: founder[fd.ID],
            "file_name": name,
            fd.STATUS: rng.choice(VALUES_BY_COLUMN[fd.STATUS]),
        }
        for name in (*VOTING_FILES[:3], "submission_svm.csv")
        for founder in rng.choices(founders[115:], k=60)
    ]
    labels += [
        {**founder, "file_name": "submission_valid.csv", fd.STATUS: fd.LEFT}
        for founder in test
    ]
    write_table(output_dir, fd.SUBMISSION_ROWS, labels)

    columns = {
        "id": "int",
        "value": "double",
        "a.b c": "string",
        "count": "bigint",
        "at": "timestamp_ntz",
    }
    values = [
        (1, 0.0, "", None, None),
        (1, -0.0, "y" * 90, None, datetime(2026, 1, 1)),
        (2, NAN, "nan", 5, None),
    ]
    values += [
        (None, INF, "y" * 89 + "z", None, datetime(2026, 1, 1)),
        (4, None, None, None, None),
    ]
    for name in ("orders", "lineitem", "events"):
        write_table(
            output_dir,
            Table(name, columns),
            [dict(zip(columns, row)) for row in values],
        )
    write_table(
        output_dir,
        Table("documents", {"text": "string"}),
        [{"text": "a"}, {"text": "A"}, {}],
    )
    return str(output_dir)
