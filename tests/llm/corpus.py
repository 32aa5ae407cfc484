"""Small test corpora. All texts and URLs are synthetic."""

import random
import re

from tabwright.llm.batches import WORD_PATTERN
from tabwright.runtime import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "row_no",
    "size",
    "n_rows",
    "n_copies",
    "host",
    "n_tokens",
    "score",
    "a.b",
)


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def split_words(text):
    return re.findall(WORD_PATTERN, text or "")


def split_lowercase_words(text):
    return split_words((text or "").encode().lower().decode())


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "one"),
    (6, " two\twords "),
    (7, "ÉCOLE İΣ\u00a0no\u2003break \x1c \x00 😀 中文 it's <|endoftext|> ~ e\u0301"),
    (8, generate_text(8, 40)),
    (8, generate_text(8, 40)),
    (8, generate_text(9, 40)),
    (None, generate_text(8, 40)),
    (None, None),
    (-(2**63), generate_text(10, 30_000)),
    (2**63 - 1, "x" * 70_000),
]


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, with extra columns to test for name collisions."""
    rows = [(*row, None)[:3] for row in rows]
    df = create_local_df(spark, rows, "doc_id bigint, text string, source string")
    return df.selectExpr(
        "*", *[f"'extra' as `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )
