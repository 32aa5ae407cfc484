"""Corpus pipeline: quality-filter, deduplicate, mix and pack raw documents into training sequences.

The output records the position of each chunk. The ``training_sequences`` job also returns the sequences' token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.llm import jobs
from tabwright.llm.tables import DOCUMENTS
from tabwright.runtime import stored
from tabwright.sources.tables import read_table

STAGES = [
    ("quality", jobs.keep_good_documents),
    ("near_duplicates", jobs.drop_near_duplicates),
    ("mixing", jobs.mix_documents),
    ("packing", jobs.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is written as Parquet and read by the next.

    Columns outside the ``DOCUMENTS`` schema are dropped, and empty input produces empty output. See each stage
    for how it handles nulls and duplicate rows.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
