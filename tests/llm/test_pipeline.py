from collections import Counter
from itertools import batched

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tabwright.llm import jobs
from tabwright.llm.tables import DOCUMENTS, LABELS
from tabwright.llm.tokenizer_files import tokenizer_path
from tests.helpers import read_rows, write_table


def test_each_stage_consumes_previous_stage_output(
    spark, small_tables, tmp_path, monkeypatch
):
    docs = read_rows(small_tables, DOCUMENTS)
    labels = read_rows(small_tables, LABELS)
    good_ids, bad_ids = (
        {row["doc_id"] for row in labels if row["quality"] == quality}
        for quality in (1, 0)
    )
    original = max(
        (doc for doc in docs if doc["doc_id"] in good_ids),
        key=lambda doc: doc["n_chars"],
    )
    near_duplicate = {
        **original,
        "doc_id": 9000,
        "text": original["text"] + " and more",
        "source": None,
    }
    write_table(
        tmp_path, DOCUMENTS, [*docs, original, near_duplicate, {"doc_id": 9001}, {}]
    )
    write_table(tmp_path, LABELS, labels)

    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.dtypes == list(DOCUMENTS.columns.items())
            stage_inputs.append(docs.collect())
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    _, filtered, deduped, mixed = (
        Counter(row.doc_id for row in rows) for rows in stage_inputs
    )

    assert good_ids | {9000} <= set(filtered) and not set(filtered) & (
        bad_ids | {9001, None}
    )
    assert (
        set(deduped) < set(filtered) - {9000}
        and len({row.text for row in stage_inputs[2]}) == deduped.total()
    )
    assert set(mixed) <= set(deduped) and set(mixed.values()) == {1, 2}
    n_deduped_words, n_mixed_words = (
        sum(len(row.text.split()) for row in rows) for rows in stage_inputs[2:]
    )
    assert 1.45 < n_mixed_words / n_deduped_words < 1.55
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == mixed


def test_empty_corpus_with_conflicting_column_names_returns_no_rows(
    spark, small_tables, tmp_path
):
    empty_df = spark.createDataFrame([], DOCUMENTS.ddl).selectExpr(
        "*", "1 as key", "2 as row", "3 as length"
    )
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, [tmp_path, small_tables]).collect() == []


def test_sequences_preserve_token_ids_and_mixture_slots(spark, small_tables):
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.PACKING_TOKENIZER, None))
    pieces_by_copy = {}
    for sequence in jobs.training_sequences(spark, small_tables).collect():
        pieces = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        assert sum(map(len, pieces)) <= jobs.SEQUENCE_LENGTH
        for *copy_key, piece in zip(
            sequence.doc_ids, sequence.epochs, sequence.slots, pieces, strict=True
        ):
            pieces_by_copy.setdefault(tuple(copy_key), []).append(piece.tolist())

    texts = {row["doc_id"]: row["text"] for row in read_rows(small_tables, DOCUMENTS)}
    slots = {}
    for (doc_id, epoch, slot), pieces in sorted(pieces_by_copy.items()):
        expected_ids = [
            *tokenizer.encode(texts[doc_id], add_special_tokens=False).ids,
            jobs.END_OF_DOCUMENT_ID,
        ]
        assert sorted(pieces) == sorted(
            map(list, batched(expected_ids, jobs.SEQUENCE_LENGTH))
        )
        assert epoch == 0 or slots[doc_id] <= slot
        slots[doc_id] = slot
    assert {epoch for _, epoch, _ in pieces_by_copy} == {0, 1} and len(
        set(slots.values())
    ) > 20
