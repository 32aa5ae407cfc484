import math
import zlib

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tabwright.llm import jobs
from tabwright.llm.bin_evolution import Island
from tabwright.llm.packing import EvolutionConfig, assemble_sequences, pack
from tabwright.llm.tables import DOCUMENTS
from tabwright.llm.token_ids import tokenize_documents
from tabwright.llm.tokenizer_files import tokenizer_path
from tabwright.runtime import create_local_df
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def reference_token_chunks(rows, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_idx, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = token_ids[start : start + max_length]
            yield doc_id, chunk_idx, start, len(chunk), chunk.tobytes()


def count_valid_sequences(packed, capacity):
    packed = packed.sort_values(["sequence_id", "offset"])
    end_offsets = packed.groupby("sequence_id").length.cumsum()
    assert (
        packed.offset == end_offsets - packed.length
    ).all() and end_offsets.max() <= capacity
    return packed.sequence_id.nunique()


def generate_triplet_lengths(n_bins):
    """Generate triplets of lengths that exactly fill bins of capacity 1000, a hard case for greedy packing."""
    first, second = np.random.default_rng(0).integers(280, 360, (2, n_bins))
    return np.concatenate([first, second, 1000 - first - second])


def test_crossover_inherits_whole_bins_and_assigns_each_item_once():
    island = Island(generate_triplet_lengths(40), 1000, np.random.default_rng(0))
    greedy = island.founders(1)[0]
    optimal = np.tile(np.arange(40, dtype=np.int32), 3)
    for _ in range(20):
        child = island.crossover(greedy, optimal)
        assert (
            child.min() == 0
            and 0 < island.loads(child).min()
            and island.loads(child).max() <= 1000
        )
        assert any(len(set(child[optimal == bin_idx])) == 1 for bin_idx in range(40))


def test_island_model_outperforms_best_fit_decreasing(spark, many_partitions):
    lengths = generate_triplet_lengths(120)
    n_greedy_bins = (
        Island(lengths, 1000, np.random.default_rng(0)).founders(1)[0].max() + 1
    )
    chunks_df = create_local_df(
        spark, enumerate(lengths.tolist()), "item int, length int"
    )
    packed = pack(
        chunks_df, 1000, EvolutionConfig(shard_size=180, n_children=300)
    ).toPandas()
    assert sorted(packed.item) == list(range(360))
    assert count_valid_sequences(packed, 1000) < n_greedy_bins


def test_edge_case_lengths_and_column_name_conflicts(spark):
    rows = [(length, 7, 7, 7) for length in (5, 5, 5, 5, 10, 0, None)]
    chunks_df = create_local_df(
        spark, rows, "length int, row_no int, shard int, offset int"
    )
    packed = pack(chunks_df, 10).toPandas().fillna(0)
    assert list(packed) == ["length", "row_no", "shard", "sequence_id", "offset"]
    assert len(packed) == 7 and count_valid_sequences(packed, 10) == 5
    assert jobs.pack_documents(spark, documents(spark, []), "").collect() == []
    with pytest.raises(PySparkException, match="longer than a sequence"):
        pack(chunks_df, 9)


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, jobs.COUNTING_TOKENIZER])
def test_chunk_token_ids_match_tokenizers_library(spark, name):
    chunks_df = tokenize_documents(
        documents(spark, EDGE_CASE_TEXTS).coalesce(2), tokenizer_path(name), 64, 0
    )
    assert_same_rows(
        chunks_df.collect(), reference_token_chunks(EDGE_CASE_TEXTS, name, 64)
    )


def test_assemble_sequences_concatenates_chunks_in_offset_order(spark):
    rows = [(9, 1, 2, b"cccc"), (9, 0, None, b"bbbb"), (4, 0, 3, b"aaaa")]
    sequences = assemble_sequences(
        create_local_df(
            spark, rows, "sequence_id int, offset int, doc_id int, ids binary"
        )
    )
    assert sorted(sequences.collect()) == [
        (4, b"aaaa", [3], [0]),
        (9, b"bbbbcccc", [None, 2], [0, 1]),
    ]


def test_job_sequence_count_is_near_optimal(spark, small_tables):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_tables, DOCUMENTS)]
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_token_chunks(rows, jobs.PACKING_TOKENIZER, 2048)
    ]
    packed = jobs.packed_pieces(spark, small_tables).toPandas()
    assert_same_rows(packed.iloc[:, :5].itertuples(index=False), expected)
    assert (
        count_valid_sequences(packed, 2048) <= math.ceil(packed.length.sum() / 2048) + 1
    )
