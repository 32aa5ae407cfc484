"""Tokenization of documents into ids, split into pieces that fit a training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tabwright.llm.batches import (
    Columns,
    map_batches,
    sum_segments,
    split_words,
    slice_text_batches,
    sanitized_text,
)
from tabwright.llm.tokenizer_files import read_definition

ID_TYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 96 << 20
WORDS_PER_CALL = 256
WORD_SEPARATOR = " ~ "

# Tokenizer steps that process each word independently and discard the surrounding whitespace.
WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORDWISE_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def _is_wordwise(spec: dict) -> bool:
    """Return whether encoding word by word is guaranteed to give the same ids as encoding the whole text."""

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return spec[stage].get(steps_key, [spec[stage]]) if spec[stage] else []

    first, *rest = get_steps("pre_tokenizer", "pretokenizers") or [None]
    return (
        all(
            step in WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and first in WORDWISE_SPLITTERS
        and all(step["type"] == "ByteLevel" for step in rest)
        and all(
            token["content"].split() == [token["content"]]
            for token in spec["added_tokens"]
        )
    )


class Encoder:
    """Produces the same ids as the ``tokenizers`` library, caching them per word when that is safe."""

    _ID_LISTS = pa.list_(pa.uint32())

    def __init__(self, definition: str):
        self._definition = definition
        self._is_wordwise = _is_wordwise(json.loads(definition))
        self._forget()

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], self._ID_LISTS
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ask(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ID_LISTS)

    def _ask_jointly(self, words: list[str]) -> pa.ListArray:
        """Encode words as one delimited text for speed, or separately if a word also yields the separator token."""
        ids = self._ask([WORD_SEPARATOR.join([*words, ""])]).flatten().to_numpy()
        is_separator = ids == ids[-1:]
        if (
            is_separator.sum() != len(words)
            or len(self._ask([WORD_SEPARATOR]).flatten()) != 1
        ):
            return self._ask(words)
        offsets = np.concatenate(
            [[0], np.flatnonzero(is_separator) - np.arange(len(words))]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids[~is_separator])

    def _ids_of_words(self, words: pa.StringArray) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        # index_in builds a hash table on every call, so use the smaller array as the value set.
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[cache_hits]] = cache_hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        word_batches = map(
            list, batched(new_words.to_numpy(zero_copy_only=False), WORDS_PER_CALL)
        )
        new_ids = map(self._ask_jointly, word_batches)
        self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._word_ids.take(cache_indices)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of one or more texts, and the token count of each text."""
        if not self._is_wordwise:
            id_lists = self._ask(texts.to_pylist())
            return id_lists.flatten().to_numpy(), id_lists.value_lengths().to_numpy()
        words = split_words(texts)
        id_lists = self._ids_of_words(words.distinct).take(words.codes)
        return id_lists.flatten().to_numpy(), sum_segments(
            id_lists.value_lengths().to_numpy(), words.offsets
        )


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Encode each text in full, append ``end_id``, and split only the sequences longer than ``max_length``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). A null or empty text gives one piece containing only ``end_id``.
    Null ids are preserved, each duplicate row gets its own pieces, and other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(
        Encoder(read_definition(spark, tokenizer_file))
    )

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            ids, lengths = encoder.value.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(lengths), end_id).astype(ID_TYPE, copy=False)
            lengths = lengths + 1
            n_pieces = -(-lengths // max_length)
            doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = (
                np.arange(len(doc_indices))
                - (np.cumsum(n_pieces) - n_pieces)[doc_indices]
            )
            piece_lengths = np.minimum(
                lengths[doc_indices] - piece_indices * max_length, max_length
            )
            offsets = np.concatenate([[0], np.cumsum(piece_lengths)]) * ID_TYPE.itemsize
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            piece_ids = pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            )
            yield batch["doc_id"].take(
                doc_indices
            ), piece_indices, piece_indices * max_length, piece_lengths, piece_ids

    texts = docs.select("doc_id", sanitized_text())
    piece_schema = StructType.fromDDL(
        "piece int, start bigint, length bigint, ids binary"
    )
    return map_batches(
        texts, encode_and_split, StructType([texts.schema["doc_id"], *piece_schema])
    )
