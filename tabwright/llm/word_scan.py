"""Vectorized word tokenization on arbitrary ASCII separators, with byte offsets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def build_byte_mask(members: bytes) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


class ScannedWords(NamedTuple):
    """The ASCII-lowercased words of a batch of texts.

    Text ``i`` is ``content[text_starts[i]:text_starts[i + 1]]`` and contains ``words[offsets[i]:offsets[i + 1]]``.
    Word ``j`` is ``content[starts[j]:ends[j]]``.
    """

    content: np.ndarray
    text_starts: np.ndarray
    words: pa.LargeStringArray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def text_nos(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def scan_words(texts: pa.StringArray, is_separator: np.ndarray) -> ScannedWords:
    """Split texts into words using a separator mask from ``build_byte_mask``. ``texts`` must not contain nulls."""
    lowered = pc.ascii_lower(texts).cast(pa.large_string())
    text_starts = np.frombuffer(lowered.buffers()[1], np.int64, len(lowered) + 1)
    content = np.frombuffer(lowered.buffers()[2], np.uint8, text_starts[-1])
    in_word = ~is_separator[content]
    # continues_word[i] is true if bytes i - 1 and i belong to the same word.
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_starts] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(word_offsets), pa.py_buffer(content[in_word])
    )
    return ScannedWords(
        content, text_starts, words, np.searchsorted(starts, text_starts), starts, ends
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
