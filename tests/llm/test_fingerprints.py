from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql.functions import col

from tabwright.llm import fingerprints
from tabwright.llm.fingerprints import (
    MAX_DISTANCE,
    bucket_counts,
    difference,
    digest,
    fingerprint,
    fingerprint_similarity,
)
from tabwright.runtime import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def decode_quartile_codes(text_digest):
    return [
        byte >> shift & 3
        for byte in bytes.fromhex(text_digest[4:])
        for shift in (6, 4, 2, 0)
    ]


def reference_distance(left, right):
    header_diffs = [
        abs(int(left[start:end], 16) - int(right[start:end], 16))
        for start, end in ((0, 2), (2, 3), (3, 4))
    ]
    body_distance = sum(
        (0, 1, 2, 6)[abs(a - b)]
        for a, b in zip(decode_quartile_codes(left), decode_quartile_codes(right))
    )
    return body_distance + 4 * sum(min(diff, 8) for diff in header_diffs)


def reference_bucket_counts(data):
    counts = [0] * 128
    for start in range(len(data)):
        window = data[start : start + 5].ljust(5, b"\0")
        for triplet in ((0, *offsets) for offsets in combinations(range(1, 5), 2)):
            value = sum(window[offset] * 256**offset for offset in triplet)
            counts[
                value * (xxhash.xxh64_intdigest(bytes(triplet)) | 1) % 2**64 // 2**57
            ] += 1
    return counts


def test_bucket_counts_match_reference():
    for data in [
        bytes(range(256)),
        *[(text or "").encode() for _, text in EDGE_CASE_TEXTS],
    ]:
        assert bucket_counts(data).tolist() == reference_bucket_counts(data)


def test_bucket_counts_cover_every_byte_regardless_of_batch_size(monkeypatch):
    data = generate_text(0, 9000).encode()
    counts = bucket_counts(data)
    assert counts.sum() == 6 * len(data)
    monkeypatch.setattr(fingerprints, "WINDOWS_AT_ONCE", 7)
    assert (bucket_counts(data) == counts).all()


def test_digest_encodes_bucket_quartiles():
    data = generate_text(0, 2000).encode()
    counts = bucket_counts(data)
    quartiles = np.sort(counts)[[31, 63, 95]]
    assert decode_quartile_codes(digest(data)) == [
        (count > quartiles).sum() for count in counts
    ]
    assert digest(b"") == "0" * 68 and digest(b"a") != digest(b"b")


def test_fingerprint_matches_full_text_digest_on_edge_cases(spark):
    docs = documents(spark, EDGE_CASE_TEXTS).select("doc_id", fingerprint(col("text")))
    assert_same_rows(
        docs.collect(),
        [(doc_id, digest((text or "").encode())) for doc_id, text in EDGE_CASE_TEXTS],
    )
    assert documents(spark, []).select(fingerprint(col("text"))).collect() == []


def test_distance_is_bounded_and_grows_with_edit_size(spark):
    text, other = (np.random.default_rng(seed).bytes(4000) for seed in (1, 2))
    pairs = [
        (digest(text), digest(text[:prefix_len] + other[prefix_len:]))
        for prefix_len in (4000, 3900, 2000, 0)
    ]
    pairs += [(digest(text), digest(b"short")), ("0" * 68, "f" * 68)]
    df = create_local_df(spark, [*pairs, (None, digest(text))], "a string, b string")
    *rows, null_row = df.select(
        difference(df.a, df.b), fingerprint_similarity(df.a, df.b)
    ).collect()
    distances, similarities = zip(*rows)
    assert (
        list(distances) == [reference_distance(*pair) for pair in pairs]
        and distances[-1] == MAX_DISTANCE
    )
    assert (
        1
        == similarities[0]
        > similarities[1]
        > similarities[2]
        > similarities[3]
        > similarities[-1]
        == 0
    )
    assert null_row == (None, None)
