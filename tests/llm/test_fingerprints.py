"""Test piecewise hashes against a byte-by-byte reference, and their similarity after edits. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from random import Random
from statistics import mean

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    table,
)
from wattledger.llm.common.arrays import SLICE_BYTES, mix64
from wattledger.llm.fingerprints import (
    BASE64_ALPHABET,
    ROLLING_BASE,
    SCRAMBLER,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)


def plain_fingerprint(text: str | None) -> str:
    data = (text or "").encode()
    block_size = 1
    rolling_hash = 0
    hashes = []
    while 64 * block_size < len(data):
        block_size *= 2
    for byte_out, byte_in in zip(bytes(7) + data, data):
        mixed_hash = rolling_hash = (
            rolling_hash * ROLLING_BASE + byte_in - byte_out * ROLLING_BASE**7
        ) % 2**32
        for _ in range(2):
            mixed_hash = mixed_hash * SCRAMBLER % 2**32
            mixed_hash ^= mixed_hash >> 16
        hashes.append(mixed_hash)

    def compute_signature(size: int) -> str:
        chunk_sums, chunk, bytes_since_trigger = [], [], 0
        for pos, value in enumerate(hashes, start=1):
            chunk.append(value)
            bytes_since_trigger += 1
            if (
                (value % size == 0 and bytes_since_trigger >= size // 4)
                or len(chunk) == 4 * size
                or pos == len(hashes)
            ):
                chunk_sums.append(sum(chunk) % 2**32)
                chunk = []
            bytes_since_trigger *= value % size != 0
        return "".join(
            BASE64_ALPHABET[value % 64]
            for value in mix64(np.array(chunk_sums, np.uint64))
        )

    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


def edit_distance(left: Sequence, right: Sequence) -> int:
    costs = list(range(len(right) + 1))
    for row, left_item in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_item in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_item != right_item),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def reference_similarity(left: str, right: str) -> float:
    def parse_signatures(value: str) -> dict[int, str]:
        block_size, fine, coarse = value.split(":")
        return {int(block_size): fine, 2 * int(block_size): coarse}

    common_block_sizes = sorted(
        parse_signatures(left).keys() & parse_signatures(right).keys()
    )
    left_sig, right_sig = (
        "".join(
            parse_signatures(value)[block_size] for block_size in common_block_sizes
        )
        for value in (left, right)
    )
    if not any(
        left_sig[start : start + 3] in right_sig for start in range(len(left_sig) - 2)
    ):
        return float(left == right)
    return 1 - edit_distance(left_sig, right_sig) / max(len(left_sig), len(right_sig))


def compute_similarities(
    spark, pairs: Sequence[tuple[str | None, str | None]]
) -> list[float]:
    pairs_df = table(spark, pairs, "one string, other string")
    return [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(
                fingerprint(pairs_df["one"]), fingerprint(pairs_df["other"])
            )
        ).collect()
    ]


def test_fingerprints_match_reference_regardless_of_adjacent_rows(spark):
    rng = Random(1)
    texts = [
        *(generate_text(rng, 40)[:length] for length in range(140)),
        *(generate_text(rng, 2**power) for power in range(13)),
    ]
    texts += ["a" * 5_000, "\0" * 300, "same line\n" * 900, "語🙂" * 77]
    documents = [*enumerate(texts), *make_edge_case_documents(generate_text(rng, 90))]
    actual = fingerprint_documents(create_documents_df(spark, documents)).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, plain_fingerprint(text)) for doc_id, text in documents
    )
    assert (900, "1::") in sort_rows(actual) and max(
        len(row.fingerprint) for row in actual
    ) < 450
    assert fingerprint_documents(create_documents_df(spark, [])).isEmpty()


def test_texts_spanning_multiple_slices_match_reference(spark):
    # Every position in a run of zero bytes is a trigger point, and these runs cross a slice boundary.
    long_text = generate_text(Random(5), SLICE_BYTES // 3)[: SLICE_BYTES + 99]
    texts = [
        long_text,
        long_text[: SLICE_BYTES - 50] + "\0" * 100,
        "\0" * (SLICE_BYTES + 3),
    ]
    assert min(map(len, texts)) > SLICE_BYTES
    actual = fingerprint_documents(
        create_documents_df(spark, list(enumerate(texts)))
    ).collect()
    assert sort_rows(actual) == list(enumerate(map(plain_fingerprint, texts)))


def test_similarity_matches_reference_for_equal_adjacent_and_distant_block_sizes(spark):
    text = generate_text(Random(2), 900)
    prefixes = [text[:size] for size in (9, 12, 700, 900, 1_500, 2_500, 4_000)]
    texts = [None, "", "a", "b", "a" * 999, generate_text(Random(3), 900), *prefixes]
    pairs = [(left, right) for left in texts for right in texts]
    expected = [reference_similarity(*map(plain_fingerprint, pair)) for pair in pairs]
    assert compute_similarities(spark, pairs) == pytest.approx(expected)
    assert sum(0 < value < 1 for value in expected) >= 8


def test_null_and_malformed_fingerprints(spark):
    rows = [(None, "1::"), (None, None), ("junk", "4:abcd:ab"), ("x:abcd:", "y:abcd:")]
    pairs_df = table(spark, rows, "a string, b string")
    assert [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(pairs_df["a"], pairs_df["b"])
        ).collect()
    ] == [None, None, 0.0, 0.0]


def test_similarity_tracks_unchanged_fraction_regardless_of_edit_position(spark):
    rng = Random(4)
    texts = [generate_text(rng, rng.choice([30, 300, 3_000])) for _ in range(60)]
    edits = {
        "shifted": lambda text: "new " + text,
        "ending": lambda text: text[: len(text) * 2 // 3]
        + generate_text(rng, len(text) // 21),
        "opening": lambda text: generate_text(rng, len(text) // 21)
        + text[len(text) // 3 :],
    }
    scores = {
        name: compute_similarities(spark, [(text, edit(text)) for text in texts])
        for name, edit in edits.items()
    }
    assert min(scores["shifted"]) > 0.8 and mean(scores["shifted"]) > 0.93
    assert all(
        min(scores[name]) > 0.35 and 0.55 < mean(scores[name]) < 0.7
        for name in ("ending", "opening")
    )
    assert max(compute_similarities(spark, list(pairwise(texts)))) < 0.2
