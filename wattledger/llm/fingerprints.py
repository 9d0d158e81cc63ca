"""Compact fuzzy hashes for estimating text similarity without access to the original texts.

The method is context-triggered piecewise hashing, based on Kornblum, "Identifying almost identical files using context
triggered piecewise hashing" (2006). A rolling hash determines chunk boundaries, and each chunk contributes one
character to a signature. An edit changes only the characters of the affected chunks, however far it shifts the rest.

Unlike in the paper, signatures are never truncated. Chunks have a minimum and maximum length instead, so a signature
covers the whole text and still has a bounded size, even if the text is a single repeated line.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.common.arrays import (
    SLICE_BYTES,
    get_bytes_and_offsets,
    mix64,
    ranges,
    iter_slices,
)

WINDOW_BYTES = 7
# The block size (mean distance between triggers) is the smallest power of two that covers a text in this many blocks.
MAX_BLOCKS = 64
# Chunk lengths stay within this factor of the block size, except at the end of a text or of a split oversized chunk.
CHUNK_SPREAD = 4
# Signatures with no common substring of this length are treated as unrelated.
COMMON_LETTERS = 3
BASE64_ALPHABET = f"{ascii_uppercase}{ascii_lowercase}{digits}+/"
# Odd constants with well-mixed bits: the base of the rolling hash and its bit-mixing multiplier.
ROLLING_BASE, SCRAMBLER = 0x01000193, 0x9E3779B1


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row, even with null or duplicate IDs. Other columns are ignored."""
    return documents.select(
        "doc_id", fingerprint(documents["text"]).alias("fingerprint")
    )


def fingerprint(text: Column) -> Column:
    """Hash all of a text's UTF-8 bytes to ``<block size>:<signature>:<signature at twice the block size>``.

    The result depends only on the text. It has about 60 characters and never more than 450, regardless of text length.
    Null is treated as empty text, whose fingerprint is ``1::``. A very long text needs four bytes of memory per byte.
    """

    @F.arrow_udf("string")
    def piecewise_hash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    pa.array([], pa.string()),
                    *map(_compute_fingerprints, iter_slices(texts)),
                ]
            )

    return piecewise_hash(F.nvl(text, F.lit("")))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Score two fingerprints from 0 to 1, as one minus their signatures' edit distance normalized by the longer length.

    Only signatures with the same block size are compared. Identical fingerprints score 1. The score is 0 if they share
    no substring of length ``COMMON_LETTERS`` or no block size; the latter only happens when one text is more than twice
    as long as the other. Returns null if either input is null.
    """

    def score_pair(pair: Column) -> Column:
        max_length = F.greatest(F.length(pair.one), F.length(pair.other))
        last_start = F.length(pair.one) - COMMON_LETTERS + 1
        has_common_substring = (last_start > 0) & F.exists(
            F.sequence(F.lit(1), last_start),
            lambda pos: pair.other.contains(F.substring(pair.one, pos, COMMON_LETTERS)),
        )
        return F.when(
            has_common_substring, 1 - F.levenshtein(pair.one, pair.other) / max_length
        ).otherwise(0.0)

    pair = F.struct(
        _comparable_signatures(left, right).alias("one"),
        _comparable_signatures(right, left).alias("other"),
    )
    return F.when(left == right, 1.0).when(
        left != right, F.transform(F.array(pair), score_pair)[0]
    )


def _comparable_signatures(source: Column, other: Column) -> Column:
    """Return the signatures of ``source`` at the block sizes it shares with ``other``."""
    block_size, other_block_size = (
        F.substring_index(col, ":", 1).try_cast("int").cast("bigint")
        for col in (source, other)
    )
    fine, coarse = (
        F.split_part(source, F.lit(":"), F.lit(part_number)) for part_number in (2, 3)
    )
    same_size_case = F.when(block_size == other_block_size, F.concat(fine, coarse))
    return same_size_case.when(block_size == 2 * other_block_size, fine).when(
        2 * block_size == other_block_size, coarse
    )


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    data, offsets = get_bytes_and_offsets(texts)
    powers = 1 << np.arange(32)
    hashes = np.empty(len(data), np.uint32)
    block_sizes = powers[np.searchsorted(powers * MAX_BLOCKS, np.diff(offsets))]
    for start in range(0, len(data), SLICE_BYTES):
        overlap_start = max(start - WINDOW_BYTES, 0)
        end = start + SLICE_BYTES
        hashes[start:end] = _compute_rolling_hashes(
            data[overlap_start:end], offsets - overlap_start
        )[start - overlap_start :]
    signatures = (
        _compute_signatures(hashes, offsets, sizes)
        for sizes in (block_sizes, 2 * block_sizes)
    )
    return pc.binary_join_element_wise(
        pa.array(block_sizes).cast(pa.string()), *signatures, ":"
    )


def _compute_rolling_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of the window ending at each byte. Windows never cross text boundaries."""
    hashes = data.astype(np.uint32)
    for lag in range(1, min(WINDOW_BYTES, len(data))):
        terms = data[:-lag].astype(np.uint32)
        tail_positions = (offsets[:, None] - np.arange(1, lag + 1)).ravel()
        terms[tail_positions[(tail_positions >= 0) & (tail_positions < len(terms))]] = 0
        terms *= pow(ROLLING_BASE, lag, 2**32)
        hashes[lag:] += terms
    # Mix the hash: triggers test its low bits, which so far depend only on the low bits of the input bytes.
    for _ in range(2):
        hashes *= SCRAMBLER
        hashes ^= hashes >> 16
    return hashes


def _find_chunk_boundaries(
    hashes: np.ndarray, offsets: np.ndarray, block_sizes: np.ndarray
) -> np.ndarray:
    """Return the text boundaries and the position after each trigger that is far enough from the previous trigger.

    In a text of one repeated byte every position can be a trigger, so triggers are filtered one slice at a time.
    """
    boundaries, previous_trigger = [offsets], -1
    for start in range(0, len(hashes), SLICE_BYTES):
        end = start + SLICE_BYTES
        masks = np.repeat(
            (block_sizes - 1).astype(np.uint32), np.diff(offsets.clip(start, end))
        )
        triggers = start + np.flatnonzero(hashes[start:end] & masks == 0)
        row_indices = _find_row_indices(triggers, offsets)
        gaps = np.minimum(
            np.diff(triggers, prepend=previous_trigger),
            triggers + 1 - offsets[row_indices],
        )
        boundaries.append(
            triggers[gaps >= block_sizes[row_indices] // CHUNK_SPREAD] + 1
        )
        previous_trigger = triggers.max(initial=previous_trigger)
    return np.unique(np.concatenate(boundaries))


def _find_row_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def _compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, block_sizes: np.ndarray
) -> pa.Array:
    """Compute each text's signature at its block size. A chunk's character derives from its summed window hashes."""
    boundaries = _find_chunk_boundaries(hashes, offsets, block_sizes)
    max_lengths = (
        block_sizes[_find_row_indices(boundaries[:-1], offsets)] * CHUNK_SPREAD
    )
    split_counts = -(-np.diff(boundaries) // max_lengths)
    starts = np.repeat(boundaries[:-1], split_counts) + ranges(
        np.zeros_like(split_counts), split_counts
    ) * np.repeat(max_lengths, split_counts)
    chunk_hashes = np.add.reduceat(hashes, starts, dtype=np.uint32).astype(np.uint64)
    chars = np.frombuffer(BASE64_ALPHABET.encode(), np.uint8)[
        mix64(chunk_hashes) % len(BASE64_ALPHABET)
    ]
    signature_offsets = np.searchsorted(starts, offsets).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(block_sizes), pa.py_buffer(signature_offsets), pa.py_buffer(chars)
    )
