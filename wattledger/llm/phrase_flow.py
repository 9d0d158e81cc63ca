"""Count all phrases (n-grams) in a corpus using the flow through its de Bruijn graph.

The longest n-grams are weighted edges, each connecting its prefix node to its suffix node. Only these n-grams are
extracted from the text, in a single pass. A node's count is the total weight of its outgoing edges plus the number of
text fragments that end at it. Counts for each shorter length are derived from the next longer one in the same way.

Each length is aggregated with a shuffle keyed on the full phrase, and each task pre-aggregates its phrases before the
shuffle. Very frequent words or nodes therefore do not cause data skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattledger.llm.common.arrays import (
    get_bytes_and_offsets,
    hash_words,
    map_slices,
    mix64,
    to_list_array,
    factorize,
    offsets_to_row_indices,
    split_words,
    flatten_lists,
)
from wattledger.operators.partitioning import repartition_by_key, get_task_count

UNKNOWN_LANGUAGE = "und"
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
# Approximate input text size per bucket (roughly 500,000 phrases). Each bucket is aggregated in memory.
BUCKET_BYTES = 3 * 2**20

# Pads the last phrases of a text fragment to the edge length. It cannot collide with a real word.
_END_MARKER = "."
_BUFFER_BYTES = 2**24
# Each row packs many phrases of ``size`` words: all their words joined by spaces, and one weight per phrase.
_PACKED_DDL = (
    "lang string, bucket bigint, size int, words string, weights array<bigint>"
)


def find_frequent_phrases(
    documents: DataFrame, max_words: int, min_count: int
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``size`` and exact ``count`` for phrases that occur at least ``min_count`` times.

    Rows of size 0 are a special case: each language has several, and their counts sum to its total word count.
    """
    texts = documents.selectExpr(
        f"nvl(lang, '{UNKNOWN_LANGUAGE}') AS lang", "nvl(text, '') AS text"
    )
    total_bytes = texts.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0]
    buckets = max(total_bytes // BUCKET_BYTES, get_task_count(texts))

    def partition_edges(rows: pa.RecordBatch) -> dict:
        return _WeightedPhrases.edges_of(rows, max_words).merged().dealt(buckets)

    packed = map_slices(texts, partition_edges, _PACKED_DDL, 2 * 2**20)
    for size in range(max_words, 0, -1):
        packed = (
            repartition_by_key(packed, "bucket")
            .groupBy("bucket")
            .applyInArrow(_make_bucket_reducer(size, min_count, buckets), _PACKED_DDL)
        )
    return packed.selectExpr("lang", "words AS phrase", "size", "weights[0] AS count")


def _make_bucket_reducer(size: int, min_count: int, buckets: int) -> Callable:
    """Return a reducer that aggregates the phrases of ``size`` words in a bucket.

    It emits the frequent phrases, plus the weighted prefixes of all phrases, bucketed for the next shuffle.
    """

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_limit = [], _BUFFER_BYTES
        for batch in batches:
            is_finalized = pc.greater(batch["size"], size)
            yield batch.filter(is_finalized)
            buffer.append(batch.filter(pc.invert(is_finalized)))
            if sum(rows.nbytes for rows in buffer) > buffer_limit:
                buffer = [
                    pa.record_batch(
                        _WeightedPhrases.unpacked(buffer, size).merged().dealt(1),
                        batch.schema,
                    )
                ]
                buffer_limit = buffer[0].nbytes + _BUFFER_BYTES
        phrases = _WeightedPhrases.unpacked(buffer, size).merged()
        schema = buffer[0].schema
        yield pa.record_batch(
            phrases.only(phrases.weights >= min_count).dealt(buckets, singly=True),
            schema,
        )
        yield pa.record_batch(
            replace(phrases, words=phrases.words[:, :-1]).merged().dealt(buckets),
            schema,
        )

    return reduce_bucket


@dataclass(frozen=True)
class _WeightedPhrases:
    """Weighted phrases of equal length. ``langs`` and ``words`` hold indices into ``lang_names`` and ``word_names``."""

    lang_names: pa.Array
    word_names: pa.Array
    langs: np.ndarray
    words: np.ndarray
    weights: np.ndarray

    @classmethod
    def edges_of(cls, rows: pa.RecordBatch, size: int) -> _WeightedPhrases:
        """Extract the n-gram starting at each word, padded with ``_END_MARKER`` past the end of its text fragment."""
        words, offsets = split_words(
            _with_end_markers(pc.ascii_lower(rows["text"])), b" \t"
        )
        encoded_words = pa.concat_arrays(
            [pa.array([_END_MARKER], words.type), words]
        ).dictionary_encode()
        word_ids = np.append(
            encoded_words.indices.to_numpy()[1:], np.zeros(size, np.int32)
        )
        starts = np.flatnonzero(word_ids)
        edges = word_ids[starts[:, None] + np.arange(size)]
        for column in range(2, size):
            edges[edges[:, column - 1] == 0, column] = 0
        langs = rows["lang"].dictionary_encode()
        lang_ids = langs.indices.to_numpy()[offsets_to_row_indices(offsets)[starts]]
        return cls(
            langs.dictionary,
            encoded_words.dictionary.cast(pa.string()),
            lang_ids,
            edges,
            np.ones(len(starts), np.int64),
        )

    @classmethod
    def unpacked(cls, batches: list[pa.RecordBatch], size: int) -> _WeightedPhrases:
        rows = pa.concat_batches(batches)
        weights, offsets = flatten_lists(rows["weights"])
        langs = rows["lang"].dictionary_encode()
        encoded_words = (
            pc.split_pattern(rows["words"], " ").flatten().dictionary_encode()
        )
        lang_ids = langs.indices.to_numpy()[offsets_to_row_indices(offsets)]
        word_ids = encoded_words.indices.to_numpy().reshape(-1, size)
        return cls(
            langs.dictionary,
            encoded_words.dictionary,
            lang_ids,
            word_ids,
            weights.to_numpy(),
        )

    def only(self, chosen: np.ndarray) -> _WeightedPhrases:
        return replace(
            self,
            langs=self.langs[chosen],
            words=self.words[chosen],
            weights=self.weights[chosen],
        )

    def merged(self) -> _WeightedPhrases:
        """Group by language and phrase, summing the weights."""
        group_ids = self.langs.astype(np.int64)
        for column in self.words.T:
            group_ids = factorize(group_ids * len(self.word_names) + column)
        representatives, totals = np.zeros((2, group_ids.max(initial=-1) + 1), np.int64)
        representatives[group_ids] = np.arange(len(group_ids))
        np.add.at(totals, group_ids, self.weights)
        return replace(self.only(representatives), weights=totals).only(totals > 0)

    def dealt(self, buckets: int, singly: bool = False) -> dict:
        """Hash-partition the phrases into packed rows, one per language and bucket.

        If ``singly`` is set, return one row per phrase instead and drop padded phrases.
        """
        hashes = np.zeros(len(self.weights), np.uint64)
        word_hashes = hash_words(self.word_names)
        for column in self.words.T:
            hashes = mix64(hashes + word_hashes[column])
        bucket_ids = (hashes % buckets).astype(np.int64)
        if singly:
            order = np.flatnonzero(
                self.words[:, -1] != self.word_names.index(_END_MARKER).as_py()
            )
            offsets = np.arange(len(order) + 1)
        else:
            keys = bucket_ids * len(self.lang_names) + self.langs
            order = np.argsort(keys)
            offsets = np.append(
                np.flatnonzero(np.diff(keys[order], prepend=-1)), len(order)
            )
        first_indices = order[offsets[:-1]]
        size = self.words.shape[1]
        return {
            "lang": self.lang_names.take(self.langs[first_indices]),
            "bucket": bucket_ids[first_indices],
            "size": np.full(len(first_indices), size, np.int32),
            "words": pc.binary_join(
                to_list_array(
                    self.word_names.take(self.words[order].ravel()), offsets * size
                ),
                " ",
            ),
            "weights": to_list_array(self.weights[order], offsets),
        }


def _with_end_markers(texts: pa.Array) -> pa.Array:
    """Replace each phrase delimiter with a standalone ``_END_MARKER`` token, and append one to each text."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts, _END_MARKER, "")
    )
    normalized = data.tobytes().translate(
        bytes.maketrans(
            PHRASE_DELIMITERS.encode(), _END_MARKER.encode() * len(PHRASE_DELIMITERS)
        )
    )
    marked_texts = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(normalized)
    )
    return pc.replace_substring(marked_texts, _END_MARKER, f" {_END_MARKER} ")
