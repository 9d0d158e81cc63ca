"""Detect periodic runs (tandem repeats) in text, which are typical of spam and looping text generators.

In a matrix comparing a text's words with themselves, a run of period q is a long match on the diagonal at offset q.
Every such match contains a *seed*, a pair of equal n-grams, so seeds are looked up in an index and extended in both
directions. Longer periods guarantee longer matches, so larger offsets can use longer and fewer seeds. This keeps the
cost close to O(n log n) in the text length, even for a single repeated word.

Runs never cross document boundaries, so the search is a single pass over the DataFrame with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattledger.llm.common.arrays import (
    map_slices,
    to_list_array,
    factorize,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    split_words,
)

MIN_LENGTH = 12
_RUN_FIELDS = ("start", "length", "period")
_SEEDS_PER_BLOCK = 2**14


def find_periodic_runs(
    documents_df: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, periodic ``runs`` and ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal span of at least
    ``min_length`` words and two periods in which words one period apart are equal. Each run is reported once with its
    ``start``, ``length`` and smallest ``period``, sorted by start and period. Runs may overlap and nest. ``collapsed``
    drops the words after the first period of every run and joins the remaining words with spaces.

    Null or blank text has no runs and collapses to an empty string. Each row is searched independently and without
    truncation, even if its id is null or duplicated. Other columns are ignored. Empty input gives an empty result.
    """
    if min_length < 2:
        raise ValueError("a run has at least two words")

    def find_runs_in_batch(batch: pa.RecordBatch) -> dict:
        words, offsets = split_words(batch["text"])
        starts, periods, ends = _find_runs(
            _NGramIndex(words, offsets, seed_words=(min_length + 1) // 2), min_length
        )
        run_offsets = np.searchsorted(starts, offsets)
        fields = [
            starts - offsets[offsets_to_row_indices(run_offsets)],
            ends - starts,
            periods,
        ]

        start_counts, end_counts = (
            np.bincount(positions, minlength=len(words) + 1)
            for positions in (starts + periods, ends)
        )
        keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
        collapsed_words = to_list_array(
            words.filter(keep_mask).cast(pa.string()),
            lengths_to_offsets(keep_mask)[offsets],
        )
        return {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(offsets),
            "runs": to_list_array(
                pa.StructArray.from_arrays(fields, _RUN_FIELDS), run_offsets
            ),
            "collapsed": pc.binary_join(collapsed_words, " "),
        }

    texts_df = documents_df.selectExpr(
        "bigint(doc_id) AS doc_id", "nvl(text, '') AS text"
    )
    run_schema = ", ".join(f"{name} bigint" for name in _RUN_FIELDS)
    return map_slices(
        texts_df,
        find_runs_in_batch,
        f"doc_id bigint, n_words bigint, runs array<struct<{run_schema}>>, collapsed string",
    )


class _NGramIndex:
    """Collision-free n-gram ids for a batch of texts, at sizes that roughly double and include ``seed_words``.

    N-grams share an id only if they are equal and in the same text. An n-gram that occurs once is marked -1 and
    excluded from longer n-grams, so ordinary prose is pruned after a few sizes.
    """

    def __init__(self, words: pa.Array, offsets: np.ndarray, seed_words: int) -> None:
        self.length = len(words)
        self.seed_words = seed_words
        self.names: dict[int, np.ndarray] = {}
        size, positions, keys = (
            1,
            np.arange(self.length),
            offsets_to_row_indices(offsets) * self.length + factorize(words),
        )
        while len(positions):
            codes = factorize(keys)
            self.names[size] = ngram_ids = np.full(self.length, -1, np.int32)
            ngram_ids[positions] = np.where(np.bincount(codes)[codes] > 1, codes, -1)
            shift = min(size, seed_words - size) if size < seed_words else size
            positions = np.flatnonzero(
                (ngram_ids[:-shift] >= 0) & (ngram_ids[shift:] >= 0)
            )
            size, keys = (
                size + shift,
                ngram_ids[positions].astype(np.int64) * self.length
                + ngram_ids[positions + shift],
            )
        self._longest_first = [
            (size, ngram_ids.data) for size, ngram_ids in reversed(self.names.items())
        ]

    def seeds(
        self, size: int, stride: int, lags: range, max_run_ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of (positions, lags) at which an n-gram recurs. Positions are ascending multiples of ``stride``.

        Only occurrences that end after ``max_run_ends[position]`` are included.
        """
        positions = np.flatnonzero(self.names[size] >= 0)
        keys = self.names[size][positions].astype(np.int64) << 32 | positions
        sorted_keys = np.sort(keys)
        is_anchor = positions % stride == 0
        positions = positions[is_anchor]
        keys = keys[is_anchor]
        first_matches = np.searchsorted(
            sorted_keys,
            keys
            + np.maximum(lags.start, max_run_ends[positions] - positions - size + 1),
        )
        counts = np.maximum(
            np.searchsorted(sorted_keys, keys + lags.stop) - first_matches, 0
        )
        block_ids = np.cumsum(counts) // _SEEDS_PER_BLOCK
        for block in np.split(
            np.arange(len(positions)), np.flatnonzero(np.diff(block_ids)) + 1
        ):
            anchors = np.repeat(block, counts[block])
            yield positions[anchors], sorted_keys[
                ranges(first_matches[block], counts[block])
            ] - keys[anchors]

    def recurs(self, size: int, positions: np.ndarray, lags: np.ndarray) -> np.ndarray:
        """Return a mask of the positions whose n-gram recurs at the corresponding lag."""
        ngram_ids, lagged_ids = (
            self.names[size].take(indices, mode="clip")
            for indices in (positions, positions + lags)
        )
        return (
            (ngram_ids >= 0)
            & (ngram_ids == lagged_ids)
            & (positions + lags < self.length)
        )

    def extend(self, position: int, lag: int) -> tuple[int, int]:
        """Return the bounds of the longest span around ``position`` whose words match those ``lag`` positions later."""
        start = end = position
        for size, ngram_ids in self._longest_first:
            while (
                start >= size
                and 0 <= ngram_ids[start - size] == ngram_ids[start - size + lag]
            ):
                start -= size
            while (
                end + lag < self.length and 0 <= ngram_ids[end] == ngram_ids[end + lag]
            ):
                end += size
        return start, end


def _find_runs(index: _NGramIndex, min_length: int) -> np.ndarray:
    """Return the starts, periods and ends of all runs, in that order.

    A run shifted by one period matches itself over (length - period) words, which is at least ``seed_words`` and at
    least one period. For periods of 2n or more, the match therefore contains an n-gram starting at a multiple of n.
    """
    min_seed_size = index.seed_words
    bands = [
        (size, size, range(2 * size, 4 * size))
        for size in index.names
        if size >= min_seed_size
    ]
    period_by_span: dict[tuple[int, int], int] = {}
    # End of the latest match for each lag. Seeds before it would only rediscover the same match.
    match_ends = np.zeros(index.length, np.int64)
    for size, stride, lag_range in (
        [(min_seed_size, 1, range(1, 2 * min_seed_size)), *bands] if bands else []
    ):
        for positions, lags in index.seeds(
            size,
            stride,
            lag_range,
            _compute_max_run_ends(period_by_span, size, index.length),
        ):
            if stride == 1:
                # Every match starts with a seed, so checking one more n-gram shows whether it is long enough for a run.
                # Tabular text that is mostly zeros produces many matches that are too short.
                is_long_enough = index.recurs(
                    size, positions + np.maximum(min_length - lags, lags) - size, lags
                )
                positions = positions[is_long_enough]
                lags = lags[is_long_enough]
            is_unvisited = positions >= match_ends[lags]
            for position, lag in zip(
                positions[is_unvisited].tolist(), lags[is_unvisited].tolist()
            ):
                if position >= match_ends[lag]:
                    start, end = index.extend(position, lag)
                    match_ends[lag] = end
                    if end - start >= max(min_length - lag, lag):
                        # Multiples of a period produce the same span, so keep the smallest.
                        period_by_span[start, end + lag] = min(
                            lag, period_by_span.get((start, end + lag), lag)
                        )
    runs = sorted(
        (start, period, end) for (start, end), period in period_by_span.items()
    )
    return np.array(runs, np.int64).reshape(-1, 3).T.copy()


def _compute_max_run_ends(
    period_by_span: dict[tuple[int, int], int], size: int, num_words: int
) -> np.ndarray:
    """Return, for each position, the maximum end of known runs starting at or before it with period <= ``size``.

    By the Fine-Wilf theorem, two equal n-grams of that size inside such a run can only extend to the same run.
    """
    run_ends = np.zeros(num_words, np.int64)
    for (start, end), period in period_by_span.items():
        if period <= size:
            run_ends[start] = max(run_ends[start], end)
    return np.maximum.accumulate(run_ends)
