"""Score documents by their marginal likelihood under a unigram model of subword pieces."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattledger.functions.sql import with_columns, literal, aggregate_by
from wattledger.llm.common.arrays import (
    to_column_dict,
    map_slices,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_words,
)
from wattledger.llm.common.rows import ROW_KEY, ROW_KEY_DDL, with_row_key
from wattledger.llm.common.word_tables import (
    MAX_FREQUENT_WORDS,
    LOOKUP_BYTES,
    collect_frequent_words,
    lookup_word_indices,
)
from wattledger.llm.common.workspace import Workspace, persist_result
from wattledger.llm.lattice import END_TOKEN_ID, Lattice, Trie, UnigramModel

# Per-token measures that are summed for each document.
_MEASURES = ("n_known", "base_score", "score")
# Weight of the vocabulary's original scores as a prior, expressed as a pseudocount of training pieces.
_PRIOR_PIECES = 10_000
_LATTICE_BYTES = 2**19


@dataclass(frozen=True)
class _TrainingSize:
    texts: int
    tokens: int
    distinct_tokens: int

    def base_score(self, count: str | int) -> str:
        """Return SQL for the log10 probability of a token seen ``count`` times in training, with add-0.5 smoothing."""
        return f"log10(({count} + 0.5D) / {literal(self.tokens + 0.5 * (self.distinct_tokens + 1))})"


def score_documents(
    documents: DataFrame,
    model: UnigramModel,
    held_out: str = "false",
    passes: int = 2,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Compute the log10 probability of each full text, marginalized over all segmentations into the model's pieces.

    Texts are split on ASCII whitespace with A-Z lowercased, and an end token is appended. No piece spans two words,
    so the forward algorithm runs once per distinct word and a text's ``score`` is a sum over its tokens.

    The vocabulary is fixed. Piece probabilities are initialized from the model and updated by ``passes`` iterations of
    expectation maximization over all training documents: those for which ``held_out``, a predicate on ``doc_id``, is
    false. With zero passes or no training documents, the model is used unchanged.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score``. The base score is a baseline computed from whole-token counts. A null or blank text
    has only the end token. Duplicate rows each count in training and each get an output row. ``max_frequent_words``
    limits how much of the word table is broadcast and does not affect the result.
    """
    texts_df = with_columns(with_row_key(documents), held_out=f"nvl({held_out}, false)")
    trie = Trie.of(model.pieces)
    with Workspace(documents.sparkSession) as workspace:
        counts_df = workspace.keep(_count_tokens(texts_df))
        training_df = counts_df.filter("trained > 0")
        totals_df = training_df.selectExpr(
            "nvl(sum(IF(word = '', trained, 0)), 0)", "nvl(sum(trained), 0)", "count(*)"
        )
        training_size = _TrainingSize(*totals_df.first())

        log_probabilities = model.log_probabilities
        for _ in range(passes):
            piece_counts = _compute_expected_counts(
                training_df.filter("word != ''"), trie, log_probabilities
            )
            piece_counts[END_TOKEN_ID] = training_size.texts
            piece_counts += _PRIOR_PIECES * np.exp(model.log_probabilities)
            log_probabilities = np.log(piece_counts / piece_counts.sum())

        scored_df = _score_words(
            counts_df.filter("word != ''"), trie, log_probabilities
        )
        words_df = with_columns(
            scored_df,
            n_known="double(trained > 0)",
            base_score=training_size.base_score("trained"),
        ).drop("trained")
        sums_df = _sum_over_words(
            texts_df, workspace.keep(words_df), workspace, max_frequent_words
        )
        return persist_result(
            sums_df.selectExpr(
                "doc_id",
                "held_out",
                "n_words + 1 AS n_tokens",
                f"bigint(n_known) + {int(training_size.texts > 0)} AS n_known",
                f"{training_size.tokens}L AS train_tokens",
                f"base_score + {training_size.base_score(training_size.texts)} AS base_score",
                f"score + {literal(float(log_probabilities[END_TOKEN_ID]) / math.log(10))} AS score",
            )
        )


def _count_tokens(texts_df: DataFrame) -> DataFrame:
    """Count each ``word`` overall (``occurrences``) and in training (``trained``). The empty word is the end token."""

    def count_tokens(batch: pa.RecordBatch) -> dict:
        words, offsets = split_words(pc.ascii_lower(batch["text"]))
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)
        training_counts = np.bincount(
            word_ids[np.repeat(is_training, np.diff(offsets))],
            minlength=len(encoded.dictionary),
        )
        return {
            "word": pa.concat_arrays([encoded.dictionary, pa.array([""], words.type)]),
            "occurrences": np.append(np.bincount(word_ids), len(batch)),
            "trained": np.append(training_counts, is_training.sum()),
        }

    schema = "word string, occurrences bigint, trained bigint"
    counts_df = map_slices(
        texts_df.select("text", "held_out"), count_tokens, schema, LOOKUP_BYTES
    )
    return aggregate_by(
        counts_df, ["word"], occurrences="sum(occurrences)", trained="sum(trained)"
    )


def _compute_expected_counts(
    words_df: DataFrame, trie: Trie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece in the training text (the E-step)."""

    def count_pieces(batch: pa.RecordBatch) -> dict:
        counts = Lattice(batch["word"], trie, log_probabilities).expected_counts(
            batch["trained"].to_numpy()
        )
        return {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}

    partial_counts_df = map_slices(
        words_df.select("word", "trained"),
        count_pieces,
        "piece int, uses double",
        _LATTICE_BYTES,
    )
    totals = aggregate_by(partial_counts_df, ["piece"], uses="sum(uses)").toArrow()
    counts = np.zeros(len(log_probabilities))
    counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _score_words(
    words_df: DataFrame, trie: Trie, log_probabilities: np.ndarray
) -> DataFrame:
    def score_words(batch: pa.RecordBatch) -> dict:
        log_likelihoods = Lattice(
            batch["word"], trie, log_probabilities
        ).log_likelihoods()
        return {**to_column_dict(batch), "score": log_likelihoods / math.log(10)}

    schema = "word string, occurrences bigint, trained bigint, score double"
    return map_slices(words_df, score_words, schema, _LATTICE_BYTES)


def _sum_over_words(
    texts_df: DataFrame,
    words_df: DataFrame,
    workspace: Workspace,
    max_frequent_words: int,
) -> DataFrame:
    """Count each text's words as ``n_words`` and sum their measures from the word table."""
    frequent_words = texts_df.sparkSession.sparkContext.broadcast(
        collect_frequent_words(words_df, max_frequent_words)
    )

    def sum_frequent_words(batch: pa.RecordBatch) -> dict:
        words, offsets = split_words(pc.ascii_lower(batch["text"]))
        word_indices = lookup_word_indices(words, frequent_words.value["word"])
        is_rare = word_indices < 0
        row_indices, word_indices = (
            offsets_to_row_indices(offsets)[~is_rare],
            word_indices[~is_rare],
        )
        sums = {
            name: np.bincount(
                row_indices,
                frequent_words.value[name].to_numpy()[word_indices],
                len(batch),
            )
            for name in _MEASURES
        }
        rare_words = to_list_array(
            words.filter(is_rare), lengths_to_offsets(is_rare)[offsets]
        )
        return {
            **to_column_dict(batch),
            **sums,
            "n_words": np.diff(offsets),
            "rare_words": rare_words,
        }

    measures_ddl = ", ".join(f"{name} double" for name in _MEASURES)
    schema = f"doc_id bigint, {ROW_KEY_DDL}, held_out boolean, n_words bigint, {measures_ddl}, rare_words array<string>"
    partial_sums_df = workspace.keep(
        map_slices(texts_df, sum_frequent_words, schema, LOOKUP_BYTES)
    )

    rare_words_df = partial_sums_df.selectExpr(
        *ROW_KEY, "explode(rare_words) AS word"
    ).join(words_df, "word")
    rare_sums_df = aggregate_by(
        rare_words_df,
        ROW_KEY,
        joined="count(*)",
        **{f"rare_{name}": f"sum({name})" for name in _MEASURES},
    )
    # Duplicate rows share a key, so their rare words were summed once per copy. Divide by the number of copies.
    totals = {
        name: f"{name} + nvl(rare_{name} / (joined / size(rare_words)), 0)"
        for name in _MEASURES
    }
    return with_columns(partial_sums_df.join(rare_sums_df, ROW_KEY, "left"), **totals)
