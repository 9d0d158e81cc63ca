"""Toxicity scoring with a weighted lexicon learned from labelled documents."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.sql import with_columns, literal, aggregate_by
from wattledger.llm.common.arrays import (
    map_slices,
    offsets_to_row_indices,
    flatten_lists,
)
from wattledger.llm.common.training import sample_labelled_documents
from wattledger.llm.common.workspace import Workspace
from wattledger.llm.lexicon import LexiconMatcher, normalize_text
from wattledger.operators.partitioning import repartition_by_key

# Default lexicon of common English insults, treated as toxic unless the labels contradict them.
INSULTS = (
    "asshole",
    "bastard",
    "cretin",
    "dimwit",
    "dumbass",
    "halfwit",
    "idiot",
    "idiots",
    "imbecile",
    "jackass",
    "loser",
    "losers",
    "moron",
    "morons",
    "scum",
    "scumbag",
    "shut up",
    "stupid",
)
# Phrases in which an insulting word is harmless.
EXCEPTIONS = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "idiot proof",
    "no stupid questions",
    "not an idiot",
    "not stupid",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
    "winners and losers",
)
_STEM_LENGTHS = range(4, 11)
# Minimum log-likelihood ratio against the base rate for a term to become a candidate.
_CANDIDATE_EVIDENCE = 5.0
# Log-likelihood ratio at which a term is significant on its own: fewer than one harmless term in a million reaches it.
_CERTAIN_EVIDENCE = math.log(1e6)
_MIN_TOXIC_DOCUMENTS = 3
_MIDPOINTS = np.geomspace(0.005, 0.25, 21)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon model with term weights between 0 and 1, exception phrases, and the term density that scores 0.5."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 1.0)
    )
    exceptions: Sequence[str] = EXCEPTIONS
    midpoint: float = 0.035

    def density(self, text: Column) -> Column:
        """Sum the highest match weight at each position and divide by the square root of the word count.

        The square root discounts an isolated match in a long text without letting padding hide multiple insults.
        """
        terms = list(self.weights)
        weights = list(self.weights.values())
        exceptions = self.exceptions

        def compute_density(matcher: LexiconMatcher, text: str | None) -> float:
            matches, word_count = matcher.find(text or "")
            max_weights = dict(
                sorted((start, weights[term_id]) for start, term_id in matches)
            )
            return sum(max_weights.values()) / math.sqrt(max(word_count, 1))

        @F.arrow_udf("double")
        def term_density(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = LexiconMatcher(terms, exceptions)
            for texts in batches:
                yield pa.array(
                    [compute_density(matcher, text.as_py()) for text in texts],
                    pa.float64(),
                )

        return term_density(text)

    def score(self, text: Column) -> Column:
        """Score a whole text from 0 to 1, where 0.5 or above is toxic. Null texts and texts without a match score 0."""
        return 1 - self.midpoint / (self.density(text) + self.midpoint)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = INSULTS,
    exceptions: Sequence[str] = EXCEPTIONS,
    max_documents: int = 20_000,
    max_bytes: int = 128 * 2**20,
) -> ToxicityModel:
    """Learn a lexicon from ``labels`` (``doc_id``, ``label``), sampling up to ``max_documents`` and ``max_bytes``.

    All words and stems strongly associated with toxic labels are candidates, with no limit on count or word length.
    A candidate is selected if it is statistically significant or covers toxic documents that stronger terms miss.
    Its weight is the smoothed fraction of its documents that are toxic. The ``known_terms`` are kept unless the labels
    contradict them, so they make up the whole lexicon when there are no labels.
    """
    with Workspace(documents.sparkSession) as workspace:
        sample = repartition_by_key(
            sample_labelled_documents(
                documents, labels, workspace, max_documents, max_bytes
            ),
            "draw",
        )
        evidence = dict.fromkeys(known_terms, math.inf)
        for term, log_likelihood_ratio in _find_candidate_terms(sample, workspace):
            evidence.setdefault(term, log_likelihood_ratio)
        model = ToxicityModel(_choose_terms(sample, evidence, exceptions), exceptions)

        densities = sample.select(
            "label", model.density(sample["text"]).alias("density")
        )
        errors = [
            f"count_if((density >= {literal(float(midpoint))}) != (label = 1))"
            for midpoint in _MIDPOINTS
        ]
        errors = np.array(densities.selectExpr(*errors).first())
        return replace(
            model, midpoint=float(np.median(_MIDPOINTS[errors == errors.min()]))
        )


def _find_candidate_terms(
    sample: DataFrame, workspace: Workspace
) -> list[tuple[str, float]]:
    """Return words and stems that occur mostly in toxic documents, with their log-likelihood ratios, highest first.

    Each candidate occurs several times in the sample, so the sample's size limit also bounds the collected result.
    """

    def extract_distinct_words(batch: pa.RecordBatch) -> dict:
        texts = [normalize_text(text).split() for text in batch["text"].to_pylist()]
        minhashes = [
            _family(words) if is_toxic else None
            for words, is_toxic in zip(texts, batch["label"].to_pylist())
        ]
        return {
            "label": batch["label"],
            "family": minhashes,
            "words": [" ".join(sorted(set(words))) for words in texts],
        }

    texts = workspace.keep(
        map_slices(
            sample, extract_distinct_words, "label int, family bigint, words string"
        )
    )
    # Deduplicate near-identical toxic texts, otherwise every rare word they share would look toxic too.
    deduplicated_toxic = aggregate_by(
        texts.filter("label = 1"), ["label", "family"], words="max(words)"
    )
    texts = deduplicated_toxic.union(texts.filter("label = 0"))
    base_rate = texts.selectExpr("(count_if(label = 1) + 1) / (count(*) + 2)").first()[
        0
    ]
    words = texts.selectExpr("label", "explode(split(words, ' ')) AS term").filter(
        "term != ''"
    )
    words = workspace.keep(
        aggregate_by(words, ["term"], toxic="sum(label)", clean="sum(1 - label)")
    )

    stem_lengths = f"explode(sequence({_STEM_LENGTHS[0]}, {_STEM_LENGTHS[-1]}))"
    prefixes = with_columns(
        with_columns(words, cut=stem_lengths).filter("cut < length(term)"),
        term="left(term, cut) || '*'",
    )
    stems = aggregate_by(
        prefixes,
        ["term"],
        toxic="sum(toxic)",
        clean="sum(clean)",
        forms="count_if(toxic > clean)",
    )
    terms = words.unionByName(stems.filter("forms >= 3").drop("forms"))

    observed_rate = "toxic / (toxic + clean)"
    evidence = f"toxic * ln({observed_rate} / {literal(base_rate)})"
    evidence += f" + IF(clean = 0, 0, clean * ln((1 - {observed_rate}) / {literal(1 - base_rate)}))"
    mostly_toxic = terms.filter(
        f"toxic >= {_MIN_TOXIC_DOCUMENTS} AND {observed_rate} > {literal((1 + base_rate) / 2)}"
    )
    candidates = mostly_toxic.selectExpr("term", f"{evidence} AS evidence").filter(
        f"evidence >= {_CANDIDATE_EVIDENCE}"
    )
    return candidates.orderBy(
        F.desc("evidence"), F.length("term").desc(), "term"
    ).collect()


def _family(words: list[str]) -> int:
    """Return the MinHash of a text's five-word shingles, which most of its near-duplicates share."""
    return min(
        crc32(" ".join(words[start : start + 5]).encode())
        for start in range(max(len(words) - 4, 1))
    )


def _choose_terms(
    sample: DataFrame, evidence: Mapping[str, float], exceptions: Sequence[str]
) -> dict[str, float]:
    """Greedily select candidate terms in the given order and return their weights."""
    terms = list(evidence)

    def match_candidates(batch: pa.RecordBatch) -> dict:
        matcher = LexiconMatcher(terms, exceptions)
        matched_ids = [
            list({term_id for _, term_id in matcher.find(text)[0]})
            for text in batch["text"].to_pylist()
        ]
        return {"label": batch["label"], "terms": matched_ids}

    matches = map_slices(
        sample.select("label", "text"), match_candidates, "label int, terms array<int>"
    ).toArrow()
    term_ids, offsets = flatten_lists(matches["terms"].combine_chunks())
    term_ids = term_ids.to_numpy()
    doc_indices = offsets_to_row_indices(offsets)
    is_toxic = matches["label"].to_numpy() == 1
    docs_by_term = np.split(
        doc_indices[np.argsort(term_ids)],
        np.bincount(term_ids, minlength=len(terms)).cumsum(),
    )

    weights = {}
    is_covered = np.zeros(len(is_toxic), bool)
    for term, term_docs in zip(terms, docs_by_term):
        uncovered_labels = is_toxic[term_docs[~is_covered[term_docs]]]
        is_known = evidence[term] == math.inf
        weight = (is_toxic[term_docs].sum() + 2 * is_known) / (
            len(term_docs) + 1 + is_known
        )
        # A harmless word that merely co-occurs with toxic terms has clean labels wherever it appears without them.
        gain = uncovered_labels.sum() - 2 * (~uncovered_labels).sum()
        min_gain = (
            -0.25 * len(term_docs)
            if evidence[term] >= _CERTAIN_EVIDENCE
            else _MIN_TOXIC_DOCUMENTS - 1
        )
        if weight > 0.5 and gain >= min_gain:
            weights[term] = float(weight)
            is_covered[term_docs] = True
    return weights
