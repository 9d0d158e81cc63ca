"""A positional inverted index in Parquet, with join-based phrase and proximity search."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.sql import with_columns, literal, aggregate_by
from wattledger.llm.common.expressions import ascii_lower, force_column_evaluation
from wattledger.llm.common.rows import ROW_KEY, with_row_key
from wattledger.llm.common.workspace import Workspace, is_small

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# Sentinel term appended to every document. It cannot collide with a word, and its position is the word count.
_END_MARKER = "''"
_CANDIDATE_KEY = ["phrase_id", "doc_id", *ROW_KEY, "start"]
# After the three rarest terms nearly every candidate is a match, so the remaining terms are checked in one step.
_LATER_STEP_FILTERS = ("rarity = 2", "rarity = 3", "rarity > 3")


def tokenize(text: str) -> str:
    """Return a SQL expression that splits ``text`` into index terms, lowercasing only A-Z."""
    return f"transform({_words(text)}, word -> {ascii_lower('word')})"


def _words(text: str) -> str:
    return f"regexp_extract_all({text}, {literal(_WORD_PATTERN)}, 0)"


@dataclass(frozen=True)
class PositionalIndex:
    """A materialized postings table: ``term``, the document's ``doc_id`` and row key, and a zero-based ``position``."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        workspace: Workspace,
        only_terms: DataFrame | None = None,
    ) -> PositionalIndex:
        """Index every word of ``documents``, without a shuffle.

        If the search phrases are known in advance, pass ``only_terms`` to store postings for those terms only.
        """
        words = force_column_evaluation(with_row_key(documents)).selectExpr(
            "doc_id",
            *ROW_KEY,
            f"posexplode(concat({_words('text')}, array({_END_MARKER}))) AS (position, word)",
        )
        postings = words.selectExpr(
            f"explode(array({ascii_lower('word')})) AS term",
            "doc_id",
            *ROW_KEY,
            "position",
        )
        if only_terms is not None:
            indexed_terms = (
                only_terms.select("term")
                .union(documents.sparkSession.sql(f"SELECT {_END_MARKER}"))
                .distinct()
            )
            postings = postings.join(
                workspace.lookup(indexed_terms), "term", "left_semi"
            )
        return cls(workspace.keep(postings))

    def documents(self) -> DataFrame:
        """Return one row per indexed input row, with its word count as ``n_words``."""
        return self.postings.filter(f"term = {_END_MARKER}").selectExpr(
            "doc_id", *ROW_KEY, "bigint(position) AS n_words"
        )

    def search(
        self, phrases: DataFrame, workspace: Workspace, slop: int = 0
    ) -> DataFrame:
        """Find all occurrences of ``phrases``, each of which has a unique ``phrase_id`` and an array of ``terms``.

        Each posting of a phrase's rarest term yields a candidate ``start``. A candidate matches if every other term is
        within ``slop`` positions of its expected position, and repeated terms match distinct words.
        ``displacement`` is the largest distance of any term from its expected position, so 0 is an exact match. Terms
        are checked from rarest to most common, with ties broken by phrase order, so long posting lists are joined
        only to the few remaining candidates.
        """
        terms = workspace.keep(self._by_rarity(phrases, workspace))
        maybe_broadcast = F.broadcast if is_small(terms) else lambda df: df
        anchors = self.postings.join(
            maybe_broadcast(terms.filter("rarity = 1")), "term"
        )
        candidates = with_columns(anchors, start="position - offset", displacement="0")
        candidates = candidates.select(
            *_CANDIDATE_KEY, "length", "displacement"
        ).distinct()
        postings = self.postings
        for step_filter in _LATER_STEP_FILTERS:
            step_terms = terms.filter(step_filter).select("phrase_id", "term", "offset")
            step_postings = postings.join(
                maybe_broadcast(step_terms.select("term").distinct()),
                "term",
                "left_semi",
            )
            expected_terms = candidates.join(
                maybe_broadcast(step_terms), "phrase_id", "left"
            )
            candidates = workspace.keep(
                _intersect_postings(expected_terms, step_postings, slop)
            )
            if step_filter != _LATER_STEP_FILTERS[-1] and is_small(
                remaining_ids := candidates.select("id_key").distinct()
            ):
                postings = self.postings.join(
                    F.broadcast(remaining_ids), "id_key", "left_semi"
                )
        return (
            _require_distinct_postings(candidates, terms, postings, slop, workspace)
            if slop
            else candidates
        )

    def _by_rarity(self, phrases: DataFrame, workspace: Workspace) -> DataFrame:
        """Rank each phrase's terms by ascending corpus frequency. Terms missing from the index rank first."""
        terms = phrases.selectExpr(
            "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        term_counts = terms.join(
            workspace.lookup(
                aggregate_by(self.postings, ["term"], postings="count(*)")
            ),
            "term",
            "left",
        )
        rarity_expr = "row_number() OVER (PARTITION BY phrase_id ORDER BY postings NULLS FIRST, offset)"
        return with_columns(term_counts, rarity=rarity_expr).drop("postings")


def _require_distinct_postings(
    matches: DataFrame,
    terms: DataFrame,
    postings: DataFrame,
    slop: int,
    workspace: Workspace,
) -> DataFrame:
    """Keep matches whose repeated terms can be assigned distinct postings, and update ``displacement`` accordingly.

    Greedily assigning each repeat the earliest unused posting in range finds a valid assignment whenever one exists.
    """
    term_offsets = aggregate_by(
        terms, ["phrase_id", "term"], offsets="sort_array(collect_list(offset))"
    )
    ambiguous_matches = workspace.keep(
        matches.filter("displacement > 0").join(
            term_offsets.filter("size(offsets) > 1"), "phrase_id"
        )
    )
    term_postings = postings.join(
        workspace.lookup(ambiguous_matches.select("id_key", "term").distinct()),
        ["id_key", "term"],
    )
    positions_expr = f"explode(sequence(start + offsets[0] - {slop}, start + array_max(offsets) + {slop}))"
    matched_positions = with_columns(ambiguous_matches, position=positions_expr).join(
        term_postings, [*ROW_KEY, "term", "position"], "left_semi"
    )
    relative_positions = aggregate_by(
        matched_positions,
        [*_CANDIDATE_KEY, "length", "offsets"],
        places="collect_set(position - start)",
    )

    earliest_unused_expr = "array_min(filter(places, place -> place > taken AND abs(place - wanted) <= reach))"
    is_assignable = f"aggregate(offsets, {-slop - 1}, (taken, wanted) -> {earliest_unused_expr}) IS NOT NULL"
    min_displacements = with_columns(
        relative_positions,
        displacement=f"nvl(array_min(filter(sequence(0, {slop}), reach -> {is_assignable})), {slop + 1})",
    )
    all_displacements = matches.unionByName(min_displacements.select(*matches.columns))
    return aggregate_by(
        all_displacements, [*_CANDIDATE_KEY, "length"], displacement="max(displacement)"
    ).filter(f"displacement <= {slop}")


def _intersect_postings(
    expected_terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Keep candidates whose expected terms all have a posting within ``slop`` positions.

    A null term means the phrase is too short to have a term at this step, and always matches. The join key includes a
    position bin, so the cost stays linear for a document that repeats one word.
    """
    bin_width = 8 * slop + 1
    bins_expr = f"sequence((start + offset - {slop}) DIV {bin_width}, (start + offset + {slop}) DIV {bin_width})"
    binned_terms = with_columns(expected_terms, stretch=f"explode_outer({bins_expr})")
    binned_postings = postings.selectExpr(
        *ROW_KEY, "term", "position", f"position DIV {bin_width} AS stretch"
    )
    joined = with_columns(
        binned_terms.join(binned_postings, [*ROW_KEY, "stretch", "term"], "left"),
        shift="abs(position - start - offset)",
    )
    # Find the distance to the nearest posting for each term offset. A missing posting counts as slop + 1.
    shifts = aggregate_by(
        with_columns(joined, shift=f"IF(term IS NULL, 0, least(shift, {slop + 1}))"),
        [*_CANDIDATE_KEY, "length", "offset"],
        shift="greatest(min(shift), max(displacement))",
    )
    return aggregate_by(
        shifts, [*_CANDIDATE_KEY, "length"], displacement="max(shift)"
    ).filter(f"displacement <= {slop}")
