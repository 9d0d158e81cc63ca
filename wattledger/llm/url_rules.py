"""Allow or block URLs by host and path prefix, using a sort-merge range join.

The join key is the host with its labels reversed, followed by the path: ``com.example.www./en/page``. A rule matches
every key prefixed by its own. These keys form an interval in sort order, and any two such intervals are either nested
or disjoint. A single sweep over rules and URLs in key order therefore finds every match, with only a stack of the
active rules as state.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger.functions.sql import array_literal, with_columns, literal, aggregate_by
from wattledger.llm.common.arrays import to_column_dict, map_slices
from wattledger.llm.common.expressions import ascii_lower
from wattledger.llm.common.rows import ROW_KEY, ROW_KEY_DDL, with_row_key
from wattledger.operators.partitioning import get_task_count

_HOST_AND_PATH = literal("://([^/?#]*)([^?#]*)")
_LABELS = r"reverse(split(host, '\\.'))"
# Field order defines precedence: the matching rule with the greatest struct value is applied.
_RULE_DDL = "struct<length: int, host_length: int, blocks: boolean, name: string>"
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 20


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each ``page_id`` with its URL's ``host`` and ``path``, the applied ``rule`` or null, and the ``verdict``.

    The host runs from the first ``://`` in ``url`` to a ``/``, ``?`` or ``#``, with A-Z lower-cased, and the path from
    there to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block) and may be of any size. A rule matches its host
    and all subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, then the one with
    the longer host, then block. If no rule matches, the verdict is ``default``. A null rule path is treated as empty
    and matches every path. Rules without a host or a known verdict, and rules that can never match, are ignored.
    Rows with a null or duplicate ``page_id`` are classified like any other.
    """
    urls = with_row_key(pages, "page_id", "url").selectExpr(
        "page_id",
        *ROW_KEY,
        f"regexp_extract(url, {_HOST_AND_PATH}, 1) AS host",
        f"regexp_extract(url, {_HOST_AND_PATH}, 2) AS path",
    )
    urls = with_columns(urls, host=ascii_lower("host"))
    intervals = _build_rule_intervals(rules)
    lookup_keys = _build_lookup_keys(urls, intervals)
    entries = intervals.select("key", "rule").unionByName(
        lookup_keys, allowMissingColumns=True
    )
    entries_with_range = _assign_ranges(
        entries, _sample_range_boundaries(entries, pages.count() + rules.count())
    )
    sorted_entries = entries_with_range.repartition("range").sortWithinPartitions(
        "range", "key"
    )
    matches = sorted_entries.mapInArrow(_sweep, f"{ROW_KEY_DDL}, rule {_RULE_DDL}")
    return urls.join(
        aggregate_by(matches, ROW_KEY, winner="max(rule)"), ROW_KEY, "left"
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "winner.name AS rule",
        f"CASE WHEN winner IS NULL THEN {literal(default)} WHEN winner.blocks THEN 'block' ELSE 'allow' END AS verdict",
    )


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return one row per distinct host and path, with its ``key`` and the ``rule`` struct reported on a match."""
    normalized = rules.selectExpr(
        f"{ascii_lower('host')} AS host", "nvl(path, '') AS path", "verdict"
    )
    valid = normalized.filter(
        r"verdict IN ('allow', 'block') AND host RLIKE '^[^/?#]+\\z' AND path RLIKE '^(/[^?#]*)?\\z'"
    )
    return aggregate_by(
        valid, ["host", "path"], blocks="bool_or(verdict = 'block')"
    ).selectExpr(
        f"concat(array_join({_LABELS}, '.'), '.', path) AS key",
        f"CAST(struct(length(host || path), length(host), blocks, host || path) AS {_RULE_DDL}) AS rule",
        f"IF(path = '', NULL, size({_LABELS})) AS path_depth",
        "length(path) AS path_length",
    )


def _build_lookup_keys(urls: DataFrame, intervals: DataFrame) -> DataFrame:
    """Build the lookup keys for each URL.

    A URL's own key falls within the intervals of all domain-wide rules for its host and parent domains. A rule with a
    path only covers keys of that exact host, so the URL also gets a key for each parent domain with the same depth as
    any such rule's host. Keys are salted with ``#``, which no rule can contain, and a hash, so that even duplicates
    of one URL can be spread across ranges.
    """
    depths, max_path_length = intervals.selectExpr(
        "collect_set(path_depth)", "nvl(max(path_length), 0)"
    ).first()
    parent_depths = f"filter(CAST({array_literal(depths)} AS ARRAY<INT>), depth -> depth < size(labels))"
    domains = with_columns(urls, labels=_LABELS).selectExpr(
        "*", f"explode(array_append({parent_depths}, size(labels))) AS depth"
    )
    host = "array_join(slice(labels, 1, depth), '.')"
    key = f"concat({host}, '.', left(path, {max_path_length}), '#', hash(id_key, text_key))"
    return domains.selectExpr(f"{key} AS key", *ROW_KEY).distinct()


def _sample_range_boundaries(entries: DataFrame, row_count: int) -> list[str]:
    """Sample boundary keys that split the entries into balanced ranges. The sample size depends only on the task count."""
    range_count = _RANGES_PER_TASK * get_task_count(entries)
    sampling_interval = max(1, row_count // (range_count * _SAMPLES_PER_RANGE))
    sample = sorted(
        row.key
        for row in entries.filter(f"xxhash64(key) % {sampling_interval} = 0")
        .select("key")
        .collect()
    )
    return sample[:: max(1, len(sample) // range_count)]


def _assign_ranges(entries: DataFrame, boundaries: list[str]) -> DataFrame:
    """Assign each URL key to its ``range``, and replicate each rule to every range that its interval overlaps."""

    def find_ranges(batch: pa.RecordBatch) -> dict:
        keys = batch["key"].to_pylist()
        first_ranges = [bisect_right(boundaries, key) for key in keys]
        last_ranges = [
            (
                bisect_right(boundaries, key, key=lambda boundary: boundary[: len(key)])
                if is_rule
                else first_range
            )
            for key, first_range, is_rule in zip(
                keys, first_ranges, batch["rule"].is_valid().to_pylist()
            )
        ]
        return {**to_column_dict(batch), "first": first_ranges, "last": last_ranges}

    range_bounds = map_slices(
        entries,
        find_ranges,
        f"key string, rule {_RULE_DDL}, {ROW_KEY_DDL}, first int, last int",
    )
    return range_bounds.selectExpr(
        "explode(sequence(first, last)) AS range", "key", "rule", *ROW_KEY
    )


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the best matching rule per URL key. Each stack entry stores the best of its own and all enclosing rules."""
    stack: list[tuple[str, tuple]] = []
    for batch in batches:
        matched_indices, best_rules = [], []
        for row_index, (key, rule) in enumerate(
            zip(batch["key"].to_pylist(), batch["rule"].to_pylist())
        ):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                stack.append(
                    (key, max(tuple(rule.values()), stack[-1][1] if stack else ()))
                )
            elif stack:
                matched_indices.append(row_index)
                best_rules.append(stack[-1][1])
        row_keys = batch.select(ROW_KEY).take(pa.array(matched_indices, pa.int32()))
        yield row_keys.append_column("rule", pa.array(best_rules, batch["rule"].type))
