"""URL filtering with allowlists and blocklists of any size, without joining them to the corpus.

Each URL has a candidate key for every rule that could match it: a verdict, a host suffix and a
path prefix. The keys of the whole corpus form the universe of a Bloom filter cascade over the
rules, so each executor can run exact membership tests using about two bytes per rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadworthy.functions.shapes import array_literal
from roadworthy.llm.bloom_cascade import (
    MAX_BYTES,
    BloomCascade,
    CascadeTooLargeError,
    build_cascade,
)
from roadworthy.llm.columns import unique_column_name
from roadworthy.toolkit.scratch import checkpoint

VERDICTS = ("allow", "block")
MAX_PASSES = 1024

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = "allow",
    max_cascade_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains by path prefix; a null or empty path matches any path. Precedence is longest rule,
    then ``block``, then lexicographically last. Unmatched URLs get a null rule and the ``default``
    verdict. Rules with no host or verdict, or whose path lacks a leading ``/``, are ignored.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. URLs may
    have any length, duplicate rows are processed independently, and duplicate rules count once.
    Empty input returns no rows. Existing output columns are replaced; others are kept.

    ``pages`` is read once to build the cascade and once to apply it, and must not change between
    reads. Rule sets that need more than ``max_cascade_bytes`` are sharded, with one pass per shard.
    """
    rules = _get_valid_rules(rules)
    host_depths, path_lengths = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    host, path = (
        F.regexp_extract(
            F.coalesce(F.col(url), F.lit("")), _HOST_AND_PATH_PATTERN, group
        )
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})
    url_keys = _candidate_keys(host_depths, path_lengths)
    rule_keys = rules.select(
        F.concat("verdict", F.lit(" "), "host", "path").alias("key")
    )

    candidates_col = unique_column_name(parsed, "candidates")
    matches_col = unique_column_name(parsed, "fitting")
    result = parsed.withColumn(matches_col, F.array().cast("array<string>"))
    cascades = _build_cascades(
        rule_keys, parsed.select(F.explode(url_keys)), max_cascade_bytes
    )
    for pass_index, cascade in enumerate(cascades):
        result = checkpoint(result) if pass_index else result
        # Spark cannot pass an expression with lambdas to a Python UDF; explode makes it a column.
        result = result.withColumn(candidates_col, F.explode(F.array(url_keys)))
        matched_keys = cascade.listed_among(F.col(candidates_col))
        result = result.withColumn(
            matches_col, F.concat(matches_col, matched_keys)
        ).drop(candidates_col)

    best_match = F.array_max(
        F.transform(matches_col, lambda key: F.struct(F.length(key), key.alias("key")))
    )
    verdict, rule = (F.split(best_match["key"], " ", 2)[i] for i in (0, 1))
    output_columns = {"rule": rule, "verdict": F.coalesce(verdict, F.lit(default))}
    return result.withColumns(output_columns).drop(matches_col)


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _get_valid_rules(rules: DataFrame) -> DataFrame:
    path = F.coalesce("path", F.lit(""))
    return rules.select(
        _ascii_lower(F.col("host")).alias("host"), path.alias("path"), "verdict"
    ).where(
        F.col("host").rlike(r"\A[^/]+\z")
        & F.col("path").rlike(r"\A(/|\z)")
        & F.col("verdict").isin(*VERDICTS)
    )


def _candidate_keys(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Build a row's lookup keys for the host label counts and path lengths used by the rules.

    A host or path shorter than the requested size is used in full, which is still a valid match.
    """

    def build_substrings(
        sizes: list[int], function_name: str, column: str, *args: Column
    ) -> Column:
        sizes = array_literal(sorted(sizes), "int")
        return F.array_distinct(
            F.transform(
                sizes,
                lambda size: F.call_function(function_name, F.col(column), *args, size),
            )
        )

    def concat_all_pairs(prefixes: Column, suffixes: Column) -> Column:
        return F.flatten(
            F.transform(
                suffixes,
                lambda suffix: F.transform(
                    prefixes, lambda prefix: F.concat(prefix, suffix)
                ),
            )
        )

    verdicts = F.array(*(F.lit(f"{verdict} ") for verdict in VERDICTS))
    host_suffixes = build_substrings(
        [-depth for depth in host_depths], "substring_index", "host", F.lit(".")
    )
    return concat_all_pairs(
        verdicts,
        concat_all_pairs(host_suffixes, build_substrings(path_lengths, "left", "path")),
    )


def _build_cascades(
    rule_keys: DataFrame,
    universe: DataFrame,
    max_bytes: int,
    shard: int = 0,
    n_shards: int = 1,
) -> Iterator[BloomCascade]:
    """Yield cascades covering all rule keys, halving shards until each fits in ``max_bytes``."""
    shard_keys = rule_keys.where(F.pmod(F.xxhash64("key"), F.lit(n_shards)) == shard)
    try:
        yield build_cascade(shard_keys, universe, max_bytes)
    except CascadeTooLargeError:
        if n_shards >= MAX_PASSES:
            raise
        for child_shard in (shard, shard + n_shards):
            yield from _build_cascades(
                rule_keys, universe, max_bytes, child_shard, 2 * n_shards
            )
