"""Build a tree of URL path templates per host and score each template by the labels of its URLs.

The trees for all hosts are built together, one level at a time, from counts per distinct path.
Numbers and hexadecimal IDs in a segment are normalized to ``{n}`` and ``{id}``, unless the segment's
labels differ significantly from those of siblings with the same shape. Under each node, infrequent
segments are treated as variable and become ``*``. The rest are binned into pools by their percentage
of bad labels, and adjacent pools that a chi-squared test cannot distinguish are merged into one
branch, as in Kerber's ChiMerge (AAAI 1992).
This limits a node to about a hundred pools, regardless of how many children it has.
An example template is ``/{en|fr}/*/{n}.html``; a branch with more than two names shows its first and last.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode,
    floor,
    get,
    lit,
    regexp_count,
    regexp_replace,
    repeat,
    size,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from reelstock.functions.binding import let
from reelstock.operators.skew import HotKeys, find_hot_keys, salted_join
from reelstock.workspace import materialize, materialize_with_count

WILDCARD = "*"

_HEX_ID = r"(?i)(?<![0-9a-z])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)(?![0-9a-z])"
_UNLABELLED, _THINLY_LABELLED = -2, -1
_LEVELS_PER_PLAN = 8
_COUNTS = ("urls", "labelled", "bad")
_EDGE_KEYS = ["host", "template", "segment"]


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for generalizing paths and rejecting templates.

    A segment keeps its name if it has at least ``min_urls`` URLs. The tree grows until no node can
    branch or the optional ``max_levels`` is reached, and its last level treats the remaining path as
    one segment. Branches differ if their chi-squared statistic exceeds ``critical_value``, which
    defaults to the 1% significance level. A template's purity is its fraction of bad labels, smoothed
    with ``prior_labels`` pseudo-counts, of which the fraction ``prior_purity`` is bad.
    """

    min_urls: int = 5
    max_levels: int | None = None
    critical_value: float = 6.635
    prior_labels: float = 2.0
    prior_purity: float = 0.2
    reject_purity: float = 0.7


def _segment_shape(segment: Column) -> Column:
    return regexp_replace(regexp_replace(segment, _HEX_ID, "{id}"), "[0-9]+", "{n}")


def _segment_at_level(level: int, is_last: bool) -> Column:
    """Return the segment at a 1-based level (the remaining path if ``is_last``), or null past the path's end."""
    return get(split("path", "/", level + (1 if is_last else 2)), level)


def _can_branch(paths: DataFrame, level: int, settings: TreeSettings) -> bool:
    """Check whether any node has at least ``min_urls`` URLs and paths that differ and extend below this level."""
    suffix = _segment_at_level(level, is_last=True)
    paths_differ = F.min(suffix) < F.max(suffix)
    has_deeper_paths = bool_or(suffix.contains("/"))
    is_open = (F.sum("urls") >= settings.min_urls) & paths_differ & has_deeper_paths
    return (
        not paths.groupBy(_EDGE_KEYS[:2])
        .agg(is_open.alias("is_open"))
        .filter("is_open")
        .isEmpty()
    )


def _descend(paths: DataFrame) -> DataFrame:
    wildcards = concat(
        lit(WILDCARD), repeat(lit(f"/{WILDCARD}"), regexp_count("segment", lit("/")))
    )
    suffix = concat(lit("/"), coalesce("branch", wildcards))
    return paths.withColumn("template", concat_ws("", "template", suffix)).drop(
        "segment", "branch"
    )


def _sum_counts(paths: DataFrame, *keys: str) -> DataFrame:
    return paths.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNTS))


def _have_similar_labels(left: Column, right: Column, critical_value: float) -> Column:
    """Check whether two branches are both unlabelled, or both labelled with no significant difference."""
    (n1, bad1), (n2, bad2) = (
        (branch["labelled"] * 1.0, branch["bad"] * 1.0) for branch in (left, right)
    )
    denominator = n1 * n2 * (bad1 + bad2) * (n1 + n2 - bad1 - bad2)
    return ((n1 > 0) == (n2 > 0)) & (
        (n1 + n2) * F.pow(bad1 * n2 - bad2 * n1, 2) <= critical_value * denominator
    )


def _find_significant_numbers(
    paths: DataFrame, row_count: int, settings: TreeSettings
) -> DataFrame:
    """Find segments with numbers or IDs whose labels differ significantly from same-shape siblings."""
    shape_key = [*_EDGE_KEYS[:2], "shape"]
    segment = col("segment")
    numbered = paths.withColumn("shape", _segment_shape(segment)).filter(
        col("shape") != segment
    )
    candidates = _sum_counts(numbered, *shape_key, "segment").filter(
        col("labelled") >= settings.min_urls
    )
    shape_totals = _sum_counts(numbered, *shape_key).select(
        *shape_key, struct(*_COUNTS).alias("all")
    )
    siblings = struct(*((col("all")[name] - col(name)).alias(name) for name in _COUNTS))
    differs = (siblings["labelled"] > 0) & ~_have_similar_labels(
        struct(*_COUNTS), siblings, settings.critical_value
    )
    joined = salted_join(
        candidates,
        shape_totals,
        shape_key,
        hot=find_hot_keys(candidates, shape_key, row_count),
    )
    return joined.filter(differs).select(*_EDGE_KEYS, segment.alias("name"))


def _branch_struct(pools: Column, labelled: Column, bad: Column) -> Column:
    return struct(pools.alias("pools"), labelled.alias("labelled"), bad.alias("bad"))


def _merge_pools(pools: Column, critical_value: float) -> Column:
    """Sort a node's pools by bad-label rate and merge adjacent pools with similar labels into branches."""

    def merge_or_append(branches: Column, pool: Column) -> Column:
        last = element_at(branches, -1)
        merged = _branch_struct(
            concat(last["pools"], pool["pools"]),
            *(last[n] + pool[n] for n in _COUNTS[1:]),
        )
        preceding = F.slice(branches, 1, size(branches) - 1)
        return when(
            _have_similar_labels(last, pool, critical_value),
            array_append(preceding, merged),
        ).otherwise(array_append(branches, pool))

    return let(
        sort_array(pools),
        lambda ordered: aggregate(
            F.slice(ordered, 2, size(ordered)), F.slice(ordered, 1, 1), merge_or_append
        ),
    )


def _branch_name(pools: Column) -> Column:
    first = array_min(pools["first"])
    last = array_max(pools["last"])
    name_count = aggregate(
        pools["names"], lit(0).cast("long"), lambda total, count: total + count
    )
    separator = when(name_count > 2, "|..|").otherwise("|")
    return (
        when(array_contains(pools["is_variable"], True), WILDCARD)
        .when(name_count > 1, concat(lit("{"), first, separator, last, lit("}")))
        .otherwise(first)
    )


def _build_edges(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each node's named segments to their ``branch``. All other segments fall back to the wildcard."""
    node_key = _EDGE_KEYS[:2]
    segment = col("segment")
    name = when(col("urls") >= settings.min_urls, segment).otherwise(WILDCARD)
    # Binning children on only one or two labels each would collect noise into a spuriously pure pool.
    percent = (
        when(col("labelled") == 0, _UNLABELLED)
        .when(col("labelled") < settings.min_urls, _THINLY_LABELLED)
        .otherwise(floor(100 * col("bad") / col("labelled")))
    )
    children, row_count = materialize_with_count(
        _sum_counts(
            _sum_counts(paths, *_EDGE_KEYS).withColumn("segment", name), *_EDGE_KEYS
        ).withColumn("percent", percent),
        "template-children",
    )
    pool_key = [*node_key, "percent"]
    pool = struct(
        "percent",
        F.min(segment).alias("first"),
        F.max(segment).alias("last"),
        F.count("*").alias("names"),
        bool_or(segment == WILDCARD).alias("is_variable"),
    )
    branches = (
        children.groupBy(pool_key)
        .agg(_branch_struct(array(pool), F.sum("labelled"), F.sum("bad")).alias("pool"))
        .groupBy(node_key)
        .agg(
            _merge_pools(collect_list("pool"), settings.critical_value).alias(
                "branches"
            )
        )
        .select(*node_key, explode("branches.pools").alias("pools"))
        .select(
            *node_key,
            _branch_name(col("pools")).alias("branch"),
            explode("pools.percent").alias("percent"),
        )
        .filter(col("branch") != WILDCARD)
    )
    hot_keys = find_hot_keys(children, pool_key, row_count)
    return salted_join(children, branches, pool_key, hot=hot_keys).select(
        *_EDGE_KEYS, "branch"
    )


class _Lookup(NamedTuple):
    """A materialized lookup table keyed by node and segment, with the hot keys to salt when joining paths."""

    table: DataFrame
    hot: HotKeys

    def attach(self, paths: DataFrame) -> DataFrame:
        """Left join ``paths`` to the lookup table. The added columns are null for unmatched rows."""
        return salted_join(paths, self.table, _EDGE_KEYS, "left", self.hot)


def _generalize_segments(paths: DataFrame, number_lookup: _Lookup | None) -> DataFrame:
    """Replace each segment with its shape, unless ``number_lookup`` lists it as significant."""
    shape = _segment_shape(col("segment"))
    if number_lookup is None:
        return paths.withColumn("segment", shape)
    return (
        number_lookup.attach(paths)
        .withColumn("segment", coalesce("name", shape))
        .drop("name")
    )


@dataclass(frozen=True)
class TemplateTree:
    """A fitted tree: significant numbers (if any) and edges per level, plus counts per template."""

    levels: tuple[tuple[_Lookup | None, _Lookup], ...]
    templates: DataFrame
    settings: TreeSettings

    def judge(self, urls: DataFrame) -> DataFrame:
        """Add ``template``, ``purity`` and ``rejected`` to rows with a ``host`` and a ``path``.

        Both input columns must be non-null. Unseen templates get the prior purity.
        """
        settings = self.settings
        rows = urls.drop("template", "purity", "rejected")
        rows = rows.select("host", "path", struct("*").alias("row"))
        paths = rows.select("host", "path", lit("").alias("template")).distinct()
        for level, (number_lookup, edge_lookup) in enumerate(self.levels, 1):
            paths = paths.withColumn(
                "segment", _segment_at_level(level, level == len(self.levels))
            )
            paths = _descend(
                edge_lookup.attach(_generalize_segments(paths, number_lookup))
            )
            if level % _LEVELS_PER_PLAN == 0:
                paths = materialize(paths, "templated-paths")
        purity = (zeroifnull("bad") + settings.prior_labels * settings.prior_purity) / (
            zeroifnull("labelled") + settings.prior_labels
        )
        with_counts = salted_join(
            materialize(paths, "templated-paths"),
            self.templates,
            _EDGE_KEYS[:2],
            "left",
        )
        return salted_join(rows, with_counts, ["host", "path"]).select(
            "row.*",
            "template",
            purity.alias("purity"),
            (purity >= settings.reject_purity).alias("rejected"),
        )


def build_template_tree(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> TemplateTree:
    """Fit a template tree on all rows of ``host``, ``path`` and ``bad`` (null if unlabelled)."""
    path_counts = urls.groupBy("host", "path").agg(
        F.count("*").alias("urls"),
        F.count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    )
    paths = path_counts.withColumn("template", lit(""))
    levels, completed_paths, is_last = [], [], False
    while not is_last:
        paths, row_count = materialize_with_count(paths, "path-level")
        level = len(levels) + 1
        is_last = level == settings.max_levels or not _can_branch(
            paths, level, settings
        )
        paths = paths.withColumn("segment", _segment_at_level(level, is_last))
        completed_paths.append(paths.filter(col("segment").isNull()).drop("segment"))
        paths = paths.filter(col("segment").isNotNull())
        significant, num_significant = materialize_with_count(
            _find_significant_numbers(paths, row_count, settings), "telling-numbers"
        )
        number_lookup = (
            _Lookup(significant, find_hot_keys(paths, _EDGE_KEYS, row_count))
            if num_significant
            else None
        )
        paths = _generalize_segments(paths, number_lookup)
        edges = materialize(_build_edges(paths, settings), "template-edges")
        edge_lookup = _Lookup(edges, find_hot_keys(paths, _EDGE_KEYS, row_count))
        levels.append((number_lookup, edge_lookup))
        paths = _descend(edge_lookup.attach(paths))
    templates = _sum_counts(
        reduce(DataFrame.unionByName, [*completed_paths, paths]), "host", "template"
    )
    return TemplateTree(tuple(levels), templates, settings)
