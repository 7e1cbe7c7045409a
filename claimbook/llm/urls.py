"""URL filtering with explicit host and path rules, falling back to a per-host tree of path templates.

The trees for all hosts are built together from grouped counts, one path segment per pass. A host's
URLs are never collected into a single task.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from claimbook.llm.frames import extract_fields, text_or_empty, with_lookup_columns
from claimbook.operators.columns import alias_columns
from claimbook.operators.joins import lookup_join
from claimbook.workspace import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# A UUID, or a hash of at least 16 hex digits.
_OPAQUE_ID = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}"
_NODE_KEYS = ["host", "template"]


class UrlRule(NamedTuple):
    """A verdict for the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the path template tree.

    A branch keeps its literal segment if it and its siblings each have at least ``min_support`` labels
    and their proportions of good pages differ by more than ``min_z_score`` standard errors. A
    template's purity is smoothed towards the surrounding tree with a pseudocount of ``smoothing``.
    Templates below ``min_purity`` are blocked. Depth is capped at ``max_depth`` so that a crawler trap
    cannot cause unbounded growth.
    """

    min_support: int = 5
    min_z_score: float = 3.0
    smoothing: float = 5.0
    min_purity: float = 0.5
    max_depth: int = 16


def _parse_url_parts() -> dict[str, Column]:
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def _path_shape(path: Column) -> Column:
    """Split a path into segments, replacing ids and numbers with placeholders."""
    normalized_path = regexp_replace(
        regexp_replace(path, _OPAQUE_ID, "{id}"), "[0-9]+", "{n}"
    )
    return array_remove(split(normalized_path, "/"), "")


class _Labels(NamedTuple):
    """Counts of labelled pages and good pages for a part of the tree."""

    total: Column
    good: Column

    @classmethod
    def of(cls, prefix: str) -> "_Labels":
        return cls(col(f"{prefix}_total"), col(f"{prefix}_good"))

    def without(self, subset: "_Labels") -> "_Labels":
        return _Labels(self.total - subset.total, self.good - subset.good)

    def share(self) -> Column:
        return try_divide(self.good, self.total)

    def smoothed(self, prior: Column, weight: float) -> Column:
        return coalesce(
            try_divide(self.good + weight * prior, self.total + weight), prior
        )


def _with_totals(
    shapes: DataFrame, label_counts: DataFrame, keys: list[str], prefix: str
) -> DataFrame:
    totals = label_counts.groupBy(*keys).agg(
        F.sum("total").alias(f"{prefix}_total"), F.sum("good").alias(f"{prefix}_good")
    )
    return lookup_join(shapes, totals, keys, "inner")


def _expand_tree_level(
    shapes: DataFrame, depth: int, settings: TreeSettings
) -> DataFrame:
    """Assign each path shape to a child node, or finalize its template and purity."""
    shapes = shapes.withColumn("segment", get("shape", depth))
    shapes_with_totals = _with_totals(
        _with_totals(shapes, shapes, _NODE_KEYS, "node"),
        shapes,
        [*_NODE_KEYS, "segment"],
        "branch",
    )
    parent, node, branch = map(_Labels.of, ("parent", "node", "branch"))
    siblings = node.without(branch)

    # Exclude a node's own labels from its prior so that no label is counted twice across levels.
    prior = parent.without(node).smoothed(col("prior"), settings.smoothing)
    variance = node.share() * (1 - node.share()) * try_divide(node.total, branch.total)
    is_significant = (least(branch.total, siblings.total) >= settings.min_support) & (
        (branch.share() - siblings.share()) ** 2 * siblings.total
        > settings.min_z_score**2 * variance
    )
    is_pure = (node.good == 0) | (node.good == node.total)
    is_leaf = (
        is_pure
        | (node.total < 2 * settings.min_support)
        | lit(depth == settings.max_depth)
    )
    is_path_end = col("segment").isNull()
    template_suffix = (
        when(is_leaf, "/**")
        .when(is_path_end, "")
        .when(is_significant, concat(lit("/"), "segment"))
        .otherwise("/*")
    )
    purity = when(is_leaf, node.smoothed(prior, settings.smoothing)).when(
        is_path_end,
        branch.smoothed(
            siblings.smoothed(prior, settings.smoothing), settings.smoothing
        ),
    )
    return shapes_with_totals.select(
        *("host", "shape", "total", "good"),
        *alias_columns(template=concat("template", template_suffix), purity=purity),
        *alias_columns(prior=prior, parent_total=node.total, parent_good=node.good),
    )


def learn_path_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return (host, shape, template, purity) for every path shape in ``urls`` (url, is_good; null if unlabelled).

    Sibling branches whose labels do not differ significantly are merged into '*', along with their
    subtrees. '**' represents a whole subtree that is too deep, or whose labels are too few or too
    uniform to split.
    """
    url_parts = _parse_url_parts()
    shapes, corpus_totals = materialize_with_metrics(
        urls.groupBy(
            *alias_columns(host=url_parts["host"], shape=_path_shape(url_parts["path"]))
        ).agg(*alias_columns(total=F.count("is_good"), good=count_if("is_good"))),
        parent_total=F.sum("total"),
        parent_good=F.sum("good"),
    )
    root_cols = {"template": lit(""), "prior": lit(1.0)} | {
        name: lit(count or 0) for name, count in corpus_totals.items()
    }
    pending_shapes = shapes.withColumns(root_cols)
    levels = []
    while True:
        level, metrics = materialize_with_metrics(
            _expand_tree_level(pending_shapes, len(levels), settings),
            unsettled=count_if(isnull("purity")),
        )
        levels.append(
            level.filter(isnotnull("purity")).select(
                "host", "shape", "template", "purity"
            )
        )
        if not metrics["unsettled"]:
            return reduce(DataFrame.union, levels)
        pending_shapes = level.filter(isnull("purity"))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule, breaking ties by rule order."""
    case_expr = when(lit(False), struct(*alias_columns(rule=lit(""), verdict=lit(""))))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        case_expr = case_expr.when(
            is_match,
            struct(
                *alias_columns(
                    rule=lit(rule.host + rule.path), verdict=lit(rule.verdict)
                )
            ),
        )
    return case_expr


def with_url_verdicts(
    pages: DataFrame,
    examples: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``template``, ``purity``, ``rule`` and ``verdict`` to rows with a ``url``.

    The longest matching rule determines the verdict. If none matches, it is based on the purity of the
    URL's template, learned from ``examples`` (url, is_good). Every example with a non-null label is
    counted, including duplicates. Without evidence, a URL is allowed. A URL that is null or lacks
    '://' has an empty host and path.
    """
    urls = examples.select("url", "is_good").unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    join_keys = {"host": col("host"), "shape": _path_shape(col("path"))}
    pages_with_templates = with_lookup_columns(
        pages.withColumns(_parse_url_parts()),
        learn_path_templates(urls, settings),
        join_keys,
        extract_fields("template", "purity"),
    )
    matched_rule = _longest_matching_rule(rules)
    learned_verdict = when(col("purity") < settings.min_purity, BLOCK).otherwise(ALLOW)
    return pages_with_templates.withColumns(
        {
            "rule": matched_rule.rule,
            "verdict": coalesce(matched_rule.verdict, learned_verdict),
        }
    )
