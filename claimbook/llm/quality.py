"""Quality filtering: two fixed base checks, followed by a decision list learned from labeled documents."""

import logging
import string
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, when, xxhash64

from claimbook.layouts import LONG, build_schema
from claimbook.llm.decision_list import Rule, first_matching_rule, learn_rules
from claimbook.llm.frames import (
    ngrams,
    apply_row_udf,
    text_bytes,
    temp_column_name,
    with_derived_columns,
)
from claimbook.operators.columns import alias_columns

log = logging.getLogger(__name__)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
# Characters that are rare in prose and common in markup, menus and spam.
SYMBOLS = b"#*$%&|<>"

COUNTS_SCHEMA = build_schema(
    n_words=LONG,
    word_chars=LONG,
    n_symbols=LONG,
    n_dup_lines=LONG,
    n_repeat_words=LONG,
    n_lines=LONG,
    n_capitals=LONG,
    n_digits=LONG,
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def _count_repeated_words(words: list[bytes]) -> int:
    windows = list(ngrams(words, REPEAT_WINDOW))
    window_counts = Counter(windows)
    if len(window_counts) == len(windows):
        return 0
    starts = [
        start for start, window in enumerate(windows) if window_counts[window] > 1
    ]
    return REPEAT_WINDOW + sum(
        min(REPEAT_WINDOW, current - previous) for previous, current in pairwise(starts)
    )


def _compute_text_counts(text: bytes) -> dict[str, int]:
    def count_occurrences(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text)
        - count_occurrences(string.whitespace.encode() + _CONTINUATION_BYTES),
        "n_symbols": count_occurrences(SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": len(lines),
        "n_capitals": count_occurrences(string.ascii_uppercase.encode()),
        "n_digits": count_occurrences(string.digits.encode()),
    }


def _text_counts_column() -> Column:
    return apply_row_udf(_compute_text_counts, COUNTS_SCHEMA, text_bytes())


def _fails_base_checks(counts: Column) -> Column:
    return (counts.n_words < MIN_WORDS) | (
        100 * counts.n_repeat_words > MAX_REPEATED_PERCENT * counts.n_words
    )


def _compute_statistics(counts: Column) -> dict[str, Column]:
    """Return the features that rules can test, keyed by the names used in the rules."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "words": counts.n_words,
        "chars_per_word": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
    }


def _rejection_reason(counts: Column, rules: Sequence[Rule]) -> Column:
    return when(_fails_base_checks(counts), "base").otherwise(
        first_matching_rule(rules, _compute_statistics(counts))
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    min_precision: float = 0.7,
    min_support: int = 2,
) -> list[Rule]:
    """Learn rejection rules from ``labels`` (doc_id, quality), where quality 0 marks a bad document.

    At most ``max_examples`` labeled documents are sampled by a hash of their id; only their statistics
    are collected to the driver. Null labels, ids with conflicting labels and documents that fail the
    base checks are ignored. Returns no rules unless there are both good and bad examples.
    """
    label_ranges = labels.groupBy("doc_id").agg(
        *alias_columns(lowest=F.min("quality"), highest=F.max("quality"))
    )
    sample = (
        label_ranges.where(col("lowest") == col("highest"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .select(
            "doc_id", *alias_columns(is_bad=col("lowest") == 0, draw=xxhash64("doc_id"))
        )
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    counts = col("counts")
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .withColumn("counts", _text_counts_column())
        .where(~_fails_base_checks(counts))
        .groupBy("draw", "is_bad")
        .agg(F.min(counts).alias("counts"))
        .select("draw", "is_bad", *alias_columns(**_compute_statistics(counts)))
        .toArrow()
        .sort_by("draw")
        .to_pandas()
    )
    rules = learn_rules(
        examples.drop(columns=["draw", "is_bad"]),
        examples.is_bad,
        min_precision,
        min_support,
    )
    log.info(
        "Learned from %d documents to reject: %s",
        len(examples),
        "; ".join(map(str, rules)) or "nothing",
    )
    return rules


def with_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add full-text counts (``COUNTS_SCHEMA``), ``base_failed``, ``kept`` and ``rejected_by``, without a shuffle.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier one, and ``n_repeat_words`` counts the words in five-word windows that occur more than once.
    The base checks fail if a text has fewer than ten words, including null and empty texts, or if over
    20% of its words are repeated. ``rejected_by`` is 'base', the first matching rule, or null.
    """

    def build_quality_columns(counts: Column) -> dict[str, Column]:
        rejected_by = _rejection_reason(counts, rules)
        result_columns = {
            "base_failed": _fails_base_checks(counts),
            "kept": rejected_by.isNull(),
            "rejected_by": rejected_by,
        }
        return {name: counts[name] for name in COUNTS_SCHEMA.names} | result_columns

    return with_derived_columns(docs, _text_counts_column(), build_quality_columns)


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``with_quality`` would mark as ``kept``, unchanged."""
    counts_col = temp_column_name()
    return (
        docs.withColumn(counts_col, _text_counts_column())
        .where(_rejection_reason(col(counts_col), rules).isNull())
        .drop(counts_col)
    )
