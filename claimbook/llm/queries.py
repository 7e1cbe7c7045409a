"""Corpus queries that run each operator with its production settings on the full tables in a directory.

The directory contains Parquet tables: ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    concat_ws,
    isnotnull,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    split,
    transform,
    trim,
)

from claimbook.llm import (
    decontamination,
    lines,
    pii,
    quality,
    simhash,
    substrings,
    urls,
    warc,
)
from claimbook.llm.bpe import BytePairTokenizer
from claimbook.operators.columns import alias_columns
from claimbook.workspace import new_scratch_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net", "/"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)

# HTML comments, non-content elements and all other tags. An unclosed comment or element matches to the end.
_MARKUP = (
    r"(?is)<!--.*?(?:-->|\z)|<(head|script|style|nav|footer)\b.*?(?:</\1>|\z)|<[^<>]*+>"
)
# Any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"\s(?:\s++|(?<! ))"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _array_size_or_zero(items: Column | str) -> Column:
    return coalesce(array_size(items), lit(0)).cast("long")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base checks and the rules learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    classified = quality.with_quality(
        docs, quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return classified.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to the purity of its path template.

    Pages have no labels of their own, so each is labeled by applying the quality rules to its visible
    text. Pages without HTML remain unlabeled.
    """
    pages, docs, labels = (
        read_table(spark, data_dir, name) for name in ("pages", "documents", "labels")
    )
    visible_text = pages.filter(isnotnull("html")).select(
        "url", regexp_replace("html", _MARKUP, "\n").alias("text")
    )
    examples = quality.with_quality(
        visible_text, quality.learn_quality_rules(docs, labels)
    )
    classified = urls.with_url_verdicts(
        pages, examples.withColumnRenamed("kept", "is_good"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest doc_id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the lines that duplicate an earlier one, exactly or within two edits."""
    docs = read_table(spark, data_dir, "documents")
    cleaned = lines.remove_lines(
        docs.withColumn("n_lines", _array_size_or_zero(split("text", "\n"))),
        lines.find_duplicate_lines(docs),
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        _array_size_or_zero("removed_lines").alias("n_removed"),
        "removed_lines",
        "text",
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode documents with ``RANKS_FILE`` from ``tokenizer_dir``, by default $TOKENIZER_DIR."""
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = BytePairTokenizer(docs.sparkSession, ranks_path).with_round_trip(docs)
    return encoded.select(
        "doc_id",
        _array_size_or_zero("token_ids").alias("n_tokens"),
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    return tokenize_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC to a new ``archive_dir`` or a scratch path, then read them back and index them."""
    archive_dir = archive_dir or new_scratch_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.build_page_index(warc.read_archives(spark, archive_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and identify the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_hit=_array_size_or_zero("hit_words"), n_items=_array_size_or_zero("items")
        ),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans. The per-type counts and the digest exclude obfuscated spans."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(kind: str) -> Column:
        return F.filter(plain_spans, lambda span: span.kind == kind)

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return pii.with_pii_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            _array_size_or_zero(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in pii.PII_TYPES
        ),
        *alias_columns(
            base_sha256=sha2(format_spans(plain_spans), 256),
            spans=format_spans("spans"),
        ),
        (_array_size_or_zero("spans") - _array_size_or_zero(plain_spans)).alias(
            "n_disguised"
        ),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 20 or more words that also occur at an earlier position, and hash the remaining words."""
    docs = read_table(spark, data_dir, "documents")
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), _IRREGULAR_WHITESPACE, " ")
    )
    return substrings.remove_duplicate_spans(
        docs, substrings.find_duplicate_spans(docs)
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
