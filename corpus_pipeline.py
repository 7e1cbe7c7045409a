"""Convert raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the full output of the previous one, and all but the last preserve the input columns.
See ``claimbook.llm`` for how null texts, duplicate rows, extra columns and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from claimbook.llm.decontamination import drop_contaminated
from claimbook.llm.lines import drop_duplicate_lines
from claimbook.llm.quality import drop_low_quality, learn_quality_rules
from claimbook.llm.queries import read_table, tokenize_documents
from claimbook.llm.simhash import drop_near_duplicates
from claimbook.workspace import materialize_with_shuffle_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base checks (e.g. null or empty text) or a rule learned from the labels."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents that had only duplicates, and recompute ``n_chars`` if present."""
    deduped_df = drop_duplicate_lines(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, n_tokens, ids_sha256, decoded_sha256 and token_ids per input row. Null text has no tokens."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet to the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_shuffle_cleanup(stage(spark, docs, sf_dir))
    return docs
