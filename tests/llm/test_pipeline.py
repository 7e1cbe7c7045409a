"""End-to-end tests for the corpus pipeline, using a synthetic corpus with a case for each stage."""

import os

import pytest

import corpus_pipeline
from claimbook.llm import queries
from claimbook.llm.bpe import BytePairTokenizer
from claimbook.workspace import materialize
from tests.llm.support import (
    assert_clashing_columns_preserved,
    random_text,
    table,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, n_chars long"
FOOTER = "Subscribe to our newsletter today"
QUESTION = random_text(50, 20)
CLEAN_TEXTS = {doc_id: random_text(doc_id, 40) for doc_id in range(10)} | {
    None: random_text(60, 50_000)
}
DIRTY_TEXTS = {
    **{doc_id: random_text(doc_id, 40).replace(" ", " | ") for doc_id in range(10, 20)},
    20: None,
    21: "",
    22: f"{random_text(22, 40)}\n{FOOTER}",
    23: f"{random_text(23, 40)}\n{FOOTER}!",
    24: CLEAN_TEXTS[1],
    25: CLEAN_TEXTS[2].replace(" ", "\n", 3),
    26: f"{random_text(26, 40)} {QUESTION}",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, None)
        for doc_id, text in [
            *CLEAN_TEXTS.items(),
            *DIRTY_TEXTS.items(),
            (3, CLEAN_TEXTS[3]),
        ]
    ]
    tables = {
        "documents": with_clashing_columns(table(spark, rows, DOCUMENTS_SCHEMA)),
        "labels": table(
            spark,
            [(doc_id, int(doc_id < 10)) for doc_id in range(18)],
            "doc_id long, quality int",
        ),
        "benchmark": table(spark, [(1, QUESTION)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, corpus_dir):
    docs, dropped_ids = queries.read_table(spark, corpus_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, corpus_dir))
        assert result_df.dtypes == docs.dtypes
        dropped_ids[name] = sorted(
            row.doc_id
            for row in docs.select("doc_id")
            .exceptAll(result_df.select("doc_id"))
            .collect()
        )
        docs = result_df
    assert dropped_ids == {
        "quality_rules": list(range(10, 22)),
        "line_dedup": [24],
        "simhash_dedup": [3, 25],
        "decontamination": [26],
    }
    rows = docs.collect()
    assert all(row.n_chars == len(row.text) for row in rows)
    assert_clashing_columns_preserved(rows)


def test_tokens_decode_to_cleaned_texts(spark, corpus_dir):
    tokenizer = BytePairTokenizer(
        spark, f"{os.environ['TOKENIZER_DIR']}/{queries.RANKS_FILE}"
    )
    decoded = (
        corpus_pipeline.run(spark, corpus_dir)
        .select("doc_id", tokenizer.decode().cast("string"))
        .collect()
    )
    assert dict(decoded) == CLEAN_TEXTS | {22: DIRTY_TEXTS[22], 23: random_text(23, 40)}


def test_each_stage_handles_empty_input_and_all_null_rows(spark, corpus_dir):
    empty_df = table(spark, [], DOCUMENTS_SCHEMA)
    nulls_df = table(spark, [(None,) * 4] * 2, DOCUMENTS_SCHEMA)
    assert [
        stage(spark, empty_df, corpus_dir).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
    assert [
        stage(spark, nulls_df, corpus_dir).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0, 2, 1, 2, 2]
