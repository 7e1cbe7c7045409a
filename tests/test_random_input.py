"""Fuzz tests for the readers and operator search. All text and archive corruption is synthetic."""

import random
import zipfile
from dataclasses import replace
from datetime import datetime

import pytest

from claimbook.operators.portal import extract_page_links
from claimbook.plans import lookups, lookups_sql
from claimbook.plans.batches import staged_text_roundtrip
from claimbook.sources.archives import audit_archives, list_members, scan_archives
from claimbook.sources.delimited import scan_text
from claimbook.sources.register_files import STAGING_FORMAT
from tests import brute_force
from tests.odd_tables import CLAIMS_DESCRIPTION, build_zip
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_dataframe,
    write_tables,
)


@pytest.fixture
def draw():
    return random.Random(0)


def test_scan_text_splits_blocks_on_record_boundaries(spark, draw):
    texts = [
        "".join(draw.choices('aé;;"""\n\n\r', k=draw.randrange(60)))
        for _ in range(1000)
    ]
    files = [(str(index), "utf-8", text.encode()) for index, text in enumerate(texts)]
    small_block_format = replace(
        STAGING_FORMAT, columns={"first": 0}, block_bytes=4, first_block_bytes=4
    )
    scan = scan_text(
        spark.createDataFrame(files, "source string, encoding string, content binary"),
        small_block_format,
    )
    expected = [
        (str(index), "utf-8", record_no, len(record), record[0])
        for index, text in enumerate(texts)
        for record_no, record in enumerate(brute_force.records(text)[1:], 1)
    ]
    assert_same_rows(scan.records, expected)


def test_corrupt_archives_are_fully_read_or_skipped_without_failing(spark, draw):
    compression_methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    valid_zips = [
        build_zip(
            {"notes.txt": "x", "é.csv": f"DESCRICAO\n{CLAIMS_DESCRIPTION}\nother\n"},
            method,
        )
        for method in compression_methods
    ]
    rows = []
    for index in range(10_000):
        content = bytearray(draw.choice(valid_zips))
        for _ in range(draw.randrange(1, 4)):
            content[draw.randrange(len(content))] = draw.choice(
                [0, 255, draw.randrange(256)]
            )
        rows.append((str(index), datetime(2025, 1, 1), bytes(content)))
    archives_df = create_dataframe(spark, "statement_archives", rows)
    audit_rows = audit_archives(scan_archives(archives_df)).collect()
    assert len(audit_rows) == len(rows)
    assert {(row.records, row.expense_records) for row in audit_rows} == {
        (2, 1),
        (None, None),
    }
    assert list_members(archives_df).filter("is_data_member").count() > len(rows) / 2


def test_staged_text_roundtrip_preserves_special_characters(spark, draw, tmp_path):
    alphabet = 'a;""\\\'\r\n\t #\x00\x1a\x85\N{BYTE ORDER MARK}\N{LINE SEPARATOR}😀'
    rows = [
        tuple("".join(draw.choices(alphabet, k=draw.randrange(5))) for _ in range(8))
        for _ in range(5000)
    ]
    result = staged_text_roundtrip(spark, write_tables(tmp_path, staged_expenses=rows))
    assert_same_rows(result, [[value or None for value in row] for row in rows])


def test_link_extraction_matches_html_parser_on_malformed_markup(spark, draw):
    fragments = [
        *(
            '<a href="1">',
            "<A\nHREF='2>'>",
            "<a x=y href=3/4?a=b&amp;c>",
            '<a href="&#x35;" id=\'"\'>',
            "<a>",
        ),
        *(
            "</a>",
            "</A >",
            "<b>",
            "</b>",
            "<br/>",
            "<area href=6>",
            "<img alt='<a href=7>'>",
            "<!DOCTYPE html>",
        ),
        *(
            "<!-- <a href=8> -->",
            "<script src='>'><a href=9></SCRIPT>",
            "<?xml Parent ?>",
        ),
        *("Par", "ent", "Parent", " < ", " > ", "'", '"', "&amp;", "\n"),
    ]
    pages = [
        (str(index), "root", "".join(draw.choices(fragments, k=12)))
        for index in range(3000)
    ]
    expected = [
        (url, *link)
        for url, _, html in pages
        for link in enumerate(brute_force.links(html), 1)
    ]
    assert_same_rows(
        extract_page_links(create_dataframe(spark, "portal_pages", pages)), expected
    )


def test_search_with_wildcards_and_regex_metacharacters_matches_sql(
    spark, draw, tmp_path
):
    def generate_text(max_length: int) -> str:
        return "".join(
            draw.choices(
                "aAbé😀%%__\\.*[]()$^&?+{|- \n", k=draw.randrange(max_length + 1)
            )
        )

    data_dir = write_tables(
        tmp_path,
        dim_operators=[
            (str(index), generate_text(6), generate_text(20)) for index in range(200)
        ],
        search_requests=[
            (index, generate_text(4), draw.randrange(1, 4), 3) for index in range(500)
        ],
    )
    assert_matches_sql(
        lookups.operator_search_page(spark, data_dir),
        lookups_sql.OPERATOR_SEARCH_PAGE,
        data_dir,
    )
    folded_pages_df = lookups.operator_search_page_folded(spark, data_dir)
    assert_matches_sql(
        folded_pages_df, lookups_sql.OPERATOR_SEARCH_PAGE_FOLDED, data_dir
    )
    assert_matches_sql(
        lookups.operator_search_folded(spark, data_dir),
        lookups_sql.OPERATOR_SEARCH_FOLDED,
        data_dir,
    )
