"""Tests for link extraction, the archive catalog, fetching and crawling."""

import logging
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from claimbook.functions.links import extract_archive_quarter, extract_links
from claimbook.plans import portal
from claimbook.sources.outputs import Outputs
from tests import brute_force
from tests.support import assert_same_rows, read_table, write_tables

BASE_URL = "https://portal.example/pub/"


def index(*hrefs: str) -> str:
    return "".join(f'<a href="{href}">x</a>' for href in hrefs)


def get_download_sizes(data_dir: str) -> dict[str, int]:
    archives = read_table(data_dir, "statement_archives")
    return {
        row["url"]: len(row["zip_bytes"])
        for row in archives
        if row["zip_bytes"] is not None
    }


def test_extract_links_handles_html_edge_cases(spark):
    expected = {
        "<A HREF=a>x</A><a href='b'>x<a href=\" c \">x": ["a", "b", " c "],
        '<a href="?a=1&amp;b=&#50;&#x33;&eacute;&nosuch;&amp;amp;">x</a>': [
            "?a=1&b=23é&nosuch;&amp;"
        ],
        '<a href="&ccaron;&hyphen;&check;&NotEqualTilde;">x</a>': [
            "č\u2010✓\u2242\u0338"
        ],
        '<a href="&#38 &#x26z&#150;&#0;&#xD800;&#99999999999;&#;">x</a>': [
            "& &z\u2013\ufffd\ufffd\ufffd&#;"
        ],
        '<a href="1&ordm.zip?a&copy=1&notes&check">x</a>': [
            "1º.zip?a&copy=1&notes&check"
        ],
        "<a href='it&apos;s&sol;'>x</a>": ["it's/"],
        '<a href="a>b">x</a><a href="it\'s">x</a><a href="a%20b">x</a>': [
            "a>b",
            "it's",
            "a%20b",
        ],
        '<p title="<a href=no>">x</p><!-- <a href=no>x</a>': [],
        '<a href="up">&#80;arent</a><a href="kept">PARENT</a>': ["kept"],
        "<script><!--</script><a href=after>x</a>-->": ["after"],
        "<a href=long>" + "<b>x</b> " * 100_000 + "</a>": ["long"],
    }
    pages_df = spark.createDataFrame([(html,) for html in expected], "html string")
    assert dict(pages_df.select("html", extract_links("html")).collect()) == expected


def test_extracts_quarter_from_file_name(spark):
    expected = {
        "1T2025.zip": 1,
        "dados_2023_1_trim.zip": 1,
        "2t.ZIP": 2,
        "3-trimestre-2024.zip": 3,
        "4º_2020.zip": 4,
        "1st.zip": 1,
        "2011.zip": None,
        "2011t.zip": None,
        "1total.zip": None,
        "1T2025.csv": None,
    }
    names_df = spark.createDataFrame([(name,) for name in expected], "name string")
    assert (
        dict(names_df.select("name", extract_archive_quarter("name")).collect())
        == expected
    )


def test_links_match_reference_html_parser(spark, data_dir):
    expected = [
        (page["url"], link_number, href)
        for page in read_table(data_dir, "portal_pages")
        for link_number, href in enumerate(brute_force.links(page["html"]), 1)
    ]
    assert_same_rows(portal.portal_links(spark, data_dir), expected)


def test_archive_catalog(spark, data_dir):
    expected = brute_force.catalog(read_table(data_dir, "portal_pages"))
    assert_same_rows(portal.archive_catalog(spark, data_dir), expected)


def test_fetch_selects_three_latest_files(spark, data_dir):
    sizes = get_download_sizes(data_dir)
    latest_files = [
        row
        for row in brute_force.catalog(read_table(data_dir, "portal_pages"))
        if row[-1] <= 3
    ]
    quarter_counts = Counter(
        root
        for root, *_ in {
            (root, year, quarter) for root, year, _, quarter, _, _ in latest_files
        }
    )
    expected = [
        (
            root,
            recency,
            year,
            quarter,
            url,
            quarter_counts[root],
            url in sizes,
            sizes.get(url),
        )
        for root, year, _, quarter, url, recency in latest_files
    ]
    assert_same_rows(portal.archive_fetch_latest(spark, data_dir), expected)


def test_latest_quarters_include_all_their_files(spark, data_dir):
    seen_quarters, expected = defaultdict(set), []
    for root, year, _, quarter, url, recency in brute_force.catalog(
        read_table(data_dir, "portal_pages")
    ):
        seen_quarters[root].add((year, quarter))
        if len(seen_quarters[root]) <= 3:
            expected.append(
                (root, recency, len(seen_quarters[root]), year, quarter, url)
            )
    assert_same_rows(portal.archive_latest_quarters(spark, data_dir), expected)


def test_coverage_gaps(spark, data_dir):
    sizes = get_download_sizes(data_dir)
    catalog_by_root = defaultdict(lambda: defaultdict(list))
    for root, year, _, quarter, url, _ in brute_force.catalog(
        read_table(data_dir, "portal_pages")
    ):
        catalog_by_root[root][year * 4 + quarter - 1].append(url)
    latest_idx = max(
        (max(quarters) for quarters in catalog_by_root.values()), default=0
    )
    expected = [
        (
            root,
            quarter_idx // 4,
            quarter_idx % 4 + 1,
            len(urls[quarter_idx]),
            "not_fetched" if urls[quarter_idx] else "unlisted",
        )
        for root, urls in catalog_by_root.items()
        for quarter_idx in range(min(urls), latest_idx + 1)
        if not any(url in sizes for url in urls[quarter_idx])
    ]
    assert_same_rows(portal.archive_coverage_gaps(spark, data_dir), expected)


def test_crawl_depth(spark, data_dir):
    pages = read_table(data_dir, "portal_pages")
    edges = []
    for page in pages:
        for link in brute_force.links(page["html"]):
            target = (
                link if link.startswith(("http://", "https://")) else page["url"] + link
            )
            edges.append((page["url"], target.removesuffix("/") + "/"))
    depths = brute_force.compute_depths(
        edges, {page["url"] for page in pages if page["url"] == page["base_url"]}
    )
    expected = [
        (page["url"], depths.get(page["url"]), page["url"] in depths) for page in pages
    ]
    assert_same_rows(portal.portal_crawl_depth(spark, data_dir), expected)


@pytest.fixture
def small_portal(tmp_path):
    pages = [
        (BASE_URL, BASE_URL, index("2023/", "2024/", "2025/")),
        (f"{BASE_URL}2024/", BASE_URL, None),
        (f"{BASE_URL}2025/", BASE_URL, index("1T.zip", "2T.zip")),
    ]
    archives = [
        (f"{BASE_URL}2025/1T.zip", datetime(2025, 5, 1), b"one"),
        (f"{BASE_URL}2025/2T.zip", datetime(2025, 8, 1)),
    ]
    return write_tables(
        tmp_path / "in", portal_pages=pages, statement_archives=archives
    )


def test_unread_pages_and_failed_fetches_are_logged(spark, small_portal, caplog):
    with caplog.at_level(logging.WARNING):
        portal.archive_fetch_latest(spark, small_portal)
    assert f"url={BASE_URL}2023/, problem=missing" in caplog.text
    assert f"url={BASE_URL}2024/, problem=failed" in caplog.text
    assert f"Failed fetch: url={BASE_URL}2025/2T.zip" in caplog.text


def test_all_unread_pages_and_failed_fetches_are_written_to_tables(spark, tmp_path):
    roots = [f"{BASE_URL}{i}/" for i in range(30)]
    pages = [(root, root, index("2024/", "2025/")) for root in roots]
    pages += [(f"{root}2025/", root, index("1&ordm.zip")) for root in roots]
    data_dir = write_tables(tmp_path / "in", portal_pages=pages, statement_archives=[])
    portal.archive_fetch_latest(spark, data_dir, str(tmp_path))
    outputs = Outputs(spark, str(tmp_path))
    assert_same_rows(
        outputs.table("unread_pages").read(),
        [(f"{root}2024/", "missing") for root in roots],
    )
    assert_same_rows(
        outputs.table("failed_fetches").read(),
        [(f"{root}2025/1º.zip",) for root in roots],
    )


def test_fetch_rerun_stores_only_new_downloads(spark, small_portal, tmp_path):
    output_dir = str(tmp_path / "out")
    downloads = Outputs(spark, output_dir).table("downloads")
    first_result = portal.archive_fetch_latest(
        spark, small_portal, output_dir
    ).collect()
    version = downloads.version()
    assert_same_rows(
        portal.archive_fetch_latest(spark, small_portal, output_dir), first_result
    )
    assert downloads.version() == version

    later_timestamp = datetime(2025, 9, 1)
    write_tables(
        tmp_path / "in",
        statement_archives=[
            (f"{BASE_URL}2025/1T.zip", later_timestamp, b"changed"),
            (f"{BASE_URL}2025/2T.zip", later_timestamp, b"two"),
        ],
    )
    portal.archive_fetch_latest(spark, small_portal, output_dir)
    assert sorted(row.zip_bytes for row in downloads.read().collect()) == [
        b"one",
        b"two",
    ]
