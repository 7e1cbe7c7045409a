"""Build a catalog of quarterly archives from the download portal's saved index pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    desc,
    explode,
    explode_outer,
    floor,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from claimbook.functions.links import (
    extract_archive_quarter,
    extract_link_year,
    extract_links,
)
from claimbook.operators.columns import alias_columns
from claimbook.operators.graphs import compute_shortest_depths
from claimbook.operators.joins import lookup_join
from claimbook.operators.ranking import top_n_per_group

LATEST_ARCHIVE_COUNT = 3


def _is_root() -> Column:
    return col("url") == col("base_url")


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract the links from each page, numbered in document order."""
    links = pages.select(
        "url", posexplode(extract_links("html")).alias("position", "href")
    )
    return links.select("url", (col("position") + 1).alias("link_no"), "href")


def _parse_sorted_archives(html_col: str) -> Column:
    def build_entry(link: Column, position: Column) -> Column:
        return struct(
            *alias_columns(
                quarters_left=4 - extract_archive_quarter(link),
                position=position,
                file_name=link,
            )
        )

    entries = transform(array_distinct(extract_links(html_col)), build_entry)
    return sort_array(
        F.filter(entries, lambda entry: entry["quarters_left"].isNotNull())
    )


def list_year_folders(pages: DataFrame) -> DataFrame:
    """Return one row per year linked from a root page, with the archives listed on that year's page.

    ``problem`` is 'missing' if the year's page was not saved and 'failed' if its request failed.
    A failed root page produces its own row with a null year.
    """
    failure_status = when(isnull("html"), "failed")
    years = array_distinct(
        array_compact(
            transform(extract_links("html"), lambda link: extract_link_year(link))
        )
    )
    roots = pages.filter(_is_root()).select(
        "base_url",
        *alias_columns(root_problem=failure_status, year=explode_outer(years))
    )
    expected_pages = roots.withColumn(
        "url", concat_ws("", "base_url", concat("year", lit("/")))
    )
    saved_pages = pages.filter(col("url").rlike(r"[0-9]{4}/\z")).select(
        "url",
        *alias_columns(
            page_problem=failure_status, archives=_parse_sorted_archives("html")
        )
    )
    has_year = isnotnull("year")
    page_problem = when(isnull("archives"), coalesce("page_problem", lit("missing")))
    return expected_pages.join(saved_pages, "url", "left").select(
        "base_url",
        col("year").cast("int").alias("ano"),
        "url",
        when(has_year, page_problem).otherwise(col("root_problem")).alias("problem"),
        when(has_year, col("archives")).alias("archives"),
    )


def catalog(folders: DataFrame) -> DataFrame:
    """Return one row per archive from ``list_year_folders``; ``recency`` is 1 for a collection's newest.

    Archives are already sorted within each folder, so the window only needs to process folder sizes.
    """
    folders = folders.filter(F.size("archives") > 0)
    recency_window = Window.partitionBy("base_url").orderBy(desc("ano"))
    sizes = folders.select("base_url", "ano", F.size("archives").alias("size"))
    offsets = sizes.select(
        "base_url",
        "ano",
        (F.sum("size").over(recency_window) - col("size")).alias("newer"),
    )
    archives = folders.join(offsets, ["base_url", "ano"]).select(
        "base_url",
        "ano",
        "url",
        "newer",
        posexplode("archives").alias("position", "archive"),
    )
    return archives.select(
        "base_url",
        "ano",
        "archive.file_name",
        (4 - col("archive.quarters_left")).alias("trimestre"),
        concat("url", "archive.file_name").alias("url"),
        (col("newer") + col("position") + 1).cast("int").alias("recency"),
    )


def get_latest_files(
    archive_catalog: DataFrame, count: int = LATEST_ARCHIVE_COUNT
) -> DataFrame:
    """Return each collection's latest ``count`` files. Files from the same quarter count separately."""
    quarters = collect_set(struct("ano", "trimestre")).over(
        Window.partitionBy("base_url")
    )
    return archive_catalog.filter(col("recency") <= count).select(
        "base_url",
        "recency",
        "ano",
        "trimestre",
        "url",
        F.size(quarters).alias("quarters_covered"),
    )


def get_latest_quarter_files(
    archive_catalog: DataFrame, count: int = LATEST_ARCHIVE_COUNT
) -> DataFrame:
    """Return all files for each collection's latest quarters, counting a republished quarter only once."""
    keys = ["base_url", "ano", "trimestre"]
    latest_quarters = top_n_per_group(
        archive_catalog.select(*keys).distinct(),
        ["base_url"],
        count,
        desc("ano"),
        desc("trimestre"),
    )
    return lookup_join(archive_catalog, latest_quarters, keys, "inner").select(
        "base_url",
        "recency",
        col("place").alias("quarter_recency"),
        "ano",
        "trimestre",
        "url",
    )


def filter_downloaded_archives(archives: DataFrame) -> DataFrame:
    """Return successfully downloaded archives with their sizes, including unreadable ones."""
    size = octet_length("zip_bytes").cast("long")
    return archives.filter(isnotnull("zip_bytes")).select(
        "url", size.alias("size_bytes"), "zip_bytes"
    )


def find_coverage_gaps(archive_catalog: DataFrame, archives: DataFrame) -> DataFrame:
    """Find quarters with no downloaded archive, from each collection's first quarter to the portal's latest."""
    archive_catalog = archive_catalog.withColumn(
        "quarter", col("ano") * 4 + col("trimestre") - 1
    )
    fetched = filter_downloaded_archives(archives).select(
        "url", lit(True).alias("fetched")
    )
    files = archive_catalog.join(fetched, "url", "left").select(
        "base_url", "quarter", "url", "fetched"
    )
    latest_quarter = archive_catalog.agg(F.max("quarter")).scalar()
    ranges = (
        archive_catalog.groupBy("base_url")
        .agg(F.min("quarter").alias("first"))
        .withColumn("latest", latest_quarter)
    )
    expected = ranges.select(
        "base_url", explode(sequence("first", "latest")).alias("quarter")
    )
    quarters = (
        files.unionByName(expected, allowMissingColumns=True)
        .groupBy("base_url", "quarter")
        .agg(
            *alias_columns(
                listed_files=F.count("url").cast("int"),
                fetched_files=F.count("fetched"),
            )
        )
    )
    return quarters.filter(col("fetched_files") == 0).select(
        "base_url",
        floor(col("quarter") / 4).cast("int").alias("ano"),
        (col("quarter") % 4 + 1).alias("trimestre"),
        "listed_files",
        when(col("listed_files") == 0, "unlisted")
        .otherwise("not_fetched")
        .alias("gap"),
    )


def compute_crawl_depths(pages: DataFrame) -> DataFrame:
    """Compute each page's link depth from the nearest root page, or null if it is unreachable."""
    href = col("href")
    absolute_url = when(href.rlike(r"\Ahttps?://"), href).otherwise(concat("url", href))
    target = concat(absolute_url, when(href.endswith("/"), "").otherwise("/"))
    edges = extract_page_links(pages).select(
        *alias_columns(source="url", target=target)
    )
    internal_edges = lookup_join(
        edges, pages.select(col("url").alias("target")), "target", "left_semi"
    )
    depths = compute_shortest_depths(
        internal_edges, pages.filter(_is_root()).select(col("url").alias("node"))
    )
    page_depths = pages.select("url").join(
        depths.withColumnRenamed("node", "url"), "url", "left"
    )
    return page_depths.withColumn("reachable", isnotnull("depth"))
