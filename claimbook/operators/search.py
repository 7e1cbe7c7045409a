"""Search and paginate the operator list, for a single request or a batch of requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    contains,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    replace,
    rlike,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    try_divide,
    when,
)

from claimbook.functions.amounts import zero_if_null
from claimbook.functions.text import folded, char_ngrams
from claimbook.layouts import OPERATOR_DETAIL_FIELDS
from claimbook.operators.columns import alias_columns, with_columns_evaluated_once
from claimbook.operators.joins import lookup_join
from claimbook.operators.ranking import with_row_number
from claimbook.workspace import materialize

DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 100
ANCHOR_LENGTH = 3
MAX_LISTED_ANCHORS = 1000
OPERATORS_PER_SLICE = 256


def _contains_pattern(field: Column, text: Column) -> Column:
    """Check whether ``field`` contains ``text``, treating '%' and '_' as SQL LIKE wildcards."""
    escaped = regexp_replace(text, r"[\p{Punct}&&[^%_]]", r"\\$0")
    # Atomic groups commit to each segment's first match, preventing backtracking across wildcards.
    segments = replace(translate(escaped, "_", "."), lit("%"), lit(")(?>.*?"))
    pattern = concat(lit(r"(?s)\A(?>.*?"), segments, lit(")"))
    has_wildcards = text.contains("%") | text.contains("_")
    return when(has_wildcards, rlike(field, pattern)).otherwise(field.contains(text))


def matches_search_text(text: Column, lower_name: Column, cnpj: Column) -> Column:
    """Check whether the name (case-insensitive) or CNPJ contains ``text``. Empty text matches every operator."""
    return (
        (text == "")
        | _contains_pattern(lower_name, lower(text))
        | _contains_pattern(cnpj, text)
    )


def _candidates(
    operators: DataFrame, fields: Column, searches: DataFrame, literal: Column
) -> DataFrame:
    """Pair each search with the operators whose ``fields`` contain the prefix of its non-empty ``literal``.

    Using that prefix (the anchor) as a join key avoids a cross join. Each operator is indexed by the
    anchors it contains or, if there are too many anchors to collect, by all of its short n-grams.
    """
    anchored = searches.withColumn("_anchor", substring(literal, 1, ANCHOR_LENGTH))
    anchors = [
        anchor
        for (anchor,) in anchored.select("_anchor")
        .distinct()
        .take(MAX_LISTED_ANCHORS + 1)
    ]
    if len(anchors) <= MAX_LISTED_ANCHORS:
        index_keys = F.filter(
            lit(anchors).cast("array<string>"),
            lambda anchor: contains("_fields", anchor),
        )
    else:
        ngrams = [
            char_ngrams("_fields", length) for length in range(1, ANCHOR_LENGTH + 1)
        ]
        index_keys = array_distinct(concat(*ngrams))
    indexed = with_columns_evaluated_once(operators, _fields=fields).withColumn(
        "_anchor", explode(index_keys)
    )
    return lookup_join(indexed, anchored, "_anchor", "inner").drop("_fields", "_anchor")


def _page_count(rows: Column | str, page_size: Column | int) -> Column:
    return ceil(try_divide(rows, lit(page_size)))


def _partition_operators(dimension: DataFrame, fold: bool) -> DataFrame:
    """Materialize operators and their search fields in slices (logical partitions) ordered by ``reg_ans``."""
    sorted_operators = dimension.repartitionByRange("reg_ans").sortWithinPartitions(
        "reg_ans"
    )
    return materialize(
        sorted_operators.select(
            struct("reg_ans", *OPERATOR_DETAIL_FIELDS).alias("operator"),
            *alias_columns(
                name=(folded if fold else lower)("razao_social"),
                digits=folded("cnpj") if fold else "cnpj",
            ),
            floor(monotonically_increasing_id() / OPERATORS_PER_SLICE).alias("slice"),
        )
    )


def _is_match() -> Column:
    return matches_search_text(col("search_text"), col("name"), col("digits"))


def _count_matches_per_partition(
    searches: DataFrame, operators: DataFrame
) -> DataFrame:
    """Return non-zero match counts per search text and slice, without shuffling individual matches."""
    literals = split(lower("search_text"), "[%_]")
    longest_literal = array_max(
        transform(
            literals,
            lambda literal: struct(
                *alias_columns(size=F.length(literal), text=literal)
            ),
        )
    )["text"]
    candidates = _candidates(
        operators,
        concat_ws(" ", "name", lower("digits")),
        searches.filter(longest_literal != ""),
        longest_literal,
    )
    content_counts = (
        candidates.filter(_is_match()).groupBy("search_text", "slice").count()
    )

    # Wildcard-only patterns just require a minimum field length; empty text also matches null fields.
    min_length = when(col("search_text") == "", -1).otherwise(
        regexp_count("search_text", lit("_"))
    )
    wildcard_searches = searches.filter(longest_literal == "").withColumn(
        "length", min_length
    )
    max_field_length = greatest(F.length("name"), F.length("digits"), lit(-1)).alias(
        "reach"
    )
    lengths = (
        operators.groupBy("slice", max_field_length)
        .count()
        .withColumn("asked", wildcard_searches.agg(F.max("length")).scalar())
    )
    exploded_lengths = lengths.withColumn(
        "length", explode(sequence(lit(-1), least("reach", zero_if_null("asked"))))
    )
    wildcard_counts = (
        lookup_join(exploded_lengths, wildcard_searches, "length", "inner")
        .groupBy("search_text", "slice")
        .agg(F.sum("count"))
    )
    return content_counts.union(wildcard_counts)


def _fetch_pages(pages: DataFrame, operators: DataFrame) -> DataFrame:
    """Return ``total`` and ``operators`` for each distinct page, rescanning only the slices it overlaps."""
    search_window = Window.partitionBy("search_text")
    count = col("count")
    slices = materialize(
        _count_matches_per_partition(
            pages.select("search_text").distinct(), operators
        ).withColumns(
            {
                "before": F.sum(count).over(search_window.orderBy("slice")) - count,
                "total": F.sum(count).over(search_window),
            }
        )
    )
    slice_start = col("before")
    page_start = (col("page_no").cast("long") - 1) * col("page_size")
    page_end = page_start + col("page_size")

    def explode_bins(start: Column, end: Column) -> Column:
        return explode(
            sequence(
                *(floor(offset / OPERATORS_PER_SLICE) for offset in (start, end - 1))
            )
        )

    # Use a binned range join on match offsets to avoid comparing every page with every slice.
    overlaps = (
        pages.withColumn("stretch", explode_bins(page_start, page_end))
        .join(
            slices.withColumn(
                "stretch", explode_bins(slice_start, slice_start + count)
            ),
            ["search_text", "stretch"],
        )
        .filter((slice_start < page_end) & (slice_start + count > page_start))
        .filter(
            col("stretch")
            == floor(greatest(slice_start, page_start) / OPERATORS_PER_SLICE)
        )
    )
    matches_by_page = (
        lookup_join(overlaps, operators, "slice", "inner")
        .filter(_is_match())
        .groupBy(*pages.columns)
    )
    sorted_matches = sort_array(collect_list("operator"))
    start_index = (page_start - F.min(slice_start) + 1).cast("int")
    page_results = matches_by_page.agg(
        F.slice(sorted_matches, start_index, "page_size").alias("operators")
    )
    totals = slices.filter(slice_start == 0).select("search_text", "total")
    return lookup_join(
        pages.join(page_results, pages.columns, "left"), totals, "search_text"
    )


def run_paginated_searches(
    requests: DataFrame, dimension: DataFrame, fold: bool = False
) -> DataFrame:
    """Return one page of matches and pagination totals per request, evaluating duplicate requests once.

    If ``fold`` is set, matching is accent-insensitive.
    """
    defaults = {"search_text": "", "page_no": 1, "page_size": DEFAULT_PAGE_SIZE}
    is_valid = (col("page_no") >= 1) & col("page_size").between(1, MAX_PAGE_SIZE)
    requests = requests.fillna(defaults)
    if fold:
        requests = materialize(
            requests.withColumn("search_text", folded("search_text"))
        )
    pages = _fetch_pages(
        requests.filter(is_valid).select(*defaults).distinct(),
        _partition_operators(dimension, fold),
    )
    total = when(is_valid, coalesce("total", lit(0)))
    return lookup_join(requests, pages, list(defaults)).select(
        "request_id",
        "page_no",
        "page_size",
        *alias_columns(
            is_valid=is_valid,
            total=total,
            total_pages=_page_count(total, col("page_size")),
        ),
        when(is_valid, coalesce("operators", array())).alias("operators"),
    )


def search_normalized(requests: DataFrame, dimension: DataFrame) -> DataFrame:
    """Find operators containing each distinct search text as a literal substring, ignoring case and accents."""
    searches = (
        requests.select("search_text")
        .distinct()
        .withColumn("text", folded("search_text"))
    )
    text = col("text")
    operators = dimension.withColumns(
        {"name": folded("razao_social"), "cnpj": folded("cnpj")}
    )
    candidates = _candidates(
        operators, concat_ws(" ", "name", "cnpj"), searches.filter(text != ""), text
    )
    matched_on = when(contains("name", text), "name").when(
        contains("cnpj", text), "cnpj"
    )
    candidates = candidates.select(
        "search_text", "reg_ans", "razao_social", matched_on.alias("matched_on")
    )
    return candidates.filter(isnotnull("matched_on"))


def build_page_cursors(
    dimension: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the ID bounds and cursor (the previous page's last ID) for each page of the operator list."""
    numbered = with_row_number(dimension.select("reg_ans"), "position", [], "reg_ans")
    position = col("position")
    # Also assign each page's last operator to the next page, where it serves as the cursor.
    current_page = _page_count(position, page_size)
    next_row_page = _page_count(position + 1, page_size)
    entries = numbered.withColumn(
        "page_no", explode(sequence(current_page, next_row_page))
    )
    is_member = col("page_no") == current_page
    member_id = when(is_member, col("reg_ans"))
    pages = entries.groupBy("page_no").agg(
        F.max(when(~is_member, col("reg_ans"))).alias("after_reg_ans"),
        *alias_columns(
            first_reg_ans=F.min(member_id),
            last_reg_ans=F.max(member_id),
            operators=F.count(member_id).cast("int"),
        ),
        _page_count(F.max("group_size"), page_size).alias("total_pages"),
    )
    return pages.filter(col("operators") > 0)


def get_page_after(
    dimension: DataFrame,
    cursor: str | None,
    page_size: int = DEFAULT_PAGE_SIZE,
    search_text: str = "",
) -> DataFrame:
    """Return the page of matches after ``cursor``. With keyset pagination, cost does not grow with page depth."""
    if cursor is not None:
        dimension = dimension.filter(col("reg_ans") > cursor)
    is_match = matches_search_text(lit(search_text), lower("razao_social"), col("cnpj"))
    return dimension.filter(is_match).orderBy("reg_ans").limit(page_size)
