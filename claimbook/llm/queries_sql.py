"""DuckDB reference implementations of the corpus queries. Ids are assumed to be unique."""

# Base checks only; excludes the learned rules.
QUALITY_BASE_CHECKS = r"""
WITH texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, unnest([{'start': i, 'run': words[i:i + 4]} FOR i IN range(1, len(words) - 3)], max_depth := 2)
          FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT position) AS positions
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS position FROM repeated)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - list_unique(lines) AS n_dup_lines,
    coalesce(positions, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha256(payload) AS payload_digest,
    if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM payloads
"""

_LOWER_CASED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _ngrams_sql(size: str) -> str:
    """Build SQL that expands ``words`` into n-grams of length ``size``, as columns ``start`` and ``run``."""
    ngram_struct = (
        f"{{'start': i, 'run': array_to_string(words[i:i + {size} - 1], ' ')}}"
    )
    return f"unnest([{ngram_struct} FOR i IN range(1, len(words) - {size} + 2)], max_depth := 2)"


BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, {_LOWER_CASED_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_LOWER_CASED_WORDS} AS words, least(13, len(words)) AS size
    FROM benchmark
    WHERE size > 0
), hits AS (
    SELECT doc_id, item, unnest(range(found.start, found.start + size)) AS position
    FROM (SELECT doc_id, size, {_ngrams_sql("size")} FROM texts, (SELECT DISTINCT size FROM items)) AS found
    JOIN (SELECT item, {_ngrams_sql("size")} FROM items) AS wanted USING (run)
), totals AS (
    SELECT doc_id, count(DISTINCT position) AS positions, list(DISTINCT item ORDER BY item) AS found
    FROM hits
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(positions, 0) AS n_hit,
    coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""

SUBSTRING_DEDUP = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), repeated AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, {_ngrams_sql("20")} FROM texts)
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS rest
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts)
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + 20)) AS position FROM repeated) USING (doc_id, position)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
