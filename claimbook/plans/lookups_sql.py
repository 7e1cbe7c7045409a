"""DuckDB SQL equivalents of the search and lookup jobs."""

_OWNERS = """(
    SELECT * FROM dim_operators QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY reg_ans) = 1)"""

_PAGES = """
WITH requests AS (
    SELECT request_id, coalesce(search_text, '') AS text, coalesce(page_no, 1) AS page,
        coalesce(page_size, 10) AS size, page >= 1 AND size BETWEEN 1 AND 100 AS is_valid
    FROM search_requests),
found AS (
    SELECT request_id, count(*) AS hits, list(d ORDER BY reg_ans) AS everyone
    FROM requests JOIN dim_operators d
        ON {is_match}
    GROUP BY 1)
SELECT request_id, page AS page_no, size AS page_size, is_valid, if(is_valid, coalesce(hits, 0), NULL) AS total,
    ceil(total / size)::BIGINT AS total_pages,
    if(is_valid, coalesce(everyone[(page::BIGINT - 1) * size + 1 : page::BIGINT * size], []), NULL) AS operators
FROM requests LEFT JOIN found USING (request_id)
"""

OPERATOR_SEARCH_PAGE = _PAGES.format(
    is_match="text = '' OR lower(razao_social) LIKE '%' || lower(text) || '%' OR cnpj LIKE '%' || text || '%'"
)

OPERATOR_SEARCH_PAGE_FOLDED = _PAGES.format(is_match="""strip_accents(text) = ''
        OR lower(strip_accents(razao_social)) LIKE '%' || lower(strip_accents(text)) || '%'
        OR lower(strip_accents(cnpj)) LIKE '%' || lower(strip_accents(text)) || '%' """)

OPERATOR_SEARCH_FOLDED = """
SELECT search_text, reg_ans, razao_social, if(contains(name, text), 'name', 'cnpj') AS matched_on
FROM (SELECT DISTINCT search_text, lower(strip_accents(search_text)) AS text FROM search_requests WHERE text != '')
JOIN (SELECT *, lower(strip_accents(razao_social)) AS name FROM dim_operators)
    ON contains(name, text) OR contains(lower(strip_accents(cnpj)), text)
"""

OPERATOR_PAGE_CURSORS = """
SELECT page_no, lag(max(reg_ans)) OVER (ORDER BY page_no) AS after_reg_ans, min(reg_ans) AS first_reg_ans,
    max(reg_ans) AS last_reg_ans, count(*)::INT AS operators, count(*) OVER () AS total_pages
FROM (SELECT reg_ans, (row_number() OVER (ORDER BY reg_ans) + 9) // 10 AS page_no FROM dim_operators)
GROUP BY page_no
"""

OPERATOR_DETAIL_LOOKUP = rf"""
SELECT lookup_id, reg_ans IS NOT NULL AS found, reg_ans, razao_social, uf, modalidade,
    CASE WHEN NOT found THEN '' WHEN regexp_matches(cnpj, '^\d{{14}}')
        THEN printf('%s.%s.%s/%s-%s', cnpj[1:2], cnpj[3:5], cnpj[6:8], cnpj[9:12], cnpj[13:])
        ELSE cnpj END AS cnpj_display
FROM cnpj_lookups LEFT JOIN {_OWNERS} USING (cnpj)
"""

OPERATOR_EXPENSE_HISTORY = f"""
SELECT cnpj, id, row_number() OVER (PARTITION BY cnpj ORDER BY data_trimestre DESC, id) AS date_order,
    row_number() OVER (PARTITION BY cnpj ORDER BY vl_saldo_final DESC, id) AS value_order,
    reg_ans, data_trimestre, conta_contabil, vl_saldo_final,
    if(vl_saldo_final < 0, '-R$', 'R$') || chr(160) || format('{{:t.}}', trunc(abs(vl_saldo_final))::BIGINT)
        || ',' || right(vl_saldo_final::TEXT, 2) AS amount_display
FROM {_OWNERS} JOIN fact_expenses USING (reg_ans) WHERE cnpj IN (SELECT cnpj FROM cnpj_lookups)
"""
