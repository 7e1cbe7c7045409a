"""DuckDB SQL equivalents of the statement jobs."""

from claimbook.plans.common_sql import (
    IS_CLAIMS,
    NONZERO_CLAIMS,
    parse_iso_date,
    parse_ptbr_amount,
    trim,
)

_COPIES = "PARTITION BY data_ref, reg_ans, cd_conta_contabil, title, amount"

EXPENSE_CONSOLIDATE = f"""
SELECT data_ref, reg_ans, cd_conta_contabil, NULL::TEXT AS cnpj, NULL::TEXT AS razao_social,
    quarter(data_ref)::INT AS trimestre, year(data_ref)::INT AS ano, amount AS valor_despesas
FROM (SELECT DISTINCT * EXCLUDE (line_id, source_file) FROM {NONZERO_CLAIMS})
"""

STATEMENT_AMOUNT_PARSE = f"""
SELECT line_id,
    if(vl_saldo_inicial IS NULL, NULL, coalesce(opening, 0)) AS saldo_inicial,
    if(vl_saldo_final IS NULL, NULL, coalesce(closing, 0)) AS saldo_final,
    if(vl_saldo_inicial IS NULL, 'missing', if(opening IS NULL, 'unreadable', 'ok')) AS inicial_status,
    if(vl_saldo_final IS NULL, 'missing', if(closing IS NULL, 'unreadable', 'ok')) AS final_status
FROM (SELECT *, {parse_ptbr_amount("vl_saldo_inicial")} AS opening, {parse_ptbr_amount("vl_saldo_final")} AS closing
      FROM statement_lines)
"""

STATEMENT_DATE_NORMALIZE = f"""
WITH shaped AS (
    SELECT line_id, {trim("data_str")} AS t,
        CASE WHEN t LIKE '____/__/__' THEN 'yyyy/MM/dd' WHEN t LIKE '__/__/____' THEN 'dd/MM/yyyy'
            ELSE 'yyyy-MM-dd' END AS shape,
        CASE shape WHEN 'yyyy/MM/dd' THEN replace(t, '/', '-')
            WHEN 'dd/MM/yyyy' THEN t[7:10] || '-' || t[4:5] || '-' || t[1:2] ELSE t END AS iso
    FROM statement_lines)
SELECT line_id, if(t IS NULL, 'missing', if(data_ref IS NULL, 'invalid', shape)) AS layout, data_ref,
    year(data_ref)::INT AS ano, quarter(data_ref)::INT AS trimestre, ano || 'Q' || trimestre AS quarter_label
FROM (SELECT *, {parse_iso_date("iso")} AS data_ref FROM shaped)
"""

DESCRIPTION_FILTER_PROFILE = rf"""
SELECT *, coalesce(contains(title, 'despesas com eventos / sinistros'), false) AS is_kept,
    NOT is_kept AND contains(
        regexp_replace(coalesce(title, ''), '[\t-\r\x85\pZ]', '', 'g'), 'despesascomeventos/sinistros') AS near_miss
FROM (SELECT lower({trim("descricao")}) AS title, count(*) AS line_count,
          coalesce(sum({parse_ptbr_amount("vl_saldo_final")}), 0) AS total
      FROM statement_lines GROUP BY 1)
"""

ACCOUNT_TITLE_CONFLICTS = f"""
SELECT {trim("cd_conta_contabil")} AS cd_conta_contabil, count(*) FILTER ({IS_CLAIMS}) AS kept_lines,
    count(*) - kept_lines AS missed_lines,
    coalesce(sum({parse_ptbr_amount("vl_saldo_final")}) FILTER (NOT {IS_CLAIMS}), 0) AS missed_total
FROM statement_lines WHERE cd_conta_contabil IS NOT NULL GROUP BY 1 HAVING kept_lines > 0 AND missed_lines > 0
"""

CONSOLIDATION_METRICS = f"""
WITH originals AS (SELECT *, line_id = min(line_id) OVER ({_COPIES}) AS is_first FROM {NONZERO_CLAIMS}),
lines AS (SELECT *, {IS_CLAIMS} AS is_claims, {parse_ptbr_amount("vl_saldo_final")} AS parsed FROM statement_lines)
SELECT l.source_file, count(*) AS line_count, count(*) FILTER (is_claims) AS expense_lines,
    count(vl_saldo_final) FILTER (is_claims AND parsed IS NULL) AS unreadable_dropped,
    count(*) FILTER (is_claims AND parsed = 0) AS zero_dropped,
    count(*) FILTER (NOT is_first) AS copies_dropped, count(*) FILTER (is_first) AS kept,
    count(*) FILTER (is_first AND amount < 0) AS kept_negative,
    count(*) FILTER (is_first AND amount IS NULL) AS kept_null_amount,
    count(*) FILTER (is_first AND data_ref IS NULL) AS kept_bad_date
FROM lines l LEFT JOIN originals USING (line_id) GROUP BY 1
"""

DUPLICATE_STATEMENT_REPORT = f"""
SELECT line_id, min(line_id) OVER w AS first_line_id, count(*) OVER w AS copies, amount,
    count(DISTINCT source_file) OVER w > 1 AS across_files
FROM {NONZERO_CLAIMS} WINDOW w AS ({_COPIES}) QUALIFY copies > 1
"""

OPENING_BALANCE_BREAKS = f"""
WITH lines AS (
    SELECT DISTINCT {trim("reg_ans")} AS reg_ans, {trim("cd_conta_contabil")} AS cd_conta_contabil,
        {parse_iso_date("data_str")} AS day, {parse_ptbr_amount("vl_saldo_inicial")} AS opening,
        {parse_ptbr_amount("vl_saldo_final")} AS closing
    FROM statement_lines),
quarters AS (
    SELECT reg_ans, cd_conta_contabil, date_trunc('quarter', day)::DATE AS quarter_start,
        sum(opening) AS opening, sum(closing) AS closing
    FROM lines WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
SELECT q.reg_ans, q.cd_conta_contabil, q.quarter_start, q.opening,
    if(quarter(q.quarter_start) = 1, 0, p.closing) AS expected, q.opening - expected AS difference
FROM quarters q LEFT JOIN quarters p ON p.reg_ans = q.reg_ans AND p.cd_conta_contabil = q.cd_conta_contabil
    AND p.quarter_start = q.quarter_start - INTERVAL 3 MONTH
WHERE difference != 0
"""

_VERSIONS = f"""(
    WITH lines AS (
        SELECT {trim("reg_ans")} AS reg_ans, {parse_iso_date("data_str")} AS data_ref,
            {trim("cd_conta_contabil")} AS cd_conta_contabil, branch_id, filing_id, received_at,
            {parse_ptbr_amount("vl_saldo_final")} AS amount
        FROM statement_lines JOIN line_filings USING (line_id) WHERE {IS_CLAIMS})
    SELECT * EXCLUDE (received_at, amount), min(received_at) AS received_at, sum(DISTINCT amount) AS value
    FROM lines WHERE COLUMNS(* EXCLUDE (branch_id)) IS NOT NULL GROUP BY ALL)"""

STATEMENT_RESTATEMENTS = f"""
SELECT * EXCLUDE (value), lag(value) OVER balance AS old_value, value AS new_value, new_value - old_value AS difference
FROM {_VERSIONS}
WINDOW balance AS (PARTITION BY reg_ans, data_ref, cd_conta_contabil, branch_id ORDER BY received_at, filing_id)
QUALIFY difference != 0
"""

STATEMENT_CORRECTIONS_APPLY = f"""
WITH balances AS (
    SELECT reg_ans, data_ref, cd_conta_contabil, branch_id, list(value ORDER BY received_at, filing_id) AS stated
    FROM {_VERSIONS} GROUP BY ALL)
SELECT reg_ans, data_ref, cd_conta_contabil, count(*) AS branches, sum(stated[-1]) AS valor_despesas,
    sum(stated[1]) AS first_reported,
    sum(len([i FOR i IN range(1, len(stated)) IF stated[i] != stated[i + 1]]))::BIGINT AS corrections
FROM balances GROUP BY 1, 2, 3
"""

MARKET_TOTAL_AS_KNOWN = f"""
WITH stated AS (FROM {_VERSIONS} WHERE length(cd_conta_contabil) = 9),
months AS (
    SELECT data_ref, last_day(unnest(generate_series(
        date_trunc('month', min(received_at)), (SELECT max(received_at) FROM stated), INTERVAL 1 MONTH))) AS as_of
    FROM stated GROUP BY 1),
known AS (
    SELECT data_ref, as_of, reg_ans, last(value ORDER BY received_at, filing_id) AS latest,
        if(last_day(min(received_at)) = as_of, first(value ORDER BY received_at, filing_id), 0) AS fresh
    FROM months JOIN stated USING (data_ref) WHERE received_at::DATE <= as_of
    GROUP BY data_ref, as_of, reg_ans, cd_conta_contabil, branch_id),
totals AS (
    SELECT data_ref, as_of, count(DISTINCT reg_ans) AS operators, sum(latest) AS known_total, sum(fresh) AS newly_filed
    FROM known GROUP BY 1, 2)
SELECT *, known_total - newly_filed - lag(known_total, 1, 0) OVER (PARTITION BY data_ref ORDER BY as_of) AS revised,
    known_total::DOUBLE / nullif(arg_max(known_total, as_of) OVER (PARTITION BY data_ref), 0) AS share_of_final
FROM totals
"""

FILING_TIMELINESS = f"""
SELECT reg_ans, quarter_start, count(*) AS line_count, min(received_at) AS first_received,
    max(received_at) AS last_received,
    (first_received::DATE - (quarter_start + INTERVAL 3 MONTH)::DATE + 1)::INT AS days_after_quarter,
    days_after_quarter > 45 AS is_late
FROM (SELECT {trim("reg_ans")} AS reg_ans, date_trunc('quarter', {parse_iso_date("data_str")})::DATE AS quarter_start,
          received_at
      FROM statement_lines)
WHERE COLUMNS(*) IS NOT NULL GROUP BY 1, 2
"""
