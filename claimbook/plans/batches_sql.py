"""DuckDB reference queries for the staged batch jobs."""

from claimbook.plans.common_sql import (
    ENRICHED,
    FIRST_LISTINGS,
    VALIDATED,
    parse_iso_date,
    zero_pad,
    parse_staged_amount,
    trim,
    valid_cnpj,
    validation_errors,
)

STAGED_TEXT_ROUNDTRIP = "SELECT nullif(COLUMNS(*), '') FROM staged_expenses"

EXPENSE_ENRICH = f"SELECT * EXCLUDE (raw_id) FROM {ENRICHED}"

EXPENSE_VALIDATE_SPLIT = f"SELECT * EXCLUDE (raw_id) FROM {VALIDATED}"


def _build_export_sql(clean: str) -> str:
    return f"""
WITH clean AS (SELECT *, {parse_iso_date("data_str")} AS day FROM ({clean})),
marked AS (SELECT *, day = max(day) OVER () AS is_latest FROM clean)
SELECT reg_ans, razao_social, uf, modalidade, sum(valor) FILTER (is_latest) AS valor_total,
    coalesce(stddev_samp(valor) FILTER (is_latest), 0) AS desvio_padrao,
    count(DISTINCT date_trunc('quarter', day))::INT AS trimestres_ativos,
    valor_total::DOUBLE / trimestres_ativos AS media_por_trimestre
FROM marked WHERE reg_ans IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING bool_or(is_latest)
"""


EXPENSE_EXPORT_SUMMARY = _build_export_sql(f"FROM {VALIDATED} WHERE is_valid")

QUARANTINE_RECONCILIATION = f"""
SELECT validation_errors, count(*) AS row_count, count(DISTINCT reg_ans) AS operators, sum(valor) AS total,
    count(*) / (SELECT count(*) FROM staged_expenses) AS row_share
FROM {VALIDATED} GROUP BY 1
"""

_REPLAYED = f"""
WITH known AS (SELECT reg_ans, {zero_pad("cnpj", 14)} AS known_cnpj, razao_social AS known_name FROM dim_operators),
mended AS (
    SELECT data_str, reg_ans, cd_conta_contabil, valor,
        if({valid_cnpj("cnpj")} IS NULL AND {valid_cnpj("known_cnpj")} IS NOT NULL, known_cnpj, cnpj) AS cnpj,
        if(coalesce(razao_social, '') = '' AND known_name != '', known_name, razao_social) AS razao_social,
        validation_errors AS old_errors, uf, modalidade
    FROM {VALIDATED} LEFT JOIN known USING (reg_ans) WHERE NOT is_valid)
SELECT *, {validation_errors()} AS new_errors, new_errors = '' AS released FROM mended
"""

QUARANTINE_REPLAY = f"SELECT * EXCLUDE (uf, modalidade) FROM ({_REPLAYED})"

EXPORT_AFTER_REPLAY = _build_export_sql(
    f"FROM {VALIDATED} WHERE is_valid UNION ALL BY NAME FROM ({_REPLAYED}) WHERE released"
)

GHOST_OPERATOR_EXPENSES = f"""
WITH registered AS (SELECT reg_ans FROM {FIRST_LISTINGS}),
filers AS (
    SELECT {trim("reg_ans")} AS reg_ans, count(*) AS row_count,
        coalesce(sum({parse_staged_amount("valor_despesas")}), 0) AS total
    FROM staged_expenses WHERE reg_ans IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN {zero_pad("reg_ans", 6)} IN (FROM registered) THEN 'lost_zeros'
    WHEN reg_ans IN (SELECT reg_ans FROM dim_operators) THEN 'deregistered' ELSE 'unknown' END AS cause
FROM filers WHERE reg_ans NOT IN (FROM registered)
"""

EXPORT_WAREHOUSE_GAP = f"""
WITH latest AS (
    SELECT *, coalesce(length(cd_conta_contabil) = 9 AND raw_id IN (SELECT reg_ans FROM dim_operators), false)
        AS is_loaded
    FROM {VALIDATED}
    WHERE {parse_iso_date("data_str")} = (SELECT max({parse_iso_date("data_str")}) FROM staged_expenses))
SELECT reg_ans, sum(if(is_valid, valor, 0)) AS export_total, sum(if(is_loaded, valor, 0)) AS warehouse_total,
    sum(if(is_valid AND NOT is_loaded, valor, 0)) AS export_only,
    sum(if(is_loaded AND NOT is_valid, valor, 0)) AS warehouse_only, export_only - warehouse_only AS gap
FROM latest WHERE reg_ans IS NOT NULL GROUP BY 1
"""
