"""DuckDB SQL equivalents of the warehouse load jobs."""

from claimbook.plans.common_sql import (
    FIRST_LISTINGS,
    TYPED_BATCH,
    parse_iso_date,
    parse_staged_amount,
    trim,
)

# The output of a fact load without the surrogate ids, whose values are arbitrary.
LOADABLE_FACTS = (
    f"SELECT * FROM {TYPED_BATCH} WHERE reg_ans IN (SELECT reg_ans FROM dim_operators)"
)

EXPENSE_LOAD_REJECTS = f"""
SELECT s.*, concat_ws(', ', if(d.reg_ans IS NULL, 'unknown_operator', NULL),
    if({parse_iso_date("data_str")} IS NULL, 'bad_date', NULL), if(cd_conta_contabil IS NULL, 'no_account', NULL),
    if({parse_staged_amount("valor_despesas")} IS NULL, 'bad_amount', NULL)) AS reasons
FROM staged_expenses s LEFT JOIN dim_operators d ON s.reg_ans = d.reg_ans WHERE reasons != ''
"""

OPERATOR_DIM_LOAD = """
SELECT *, false AS inserted FROM dim_operators
UNION ALL
SELECT registro_operadora, cnpj, razao_social, uf, modalidade, true FROM register_rows
WHERE registro_operadora IS NOT NULL AND registro_operadora NOT IN (SELECT reg_ans FROM dim_operators)
QUALIFY row_number() OVER (PARTITION BY registro_operadora ORDER BY line_no) = 1
"""

OPERATOR_DIM_UPDATE = f"""
SELECT reg_ans, coalesce(r.cnpj, d.cnpj) AS cnpj, coalesce(r.razao_social, d.razao_social) AS razao_social,
    coalesce(r.uf, d.uf) AS uf, coalesce(r.modalidade, d.modalidade) AS modalidade,
    CASE WHEN d.reg_ans IS NULL THEN 'inserted' WHEN r.reg_ans IS NULL THEN 'absent'
        WHEN (r.cnpj IS NULL OR r.cnpj = d.cnpj) AND (r.razao_social IS NULL OR r.razao_social = d.razao_social)
            AND (r.uf IS NULL OR r.uf = d.uf) AND (r.modalidade IS NULL OR r.modalidade = d.modalidade)
        THEN 'unchanged' ELSE 'updated' END AS outcome
FROM dim_operators d FULL JOIN {FIRST_LISTINGS} r USING (reg_ans)
"""

OPERATOR_DIM_CHANGES = f"WITH merged AS ({OPERATOR_DIM_UPDATE})" + " UNION ALL ".join(
    f"""
    SELECT reg_ans, '{field}' AS field, d.{field} AS old_value, m.{field} AS new_value
    FROM dim_operators d JOIN merged m USING (reg_ans) WHERE old_value IS DISTINCT FROM new_value"""
    for field in ("cnpj", "razao_social", "uf", "modalidade")
)

OPERATOR_CASCADE_DELETE = f"""
SELECT * FROM fact_expenses WHERE reg_ans NOT IN (
    SELECT reg_ans FROM dim_operators WHERE {trim("reg_ans")} NOT IN (SELECT reg_ans FROM {FIRST_LISTINGS}))
"""

EXPENSE_QUARTER_RELOAD = f"""
WITH batch AS ({LOADABLE_FACTS})
SELECT *, 'loaded' AS origin FROM batch
UNION ALL
SELECT * EXCLUDE (id), 'kept' FROM fact_expenses WHERE data_trimestre NOT IN (SELECT data_trimestre FROM batch)
"""

EXPENSE_BALANCE_MERGE = f"""
WITH stored AS (
    SELECT data_trimestre, reg_ans, conta_contabil, sum(vl_saldo_final) AS old_value FROM fact_expenses GROUP BY ALL),
batch AS (
    SELECT data_trimestre, reg_ans, conta_contabil, sum(vl_saldo_final) AS sent FROM ({LOADABLE_FACTS}) GROUP BY ALL)
SELECT data_trimestre, reg_ans, conta_contabil, old_value, coalesce(sent, old_value) AS new_value,
    CASE WHEN old_value = sent THEN 'unchanged' WHEN old_value != sent THEN 'restated'
        WHEN sent IS NULL THEN 'kept' ELSE 'inserted' END AS outcome
FROM stored FULL JOIN batch USING (data_trimestre, reg_ans, conta_contabil)
"""

STATISTICS_TABLE_REFRESH = f"""
SELECT data_trimestre, uf, sum(vl_saldo_final) AS total_expenses, count(DISTINCT reg_ans) AS operators,
    origin = 'loaded' AS refreshed
FROM ({EXPENSE_QUARTER_RELOAD}) JOIN dim_operators USING (reg_ans)
WHERE length(conta_contabil) = 9 GROUP BY ALL
"""
