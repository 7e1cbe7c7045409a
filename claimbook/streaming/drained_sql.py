"""Batch DuckDB queries that define each streaming job's expected result once all input is processed."""

from claimbook.plans.common_sql import (
    IS_CLAIMS,
    LEAF_FACTS,
    NONZERO_CLAIMS,
    VALIDATED,
    parse_iso_date,
    parse_ptbr_amount,
    trim,
)

STREAM_CONSOLIDATE = f"""
SELECT DISTINCT data_ref, reg_ans, cd_conta_contabil, title AS descricao, amount AS valor_despesas
FROM {NONZERO_CLAIMS}
"""

STREAM_QUALITY_GATE = f"""
SELECT uf, validation_errors, if(is_valid, 'clean', 'quarantine') AS destination, count(*) AS row_count,
    sum(valor) AS total
FROM {VALIDATED} GROUP BY ALL
"""

STREAM_ARRIVAL_MONITOR = f"""
SELECT period_start, count(*) AS line_count, count(*) FILTER ({IS_CLAIMS}) AS expense_lines,
    count(*) - count({parse_iso_date("data_str")}) AS bad_dates,
    count(*) - count({parse_ptbr_amount("vl_saldo_final")}) AS bad_amounts, count(*) - count(reg_ans) AS missing_ids
FROM (SELECT *, received_at::DATE - unnest(range(7))::INT AS period_start FROM statement_lines) GROUP BY 1
"""

STREAM_OPERATOR_SNAPSHOT = f"""
SELECT reg_ans, data_trimestre AS latest_date, sum(vl_saldo_final) AS ytd_total, count(*) AS row_count,
    (count(*) OVER (PARTITION BY reg_ans))::INT AS active_quarters
FROM {LEAF_FACTS} GROUP BY 1, 2 QUALIFY data_trimestre = max(data_trimestre) OVER (PARTITION BY reg_ans)
"""

STREAM_REGISTER_UPSERT = f"""
WITH newest AS (
    SELECT {trim("registro_operadora")} AS reg_ans, cnpj, razao_social, uf, modalidade, line_no
    FROM register_rows WHERE registro_operadora IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY reg_ans))
SELECT * FROM newest UNION ALL SELECT *, NULL FROM dim_operators ANTI JOIN newest USING (reg_ans)
"""
