"""DuckDB SQL equivalents of the warehouse jobs."""

from claimbook.plans.common_sql import TYPED_BATCH
from claimbook.plans.loads_sql import OPERATOR_DIM_UPDATE

WAREHOUSE_BUILD = f"""
SELECT data_trimestre, count(*) AS fact_rows, count(DISTINCT reg_ans) AS operators, sum(vl_saldo_final) AS total,
    sum(if(length(conta_contabil) = 9, vl_saldo_final, 0)) AS leaf_total,
    (SELECT count(DISTINCT registro_operadora) FROM register_rows) AS dim_rows
FROM {TYPED_BATCH} WHERE reg_ans IN (SELECT registro_operadora FROM register_rows) GROUP BY 1
"""

# Result of a full refresh, assuming its consolidated lines and register are loaded into the two tables read here.
REFRESHED_STATE_TOTALS = f"""
WITH facts AS (
    SELECT * FROM {TYPED_BATCH} JOIN (
        SELECT registro_operadora AS reg_ans, first(uf ORDER BY line_no) AS uf
        FROM register_rows GROUP BY 1) USING (reg_ans))
SELECT uf, data_trimestre, sum(vl_saldo_final) AS total_expenses, count(DISTINCT reg_ans) AS operators FROM facts
WHERE length(conta_contabil) = 9 AND data_trimestre = (SELECT max(data_trimestre) FROM facts)
GROUP BY ALL
"""

WAREHOUSE_QUARTER_CLOSE = f"""
WITH merged AS ({OPERATOR_DIM_UPDATE}),
batch AS (FROM {TYPED_BATCH} SEMI JOIN merged USING (reg_ans)),
facts AS (FROM batch UNION ALL BY NAME FROM fact_expenses ANTI JOIN batch USING (data_trimestre)),
sides AS (
    SELECT *, false AS is_new FROM fact_expenses JOIN dim_operators USING (reg_ans)
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM facts JOIN merged USING (reg_ans))
SELECT data_trimestre, uf, sum(vl_saldo_final) FILTER (NOT is_new) AS old_total,
    sum(vl_saldo_final) FILTER (is_new) AS new_total, count(DISTINCT reg_ans) FILTER (NOT is_new) AS old_operators,
    count(DISTINCT reg_ans) FILTER (is_new) AS new_operators,
    data_trimestre IN (SELECT data_trimestre FROM batch) AS reloaded
FROM sides WHERE length(conta_contabil) = 9 GROUP BY 1, 2
"""
