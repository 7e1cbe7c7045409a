"""DuckDB reference queries for the warehouse checks."""

from claimbook.plans.common_sql import LEAF_FACTS

WAREHOUSE_INTEGRITY_REPORT = """
SELECT 'dim_rows' AS check_name, count(*) AS total, true AS passed FROM dim_operators
UNION ALL SELECT 'fact_rows', count(*), true FROM fact_expenses
UNION ALL SELECT 'orphan_rows', count(*), count(*) = 0 FROM fact_expenses ANTI JOIN dim_operators USING (reg_ans)
UNION ALL SELECT 'null_dates', count(*), count(*) = 0 FROM fact_expenses WHERE data_trimestre IS NULL
UNION ALL SELECT 'null_values', count(*), count(*) = 0 FROM fact_expenses WHERE vl_saldo_final IS NULL
UNION ALL SELECT 'quarter ' || data_trimestre, count(*), true FROM fact_expenses
    WHERE data_trimestre IS NOT NULL GROUP BY 1
"""

WAREHOUSE_KEY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS key_name, count(*) AS repeated_values, coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows,
        repeated_values = 0 OR key_name NOT LIKE '%id' AS passed
    FROM (SELECT count(*) AS n FROM {source} GROUP BY {key} HAVING n > 1)"""
    for name, source, key in [
        ("operator_id", "dim_operators", "reg_ans"),
        ("fact_id", "fact_expenses", "id"),
        ("operator_cnpj", "dim_operators WHERE cnpj IS NOT NULL", "cnpj"),
        (
            "fact_content",
            "fact_expenses",
            "data_trimestre, reg_ans, conta_contabil, vl_saldo_final",
        ),
    ]
)

WAREHOUSE_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{scope}' AS account_scope, count(DISTINCT reg_ans) AS operators,
        count(DISTINCT data_trimestre) AS quarters, min(data_trimestre) AS first_date,
        max(data_trimestre) AS last_date, sum(vl_saldo_final) AS total,
        min(vl_saldo_final) AS min_value, max(vl_saldo_final) AS max_value
    FROM {source}"""
    for scope, source in {"all": "fact_expenses", "leaf": LEAF_FACTS}.items()
)

ACCOUNT_LEVEL_DISTRIBUTION = """
SELECT length(conta_contabil)::INT AS account_level, count(*) AS row_count, sum(vl_saldo_final) AS total_value
FROM fact_expenses GROUP BY 1
"""

TOP_LEAF_EXPENSES = f"""
SELECT row_number() OVER (ORDER BY vl_saldo_final DESC, id)::INT AS place,
    id, reg_ans, razao_social, data_trimestre, vl_saldo_final
FROM {LEAF_FACTS} JOIN dim_operators USING (reg_ans) QUALIFY place <= 5
"""

ACCOUNT_ROLLUP = f"""
SELECT data_trimestre, left(conta_contabil, account_level) AS account_prefix, account_level,
    sum(vl_saldo_final) AS total, count(DISTINCT reg_ans) AS operators
FROM (SELECT *, unnest(range(1, 10))::INT AS account_level FROM {LEAF_FACTS}) GROUP BY ALL
"""

PARENT_ACCOUNT_RECONCILIATION = f"""
WITH parents AS (
    SELECT reg_ans, data_trimestre, conta_contabil, sum(vl_saldo_final) AS reported
    FROM fact_expenses WHERE length(conta_contabil) BETWEEN 1 AND 8 GROUP BY ALL)
SELECT p.*, coalesce(sum(l.vl_saldo_final), 0) AS leaf_total, count(l.id) AS leaf_rows,
    reported - leaf_total AS difference
FROM parents p LEFT JOIN {LEAF_FACTS} l ON l.reg_ans = p.reg_ans AND l.data_trimestre = p.data_trimestre
    AND starts_with(l.conta_contabil, p.conta_contabil)
GROUP BY 1, 2, 3, 4 HAVING difference != 0
"""

YTD_OVERCOUNT_AUDIT = """
WITH marked AS (
    SELECT *, year(data_trimestre)::INT AS ano, length(conta_contabil) = 9 AS is_leaf,
        max(if(is_leaf, data_trimestre, NULL)) OVER (PARTITION BY reg_ans, ano) AS last_date
    FROM fact_expenses)
SELECT reg_ans, ano, last_date, sum(vl_saldo_final) AS naive_total,
    sum(if(is_leaf AND data_trimestre = last_date, vl_saldo_final, 0)) AS true_total,
    sum(if(is_leaf AND data_trimestre < last_date, vl_saldo_final, 0)) AS from_quarters,
    sum(if(is_leaf, 0, vl_saldo_final)) AS from_hierarchy,
    if(true_total > 0, naive_total::DOUBLE / true_total::DOUBLE, NULL) AS overcount_ratio
FROM marked WHERE last_date IS NOT NULL GROUP BY 1, 2, 3
"""
