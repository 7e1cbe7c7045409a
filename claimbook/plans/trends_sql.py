"""DuckDB SQL equivalents of the operator trend reports."""

from claimbook.plans.common_sql import BALANCES, LEAF_FACTS


def _build_quarterly_spend_sql(keys: str = "reg_ans") -> str:
    return f"""(
    WITH quarters AS (
        SELECT {keys}, date_trunc('quarter', data_trimestre)::DATE AS quarter_start, sum(vl_saldo_final) AS ytd
        FROM {LEAF_FACTS} GROUP BY ALL)
    SELECT q.*, if(quarter(quarter_start) = 1, ytd, ytd - carried) AS spend
    FROM quarters q LEFT JOIN (
        SELECT {keys}, (quarter_start + INTERVAL 3 MONTH)::DATE AS quarter_start, ytd AS carried FROM quarters
    ) USING ({keys}, quarter_start))"""


def _build_growth_pct_sql(before: str, after: str) -> str:
    return f"if({before} > 0, (({after} - {before}) * 100)::DOUBLE / ({before} * 100)::DOUBLE * 100, NULL)"


OPERATOR_QUARTER_YTD = f"""
SELECT reg_ans, data_trimestre, sum(vl_saldo_final) AS ytd, count(*) AS row_count,
    count(DISTINCT conta_contabil) AS accounts, sum(least(vl_saldo_final, 0)) AS reversals
FROM {LEAF_FACTS} GROUP BY ALL
"""

OPERATOR_QUARTER_PIVOT = f"""
SELECT reg_ans, year(data_trimestre)::INT AS ano, razao_social,
    {", ".join(f"sum(vl_saldo_final) FILTER (quarter(data_trimestre) = {q}) AS q{q}_ytd" for q in range(1, 5))}
FROM {LEAF_FACTS} JOIN dim_operators USING (reg_ans) GROUP BY ALL
"""

OPERATOR_ANNUAL_SUMMARY = f"""
SELECT reg_ans, ano, razao_social, snapshot_date,
    sum(vl_saldo_final) FILTER (data_trimestre = snapshot_date) AS valor_total,
    coalesce(stddev_samp(vl_saldo_final) FILTER (data_trimestre = snapshot_date), 0) AS desvio_padrao,
    count(DISTINCT quarter(data_trimestre))::INT AS trimestres_ativos,
    valor_total::DOUBLE / trimestres_ativos AS media_por_trimestre
FROM (SELECT *, year(data_trimestre)::INT AS ano, max(data_trimestre) OVER (PARTITION BY ano) AS snapshot_date
      FROM {LEAF_FACTS} JOIN dim_operators USING (reg_ans))
GROUP BY 1, 2, 3, 4 HAVING valor_total IS NOT NULL
"""

QUARTERLY_SPEND = (
    f"SELECT * FROM {_build_quarterly_spend_sql('reg_ans, conta_contabil')}"
)

GROWTH_TOP_OPERATORS = f"""
WITH aged AS (SELECT *, dense_rank() OVER (ORDER BY data_trimestre DESC) AS age FROM {BALANCES}),
growing AS (
    SELECT reg_ans, razao_social, a.balance AS first_q_val, c.balance - b.balance AS last_q_val,
        {_build_growth_pct_sql("first_q_val", "last_q_val")} AS growth_pct
    FROM aged a JOIN aged b USING (reg_ans) JOIN aged c USING (reg_ans) JOIN dim_operators USING (reg_ans)
    WHERE a.age = 3 AND b.age = 2 AND c.age = 1 AND a.balance > 0)
SELECT row_number() OVER (ORDER BY growth_pct DESC, reg_ans)::INT AS place, * FROM growing QUALIFY place <= 5
"""

LONG_RUN_GROWTH = f"""
WITH spends AS {_build_quarterly_spend_sql()},
operators AS (
    SELECT reg_ans, count(*)::INT AS quarters_filed,
        count(*) / (SELECT count(DISTINCT quarter_start) FROM spends) AS completeness,
        min(quarter_start) FILTER (spend IS NOT NULL) AS first_quarter,
        max(quarter_start) FILTER (spend IS NOT NULL) AS last_quarter,
        arg_min(spend, quarter_start) AS first_spend, arg_max(spend, quarter_start) AS last_spend
    FROM spends GROUP BY 1 HAVING count(spend) >= 2)
SELECT *, {_build_growth_pct_sql("first_spend", "last_spend")} AS growth_pct FROM operators WHERE completeness >= 0.8
"""

YEAR_OVER_YEAR_GROWTH = f"""
WITH ranked AS (
    SELECT reg_ans, quarter_start, ytd, rank() OVER (PARTITION BY quarter_start ORDER BY ytd DESC) AS market_rank
    FROM {_build_quarterly_spend_sql()})
SELECT q.*, p.ytd AS prior_ytd, p.market_rank AS prior_rank, {_build_growth_pct_sql("p.ytd", "q.ytd")} AS growth_pct
FROM ranked q LEFT JOIN ranked p ON p.reg_ans = q.reg_ans AND p.quarter_start + INTERVAL 1 YEAR = q.quarter_start
"""

OPERATOR_FILING_SPELLS = """
WITH active AS (SELECT DISTINCT reg_ans, date_trunc('quarter', data_trimestre)::DATE AS day FROM fact_expenses),
gaps AS (
    SELECT *, date_diff('month', lag(day) OVER (PARTITION BY reg_ans ORDER BY day), day) // 3 - 1 AS gap,
        max(day) OVER (PARTITION BY reg_ans) AS own_last, max(day) OVER () AS overall_last
    FROM active),
runs AS (SELECT *, count(*) FILTER (gap > 0) OVER (PARTITION BY reg_ans ORDER BY day) AS run FROM gaps)
SELECT reg_ans, min(day) AS first_quarter, max(day) AS last_quarter, count(*)::INT AS quarters,
    nullif(max(gap), 0)::INT AS gap_before,
    CASE max(day) WHEN max(overall_last) THEN 'ongoing' WHEN max(own_last) THEN 'exited' ELSE 'suspended' END
        AS ending
FROM runs GROUP BY reg_ans, run
"""

SPEND_OUTLIERS = f"""
WITH centred AS (
    SELECT *, (spend * 100)::DOUBLE AS cents, median(cents) OVER (PARTITION BY reg_ans) AS middle
    FROM {_build_quarterly_spend_sql()} WHERE spend IS NOT NULL QUALIFY count(*) OVER (PARTITION BY reg_ans) >= 6),
scaled AS (SELECT *, median(abs(cents - middle)) OVER (PARTITION BY reg_ans) AS deviation FROM centred)
SELECT reg_ans, quarter_start, spend, middle / 100 AS median_spend, deviation / 100 AS mad,
    (cents - middle) / deviation AS score
FROM scaled WHERE deviation > 0 AND abs(cents - middle) > 5 * deviation
"""
