"""DuckDB SQL equivalents of the market reports."""

from claimbook.plans.common_sql import BALANCES, LATEST_LEAF_FACTS, LEAF_FACTS

_STATES = f"""(
    SELECT uf, sum(vl_saldo_final) AS total, count(DISTINCT reg_ans) AS operators,
        row_number() OVER (ORDER BY total DESC, uf NULLS LAST)::INT AS place
    FROM {LATEST_LEAF_FACTS} JOIN dim_operators USING (reg_ans) GROUP BY uf)"""

_LEADERS = f"""(
    SELECT reg_ans, razao_social, sum(vl_saldo_final) AS total,
        row_number() OVER (ORDER BY total DESC, reg_ans) AS place
    FROM {LATEST_LEAF_FACTS} JOIN dim_operators USING (reg_ans) GROUP BY 1, 2)"""

_MARKET = f"""(
    SELECT coalesce(sum(vl_saldo_final), 0) AS total, greatest(count(DISTINCT reg_ans), 1) AS operators
    FROM {LATEST_LEAF_FACTS})"""

_COMPARED = f"""(
    SELECT *, balance * count(*) OVER day > sum(balance) OVER day AS is_above
    FROM {BALANCES} WINDOW day AS (PARTITION BY data_trimestre))"""

_PLACED_IN_STATE = f"""(
    SELECT *, row_number() OVER (PARTITION BY data_trimestre, uf ORDER BY balance DESC, reg_ans)::INT AS place
    FROM {BALANCES} JOIN dim_operators USING (reg_ans))"""

STATE_TOP_EXPENSES = (
    f"SELECT place, uf, total AS total_despesas FROM {_STATES} WHERE place <= 5"
)

STATE_AVERAGE_PER_OPERATOR = f"""
SELECT uf, operators, total AS total_despesas, (total * 100)::DOUBLE / (operators * 100) AS avg_por_operadora,
    row_number() OVER (ORDER BY avg_por_operadora DESC, uf NULLS LAST)::INT AS place
FROM {_STATES}
"""

STATE_EXPENSE_CHART = f"""
SELECT uf, total AS total_expenses, total::DOUBLE / 1e9 AS billions,
    total::DOUBLE / nullif(sum(total) OVER (), 0)::DOUBLE AS market_share, place
FROM {_STATES}
"""

MARKET_STATISTICS = f"""
SELECT total AS total_expenses, total::DOUBLE / operators AS average_expenses,
    (SELECT coalesce(list(struct_pack(reg_ans, razao_social, total_expenses := total) ORDER BY place), [])
     FROM {_LEADERS} WHERE place <= 5) AS top_5_operators,
    (SELECT coalesce(list(struct_pack(uf, total_expenses := total) ORDER BY place), [])
     FROM {_STATES}) AS expenses_by_uf
FROM {_MARKET}
"""

DASHBOARD_KPI_CARDS = f"""
WITH cards AS (
    SELECT 'total' AS card, total AS amount, NULL::TEXT AS operator_name FROM {_MARKET}
    UNION ALL
    SELECT 'average',
        (sign(total) * ((abs(total * 200)::HUGEINT + operators) // (2 * operators)))::DECIMAL(36) * 0.01, NULL
    FROM {_MARKET}
    UNION ALL
    SELECT 'leader', max(total), coalesce(nullif(max(razao_social), ''), 'N/A') FROM {_LEADERS} WHERE place = 1),
scaled AS (
    SELECT *, abs(amount * 100)::HUGEINT AS cents, least((length((cents // 100)::TEXT) - 1) // 3, 4) AS unit,
        (cents + 5 * (1000 ** unit)::HUGEINT) // (10 * (1000 ** unit)::HUGEINT) AS tenths
    FROM cards)
SELECT card, amount, operator_name, coalesce(if(amount < 0, '-', '') || 'R$ ' || tenths // 10 || ',' || tenths % 10
    || ['', ' mil', ' mi', ' bi', ' tri'][unit + 1], 'R$ 0') AS amount_display
FROM scaled
"""

OPERATORS_ABOVE_MARKET = f"""
SELECT reg_ans, razao_social, count(*)::INT AS quarters_above_avg
FROM {_COMPARED} JOIN dim_operators USING (reg_ans) WHERE is_above GROUP BY ALL HAVING count(*) >= 2
"""

MARKET_AVERAGE_BY_QUARTER = f"""
SELECT data_trimestre, count(*) AS operators, sum(balance) AS market_total,
    market_total::DOUBLE / operators AS market_average, median(balance::DOUBLE) AS market_median,
    count(*) FILTER (is_above) AS operators_above
FROM {_COMPARED} GROUP BY 1
"""

STATE_MODALITY_TOTALS = f"""
SELECT data_trimestre,
    CASE WHEN uf IS NULL AND modalidade IS NULL THEN 'market' WHEN uf IS NULL THEN 'modality'
        WHEN modalidade IS NULL THEN 'state' ELSE 'state_modality' END AS breakdown,
    uf, modalidade, sum(vl_saldo_final) AS total_expenses, count(DISTINCT reg_ans) AS operators,
    total_expenses::DOUBLE / operators AS avg_per_operator
FROM {LEAF_FACTS} JOIN (
    SELECT reg_ans, coalesce(uf, 'ND') AS uf, coalesce(modalidade, 'DESCONHECIDO') AS modalidade
    FROM dim_operators) USING (reg_ans)
GROUP BY data_trimestre, CUBE (uf, modalidade)
"""

MARKET_CONCENTRATION = f"""
SELECT data_trimestre, uf, count(*) AS operators, sum(balance) AS total_expenses,
    max(reg_ans) FILTER (place = 1) AS leader_reg_ans, sum(part) FILTER (place <= 5) AS top_five_share,
    sum(part * part) * 10000 AS hhi
FROM (SELECT *, balance::DOUBLE / (sum(balance) OVER (PARTITION BY data_trimestre, uf))::DOUBLE AS part
      FROM {_PLACED_IN_STATE} WHERE balance > 0)
GROUP BY 1, 2
"""

STATE_TOP_OPERATORS = f"""
SELECT data_trimestre, uf, place, reg_ans, razao_social, balance AS total_expenses
FROM {_PLACED_IN_STATE} WHERE place <= 5
"""
