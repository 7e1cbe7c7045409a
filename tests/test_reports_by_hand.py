"""Test every report against hand-calculated results for a small synthetic market.

The dataset covers ties, a missing quarter, a year boundary, an operator with a null state, an orphan row and a reversal.
"""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from claimbook.jobs import JOBS
from tests.odd_tables import CLAIMS_DESCRIPTION, VALID_CNPJS
from tests.support import write_tables

Q4_2024 = date(2024, 10, 1)
Q1 = date(2025, 1, 1)
Q2 = date(2025, 4, 1)
Q4 = date(2025, 10, 1)
MAY = datetime(2025, 5, 15, 23, 59)
JULY = datetime(2025, 7, 1)
LEAF = "411111011"
OTHER_LEAF = "412111011"
PARENT = "41"
UNKNOWN = "DESCONHECIDO"

FACTS = [
    (1, Q4_2024, "A", LEAF, 100),
    (2, Q1, "A", LEAF, 30),
    (3, Q1, "A", OTHER_LEAF, 10),
    (4, Q1, "A", PARENT, 40),
    (5, Q2, "A", LEAF, 70),
    (6, Q2, "A", LEAF, -10),
    (7, Q2, "A", PARENT, 70),
    (8, Q4, "A", LEAF, 150),
    (9, Q4_2024, "B", LEAF, 100),
    (10, Q4, "B", OTHER_LEAF, 50),
    (11, Q4, "C", LEAF, 200),
    (12, Q1, "X", LEAF, 20),
]
OPERATORS = [
    ("A", None, "ALFA SAÚDE", "SP", "Med"),
    ("B", None, "Saude B", "SP"),
    ("C", None, "GAMA", None, "Med"),
]
REGISTER_ROWS = [
    {
        "line_no": 1,
        "registro_operadora": "A",
        "cnpj": VALID_CNPJS[0],
        "razao_social": "ALFA SAÚDE",
        "uf": "RJ",
    },
    {"line_no": 2, "registro_operadora": " A", "uf": "MG"},
    {
        "line_no": 3,
        "registro_operadora": "B",
        "cnpj": VALID_CNPJS[0],
        "endereco_eletronico": "x@example.org",
    },
    {
        "line_no": 4,
        "registro_operadora": "000007",
        "endereco_eletronico": "X@example.org ",
    },
    {"line_no": 5, "registro_operadora": "Z"},
]
STAGED_EXPENSES = [
    ("2025-10-01", "A", LEAF, "10"),
    ("2025-10-01", "A", LEAF, "-3"),
    ("2025-10-01", "A", PARENT, "7"),
    ("2025-10-01", "C", LEAF, "5"),
    ("01/10/2025", "7", None, "1.000,00"),
    ("2025-01-01", "Y", LEAF, "2,5"),
]
# Each entry is (statement line, filing, branch).
STATEMENT_LINES = [
    ((1, "a", MAY, "2025-01-01", "A", LEAF, CLAIMS_DESCRIPTION, "0", "30"), 9, None),
    ((2, "a", MAY, "2025-01-01", "A", LEAF, CLAIMS_DESCRIPTION, "0", "30"), 9, None),
    ((3, "a", MAY, "2025-01-01", "A", LEAF, CLAIMS_DESCRIPTION, "0", "30"), 8, 1),
    ((4, "b", JULY, "2025-01-01", "A", LEAF, CLAIMS_DESCRIPTION, "0", "0"), 2, None),
    ((5, "b", JULY, "2025-01-01", "A", LEAF, CLAIMS_DESCRIPTION, "0", "n/d"), 3, 1),
    ((6, "b", JULY, "2025-04-01", "A", LEAF, CLAIMS_DESCRIPTION, "35", "-5"), 4, None),
    ((7, "b", JULY, "2025-01-01", "B", LEAF, CLAIMS_DESCRIPTION, "0", "10"), 5, None),
    (
        (
            8,
            "b",
            JULY,
            "2025-01-01",
            "B",
            LEAF,
            "Despesas com Eventos/Sinistros",
            "0",
            "4",
        ),
        5,
        None,
    ),
]

# Job name -> (filter condition, columns to compare, expected rows).
EXPECTED = {
    "state_top_expenses": ("true", "*", [(1, "SP", 200), (2, None, 200)]),
    "state_average_per_operator": (
        "true",
        "*",
        [(None, 1, 200, 200, 1), ("SP", 2, 200, 100, 2)],
    ),
    "state_expense_chart": (
        "true",
        "*",
        [("SP", 200, 2e-7, 0.5, 1), (None, 200, 2e-7, 0.5, 2)],
    ),
    "dashboard_kpi_cards": (
        "true",
        "card amount operator_name",
        [("total", 400, None), ("average", 133.33, None), ("leader", 200, "GAMA")],
    ),
    "operators_above_market": ("true", "*", [("A", "ALFA SAÚDE", 2)]),
    "market_average_by_quarter": (
        "true",
        "*",
        [
            (Q4_2024, 2, 200, 100, 100, 0),
            (Q1, 2, 60, 30, 30, 1),
            (Q2, 1, 60, 60, 60, 0),
            (Q4, 3, 400, 133.333333333, 150, 2),
        ],
    ),
    "state_modality_totals": (
        f"data_trimestre = '{Q4}'",
        "breakdown uf modalidade total_expenses operators",
        [
            ("state_modality", "SP", "Med", 150, 1),
            ("state_modality", "SP", UNKNOWN, 50, 1),
            ("state_modality", "ND", "Med", 200, 1),
            ("state", "SP", None, 200, 2),
            ("state", "ND", None, 200, 1),
            ("modality", None, "Med", 350, 2),
            ("modality", None, UNKNOWN, 50, 1),
            ("market", None, None, 400, 3),
        ],
    ),
    "market_concentration": (
        "month(data_trimestre) = 10",
        "*",
        [
            (Q4_2024, "SP", 2, 200, "A", 1, 5000),
            (Q4, "SP", 2, 200, "A", 1, 6250),
            (Q4, None, 1, 200, "C", 1, 10_000),
        ],
    ),
    "state_top_operators": (
        "month(data_trimestre) = 10",
        "data_trimestre uf place reg_ans",
        [
            (Q4_2024, "SP", 1, "A"),
            (Q4_2024, "SP", 2, "B"),
            (Q4, "SP", 1, "A"),
            (Q4, "SP", 2, "B"),
            (Q4, None, 1, "C"),
        ],
    ),
    "operator_quarter_ytd": (
        "month(data_trimestre) < 10",
        "*",
        [("A", Q1, 40, 2, 2, 0), ("A", Q2, 60, 2, 1, -10), ("X", Q1, 20, 1, 1, 0)],
    ),
    "operator_quarter_pivot": (
        "reg_ans IN ('A', 'X')",
        "ano q1_ytd q2_ytd q3_ytd q4_ytd",
        [(2024, None, None, None, 100), (2025, 40, 60, None, 150)],
    ),
    "operator_annual_summary": (
        "reg_ans IN ('A', 'X')",
        "ano snapshot_date valor_total desvio_padrao trimestres_ativos media_por_trimestre",
        [(2024, Q4_2024, 100, 0, 1, 100), (2025, Q4, 150, 0, 3, 50)],
    ),
    "quarterly_spend": (
        f"reg_ans = 'A' AND conta_contabil = '{LEAF}'",
        "quarter_start ytd spend",
        [(Q4_2024, 100, None), (Q1, 30, 30), (Q2, 60, 30), (Q4, 150, None)],
    ),
    "long_run_growth": ("true", "*", [("A", 4, 1, Q1, Q2, 40, 20, -50)]),
    "year_over_year_growth": (
        f"quarter_start = '{Q4}'",
        "reg_ans ytd market_rank prior_ytd prior_rank growth_pct",
        [
            ("A", 150, 2, 100, 1, 50),
            ("B", 50, 3, 100, 1, -50),
            ("C", 200, 1, None, None, None),
        ],
    ),
    "operator_filing_spells": (
        "true",
        "*",
        [
            ("A", Q4_2024, Q2, 3, None, "suspended"),
            ("A", Q4, Q4, 1, 1, "ongoing"),
            ("B", Q4_2024, Q4_2024, 1, None, "suspended"),
            ("B", Q4, Q4, 1, 3, "ongoing"),
            ("C", Q4, Q4, 1, None, "ongoing"),
            ("X", Q1, Q1, 1, None, "exited"),
        ],
    ),
    "warehouse_summary": (
        "true",
        "*",
        [
            ("all", 4, 4, Q4_2024, Q4, 830, -10, 200),
            ("leaf", 4, 4, Q4_2024, Q4, 720, -10, 200),
        ],
    ),
    "account_level_distribution": ("true", "*", [(2, 2, 110), (9, 10, 720)]),
    "top_leaf_expenses": (
        "true",
        "place id",
        [(1, 11), (2, 8), (3, 1), (4, 9), (5, 5)],
    ),
    "account_rollup": (
        f"data_trimestre = '{Q1}' AND account_level IN (1, 3, 9)",
        "account_prefix total operators",
        [
            ("4", 60, 2),
            ("411", 50, 2),
            ("412", 10, 1),
            (LEAF, 50, 2),
            (OTHER_LEAF, 10, 1),
        ],
    ),
    "parent_account_reconciliation": ("true", "*", [("A", Q2, PARENT, 70, 60, 2, 10)]),
    "ytd_overcount_audit": (
        "reg_ans = 'A'",
        "*",
        [
            ("A", 2024, Q4_2024, 100, 100, 0, 0, 1),
            ("A", 2025, Q4, 360, 150, 100, 110, 2.4),
        ],
    ),
    "description_filter_profile": (
        "true",
        "*",
        [
            (CLAIMS_DESCRIPTION.lower(), 7, 95, True, False),
            ("despesas com eventos/sinistros", 1, 4, False, True),
        ],
    ),
    "account_title_conflicts": ("true", "*", [(LEAF, 7, 1, 4)]),
    "consolidation_metrics": (
        "true",
        "*",
        [("a", 3, 3, 0, 0, 2, 1, 0, 0, 0), ("b", 5, 4, 1, 1, 0, 2, 1, 0, 0)],
    ),
    "opening_balance_breaks": ("true", "*", [("A", LEAF, Q2, 35, 30, 5)]),
    "filing_timeliness": (
        "true",
        "reg_ans quarter_start line_count days_after_quarter is_late",
        [("A", Q1, 5, 45, False), ("A", Q2, 1, 1, False), ("B", Q1, 2, 92, True)],
    ),
    "statement_restatements": (
        "true",
        "*",
        [("A", Q1, LEAF, None, 2, JULY, 30, 0, -30)],
    ),
    "statement_corrections_apply": (
        "true",
        "*",
        [
            ("A", Q1, LEAF, 2, 30, 60, 1),
            ("A", Q2, LEAF, 1, -5, -5, 0),
            ("B", Q1, LEAF, 1, 10, 10, 0),
        ],
    ),
    "market_total_as_known": (
        "true",
        "*",
        [
            (Q1, date(2025, 5, 31), 1, 60, 60, 0, 1.5),
            (Q1, date(2025, 6, 30), 1, 60, 0, 0, 1.5),
            (Q1, date(2025, 7, 31), 2, 40, 10, -30, 1),
            (Q2, date(2025, 7, 31), 1, -5, -5, 0, 1),
        ],
    ),
    "register_dedup": (
        "reg_ans = 'A'",
        "line_no uf listings versions",
        [(1, "RJ", 2, 2)],
    ),
    "operator_groups": (
        "true",
        "*",
        [
            ("000007", "000007", 3),
            ("A", "000007", 3),
            ("B", "000007", 3),
            ("Z", "Z", 1),
        ],
    ),
    "operator_dim_changes": (
        "true",
        "*",
        [
            ("A", "cnpj", None, VALID_CNPJS[0]),
            ("A", "uf", "SP", "RJ"),
            ("B", "cnpj", None, VALID_CNPJS[0]),
        ],
    ),
    "ghost_operator_expenses": (
        "true",
        "*",
        [
            ("C", 1, 5, "deregistered"),
            ("7", 1, 0, "lost_zeros"),
            ("Y", 1, 2.5, "unknown"),
        ],
    ),
    "export_warehouse_gap": (
        "true",
        "*",
        [("A", 17, 7, 7, -3, 10), ("C", 0, 5, 0, 5, -5)],
    ),
    "expense_load_rejects": (
        "true",
        "reg_ans reasons",
        [
            ("7", "unknown_operator, bad_date, no_account, bad_amount"),
            ("Y", "unknown_operator"),
        ],
    ),
    "operator_search_page": (
        "true",
        "total total_pages operators.reg_ans",
        [(1, 1, ("B",)), (1, 1, ())],
    ),
    "operator_search_page_folded": (
        "true",
        "total total_pages operators.reg_ans",
        [(2, 2, ("A",)), (2, 2, ("B",))],
    ),
}


def plain(value):
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return round(float(value), 9) if isinstance(value, Decimal | float) else value


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("market"),
        fact_expenses=[(*fact, Decimal(amount)) for *fact, amount in FACTS],
        dim_operators=OPERATORS,
        register_rows=REGISTER_ROWS,
        staged_expenses=[
            (*row, None, None, None, None, amount) for *row, amount in STAGED_EXPENSES
        ],
        statement_lines=[line for line, *_ in STATEMENT_LINES],
        line_filings=[(line[0], *filing) for line, *filing in STATEMENT_LINES],
        search_requests=[(1, "saude", 1, 1), (2, "SAÚDE", 2, 1)],
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_expected_rows(spark, market_dir, job):
    condition, columns, expected = EXPECTED[job]
    rows = (
        JOBS[job](spark, market_dir).filter(condition).select(columns.split()).collect()
    )
    assert Counter(plain(rows)) == Counter(expected)


def test_spend_outliers(spark, tmp_path):
    balances = {
        (2024, 1): 10,
        (2024, 4): 22,
        (2024, 7): 33,
        (2024, 10): 42,
        (2025, 1): 10,
        (2025, 4): 110,
    }
    facts = [
        (sum(year_month), date(*year_month, 1), "A", LEAF, Decimal(amount))
        for year_month, amount in balances.items()
    ]
    result = JOBS["spend_outliers"](spark, write_tables(tmp_path, fact_expenses=facts))
    assert plain(result.collect()) == (("A", Q2, 100, 10.5, 1, 89.5),)
