"""DuckDB SQL fragments shared by the reference queries: parsing expressions and common subqueries."""


def trim(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def parse_iso_date(expr: str) -> str:
    """Build SQL that parses a strict 'yyyy-MM-dd' date, yielding null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'
        THEN try_cast({expr} AS DATE) END"""


def parse_staged_amount(expr: str) -> str:
    """Build SQL that parses an amount with a decimal comma or point, yielding null if invalid."""
    normalized = trim(f"replace({expr}, ',', '.')")
    return rf"""CASE WHEN regexp_full_match({normalized}, '[+-]?(\d+\.?\d*|\.\d+)')
        THEN try_cast(try_cast({normalized} AS DECIMAL(38, 2)) AS DECIMAL(18, 2)) END"""


def parse_ptbr_amount(expr: str) -> str:
    """Build SQL that parses a pt-BR amount such as '1.234,56', yielding null if invalid."""
    return parse_staged_amount(f"replace({expr}, '.', '')")


def zero_pad(expr: str, width: int) -> str:
    """Build SQL that left-pads a string with zeros to ``width``."""
    return f"(repeat('0', greatest({width} - length({expr}), 0)) || {expr})"


def repair_cnpj(expr: str) -> str:
    """Build SQL that strips a trailing '.0' from a CNPJ and restores leading zeros, yielding null if empty."""
    return zero_pad(rf"nullif(regexp_replace({expr}, '\.0$', ''), '')", 14)


def valid_cnpj(expr: str) -> str:
    """Build SQL that normalizes a CNPJ to 14 digits, yielding null if invalid."""

    def verify_check_digit(position: int) -> str:
        products = f"list_transform(range(1, {position}), lambda i: d[i]::INT * (2 + ({position} - 1 - i) % 8))"
        return f"[0, 0, 9, 8, 7, 6, 5, 4, 3, 2, 1][(list_sum({products}) % 11 + 1)::INT] = d[{position}]::INT"

    digits = rf"regexp_replace({expr}, '\D', '', 'g')"
    return f"""CASE WHEN length({digits}) BETWEEN 10 AND 14 THEN list_filter([lpad({digits}, 14, '0')],
        lambda d: d != repeat(d[1], 14) AND {verify_check_digit(13)} AND {verify_check_digit(14)})[1] END"""


def validation_errors(cnpj_col: str = "cnpj", name_col: str = "razao_social") -> str:
    """Build SQL that concatenates the error messages of the validation rules a row fails."""
    return f"""if({valid_cnpj(cnpj_col)} IS NULL, 'Invalid CNPJ; ', '')
        || if(coalesce({name_col}, '') = '', 'Missing Razao Social; ', '')
        || if(valor > 0, '', 'Non-Positive Value; ')"""


IS_CLAIMS = (
    "coalesce(contains(lower(descricao), 'despesas com eventos / sinistros'), false)"
)

LEAF_FACTS = "(SELECT * FROM fact_expenses WHERE length(conta_contabil) = 9)"

LATEST_LEAF_FACTS = f"(SELECT * FROM {LEAF_FACTS} WHERE data_trimestre = (SELECT max(data_trimestre) FROM fact_expenses))"

BALANCES = f"(SELECT reg_ans, data_trimestre, sum(vl_saldo_final) AS balance FROM {LEAF_FACTS} GROUP BY ALL)"

FIRST_LISTINGS = f"""(
    SELECT {trim("registro_operadora")} AS reg_ans, * FROM register_rows WHERE registro_operadora IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {trim("registro_operadora")} ORDER BY line_no) = 1)"""

ENRICHED = f"""(
    SELECT s.data_str, {trim("s.reg_ans")} AS reg_ans, s.cd_conta_contabil, s.valor_despesas,
        {repair_cnpj("coalesce(r.cnpj, s.cnpj)")} AS cnpj,
        coalesce(r.razao_social, s.razao_social) AS razao_social,
        coalesce(r.uf, 'ND') AS uf, coalesce(r.modalidade, 'DESCONHECIDO') AS modalidade, s.reg_ans AS raw_id
    FROM staged_expenses s LEFT JOIN {FIRST_LISTINGS} r ON {trim("s.reg_ans")} = r.reg_ans)"""

VALIDATED = f"""(
    SELECT *, {validation_errors()} AS validation_errors, validation_errors = '' AS is_valid
    FROM (SELECT data_str, reg_ans, cd_conta_contabil, coalesce({parse_staged_amount("valor_despesas")}, 0) AS valor,
              coalesce(cnpj, repeat('0', 14)) AS cnpj, razao_social, uf, modalidade, raw_id
          FROM {ENRICHED}))"""

TYPED_BATCH = f"""(
    SELECT * FROM (
        SELECT {parse_iso_date("data_str")} AS data_trimestre, reg_ans, cd_conta_contabil AS conta_contabil,
            {parse_staged_amount("valor_despesas")} AS vl_saldo_final
        FROM staged_expenses)
    WHERE COLUMNS(*) IS NOT NULL)"""

NONZERO_CLAIMS = f"""(
    SELECT line_id, source_file, {parse_iso_date("data_str")} AS data_ref, reg_ans, cd_conta_contabil,
        {trim("descricao")} AS title, {parse_ptbr_amount("vl_saldo_final")} AS amount
    FROM statement_lines WHERE {IS_CLAIMS} AND (vl_saldo_final IS NULL OR amount != 0))"""
