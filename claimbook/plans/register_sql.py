"""DuckDB SQL equivalents of the register jobs."""

from claimbook.plans.common_sql import FIRST_LISTINGS, repair_cnpj, trim, valid_cnpj

REGISTER_DEDUP = f"""
SELECT reg_ans, line_no, cnpj, razao_social, modalidade, uf, listings, versions
FROM {FIRST_LISTINGS} JOIN (
    SELECT {trim("registro_operadora")} AS reg_ans, count(*) AS listings,
        count(DISTINCT [cnpj, razao_social, modalidade, uf]) AS versions
    FROM register_rows GROUP BY 1) USING (reg_ans)
"""

TAX_ID_CHECK = f"""
WITH repaired AS (SELECT *, {repair_cnpj("cnpj")} AS cnpj_padded FROM register_rows),
checked AS (SELECT *, {valid_cnpj("cnpj")} AS given, {valid_cnpj("cnpj_padded")} AS cnpj_digits FROM repaired)
SELECT line_no, cnpj_padded, given IS NOT NULL AS valid_as_given, cnpj_digits IS NOT NULL AS valid_padded,
    cnpj_digits, CASE WHEN valid_padded
        THEN count(DISTINCT {trim("registro_operadora")}) OVER (PARTITION BY cnpj_digits) END AS operators_sharing
FROM checked
"""

OPERATOR_GROUPS = f"""
WITH RECURSIVE operators AS (
    SELECT reg_ans, left({valid_cnpj("repaired")}, 8) AS company,
        nullif(lower({trim("endereco_eletronico")}), '') AS mail,
        nullif({trim("ddd")}, '') AS area, nullif({trim("telefone")}, '') AS phone
    FROM (SELECT *, {repair_cnpj("cnpj")} AS repaired FROM {FIRST_LISTINGS})),
ties AS (
    SELECT a.reg_ans AS a, b.reg_ans AS b FROM operators a JOIN operators b USING (company)
    UNION SELECT a.reg_ans, b.reg_ans FROM operators a JOIN operators b USING (mail)
    UNION SELECT a.reg_ans, b.reg_ans FROM operators a JOIN operators b USING (area, phone)),
reached(reg_ans, origin) AS (
    SELECT reg_ans, reg_ans FROM operators
    UNION SELECT b, origin FROM reached JOIN ties ON a = reg_ans WHERE origin < b)
SELECT reg_ans, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY reg_ans
"""
