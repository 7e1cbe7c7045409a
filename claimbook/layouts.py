"""Explicit schemas for all tables. Schema inference is never used, so IDs keep their leading zeros."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from claimbook.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()
BYTES = BinaryType()
FLAG = BooleanType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from column names and types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a new schema that appends the given columns, or overrides their types if already present."""
    return build_schema(**{field.name: field.dataType for field in schema} | columns)


def string_fields(*names: str) -> dict[str, DataType]:
    """Map each column name to the string type."""
    return dict.fromkeys(names, TEXT)


# Operator register fields, in the published column order.
REGISTER_FIELDS = (
    "registro_operadora",
    "cnpj",
    "razao_social",
    "nome_fantasia",
    "modalidade",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cidade",
    "uf",
    "cep",
    "ddd",
    "telefone",
    "fax",
    "endereco_eletronico",
    "representante",
    "cargo_representante",
    "regiao_comercializacao",
    "data_registro_ans",
)
# Non-key attributes of the operator dimension.
OPERATOR_DETAIL_FIELDS = ("cnpj", "razao_social", "uf", "modalidade")

# Source tables.
PORTAL_PAGES_SCHEMA = build_schema(url=TEXT, base_url=TEXT, html=TEXT)
STATEMENT_ARCHIVES_SCHEMA = build_schema(url=TEXT, fetched_at=TIME, zip_bytes=BYTES)
STATEMENT_LINES_SCHEMA = build_schema(
    line_id=LONG,
    source_file=TEXT,
    received_at=TIME,
    **string_fields("data_str", "reg_ans", "cd_conta_contabil", "descricao"),
    **string_fields("vl_saldo_inicial", "vl_saldo_final"),
)
LINE_FILINGS_SCHEMA = build_schema(line_id=LONG, filing_id=LONG, branch_id=LONG)
REGISTER_ROWS_SCHEMA = build_schema(line_no=LONG, **string_fields(*REGISTER_FIELDS))
REGISTER_FILES_SCHEMA = build_schema(file_name=TEXT, csv_bytes=BYTES)
STAGED_EXPENSES_SCHEMA = build_schema(
    **string_fields("data_str", "reg_ans", "cd_conta_contabil", "cnpj", "razao_social"),
    **string_fields("trimestre", "ano", "valor_despesas"),
)
SEARCH_REQUESTS_SCHEMA = build_schema(
    request_id=LONG, search_text=TEXT, page_no=INT, page_size=INT
)
CNPJ_LOOKUPS_SCHEMA = build_schema(lookup_id=LONG, cnpj=TEXT)

# ETL stage outputs.
DOWNLOADS_SCHEMA = build_schema(url=TEXT, size_bytes=LONG, zip_bytes=BYTES)
SKIPPED_ARCHIVES_SCHEMA = build_schema(url=TEXT, status=TEXT)
ARCHIVE_LEDGER_SCHEMA = build_schema(
    url=TEXT, status=TEXT, expense_lines=LONG, total=TOTAL_TYPE
)
INGESTED_LINES_SCHEMA = build_schema(
    url=TEXT,
    record_no=LONG,
    **string_fields(
        "source_file", "data_str", "reg_ans", "cd_conta_contabil", "descricao"
    ),
    vl_saldo_inicial=AMOUNT_TYPE,
    vl_saldo_final=AMOUNT_TYPE,
)
DISTINCT_LINES_SCHEMA = build_schema(
    data_ref=DATE,
    **string_fields("reg_ans", "cd_conta_contabil", "descricao"),
    valor_despesas=AMOUNT_TYPE,
    quarter_start=DATE,
)
ARRIVAL_METRICS_SCHEMA = build_schema(
    period_start=DATE,
    line_count=LONG,
    expense_lines=LONG,
    bad_dates=LONG,
    bad_amounts=LONG,
    missing_ids=LONG,
)
REGISTER_RECORDS_SCHEMA = build_schema(
    file_name=TEXT,
    record_no=LONG,
    **string_fields(
        "file_encoding",
        "registro_operadora",
        "cnpj",
        "razao_social",
        "modalidade",
        "uf",
    ),
)
REGISTER_STAGING_SCHEMA = build_schema(
    file_name=TEXT, record_no=LONG, **string_fields(*REGISTER_FIELDS)
)
CONSOLIDATED_SCHEMA = build_schema(
    data_ref=DATE,
    **string_fields("reg_ans", "cd_conta_contabil", "cnpj", "razao_social"),
    trimestre=INT,
    ano=INT,
    valor_despesas=AMOUNT_TYPE,
)
ENRICHED_SCHEMA = build_schema(
    **string_fields(
        "data_str",
        "reg_ans",
        "cd_conta_contabil",
        "valor_despesas",
        *OPERATOR_DETAIL_FIELDS,
    )
)
CLEAN_SCHEMA = build_schema(
    **string_fields("data_str", "reg_ans", "cd_conta_contabil"),
    valor=AMOUNT_TYPE,
    **string_fields(*OPERATOR_DETAIL_FIELDS),
)
QUARANTINE_SCHEMA = extend_schema(CLEAN_SCHEMA, validation_errors=TEXT)
VALIDATED_SCHEMA = extend_schema(QUARANTINE_SCHEMA, destination=TEXT)
REPLAYED_SCHEMA = extend_schema(
    CLEAN_SCHEMA, old_errors=TEXT, new_errors=TEXT, released=FLAG
)
OPERATOR_SUMMARY_SCHEMA = build_schema(
    **string_fields("reg_ans", "razao_social", "uf", "modalidade"),
    valor_total=TOTAL_TYPE,
    desvio_padrao=DOUBLE,
    trimestres_ativos=INT,
    media_por_trimestre=DOUBLE,
)
EXPORT_SCHEMA = extend_schema(
    OPERATOR_SUMMARY_SCHEMA, desvio_padrao=TOTAL_TYPE, media_por_trimestre=TOTAL_TYPE
)

# Column-to-header mappings for staged batch files and the published export.
STAGED_HEADERS = {
    "data_str": "DATA",
    "reg_ans": "REG_ANS",
    "cd_conta_contabil": "CD_CONTA_CONTABIL",
    "cnpj": "CNPJ",
    "razao_social": "RazaoSocial",
    "trimestre": "Trimestre",
    "ano": "Ano",
    "valor_despesas": "ValorDespesas",
}
EXPORT_HEADERS = {
    "reg_ans": "Registro_ANS",
    "razao_social": "Razao_Social",
    "uf": "UF",
    "modalidade": "Modalidade",
    "valor_total": "Valor_total_Despesas",
    "desvio_padrao": "Desvio_padrao_Despesas",
    "trimestres_ativos": "Qtd_Trimestres_Ativos",
    "media_por_trimestre": "Media_Despesas_Por_Trimestre",
}

# Warehouse tables.
DIM_OPERATORS_SCHEMA = build_schema(**string_fields("reg_ans", *OPERATOR_DETAIL_FIELDS))
LISTED_OPERATORS_SCHEMA = extend_schema(DIM_OPERATORS_SCHEMA, line_no=LONG)
FACT_EXPENSES_SCHEMA = build_schema(
    id=LONG,
    data_trimestre=DATE,
    reg_ans=TEXT,
    conta_contabil=TEXT,
    vl_saldo_final=AMOUNT_TYPE,
)
LEVEL_TOTALS_SCHEMA = build_schema(
    reg_ans=TEXT,
    data_trimestre=DATE,
    account_level=INT,
    balance=TOTAL_TYPE,
    lowest=AMOUNT_TYPE,
    highest=AMOUNT_TYPE,
    rows=LONG,
    null_values=LONG,
)
MERGED_BALANCES_SCHEMA = build_schema(
    data_trimestre=DATE,
    reg_ans=TEXT,
    conta_contabil=TEXT,
    old_value=TOTAL_TYPE,
    new_value=TOTAL_TYPE,
    outcome=TEXT,
)
STATE_STATISTICS_SCHEMA = build_schema(
    data_trimestre=DATE, uf=TEXT, total_expenses=TOTAL_TYPE, operators=LONG
)
OPERATOR_SNAPSHOT_SCHEMA = build_schema(
    reg_ans=TEXT,
    latest_date=DATE,
    ytd_total=TOTAL_TYPE,
    row_count=LONG,
    active_dates=ArrayType(DATE),
)

# Schemas of the supported input tables, keyed by table name.
INPUT_SCHEMAS = {
    "portal_pages": PORTAL_PAGES_SCHEMA,
    "statement_archives": STATEMENT_ARCHIVES_SCHEMA,
    "statement_lines": STATEMENT_LINES_SCHEMA,
    "line_filings": LINE_FILINGS_SCHEMA,
    "register_rows": REGISTER_ROWS_SCHEMA,
    "register_files": REGISTER_FILES_SCHEMA,
    "staged_expenses": STAGED_EXPENSES_SCHEMA,
    "dim_operators": DIM_OPERATORS_SCHEMA,
    "fact_expenses": FACT_EXPENSES_SCHEMA,
    "search_requests": SEARCH_REQUESTS_SCHEMA,
    "cnpj_lookups": CNPJ_LOOKUPS_SCHEMA,
}
