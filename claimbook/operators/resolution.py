"""Entity resolution: propose a registered operator for each unregistered ID.

Match keys are derived for both unregistered IDs and registered operators. A key only matches if
exactly one registered operator has it, since shared names and round amounts are ambiguous.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    isnotnull,
    lit,
    map_from_arrays,
    min_by,
    product,
    regexp_replace,
    sort_array,
    struct,
)

from claimbook.functions.amounts import parse_staged_amount, total_or_zero
from claimbook.functions.tax_ids import cnpj_to_string, extract_cnpj_root, repaired_cnpj
from claimbook.functions.text import name_match_key, trimmed
from claimbook.operators.columns import alias_columns, with_valid_cnpj
from claimbook.operators.joins import lookup_join
from claimbook.operators.loading import parse_staged_balances
from claimbook.operators.register import get_first_listings
from claimbook.workspace import materialize

# Confidence from one kind of match key alone, when all of an ID's keys of that kind agree.
MATCH_KEY_WEIGHTS = {
    "tax_id": 0.95,
    "balances": 0.95,
    "id_digits": 0.9,
    "name": 0.8,
    "company": 0.5,
}
# Lower scores are treated as coincidental, such as one matching balance among dozens.
MIN_CONFIDENCE = 0.2

_MATCH_KEY_COLUMNS = ["kind", "clue"]


def resolve_unregistered_ids(
    staged: DataFrame,
    register: DataFrame,
    facts: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return one row per unregistered ID in the batch, with the best candidate and its evidence, if any."""
    operators = materialize(get_first_listings(register, "cnpj", "razao_social"))
    filings = staged.filter(isnotnull("reg_ans")).withColumn(
        "reg_ans", trimmed("reg_ans")
    )
    unmatched = materialize(
        lookup_join(filings, operators.select("reg_ans"), "reg_ans", "left_anti")
    )

    identities = unmatched.select(*operators.columns).distinct()
    match_keys = materialize(
        _build_identity_match_keys(identities)
        .union(_build_balance_match_keys(parse_staged_balances(unmatched)))
        .distinct()
    )
    candidates = _score_candidates(
        match_keys, _find_unique_match_keys(match_keys, operators, facts)
    )
    candidates = candidates.filter(col("confidence") >= min_confidence)

    unmatched_totals = unmatched.groupBy("reg_ans").agg(
        *alias_columns(
            row_count=count("*"),
            total=total_or_zero(parse_staged_amount("valor_despesas")),
        )
    )
    return unmatched_totals.join(
        _select_best_candidates(candidates, operators), "reg_ans", "left"
    ).fillna({"candidates": 0})


def _build_identity_match_keys(operators: DataFrame) -> DataFrame:
    """Build match keys (reg_ans, kind, clue) from registry IDs, tax IDs and names."""
    key_exprs = {
        "tax_id": cnpj_to_string("number"),
        "company": extract_cnpj_root("number"),
        "name": name_match_key("razao_social"),
        # Strip leading zeros, a float's '.0' suffix and non-digit characters from the ID.
        "id_digits": regexp_replace("reg_ans", r"\A[^1-9]+|\.0\z|[^0-9]", ""),
    }
    wide = with_valid_cnpj(operators, number=repaired_cnpj("cnpj")).select(
        "reg_ans", *alias_columns(**key_exprs)
    )
    return wide.unpivot("reg_ans", None, *_MATCH_KEY_COLUMNS).filter(col("clue") != "")


def _build_balance_match_keys(balances: DataFrame) -> DataFrame:
    """Build one match key per non-zero balance; date, account and amount rarely all match by chance."""
    match_key = concat_ws(";", "data_trimestre", "vl_saldo_final", "conta_contabil")
    return balances.filter(col("vl_saldo_final") != 0).select(
        "reg_ans", *alias_columns(kind=lit("balances"), clue=match_key)
    )


def _find_unique_match_keys(
    match_keys: DataFrame, operators: DataFrame, facts: DataFrame
) -> DataFrame:
    """Find match keys unique to one registered operator, with that operator as ``candidate``."""
    fact_keys = lookup_join(
        _build_balance_match_keys(facts),
        match_keys.select(*_MATCH_KEY_COLUMNS).distinct(),
        _MATCH_KEY_COLUMNS,
        "left_semi",
    )
    operator_keys = _build_identity_match_keys(operators).union(
        lookup_join(fact_keys, operators, "reg_ans", "left_semi")
    )
    key_stats = operator_keys.groupBy(*_MATCH_KEY_COLUMNS).agg(
        *alias_columns(candidate=F.min("reg_ans"), last_holder=F.max("reg_ans"))
    )
    return key_stats.filter(col("candidate") == col("last_holder")).drop("last_holder")


def _score_candidates(match_keys: DataFrame, unique_keys: DataFrame) -> DataFrame:
    """Compute ``confidence`` for each ID's candidates, treating each kind of key as independent evidence."""
    key_counts = match_keys.groupBy("reg_ans", "kind").agg(count("*").alias("offered"))
    matches = lookup_join(match_keys, unique_keys, _MATCH_KEY_COLUMNS, "inner")
    match_counts = matches.groupBy("reg_ans", "kind", "candidate").agg(
        count("*").alias("hits")
    )
    weights = map_from_arrays(
        lit(list(MATCH_KEY_WEIGHTS)), lit(list(MATCH_KEY_WEIGHTS.values()))
    )
    error_probability = 1 - weights[col("kind")] * col("hits") / col("offered")
    return (
        lookup_join(match_counts, key_counts, ["reg_ans", "kind"], "inner")
        .groupBy("reg_ans", "candidate")
        .agg(
            array_join(sort_array(collect_list("kind")), ", ").alias("evidence"),
            F.round(1 - product(error_probability), 6).alias("confidence"),
        )
    )


def _select_best_candidates(candidates: DataFrame, operators: DataFrame) -> DataFrame:
    """Return each ID's highest-confidence candidate, its registered name and the number of candidates."""
    top_candidate = min_by(
        struct("candidate", "evidence", "confidence"),
        struct(-col("confidence"), "candidate"),
    )
    best = candidates.groupBy("reg_ans").agg(
        *alias_columns(best=top_candidate, candidates=count("*"))
    )
    names = operators.select(
        *alias_columns(proposed_reg_ans="reg_ans", proposed_razao_social="razao_social")
    )
    return lookup_join(
        best.withColumn("proposed_reg_ans", col("best.candidate")),
        names,
        "proposed_reg_ans",
    ).select(
        "reg_ans", *names.columns, "best.evidence", "best.confidence", "candidates"
    )
