"""Star schema loads and upserts. Spark does not enforce key constraints, so these steps hold them by construction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from claimbook.functions.amounts import total
from claimbook.functions.dates import iso_date
from claimbook.functions.text import trimmed
from claimbook.layouts import OPERATOR_DETAIL_FIELDS
from claimbook.operators.columns import alias_columns, with_columns_evaluated_once
from claimbook.operators.joins import lookup_join, with_membership_flag
from claimbook.operators.register import get_first_listings, get_registered_ids
from claimbook.operators.validation import parse_staged_value

BALANCE_KEY = ("data_trimestre", "reg_ans", "conta_contabil")


def build_dimension(register: DataFrame) -> DataFrame:
    """Build the operator dimension from the register alone. The warehouse stores ids untrimmed."""
    return get_first_listings(register, trim_ids=False)


def insert_operators(dimension: DataFrame, register: DataFrame) -> DataFrame:
    """Append new operators from the register, flagged as ``inserted``; existing operators are unchanged."""
    new_operators = build_dimension(register).join(dimension, "reg_ans", "left_anti")
    return dimension.withColumn("inserted", lit(False)).unionByName(
        new_operators.withColumn("inserted", lit(True))
    )


def merge_operators(dimension: DataFrame, register: DataFrame) -> DataFrame:
    """Upsert the register's non-null values into the dimension and label each row with its ``outcome``."""
    details = struct(*OPERATOR_DETAIL_FIELDS)
    existing = dimension.select("reg_ans", details.alias("stored"))
    incoming = get_first_listings(register).select("reg_ans", details.alias("listed"))
    merged = existing.join(incoming, "reg_ans", "full").withColumns(
        {
            name: coalesce(f"listed.{name}", f"stored.{name}")
            for name in OPERATOR_DETAIL_FIELDS
        }
    )
    outcome = (
        when(isnull("stored"), "inserted")
        .when(isnull("listed"), "absent")
        .when(details.eqNullSafe(col("stored")), "unchanged")
        .otherwise("updated")
    )
    return merged.select("reg_ans", *OPERATOR_DETAIL_FIELDS, outcome.alias("outcome"))


def find_changed_fields(dimension: DataFrame, register: DataFrame) -> DataFrame:
    """Return one row for each field of an existing operator that ``merge_operators`` would change."""
    incoming = get_first_listings(register).select(
        "reg_ans", struct(*OPERATOR_DETAIL_FIELDS).alias("listed")
    )
    fields = [
        struct(
            *alias_columns(field=lit(name), old_value=name, new_value=f"listed.{name}")
        )
        for name in OPERATOR_DETAIL_FIELDS
    ]
    field_values = dimension.join(incoming, "reg_ans").select(
        "reg_ans", inline(array(*fields))
    )
    return field_values.filter(
        isnotnull("new_value") & ~equal_null("old_value", "new_value")
    )


def with_registration_flag(dimension: DataFrame, register: DataFrame) -> DataFrame:
    """Add an ``is_registered`` flag for operators still in the register, matching on trimmed ids."""
    operators = dimension.withColumn("trimmed_id", trimmed("reg_ans"))
    registered_ids = get_registered_ids(register).toDF("trimmed_id")
    return with_membership_flag(
        operators, registered_ids, "trimmed_id", "is_registered"
    ).drop("trimmed_id")


def parse_staged_balances(staged: DataFrame) -> DataFrame:
    """Parse staged rows into typed balances, dropping any without an ISO date, id, account or parseable amount."""
    parsed = with_columns_evaluated_once(
        staged,
        data_trimestre=iso_date("data_str"),
        vl_saldo_final=parse_staged_value(staged),
    )
    parsed = parsed.withColumnRenamed("cd_conta_contabil", "conta_contabil")
    return parsed.select(*BALANCE_KEY, "vl_saldo_final").dropna()


def get_loadable_facts(staged: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the ``parse_staged_balances`` rows whose operator is in the dimension, so no orphans are loaded."""
    return lookup_join(parse_staged_balances(staged), dimension, "reg_ans", "left_semi")


def get_rejected_rows(staged: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the original staged rows that ``get_loadable_facts`` excludes, with all their rejection ``reasons``."""
    rejection_rules = {
        "unknown_operator": ~col("is_known"),
        "bad_date": iso_date("data_str").isNull(),
        "no_account": isnull("cd_conta_contabil"),
        "bad_amount": parse_staged_value(staged).isNull(),
    }
    reasons = concat_ws(
        ", ",
        *(when(condition, reason) for reason, condition in rejection_rules.items()),
    )
    flagged = with_columns_evaluated_once(
        with_membership_flag(staged, dimension, "reg_ans", "is_known"), reasons=reasons
    )
    return flagged.filter(col("reasons") != "").select(*staged.columns, "reasons")


def with_fact_ids(facts: DataFrame, after: int = 0) -> DataFrame:
    """Prepare facts for writing: assign surrogate ids greater than ``after`` and cluster rows by operator.

    Each partition has its own id range, so ids have gaps and are stable only once written. The
    sort order lets single-operator lookups skip most of each file.
    """
    clustered = facts.sortWithinPartitions("data_trimestre", "reg_ans")
    return clustered.select(
        (monotonically_increasing_id() + (after + 1)).alias("id"), *facts.columns
    )


def merge_balances(
    facts: DataFrame, batch: DataFrame, previous_result: DataFrame
) -> DataFrame:
    """Upsert the totals of a ``get_loadable_facts`` batch into the stored totals, in a single shuffle.

    Batch values in ``previous_result`` are carried forward as staged, unless the stored total has since changed.
    """
    stored = facts.select(*BALANCE_KEY, col("vl_saldo_final").alias("stored"))
    staged = batch.select(*BALANCE_KEY, col("vl_saldo_final").alias("staged"))
    previously_staged = previous_result.filter(col("outcome") != "kept").drop("outcome")
    combined = stored.unionByName(staged, allowMissingColumns=True).unionByName(
        previously_staged, allowMissingColumns=True
    )
    carried_forward = when(
        F.max("old_value").eqNullSafe(total("stored")), F.max("new_value")
    )
    totals = combined.groupBy(*BALANCE_KEY).agg(
        *alias_columns(
            stored=total("stored"), staged=coalesce(total("staged"), carried_forward)
        )
    )
    outcome = (
        when(isnull("stored"), "inserted")
        .when(isnull("staged"), "kept")
        .when(col("stored") == col("staged"), "unchanged")
        .otherwise("restated")
    )
    return totals.select(
        *BALANCE_KEY,
        *alias_columns(
            old_value="stored", new_value=coalesce("staged", "stored"), outcome=outcome
        ),
    )
