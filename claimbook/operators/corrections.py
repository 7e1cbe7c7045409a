"""Balance versioning, which distinguishes corrections from additional parts of a filing.

A *balance* is what one branch of an operator reports for one date and account. Each filing that
reports it creates a *version*, whose value is the sum of that filing's distinct amounts for it.
Versions are ordered by first receipt time, then by filing ID. A later version supersedes an earlier
one, while balances from different branches are summed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    last_day,
    lead,
    lit,
    nullif,
    sequence,
    to_date,
    trunc,
    when,
)

from claimbook.functions.accounts import is_claims_title, is_leaf
from claimbook.functions.amounts import (
    TOTAL_TYPE,
    parse_ptbr_amount,
    safe_divide,
    total,
    total_or_zero,
)
from claimbook.functions.dates import iso_date
from claimbook.functions.text import trimmed
from claimbook.operators.columns import alias_columns, with_columns_evaluated_once
from claimbook.operators.crowding import split_skewed_keys
from claimbook.workspace import materialize

ACCOUNT_KEY = ("reg_ans", "data_ref", "cd_conta_contabil")
BALANCE_KEY = (*ACCOUNT_KEY, "branch_id")
# Groups all balances of one branch for one date. Their lines are similar, so they compress well together.
STATEMENT_KEY = ("reg_ans", "data_ref", "branch_id")
CLAIMS_PER_TASK = 125_000

# Rejection reasons for a claims line, in check order, mapped to the column that is null in each case.
FAULTS = {
    "no_operator": "reg_ans",
    "bad_date": "data_ref",
    "no_account": "cd_conta_contabil",
    "bad_amount": "amount",
    "no_filing": "filing_id",
}


def join_claims_to_filings(lines: DataFrame, filings: DataFrame) -> DataFrame:
    """Parse claims lines and join them to their filings. ``reason`` is the first match in ``FAULTS``, or null."""
    parsed = with_columns_evaluated_once(
        lines.filter(is_claims_title("descricao")).drop(
            "descricao", "vl_saldo_inicial"
        ),
        reg_ans=trimmed("reg_ans"),
        data_ref=iso_date("data_str"),
        cd_conta_contabil=trimmed("cd_conta_contabil"),
        amount=parse_ptbr_amount("vl_saldo_final"),
    )
    rejection_reason = coalesce(
        *(when(isnull(column), reason) for reason, column in FAULTS.items())
    )
    return parsed.join(filings, "line_id", "left").withColumn(
        "reason", rejection_reason
    )


def versions(claims: DataFrame) -> DataFrame:
    """Build versions from valid ``join_claims_to_filings`` rows, with ``value``, ``previous`` and ``is_last``.

    Lines are shuffled once, by statement. Only skewed statements use multi-stage aggregation.
    """
    valid_claims = claims.filter(isnull("reason"))
    valid_claims = materialize(
        valid_claims.select(
            *STATEMENT_KEY, "filing_id", "received_at", "cd_conta_contabil", "amount"
        )
    )
    non_skewed, skewed, num_tasks = split_skewed_keys(
        valid_claims, STATEMENT_KEY, CLAIMS_PER_TASK
    )
    non_skewed_versions = _with_previous_version(
        _sum_versions_single_stage(non_skewed.repartition(num_tasks, *STATEMENT_KEY))
    )
    return non_skewed_versions.unionByName(
        _with_previous_version(_sum_versions_multi_stage(skewed))
    )


def _sum_versions_single_stage(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per version, sorting each version's lines within a single task."""
    amount_window = Window.partitionBy(*BALANCE_KEY, "filing_id").orderBy("amount")
    full_window = amount_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    distinct_sum = (
        F.sum(nullif("amount", "amount_before")).over(full_window).cast(TOTAL_TYPE)
    )
    summed = lines.withColumn("amount_before", lag("amount").over(amount_window))
    summed = summed.withColumns(
        {"received_at": F.min("received_at").over(full_window), "value": distinct_sum}
    )
    return summed.filter(isnull("amount_before")).select(
        *BALANCE_KEY, "filing_id", "received_at", "value"
    )


def _sum_versions_multi_stage(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per version, allowing a version's lines to span any number of tasks."""
    distinct_amounts = lines.groupBy(*BALANCE_KEY, "filing_id", "amount").agg(
        F.min("received_at").alias("received_at")
    )
    by_version = distinct_amounts.groupBy(*BALANCE_KEY, "filing_id")
    return by_version.agg(
        *alias_columns(received_at=F.min("received_at"), value=total("amount"))
    )


def _with_previous_version(balance_versions: DataFrame) -> DataFrame:
    # Each window partition has one row per filing of one branch, regardless of the operator's line count.
    version_window = Window.partitionBy(*BALANCE_KEY).orderBy(
        "received_at", "filing_id"
    )
    return balance_versions.withColumns(
        {
            "previous": lag("value").over(version_window),
            "is_last": lead("value").over(version_window).isNull(),
        }
    )


def find_restatements(balance_versions: DataFrame) -> DataFrame:
    """Return the ``versions`` rows whose value differs from the previous version."""
    changes = balance_versions.select(
        *BALANCE_KEY,
        "filing_id",
        "received_at",
        *alias_columns(
            old_value="previous",
            new_value="value",
            difference=col("value") - col("previous"),
        ),
    )
    return changes.filter("difference != 0")


def current_balances(balance_versions: DataFrame) -> DataFrame:
    """Sum the branches' latest and first ``versions`` and count corrections, per operator, date and account."""
    return balance_versions.groupBy(*ACCOUNT_KEY).agg(
        count_if("is_last").alias("branches"),
        total("value", col("is_last")).alias("valor_despesas"),
        total("value", isnull("previous")).alias("first_reported"),
        count_if(col("value") != col("previous")).alias("corrections"),
    )


def compute_point_in_time_totals(balance_versions: DataFrame) -> DataFrame:
    """Compute each date's leaf total as of every month end, through the last month in which data was received."""
    month = trunc(to_date("received_at"), "month").alias("month")
    deltas = materialize(
        balance_versions.filter(is_leaf("cd_conta_contabil"))
        .groupBy("data_ref", "reg_ans", month)
        .agg(
            *alias_columns(
                filed=total("value", isnull("previous")),
                moved=total(col("value") - col("previous")),
            )
        )
    )
    first_filings = deltas.groupBy("data_ref", "reg_ans").agg(
        *alias_columns(month=F.min("month"), is_entry=lit(True))
    )
    start_months = deltas.groupBy("data_ref").agg(F.min("month").alias("first"))
    month_spine = start_months.withColumn(
        "last", deltas.agg(F.max("month")).scalar()
    ).select(
        "data_ref",
        explode(sequence("first", "last", expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    events = deltas.unionByName(first_filings, allowMissingColumns=True).unionByName(
        month_spine, allowMissingColumns=True
    )
    monthly_totals = events.groupBy("data_ref", "month").agg(
        *alias_columns(
            entered=count("is_entry"),
            newly_filed=total_or_zero("filed"),
            revised=total_or_zero("moved"),
        )
    )
    window = Window.partitionBy("data_ref")
    net_change = F.sum(col("newly_filed") + col("revised"))
    running_total = net_change.over(window.orderBy("month")).cast(TOTAL_TYPE)
    return monthly_totals.select(
        "data_ref",
        *alias_columns(
            as_of=last_day("month"),
            operators=F.sum("entered").over(window.orderBy("month")),
            known_total=running_total,
        ),
        "newly_filed",
        "revised",
        safe_divide(running_total, net_change.over(window)).alias("share_of_final"),
    )
