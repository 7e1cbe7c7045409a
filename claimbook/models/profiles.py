"""Expense profiles: the distribution of each operator's positive leaf balances across account groups."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    get,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from claimbook.functions.accounts import account_group
from claimbook.functions.amounts import safe_divide, total
from claimbook.layouts import build_schema
from claimbook.operators.balances import filter_leaf_accounts
from claimbook.operators.columns import alias_columns
from claimbook.operators.joins import lookup_join
from claimbook.operators.ranking import with_row_number
from claimbook.workspace import materialize, materialize_with_metrics


def build_expense_profiles(facts: DataFrame) -> DataFrame:
    """Compute each operator's ``shares`` by account group and its ``main_group``; empty if no balance is positive."""
    value = col("vl_saldo_final")
    amount = col("amount")
    groups = filter_leaf_accounts(facts).groupBy(
        "reg_ans", account_group().alias("group")
    )
    groups = groups.agg(total(value, value > 0).alias("amount"))
    entry = when(
        amount.isNotNull(),
        struct(*alias_columns(largest_first=-amount, group="group", amount=amount)),
    )
    operators = groups.groupBy("reg_ans").agg(
        *alias_columns(groups=sort_array(collect_list(entry)), spent=total(amount))
    )
    shares = transform(
        "groups.amount", lambda group_amount: safe_divide(group_amount, "spent")
    )
    return operators.select(
        "reg_ans",
        *alias_columns(
            main_group=get("groups.group", 0),
            shares=map_from_arrays("groups.group", shares),
        )
    )


def index_distinct_values(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct values of a single-column DataFrame with a zero-based ``index``, and their count."""
    numbered = with_row_number(df.distinct(), "index", [], *df.columns)
    indexed, metrics = materialize_with_metrics(
        numbered.select(*df.columns, (col("index") - 1).cast("int").alias("index")),
        count=count("*"),
    )
    return indexed, metrics["count"]


def _sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector by parsing its serialized form, since Spark has no function to construct one."""
    vector_struct = struct(
        *alias_columns(
            type=lit(0),
            size=lit(size),
            indices=entries["index"],
            values=entries["share"],
        )
    )
    return from_json(
        to_json(struct(vector_struct.alias("vector"))), build_schema(vector=VectorUDT())
    )["vector"]


def with_feature_vector(profiles: DataFrame) -> DataFrame:
    """Add the materialized profiles' shares as a sparse ``features`` vector, with one dimension per account group."""
    shares = profiles.select("reg_ans", explode("shares").alias("group", "share"))
    groups, num_groups = index_distinct_values(shares.select("group"))
    by_operator = lookup_join(shares, groups, "group", "inner").groupBy("reg_ans")
    entries = by_operator.agg(
        sort_array(collect_list(struct("index", "share"))).alias("entries")
    )
    features = _sparse_vector(max(num_groups, 1), coalesce("entries", array()))
    # A deterministic row order makes the models' random initialization, and so their results, reproducible.
    vectorized = (
        profiles.join(entries, "reg_ans", "left")
        .withColumn("features", features)
        .drop("entries")
    )
    return materialize(vectorized.sortWithinPartitions("reg_ans"))
