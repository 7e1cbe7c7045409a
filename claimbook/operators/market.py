"""The market by state and as a whole, in the latest quarter and in every quarter."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    get,
    grouping_id,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from claimbook.functions.amounts import (
    zero_if_null,
    safe_divide,
    rounded_mean,
    total,
    total_or_zero,
)
from claimbook.functions.display import compact_currency
from claimbook.functions.text import null_if_empty
from claimbook.operators.balances import get_latest_balances, get_operator_balances
from claimbook.operators.columns import alias_columns
from claimbook.operators.joins import lookup_join, with_membership_flag
from claimbook.operators.ranking import (
    top_n,
    top_n_per_group,
    with_position,
    with_row_number,
)
from claimbook.operators.validation import UNKNOWN_MODALITY, UNKNOWN_STATE

TOP_COUNT = 5


def _descending_order(value: str, name: str) -> list[Column]:
    return [desc(value), asc_nulls_last(name)]


def state_totals(balances: DataFrame, dimension: DataFrame) -> DataFrame:
    """Sum the balances of known operators per date and state; no state is a group of its own."""
    states = balances.join(dimension, "reg_ans").groupBy("data_trimestre", "uf")
    return states.agg(
        *alias_columns(total_expenses=total("balance"), operators=F.count("*"))
    )


def compare_state_totals(
    before: DataFrame, after: DataFrame, reloaded: DataFrame
) -> DataFrame:
    """Lay two ``state_totals`` side by side, and mark the dates that occur in ``reloaded``."""
    both = before.withColumn("side", lit("old")).unionByName(
        after.withColumn("side", lit("new"))
    )
    sides = {side: col("side") == side for side in ("old", "new")}
    changes = both.groupBy("data_trimestre", "uf").agg(
        *(
            total("total_expenses", own).alias(f"{side}_total")
            for side, own in sides.items()
        ),
        *(
            zero_if_null(F.sum(when(own, col("operators")))).alias(f"{side}_operators")
            for side, own in sides.items()
        ),
    )
    return with_membership_flag(
        changes,
        reloaded.select("data_trimestre").distinct(),
        "data_trimestre",
        "reloaded",
    )


def get_top_states(
    facts: DataFrame, dimension: DataFrame, count: int = TOP_COUNT
) -> DataFrame:
    """The states with the highest expenses in the latest quarter."""
    states = state_totals(get_latest_balances(facts), dimension)
    states = states.select("uf", col("total_expenses").alias("total_despesas"))
    return top_n(states, count, *_descending_order("total_despesas", "uf"))


def state_averages(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each state's mean expense per filing operator in the latest quarter."""
    states = state_totals(get_latest_balances(facts), dimension).select(
        "uf",
        "operators",
        *alias_columns(
            total_despesas="total_expenses",
            avg_por_operadora=safe_divide("total_expenses", "operators"),
        ),
    )
    return with_position(states, *_descending_order("avg_por_operadora", "uf"))


def build_state_chart(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each state's latest expenses, also in billions and as a share of all states."""
    states = state_totals(get_latest_balances(facts), dimension).select(
        "uf",
        "total_expenses",
        (col("total_expenses").cast("double") / 1e9).alias("billions"),
        safe_divide(
            "total_expenses", F.sum("total_expenses").over(Window.partitionBy())
        ).alias("market_share"),
    )
    return with_position(states, *_descending_order("total_expenses", "uf"))


def _collect_ranked_list(
    name: str, *fields: str, where: Column | None = None
) -> Column:
    """Aggregate a few rows into a list by ``total_expenses``, largest first, then by ``name``."""
    entry = struct(
        *alias_columns(
            by_total=-col("total_expenses"), by_presence=isnull(name), by_name=name
        ),
        struct(name, *fields, "total_expenses").alias("row"),
    )
    return sort_array(collect_list(entry if where is None else when(where, entry)))[
        "row"
    ]


def _summarize_latest_market(
    facts: DataFrame, dimension: DataFrame, count: int
) -> DataFrame:
    """One row: the total and number of all filers, and the leaders and states of the known ones."""
    # With the same filter as the inner join implies, both branches share one scan of the facts.
    balances = (
        get_latest_balances(facts)
        .filter(isnotnull("reg_ans"))
        .withColumnRenamed("balance", "total_expenses")
    )
    leaders = balances.join(dimension, "reg_ans").orderBy(
        *_descending_order("total_expenses", "reg_ans")
    )
    leaders = leaders.limit(count).agg(_collect_ranked_list("reg_ans", "razao_social"))
    states = (
        balances.join(dimension.withColumn("is_known", lit(True)), "reg_ans", "left")
        .groupBy("is_known", "uf")
        .agg(
            *alias_columns(
                total_expenses=total("total_expenses"), operators=F.count("*")
            )
        )
    )
    market = states.agg(
        _collect_ranked_list("uf", where=col("is_known")).alias("expenses_by_uf"),
        *alias_columns(
            total_expenses=total_or_zero("total_expenses"), operators=F.sum("operators")
        ),
    )
    return market.withColumn("leaders", leaders.scalar())


def compute_statistics(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """The statistics record. Its total and average count orphans, which its two lists cannot name."""
    return _summarize_latest_market(facts, dimension, TOP_COUNT).select(
        "total_expenses",
        *alias_columns(
            average_expenses=zero_if_null(safe_divide("total_expenses", "operators")),
            top_5_operators="leaders",
        ),
        "expenses_by_uf",
    )


def build_kpi_cards(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """The market's total, its average per operator and its leader, each with a short label."""
    leader = get("leaders", 0)
    nobody = lit(None).cast("string")
    cards = {
        "total": (col("total_expenses"), nobody),
        "average": (zero_if_null(rounded_mean("total_expenses", "operators")), nobody),
        "leader": (
            leader["total_expenses"],
            coalesce(null_if_empty(leader["razao_social"]), lit("N/A")),
        ),
    }
    rows = [
        struct(*alias_columns(card=lit(card), amount=amount, operator_name=name))
        for card, (amount, name) in cards.items()
    ]
    figures = _summarize_latest_market(facts, dimension, 1).select(inline(array(*rows)))
    return figures.withColumn("amount_display", compact_currency("amount"))


def _with_above_average_flag(balances: DataFrame) -> DataFrame:
    """Add ``is_above``: whether the balance exceeds its date's mean, compared without dividing."""
    market = balances.groupBy("data_trimestre").agg(
        *alias_columns(market_total=total("balance"), filers=F.count("*"))
    )
    compared = lookup_join(balances, market, "data_trimestre", "inner")
    return compared.withColumn(
        "is_above", col("balance") * col("filers") > col("market_total")
    )


def above_market(
    facts: DataFrame, dimension: DataFrame, min_quarters: int = 2
) -> DataFrame:
    """The known operators that were above the market's mean on at least ``min_quarters`` dates."""
    # The final join implies this filter for one branch. With it in both, they share one scan of the facts.
    compared = _with_above_average_flag(
        get_operator_balances(facts).filter(isnotnull("reg_ans"))
    )
    counts = compared.groupBy("reg_ans").agg(
        count_if("is_above").cast("int").alias("quarters_above_avg")
    )
    frequent = counts.filter(col("quarters_above_avg") >= min_quarters)
    return frequent.join(dimension, "reg_ans").select(
        "reg_ans", "razao_social", "quarters_above_avg"
    )


def compute_quarterly_averages(facts: DataFrame) -> DataFrame:
    """Each date's mean and exact median balance, and how many operators lie above the mean."""
    ordered = with_row_number(
        get_operator_balances(facts),
        "position",
        ["data_trimestre"],
        "balance",
        "reg_ans",
    )
    is_middle = F.abs(2 * col("position") - col("group_size") - 1) <= 1
    return (
        _with_above_average_flag(ordered)
        .groupBy("data_trimestre")
        .agg(
            F.count("*").alias("operators"),
            total("balance").alias("market_total"),
            safe_divide(total("balance"), F.count("*")).alias("market_average"),
            safe_divide(total("balance", is_middle), count_if(is_middle)).alias(
                "market_median"
            ),
            count_if("is_above").alias("operators_above"),
        )
    )


def state_modality_totals(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each date's expenses by state and modality, by each of the two, and overall."""
    operators = dimension.fillna({"uf": UNKNOWN_STATE, "modalidade": UNKNOWN_MODALITY})
    keys = ["data_trimestre", "uf", "modalidade"]
    cells = get_operator_balances(facts).join(operators, "reg_ans").groupBy(*keys)
    cells = cells.agg(*alias_columns(balance=total("balance"), filers=F.count("*")))
    breakdowns = [
        keys,
        ["data_trimestre", "uf"],
        ["data_trimestre", "modalidade"],
        ["data_trimestre"],
    ]
    totals = cells.groupingSets(breakdowns, *keys).agg(
        get(
            lit(["state_modality", "state", "modality", "market"]),
            grouping_id().cast("int"),
        ).alias("breakdown"),
        *alias_columns(total_expenses=total("balance"), operators=F.sum("filers")),
    )
    return totals.select(
        "data_trimestre",
        "breakdown",
        "uf",
        "modalidade",
        "total_expenses",
        "operators",
        safe_divide("total_expenses", "operators").alias("avg_per_operator"),
    )


def get_top_operators_by_state(
    facts: DataFrame, dimension: DataFrame, count: int = TOP_COUNT
) -> DataFrame:
    """The largest known operators of each state on each date."""
    balances = get_operator_balances(facts).join(dimension, "reg_ans")
    leaders = top_n_per_group(
        balances,
        ["data_trimestre", "uf"],
        count,
        *_descending_order("balance", "reg_ans"),
    )
    return leaders.select(
        "data_trimestre",
        "uf",
        "place",
        "reg_ans",
        "razao_social",
        col("balance").alias("total_expenses"),
    )


def compute_concentration(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per date and state: the leader, the share of the top five, and the Herfindahl-Hirschman index."""
    keys = ["data_trimestre", "uf"]
    balances = (
        get_operator_balances(facts)
        .filter(col("balance") > 0)
        .join(dimension, "reg_ans")
    )
    states = balances.groupBy(*keys).agg(
        *alias_columns(
            operators=F.count("*"),
            total_expenses=total("balance"),
            squares=F.sum(F.pow("balance", 2)),
        )
    )
    leaders = top_n_per_group(
        balances, keys, TOP_COUNT, *_descending_order("balance", "reg_ans")
    )
    leaders = leaders.groupBy(*keys).agg(
        *alias_columns(
            leader_reg_ans=min_by("reg_ans", "place"), top_total=total("balance")
        )
    )
    return lookup_join(states, leaders, keys, "inner").select(
        *keys,
        "operators",
        "total_expenses",
        "leader_reg_ans",
        safe_divide("top_total", "total_expenses").alias("top_five_share"),
        (col("squares") / F.pow("total_expenses", 2) * 10_000).alias("hhi"),
    )
