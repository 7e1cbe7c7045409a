"""Tests for the shared operators, with size thresholds lowered to exercise the large-data code paths."""

import random
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, rank, spark_partition_id

from claimbook.operators import search, statements
from claimbook.operators.clipping import compute_sigma_clipped_averages
from claimbook.operators.graphs import connected_components, compute_shortest_depths
from claimbook.operators.joins import lookup_join, apply_bloom_filter
from claimbook.operators.lookups import get_expense_histories
from claimbook.operators.ranking import with_rank, with_row_number
from claimbook.plans import lookups_sql, market
from claimbook.plans.common_sql import BALANCES
from claimbook.sources.inputs import read_inputs
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    create_dataframe,
    get_physical_plan,
    settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "string(if(id % 3 = 0, 0, id % 1000)) AS key", "xxhash64(id) AS x"
    )
    lookup_df = spark.range(2000).groupBy(expr("string(id % 1000) AS key")).count()
    with settings(spark, skew_conf):
        joined_df = (
            lookup_join(df, lookup_df, "key")
            .groupBy("key")
            .agg(F.sum("count").alias("count"), F.max("x"))
        )
        assert sum(row["count"] for row in joined_df.collect()) == 180_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_row_number_and_rank_match_window_functions(spark):
    df = spark.range(5000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 40), 7) AS key", "id * id % 5 AS value"
    )
    window = Window.partitionBy("key")
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = with_row_number(df, "number", ["key"], desc("value"), "id")
        ranked_df = with_rank(df, "rank", ["key"], "value", "id")
    row_number = F.row_number().over(window.orderBy(desc("value"), "id"))
    assert_same_rows(numbered_df, df.select("*", row_number, count("*").over(window)))
    assert_same_rows(
        ranked_df, df.select("*", rank().over(window.orderBy(desc("value"))))
    )


def test_expense_histories_above_window_limit_match_sql(spark, odd_dir):
    tables = read_inputs(
        spark, odd_dir, "cnpj_lookups", "dim_operators", "fact_expenses"
    )
    with settings(spark, NO_COALESCE_CONF):
        assert_matches_sql(
            get_expense_histories(*tables, max_window_rows=25),
            lookups_sql.OPERATOR_EXPENSE_HISTORY,
            odd_dir,
        )


def test_large_search_batches_match_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(search, "MAX_LISTED_ANCHORS", 2)
    monkeypatch.setattr(search, "OPERATORS_PER_SLICE", 2)
    tables = read_inputs(spark, odd_dir, "search_requests", "dim_operators")
    assert_matches_sql(
        search.run_paginated_searches(*tables),
        lookups_sql.OPERATOR_SEARCH_PAGE,
        odd_dir,
    )
    assert_matches_sql(
        search.search_normalized(*tables), lookups_sql.OPERATOR_SEARCH_FOLDED, odd_dir
    )


@pytest.fixture(scope="module")
def edges():
    """Return an edge list with a long chain, a hub, a cycle and random edges, over shuffled node IDs."""
    rng = random.Random(0)
    nodes = [f"{i:03d}" for i in rng.sample(range(300), 300)]
    random_edges = [tuple(rng.choices(nodes[200:], k=2)) for _ in range(60)]
    hub_edges = [(nodes[100], node) for node in nodes[100:200]]
    return [
        *zip(nodes[:99], nodes[1:100]),
        (nodes[50], nodes[0]),
        *hub_edges,
        *hub_edges[:5],
        *random_edges,
    ]


@pytest.mark.parametrize("block_size", [5, 1000])
def test_connected_components(spark, edges, block_size):
    undirected_edges, component_by_node = edges + [edge[::-1] for edge in edges], {}
    for node in sorted({source for source, _ in undirected_edges}):
        if node not in component_by_node:
            component_by_node |= dict.fromkeys(
                brute_force.compute_depths(undirected_edges, {node}), node
            )
    result_df = connected_components(
        spark.createDataFrame(edges, "source string, target string"), block_size
    )
    assert_same_rows(
        result_df, [pair for pair in component_by_node.items() if pair[0] != pair[1]]
    )


def test_shortest_depths_along_long_chain(spark, edges):
    root = edges[0][0]
    result_df = compute_shortest_depths(
        spark.createDataFrame(edges, "source string, target string"),
        spark.createDataFrame([(root,)], "node string"),
    )
    assert_same_rows(result_df, brute_force.compute_depths(edges, {root}).items())


def test_shortest_depths_use_shorter_cross_block_path(spark):
    edges = [*zip("abcdef", "bcdefg"), ("a", "z"), ("z", "e"), ("y", "a")]
    result_df = compute_shortest_depths(
        spark.createDataFrame(edges, "source string, target string"),
        spark.createDataFrame([("a",)], "node string"),
        block_size=7,
    )
    assert_same_rows(result_df, brute_force.compute_depths(edges, {"a"}).items())


@pytest.mark.parametrize("seed", [0, 1])
def test_shortest_depths_in_random_multi_block_graph(spark, seed):
    rng = random.Random(seed)
    edges = [(str(rng.randrange(400)), str(rng.randrange(400))) for _ in range(1200)]
    result_df = compute_shortest_depths(
        spark.createDataFrame(edges, "source string, target string"),
        spark.createDataFrame([("1",), ("2",)], "node string"),
        block_size=300,
    )
    assert_same_rows(result_df, brute_force.compute_depths(edges, {"1", "2"}).items())


def test_clipped_market_average(spark, data_dir):
    balances_by_date = defaultdict(list)
    for _, day, balance in (
        connect_duckdb(data_dir).execute(f"FROM {BALANCES}").fetchall()
    ):
        balances_by_date[day].append(balance)
    expected = [
        (day, *brute_force.sigma_clip(values))
        for day, values in balances_by_date.items()
    ]
    assert_same_rows(market.clipped_market_average(spark, data_dir), expected)


def test_sigma_clipping_is_exact_at_boundary_and_with_coarse_bins(spark):
    rng = random.Random(0)
    samples = [
        [0.1] * 9 + [7.3],
        [0.1] * 10 + [7.3],
        [5],
        [1e21, -1e21] + [rng.gauss(0, 1e18) for _ in range(100)],
        [rng.lognormvariate(10, 2) * rng.choice([1, 1, -1]) for _ in range(800)],
        [rng.paretovariate(1) for _ in range(600)] + [1] * 300,
    ]
    balances_by_date = {
        date(2025, 1, i): [round(Decimal(x), 2) for x in sample]
        for i, sample in enumerate(samples, 1)
    }
    rows = [
        (day, value) for day, values in balances_by_date.items() for value in values
    ]
    balances_df = spark.createDataFrame(
        rows, "data_trimestre date, balance decimal(38,2)"
    )
    expected = [
        (day, *brute_force.sigma_clip(values))
        for day, values in balances_by_date.items()
    ]
    assert [row[3] for row in expected[:2]] == [0, 1]
    assert_same_rows(
        compute_sigma_clipped_averages(balances_df, bins_per_unit=2), expected
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    ids = {
        row.id
        for row in apply_bloom_filter(
            spark.range(20_000), spark.range(0, 20_000, 100), "id", 200
        ).collect()
    }
    assert ids >= set(range(0, 20_000, 100)) and len(ids) < 1200


def create_balance_lines_df(spark, rows):
    columns = ("reg_ans", "data_str", "vl_saldo_inicial", "vl_saldo_final")
    return create_dataframe(
        spark,
        "statement_lines",
        [dict(zip(columns, row), cd_conta_contabil="411") for row in rows],
    )


@pytest.mark.parametrize("operators", [1000, 4000])
def test_opening_balance_partition_count_scales_with_input(
    spark, monkeypatch, operators
):
    monkeypatch.setattr(statements, "LINES_PER_TASK", 100, raising=False)
    lines_df = create_balance_lines_df(
        spark, [(str(i), "2025-01-01", "1", "2") for i in range(operators)]
    )
    mismatches_df = statements.find_opening_balance_mismatches(lines_df)
    partition_sizes = [
        row["count"]
        for row in mismatches_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == operators and max(partition_sizes) <= 150
    # A planner-inserted shuffle would take its partition count from the session config, not the row count.
    assert "ENSURE_REQUIREMENTS" not in get_physical_plan(mismatches_df)


def test_account_lines_are_deduplicated_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(statements, "LINES_PER_TASK", 100, raising=False)
    q1_rows = [("A", "2025-01-01", "0", str(amount)) for amount in range(1, 501)]
    duplicates = [
        (" A", "2025-01-01", "0,00", f"{amount},00") for amount in range(1, 501)
    ]
    q2_rows = [("A", "2025-04-01", str(amount), "7") for amount in range(1, 501)]
    other_rows = [
        ("A", "2025-04-02", "1", "7"),
        ("A", "2025-07-01", "3.507", "9"),
        ("A", "2026-04-01", "5", "5"),
    ]
    mismatches_df = statements.find_opening_balance_mismatches(
        create_balance_lines_df(spark, q1_rows + q2_rows + duplicates + other_rows)
    )
    assert [tuple(row) for row in mismatches_df.collect()] == [
        ("A", "411", date(2025, 4, 1), 125_251, 125_250, 1)
    ]


def test_non_skewed_accounts_are_shuffled_and_sorted_once(spark):
    lines_df = create_balance_lines_df(
        spark, [(str(i), "2025-01-01", "1", "2") for i in range(4000)]
    )
    mismatches_df = statements.find_opening_balance_mismatches(lines_df)
    assert len(mismatches_df.collect()) == 4000
    final_plan = get_physical_plan(mismatches_df).partition("Initial Plan")[0]
    assert final_plan.count("Exchange") == 1 and final_plan.count("Sort [") == 1


def test_skewed_account_in_mixed_input_is_split_across_partitions(spark):
    skewed_rows = [
        ("A", "2025-01-01", str(amount % 500), "0") for amount in range(1000)
    ]
    other_rows = [(str(i), "2025-01-01", "0" if i else "3", "2") for i in range(4000)]
    mismatches_df = statements.find_opening_balance_mismatches(
        create_balance_lines_df(spark, skewed_rows + other_rows)
    )
    assert any(
        "part#" in node
        for node in get_physical_plan(mismatches_df).splitlines()
        if "Exchange" in node
    )
    assert sorted((row.reg_ans, row.difference) for row in mismatches_df.collect()) == [
        ("0", 3),
        ("A", 124_750),
    ]


def test_opening_balance_mismatches_with_null_duplicate_and_edge_case_rows(
    spark, either_crowding
):
    duplicates = [
        ("A", "2025-01-01", "0", "5"),
        ("A ", "2025-01-01", "0,00", "5,00"),
        ("A", "2025-03-31", "0", "5"),
    ]
    q2_rows = [
        ("A", "2025-04-01", "4", "1"),
        ("A", "2025-04-01", "4", "2"),
        ("A", "2025-04-01", "4", "1"),
    ]
    rows_after_gap = [("A", "2025-10-01", "9", "7"), ("A", "2026-01-01", "7", "0")]
    invalid_rows = [
        (None, "2025-01-01", "1", "1"),
        ("A", None, "1", "1"),
        ("A", "2025-04-01", "1", "x"),
    ]
    lines_df = create_balance_lines_df(
        spark,
        [
            *duplicates,
            *q2_rows,
            *rows_after_gap,
            *invalid_rows,
            (" ", "2025-01-01", "-1", "0"),
        ],
    )
    assert sorted(
        map(tuple, statements.find_opening_balance_mismatches(lines_df).collect())
    ) == [
        ("", "411", date(2025, 1, 1), -1, 0, -1),
        ("A", "411", date(2025, 4, 1), 8, 10, -2),
        ("A", "411", date(2026, 1, 1), 7, 0, 7),
    ]
    assert statements.find_opening_balance_mismatches(lines_df.limit(0)).isEmpty()
