"""Tests that the docs list every job and its actual output schema, to catch unintended schema changes."""

import re
from pathlib import Path

from claimbook.cli import build_parser
from claimbook.jobs import JOBS
from claimbook.layouts import INPUT_SCHEMAS
from tests.support import run_all_jobs, write_tables

REPO_ROOT = Path(__file__).parents[1]


def test_all_jobs_are_listed_in_cli_help_and_readme():
    usage = build_parser().format_help()
    readme = (REPO_ROOT / "README.md").read_text("utf-8")
    assert [
        name for name in JOBS if name not in usage or f"`{name}`" not in readme
    ] == []


def test_all_jobs_return_documented_schema_on_empty_input(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **dict.fromkeys(INPUT_SCHEMAS, []) | {"dim_operators": [("1", "1")]}
    )
    jobs_doc = (REPO_ROOT / "docs" / "jobs.md").read_text("utf-8")
    documented_schemas = dict(
        re.findall(
            r"^### (\w+)$.*?^\* Returns: `(.*?)`$", jobs_doc, re.MULTILINE | re.DOTALL
        )
    )
    results = run_all_jobs(spark, data_dir)
    assert {
        name: ", ".join(map(" ".join, df.dtypes)) for name, df in results.items()
    } == documented_schemas
