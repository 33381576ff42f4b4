"""Helpers for writing small test datasets and comparing results."""

import os
from collections import Counter
from contextlib import contextmanager
from functools import cache
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from quizmill.schemas import DATASETS
from quizmill.sources.tables import Table


def arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(DATASETS[name]))


def create_dataset_df(spark, name, rows):
    """Create a DataFrame from dicts using the dataset's schema. Omitted columns are null."""
    return spark.createDataFrame(arrow_table(name, rows), DATASETS[name])


def write_tables(folder, **tables):
    """Write each dataset to ``folder`` as Parquet. Omitted datasets are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in DATASETS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def write_file_tree(root, files):
    """Write files under ``root`` from a mapping of relative paths to bytes."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def write_text_tree(root, files):
    """Write rows as text files and set their modification times. Null text becomes invalid UTF-8."""
    for file in files:
        write_file_tree(
            root, {file.path: b"\xff" if file.text is None else file.text.encode()}
        )
        os.utime(root / file.path, (file.modified_at.timestamp(),) * 2)
    return str(root)


@cache
def read_tables(folder):
    """Read every dataset in an input folder as a list of ``SimpleNamespace`` rows."""
    tables = {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in DATASETS
    }
    return SimpleNamespace(
        **{
            name: [SimpleNamespace(**row) for row in rows]
            for name, rows in tables.items()
        }
    )


def read_bank_table(spark, bank_dir, name):
    """Read the current snapshot of a question bank table."""
    return Table(spark, f"{bank_dir}/{name}").read()


def collect_exchanges(df, node_name="Exchange"):
    """Execute ``df`` and return (columns, row count) per matching plan node, by default shuffles."""

    def visit(node):
        if node.nodeName() == node_name:
            metric_name = (
                "shuffleRecordsWritten" if node_name == "Exchange" else "numOutputRows"
            )
            yield set(node.schema().fieldNames()), node.metrics().apply(
                metric_name
            ).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from visit(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            yield from visit(node.plan())
        for child_index in range(node.children().size()):
            yield from visit(node.children().apply(child_index))

    df.collect()
    return list(visit(df._jdf.queryExecution().executedPlan()))


def append_log_line(file, value):
    """Append a line to a log file so that tests can observe what Spark tasks did."""
    with open(file, "a") as log:
        print(value, file=log)


def count_log_lines(file):
    """Count the occurrences of each line in a log file."""
    return Counter(file.read_text().splitlines() if file.exists() else [])


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def crash_at_write(table, write=1, after=False):
    """Crash the enclosed job just before its nth write to ``table``, or just after if ``after``."""
    original_write = Table._write
    write_counter = count(1)

    def write_or_crash(self, *args):
        should_crash = (
            self.folder.path.endswith(f"/{table}") and next(write_counter) == write
        )
        result = original_write(self, *args) if after or not should_crash else None
        if should_crash:
            raise SimulatedCrash("stopped for the test")
        return result

    with patch.object(Table, "_write", write_or_crash), pytest.raises(
        Exception, match="stopped for the"
    ):
        yield


@cache
def _result_columns():
    lines = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    return dict(line.split(": ") for line in lines)


def assert_columns(result_df, job_name):
    """Assert that column names, order and types match the schema downstream consumers rely on."""
    assert ", ".join(map(" ".join, result_df.dtypes)) == _result_columns()[job_name]


def collect_tuples(table):
    """Collect a DataFrame or Arrow table as a list of tuples, with timestamps in UTC."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats approximately."""

    def sort_key(row):
        return [(value is not None, 0 if value is None else value) for value in row]

    actual_rows = sorted(collect_tuples(actual), key=sort_key)
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        approx_values = (
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == expected_row or actual_row == tuple(approx_values)
    assert len(actual_rows) == len(expected_rows)
