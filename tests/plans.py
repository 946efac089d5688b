"""Helpers for inspecting DataFrame query plans, including those of a job's intermediate writes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


def explain_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, followed by the details of each operator."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def operator_input_columns(step: str, *plans: str) -> list[set[str]]:
    """Return the input columns of each operator of the given type, such as ``Exchange``."""
    column_lists = re.findall(
        rf"\(\d+\) {step}\nInput \[\d+\]: \[(.*)\]", "\n".join(plans)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in column_lists]


@contextmanager
def recorded_writes() -> Iterator[dict[str, str]]:
    """Yield a dict that maps each Parquet path written within the context to its query plan."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans[path] = explain_plan(writer._df)
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans
