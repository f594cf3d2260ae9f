"""Test spy for measuring how many rows a merge aggregates."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame


def spy_row_counts(
    monkeypatch: pytest.MonkeyPatch,
    sample_df: DataFrame,
    method_name: str,
    predicate: Callable[[DataFrame], bool],
) -> list[int]:
    """Patch a DataFrame method and return a list that records the input row count of calls matching `predicate`."""
    counts = []
    original_method = getattr(type(sample_df), method_name)

    def spy(df: DataFrame, *args):
        if predicate(df):
            counts.append(df.count())
        return original_method(df, *args)

    monkeypatch.setattr(type(sample_df), method_name, spy)
    return counts
