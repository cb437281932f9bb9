"""Tests for tree model explanations, using a matrix small enough to enumerate every feature coalition."""

import cProfile
import math
import subprocess
import sys
from collections.abc import Collection
from dataclasses import replace
from itertools import combinations, permutations
from pathlib import Path
from statistics import fmean

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from airshed.columns import KEY_COLUMNS, ANALYSIS_INPUTS
from airshed.features.matrices import build_analysis_matrix
from airshed.plans import common_sql
from airshed.sources.landing import read_store
from tests.support import assert_same_rows, ts_at, from_pandas, run_sql, to_pandas

INPUTS = ["strong", "weak", "partner", "constant"]
TREES = 8


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.uniform(0, 1, (300, 3)), columns=INPUTS[:3]).assign(
        constant=1.0, city="A"
    )
    pdf["ts"] = pd.date_range(ts_at(0), periods=len(pdf), freq="h", unit="us")
    pdf["real_aqi"] = (
        100 * pdf["strong"] + 20 * pdf["weak"] + 40 * pdf["strong"] * pdf["partner"]
    )
    return pdf.assign(split=np.where(pdf.index % 5, "train", "test"))


def _expected_output(
    tree: pd.DataFrame, row: pd.Series, coalition: Collection[str]
) -> float:
    """Return a tree's expected output given ``coalition``. Splits on other features use a cover-weighted average."""
    nodes = {node.node: node for node in tree.itertuples()}

    def evaluate_subtree(node) -> float:
        if node.left < 0:
            return node.value
        left = nodes[node.left]
        right = nodes[node.right]
        feature = INPUTS[node.place]
        if feature in coalition:
            return evaluate_subtree(left if row[feature] <= node.threshold else right)
        return (
            evaluate_subtree(left) * left.cover + evaluate_subtree(right) * right.cover
        ) / node.cover

    return evaluate_subtree(nodes[0])


def _brute_force_shapley(
    nodes: pd.DataFrame, row: pd.Series
) -> tuple[float, dict[str, float]]:
    """Return the base value and each feature's mean marginal contribution over all feature permutations."""
    coalitions = [
        frozenset(features)
        for size in range(len(INPUTS) + 1)
        for features in combinations(INPUTS, size)
    ]
    trees = [tree for _, tree in nodes.groupby("tree")]
    values = {
        coalition: sum(_expected_output(tree, row, coalition) for tree in trees)
        for coalition in coalitions
    }

    def get_contribution(name: str, order: tuple) -> float:
        predecessors = frozenset(order[: order.index(name)])
        return values[predecessors | {name}] - values[predecessors]

    return values[frozenset()], {
        name: fmean(get_contribution(name, order) for order in permutations(INPUTS))
        for name in INPUTS
    }


def test_analysis_matrix_fills_nulls_from_labelled_rows_only(
    spark, odd_data, either_layout
):
    rolling_avg_sql = common_sql.rolling_aggregate("avg", "real_aqi", 23, 0)
    extra_columns = f"{rolling_avg_sql} AS aqi_24h_avg, aqi_lag_1 AS aqi_lag_1h, aqi_lag_24 AS aqi_lag_24h"
    labelled_sql = f"(FROM (SELECT *, {extra_columns} FROM {common_sql.FEATURES}) WHERE real_aqi IS NOT NULL)"
    columns = common_sql.comma_separated((*KEY_COLUMNS, "real_aqi", *ANALYSIS_INPUTS))
    expected = run_sql(
        odd_data,
        f"SELECT {columns} FROM {common_sql.fill_nulls(labelled_sql, ANALYSIS_INPUTS)}",
    )
    assert_same_rows(
        build_analysis_matrix(read_store(spark, odd_data)).drop("split"), expected
    )
