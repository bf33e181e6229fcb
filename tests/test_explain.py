"""Test the ranking of feature contributions in model explanations."""

import json
import re
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from riskloom.explain.payloads import with_top_contributions
from riskloom.modeling.forest import TREE_SCHEMA
from riskloom.modeling.model import Model
from riskloom.operators.frames import create_local_dataframe
from riskloom.plans.queries import report_new_applicants
from riskloom.reports.queries import load_explanation_cases
from tests.helpers import split


def make_model(spark, trees):
    return Model.from_trees(
        create_local_dataframe(spark, enumerate(trees), TREE_SCHEMA)
    )


def test_top_contributions_break_ties_by_name_and_keep_zeros_only_in_key_features(
    spark,
):
    contributions = [
        ("e", 0.1),
        ("b", -0.5),
        ("zero", 0.0),
        ("c", 0.5),
        ("a", 0.5),
        ("d", -0.2),
    ]
    df = create_local_dataframe(
        spark,
        [(contributions,), (None,)],
        "contributions array<struct<feature_name: string, contribution: double>>",
    )
    ranked_df = with_top_contributions(df, 3).selectExpr(
        "increasing.feature_name", "decreasing.feature_name", "key.feature_name"
    )
    assert ranked_df.collect() == [
        (list("ace"), list("bd"), [*"abcde", "zero"]),
        ([], [], []),
    ]


def get_top_features(contributions, sign, top_n):
    ranked = sorted(contributions, key=lambda name: (-sign * contributions[name], name))
    return [name for name in ranked if sign * contributions[name] > 0][:top_n]
