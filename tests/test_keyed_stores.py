"""Test that indexed lookups, which read only a subset of rows, match a full scan. All records are synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from riskloom.operators import lookup
from riskloom.operators.frames import create_local_dataframe
from riskloom.operators.lookup import Lookup
from riskloom.sources.keyed import KeyedTable
from tests.conftest import settings


def make_reports(spark, start, end):
    """Generate one report per ID, assigning every third to applicant 7 to create a skewed key."""
    applicant_id_expr = "if(id % 3 = 0, '7', string(id)) AS applicant_id"
    return spark.range(start, end, numPartitions=2).selectExpr(
        "id AS line_id", applicant_id_expr, "'plain' AS report_type"
    )


def applicants(spark, *ids):
    return create_local_dataframe(spark, zip(map(str, ids)), "applicant_id string")


@pytest.mark.parametrize("few_rows", [100, 2], ids=["listed keys", "joined keys"])
def test_fetch_handles_null_empty_and_special_character_keys(
    spark, outputs, monkeypatch, few_rows
):
    keys = [None, "", "o'clock", "${user.name}", "a\\", "é", "other"]
    df = create_local_dataframe(
        spark, list(enumerate(keys * 2)), "place int, key string"
    )
    table = KeyedTable.write(df, "key", outputs, shards=3)
    monkeypatch.setattr(lookup, "FEW_ROWS", few_rows)
    key_lookup = Lookup.of_few(
        create_local_dataframe(spark, zip([*keys[:-1], "absent"]), "key string"),
        ["key"],
    )
    assert sorted(row.place for row in table.fetch(key_lookup).collect()) == [
        *range(6),
        *range(7, 13),
    ]
    assert (
        KeyedTable.write(df.limit(0), "key", outputs.within("empty"))
        .fetch(key_lookup)
        .collect()
        == []
    )
    assert (
        table.fetch(Lookup.of_few(key_lookup.table.limit(0), ["key"])).collect() == []
    )
