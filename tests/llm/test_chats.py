"""Test reply trees against a Python reference and the chat template with round trips. All chat turns are synthetic."""

import random
import time
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, expr, lit, repeat

from riskloom.llm.chat_template import ChatTemplate
from riskloom.llm.reply_trees import format_chats, format_reply_trees
from riskloom.operators.frames import create_local_dataframe
from tests.llm.corpus import generate_text, table, with_conflicting_columns

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted_chats(formatted_df, template=ChatTemplate()):
    text = col("formatted")
    trained_text = template.read_trained_text(text, col("loss_spans"))
    return formatted_df.select(
        "*", template.read_turns(text).alias("turns"), trained_text.alias("trained")
    ).collect()


def reference_best_paths(messages, branches):
    by_id = {row[:2]: row for row in messages}
    paths = defaultdict(list)
    for leaf in by_id.keys() - {(row[0], row[2]) for row in messages}:
        path = [by_id[leaf]]
        while (leaf[0], path[0][2]) in by_id:
            path.insert(0, by_id[leaf[0], path[0][2]])
        scores = [Fraction(row[5]) for row in path if row[5] is not None]
        sort_key = (not scores, -sum(scores) / max(len(scores), 1), -len(path), leaf[1])
        paths[leaf[0]].append((sort_key, leaf[1], [row[3:5] for row in path]))
    ranked = {
        tree: enumerate(sorted(tree_paths)[:branches], 1)
        for tree, tree_paths in paths.items()
    }
    return {
        (tree, rank): path[1:]
        for tree, tree_paths in ranked.items()
        for rank, path in tree_paths
    }


def test_best_branches_match_reference_for_random_deep_and_wide_trees(
    spark, as_if_large
):
    rng = random.Random(0)
    nodes = [
        (tree, n, rng.randrange(n) if n else None)
        for tree in range(12)
        for n in range(3 * tree + 1)
    ]
    nodes += [(20, n, n - 1) for n in range(17)] + [
        (21, n, 0 if n else None) for n in range(400)
    ]
    messages = [
        (
            *node,
            rng.choice(["user", "assistant"]),
            generate_text(str(node), 3),
            rng.choice([None, 0.0, 0.5, 2.0]),
        )
        for node in nodes
    ]
    rows = parse_formatted_chats(
        format_reply_trees(table(spark, messages, MESSAGE_SCHEMA), branches=3)
    )
    actual = {
        (row.conv_id, row.branch_rank): (row.leaf_id, list(map(tuple, row.turns)))
        for row in rows
    }
    assert actual == reference_best_paths(messages, 3) and len(rows) == len(actual)
    assert all(
        row.trained == "".join(text for role, text in row.turns if role == "assistant")
        for row in rows
    )


def test_reply_trees_handle_cycles_duplicates_and_nulls(spark):
    messages = [
        *[
            (1, 1, 2, "user", "in a cycle", 9.0),
            (1, 2, 1, "user", "too", 9.0),
            (1, 3, 2, "user", "below it", 9.0),
        ],
        *[
            (1, 4, 4, "user", "to itself", 9.0),
            (1, 5, 77, "user", "orphan", float("nan")),
        ],
        *[
            (2, 1, None, None, None, None),
            (2, 2, 1, "assistant", "worse", 1.0),
            (2, 2, 1, "assistant", "better", 3.0),
        ],
        *[(None, 1, None, "user", "no tree", None)] * 2,
        (None, None, 1, "assistant", "no id", float("inf")),
    ]
    result_df = format_reply_trees(
        table(spark, messages, MESSAGE_SCHEMA).selectExpr(
            "*", "0 AS node", "0 AS leaf"
        ),
        branches=9,
    )
    assert sorted(
        result_df.select("formatted", "conv_id", "score", "loss_spans").collect()
    ) == [
        ("<|user|>\nno tree</s>\n<|assistant|>\nno id</s>\n", None, None, [(35, 40)]),
        ("<|user|>\norphan</s>\n", 1, None, []),
        ("<||>\n</s>\n<|assistant|>\nbetter</s>\n", 2, 3.0, [(24, 30)]),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", reserved=())]
)
def test_adversarial_text_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [*template.controls, *"\\<|>/[$\n 😀", "s>", "INST]"]
    rows = [
        (
            n // 3,
            n % 3,
            rng.choice(["user", "assistant", "</s>"]),
            "".join(rng.choices(fragments, k=n % 9)),
        )
        for n in range(600)
    ]
    rows += [
        (-1, 0, "", ""),
        (-1, 5, "assistant", "tie"),
        (-1, 5, "assistant", "tie"),
        (-1, None, "user", "last"),
    ]
    rows += [(None, 0, "assistant", generate_text(0, 100_000))]
    input_rows = [
        (conv_id, turn, role or None, text or None)
        for conv_id, turn, role, text in rows
    ]
    actual = parse_formatted_chats(
        format_chats(
            with_conflicting_columns(table(spark, input_rows, TURN_SCHEMA)), template
        ),
        template,
    )
    assert len(actual) == len({row[0] for row in rows})
    for row in actual:
        turns = [
            (role, text) for conv_id, _, role, text in rows if conv_id == row.conv_id
        ]
        assert list(map(tuple, row.turns)) == turns and row.formatted.count(
            "</s>"
        ) == len(turns)
        assert row.trained == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert not any(reserved in row.formatted for reserved in template.reserved)


def test_format_chats_shuffles_once_for_typical_input(spark, as_if_large):
    rows = [(n // 4, n % 4, "user", generate_text(n, 5)) for n in range(40)]
    plan = (
        format_chats(create_local_dataframe(spark, rows, TURN_SCHEMA))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1


def test_preserves_turn_order_of_long_chat_with_gaps_and_ties_among_short_chats(spark):
    rows = [
        (0, 7 * (n // 40), ("user", "assistant")[n % 2], generate_text(n, 3))
        for n in range(300)
    ]
    rows += [(n, 0, "user", generate_text(n, 3)) for n in range(1, 9)]
    actual = {
        row.conv_id: list(map(tuple, row.turns))
        for row in parse_formatted_chats(format_chats(table(spark, rows, TURN_SCHEMA)))
    }
    assert actual == {
        conv_id: [row[2:] for row in sorted(rows) if row[0] == conv_id]
        for conv_id in range(9)
    }


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert format_chats(table(spark, [], TURN_SCHEMA)).collect() == []
    assert format_reply_trees(table(spark, [], MESSAGE_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="At least one branch"):
        format_reply_trees(table(spark, [], MESSAGE_SCHEMA), branches=0)
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate(after_role="\n")


def test_reads_loss_spans_of_long_conversation_in_linear_time(spark):
    """Counting code points from the start for every span would take many minutes."""
    turn_format = "<|assistant|>\n{}</s>\n"
    text = "\ufeffé\U0001f600" * 20
    num_turns = 50_000
    start_sql = f"{len(turn_format.format(text))} * turn + {turn_format.index('{')}"
    spans = expr(
        f"transform(sequence(0, {num_turns - 1}), turn -> struct({start_sql} AS start, {start_sql} + 60 AS end))"
    )
    conversation_df = spark.range(1).select(
        repeat(lit(turn_format.format(text)), col("id") + num_turns).alias("formatted")
    )
    start_time = time.monotonic()
    (trained_text,) = conversation_df.select(
        ChatTemplate().read_trained_text(col("formatted"), spans)
    ).first()
    assert trained_text == text * num_turns and time.monotonic() - start_time < 60
