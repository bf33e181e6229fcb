"""Build training conversations from reply trees using only built-in Spark functions.

Messages have ``conv_id`` (their tree), ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Pointer-jumping
self-joins enumerate every root-to-leaf path in a logarithmic number of iterations, and each tree's branches are ranked,
all without the texts. Texts are then shuffled once, by tree, and joined to the selected paths. To handle skew, the
largest trees are shuffled by message and then by path instead, so one tree may hold a third of all messages.

A message with a null or unknown parent is a root. Messages in or below a reply cycle never reach a root and are
excluded. Null is a valid tree or message id. Rows that share both ids are deduplicated by keeping the highest score,
then the greatest parent, role and text. Null roles and texts become empty, and null or non-finite scores are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    concat,
    count,
    desc,
    desc_nulls_last,
    inline,
    lag,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
)

from riskloom.llm.chat_template import ChatTemplate
from riskloom.llm.columns import text_or_empty
from riskloom.llm.joins import detect_skewed_keys, join_skewed
from riskloom.operators.frames import union_all
from riskloom.sources.scratch import Workspace, store

_MESSAGE_KEY = ("conv_id", "message_id")


def format_reply_trees(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), branches: int = 1
) -> DataFrame:
    """Format the top ``branches`` paths of each tree, one conversation per path.

    A path's ``score`` is the mean score of its messages. Ties go to the longer path, then to the smaller ``leaf_id``.
    The result also has ``conv_id``, ``branch_rank``, ``formatted`` and ``loss_spans``, the (start, end) code point
    offsets of each text from the trained role.
    """
    if branches < 1:
        raise ValueError(f"At least one branch must be chosen, not {branches}")
    link = struct(
        # Decimal sums are order-independent, so equally scored paths tie deterministically.
        col("score").cast("double").try_cast("decimal(24,9)").alias("score"),
        col("parent_id")
        .cast(messages.schema["message_id"].dataType)
        .alias("parent_id"),
    )
    versions = messages.select(*_MESSAGE_KEY, link.alias("link"), _turn_struct())
    links = (
        versions.groupBy(*_MESSAGE_KEY)
        .agg(F.max("link").alias("link"))
        .select(*_MESSAGE_KEY, "link.*")
    )
    best_version = array(F.max(struct("link", "turn"))["turn"])
    return _render_paths(
        _select_path_steps(links, branches), versions, best_version, template
    )


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format flat conversations (``conv_id``, ``turn``, ``role``, ``text``) as single-branch reply trees.

    Returns the same columns as :func:`format_reply_trees`. No rows are dropped: null turns sort last, and rows with
    the same turn are ordered by role and text.
    """
    messages = turns.select("conv_id", col("turn").alias("message_id"), _turn_struct())
    previous_id = lag("message_id").over(
        Window.partitionBy("conv_id").orderBy(asc_nulls_last("message_id"))
    )
    links = (
        messages.select(*_MESSAGE_KEY)
        .distinct()
        .withColumns({"parent_id": previous_id, "score": lit(None).cast("double")})
    )
    return _render_paths(
        _select_path_steps(links, branches=1), messages, collect_list("turn"), template
    )


def _turn_struct() -> Column:
    return struct(
        text_or_empty("role").alias("role"), text_or_empty("text").alias("text")
    ).alias("turn")


def _select_path_steps(links: DataFrame, branches: int) -> DataFrame:
    """Return one row per message on each selected path. ``step`` identifies the path and the height above its leaf."""
    with Workspace(links.sparkSession, "reply-paths") as workspace:
        nodes = workspace.store(links.withColumn("node", monotonically_increasing_id()))
        steps = workspace.store(
            join_skewed(
                _expand_ancestor_paths(nodes, workspace),
                nodes.drop("parent_id"),
                "node",
                "leaf",
            )
        )
        selected_steps = steps.select("leaf", "message_id", "height").join(
            _select_top_branches(steps, branches), "leaf"
        )
        step = struct("leaf_id", "branch_rank", "score", "height")
        return store(
            selected_steps.select(*_MESSAGE_KEY, step.alias("step")), "chosen-paths"
        )


def _expand_ancestor_paths(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return every ``node`` on the path from each ``leaf`` to its root, with its ``height`` above the leaf.

    Uses pointer jumping: ``jumps`` maps each node to its ancestor at the current stride. Each iteration advances both
    the known paths and the jumps by that stride in a single join, doubling their length.
    """

    def build_join_key(id_col: str):
        return struct("conv_id", col(id_col).alias("message_id")).alias("address")

    replies = nodes.filter("parent_id IS NOT NULL").select(
        build_join_key("parent_id"), col("node").alias("origin")
    )
    parent_edges = join_skewed(
        replies, nodes.select(build_join_key("message_id"), "node"), "address", "origin"
    )
    jumps = workspace.store(
        parent_edges.selectExpr("origin", "node", "cast(NULL AS long) AS height")
    )
    leaves = nodes.join(jumps.select("node").distinct(), "node", "left_anti")
    steps = workspace.store(leaves.selectExpr("node AS origin", "node", "0L AS height"))
    stride = 1
    active_count = jumps.count()
    previous_count = None
    # Each iteration resolves at least one acyclic node to its root. If the count stops falling, only cycles remain.
    while active_count not in (0, previous_count):
        ancestors = jumps.selectExpr("origin AS node", "node AS ancestor")
        joined_df = join_skewed(steps.union(jumps), ancestors, "node", "origin")
        advanced_df = workspace.store(
            joined_df.selectExpr(
                "origin", "ancestor AS node", f"height + {stride} AS height"
            )
        )
        steps = steps.union(advanced_df.filter("height IS NOT NULL"))
        jumps = advanced_df.filter("height IS NULL")
        stride, active_count, previous_count = 2 * stride, jumps.count(), active_count
    rooted_steps = steps.join(jumps, "origin", "left_anti") if active_count else steps
    return rooted_steps.withColumnRenamed("origin", "leaf")


def _select_top_branches(steps: DataFrame, branches: int) -> DataFrame:
    paths = steps.groupBy("conv_id", "leaf").agg(
        min_by("message_id", "height").alias("leaf_id"),
        avg("score").alias("score"),
        count("*").alias("length"),
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc_nulls_last("score"), desc("length"), "leaf_id"
    )
    # Spark applies this rank limit in each task before the shuffle, so a large tree shuffles only its top paths.
    top_paths = paths.withColumn("branch_rank", row_number().over(rank_window)).filter(
        col("branch_rank") <= branches
    )
    return top_paths.select(
        "leaf", "conv_id", "leaf_id", "branch_rank", col("score").cast("double")
    )


def _render_paths(
    steps: DataFrame, messages: DataFrame, turns_agg: Column, template: ChatTemplate
) -> DataFrame:
    """Join steps to their texts and format each path. ``turns_agg`` aggregates a message's rows into an array of turns."""
    # Union plus groupBy acts as a null-safe join and needs no further shuffle once partitioned by tree.
    combined_df = messages.unionByName(steps, allowMissingColumns=True)
    is_skewed = detect_skewed_keys(messages, "conv_id")
    if is_skewed is None:
        subsets = [combined_df.repartition("conv_id")]
    else:
        subsets = [
            combined_df.filter(~is_skewed).repartition("conv_id"),
            combined_df.filter(is_skewed),
        ]

    def join_turns_to_steps(df: DataFrame) -> DataFrame:
        grouped_df = df.groupBy(*_MESSAGE_KEY).agg(
            turns_agg.alias("turns"), collect_list("step").alias("steps")
        )
        return (
            grouped_df.select("conv_id", "turns", inline("steps"))
            .select("*", inline("turns"))
            .drop("turns")
        )

    return union_all(
        _format_turns(join_turns_to_steps(subset), template) for subset in subsets
    )


def _format_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    path_window = Window.partitionBy("conv_id", "branch_rank").orderBy(
        desc("height"), "role", "text"
    )
    escaped_turns = turns.withColumn("escaped", template.escape(col("text")))
    rendered_turn = concat(
        template.header(col("role")), "escaped", lit(template.closing)
    )
    turn_end = F.sum(length(rendered_turn)).over(
        path_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    turns_with_offsets = escaped_turns.withColumn(
        "end", (turn_end - len(template.closing)).cast("int")
    )
    sorted_turns = sort_array(
        collect_list(struct("end", rendered_turn.alias("written")))
    )
    span = struct((col("end") - length("escaped")).alias("start"), "end")
    return turns_with_offsets.groupBy("conv_id", "leaf_id", "branch_rank", "score").agg(
        array_join(sorted_turns["written"], "").alias("formatted"),
        sort_array(
            collect_list(when(col("role") == template.trained_role, span))
        ).alias("loss_spans"),
    )
