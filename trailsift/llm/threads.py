"""Reconstruct reply threads from quotes and format them as chats, in thread order and with the quotes stripped.

Each quoted passage is joined on its hash to the latest earlier message that contains it unquoted. This turns each
conversation into a reply tree, which is traversed depth first. Only built-in Spark functions are used, and no step
holds a whole conversation, or all replies to one message, in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsift.llm.quotes import passage_hashes, strip_quotes
from trailsift.scaling import (
    lookup,
    materialize,
    materialize_alone,
    rank_within,
    release,
    spread,
)

MESSAGE_COLUMNS = ("conv_id", "turn", "role", "text")
MESSAGE_TEMPLATE = "<|%s|>\n%s\n"
PART_MESSAGES = 256

# Messages per block when searching for quote sources. Does not affect the result.
BLOCK_MESSAGES = 4096

# A message is keyed by its conversation and its position in turn order.
_POSITION_KEY = ["conversation", "place"]


def _with_message_id(messages: DataFrame) -> DataFrame:
    natural_key = F.to_json(
        F.struct("conv_id", "turn", "role", F.xxhash64("text").alias("text"))
    )
    return messages.select(
        *MESSAGE_COLUMNS, F.unhex(F.md5(natural_key)).alias("message")
    )


def _assign_positions(messages: DataFrame) -> DataFrame:
    conversation = F.to_json(F.array("conv_id")).alias("conversation")
    distinct_messages = materialize(
        messages.select(conversation, "turn", "message").distinct()
    )
    ranked = rank_within(
        distinct_messages, ["conversation"], [F.asc_nulls_last("turn"), "message"]
    )
    last_position = (F.col("n_before") + F.col("n_after")).alias("last_place")
    return materialize(
        ranked.select(
            "conversation",
            F.col("n_before").alias("place"),
            last_position,
            "turn",
            "message",
        )
    )


def _find_quote_sources(passages: DataFrame) -> DataFrame:
    """Match each quoted passage to the nearest earlier ``source`` that contains it unquoted, dropping unmatched ones.

    The search is partitioned into blocks of positions. In longer conversations, the last preceding source is carried
    forward into each block.
    """
    passages = passages.withColumn("block", F.floor(F.col("place") / BLOCK_MESSAGES))
    passage_key = ["passage", "conversation"]
    unquoted_position = F.when(F.col("level") == 0, F.col("place"))

    def max_preceding(position: Column, order_by: str, *partition_by: str) -> Column:
        window = (
            Window.partitionBy(*passage_key, *partition_by)
            .orderBy(order_by)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return F.max(position).over(window)

    blocks = passages.filter(F.col("last_place") >= BLOCK_MESSAGES).groupBy(
        *passage_key, "block"
    )
    carryover = blocks.agg(F.max(unquoted_position).alias("place")).withColumn(
        "place", max_preceding(F.col("place"), "block")
    )
    combined = passages.unionByName(
        carryover.dropna().withColumn("level", F.lit(0)), allowMissingColumns=True
    )
    with_source = combined.withColumn(
        "source", max_preceding(unquoted_position, "place", "block")
    )
    return with_source.filter(F.col("level") > 0).dropna(subset="source")


def _infer_parents_from_quotes(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Infer each message's ``parent`` from quotes where possible, flagging those inferred from a ``nested`` quote."""
    levels = lookup(
        passage_hashes(spread(messages), "message"), positions, "message", like=messages
    )
    columns = (*_POSITION_KEY, "last_place", "level")
    matches = _find_quote_sources(
        materialize(levels.select(*columns, "passages")).select(
            *columns, F.inline("passages")
        )
    )
    scores = matches.groupBy(*_POSITION_KEY, "level", "source").agg(
        F.sum("n_chars").alias("n_chars")
    )
    sources = scores.groupBy(*_POSITION_KEY, "level").agg(
        F.max(F.struct("n_chars", "source"))["source"].alias("parent")
    )

    # A message replies to the source of its outermost quote, and each source replies to the one quoted directly inside it.
    by_level = Window.partitionBy(*_POSITION_KEY).orderBy("level")
    outer_source = F.lag("parent").over(by_level)
    outer_level = F.lag("level").over(by_level)
    child = F.when(outer_source.isNull(), F.col("place")).when(
        outer_level == F.col("level") - 1, outer_source
    )
    candidates = sources.select(
        "conversation",
        child.alias("place"),
        "parent",
        outer_source.isNull().alias("own"),
    )
    candidates = candidates.filter(F.col("parent") < F.col("place")).groupBy(
        *_POSITION_KEY
    )
    best_parents = candidates.agg(F.max(F.struct("own", "parent")).alias("best"))
    return best_parents.select(
        *_POSITION_KEY, "best.parent", (~F.col("best.own")).alias("nested")
    )


def _build_reply_tree(messages: DataFrame) -> DataFrame:
    positions = _assign_positions(messages)
    previous = F.when(F.col("place") > 0, F.col("place") - 1)
    linked_by = (
        F.when(F.col("nested"), "nested quote")
        .when(~F.col("nested"), "quote")
        .when(previous >= 0, "order")
    )
    tree = positions.join(
        _infer_parents_from_quotes(messages, positions), _POSITION_KEY, "left"
    ).withColumn("linked_by", linked_by)
    return materialize(
        tree.withColumn("parent", F.coalesce("parent", previous)).drop("nested")
    )


def _tour_node(position: Column | str, n_replies_visited: Column) -> Column:
    return F.array(position, n_replies_visited.cast("bigint"))


def _build_euler_tour(replies: DataFrame) -> DataFrame:
    """Build each tree's Euler tour. ``stop`` is a (message, replies visited) node, and ``after`` is its predecessor."""
    replies = rank_within(replies, ["conversation", "parent"], ["place"])
    reply_counts = replies.groupBy("conversation", F.col("parent").alias("place")).agg(
        F.count("*").alias("n_replies")
    )
    replies = replies.join(reply_counts, _POSITION_KEY, "left").fillna({"n_replies": 0})

    def make_step(
        node: Column, predecessor: Column, position_delta: int, depth_delta: int
    ) -> Column:
        deltas = F.lit(position_delta).cast("bigint").alias("position"), F.lit(
            depth_delta
        ).cast("bigint").alias("depth")
        return F.struct(node.alias("stop"), predecessor.alias("after"), *deltas)

    down = make_step(
        _tour_node("place", F.lit(0)), _tour_node("parent", F.col("n_before")), 1, 1
    )
    up = make_step(
        _tour_node("parent", F.col("n_before") + 1),
        _tour_node("place", F.col("n_replies")),
        0,
        -1,
    )
    n_passes = F.length(F.bin(2 * F.col("last_place") - 1)).alias("n_passes")
    return replies.select("conversation", F.inline(F.array(down, up)), n_passes)


def _jump_pointers(steps: DataFrame) -> DataFrame:
    """Run one pointer-jumping pass: merge each step with its predecessor, unless it already points to the start."""
    at_start = F.col("after") == _tour_node(F.lit(0), F.lit(0))
    predecessors = steps.drop("n_passes").toDF(
        "conversation", "after", "further", "more_position", "more_depth"
    )
    joined = steps.filter(~at_start).join(predecessors, ["conversation", "after"])
    sums = (F.col(name) + F.col(f"more_{name}") for name in ("position", "depth"))
    return steps.filter(at_start).union(
        joined.select("conversation", "stop", "further", *sums, "n_passes")
    )


def _order_depth_first(replies: DataFrame) -> DataFrame:
    """Compute each reply's ``position`` and ``depth`` as prefix sums over the Euler tour, using pointer jumping.

    Each conversation leaves the loop after its own ``n_passes``, so one long thread adds no passes for the others.
    """
    steps, finished = materialize(_build_euler_tour(replies)), []
    pass_counts = {
        n_passes for (n_passes,) in steps.select("n_passes").distinct().collect()
    }
    for pass_index in range(max(pass_counts, default=0)):
        previous_steps, steps = steps, materialize(
            _jump_pointers(steps.filter(F.col("n_passes") > pass_index))
        )
        if pass_index in pass_counts:
            finished.append(previous_steps.filter(F.col("n_passes") == pass_index))
        else:
            release(previous_steps)
    first_visits = reduce(DataFrame.union, finished, steps).filter(
        F.col("stop")[1] == 0
    )
    return first_visits.select(
        "conversation", F.col("stop")[0].alias("place"), "position", "depth"
    )


def _thread_messages(messages: DataFrame) -> DataFrame:
    tree = _build_reply_tree(messages)
    # If every message replies to the previous one, turn order already equals depth-first order.
    branching = (
        tree.filter(F.col("parent") < F.col("place") - 1)
        .select("conversation")
        .distinct()
    )
    replies = tree.filter(F.col("place") > 0).select(
        *_POSITION_KEY, "last_place", "parent"
    )
    replies = lookup(replies, branching, "conversation", "left_semi")
    parents = tree.select(
        "conversation", F.col("place").alias("parent"), F.col("turn").alias("reply_to")
    )
    threaded = lookup(tree, parents, ["conversation", "parent"], "left").join(
        _order_depth_first(replies), _POSITION_KEY, "left"
    )
    traversal_columns = (
        F.coalesce(name, "place").alias(name) for name in ("position", "depth")
    )
    return threaded.select("message", *traversal_columns, "reply_to", "linked_by")


def link_replies(messages: DataFrame) -> DataFrame:
    """Strip the quotes from each message ``(conv_id, turn, role, text)`` and add its position in the reply tree.

    ``reply_to`` is the turn of the parent message, and ``linked_by`` records how the parent was inferred:

    - ``quote``: the earlier message that wrote most of the outermost matched quote, with ties going to the later one.
      A passage written by several messages is attributed to the nearest;
    - ``nested quote``: a later message quotes both, one nested inside the other;
    - ``order``: no quote identifies a parent, so it defaults to the previous message.

    Both are null for a conversation's first message. ``position`` is the zero-based depth-first preorder index, with
    siblings in turn order, and ``depth`` is the distance from the root.

    Duplicate rows count as one message. Messages that share a turn are ordered by a hash, and null turns sort last.
    Messages with a null ``conv_id`` form one conversation. Null roles and null or empty texts are preserved, texts
    are not truncated, other columns are ignored, and empty input returns no rows.
    """
    messages = _with_message_id(messages)
    threaded = materialize_alone(
        messages.sparkSession, lambda: _thread_messages(messages)
    )
    stripped = (
        spread(messages)
        .withColumn("text", strip_quotes(F.col("text")))
        .dropDuplicates(["message"])
    )
    return stripped.join(threaded, "message").drop("message")


def format_conversations(
    linked_messages: DataFrame,
    template: str = MESSAGE_TEMPLATE,
    part_messages: int = PART_MESSAGES,
) -> DataFrame:
    """Format ``link_replies`` output as training text: ``conv_id``, ``part``, ``turns``, ``replies_to`` and ``text``.

    ``template`` is filled with each message's role and text. Conversations are split into parts of at most
    ``part_messages`` messages to bound the row size. A null role becomes ``unknown`` and a null text becomes empty.
    """
    rendered = F.format_string(
        template, F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    )
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("position", "turn", "reply_to", rendered.alias("text")))
    )
    parts = linked_messages.groupBy(
        "conv_id", F.floor(F.col("position") / part_messages).alias("part")
    )
    return parts.agg(sorted_messages.alias("messages")).select(
        "conv_id",
        "part",
        F.col("messages.turn").alias("turns"),
        F.col("messages.reply_to").alias("replies_to"),
        F.array_join("messages.text", "").alias("text"),
    )
