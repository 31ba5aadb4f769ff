"""Training conversations from trees of replies.

Every leaf of a reply tree ends one branch.  Branches are ranked by the mean
score of their messages, and each chosen branch is written as one conversation.
Paths are found by joining the table of links with itself: each turn doubles the
number of steps that a link spans, so a branch of a thousand replies takes ten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerhop.llm.shared import settled

OPEN, MIDDLE, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that chat formats give a meaning, with any number of backslashes after the first letter.
CONTROL = r"([<\[])(\\*)(\|im_(?:start|sep|end)\|>|/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    """Put one more backslash into every control string, so that none is left."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, CONTROL.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def branches(messages: DataFrame, best: int) -> DataFrame:
    """The ``best`` branches of each tree in ``messages`` (id, parent, score; ids distinct).

    Returns ``root``, ``rank``, ``branch_score``, ``leaf``, ``id`` and ``step`` (0 at
    the leaf), one row for each message of each branch.
    """
    ids = messages.select(F.col("id").alias("up"))
    links = settled(messages.select("id", F.col("parent").alias("up"), "score").join(ids, "up", "left_semi")
                    .unionByName(messages.join(ids, F.col("parent") == F.col("up"), "left_anti").select("id", F.lit(None).alias("up"), "score"))
                    .select("id", "up", F.col("id").alias("root"), F.lit(1).alias("steps"), F.col("score").alias("total")))
    jumps, open_ = [], None
    while True:
        climbing = links.where("up is not null")
        number = climbing.count()
        if not number or number == open_:  # what never ends is a loop without a root
            break
        open_ = number
        jumps.append(climbing.select("id", "up"))
        above = links.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("root").alias("top"),
                             F.col("steps").alias("more"), F.col("total").alias("sum"))
        links = settled(climbing.join(above, "up").select(
            "id", F.col("next").alias("up"), F.col("top").alias("root"), F.col("steps") + F.col("more"), F.col("total") + F.col("sum"))
            .union(links.where("up is null")).toDF("id", "up", "root", "steps", "total"))
    leaves = links.where("up is null").join(messages.select(F.col("parent").alias("id")), "id", "left_anti")
    place = Window.partitionBy("root").orderBy(F.desc("branch_score"), "leaf")
    chosen = (leaves.select("root", F.col("id").alias("leaf"), (F.col("total") / F.col("steps")).alias("branch_score"))
              .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= best))
    paths = chosen.select("root", "rank", "branch_score", "leaf", F.col("leaf").alias("id"), F.lit(0).alias("step"))
    for turn, jump in enumerate(jumps):
        further = paths.join(jump, "id").select("root", "rank", "branch_score", "leaf", F.col("up").alias("id"), F.col("step") + (1 << turn))
        paths = settled(paths.union(further))
    return paths


def conversations(messages: DataFrame, best: int = 1, learn_from: str = "assistant") -> DataFrame:
    """Each tree's ``best`` branches as formatted conversations.

    ``messages`` has ``id``, ``parent``, ``score``, ``role`` and ``text``; other columns
    are ignored.  Returns ``root``, ``leaf``, ``rank``, ``branch_score``, ``formatted``
    and ``loss``: the (begin, end) spans of ``formatted``, in code points, that hold
    the texts of the role to learn from.

    A message without a parent, or whose parent is missing, is a root.  NULL roles
    and texts are empty and NULL scores 0.  Of rows that repeat an id one stays, the
    smallest.  Rows without an id take no part, nor do messages whose parents form
    a loop, since they have no root.  Branches of equal score rank by their leaf.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    one = (messages.where("id is not null").groupBy("id").agg(F.min(F.struct(
        "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"), text("role").alias("role"), text("text").alias("text"))).alias("m")))
    one = settled(one.select("id", "m.*"))
    turns = branches(one.select("id", "parent", "score"), best).join(one.select("id", "role", "text"), "id").withColumns({
        "head": F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(MIDDLE)), "body": escape(F.col("text"))})
    before = Window.partitionBy("leaf").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(CLOSE)
    begin = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head")
    placed = turns.select("root", "leaf", "rank", "branch_score", F.struct(
        (-F.col("step")).alias("place"), begin.alias("begin"), (begin + F.length("body")).alias("end"),
        (F.col("role") == learn_from).alias("learn"), F.concat("head", "body", F.lit(CLOSE)).alias("turn")).alias("turn"))
    return (placed.groupBy("root", "leaf", "rank", "branch_score").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("root", "leaf", "rank", "branch_score", F.array_join("turns.turn", "").alias("formatted"),
                    F.transform(F.filter("turns", lambda x: x["learn"]), lambda x: F.struct(x["begin"], x["end"])).alias("loss")))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn of a formatted conversation, as they were before formatting."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>", -1), lambda x: x != "")
    part = lambda x, number: unescape(F.element_at(F.split(F.substr(x, F.lit(len(OPEN) + 1)), r"<\|im_sep\|>", -1), number))
    return F.transform(turns, lambda x: F.struct(part(x, 1).alias("role"), part(x, 2).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda x: unescape(F.substr(formatted, x["begin"] + 1, x["end"] - x["begin"]))), "")
