"""Conversations as prefix trees of formatted turns.

Conversations that begin with the same turns share them: every distinct sequence of turns is one
node, and its last turn is written once.  Nodes are laid out depth first, so that a tree reads from
its first turn down each branch.  A node carries the position its text would have in its own
conversation and the stretches of the layout that it may attend to, its ancestors' and its own.

A turn is written as ``### role: text</turn>`` and a line feed.  Backslashes, number signs and
opening brackets inside are escaped, so no text can look like a mark and every turn can be read back.
All places are counted in characters of the layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propspark.session import stored

TURN = r"(?s)^### ((?:[^\\:]|\\.)*): (.*)</turn>\n$"


def escape(text: Column, marks: str = r"[\\#<]") -> Column:
    return F.regexp_replace(text, f"({marks})", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _header(role: Column) -> Column:
    return F.concat(F.lit("### "), escape(role, r"[\\#<:]"), F.lit(": "))


def conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, path): the nodes of each conversation, from turns (conv_id, turn, role, text).

    Turns are ordered by turn, then role and text, nulls first; repeated rows are turns of their
    own, a null role or text is empty, and rows without a conv_id form one conversation.  A node
    has an id, made from all turns up to it, and its role and text.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    own = turns.select("conv_id", F.struct("turn", text("role"), text("text")).alias("t"))
    own = own.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    def add(path: Column, t: Column) -> Column:
        before = F.coalesce(F.element_at(F.concat(F.array(F.lit(None).cast(NODE)), path), -1)["id"], F.lit(""))
        name = F.md5(F.concat_ws("\n", before, F.md5(t["role"].cast("binary")), F.md5(t["text"].cast("binary"))).cast("binary"))
        return F.concat(path, F.array(F.struct(name.alias("id"), t["role"].alias("role"), t["text"].alias("text"))))

    return own.select("conv_id", F.aggregate("turns", F.array().cast(f"array<{NODE}>"), add).alias("path"))


NODE = "struct<id: string, role: string, text: string>"


def layout(talks: DataFrame) -> DataFrame:
    """The trees of `conversations`, one row per node, depth first.

    Columns: node, parent, tree (the node of the first turn), written (the formatted turn), start
    and end in the tree's layout, position (of the first character in its own conversation),
    loss_start and loss_end (the text of an assistant's turn, else null) and attends, the ordered
    stretches {start, end} of the layout that the node may look at.
    """
    ids = F.transform("path", lambda n: n["id"])
    rows = talks.select(F.posexplode("path").alias("depth", "n"), ids.alias("ids"))
    rows = rows.select(F.col("n.id").alias("node"), F.slice("ids", 1, F.col("depth") + 1).alias("line"), "n.role", "n.text")
    nodes = rows.groupBy("node").agg(F.first("line").alias("line"), F.first("role").alias("role"), F.first("text").alias("text"))
    header = _header(F.col("role"))
    written = F.concat(header, escape(F.col("text")), F.lit("</turn>\n"))
    nodes = nodes.select("node", "line", written.alias("written"), F.char_length(header).alias("head"), F.expr("role = 'assistant'").alias("taught"))
    # Depth first is the order of the lines of ancestors.  Running lengths are summed within ranges
    # of that order, then over the ranges, so that no tree has to fit one task.
    nodes = nodes.withColumn("size", F.char_length("written").cast("bigint")).repartitionByRange("line")
    nodes = stored(nodes.withColumn("part", F.spark_partition_id()), "chat")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = nodes.groupBy("part").agg(F.sum("size").alias("total")).select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    end = F.sum("size").over(Window.partitionBy("part").orderBy("line").rowsBetween(Window.unboundedPreceding, 0))
    placed = nodes.withColumn("upto", end).join(parts, "part").withColumn("upto", F.col("upto") + F.col("offset"))
    placed = stored(placed.select("node", "line", "head", "taught", "written", (F.col("upto") - F.col("size")).alias("from"), "upto"), "chat")

    spans = placed.select(F.col("node").alias("above"), F.struct("from", "upto").alias("span"))
    lines = placed.select("node", F.explode("line").alias("above")).join(spans, "above")
    lines = lines.groupBy("node").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    first = F.col("spans")[0]["from"]
    length = lambda total, s: total + s["upto"] - s["from"]
    attends = F.transform("spans", lambda s: F.struct((s["from"] - first).alias("start"), (s["upto"] - first).alias("end")))
    start = F.col("from") - first
    return placed.join(lines, "node").select(
        "node",
        F.try_element_at("line", F.when(F.size("line") > 1, F.size("line") - 1).otherwise(F.size("line") + 1)).alias("parent"),
        F.col("line")[0].alias("tree"),
        "written",
        start.alias("start"),
        (F.col("upto") - first).alias("end"),
        (F.aggregate("spans", F.lit(0).cast("bigint"), length) - (F.col("upto") - F.col("from"))).alias("position"),
        F.when(F.col("taught"), start + F.col("head")).alias("loss_start"),
        F.when(F.col("taught"), F.col("upto") - first - F.lit(len("</turn>\n"))).alias("loss_end"),
        attends.alias("attends"),
    )


def read_back(talks: DataFrame, trees: DataFrame) -> DataFrame:
    """(conv_id, turns) of every conversation, read from the layout.

    A turn has its place, role and text, the text under the loss mask (null outside it) and its
    number of written characters.
    """
    rows = talks.select("conv_id", F.posexplode_outer(F.transform("path", lambda n: n["id"])).alias("place", "node"))
    cut = F.expr("substring(written, cast(loss_start - start as int) + 1, cast(loss_end - loss_start as int))")
    turns = trees.select(
        "node",
        unescape(F.regexp_extract("written", TURN, 1)).alias("role"),
        unescape(F.regexp_extract("written", TURN, 2)).alias("text"),
        unescape(cut).alias("taught"),
        (F.col("end") - F.col("start")).alias("written"),
    )
    turn = F.struct("place", "role", "text", "taught", "written")
    return rows.join(turns, "node").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))


def digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and describe what every conversation reads like in the result.

    Columns: conv_id, n_turns, turns_sha256 (of role and text, a line feed after each), loss_chars
    and loss_sha256 (of all text under the loss mask) and formatted_chars.
    """
    talks = stored(conversations(turns), "chat")
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    taught = F.concat_ws("", F.transform("turns", lambda t: F.coalesce(t["taught"], F.lit(""))))
    return read_back(talks, layout(talks)).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(taught).cast("bigint").alias("loss_chars"),
        F.sha2(taught.cast("binary"), 256).alias("loss_sha256"),
        F.aggregate("turns", F.lit(0).cast("bigint"), lambda n, t: n + t["written"]).alias("formatted_chars"),
    )
