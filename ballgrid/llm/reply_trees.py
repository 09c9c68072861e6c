"""Conversations from reply trees: root-to-leaf paths, ranked and written in one chat format.

A prompt turn reads ``[INST]role<s>text[/INST]``, a turn to learn from
``text</s>``. Inside roles and texts, each of these control strings gets a
backslash after its first character (one more if it has some already), so the
format can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballgrid.functions.storage import cut_lineage

LEARNED = "assistant"
CONTROL = r"([\[<])(\\*)(/?(?:INST\]|s>))"
ESCAPED = r"([\[<])\\(\\*)(/?(?:INST\]|s>))"
TURN = r"(?s)\[INST\].*?\[/INST\]|.*?</s>"


def escape(text: Column) -> Column:
    """A text without control strings; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def formatted_turn(role: Column, text: Column) -> Column:
    prompt = F.concat(F.lit("[INST]"), escape(role), F.lit("<s>"), escape(text), F.lit("[/INST]"))
    return F.when(role == LEARNED, F.concat(escape(text), F.lit("</s>"))).otherwise(prompt)


def as_replies(conversations: DataFrame) -> DataFrame:
    """Linear conversations as trees: by ``turn`` (null first), every row replies to the one before; all score alike."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "turn", "role", "text").withColumn("message", F.row_number().over(order))
    return rows.select("conv_id", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), "role", "text", F.lit(1.0).alias("score"))


def paths(replies: DataFrame) -> DataFrame:
    """All messages from every leaf up to its root: ``conv_id``, ``leaf``, ``message``, ``steps`` above the leaf.

    Each self-join doubles the steps that are covered. A reply has a larger
    number than what it replies to; a message for which that isn't so, or whose
    parent is missing, is a root.
    """
    messages = replies.select("conv_id", "message")
    ups = replies.where("parent < message").select("conv_id", "message", F.col("parent").alias("up"))
    ups = cut_lineage(ups.join(messages.withColumnRenamed("message", "up"), ["conv_id", "up"]).distinct())
    parents = ups.select("conv_id", F.col("up").alias("message")).distinct()
    found = cut_lineage(
        messages.distinct().join(parents, ["conv_id", "message"], "left_anti").select("conv_id", F.col("message").alias("leaf"), "message", F.lit(0).alias("steps"))
    )
    reach = 1
    while not ups.isEmpty():
        higher = found.join(ups, ["conv_id", "message"]).select("conv_id", "leaf", F.col("up").alias("message"), (F.col("steps") + reach).alias("steps"))
        found = cut_lineage(found.union(higher))
        ups = cut_lineage(ups.join(ups.select("conv_id", F.col("message").alias("up"), F.col("up").alias("top")), ["conv_id", "up"]).select("conv_id", "message", F.col("top").alias("up")))
        reach *= 2
    return found


def format_best_paths(replies: DataFrame, branches: int = 1) -> DataFrame:
    """Write the ``branches`` best-scored paths of every tree as one conversation each.

    ``replies`` has ``conv_id``, ``message`` (its number in the tree),
    ``parent``, ``role``, ``text`` and ``score``. A path scores the sum of its
    messages; ties go to the smaller leaf. Returns ``conv_id``, ``leaf``,
    ``rank`` from 1 and ``formatted``. Rows with a null ``conv_id`` form one
    tree of their own. An empty table gives none.
    """
    replies = replies.withColumn("conv_id", F.struct("conv_id"))  # joins match a null inside a struct
    told = replies.select("conv_id", "message", F.struct(formatted_turn(F.col("role"), F.col("text")).alias("turn")).alias("said"), "score")
    along = paths(replies).join(told, ["conv_id", "message"])
    scored = along.groupBy("conv_id", "leaf").agg(
        F.sum("score").alias("score"), F.sort_array(F.collect_list(F.struct((-F.col("steps")).alias("at"), "said"))).alias("turns")
    )
    best = Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    return ranked.select("conv_id.conv_id", "leaf", "rank", F.array_join(F.transform("turns", lambda turn: turn["said"]["turn"]), "").alias("formatted"))


def read_back(formatted: Column) -> Column:
    """Turns of a formatted conversation, in order: ``role``, ``text`` and whether it is ``learned`` from."""

    def turn(one: Column) -> Column:
        learned = F.endswith(one, F.lit("</s>")) & ~F.startswith(one, F.lit("[INST]"))
        inside = F.substring(one, F.lit(7), F.length(one) - 13)
        role = F.substring_index(inside, "<s>", 1)
        text = F.substring(inside, F.length(role) + 4, F.length(inside))
        return F.struct(
            F.when(learned, F.lit(LEARNED)).otherwise(unescape(role)).alias("role"),
            unescape(F.when(learned, F.substring(one, F.lit(1), F.length(one) - 4)).otherwise(text)).alias("text"),
            learned.alias("learned"),
        )

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format linear conversations and summarise what their formatted text says when read back."""
    turns = format_best_paths(as_replies(conversations)).select("conv_id", "formatted", read_back(F.col("formatted")).alias("turns"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["text"]), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), told.alias("told"), learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id",
        "n_turns",
        F.sha2("told", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
