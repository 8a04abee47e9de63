"""Format reply trees of messages as chat training texts.

A message answers its parent, so one conversation can branch. Paths from
the last replies up to the first message come from self-joins that double
their reach each time: after k joins every path has its nearest 2**k
messages. The branch with the highest summed score is the conversation,
and its turns are written between control strings:

    <|im_start|>role
    text<|im_end|>

Control strings inside a text are kept apart from the template's by one
backslash after ``<``; as strings that already have backslashes there get
one more, taking one away restores every text. Roles are URL-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.llm.common import column, let, stored

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_paths(messages: DataFrame) -> DataFrame:
    """For each ``leaf``, every message ``id`` on its path with its ``height`` above the leaf."""
    parents = messages.select(F.col("id").alias("parent"))
    up = stored(messages.select("id", "parent").join(parents, "parent", "left_semi")
                .select("id", F.col("parent").alias("up")), "reply-links")
    answered = up.select(F.col("up").alias("id")).distinct()
    paths = messages.join(answered, "id", "left_anti").select(
        F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("height"))
    paths, reach, most = stored(paths, "reply-paths"), 1, messages.count()
    while reach <= most and not up.isEmpty():
        further = paths.join(up, "id").select("leaf", F.col("up").alias("id"), F.col("height") + reach)
        paths = stored(paths.union(further), "reply-paths")
        above = up.select(F.col("id").alias("up"), F.col("up").alias("next"))
        up, reach = stored(up.join(above, "up").select("id", F.col("next").alias("up")), "reply-links"), 2 * reach
    return paths


def best_branches(messages: DataFrame) -> DataFrame:
    """The messages of each conversation's best branch, with their ``height``.

    The highest sum of scores wins, then the longer branch, then the
    smaller leaf id. A null score counts as 0.
    """
    paths = reply_paths(messages)
    scored = (paths.join(messages.select("id", "conversation", F.coalesce("score", F.lit(0.0)).alias("score")), "id")
              .groupBy("conversation", "leaf").agg(F.sum("score").alias("score"), F.count("*").alias("n")))
    best = scored.groupBy("conversation").agg(
        F.max(F.struct("score", "n", (-F.col("leaf")).alias("order")))["order"].alias("order"))
    return paths.join(best.select((-F.col("order")).alias("leaf")), "leaf").select("id", "height")


def format_conversations(messages: DataFrame) -> DataFrame:
    """One training text for each conversation.

    ``messages`` has ``conversation``, ``id`` (unique), ``parent`` (null or
    unknown for a first message), ``role``, ``text`` and ``score``. Returns
    ``conversation``, ``text`` and ``loss_spans``: ``start`` and ``length``
    in code points of each assistant text. Null roles and texts count as
    empty, and an empty table gives an empty result. A message whose chain
    of parents never ends is in no conversation.
    """
    said = messages.select("conversation", "id", "role", "text")
    turns = (best_branches(messages).join(said, "id").groupBy("conversation")
             .agg(F.sort_array(F.collect_list(F.struct((-F.col("height")).alias("order"), "role", "text"))).alias("turns")))
    written = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), F.url_encode(F.coalesce(t["role"], F.lit(""))), F.lit("\n")).alias("head"),
        escaped(t["text"]).alias("body"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("learn")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def placed(so_far: Column, turn: Column) -> Column:
        start, length = so_far["at"] + F.length(turn["head"]), F.length(turn["body"])
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct((start + length + len(END)).alias("at"),
                        F.when(turn["learn"], F.array_append(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    return turns.select("conversation", written.alias("turns")).select(
        "conversation",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("text"),
        F.aggregate("turns", nothing, placed)["spans"].alias("loss_spans"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``."""
    parts = F.split(text, r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: let(
        F.substring_index(part, "\n", 1), lambda head: F.struct(
            F.url_decode(F.substring(head, len(START) + 1, 1 << 30)).alias("role"),
            unescaped(F.substr(part, F.length(head) + 2)).alias("text"))))


def read_loss_texts(text: Column, spans: Column) -> Column:
    """The texts under the loss mask."""
    return F.transform(spans, lambda s: unescaped(F.substr(text, s["start"] + 1, s["length"])))


def linked_by_turn(rows: DataFrame) -> DataFrame:
    """Messages of a table with one row per turn: each answers the turn before it.

    A null turn comes last; equal turns follow by role and text.
    """
    placed = stored(rows.select(
        column("conv_id").alias("conversation"), column("turn").alias("turn"), column("role").alias("role"),
        column("text").alias("text"), F.monotonically_increasing_id().alias("id")), "turns")
    order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_last(), "role", "text", "id")
    return placed.select("conversation", "id", F.lag("id").over(order).alias("parent"), "role", "text",
                         F.lit(1.0).alias("score"))


def formatted_digests(rows: DataFrame) -> DataFrame:
    """Format conversations stored by turn, and describe what the formatted texts hold when read back."""
    read = format_conversations(linked_by_turn(rows)).select(
        "conversation", F.length("text").cast("long").alias("formatted_chars"), read_turns(F.col("text")).alias("turns"),
        F.array_join(read_loss_texts(F.col("text"), F.col("loss_spans")), "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
