"""Chat logs into training texts: fold events into messages, render them, read them back.

All of it is Spark expressions.

A conversation is logged as events.  ``message`` opens a message, ``delta`` adds
to its text, ``edit`` replaces the text, and ``regenerate`` discards it so that
later deltas write it anew.  Messages are rendered one after another as

    <turn ROLE>TEXT</turn>

each followed by a line feed.  Where a text itself holds ``<turn`` or ``</turn``,
a backslash is put after the ``<``, and one more where there are some already,
so taking one away restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kinds of event after which earlier text of the message no longer counts.
RESETS = ("message", "edit", "regenerate")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of an event log: ``conv_id``, ``message_id``, ``position``, ``role`` and ``text``.

    Events have ``conv_id``, ``message_id``, ``seq``, ``kind``, ``role`` and
    ``text``; other columns are ignored.  An event delivered twice counts once.
    Of events with equal ``seq`` the order is that of their kinds and texts.  A
    message stands where its first event does and has the last role given; a
    null role or text is empty.  Events with a null ``seq`` come first.
    """
    seq = F.coalesce(F.col("seq"), F.lit(-(2**62)))
    parts = events.select(
        "conv_id", "message_id", seq.alias("seq"), "role",
        F.col("kind").isin(*RESETS).alias("resets"),
        F.struct(seq.alias("seq"), F.col("kind"), F.coalesce("text", F.lit("")).alias("text")).alias("part"),
    )
    messages = parts.groupBy("conv_id", "message_id").agg(
        F.min("seq").alias("position"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.max(F.when(F.col("resets"), F.col("seq"))).alias("since"),
        F.sort_array(F.collect_set("part")).alias("parts"),
    )
    counted = F.filter("parts", lambda p: F.col("since").isNull() | (p["seq"] >= F.col("since")))
    return messages.select(
        "conv_id", "message_id", "position", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(counted, lambda p: p["text"]), "").alias("text"),
    )


def render_conversations(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` says where the texts of ``learned_role`` are: ``turn``, its
    ``turn_start``, and ``start`` and ``end`` of the text, in characters of
    ``formatted`` from 0, end not included.  An escape character counts.
    """
    role = F.replace(F.replace("role", F.lit("%"), F.lit("%25")), F.lit(">"), F.lit("%3E"))
    turns = messages.select(
        "conv_id", "position", "message_id", "role",
        F.concat(F.lit("<turn "), role, F.lit(">")).alias("head"),
        escape(F.col("text")).alias("body"),
    ).withColumn("turn_text", F.concat("head", "body", F.lit("</turn>\n")))
    order = Window.partitionBy("conv_id").orderBy("position", "message_id")
    before = F.sum(F.length("turn_text").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = turns.withColumn("turn", F.row_number().over(order) - 1).withColumn("turn_start", F.coalesce(before, F.lit(0)))
    start = F.col("turn_start") + F.length("head")
    span = F.struct("turn", "turn_start", start.alias("start"), (start + F.length("body")).alias("end"))
    return placed.groupBy("conv_id").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("turn", "turn_text"))), lambda t: t["turn_text"]), ""
        ).alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == learned_role, span))).alias("loss_spans"),
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (role and text of each) and ``learned`` (the texts under the loss mask) to rendered rows."""
    raw = F.split("formatted", "</turn>\n")
    pieces = formatted.withColumn("pieces", F.slice(raw, 1, F.size(raw) - 1))

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, ">", 1)
        role = F.replace(F.replace(F.replace(head, F.lit("<turn "), F.lit("")), F.lit("%3E"), F.lit(">")), F.lit("%25"), F.lit("%"))
        return F.struct(role.alias("role"), unescape(F.regexp_replace(piece, "^<turn [^>]*>", "")).alias("text"))

    def masked(span: Column) -> Column:
        piece = F.get("pieces", span["turn"])
        at = (span["start"] - span["turn_start"] + 1).cast("int")
        return unescape(F.substring(piece, at, (span["end"] - span["start"]).cast("int")))

    return pieces.withColumn("turns", F.transform("pieces", turn)).withColumn("learned", F.transform("loss_spans", masked)).drop("pieces")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Fold, render and read back all conversations; turns and learned texts as digests."""
    found = read_conversations(render_conversations(fold_events(events)))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
