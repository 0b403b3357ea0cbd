"""Chat transcripts from event logs, with a mask of the text to learn from.

A log has one row for each thing that happened to a message: it was written, a
streamed piece was added, it was edited or generated anew. Folding a
conversation's events in order gives its final messages, which are rendered as

    ### <role>: <text></turn>

each followed by a line feed. Backslashes put before backslashes and inside control
strings keep texts from looking like markup; taking them away restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAD, AFTER_ROLE, END = "### ", ": ", "</turn>\n"

#: Events that set the whole text of a message; "delta" adds to it.
WHOLE_TEXT = ("message", "edit", "regenerate")


def escaped(text: Column) -> Column:
    """``text`` with a backslash before each backslash and inside each control string."""
    return F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("</turn>"), F.lit("<\\/turn>")),
                     F.lit("### "), F.lit("\\### "))


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Messages ``conv_id, turn, role, text`` that the events ``conv_id, seq, turn, kind, role, text`` lead to.

    "message" and "edit" set the text of a turn, "delta" adds to it, and
    "regenerate" sets it and drops what later turns held by then. Events count in
    the order of ``seq``, and a row that the log repeats counts once. A null text is empty; a null role is taken from the turn's other events, else it is empty.
    """
    earlier_turns = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    same_turn = Window.partitionBy("conv_id", "turn")
    standing = events.withColumn(
        "dropped", F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).over(earlier_turns)
    ).where("dropped is null or seq > dropped")
    current = standing.withColumn(
        "reset", F.max(F.when(F.col("kind").isin(*WHOLE_TEXT), F.col("seq"))).over(same_turn)
    ).withColumn("role", F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).over(same_turn))
    pieces = F.sort_array(F.collect_set(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))))
    return (
        current.where("reset is null or seq >= reset").groupBy("conv_id", "turn")
        .agg(F.coalesce(F.first("role"), F.lit("")).alias("role"), F.array_join(pieces["text"], "").alias("text"))
    )


def formatted_chats(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row ``conv_id, formatted, loss_spans`` for each conversation of ``messages(conv_id, turn, role, text)``.

    ``loss_spans`` are the texts of the role ``learn_from`` in ``formatted``, as code points
    ``start`` to ``stop``. A conversation is one text and so is put together in one task.
    """
    role = F.replace(escaped(F.col("role")), F.lit(":"), F.lit("\\:"))
    so_far = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    turns = (
        messages.select("conv_id", "turn", "role", F.concat(F.lit(HEAD), role, F.lit(AFTER_ROLE)).alias("head"),
                        escaped(F.col("text")).alias("body"))
        .withColumn("piece", F.concat("head", "body", F.lit(END)))
        .withColumn("stop", (F.sum(F.length("piece")).over(so_far) - len(END)).cast("int"))
        .select("conv_id", F.struct(
            "turn", "piece", "role", (F.col("stop") - F.length("body")).alias("start"), "stop").alias("t"))
    )
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    learned = F.filter("turns", lambda t: t["role"] == learn_from)
    return whole.select(
        "conv_id", F.array_join("turns.piece", "").alias("formatted"),
        F.transform(learned, lambda t: F.struct(t["start"].alias("start"), t["stop"].alias("stop"))).alias("loss_spans"))


def parsed_turns(formatted: Column) -> Column:
    """The turns ``role, text`` of a formatted conversation."""
    pieces = F.filter(F.split(formatted, END), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        role = F.regexp_extract(piece, r"^### ((?:[^:\\]|\\.)*+): ", 1)
        text = F.substring(piece, F.length(role) + len(HEAD + AFTER_ROLE) + 1, F.length(piece))
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(pieces, turn)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before it was escaped."""
    return F.array_join(F.transform(
        loss_spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["stop"] - s["start"]))), "")


def conversation_events(conversations: DataFrame) -> DataFrame:
    """Events for finished ``conversations(conv_id, turn, role, text)``: each row is a message of its own.

    Rows of one turn follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        "conv_id", F.row_number().over(order).cast("bigint").alias("seq"), "role", "text", F.lit("message").alias("kind")
    ).withColumn("turn", F.col("seq"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats ``conversations`` and reads the result back.

    Returns for each conversation ``conv_id, n_turns, turns_sha256`` (of role, line feed,
    text and line feed of each turn), ``loss_chars`` and ``loss_sha256`` (of the text under the
    loss mask), ``formatted_chars`` and ``formatted`` itself.
    """
    chats = formatted_chats(final_messages(conversation_events(conversations)))
    read = chats.select("conv_id", "formatted", parsed_turns(F.col("formatted")).alias("turns"),
                        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "formatted")
