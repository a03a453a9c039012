r"""Chat formatting by prefix-target expansion, in DataFrame functions only.

Every assistant turn becomes a training example of its own: all turns before it
are the context, and only the reply itself is trainable. A turn is written as

    <turn>role<text>text</turn>

Texts and roles may hold such marks themselves. So `\` is written `\s` and `<`
is written `\l` inside them; every `<` of an example is then the template's own,
and the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TURN, TEXT, END = "<turn>", "<text>", "</turn>"


def escape(text: Column) -> Column:
    r"""Text with `\` and `<` replaced by codes without `<`."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    """Undo escape."""
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\s"), F.lit("\\"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """One example for each assistant turn: conv_id, example, formatted, loss_start, loss_chars.

    conversations has conv_id, turn, role and text, a row for each turn. Turns go
    by turn, then role and text, so the order is fixed even for equal numbers;
    repeated rows are repeated turns. A null role or text is empty, and rows
    without conv_id form one conversation.

    `example` numbers a conversation's examples from 0. The reply to train on has
    loss_chars characters from position loss_start (from 0) of `formatted`. What
    follows the last reply makes a last example with nothing to train on, so that
    no turn is lost; a conversation that ends with a reply has none.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = turns.select(
        "conv_id",
        F.transform("turns", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END))).alias("written"),
        F.filter(F.transform("turns", lambda t, i: F.when(t["role"] == "assistant", i + 1)), lambda i: i.isNotNull()).alias("replies"),
        F.transform("turns", lambda t: F.length(escape(t["text"]))).alias("text_chars"),
    )
    # Each example ends with its reply; a rest without a reply ends with the conversation.
    rest = (F.size("replies") == 0) | (F.element_at("replies", -1) < F.size("written"))
    ends = F.when(rest, F.concat("replies", F.array(F.size("written")))).otherwise(F.col("replies"))
    examples = written.select("*", F.posexplode(ends).alias("example", "last"))
    formatted = examples.select(
        "conv_id", F.col("example").cast("long").alias("example"),
        F.array_join(F.slice("written", F.lit(1), F.col("last")), "").alias("formatted"),
        F.when(F.col("example") < F.size("replies"), F.element_at("text_chars", F.col("last"))).otherwise(0).cast("long").alias("loss_chars"),
    )
    start = F.length("formatted") - len(END) - F.col("loss_chars")
    return formatted.select("conv_id", "example", "formatted", start.cast("long").alias("loss_start"), "loss_chars")


def read_turns(formatted: Column | str) -> Column:
    """The turns of an example as an array of (role, text)."""
    marked = F.col(formatted) if isinstance(formatted, str) else formatted
    pieces = F.split(marked, END)
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda t: F.struct(
            unescape(F.substring_index(F.substr(t, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
            unescape(F.substring_index(t, TEXT, -1)).alias("text"),
        ),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and reads every example back, a row for each conversation.

    conv_id, n_turns, turns_sha256 (role, line end, text, line end of every turn),
    loss_chars and loss_sha256 (all trainable text, in order), formatted_chars and
    n_examples.
    """
    examples = format_chats(conversations)
    reply = unescape(F.substr("formatted", F.col("loss_start").cast("int") + 1, F.col("loss_chars").cast("int")))
    # The last example holds the whole conversation.
    by_conversation = examples.select("conv_id", "example", F.length("formatted").alias("chars"), reply.alias("reply"), "formatted").groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))), lambda e: e["reply"]), "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    ).withColumn("turns", read_turns("whole"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return by_conversation.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
