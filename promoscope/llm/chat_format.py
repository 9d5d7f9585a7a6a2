"""Chat transcripts as training examples, one per assistant reply.

Prefix-target expansion: every assistant turn becomes its own example.  All
preceding turns are its context, and only the text of that reply is under the
loss mask.  Turns after the last reply train nothing; they come as one further
example with an empty mask, so the output holds every turn.

A turn is written as ``<s>role``, a line break, its text and ``</s>``.  Control
strings inside roles and texts are replaced by an escape character and a digit,
which ``parse_turns`` turns back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
ESCAPE = "␛"
# what may not stand inside a text, by the digit that follows the escape character;
# the escape character itself comes first when escaping and last when reading back
CONTROL = (ESCAPE, "</s>", "<s>", "[INST]", "[/INST]", "<unk>", "<<SYS>>", "<</SYS>>")


def escape(text: Column, extra: tuple[str, ...] = ()) -> Column:
    """Replace control strings; null becomes the empty text."""
    out = F.coalesce(text, F.lit(""))
    for digit, control in enumerate((*CONTROL, *extra)):
        out = F.replace(out, F.lit(control), F.lit(f"{ESCAPE}{digit}"))
    return out


def unescape(text: Column, extra: tuple[str, ...] = ()) -> Column:
    """The text that ``escape`` was given."""
    for digit, control in reversed(list(enumerate((*CONTROL, *extra)))):
        text = F.replace(text, F.lit(f"{ESCAPE}{digit}"), F.lit(control))
    return text


def format_chats(turns: DataFrame) -> DataFrame:
    """Expand conversations into one example per assistant reply.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Returns conv_id, example (from 0), text, loss_start and loss_length (in
    characters of text; the mask covers the reply's text only).

    Turns are ordered by ``turn``, nulls first, and ties by role and text;
    repeated rows stay.  Null roles and texts count as empty.  A conversation
    without a reply gives one example with an empty mask; an empty table none.
    """
    said = F.concat(F.lit(OPEN), escape(F.col("role"), ("\n",)), F.lit("\n"))
    whole = (turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                              said.alias("head"), escape(F.col("text")).alias("body")).alias("t"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))
    written = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE)))
    replies = F.filter(F.sequence(F.lit(1), F.size("turns")),
                       lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns")))
    last = F.element_at("turns", F.col("upto"))
    trains = last["role"] == "assistant"
    return (whole.select("conv_id", "turns", written.alias("written"), F.posexplode(replies).alias("example", "upto"))
            .select("conv_id", "example",
                    F.array_join(F.slice("written", F.lit(1), F.col("upto")), "").alias("text"),
                    F.when(trains, F.length(last["body"])).otherwise(0).alias("loss_length"))
            .select("conv_id", "example", "text",
                    (F.length("text") - F.lit(len(CLOSE)) - F.col("loss_length")).alias("loss_start"), "loss_length"))


def parse_turns(text: Column) -> Column:
    """Read an example back: its turns as an array of (role, text)."""
    parts = F.split(text, CLOSE, -1)
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda p: F.struct(
            unescape(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), "\n", 1), ("\n",)).alias("role"),
            unescape(F.substr(p, F.instr(p, "\n") + 1)).alias("text")))


def trained_text(text: Column, start: Column, length: Column) -> Column:
    """The text under an example's loss mask, without escapes."""
    return unescape(F.substr(text, start + 1, length))


def chat_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples say when they are read back."""
    read = examples.select("conv_id", "example", "text", trained_text(F.col("text"), F.col("loss_start"),
                                                                      F.col("loss_length")).alias("trained"))
    return (read.groupBy("conv_id")
            .agg(parse_turns(F.max_by("text", "example")).alias("turns"),
                 F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "trained"))),
                                          lambda e: e["trained"]), "").alias("trained"),
                 F.sum(F.length("text")).alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))),
                                        ""), 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                    "formatted_chars"))
