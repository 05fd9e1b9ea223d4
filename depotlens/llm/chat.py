"""Conversations as training text, from Spark expressions only.

A turn becomes ``<|im_start|>role``, a line end, its text and ``<|im_end|>``
with a line end.  Adjacent turns with the same role share one such message,
with ``<|im_sep|>`` between their texts.

Inside texts nothing can pass for a control string: a backslash goes between
the ``<`` and the ``|`` of each ``<|``.  Where backslashes already stand there
one more is added, so :func:`read_chats` restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, SEPARATOR = "<|im_start|>", "<|im_end|>\n", "<|im_sep|>"
#: Stands in ``loss_text`` for each character outside the loss.
BLANK = "\0"


def _escaped(text: Column) -> Column:
    """``<~`` stands for the blank; a backslash keeps texts with ``<|`` or ``<~`` apart from controls."""
    marked = F.regexp_replace(text, r"<(\\*)([|~])", r"<\\$1$2")
    return F.replace(marked, F.lit(BLANK), F.lit("<~"))


def _restored(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("<~"), F.lit(BLANK)), r"<\\(\\*)([|~])", r"<$1$2")


def _blanks(text: Column | str) -> Column:
    return F.repeat(F.lit(BLANK), F.length(text) if isinstance(text, Column) else F.lit(len(text)))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_text``.

    ``turns`` has a row per turn with ``conv_id``, ``turn``, ``role`` and
    ``text``; other columns are ignored.  Null roles and texts count as empty.
    Turns are ordered by ``turn``, nulls last; equal numbers, and so repeated
    rows, by role and text.  ``loss_text`` is ``formatted`` with every character
    outside the assistant's texts replaced by U+0000: only those texts are
    learned.
    """
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", F.url_encode(F.coalesce("role", F.lit(""))).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # where a run of turns with one role begins, and the place after the last turn
    starts = F.filter(F.sequence(F.lit(1), F.size("turns") + 1), lambda i: (i == 1) | (i == F.size("turns") + 1) | (
        F.try_element_at("turns", i)["role"] != F.get("turns", i - 2)["role"]))
    runs = collected.withColumn("starts", starts).withColumn("messages", F.transform(
        F.slice("starts", 1, F.size("starts") - 1),
        lambda start, i: F.struct(
            F.element_at("turns", start)["role"].alias("role"),
            F.transform(F.slice("turns", start, F.element_at("starts", i + 2) - start),
                        lambda t: _escaped(t["text"])).alias("texts"))))

    def whole(message: Column) -> Column:
        return F.concat(F.lit(START), message["role"], F.lit("\n"),
                        F.array_join(message["texts"], SEPARATOR), F.lit(END))

    def learned(message: Column) -> Column:
        texts = F.array_join(message["texts"], BLANK * len(SEPARATOR))
        return F.concat(_blanks(START), _blanks(message["role"]), F.lit(BLANK),
                        F.when(message["role"] == "assistant", texts).otherwise(
                            _blanks(F.array_join(message["texts"], SEPARATOR))), _blanks(END))

    return runs.select("conv_id", F.array_join(F.transform("messages", whole), "").alias("formatted"),
                       F.array_join(F.transform("messages", learned), "").alias("loss_text"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """Undo :func:`format_chats`: ``conv_id``, ``formatted``, ``turns`` (role and text) and ``learned`` (texts)."""
    messages = F.filter(F.split("formatted", r"<\|im_start\|>"), lambda m: m != "")

    def turns(message: Column) -> Column:
        role = F.url_decode(F.substring_index(message, "\n", 1))
        start = F.length(F.substring_index(message, "\n", 1)) + 2
        body = F.substring(message, start, F.length(message) - start + 1 - len(END))
        return F.transform(F.split(body, r"<\|im_sep\|>"),
                           lambda text: F.struct(role.alias("role"), _restored(text).alias("text")))

    return formatted.select(
        "conv_id", "formatted", F.flatten(F.transform(messages, turns)).alias("turns"),
        F.transform(F.filter(F.split("loss_text", BLANK + "+"), lambda t: t != ""), _restored).alias("learned"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and sum up what came out.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of each turn's role and
    text, a line end after either), ``loss_chars`` and ``loss_sha256`` (of the
    learned texts) and ``formatted_chars``.  Equal digests before and after show
    that formatting lost nothing.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read_chats(format_chats(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
