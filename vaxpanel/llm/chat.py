"""Write conversations in a chat template that can be read back exactly.

Adjacent turns of one role form a block::

    <s>role<turn>text<turn>next text of the same role</s>

Inside roles and texts every control string (those of this template and the
instruction markers ``[INST]`` and ``[/INST]`` that many chat models use) gets a
``~`` after its first character; one that already has some gets one more.  So a
text cannot pose as a marker, and removing one ``~`` restores it.  Only DataFrame
expressions are used.

Defined results: null roles and texts count as empty; turns with the same number
are ordered by role, then text, and repeated rows are kept; rows without a
conversation id form one conversation; an empty table gives no conversations.  A
conversation is one value of the result, so one task must hold it whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"(/?s>|turn>|/?INST\])"


def escape(text: Column) -> Column:
    """Mark every control string inside ``text`` as plain text."""
    return F.regexp_replace(text, rf"([<\[])(~*){_CONTROL}", "$1~$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])~(~*){_CONTROL}", "$1$2$3")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``formatted`` is the whole conversation; ``segments`` holds the same string in
    pieces, each with the flag ``loss``: true on the texts of ``trained_role``, the
    only ones a model is trained to write.
    """
    def empty_if_null(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(""))

    row = F.struct("turn", escape(empty_if_null("role")).alias("role"), escape(empty_if_null("text")).alias("text"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def marked(turn: Column, i: Column) -> Column:
        previous = F.when(i > 0, F.get(F.col("turns"), i - 1).role)
        opening = F.concat(F.when(i > 0, "</s>").otherwise(""), F.lit("<s>"), turn.role)
        marker = F.concat(F.when(previous.eqNullSafe(turn.role), "").otherwise(opening), F.lit("<turn>"))
        return F.array(piece(marker, F.lit(False)), piece(turn.text, turn.role == trained_role))

    segments = F.concat(F.flatten(F.transform("turns", marked)), F.array(piece(F.lit("</s>"), F.lit(False))))
    return (gathered.select("conv_id", segments.alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation in order, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, "</s>"), lambda b: b != "")

    def turns_of(block: Column) -> Column:
        parts = F.split(F.substr(block, F.lit(len("<s>") + 1)), "<turn>")
        texts = F.slice(parts, F.lit(2), F.size(parts) - 1)
        return F.transform(texts, lambda t: F.struct(unescape(parts[0]).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def read_loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from ``format_conversations``, as counts and digests per conversation."""
    turns = F.col("turns")
    written = F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    read = formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                            read_loss_text(F.col("segments")).alias("loss_text"),
                            F.char_length("formatted").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars")
