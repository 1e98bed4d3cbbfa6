"""Chat transcripts as training text, with the parts a model learns from.

Turns of a conversation are put in order, adjacent turns of one role share a
block, and control strings inside texts are escaped so that markers never come
from a text.  Formatting and reading back are Spark expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.arrays import let, running_total

#: A block is ``<|turn|>role<|text|>text<|end|>``; further texts of the same role follow ``<|also|>``.
TURN, TEXT, ALSO, END = "<|turn|>", "<|text|>", "<|also|>", "<|end|>"
#: What may follow a bracket in a control string, of these markers or of common chat vocabularies.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>)"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash behind the bracket of each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _CONTROL, "$1$2")


def format_chats(turns: DataFrame, conversation: str = "conv_id", order: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``learned``.

    ``learned`` lists the spans of ``formatted`` (structs ``start``, ``end``, in
    code points, end exclusive) that hold assistant texts: the loss mask.
    Turns are ordered by number (NULL first), then role and text.  NULL roles
    and texts count as empty, repeated rows stay, and turns without a
    conversation form one of their own.  A conversation becomes one value, so
    all of its text must fit one row.
    """
    turn = F.struct(F.col(order).alias("n"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"))
    chats = turns.select(F.col(conversation).alias("conv_id"), turn.alias("turn")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"))

    def blocks(t: Column) -> Column:
        """Runs of turns with one role."""
        places = F.sequence(F.lit(1), F.size(t))
        starts = F.filter(places, lambda i: (i == 1) | (F.get(t, i - 1)["role"] != F.get(t, i - 2)["role"]))
        return let(starts, lambda s: F.transform(s, lambda at, k: F.slice(t, at, F.coalesce(F.get(s, k + 1), F.size(t) + 1) - at)))

    def pieces(block: Column) -> Column:
        """The parts of a block: what stands before a text, the text, and whether it is learned."""
        return F.transform(block, lambda x, i: F.struct(
            F.when(i == 0, F.concat(F.lit(TURN), escape(x["role"]), F.lit(TEXT))).otherwise(ALSO).alias("before"),
            escape(x["text"]).alias("text"), F.when(i == F.size(block) - 1, END).otherwise("").alias("after"),
            (x["role"] == LEARNED_ROLE).alias("learned")))

    parts = let(F.col("turns"), lambda t: F.flatten(F.transform(blocks(t), pieces)))
    chats = chats.select("conv_id", parts.alias("parts"))
    ends = running_total(F.transform("parts", lambda p: F.length(p["before"]) + F.length(p["text"]) + F.length(p["after"])))
    spans = F.zip_with("parts", ends, lambda p, end: F.struct(
        (end - F.length(p["after"]) - F.length(p["text"])).alias("start"), (end - F.length(p["after"])).alias("end"),
        p["learned"].alias("learned")))
    return chats.select(
        "conv_id", F.array_join(F.transform("parts", lambda p: F.concat(p["before"], p["text"], p["after"])), "").alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["learned"]), lambda s: F.struct(s["start"], s["end"])).alias("learned"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs (``role``, ``text``)."""
    def quoted(marker: str) -> str:
        return rf"\Q{marker}\E"

    def turns(block: Column) -> Column:
        halves = F.split(block, quoted(TEXT), -1)
        return let(halves, lambda h: F.transform(F.split(h[1], quoted(ALSO), -1), lambda text: F.struct(
            unescape(h[0]).alias("role"), unescape(text).alias("text"))))

    blocks = F.split(formatted, quoted(END) + f"({quoted(TURN)})?", -1)
    return F.flatten(F.transform(F.filter(blocks, lambda b: b != ""), lambda b: turns(F.regexp_replace(b, "^" + quoted(TURN), ""))))


def learned_text(formatted: Column, learned: Column) -> Column:
    """All text under the loss mask, unescaped, without anything between."""
    return let(formatted, lambda f: F.array_join(F.transform(
        learned, lambda s: unescape(F.substring(f, s["start"] + 1, s["end"] - s["start"]))), ""))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and digest what can be read back from the output.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break,
    text, line break of each turn), ``loss_chars`` and ``loss_sha256`` (of all
    text under the loss mask) and ``formatted_chars``.
    """
    chats = format_chats(turns).select(
        "conv_id", F.length("formatted").cast("bigint").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("learned")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
