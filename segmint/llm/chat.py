"""Formats conversations as single training texts, with a mask of what to learn from.

A turn is ``<|im_start|>role``, a line break, its text and ``<|im_end|>``.
Neighbouring turns of one role share a turn mark, with ``<|im_sep|>`` between
their texts. Control strings inside texts are escaped, so a text can neither
end its turn nor start another, and every text can be read back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: How control strings of this and other common templates begin, behind any backslashes of earlier escapes.
CONTROL = r"(\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """Puts a backslash behind the first character of every control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2$3")


def escaped_role(role: Column) -> Column:
    """The role on one line, without the characters that the template needs."""
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def unescaped_role(role: Column) -> Column:
    for plain, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def format_chats(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row for each conversation: conv_id, formatted, loss_spans.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by ``turn`` (null first), then by role and text; repeated rows
    stay. Null roles and texts count as empty, and rows of a null ``conv_id``
    form a conversation of their own. ``loss_spans`` has the start (from 1)
    and length in characters of each text of ``learned_role``. Other columns
    are ignored.
    """
    turn = F.struct(
        "turn",
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        escaped(F.coalesce(F.col("text"), F.lit(""))).alias("text"),
    )
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def piece(x: Column, i: Column) -> Column:
        """A text with the marks before it; a turn ends where the next one has another role."""
        before = F.when(i > 0, F.col("turns")[i - 1]["role"])
        opening = F.concat(F.lit(START), escaped_role(x["role"]), F.lit("\n"))
        return F.struct(
            F.when(i == 0, opening)
            .when(before == x["role"], F.lit(SEPARATOR))
            .otherwise(F.concat(F.lit(f"{END}\n"), opening))
            .alias("mark"),
            x["text"].alias("text"),
            (x["role"] == learned_role).alias("learned"),
        )

    chats = chats.select("conv_id", F.transform("turns", piece).alias("pieces"))
    body = F.array_join(F.flatten(F.transform("pieces", lambda p: F.array(p["mark"], p["text"]))), "")
    state = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def masked(acc: Column, p: Column) -> Column:
        start = acc["at"] + F.length(p["mark"])
        span = F.array(F.struct(start.alias("start"), F.length(p["text"]).alias("length")))
        return F.struct(
            (start + F.length(p["text"])).alias("at"),
            F.when(p["learned"], F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"),
        )

    return chats.select(
        "conv_id",
        F.concat(body, F.lit(f"{END}\n")).alias("formatted"),
        F.aggregate("pieces", state, masked, lambda acc: acc["spans"]).alias("loss_spans"),
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """Reads formatted conversations back: conv_id, turns (role and text), learned (text under the mask), formatted."""

    def texts(block: Column) -> Column:
        role = unescaped_role(F.substring_index(block, "\n", 1))
        body = F.substring_index(F.substr(block, F.length(F.substring_index(block, "\n", 1)) + 2), END, 1)
        return F.transform(
            F.split(body, r"<\|im_sep\|>"), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text"))
        )

    blocks = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, 1 << 30)
    spans = F.transform("loss_spans", lambda s: unescaped(F.substr("formatted", s["start"], s["length"])))
    return chats.select(
        "conv_id", F.flatten(F.transform(blocks, texts)).alias("turns"), F.array_join(spans, "").alias("learned"), "formatted"
    )


def digest_chats(chats: DataFrame) -> DataFrame:
    """What the formatted conversations hold, as counts and digests, to compare with their source."""
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(chats).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
