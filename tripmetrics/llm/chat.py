"""Chat conversations as training examples, by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
the context, and the loss falls on that reply alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is written ``<|role|>`` newline, its text, ``<|end|>`` newline.
END = "<|end|>\n"


def escaped(text: Column) -> Column:
    """``text`` with one more backslash inside every ``<|``, ``<\\|``, ``<\\\\|`` ...

    No text can then hold a control string, other texts stay as they are, and
    ``unescaped`` restores every one.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def prefix_target_examples(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as training examples.

    Returns ``conv_id``, ``example`` (from 1), ``text`` (the formatted turns up to
    and with the reply), ``loss_start`` and ``loss_end`` (the trainable characters
    of ``text``, end exclusive) per assistant turn.  Turns after the last reply
    follow as one more example, whose ``loss_start`` equals its ``loss_end``: it
    trains nothing, but the conversation can be read back whole.

    Null roles and texts count as empty.  Turns are ordered by ``turn``, equal
    ones by role and text; repeated rows are repeated turns.
    """
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    parts = ordered.select("conv_id", F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"),
        F.concat(F.lit("<|"), escaped(t["role"]), F.lit("|>\n")).alias("head"),
        escaped(t["text"]).alias("body"))).alias("parts"))
    # An example ends at each reply, and at the last turn.
    cut = F.filter(F.sequence(F.lit(1), F.size("parts")), lambda k:
                   F.get("parts", k - 1)["reply"] | (k == F.size("parts")))
    rows = parts.select("conv_id", "parts", F.posexplode(cut).alias("at", "upto"))
    text = F.array_join(F.transform(F.slice("parts", 1, F.col("upto")), lambda p:
                                    F.concat(p["head"], p["body"], F.lit(END))), "")
    rows = rows.select("conv_id", (F.col("at") + 1).alias("example"), text.alias("text"),
                       F.get("parts", F.col("upto") - 1).alias("last"))
    end = F.length("text") - len(END)
    return rows.select("conv_id", "example", "text",
                       F.when(F.col("last.reply"), end - F.length("last.body")).otherwise(end).alias("loss_start"),
                       end.alias("loss_end"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    pieces = F.filter(F.split(text, r"<\|end\|>\n"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescaped(F.regexp_extract(p, r"(?s)^<\|(.*?)\|>\n", 1)).alias("role"),
        unescaped(F.regexp_replace(p, r"(?s)^<\|.*?\|>\n", "")).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of its trainable text, read
    back from the formatted examples."""
    loss = unescaped(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))
    whole = (prefix_target_examples(turns).groupBy("conv_id")
             .agg(F.max_by("text", "example").alias("text"),
                  F.array_sort(F.collect_list(F.struct("example", loss.alias("loss")))).alias("losses"))
             .select("conv_id", "text", read_turns(F.col("text")).alias("turns"),
                     F.array_join(F.col("losses.loss"), "").alias("loss")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(said, 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        F.length("text").cast("long").alias("formatted_chars"))
