r"""Render conversations as training text that can be read back exactly.

An assistant's turn is written ``<s>text</s>`` and any other turn
``[INST]role<newline>text[/INST]``.  A turn is first written as it is.  The
result is read back by a fixed grammar, and turns that do not come back equal,
because their text holds a control string or an escape, are escaped and tried
again.  Escapes put a backslash inside each control string, so that an escaped
text can never hold one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTROL = ("[INST]", "[/INST]", "<s>", "</s>")
LEARNT = "assistant"
_TURN = r"(?s)\[INST\].*?\[/INST\]|<s>.*?</s>"
_ROLE = r"(?s)^(.*?(?<!\\)(?:\\\\)*)\n"  # up to the first line feed that no backslash escapes


def escape(text: Column) -> Column:
    """``text`` with every backslash doubled and one put into each control string."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(c[0] + "\\" + c[1:])), CONTROL, doubled)


def unescape(text: Column) -> Column:
    return F.when(F.contains(text, F.lit("\\")), F.regexp_replace(text, r"(?s)\\(.)", "$1")).otherwise(text)


def render(role: Column, text: Column) -> Column:
    other = F.concat(F.lit("[INST]"), role, F.lit("\n"), text, F.lit("[/INST]"))
    return F.when(role == LEARNT, F.concat(F.lit("<s>"), text, F.lit("</s>"))).otherwise(other)


def parse(formatted: Column) -> Column:
    """The turns of a formatted text, in order: an array of role, text and learnt."""

    def turn(marked: Column) -> Column:
        learnt = marked.startswith("<s>")
        body = F.substring(marked, F.lit(7), F.length(marked) - 13)
        role = F.regexp_extract(body, _ROLE, 1)
        text = F.substring(body, F.length(role) + 2, F.length(body))
        return F.struct(
            F.when(learnt, LEARNT).otherwise(unescape(role)).alias("role"),
            unescape(F.when(learnt, F.substring(marked, F.lit(4), F.length(marked) - 7)).otherwise(text)).alias("text"),
            learnt.alias("learnt"),
        )

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), turn)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each conv_id: formatted, and learnt, the places (from 1) and
    lengths of the assistant's texts in it, escapes included.

    ``conversations`` has conv_id, turn, role and text.  Turns are ordered by
    turn, nulls first, then role and text; repeated rows are turns of their
    own.  A null role or text is an empty one.  Other columns are ignored.  The
    job fails if a conversation should not come back from its formatted text.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))

    plain = parse(render(F.col("role"), F.col("text")))
    same = (F.size(plain) == 1) & (plain[0]["role"] == F.col("role")) & (plain[0]["text"] == F.col("text"))
    escaped_role = F.when(F.col("role") == LEARNT, F.col("role")).otherwise(F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\\n")))
    marked = F.when(same, render(F.col("role"), F.col("text"))).otherwise(render(escaped_role, escape(F.col("text"))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    end = F.sum(F.length("marked")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    turns = turns.withColumn("marked", marked).withColumn("end", end)

    each = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "end", "marked")))
    whole = turns.groupBy("conv_id").agg(each.alias("turns"))
    learnt = F.transform(
        F.filter("turns", lambda t: t["role"] == LEARNT),
        lambda t: F.struct((t["end"] - F.length(t["marked"]) + 4).alias("at"), (F.length(t["marked"]) - 7).alias("length")),
    )
    whole = whole.select("conv_id", "turns", F.array_join("turns.marked", "").alias("formatted"), learnt.alias("learnt"))
    back = F.transform(parse(F.col("formatted")), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    checked = F.when(back == source, F.col("formatted")).otherwise(F.raise_error(F.lit("a conversation does not read back")))
    return whole.select("conv_id", checked.alias("formatted"), "learnt")


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted texts hold: counts and digests of all turns, and of the
    texts at the places that ``learnt`` names."""
    turns = formatted.select("conv_id", "formatted", "learnt", parse(F.col("formatted")).alias("turns"))
    every = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.transform("learnt", lambda x: unescape(F.substring(F.col("formatted"), x["at"].cast("int"), x["length"].cast("int"))))
    joined = turns.select(
        "conv_id", "formatted", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(every, "").alias("every"), F.array_join(learnt, "").alias("learnt"),
    )
    return joined.select(
        "conv_id",
        "n_turns",
        F.sha2("every", 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
