"""Chat conversations as training examples, one for each assistant reply.

An example holds the whole conversation up to and including one reply, and only
that reply is trainable.  Turns are written as ``<turn role>``, a line break, the
text and ``</turn>``.  In texts and roles ``&``, ``<`` and ``>`` are written as
``&amp;``, ``&lt;`` and ``&gt;``, so no text can forge a turn's marks and every
text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = r"<turn ([^>]*)>\n([^<]*)</turn>\n"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("&gt;"), F.lit(">")), F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def reply_examples(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Rows (conv_id, example, n_turns, text, loss_start, loss_length) from rows (conv_id, turn, role, text).

    ``loss_start`` and ``loss_length`` count code points of ``text`` and cover one
    reply, marks excluded.  Turns after the last reply make a last example with an
    empty mask, so no turn is lost; so does a conversation without replies.  Turns
    stand by ``turn``, nulls first, ties by role and text; a null role or text is
    empty; repeated rows are repeated turns.  Other columns are ignored.
    """
    head = F.concat(F.lit("<turn "), escaped(F.col("role")), F.lit(">\n"))
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).select(
        "conv_id",
        F.struct(
            "turn",
            "role",
            "text",
            F.length(head).alias("head"),
            F.length(escaped(F.col("text"))).alias("length"),
            F.concat(head, escaped(F.col("text")), F.lit("</turn>\n")).alias("formatted"),
        ).alias("turn"),
    )
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    ends = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda n: (F.element_at("turns", n)["role"] == trained_role) | (n == F.size("turns")),
    )
    last = F.element_at("turns", F.col("n_turns"))
    trained = last["role"] == trained_role
    return (
        whole.select("conv_id", "turns", F.posexplode(ends).alias("example", "n_turns"))
        .withColumn("text", F.array_join(F.slice("turns", 1, F.col("n_turns"))["formatted"], ""))
        .select(
            "conv_id",
            "example",
            "n_turns",
            "text",
            F.when(trained, F.length("text") - F.length(last["formatted"]) + last["head"]).otherwise(0).alias("loss_start"),
            F.when(trained, last["length"]).otherwise(0).alias("loss_length"),
        )
    )


def read_examples(examples: DataFrame) -> DataFrame:
    """Read conversations back: (conv_id, turns as structs of role and text, loss_text, formatted_chars).

    ``turns`` comes from the longest example; ``loss_text`` joins what all masks
    of the conversation cover, in order, with nothing between.
    """
    roles = F.transform(F.regexp_extract_all("text", F.lit(TURN), F.lit(1)), unescaped)
    texts = F.transform(F.regexp_extract_all("text", F.lit(TURN), F.lit(2)), unescaped)
    masked = unescaped(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_length")))
    return (
        examples.groupBy("conv_id")
        .agg(
            F.max_by("text", "example").alias("text"),
            F.array_join(F.array_sort(F.collect_list(F.struct("example", masked.alias("masked"))))["masked"], "").alias("loss_text"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            F.zip_with(roles, texts, lambda r, t: F.struct(r.alias("role"), t.alias("text"))).alias("turns"),
            "loss_text",
            "formatted_chars",
        )
    )
