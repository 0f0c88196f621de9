"""Format conversations for training: one example per reply, with only that reply trained on.

Every assistant turn becomes an example of its own. All turns before it are context;
the reply is the example's only trainable span. A conversation that does not end with a
reply adds one example without a trainable span, so that every turn is in the output.

Template, per turn: ``<|im_start|>role``, line feed, text, ``<|im_end|>``, line feed.
Inside roles and texts, ``<|`` cannot be mistaken for a control string: every ``<``,
backslashes and ``|`` in a row gets one more backslash, which reading back removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, ROLE_LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"
REPLY_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), F.replace(escape(turn["role"]), F.lit("\n"), F.lit(ROLE_LINE)), F.lit("\n"))


def reply_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """(conversation, example, formatted, loss_start, loss_end) for every reply.

    ``formatted`` is the text to train on; code points from ``loss_start`` up to, not
    including, ``loss_end`` count for the loss. Both are null where an example has no
    reply. Turns are ordered by number, then role and text, so repeated numbers have a
    fixed order; repeated rows are turns like any other. Null roles and texts are empty,
    null turn numbers come first, and a null conversation is one conversation. Other
    columns are ignored.
    """
    ordered = turns.groupBy(F.col(conversation)).agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col(turn).cast("long"), F.lit(-(1 << 63))).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")))).alias("turns"))
    # Each turn is formatted once; an example is a run of formatted turns from the first on.
    parts = ordered.select(conversation, F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), _head(t).alias("head"), escape(t["text"]).alias("body"))).alias("parts"))
    last = F.size("parts")
    chosen = F.filter(F.sequence(F.lit(1), last), lambda i: (i == last) | (
        F.element_at("parts", i)["role"] == REPLY_ROLE))
    examples = parts.select(conversation, "parts", F.posexplode(chosen).alias("example", "length"))
    target = F.element_at("parts", F.col("length"))
    context = F.array_join(F.transform(
        F.slice("parts", F.lit(1), F.col("length") - 1),
        lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    found = examples.select(
        conversation, "example", F.concat(context, target["head"]).alias("before"),
        target["body"].alias("body"), (target["role"] == REPLY_ROLE).alias("reply"))
    start = F.length("before").cast("long")
    return found.select(
        conversation, "example", F.concat("before", "body", F.lit(END)).alias("formatted"),
        F.when(F.col("reply"), start).alias("loss_start"),
        F.when(F.col("reply"), start + F.length("body")).alias("loss_end"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted example, as they were."""
    pieces = F.slice(F.split(formatted, r"<\|im_start\|>"), F.lit(2), F.size(F.split(formatted, r"<\|im_start\|>")))
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.replace(F.substring_index(piece, "\n", 1), F.lit(ROLE_LINE), F.lit("\n"))).alias("role"),
        unescape(F.regexp_extract(piece, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n\z", 1)).alias("text")))


def conversation_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What the examples hold, read back from them: one row of counts and digests per conversation."""
    loss = F.coalesce(unescape(F.expr("substring(formatted, int(loss_start) + 1, int(loss_end - loss_start))")), F.lit(""))
    whole = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        examples.groupBy(conversation).agg(
            F.max_by("formatted", "example").alias("formatted"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", loss.alias("loss")))),
                                     lambda e: e["loss"]), "").alias("loss"),
            F.sum(F.length("formatted")).cast("long").alias("formatted_chars"))
        .select(conversation, F.size(whole).cast("long").alias("n_turns"),
                F.sha2(F.array_join(whole, ""), 256).alias("turns_sha256"),
                F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                "formatted_chars"))
