r"""Format conversations as training examples, one for each reply.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only the reply is trained on. A conversation that doesn't end with
a reply gets one more example without one, so no turn is lost. A turn reads
``<|im_start|>role\ntext<|im_end|>\n``. Where a text itself holds ``<|``, or
``<`` and backslashes before ``|``, one backslash is put in between; taking one
away restores the text. Roles are URL-encoded. Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_START, _END, REPLY_ROLE = "<|im_start|>", "<|im_end|>\n", "assistant"


def escape(text: Column) -> Column:
    """Text without control strings."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_examples(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Training examples from rows (key, turn, role, text).

    Returns key, ``example`` (from 0), ``formatted``, ``loss_start`` and
    ``loss_end`` (characters of ``formatted``; equal if nothing is trained on)
    and ``last``, true for the example that holds the whole conversation.
    Turns are ordered by turn, then role and text, null first; repeated rows
    stay. Null roles and texts count as empty. Rows with a null key form one
    conversation. An example holds all it is trained with, so one row is as
    long as its conversation.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy(key).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = ordered.select(
        key, F.transform("turns", lambda t: t["role"] == REPLY_ROLE).alias("replies"),
        F.transform("turns", lambda t: F.concat(F.lit(_START), F.url_encode(t["role"]), F.lit("\n"), escape(t["text"]), F.lit(_END))).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.get("replies", i - 1) | (i == F.size("turns")))
    examples = written.select(key, "turns", "replies", F.posexplode(ends).alias("example", "end"))
    formatted = examples.select(
        key, "example", F.array_join(F.slice("turns", 1, F.col("end")), "").alias("formatted"),
        F.when(F.get("replies", F.col("end") - 1), F.length(F.get("turns", F.col("end") - 1))).alias("_reply"),
        (F.col("end") == F.size("turns")).alias("last"))
    loss_end = F.length("formatted") - len(_END)
    head = len(_START) + len(REPLY_ROLE) + 1
    return formatted.select(
        key, "example", "formatted", F.coalesce(F.length("formatted") - F.col("_reply") + head, loss_end).alias("loss_start"),
        loss_end.alias("loss_end"), "last")


def read_examples(examples: DataFrame, key: str = "conv_id") -> DataFrame:
    """Conversations read back from their examples.

    Returns key, ``turns`` (array of role and text), ``trained`` (the unescaped
    text under the loss masks, in order, nothing between) and ``formatted_chars``.
    """
    reply = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    grouped = examples.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("example", unescape(reply).alias("text")))).alias("replies"),
        F.max(F.when(F.col("last"), F.col("formatted"))).alias("whole"),
        F.sum(F.length("formatted").cast("long")).alias("formatted_chars"))
    written = F.split("whole", r"<\|im_end\|>\n")
    header = lambda t: F.substring_index(t, "\n", 1)
    turn = lambda t: F.struct(
        F.url_decode(F.substring(header(t), len(_START) + 1, 1 << 30)).alias("role"),
        unescape(F.substring(t, F.length(header(t)) + 2, F.lit(2**31 - 1))).alias("text"))
    return grouped.select(
        key, F.transform(F.slice(written, 1, F.size(written) - 1), turn).alias("turns"),
        F.array_join(F.transform("replies", lambda r: r["text"]), "").alias("trained"), "formatted_chars")


def conversation_digests(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Format conversations, read them back, and return sizes and digests of what came back."""
    back = read_examples(format_examples(turns, key), key)
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        key, F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
