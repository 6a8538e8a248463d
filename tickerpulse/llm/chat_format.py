"""Conversations as one marked text each, with a loss mask, and back again without loss.

A turn is ``<|im_start|>role``, a line end, its text, ``<|im_end|>`` and a line end.
Every turn is first written as it is and read back by the parser. Where the turn read
back differs, its content conflicts with the marks; it is written again with escapes:
one more backslash between each ``<`` and ``|`` that only backslashes separate, and a
line end in a role as ``<|n|>``. The parser takes the escapes out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|n|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted text: an array of structs of role and text.

    A piece that breaks the grammar gives a turn of nulls.
    """
    def turn(piece):
        role = F.substring_index(piece, "\n", 1)
        body = F.substr(piece, F.length(role) + 2)
        text = F.substr(body, F.lit(1), F.length(body) - len(END))
        whole = piece.contains("\n") & body.endswith(END) & ~text.contains(END.strip())
        return F.struct(F.when(whole, unescape(F.replace(role, F.lit(LINE), F.lit("\n")))).alias("role"), F.when(whole, unescape(text)).alias("text"))

    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order, without escapes."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def format_chats(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Format each conversation and mark what a model learns to say.

    turns: ``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored.
    Returns ``conv_id``, ``n_turns``, ``formatted`` and ``loss_spans``, an array of
    structs of start and length in characters of ``formatted``: the texts of the turns
    of ``learned_role``. The query fails if a conversation can't be read back.

    Turns stand in the order of ``turn``, nulls first, ties by role and text. Null roles
    and texts count as empty. Repeated rows are repeated turns. Rows without conv_id form
    one conversation. An empty table gives an empty result.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = render_turn(F.col("role"), F.col("text"))
    exact = parse_chat(plain) == F.array(F.struct("role", "text"))
    escaped_role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE))
    rows = (rows.withColumn("exact", exact)
            .withColumn("shown_role", F.when(F.col("exact"), F.col("role")).otherwise(escaped_role))
            .withColumn("shown_text", F.when(F.col("exact"), F.col("text")).otherwise(escape(F.col("text"))))
            .withColumn("shown", render_turn(F.col("shown_role"), F.col("shown_text"))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    end = F.sum(F.length("shown").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    length = F.length("shown_text").cast("long")
    rows = rows.select("conv_id", F.struct(
        F.row_number().over(order).alias("place"), "shown", "role", "text",
        F.struct((end - len(END) - length).alias("start"), length.alias("length")).alias("span")).alias("turn"))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    chats = chats.withColumn("formatted", F.array_join("turns.shown", ""))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    spans = F.transform(F.filter("turns", lambda t: t["role"] == learned_role), lambda t: t["span"])
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.when(parse_chat(F.col("formatted")) == source, F.col("formatted"))
                        .otherwise(F.raise_error(F.lit("a conversation can't be read back from its format"))).alias("formatted"),
                        spans.alias("loss_spans"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: digests of their turns and of the text under the loss mask."""
    said = F.array_join(F.transform(parse_chat(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.withColumn("loss", loss_text(F.col("formatted"), F.col("loss_spans")))
            .select("conv_id", F.size(parse_chat(F.col("formatted"))).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
