"""Chat formatting of turns with typed content parts, and the way back.

A turn holds ordered parts: text, or an attachment (image, audio, document).
One string is built per conversation::

    <|im_start|>role<|im_sep|>content<|im_end|>

Text stands in it with ``\\`` doubled and ``<|`` written as ``<\\|``, as is a ``|`` at
the start of a part, so no text can pose as a control string, not even in pieces. An attachment stands as one placeholder, such as
``<|image|>``; its reference and the number of tokens that it expands to are
recorded in order. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens per unit: an image tile, a second of sound, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}
START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """Text in which no control string can occur, nor with other texts beside it (null: empty)."""
    inside = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))
    return F.when(F.startswith(inside, F.lit("|")), F.concat(F.lit("\\"), inside)).otherwise(inside)


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def visited(parts: Column) -> Column:
    """Each part as it stands in the output: escaped text or a placeholder.

    A part of an unknown or null kind counts as text.
    """
    def visit(part: Column) -> Column:
        kind = part["kind"]
        return F.when(kind.isin(*TOKENS_PER_UNIT), F.concat(F.lit("<|"), kind, F.lit("|>"))).otherwise(
            escaped(part["text"]))
    return F.transform(parts, visit)


def attachments(parts: Column, tokens_per_unit: Mapping[str, int]) -> Column:
    """The attachments among the parts: kind, ref and expanded tokens (one unit at least)."""
    rate = F.create_map(*[F.lit(x) for pair in tokens_per_unit.items() for x in pair])
    return F.transform(
        F.filter(parts, lambda p: p["kind"].isin(*tokens_per_unit)),
        lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), (
            F.greatest(F.coalesce(p["units"], F.lit(1)), F.lit(1)).cast("long") * rate[p["kind"]]).alias("tokens")))


def format_conversations(turns: DataFrame, tokens_per_unit: Mapping[str, int] = TOKENS_PER_UNIT) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans, attachments.

    ``turns`` has conv_id, turn, role and ``parts``, an array of structs (kind,
    text, ref, units). Turns stand in order of turn, nulls first; equal ones by
    role and content. A null role or text counts as empty, null parts as none.
    ``loss_spans`` has start (from 0) and length, in characters, of the content
    of each assistant turn. Rows with a null conv_id form one conversation;
    other columns are ignored, and no rows give no rows.
    """
    parts = F.coalesce("parts", F.array().cast(turns.schema["parts"].dataType))
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(visited(parts), "").alias("content"),
        attachments(parts, tokens_per_unit).alias("attached"))
    head = F.concat(F.lit(START), escaped(F.col("role")), F.lit(SEP))
    rows = rows.withColumn("head", F.length(head)).withColumn(
        "piece", F.concat(head, F.col("content"), F.lit(END)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content", F.to_json("attached"))
    placed = rows.withColumn("n", F.row_number().over(order)).withColumn("start", F.coalesce(
        F.sum(F.length("piece").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "n", "piece", "role", "attached", F.struct(
            (F.col("start") + F.col("head")).alias("start"), F.length("content").alias("length")).alias("span"),
    ))).alias("turns"))
    return whole.select(
        "conv_id", F.array_join("turns.piece", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["span"]).alias("loss_spans"),
        F.flatten("turns.attached").alias("attachments"))


def turns_read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation: role and parts (kind, text).

    Neighbouring text parts come back as one, and empty ones not at all.
    """
    kinds = "|".join(TOKENS_PER_UNIT)
    between = rf"(?=<\|(?:{kinds})\|>)|(?<=<\|(?:{kinds})\|>)"

    def part(piece: Column) -> Column:
        kind = F.regexp_extract(piece, rf"^<\|({kinds})\|>$", 1)
        return F.struct(F.when(kind == "", F.lit("text")).otherwise(kind).alias("kind"),
                        F.when(kind == "", unescaped(piece)).alias("text"))

    def turn(piece: Column) -> Column:
        sides = F.split(piece, r"<\|im_sep\|>")
        return F.struct(
            unescaped(F.substr(sides[0], F.lit(len(START) + 1))).alias("role"),
            F.transform(F.filter(F.split(sides[1], between), lambda p: p != ""), part).alias("parts"))

    return F.transform(F.filter(F.split(formatted, r"<\|im_end\|>"), lambda p: p != ""), turn)


def text_of(parts: Column) -> Column:
    """The texts of read-back parts, joined."""
    return F.array_join(F.transform(parts, lambda p: F.coalesce(p["text"], F.lit(""))), "")


def loss_text(formatted: Column, spans: Column) -> Column:
    """The unescaped text under the loss mask, with nothing between the spans."""
    return F.array_join(F.transform(spans, lambda s: unescaped(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"]))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Checksums of formatted conversations, taken from the output itself.

    Columns: conv_id, n_turns, turns_sha256 (role, line feed, text, line feed per
    turn), loss_chars, loss_sha256, formatted_chars, n_attachments, extra_tokens.
    """
    read = formatted.withColumn("turns", turns_read_back(F.col("formatted"))).withColumn(
        "loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), text_of(t["parts"]), F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(listed, "UTF-8"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.encode("loss", "UTF-8"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").alias("n_attachments"),
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("extra_tokens"))


def text_parts(text: Column) -> Column:
    """A plain text as the parts of a turn."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            none.cast("string").alias("ref"), none.cast("int").alias("units")))
