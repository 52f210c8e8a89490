"""Formatting conversations for training, in built-in Spark expressions.

A message is a list of typed parts. Text is escaped and kept; images, audio and
documents become placeholders in their place, with an attachment record each and the
number of tokens that a model puts there. A conversation is one string of turns

    <|turn|>role<|text|>content<|end|>

with the spans that count towards the loss: the contents of assistant turns. Text
that looks like a control string gets a backslash after its ``<``, which reading back
takes out again, so every text survives and none can open or end a turn.

Defined results: null texts and roles are empty; turns come in order of ``turn``, equal
ones by role and content; a conversation without an assistant has no loss spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PART = ("struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>")
# Tokens that stand for an attachment: a patch of an image, a second of audio, a page.
PATCH_PIXELS, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 1024


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A message of one text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text")).cast("struct<kind: string, text: string>"))


def flatten_parts(parts: Column) -> Column:
    """Content with a placeholder for each part that isn't text.

    Neighbouring texts are joined before they are escaped, since two halves can make a control string.
    """
    empty = F.lit("")

    def add(state: Column, p: Column) -> Column:
        is_text = F.coalesce(p.kind == "text", F.lit(False))
        return F.struct(F.when(is_text, state.done).otherwise(F.concat(state.done, escape(state.said), F.lit("<|"), F.coalesce(p.kind, empty), F.lit("|>"))).alias("done"),
                        F.when(is_text, F.concat(state.said, F.coalesce(p.text, empty))).otherwise(empty).alias("said"))

    return F.aggregate(parts, F.struct(empty.alias("done"), empty.alias("said")), add, lambda state: F.concat(state.done, escape(state.said)))


def attachments(parts: Column) -> Column:
    """The parts that placeholders stand for, in order: (kind, uri, n_tokens); unknown sizes count one token."""
    patches = lambda side: F.ceil(side / PATCH_PIXELS)
    others = F.filter(parts, lambda p: p.kind != "text")
    return F.transform(others, lambda p: F.struct(
        p.kind.alias("kind"), p.uri.alias("uri"),
        F.coalesce(F.when(p.kind == "image", patches(p.height) * patches(p.width))
                   .when(p.kind == "audio", F.ceil(p.seconds * TOKENS_PER_SECOND))
                   .when(p.kind == "document", p.pages * TOKENS_PER_PAGE), F.lit(1)).cast("long").alias("n_tokens")))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans`` (start, end in code points).

    ``messages`` has conv_id, turn, role and flattened ``content``. If it has ``attachments`` too, the
    result lists those of all turns, in the order of their placeholders.
    """
    kept = ["attachments"] if "attachments" in messages.columns else []
    message = F.struct("turn", escape(F.col("role")).alias("role"), F.coalesce("content", F.lit("")).alias("content"), *kept)
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(message)).alias("turns"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        start = state.at + len(TURN) + F.length(t.role) + len(TEXT)
        end = start + F.length(t.content)
        span = F.when(t.role == "assistant", F.array(F.struct(start.alias("start"), end.alias("end")))) \
            .otherwise(F.array().cast("array<struct<start: int, end: int>>"))
        return F.struct((end + len(END)).alias("at"), F.concat(state.spans, span).alias("spans"))

    whole = F.array_join(F.transform("turns", lambda t: F.concat(F.lit(TURN), t.role, F.lit(TEXT), t.content, F.lit(END))), "")
    listed = [F.flatten(F.filter(F.col(f"turns.{c}"), lambda x: x.isNotNull())).alias(c) for c in kept]
    return turns.select("conv_id", whole.alias("formatted"), F.aggregate("turns", none, add, lambda s: s.spans).alias("loss_spans"), *listed)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text)."""
    whole = F.split(formatted, r"<\|end\|>", -1)

    def turn(t: Column) -> Column:
        halves = F.split(F.substring(t, F.lit(len(TURN) + 1), F.length(t)), r"<\|text\|>", 2)
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(F.slice(whole, F.lit(1), F.size(whole) - 1), turn)


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s.start + 1, s.end - s.start))), "")


def round_trip(messages: DataFrame) -> DataFrame:
    """Format text messages (conv_id, turn, role, text) and sum up what can be read back from the result."""
    content = messages.withColumn("content", flatten_parts(text_part(F.col("text"))))
    read = format_conversations(content).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
