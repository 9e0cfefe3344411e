"""Chat conversations as training text with a loss mask.

Messages hold typed parts. Text is escaped so that nothing a writer typed can
pass for a mark of the template; images, audio and documents become ordered
placeholders, whose references and expanded token counts are kept beside the
text. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"

#: Tokens for each unit of a part: image pixels, audio seconds, document pages.
TOKENS = {"image": 1 / 784, "audio": 25.0, "document": 600.0}

#: First characters of the template's marks and of other models' control strings.
_CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|</?SYS>>)"

PARTS = "array<struct<kind:string,text:string,ref:string,units:double>>"


def escaped(text: Column) -> Column:
    """Text in which every control string is broken by a backslash."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_parts(text: Column) -> Column:
    """A message of one text part; a null text is empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units"))).cast(PARTS)


def _flattened(part: Column) -> Column:
    """What a part contributes to the text, by its kind; an unknown kind counts as text."""
    out = escaped(F.coalesce(part["text"], F.lit("")))
    for kind in TOKENS:
        out = F.when(part["kind"] == kind, f"<|{kind}|>").otherwise(out)
    return out


def _joined(parts: Column) -> Column:
    """The parts with neighbouring texts made one, so that a control string split over them is seen whole."""
    text = F.struct(F.lit("text").alias("kind"), F.lit("").alias("text"), F.lit(None).cast("string").alias("ref"),
                    F.lit(None).cast("double").alias("units"))

    def is_text(part: Column) -> Column:
        return ~F.coalesce(part["kind"].isin(*TOKENS), F.lit(False))

    def add(done: Column, part: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = text.withField("text", F.concat(last["text"], F.coalesce(part["text"], F.lit(""))))
        return F.when(is_text(part) & F.coalesce(is_text(last), F.lit(False)) & (F.size(done) > 0), F.concat(
            F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(F.when(
                is_text(part), text.withField("text", F.coalesce(part["text"], F.lit("")))).otherwise(part))))
    return F.when(F.size(parts) > 1, F.aggregate(parts, F.array().cast(PARTS), lambda done, part: add(done, part).cast(PARTS))).otherwise(parts)


def _tokens(part: Column) -> Column:
    """Tokens that take the placeholder's place: at least one."""
    rate = F.lit(0.0)
    for kind, tokens in TOKENS.items():
        rate = F.when(part["kind"] == kind, F.lit(tokens)).otherwise(rate)
    return F.greatest(F.ceil(F.coalesce(part["units"], F.lit(0.0)) * rate), F.lit(1)).cast("long")


def formatted(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from ``messages`` (conv_id, turn, role, parts).

    Returns ``conv_id``, ``pieces`` (the formatted text in order, each piece with
    ``trained``: whether the loss counts it), and ``attachments`` (``kind``,
    ``ref``, ``tokens``, in the order of their placeholders). The loss counts the
    content of ``trained_role`` only, not its marks.

    Turns are ordered by ``turn``, ties by role and content; repeated rows are
    repeated turns. Null roles and texts are empty, a null conv_id is a
    conversation of its own, and other columns are ignored.
    """
    media = F.filter(F.coalesce("parts", F.array().cast(PARTS)), lambda p: F.coalesce(p["kind"].isin(*TOKENS), F.lit(False)))
    turns = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(_joined(F.coalesce("parts", F.array().cast(PARTS))), _flattened), "").alias("content"),
        F.transform(media, lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("tokens"))).alias("media"))
    turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "content", "media"))).alias("turns"))

    def piece(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(TURN), escaped(t["role"]), F.lit(CONTENT)), F.lit(False)),
        piece(t["content"], t["role"] == trained_role), piece(F.lit(END), F.lit(False)))))
    return turns.select("conv_id", pieces.alias("pieces"), F.flatten(F.col("turns.media")).alias("attachments"))


def whole_text(pieces: Column) -> Column:
    """The formatted conversation."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def turns_of(text: Column) -> Column:
    """Array of (role, content) read from a formatted conversation."""
    found = F.split(text, r"<\|end\|>")
    return F.transform(F.slice(found, 1, F.size(found) - 1), lambda t: F.struct(
        unescaped(F.substring_index(F.substring_index(t, CONTENT, 1), TURN, -1)).alias("role"),
        unescaped(F.substring_index(t, CONTENT, -1)).alias("content")))


def trained_text(pieces: Column) -> Column:
    """All text that the loss counts, as it was written."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["trained"]), lambda p: unescaped(p["text"])), "")
