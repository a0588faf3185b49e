"""Format conversations as training windows of bounded length.

A running sum of turn tokens cuts each conversation into spans of whole turns. A
window starts with the conversation's system turn, repeats the last turns before
its span up to a limit, and goes on with the span. Only assistant texts of the
span are learnt from; what is repeated is masked, so every assistant text counts
once over all windows.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Strings in a text that
look like control marks of this or other common chat templates get a backslash
after their first bracket, and one more if they have some already, so the text can
be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN_TOKENS = 1024
HISTORY_TOKENS = 256
TURN_TOKENS = 4

_MARK = r"(?=\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARK, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _MARK, r"$1$2")


def format_windows(
    conversations: DataFrame,
    span_tokens: int = SPAN_TOKENS,
    history_tokens: int = HISTORY_TOKENS,
) -> DataFrame:
    """Windows of ``conversations(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``window`` (in order), ``formatted``, ``n_repeated`` (leading
    turns that an earlier window has too) and ``loss_spans`` (``begin`` and
    ``length`` in characters of each text to learn from). Tokens are counted as
    words plus a few marks for each turn. A turn is never cut, so a span exceeds its
    limit by at most one turn. Turns follow ``turn`` with nulls first, then role and
    text; repeated turns are kept. Null roles and texts count as empty.
    """
    turns = conversations.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    tokens = F.regexp_count("text", F.lit(r"\S+")) + TURN_TOKENS
    turns = turns.withColumns({"tokens": tokens.cast("long"), "at": F.row_number().over(order)})
    before = Window.partitionBy("conv_id").orderBy("at")
    whole = before.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turns = turns.withColumn("end", F.sum("tokens").over(before)).withColumns(
        {
            "span": F.floor((F.col("end") - F.col("tokens")) / span_tokens),
            "opening": F.first(
                F.when(F.col("role") == "system", F.col("text")), ignorenulls=True
            ).over(whole),
        }
    )
    next_start = (F.col("span") + 1) * span_tokens
    repeats = (F.col("end") > next_start - history_tokens) & (F.col("at") > 1)
    placed = turns.withColumn(
        "window",
        F.explode(
            F.when(repeats, F.array("span", F.col("span") + 1)).otherwise(F.array("span"))
        ),
    )
    new = F.col("window") == F.col("span")
    windows = (
        placed.groupBy("conv_id", "window")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", new.alias("new"), "role", "text"))).alias("own"),
            F.first("opening").alias("opening"),
            F.max(new).alias("any_new"),
        )
        .where("any_new")
    )
    return _written(windows)


def _written(windows: DataFrame) -> DataFrame:
    system = F.array(
        F.struct(
            F.lit(0).alias("at"),
            F.lit(False).alias("new"),
            F.lit("system").alias("role"),
            F.col("opening").alias("text"),
        )
    )
    has_system = F.exists("own", lambda t: (t["role"] == "system") & (t["text"] == F.col("opening")))
    kept = F.col("opening").isNull() | has_system
    turns = F.when(kept, F.col("own")).otherwise(F.concat(system, "own"))
    pieces = F.transform(
        turns,
        lambda t: F.struct(
            F.concat(F.lit("<|turn|>"), escape(t["role"]), F.lit("<|text|>")).alias("head"),
            escape(t["text"]).alias("body"),
            t["new"].alias("new"),
            (t["new"] & (t["role"] == "assistant")).alias("learnt"),
        ),
    )
    windows = windows.select("conv_id", "window", pieces.alias("pieces"))
    start = F.struct(
        F.lit(0).alias("end"), F.array().cast("array<struct<begin:int,length:int>>").alias("spans")
    )

    def add(done: Column, piece: Column) -> Column:
        begin = done["end"] + F.length(piece["head"])
        length = F.length(piece["body"])
        span = F.array(F.struct(begin.alias("begin"), length.alias("length")))
        return F.struct(
            (begin + length + len("<|end|>")).alias("end"),
            F.when(piece["learnt"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    return windows.select(
        "conv_id",
        "window",
        F.array_join(
            F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("<|end|>"))), ""
        ).alias("formatted"),
        F.size(F.filter("pieces", lambda p: ~p["new"])).alias("n_repeated"),
        F.aggregate("pieces", start, add, lambda done: done["spans"]).alias("loss_spans"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Restore conversations from formatted windows, to check or to reuse them.

    Returns ``conv_id``, ``n_turns``, ``dialogue`` (role, line break, text and line
    break of every turn), ``learnt`` (all text under the loss mask) and
    ``formatted_chars``.
    """
    written = F.split("formatted", r"<\|end\|>", -1)
    own = F.slice(written, F.col("n_repeated") + 1, F.size(written) - 1 - F.col("n_repeated"))
    texts = F.transform(
        own,
        lambda turn: F.concat(
            unescape(F.regexp_extract(turn, r"(?s)^<\|turn\|>(.*?)<\|text\|>", 1)),
            F.lit("\n"),
            unescape(F.regexp_replace(turn, r"(?s)^<\|turn\|>.*?<\|text\|>", "")),
            F.lit("\n"),
        ),
    )
    learnt = F.transform(
        "loss_spans",
        lambda s: unescape(F.substring(F.col("formatted"), s["begin"] + 1, s["length"])),
    )
    read = windows.select(
        "conv_id",
        "window",
        F.size(own).cast("long").alias("turns"),
        F.array_join(texts, "").alias("dialogue"),
        F.array_join(learnt, "").alias("learnt"),
        F.length("formatted").cast("long").alias("chars"),
    )
    parts = F.sort_array(F.collect_list(F.struct("window", "dialogue", "learnt")))
    joined = read.groupBy("conv_id").agg(
        F.sum("turns").alias("n_turns"), parts.alias("parts"), F.sum("chars").alias("formatted_chars")
    )
    return joined.select(
        "conv_id",
        "n_turns",
        F.array_join("parts.dialogue", "").alias("dialogue"),
        F.array_join("parts.learnt", "").alias("learnt"),
        "formatted_chars",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the windows."""
    read = read_windows(format_windows(conversations))
    return read.select(
        "conv_id",
        "n_turns",
        F.sha2("dialogue", 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )
