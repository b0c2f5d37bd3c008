"""Format conversations as training windows with a loss mask.

A running sum of turn sizes cuts each conversation into spans of whole turns
that fit the budget.  Each span becomes one window: the system turn, as much
of the preceding turns as the history allowance holds, then the span's own
turns.  Only the assistant texts among the span's own turns carry loss, so a
text that is repeated as history is learned from once.

Markers look like ``<|end|>``.  Wherever a role or text contains ``<|``, or
``<~|`` and so on, one more ``~`` is put after the ``<``; taking one away
restores it, and no text can imitate a marker.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
BUDGET, HISTORY = 2048, 512


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", r"<~$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<~(~*)\|", r"<$1|")


def estimated_tokens(text: Column) -> Column:
    """About the tokens of a byte-level vocabulary, with those of the turn's markers."""
    return F.ceil(F.octet_length(text) / 4) + 8


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY,
                         token_count: Callable[[Column], Column] = estimated_tokens) -> DataFrame:
    """Training windows of all conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Returns ``conv_id``, ``window_no`` (ascending within the
    conversation, not gapless), ``text``, ``loss_spans`` (start and length in
    characters of ``text``) and ``n_repeated``, the turns at the start of the
    window that an earlier one holds as new.

    Turns are taken by ``turn``, then role and text; repeated rows are turns
    of their own, a null turn comes first, and a null role or text is empty.
    A null ``conv_id`` is one conversation.  A turn is never cut: one that
    exceeds the budget alone gets a window of its own.  ``token_count`` must
    be at least 1.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    numbered = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id", "role", "text", F.row_number().over(in_order).alias("at"))
    whole = Window.partitionBy("conv_id").orderBy("at")
    before = whole.rowsBetween(Window.unboundedPreceding, -1)
    leads = (F.col("at") == 1) & (F.col("role") == "system")
    piece = F.concat(F.lit(TURN), escape("role"), F.lit(TEXT), escape("text"), F.lit(END))
    sized = (numbered.withColumns({"leads": leads, "piece": piece, "tokens": token_count(F.col("text")).cast("long")})
             .withColumns({"system": F.first(F.when(F.col("leads"), F.col("piece"))).over(whole),
                           "room": F.greatest(F.lit(1), budget - history - F.coalesce(
                               F.first(F.when(F.col("leads"), F.col("tokens"))).over(whole), F.lit(0)))})
             .withColumn("start", F.coalesce(F.sum(F.when(~F.col("leads"), F.col("tokens"))).over(before), F.lit(0))))
    # Turns inside one stretch of `room` tokens share a window; one across a border has its own.
    last = F.when(F.col("leads"), F.col("start")).otherwise(F.col("start") + F.col("tokens") - 1)
    recent = Window.partitionBy("conv_id").orderBy("start").rangeBetween(-history, -1)
    earlier = F.collect_list(F.when(~F.col("leads"), F.struct("at", "piece"))).over(recent)
    spans = sized.withColumns({"first_room": F.floor(F.col("start") / F.col("room")),
                               "last_room": F.floor(last / F.col("room")), "earlier": earlier})
    own = F.struct("at", "role", "piece", F.length(escape("text")).alias("chars"))
    windows = spans.groupBy("conv_id", "first_room", "last_room").agg(
        F.min("at").alias("window_no"), F.sort_array(F.collect_list(own)).alias("own"),
        F.min_by("earlier", "at").alias("earlier"), F.first("system").alias("system"),
        F.max("leads").alias("has_system"))
    pieces = F.transform("own", lambda t: t["piece"])
    repeated = F.concat(F.when(F.col("has_system") | F.col("system").isNull(), F.array().cast("array<string>"))
                        .otherwise(F.array("system")),
                        F.transform(F.sort_array("earlier"), lambda t: t["piece"]))
    windows = windows.withColumns({"repeated": repeated, "pieces": pieces})
    # The end of each own turn's text, counted from the start of the window.
    ends = F.aggregate(
        F.col("own"), F.struct(F.length(F.array_join("repeated", "")).cast("long").alias("at"),
                               F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans")),
        lambda s, t: F.struct(
            (s["at"] + F.length(t["piece"])).alias("at"),
            F.when(t["role"] == "assistant", F.array_append(s["spans"], F.struct(
                (s["at"] + F.length(t["piece"]) - len(END) - t["chars"]).cast("long").alias("start"),
                t["chars"].cast("long").alias("length")))).otherwise(s["spans"]).alias("spans")),
        lambda s: s["spans"])
    return windows.select("conv_id", "window_no", F.array_join(F.concat("repeated", "pieces"), "").alias("text"),
                          ends.alias("loss_spans"), F.size("repeated").alias("n_repeated"))


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation, what :func:`format_conversations` wrote, taken from its output alone.

    ``turns`` holds each turn once as role, line break, text, line break;
    ``loss_text`` all text under the loss mask.  Both are in order, unescaped.
    """
    blocks = F.split("text", r"<\|end\|>", -1)
    new = F.slice(blocks, F.col("n_repeated") + 1, F.size(blocks) - 1 - F.col("n_repeated"))

    def turn(block: Column) -> Column:
        parts = F.split(F.substring(block, len(TURN) + 1, 2**31 - 1), r"<\|text\|>", 2)
        return F.concat(unescape(parts[0]), F.lit("\n"), unescape(parts[1]), F.lit("\n"))

    loss = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    part = F.struct("window_no", F.array_join(F.transform(new, turn), "").alias("turns"),
                    F.array_join(loss, "").alias("loss"))
    whole = windows.select("conv_id", part.alias("part"), (F.size(blocks) - 1 - F.col("n_repeated")).alias("n"),
                           F.length("text").alias("chars")).groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sort_array(F.collect_list("part")).alias("parts"),
        F.sum("chars").alias("formatted_chars"))
    return whole.select("conv_id", "n_turns", F.array_join(F.transform("parts", lambda p: p["turns"]), "").alias("turns"),
                        F.array_join(F.transform("parts", lambda p: p["loss"]), "").alias("loss_text"), "formatted_chars")


def format_report(turns: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and of its loss text, read back from the formatted windows."""
    return read_back(format_conversations(turns)).select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars")
