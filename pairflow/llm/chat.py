"""Conversations as training windows of bounded length with a loss mask.

Running token counts cut a conversation between turns.  Every window starts
with the system turn and the last turns before it, up to a limit, so that the
model sees what came before; the new turns take what these leave of the
budget.  Only they count for the loss, so each answer is learnt once.  Everything is built-in DataFrame
functions.

A turn is written as ``### role: text</turn>`` and a newline.  A backslash
escapes the control strings inside texts, so that splitting a window at
``</turn>`` and undoing the escapes gives the turns back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 1024  # tokens of a window; a longer turn has a window of its own
HISTORY = 256  # repeated tokens, the system turn not counted; at most half the budget
END = "</turn>\n"
# Escaped strings in the order of escaping; the backslash comes first.
ESCAPES = (("\\", "\\b"), ("</turn>", "\\e"), ("###", "\\h"), (":", "\\c"))


def escape(value: Column, role: bool = False) -> Column:
    """``value`` without control strings; in a role the colon is one too.  Null becomes empty."""
    value = F.coalesce(value, F.lit(""))
    for plain, escaped in ESCAPES if role else ESCAPES[:3]:
        value = F.replace(value, F.lit(plain), F.lit(escaped))
    return value


def unescape(value: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        value = F.replace(value, F.lit(escaped), F.lit(plain))
    return value


def format_windows(turns: DataFrame, tokens: Column, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of the conversations in ``turns`` (conv_id, turn, role, text).

    Columns: ``conv_id``, ``window`` (from 1), ``text``, ``n_repeated``
    (turns at the front that an earlier window has) and ``loss``, the spans
    (start, end) of ``text`` that hold new assistant texts, in code points.
    Turns come in order of ``turn`` (null first), then role and text; repeated
    rows are turns of their own.  Null roles and texts count as empty.  Other
    columns are not carried.

    The tokens of a window's turns add up to at most ``budget``, unless one new
    turn doesn't fit beside the system turn; it then stands alone with it.  A
    system turn of more than a quarter of the budget isn't repeated.
    """
    if not 0 <= history <= budget / 2:
        raise ValueError("history may take at most half the budget")
    talk = Window.partitionBy("conv_id")
    order = talk.orderBy("place")
    role, text = escape(F.col("role"), role=True), escape(F.col("text"))
    rows = turns.select(
        "conv_id", F.coalesce(tokens, F.lit(0)).cast("bigint").alias("tokens"), F.coalesce("role", F.lit("")).alias("role"),
        F.concat(F.lit("### "), role, F.lit(": ")).alias("head"), text.alias("body"),
        F.row_number().over(talk.orderBy("turn", "role", "text")).alias("place"))
    rows = rows.withColumn("before", F.sum("tokens").over(order) - F.col("tokens"))
    system = (F.col("place") == 1) & (F.col("role") == "system") & (F.col("tokens") <= budget / 4)
    rows = rows.withColumn("system", system).withColumn(
        "room", F.lit(budget - history) - F.max(F.when(system, F.col("tokens")).otherwise(0)).over(talk))
    # Turns that start in the same half of the room and are no longer than it fill at most the room.
    half = F.col("room") / 2
    rows = rows.withColumn("cell", F.floor(F.col("before") / half)).withColumn("long", F.col("tokens") > half)
    begins = F.col("long") | F.lag("long", 1, True).over(order) | (F.col("cell") != F.lag("cell", 1, -1).over(order))
    rows = rows.withColumn("begins", begins.cast("int")).withColumn("window", F.sum("begins").over(order).cast("int"))
    rows = rows.withColumn("last", F.max("window").over(talk)).withColumn(
        "stop", F.max(F.col("before") + F.col("tokens")).over(Window.partitionBy("conv_id", "window")))
    following = F.col("window") + 1
    again = F.when(F.col("window") == F.col("last"), F.array().cast("array<int>")).when(
        F.col("system"), F.sequence(following, "last")).when(
        F.col("stop") - F.col("before") <= history, F.array(following)).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn("own", F.col("window")).withColumn("window", F.explode(F.concat(F.array("window"), again)))
    repeated = F.col("window") > F.col("own")
    new = F.sum(F.when(~repeated, F.col("tokens"))).over(Window.partitionBy("conv_id", "window"))
    rows = rows.withColumn("new", new).where(~repeated | F.col("system") | (F.col("new") <= F.col("room")))
    piece = F.concat("head", "body", F.lit(END))
    within = Window.partitionBy("conv_id", "window").orderBy("place")
    rows = rows.select(
        "conv_id", "window", "place", repeated.alias("repeated"), piece.alias("piece"), "role",
        (F.sum(F.length(piece)).over(within) - F.length("body") - len(END)).alias("start"), F.length("body").alias("size"))
    learnt = ~F.col("repeated") & (F.col("role") == "assistant")
    pieces = F.sort_array(F.collect_list(F.struct("place", "piece")))
    span = F.struct(F.col("start"), (F.col("start") + F.col("size")).alias("end"))
    return rows.groupBy("conv_id", "window").agg(
        F.array_join(F.transform(pieces, lambda p: p["piece"]), "").alias("text"),
        F.count_if("repeated").alias("n_repeated"),
        F.sort_array(F.collect_list(F.when(learnt, span))).alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """The conversations back from their windows: conv_id, ``turns`` (role, text) and ``learnt``, the text under the loss."""
    parts = F.split("text", END)
    new = F.slice(parts, F.col("n_repeated").cast("int") + 1, F.size(parts) - 1 - F.col("n_repeated").cast("int"))
    turns = F.transform(new, lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(5)), ": ", 1)).alias("role"),
        unescape(F.substr(p, F.length(F.substring_index(p, ": ", 1)) + 3)).alias("text")))
    learnt = F.transform("loss", lambda s: unescape(F.substr(F.col("text"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    rows = windows.select("conv_id", "window", turns.alias("turns"), F.array_join(learnt, "").alias("learnt"), F.length("text").alias("chars"))
    grouped = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("window", "turns", "learnt"))).alias("w"), F.sum("chars").alias("formatted_chars"))
    return grouped.select(
        "conv_id", F.flatten(F.transform("w", lambda w: w["turns"])).alias("turns"),
        F.array_join(F.transform("w", lambda w: w["learnt"]), "").alias("learnt"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Each conversation formatted and read back: counts and digests of its turns and of the text under the loss."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    back = read_windows(format_windows(turns, words))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
