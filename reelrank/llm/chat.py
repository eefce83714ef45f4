"""Format conversations into windows of a token budget, with a loss mask over what the model should learn.

Prefix sums of the turns' tokens deal the turns to windows without looking at the windows before.
Each window repeats the system turn and a limited history as context; every assistant turn is new,
and so under the loss mask, in exactly one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# what may stand for a turn or its end in common chat templates: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>
_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>)"
_TURN_TOKENS = 3


def escape(text: Column) -> Column:
    """Put one backslash behind the first character of every control string, so that none is left."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def token_estimate(text: Column) -> Column:
    """Words and single signs, the default measure of a turn."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")).cast("long")


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """One row per window: (conv_id, window, text, loss, repeated).

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  ``loss`` lists the
    (start, length) of the new assistant texts within ``text``, in characters; ``repeated`` is the
    number of leading turns repeated from earlier windows.  The system turn and the latest turns
    of at most ``history`` tokens are repeated; new turns get the rest of the ``budget``.  Turns
    are never cut: one that is too long for a window has its own.  Turns go by number, then role
    and text, nulls first; null roles and texts count as empty, null conv_ids are one conversation.
    """
    conversation = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("body"))
    turns = turns.withColumn("tokens", token_estimate(F.col("body")) + _TURN_TOKENS)
    turns = turns.withColumns({
        "no": F.row_number().over(conversation),
        "before": F.sum("tokens").over(conversation.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"),
        "system": F.first(F.struct("role", "body", "tokens")).over(conversation),
    })
    turns = turns.withColumn("system", F.when(F.col("system.role") == "system", F.col("system")))
    room = F.greatest(F.lit(budget - history) - F.coalesce("system.tokens", F.lit(0)), F.lit(1))
    # a turn inside one stretch of ``room`` tokens goes to the window of that stretch, one that crosses into the next stands alone
    first, last = F.floor(F.col("before") / room), F.floor((F.col("before") + F.col("tokens") - 1) / room)
    turns = turns.withColumn("window", 2 * first + F.when(first == last, 0).otherwise(1))
    turns = turns.withColumn("opens", F.when(F.lag("window", 1, -1).over(conversation) != F.col("window"), F.col("window")))
    # a window repeats the turns that begin at most ``history`` tokens before its first new turn
    reach = Window.partitionBy("conv_id").orderBy("before").rangeBetween(1, history)
    turns = turns.withColumn("later", F.collect_list("opens").over(reach))
    turns = turns.withColumn("into", F.explode(F.concat(F.array("window"), "later")))
    windows = turns.groupBy("conv_id", F.col("into").alias("window")).agg(
        F.sort_array(F.collect_list(F.struct("no", "role", "body", (F.col("into") == F.col("window")).alias("new")))).alias("turns"),
        F.first("system").alias("system"))
    # the system turn leads unless the repeated history already begins with it
    system = F.struct(F.lit(1).alias("no"), F.col("system.role").alias("role"), F.col("system.body").alias("body"), F.lit(False).alias("new"))
    turns_in = F.when(F.col("system").isNotNull() & (F.col("turns")[0]["no"] > 1), F.concat(F.array(system), "turns")).otherwise(F.col("turns"))
    pieces = F.transform(turns_in, lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"]), F.lit(SEPARATOR)).alias("head"), escape(t["body"]).alias("body"),
        t["new"].alias("new"), (t["new"] & (t["role"] == "assistant")).alias("learn")))
    windows = windows.select("conv_id", "window", pieces.alias("pieces"))
    spans = F.aggregate(
        "pieces", F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["head"]) + F.length(p["body"]) + len(END)).alias("at"),
            F.when(p["learn"], F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length"))))).otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return windows.select(
        "conv_id", "window",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("text"),
        spans.alias("loss"),
        F.size(F.filter("pieces", lambda p: ~p["new"])).alias("repeated"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: (conv_id, window, turns, learned, chars), repeated turns left out, texts as they were."""
    parts = F.slice(F.split("text", _literal(START)), F.col("repeated") + 2, F.size(F.split("text", _literal(START))))
    turns = F.transform(parts, lambda p: F.struct(
        unescape(F.split(p, _literal(SEPARATOR))[0]).alias("role"),
        unescape(F.regexp_replace(F.split(p, _literal(SEPARATOR))[1], _literal(END) + r"\z", "")).alias("text")))
    learned = F.transform("loss", lambda s: unescape(F.substring("text", s["start"] + 1, s["length"])))
    return windows.select("conv_id", "window", turns.alias("turns"), learned.alias("learned"), F.length("text").alias("chars"))


def _literal(marker: str) -> str:
    return r"\Q" + marker + r"\E"
