"""Training examples from conversations, in windows of bounded length.

A conversation longer than the budget becomes several windows. Prefix sums of
the turns' tokens choose where a window ends, always between two turns. Each
window starts with the conversation's system turn and repeats a limited number
of tokens of what was said before; only the assistant's texts that are new in
a window are under its loss mask, so each is learned exactly once.

The template is ``<|turn|>role<|text|>text<|end|>`` and a line end for each
turn. Where a role or text holds ``<|`` itself, with or without backslashes in
between, one more backslash goes in, and reading takes it out again. All other
text stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What counts as a token when windows are measured: a word, or any other visible character.
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
MARK_TOKENS = 4
SEGMENT = 256


def escape(text: Column) -> Column:
    """Text that can't be taken for a mark of the template."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _formatted(turn: Column) -> Column:
    return F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT), escape(turn["text"]), F.lit(END))


def _joined(parts: Column) -> Column:
    return F.array_join(parts, "")


def _starts(turns: Column, room: Column) -> Column:
    """Numbers of the turns that open a window: those at which the prefix sum leaves the room of the last one."""
    none = F.struct(F.array(F.lit(0)).alias("at"), F.lit(0).cast("bigint").alias("base"))

    def step(found: Column, k: Column) -> Column:
        turn = F.get(turns, k)
        full = (k > 0) & (turn["total"] - found["base"] > room)
        opened = F.struct(F.concat(found["at"], F.array(k)).alias("at"), (turn["total"] - turn["tokens"]).alias("base"))
        return F.when(full, opened).otherwise(found)

    return F.aggregate(F.sequence(F.lit(0), F.size(turns) - 1), none, step)["at"]


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """One row per window: conv_id, segment, window, formatted, new_begin, loss.

    ``turns`` needs conv_id, turn, role and text; rows with equal turn numbers
    are ordered by role and text, and repeated rows are all kept. A null role
    or text is empty; null turn numbers come first; rows without conv_id form
    one conversation. ``new_begin`` is where the turns begin that no earlier
    window has; ``loss`` lists (begin, length) of the texts to learn. Positions
    count code points from 0. A turn that exceeds the budget on its own has a
    window to itself and is not cut.

    A conversation's turns meet in one task, where they stream in order and are
    grouped into segments of 256, or more if a longer history asks for it. New
    turns of a window are from one segment; those that it repeats may be from
    the segment before.
    """
    size = max(SEGMENT, history // MARK_TOKENS + 1)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"))
    rows = rows.withColumn("tokens", F.regexp_count("text", F.lit(TOKEN)).cast("bigint") + MARK_TOKENS)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    system = F.when(F.col("role") == "system", F.struct("role", "text", "tokens"))
    rows = rows.select(
        "*", F.row_number().over(order).alias("n"), F.sum("tokens").over(so_far).alias("total"),
        F.first(system, ignorenulls=True).over(so_far).alias("system"),
    ).withColumn("own", F.floor((F.col("n") - 1) / size))
    begin = F.col("total") - F.col("tokens")
    ahead = order.rowsBetween(1, max(1, history // MARK_TOKENS))
    following = F.min(F.when((F.col("n") - 1) % size == 0, begin)).over(ahead)
    both = F.when(following - begin <= history, F.array("own", F.col("own") + 1)).otherwise(F.array("own"))
    rows = rows.withColumn("both", both).select("*", F.explode("both").alias("segment"))
    turn, new = F.struct("n", "role", "text", "tokens", "total"), F.col("own") == F.col("segment")
    segments = rows.groupBy("conv_id", "segment").agg(
        F.array_sort(F.collect_list(F.when(new, turn))).alias("turns"),
        F.array_sort(F.collect_list(F.when(~new, turn))).alias("earlier"),
        F.max_by("system", "n").alias("system"),
    )
    before = F.get("turns", F.lit(0))["total"] - F.get("turns", F.lit(0))["tokens"]
    relative = lambda turns: F.transform(turns, lambda t: t.withField("total", t["total"] - before))
    room = budget - history - F.coalesce(F.col("system.tokens"), F.lit(0))
    segments = segments.withColumn("earlier", relative("earlier")).withColumn("turns", relative("turns"))
    segments = segments.withColumn("starts", _starts(F.col("turns"), room))
    return _write(segments.select("*", F.posexplode("starts").alias("window", "start")), history)


def _write(windows: DataFrame, history: int) -> DataFrame:
    """The text and the loss mask of each window."""
    turns, start, window = F.col("turns"), F.col("start"), F.col("window")
    end = F.coalesce(F.get("starts", window + 1), F.size(turns))
    first = F.get(turns, start)
    repeated = F.filter(
        F.concat("earlier", F.slice(turns, 1, start)),
        lambda t: (first["total"] - first["tokens"] - t["total"] + t["tokens"] <= history) & (t["role"] != "system"),
    )
    new = F.slice(turns, start + 1, end - start)
    again = (window > 0) | (F.col("segment") > 0)
    head = F.when(again & F.col("system").isNotNull(), _formatted(F.col("system"))).otherwise("")
    windows = windows.select(
        "conv_id", "segment", "window", F.concat(head, _joined(F.transform(repeated, _formatted))).alias("old"),
        F.transform(new, lambda t: F.struct((t["role"] == "assistant").alias("learn"), F.length(escape(t["role"])).alias("role"),
                                            F.length(escape(t["text"])).alias("text"), _formatted(t).alias("all"))).alias("new"),
    )
    none = F.struct(
        F.length("old").alias("at"), F.array().cast("array<struct<begin:int,length:int>>").alias("spans"),
    )

    def step(found: Column, turn: Column) -> Column:
        begin = found["at"] + len(TURN) + turn["role"] + len(TEXT)
        span = F.array(F.struct(begin.alias("begin"), turn["text"].alias("length")))
        spans = F.when(turn["learn"], F.concat(found["spans"], span)).otherwise(found["spans"])
        return F.struct((found["at"] + F.length(turn["all"])).alias("at"), spans.alias("spans"))

    return windows.select(
        "conv_id", "segment", "window", F.concat("old", _joined(F.transform("new", lambda t: t["all"]))).alias("formatted"),
        F.length("old").alias("new_begin"), F.aggregate("new", none, step)["spans"].alias("loss"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Adds what a window's text says: ``new_turns`` (role, text) and ``learned``, the texts under the loss mask."""
    new = F.split(F.substr("formatted", F.col("new_begin") + 1), r"<\|end\|>\n")
    turns = F.transform(F.slice(new, 1, F.size(new) - 1), lambda t: F.split(F.substr(t, F.lit(len(TURN) + 1)), r"<\|text\|>"))
    part = lambda turn, k, name: unescape(F.get(turn, F.lit(k))).alias(name)
    return windows.withColumns({
        "new_turns": F.transform(turns, lambda t: F.struct(part(t, 0, "role"), part(t, 1, "text"))),
        "learned": F.transform("loss", lambda s: unescape(F.substr("formatted", s["begin"] + 1, s["length"]))),
    })


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, read back from its windows: turns and learned text as counts and digests.

    A digest covers the whole conversation, so this step holds one
    conversation's text at a time in memory.
    """
    read = read_windows(windows).select(
        "conv_id", F.struct("segment", "window").alias("at"), F.size("new_turns").alias("n"), F.length("formatted").alias("chars"),
        _joined(F.transform("new_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))).alias("turns"),
        _joined(F.col("learned")).alias("learned"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("at", "turns", "learned"))).alias("parts"),
    )
    learned = _joined(F.col("parts.learned"))
    return whole.select(
        "conv_id", "n_turns", F.sha2(_joined(F.col("parts.turns")), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )
