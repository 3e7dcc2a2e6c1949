"""Format conversations as training texts of bounded size, each reply a target once.

Prefix sums of the turns' tokens lay a conversation on a line cut into cells.  The
turns inside one cell form a window, and so does a turn that crosses a cell's end,
so windows are found without walking the conversation.  A reply and the turn before it
are placed as one if both fit.  Each window repeats the
system turn and the last turns before it, within a limit, as context; only replies
that no earlier window had are targets of the loss.

Turns are written `<|turn|>role<|text|>text<|end|>`.  Control strings inside roles and
texts get a backslash after their first character, which reading takes off again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What no text may hold as it is: the marks above, and those of other common templates.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
TURN_TOKENS = 4
BLOCK = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2")


def estimated_tokens(text: Column) -> Column:
    """Letters and digits in runs of up to six, and other marks one by one."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,6}|[^\p{L}\p{N}\s]"))


def _placed(turns: DataFrame) -> DataFrame:
    """Add each turn's first token position and its neighbours' role and tokens; long conversations are summed in blocks of turns."""
    side, order = F.struct("role", "tokens"), F.struct("turn", "role", "text")
    whole = Window.partitionBy("conversation").orderBy("block")
    by_block = Window.partitionBy("conversation").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conversation", "block").agg(
        F.sum("tokens").alias("sum"), F.min_by(side, order).alias("first"), F.max_by(side, order).alias("last")
    )
    blocks = blocks.select(
        "conversation", "block", F.coalesce(F.sum("sum").over(by_block), F.lit(0)).alias("before"),
        F.lag("last").over(whole).alias("block_previous"), F.lead("first").over(whole).alias("block_next"),
    )
    ordered = Window.partitionBy("conversation", "block").orderBy("turn", "role", "text")
    summed = turns.withColumns(
        {
            "start": F.coalesce(F.sum("tokens").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            "previous": F.lag(side).over(ordered),
            "next": F.lead(side).over(ordered),
        }
    )
    return summed.join(blocks, ["conversation", "block"]).withColumns(
        {"start": F.col("start") + F.col("before"), "previous": F.coalesce("previous", "block_previous"), "next": F.coalesce("next", "block_next")}
    ).drop("before", "block", "turn", "block_previous", "block_next")


def format_conversations(
    rows: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    *,
    budget: int = 2048,
    history: int = 512,
    tokens=estimated_tokens,
) -> DataFrame:
    """Return a row for each window: `conversation`, `window`, `text`, `repeated`, `targets`, `tokens`.

    `repeated` counts the leading turns that an earlier window has; `targets` lists start
    (from 0) and length in characters of the texts under the loss.  Null texts and roles
    count as empty; rows of one turn number are ordered by role and text, a null turn
    comes first.  A window exceeds the budget only if one turn does so together with the
    system turn: turns are never cut.  Rows without a conversation take no part.
    """
    turns = rows.select(
        F.col(conversation).alias("conversation"),
        F.coalesce(F.col(turn).cast("long"), F.lit(-(1 << 62))).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    ).withColumns({"block": F.floor(F.col("turn") / BLOCK), "tokens": (tokens(F.col("text")) + TURN_TOKENS).cast("long")})
    placed = _placed(turns).withColumn("system", (F.col("start") == 0) & (F.col("role") == "system"))
    system = placed.where("system").select("conversation", F.col("tokens").alias("system_tokens"), F.col("text").alias("system_text"))
    left = F.lit(budget) - F.coalesce("system_tokens", F.lit(0))
    least = F.when(left > 0, F.least(left, F.lit(budget // 4))).otherwise(budget // 4)
    placed = placed.join(system.drop("system_text"), "conversation", "left").withColumns({"left": left, "room": F.greatest(left - history, least)})

    def pair(question: Column, reply: Column) -> Column:
        fits = question["tokens"] + reply["tokens"] <= F.col("left")
        return F.coalesce(~question["role"].isin("assistant", "system") & (reply["role"] == "assistant") & fits, F.lit(False))

    own = F.struct("role", "tokens")
    asks, answers = pair(own, F.col("next")), pair(F.col("previous"), own)
    begin = F.when(answers, F.col("start") - F.col("previous.tokens")).otherwise(F.col("start"))
    end = F.col("start") + F.col("tokens") + F.when(asks, F.col("next.tokens")).otherwise(0)
    cell = F.floor(begin / F.col("room"))
    crosses = F.floor((end - 1) / F.col("room")) > cell
    placed = placed.withColumn("window", 2 * cell + crosses.cast("int")).drop("system_tokens", "previous", "next")
    starts = placed.groupBy("conversation", "window").agg(
        F.min("start").alias("first"), F.least(F.lit(history), F.first("left") - F.sum("tokens")).alias("reach")
    )
    fresh = placed.select("conversation", "window", "start", "role", "text", "tokens", F.lit(False).alias("again"))
    last = 2 * F.floor((F.col("start") + F.greatest(F.least(F.lit(history), F.col("left")), F.lit(0))) / F.col("room")) + 1
    earlier = (
        placed.where(~F.col("system") & (last > F.col("window")))
        .withColumn("window", F.explode(F.sequence(F.col("window") + 1, last)))
        .join(starts, ["conversation", "window"])
        .where(F.col("first") - F.col("start") <= F.col("reach"))
        .select("conversation", "window", "start", "role", "text", "tokens", F.lit(True).alias("again"))
    )
    heads = (
        starts.where("first > 0")
        .join(system, "conversation")
        .select("conversation", "window", F.lit(0).cast("long").alias("start"), F.lit("system").alias("role"), F.col("system_text").alias("text"), F.col("system_tokens").alias("tokens"), F.lit(True).alias("again"))
    )
    written = fresh.unionByName(earlier).unionByName(heads).withColumns(
        {"head": F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)), "body": escape(F.col("text"))}
    )
    written = written.withColumn("piece", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("conversation", "window").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    written = written.withColumn("at", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head"))
    target = F.when(~F.col("again") & (F.col("role") == "assistant"), F.struct(F.col("at").cast("int").alias("start"), F.length("body").alias("length")))
    return (
        written.groupBy("conversation", "window")
        .agg(
            F.array_join(F.array_sort(F.collect_list(F.struct("start", "piece")))["piece"], "").alias("text"),
            F.sum(F.col("again").cast("int")).cast("int").alias("repeated"),
            F.array_sort(F.collect_list(target)).alias("targets"),
            F.sum("tokens").alias("tokens"),
        )
        .withColumnRenamed("conversation", conversation)
    )


def read_turns(text: Column, repeated: Column) -> Column:
    """The role and text of the turns that a window has first, taken from its text."""
    pieces = F.split(text, r"<\|turn\|>")
    own = F.slice(pieces, repeated + 2, F.size(pieces))
    return F.transform(
        own,
        lambda x: F.struct(
            unescape(F.substring_index(x, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(x, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def conversation_digests(windows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Read conversations back from their windows: digests of all turns and of all text under the loss."""
    turns = read_turns(F.col("text"), F.col("repeated"))
    masked = F.transform("targets", lambda t: unescape(F.substring(F.col("text"), t["start"] + 1, t["length"])))
    read = windows.withColumn("turns", turns).select(
        conversation,
        "window",
        F.size("turns").alias("n"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        F.array_join(masked, "").alias("loss"),
        F.length("text").alias("chars"),
    )
    whole = read.groupBy(conversation).agg(
        F.sum("n").alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("window", "turns", "loss"))).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_windows"),
    )
    loss = F.array_join(F.col("parts.loss"), "")
    return whole.select(
        conversation,
        "n_turns",
        F.sha2(F.array_join(F.col("parts.turns"), ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )
