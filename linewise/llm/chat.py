"""Conversations as training windows of bounded length.

Prefix sums of turn tokens cut a conversation into spans of whole turns. Each
span becomes one window: the system turn, a few turns of history, then the
span's own turns. The loss mask covers the assistant texts of the span's own
turns only, so every assistant text is trained on once although history
repeats it.

Token counts come from a column of the caller. Without one, a turn counts as
many tokens as it has bytes, which no byte-level vocabulary exceeds. No window
of several turns is over its budget.

Control strings inside texts are escaped by one extra backslash between ``<``
and ``|``, which can always be taken out again; roles are URL-encoded. A turn
that leaves no room for others gets a window of its own and is never cut, and
a system turn of more than half the budget is not repeated.

NULL roles and texts count as empty, turns with equal numbers are ordered by
role and text, and repeated rows stay separate turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_windows(
    conversations: DataFrame,
    budget: int = 1024,
    history_turns: int = 4,
    history_tokens: int = 256,
    text_tokens: str | None = None,
) -> DataFrame:
    """One row per window: ``conv_id``, ``window_no``, ``text``, ``context_turns`` and ``loss``.

    ``context_turns`` says how many turns at the start repeat earlier ones;
    ``loss`` lists the start and length of each stretch to train on, in code
    points of ``text``. ``text_tokens`` names a column with the tokens of each
    text; role, marks and escapes are counted by their bytes.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, -1)
    text = F.coalesce("text", F.lit(""))
    counted = F.coalesce(F.col(text_tokens) if text_tokens else F.lit(None), F.octet_length(text)).cast("long")
    turns = (
        conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), counted.alias("counted"))
        .withColumn("head", F.concat(F.lit(START), F.url_encode("role"), F.lit("\n")))
        .withColumn("line", F.concat("head", escape(F.col("text")), F.lit(END)))
        .withColumn("tokens", F.col("counted") + F.octet_length("line") - F.octet_length("text"))
    )
    is_first = F.col("number") == 1
    repeated = (F.col("role") == "system") & (F.col("tokens") <= budget // 2)
    system = F.first(F.when(repeated, F.struct("line", "tokens"))).over(in_order)
    history_tokens = min(history_tokens, budget // 4)
    past = F.struct("before", "line", (is_first & (F.col("role") == "system")).alias("system"))
    turns = (
        turns.withColumn("number", F.row_number().over(in_order))
        .withColumn("before", F.coalesce(F.sum("tokens").over(so_far), F.lit(0)))
        .withColumn("system", system)
        .withColumn("past", F.collect_list(past).over(in_order.rowsBetween(-history_turns, -1)))
    )
    room = budget - history_tokens - F.coalesce("system.tokens", F.lit(0))
    turns = turns.withColumn("long", F.col("tokens") > room / 2).withColumn("bucket", F.floor(F.col("before") / (room / 2)))
    opens = is_first | F.col("long") | F.lag("long").over(in_order) | (F.col("bucket") != F.lag("bucket").over(in_order))
    turns = turns.withColumn("opens", opens).withColumn(
        "window_no", F.sum(F.col("opens").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    history = F.transform(
        F.filter("past", lambda h: ~h["system"] & (F.col("before") - h["before"] <= history_tokens)), lambda h: h["line"]
    )
    context = F.concat(F.when(F.col("system").isNotNull(), F.array("system.line")).otherwise(F.array().cast("array<string>")), history)
    context = F.when(~is_first & F.col("opens") & (F.col("tokens") <= room), context)
    target = F.when(F.col("role") == "assistant", F.length("line") - F.length("head") - len(END))
    windows = turns.groupBy("conv_id", "window_no").agg(
        F.coalesce(F.min_by(context, "number"), F.array().cast("array<string>")).alias("context"),
        F.array_sort(F.collect_list(F.struct("number", "line", F.length("head").alias("head"), target.alias("target")))).alias("own"),
    )
    return windows.select(
        "conv_id",
        "window_no",
        F.concat(F.array_join("context", ""), F.array_join(F.transform("own", lambda t: t["line"]), "")).alias("text"),
        F.size("context").alias("context_turns"),
        loss_mask(F.col("own"), F.length(F.array_join("context", ""))).alias("loss"),
    )


def loss_mask(own: Column, offset: Column) -> Column:
    """Start and length of each assistant text, given that the window's own turns begin at ``offset``."""
    start = F.struct(offset.alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        span = F.struct((state["at"] + turn["head"]).alias("start"), turn["target"].alias("length"))
        spans = F.when(turn["target"].isNotNull(), F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((state["at"] + F.length(turn["line"])).alias("at"), spans.alias("spans"))

    return F.aggregate(own, start, add, lambda state: state["spans"])


def read_windows(windows: DataFrame) -> DataFrame:
    """Turns and trained-on texts of each window, parsed back from the formatted text.

    Context turns are left out: each of them is some earlier window's own turn.
    """
    lines = F.split("text", r"<\|im_end\|>\n")
    own = F.slice(lines, F.col("context_turns") + 1, F.size(lines) - 1 - F.col("context_turns"))

    def turn(line: Column) -> Column:
        head = F.substring_index(line, "\n", 1)
        return F.struct(
            F.url_decode(F.substr(head, F.lit(len(START) + 1))).alias("role"),
            unescape(F.substr(line, F.length(head) + 2)).alias("text"),
        )

    trained = F.transform("loss", lambda s: unescape(F.substr(F.col("text"), s["start"] + 1, s["length"])))
    return windows.select(
        "conv_id",
        "window_no",
        F.length("text").cast("long").alias("formatted_chars"),
        F.transform(own, turn).alias("turns"),
        trained.alias("trained"),
    )


def round_trip(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read the windows back, and report digests per conversation."""
    parts = read_windows(format_windows(conversations)).select(
        "conv_id",
        F.struct(
            "window_no",
            "formatted_chars",
            F.size("turns").cast("long").alias("n_turns"),
            F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
            F.array_join("trained", "").alias("trained"),
        ).alias("part"),
    )
    whole = parts.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("part")).alias("parts"),
        F.sum("part.n_turns").alias("n_turns"),
        F.sum("part.formatted_chars").alias("formatted_chars"),
    )
    trained = F.array_join("parts.trained", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", "").cast("binary"), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
