"""Chat transcripts as training texts in windows of a token budget.

Turns are laid end to end, and their running token count is cut into stretches
of equal length.  The turns that lie within one stretch make a window; a turn
that reaches over an end is a window of its own.  So no window needs another to
be known, none exceeds the budget unless a single turn does, and no turn is cut.

Each window repeats the conversation's system turn and a little of what went
before, as far as the budget has room for them; a long system turn makes the
stretches shorter.  One that leaves no room for others isn't repeated.  The loss covers every assistant text once, where it is new.

A turn is written ``<turn>role``, a line feed, its text and ``</turn>`` with a
line feed.  Where a text has such a mark itself, a backslash after its ``<``
keeps it apart; marks that already have backslashes get one more, so reading
back is exact.  Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens in a window, of which so many at most for repeated turns, and repeated turns at most.
BUDGET = 2048
HISTORY = 256
REPEATED_TURNS = 2
#: Turns that are numbered in one task.
BLOCK = 256
CLOSE = "</turn>\n"


def turn_tokens(text: Column) -> Column:
    """Words and punctuation marks of a text, and four for the turn's marks."""
    return (F.size(F.regexp_extract_all(text, F.lit(r"\w+|[^\w\s]"), F.lit(0))) + 4).cast("long")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn>)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn>)", "<$1")


def numbered(conversations: DataFrame) -> DataFrame:
    """``(conv, n, role, body, tokens, start, system)``: turns by place in their conversation, with the tokens before them and those of its system turn.

    Sums are taken for blocks of turns first, so a long conversation is spread
    over many tasks.
    """
    turns = conversations.select(
        F.col("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("body"),
    ).withColumns({"tokens": turn_tokens(F.col("body")), "block": F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62)))})
    before = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = F.min(F.struct("turn", "role", F.when(F.col("role") == "system", F.col("body")).alias("body"), "tokens"))
    sums = turns.groupBy("conv", "block").agg(F.count("*").alias("n"), F.sum("tokens").alias("t"), first.alias("first"))
    system = F.when(F.col("first.role") == "system", F.col("first.tokens")).otherwise(0)
    blocks = sums.select("conv", "block", "n", "t", system.alias("system")).select(
        F.col("conv").alias("c"), F.col("block").alias("b"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n0"), F.coalesce(F.sum("t").over(before), F.lit(0)).alias("t0"),
        F.first("system").over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("system"))
    within = Window.partitionBy("conv", "block").orderBy("turn", "role", "body")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumns({"own": F.row_number().over(within) - 1, "sum": F.sum("tokens").over(so_far)})
    return placed.join(blocks, F.col("conv").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b"))).select(
        "conv", (F.col("n0") + F.col("own")).alias("n"), "role", "body", "tokens", (F.col("t0") + F.col("sum") - F.col("tokens")).alias("start"), "system")


def windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """``(conv_id, window, text, repeated, loss)``, a row for each window.

    ``window`` orders a conversation's windows; the first ``repeated`` turns of
    ``text`` are the system turn and history that earlier windows have too;
    ``loss`` lists ``(start, end)`` of the texts to learn, in code points.

    Turns are taken by ``turn``, then role, then text; repeated rows are turns
    of their own.  Null texts and roles are empty, and rows without ``conv_id``
    make one conversation.  The system turn is a conversation's first turn, if
    its role is ``system``; half of ``history`` is for it, and what it has beyond that is taken off the stretches.
    """
    recent = history // 2
    turns = numbered(conversations).withColumn("system", F.when(F.col("system") < budget - recent, F.col("system")).otherwise(0))
    stretch = F.greatest(budget - F.greatest(F.lit(history), F.col("system") + recent), F.lit(1))
    end = F.col("start") + F.col("tokens") - 1
    # Even numbers are stretches; the odd number after one is the turn that reaches over its end.
    stretches = F.floor(F.col("start") / stretch)
    placed = turns.withColumn("window", 2 * stretches + (F.floor(end / stretch) > stretches).cast("long"))
    # What a turn in a window of its own leaves of the budget goes to the system turn first, then to history.
    left = F.when(F.col("window") % 2 == 1, budget - F.col("tokens")).otherwise(F.col("system") + recent)
    placed = placed.withColumn("headed", (F.col("system") > 0) & (F.col("system") <= left))
    placed = placed.withColumn("room", F.least(F.lit(recent), left - F.when(F.col("headed"), F.col("system")).otherwise(0)))

    # A block's last turns look ahead to the next block's first ones, which are sent to both.
    block, early = F.floor(F.col("n") / BLOCK), (F.col("n") % BLOCK < REPEATED_TURNS) & (F.col("n") >= BLOCK)
    sent = placed.withColumn("block", F.explode(F.when(early, F.array(block, block - 1)).otherwise(F.array(block))))
    ahead = Window.partitionBy("conv", "block").orderBy("n")
    copies = [F.struct(F.col("window").alias("window"), F.lit(False).alias("old"))]
    for k in range(1, REPEATED_TURNS + 1):
        later, gap = F.lead("window", k).over(ahead), F.lead("start", k).over(ahead) - F.col("start")
        opens = later != (F.lead("window", k - 1).over(ahead) if k > 1 else F.col("window"))
        copies.append(F.when(opens & (gap <= F.lead("room", k).over(ahead)), F.struct(later.alias("window"), F.lit(True).alias("old"))))
    shown = (sent.withColumn("copies", F.array(*copies)).where(F.col("block") == block)
             .select("conv", "n", "role", "body", F.explode(F.filter("copies", lambda c: c.isNotNull())).alias("copy"))
             .select("conv", "n", "role", "body", "copy.window", "copy.old"))

    system = placed.where("n = 0 and role = 'system'").select(F.col("conv").alias("c"), "role", "body", F.col("window").alias("own"))
    others = placed.where("headed").select("conv", "window").distinct().join(system, F.col("conv").eqNullSafe(F.col("c")) & (F.col("window") != F.col("own")))
    head = others.select("conv", F.lit(0).cast("long").alias("n"), "role", "body", "window", F.lit(True).alias("old"))
    rows = shown.where("not (old and n = 0 and role = 'system')").unionByName(head)

    listed = rows.groupBy("conv", "window").agg(F.array_sort(F.collect_list(F.struct("n", "role", "body", "old"))).alias("turns"))
    piece = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit("<turn>"), F.url_encode(t["role"]), F.lit("\n")).alias("open"), escaped(t["body"]).alias("body"),
        ((t["role"] == "assistant") & ~t["old"]).alias("learn")))

    def add(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["open"])
        stop = start + F.length(p["body"])
        span = F.array(F.struct(start.alias("start"), stop.alias("end")))
        return F.struct((stop + len(CLOSE)).alias("at"), F.when(p["learn"], F.concat(state["loss"], span)).otherwise(state["loss"]).alias("loss"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))
    return listed.select("conv", "window", piece.alias("pieces"), F.size(F.filter("turns", lambda t: t["old"])).alias("repeated")).select(
        F.col("conv").alias("conv_id"), "window",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["open"], p["body"], F.lit(CLOSE))), "").alias("text"),
        "repeated", F.aggregate("pieces", begin, add, lambda s: s["loss"]).alias("loss"))


def read_back(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns``, the new ``(role, text)`` of each window, and ``learnt``, its texts under the loss."""
    parts = F.filter(F.split("text", CLOSE, -1), lambda p: p != "")
    new = F.slice(parts, F.col("repeated") + 1, F.size(parts))
    turns = F.transform(new, lambda p: F.struct(
        F.url_decode(F.substring(p, F.lit(7), F.instr(p, "\n") - 7)).alias("role"),
        unescaped(F.substring(p, F.instr(p, "\n") + 1, F.length(p))).alias("text")))
    learnt = F.transform("loss", lambda s: unescaped(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    return formatted.withColumns({"turns": turns, "learnt": learnt})


def summaries(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its windows read back to: turns, and texts under the loss, in counts and digests."""
    read = read_back(formatted).select(
        "conv_id", "window", F.size("turns").cast("long").alias("n"), F.length("text").cast("long").alias("chars"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        F.array_join("learnt", "").alias("learnt"))

    def in_order(column: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("window", column))), lambda w: w[column]), "")

    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), in_order("turns").alias("turns"), in_order("learnt").alias("learnt"),
                                        F.sum("chars").alias("formatted_chars"))
    return whole.select("conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"),
                        F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
