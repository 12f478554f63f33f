"""Chat conversations as training windows with a loss mask, in DataFrame operations only.

Prefix sums of the turns' tokens cut a conversation into windows between turns.  Each window repeats the system turn
and a few turns before it as context; every assistant turn is a target of the loss in exactly one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>\n"
#: What follows the first character of strings that chat templates use as control marks.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Break up control marks with a backslash; backslashes are doubled."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), r"([<\[])" + _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(F.regexp_replace(text, r"([<\[])\\" + _CONTROL, "$1"), r"\\\\", r"\\")


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text, judged by its script: six Latin letters, three digits or letters of other alphabets, or any
    other single character make up one token at most."""
    return F.regexp_count(text, F.lit(r"\p{IsLatin}{1,6}|\p{Nd}{1,3}|[\p{IsCyrillic}\p{IsGreek}\p{IsArabic}\p{IsHebrew}]{1,3}|\S"))


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 2) -> DataFrame:
    """Format ``turns(conv_id, turn, role, text)`` as windows of at most ``budget`` tokens.

    Returns ``(conv_id, part, formatted, context_turns, n_turns, tokens, loss_spans)``, one row for each window.  A turn
    is written as ``<|role|>text<|end|>`` and a line break, with control marks inside the text escaped and the role
    URL-encoded.  The first ``context_turns`` turns of a window are repeated: the system turn that opens the
    conversation, and up to ``history`` turns that fit into a quarter of the budget with it.  ``n_turns`` new turns follow.
    ``loss_spans`` holds start and length, in characters, of the texts of new assistant turns.

    The tokens before a turn, divided by a share of the budget, give its window.  The share leaves room for context and
    for the last turn, which runs into the next share; where it does not fit, it gets a window of its own.  So ``tokens``, those of
    repeated and new turns, exceed the budget only where one turn and the system turn do; turns are never cut.  Tokens
    are estimated (``estimated_tokens``), with four more for each turn's marks.  Turns are sorted by turn, role and text;
    repeated rows are turns of their own, and null roles and texts count as empty.  Rows without a ``conv_id`` are one
    conversation.  Other columns are ignored.
    """
    quarter = budget // 4
    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy("turn", "role", "text")
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("tokens", estimated_tokens(F.col("text")) + 4) \
        .withColumn("at", F.row_number().over(in_order)) \
        .withColumn("before", F.sum("tokens").over(in_order) - F.col("tokens")) \
        .withColumn("opens", (F.col("at") == 1) & (F.col("role") == "system")) \
        .withColumn("system", F.first(F.when(F.col("opens"), F.col("tokens")).otherwise(0)).over(in_order))
    turns = turns.withColumn("longest", F.max(F.when(~F.col("opens"), F.col("tokens")).otherwise(0)).over(conversation))
    for_context = F.greatest("system", F.least(F.lit(quarter), F.col("system") + history * F.col("longest")))
    share = F.greatest(budget - for_context - F.least(F.lit(budget // 8), "longest"), F.lit(1))
    same_share = Window.partitionBy("conv_id", "share")
    first, last = F.min("before").over(same_share), F.max("before").over(same_share)
    end = F.max(F.col("before") + F.col("tokens")).over(same_share)
    turns = turns.withColumn("share", F.floor(F.col("before") / share)) \
        .withColumn("first", first).withColumn("last", last).withColumn("end", end)
    context = F.when(F.col("first") > 0, F.col("system")).otherwise(0)
    splits = (F.col("last") > F.greatest("first", "system")) & (context + F.col("end") - F.col("first") > budget)
    alone = splits & (F.col("before") == F.col("last"))
    turns = turns.withColumn("part", F.col("share") * 2 + alone.cast("int")) \
        .withColumn("new_tokens", F.when(alone, F.col("tokens")).when(splits, F.col("last") - F.col("first"))
                    .otherwise(F.col("end") - F.col("first")))
    header = F.concat(F.lit("<|"), F.url_encode("role"), F.lit("|>"))
    places = [F.struct("part", F.lit(False).alias("repeated"))]
    for ahead in range(1, history + 1):
        later = F.lead("part", ahead).over(in_order)
        previous = F.lead("part", ahead - 1).over(in_order) if ahead > 1 else F.col("part")
        repeated = F.lead("before", ahead).over(in_order) - F.col("before") + F.col("system")
        fits = (repeated <= quarter) & (repeated + F.lead("new_tokens", ahead).over(in_order) <= budget)
        places.append(F.when((later != previous) & fits & ~F.col("opens"),
                             F.struct(later.alias("part"), F.lit(True).alias("repeated"))))
    placed = turns.select("conv_id", "at", "role", "opens", "tokens", header.alias("header"), escape(F.col("text")).alias("body"),
                          F.array_compact(F.array(*places)).alias("places"))
    opening = placed.where("opens").select("conv_id", "at", "role", "tokens", "header", "body")
    later_parts = turns.where("before > 0 and system > 0").select(F.col("conv_id").alias("conv"), "part").distinct() \
        .where("part > 0")
    rows = placed.select("conv_id", "at", "role", "tokens", "header", "body", F.inline("places")).unionByName(
        opening.join(later_parts, F.col("conv_id").eqNullSafe(F.col("conv"))).drop("conv").withColumn("repeated", F.lit(True)))

    in_part = Window.partitionBy("conv_id", "part").orderBy("at")
    rows = rows.withColumn("line", F.concat("header", "body", F.lit(END)))
    start = F.sum(F.length("line")).over(in_part) - F.length("line") + F.length("header")
    target = (F.col("role") == "assistant") & ~F.col("repeated")
    rows = rows.withColumn("span", F.when(target, F.struct(
        start.cast("int").alias("start"), F.length("body").alias("length"))))
    line = F.sort_array(F.collect_list(F.struct("at", "line")))
    return rows.groupBy("conv_id", "part").agg(
        F.concat_ws("", F.transform(line, lambda x: x["line"])).alias("formatted"),
        F.count_if("repeated").alias("context_turns"), F.count_if(~F.col("repeated")).alias("n_turns"),
        F.sum("tokens").alias("tokens"), F.sort_array(F.collect_list("span")).alias("loss_spans"))


def read_back(windows: DataFrame) -> DataFrame:
    """What formatted windows say, for each conversation: counts and digests of all turns and of all text under the loss.

    ``turns_sha256`` covers role, line break, text and line break of each new turn; ``loss_sha256`` and ``loss_chars``
    cover the loss spans' texts without escapes.
    """
    lines = F.slice(F.split("formatted", r"<\|end\|>\n"), F.col("context_turns").cast("int") + 1, F.col("n_turns").cast("int"))
    turn = lambda x: F.concat(F.url_decode(F.regexp_extract(x, r"^<\|([^|]*)\|>", 1)), F.lit("\n"),
                              unescape(F.regexp_replace(x, r"^<\|[^|]*\|>", "")), F.lit("\n"))
    loss = F.transform("loss_spans", lambda x: unescape(F.col("formatted").substr(x["start"] + 1, x["length"])))
    parts = windows.select("conv_id", "n_turns", F.length("formatted").alias("chars"), F.struct(
        "part", F.concat_ws("", F.transform(lines, turn)).alias("turns"), F.concat_ws("", loss).alias("loss")).alias("row"))
    joined = lambda name: F.concat_ws("", F.transform("rows", lambda x: x[name]))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return parts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list("row")).alias("rows")) \
        .select("conv_id", "n_turns", digest(joined("turns")).alias("turns_sha256"),
                F.length(joined("loss")).cast("long").alias("loss_chars"), digest(joined("loss")).alias("loss_sha256"),
                "formatted_chars")
