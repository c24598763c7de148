"""Format conversations as training windows of a bounded number of tokens.

Prefix sums of turn tokens choose spans of whole turns. Each window starts with
the conversation's system turn, repeats the last turns of the window before as
far as they fit, and goes on with new turns. A system turn that comes later is
the first new turn of a window, and the windows after that start with it. The loss mask covers the text of
new assistant turns only, so every target counts once however often it appears.

A turn is written as `<|im_start|>role`, a line break, its text, `<|im_end|>`
and a line break. A backslash before `|` or another backslash keeps texts from
looking like marks, and `unescape` takes it away again. A line break in a role is
written as a backslash and an n.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class WindowBudget:
    """Most tokens of a window, most of them for repeated turns, and what the marks of a turn count."""

    tokens: int = 1024
    history: int = 256
    marks: int = 4


def escape(text: Column) -> Column:
    r"""`text` with `\` before every backslash and, in `<|`, before the bar; line breaks stay."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def token_estimate(text: Column) -> Column:
    """Words and punctuation marks of `text`: a count that needs no tokenizer."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"))


def format_windows(turns: DataFrame, budget: WindowBudget = WindowBudget(), tokens=token_estimate) -> DataFrame:
    """`conv_id`, `window` (from 0), `repeated` (leading turns that were there before),
    `n_tokens`, `formatted` and `loss_spans` (start, end in code points).

    `turns` has `conv_id`, `turn`, `role` and `text`; null roles and texts
    count as empty. Turns are taken by `turn`, nulls first, ties by role and
    text; repeated rows are turns of their own. Turns are never cut: one longer
    than its window's room gets a window to itself, the only kind that may
    exceed the budget. Other columns are ignored.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = turns.select("conv_id", "turn", text("role").alias("role"), text("text").alias("text"))
    rows = rows.withColumn("tokens", (tokens(F.col("text")) + budget.marks).cast("long"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)

    rows = rows.withColumn("number", F.row_number().over(in_order))
    is_system = F.lower("role") == "system"
    rows = rows.withColumn("is_head", is_system & (F.count_if(is_system).over(so_far) == 1))
    head = F.first(F.when(F.col("is_head"), F.struct("role", "text", "tokens")), ignorenulls=True).over(so_far)
    rows = rows.withColumn("head", head)
    # New turns start within half of the room, so that the last of them still fits.
    room = F.greatest(F.lit(budget.tokens) - F.coalesce("head.tokens", F.lit(0)), F.lit(budget.tokens // 4))
    rows = (rows.withColumn("room", room)
            .withColumn("from", F.sum(F.when(F.col("is_head"), 0).otherwise(F.col("tokens"))).over(so_far)
                        - F.when(F.col("is_head"), 0).otherwise(F.col("tokens")))
            .withColumn("stride", F.floor(F.col("from") * 2 / F.col("room")))
            .withColumn("long", F.col("tokens") * 2 > F.col("room")))
    before = lambda name: F.lag(name).over(in_order)
    opens = ((F.col("stride") != before("stride")) | F.col("long") | before("long")) & ~before("is_head")
    opens = opens | (F.col("is_head") & (F.col("number") > 1))
    rows = rows.withColumn("window", F.sum(F.coalesce(opens, F.lit(False)).cast("int")).over(so_far))

    turn = F.struct("number", "role", "text", "tokens", "from")
    windows = rows.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.when(~F.col("is_head"), turn))).alias("new"),
        F.any_value("head").alias("head"), F.any_value("room").alias("room"),
        F.bool_or("is_head").alias("has_head"), F.min("from").alias("begin"))
    windows = windows.withColumn("last", F.lag("new").over(Window.partitionBy("conv_id").orderBy("window")))
    windows = windows.withColumn("own", F.expr("aggregate(new, 0L, (n, t) -> n + t.tokens)")).withColumn(
        "spare", F.least(F.lit(budget.history), F.col("room") - F.col("own")))
    windows = windows.withColumn("history", F.expr(
        "coalesce(filter(last, t -> begin - t.from <= spare), array())"))
    fixed = F.when(F.col("head").isNotNull(), F.array("head")).otherwise(F.expr("slice(array(head), 1, 0)"))
    windows = windows.withColumn("fixed", fixed).withColumn("repeated", F.size("history") + F.when(
        ~F.col("has_head"), F.size("fixed")).otherwise(0))

    def pieces(name: str, is_new: bool) -> Column:
        def piece(t: Column) -> Column:
            start = F.concat(F.lit(TURN_START), F.replace(escape(t["role"]), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
            body = escape(t["text"])
            target = F.lit(is_new) & (F.lower(t["role"]) == "assistant")
            return F.struct(F.concat(start, body, F.lit(TURN_END + "\n")).alias("piece"), F.length(start).alias("skip"),
                            F.length(body).alias("chars"), target.alias("target"))
        return F.transform(name, piece)

    fixed, history = pieces("fixed", False), pieces("history", False)
    earlier = F.when(F.col("has_head"), F.concat(history, fixed)).otherwise(F.concat(fixed, history))
    windows = windows.withColumn("pieces", F.concat(earlier, pieces("new", True)))
    spans = F.expr("""filter(transform(pieces, (p, i) -> named_struct(
        'start', p.skip + aggregate(slice(pieces, 1, i), 0, (n, q) -> n + length(q.piece)), 'chars', p.chars, 'target', p.target)),
        s -> s.target)""")
    return windows.withColumn("spans", spans).select(
        "conv_id", "window", "repeated",
        (F.col("own") + F.expr("aggregate(history, 0L, (n, t) -> n + t.tokens)") + F.coalesce("head.tokens", F.lit(0))).alias("n_tokens"),
        F.array_join("pieces.piece", "").alias("formatted"),
        F.expr("transform(spans, s -> named_struct('start', s.start, 'end', s.start + s.chars))").alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (`role`, `text`) written in a window, unescaped."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 2 - len(TURN_END))
        # An n after an odd number of backslashes stands for a line break.
        whole_role = F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
        return F.struct(unescape(whole_role).alias("role"), unescape(body).alias("text"))

    return F.transform(parts, turn)


def read_targets(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask of a window, unescaped."""
    return F.array_join(F.transform(
        loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their text.

    `n_turns` and `turns_sha256` (role, line break, text, line break per turn)
    leave out repeated turns; `loss_chars` and `loss_sha256` are of the text
    under the loss mask; `formatted_chars` counts all windows. Windows are
    joined in order to be hashed, so one conversation must fit in one string.
    """
    turns = F.slice(read_turns(F.col("formatted")), F.col("repeated") + 1, 1 << 30)
    read = windows.select(
        "conv_id", F.length("formatted").alias("chars"), F.size(turns).alias("turns"), F.struct(
            "window", F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("text"),
            read_targets(F.col("formatted"), F.col("loss_spans")).alias("loss")).alias("part"))
    whole = read.groupBy("conv_id").agg(F.sum("turns").alias("n_turns"), F.array_sort(F.collect_list("part")).alias("parts"),
                                        F.sum("chars").alias("formatted_chars"))
    loss = F.array_join("parts.loss", "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("parts.text", ""), 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
