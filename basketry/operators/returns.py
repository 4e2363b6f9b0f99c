"""Matching returns to the purchases they cancel.

A return (quantity < 0) looks at purchases of the same customer and stock code
that are strictly earlier in time.  With one such candidate it takes it,
whatever the quantity; with several it takes the one latest in delivery order
(highest ``line_id``) whose quantity covers the return; otherwise nothing.
A purchase keeps the quantity of the latest return (by ``line_id``) that
chose it.

Listing every (return, earlier purchase) pair is quadratic in the busiest
customer/product key, so the match never builds those pairs:

* a running window over each key, ordered by time, gives every return its
  number of earlier purchases and the latest one;
* for returns with several candidates, each purchase quantity level ``q``
  that could cover the return is probed once: a running window over
  (key, q) gives the latest earlier purchase of exactly that quantity, and
  the maximum over levels is the answer.  The fan-out per return is bounded
  by the number of distinct purchase quantities of its key, not by the
  number of purchases.

A customer and code with more than ``hot_rows`` events is cut into time
slices: running windows work inside a slice and a prefix over per-slice
summaries adds the earlier slices, so even a key holding a large share of
all lines is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.dates import epoch_micros
from basketry.operators.cleaning import (
    EVENT,
    LINE_COLUMNS,
    digest,
    drop_missing_keys,
    drop_service_codes,
    drop_zero_price,
    keep_purchases,
    placed_lines,
)
from basketry.schemas import LINE_CONTENT
from basketry.session import cut_lineage

KEY = ["customer_id", "stock_code"]

# events of one customer and code above which its running windows are cut
# into time slices of about this many rows each
HOT_ROWS = 1_000_000

# tasks that share the lines of one customer and code while repeats are dropped
SPREAD = 16

# words of 64 bits in the marks of returned keys, which go to every task (16 MB at most)
MARK_WORDS = 1 << 20


def _of_returned_keys(lines: DataFrame) -> DataFrame:
    """``lines`` without most of those whose customer and code have no return.

    Every key with a return sets one of a fixed number of bits.  Keys that share
    a bit with one stay too, so this only spares moving lines that match nothing.
    """
    hashed = F.xxhash64(*KEY)
    word, bit = F.pmod(F.shiftright(hashed, 6), F.lit(MARK_WORDS)), F.pmod(hashed, F.lit(64)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marks = lines.filter(F.col("quantity") < 0).groupBy(word.alias("_word")).agg(F.bit_or(one).alias("_bits"))
    marked = lines.withColumn("_word", word).join(F.broadcast(marks), "_word")
    return marked.filter(F.col("_bits").bitwiseAND(one) != 0).select(*lines.columns)


def _events(lines: DataFrame) -> DataFrame:
    """Distinct lines that can take part in a match: returns, and purchases before the last return of their key.

    ``lines`` may hold repeats.  Equal lines have equal keys, times, quantities and
    digests of the other columns, so the wide text columns stay where they are.
    """
    rest = [c for c in LINE_CONTENT if c not in EVENT]
    narrow = _of_returned_keys(drop_missing_keys(lines).select(*EVENT, "line_id", digest(rest).alias("_rest")))
    last = narrow.filter(F.col("quantity") < 0).groupBy(*KEY).agg(F.max("invoice_ts").alias("_last"))
    last = last.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    share = F.pmod(F.xxhash64("invoice_ts"), F.lit(SPREAD)).cast("int")
    distinct = (
        narrow.filter(F.col("quantity") != 0)
        .withColumn("_share", share)
        .repartition(*KEY, "_share")
        .groupBy("_share", *EVENT, "_rest")
        .agg(F.min("line_id").alias("line_id"))
    )
    # a line without a code or time can't be ruled out here
    unsure = F.col("stock_code").isNull() | F.col("invoice_ts").isNull()
    return (
        distinct.join(last, [*KEY, "_share"], "left")
        .filter((F.col("quantity") < 0) | (F.col("invoice_ts") < F.col("_last")) | unsure)
        .select("line_id", *EVENT)
    )


def _hot_keys(ev: DataFrame, hot_rows: int) -> DataFrame:
    """Keys with more than ``hot_rows`` events, with their time span.

    Which keys are sliced, and how finely, only spreads the work: any choice
    gives the same matches, since slice numbers never fall as time grows.  So
    hot keys are found from a seeded sample of the events (all of them when
    ``hot_rows`` is small); every event is still matched.  At most
    events / ``hot_rows`` keys pass, which bounds the table.
    """
    fraction = min(1.0, 1000.0 / hot_rows)
    return (
        ev.sample(fraction=fraction, seed=17)
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_t0"), F.max("_t").alias("_t1"))
        .filter(F.col("_n") > hot_rows * fraction)
        .select(*KEY, (F.col("_n") / F.lit(fraction)).alias("_n"), "_t0", "_t1")
    )


def _sliced(ev: DataFrame, hot: DataFrame, hot_rows: int) -> DataFrame:
    """Add ``_s``: 0 for ordinary keys; for a hot key, equal-width time slices
    numbered in time order, about one per ``hot_rows`` events.  Rows of one
    instant share a slice."""
    slices = F.ceil(F.col("_n") / F.lit(hot_rows))
    at = F.floor((F.col("_t") - F.col("_t0")) * slices / (F.col("_t1") - F.col("_t0") + 1))
    return ev.join(F.broadcast(hot), KEY, "left").select(
        *ev.columns, F.coalesce(at, F.lit(0)).cast("long").alias("_s"), F.col("_n").isNotNull().alias("_hot")
    )


def _before(df: DataFrame, part: list[str], specs: list[tuple[str, str, Column]], sliced: bool) -> DataFrame:
    """Add, per (name, "count" | "max", column), that aggregate over the rows
    of the same ``part`` strictly earlier in ``_t``.

    Within a slice a running window does the work; when keys are sliced,
    earlier slices of hot keys contribute through a prefix over per-slice
    summaries, so no key is ever ordered inside a single task.
    """
    agg = {"count": F.count, "max": F.max}
    inside = Window.partitionBy(*part, *(["_s"] if sliced else [])).orderBy("_t").rangeBetween(
        Window.unboundedPreceding, -1
    )
    names = [f"{name}_in" if sliced else name for name, _, _ in specs]
    out = df.select("*", *[agg[kind](col).over(inside).alias(n) for n, (_, kind, col) in zip(names, specs)])
    if not sliced:
        return out
    summary = df.filter(F.col("_hot")).groupBy(*part, "_s").agg(
        *[agg[kind](col).alias(f"{name}_sum") for name, kind, col in specs]
    )
    earlier = Window.partitionBy(*part).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    roll = {"count": F.sum, "max": F.max}
    prefix = summary.select(
        *part, "_s", *[roll[kind](f"{name}_sum").over(earlier).alias(f"{name}_pre") for name, kind, _ in specs]
    )
    joined = out.join(prefix, [*part, "_s"], "left")
    combined = [
        (F.col(f"{name}_in") + F.coalesce(F.col(f"{name}_pre"), F.lit(0))).alias(name)
        if kind == "count"
        else F.greatest(f"{name}_in", f"{name}_pre").alias(name)
        for name, kind, _ in specs
    ]
    return joined.select(*df.columns, *combined)


def return_status(lines: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """One row per distinct return: its key, ``need`` (= -quantity), number of
    candidates and the chosen purchase (null when none is chosen)."""
    return _status(cut_lineage(_events(lines)), hot_rows)


def _status(events: DataFrame, hot_rows: int) -> DataFrame:
    """``return_status`` from written ``events``, which the hot-key search, the
    running windows and the quantity ladder all read."""
    ev = events.select(*KEY, "line_id", "quantity", epoch_micros("invoice_ts").alias("_t"))
    hot = _hot_keys(ev, hot_rows)
    sliced = not hot.isEmpty()
    if sliced:
        ev = _sliced(ev, hot, hot_rows).repartition(*KEY, "_s")
    else:
        ev = ev.select("*", F.lit(0).cast("long").alias("_s"), F.lit(False).alias("_hot"))
    is_purchase = F.col("quantity") > 0
    ranked = _before(
        ev,
        KEY,
        [("candidates", "count", F.when(is_purchase, 1)), ("_latest", "max", F.when(is_purchase, F.col("line_id")))],
        sliced,
    )
    # few rows, read twice: by the ladder and for the result
    returns = cut_lineage(ranked.filter(F.col("quantity") < 0).select(
        *KEY, "line_id", "quantity", (-F.col("quantity")).alias("need"), "_t", "_s", "_hot", "candidates", "_latest"
    ))

    purchases = ev.filter(is_purchase).select(
        *KEY, F.col("quantity").alias("q"), "_t", "_s", "_hot", F.col("line_id").alias("_pid")
    )
    levels = purchases.select(*KEY, "q").distinct()
    several = returns.filter(F.col("candidates") >= 2)
    probes = several.join(levels, KEY).filter(F.col("q") >= F.col("need")).select(
        *KEY, "q", "_t", "_s", "_hot", F.col("line_id").alias("_rid")
    )
    stacked = purchases.withColumn("_rid", F.lit(None).cast("long")).unionByName(
        probes.withColumn("_pid", F.lit(None).cast("long"))
    )
    ladder = (
        _before(stacked, [*KEY, "q"], [("_best", "max", F.col("_pid"))], sliced)
        .filter(F.col("_rid").isNotNull())
        .groupBy("_rid")
        .agg(F.max("_best").alias("_covering"))
    )
    return (
        returns.join(ladder, returns["line_id"] == ladder["_rid"], "left")
        .select(
            *KEY,
            "line_id",
            "quantity",
            "need",
            "candidates",
            F.when(F.col("candidates") == 1, F.col("_latest"))
            .when(F.col("candidates") >= 2, F.col("_covering"))
            .alias("chosen"),
        )
    )


def cancelled_quantities(status: DataFrame) -> DataFrame:
    """``line_id`` of each chosen purchase with the quantity of the latest
    return that chose it."""
    return (
        status.filter(F.col("chosen").isNotNull())
        .groupBy(F.col("chosen").alias("line_id"))
        .agg(F.max_by("need", "line_id").alias("quantity_cancelled"))
    )


def _with_cancelled(
    lines: DataFrame, events: DataFrame, cancelled: DataFrame, columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """``columns`` of every distinct line with its ``quantity_cancelled`` in ``cancelled``, else null.

    Cancelled quantities go to where the distinct lines are, so the wide lines
    are moved once, to find repeats.
    """
    entries = F.map_from_entries(F.collect_list(F.struct("line_id", "quantity_cancelled")))
    placed = events.join(cancelled, "line_id").groupBy(F.struct(*EVENT).alias("place")).agg(entries.alias("_cancelled"))
    found = placed_lines(lines, columns).join(placed, "place", "left")
    found = found.select("*", "place.*")
    return found.select(*[c for c in LINE_COLUMNS if c in columns], F.col("_cancelled")[F.col("line_id")].alias("quantity_cancelled"))


def match_returns(lines: DataFrame, hot_rows: int = HOT_ROWS, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """``columns`` of every distinct line with ``quantity_cancelled`` (0 when nothing cancels it)."""
    events = cut_lineage(_events(lines))
    found = _with_cancelled(lines, events, cancelled_quantities(_status(events, hot_rows)), columns)
    return found.withColumn("quantity_cancelled", F.coalesce("quantity_cancelled", F.lit(0).cast("long")))


def match_returns_at(lines: DataFrame, nights: Column, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Every distinct line with ``quantity_cancelled`` as a map: place in ``nights`` to the quantity
    that returns before that time cancel; null when none does.

    A return chooses among earlier purchases only, so its choice is the same at
    every later time and one match serves them all.
    """
    events = cut_lineage(_events(lines))
    chosen = _status(events, hot_rows).filter(F.col("chosen").isNotNull()).select("line_id", "need", "chosen")
    known = (
        chosen.join(events.select("line_id", "invoice_ts"), "line_id")
        .select("*", F.posexplode(nights).alias("_at", "_night"))
        .filter(F.col("invoice_ts") < F.col("_night"))
        .groupBy("chosen", "_at")
        .agg(F.max_by("need", "line_id").alias("_quantity"))
    )
    maps = F.map_from_entries(F.collect_list(F.struct("_at", "_quantity")))
    cancelled = known.groupBy(F.col("chosen").alias("line_id")).agg(maps.alias("quantity_cancelled"))
    return _with_cancelled(lines, events, cancelled)


def unmatched_returns(lines: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Returns that cancel nothing, with the reason and the candidate count."""
    return (
        return_status(lines, hot_rows)
        .filter(F.col("chosen").isNull())
        .select(
            "line_id",
            "customer_id",
            "stock_code",
            "quantity",
            F.when(F.col("candidates") == 0, F.lit("no_candidate")).otherwise(F.lit("too_small")).alias("reason"),
            F.col("candidates").cast("long").alias("candidates"),
        )
    )


def return_candidates(lines: DataFrame) -> DataFrame:
    """Every (return, strictly earlier purchase) pair of one customer and code, from lines that may hold repeats.

    This lists the pairs themselves, so its size is the sum over keys of
    returns times earlier purchases; matching does not go through it.
    """
    base = cut_lineage(_events(lines))
    r = base.filter(F.col("quantity") < 0).select(
        *KEY, F.col("line_id").alias("return_line_id"), F.col("quantity").alias("return_quantity"),
        F.col("invoice_ts").alias("_rts"),
    )
    p = base.filter(F.col("quantity") > 0).select(
        *KEY, F.col("line_id").alias("purchase_line_id"), F.col("quantity").alias("purchase_quantity"),
        F.col("invoice_ts").alias("_pts"),
    )
    return r.join(p, KEY).filter(F.col("_pts") < F.col("_rts")).select(
        "return_line_id", "purchase_line_id", *KEY, "return_quantity", "purchase_quantity"
    )


def _only_sales(matched: DataFrame) -> DataFrame:
    return drop_zero_price(drop_service_codes(keep_purchases(matched)))


def clean_sales_at(lines: DataFrame, nights: Column, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Clean purchase lines with ``quantity_cancelled`` as ``match_returns_at`` gives it."""
    return _only_sales(match_returns_at(lines, nights, hot_rows))


def clean_sales(lines: DataFrame, hot_rows: int = HOT_ROWS, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Clean purchase lines with ``quantity_cancelled`` and ``net_amount``, from lines that may hold repeats.

    Matching runs before the code and price filters, so a return can cancel
    a purchase that is later dropped, and a fully cancelled purchase stays.
    Summaries name the ``columns`` they read, since others are then not moved.
    """
    sales = _only_sales(match_returns(lines, hot_rows, {*columns, "stock_code", "quantity", "unit_price"}))
    net = (F.col("unit_price") * (F.col("quantity") - F.col("quantity_cancelled"))).cast("decimal(38,4)")
    return sales.select(*[c for c in LINE_COLUMNS if c in columns], "quantity_cancelled", net.alias("net_amount"))
