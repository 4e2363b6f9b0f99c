"""Return matching on hand-worked cases, one customer and product per case."""

import datetime as dt
from decimal import Decimal

from basketry.operators import returns
from basketry.schemas import INVOICE_LINES
from tests.compare import moves_of

# (case, [(line_id, day, quantity)], {purchase line_id: quantity_cancelled})
CASES = [
    ("one candidate", [(1, 1, 5), (2, 2, -2)], {1: 2}),
    ("one candidate too small", [(3, 1, 2), (4, 2, -5)], {3: 5}),
    ("last large enough wins", [(5, 1, 9), (6, 2, 8), (7, 3, 1), (8, 4, -4)], {6: 4}),
    ("several all too small", [(9, 1, 1), (10, 2, 2), (11, 3, -3)], {}),
    ("later return overwrites", [(12, 1, 9), (13, 2, -4), (14, 3, -1)], {12: 1}),
    ("same timestamp", [(15, 1, 3), (16, 1, -3)], {}),
    ("file order beats time", [(17, 2, 5), (18, 1, 5), (19, 3, -2)], {18: 2}),
    ("no purchase", [(20, 1, -1)], {}),
    ("equal quantity is enough", [(21, 1, 9), (22, 2, 4), (23, 3, -4)], {22: 4}),
]


def _rows():
    out = []
    for i, (_, lines, _) in enumerate(CASES):
        for line_id, day, qty in lines:
            out.append((
                line_id, ("C" if qty < 0 else "") + f"{line_id:06d}", f"{20000 + i}", "ITEM", qty,
                dt.datetime(2011, 1, day, 10, 0), Decimal("2.0000"), f"{10000 + i}", "United Kingdom", "f1",
            ))
    return out


def test_hand_worked_cases(spark):
    df = spark.createDataFrame(_rows(), INVOICE_LINES).drop("export_file")
    got = {r["line_id"]: r["quantity_cancelled"] for r in returns.match_returns(df).collect() if r["quantity"] > 0}
    for _, lines, expected in CASES:
        for line_id, _, qty in lines:
            if qty > 0:
                assert got[line_id] == expected.get(line_id, 0), (line_id, got[line_id])


def test_unmatched_reasons(spark):
    df = spark.createDataFrame(_rows(), INVOICE_LINES).drop("export_file")
    got = {r["line_id"]: (r["reason"], r["candidates"]) for r in returns.unmatched_returns(df).collect()}
    assert got == {11: ("too_small", 2), 16: ("no_candidate", 0), 20: ("no_candidate", 0)}


def test_time_slices_of_hot_keys_match_the_same_purchases(spark):
    df = spark.createDataFrame(_rows(), INVOICE_LINES).drop("export_file")
    want = {r["line_id"]: r["quantity_cancelled"] for r in returns.match_returns(df).collect()}
    for hot_rows in (1, 2, 3):
        got = {r["line_id"]: r["quantity_cancelled"] for r in returns.match_returns(df, hot_rows).collect()}
        assert got == want, hot_rows


def test_one_busy_key_split_in_time(spark):
    import random

    rng = random.Random(5)
    rows = []
    for line_id in range(1, 401):
        qty = rng.choice([1, 2, 3, 5, 8, 12]) * (-1 if rng.random() < 0.35 else 1)
        # few distinct hours, so many lines share an instant
        ts = dt.datetime(2011, 1, 1 + rng.randrange(20), rng.choice([9, 13]), 0)
        rows.append((line_id, f"{'C' if qty < 0 else ''}{line_id:06d}", "20001", "ITEM", qty, ts,
                     Decimal("1.0000"), "10001", "United Kingdom", "f1"))
    df = spark.createDataFrame(rows, INVOICE_LINES).drop("export_file")
    want = sorted(returns.return_status(df).select("line_id", "candidates", "chosen").collect())
    for hot_rows in (7, 50):
        assert sorted(returns.return_status(df, hot_rows).select("line_id", "candidates", "chosen").collect()) == want


def test_slices_on_odd_tables(spark, odd_dir):
    from basketry.plans.sales_jobs import base_lines

    base = base_lines(spark, odd_dir)
    want = returns.clean_sales(base)
    got = returns.clean_sales(base, 2)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_descriptions_move_once_and_repeats_are_one_candidate(spark):
    rows = _rows()
    again = [(row[0] + 100, *row[1:-1], "f2") for row in rows]  # every line is sent once more in a later file
    df = spark.createDataFrame(rows + again, INVOICE_LINES)
    sales = returns.clean_sales(df)
    assert moves_of(sales, "description") == 1
    got = {r["line_id"]: r["quantity_cancelled"] for r in sales.collect()}
    assert got == {i: wanted.get(i, 0) for _, lines, wanted in CASES for i, _, q in lines if q > 0}


def test_summaries_move_only_the_columns_they_name(spark):
    rows = _rows()
    # the same line but for its country, which nobody reads
    rows.append((50, *rows[0][1:8], "France", "f1"))
    df = spark.createDataFrame(rows + [(row[0] + 100, *row[1:-1], "f2") for row in rows], INVOICE_LINES)
    sales = returns.clean_sales(df, columns=["line_id", "invoice_ts"])
    assert sales.columns == ["line_id", "invoice_ts", "quantity_cancelled", "net_amount"]
    assert moves_of(sales, "description") == moves_of(sales, "country") == 0
    whole = returns.clean_sales(df).select(sales.columns)
    assert sorted(sales.collect()) == sorted(whole.collect())


def test_purchases_without_a_return_of_their_key_take_no_part(spark):
    rows = [(i, f"{i:06d}", f"{i % 50}", "ITEM", 1, dt.datetime(2011, 1, 1), Decimal(1), f"{i}", "France", "f1") for i in range(1000, 1500)]
    df = spark.createDataFrame(_rows() + rows, INVOICE_LINES)
    marked = returns._of_returned_keys(df.select("line_id", "customer_id", "stock_code", "quantity"))
    assert {r["line_id"] for r in marked.collect()} == {line_id for _, lines, _ in CASES for line_id, _, _ in lines}


def test_pairs_come_from_distinct_lines_and_leave_descriptions_where_they_are(spark):
    rows = _rows()
    df = spark.createDataFrame(rows + [(row[0] + 100, *row[1:-1], "f2") for row in rows], INVOICE_LINES)
    pairs = returns.return_candidates(df)
    assert moves_of(pairs, "description") == 0
    want = {
        (r, p) for _, lines, _ in CASES for r, day, q in lines if q < 0 for p, earlier, n in lines if n > 0 and earlier < day
    }
    assert sorted((r["return_line_id"], r["purchase_line_id"]) for r in pairs.collect()) == sorted(want)
