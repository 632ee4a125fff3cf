"""Queries without a SQL statement, checked against plain pandas versions
computed from the same cleaned ledgers (which the SQL tests cover)."""

import json
import math

import pandas as pd
import pytest

from duesbook.functions.text import MISSING_TOKENS
from duesbook.operators import audit, dues, expenses, ingest, messages
from duesbook.sources import tables

from conftest import data_dir

SF = "odd"
CANON = ["Jan", "Feb", "March", "April", "May", "June", "July", "Aug", "Sep", "Oct", "Nov", "Dec"]


@pytest.fixture(scope="module")
def d(spark):
    return ingest.clean_dues(tables.read_dues_rows(spark, data_dir(SF))).cache()


@pytest.fixture(scope="module")
def e(spark):
    return ingest.clean_expenses(tables.read_expense_rows(spark, data_dir(SF))).cache()


@pytest.fixture(scope="module")
def dp(d):
    return d.toPandas()


@pytest.fixture(scope="module")
def ep(e):
    return e.toPandas()


def key(label):
    parts = label.split("_")
    if len(parts) == 2:
        y, head = parts[1], parts[0]
    else:
        y, head = "0", label
    return (y, CANON.index(head) if head in CANON else 99, label)


def canonical(label):
    parts = label.split("_")
    return len(parts) == 2 and parts[0] in CANON and len(parts[1]) == 4 and parts[1].isdigit()


def as_set(df, cols):
    out = set()
    for r in df[cols].itertuples(index=False):
        out.add(tuple(None if (isinstance(v, float) and math.isnan(v)) else (
            float(v) if hasattr(v, "as_tuple") else (tuple(v) if isinstance(v, list) else v)) for v in r))
    return out


def spark_set(df, cols):
    return {tuple(float(v) if hasattr(v, "as_tuple") else (tuple(v) if isinstance(v, list) else v)
                  for v in (r[c] for c in cols)) for r in df.collect()}


def test_list_months_and_months_by_year(d, dp):
    exp = set()
    for soc, g in dp.groupby("society_id"):
        for i, m in enumerate(sorted(set(g["month"]), key=key), start=1):
            exp.add((soc, m, i))
    assert spark_set(dues.list_months(d), ["society_id", "month", "position"]) == exp
    exp = set()
    for (soc, y), g in dp[dp["year"].notna()].groupby(["society_id", "year"]):
        exp.add((soc, int(y), tuple(sorted(set(g["month"]), key=key))))
    assert spark_set(dues.months_by_year(d), ["society_id", "year", "months"]) == exp


def test_flat_summary_and_history(d, dp):
    dp = dp.assign(k=[key(m) for m in dp["month"]]).sort_values(["k", "workbook", "sheet_row"])
    exp = set()
    for (soc, flat), g in dp.groupby(["society_id", "flat_number"], sort=False):
        exp.add((soc, flat, g["name"].iloc[0], float(g["amount"].sum()), len(g)))
    got = spark_set(dues.flat_summary(d), ["society_id", "flat_number", "name", "total_paid", "months_count"])
    assert got == exp
    hist = dues.flat_history(d).toPandas()
    assert (hist.groupby(["society_id", "flat_number"])["position"].apply(
        lambda s: sorted(s) == list(range(1, len(s) + 1)))).all()


def test_resident_changes(d, dp):
    occ = dp[~dp["is_vacant"]].assign(k=lambda x: [key(m) for m in x["month"]])
    occ = occ.sort_values(["k", "workbook", "sheet_row"])
    exp = set()
    for (soc, flat), g in occ.groupby(["society_id", "flat_number"], sort=False):
        names = list(dict.fromkeys(g["name"]))
        if len(names) >= 2:
            seq = list(g["name"])
            exp.add((soc, flat, tuple(names), sum(1 for a, b in zip(seq, seq[1:]) if a != b)))
    assert spark_set(dues.resident_changes(d), ["society_id", "flat_number", "names", "changes"]) == exp


def test_late_payments(d, dp):
    rows = dp[~dp["is_vacant"] & dp["is_paid"] & dp["month"].map(canonical)]
    exp = set()
    for (soc, m), g in rows.groupby(["society_id", "month"]):
        y = int(m.split("_")[1]); mi = CANON.index(m.split("_")[0]) + 1
        nxt = pd.Timestamp(y + (mi == 12), 1 if mi == 12 else mi + 1, 1)
        late = sum(1 for x in g["date"] if pd.notna(x) and pd.Timestamp(x) >= nxt)
        exp.add((soc, m, len(g), late, float(g["late_charges"].sum())))
    got = spark_set(dues.late_payments(d), ["society_id", "month", "paid_rows", "late_rows", "late_charges_sum"])
    assert got == exp


def test_top_defaulters(d, dp):
    p = dues.pending_by_year(d, 2024).toPandas()
    exp = set()
    for soc, g in p.groupby("society_id"):
        g = sorted(g.itertuples(index=False), key=lambda r: (-r.months_count, r.flat_number, r.name))[:10]
        for i, r in enumerate(g, start=1):
            exp.add((soc, i, r.flat_number, r.name))
    assert spark_set(dues.top_defaulters(d, 2024, 10), ["society_id", "rank", "flat_number", "name"]) == exp


def test_load_audit(spark):
    raw = tables.read_dues_rows(spark, data_dir(SF)).toPandas()
    keep_ids = ingest.clean_dues(tables.read_dues_rows(spark, data_dir(SF)))
    got = {r["load_id"]: r for r in audit.load_audit(
        tables.read_dues_rows(spark, data_dir(SF)), tables.read_expense_rows(spark, data_dir(SF))
    ).where("ledger = 'dues'").collect()}
    latest = {wb: max(zip(g["loaded_at"], g["load_id"]))[1] for wb, g in raw.groupby("workbook")}
    for lid, g in raw.groupby("load_id"):
        r = got[lid]
        assert r["rows"] == g["sheet_row"].nunique()
        assert r["repeats"] == len(g) - g["sheet_row"].nunique()
        assert r["kept"] + r["dropped"] == r["rows"]
        assert r["superseded"] == (latest[g["workbook"].iloc[0]] != lid)
    kept_latest = keep_ids.groupBy("load_id").count().collect()
    for row in kept_latest:
        assert got[row["load_id"]]["kept"] == row["count"]


def test_month_label_audit(spark):
    raw = pd.concat([
        tables.read_dues_rows(spark, data_dir(SF)).select("month").toPandas(),
        tables.read_expense_rows(spark, data_dir(SF)).select("month").toPandas(),
    ])
    got = {r["raw_month"]: r for r in audit.month_label_audit(
        tables.read_dues_rows(spark, data_dir(SF)), tables.read_expense_rows(spark, data_dir(SF))).collect()}
    counts = raw["month"].value_counts(dropna=False)
    assert len(got) == len(counts)
    for text, n in counts.items():
        k = None if (text is None or (isinstance(text, float) and math.isnan(text))) else text
        assert got[k]["rows"] == n
        if k is None or k in MISSING_TOKENS:
            assert got[k]["month"] is None


def test_agent_round_counts(spark):
    m = tables.read_messages(spark, data_dir(SF)).toPandas().drop_duplicates(["thread_id", "turn"])
    rows = {}
    for tid, g in m.sort_values("turn").groupby("thread_id"):
        cur = None
        for r in g.itertuples(index=False):
            if r.role == "user":
                cur = (tid, r.turn)
                rows[cur] = [r.sent_at, 0, None]
            elif cur is not None:
                if r.role == "tool":
                    rows[cur][1] += 1
                if r.role == "assistant" and r.text.strip() != "":
                    rows[cur][2] = r.sent_at
    got = {(r["thread_id"], r["user_turn"]): r for r in messages.agent_round_counts(
        tables.read_messages(spark, data_dir(SF))).collect()}
    assert set(got) == set(rows)
    for k, (asked, tools_n, ans) in rows.items():
        g = got[k]
        assert g["tool_rounds"] == tools_n
        assert g["answered"] == (ans is not None)
        if ans is not None:
            assert abs(g["answer_seconds"] - (ans - asked).total_seconds()) < 1e-6


def test_sketches_within_bounds(d, e, dp, ep):
    occ = dp[dp["month"].map(canonical) & ~dp["is_vacant"]]
    exact = {}
    for (soc, m), g in occ.groupby(["society_id", "month"]):
        exact[(soc, m)] = g[g["is_paid"]]["flat_number"].nunique()
    got = {(r["society_id"], r["month"]): r["approx_paying"] for r in dues.approx_paying_flats(d).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n)

    q = {(r["society_id"], r["expense_type"]): r for r in expenses.expense_amount_quantiles(e).collect()}
    for (soc, t), g in ep.groupby(["society_id", "expense_type"]):
        vals = sorted(float(x) for x in g["amount"])
        r = q[(soc, t)]
        assert r["rows"] == len(vals)
        for qq, col in ((0.5, "p50"), (0.9, "p90")):
            v = float(r[col])
            target = math.ceil(qq * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * len(vals) + 1


def test_arrears_ageing(d, dp):
    now = 2025 * 12 + 11
    rows = dp[~dp["is_vacant"] & ~dp["is_paid"] & dp["month"].map(canonical)].copy()
    rows["age"] = [now - (int(m.split("_")[1]) * 12 + CANON.index(m.split("_")[0])) for m in rows["month"]]
    rows = rows[rows["age"] >= 0]
    exp = set()
    for (soc, flat, name), g in rows.groupby(["society_id", "flat_number", "name"]):
        a = list(g["age"])
        oldest = g.loc[g["age"].idxmax(), "month"]
        exp.add((soc, flat, name, sum(x <= 3 for x in a), sum(4 <= x <= 6 for x in a),
                 sum(7 <= x <= 12 for x in a), sum(x > 12 for x in a), oldest, len(a), float(len(a) * 1000)))
    got = spark_set(dues.arrears_ageing(d, "2025-12-31"), [
        "society_id", "flat_number", "name", "months_0_3", "months_4_6", "months_7_12", "months_over_12",
        "oldest_month", "unpaid_months", "total_due"])
    assert got == exp


def test_expense_spikes(e, ep):
    rows = ep[ep["month"].map(canonical)]
    monthly = rows.groupby(["society_id", "expense_type", "month"])["amount"].sum().reset_index()
    got = {(r["society_id"], r["expense_type"], r["month"]): r for r in expenses.expense_spikes(e).collect()}
    for (soc, t), g in monthly.groupby(["society_id", "expense_type"]):
        vals = sorted(float(x) for x in g["amount"])
        for r in g.itertuples(index=False):
            k = (soc, t, r.month)
            if k in got:
                med = float(got[k]["median_total"])
                assert med in vals and med > 0 and float(r.amount) > 3 * med
                rank = vals.index(med) + 1
                assert abs(rank - math.ceil(0.5 * len(vals))) <= 0.01 * len(vals) + 1


def test_society_fee_rates(d, dp):
    paid = dp[~dp["is_vacant"] & dp["is_paid"] & dp["year"].notna()]
    exp = set()
    for (soc, y), g in paid.groupby(["society_id", "year"]):
        counts = g["amount"].map(float).value_counts()
        top = max(counts.values)
        fee = min(a for a, n in counts.items() if n == top)
        exp.add((soc, int(y), fee, int(top), len(g)))
    got = spark_set(dues.society_fee_rates(d), ["society_id", "year", "fee", "rows_at_fee", "paying_rows"])
    assert got == exp


def test_payment_streaks(d, dp):
    paid = dp[~dp["is_vacant"] & dp["is_paid"] & dp["month"].map(canonical)]
    exp = set()
    for (soc, flat, name), g in paid.groupby(["society_id", "flat_number", "name"]):
        yms = sorted({int(m.split("_")[1]) * 12 + CANON.index(m.split("_")[0]) for m in g["month"]})
        runs, start = [], 0
        for i in range(1, len(yms) + 1):
            if i == len(yms) or yms[i] != yms[i - 1] + 1:
                runs.append((i - start, yms[i - 1]))
                start = i
        length, last = max(runs)
        exp.add((soc, flat, name, length, last // 12, last % 12 + 1, len(runs)))
    got = spark_set(dues.payment_streaks(d), [
        "society_id", "flat_number", "name", "longest_streak", "streak_end_year", "streak_end_month", "runs"])
    assert got == exp
