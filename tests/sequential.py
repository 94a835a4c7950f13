"""Straightforward single-process versions of the change jobs, for tests.

They read the test tables with pandas, decode every envelope with ``json``
and apply the changes one by one in ``seq`` order -- the obvious, slow way.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pandas as pd

OPS = {"r", "c", "u", "d", "t"}


def envelopes(tables_dir: str, table: str | None = None) -> list[dict]:
    cl = pd.read_parquet(f"{tables_dir}/change_log.parquet")
    seen, out = set(), []
    for r in cl.sort_values("seq").itertuples(index=False):
        if r.seq in seen:
            continue
        seen.add(r.seq)
        if r.value is None:
            continue
        try:
            env = json.loads(r.value.decode("utf-8", "replace"), parse_float=Decimal)
        except ValueError:
            continue
        if not isinstance(env, dict) or env.get("op") not in OPS:
            continue
        src = env.get("source") or {}
        if not isinstance(src.get("table"), str):
            continue
        if table is not None and src["table"] != table:
            continue
        out.append({"seq": int(r.seq), "ts": r.ts, "key": r.key, "env": env,
                    "op": env["op"], "tb": src["table"], "mt": src.get("ts_ms"),
                    "before": env.get("before"), "after": env.get("after")})
    return out


def canon(v):
    """A JSON value in a form where equal values compare equal: numbers by
    value, and ``1`` differs from ``"1"``."""
    if isinstance(v, bool) or v is None:
        return (type(v).__name__, v)
    if isinstance(v, (int, Decimal)):
        return ("num", Decimal(v).normalize())
    if isinstance(v, dict):
        return ("obj", tuple((k, canon(x)) for k, x in v.items()))
    if isinstance(v, list):
        return ("arr", tuple(canon(x) for x in v))
    return (type(v).__name__, v)


def changed(before, after):
    if before is None:
        return None
    after = after or {}
    return [k for k, v in before.items() if k not in after or canon(v) != canon(after[k])]


def epoch_day(n):
    return None if n is None else dt.date(1970, 1, 1) + dt.timedelta(days=int(n))


def quote_row(img):
    nv = img.get("net_value")
    return (img.get("fund_code"), epoch_day(img.get("quote_date")),
            None if nv is None else Decimal(str(nv)))


def quote_mirror(tables_dir: str, as_of_ms: int | None = None) -> dict:
    q = pd.read_parquet(f"{tables_dir}/fund_quote.parquet")
    rows = {int(r.quote_id): (r.fund_code, r.quote_date, r.net_value)
            for r in q.itertuples(index=False)}
    for e in envelopes(tables_dir, "fund_quote"):
        if as_of_ms is not None and e["mt"] >= as_of_ms:
            continue
        if e["op"] in ("c", "r", "u") and e["after"]:
            rows[int(e["after"]["quote_id"])] = quote_row(e["after"])
        elif e["op"] == "d" and e["before"]:
            rows.pop(int(e["before"]["quote_id"]), None)
    return rows


def period_starts(d: dt.date):
    return [(2, d - dt.timedelta(days=d.weekday())), (3, d.replace(day=1)),
            (4, d.replace(month=1, day=1))]


def averages(rows, periods=None) -> dict:
    """{(fund, date, type): mean or None} over quote rows (fund, date, value)."""
    acc = {}
    for fund, d, v in rows:
        for t, start in period_starts(d):
            s = acc.setdefault((fund, start, t), [Decimal(0), 0])
            if v is not None:
                s[0] += Decimal(v)
                s[1] += 1
    out = {k: (float(s) / n if n else None) for k, (s, n) in acc.items()}
    if periods is not None:
        out = {k: out.get(k) for k in periods}
    return out


def live_averages(tables_dir: str) -> dict:
    """Touched periods (snapshot keys and every change key) with final means."""
    q = pd.read_parquet(f"{tables_dir}/fund_quote.parquet")
    snapshot = {int(r.quote_id): (r.fund_code, r.quote_date, r.net_value)
                for r in q.itertuples(index=False)}
    return live_averages_from(snapshot, envelopes(tables_dir, "fund_quote"))


def live_averages_from(snapshot: dict, envs: list[dict], reads: bool = True,
                       snapshot_keys: bool = True) -> dict:
    """``snapshot``: quote_id -> (fund, date, value); ``envs`` in seq order.

    With ``reads`` and ``snapshot_keys`` off, snapshot rows and re-reads
    touch no period (the recompute job's rule)."""
    touched = {row[:2] for row in snapshot.values()} if snapshot_keys else set()
    state = dict(snapshot)
    for e in envs:
        op, a, b = e["op"], e["after"], e["before"]
        if op in ("c", "r", "u") and a:
            k = int(a["quote_id"])
            new = quote_row(a)
            if op != "r" or reads:
                touched.add(new[:2])
            old = state.get(k)
            if op == "u":
                prior = old[:2] if old else (quote_row(b)[:2] if b else None)
                if prior and prior != new[:2]:
                    touched.add(prior)
            state[k] = new
        elif op == "d" and b:
            touched.add(quote_row(b)[:2])
            state.pop(int(b["quote_id"]), None)
    periods = {(f, s, t) for f, d in touched if d is not None for t, s in period_starts(d)}
    return averages(state.values(), periods)


def version_history(tables_dir: str) -> set:
    q = pd.read_parquet(f"{tables_dir}/fund_quote.parquet")
    versions = {int(r.quote_id): [[r.fund_code, r.quote_date, r.net_value, None, None]]
                for r in q.itertuples(index=False)}
    for e in envelopes(tables_dir, "fund_quote"):
        op, a, b = e["op"], e["after"], e["before"]
        if op in ("u", "d"):
            k = int((a if op == "u" else b)["quote_id"])
            if versions.get(k):
                versions[k][-1][4] = e["mt"]
        if op in ("c", "u") and a:
            versions.setdefault(int(a["quote_id"]), []).append([*quote_row(a), e["mt"], None])
    return {(k, i, f, d, None if v is None else Decimal(str(v)), fr, to)
            for k, vs in versions.items() for i, (f, d, v, fr, to) in enumerate(vs)}


ROW_KEYS = {"fund_quote": "quote_id", "score_sheet": "sheet_id", "tally": "tally_id", "fund_info": "fund_code"}


def row_of(env):
    image = env["before"] if env["op"] == "d" else env["after"]
    key = (image or {}).get(ROW_KEYS[env["tb"]])
    return None if key is None else (env["tb"], str(key))


def alert_episodes(envs: list[dict], rules) -> set:
    """(opened_seq, rule_id, tb, row_key, opened_ms, closed_ms); ``rules``: (rule_id, tb, field, sign, threshold)."""
    running, found = {}, set()

    def end(key, e):
        tb, row, rule = key
        seq, ms = running.pop(key)
        found.add((seq, rule, tb, row, ms, e and e["mt"]))

    for e in envs:
        if e["op"] == "t":
            for key in [k for k in running if k[0] == e["tb"]]:
                end(key, e)
            continue
        row = row_of(e)
        if row is None:
            continue
        breached = set()
        for rule, tb, field, sign, threshold in rules:
            if tb == e["tb"] and e["op"] in "cru" and field in (e["after"] or {}):
                try:
                    value = float(e["after"][field])
                except (TypeError, ValueError):
                    value = 0.0
                if (sign == "g" and value > threshold) or (sign == "l" and value < threshold):
                    breached.add(rule)
        for key in [k for k in running if k[:2] == row and k[2] not in breached]:
            end(key, e)
        for rule in breached:
            running.setdefault((*row, rule), (e["seq"], e["mt"]))
    for key in list(running):
        end(key, None)
    return found


def _image(image):
    return {k: canon(v) for k, v in (image or {}).items() if v is not None}


def lost_changes(tables_dir: str) -> set:
    """(seq, tb, row_key, op, prev_seq) of changes that do not follow on from their row."""
    quotes = pd.read_parquet(f"{tables_dir}/fund_quote.parquet")
    state = {("fund_quote", str(r.quote_id)): _image({
        "quote_id": r.quote_id, "fund_code": r.fund_code, "quote_date": (r.quote_date - dt.date(1970, 1, 1)).days,
        "net_value": r.net_value}) for r in quotes.itertuples(index=False)}
    last, found = {}, set()
    for e in envelopes(tables_dir):
        op, row = e["op"], e["op"] != "t" and row_of(e)
        if op == "t":
            state = {k: v for k, v in state.items() if k[0] != e["tb"]}
        if not row:
            continue
        image = e["after"] if op == "r" else e["before"]
        differs = op != "c" and image is not None and row in state and _image(image) != state[row]
        if (row in state) == (op == "c") or differs:
            found.add((e["seq"], *row, op, last.get(row)))
        last[row] = e["seq"]
        if op == "d":
            state.pop(row, None)
        else:
            state[row] = _image(e["after"])
    return found


def quotes_with_info(tables_dir: str) -> set:
    """(seq, op, quote_id, fund_code, net_value, fund_name, fee_rate) of every quote change."""
    info, found = {}, set()
    for e in envelopes(tables_dir):
        image = e["after"] or e["before"]
        if image is None:
            continue
        if e["tb"] == "fund_info":
            info[image["fund_code"]] = e["after"] if e["op"] != "d" else None
        elif e["tb"] == "fund_quote":
            known = info.get(image["fund_code"]) or {}
            found.add((e["seq"], e["op"], image["quote_id"], image["fund_code"], image["net_value"],
                       known.get("fund_name"), known.get("fee_rate")))
    return found
