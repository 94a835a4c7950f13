"""Declarative lookups and nested-report flattening."""

import datetime as dt
import json
from decimal import Decimal, InvalidOperation

import pandas as pd

from tidemark.plans import reports

COLS = {"member_directory": {"member_id": "int", "name": "str", "age": "int", "address": "str",
                             "country": "str"},
        "fund_quote": {"quote_id": "int", "fund_code": "str", "quote_date": "date",
                       "net_value": "dec"}}
KEYS = {"member_directory": "member_id", "fund_quote": "quote_id"}


def _read(kind, v):
    if v is None or isinstance(v, (dict, list, bool)):
        return None
    if kind == "str":
        return v if isinstance(v, str) else str(v)
    if kind == "date":
        try:
            return dt.date.fromisoformat(v) if isinstance(v, str) and len(v) == 10 else None
        except ValueError:
            return None
    try:
        d = Decimal(str(v))
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    if kind == "int":
        return int(d) if d == d.to_integral_value() else None
    return d


def _text(kind, v):
    if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA:
        return None
    if kind == "date":
        return v.isoformat()
    if kind == "int":
        return str(int(v))
    return str(v)


def brute_lookup(tables_dir):
    tables = {"member_directory": pd.read_parquet(f"{tables_dir}/member_directory.parquet"),
              "fund_quote": pd.read_parquet(f"{tables_dir}/fund_quote.parquet")}
    answers, counts = set(), {}
    for r in pd.read_parquet(f"{tables_dir}/lookup_requests.parquet").itertuples():
        counts[r.request_id] = (False, 0)
        try:
            body = json.loads(r.body, parse_float=Decimal)
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        name, targets, params = body.get("tableName"), body.get("targetField"), body.get("param") or {}
        if name not in COLS or not targets:
            continue
        cols = COLS[name]
        if any(t not in cols for t in targets):
            continue
        broad = params == {} or params == {"1": "1"}
        if not broad and any(p not in cols for p in params):
            continue
        typed = {} if broad else {p: _read(cols[p], v) for p, v in params.items()}
        if any(v is None for v in typed.values()):
            continue
        t = tables[name]
        hit = pd.Series(True, index=t.index)
        for p, v in typed.items():
            col = t[p]
            if cols[p] == "dec":
                hit &= col.apply(lambda x: x is not None and not pd.isna(x) and Decimal(str(x)) == v)
            else:
                hit &= col.apply(lambda x: x is not None and not pd.isna(x) and x == v)
        rows = t[hit]
        counts[r.request_id] = (True, len(rows))
        for row in rows.itertuples(index=False):
            row = row._asdict()
            for f in targets:
                answers.add((r.request_id, int(row[KEYS[name]]), f, _text(cols[f], row[f])))
    return answers, counts


def _leaf(v):
    if v is None or v == "null":
        return None
    try:
        return Decimal(str(v))
    except InvalidOperation:
        return None


def test_flatten_matches_json_walk(spark, tables_dir):
    docs = pd.read_parquet(f"{tables_dir}/nested_reports.parquet")
    exp = set()
    for r in docs.itertuples():
        if r.json is None:
            continue
        d = json.loads(r.json, parse_float=Decimal)
        for code, dates in (d or {}).items():
            for date, items in (dates or {}).items():
                for item, v in (items or {}).items():
                    exp.add((r.doc_id, code, date, item, _leaf(v)))
    got = {(r.doc_id, r.code, r.date, r.item, None if r.value is None else r.value.normalize())
           for r in reports.report_flatten(spark, tables_dir).collect()}
    exp = {(a, b, c, d, None if v is None else v.normalize()) for a, b, c, d, v in exp}
    assert got == exp


def test_flatten_fixture(spark):
    from tidemark.operators.flatten import flatten
    doc = ('{"FD17": {"20210630": {"fee": 0.25}, "20210930": {"fee": null, "nav": "1.5"}}, "FD18": null,'
           ' "FD19": {"20211231": {}}, "FD20": {"20211231": null, "20220330": {"units": 7}}}')
    df = spark.createDataFrame([(1, doc), (2, None)], "doc_id long, json string")
    rows = flatten(df, reports.REPORT_PATTERN).collect()
    got = {(r.doc_id, r.code, r.date, r.item, None if r.value is None else float(r.value)) for r in rows}
    assert len(rows) == 4 and got == {(1, "FD17", "20210630", "fee", 0.25), (1, "FD17", "20210930", "fee", None),
                                      (1, "FD17", "20210930", "nav", 1.5), (1, "FD20", "20220330", "units", 7.0)}


def test_latest_values(spark, tables_dir):
    flat = reports.report_flatten(spark, tables_dir).where("value IS NOT NULL").toPandas()
    best = flat.sort_values(["date", "doc_id"]).groupby(["code", "item"]).tail(1)
    got = {(r.code, r.item): (r.date, r.doc_id) for r in reports.report_latest_values(spark, tables_dir).collect()}
    assert got == {(r.code, r.item): (r.date, r.doc_id) for r in best.itertuples()}
