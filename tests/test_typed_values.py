"""Typed values against Python's own parsers."""

from __future__ import annotations

import datetime as dt
import json
import re

from tideload.operators.typed_values import typed_values
from tideload.plans.settings import convert_typed_edits
from tideload.tables import read_table


def by_hand(kind, text):
    """(status, int, float, bool, json, time, text)"""
    text, out = (text or "").strip(), [None] * 6
    if not text:
        return ("empty", *out)
    try:
        if kind in ("integer", "bigint", "smallint"):
            out[0] = int(re.fullmatch(r"[+-]?[0-9]+", text)[0])
            out[0].to_bytes(8, signed=True)
        elif kind in ("numeric", "double precision", "real"):
            out[1] = float(re.fullmatch(r"[-+0-9.eE]+", text)[0])
        elif kind == "boolean":
            out[2] = text.lower() in ("true", "1", "y", "yes", "on")
        elif kind in ("json", "jsonb"):
            def refuse(word):
                raise ValueError(word)
            out[3] = json.dumps(json.loads(text, parse_constant=refuse))
        elif kind.startswith("timestamp"):
            found = dt.datetime.fromisoformat(text)
            out[4] = found.astimezone(dt.timezone.utc).replace(tzinfo=None) if found.tzinfo else found
        else:
            out[5] = text
    except (ValueError, TypeError, OverflowError):
        return ("bad", *[None] * 6)
    return ("ok", *out)


def plain(r):
    return (r.status, r.int_value, r.float_value, r.bool_value, None if r.json_value is None else json.dumps(json.loads(r.json_value)), r.ts_value, r.text_value)


def test_odd_values(spark):
    texts = [None, "", " \t\n", "12", "-7", "+3", "1,000", "1.5", ".5", "5.", "1e3", "1e", "yes", "ON", "nein", "99999999999999999999", '{"a": [1, "ü"]}', "{'a': 1}", '{"a": 1', '{"a": 1} x',
             "[1, 2,]", "null", "NaN", '"text"', "2024-02-29", "2023-02-29", "2024-01-05 10:20", "2024-01-05T10:20:30.25", "2024-01-05 10:20:30+09:00", "2024-01-05T10:20:30Z", "2024-01-05T23:00:00-0530",
             "2024-01-05 25:00", "2024-1-5", "today"]
    kinds = ["integer", "numeric", "boolean", "jsonb", "timestamp with time zone", "character varying"]
    rows = [(k, t) for k in kinds for t in texts]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")  # the session's own zone must not matter
    try:
        found = typed_values(spark.createDataFrame(rows, "kind string, typed string"), "typed", "kind").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    wrong = [(r.kind, r.typed, plain(r), by_hand(r.kind, r.typed)) for r in found if plain(r) != by_hand(r.kind, r.typed)]
    assert not wrong


def test_given_edits(spark, data_dir):
    want = {r.edit_id: by_hand(r.data_type, r.new_value) for r in read_table(spark, data_dir, "config_edits").collect()}
    found = {r.edit_id: plain(r) for r in convert_typed_edits(spark, data_dir).collect()}
    assert found == want
