"""Broken message schemas and leading measures against plain versions over collected rows."""

from __future__ import annotations

import datetime
import json
from collections import defaultdict
from decimal import Decimal
from itertools import permutations

import brute
import numpy as np
import pytest
from brute import MEASURES, model
from feedtally.plans import summary_queries
from feedtally.sources.feeds import FEED_SCHEMA

WHOLE = {"int8": 2**7, "int16": 2**15, "int32": 2**31, "int64": 2**63}


def fits(value, declared) -> bool:
    number = isinstance(value, (int, float, Decimal)) and not isinstance(value, bool)
    if declared in WHOLE:
        return number and value == int(value) and -WHOLE[declared] <= value < WHOLE[declared]
    return {"float": number, "double": number, "string": isinstance(value, str), "boolean": isinstance(value, bool)}.get(declared, True)


def violations(rows) -> list[tuple]:
    found = defaultdict(list)
    for r in rows:
        doc = model.load_object(r.msg_value) or {}
        payload, schema = doc.get("payload"), doc.get("schema")
        fields = schema.get("fields") if isinstance(schema, dict) else None
        if not isinstance(payload, dict) or not isinstance(fields, list):
            continue
        named = [f for f in fields if isinstance(f, dict) and isinstance(f.get("field"), str)]
        problems = {(name, "undeclared") for name in set(payload) - {f["field"] for f in named}}
        for f in named:
            value = payload.get(f["field"])
            if value is None:
                if f.get("optional") is not True:
                    problems.add((f["field"], "missing"))
            elif not fits(value, f.get("type")):
                problems.add((f["field"], "wrong_type"))
        for p in problems:
            found[(r.topic, *p)].append(r.kafka_ts)
    return [(*k, len(v), min(v), max(v)) for k, v in found.items()]


def test_summary_lead_lag(spark, small_dir):
    hours = {datetime.datetime.strptime(h, "%Y-%m-%d %H:%M:%S"): m for h, m in brute.summary(spark, small_dir).items()}
    week, hour = datetime.timedelta(hours=168), datetime.timedelta(hours=1)
    change = {h: [float(a - b) for a, b in zip(m, hours[h - week])] for h, m in hours.items() if h - week in hours}
    found = {(r["leader"], r["follower"], r["lag_hours"]): (r["hours"], r["correlation"]) for r in summary_queries.summary_lead_lag(spark, small_dir, 30).collect()}
    expected = {}
    for lag in range(31):
        pairs = [(m, change[h + lag * hour]) for h, m in change.items() if h + lag * hour in change]
        for x, y in permutations(range(4), 2) if pairs else ():
            a, b = np.array([p[x] for p, _ in pairs]), np.array([q[y] for _, q in pairs])
            varies = len(set(a)) > 1 and len(set(b)) > 1
            expected[MEASURES[x], MEASURES[y], lag] = (len(pairs), pytest.approx(np.corrcoef(a, b)[0, 1], abs=2e-6) if varies else None)
    assert found == expected and len(found) > 12
