"""A plain-Python model of the record rules, for checking the Spark parsers.

It reads one value at a time with the standard ``json`` module and exact
``Decimal`` arithmetic, sharing no code with the library.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

MAX_MS = 253_402_214_400_000
DECIMAL_TEXT = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
NON_FINITE = re.compile(r"[+-]?(NaN|Infinity)")
PREFIX = re.compile(r"[+-]?[0-9]+")


class _Constant(ValueError):
    pass


def _reject_constant(name):
    raise _Constant(name)


def load_object(text):
    """The dict of a strict JSON object text, else None."""
    if text is None:
        return None
    try:
        doc = json.loads(text, parse_float=Decimal, parse_int=Decimal, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return doc if isinstance(doc, dict) else None


def number(value, lenient=False):
    """Decimal of a numeric member, None when it does not read."""
    if isinstance(value, bool):
        return (Decimal(1) if value else Decimal(0)) if lenient else None
    if isinstance(value, Decimal):
        return value
    if isinstance(value, str):
        if DECIMAL_TEXT.fullmatch(value):
            return Decimal(value)
        if lenient and not NON_FINITE.fullmatch(value):
            return Decimal(0)
        return None
    if value is None and lenient:
        return Decimal(0)
    return None


def epoch(value, lenient=False):
    n = number(value, lenient)
    if n is None:
        return None
    ms = int(n)  # truncates toward zero
    return ms if 0 <= ms < MAX_MS else None


def amount(value, lenient=False):
    n = number(value, lenient)
    if n is None:
        return None
    try:
        a = n.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return a if abs(a) < Decimal(10) ** 14 else None


def sale(text, field, lenient=False):
    """(sales_ms, amount) of a valid sales record, else None."""
    doc = load_object(text)
    if doc is None or not isinstance(doc.get("payload"), dict):
        return None
    p = doc["payload"]
    if "SALES_DATE" not in p or field not in p:
        return None
    ms, amt = epoch(p["SALES_DATE"], lenient), amount(p[field], lenient)
    if ms is None or amt is None:
        return None
    return ms, amt


def click(text, lenient=False):
    """(click_ms, category) of a valid click, else None."""
    doc = load_object(text)
    if doc is None or "payload" not in doc:
        return None
    p = doc["payload"]
    inner = load_object(p) if isinstance(p, str) else p if isinstance(p, dict) else None
    if inner is None or "timestamp" not in inner or "eventCategory" not in inner:
        return None
    ms = epoch(inner["timestamp"])
    cat = inner["eventCategory"]
    if lenient and cat is None:
        cat = "null"
    if ms is None or not isinstance(cat, str):
        return None
    return ms, cat


def tweet(text):
    """(tweet_ms, text) of a valid tweet, else None."""
    doc = load_object(text)
    if doc is None or not isinstance(doc.get("payload"), str):
        return None
    p = doc["payload"]
    prefix = p[:13]
    if not PREFIX.fullmatch(prefix):
        return None
    ms = int(prefix)
    if not 0 <= ms < MAX_MS:
        return None
    return ms, p[14:]


def hour_label(ms):
    import datetime

    t = datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=ms)
    return t.strftime("%Y-%m-%d %H:00:00")
