"""Plain-Python versions of ticklake's rules, used as oracles on small inputs.

They are deliberately naive (per-row loops over a pandas frame) and share no
code with the library.
"""

from __future__ import annotations

import json
import math
import re

INT_RE = re.compile(r"^-?[0-9]+$")
MIN_EPOCH, MAX_EPOCH = -62135596800, 253402300799


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def _price(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def _integer(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(1 << 63) <= v < (1 << 63) else None
    if isinstance(v, str) and INT_RE.match(v):
        n = int(v)
        return n if -(1 << 63) <= n < (1 << 63) else None
    return None


def decode_value(value):
    """(id, price, volume, timestamp, exchange) or a reject reason string."""
    if value is None:
        return "null"
    if value.strip() == "":
        return "empty"
    try:
        obj = json.loads(value)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_object"
    return (_text(obj.get("id")), _price(obj.get("price")), _integer(obj.get("volume")),
            _integer(obj.get("timestamp")), _text(obj.get("exchange")))


def epoch_ok(ts):
    return ts is not None and MIN_EPOCH <= ts <= MAX_EPOCH


def same_float(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def nan_max(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    if any(math.isnan(v) for v in vals):
        return float("nan")
    return max(vals)


def nan_min(values):
    vals = [v for v in values if v is not None and not math.isnan(v)]
    if vals:
        return min(vals)
    return float("nan") if any(v is not None for v in values) else None


def checked_sum(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    total = sum(vals)
    return total if -(1 << 63) <= total < (1 << 63) else None


def candles(ticks, key_of, order_of, close_order_of=None, width=60):
    """ticks: dicts with id, price, volume and 'et' (epoch seconds).  Returns
    {(ticker, start): (open, high, low, close, volume, count)}."""
    close_order_of = close_order_of or order_of
    groups = {}
    for t in ticks:
        groups.setdefault((key_of(t), t["et"] // width * width), []).append(t)
    out = {}
    for k, g in groups.items():
        priced = [t for t in g if t["price"] is not None]
        open_ = min(priced, key=order_of)["price"] if priced else None
        close = max(priced, key=close_order_of)["price"] if priced else None
        prices = [t["price"] for t in g]
        out[k] = (open_, nan_max(prices), nan_min(prices), close,
                  checked_sum([t["volume"] for t in g]), len(g))
    return out


def per_record_watermark(ticks, delay=10, width=60):
    """Walk ticks in arrival order; returns (accepted, late, final_max) where late items
    are (tick, watermark) and the watermark is delay before the largest earlier event time."""
    accepted, late, mx = [], [], None
    for t in sorted(ticks, key=lambda t: t["arrival"]):
        wm = None if mx is None else mx - delay
        end = t["et"] // width * width + width
        if wm is not None and end <= wm:
            late.append((t, wm))
        else:
            accepted.append(t)
        mx = t["et"] if mx is None else max(mx, t["et"])
    return accepted, late, mx
