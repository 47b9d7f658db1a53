"""Straightforward single-process Python versions of the message rules, used
as brute-force checks of the Spark operators on small tables."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

ISO = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
                 r"(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?$")


def parse_payload(value: bytes | None):
    """The five tick fields of a payload, or five Nones."""
    empty = (None, None, None, None, None)
    if value is None:
        return empty
    try:
        obj = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return empty
    if not isinstance(obj, dict):
        return empty

    def number(v):
        return isinstance(v, (int, float)) and not isinstance(v, bool)

    sym = obj.get("symbol")
    symbol = sym if isinstance(sym, str) else (str(sym) if isinstance(sym, int) and not isinstance(sym, bool) else None)
    price = float(obj["price"]) if number(obj.get("price")) else None
    vol = obj.get("volume")
    volume = vol if isinstance(vol, int) and not isinstance(vol, bool) and -2**31 <= vol < 2**31 else None
    ts = obj.get("timestamp") if isinstance(obj.get("timestamp"), str) else None
    eid = obj.get("event_id") if isinstance(obj.get("event_id"), str) else None
    return (symbol, price, volume, ts, eid)


def iso_instant(text: str | None) -> datetime | None:
    """The UTC instant of an ISO-8601 text under the strict rule, else None."""
    if text is None:
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        local = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s),
                         int((frac or "").ljust(6, "0") or 0))
    except ValueError:
        return None
    offset = 0
    if zone and zone != "Z":
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if mm > 59 or hh * 60 + mm >= 24 * 60:
            return None
        offset = (hh * 60 + mm) * (-1 if zone[0] == "-" else 1)
    return local - timedelta(minutes=offset)


def usable(symbol, price, volume) -> bool:
    return symbol is not None and volume is not None and price is not None and math.isfinite(price)


def naive_utc(ts: datetime) -> datetime:
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts
