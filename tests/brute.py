"""Plain-Python versions of the jobs, written straight from the rules, for comparison."""

from __future__ import annotations

import json
import math
import re

KNOWN = ["plate", "engineWarning", "airbagWarning", "hoodOpen", "speed", "engineTemperature", "fuelLevel"]
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


class Unreadable(Exception):
    pass


def _reject_constant(name):
    raise Unreadable(name)


def _number(v):
    if isinstance(v, bool):
        raise Unreadable("bool as number")
    if isinstance(v, int):
        n = v
    elif isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            raise Unreadable("nan")
        n = math.trunc(v)
    elif isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
    else:
        raise Unreadable("number")
    if not INT_MIN <= n <= INT_MAX:
        raise Unreadable("range")
    return n


def _flag(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v != 0
    if v == "true":
        return True
    if v == "false":
        return False
    raise Unreadable("flag")


def parse_line(line):
    """(plate, engine_warning, airbag_warning, hood_open, speed, engine_temperature, fuel_level, ok)."""
    try:
        if line is None:
            raise Unreadable("null")
        text = line.lstrip(" \t\r\n")
        obj, _ = json.JSONDecoder(parse_constant=_reject_constant).raw_decode(text)
        if not isinstance(obj, dict):
            raise Unreadable("not object")
        if any(k not in KNOWN for k in obj):
            raise Unreadable("key")
        plate = obj.get("plate")
        if not isinstance(plate, str):
            raise Unreadable("plate")
        flags = [_flag(obj[k]) if k in obj else False for k in ("engineWarning", "airbagWarning", "hoodOpen")]
        nums = [_number(obj[k]) if k in obj else 0 for k in ("speed", "engineTemperature", "fuelLevel")]
        return (plate, *flags, *nums, True)
    except (Unreadable, ValueError):
        return ("unknown", False, False, False, 0, 0, 0, False)


RULES = [
    ("HOOD_OPENED", lambda r: r["hood_open"], 60000, 0),
    ("AIRBAG_WARNING", lambda r: r["airbag_warning"], 60000, 0),
    ("SPEED_EXCEEDED", lambda r: r["speed"] > 130, 60000, 0),
    ("ENGINE_TEMPERATURE_HIGH", lambda r: r["engine_temperature"] > 80, 180000, 0),
    ("FUEL_LEVEL_LOW", lambda r: 0 < r["fuel_level"] < 5, 300000, 0),
    ("ENGINE_WARNING", lambda r: r["engine_warning"], 60000, 3),
]


def alarms(rows, rules=RULES):
    """Sequential fold, one row at a time. rows: dicts with plate, t_us, msg_id and parsed fields."""
    out = []
    last = {}
    streak = {}
    for r in sorted(rows, key=lambda r: (r["plate"], r["t_us"], r["msg_id"])):
        t = r["t_us"] // 1000
        for alarm_type, cond, cooldown, nth in rules:
            key = (r["plate"], alarm_type)
            if nth:
                if cond(r):
                    streak[key] = streak.get(key, 0) + 1
                    if streak[key] < nth:
                        continue
                    streak[key] = 0
                else:
                    streak[key] = 0
                    continue
            elif not cond(r):
                continue
            if key not in last or t - last[key] >= cooldown:
                last[key] = t
                out.append((r["plate"], alarm_type, t))
    return out
