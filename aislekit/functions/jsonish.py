"""Per-value JSON helpers used inside Arrow-batched pandas UDFs.

They only touch one payload at a time; Spark partitions the rows.
"""

from __future__ import annotations

import json
import math
import re


def strip_nulls(value):
    """Remove null object members and null array items at any depth, in place.

    Returns ``(value, null_members, null_items)``; objects and arrays that
    become empty are kept.
    """
    members = items = 0
    waiting = [value]
    while waiting:
        held = waiting.pop()
        if isinstance(held, dict):
            for name in [k for k, x in held.items() if x is None]:
                del held[name]
                members += 1
            waiting.extend(held.values())
        elif isinstance(held, list):
            items += held.count(None)
            held[:] = [x for x in held if x is not None]
            waiting.extend(held)
    return value, members, items


def parse_json(text):
    """Parse JSON text; ``(ok, value)`` with ``ok`` False for NULL or malformed text.

    Text nested deeper than Python's parser goes, some ten thousand levels, counts as malformed.
    """
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_reject, parse_int=_whole)
    except (ValueError, RecursionError):
        return False, None


def _reject(name):
    raise ValueError(f"{name} is no JSON")


def _whole(digits):
    return int(digits) if len(digits) < 4000 else float(digits)


_ENDLESS = "\ufdd0endless"  # holds the place of numbers beyond any double


def _spelled(value):
    if isinstance(value, dict):
        return {k: _spelled(x) for k, x in value.items()}
    if isinstance(value, list):
        return [_spelled(x) for x in value]
    return _ENDLESS + ("-" if value < 0 else "") if isinstance(value, float) and math.isinf(value) else value


def compact(value) -> str:
    """JSON text without spaces; halves of broken surrogate pairs stay escaped, as UTF-8 can't hold them.

    A number beyond any double is written as 1e999.
    """
    text = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    if "Infinity" in text:
        text = re.sub(f'"{_ENDLESS}(-?)"', r"\g<1>1e999", json.dumps(_spelled(value), separators=(",", ":"), ensure_ascii=False))
    return re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m[0]):04x}", text)


def flatten_arrays(value):
    """Items of nested arrays in order, without entering objects, as ``(path, item)``.

    ``path`` lists the array positions that lead to the item.  A value that is
    no array is a single item with an empty path.
    """
    found, waiting = [], [([], value)]
    while waiting:
        path, held = waiting.pop()
        if isinstance(held, list):
            waiting.extend(([*path, i], held[i]) for i in reversed(range(len(held))))
        else:
            found.append((path, held))
    return found


def as_double(v):
    """A JSON number as a double, beyond the largest one as infinity; None for anything else."""
    if not is_number(v):
        return None
    try:
        return float(v)
    except OverflowError:
        return math.inf if v > 0 else -math.inf


def is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def substitution_pairs(value):
    """Distinct (sku, sub) pairs from every object anywhere in ``value`` with a string ``sku`` and a list ``subs``."""
    pairs = set()
    stack = [value]
    while stack:
        v = stack.pop()
        if isinstance(v, dict):
            sku, subs = v.get("sku"), v.get("subs")
            if isinstance(sku, str) and isinstance(subs, list):
                pairs.update((sku, s) for s in subs if isinstance(s, str))
            stack.extend(v.values())
        elif isinstance(v, list):
            stack.extend(v)
    return sorted(pairs)
