"""Strict parsing of language-model replies.

Spark's ``from_json`` accepts trailing text after a valid value, but a reply
such as ``'["a"] and ["b"]'`` must be rejected as a whole.  These helpers run
Python's strict JSON decoder over Arrow batches and hand Spark back a
canonical JSON text, which ``from_json`` then types safely on the JVM side.
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_INT_TEXT = re.compile(r"[+-]?[0-9]+")
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1

PICKS_TYPE = "array<struct<pick_pos:int,item_id:bigint,reason:string>>"


def _slice_json(text: str | None, open_ch: str, close_ch: str):
    """Decode the text from the first ``open_ch`` to the last ``close_ch``; None if invalid."""
    if text is None:
        return None
    start, end = text.find(open_ch), text.rfind(close_ch)
    if start < 0 or end < start:
        return None
    try:
        return json.loads(text[start : end + 1])
    except (ValueError, RecursionError):
        return None


def _compact(value) -> str:
    """The JSON text of a decoded value; half a surrogate pair stays an escape, which every reader accepts."""
    return json.dumps(value, separators=(",", ":"), ensure_ascii=not _encodable(value))


def _encodable(value) -> bool:
    try:
        json.dumps(value, ensure_ascii=False).encode()
    except UnicodeEncodeError:
        return False
    return True


def phrases_from_reply(text: str | None) -> list[str] | None:
    """Search phrases of an expansion reply, or None when it holds no non-empty array."""
    value = _slice_json(text, "[", "]")
    if not isinstance(value, list) or not value:
        return None
    try:
        return [v if isinstance(v, str) else _compact(v) for v in value]
    except RecursionError:  # nested too deeply to write again
        return None


def item_id_of(value) -> int | None:
    """An integer id from a JSON value: ints as is, finite floats truncated, integer strings parsed."""
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        out = value
    elif isinstance(value, float):
        if not math.isfinite(value):
            return None
        out = math.trunc(value)
    elif isinstance(value, str):
        s = value.strip()
        digits = s.lstrip("+-0") or "0"
        if not _INT_TEXT.fullmatch(s) or len(digits) > 19:  # longer ones are out of range
            return None
        out = -int(digits) if s.startswith("-") else int(digits)
    else:
        return None
    return out if _LONG_MIN <= out <= _LONG_MAX else None


def picks_from_reply(text: str | None) -> list[dict]:
    """Recommended items of a pick reply as dicts with pick_pos, item_id and reason."""
    value = _slice_json(text, "{", "}")
    if not isinstance(value, dict):
        return []
    recs = value.get("recommendations")
    if not isinstance(recs, list) or not recs:
        return []
    out = []
    for pos, rec in enumerate(recs):
        if not isinstance(rec, dict):
            continue
        item = item_id_of(rec.get("movie_id"))
        if item is None:
            continue
        reason = rec.get("reason")
        if reason is None:
            reason = ""
        elif not isinstance(reason, str):
            try:
                reason = _compact(reason)
            except RecursionError:
                return []
        out.append({"pick_pos": pos, "item_id": item, "reason": reason})
    return out


@pandas_udf(StringType())
def _phrases_json(texts: pd.Series) -> pd.Series:
    def one(t):
        p = phrases_from_reply(t)
        return None if p is None else json.dumps(p)

    return texts.map(one)


@pandas_udf(StringType())
def _picks_json(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: json.dumps(picks_from_reply(t)))


def reply_phrases(reply: Column) -> Column:
    """array<string> of phrases, or null when the reply gives none."""
    return F.from_json(_phrases_json(reply), "array<string>")


def reply_picks(reply: Column) -> Column:
    """array<struct<pick_pos, item_id, reason>>; empty when the reply gives none."""
    return F.from_json(_picks_json(reply), PICKS_TYPE)
