"""Decoding of inbound socket frames with the server's strict JSON rules.

The socket server decodes a frame twice: first as a generic JSON object to
spot a ``set_recipient`` command (exact key ``action``), then into the
eight-field wire message.  That second decode is strict in ways Spark's
JSON readers are not: trailing text fails, an id must be a JSON integer that
fits 64 bits (``5.0`` and ``"5"`` fail), keys match fields ignoring letter
case with the last occurrence winning, a JSON null leaves a field unset, and
``timestamp`` must be an RFC 3339 string.  ``from_json`` and
``parse_json`` accept trailing text and coerce numbers, so this one step
runs as an Arrow-batched pandas UDF; everything around it stays in Spark.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

MAX_FRAME_BYTES = 512
SET_RECIPIENT = "set_recipient"

# Wire message fields and the JSON type each must have.
INT_FIELDS = ("id", "sender_id", "recipient_id", "group_id")
STRING_FIELDS = ("type", "content", "media_url")
TIME_FIELD = "timestamp"
COMMAND_INT_FIELDS = ("user_id", "group_id")

_LONG_MIN, _LONG_MAX = -(1 << 63), (1 << 63) - 1
_RFC3339 = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?"
    r"(Z|[+-]([0-9]{2}):([0-9]{2}))\Z"
)
# Half of a surrogate pair, which JSON may spell out and no text can hold.
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")

DECODED = StructType([
    StructField("class", StringType()),
    StructField("type", StringType()),
    StructField("content", StringType()),
    StructField("media_url", StringType()),
    StructField("recipient_id", LongType()),
    StructField("group_id", LongType()),
    StructField("cmd_user_id", LongType()),
    StructField("cmd_group_id", LongType()),
])


class _Reject(ValueError):
    pass


class _Object(list):
    """A decoded JSON object, kept as its ordered (key, value) pairs."""


def _no_constants(name):
    raise _Reject(name)


def _finite_float(text):
    value = float(text)
    if math.isinf(value):
        raise _Reject(text)
    return value


def _loads(text: str):
    return json.loads(text, object_pairs_hook=_Object, parse_constant=_no_constants,
                      parse_float=_finite_float)


def _is_int64(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and _LONG_MIN <= v <= _LONG_MAX


def _valid_time(v: str) -> bool:
    m = _RFC3339.match(v)
    if not m:
        return False
    year, month, day, hour, minute, second = (int(m.group(i)) for i in range(1, 7))
    try:
        dt.datetime(year, month, day, hour, minute, second)
    except ValueError:
        return False
    if m.group(9) is not None and (int(m.group(9)) > 23 or int(m.group(10)) > 59):
        return False
    return True


def _last_by_key(pairs: list) -> dict:
    """Generic-object view: exact keys, the last occurrence wins."""
    return {k: v for k, v in pairs}


def _decode_fields(pairs: list, ints: tuple, strings: tuple, time_field: str | None,
                   strict: bool) -> dict | None:
    """Struct-style decode: keys fold case, nulls leave a field unset.

    Of repeated keys only the last counts.  Returns None on a type error when
    ``strict``; otherwise a wrongly typed value leaves its field unset.
    """
    fields = {f: 0 for f in ints}
    fields.update({f: "" for f in strings})
    for name, value in {key.lower(): value for key, value in pairs}.items():
        if value is None:
            continue
        if name in ints:
            if _is_int64(value):
                fields[name] = value
            elif strict:
                return None
        elif name in strings:
            if isinstance(value, str):
                fields[name] = _LONE_SURROGATE.sub("\ufffd", value)
            elif strict:
                return None
        elif time_field is not None and name == time_field:
            if not (isinstance(value, str) and _valid_time(value)):
                if strict:
                    return None
    return fields


def decode_frame(payload: str | None) -> tuple:
    """(class, type, content, media_url, recipient_id, group_id, cmd_user_id, cmd_group_id)."""
    none = (None,) * 7
    if payload is None:
        return ("raw",) + none
    if len(payload.encode("utf-8")) > MAX_FRAME_BYTES:
        return ("oversize",) + none
    try:
        doc = _loads(payload)
    except (ValueError, _Reject, RecursionError):
        return ("raw",) + none
    if doc is None:
        return ("no_type",) + none
    if not isinstance(doc, _Object):
        return ("raw",) + none
    generic = _last_by_key(doc)
    if generic.get("action") == SET_RECIPIENT:
        cmd = _decode_fields(doc, COMMAND_INT_FIELDS, ("action",), None, strict=False)
        return ("command", None, None, None, None, None, cmd["user_id"], cmd["group_id"])
    msg = _decode_fields(doc, INT_FIELDS, STRING_FIELDS, TIME_FIELD, strict=True)
    if msg is None:
        return ("raw",) + none
    if msg["type"] == "":
        return ("no_type",) + none
    return ("structured", msg["type"], msg["content"], msg["media_url"], msg["recipient_id"],
            msg["group_id"], None, None)


@F.pandas_udf(DECODED)
def _decode_batch(payloads: pd.Series) -> pd.DataFrame:
    rows = [decode_frame(p) for p in payloads]
    out = pd.DataFrame(rows, columns=DECODED.fieldNames())
    for name in ("recipient_id", "group_id", "cmd_user_id", "cmd_group_id"):
        out[name] = out[name].astype("Int64")
    return out


def decode_frames(payload: Column) -> Column:
    """Struct column with the frame's class and decoded fields (see :data:`DECODED`)."""
    return _decode_batch(payload)
