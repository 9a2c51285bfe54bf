"""No single request, frame or token stops a job, and each gets its defined answer."""

import base64
import datetime as dt
import hashlib
import hmac
import json

from chatlens.functions.frames_json import decode_frame

LARGEST = (1 << 63) - 1


def test_frames_with_broken_text_repeated_keys_and_odd_digits():
    # Made-up frames.
    assert decode_frame('{"type":"text","content":"a\\ud83d"}')[:3] == ("structured", "text", "a\ufffd")
    assert decode_frame('{"type":5,"TYPE":"text"}')[:2] == ("structured", "text")
    assert decode_frame('{"type":"text","type":null}')[0] == "no_type"
    assert decode_frame('{"type":"text","timestamp":"２026-01-01T00:00:00Z"}')[0] == "raw"


def token(claims):
    """A token signed with a secret made up for this test."""
    def part(data):
        return base64.urlsafe_b64encode(data).rstrip(b"=").decode()

    signed = part(b'{"alg":"HS256"}') + "." + part(json.dumps(claims).encode())
    return signed + "." + part(hmac.new(b"made-up", signed.encode(), hashlib.sha256).digest())
