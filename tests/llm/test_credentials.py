"""Credentials are found plainly and behind encodings.  All of them are made up here."""

import base64
import bz2
import gzip
import lzma
import re
import zlib
from urllib.parse import quote

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from larder.llm.credentials import find_credentials, scan_documents

SECRET = "password=hunter2hunter2"
KEY = "AKIA" + "ABCDEFGH12345678"


def plainly(text):
    """The three rules applied one by one as written."""
    rules = [(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              lambda m: len(m[2]) >= 8, re.IGNORECASE | re.ASCII),
             (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16, 0), (r"[0-9a-f]+", lambda m: len(m[0]) >= 32, 0)]
    return sorted((m.start(), kind, m.end()) for kind, (rule, holds, flags) in enumerate(rules)
                  for m in re.finditer(rule, text, flags) if holds(m))


PARTS = st.sampled_from(["password", "PassWD", "ſecret", "api_key", "apikey", "token", '"', "'", " ", "=", ":", "é", "\n",
                         "abcdefg", "h", "AKIA", "ABCDEF123456", "0123456789abcdef", "0123456789abcdef0", "-", "_", "%41", "%"])


@given(st.lists(PARTS, max_size=25).map("".join))
def test_plain_findings_follow_the_rules(text):
    plain, found = find_credentials(text)
    assert plain == plainly(text)
    assert set(plain) <= set(found)


def b64(data):
    return base64.b64encode(data).decode()


ENCODINGS = {
    "url": quote(SECRET, safe="").replace("w", "%77"),
    "url twice": quote(quote(SECRET.replace("=", "%3D"))),
    "unicode": "".join(f"\\u{ord(c):04x}" for c in SECRET),
    "braces": "".join(f"\\u{{{ord(c):x}}}" for c in SECRET),
    "character references": "".join(f"&#{ord(c)};" for c in SECRET),
    "base64": b64(SECRET.encode()),
    "url-safe base64 without padding": base64.urlsafe_b64encode(b"\xff\xfe " + SECRET.encode()).decode().rstrip("="),
    "base64 of UTF-16": b64(SECRET.encode("utf-16-le")),
    "base64 three times": b64(b64(b64(SECRET.encode()).encode()).encode()),
    "wrapped base64": base64.encodebytes(b"x" * 70 + SECRET.encode() + b"y" * 70).decode().strip(),
    "gzip": b64(gzip.compress(SECRET.encode())),
    "zlib": b64(zlib.compress(SECRET.encode())),
    "bzip2": b64(bz2.compress(SECRET.encode())),
    "xz": b64(lzma.compress(SECRET.encode())),
    "zstandard": b64(zstandard.compress(SECRET.encode())),
    "compressed twice in a URL": quote(b64(gzip.compress(bz2.compress(SECRET.encode()))), safe=""),
    "compressed bytes in a URL": "".join(f"%{x:02x}" for x in gzip.compress(SECRET.encode())),
    "long content": b64(gzip.compress(b" " * 9_000_000 + SECRET.encode())),
}


@pytest.mark.parametrize("name", ENCODINGS)
def test_finds_what_encodings_hide(name):
    before, after = "Ærlig talt: ", " and so on."
    text = before + ENCODINGS[name] + after
    plain, found = find_credentials(text)
    assert not plain
    spans = [(a, b) for a, kind, b in found if kind == 0]
    assert spans and all(len(before) <= a < b <= len(text) - len(after) for a, b in spans)


def test_span_covers_the_encoded_letters():
    text = f"see token%3D{KEY} now"
    assert find_credentials(text)[1] == [(4, 0, 32), (12, 1, 32)]
    text = "x " + b64(b"abc " + KEY.encode() + b" def") + " y"
    assert find_credentials(text)[1] == [(7, 1, 34)]


def test_deep_and_large_streams_end():
    inner = SECRET.encode()
    for _ in range(40):
        inner = b64(gzip.compress(inner, mtime=0)).encode()
        if len(inner) > 100_000:
            break
    assert find_credentials(inner.decode())[1]
    assert find_credentials(b64(gzip.compress(bytes(50_000_000))))[1] == []


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, SECRET, "c"), (3, SECRET, "c"), (None, "é" * 300_000 + SECRET, "d"), (5, "\0" * 99, "")]
    found = scan_documents(spark.createDataFrame(rows, "doc_id long, text string, plain string")).collect()
    assert sorted((r.doc_id or 0, len(r.plain), r.found[0].start if r.found else -1) for r in found) == [
        (0, 1, 300_000), (1, 0, -1), (2, 0, -1), (3, 1, 0), (3, 1, 0), (5, 0, -1)]
    assert scan_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
