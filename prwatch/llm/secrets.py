"""Secrets in texts, with candidates confirmed by their structure.

Assignments to password-like names, cloud access keys and long hex runs are
found by pattern. Base64 and hex candidates are then decoded, and reported as
keys only if the bytes parse as a private or secret one: DER values whose nested
lengths add up, in the order that private keys have, or OpenSSH's own format.
Public keys are no secrets. What stands between BEGIN and END marks is one
candidate, however its lines are indented, quoted or escaped. Elsewhere, lines
of Base64 may hold a key among others. A signed token counts when its header
decodes to JSON that names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{40,}(?:\r?\n[A-Za-z0-9+/_-]{4,})*={0,2}")
MARKED = re.compile(r"-----BEGIN [A-Z0-9 ]+-----([^-]+)-----END ")
#: What separates the lines of a marked key: white space, escaped line breaks, quotes, also with a plus between them.
BREAKS = re.compile(r"""(?:\\+[nrt]|["']\s*\+\s*(?=["'])|[^A-Za-z0-9+/=])+""")
#: How the Base64 of a DER sequence and of an OpenSSH private key begins.
KEY_START = re.compile(r"M[A-P]|b3BlbnNzaC1rZXktdjEA")
SSH_MAGIC = b"openssh-key-v1\0"
#: Keys and certificates have fewer values; the walk through longer ones ends here.
MAX_VALUES = 400
MIN_KEY_BYTES = 30
HEX_BYTES = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){24,}(?![0-9A-Fa-f])")

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "signed_token", "encoded_key")
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in code points, by start, then in the order of ``KINDS``; a null has none."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("signed_token", *m.span()) for m in SIGNED.finditer(text) if is_token_header(m[0].partition(".")[0])]
    found += [("encoded_key", *span) for span in _base64_keys(text)]
    found += [("encoded_key", *m.span()) for m in HEX_BYTES.finditer(text) if is_key(bytes.fromhex(m[0]))]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _base64_keys(text: str) -> list[tuple[int, int]]:
    found = []

    def take(block: re.Match) -> str:
        body = block[1]
        if not is_key(_from_base64(BREAKS.sub("", body))):
            return block[0]
        breaks = [m.span() for m in BREAKS.finditer(body)]
        first = breaks[0][1] if breaks and breaks[0][0] == 0 else 0
        last = breaks[-1][0] if breaks and breaks[-1][1] == len(body) else len(body)
        found.append((block.start(1) + first, block.start(1) + last))
        return " " * len(block[0])

    for run in BASE64.finditer(MARKED.sub(take, text)):
        if is_key(_from_base64(run[0])):
            found.append(run.span())
        else:
            found += [(run.start() + a, run.start() + b) for a, b in _keys_by_line(run[0])]
    return found


def _keys_by_line(run: str) -> Iterator[tuple[int, int]]:
    """Where keys stand that begin with a line of ``run`` and may end before it does.

    The run is decoded once for each of the four places in a group of Base64
    characters where a line can begin, whatever the number of lines.
    """
    lines = [m.span() for m in re.finditer(r"[^\r\n=]+", run)]
    body = "".join(run[a:b] for a, b in lines)
    firsts = list(accumulate((b - a for a, b in lines), initial=0))
    decoded: dict[int, bytes] = {}
    done = 0
    for (start, _), at in zip(lines, firsts):
        if at < done or not KEY_START.match(body, at):
            continue
        phase = at % 4
        if phase not in decoded:
            rest = body[phase:]
            decoded[phase] = _from_base64(rest[:len(rest) - (len(rest) % 4 == 1)])
        data, first = decoded[phase], (at - phase) // 4 * 3
        last = _sequence_end(data, first) if body[at] == "M" else _ssh_end(data, first)
        if not last:
            continue
        done = at - (-(last - first) * 4 // 3)
        if last - first >= MIN_KEY_BYTES and is_key(data[first:last]):
            line = bisect_left(firsts, done) - 1
            end = lines[line][0] + done - firsts[line]
            yield start, end + len(re.match("={0,2}", run[end:end + 2])[0])


def _sequence_end(data: bytes, at: int) -> int:
    """Where the DER sequence that begins at ``at`` ends, of any content; 0 if its lengths do not add up."""
    head = _header(data, at, len(data))
    return head[2] if head and head[0] == 0x30 and _values(data, at, head[2]) else 0


def _ssh_end(data: bytes, at: int) -> int:
    """Where the OpenSSH private key that begins at ``at`` ends: three strings, a number and two strings after its mark."""
    if not data.startswith(SSH_MAGIC, at):
        return 0
    at += len(SSH_MAGIC)
    for skip in (0, 0, 0, 4, 0):
        at += skip
        at += 4 + int.from_bytes(data[at:at + 4])
    return at if at <= len(data) else 0


def _from_base64(candidate: str) -> bytes:
    body = re.sub(r"[\r\n=]", "", candidate).translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4))
    except binascii.Error:
        return b""


def is_token_header(part: str) -> bool:
    try:
        header = json.loads(_from_base64(part))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def is_key(data: bytes) -> bool:
    """Whether the bytes are a private key, encrypted ones included."""
    if data.startswith(SSH_MAGIC):
        return _ssh_end(data, 0) == len(data)
    values = _values(data, 0, len(data)) if data[:1] == b"\x30" else []
    parts = tuple(tag for depth, tag in values if depth == 1)
    return {tag for _, tag in values} <= _KEY_TAGS and (parts[:1] == (0x02,) and len(parts) > 2 or parts == (0x30, 0x04)
                                                        or parts[:2] == (0x02, 0x04))


def _header(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the DER value at ``at``; None unless it ends by ``end``."""
    if at + 2 > end:
        return None
    length, start = data[at + 1], at + 2
    if length & 0x80:
        width = length & 0x7F
        if not 1 <= width <= 4:
            return None
        length = int.from_bytes(data[start:start + width])
        start += width
    return (data[at], start, start + length) if start + length <= end else None


def _values(data: bytes, at: int, end: int) -> list[tuple[int, int]]:
    """Depth and tag of the values that fill ``data[at:end]`` exactly, nested ones included; empty if they do not."""
    found: list[tuple[int, int]] = []
    ends = [end]
    while ends:
        if at == ends[-1]:
            ends.pop()
            continue
        value = _header(data, at, ends[-1])
        if not value or len(ends) > 13 or len(found) == MAX_VALUES:
            return []
        tag, start, stop = value
        found.append((len(ends) - 1, tag))
        at = start if tag & 0x20 else stop
        if tag & 0x20:
            ends.append(stop)
    return found


#: What keys consist of: integer, bit string, octet string, null, object identifier, sequence, set, and the tagged parts 0 and 1.
_KEY_TAGS = frozenset({0x02, 0x03, 0x04, 0x05, 0x06, 0x30, 0x31, 0xA0, 0xA1})


def secret_spans(text: str | Column) -> Column:
    """Column of the secrets' spans, ``array<struct<kind, start, end>>``; empty for a null text."""
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in texts.to_pylist()], SPANS)

    return F.arrow_udf(scan, "array<struct<kind: string, start: long, end: long>>")(text)


def redacted(text: str | Column, mark: str = "[secret]") -> Column:
    """Column of the text with every stretch of overlapping secrets replaced by ``mark``; a null text stays null."""
    def cover(value: str | None) -> str | None:
        if value is None:
            return None
        parts, at, covered = [], 0, 0
        for _, start, end in find_secrets(value):
            if start >= covered:
                parts += [value[at:start], mark]
            at = covered = max(covered, end)
        return "".join([*parts, value[at:]])

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([cover(t) for t in texts.to_pylist()], pa.string())

    return F.arrow_udf(scan, "string")(text)
