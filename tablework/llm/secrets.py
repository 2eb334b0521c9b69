"""Secrets in text: assignments, access keys and hex strings by pattern; keys and signed tokens by structure.

Base64 and hex runs, also over several lines, are reported as keys only if they decode to a private-key encoding,
encrypted or not, whose nested lengths add up; dotted tokens only if their first part decodes to a header that names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")
SPANS = T.ArrayType(T.StructType().add("start", T.LongType()).add("kind", T.StringType()).add("end", T.LongType()))

_HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Line breaks and slashes of the body may be escaped, as in JSON and settings files.
_PEM = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----((?:[A-Za-z0-9+/=\s]++|\\++[nr/])++)-----END [A-Z0-9 ]*PRIVATE KEY-----", re.ASCII)
_ESCAPES = re.compile(r"\\+(?:[nr]|(?=/))")
#: A body that a passphrase has encrypted as a whole says so in lines of its own.
_LOCKED_PEM = re.compile(
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----(?:\s|\\+[nr])*Proc-Type: 4,ENCRYPTED(?:\s|\\+[nr])*DEK-Info: [A-Z0-9-]+,[0-9A-Fa-f]+"
    r"((?:[A-Za-z0-9+/=\s]++|\\++[nr/])++)-----END [A-Z0-9 ]*PRIVATE KEY-----", re.ASCII)
_KEY_START = re.compile(r"(?<![A-Za-z0-9+/])(?:M[A-P]|b3BlbnNzaC1rZXktdjE)[A-Za-z0-9+/]{14}")
#: Base64 text over several lines, whose breaks and slashes may be escaped.
_LINES = re.compile(r"(?:[A-Za-z0-9+/]++|(?:\r?\n|\\++r\\++n|\\++n)[ \t]*+(?=[A-Za-z0-9+/\\])|\\++(?=/))++")
_CHARACTERS = re.compile(r"(?:\\+[nr])+|([A-Za-z0-9+/]+)")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{60,}(?![0-9A-Fa-f])")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(e[A-Za-z0-9_-]{9,})\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the encoded elements that fill ``data`` exactly, or None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 128:
            width = size - 128
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + size > len(data):
            return None
        found.append((tag, data[at:at + size]))
        at += size
    return found


#: Object identifiers, up to their last numbers, of encryption with a password (PKCS #5 and #12).
_PASSWORD_ENCRYPTION = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
_SSH = b"openssh-key-v1\0"


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is a private key: a sequence with a small version number first, an encrypted one, or an OpenSSH key."""
    if data.startswith(_SSH):
        size = int.from_bytes(data[15:19], "big")
        return len(data) > 19 + size and 0 < size < 64
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _elements(outer[0][1])
    if not inner:
        return False
    if [tag for tag, _ in inner] == [0x30, 4]:
        method = _elements(inner[0][1])
        return bool(method) and method[0][0] == 6 and method[0][1].startswith(_PASSWORD_ENCRYPTION)
    if len(inner) < 3 or inner[0][0] != 2 or inner[0][1] not in (b"\0", b"\1"):
        return False
    return all(_elements(body) is not None for tag, body in inner if tag & 0x20)


def _key_size(data: bytes) -> int:
    """Bytes of the key that ``data`` starts with, by its own lengths; 0 if it can't be one."""
    if data.startswith(_SSH):
        at = len(_SSH)
        for n in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        keys, at = int.from_bytes(data[at:at + 4], "big"), at + 4
        for _ in range(keys + 1 if keys < 16 else 0):  # public keys, then the private part
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at
    width = max(data[1] - 128, 0)
    body = data[2 + width:]
    if data[0] != 0x30 or width > 4 or not body.startswith((b"\x02\x01\x00", b"\x02\x01\x01", b"\x30")):
        return 0
    return 2 + width + (int.from_bytes(data[2:2 + width], "big") if width else data[1])


def _bare_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of base64 keys that stand without the lines around them."""
    done = 0
    for start in _KEY_START.finditer(text):
        if start.start() < done or not _key_size(_base64(start[0][:20])):
            continue
        runs = [m for m in _CHARACTERS.finditer(_LINES.match(text, start.start())[0]) if m[1]]
        joined = "".join(m[1] for m in runs)
        data = _base64(joined[:len(joined) - (len(joined) % 4 == 1)])
        size = _key_size(data)
        if not 0 < size <= len(data) or not is_private_key(data[:size]):
            continue
        left = -(-size * 4 // 3)
        for m in runs:
            if left <= len(m[1]):
                end = start.start() + m.start(1) + left
                break
            left -= len(m[1])
        padding = (-size) % 3
        if text[end:end + padding] == "=" * padding and padding:
            end += padding
        if not text[end:end + 1].isalnum():
            done = end
            yield start.start(), end


def _base64(text: str) -> bytes:
    text = "".join(text.split()).rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def is_signed_token(header: str) -> bool:
    """Whether a token's first part is a JSON object that names its algorithm."""
    try:
        found = json.loads(_base64(header.replace("-", "+").replace("_", "/")))
    except (ValueError, RecursionError):
        return False
    return isinstance(found, dict) and isinstance(found.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of every secret in a text, in order; a NULL text has none."""
    if not text:
        return []
    spans = []
    low = text.lower()
    if any(hint in low for hint in _HINTS):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "PRIVATE KEY-----" in text:
        spans += [(m.start(), 3, m.end()) for m in _PEM.finditer(text) if is_private_key(_base64(_ESCAPES.sub("", m[1])))]
        spans += [(m.start(), 3, m.end()) for m in _LOCKED_PEM.finditer(text) if len(_base64(_ESCAPES.sub("", m[1]))) % 8 == 0]
    inside = [s for s in spans if s[1] == 3]
    keys = [(start, 3, end) for start, end in _bare_keys(text)]
    keys += [(m.start(), 3, m.end()) for m in _HEX_KEY.finditer(text)
             if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0]))]
    spans += [k for k in keys if not any(s[0] <= k[0] and k[2] <= s[2] for s in inside)]
    if ".e" in text or "ey" in text:
        spans += [(m.start(), 4, m.end()) for m in _SIGNED.finditer(text) if is_signed_token(m[1])]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(spans)]


def mask_secrets(text: str | None) -> str | None:
    """The text with each secret, or run of overlapping ones, replaced by the kind of its first in brackets."""
    out, done = [], 0
    for start, kind, end in find_secrets(text):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


@F.pandas_udf(SPANS)
def _spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([[{"start": s, "kind": k, "end": e} for s, k, e in find_secrets(t)] for t in batch], dtype=object)


@F.pandas_udf(T.StringType())
def _masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield batch.map(mask_secrets)


def secret_spans(text: Column) -> Column:
    """Spans of the secrets in a text column, in code points with exclusive ends; none in NULL or empty texts."""
    return _spans(text)


def without_secrets(text: Column) -> Column:
    """A text column with its secrets masked; NULL stays NULL."""
    return _masked(text)
