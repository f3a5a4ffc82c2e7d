"""Secrets in texts: patterns find candidates, their structure confirms them.

Three patterns report on sight: values assigned to a name like ``password``,
access keys, and long hexadecimal strings. Any other long run of base64 or
hexadecimal characters is decoded and must prove to be key material:

* ``key``: a DER structure whose nested lengths all fit, and which has the parts
  of a private key, or an OpenSSH private key whose length-prefixed fields do;
* ``token``: three parts of which the first is a JSON header that names an
  algorithm, the second a JSON object, and the third a signature.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from adlens.llm.texts import by_size, id_and_text

#: Kinds of spans; of two that begin at one place, the earlier kind comes first.
KINDS = ("assign", "access", "hex", "key", "token")

# (?a) keeps other alphabets' letters from counting as the cases of ASCII ones.
_ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Begins where a run of such characters does and never goes back, so a long run is read once.
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{2,}+\.[A-Za-z0-9_-]{8,}+")
# DER and OpenSSH keys begin with these characters in base64.
_BASE64_KEY = re.compile(r"(?:MI[A-P]|M[CDEFGH]|b3BlbnNzaC1rZXkt)(?=(?:[A-Za-z0-9+]|\\?/){24})")
_BASE64_RUN = re.compile(r"[A-Za-z0-9+/]+")
# What may stand within a key: line breaks, escaped ones too, indentation, comment marks, the quotes and
# operators that join string literals, and the backslash of an escaped slash.
_BASE64_BREAK = re.compile(r"""(?:["']\s*\+\s*["']|\\+[nr]|(?<=\s)//+[ \t]+|[\s"'\\,.;#*>|])+""")
_PADDING = re.compile("={0,2}")
# What is left of a key that is cut off: its full lines and a last one.
_CUT_KEY = re.compile(r"[A-Za-z0-9+/]+(?:(?:\\+[nr]|\s)+[A-Za-z0-9+/]{24,})*(?:(?:\\+[nr]|\r?\n)+[ \t]*[A-Za-z0-9+/]+)?={0,2}")
_HEX_KEY = re.compile(r"(?i)(?<![0-9a-f])30(?:8[12]|[2-7][0-9a-f])(?:[0-9a-f]{2}){20,}(?![0-9a-f])")


def der_parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the values that fill ``data`` exactly; None if the lengths don't fit."""
    parts, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size > 127:
            more = size & 127
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size = int.from_bytes(data[at : at + more], "big")
            at += more
        if at + size > len(data):
            return None
        parts.append((tag, data[at : at + size]))
        at += size
    return parts


def is_private_key(data: bytes) -> bool:
    """True for PKCS #1, PKCS #8 and SEC 1 private keys in DER, and for OpenSSH private keys."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation, its options
            if at + 4 > len(data):
                return False
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 < len(data) and 1 <= int.from_bytes(data[at : at + 4], "big") <= 16
    outer = der_parts(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30 or not (inner := der_parts(outer[0][1])):
        return False
    tags = [tag for tag, _ in inner]
    if tags[0] != 0x02 or len(inner[0][1]) != 1:  # each kind begins with a small version number
        return False
    rsa = len(tags) >= 9 and set(tags[:9]) == {0x02}
    wrapped = tags[1:3] == [0x30, 0x04] and bool(der_parts(inner[1][1]))
    curve = tags[1:2] == [0x04] and len(inner[1][1]) in range(16, 67)
    return rsa or wrapped or curve


def is_signed_token(text: str) -> bool:
    """True for a JSON web token: a header with an algorithm, a JSON object, and a signature."""
    try:
        header, body, signature = (base64.urlsafe_b64decode(p + "=" * (-len(p) % 4)) for p in text.split("."))
        header, body = json.loads(header), json.loads(body)
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(body, dict) and len(signature) >= 8


def _fields_end(data: bytes, at: int, n: int) -> int:
    """Where ``n`` length-prefixed fields from ``at`` on end, or as much of them as ``data`` tells about."""
    for _ in range(n):
        if at + 4 > len(data):
            return at + 4
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    return at


def _key_size(data: bytes) -> int:
    """Bytes that the key at the front of ``data`` takes, or as many as ``data`` tells about; 0 if it is none."""
    if data.startswith(b"openssh-key-v1\0"):
        at = _fields_end(data, 15, 3)
        if at + 4 > len(data):
            return at + 4
        keys = int.from_bytes(data[at : at + 4], "big")
        return _fields_end(data, at + 4, keys + 1) if 1 <= keys <= 16 else 0  # public keys, and a part with the private ones
    more = data[1] & 127 if data[1] > 127 else 0
    # Each kind in DER begins with a version number of one byte.
    if data[0] != 0x30 or data[1] == 128 or more > 4 or data[2 + more : 4 + more] != b"\2\1":
        return 0
    return 2 + more + (int.from_bytes(data[2 : 2 + more], "big") if more else data[1])


def _decoded(text: str, start: int, size: int) -> tuple[bytes, int]:
    """``size`` bytes of base64 from ``start`` on, across breaks, and where they end; fewer if the digits end before."""
    runs, left, at, end = [], -(-size * 4 // 3), start, start
    while left and (run := _BASE64_RUN.match(text, at, at + left)):
        runs.append(run[0])
        left -= len(run[0])
        at = end = run.end()
        if left and (gap := _BASE64_BREAK.match(text, at)):
            at = gap.end()
    digits = "".join(runs)
    return base64.b64decode(digits[: len(digits) - (len(digits) % 4 == 1)] + "==")[:size], end


def base64_keys(text: str) -> Iterator[tuple[int, int]]:
    """Where private keys in base64 begin and end. Their own lengths tell the end, whatever follows."""
    at = 0
    while found := _BASE64_KEY.search(text, at):
        start = found.start()
        at = start + 1
        data, end = _decoded(text, start, 18)
        known = 0
        while known < len(data) < (size := _key_size(data)) <= len(text) - start:
            known = len(data)
            data, end = _decoded(text, start, size)
        if len(data) < size:  # only OpenSSH keys prove themselves by their first part
            end = _CUT_KEY.match(text, start).end()
            data = _decoded(text[:end], start, end - start)[0]
        if size and is_private_key(data[:size]):
            at = _PADDING.match(text, end).end()
            yield start, at


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all secrets, in code points, by start and then kind."""
    spans = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    spans += [("key", *span) for span in base64_keys(text)]
    spans += [("key", *m.span()) for m in _HEX_KEY.finditer(text) if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0]))]
    if "ey" in text:  # how '{"' begins in base64
        spans += [("token", *m.span()) for m in _SIGNED.finditer(text) if is_signed_token(m[0])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs(doc_id, text)``; null texts count as empty.

    Columns: ``doc_id``, the number of spans of each pattern (``n_assign``,
    ``n_access``, ``n_hex``), ``base_sha256`` (digest of these patterns' spans),
    ``spans`` (all of them, as kind:start:end joined by commas), and the number
    of confirmed ones (``n_key``, ``n_token``).
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 4 << 20):
            counts: dict[str, list[int]] = {k: [] for k in KINDS}
            digests, listed = [], []
            for text in batch.column("text"):
                spans = find_secrets(text.as_py())
                for kind in KINDS:
                    counts[kind].append(sum(s[0] == kind for s in spans))
                digests.append(hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans if k in KINDS[:3]).encode()).hexdigest())
                listed.append(",".join(f"{k}:{a}:{b}" for k, a, b in spans))
            number = [pa.array(counts[k], pa.int64()) for k in KINDS]
            yield pa.record_batch(
                [batch.column("doc_id"), *number[:3], pa.array(digests), pa.array(listed), *number[3:]],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_key", "n_token"],
            )

    return id_and_text(docs).mapInArrow(
        scan,
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, n_key bigint, n_token bigint",
    )
