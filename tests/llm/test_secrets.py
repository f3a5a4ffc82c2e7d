"""Secret scans. All keys, tokens and passwords here are made up for the test."""

from __future__ import annotations

import base64
import hashlib
import json
import time
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.llm.secrets import find_secrets, secret_spans


def _der(tag: int, content: bytes) -> bytes:
    size = len(content)
    return bytes([tag, size]) + content if size < 128 else bytes([tag, 0x82]) + size.to_bytes(2, "big") + content


NUMBERS = [b"\0", b"\x7f" * 128, b"\1\0\1", *[b"\x55" * 64] * 6]
RSA = _der(0x30, b"".join(_der(2, n) for n in NUMBERS))  # made up: the shape of a key, no real one
SSH = b"openssh-key-v1\0" + b"\0\0\0\4none" * 2 + b"\0\0\0\0" + b"\0\0\0\1" + b"\0" * 60


def _part(data) -> str:
    return base64.urlsafe_b64encode(json.dumps(data).encode() if isinstance(data, dict) else data).decode().rstrip("=")


TOKEN = ".".join(map(_part, ({"alg": "HS256", "typ": "JWT"}, {"sub": "nobody"}, b"made-up-signature")))


def _base(text: str) -> list[tuple[str, int, int]]:
    """The three patterns as plainly as they can be put."""
    names = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in n) for n in ("password", "passwd", "secret", "token"))
    names += "|[aA][pP][iI]_?[kK][eE][yY]"
    spans = [("assign", *m.span()) for m in re.finditer(f"({names})[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return spans + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]


PIECES = ["token", "Secret", "toſken", "api_key", "APIKEY", "password", "passwd", "=", ":", " ", '"', "'", "abc", "x1", "AKIA", "AKIA" + "Q7" * 8, "0123456789abcdef", "é", "\n", ";"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14))
def test_patterns_match_their_plain_form(pieces):
    text = "".join(pieces)
    got = [s for s in find_secrets(text) if s[0] in ("assign", "access", "hex")]
    assert sorted(got) == sorted(_base(text))


def test_structure_confirms():
    def kinds(text):
        return [k for k, _, _ in find_secrets(text) if k in ("key", "token")]

    encoded = base64.encodebytes(RSA).decode()
    assert kinds("é " + encoded) == ["key"] and kinds(RSA.hex().upper()) == ["key"]
    assert kinds(base64.b64encode(SSH).decode()) == ["key"]
    assert kinds(f"see {TOKEN}, please") == ["token"]
    assert find_secrets(f"é {TOKEN}")[-1] == ("token", 2, 2 + len(TOKEN))
    broken = RSA[:5] + b"\x7f" + RSA[6:]
    assert kinds(base64.b64encode(broken).decode()) == []
    assert kinds(_part({"typ": "JWT"}) + TOKEN[TOKEN.index("."):]) == []
    assert kinds("www.example.com/some.thing.else") == []


def test_every_row(spark, documents):
    text = "é token = abcdefg"
    rows = [(1, text), (2, None), (3, ""), (4, TOKEN), (1, text), (None, "x" * 200_000 + " secret:123456")]
    got = {r.doc_id: r for r in secret_spans(documents(rows, extra=True)).collect()}
    assert (got[1].n_assign, got[1].spans) == (1, "assign:2:17")
    assert got[1].base_sha256 == hashlib.sha256(b"assign:2:17").hexdigest()
    assert got[2].base_sha256 == got[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[4].n_token == 1 and got[None].n_assign == 1
    assert secret_spans(documents([])).collect() == []


def _keys(text: str) -> list[str]:
    return [text[a:b] for k, a, b in find_secrets(text) if k == "key"]


def test_keys_across_breaks():
    """Private keys as files of other kinds hold them; the keys are made up."""
    whole_ssh = SSH[:-60] + b"\0\0\0\x33" + b"\x5a" * 51 + b"\0\0\0\x90" + b"\xff" * 144
    for data in (RSA, whole_ssh, _der(0x30, b"".join(_der(2, n) for n in [*NUMBERS[:-1], b"\x55" * 63]))):
        lines = base64.encodebytes(data).decode().split()
        pem = "-----BEGIN PRIVATE KEY-----\n" + "\n".join(lines) + "\n-----END PRIVATE KEY-----\n"
        forms = [json.dumps({"private_key": pem}), json.dumps({"k": json.dumps(pem.replace("\n", "\r\n"))}), pem.replace("\n", "\n    ")]
        forms += [pem.replace("\n", "\n# "), pem.replace("\n", "\n// "), pem.replace("\n", '\\n" +\n  "'), json.dumps(pem).replace("/", "\\/")]
        for text in forms:
            (found,) = _keys(text)
            found = found.replace("\\/", "/")
            assert found.startswith(lines[0]) and found.endswith(lines[-1])


def test_keys_end_by_their_own_lengths():
    """A short padded last line, and text right after a key without padding; the keys are made up."""
    for size in range(60, 65):
        data = _der(0x30, b"".join(_der(2, n) for n in [*NUMBERS[:-1], b"\x55" * size]))
        text = base64.b64encode(data).decode()
        for width in (64, len(text.rstrip("=")) - 2):
            wrapped = "\n".join(text[i : i + width] for i in range(0, len(text), width))
            assert _keys(wrapped + "\n") == [wrapped]
            bare = wrapped.rstrip("=\n")
            assert _keys(bare + "\nwords that follow\n" + bare + "\n") == [bare, bare]
    cut = base64.b64encode(SSH[:-60] + b"\0\0\0\x33" + b"\x5a" * 30).decode()
    assert _keys(cut + " and more") == [cut]


def test_long_runs_are_read_once():
    text = "ey" + "0123456789abcdef" * 65536 + " ey-" + "Z_" * 500_000
    begin = time.process_time()
    assert [k for k, _, _ in find_secrets(text)] == ["hex"]
    assert time.process_time() - begin < 3
