"""Secrets in texts: assigned passwords, access keys, long hex numbers, and encoded keys confirmed by their structure.

Base64 and hex runs are common in harmless text.  They are only reported when
they decode to something that holds a secret: a private key whose nested
lengths fit to the last byte, or a signed token whose header and payload are
JSON objects.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.llm.text_arrays import Run, spans, text_runs

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "token", "key")

#: Searched in texts with A-Z in lower case; the value is the group.
ASSIGNED = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX, LEAST_CODED = 12, 18, 16, 32

BLOCK = re.compile(rb"-----BEGIN ([A-Z0-9 ]+)-----([A-Za-z0-9+/=\s]+)-----END \1-----")
CODED = re.compile(rb"[A-Za-z0-9+/_-]{32,}={0,2}")
PART = rb"[A-Za-z0-9_-]+"
#: A header in base64 starts with the code of an opening brace.
TOKEN = re.compile(rb"(?<![A-Za-z0-9_-])e[wy]" + PART + rb"\." + PART + rb"\." + PART)

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
OPENSSH = b"openssh-key-v1\0"


def _outside(allowed: bytes) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(allowed)] = False
    return table


_DIGITS, _UPPER = b"0123456789", bytes(range(65, 91))
NOT_HEX = _outside(_DIGITS + b"abcdef")
NOT_ACCESS = _outside(_DIGITS + _UPPER)
NOT_CODED = _outside(_DIGITS + _UPPER + _UPPER.lower() + b"+/_-=.")


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER elements that fill ``data`` exactly, or None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 4 or at + wide > len(data):
                return None
            size, at = int.from_bytes(data[at:at + wide], "big"), at + wide
        if at + size > len(data):
            return None
        found.append((tag, data[at:at + size]))
        at += size
    return found


def _names_algorithm(content: bytes) -> bool:
    inner = _elements(content)
    return bool(inner) and inner[0][0] == OBJECT_ID and len(inner[0][1]) > 0


def _der_private_key(data: bytes) -> bool:
    outer = _elements(data) if data[:1] == b"\x30" else None
    inner = _elements(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or any(not content for tag, content in inner if tag == INTEGER):
        return False
    tags = [tag for tag, _ in inner]
    return (
        len(tags) >= 6 and set(tags[:9]) == {INTEGER}  # version and the numbers of an RSA or DSA key
        or tags[:3] == [INTEGER, SEQUENCE, OCTETS] and _names_algorithm(inner[1][1])  # any kind of key, with its algorithm
        or tags[:2] == [INTEGER, OCTETS] and inner[0][1] == b"\x01"  # elliptic curve
        or tags == [SEQUENCE, OCTETS] and _names_algorithm(inner[0][1])  # encrypted
    )


def _openssh_private_key(data: bytes) -> bool:
    """Cipher, key derivation and its options, then the public keys and the private part, each behind its length."""
    at, fields = len(OPENSSH), 0
    keys = 1
    while fields < 4 + keys:
        if at + 4 > len(data):
            return False
        size, at = int.from_bytes(data[at:at + 4], "big"), at + 4
        if fields == 3:
            keys, fields = size, 4
            if not 0 < keys <= len(data):
                return False
            continue
        at += size
        fields += 1
    return at + 4 <= len(data) and at + 4 + int.from_bytes(data[at:at + 4], "big") == len(data)


def is_private_key(data: bytes) -> bool:
    """Whether bytes are one private key in DER or OpenSSH form."""
    return _openssh_private_key(data) if data.startswith(OPENSSH) else _der_private_key(data)


def _decoded(text: bytes) -> bytes:
    """Bytes of plain or URL-safe base64 with or without padding; empty if it is neither."""
    text = text.rstrip(b"=").translate(bytes.maketrans(b"-_", b"+/"))
    try:
        return base64.b64decode(text + b"=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def _is_object(text: bytes, key: str | None = None) -> bool:
    try:
        value = json.loads(_decoded(text))
    except (ValueError, RecursionError):
        return False
    return isinstance(value, dict) and (key is None or isinstance(value.get(key), str))


def is_signed_token(text: bytes) -> bool:
    """Whether a text is a header that names its algorithm, a payload and a signature, in base64 with dots between."""
    header, payload, signature = text.split(b".")
    return _is_object(header, "alg") and _is_object(payload) and len(_decoded(signature)) >= 16


def _plain(run: Run, data: bytes) -> Iterator[tuple[int, int, int]]:
    """Kind, start and end of assignments, access keys and hex numbers."""
    if any(name in (lower := data.lower()) for name in NAMES):
        for start, end in zip(run.bounds[:-1].tolist(), run.bounds[1:].tolist()):
            for match in ASSIGNED.finditer(lower, start, end):
                if match.end(1) - match.start(1) >= LEAST_VALUE:
                    yield 0, match.start(), match.end()
    upper = spans(run, NOT_ACCESS[run.bytes])
    for k in np.flatnonzero(upper.ends - upper.starts >= LEAST_ACCESS):
        start, end = data.find(b"AKIA", upper.starts[k], upper.ends[k]), int(upper.ends[k])
        if start >= 0 and end - start >= LEAST_ACCESS:
            yield 1, start, end
    found = spans(run, NOT_HEX[run.bytes])
    for k in np.flatnonzero(found.ends - found.starts >= LEAST_HEX):
        yield 2, int(found.starts[k]), int(found.ends[k])


def _confirmed(run: Run, data: bytes, numbers: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """Signed tokens and private keys."""
    blocks = []
    if b"-----BEGIN " in data:
        for start, end in zip(run.bounds[:-1].tolist(), run.bounds[1:].tolist()):
            blocks += [m.span() for m in BLOCK.finditer(data, start, end) if is_private_key(_decoded(b"".join(m[2].split())))]
    yield from ((4, *block) for block in blocks)
    apart = lambda start: all(not a <= start < b for a, b in blocks)
    for start, end in numbers:
        if (end - start) % 2 == 0 and apart(start) and is_private_key(bytes.fromhex(data[start:end].decode())):
            yield 4, start, end
    coded = spans(run, NOT_CODED[run.bytes])
    for k in np.flatnonzero(coded.ends - coded.starts >= LEAST_CODED):
        start, end = int(coded.starts[k]), int(coded.ends[k])
        yield from ((3, *m.span()) for m in TOKEN.finditer(data, start, end) if is_signed_token(m[0]))
        yield from ((4, *m.span()) for m in CODED.finditer(data, start, end) if apart(m.start()) and is_private_key(_decoded(m[0])))


def run_secrets(run: Run) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Kinds, starts and ends of a run's secrets by text and start, in code points of their text, and the bounds of each text's."""
    data = run.bytes.tobytes()
    plain = list(_plain(run, data))
    found = np.array(plain + list(_confirmed(run, data, [(s, e) for k, s, e in plain if k == 2])), np.int64).reshape(-1, 3)
    found = found[np.lexsort((found[:, 2], found[:, 0], found[:, 1]))]
    kinds, starts, ends = found.T
    bounds = np.searchsorted(starts, run.bounds)
    if len(found):
        points = np.concatenate([[0], np.cumsum((run.bytes & 0xC0) != 0x80)])
        first = np.repeat(points[run.bounds[:-1]], np.diff(bounds))
        starts, ends = points[starts] - first, points[ends] - first
    return kinds, starts, ends, bounds


def secrets(text: Column) -> Column:
    """The secrets of a text as an array of (kind, start, end), by start and then in the order of ``KINDS``.

    Positions count code points, ends are exclusive.  Kinds: ``assign`` for a
    value of 12 characters or more given to a password, secret, token or API
    key, ``access`` for access key ids, ``hex`` for 16 hex digits or more,
    ``token`` for signed tokens, ``key`` for private keys.  A null text is empty
    and has none.
    """

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(texts: pa.Array) -> pa.Array:
        parts = [run_secrets(run) for run in text_runs(texts)]
        sizes = np.concatenate([np.zeros(1, np.int64), *[np.diff(bounds) for *_, bounds in parts]])
        kinds, starts, ends = (np.concatenate([np.zeros(0, np.int64), *[part[k] for part in parts]]) for k in range(3))
        names = pa.DictionaryArray.from_arrays(pa.array(kinds, pa.int32()), pa.array(KINDS)).cast(pa.string())
        values = pa.StructArray.from_arrays([names, pa.array(starts), pa.array(ends)], ["kind", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), values)

    return scan(text)
