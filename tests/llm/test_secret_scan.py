"""Secrets against plain regular expressions.  All keys, tokens and passwords here are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import re

from wattline.llm import queries
from wattline.llm import secret_scan as S

PLAIN = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16))


def plain_secrets(text: str) -> list[tuple]:
    found = [(m.start(), k, name, m.end()) for k, (name, pattern, group, least) in enumerate(PLAIN)
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(name, start, end) for start, _, name, end in sorted(found)]


def der(tag: int, *content: bytes) -> bytes:
    body = b"".join(content)
    size = len(body)
    head = bytes([size]) if size < 128 else bytes([0x82, size >> 8, size & 255])
    return bytes([tag]) + head + body


def number(size: int) -> bytes:
    return der(2, bytes([1]) + random.Random(size).randbytes(size))


RSA = der(0x30, der(2, b"\0"), *[number(n) for n in (64, 3, 64, 32, 32, 32, 32, 32)])
WRAPPED = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2a\x86\x48"), der(5)), der(4, RSA))
CURVE = der(0x30, der(2, b"\1"), der(4, bytes(range(32))))
PUBLIC = der(0x30, der(0x30, der(6, b"\x2a\x86\x48"), der(5)), der(3, bytes(65)))


def openssh() -> bytes:
    field = lambda x: len(x).to_bytes(4, "big") + x
    return b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") + (1).to_bytes(4, "big") + field(bytes(51)) + field(bytes(136))


def test_keys_are_told_by_their_structure():
    for key in (RSA, WRAPPED, CURVE, openssh()):
        assert S.is_private_key(key)
        assert not S.is_private_key(key[:-1]) and not S.is_private_key(key + b"\0")
    assert not S.is_private_key(PUBLIC) and not S.is_private_key(b"") and not S.is_private_key(bytes(40))


def token(header: dict) -> str:
    parts = [json.dumps(header).encode(), b'{"sub":"ana"}', bytes(range(32))]
    return ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in parts)


def test_spans(spark):
    b64 = base64.b64encode(WRAPPED).decode()
    block = "-----BEGIN PRIVATE KEY-----\n" + "\n".join(b64[k:k + 64] for k in range(0, len(b64), 64)) + "\n-----END PRIVATE KEY-----"
    signed, harmless = token({"alg": "HS256"}), token({"kid": "1"})
    expected = {
        "ключ " + block + " é": [("key", 5, 5 + len(block))], f"é mail.{signed}": [("token", 7, 7 + len(signed))], harmless: [],
        base64.b64encode(bytes(99)).decode(): [], f"<{base64.urlsafe_b64encode(RSA).decode()}>": [("key", 1, 1 + len(base64.b64encode(RSA)))],
        CURVE.hex(): [("hex", 0, 2 * len(CURVE)), ("key", 0, 2 * len(CURVE))]}
    rng = random.Random(5)
    bits = ["password", "token", "API_KEY", "apikey", "secret", ":", "=", " ", " ", "'", '"', "abcdefghijkl", "deadbeef", "0123456789abcdef", "AKIA",
            "ABCDEFGHIJ0123", "é", "ſecret", "toKen", "\n", "x.y-z", "Passwd = 'hunter2hunter2'"]
    texts = [None, "", *expected, *["".join(rng.choices(bits, k=rng.randint(1, 30))) for _ in range(3000)]]
    rows = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "k int, text string").repartition(3)
    for row in rows.select("k", S.secrets(rows.text).alias("found")).collect():
        text, found = texts[row.k], [tuple(x) for x in row.found]
        if text in expected:
            assert [x for x in found if text == CURVE.hex() or x[0] in ("key", "token")] == expected[text]
        assert [x for x in found if x[0] not in ("key", "token")] == plain_secrets(text or "")
    assert rows.limit(0).select(S.secrets(rows.text)).count() == 0


def test_secrets_of_documents(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(odd + "/documents.parquet").select("doc_id", "text").collect()}
    found = queries.document_secrets(spark, odd).collect()
    assert len(found) == len(texts) and any(r.n_assign for r in found)
    for r in found:
        plain = plain_secrets(texts[r.doc_id])
        listed = ",".join(f"{name}:{start}:{end}" for name, start, end in plain)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(x[0] == name for x in plain) for name in ("assign", "access", "hex"))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [x for x in r.spans.split(",") if x.split(":")[0] not in ("key", "token")] == (listed.split(",") if listed else [""][:r.spans == ""])
