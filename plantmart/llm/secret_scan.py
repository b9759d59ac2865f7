"""Search for secrets in texts, with structural confirmation of encoded candidates.

Plain patterns find assignments, access keys and long hexadecimal strings.
Candidates that could hold an encoded key or token are reported only if they
decode and their structure holds: key files and bare base64 or hexadecimal
blobs must be nested DER values whose lengths add up, and signed tokens must
start with a JSON header that names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import add_columns

#: Kinds of the plain patterns, with their expressions and the least length of the group that counts.
ASSIGN = re.compile(r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
BASE_KINDS = ("assign", "access", "hex")

#: Candidates for structural confirmation.
KEY_FILE = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----((?:(?:\s|\\+[nrt]|[\"'+,])*(?:Proc-Type|DEK-Info):\x20[A-Z0-9a-f,-]+)*)"
                      r"([A-Za-z0-9+/=\s\\\"',]+)-----END \1-----", re.A)
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(ey[A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]{4,})\.([A-Za-z0-9_-]*)")
ENCODED_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))M[A-Za-z0-9+/]{39,}={0,2}")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{38,}")
#: Within key files in JSON or source strings: escaped white space and slashes, and the joints of strings in several parts.
ESCAPED_SPACE = re.compile(r"\\+[nrt]")
JOINT = re.compile(r"[\"']\s*[+,]?\s*[\"']")
#: The cipher of a key file that a password protects; its body is whole blocks of that cipher, 8 bytes for DES and 16 for others.
CIPHER = re.compile(r"DEK-Info:\x20([A-Z0-9-]+),")
OPENSSH_MAGIC = b"openssh-key-v1\0"

SPANS = "array<struct<kind:string,start:int,end:int>>"


def scan_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``, the (kind, start, end) of every secret in the whole text.

    Positions count code points, the end is exclusive, and spans are ordered by
    start and then by kind.  Null and empty texts have none.  An existing column ``secrets`` is replaced.
    """
    return add_columns(docs.drop("secrets"), "text", lambda: lambda texts: [[
        [dict(zip(("kind", "start", "end"), span)) for span in find_secrets(text or "")] for text in texts]], f"secrets {SPANS}")


def redact_documents(docs: DataFrame, mark: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mark``; null texts stay null."""
    def redact(text: str | None) -> str | None:
        parts, at = [], 0
        for _, start, end in find_secrets(text or ""):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    cleaned = add_columns(docs.select(F.struct("*").alias("doc"), "text"), "text",
                          lambda: lambda texts: [list(map(redact, texts))], "cleaned string")
    return cleaned.select(*(F.col("cleaned").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end) by start, plain kinds first among equals."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans += _confirmed(text)
    order = {kind: i for i, kind in enumerate(BASE_KINDS)}
    return sorted(spans, key=lambda s: (s[1], order.get(s[0], len(order)), s[0]))


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    if "-----BEGIN " in text:
        for m in KEY_FILE.finditer(text):
            blob = _base64("".join(JOINT.sub("", ESCAPED_SPACE.sub(" ", m[3]).replace("\\", "")).split()))
            cipher = CIPHER.search(m[2])
            if blob and (len(blob) % (8 if "DES" in cipher[1] else 16) == 0 if cipher else blob.startswith(OPENSSH_MAGIC) or is_key(blob)):
                yield "key_file", *m.span()
    if ".ey" in text or "ey" in text and "." in text:
        for m in SIGNED_TOKEN.finditer(text):
            if _names_algorithm(m[1]):
                yield "signed_token", *m.span()
    for m in ENCODED_KEY.finditer(text):
        if (blob := _base64(m[0])) and is_key(blob):
            yield "encoded_key", *m.span()
    for m in HEX_KEY.finditer(text):
        if len(m[0]) % 2 == 0 and is_key(bytes.fromhex(m[0])):
            yield "hex_key", *m.span()


def _base64(value: str) -> bytes | None:
    try:
        return base64.b64decode(value.rstrip("=") + "=" * (-len(value.rstrip("=")) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def _names_algorithm(header: str) -> bool:
    """Whether the first part of a signed token decodes to a JSON object with an ``alg``."""
    try:
        found = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(found, dict) and isinstance(found.get("alg"), str)


def is_key(blob: bytes) -> bool:
    """Whether the bytes are one DER sequence of a private key: a small version number, then key values; or an encrypted one.

    The version is followed by integers (RSA, DSA), an octet string (elliptic
    curves) or an algorithm sequence with an octet string (PKCS #8), and all
    lengths must fill the whole exactly.  An encrypted key is an algorithm sequence with
    parameters, which digests lack, and an octet string.
    """
    parts = _values(blob, 0, len(blob))
    if not parts or len(parts) != 1 or parts[0][0] != 0x30:
        return False
    inner = _values(blob, parts[0][1], parts[0][2])
    if inner and [tag for tag, _, _ in inner] == [0x30, 0x04]:
        return [tag for tag, _, _ in _values(blob, inner[0][1], inner[0][2]) or []] == [0x06, 0x30]
    if not inner or len(inner) < 2 or inner[0][0] != 0x02 or inner[0][2] - inner[0][1] != 1 or blob[inner[0][1]] > 3:
        return False
    tags = [tag for tag, _, _ in inner[1:]]
    if tags[0] == 0x30:
        algorithm = _values(blob, inner[1][1], inner[1][2])
        return bool(algorithm) and algorithm[0][0] == 0x06 and len(tags) > 1 and tags[1] == 0x04
    return tags[0] == 0x04 or len(tags) >= 5 and tags[:5] == [0x02] * 5


def _values(blob: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """(tag, start, end) of the values that fill blob[at:end] exactly; None if they don't."""
    found = []
    while at < end:
        if at + 2 > end:
            return None
        tag, length, at = blob[at], blob[at + 1], at + 2
        if length & 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > end:
                return None
            length, at = int.from_bytes(blob[at:at + size]), at + size
        if at + length > end:
            return None
        found.append((tag, at, at + length))
        at += length
    return found
