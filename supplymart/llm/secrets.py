"""Find secrets in texts by pattern, and confirm encoded keys by their structure.

Patterns alone find credentials with a telling name or shape. Keys and tokens in base64 or hexadecimal
look like any other long word, so those are decoded first: a candidate is reported only if its bytes parse
as a nested key structure whose lengths fit, or as a signed token with a readable header.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from supplymart.llm.storage import table
from supplymart.llm.words import text_slices

#: Kinds of finding, in the order in which findings at the same place are listed.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "key", "jwt")
_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_HEX_ANY = re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{2}){32,}(?![0-9A-Za-z])")
# Lines of base64, also indented ones and those of a JSON string, where a line break is written as \\n.
_BASE64 = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}"
    r"(?:(?:\r?\n|(?:\\+r)?\\+n)[ \t]*(?!-----)[A-Za-z0-9+/_-]+)*={0,2}"
)
_BREAK = re.compile(r"(?:\\+[rn]|[\s=])+")
_OPENSSH = b"openssh-key-v1\0"
_OPENSSH_64 = base64.b64encode(_OPENSSH).decode()
_SIGNED = re.compile(r"(?<![A-Za-z0-9_.-])ey[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*")


def _decode64(text: str) -> bytes | None:
    plain = re.sub(r"[\r\n=]", "", text).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except ValueError:
        return None


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each element of a DER sequence's content, or None if a length doesn't fit."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size, at = int.from_bytes(data[at : at + more], "big"), at + more
        if at + size > len(data):
            return None
        out.append((tag, data[at : at + size]))
        at += size
    return out


def is_key(data: bytes | None) -> bool:
    """Whether the bytes are a private or public key: nested DER whose lengths all fit, or an OpenSSH key."""
    if not data or len(data) < 24:
        return False
    if data.startswith(_OPENSSH):
        return True
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    parts = _elements(outer[0][1])
    if not parts or len(parts) < 2:
        return False
    tags = [t for t, _ in parts]
    # A version number followed by integers, an algorithm or an octet string; or an algorithm and a bit string.
    if tags[0] == 0x02 and len(parts[0][1]) == 1 and tags[1] in (0x02, 0x04, 0x30):
        return tags[1] != 0x30 or bool(_elements(parts[1][1]))
    return tags == [0x30, 0x03] and bool(_elements(parts[0][1]))


def _key_size(data: bytes) -> int:
    """How many bytes the key at the start of `data` takes by its own lengths; more than there are if it is cut off."""
    if not data.startswith(_OPENSSH):
        if len(data) < 2 or data[0] != 0x30:
            return 0
        more = data[1] & 0x7F if data[1] & 0x80 else 0
        return 2 + more + (int.from_bytes(data[2 : 2 + more], "big") if more else data[1])
    at = len(_OPENSSH)
    for _ in range(3):  # cipher, key derivation and its options
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    keys, at = int.from_bytes(data[at : at + 4], "big"), at + 4
    while keys >= 0 and at < len(data):  # the public keys and the private part
        keys, at = keys - 1, at + 4 + int.from_bytes(data[at : at + 4], "big")
    return at


def _lines(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Start and end of the lines of a candidate."""
    if text[start - 1 : start] == "\\" and text[start] in "rn":
        start += 1  # the letter belongs to a line break
    out = []
    for found in _BREAK.finditer(text, start, end):
        if found.start() > start:
            out.append((start, found.start()))
        start = found.end()
    return [*out, (start, end)] if start < end else out


def _base64_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every key in base64.

    A key may begin on any line of a candidate and ends where its own lengths say, so lines of other text
    before and after it do no harm.
    """
    for m in _BASE64.finditer(text):
        runs = _lines(text, *m.span())
        plain = "".join([text[a:b] for a, b in runs])
        offsets = [0, *accumulate(b - a for a, b in runs)]
        done = 0
        for (start, _), at in zip(runs, offsets, strict=False):
            if at < done or plain[at] not in "Mb":  # the first letter of a DER sequence and of an OpenSSH key
                continue
            openssh = plain.startswith(_OPENSSH_64, at)
            size = _key_size(_decode64(plain[at : at + (len(plain) - at) // 4 * 4 if openssh else at + 8]) or b"")
            stop = at + -(-size * 4 // 3)
            if size and (stop <= len(plain) or openssh) and is_key(_decode64(plain[at:stop])):
                done = min(stop, len(plain))
                line = bisect_left(offsets, done) - 1
                end = runs[line][0] + done - offsets[line]
                yield start, m.end() if done == len(plain) else end


def is_signed_token(text: str) -> bool:
    """Whether a dotted word is a signed token: its first part is a JSON object that names an algorithm."""
    header = _decode64(text.split(".")[0])
    try:
        return isinstance(found := json.loads(header or b""), dict) and "alg" in found
    except (ValueError, RecursionError):
        return False


def find_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every finding, in no order; positions count code points."""
    yield from (("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6)
    yield from (("access", *m.span()) for m in _ACCESS.finditer(text))
    yield from (("hex", *m.span()) for m in _HEX.finditer(text))
    yield from (("key", *m.span()) for m in _HEX_ANY.finditer(text) if is_key(bytes.fromhex(m[0])))
    yield from (("key", *span) for span in _base64_keys(text))
    yield from (("jwt", *m.span()) for m in _SIGNED.finditer(text) if is_signed_token(m[0]))


def _listed(found: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)


def _findings(texts: pa.Array) -> pa.Array:
    columns: list[list] = [[], [], [], [], []]
    for piece in text_slices(texts):
        for text in pc.fill_null(piece, "").to_pylist():
            found = sorted(find_secrets(text), key=lambda f: (f[1], KINDS.index(f[0]), f[2]))
            base = [f for f in found if f[0] in BASE_KINDS]
            for k, kind in enumerate(BASE_KINDS):
                columns[k].append(sum(f[0] == kind for f in base))
            columns[3].append(hashlib.sha256(_listed(base).encode()).hexdigest())
            columns[4].append(_listed(found))
    types = [pa.int64()] * 3 + [pa.string()] * 2
    names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the pattern findings, and all `spans`.

    `spans` lists `kind:start:end` by start, then by the order of `KINDS`, comma-joined; `base_sha256` is
    the SHA-256 of the same list for the three pattern kinds. Null texts count as empty and have no
    findings. Rows stay one to one, repeated ones too.
    """
    findings = arrow_udf(
        _findings, "struct<n_assign: long, n_access: long, n_hex: long, base_sha256: string, spans: string>"
    )
    return docs.select("doc_id", findings(F.coalesce("text", F.lit(""))).alias("f")).select("doc_id", "f.*")


def _masked(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts.to_pylist():
        if text:
            covered, parts = 0, []
            for _, start, end in sorted(find_secrets(text), key=lambda f: f[1:]):
                if end > covered:
                    parts += [text[covered:start], "[secret]"] if start >= covered else []
                    covered = end
            text = "".join(parts) + text[covered:]
        out.append(text)
    return pa.array(out, pa.string())


def mask_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with every finding in `text` replaced by `[secret]`; all rows and columns stay."""
    return docs.withColumn("text", arrow_udf(_masked, "string")("text"))


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document of the `documents` table."""
    return scan_secrets(table(spark, sf_dir, "documents"))
