"""Find secrets in whole texts: a keyword automaton first, anchored patterns only at its hits, then checksums.

Kinds of secrets:

* ``assign``: a value assigned to a name such as password or api_key
* ``access``: cloud access key ids
* ``hex``: long runs of lower-case hexadecimal digits
* ``checked``: access tokens whose last six characters are a checksum of the rest
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "checked")

# Names whose assigned values count as secrets.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
LEAST_VALUE = 8

ACCESS_PREFIX = "AKIA"
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
LEAST_ACCESS = 16

HEX = re.compile(r"[0-9a-f]{32,}")

# Prefixes of tokens made of 30 random characters and their CRC-32 in base 62.
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPAN = "struct<kind:string,start:bigint,end:bigint>"
_LOWER = {c: c + 32 for c in range(65, 91)}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in [*((n, "assign") for n in NAMES), (ACCESS_PREFIX.lower(), "access"),
                       *((p, "checked") for p in CHECKED_PREFIXES)]:
        found.add_word(word, (len(word), kind))
    found.make_automaton()
    return found


def checksum62(body: str) -> str:
    """CRC-32 of ``body`` in base 62, six digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All secrets of a text as (kind, start, end) in code points, by start and then in the order of ``KINDS``."""
    if not text:
        return []
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters grow when lower-cased
        lowered = text.translate(_LOWER)
    spans = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    free = dict.fromkeys(KINDS, 0)  # where each kind's last match ended
    for last, (size, kind) in _automaton().iter(lowered):
        at = last + 1 - size
        if at < free[kind]:
            continue
        match = (ASSIGNED if kind == "assign" else ACCESS if kind == "access" else CHECKED).match(text, at)
        if not match:
            continue
        free[kind] = match.end()
        if (kind == "assign" and len(match[2]) >= LEAST_VALUE or kind == "access" and len(match[0]) >= LEAST_ACCESS
                or kind == "checked" and checksum62(match[1]) == match[2]):
            spans.append((kind, at, match.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: str | Column) -> Column:
    """The secrets of each text as an array of (kind, start, end); NULL counts as an empty text."""
    def scan(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py())] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    scan.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(scan, f"array<{SPAN}>")(text)


def redacted(text: str | Column, mask: str = "[REDACTED]") -> Column:
    """Each text with every secret replaced by ``mask``; overlapping secrets become one. NULL stays NULL."""
    def cover(value: str | None) -> str | None:
        spans = find_secrets(value)
        if not spans:
            return value
        parts, at = [], 0
        for _, start, end in spans:
            if start >= at:
                parts += [value[at:start], mask]
            at = max(at, end)
        return "".join([*parts, value[at:]])

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([cover(t.as_py()) for t in texts], pa.string())

    scan.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(scan, "string")(text)
