"""Words and word n-grams of whole Arrow batches, hashed with numpy.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return.  All texts of a batch are hashed in one go from
Arrow's UTF-8 buffer, so the cost per document is small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
# One random odd 64-bit value per byte, and the same one for A-Z as for a-z.
_BYTE = np.random.default_rng(20240131).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_STEP = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _STEP + 1)
_DOWN = _powers(_INVERSE, _STEP + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and each text's start (one more entry than texts)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0]:starts[-1]], starts - starts[0]


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of all texts, and where each text's words start (one more entry than texts)."""
    raw, starts = utf8_buffer(texts)
    if len(raw) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    inside = np.zeros(len(raw) + 1, dtype=bool)
    inside[:-1] = ~_IS_SPACE[raw]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    text_starts = starts[:-1][starts[:-1] < len(raw)]
    first[text_starts] = inside[text_starts]
    begin = np.flatnonzero(first)
    last = inside[:-1] & ~inside[1:]
    text_ends = starts[1:][starts[1:] > 0] - 1
    last[text_ends] = inside[text_ends]
    end = np.flatnonzero(last) + 1
    hashes = span_hashes((_FOLDED if fold_case else _BYTE)[raw], begin, end)
    return hashes, np.searchsorted(begin, starts)


def byte_values(raw: np.ndarray) -> np.ndarray:
    return _BYTE[raw]


def span_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash per span of a buffer, given a value per byte; equal bytes have equal hashes wherever they lie."""
    # A span's hash is the sum of byte values times powers of the base, counted from the span's start.
    scaled = values.copy()
    for at in range(0, len(values), _STEP):
        scaled[at:at + _STEP] *= _UP[:min(_STEP, len(values) - at)]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(scaled, out=sums[1:])
    hashes = (sums[end] - sums[begin]) * _DOWN[begin % _STEP]
    for i in np.flatnonzero(begin // _STEP != (end - 1) // _STEP):  # spans over a step's border
        hashes[i] = _long_span(values[begin[i]:end[i]])
    return mixed(hashes + (end - begin).astype(np.uint64))


def _long_span(values: np.ndarray) -> np.uint64:
    total, scale = 0, 1
    for at in range(0, len(values), _STEP):
        part = values[at:at + _STEP]
        total = (total + scale * int((part * _UP[:len(part)]).sum(dtype=np.uint64))) % (1 << 64)
        scale = scale * pow(_BASE, _STEP, 1 << 64) % (1 << 64)
    return np.uint64(total)


def shingle_sets(texts: pa.Array, n: int, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of each text as sorted 64-bit hashes, and where each text's set starts.

    A text of fewer than ``n`` words has its whole word sequence as its one
    n-gram; a text without words has none.
    """
    words, starts = word_hashes(texts, fold_case)
    counts = np.diff(starts)
    grams = np.zeros(len(words), np.uint64)
    for k in range(n):
        part = words[k:] if k else words
        grams[:len(words) - k] += part * np.uint64(pow(_BASE, 3 * k + 1, 1 << 64))
    owner = np.repeat(np.arange(len(counts)), counts)
    position = np.arange(len(words)) - starts[:-1][owner]
    whole = position + n <= counts[owner]
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        part = words[starts[i]:starts[i + 1]]
        total = 0
        for k, w in enumerate(part.tolist()):
            total += w * pow(_BASE, 3 * k + 1, 1 << 64)
        grams[starts[i]] = (total + len(part)) % (1 << 64)
        whole[starts[i]] = True
    grams, owner = mixed(grams[whole]), owner[whole]
    ends = np.searchsorted(owner, np.arange(len(counts) + 1))
    for i in range(len(counts)):
        grams[ends[i]:ends[i + 1]].sort()
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def repeated_window_words(words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Per text, the words that lie in an ``n``-word window found twice or more in it."""
    counts = np.diff(starts)
    if len(words) < n:
        return np.zeros(len(counts), np.int64)
    size = len(words) - n + 1
    owner = np.repeat(np.arange(len(counts)), counts)
    grams = mixed(owner[:size].astype(np.uint64))
    for k in range(n):
        grams += words[k:k + size] * np.uint64(pow(_BASE, 3 * k + 1, 1 << 64))
    whole = np.flatnonzero(owner[:size] == owner[n - 1:])
    order = np.argsort(grams[whole])
    ordered = grams[whole][order]
    same = ordered[1:] == ordered[:-1]
    twice = np.zeros(len(order), dtype=bool)
    twice[1:] |= same
    twice[:-1] |= same
    hit = np.zeros(len(words) + n, np.int8)
    at = whole[order[twice]]
    for k in range(n):
        hit[at + k] = 1
    sums = np.concatenate(([0], np.cumsum(hit[:len(words)], dtype=np.int64)))
    return sums[starts[1:]] - sums[starts[:-1]]


def slices(texts: pa.Array, max_bytes: int = 1 << 20):
    """Cut a batch into runs of texts of about ``max_bytes`` (one text at least), to bound working memory."""
    _, starts = utf8_buffer(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + max_bytes, side="right")) - 1)
        yield texts.slice(at, end - at)
        at = end
