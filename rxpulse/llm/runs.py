"""Runs of characters between separators, hashed for whole Arrow batches; A-Z and a-z count as equal."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rxpulse.llm.words import byte_values, span_hashes, utf8_buffer

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Runs(NamedTuple):
    """``hashes``, ``begin`` and ``end`` per run, in ``raw``, the texts' bytes in lower case; ``first`` run of each text."""

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    raw: np.ndarray


def byte_set(characters: str) -> np.ndarray:
    """A table of 256 flags, set for the given ASCII characters."""
    found = np.zeros(256, dtype=bool)
    found[list(characters.encode("ascii"))] = True
    return found


def find_runs(texts: pa.Array, separators: np.ndarray) -> Runs:
    """All maximal runs of bytes outside ``separators``; no run crosses from one text to the next."""
    raw, starts = utf8_buffer(texts)
    raw = _LOWER[raw]
    inside = ~separators[raw]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = starts[1:-1]
    edges = edges[(edges > 0) & (edges < len(raw))]
    begin[edges] = inside[edges]
    end[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(begin), np.flatnonzero(end) + 1
    hashes = span_hashes(byte_values(raw), begin, end) if len(begin) else np.zeros(0, np.uint64)
    return Runs(hashes, begin, end, np.searchsorted(begin, starts), raw)
