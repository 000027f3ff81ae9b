"""Byte-level BPE as a streaming transducer: texts to token ids and back in constant working memory.

Merging pairs of a byte sequence in the order of a merge list looks like work
on the whole sequence, but what follows a place can only change tokens up to a
fixed distance before it.  ``Merges`` computes that distance, the sufficient
lookahead, from the merge list.  ``Encoder`` reads bytes and emits each token
once that many bytes after it are known.  ``Decoder`` turns ids back into text
and holds only the bytes of an unfinished character.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_VOCABULARY = "byte_bpe_50k.json"

# The vocabulary's own pattern for words: merges never cross its matches.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A word always ends where white space follows something else.
WORD_END = regex.compile(r"\S(?=\s)")

_RUN = 1 << 16  # characters split into words at a time
_LONG = 128  # longer words are read as a stream and not remembered
_KEEP = 1_000_000  # remembered words
_ID_BITS = 20
_NEVER = 1 << 62


def default_vocabulary() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Visible Latin-1 characters stand for themselves, and the other bytes, in
    order, for the characters from U+0100.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Merges:
    """A merge list over bytes: ``apply`` it, and how far it looks ahead."""

    def __init__(self, merges: list[tuple[bytes, bytes]], ids: dict[bytes, int]):
        if len({a + b for a, b in merges}) < len(merges):
            raise ValueError("two merges make the same token; the lookahead would not hold")
        self.sizes = {i: len(token) for token, i in ids.items()}
        self.single = [ids[bytes([b])] for b in range(256)]
        # One number per pair orders merges by rank and names the token that they make.
        self.pairs = {ids[a] << _ID_BITS | ids[b]: rank << _ID_BITS | ids[a + b] for rank, (a, b) in enumerate(merges)}
        self.longest = max((len(a + b) for a, b in merges), default=1)
        self.lookahead = sufficient_lookahead(merges)

    def apply(self, data: bytes) -> list[int]:
        """Token ids of ``data`` as a whole: the earliest merge in the list first, from left to right."""
        ids = [self.single[b] for b in data]
        rank = self.pairs.get
        ranks = [rank(a << _ID_BITS | b, _NEVER) for a, b in zip(ids, ids[1:])]
        while ranks:
            best = min(ranks)
            if best == _NEVER:
                break
            i = ranks.index(best)
            while i >= 0:
                ids[i:i + 2] = [best & (1 << _ID_BITS) - 1]
                del ranks[i]
                if i:
                    ranks[i - 1] = rank(ids[i - 1] << _ID_BITS | ids[i], _NEVER)
                if i < len(ranks):
                    ranks[i] = rank(ids[i] << _ID_BITS | ids[i + 1], _NEVER)
                # In long inputs the same merge often comes again further right.
                i = ranks.index(best, i) if len(ranks) > _LONG and best in ranks[i:] else -1
        return ids


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """How many bytes before the end of the input a token border may still depend on what follows.

    Merge the same bytes with two different continuations.  Borders first
    differ at the end, and the leftmost difference moves left only when a merge
    (u, v) happens in one case and not in the other, as v reaches the
    difference.  At that moment u is a token in both, so the v of the next move
    contains it, and that merge comes later in the list.  The longest such
    chain, taken in the order of the list, bounds the distance.
    """
    reach: dict[bytes, int] = {}
    furthest = 0
    for u, v in merges:
        far = len(v)
        for end in range(1, len(v) + 1):
            for start in range(end):
                before = reach.get(v[start:end])
                if before and end + before > far:
                    far = end + before
        if far > reach.get(u, 0):
            reach[u] = far
        furthest = max(furthest, far)
    return furthest


class Encoder:
    """Bytes of one word in, token ids out as soon as nothing that follows can change them."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.window = 4 * merges.lookahead + 2 * merges.longest
        self.held = b""

    def feed(self, data: bytes) -> Iterator[int]:
        for at in range(0, len(data), self.window):
            self.held += data[at:at + self.window]
            while len(self.held) > self.window:
                yield from self._stable()

    def _stable(self) -> Iterator[int]:
        ids = self.merges.apply(self.held[:self.window])
        end = 0
        for token in ids:
            size = self.merges.sizes[token]
            if self.window - end - size <= self.merges.lookahead:
                break
            end += size
            yield token
        self.held = self.held[end:]

    def finish(self) -> list[int]:
        """The last tokens; the encoder is then ready for another word."""
        ids, self.held = self.merges.apply(self.held), b""
        return ids


class Decoder:
    """Token ids in, text out; bytes that are no UTF-8 become U+FFFD."""

    def __init__(self, spelled: list[bytes]):
        self.spelled = spelled
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int]) -> str:
        return self.state.decode(b"".join(map(self.spelled.__getitem__, ids)))

    def finish(self) -> str:
        """What an unfinished character leaves; the decoder is then ready for another text."""
        rest = self.state.decode(b"", final=True)
        self.state.reset()
        return rest


class ByteTokenizer:
    """A vocabulary file's merges, special tokens and spellings, and a memory of words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        byte = byte_symbols()
        ids = {bytes(byte[c] for c in token): i for token, i in held["model"]["vocab"].items() if all(c in byte for c in token)}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in held["model"]["merges"]]
        self.merges = Merges([tuple(bytes(byte[c] for c in part) for part in pair) for pair in pairs], ids)
        self.special = {t["content"]: t["id"] for t in held["added_tokens"]}
        self.names = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        spelled = {i: token for token, i in ids.items()} | {i: name.encode() for name, i in self.special.items()}
        self.spelled = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.encoder = Encoder(self.merges)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        out, at = [], 0
        for name in self.names.finditer(text):
            out += self._plain(text, at, name.start())
            out.append(np.int32(self.special[name[0]]).tobytes())
            at = name.end()
        return b"".join([*out, *self._plain(text, at, len(text))])

    def _plain(self, text: str, at: int, stop: int) -> Iterator[bytes]:
        """The ids of a stretch without special tokens, a run of words at a time."""
        while at < stop:
            cut = WORD_END.search(text, at + _RUN, stop) if stop - at > _RUN else None
            end = cut.end() if cut else stop
            words = WORDS.findall(text, at, end)
            new = set(words).difference(self.known)
            if len(self.known) + len(new) > _KEEP:
                self.known = {}
                new = set(words)
            for word in new:
                self.known[word] = self._word(word)
            yield b"".join(map(self.known.__getitem__, words))
            for word in new:
                if len(word) > _LONG:
                    del self.known[word]
            at = end

    def _word(self, word: str) -> bytes:
        data = word.encode()
        if len(word) <= _LONG:
            return np.array(self.merges.apply(data), np.int32).tobytes()
        ids = np.fromiter(self.encoder.feed(data), np.int32)
        return ids.tobytes() + np.array(self.encoder.finish(), np.int32).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        decoder = Decoder(self.spelled)
        return "".join([*(decoder.feed(ids[at:at + _RUN].tolist()) for at in range(0, len(ids), _RUN)), decoder.finish()])


@lru_cache(maxsize=1)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer per Python worker and file, kept between tasks."""
    return ByteTokenizer(path)


def token_ids(text: str | Column, path: str) -> Column:
    """The token ids of each whole text with the vocabulary file at ``path``; NULL counts as an empty text.

    Names of special tokens in a text become those tokens.
    """
    def encode(texts: pa.Array) -> pa.Array:
        encoded = byte_tokenizer(path).encode
        ids = [encoded(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    encode.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    # Else Spark would encode again for every use of the column.
    return F.arrow_udf(encode, "array<int>").asNondeterministic()(text)


def token_text(ids: str | Column, path: str) -> Column:
    """The text that an array of token ids spells; special tokens give their names. NULL stays NULL."""
    def decode(rows: pa.Array) -> pa.Array:
        text = byte_tokenizer(path).decode
        return pa.array([text(r.values.to_numpy(zero_copy_only=False)) if r.is_valid else None for r in rows], pa.string())

    decode.__annotations__ = {"rows": pa.Array, "return": pa.Array}
    return F.arrow_udf(decode, "string")(ids)
