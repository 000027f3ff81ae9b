"""Token ids of whole texts with a word-level byte-pair tokenizer."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

WORD_VOCABULARY = "word_bpe_49k.json"
_BREAK = "<|endoftext|>"
_KEEP = 1_250_000

# Latin-1 bytes: lower case, and what the punctuation rule below needs to know.
_LOWER = bytes(c + 32 if 65 <= c <= 90 or 192 <= c <= 222 and c != 215 else c for c in range(256))
_STOP, _SPACE, _LETTER = (np.zeros(256, dtype=bool) for _ in range(3))
_STOP[list(b".,")] = True
_SPACE[list(b" \n")] = True
_LETTER[[c for c in range(256) if chr(c).isalpha()]] = True


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def latin_words(text: str) -> list[bytes] | None:
    """Words of a Latin-1 text in lower case, with full stops and commas at their ends apart; None for other texts.

    The vocabulary ignores case and keeps letters and punctuation apart, so
    this changes no ids.  It leaves far fewer distinct words.
    """
    try:
        raw = text.encode("latin-1").translate(_LOWER)
    except UnicodeEncodeError:
        return None
    codes = np.frombuffer(raw, np.uint8)
    ends = np.flatnonzero(_STOP[codes[1:-1]] & _SPACE[codes[2:]]) if len(codes) > 2 else codes[:0]
    if _LETTER[codes[ends]].all():  # a run of punctuation must stay whole
        for stop in (b". ", b", ", b".\n", b",\n"):
            raw = raw.replace(stop, b" " + stop)
    return raw.split()


class WordTokenizer:
    """Encode texts word by word, and each distinct word once.

    The vocabulary drops white space and never joins words, so a text's ids
    are its words' ids in order.  With ``literal``, the names of special tokens
    in a text are ordinary text.  The memory of words starts afresh when full.
    """

    def __init__(self, path: str, literal: bool = False):
        self.tokenizer = self.literal = Tokenizer.from_file(path)
        if literal:
            self.literal = Tokenizer.from_file(path)
            self.literal.encode_special_tokens = True
        self.stop = self.tokenizer.token_to_id(_BREAK)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes | str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            # Names of special tokens count in their own case only.
            words = None if "<|" in text else latin_words(text)
            split.append(text.replace("\n", " ").split(" ") if words is None else words)
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > _KEEP:
            self.known = {}
            new = set().union(*split)
        self.learn(list(new))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def learn(self, new: list[bytes | str]) -> None:
        names = [w.decode("latin-1") if isinstance(w, bytes) else w for w in new]
        letters = [i for i, w in enumerate(names) if w.isalpha()]
        ids = self._ids(" ".join(names[i] for i in letters))
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) == len(letters):
            self._keep([new[i] for i in letters], ids, np.insert(ends[:-1], 0, 0) if len(ends) else ends, ends)
            letters = set(letters)
            rest = [i for i in range(len(new)) if i not in letters]
        else:  # letters that the vocabulary doesn't know as such
            rest = range(len(new))
        plain = [i for i in rest if "<|" not in names[i]]
        if plain:
            ids = self._ids(_BREAK.join(names[i] for i in plain))
            ends = np.append(np.flatnonzero(ids == self.stop), len(ids))
            self._keep([new[i] for i in plain], ids, np.insert(ends[:-1] + 1, 0, 0), ends)
        for i in rest:
            if "<|" in names[i]:
                self.known[new[i]] = np.array(self.literal.encode(names[i], add_special_tokens=False).ids, "<u4").tobytes()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _keep(self, words: list, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = ids.tobytes()
        self.known.update((w, raw[a:b]) for w, a, b in zip(words, (4 * starts).tolist(), (4 * ends).tolist()))


@lru_cache(maxsize=1)
def word_tokenizer(path: str, literal: bool = False) -> WordTokenizer:
    """One tokenizer per Python worker and file, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path, literal)
