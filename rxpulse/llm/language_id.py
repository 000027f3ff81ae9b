"""Language identification with error-correcting output codes.

Every language gets a binary codeword.  One linear classifier per bit, over
hashed character n-grams, predicts that bit of a text's codeword.  Decoding
picks the language whose codeword has the least loss, each bit weighted by how
reliable its classifier was in training, and flags texts where the runner-up
comes close.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpulse.llm.ordering import sample_hash, sample_limit
from rxpulse.llm.words import mixed

UNKNOWN = "und"
BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
_LETTER = re.compile(r"[^\W\d_]")
_CHUNK = 1 << 19


@dataclass(frozen=True, eq=False)
class LanguageModel:
    languages: tuple[str, ...]
    codes: np.ndarray        # languages x bits, -1 or 1
    weights: np.ndarray      # n-gram buckets x bits
    bias: np.ndarray         # bits
    reliability: np.ndarray  # bits


def has_letter(text: str) -> bool:
    """Whether a text holds a letter; signs such as ½ and ① are none."""
    return any(m[0].isalpha() for m in _LETTER.finditer(text))


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """``n`` codewords of -1 and 1 that differ in many bits.

    Up to 6 languages take every way to split them in two.  More take the
    best of several random codes, of 12 bits per doubling of their number.
    """
    if n < 2:
        return np.ones((n, 0))
    if n <= 6:
        rest = [set(c) for k in range(1, n) for c in combinations(range(1, n), k)]
        return np.array([[1.0 if i in ones else -1.0 for ones in rest] for i in range(n)])
    random = np.random.default_rng(seed)
    bits = 12 * int(np.ceil(np.log2(n)))
    best, distance = None, -1
    for _ in range(50):
        code = np.where(random.random((n, bits)) < 0.5, -1.0, 1.0)
        apart = (bits - code @ code.T) / 2 + bits * np.eye(n)
        if apart.min() > distance:
            best, distance = code, apart.min()
    return best


def ngram_buckets(text: str):
    """Hash buckets of the character n-grams of the whole text, lower-cased, part by part."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    points = np.where(points < 65, np.uint64(32), points)  # digits, punctuation and white space look alike
    for at in range(0, len(points), _CHUNK):
        part = points[at:at + _CHUNK + max(ORDERS) - 1]
        for n in ORDERS:
            size = min(_CHUNK, len(part) - n + 1)
            if size <= 0:
                continue
            gram = np.full(size, n, np.uint64)
            for k in range(n):
                gram = gram * np.uint64(0x100000001B3) + part[k:k + size]
            yield (mixed(gram) % np.uint64(BUCKETS)).astype(np.int64)


def ngram_shares(text: str) -> np.ndarray:
    """The text's share of n-grams per bucket, as square roots, so that frequent n-grams don't drown the rest."""
    counts = np.zeros(BUCKETS)
    for found in ngram_buckets(text):
        counts += np.bincount(found, minlength=BUCKETS)
    return np.sqrt(counts / max(counts.sum(), 1))


def fit(rows: list[tuple[str, np.ndarray, np.ndarray]], steps: int = 120) -> LanguageModel:
    """Fit one logistic classifier per codeword bit to ``(language, buckets, values)`` rows."""
    languages = tuple(sorted({r[0] for r in rows}))
    codes = codewords(len(languages))
    bits = codes.shape[1]
    if not bits:
        return LanguageModel(languages, codes, np.zeros((BUCKETS, 0), np.float32), np.zeros(0), np.zeros(0))
    used = np.unique(np.concatenate([r[1] for r in rows]))
    x = np.zeros((len(rows), len(used)), np.float32)
    for i, (_, at, value) in enumerate(rows):
        x[i, np.searchsorted(used, at)] = value
    index = np.array([languages.index(r[0]) for r in rows])
    y = codes[index].astype(np.float32)
    each = (1 / np.bincount(index, minlength=len(languages)))[index]  # languages count alike
    each = (each / each.sum()).astype(np.float32)[:, None]
    w, b = np.zeros((len(used), bits), np.float32), np.zeros(bits, np.float32)
    mw, mb = w.copy(), b.copy()
    for _ in range(steps):
        pull = each * y / (1 + np.exp(np.clip(y * (x @ w + b), -30, 30)))
        mw = 0.9 * mw + x.T @ pull - 1e-5 * w
        mb = 0.9 * mb + pull.sum(0)
        w += 4 * mw
        b += mb
    right = (each * (y * (x @ w + b) > 0)).sum(0)
    weights = np.zeros((BUCKETS, bits), np.float32)
    weights[used] = w
    return LanguageModel(languages, codes, weights, b, np.clip(2 * right - 1, 0.01, 1))


def train(docs: DataFrame, per_language: int = 400) -> LanguageModel:
    """Train on ``text`` and ``lang`` of about ``per_language`` documents of each language.

    Rows without text, without a letter or without language are left out.
    The sample is chosen by a hash of the text and of ``doc_id``; only its
    n-gram shares reach the driver.
    """
    docs = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    totals = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not totals:
        return fit([])
    limits = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, sample_limit(per_language, n))])
    sample = docs.where(sample_hash("doc_id", "text") <= limits[F.col("lang")])

    @F.udf("struct<at:binary,value:binary>")
    def shares(text):
        if not has_letter(text):
            return None
        found = ngram_shares(text)
        at = np.flatnonzero(found)
        return at.astype("<u2").tobytes(), found[at].astype("<f4").tobytes()

    rows = sample.select("doc_id", "lang", shares("text").alias("x")).where("x is not null").collect()
    return fit([(r["lang"], np.frombuffer(r["x"]["at"], "<u2").astype(np.int64), np.frombuffer(r["x"]["value"], "<f4"))
                for r in sorted(rows, key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["lang"], r["x"]["at"], r["x"]["value"]))])


def decode(margins: np.ndarray, model: LanguageModel, close: float = 0.1) -> tuple[str, float, bool]:
    """The language of the nearest codeword, its score from 0 to 1, and whether the runner-up is within ``close``."""
    loss = np.log1p(np.exp(-np.clip(model.codes * margins, -30, 30))) @ model.reliability
    odds = np.exp(loss.min() - loss)
    odds /= odds.sum()
    order = np.argsort(-odds, kind="stable")
    ambiguous = len(order) > 1 and odds[order[0]] - odds[order[1]] < close
    return model.languages[order[0]], float(odds[order[0]]), bool(ambiguous)


def predict(text: str | None, model: LanguageModel) -> tuple[str, float, bool]:
    if not text or not model.languages or not has_letter(text):
        return UNKNOWN, 0.0, False
    shares = ngram_shares(text)
    at = np.flatnonzero(shares)
    return decode(shares[at].astype(np.float32) @ model.weights[at] + model.bias, model)


def language(text: str | Column, model: LanguageModel) -> Column:
    """Predict the language of each whole text: ``lang_pred``, ``score`` and ``ambiguous``.

    Texts that are NULL or hold no letter are ``und`` with score 0, and so is
    every text if the model saw no labelled document.
    """
    shared = None

    def label(texts: pa.Array) -> pa.Array:
        names, scores, close = zip(*(predict(t.as_py(), shared.value) for t in texts)) if len(texts) else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                           pa.array(close, pa.bool_())], ["lang_pred", "score", "ambiguous"])

    from pyspark.sql import SparkSession
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)
    label.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(label, "struct<lang_pred:string,score:double,ambiguous:boolean>")(text)
