"""Quality rules from line labels: a linear-chain conditional random field marks content and boilerplate.

Each line of a text is described by a few yes/no features.  A two-state
conditional random field, trained on lines of labelled documents, scores whole
label sequences; Viterbi decoding picks the best one.  A document is kept if
enough of its words lie in content lines and it passes the base rules on
length and repetition.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpulse.llm.ordering import sample_hash, sample_limit
from rxpulse.llm.words import WORD, repeated_window_words, slices, word_hashes

SYMBOLS = "#*$%&|<>"
FEATURES = ("always", "under 4 words", "over 3% symbols", "mostly upper case", "seen above", "few distinct words",
            "separators", "exclamations", "ends a sentence", "over 20% digits", "over 10% symbols")
RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_lines long, content_share double, base_failed boolean, kept boolean")

_WORD = re.compile(WORD)
_NOT_SYMBOL = re.compile("[^" + re.escape(SYMBOLS) + "]+")
_NOT_UPPER = re.compile(r"[^A-ZÀ-ÖØ-Þ]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")


@dataclass(frozen=True)
class LineModel:
    """Weights for boilerplate against content per feature, and for each pair of neighbouring labels."""

    weights: tuple[float, ...]
    change: tuple[tuple[float, float], tuple[float, float]]


def line_features(text: str) -> tuple[list[int], list[int], int]:
    """Per line with a word: its features as bits and its word count; and how many such lines repeat an earlier one."""
    seen: set[str] = set()
    codes, sizes, repeats = [], [], 0
    for line in text.split("\n"):
        words = _WORD.findall(line)
        if not words:
            continue
        n, chars, symbols = len(words), len(line), len(_NOT_SYMBOL.sub("", line))
        again = line in seen
        repeats += again
        seen.add(line)
        codes.append(1 | (n < 4) << 1
                     | (100 * symbols > 3 * chars) << 2
                     | (2 * len(_NOT_UPPER.sub("", line)) > chars) << 3
                     | again << 4
                     | (n > 7 and 2 * len(set(words)) < n) << 5
                     | (5 * (line.count("|") + line.count("\t")) > n) << 6
                     | (4 * line.count("!") > n) << 7
                     | (line.rstrip()[-1:] in ".!?:;\"'") << 8
                     | (5 * len(_NOT_DIGIT.sub("", line)) > chars) << 9
                     | (10 * symbols > chars) << 10)
        sizes.append(n)
    return codes, sizes, repeats


def viterbi(codes: list[int], model: LineModel, doubt: float = 2.0) -> list[int]:
    """The best label per line: 1 for boilerplate, 0 for content; ties go to content.

    ``doubt`` is the score against starting with boilerplate: one unusual line
    is no reason to lose a text.
    """
    score = {c: sum(w for k, w in enumerate(model.weights) if c >> k & 1) for c in set(codes)}
    (stay0, to1), (to0, stay1) = model.change
    best0, best1, back = 0.0, -doubt, []
    for i, c in enumerate(codes):
        if i:
            from0, from1 = best1 + to0 > best0 + stay0, best1 + stay1 > best0 + to1
            best0, best1 = (best1 + to0 if from0 else best0 + stay0), (best1 + stay1 if from1 else best0 + to1)
            back.append((from0, from1))
        best1 += score[c]
    label = int(best1 > best0)
    labels = [label]
    for step in reversed(back):
        label = int(step[label])
        labels.append(label)
    return labels[::-1]


def fit(sequences: list[tuple[list[int], int]], steps: int = 200, window: int = 16) -> LineModel:
    """Fit the field to ``(line features, label)`` sequences by gradient ascent on the conditional likelihood.

    Sequences are cut into windows of ``window`` lines.  Without sequences all
    weights are 0, which makes every line content.
    """
    cut = [(c[i:i + window], y) for c, y in sequences for i in range(0, len(c), window)]
    n = len(FEATURES)
    if not cut:
        return LineModel((0.0,) * n, ((0.0, 0.0), (0.0, 0.0)))
    codes = np.zeros((len(cut), window), np.int64)
    for i, (c, _) in enumerate(cut):
        codes[i, :len(c)] = c
    here = codes > 0  # every line has the first feature
    x = (codes[..., None] >> np.arange(n) & 1).astype(float)
    y = np.array([label for _, label in cut])
    share = np.clip(y.mean(), 0.01, 0.99)
    weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share))  # both labels count alike
    w, t = np.zeros(n), np.zeros((2, 2))
    lines, each = x[here], np.broadcast_to(weight[:, None], here.shape)[here]
    both = here[:, 1:] & here[:, :-1]
    total = (weight[:, None] * here).sum()
    momentum = [np.zeros(n), np.zeros((2, 2))]
    for _ in range(steps):
        e = np.zeros((len(cut), window, 2))
        e[here, 1] = lines @ w
        ahead, behind = e.copy(), np.zeros_like(e)
        for k in range(1, window):
            ahead[:, k] += np.logaddexp(ahead[:, k - 1, :1] + t[0], ahead[:, k - 1, 1:] + t[1])
        for k in range(window - 2, -1, -1):
            after = e[:, k + 1] + behind[:, k + 1]
            after = np.logaddexp(after[:, :1] + t[:, 0], after[:, 1:] + t[:, 1])
            behind[:, k] = np.where(here[:, k + 1, None], after, 0.0)
        mass = ahead + behind
        norm = np.logaddexp(mass[:, :1, 0], mass[:, :1, 1])
        one = np.exp(mass[..., 1] - norm)
        gw = (each * (y[:, None] - one)[here]) @ lines / total - 0.002 * w
        pair = np.exp(ahead[:, :-1, :, None] + t + (e + behind)[:, 1:, None, :] - norm[..., None, None]) * both[..., None, None]
        seen = np.zeros((2, 2))
        for label in (0, 1):
            seen[label, label] = (weight[:, None] * both)[y == label].sum()
        gt = (seen - np.einsum("i,ikab->ab", weight, pair)) / total - 0.02 * t
        for p, g, m in ((w, gw, momentum[0]), (t, gt, momentum[1])):
            m *= 0.9
            m += g
            p += 0.5 * m
    return LineModel(tuple(w.tolist()), tuple(map(tuple, t.tolist())))


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> LineModel:
    """Train on about ``sample`` labelled documents, chosen by a hash of ``doc_id``.

    ``labels`` holds ``doc_id`` and ``quality``; lines of documents of quality
    1 count as content, those of quality 0 as boilerplate.  Only features of
    the sampled lines reach the driver.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    total = labels.count()
    if not total:
        return fit([])
    chosen = labels.where(sample_hash("doc_id") <= sample_limit(sample, total))

    @F.udf("array<int>")
    def features(text):
        return line_features(text or "")[0]

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", features("text").alias("codes")).collect())
    return fit([(r["codes"], 1 - r["quality"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["quality"]))])


def line_quality(text: str | Column, model: LineModel, least_share: float = 0.5) -> Column:
    """Judge each text: word, symbol and repetition counts, the share of words in content lines, and ``kept``.

    A text fails the base rules with under 10 words, or if over 20% of its
    words lie in 5-word windows that it holds twice or more.  NULL counts as
    an empty text: it has no words and is not kept.
    """
    def judge(texts: pa.Array) -> pa.Array:
        rows = {k: [] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
                                "content_share", "base_failed", "kept")}
        for part in slices(texts):
            words, starts = word_hashes(part)
            repeated = repeated_window_words(words, starts, 5).tolist()
            for value, n, again in zip(part.to_pylist(), np.diff(starts).tolist(), repeated):
                value = value or ""
                codes, sizes, same_lines = line_features(value)
                content = sum(s for s, label in zip(sizes, viterbi(codes, model)) if not label) if codes else 0
                share = content / n if n else 0.0
                failed = n < 10 or 100 * again > 20 * n
                for k, v in zip(rows, (n, _visible(value), sum(map(value.count, SYMBOLS)), same_lines, again, len(codes),
                                       share, failed, not failed and share >= least_share)):
                    rows[k].append(v)
        kinds = [pa.int64()] * 6 + [pa.float64(), pa.bool_(), pa.bool_()]
        return pa.StructArray.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), kinds)], list(rows))

    judge.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(judge, f"struct<{RESULT.replace(' ', ':').replace(',:', ',')}>")(text)


def _visible(value: str) -> int:
    return len(value) - sum(map(value.count, " \t\n\v\f\r"))
