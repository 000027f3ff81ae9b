"""Phrase mining, byte-level tokens and ranked search against plain Python, on small rows that the tests make up."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rxpulse.llm import ball_search, byte_tokens, collocations, counting_filter

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def odd_documents(count=300):
    r = random.Random(5)
    words = ["The", "new", "york", "times", "of", "été", "日本", "x2", "a", "big", "apple"]
    rows = [(i, "".join(r.choice(words) + r.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(r.choice([1, 20, 90]))),
             r.choice(["en", "fr", None])) for i in range(count)]
    return rows + [(7, None, "en"), (8, "", None), (9, " \n.", "fr"), (None, "new york times", "en"), *rows[:9]]


def documents(spark, rows):
    # Columns of the user's own with the names that the operators use inside.
    return spark.createDataFrame([(*r, 1, 2, "x") for r in rows], "doc_id long, text string, lang string, size long, ids long, key string")


def plain_phrases(rows, least, top):
    counts, out = defaultdict(Counter), []
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        n = sum(v for k, v in found.items() if len(k) == 1)
        often = {k: v for k, v in found.items() if len(k) > 1 and v >= least}
        covered = {k[a:b] for k, v in often.items() for a in range(len(k)) for b in range(a + 2, len(k) + 1)
                   if b - a < len(k) and v >= often[k[a:b]]}
        ranked = []
        for k, a in often.items():
            if k not in covered:
                score, cut = min((1000 * a * n // (found[k[:i]] * found[k[i:]]), i) for i in range(1, len(k)))
                ranked.append((-score, -a, " ".join(k).encode(), found[k[:cut]], found[k[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.mark.parametrize("least,top", [(5, 40), (30, 2000)])
def test_phrases_equal_a_plain_count(spark, least, top):
    rows = odd_documents()
    got = collocations.phrases_by_language(documents(spark, rows), least, top=top).collect()
    want = plain_phrases(rows, least, top)
    assert want and sorted(map(tuple, got)) == want


def test_no_documents_have_no_phrases(spark):
    assert collocations.phrases_by_language(documents(spark, [])).isEmpty()


def test_pairs_are_first_counted_by_one_number(spark):
    docs = documents(spark, [(1, "a b c a b", "en"), (2, "a b. c", "en"), (3, None, "en"), (4, "", "en")]).select("lang", "text")
    ids = {r["word"]: r["id"] for r in collocations.count_words(docs, 0).collect()}
    words = counting_filter.members(spark.createDataFrame([([i],) for i in ids.values()], "ids array<long>"))
    numbers = collocations.common_pairs(docs, 0, words, 4, 3)
    assert [(len(r["ids"]), r["n"]) for r in numbers.collect()] == [(1, 3)]
    known = counting_filter.members(numbers)
    pairs = np.array([[ids["a"], ids["b"]], [ids["b"], ids["c"]]]).T.copy().view(np.uint64)
    assert known.has(pairs).tolist() == [True, False]
    assert [(r["ids"], r["n"]) for r in collocations.count_phrases(docs, 0, 5, known, 4, 3).collect()] == [([ids["a"], ids["b"]], 3)]


def test_counting_filter_keeps_ngrams_apart():
    r = np.random.default_rng(1)
    grams = r.integers(0, 4, (3, 5000)).astype(np.uint64)
    assert (counting_filter.permuted(counting_filter.permuted(grams)) == grams).all()
    held, counts = counting_filter.tally(counting_filter.permuted(grams), np.ones(5000, np.int64))
    got = dict(zip(map(tuple, counting_filter.permuted(held).T.tolist()), counts.tolist()))
    assert got == Counter(map(tuple, grams.T.tolist())) and len(got) == held.shape[1]
    # N-grams with equal first numbers in turn.
    clash = np.array([[5, 5, 5, 5], [1, 2, 1, 2]], np.uint64)
    assert counting_filter.tally(clash, np.ones(4, np.int64))[1].tolist() == [2, 2]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_tokens.BYTE_VOCABULARY)


def difficult_texts():
    r = random.Random(3)
    letters = ["ab", "etaoinsrh", " ", "\n ", "=-", "aA", "0123", "é ", "日本語", "the", "ing "]
    made = ["".join(r.choice(a) for _ in range(r.choice([3, 50, 3000, 9000]))) for a in letters * 6]
    return made + ["", "x<|endoftext|> y  <|endoftext|>", "<|ENDOFTEXT|>", "  a   b\n\n c  ", "I'll don't ' s''s \x85   x", "letters" * 5000,
                   "word " * 40_000, "👩‍🔬 ½ ²"]


def test_byte_tokens_equal_the_library(spark, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    texts = difficult_texts()
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string").select(
        "doc_id", byte_tokens.token_ids("text", vocabulary).alias("ids"))
    got = {r["doc_id"]: r for r in rows.select("*", byte_tokens.token_text("ids", vocabulary).alias("back")).collect()}
    assert (got[-1]["ids"], got[-1]["back"]) == ([], "")
    for i, text in enumerate(texts):
        want = library.encode(text, add_special_tokens=False).ids
        assert got[i]["ids"] == want, text[:80]
        assert got[i]["back"] == library.decode(want, skip_special_tokens=False) == text


def test_tokens_are_emitted_once_stable(vocabulary):
    codes = byte_tokens.byte_tokenizer(vocabulary)
    r = random.Random(8)
    text = "".join(r.choice(["th", "e", "ing", "aaaa", "ation"]) for _ in range(20_000)).encode()
    encoder = byte_tokens.Encoder(codes.merges)
    early, held = [], 0
    for at in range(0, len(text), 700):
        early += encoder.feed(text[at:at + 700])
        held = max(held, len(encoder.held))
    assert held <= 2 * encoder.window and len(early) > 1000
    assert early + encoder.finish() == codes.merges.apply(text)


def test_bytes_that_are_no_text_decode_like_the_library(vocabulary):
    library = Tokenizer.from_file(vocabulary)
    r = random.Random(4)
    for _ in range(200):
        ids = [r.randrange(50257) for _ in range(r.randrange(12))]
        assert byte_tokens.byte_tokenizer(vocabulary).decode(np.array(ids, np.int32)) == library.decode(ids, skip_special_tokens=False)


def test_lookahead_covers_every_change():
    # A made-up merge list in which one more byte at the end changes tokens far before it.
    merges = [(b"a", b"b"), (b"b", b"a"), (b"ab", b"a"), (b"ba", b"b"), (b"aba", b"bab")]
    ids = {bytes([b]): b for b in range(256)} | {a + b: 256 + i for i, (a, b) in enumerate(merges)}
    codes = byte_tokens.Merges(merges, ids)

    def borders(data):
        return set(np.cumsum([codes.sizes[i] for i in codes.apply(data)]).tolist())

    r = random.Random(2)
    for _ in range(3000):
        text = "".join(r.choice("ab") for _ in range(r.randrange(1, 40))).encode()
        more = text + "".join(r.choice("ab") for _ in range(r.randrange(1, 9))).encode()
        changed = {b for b in borders(text) ^ borders(more) if b < len(text)}
        assert all(len(text) - b <= codes.lookahead for b in changed)


def plain_search(rows, queries, top):
    terms = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t, _ in rows]
    terms = [(i, c, sum(c.values())) for i, c in terms if c]
    total, holding = sum(n for _, _, n in terms), Counter(w for _, c, _ in terms for w in c)
    found = []
    for item, text in queries:
        weight = {w: math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * holding[w] + 1)))
                  for w in set(TERM.findall((text or "").translate(LOWER)))}
        scores = sorted((-sum(v * (10**9 * c[w] // (1000 * c[w] + 8 * (10 + 90 * n * len(terms) // total))) for w, v in weight.items() if w in c),
                         math.inf if i is None else i) for i, c, n in terms)
        found += [(item, k + 1, None if i == math.inf else i, -s) for k, (s, i) in enumerate(scores[:top]) if s < 0]
    return found


@pytest.mark.parametrize("block", [2000, 3])
def test_search_equals_scoring_everything(spark, block):
    r = random.Random(9)
    rows = odd_documents(700)
    words = [f"w{i}" for i in range(400)]
    rows += [(1000 + i, " ".join(r.choices(words, k=r.choice([5, 60]))), None) for i in range(900)]
    queries = [(1, "New York times"), (2, "w3 w17 w200 w200 apple"), (3, None), (4, "!?"), (5, "unheard"), (6, rows[1000][1]), (7, "a")]
    got = ball_search.best_documents(documents(spark, rows), spark.createDataFrame(queries, "item_id long, text string"), block=block)
    want = plain_search(rows, queries, 10)
    assert len(want) > 30 and sorted(map(tuple, got.collect()), key=lambda x: x[:2]) == want


def test_search_without_documents_or_queries(spark):
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ball_search.best_documents(documents(spark, []), queries).isEmpty()
    assert ball_search.best_documents(documents(spark, odd_documents()), queries.limit(0)).isEmpty()


def test_far_balls_are_not_opened():
    # Ten made-up kinds of documents, each with 20 terms of its own and slightly different values.
    r = np.random.default_rng(6)
    size, terms = 4096, 200
    own = np.arange(20) + 20 * (np.arange(size) % 10)[:, None]
    vectors = ball_search.Vectors(own.ravel(), r.integers(900, 1000, own.size), np.arange(0, own.size + 1, 20))
    weights = np.full(terms, 5000)
    tree = ball_search.BallTree(vectors, weights)
    best: list = []
    query = np.unique(own[17])
    assert tree.search(query, weights, np.arange(size), best, 10) < size // 2
    dense = np.zeros(terms, np.int64)
    dense[query] = 5000
    scores = vectors.times(dense)
    assert sorted(best, reverse=True) == [(int(scores[i]), -i) for i in sorted(range(size), key=lambda i: (-scores[i], i))[:10]]
