"""Similar sets of terms meet in buckets, and hardly any others do."""

import random

import pytest

from rxpulse.llm.ngram_join import Alike
from rxpulse.operators import analytics, similar_sets

LIKE = Alike(part=80)


def common_word_sets(count, seed=5):
    """Made-up posts of 5 to 60 words, all from the same 300."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    return [rng.sample(words[:100], k=min(n, 100) // 2) + rng.sample(words[100:], k=n - n // 2)
            for n in (rng.randint(5, 60) for _ in range(count))]


def test_common_words_bring_few_sets_together(spark):
    sets = spark.createDataFrame(list(enumerate(common_word_sets(4000))), "node long, terms array<string>")
    assert similar_sets.shared_buckets(sets, LIKE).count() < 4000


@pytest.mark.parametrize("dense", [20, 160])
def test_no_similar_pair_is_lost(spark, dense):
    rng = random.Random(11)
    sets = []
    for base in common_word_sets(150):
        sets.append(set(base))
        for _ in range(3):  # up to the most changes that leave 80% of the terms shared, and one more
            changed = set(rng.sample(sorted(base), len(base) - rng.randint(0, len(base) // 9 + 1)))
            sets.append(changed | {f"new{rng.random()}" for _ in range(rng.randint(0, len(base) // 9 + 1))})
    rows = [(i, f"c{i}", " ".join(sorted(s)).replace(".", "x").replace("-", "y")) for i, s in enumerate(sets) if len(s) >= 5]
    texts = [(i, set(t.split())) for i, _, t in rows]
    want = {(i, j) for i, a in texts for j, b in texts if i < j and 5 * len(a & b) >= 4 * len(a | b)}
    df = spark.createDataFrame(rows, "id long, channel_name string, message_text string")
    got = [(r["id_a"], r["id_b"]) for r in analytics.near_duplicate_posts(df, dense=dense).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 200
