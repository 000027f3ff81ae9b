"""Queries without reference SQL, checked against plain-Python versions.

The Python versions collect the (small) test tables and compute the same
results row by row: exact counts for the approximate queries, all pairs for
near duplicates, chain walking for reply threads, ``json`` parsing for the
lake checks.
"""

import json
import math
import re
from collections import Counter, defaultdict

import pytest

from rxpulse import lexicons
from rxpulse.plans import inspection, runs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def posts(spark, sf001):
    return spark.read.parquet(f"{sf001}/channel_posts.parquet").collect()


def test_approx_distinct_senders_within_tolerance(spark, sf001, posts):
    exact = defaultdict(set)
    counts = Counter()
    for p in posts:
        counts[p["channel_name"]] += 1
        if p["sender_id"] is not None:
            exact[p["channel_name"]].add(p["sender_id"])
    got = {r["channel_name"]: r for r in inspection.approx_distinct_senders(spark, sf001).collect()}
    assert set(got) == set(counts)
    for channel, row in got.items():
        want = len(exact[channel])
        assert row["messages"] == counts[channel]
        assert abs(row["approx_senders"] - want) <= max(2, 0.05 * want)
        if want == 0:
            assert row["approx_senders"] == 0


def test_length_quantiles_within_rank_tolerance(spark, sf001, posts):
    lengths = defaultdict(list)
    for p in posts:
        if p["message_text"] is not None:
            lengths[p["channel_name"]].append(len(p["message_text"]))
    for row in inspection.message_length_quantiles(spark, sf001).collect():
        values = sorted(lengths[row["channel_name"]])
        n = len(values)
        assert row["messages"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{col} is not a length of the group"
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def _terms(text):
    return set(re.findall(r"[^\W_]+", text.lower())) if text else set()


def test_near_duplicates_recall_and_precision(spark, sf001, posts):
    sets = [(p["id"], p["channel_name"], _terms(p["message_text"])) for p in posts
            if p["channel_name"] is not None]
    sets = [s for s in sets if len(s[2]) >= 5]
    by_term = defaultdict(list)
    for i, (_, _, terms) in enumerate(sets):
        for t in terms:
            by_term[t].append(i)
    truth = set()
    for i, (id_a, ch_a, ta) in enumerate(sets):
        seen = set()
        for t in ta:
            seen.update(j for j in by_term[t] if j > i)
        for j in seen:
            id_b, ch_b, tb = sets[j]
            if ch_a != ch_b and len(ta & tb) / len(ta | tb) >= 0.8:
                truth.add((min(id_a, id_b), max(id_a, id_b)))
    got = {(r["id_a"], r["id_b"]): r for r in inspection.near_duplicate_posts(spark, sf001).collect()}
    assert truth, "the test data holds copied posts"
    assert len(truth & set(got)) >= 0.95 * len(truth)
    assert all(r["similarity"] >= 0.7 and r["channel_a"] != r["channel_b"] for r in got.values())


def test_reply_threads_match_chain_walk(spark, sf001, posts):
    parent = {}
    ids = {p["message_id"] for p in posts}
    for p in posts:
        r = p["reply_to_msg_id"]
        parent[p["message_id"]] = r if r in ids else None

    def walk(m):
        seen, depth = set(), 0
        while parent[m] is not None:
            if m in seen:
                return None, None
            seen.add(m)
            m, depth = parent[m], depth + 1
        return m, depth

    roots = {m: walk(m) for m in parent}
    sizes = Counter(r for r, _ in roots.values() if r is not None)
    got = {r["message_id"]: r for r in inspection.reply_threads(spark, sf001).collect()}
    assert len(got) == len(posts)
    for m, (root, depth) in roots.items():
        row = got[m]
        assert row["parent_message_id"] == parent[m]
        assert (row["root_message_id"], row["depth"]) == (root, depth)
        assert row["thread_size"] == (sizes[root] if root is not None else None)


def test_reply_threads_cycles_and_long_chains(spark):
    # Made-up ids: a chain of 40, a 3-cycle with a tail, and a reply to an unknown id.
    rows = [(1, None)] + [(i, i - 1) for i in range(2, 41)]
    rows += [(100, 102), (101, 100), (102, 101), (103, 102), (200, 999)]
    df = spark.createDataFrame(rows, "message_id long, reply_to_msg_id long")
    from rxpulse.operators import analytics
    got = {r["message_id"]: r for r in analytics.reply_threads(df).collect()}
    assert (got[40]["root_message_id"], got[40]["depth"], got[40]["thread_size"]) == (1, 39, 40)
    for m in (100, 101, 102, 103):
        assert got[m]["root_message_id"] is None and got[m]["depth"] is None and got[m]["thread_size"] is None
    assert (got[200]["parent_message_id"], got[200]["root_message_id"], got[200]["depth"]) == (None, 200, 0)


def _loadable(path):
    name = path.rsplit("/", 1)[-1]
    return name.endswith(".json") and not name.startswith(("_", "."))


def _array(content):
    try:
        data = json.loads(content)
    except ValueError:
        return None
    return data if isinstance(data, list) else None


@pytest.fixture(scope="module")
def lake(spark, sf001):
    return spark.read.parquet(f"{sf001}/lake_files.parquet").collect()


def test_lake_validation_matches_json_module(spark, sf001, lake):
    def truthy(v):
        return v not in (None, False, 0, "", [], {})

    want = {}
    for f in lake:
        if not f["file_path"].endswith(".json"):
            continue
        items = _array(f["content"])
        if items is None:
            want[f["file_path"]] = (False, 0, 0, 0)
            continue
        required = ("message_id", "message_text", "message_date", "channel_name")
        media = sum(1 for m in items if isinstance(m, dict) and truthy(m.get("has_media")) and truthy(m.get("media_path")))
        missing = sum(1 for m in items if not isinstance(m, dict) or any(k not in m for k in required))
        want[f["file_path"]] = (True, len(items), media, missing)
    got = {r["file_path"]: (r["is_valid"], r["messages"], r["with_media_path"], r["missing_keys"])
           for r in inspection.lake_validation(spark, sf001).collect()}
    assert got == want


def test_lake_rejects_match_json_module(spark, sf001, lake):
    limits = dict([("chat_title", 500), ("media_path", 500), ("forward_from", 500), ("sender_username", 100),
                   ("sender_first_name", 100), ("sender_last_name", 100), ("media_type", 100),
                   ("channel_name", 100)])
    want = {}
    for f in lake:
        if not _loadable(f["file_path"]):
            continue
        for pos, m in enumerate(_array(f["content"]) or []):
            if not isinstance(m, dict):
                want[(f["file_path"], pos)] = ["not_an_object"]
                continue
            reasons = []
            if m.get("message_id") is None:
                reasons.append("missing_message_id")
            for k in ("message_id", "chat_id", "sender_id", "reply_to_msg_id"):
                v = m.get(k)
                if v is not None and (isinstance(v, bool) or not isinstance(v, int)):
                    reasons.append(f"bad_type:{k}")
            if m.get("has_media") is not None and not isinstance(m.get("has_media"), bool):
                reasons.append("bad_type:has_media")
            for k, limit in limits.items():
                v = m.get(k)
                if v is not None and len(v if isinstance(v, str) else json.dumps(v)) > limit:
                    reasons.append(f"too_long:{k}")
            if reasons:
                want[(f["file_path"], pos)] = reasons
    got = {(r["file_path"], r["position"]): r["reasons"] for r in runs.lake_row_rejects(spark, sf001).collect()}
    assert got == want


def test_lake_edits_match_json_module(spark, sf001, lake):
    seen = defaultdict(list)
    for f in sorted(lake, key=lambda f: f["file_path"]):
        if not _loadable(f["file_path"]):
            continue
        for pos, m in enumerate(_array(f["content"]) or []):
            if isinstance(m, dict) and isinstance(m.get("message_id"), int) and not isinstance(m.get("message_id"), bool):
                seen[m["message_id"]].append((f["file_path"], pos, m))
    want = {}
    for mid, items in seen.items():
        texts = {m.get("message_text") for _, _, m in items if isinstance(m.get("message_text"), str)}
        if len(texts) >= 2:
            first = min(items, key=lambda x: (x[0], x[1]))
            want[mid] = (len(texts), len(items), min(i[0] for i in items), max(i[0] for i in items),
                         first[2].get("channel_name"))
    got = {r["message_id"]: (r["versions"], r["occurrences"], r["first_file"], r["last_file"], r["channel_name"])
           for r in inspection.lake_message_edits(spark, sf001).collect()}
    assert got == want


def test_image_scores_match_python(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/image_detections.parquet").collect()
    conf = {r["id"]: r for r in inspection.image_class_confidence(spark, sf001).collect()}
    rel = {r["id"]: r for r in inspection.image_medical_relevance(spark, sf001).collect()}
    for r in rows:
        boxes = r["detection_results"] or []
        by_class = defaultdict(list)
        for b in boxes:
            if b["class_name"] is not None:
                by_class[b["class_name"]].append(b["confidence"])
        want = {k: sum(v) / len(v) for k, v in by_class.items()}
        assert conf[r["id"]]["confidence_scores"] == pytest.approx(want)
        assert conf[r["id"]]["total_detections"] == len(boxes)
        scores = [lexicons.OBJECT_WEIGHTS[b["class_name"]] * b["confidence"] for b in boxes
                  if b["class_name"] in lexicons.OBJECT_WEIGHTS]
        score = sum(scores) / len(scores) if scores else 0.0
        assert rel[r["id"]]["medical_score"] == pytest.approx(score)
        assert rel[r["id"]]["is_medical_content"] == (score > 0.5)


def _python_iso(text):
    import datetime as dt
    if not isinstance(text, str) or not re.match(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?"
                                                 r"(Z|[+-]\d{2}(:?\d{2})?)?$", text.strip()):
        return None
    try:
        value = dt.datetime.fromisoformat(text.strip())
    except ValueError:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


@pytest.mark.parametrize("by_channel", [False, True])
def test_batch_load_matches_python(spark, sf001, lake, posts, tmp_path, by_channel):
    import datetime as dt
    run_ts = dt.datetime(2026, 1, 10)
    rejected = {(r["file_path"], r["position"]) for r in runs.lake_row_rejects(spark, sf001).collect()}

    def key(m):
        channel = m.get("channel_name") if isinstance(m, dict) else m["channel_name"]
        return (channel, m["message_id"]) if by_channel else m["message_id"]

    stored = {key(p) for p in posts}
    next_id = max(p["id"] for p in posts)
    want = {}
    for f in sorted(lake, key=lambda f: f["file_path"]):
        if not _loadable(f["file_path"]):
            continue
        for pos, m in enumerate(_array(f["content"]) or []):
            if (f["file_path"], pos) in rejected or key(m) in stored or key(m) in want:
                continue
            next_id += 1
            forward = m.get("forward_from")
            want[key(m)] = (
                next_id, m.get("chat_id"), m.get("chat_title"), m.get("sender_id"), m.get("message_text"),
                _python_iso(m.get("message_date")), m.get("has_media"), m.get("media_path"),
                (forward if isinstance(forward, str) else json.dumps(forward)) if forward else None,
                _python_iso(m.get("scraped_at")), m.get("channel_name"), m)
    load = runs.insert_new_messages_by_channel if by_channel else runs.lake_batch_load
    table = load(spark, sf001, run_ts, out=str(tmp_path)).collect()
    new = {key(r): r for r in table if r["created_at"] == run_ts}
    assert len(table) == len(posts) + len(want)
    assert set(new) == set(want)
    for mid, w in want.items():
        r = new[mid]
        got = (r["id"], r["chat_id"], r["chat_title"], r["sender_id"], r["message_text"], r["message_date"],
               r["has_media"], r["media_path"], r["forward_from"], r["scraped_at"], r["channel_name"])
        assert got == w[:-1], mid
        assert json.loads(r["raw_data"]) == w[-1]


@pytest.mark.parametrize("chunk_rows", [4, 1024])
def test_near_duplicates_of_hot_groups_are_complete(spark, chunk_rows):
    """A widely copied text, a template with variants and copies inside one
    channel; with chunks of 4 every hot group is split, with 1024 none is."""
    from rxpulse.operators import analytics
    # Made-up advertisement texts for the test.
    ad = "fresh stock of amoxicillin capsules delivered today call now"
    rows = []
    for i in range(40):
        rows.append((i, f"ch{i % 5}", ad))
    for i in range(40, 70):
        rows.append((i, f"ch{i % 3}", ad + f" shop{i % 4}"))
    for i in range(70, 90):
        rows.append((i, "solo", "paracetamol syrup in stock at the pharmacy"))
    rows.append((90, "other", "paracetamol syrup in stock at the pharmacy"))
    rows.append((91, None, ad))
    rows.append((92, "ch1", "too few words here"))
    rows.append((93, "ch2", None))
    df = spark.createDataFrame(rows, "id bigint, channel_name string, message_text string")
    sets = [(i, ch, _terms(t)) for i, ch, t in rows if ch is not None and len(_terms(t)) >= 5]
    truth = {}
    for x in range(len(sets)):
        for y in range(x + 1, len(sets)):
            (ia, ca, ta), (ib, cb, tb) = sets[x], sets[y]
            s = len(ta & tb) / len(ta | tb)
            if ca != cb and s >= 0.8:
                truth[(min(ia, ib), max(ia, ib))] = s
    got = analytics.near_duplicate_posts(df, chunk_rows=chunk_rows).collect()
    pairs = [(r["id_a"], r["id_b"]) for r in got]
    assert len(pairs) == len(set(pairs)), "every pair is formed once"
    assert set(pairs) == set(truth)
    for r in got:
        assert r["id_a"] < r["id_b"] and r["channel_a"] != r["channel_b"]
        assert r["similarity"] == pytest.approx(truth[(r["id_a"], r["id_b"])])
