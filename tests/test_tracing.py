"""Forward chains, campaigns, prices and volume alerts against plain Python over the same rows."""

import datetime as dt
import re
import statistics
from collections import Counter, defaultdict

import pytest

from rxpulse.operators import campaigns, forwards, prices, sharing, volume_alerts
from rxpulse.plans import inspection, runs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def posts(spark, folder):
    return spark.read.parquet(f"{folder}/channel_posts.parquet").collect()


def python_chains(rows):
    chats = {r["chat_id"] for r in rows}
    by_place = defaultdict(list)
    for r in rows:
        if r["message_date"] and r["message_text"]:
            by_place[r["chat_id"], r["message_text"]].append(r)
    source, forwards_ = {}, {}
    for r in rows:
        named = re.fullmatch(r"PeerChannel\(channel_id=([0-9]+)\)", r["forward_from"] or "")
        chat = int("-100" + named[1]) if named else None
        if chat not in chats or chat is None:
            continue
        forwards_[r["id"]] = r
        earlier = [s for s in by_place[chat, r["message_text"]] if r["message_date"]
                   and (s["message_date"], s["id"]) < (r["message_date"], r["id"])]
        if earlier:
            source[r["id"]] = max(earlier, key=lambda s: (s["message_date"], s["id"]))
    out = set()
    for i, r in forwards_.items():
        last, hops = r, 1
        while last["id"] in source:
            last = source[last["id"]]
            hops += last["id"] in forwards_
        first = source.get(i)
        out.add((i, r["chat_id"], first and first["id"], last["id"], last["chat_id"], hops, last["forward_from"] is None))
    return out


def test_forward_chains(spark, folder):
    rows = spark.read.parquet(f"{folder}/forwarded_posts.parquet").collect()
    got = [tuple(r) for r in inspection.forward_chains(spark, folder).select(
        "id", "chat_id", "source_id", "origin_id", "origin_chat_id", "hops", "traced").collect()]
    assert len(got) == len(set(got)) and set(got) == python_chains(rows)


def test_long_chain_and_same_second(spark):
    # Made-up posts: one text handed on 40 times between two channels, two of them in the same second.
    start = dt.datetime(2025, 1, 1)
    rows = [(i, -1001 if i % 2 else -1002, "sale", start + dt.timedelta(days=i // 2),
             None if i == 0 else f"PeerChannel(channel_id={2 if i % 2 else 1})") for i in range(40)]
    rows += [(90, -1001, "", start, "PeerChannel(channel_id=2)"), (91, -1001, "sale", None, "PeerChannel(channel_id=2)"),
             (92, -1003, "sale", start, "PeerChannel(channel_id=2)\n"), (93, None, None, None, None)]
    df = spark.createDataFrame(rows, "id long, chat_id long, message_text string, message_date timestamp_ntz, forward_from string")
    got = {tuple(r) for r in forwards.forward_chains(df).select(
        "id", "chat_id", "source_id", "origin_id", "origin_chat_id", "hops", "traced").collect()}
    assert got == python_chains(df.collect())
    assert (39, -1001, 38, 0, -1002, 39, True) in got


def python_campaigns(rows, min_terms=5):
    sets = {r["id"]: frozenset(re.findall(r"[^\W_]+", (r["message_text"] or "").lower()))
            for r in rows if r["channel_name"] is not None}
    sets = {i: s for i, s in sets.items() if len(s) >= min_terms}
    above = {i: i for i in sets}

    def top(i):
        while above[i] != i:
            i = above[i]
        return i

    ids = sorted(sets, key=lambda i: len(sets[i]))
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if 5 * len(sets[a]) < 4 * len(sets[b]):
                break
            if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) and top(a) != top(b):
                above[max(top(a), top(b))] = min(top(a), top(b))
    groups = defaultdict(list)
    for r in rows:
        if r["id"] in sets:
            groups[top(r["id"])].append(r)
    out = {}
    for key, members in groups.items():
        names = {m["channel_name"] for m in members}
        if len(names) > 1:
            dates = [m["message_date"] for m in members if m["message_date"]]
            first = min(members, key=lambda m: (m["message_date"] is None, m["message_date"] or dt.datetime.min, m["id"]))
            out[key] = (len(members), sorted(names), min(dates, default=None), max(dates, default=None), first["channel_name"])
    return out


def test_advert_campaigns(spark, folder, posts):
    got = {r["campaign_id"]: tuple(r)[1:] for r in inspection.advert_campaigns(spark, folder).select(
        "campaign_id", "messages", "channels", "first_posted", "last_posted", "first_channel").collect()}
    assert got == python_campaigns(posts)


def test_reworded_adverts_of_every_length(spark):
    # Made-up adverts: long and short ones, each with many variants that swap a few words.
    rows, n = [], 0
    for size in (5, 9, 10, 31, 32, 33, 39, 40, 41, 50, 51, 120):
        for variant in range(size // 5 + 3):
            words = [f"w{size}x{k}" for k in range(size)]
            words[variant % size] = f"v{variant}"
            if variant % 3 == 0:
                words = words[:-(size // 9) or None]
            n += 1
            rows.append((n, f"c{n % 3}", " ".join(words), dt.datetime(2025, 1, 1)))
    df = spark.createDataFrame(rows, "id long, channel_name string, message_text string, message_date timestamp_ntz")
    for dense in (10, 40):
        got = {r["campaign_id"]: r["messages"] for r in campaigns.advert_campaigns(df, dense=dense).collect()}
        assert got == {k: v[0] for k, v in python_campaigns(df.collect()).items()}


def test_posting_volume_alerts(spark, folder, posts):
    counts = Counter((r["channel_name"], r["message_date"].date()) for r in posts if r["channel_name"] is not None and r["message_date"])
    last = max(day for _, day in counts)
    want = {}
    for name in {n for n, _ in counts}:
        day = min(d for n, d in counts if n == name)
        series = [counts[name, day + dt.timedelta(days=k)] for k in range((last - day).days + 1)]
        for k in range(28, len(series)):
            mean, spread = statistics.fmean(series[k - 28:k]), statistics.stdev(series[k - 28:k])
            if abs(series[k] - mean) > 3 * spread:
                want[name, day + dt.timedelta(days=k)] = (series[k], round(mean, 6), round(spread, 6), "spike" if series[k] > mean else "drop")
    got = {(r["channel_name"], r["day"]): (r["messages"], round(r["expected"], 6), round(r["spread"], 6), r["kind"])
           for r in runs.posting_volume_alerts(spark, folder).collect()}
    assert got == want


def test_silence_after_steady_posting_is_a_drop(spark):
    rows = [("a", dt.datetime(2025, 1, 1) + dt.timedelta(days=d)) for d in range(28)] + [("b", dt.datetime(2025, 1, 29))]
    df = spark.createDataFrame(rows, "channel_name string, message_date timestamp_ntz")
    assert [tuple(r) for r in volume_alerts.posting_volume_alerts(df).collect()] == [
        ("a", dt.date(2025, 1, 29), 0, 1.0, 0.0, "drop")]


def test_medicine_offers(spark):
    cases = {"Aspirin 1,250.50etb": 1250.5, "aspirin 12,3450 ETB": 3450.0, "ASPIRIN 1234,567 Etb": 234567.0, "aspirin 7\nETB": 7.0,
             "aspirin 5 ETB or 6 ETB": None, "aspirin, ibuprofen 5 ETB": None, "aspirin ETB": None, "5 ETB": None}
    df = spark.createDataFrame([(k, k) for k in cases] + [(None, None)], "channel_name string, message_text string")
    got = {r["channel_name"]: r["price"] for r in prices.medicine_offers(df).collect()}
    assert got == {k: v for k, v in cases.items() if v is not None}


def test_medicine_price_medians(spark):
    rows = [("a", f"penicillin {p} ETB") for p in (4, 1, 3, 2)] + [(None, "penicillin 9 ETB")]
    df = spark.createDataFrame(rows, "channel_name string, message_text string")
    got = {r["channel_name"]: r.asDict() for r in prices.medicine_price_comparison(df).collect()}
    assert got["a"] == {"medicine": "penicillin", "channel_name": "a", "offers": 4, "min_price": 1.0, "median_price": 2.0,
                        "max_price": 4.0, "market_median": 3.0}
    assert got[None]["offers"] == 1 and got[None]["median_price"] == 9.0


def test_shared_copy_names_nobody(spark):
    # Made-up handles and numbers.
    texts = {"call +251 911-234-567 now": "call [phone] now", "@abcd @abcde_1!": "@abcd @user!", "12345678": "12345678",
             "1234567890123456": "1234567890123456", "123456789,": "[phone],", "123  456789012": "123  [phone]", "": "", None: None}
    rows = [(i, "c", 7 if i % 2 else 2**60 + i, 7, t) for i, t in enumerate(texts)] + [(99, "c", None, None, "x")]
    df = spark.createDataFrame(rows, "id long, channel_name string, sender_id long, chat_id long, message_text string").selectExpr(
        "*", "timestamp_ntz'2025-01-01' AS message_date", "true AS has_media", "'x' AS media_type")
    one, two, other = ({r["id"]: r for r in sharing.pseudonymised(df, s).collect()} for s in ("made-up", "made-up", "another"))
    assert [one[i]["message_text"] for i in range(len(texts))] == list(texts.values())
    keys = [one[i]["sender_key"] for i in one]
    assert [k is None for k in keys] == [r[2] is None or r[2] == r[3] for r in rows]
    real = [k for k in keys if k]
    assert len(set(real)) == len(real) and one == two and not set(real) & {r["sender_key"] for r in other.values()}
    assert "made-up" not in sharing.pseudonymised(df, "made-up")._jdf.queryExecution().toString()
