"""Operators that compare or place rows: repeats, near duplicates, mixing, shards, search and urls."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from prudentia.llm import mixing, neardups, resharding, search, suffixes, urls
from tests.llm.conftest import prose


def cut_plainly(rows: list[tuple], length: int, keep_first: bool) -> Counter:
    """Every string of ``length`` bytes compared with all others."""
    starts = defaultdict(list)
    for i, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - length + 1):
            starts[data[p : p + length]].append((i, p))
    out: Counter = Counter()
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            same = starts[data[p : p + length]]
            if len(same) > 1 and not (keep_first and min(same) == (i, p)):
                gone[p : p + length] = b"\1" * length
        spans = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        out[i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)] += 1
    return out


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeats_equal_plain_comparison(spark, monkeypatch, keep_first):
    monkeypatch.setattr(suffixes, "TOGETHER", 3)  # groups are dealt out, too
    rng = random.Random(2)
    shared = "".join(rng.choices("abc é", k=500))
    rows = [(i, "".join(rng.choices("xyz", k=rng.randint(0, 200))) + shared[rng.randint(0, 80) : rng.randint(200, 500)]) for i in range(40)]
    rows += [(200, "a" * 1500), (201, "ab" * 400), (202, None), (203, ""), (204, "a" * 63), (205, "a" * 64)]
    got = suffixes.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 64, keep_first).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == cut_plainly(rows, 64, keep_first)


def test_longest_previous_factors_equal_plain_comparison():
    rng = np.random.default_rng(5)
    for n, letters, length in [(300, 2, 12), (200, 1, 16), (250, 3, 9), (40, 2, 40), (30, 2, 31)]:
        data = rng.integers(0, letters, n).astype(np.uint8)
        at = np.flatnonzero(rng.random(n - length + 1) < 0.8)
        factor, earlier = suffixes.longest_previous_factors(data, at, length)
        common = lambda a, b: next((k for k in range(length) if data[a + k] != data[b + k]), length)
        for i, a in enumerate(at):
            assert factor[i] == max((common(a, b) for b in at[:i]), default=0)
            assert earlier[i] < i and (factor[i] == 0 or common(a, at[earlier[i]]) == factor[i])


def test_repeats_of_odd_rows(docs):
    got = suffixes.without_repeats(docs, keep_first=False).collect()
    assert len(got) == 14
    assert all(r.n_removed == r.n_bytes for r in got if r.doc_id in (5, 6, 8, 9))
    assert suffixes.without_repeats(docs.limit(0)).count() == 0


def test_classes_equal_a_comparison_of_all_pairs(spark):
    """Two crowds around a text each, chains that drift away from it, and single texts."""
    rng = random.Random(6)
    rows = []
    for crowd in range(2):
        words = prose(20 + crowd, 120).split()
        for _ in range(45):
            changed = [w if rng.random() > 0.015 * rng.randint(0, 3) else f"new{rng.randint(0, 99)}" for w in words]
            rows.append((len(rows), " ".join(changed)))
            if rng.random() < 0.2:
                words = changed
    rows += [(len(rows) + i, prose(40 + i, 90)) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = docs.select(F.col("doc_id").alias("node"), neardups._shingle_column("text").alias("shingles")).checkpoint()
    pairs = texts.selectExpr("node a", "shingles x").join(texts.selectExpr("node b", "shingles y"), F.col("a") < F.col("b"))
    expected = {i: i for i, _ in rows}
    for a, b in pairs.filter(neardups._is_similar("x", "y")).select("a", "b").collect():
        old, new = sorted((expected[a], expected[b]), reverse=True)
        expected = {i: new if c == old else c for i, c in expected.items()}
    assert {r.doc_id: r["class"] for r in neardups.near_duplicates(docs).collect()} == expected


def test_near_duplicates_by_edits(spark, docs):
    base = prose(5, 400).split()
    edit = lambda *at: " ".join("changed" if i in at else w for i, w in enumerate(base))
    rows = [(1, edit()), (2, edit(50, 200)), (3, edit(10, 390)), (4, " ".join(base[200:] + base[:200])), (5, edit(*range(0, 400, 8))), (6, edit()), (7, "")]
    got = {r.doc_id: (r["class"], r.n_links_found) for r in neardups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i][0] for i in range(1, 8)] == [1, 1, 1, 4, 5, 1, 7]
    assert got[2][1] >= 1 and got[7][1] == 0
    odd = neardups.near_duplicates(docs).collect()
    assert len(odd) == 14 and {r["class"] for r in odd if r.doc_id in (5, 6)} == {5}
    assert neardups.near_duplicates(docs.limit(0)).count() == 0


def test_alignment_equals_plain_comparison(monkeypatch):
    monkeypatch.setattr(neardups, "BLOCK", 16)
    rng = np.random.default_rng(6)
    for n, m, kinds in ((70, 90, 3), (64, 64, 9), (100, 40, 30), (1, 5, 1), (50, 50, 1)):
        a, b = rng.integers(0, kinds, n), rng.integers(0, kinds, m)
        best = np.zeros((n + 1, m + 1), int)
        for i in range(n):
            for j in range(m):
                best[i + 1, j + 1] = best[i, j] + 1 if a[i] == b[j] else max(best[i, j + 1], best[i + 1, j])
        assert neardups.common_length(a, b, 100) == best[n, m]
    long = rng.integers(0, 4, 400)
    assert neardups.common_length(long, long[7:], 10) == 393


def test_repeated_passage_without_its_start_is_near(spark):
    whole = (prose(5, 40).split() * 20)[:800]
    rows = [(1, " ".join(whole)), (2, " ".join(whole[10:])), (3, " ".join(whole[20:])), (4, " ".join(whole[:400]))]
    first = neardups.shingles(rows[0][1])
    assert [round(neardups.similarity(first, neardups.shingles(t)), 2) for _, t in rows[1:3]] == [0.99, 0.97]
    got = neardups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r["class"] for r in got} == {1: 1, 2: 1, 3: 1, 4: 4}


def test_central_texts_are_ranked_before_groups_are_gathered(spark):
    nodes = spark.range(1000).select((F.col("id") % 2).alias("sketch"), F.col("id").alias("node"), (F.col("id") % 100).alias("weight"))
    first = neardups._most_connected(nodes, 8)
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2 and plan.rindex("WindowGroupLimit") > plan.index("Exchange")
    assert {(r.sketch, r.node) for r in first.collect()} == {(s, 100 * k + 98 + s) for s in (0, 1) for k in range(8)}


def test_crowded_group_finds_its_centre(spark):
    base = prose(8, 300).split()
    rows = [(0, " ".join(base))]
    for i in range(1, 40):  # each is near the first text only
        rows.append((i, " ".join(f"new{i}w{k}" if k % 60 == i else w for k, w in enumerate(base))))
    got = neardups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.n_links_found >= 1 for r in got if r["class"] != r.doc_id)
    sets = {i: neardups.shingles(t) for i, t in rows}
    near = {i for i in sets if neardups.similarity(sets[0], sets[i]) >= neardups.SIMILARITY}
    assert len(near) > 10 and near <= {r.doc_id for r in got if r["class"] == 0}


def test_crowded_group_joins_texts_near_to_its_members_only(spark):
    base = prose(8, 300).split()
    change = lambda i, upto: " ".join(f"new{i}" if k % 15 == 7 and k < upto else w for k, w in enumerate(base))
    # A chain in which each text is near its neighbours, with a crowd around its start.
    rows = [(i, f"{change(0, 0)} end{i}") for i in range(30)] + [(100 + i, change(9, 75 * i)) for i in range(1, 5)]
    sets = {i: neardups.shingles(t) for i, t in rows}
    assert neardups.similarity(sets[0], sets[104]) < neardups.SIMILARITY <= neardups.similarity(sets[103], sets[104])
    got = neardups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["class"] for r in got} == {0}


def test_shared_passage_joins_only_near_texts(spark):
    passage = prose(9, 60)
    rows = [(i, f"{passage} {prose(100 + i, 60)}") for i in range(30)]
    rows += [(100 + i, f"{rows[i][1]} one more") for i in range(0, 30, 2)]
    got = {r.doc_id: r["class"] for r in neardups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i % 100 for i, _ in rows}


@pytest.mark.parametrize(
    ("weights", "blocks"),
    [
        ([0.5, 0.3, 0.2, 0.001, 0.0], [2500, 1500, 1000, 5, 3]),
        ([0.123457, 0.376543, 0.5], [12346, 37655, 50000]),  # no part of 500 comes near to these
        ([1 / 3] + [2 / 9000] * 3000, [2000] + [2] * 3000),  # many small sources beside a large one
        ([3.0, 1.0, 1.0], [30, 200, 90]),
    ],
)
def test_schedule_stays_within_one_block(weights, blocks):
    slots = mixing.schedule(weights, blocks)
    assert [len(s) for s in slots] == blocks
    order = {t: i for i, s in enumerate(slots) for t in s}
    assert sorted(order) == list(range(sum(blocks)))
    ideal, done = np.zeros(len(blocks)), np.zeros(len(blocks))
    for t in range(sum(b for b, w in zip(blocks, weights, strict=True) if w)):
        left = 1.0
        while left > 1e-9:  # what the sources get until the next one runs out
            rate = np.where(ideal < np.array(blocks) - 1e-6, weights, 0)
            if not rate.any():
                break
            rate = rate / rate.sum()
            step = min(left, ((np.array(blocks) - ideal)[rate > 0] / rate[rate > 0]).min())
            ideal, left = ideal + rate * step, left - step
        done[order[t]] += 1
        assert abs(done - ideal).max() < 1 + 1e-6


def test_mixing_keeps_every_row(spark, docs):
    rows = docs.select("doc_id", "source", mixing.n_bytes().alias("size"))
    got = mixing.mixed(rows, mixing.tempered_weights(rows, "size"), "size", block_size=100).collect()
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in docs.collect())
    assert mixing.mixed(rows.limit(0), mixing.tempered_weights(rows, "size"), "size").count() == 0


def test_cheapest_transfers_keep_what_fits():
    flow = resharding.cheapest_transfers([70, 20, 30], [40, 40, 40], [[int(i != j) for j in range(3)] for i in range(3)])
    assert [sum(f) for f in flow] == [70, 20, 30] and [flow[i][i] for i in range(3)] == [40, 20, 30]


def test_the_fewest_bytes_move():
    rng = random.Random(8)
    for _ in range(200):
        supplies = [rng.choice([0, rng.randint(0, 30)]) for _ in range(rng.randint(1, 7))]
        n_new, total = rng.randint(1, 5), sum(supplies)
        capacities = [total // n_new + (i < total % n_new) for i in range(n_new)]
        sent = resharding.transfers(supplies, capacities)
        assert [sum(n for _, n in s) for s in sent] == supplies
        assert [sum(n for s in sent for k, n in s if k == j) for j in range(n_new)] == capacities
        # No plan can keep more of an old shard than both it and the new one hold.
        assert sum(n for i, s in enumerate(sent) for j, n in s if i == j) == sum(map(min, supplies, capacities))
    assert len(resharding.transfers([1000] * 100_000, [12_500_000] * 8)) == 100_000


def test_large_rows_push_no_small_ones_out(spark):
    """Six megabytes in one old shard and three in another, dealt to three new ones: three megabytes move."""
    rows = [(i, 10_000 if i % 2 else 1_000, int(i >= 1090)) for i in range(1636)]
    moves = resharding.resharded(spark.createDataFrame(rows, "key long, size long, old int"), 2, 3)
    moved = moves.filter("old <> shard").agg(F.sum("size")).first()[0]
    assert moved < 3_050_000


def test_resharding_evens_out_and_rewrites(spark, scratch):
    rng = random.Random(4)
    rows = [(i, rng.randint(1, 3000), int(i % 10 > 6)) for i in range(2000)]
    moves = resharding.resharded(spark.createDataFrame(rows, "key long, size long, old int"), 2, 4).cache()
    sizes = [r[0] for r in moves.groupBy("shard").agg(F.sum("size")).select("sum(size)").collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) < 4000
    assert all(r.n == r.last + 1 == r.slots for r in moves.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect())
    docs = moves.select("key", "size", "old", F.col("key").alias("doc_id"))
    assert resharding.rewrite(docs, moves, f"{scratch}/shards") == set()
    assert spark.read.parquet(f"{scratch}/shards").count() == 2000
    assert resharding.resharded(moves.select("key", "size", "old").limit(0), 2, 4).count() == 0


def test_resharded_documents_are_written_whole(spark, scratch, monkeypatch):
    # Twelve files for eight shards, with missing and repeated ids.
    rows = [(None if i % 9 == 0 else i // 2, prose(i, 1 + i * 37 % 400) if i % 11 else None) for i in range(600)]
    whole = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"size": F.lit("x"), "Shard": F.lit(9)})
    whole.repartition(12).write.parquet(f"{scratch}/documents.parquet")
    monkeypatch.setattr(resharding, "new_output_dir", lambda *_: f"{scratch}/shards")
    got = resharding.resharded_documents(spark, scratch).collect()
    stored = spark.read.parquet(f"{scratch}/shards").collect()
    assert Counter((r.doc_id, r.text) for r in stored) == Counter(rows)
    assert Counter((r.doc_id, r.shard) for r in got) == Counter((r.doc_id, r.shard) for r in stored)
    assert {r.shard for r in got} == set(range(8)) and {r.old_shard for r in got} == set(range(12))
    slots = Counter(r.shard for r in got)
    assert {(r.shard, r.slot) for r in got} == {(s, k) for s, n in slots.items() for k in range(n)}


def test_shards_that_keep_their_rows_stay(spark, scratch):
    rows = spark.createDataFrame([(i, 100, i % 3, f"text {i}") for i in range(30)], "key long, size long, old int, text string")
    start = rows.filter("old = 0").orderBy(F.xxhash64("key")).first().key  # the end of a shard's line is cut off
    moves = rows.select("key", "size", "old", F.when(F.col("key") == start, 1).otherwise(F.col("old")).alias("shard"))
    assert resharding.rewrite(rows, moves, f"{scratch}/shards") == {2}
    assert Counter((r.text, r.shard) for r in spark.read.parquet(f"{scratch}/shards").collect()) == Counter((f"text {i}", 1 if i == start else i % 3) for i in range(30) if i % 3 < 2)


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.3, (400, 8)).round(1).astype("float32")  # rounded: many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, [1.0] * 8)]
    got = defaultdict(list)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for r in search.nearest(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(vectors.astype(float) * 1024).astype(int)
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        assert got[q] == [(i, scores[i]) for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
    assert len(got) == 8 and search.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_url_rules_nest(spark):
    rows = [(1, "http://A.Example.net/en/x?q#f"), (2, "https://example.net/de/"), (3, "http://x.example.com/de/1"), (4, "http://example.com/en"), (5, "//no"), (6, None), (7, "http://b.org/fr/"), (8, "http://notnet/"), (9, "http://a.net"), (1, "http://A.Example.net/en/x?q#f")]
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in urls.judged(spark.createDataFrame(rows, "page_id long, url string"), rules).collect())
    assert got[0] == got[1] == (1, "a.example.net", "/en/x", "example.net/en/", "allow")
    assert [r[3:] for r in got[2:]] == [("net/", "block"), ("example.com/de/", "block"), (None, "allow"), (None, "allow"), (None, "allow"), ("org/fr/", "allow"), (None, "allow"), (None, "allow")]
    assert urls.judged(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0
