from collections import Counter

import numpy as np
import pandas as pd

from ledgerlens.llm import repetition, simhash, sharding, substrings


def test_removed_bytes_equal_brute_force(docs, nothing):
    rows = docs.where("doc_id is null or doc_id <> 9").select("doc_id", "text")
    length = 200
    given = [(r["text"] or "").encode() for r in rows.collect()]
    seen = Counter(t[i : i + length] for t in given for i in range(len(t) - length + 1))
    expected = Counter()
    for text in given:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = True
        expected[bytes(np.frombuffer(text, np.uint8)[~gone])] += 1
    found = substrings.without_repeats(rows, length=length, core=64).collect()
    assert Counter(bytes(r["kept"]) for r in found) == expected
    assert all(r["n_bytes"] == len(r["kept"]) + sum(e - s for s, e in r["removed"]) for r in found)
    assert substrings.without_repeats(nothing, length=length, core=64).count() == 0


def test_ranges_around_anchors_come_in_bounded_frames(monkeypatch):
    random = np.random.default_rng(4)
    texts = ["".join(map(chr, random.integers(97, 123, 3000))) for _ in range(200)]
    batch = pd.DataFrame({"t1": range(200), "t2": 0, "text": texts})
    whole = pd.concat(substrings.anchor_frames(batch, 400, 128), ignore_index=True)
    monkeypatch.setattr(substrings, "ANCHORS_AT_ONCE", 100)
    frames = list(substrings.anchor_frames(batch, 400, 128))
    assert len(frames) > 20 and max(map(len, frames)) <= 100
    assert pd.concat(frames, ignore_index=True).equals(whole)


def test_longest_repeats_equal_brute_force():
    random = np.random.default_rng(3)
    for n in (0, 1, 2, 60, 200):
        words = random.integers(0, 3, n)
        prefix = lambda i, j: next((k for k in range(n - max(i, j)) if words[i + k] != words[j + k]), n - max(i, j))
        expected = [max((prefix(i, j) for j in range(n) if j != i), default=0) for i in range(n)]
        assert repetition.longest_repeats(words, 1).tolist() == expected if n else True


def test_repetition_counts(docs):
    rows = {r["doc_id"]: r["m"] for r in docs.select("doc_id", repetition.repetition("text").alias("m")).collect()}
    assert rows[0]["n_words"] == rows[1]["n_words"] == 0
    assert (rows[5]["n_words"], rows[5]["n_repeat_words"], rows[5]["longest_repeat"]) == (150, 150, 147)
    assert rows[9]["n_repeat_words"] == 0


def test_tree_links_equal_all_pairs():
    random = np.random.default_rng(5)
    values = {int(x) for x in random.integers(0, 1 << 63, 40)}
    values |= {v ^ (1 << int(random.integers(64))) ^ (1 << int(random.integers(64))) for v in list(values) for _ in range(8)}
    values = list(values)

    def groups(links):
        root = {v: v for v in values}
        for _ in values:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root

    pairs = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3]
    assert groups(simhash.shard_links(values, 3)) == groups(pairs)


def test_large_shards_are_dealt_again_without_loss(spark):
    random = np.random.default_rng(6)
    values = [int(x) << 16 | i % 2 for i, x in enumerate(random.integers(0, 1 << 46, 200))]  # two values in the lowest block
    near = [v ^ (1 << 20) ^ (1 << 35) ^ (1 << 50) for v in values]
    table = spark.createDataFrame([(v,) for v in values + near], "value long")
    links = {frozenset(r) for r in simhash.near_links(spark, table, 3, max_shard=50).collect()}
    assert {frozenset(pair) for pair in zip(values, near)} <= links


def test_near_duplicate_groups(docs, nothing):
    rows = simhash.near_duplicate_groups(docs).collect()
    group = {r["doc_id"]: r["component_id"] for r in rows}
    assert len(rows) == docs.count()
    assert (group[0], group[1], group[5], group[6], group[None]) == (0, 0, 5, 5, 2)
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_shards_are_even_and_keep_all_rows(spark, nothing):
    rows = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'one hot text', repeat(string(id), int(id % 40))) as text")
    placed = sharding.byte_balanced_shards(rows, shards=4, ranges_per_shard=64).toPandas()
    assert sorted(placed["doc_id"]) == list(range(3000))
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() < 1.05 * sizes.min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard")["slot"])
    assert sharding.byte_balanced_shards(nothing, shards=4).count() == 0


def test_groups_of_equal_texts_stay_in_one_shard(spark):
    rows = spark.range(5000).selectExpr("id as doc_id", "if(id % 2 = 0, concat('group ', id % 100), concat('text ', id)) as text")
    placed = sharding.byte_balanced_shards(rows, shards=8, ranges_per_shard=64).toPandas()
    groups = placed[placed["doc_id"] % 2 == 0]
    assert groups.groupby(groups["doc_id"] % 100)["shard"].nunique().eq(1).all()
    sizes = placed.groupby("shard")["size"].sum()
    assert sizes.max() < 1.02 * sizes.min()
