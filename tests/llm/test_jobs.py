"""Whole corpus jobs and the pipeline over a small folder of made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

import corpus_pipeline
from ledgerlens.llm import jobs
from ledgerlens.session import new_run_dir

LETTERS = {"aa": ["ka", "to", "mi", "re", "su"], "bb": ["scht", "ung", "ein", "er", "ach"]}
KEY = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"  # a made-up key


def prose(draw: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(draw.choices(LETTERS[lang], k=draw.randint(2, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark):
    draw = random.Random(11)
    item = prose(draw, "aa", 60)
    rows = [(i, prose(draw, "ab"[i % 2] * 2, draw.randint(30, 90)), "ab"[i % 2] * 2) for i in range(160)]
    rows += [(200 + i, rows[5][1], "bb") for i in range(20)]  # copies
    rows += [(300, f"{rows[1][1]} {item} {rows[2][1]}", "aa"), (301, f'{rows[3][1]} token = "{KEY}" {rows[8][1]}', "bb")]
    rows += [(400, None, "aa"), (401, "", None), (402, " \n", "aa"), (None, rows[9][1] + " noid", "bb"), rows[7], (403, "line again\n" * 40, "aa"), (404, rows[4][1] * 300, "aa")]
    path = new_run_dir(spark, "corpus_tables")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'s' as source", "cast(length(text) as long) as n_chars", "1.5 as score")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(160)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, rows


@pytest.fixture(scope="module")
def empty(spark, folder):
    path = new_run_dir(spark, "corpus_tables")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder[0]}/{name}.parquet").where("false").write.parquet(f"{path}/{name}.parquet")
    return path


def by_id(rows):
    return sorted(rows, key=str)


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_credentials(spark, folder):
    kinds = {
        "assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    expected = []
    for doc_id, text, _ in folder[1]:
        spans = [(m.start(), i, kind, m.end()) for i, (kind, (pattern, fits)) in enumerate(kinds.items()) for m in re.finditer(pattern, text or "") if fits(m)]
        counts = [sum(kind == s[2] for s in spans) for kind in kinds]
        expected.append((doc_id, *counts, sha(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)))))
    found = jobs.credential_spans(spark, folder[0]).drop("spans").collect()
    assert by_id(map(tuple, found)) == by_id(expected)


def test_repetition_counts(spark, folder):
    expected = []
    for doc_id, text, _ in folder[1]:
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen, repeated = {}, set()
        for i, window in enumerate(windows):
            if window in seen:
                repeated |= {*range(i, i + 5), *range(seen[window], seen[window] + 5)}
            seen.setdefault(window, i)
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        expected.append((doc_id, len(words), sum(len(w.decode()) for w in words), symbols, len(lines) - len(set(lines)), len(repeated), failed))
    found = jobs.repetition_rules(spark, folder[0]).drop("kept", "longest_repeat").collect()
    assert by_id(map(tuple, found)) == by_id(expected)


def test_shards_and_token_files_hold_every_document(spark, folder):
    shards = jobs.document_shards(spark, folder[0]).collect()
    sizes = {(r.doc_id, r.size, r.text_crc32) for r in shards}
    assert sizes == {(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in folder[1]}
    for shard in range(8):
        slots = sorted(r.slot for r in shards if r.shard == shard)
        assert slots == list(range(len(slots)))
    tokens = sorted(jobs.token_file_index(spark, folder[0]).collect(), key=lambda r: r.start)
    assert [r.start for r in tokens] == [sum(r.n_tokens for r in tokens[:i]) for i in range(len(tokens))]
    assert len(tokens) == len(folder[1])


def test_predictions_cover_every_document(spark, folder):
    held = lambda parts, rest: {i for i, *_ in folder[1] if i is not None and zlib.crc32(str(i).encode()) % parts == rest}
    languages = jobs.document_languages(spark, folder[0]).collect()
    assert {r.doc_id for r in languages if r.held_out} == held(5, 0)
    truth = {i: lang for i, _, lang in folder[1] if i is not None and i < 160}
    assert all(r.lang_pred == truth[r.doc_id] for r in languages if r.doc_id in truth)
    assert {r.lang_pred for r in languages if r.doc_id in (400, 401, 402)} == {"und"}


def test_the_pipeline_drops_copies_and_benchmark_items_and_marks_credentials(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, folder[0])
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "score"], name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert not kept.keys() & {300, *range(200, 220)} and {None, 5, 301, 400} <= kept.keys()
    assert KEY not in kept[301] and "[credential]" in kept[301]
    assert len(kept) >= 160


def test_empty_tables_give_empty_results(spark, empty):
    queries = [
        jobs.credential_spans, jobs.document_languages, jobs.benchmark_matches, jobs.repetition_rules, jobs.token_file_index, jobs.byte_pair_round_trip,
        jobs.toxicity_scores, jobs.near_duplicates, jobs.document_shards, jobs.repeated_substrings_removed, jobs.known_passages_removed, corpus_pipeline.run,
    ]
    assert [query.__name__ for query in queries if query(spark, empty).collect()] == []
