"""Fill-in-the-middle texts, against a text-by-text version and the way back."""

from __future__ import annotations

import hashlib

from ledgerlens.llm.infilling import fill_in_middle, restored

SCHEMA = "doc_id long, text string, form string, n int"


def one_text(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    low, high = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text, text
    if h[3] % 100 < 20:
        return doc_id, len(text), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return doc_id, len(text), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}", text


def test_outputs_equal_a_plain_version_and_lead_back(spark):
    texts = ["", None, "a", "é€😀" * 5, "holds <S> itself", "<", "P>", "<P", "> and <", "words " * 50_000, "<P><S>", "x<M"]
    rows = [(i, texts[i % len(texts)], "other", 1) for i in range(400)] + [(None, "no id", "other", 1)] * 2
    made = fill_in_middle(spark.createDataFrame(rows, SCHEMA).repartition(3)).withColumn("restored", restored("output", "form"))
    key = lambda row: (row[0] is not None, row)
    found = sorted(map(tuple, made.collect()), key=key)
    assert found == sorted((one_text(doc_id, text) for doc_id, text, *_ in rows), key=key)
    assert {row[2] for row in found} == {"plain", "psm", "spm"}


def test_an_empty_table_gives_an_empty_result(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []
