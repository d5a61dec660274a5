import numpy as np
from tokenizers import Tokenizer

from ledgerlens.llm import bpe, packing


def test_packing_round_trip():
    random = np.random.default_rng(1)
    for width in (1, 7, 13, 16, 17, 32):
        ids = random.integers(0, 1 << width, 70_001).astype("<u4")
        packed = packing.pack(ids, width)
        assert len(packed) == -(-len(ids) * width // 8)
        assert (packing.unpack(packed, width, 0, len(ids)) == ids).all()
        assert (packing.unpack(packed, width, 65_531, 99) == ids[65_531:65_630]).all()


def test_token_files_hold_the_library_ids_in_order(docs, nothing, vocabulary, texts):
    content = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    rows = packing.token_files(docs, content, end_id=2).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 0, 1, 2, 3, 3, *range(4, len(texts))]
    start = 0
    for row in rows:
        text = "One" if row["doc_id"] is None else texts[row["doc_id"]]
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["ids_le"], "<u4").tolist() == ids
        start += len(ids)
    assert packing.token_files(nothing, content, end_id=2).count() == 0


def test_byte_pair_encoding_equals_the_library(spark, docs, nothing, vocabulary):
    content = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    for text, ids, decoded in docs.select("text", bpe.encoded(spark, "text", content).alias("c")).select("text", "c.*").collect():
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == library.decode(ids, skip_special_tokens=False) == (text or "")
    assert nothing.select(bpe.encoded(spark, "text", content)).count() == 0


def test_a_piece_is_encoded_once_whatever_stands_beside_it(vocabulary, monkeypatch):
    codec, asked = bpe.BytePairCodec(vocabulary("byte_bpe_50k.json")), []
    encode = codec.piece_ids
    monkeypatch.setattr(codec, "piece_ids", lambda piece: asked.append(piece) or encode(piece))
    codec.encode("x zanheou, zanheou. zanheou\n zanheou")
    assert sorted(asked) == [b"\n", b" zanheou", b",", b".", b"x"]


def test_pairs_of_tokens_stay_apart_as_in_plain_merging(vocabulary):
    codec, random = bpe.BytePairCodec(vocabulary("byte_bpe_50k.json")), np.random.default_rng(2)
    tokens = list(codec._ids)
    cut = [(t[:k], t[k:]) for t in map(tokens.__getitem__, random.integers(0, len(tokens), 3000)) for k in range(1, len(t))]
    pairs = [p for p in cut if p[0] in codec._ids and p[1] in codec._ids] + [(tokens[a], tokens[b]) for a, b in random.integers(0, len(tokens), (3000, 2))]
    pairs += [(a, a) for a, _ in pairs[:1000]]
    assert codec._in_order
    for a, b in pairs:
        assert codec.stay_apart(codec._ids[a], codec._ids[b]) == (codec.merged(a + b) == [a, b]), (a, b)
