"""Operators for training text against plain versions, on small made-up rows with odd cases."""

import hashlib
import io
import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from subledger.llm import (
    components, exact_dedup, line_runs, minhash, packed, packing, piece_bpe, quality, repeated_text, suffix_tree, topk_search, warc)

WORDS = [f"w{i}" for i in range(400)]
PASSAGE = " ".join(WORDS[:30])
LONG = " ".join(WORDS * 30)
TEXTS = [
    (1, PASSAGE), (2, None), (3, ""), (4, PASSAGE), (5, "x " + PASSAGE + " ü"), (6, LONG), (7, LONG + " end"),
    (8, "a"), (9, "a"), (10, " \n\t "), (11, "aaaa " * 60), (12, "aaaa " * 50), (13, "Straße 日本 <|endoftext|> ▁▁ \x00é"), (13, "twice"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """A null text and id, empty and very long texts, copies, a repeated id, and a column that clashes with an internal name."""
    return spark.createDataFrame([*TEXTS, (None, "no id")], "doc_id long, text string").withColumn("block", F.lit("mine"))


@pytest.fixture(scope="module")
def unique(docs):
    return docs.where("doc_id IS NOT NULL AND coalesce(text, '') <> 'twice'")


def rows(df):
    return {r["doc_id"]: r for r in df.collect()}


def plain():
    return {i: t or "" for i, t in TEXTS if t != "twice"}


def test_exact_duplicates(unique, docs):
    found = {i: (r["keep_id"], r["group_size"]) for i, r in rows(exact_dedup.exact_duplicates(unique)).items()}
    assert found == {1: (4, 2), 4: (4, 2), 2: (3, 2), 3: (3, 2), 8: (9, 2), 9: (9, 2)}
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_fullest_combination_and_plan():
    assert packing.fullest({3: 2, 5: 1}, 10) == {3: 1, 5: 1}
    assert packing.fullest({4: 1}, 3) == {}
    random = np.random.default_rng(1)
    counts = {int(k): int(n) for k, n in zip(*np.unique(random.integers(1, 101, 3000), return_counts=True))}
    plan = packing.plan_sequences(counts, 100)
    fill: dict[int, list] = {}
    for length, copies, sequence, offset in zip(plan["length"], plan["copies"], plan["sequence"], plan["offset"]):
        for k in range(copies):
            fill.setdefault(sequence + k, []).append((offset, length))
    for pieces in fill.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 100
    assert sum(map(len, fill.values())) == 3000
    assert len(fill) <= 1.01 * sum(k * n for k, n in counts.items()) / 100


def test_packed_documents_hold_the_tokenizers_ids(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(docs, path, capacity=64).collect()
    assert {r["doc_id"] for r in packed} == {i for i, _ in TEXTS} | {None}
    tokenizer = Tokenizer.from_file(path)
    expected = {i: np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4") for i, text in plain().items()}
    for r in packed:
        if r["doc_id"] in (None, 13):
            continue
        ids = expected[r["doc_id"]]
        assert zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
    at: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == at.get(r["sequence_id"], 0)
        at[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(at.values()) <= 64


def test_word_ids_join_to_the_tokenizers_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, own = Tokenizer.from_file(path), packing.WordIds(path)
    for text in ["Don't stop,, it's <|endoftext|> A<|B", "\u212b \ufb01 \u0130x \u03a3\u0391\u03a3 e\u0301, \u1100\u1161 x\u0085y", "ab,'s !'ll a_b 12.5, ab,"]:
        assert own(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_pieces_match_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, own = SentencePieceProcessor(model_file=path), piece_bpe.PieceCodec(path)
    for text in [*plain().values(), "  two  spaces ", " ", "\n", "x" * 3000]:
        ids = library.encode(text)
        assert list(own.encode([text])) == [ids] and own.decode(ids) == library.decode(ids)
    encoded = piece_bpe.encode_texts(docs.where("doc_id = 5"), path)
    assert piece_bpe.decode_ids(encoded, path).first()["text"] == plain()[5]
    assert piece_bpe.round_trip_digests(docs, path).count() == docs.count()


def test_near_duplicates_follow_links_that_the_first_document_lacks(spark, docs):
    # Each text differs from the next in a few words; the ends of the chain aren't alike.
    chain = [(i, " ".join(WORDS[12 * i : 12 * i + 200])) for i in range(1, 9)]
    made = spark.createDataFrame(chain, "doc_id long, text string")
    assert {r["component_id"] for r in minhash.near_duplicates(made, shingle_words=4).collect()} == {1}
    found = {i: r["component_id"] for i, r in rows(minhash.near_duplicates(docs)).items()}
    assert found == {1: 1, 2: 2, 3: 3, 4: 1, 5: 1, 6: 6, 7: 6, 8: 8, 9: 8, 10: 10, 11: 11, 12: 11, 13: 13}
    assert minhash.drop_near_duplicates(docs).columns == docs.columns
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 80), (70, 90), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.components(links).collect()}
    assert found == {i: 0 for i in range(51)} | {70: 70, 80: 70, 90: 70}


def test_repeated_text(unique, docs):
    seen, expected = {}, {}
    for doc_id, text in sorted(plain().items()):
        data = text.encode()
        covered = bytearray(len(data))
        for k in range(len(data) - 49):
            if seen.setdefault(data[k : k + 50], doc_id) < doc_id:
                covered[k : k + 50] = b"\1" * 50
        expected[doc_id] = bytes(b for b, c in zip(data, covered) if not c)
    assert {i: bytes(r["kept"]) for i, r in rows(repeated_text.without_repeats(unique)).items()} == expected
    cleaned = repeated_text.drop_repeats(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert repeated_text.without_repeats(docs.limit(0)).count() == 0


def test_repeated_line_runs(spark):
    texts = [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\ny"), (3, "a\nb\nz"), (4, None), (5, "q\nq\nq\nq\nq\nq\nq")]
    made = spark.createDataFrame(texts, "doc_id long, text string")
    found = {i: (r["n_removed"], r["text"]) for i, r in rows(line_runs.without_repeated_lines(made)).items()}
    assert found == {1: (0, "a\nb\nc\nd"), 2: (4, "x\ny"), 3: (0, "a\nb\nz"), 4: (0, ""), 5: (4, "q\nq\nq")}


def test_long_passages_on_few_lines_are_repeated_runs(spark):
    line, half, short = " ".join(WORDS[:51]), " ".join(WORDS[100:126]), " ".join(WORDS[200:250])
    texts = [(1, f"{line}\na\n{half}\n\n{half}!\n{short}"), (2, f"b\n{line}\nc"), (3, line), (4, f"{half}\n{half}!\nd"),
             (5, f"{short}\n{half}\ne"), (6, f"{line} f"), (7, f"g {line}\n{line}\n{line}")]
    made = spark.createDataFrame(texts, "doc_id long, text string")
    found = {i: r["text"] for i, r in rows(line_runs.without_repeated_lines(made)).items()}
    assert found == dict(texts) | {2: "b\nc", 3: "", 4: "d", 7: f"g {line}"}


def test_top_k(spark):
    random = np.random.default_rng(2)
    made = [(i, [float(x) for x in random.integers(-3, 4, 4)]) for i in range(300)]
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0]), (1002, [float("nan")] * 4), (1003, [float("inf")] * 4)]
    vectors = spark.createDataFrame(made + odd, "vec_id long, embedding array<float>")
    found = topk_search.top_k(vectors, F.col("vec_id") % 100 == 0, k=5, scale=2, shard_rows=7, query_rows=2, fan_in=3)
    expected = []
    for q, a in made[::100]:
        best = sorted((-4 * sum(x * y for x, y in zip(a, b)), i) for i, b in made if i != q)[:5]
        expected += [(q, n + 1, i, int(-s)) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == expected


def test_archives_round_trip(spark, tmp_path):
    page = "<html>" + "made-up page " * 20
    pages = spark.createDataFrame([(5, "http://a/ b", page), (3, None, page), (9, "u", page), (4, "u", "short"), (6, "u", "short"),
                                   (7, "u", None), (-8, "u", "ü\r\n\r\n")], "page_id long, url string, html string")
    archives = warc.write_archives(warc.pages_with_payload(pages), str(tmp_path))
    found = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {5: 3, 9: 3}
    for i, _, html in pages.collect():
        data = (html or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
    records = [warc.record(i, "u", f"{i} {page}".encode(), None, "d") for i in range(200)]
    packed = warc.compress(records)
    assert len(packed) < sum(map(len, records)) and packed[:4] == bytes.fromhex("5d2a4d18")
    assert [r["page_id"] for r in warc.read_archive(io.BytesIO(packed))] == list(range(200))


def test_suffix_tree_prefers_text_like_its_own(spark):
    made = [(i, "the cat sat on the mat " * 20) for i in range(40)] + [(50, "the cat sat"), (51, "qzx jjv kkw"), (52, None)]
    texts = spark.createDataFrame(made, "doc_id long, text string")
    found = rows(suffix_tree.score_texts(texts, F.col("doc_id") >= 50))
    assert found[50]["score"] > found[51]["score"] and found[50]["n_known"] == 4 and found[51]["n_known"] == 1
    n, distinct = 40 * 121, 6
    base = lambda *c: sum(np.log10((x + 0.1) / (n + 0.1 * (distinct + 1))) for x in c)
    assert found[50]["train_tokens"] == n
    assert found[50]["base_score"] == pytest.approx(base(1600, 800, 800, 40))
    assert found[52]["base_score"] == pytest.approx(base(40)) and found[52]["n_tokens"] == 1


def test_suffix_tree_keeps_rare_contexts_of_large_inputs(spark):
    # 12 MB of made-up text, in which the contexts of the last word are a few in a million.
    common = spark.range(40).selectExpr("id AS doc_id", "repeat('the cat sat on the mat ', 13000) AS text")
    rare = spark.createDataFrame([(50, "qxjvkwqxjvkw " * 20), (51, "qxjvkwqxjvkwqxjvkw")], "doc_id long, text string")
    found = rows(suffix_tree.score_texts(common.union(rare), F.col("doc_id") == 51))
    assert found[51]["n_known"] == 1 and found[51]["score"] > -25


def test_suffix_tree_tells_words_apart_by_whole_words_before_them(spark):
    # Made-up texts: only the word before last, more than five letters away, says which word comes next.
    made = [(i, ("yesterday everybody laughed " if i % 2 else "tomorrow everybody travels ") * 5) for i in range(40)]
    made += [(50, "yesterday everybody laughed"), (51, "yesterday everybody travels"), (52, "tomorrow everybody laughed"), (53, "tomorrow everybody travels")]
    found = rows(suffix_tree.score_texts(spark.createDataFrame(made, "doc_id long, text string"), F.col("doc_id") >= 50))
    assert found[50]["score"] > found[51]["score"] + 1 and found[53]["score"] > found[52]["score"] + 1
    assert found[50]["score"] > found[50]["base_score"]


def test_suffix_tree_settles_the_longest_contexts_without_the_texts(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "texts"))
    found = suffix_tree.score_texts(spark.read.parquet(str(tmp_path / "texts")), F.col("doc_id") % 2 == 0)
    assert not [f for f in found.inputFiles() if str(tmp_path) in f]
    scored = found.collect()
    assert Counter(r["doc_id"] for r in scored) == Counter([i for i, _ in TEXTS] + [None])
    assert len({r["score"] for r in scored if r["doc_id"] in (8, 9)}) == 1 and all(r["score"] < 0 for r in scored)


def test_suffix_tree_adds_late_answers_to_the_texts_that_wait_for_them():
    texts = pa.table({name: [7, 8, 8] for name in suffix_tree.SCORES.names} | {
        "score": [-9.0, -1.0, -5.0], "answer": pa.array([[2, 0], [], [1, 2]], pa.list_(pa.int32()))})
    # The first of the answers is that of part 0.
    told = pa.table({"part": [3, 0], "log10": [packed.squeeze(np.array(x)) for x in ([257, 513], [1025])]})
    assert suffix_tree.settle(texts, told)["score"].to_pylist() == [-10.5, -1.0, -5.75]
    none = suffix_tree.settle(texts.slice(1, 1), told.slice(0, 0))
    assert none["score"].to_pylist() == [-1.0] and none["doc_id"].to_pylist() == [8]


def test_suffix_tree_asks_for_pairs_of_words_in_both_orders():
    end, a, b = suffix_tree.END, *suffix_tree.mix(np.array([1, 2], np.uint64))
    token = np.array([end, a, b, a, a, end])
    cells = suffix_tree.follow(token, np.zeros(6), suffix_tree.TOLD.empty_table(), 4)[2]
    assert len(set(cells.tolist())) == len(cells) == 5


def test_suffix_tree_asks_for_pairs_of_words_in_little_space():
    random = np.random.default_rng(5)
    number = np.minimum(random.zipf(1.3, 200_000), 100_000).astype(np.uint64)
    token = number << np.uint64(36) | suffix_tree.mix(number) >> np.uint64(28)
    block = pa.table({"block": [0], "held_out": [False]})
    asked = suffix_tree.cells_to_ask(block, token, np.zeros(len(token), np.int64), np.log10(1 / (number + 1.0)), suffix_tree.TOLD.empty_table(), 4, 200_000)
    pairs = len(np.unique(number[:-1] << np.uint64(28) | number[1:]))
    assert asked.nbytes < 7 * pairs


def test_squeezed_numbers_come_back():
    for made in ([], [0], [0, 0], [3, 1, 2], [5, 5, 900], [2**64 - 1, 0, 7], [1, 2**63, 2**64 - 1]):
        values = np.array(made, np.uint64)
        assert packed.unsqueeze(packed.squeeze(values)).tolist() == made


def test_suffix_tree_probabilities_add_up_to_one():
    random = np.random.default_rng(4)
    n = np.zeros((4, 4, 256))
    n[:, :, :5] = random.integers(0, 1000, (4, 4, 5)) ** 2
    gram = (np.arange(4)[:, None, None] << 16 | np.arange(4)[:, None] << 8 | np.arange(256)).ravel()
    chance = suffix_tree.refine(gram, n.ravel(), np.full(len(gram), 1 / 256), range(3), int(n.sum())).reshape(n.shape)
    assert chance.sum(axis=2) == pytest.approx(np.ones((4, 4)))
    assert np.abs(chance - n / n.sum(axis=2, keepdims=True)).max() < 0.01


def test_quality_is_learnt_from_passages(spark):
    random = np.random.default_rng(3)
    text = lambda junk: " ".join("!!!" if junk and random.random() < 0.5 else random.choice(WORDS) for _ in range(300))
    made = [(i, text(i % 3 == 0), int(i % 3 != 0)) for i in range(400)]
    docs = spark.createDataFrame(made, "doc_id long, text string, quality int")
    model = quality.train(docs, docs.where("doc_id < 250"))
    found = rows(quality.score_quality(docs.union(spark.createDataFrame([(999, None, 1)], docs.schema)), model))
    assert 0 <= found[999]["score"] <= 1
    assert np.mean([(found[i]["score"] >= 0.5) == bool(q) for i, _, q in made[250:]]) > 0.95


def test_quality_learns_from_every_passage_of_long_texts(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a " * 51200, 1), (2, "b", 0), (3, None, 1)], "doc_id long, text string, quality int")
    monkeypatch.setattr(quality, "fit", lambda bags, labels: [len(b) for b in bags])
    assert quality.train(docs, docs) == [100, 1, 1]


def test_quality_sends_only_the_model_to_the_driver(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a", 1), (2, "b", 0)], "doc_id long, text string, quality int")
    monkeypatch.setattr(quality, "fit", lambda bags, labels: os.getpid())
    assert quality.train(docs, docs) != os.getpid()


def test_quality_learns_with_one_copy_of_the_passages():
    bags = list(np.random.default_rng(3).random((40, 250, quality.FEATURES), np.float32))
    tracemalloc.start()
    quality.fit(bags, np.arange(40, dtype=np.float32) % 2, epochs=0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * sum(b.nbytes for b in bags)
