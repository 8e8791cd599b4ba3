"""The text jobs and the stages of the corpus pipeline against brute force, on a small made-up folder."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from subledger.llm import jobs

LINES = ["one a", "two b", "three c", "four d", "", " ".join(f"x{i}" for i in range(51)), " ".join(f"y{i}" for i in range(30))]


def made_documents():
    """Random texts with copies, near copies, shared passages and lines, and null, empty and blank ones."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    fresh = lambda n: " ".join(pick.choices(words, k=n))
    texts = [None, "", " \n", "single", "single", "Two Words", "two words"]
    texts += ["\n".join(pick.choices(LINES, k=pick.randrange(14))) for _ in range(40)]
    for _ in range(8):
        base = fresh(120).split()
        texts += [" ".join(base), " ".join(base[:-2] + ["changed", "End"]), " ".join(base[:60]) + " " + fresh(60)]
    shared = fresh(70)
    texts += [f"{fresh(20)} {shared} {fresh(15)}" for _ in range(4)] + texts[50:56]
    pick.shuffle(texts)
    return dict(enumerate(texts, start=3))


DOCUMENTS = made_documents()
PLAIN = {i: t or "" for i, t in DOCUMENTS.items()}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in DOCUMENTS.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def by_id(df):
    found = {r["doc_id"]: r for r in df.collect()}
    assert len(found) == df.count()
    return found


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def near_groups(n_words: int) -> tuple[dict, dict]:
    """Shingle sets of all texts, and the smallest id that each reaches over similarities of 0.8, by comparing all pairs."""
    sets = {}
    for i, text in PLAIN.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k : k + n_words]) for k in range(max(1, len(words) - n_words + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    return sets, group


def repeated_bytes(length: int = 50) -> dict:
    """For each text, which of its bytes are in a string that an earlier one has too."""
    seen, covered = set(), {}
    for i in sorted(PLAIN):
        data = PLAIN[i].encode()
        own = [data[k : k + length] for k in range(len(data) - length + 1)]
        covered[i] = bytearray(len(data))
        for k, string in enumerate(own):
            if string in seen:
                covered[i][k : k + length] = b"\x01" * length
        seen.update(own)
    return covered


def test_exact_copies(spark, folder):
    groups = {}
    for i, text in PLAIN.items():
        groups.setdefault(text, []).append(i)
    for i, r in by_id(jobs.exact_copies(spark, folder)).items():
        group = groups[PLAIN[i]]
        assert tuple(r) == (i, max(group), len(group), i == max(group), sha256(PLAIN[i].encode()))


def test_near_copies(spark, folder):
    sets, group = near_groups(4)
    assert len(set(group.values())) < len(group) - 8
    found = by_id(jobs.near_copies(spark, folder))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in PLAIN}


def test_repeated_passages(spark, folder):
    found = by_id(jobs.repeated_passages(spark, folder))
    assert found.keys() == PLAIN.keys()
    for i, covered in repeated_bytes().items():
        data = PLAIN[i].encode()
        kept = bytes(b for b, gone in zip(data, covered) if not gone)
        assert tuple(found[i]) == (i, len(data), sum(covered), len(re.findall(b"\x01+", bytes(covered))), sha256(kept))


def test_repeated_lines(spark, folder):
    lines = {i: [(k, line) for k, line in enumerate(text.split("\n")) if line.strip()] for i, text in PLAIN.items()}
    places = [(i, k) for i in sorted(lines) for k in range(len(lines[i]))]
    removed = {i: set() for i in PLAIN}
    for at, (i, k) in enumerate(places):
        for j, m in places[:at]:
            longest = min(len(lines[i]) - k, len(lines[j]) - m, k - m if i == j else len(lines[i]))
            n = 0
            while n < longest and lines[i][k + n][1] == lines[j][m + n][1]:
                n += 1
            if n >= 3 or sum(len(line.split()) for _, line in lines[i][k : k + n]) > 50:
                removed[i].update(number for number, _ in lines[i][k : k + n])
    found = by_id(jobs.repeated_lines(spark, folder))
    assert sum(map(len, removed.values())) > 50
    for i, gone in removed.items():
        spans = {n for run in found[i]["runs"] for n in range(run["first"], run["last"] + 1)}
        assert spans & {n for n, _ in lines[i]} == gone
        assert found[i]["text"] == "\n".join(line for n, line in enumerate(PLAIN[i].split("\n")) if n not in spans)


def test_text_scores(spark, folder):
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t)) + [None] for i, t in PLAIN.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in PLAIN}
    counts = Counter(t for i in PLAIN if not held_out[i] for t in tokens[i])
    total = sum(counts.values())
    found = by_id(jobs.text_scores(spark, folder))
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held_out[i], len(own), sum(t in counts for t in own), total)
        assert r["base_score"] == pytest.approx(base) and -1e5 < r["score"] < 0


def test_quality_without_labels_is_undecided(spark, folder):
    found = by_id(jobs.quality_scores(spark, folder))
    assert {i: (r["held_out"], r["score"], r["predicted"]) for i, r in found.items()} == {
        i: (zlib.crc32(str(i).encode()) % 3 == 1, 0.5, 1) for i in PLAIN}


def test_stages_drop_what_they_should_and_keep_columns(spark, folder, documents):
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, documents, folder)
        assert after.columns == documents.columns, name
        kept[name] = by_id(after)
    assert kept["quality classifier"].keys() == PLAIN.keys()
    last = {text: i for i, text in sorted(PLAIN.items())}
    assert kept["exact dedup"].keys() == set(last.values())
    group = near_groups(5)[1]
    near = Counter(group[i] for i in kept["near dedup"])
    assert near == Counter(set(group.values()))
    for i, covered in repeated_bytes().items():
        left = bytes(b for b, gone in zip(PLAIN[i].encode(), covered) if not gone).decode()
        row = kept["repeated passages"][i]
        assert (row["text"], row["n_chars"]) == ((None, None) if DOCUMENTS[i] is None else (left, len(left)))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_whole_pipeline_packs_each_remaining_text_once(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    pieces = packed.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("start").alias("start")).collect()
    assert pieces and all((r["n"], r["start"]) == (1, 0) for r in pieces)
    spans = sorted((r["sequence_id"], r["offset"], r["length"]) for r in packed.collect())
    for (s, offset, length), (t, following, _) in zip(spans, spans[1:]):
        assert following == (offset + length if s == t else 0)
