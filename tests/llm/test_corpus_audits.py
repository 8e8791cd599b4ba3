"""The conversation trie, the comparison of sources and the credential scan against plain versions, on made-up rows.

No name, conversation or credential here is real.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from subledger.llm.conversation_trie import ordered_turns, prefix_trie
from subledger.llm.divergence import source_divergence
from subledger.llm.secret_scan import find_secrets

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """``conversations``: id to its list of (role, text)."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    rows, leaves, saved = set(), {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                  leaves[node], saved[node], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def test_trie_equals_a_plain_one(spark):
    draw = random.Random(3)
    conversations = {i: [(draw.choice(["user", "bot"]), draw.choice(["", "a", "é", "bb"])) for _ in range(draw.choice([1, 2, 3, 5, 17]))] for i in range(150)}
    conversations |= {i: [("user", "the same")] * 40 for i in range(200, 230)}
    rows = [(c, None if t == 0 else t, r, x or None) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    draw.shuffle(rows)
    rows.append((None, 1, "user", "no conversation"))
    turns = spark.createDataFrame(rows, TURNS).withColumn("name", F.lit("clash")).withColumn("depth", F.lit("clash"))
    empty = {500: [], 7: conversations[7]}
    extra = spark.createDataFrame([(i,) for i in empty], "conv_id long")
    assert {tuple(r) for r in prefix_trie(turns, extra).collect()} == plain_trie(conversations | empty)


def test_trie_of_nothing(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).count() == 0
    only_ids = prefix_trie(none, spark.createDataFrame([(2,), (1,)], "conv_id long")).collect()
    assert [tuple(r) for r in only_ids] == list(plain_trie({1: [], 2: []}))


def test_turns_are_ordered_within_conversations(spark):
    rows = [(1, 2, "u", "c"), (1, None, "u", "a"), (1, 1, "u", "b"), (1, 1, "u", "a"), (2, 5, "u", "x"), (2, 5, "u", "x")]
    got = sorted((r["conv_id"], r["position"], r["text"]) for r in ordered_turns(spark.createDataFrame(rows, TURNS), ["text"]).collect())
    assert got == [(1, 1, "a"), (1, 2, "a"), (1, 3, "b"), (1, 4, "c"), (2, 1, "x"), (2, 2, "x")]


def plain_divergence(docs, min_docs):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    lower = {c: c + 32 for c in range(65, 91)}
    for lang, source, text in docs:
        words = [w.translate(lower) for w in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    out = set()

    def shares(count, kept):
        total = sum(count[t] for t in kept) + 2 * len(kept)
        return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

    def far(p, q):
        return (p - q) ** 2 // (p + q)

    def ranked(values):
        return enumerate(sorted(values, key=lambda x: (-x[0], x[1].encode())), 1)

    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= min_docs]
        sources = {s: shares(c, kept) for (a, s), c in counts.items() if a == lang}
        everything = shares(sum((c for (a, _), c in counts.items() if a == lang), Counter()), kept)
        for source, p in sources.items():
            pairs = [(sum(far(p[t], q[t]) for t in kept), other) for other, q in sources.items() if other != source]
            terms = [(far(p[t], everything[t]), t) for t in kept if counts[lang, source][t] and p[t] > everything[t]]
            out |= {(lang, source, "pair", item, value, rank) for rank, (value, item) in ranked(pairs)}
            out |= {(lang, source, "term", item, value, rank) for rank, (value, item) in ranked(terms) if rank <= 10}
    return out


def test_divergence_equals_a_plain_one(spark):
    draw = random.Random(4)
    words = [w for i in range(40) for w in (f"w{'abcdefghij'[i % 10]}{'x' * (i // 10)}", f"É{'yz' * (i % 7)}")] + ["WA", "é-è"]
    docs = [(draw.choice(["en", "fr", None]), draw.choice(["a", "b", "c", "ü", None]), " ".join(draw.choices(words, k=draw.choice([0, 1, 9, 60])))) for _ in range(300)]
    docs += [("xx", "a", "rare"), ("xx", "b", None), ("yy", "only", "")] + [("en", "a", "same same")] * 30
    frame = spark.createDataFrame(docs, "lang string, source string, text string").withColumn("n", F.lit("clash")).withColumn("digest", F.lit(1))
    want = plain_divergence(docs, 5)
    assert {tuple(r) for r in source_divergence(frame, min_docs=5).collect()} == want
    # A hash that nearly all terms share must give the same result.
    assert {tuple(r) for r in source_divergence(frame, min_docs=5, digest=F.length("term").cast("long") % 3).collect()} == want
    assert source_divergence(frame.limit(0)).count() == 0


SECRETS = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
MIXED = "A1b2C3d4E5f6G7h8I9j0K1l2"


def plain_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in SECRETS.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(found))


def test_secrets_are_found_where_patterns_match(spark):
    draw = random.Random(6)
    parts = ["password", "Token", "api_key", "apikey", "ſecret", "SECRET", ":", "=", " ", '"', "'", "é", "😀", "\n", "AKIA", "Q" * 14, "abc", "f" * 15, "0", "x.y-z_/+="]
    docs = [(i, "s", "".join(draw.choices(parts, k=draw.choice([3, 20, 80])))) for i in range(400)]
    docs += [(900, "s", None), (901, "s", ""), (902, None, ('token = "%s" é ' % ("0123456789abcdef" * 2)) * 700), (903, "s", "token: secret: abcdefghijklmnop")]
    frame = spark.createDataFrame(docs, "doc_id long, source string, text string").withColumn("kind", F.lit("clash"))
    got = {r["doc_id"]: r for r in find_secrets(frame).collect()}
    for doc_id, _, text in docs:
        want = plain_spans(text)
        assert got[doc_id]["base_spans"] == want
        assert [got[doc_id][f"n_{k}"] for k in ("assign", "access", "hex")] == [want.count(k) for k in ("assign", "access", "hex")]
    assert find_secrets(frame.limit(0)).count() == 0


def test_ownership_separates_examples_from_live_credentials(spark):
    docs = [(1, "ann", f"ü {MIXED} end"), (2, "ann", MIXED), (3, "ann", f"Z{MIXED}"), (4, "bob", f"Z{MIXED}"), (5, "bob", "password=examplepassword"),
            (6, "cy", "password=examplepassword"), (7, "cy", f"secret={MIXED}0"), (7, "cy", "nothing"), (None, None, "lowercasewordsthatarelongbutharmless")]
    got = sorted((r["doc_id"] or 0, r["spans"], r["n_live"], r["n_copied"], r["most_repositories"]) for r in find_secrets(
        spark.createDataFrame(docs, "doc_id long, source string, text string")).collect())
    assert got == [(0, "", 0, 0, 0), (1, "loose:2:26", 1, 0, 2), (2, "loose:0:24", 1, 0, 2), (3, "", 0, 1, 2), (4, "", 0, 1, 2),
                   (5, "assign:0:24", 0, 1, 2), (6, "assign:0:24", 0, 1, 2), (7, "", 0, 0, 0), (7, "assign:0:32", 1, 0, 1)]
