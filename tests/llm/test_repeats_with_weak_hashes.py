"""Repeated passages are told apart by their bytes, also where the hashes of different ones are equal."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from subledger.llm import repeated_text
from subledger.llm.packed import LONGS
from subledger.llm.suffix_sort import equal_strings

LENGTH = 50


def made_texts():
    pick = random.Random(11)
    fresh = lambda n: "".join(pick.choices("abcdefgh ", k=n))
    shared = [fresh(pick.randrange(50, 130)) for _ in range(12)]
    return [fresh(pick.randrange(40)).join(pick.sample(shared, pick.randrange(1, 4)) + [fresh(60)]) for _ in range(40)]


def brute_force(texts):
    seen, kept = set(), []
    for text in texts:
        strings = [text[i : i + LENGTH] for i in range(len(text) - LENGTH + 1)]
        gone = {i + k for i, string in enumerate(strings) if string in seen for k in range(LENGTH)}
        kept.append("".join(c for i, c in enumerate(text) if i not in gone))
        seen.update(strings)
    return kept


def cleaned(texts):
    """The steps of the distributed job for two blocks of texts, one after another."""
    blocks = [pa.table({"doc_id": list(range(b, len(texts), 2)), "text": texts[b::2], "block": [b] * len(texts[b::2])}) for b in (0, 1)]
    of_block = lambda told, b: told.filter(pc.equal(told["to"], b)).append_column("copies", pa.nulls(pc.sum(pc.equal(told["to"], b)).as_py(), LONGS))
    none = pa.table({"copies": pa.array([], LONGS)})
    shared = repeated_text.shared_anchors(pa.concat_tables(repeated_text.anchors_of_block(b, none, LENGTH, 1) for b in blocks))
    runs = pa.concat_tables(repeated_text.runs_of_block(blocks[b], of_block(shared, b), LENGTH, 1) for b in (0, 1))
    earlier = repeated_text.earlier_documents(runs, LENGTH)
    kept = {}
    for b in (0, 1):
        for doc_id, data, starts, ends in repeated_text.covered_spans(blocks[b], of_block(earlier, b), LENGTH):
            stays = np.ones(len(data), bool)
            for start, end in zip(starts, ends):
                stays[start:end] = False
            kept[doc_id] = data[stays].tobytes().decode()
    return [kept[i] for i in range(len(texts))]


@pytest.mark.parametrize("bits", [64, 4, 0])
def test_equal_hashes_of_different_passages(monkeypatch, bits):
    strong = repeated_text._keys
    monkeypatch.setattr(repeated_text, "_keys", lambda *args: strong(*args) & np.uint64((1 << bits) - 1))
    texts = made_texts()
    expected = brute_force(texts)
    assert expected != texts
    assert cleaned(texts) == expected


def test_groups_of_equal_strings():
    data = np.frombuffer(b"abcabdabcabab", np.uint8)
    start, size = np.array([0, 3, 6, 9, 11, 3]), np.array([3, 3, 3, 2, 2, 3])
    first, group = equal_strings(data, start, size, np.zeros(6, np.uint64))
    strings = [data[a : a + n].tobytes() for a, n in zip(start, size)]
    assert [strings[first[g]] for g in group] == strings
    assert len(first) == len(set(group)) == len(set(strings))
