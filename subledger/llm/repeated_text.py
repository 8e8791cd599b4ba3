"""Passages that repeat an earlier document, found by sorting suffixes with hash comparisons.

Every string of ``length`` bytes has an anchor: of the shorter strings inside it, the one with the smallest
hash. Equal strings have equal anchors, so only strings whose anchor occurs in several documents have to be
sorted, and they meet in the part that their anchor belongs to. Neighbouring strings with the same anchor
travel together, as one *run*. Whole copies of an earlier text are known beforehand and take no part.
Runs with equal hashes are compared byte by byte before they count as equal, and a text finds what was said of
its runs by two independent hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.exact_dedup import exact_duplicates
from subledger.llm.hashing import PrefixHash, chunks, mix
from subledger.llm.packed import INTS, LONGS, flat, part_of, rows, signed, spark_schema
from subledger.llm.suffix_sort import equal_strings, equal_to_previous, sort_suffixes
from subledger.llm.texts import cut_lineage, text_blocks, texts

ANCHOR_BYTES = 24
#: From so many different runs on, an anchor's strings are dealt out one by one.
COMMON_ANCHOR = 2000
BLOCK_BYTES = 8_000_000


@dataclass
class Runs:
    """Runs of strings with one anchor: where the first string starts, how many there are, and whose they are."""

    start: np.ndarray
    n: np.ndarray
    to_anchor: np.ndarray  # from the first string's start
    anchor: np.ndarray  # hash
    row: np.ndarray
    key: np.ndarray  # hash of the run's bytes and of where the anchor lies
    common: np.ndarray

    def take(self, which: np.ndarray) -> Runs:
        return Runs(*(getattr(self, f)[which] for f in self.__dataclass_fields__))


def _spread(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts ``n``: the index of each counted item's owner, and its number with that owner."""
    owner = np.repeat(np.arange(len(n)), n)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)


def _keys(hashes: PrefixHash, start: np.ndarray, n: np.ndarray, to_anchor: np.ndarray, length: int) -> np.ndarray:
    return mix(hashes.between(start, start + n + length - 1) ^ mix(to_anchor.astype(np.uint64)))


def find_runs(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[Runs, PrefixHash]:
    """The runs of all strings of ``length`` bytes within the texts."""
    hashes, none = PrefixHash(data), np.empty(0, np.int64)
    if len(data) < length:
        return Runs(*(none,) * 3, none.astype(np.uint64), none, none.astype(np.uint64), none.astype(bool)), hashes
    short = mix(hashes.all_of(ANCHOR_BYTES))
    # The position in the lower half makes the leftmost of equal hashes the smallest.
    ranked = (short & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(short), dtype=np.uint64)
    width, covered = length - ANCHOR_BYTES + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        ranked = np.minimum(ranked[:-step], ranked[step:])
        covered += step
    anchor = (ranked & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(len(anchor), bool)
    for end in starts[1:-1]:
        inside[max(0, end - length + 1) : end] = False
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    start = np.flatnonzero(new)
    last = inside.copy()
    last[:-1] &= new[1:] | ~inside[1:]
    n = np.flatnonzero(last) - start + 1
    to_anchor = anchor[start] - start
    row = np.searchsorted(starts, start, side="right") - 1
    key = _keys(hashes, start, n, to_anchor, length)
    return Runs(start, n, to_anchor, short[anchor[start]], row, key, np.zeros(len(start), bool)), hashes


def one_by_one(runs: Runs, hashes: PrefixHash, common: np.ndarray, length: int) -> Runs:
    """``runs``, with each string of those marked ``common`` as a run of its own."""
    apart, whole = runs.take(common), runs.take(~common)
    owner, k = _spread(apart.n)
    start, to_anchor, one = apart.start[owner] + k, apart.to_anchor[owner] - k, np.ones(len(owner), np.int64)
    single = Runs(start, one, to_anchor, apart.anchor[owner], apart.row[owner],
                  _keys(hashes, start, one, to_anchor, length), np.ones(len(owner), bool))
    return Runs(*(np.concatenate([getattr(whole, f), getattr(single, f)]) for f in Runs.__dataclass_fields__))


def _among(values: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which ``values`` are in ``found``, which ascends."""
    at = np.minimum(np.searchsorted(found, values), max(len(found) - 1, 0))
    return found[at] == values if len(found) else np.zeros(len(values), bool)


ANCHORS = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("anchor", LONGS), ("contents", INTS), ("several", INTS)])
SHARED = pa.schema([("to", pa.int32()), ("anchor", LONGS), ("common", INTS)])
RUNS = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("common", INTS), ("n", INTS),
                  ("to_anchor", INTS), ("least", LONGS), ("most", LONGS), ("bytes", pa.binary())])
EARLIER = pa.schema([("to", pa.int32()), ("key", LONGS), ("check", LONGS), ("first", INTS), ("n", INTS), ("doc", LONGS), ("common", LONGS)])

KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("starts", LONGS), ("ends", LONGS), ("kept", pa.binary())])


def _originals(block: pa.Table, told: pa.Table) -> pa.Table:
    """The texts of a block that aren't copies of an earlier one."""
    return block.filter(~np.isin(block["doc_id"].to_numpy(), flat(told, "copies", np.int64)))


def anchors_of_block(block: pa.Table, told: pa.Table, length: int, parts: int) -> pa.Table:
    """The anchors of a block's texts, how many different runs each has, and whether it is in several texts."""
    block, found = _originals(block, told), []
    for ids, data, starts in chunks(block["doc_id"], block["text"]):
        runs, _ = find_runs(data, starts, length)
        found.append((runs.anchor, runs.key, ids[runs.row]))
    anchor, key, doc = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.uint64),) * 3
    order = np.lexsort((key, anchor))
    anchor, key, doc = anchor[order], key[order], doc[order]
    distinct, first = np.unique(anchor, return_index=True)
    new = np.ones(len(key), np.int64)
    new[1:] = (key[1:] != key[:-1]) | (anchor[1:] != anchor[:-1])
    contents = np.add.reduceat(new, first) if len(first) else first
    several = (np.maximum.reduceat(doc, first) > np.minimum.reduceat(doc, first)) if len(first) else first
    number = block["block"][0].as_py() if len(block) else 0
    return rows({"anchor": signed(distinct), "contents": contents, "several": several.astype(np.int32)},
                 part_of(distinct, parts), {"block": number}, "part", ANCHORS)


def shared_anchors(part: pa.Table) -> pa.Table:
    """Tell each block which of its anchors other documents have as well."""
    anchor, contents, several = (flat(part, c, np.int64) for c in ("anchor", "contents", "several"))
    block = np.repeat(part["block"].to_numpy(), [len(x) for x in part["anchor"]]).astype(np.int64)
    _, which, n = np.unique(anchor, return_inverse=True, return_counts=True)
    shared = (n + np.bincount(which, several, len(n)))[which] > 1
    common = (np.bincount(which, contents, len(n)) >= COMMON_ANCHOR)[which]
    return rows({"anchor": anchor[shared], "common": common[shared].astype(np.int32)}, block[shared], {}, "to", SHARED)


def runs_of_block(block: pa.Table, shared: pa.Table, length: int, parts: int) -> pa.Table:
    """The different runs with shared anchors, each with its bytes and the smallest and largest id that has it."""
    block = _originals(block, shared)
    anchor, common = flat(shared, "anchor", np.int64).view(np.uint64), flat(shared, "common", bool)
    order = np.argsort(anchor)
    anchor, common = anchor[order], np.sort(anchor[common])
    out = []
    for ids, data, starts in chunks(block["doc_id"], block["text"]):
        runs, hashes = find_runs(data, starts, length)
        runs = runs.take(_among(runs.anchor, anchor))
        runs = one_by_one(runs, hashes, _among(runs.anchor, common), length)
        doc = ids[runs.row]
        if not len(doc):
            continue
        first, which = equal_strings(data, runs.start, runs.n + length - 1, runs.key)
        least, most = doc[first], doc[first]
        np.minimum.at(least, which, doc)
        np.maximum.at(most, which, doc)
        runs = runs.take(first)
        part = part_of(np.where(runs.common, runs.key, runs.anchor), parts)
        order = np.argsort(part, kind="stable")
        runs, least, most, part = runs.take(order), least[order], most[order], part[order]
        table = rows({"common": runs.common, "n": runs.n, "to_anchor": runs.to_anchor,
                       "least": least, "most": most}, part, {"block": block["block"][0].as_py()}, "part",
                      pa.schema([f for f in RUNS if f.name != "bytes"]))
        owner, k = _spread(runs.n + length - 1)
        copied = data[runs.start[owner] + k].tobytes()
        ends = np.cumsum(np.bincount(part, runs.n + length - 1).astype(np.int64)[np.unique(part)])
        blobs = [copied[a:b] for a, b in zip(np.r_[0, ends[:-1]], ends)]
        out.append(table.append_column("bytes", pa.array(blobs, pa.binary())))
    return pa.concat_tables(out) if out else RUNS.empty_table()


def earlier_documents(part: pa.Table, length: int) -> pa.Table:
    """For each block's runs, the smallest id that has each of their strings, where it can matter to the block."""
    data = np.frombuffer(b"".join(part["bytes"].to_pylist()), np.uint8)
    n, to_anchor, least, most = (flat(part, c, np.int64) for c in ("n", "to_anchor", "least", "most"))
    common = flat(part, "common", bool)
    block = np.repeat(part["block"].to_numpy(), [len(x) for x in part["n"]]).astype(np.int64)
    start, hashes = np.cumsum(n + length - 1) - (n + length - 1), PrefixHash(data)
    anchor = signed(mix(hashes.between(start + to_anchor, start + to_anchor + ANCHOR_BYTES)))
    key = _keys(hashes, start, n, to_anchor, length)
    check = PrefixHash(data, second=True).between(start, start + n + length - 1)
    one, which = equal_strings(data, start, n + length - 1, key)
    smallest = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(smallest, which, least)

    # Strings of different runs with the same anchor, at the same distance from it, are sorted as suffixes.
    owner, k = _spread(n[one])
    doc = smallest[owner]
    _, alike, n_alike = np.unique(anchor[one], return_inverse=True, return_counts=True)
    sort = np.flatnonzero((n_alike[alike] > 1)[owner])
    place = alike[owner[sort]] * length + (to_anchor[one][owner[sort]] - k[sort])
    sort = sort[np.argsort(place, kind="stable")]
    place = np.sort(place)
    suffix = start[one][owner[sort]] + k[sort]
    order = sort_suffixes(data, hashes, suffix, place, length)
    same = equal_to_previous(data, hashes, suffix[order], length)
    string = np.cumsum(~same) - 1
    first = np.full(string[-1] + 1 if len(string) else 0, np.iinfo(np.int64).max)
    np.minimum.at(first, string, doc[sort[order]])
    doc[sort[order]] = first[string]

    # Neighbouring strings with the same smallest id form one span; each block gets those of its own runs.
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    length_of = np.diff(np.r_[at, len(doc)])
    spans = np.bincount(owner[at], minlength=len(one))
    run, nth = _spread(spans[which])
    span = (np.cumsum(spans) - spans)[which][run] + nth
    useful = doc[at][span] < most[run]
    run, span = run[useful], span[useful]
    return rows({"key": signed(key[run]), "check": signed(check[run]), "first": k[at][span], "n": length_of[span], "doc": doc[at][span],
                  "common": np.where(common[run], anchor[run], 0)}, block[run], {}, "to", EARLIER)


def covered_spans(block: pa.Table, earlier: pa.Table, length: int) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray]]:
    """For each text of a block: its id, its bytes, and where the spans that repeat earlier documents start and end."""
    key, check, doc, common = (flat(earlier, c, np.int64) for c in ("key", "check", "doc", "common"))
    first, n = flat(earlier, "first", np.int64), flat(earlier, "n", np.int64)
    order = np.argsort(key.view(np.uint64), kind="stable")
    key, check = key[order].view(np.uint64), check[order].view(np.uint64)
    doc, first, n = doc[order], first[order], n[order]
    common = np.unique(common[common != 0]).view(np.uint64)
    common.sort()
    copies = set(flat(earlier, "copies", np.int64))
    for ids, data, starts in chunks(block["doc_id"], block["text"]):
        change = np.zeros(len(data) + 1, np.int32)
        if len(key):
            runs, hashes = find_runs(data, starts, length)
            runs = one_by_one(runs, hashes, _among(runs.anchor, common), length)
            low = np.searchsorted(key, runs.key, side="left")
            run, nth = _spread(np.searchsorted(key, runs.key, side="right") - low)
            span = low[run] + nth
            own = PrefixHash(data, second=True).between(runs.start[run], runs.start[run] + runs.n[run] + length - 1)
            later = (ids[runs.row[run]] > doc[span]) & (check[span] == own)
            begin = runs.start[run[later]] + first[span[later]]
            np.add.at(change, begin, 1)
            np.add.at(change, begin + n[span[later]] + length - 1, -1)
        covered = np.cumsum(change[:-1]) > 0
        for doc_id, a, b in zip(ids, starts, starts[1:]):
            if doc_id in copies and b - a >= length:
                covered[a:b] = True
            edges = np.diff(np.r_[False, covered[a:b], False].astype(np.int8))
            yield doc_id, data[a:b], np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _earlier(documents: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """``documents`` in blocks, and for each block what earlier documents have in common with it."""
    blocks = text_blocks(documents, BLOCK_BYTES)
    parts = max(256, blocks.agg(F.max("block")).first()[0] or 0)
    copies = exact_duplicates(documents, keep="smallest").where("doc_id <> keep_id")
    copies = blocks.select("doc_id", "block").join(copies, "doc_id", "left_semi")
    copies = cut_lineage(copies.groupBy(F.col("block").alias("to")).agg(F.collect_set("doc_id").alias("copies")))
    with_copies = lambda told: told.unionByName(copies, allowMissingColumns=True).groupBy("to")

    texts_of, ddl = blocks.groupBy("block"), spark_schema
    anchors = texts_of.cogroup(copies.groupBy("to")).applyInArrow(lambda t, c: anchors_of_block(t, c, length, parts), ddl(ANCHORS))
    shared = with_copies(anchors.groupBy("part").applyInArrow(shared_anchors, ddl(SHARED)))
    runs = texts_of.cogroup(shared).applyInArrow(lambda t, s: runs_of_block(t, s, length, parts), ddl(RUNS))
    found = runs.groupBy("part").applyInArrow(lambda t: earlier_documents(t, length), ddl(EARLIER))
    return blocks, with_copies(found)


def _cleaned(documents: DataFrame, length: int, whole_characters: bool) -> DataFrame:
    """``KEPT`` for each of ``documents``, and their column ``rest``, if they have one, as it is."""
    blocks, earlier = _earlier(documents.where("doc_id IS NOT NULL"), length)

    def clean(block: pa.Table, found: pa.Table) -> pa.Table:
        cleaned = []
        for doc_id, data, starts, ends in covered_spans(block, found, length):
            edges = np.r_[0, np.stack([starts, ends], axis=1).ravel(), len(data)].reshape(-1, 2)
            kept = b"".join(data[a:b].tobytes() for a, b in edges)
            if whole_characters:
                kept = kept.decode("utf-8", "ignore").encode("utf-8")
            cleaned.append((doc_id, len(data), starts, ends, kept))
        table = pa.table([pa.array(c, t) for c, t in zip(zip(*cleaned) if cleaned else [[]] * 5, KEPT.types)], schema=KEPT)
        return table.append_column("rest", block["rest"]) if "rest" in block.column_names else table

    schema = spark_schema(KEPT)
    if "rest" in documents.columns:
        schema = schema.add(documents.schema["rest"])
    return blocks.groupBy("block").cogroup(earlier).applyInArrow(clean, schema)


def without_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove what repeats an earlier document: every byte of a string of ``length`` bytes that a smaller id has too.

    Returns ``doc_id``, ``n_bytes``, the removed spans (``starts``, ``ends``, in bytes of the UTF-8 text) and
    the ``kept`` bytes. Strings are judged on the input and never span documents; overlaps count. A null
    text is empty, and rows that repeat an id don't count against each other. Rows without an id are left out.
    """
    return _cleaned(texts(docs, id_col, text_col), length, whole_characters=False)


def drop_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all its rows and columns, but without text that repeats an earlier document.

    What is left of a character that a removed span cuts goes as well. Null texts and rows without an id stay
    as they are.
    """
    others = [c for c in docs.columns if c != text_col]
    documents = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.struct(*others, F.col(text_col).isNull().alias("__no_text")).alias("rest"))
    cleaned = _cleaned(documents, length, whole_characters=True)
    text = F.when(~F.col("rest")["__no_text"], F.col("kept").cast("string"))
    cleaned = cleaned.select(*(text.alias(c) if c == text_col else F.col("rest")[c].alias(c) for c in docs.columns))
    return cleaned.union(docs.where(F.col(id_col).isNull()))
