"""Near duplicates: SuperMinHash signatures, banding, verification on full sets, and union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.llm.components import components
from subledger.llm.hashing import PrefixHash, chunks, lower, mix, words
from subledger.llm.packed import flat
from subledger.llm.texts import cut_lineage, texts, texts_of


def shingle_sets(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words for each text: ``(row of the text, 64-bit hash)``, sorted.

    A text with fewer words has one shingle of all of them, and one without words has none.
    """
    begin, end, row = words(data, starts)
    word = mix(PrefixHash(data).between(begin, end))
    n = np.bincount(row, minlength=len(starts) - 1)
    at = np.arange(len(word)) - (np.cumsum(n) - n)[row]  # place in its text
    width = np.minimum(n, size)[row]
    whole = at + width <= n[row]
    shingle = np.zeros(len(word), np.uint64)
    for k in range(size):
        part = np.flatnonzero(whole & (k < width))
        shingle[part] = mix(shingle[part] + word[part + k])
    row, shingle = row[whole], shingle[whole]
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
    return row[new], shingle[new]


def signatures(row: np.ndarray, element: np.ndarray, n_rows: int, m: int) -> np.ndarray:
    """SuperMinHash signatures of length ``m`` (up to 256), a row for each set.

    Each element visits the places 0 to m - 1 in a random order of its own; at its ``j``-th place it
    leaves ``j`` plus a random fraction, and each place keeps the smallest value. A set is finished as
    soon as all its places hold values below the next ``j``, which for long texts takes a few steps.
    """
    places = np.full(n_rows * m, np.iinfo(np.uint32).max, np.uint32)
    picks: list[np.ndarray] = []
    displaced: list[np.ndarray] = []
    for j in range(m):
        random = mix(element + np.uint64((j + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        pick = (np.uint64(j) + (random >> np.uint64(32)) % np.uint64(m - j)).astype(np.int16)
        # A random order by swaps: step j swaps places j and pick. Only earlier steps that picked one of
        # the two have moved what stands there.
        place, here = pick.copy(), np.full(len(pick), j, np.int16)
        for earlier, moved in zip(picks, displaced):
            np.copyto(place, moved, where=earlier == pick)
            np.copyto(here, moved, where=earlier == j)
        value = np.uint32(j << 24) | (random & np.uint64(0xFFFFFF)).astype(np.uint32)
        np.minimum.at(places, row * m + place, value)
        open_sets = places.reshape(n_rows, m).max(axis=1) >= (j + 1) << 24
        left = open_sets[row]
        if not left.any():
            break
        row, element = row[left], element[left]
        picks = [x[left] for x in (*picks, pick)]
        displaced = [x[left] for x in (*displaced, here)]
    return places.reshape(n_rows, m)


SKETCH = "doc_id long, n_shingles long, digest array<long>, bands array<long>, places binary"
#: How far a signature's estimate may fall short of the similarity: four standard deviations with 120 places.
MARGIN = 0.16
#: For the exclusive or of two bytes, how many of their halves agree.
AGREEING = np.array([(x < 16) + (x % 16 == 0) for x in range(256)], np.uint8)


def sketch_texts(documents: DataFrame, shingle_words: int, bands: int, band_rows: int) -> DataFrame:
    """For each text the size and digest of its shingle set, the hashes of its bands, and half a byte of each place."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, starts in chunks(batch[0], batch[1]):
                row, element = shingle_sets(lower(data), starts, shingle_words)
                n = np.bincount(row, minlength=len(ids))
                digest = np.zeros((len(ids), 2), np.uint64)
                np.add.at(digest[:, 0], row, mix(element))
                np.add.at(digest[:, 1], row, mix(element ^ np.uint64(0x5851F42D4C957F2D)))
                places = signatures(row, element, len(ids), bands * band_rows)
                hashes = np.zeros((len(ids), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
                for k in range(band_rows):
                    hashes = mix(hashes + places[:, k::band_rows].astype(np.uint64))
                halves = ((places[:, ::2] & 15) | (places[:, 1::2] & 15) << 4).astype(np.uint8)
                lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(n.astype(np.int64)), lists(digest).cast(pa.list_(pa.int64())),
                     lists(hashes).cast(pa.list_(pa.int64())),
                     pa.array([x.tobytes() for x in halves], pa.binary())],
                    ["doc_id", "n_shingles", "digest", "bands", "places"])

    return documents.mapInArrow(sketch, SKETCH)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of sets from how many half bytes of their ``places`` agree; one in sixteen does by chance."""
    agree = AGREEING[a ^ b].sum(axis=-1) / (2 * a.shape[-1])
    return (agree - 1 / 16) * 16 / 15


def _banded(sketches: DataFrame) -> DataFrame:
    return sketches.select("doc_id", "group", F.explode("bands").alias("band"))


def _sizes_allow(a: Column, b: Column, similarity: float) -> Column:
    return F.least(a, b) >= similarity * F.greatest(a, b)


def first_pairs(sketches: DataFrame, similarity: float) -> DataFrame:
    """Likely links (``a``, ``b``) between each document and the first one of each bucket that it is in."""
    banded = _banded(sketches)
    buckets = cut_lineage(banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1"))
    pairs = banded.join(buckets, "band").where("doc_id <> a").select("a", F.col("doc_id").alias("b")).distinct()
    side = lambda name: sketches.select(F.col("doc_id").alias(name), F.struct("n_shingles", "places").alias(f"{name}_sketch"))

    @F.pandas_udf("boolean")
    def likely(a, b):
        import pandas as pd

        both = [np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (a, b)]
        return pd.Series(likeness(*both) >= similarity - MARGIN)

    both = pairs.join(side("a"), "a").join(side("b"), "b")
    both = both.where(_sizes_allow(F.col("a_sketch.n_shingles"), F.col("b_sketch.n_shingles"), similarity))
    return both.where(likely("a_sketch.places", "b_sketch.places")).select("a", "b")


def open_links(sketches: DataFrame, documents: DataFrame, shingle_words: int, similarity: float, block_rows: int = 512) -> DataFrame:
    """Links (``a``, ``b``) between documents that share a bucket but are in different groups so far.

    The members of a bucket are dealt into blocks, and each pair of blocks is compared in a task of its own,
    on the full sets where sizes and signatures allow a link. So a bucket of any size is compared in full, and
    only links leave the task. Documents that share several buckets are compared in the first of them.
    """
    banded = _banded(sketches)
    buckets = banded.groupBy("band").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    buckets = cut_lineage(buckets.where("low < high").select("band", F.ceil(F.col("n") / block_rows).alias("blocks")))
    places = cut_lineage(banded.join(buckets, "band").select("doc_id", "band", "blocks"))
    sets = full_sets(texts_of(documents, cut_lineage(places.select("doc_id").distinct())), shingle_words)
    own, other = F.pmod(F.xxhash64("doc_id"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    members = places.select("doc_id", "band", own.alias("own"), other.alias("other")).join(
        cut_lineage(sketches.select("doc_id", "group", "places", "bands").join(sets, "doc_id")), "doc_id")
    members = members.select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                             "doc_id", "group", "places", "bands", "shingles")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        band, table = key[0].as_py(), table.sort_by("doc_id").combine_chunks()
        ids, group = table["doc_id"].to_numpy(), table["group"].to_numpy()
        places = np.frombuffer(b"".join(table["places"].to_pylist()), np.uint8).reshape(len(ids), -1)
        bands, elements = flat(table, "bands", np.int64).reshape(len(ids), -1), flat(table, "shingles", np.int64)
        n = np.array([len(x) for x in table["shingles"]])
        start, found = np.cumsum(n) - n, [np.empty((0, 2), np.int64)]
        for i in range(len(ids) - 1):
            fits = np.minimum(n[i], n[i + 1 :]) >= similarity * np.maximum(n[i], n[i + 1 :])
            near = np.flatnonzero(fits & (group[i + 1 :] != group[i])) + i + 1
            near = near[likeness(places[near], places[i]) >= similarity - MARGIN]
            near = near[bands[i][(bands[near] == bands[i]).argmax(axis=1)] == band]
            if len(near):
                mine = np.sort(elements[start[i] : start[i] + n[i]])
                theirs = np.concatenate([elements[start[k] : start[k] + n[k]] for k in near])
                same = mine[np.minimum(np.searchsorted(mine, theirs), n[i] - 1)] == theirs
                shared = np.add.reduceat(same.astype(np.int64), np.cumsum(n[near]) - n[near])
                near = near[100 * shared >= round(100 * similarity) * (n[i] + n[near] - shared)]
                found.append(np.stack([np.full(len(near), ids[i]), ids[near]], axis=1))
        links = np.concatenate(found)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return members.groupBy("band", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, bands: int = 24, band_rows: int = 5,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` or more.

    Returns ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``, the smallest id that it is
    linked to, directly or through others. Words lie between ASCII white space, A-Z count as lower case.
    A text with fewer words than a shingle has one shingle of all of them; one without words, or a null
    text, has no shingles and is linked with nothing. Equal sets are one class and enter the search once.
    Two texts at a similarity of 0.8 share a band with a probability of 0.9999, closer ones are surer, and
    every link is confirmed on the full sets. Repeated ids count as one document; rows without an id are left out.

    Documents are first linked with the first one of their buckets. That joins most of a large group with one
    link for each member, and only documents that are still apart are compared with each other.
    """
    documents = texts(docs, id_col, text_col).where("doc_id IS NOT NULL")
    sketches = cut_lineage(sketch_texts(documents, shingle_words, bands, band_rows))
    filled = sketches.where("n_shingles > 0")
    classes = cut_lineage(filled.groupBy("digest").agg(F.min("doc_id").alias("class_id")))
    firsts = filled.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    firsts = cut_lineage(firsts.select("doc_id", "n_shingles", "bands", "places", F.col("doc_id").alias("group")))

    links = confirmed(cut_lineage(first_pairs(firsts, similarity)), documents, shingle_words, similarity)
    groups = cut_lineage(components(links)).select(F.col("node").alias("doc_id"), "component")
    grouped = firsts.drop("group").join(groups, "doc_id", "left").withColumn("group", F.coalesce("component", "doc_id"))
    more = open_links(cut_lineage(grouped.drop("component")), documents, shingle_words, similarity)
    groups = cut_lineage(components(links.union(more))).withColumnRenamed("node", "class_id")

    members = filled.select("doc_id", "digest").join(classes, "digest").select("doc_id", "class_id")
    found = members.join(groups, "class_id", "left").select(
        F.col("doc_id").alias("member"), F.coalesce("component", "class_id").alias("component_id")).distinct()
    return sketches.join(found, F.col("doc_id") == F.col("member"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def full_sets(documents: DataFrame, shingle_words: int) -> DataFrame:
    """The whole shingle set of each text: ``doc_id``, ``shingles``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, starts in chunks(batch[0], batch[1]):
                row, element = shingle_sets(lower(data), starts, shingle_words)
                ends = np.r_[0, np.cumsum(np.bincount(row, minlength=len(ids)))].astype(np.int32)
                shingles = pa.ListArray.from_arrays(pa.array(ends), pa.array(element.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(ids), shingles], ["doc_id", "shingles"])

    return documents.mapInArrow(collect, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"])


def confirmed(pairs: DataFrame, documents: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """The stored ``pairs`` (``a``, ``b``) whose full sets reach the ``similarity``."""
    asked = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = cut_lineage(full_sets(texts_of(documents, asked), shingle_words))
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    # In whole hundredths, so that a pair exactly at the similarity counts.
    enough = 100 * shared >= round(100 * similarity) * (F.size("a_set") + F.size("b_set") - shared)
    return cut_lineage(both.where(enough).select("a", "b"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns, but of each group of near duplicates only the document with the smallest id."""
    groups = near_duplicates(docs, id_col=id_col, text_col=text_col)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__copy"))
    return docs.join(copies, F.col(id_col) == F.col("__copy"), "left_anti")
