"""How the word use of each source differs from the other sources of its language.

Terms are counted under 64-bit digests. Their strings stay behind: the smallest and the largest string of a digest
show whether several terms share it, which then are counted apart, and text is joined back only for terms that are
reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subledger.llm.hashing import chunks
from subledger.llm.texts import cut_lineage

#: ASCII letters in lower case and all bytes of other characters belong to terms; the rest separates them.
TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)
#: Shares of a term are whole numbers of this many parts.
SHARE = 1_000_000_000
#: Bytes of text whose terms are counted together, more only for a single longer text.
TEXT_BYTES = 12_000_000
#: Hashed keys that terms are sifted by, so that what is broadcast has a fixed bound.
SLOTS = 1 << 20


def _counted_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang``, ``source``, ``term``, ``n`` occurrences and ``docs`` with it, summed over ``TEXT_BYTES`` at a time."""
    for batch in batches:
        langs, sources = batch[0].dictionary_encode(), batch[1].dictionary_encode()
        group = np.asarray(langs.indices).astype(np.int64) * len(sources.dictionary) + np.asarray(sources.indices)
        for rows, data, starts in chunks(np.arange(len(batch)), batch[2], TEXT_BYTES):
            buffers = [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(TERM_BYTES[data])]
            split = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.large_string(), len(rows), buffers))
            doc, terms = np.asarray(pc.list_parent_indices(split)).astype(np.int64), split.flatten()
            full = np.asarray(pc.binary_length(terms)) > 0
            terms = terms.filter(pa.array(full)).dictionary_encode()
            doc, code, size = doc[full], np.asarray(terms.indices).astype(np.int64), max(1, len(terms.dictionary))
            keys, n = np.unique(group[rows[doc]] * size + code, return_counts=True)
            once, _ = np.unique(doc * size + code, return_counts=True)
            _, docs = np.unique(group[rows[once // size]] * size + once % size, return_counts=True)
            groups = keys // size
            yield pa.RecordBatch.from_arrays([
                langs.dictionary.take(pa.array(groups // max(1, len(sources.dictionary)))),
                sources.dictionary.take(pa.array(groups % max(1, len(sources.dictionary)))),
                terms.dictionary.take(pa.array(keys % size)).cast(pa.string()), pa.array(n), pa.array(docs),
            ], ["lang", "source", "term", "n", "docs"])


def kept_terms(docs: DataFrame, min_docs: int, digest: Column) -> tuple[DataFrame, DataFrame]:
    """Terms in at least ``min_docs`` documents of a language: their counts by source, and their text.

    Both tables know a term by ``digest`` and ``split``, which is empty unless several terms share the digest.
    """
    found = docs.mapInArrow(_counted_terms, "lang string, source string, term string, n long, docs long")
    found = cut_lineage(found.withColumn("digest", digest))
    slot = F.pmod(F.xxhash64("lang", "digest"), F.lit(SLOTS))
    frequent = found.groupBy("lang", "digest").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    frequent = cut_lineage(frequent.select(slot.alias("slot")).distinct())
    near = found.withColumn("slot", slot).join(F.broadcast(frequent), "slot", "left_semi").drop("slot")
    texts = near.select("digest", "term").distinct().groupBy("digest").agg(F.min("term").alias("low"), F.max("term").alias("high"))
    texts = cut_lineage(texts)
    # Terms with a digest of their own may be split as well if they only share the slot; that changes no count.
    slot = F.pmod(F.xxhash64("digest"), F.lit(SLOTS))
    shared = texts.where("low < high").select(slot.alias("slot"), F.lit(True).alias("shared")).distinct()
    near = near.withColumn("slot", slot).join(F.broadcast(shared), "slot", "left")
    near = near.withColumn("split", F.when(F.col("shared"), F.col("term")).otherwise(""))
    counts = cut_lineage(near.groupBy("lang", "digest", "split", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = counts.groupBy("lang", "digest", "split").agg(F.sum("docs").alias("all_docs"), F.sum("n").alias("lang_n"))
    kept = kept.where(F.col("all_docs") >= min_docs).drop("all_docs")
    return counts.drop("docs").join(kept, ["lang", "digest", "split"]), texts.select("digest", "low")


def _share(count: str, total: str) -> Column:
    """The smoothed share of a term, in whole parts; decimals keep large counts exact."""
    return F.expr(f"1 + (CAST({SHARE} AS DECIMAL(10,0)) * CAST({count} + 2 AS DECIMAL(20,0))) div ({total} + 2 * terms)")


def _pair_sums(absent: dict[str, np.ndarray]):
    """Sums up the distances of all pairs of sources over the terms of a task; ``absent``: shares of terms that a source lacks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            lang, numbers, shares = batch[0].to_numpy(zero_copy_only=False), batch[1], batch[2]
            lengths = np.asarray(pc.list_value_length(numbers)).astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            numbers, shares = np.asarray(numbers.flatten()), np.asarray(shares.flatten())
            for name in set(lang):
                none = absent[name]
                total = sums.setdefault(name, np.zeros((len(none), len(none)), np.int64))
                rows, step = np.flatnonzero(lang == name), max(1, 4_000_000 // len(none))
                for at in range(0, len(rows), step):
                    part = rows[at : at + step]
                    cells = np.repeat(ends[part] - np.concatenate([[0], np.cumsum(lengths[part])[:-1]]), lengths[part])
                    cells += np.arange(len(cells))
                    dense = np.tile(none, (len(part), 1))
                    dense[np.repeat(np.arange(len(part)), lengths[part]), numbers[cells]] = shares[cells]
                    for a in range(len(none) - 1):
                        p, q = dense[:, a : a + 1], dense[:, a + 1 :]
                        total[a, a + 1 :] += ((p - q) ** 2 // (p + q)).sum(0)
        for name, total in sums.items():
            a, b = np.triu_indices(len(total), 1)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(a), pa.string()), pa.array(a), pa.array(b), pa.array(total[a, b])],
                                             ["lang", "a", "b", "value"])

    return run


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, digest: Column | None = None) -> DataFrame:
    """Compare the sources of each language: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` ranks the other sources of the language by the distance of their word use, largest first. Part
    ``term`` has the ``top`` terms that the source uses most in excess of its language. Terms are runs of letters
    and other non-ASCII characters, without regard to the case of A-Z; those in fewer than ``min_docs`` documents of
    a language are left out. A term's share is smoothed, in billionths, and two shares p and q are at a distance of
    (p-q)²/(p+q), rounded down. Equal values are ranked by ``item``.

    Null texts, languages and sources are empty strings. Each row is a document, also if it repeats another one. A
    source without terms is compared too; without documents the result is empty. Other columns are ignored.

    The result has a row for each pair of sources, so their number must be moderate: each task that compares them
    holds one number for each pair, and the driver one for each source. ``digest`` replaces the hash of ``term``.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts, texts = kept_terms(docs, min_docs, F.xxhash64("term") if digest is None else digest)
    counts = cut_lineage(counts)
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = counts.groupBy("lang").agg(F.count_distinct("digest", "split").alias("terms"), F.sum("n").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = cut_lineage(groups.na.fill(0).withColumn("number", number))
    absent: dict[str, list[int]] = {}
    for row in groups.orderBy("lang", "number").toLocalIterator():
        absent.setdefault(row["lang"], []).append(1 + SHARE * 2 // max(1, row["total"] + 2 * row["terms"]))

    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "number", "digest", "split", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q"))
    shares = cut_lineage(shares)
    by_term = shares.groupBy("lang", "digest", "split").agg(F.collect_list(F.struct("number", "p")).alias("used"))
    sums = by_term.select("lang", "used.number", "used.p").mapInArrow(
        _pair_sums({lang: np.array(p, np.int64) for lang, p in absent.items()}), "lang string, a long, b long, value long")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    pairs = groups.select("lang", "source", "number").join(other, "lang").where("number <> other")
    pairs = pairs.withColumns({"a": F.least("number", "other"), "b": F.greatest("number", "other")})
    pairs = pairs.join(sums, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    excess = shares.where("p > q").withColumn("value", F.expr("(p - q) * (p - q) div (p + q)"))
    # Terms that tie for the last place stay until their text decides.
    excess = excess.withColumn("place", F.rank().over(best)).where(F.col("place") <= top).join(texts, "digest")
    text = F.when(F.col("split") == "", F.col("low")).otherwise(F.col("split"))
    terms = excess.select("lang", "source", F.lit("term").alias("part"), text.alias("item"), "value")
    rank = F.row_number().over(best.orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= top))
