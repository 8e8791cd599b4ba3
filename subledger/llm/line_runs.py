"""Repeated runs of lines, found by ranking the suffixes of all texts by more and more of their lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from subledger.llm.texts import cut_lineage, texts


def numbered_lines(documents: DataFrame) -> DataFrame:
    """Lines with other than white space: ``doc_id``, ``seq`` (their number among these lines), two hashes, ``words``."""
    filled = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"\S"))
    each = documents.select("doc_id", F.posexplode(filled).alias("seq", "line"))
    # 128 bits in two hashes, so that different lines don't meet however many there are.
    return each.select("doc_id", "seq", F.xxhash64("line").alias("first"), F.xxhash64(F.lit("second"), "line").alias("second"),
                       F.regexp_count("line", F.lit(r"\S+")).alias("words"))


def _ranked(suffixes: DataFrame) -> DataFrame:
    """Replace the pair ``first``, ``second`` of each suffix by its rank, for pairs that occur more than once.

    Ranks ascend with the pairs but have gaps. Unique suffixes go, as no longer run starts there twice.
    """
    suffixes = cut_lineage(suffixes)
    pairs = suffixes.groupBy("first", "second").agg(F.count("*").alias("n")).where("n > 1").orderBy("first", "second")
    pairs = cut_lineage(pairs.select("first", "second", F.monotonically_increasing_id().alias("rank")))
    return cut_lineage(suffixes.join(pairs, ["first", "second"]).drop("first", "second"))


def _copies(ranks: DataFrame, lines: int) -> DataFrame:
    """The places of suffixes that are equal in ``lines`` lines, but for the earliest and those that overlap it."""
    earliest = ranks.groupBy("rank").agg(F.min(F.struct("doc_id", "seq")).alias("from"))
    apart = (F.col("from.doc_id") < F.col("doc_id")) | (F.col("from.seq") + lines <= F.col("seq"))
    return ranks.join(cut_lineage(earliest), "rank").where(apart).select("doc_id", "seq", (F.col("seq") + lines).alias("ends"))


def repeated_runs(documents: DataFrame, min_lines: int, max_words: int) -> DataFrame:
    """Runs that an earlier place has too: ``doc_id``, ``seq`` of the first line, ``ends`` (after the last one).

    They have ``min_lines`` lines, or fewer with more than ``max_words`` words; longer runs consist of these.
    Ranks by the first lines of a suffix give ranks by more of them: a suffix is ranked by its own rank and
    that of the suffix one line on. Suffixes of equal rank are an interval of the suffix array with a common
    prefix of that many lines; all but its earliest place are copies. Places are ordered by id and line. In
    one document a copy doesn't overlap the place it repeats.
    """
    ranks = _ranked(numbered_lines(documents).withColumn("run_words", F.col("words")))
    found = []
    next_line = Window.partitionBy("doc_id").orderBy("seq").rangeBetween(1, 1)
    for lines in range(1, min_lines):
        found.append(_copies(ranks.where(F.col("run_words") > max_words), lines))
        pairs = ranks.select("doc_id", "seq", "words", F.col("rank").alias("first"), F.first("rank").over(next_line).alias("second"),
                             (F.col("words") + F.first("run_words").over(next_line)).alias("run_words"))
        ranks = _ranked(pairs.where("second IS NOT NULL"))
    return reduce(DataFrame.union, found, _copies(ranks, min_lines))


def without_repeated_lines(
    docs: DataFrame, min_lines: int = 3, id_col: str = "doc_id", text_col: str = "text", max_words: int = 50
) -> DataFrame:
    """Delete runs of lines that an earlier document, or the same one further up, has too.

    Runs of fewer than ``min_lines`` lines stay, unless they have more than ``max_words`` words.
    Returns ``doc_id``, ``n_lines``, ``n_removed``, the deleted ``runs`` (``first`` and ``last`` line number, from
    0) and the remaining ``text``. Blank lines neither count nor break a run; they stay, except between
    deleted lines. A null text is empty and has one line. Earlier means a smaller id. Rows that repeat an id
    are taken once, and rows without one are left out.
    """
    documents = texts(docs, id_col, text_col).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    starts = repeated_runs(documents, min_lines, max_words)
    # Overlapping or touching copies are one run.
    before = Window.partitionBy("doc_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("seq") > F.max("ends").over(before), F.lit(True)).cast("int")
    up_to = Window.partitionBy("doc_id").orderBy("seq")
    runs = starts.withColumn("opens", opens).withColumn("run", F.sum("opens").over(up_to))
    runs = runs.groupBy("doc_id", "run").agg(F.min("seq").alias("seq"), (F.max("ends") - 1).alias("last"))
    runs = runs.groupBy(F.col("doc_id").alias("run_of")).agg(F.array_sort(F.collect_list(F.struct("seq", "last"))).alias("runs"))

    lines = F.split("text", "\n", -1)
    filled = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.get("lines", i).rlike(r"\S"))
    found = documents.join(runs, F.col("doc_id") == F.col("run_of"), "left").withColumn("lines", lines)
    found = found.withColumn("filled", F.when(F.col("runs").isNotNull(), filled)).withColumn("runs", F.coalesce(F.transform(
        "runs", lambda r: F.struct(F.get("filled", r["seq"]).alias("first"), F.get("filled", r["last"]).alias("last"))),
        F.array().cast("array<struct<first:int,last:int>>")))
    # What stays are the stretches between the runs.
    ends = F.concat(F.transform("runs", lambda r: r["first"]), F.array(F.size("lines")))
    begins = F.concat(F.array(F.lit(0)), F.transform("runs", lambda r: r["last"] + 1))
    kept = F.flatten(F.zip_with(begins, ends, lambda a, b: F.slice("lines", a + 1, b - a)))
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return found.select("doc_id", F.size("lines").alias("n_lines"), removed.alias("n_removed"), "runs",
                        F.when(F.size("runs") == 0, F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"))
