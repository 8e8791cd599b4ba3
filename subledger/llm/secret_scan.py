"""Finds credentials in texts, and tells live-looking ones from examples by who else has them.

Patterns find candidates in each text. A candidate's hash is counted over the whole corpus by distinct repositories
and owners: a value that several owners have is a widely copied example, while one that a single owner has may still
open a door. Long mixed tokens that no pattern names are reported only when they belong to a single owner.

Everything is a built-in Spark expression. Candidates leave a text as hashes, never as plain values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.llm.texts import cut_lineage

#: Kind, pattern, which group holds the value, and the least length of the value.
PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
)
#: Tokens that no pattern names; they also need a digit and letters of both cases.
LOOSE = ("loose", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}", 0, 24)
SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"
BLOCK = 256


def running_totals(numbers: Column) -> Column:
    """For each entry of an array, the sum of all entries up to it.

    Sums are taken within blocks and carried from block to block, so long arrays don't take quadratic time.
    """
    def total(x):
        return F.aggregate(x, F.lit(0), lambda a, b: a + b)

    blocks = F.transform(F.sequence(F.lit(0), F.size(numbers), F.lit(BLOCK)), lambda at: F.slice(numbers, at + 1, BLOCK))
    before = F.aggregate(blocks, F.array(F.lit(0)), lambda done, b: F.concat(done, F.array(F.element_at(done, -1) + total(b))))
    return F.flatten(F.transform(F.arrays_zip(blocks.alias("b"), before.alias("s")), lambda x: F.transform(
        F.coalesce(x["b"], F.array().cast("array<int>")), lambda _, i: x["s"] + total(F.slice(x["b"], 1, i + 1)))))


def spans(text: Column, matches: Column, number: int, pattern: str, group: int, least: int) -> Column:
    """The places of ``matches`` of ``pattern`` in ``text``, in characters, with a hash of each value."""
    # What lies between the matches gives their places.
    steps = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0)))
    value = (lambda m: F.regexp_extract(m, pattern, group)) if group else (lambda m: m)
    found = F.zip_with(matches, running_totals(steps), lambda match, end: F.when(match.isNotNull() & (F.length(value(match)) >= least), F.struct(
        (end - F.length(match)).alias("start"), F.lit(number).alias("kind"), end.alias("end"), F.sha2(value(match), 256).alias("value"))))
    return F.when(F.size(matches) > 0, F.filter(found, lambda x: x.isNotNull())).otherwise(F.array()).cast(SPAN)


def _joined(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, by start and kind."""
    kinds = F.array(*[F.lit(p[0]) for p in (*PATTERNS, LOOSE)])
    return F.array_join(F.transform(F.array_sort(found), lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository: str = "doc_id",
                 owner: str = "source", max_owners: int = 1) -> DataFrame:
    """One row per row of ``docs``: its id as ``doc_id`` and the credentials in its whole text.

    ``n_assign``, ``n_access``, ``n_hex``: spans by kind; ``base_spans``: these spans as ``kind:start:end``, by start;
    ``spans``: with added ones of kind ``loose``; ``n_live`` and ``n_copied``: spans whose value at most
    ``max_owners`` distinct owners have in the whole corpus, and the others; ``most_repositories``: the largest number
    of distinct repositories that one of the values occurs in. Places are in characters and ends are exclusive.

    A null or empty text has no spans. A null owner or repository counts as one of its own. Rows that repeat an id are
    reported once each. An empty table gives an empty result, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kinds = (*PATTERNS, LOOSE)
    matched = docs.select(
        F.col(id_col).alias("doc_id"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((repository, "repository"), (owner, "owner"))],
        text.alias("text"), *[F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(f"m_{kind}") for kind, pattern, _, _ in kinds])
    found = matched.select("doc_id", "repository", "owner", F.concat(
        *[spans(F.col("text"), F.col(f"m_{kind}"), i, pattern, group, least) for i, (kind, pattern, group, least) in enumerate(PATTERNS)]
    ).alias("base"), F.when(F.exists("m_loose", _mixed), spans(F.col("text"), F.col("m_loose"), len(PATTERNS), *LOOSE[1:])).otherwise(
        F.array().cast(SPAN)).alias("loose"), "m_loose")
    # Tokens that look like words, or that a pattern has found already, are no candidates.
    loose = F.filter(F.zip_with("loose", "m_loose", lambda x, m: F.when(_mixed(m), x)), lambda x: x.isNotNull() & ~F.exists(
        "base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    found = found.select("doc_id", "repository", "owner", "base", loose.alias("loose"))
    found = cut_lineage(found.withColumn("row", F.monotonically_increasing_id()))

    candidates = found.select("row", "repository", "owner", F.inline(F.concat("base", "loose")))
    spread = candidates.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    spread = cut_lineage(spread)
    live, named = F.col("owners") <= max_owners, F.col("kind") < len(PATTERNS)
    judged = cut_lineage(candidates.drop("repository", "owner")).join(spread, "value").groupBy("row").agg(
        F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_copied"), F.max("repositories").alias("most_repositories"),
        F.collect_list(F.when(live & ~named, F.struct("start", "kind", "end", "value"))).alias("added"))
    none = F.lit(0).cast("long")
    return found.join(judged, "row", "left").select(
        "doc_id", *[_count(F.col("base"), i).alias(f"n_{p[0]}") for i, p in enumerate(PATTERNS)],
        _joined(F.col("base")).alias("base_spans"),
        _joined(F.concat("base", F.coalesce("added", F.array().cast(SPAN)))).alias("spans"),
        *[F.coalesce(c, none).alias(c) for c in ("n_live", "n_copied", "most_repositories")])


def _count(found: Column, kind: int) -> Column:
    return F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("long")


def _mixed(token: Column) -> Column:
    """Whether a token has a digit and letters of both cases."""
    return token.rlike("[0-9]") & token.rlike("[a-z]") & token.rlike("[A-Z]")
