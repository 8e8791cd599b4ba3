"""Packing token sequences: minimum bin slack over the counts of the lengths that are left."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from itertools import islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from subledger.llm.texts import cut_lineage, texts

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Words whose token ids a worker remembers.
REMEMBERED_WORDS = 1_000_000
#: ASCII marks; an apostrophe can begin a token together with letters.
MARKS = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of the available lengths with the largest sum up to ``room``: length to copies.

    Subset sums are the set bits of one integer. Long lengths go first, and the search ends as soon as
    ``room`` itself can be reached.
    """
    everything = (1 << (room + 1)) - 1
    sums, steps = 1, []
    for length in sorted((x for x in counts if 0 < x <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left and not sums >> room & 1:
            copies = min(copies, left)
            steps.append((sums, length, copies))
            sums |= sums << (length * copies) & everything
            left, copies = left - copies, copies * 2
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, {}
    for before, length, copies in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + copies
            total -= length * copies
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Fill sequence after sequence with the fullest combination that contains the longest piece left.

    ``counts`` has the number of pieces of each length, at most ``capacity`` different ones. Equal
    sequences are planned together, so the work depends on the lengths and not on the number of pieces.
    Returns arrays sorted by ``length`` and ``first``: pieces ``first`` onwards of that length, ``copies``
    of them, go to the sequences from ``sequence`` on, one in each, at ``offset``.
    """
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    rows, sequence = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest(left, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length in sorted(chosen, reverse=True):
            for _ in range(chosen[length]):
                rows.append((length, used[length], times, sequence, offset))
                used[length] += times
                offset += length
            left[length] -= times * chosen[length]
            if not left[length]:
                del left[length]
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return dict(zip(("length", "first", "copies", "sequence", "offset"), table.T))


def pack(pieces: DataFrame, capacity: int, key: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, so that no sequence is longer than ``capacity``.

    ``pieces`` is a stored table with a ``length`` from 1 to ``capacity``, and ``key`` tells its rows
    apart. Only the counts of the lengths go to the driver. Pieces of one length are numbered in salted
    groups, so a length that very many pieces share is spread over many tasks.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    salts = 64 * (1 + sum(counts.values()) // 1_000_000)
    salted = pieces.withColumn("__salt", F.pmod(F.xxhash64(*key), F.lit(salts)).cast("int"))
    sizes = salted.groupBy("length", "__salt").agg(F.count("*").alias("__n"))
    before = Window.partitionBy("length").orderBy("__salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "__salt", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy("length", "__salt").orderBy(*key)
    numbered = salted.withColumn("__within", F.row_number().over(within) - 1).join(sizes, ["length", "__salt"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, number):
        import pandas as pd

        # Rows of the plan are in the order of (length, first); find the last that starts at or before the piece.
        starts = plan["length"] * (1 << 40) + plan["first"]
        row = np.searchsorted(starts, length.to_numpy() * (1 << 40) + number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": plan["sequence"][row] + number.to_numpy() - plan["first"][row],
                             "offset": plan["offset"][row]})

    placed = numbered.withColumn("__place", place("length", F.col("__before") + F.col("__within")))
    return placed.select(*pieces.columns, "__place.sequence_id", "__place.offset")


class Spelling(dict):
    """How the tokenizer's model spells each letter, by code point."""

    def __init__(self, pre_tokenizer):
        self.pre_tokenizer = pre_tokenizer

    def __missing__(self, letter: int) -> str:
        self[letter] = "".join(part for part, _ in self.pre_tokenizer.pre_tokenize_str(chr(letter)))
        return self[letter]


class WordIds:
    """Token ids of texts, put together from the ids of their words.

    The tokenizer never joins characters across ASCII white space, so each word is encoded once and
    then remembered.
    """

    def __init__(self, path: str):
        # Spark already keeps all cores busy; the library's own threads would only compete for them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        self.spelling = Spelling(self.tokenizer.pre_tokenizer)

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        data = text.encode("utf-8", "replace")
        # The tokenizer ignores case, except in the names of special tokens.
        words = (data if b"<|" in data else data.lower()).split()
        if len(self.known) > REMEMBERED_WORDS:
            # Frequent words are met early.
            self.known = dict(islice(self.known.items(), REMEMBERED_WORDS // 2))
        if new := set(words).difference(self.known):
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, new: set[bytes]) -> None:
        """Remember the ids of ``new`` words.

        Letters and the marks behind them are always tokens of their own. Such words are the most, and their
        letters go straight to the tokenizer's model; only marks and other words need all of its steps.
        """
        known, tokenize, marked, other = self.known, self.tokenizer.model.tokenize, [], []
        for word in new:
            stem = word.rstrip(MARKS)
            ids = known.get(stem) if len(stem) < len(word) else None
            if ids is None:
                letters = stem.decode()
                plain = letters.isascii()
                if not letters.isalpha() or letters != letters.lower() or not (plain or is_normalized("NFC", letters)):
                    other.append(word)
                    continue
                if not plain:
                    letters = letters.translate(self.spelling)
                ids = known[stem] = array("I", [t.id for t in tokenize(letters)]).tobytes()
            if len(stem) < len(word):
                marked.append((word, ids, word[len(stem) :]))
        other += {marks for _, _, marks in marked}.difference(known, other)
        encoded = self.tokenizer.encode_batch([w.decode() for w in other], add_special_tokens=False)
        known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(other, encoded))
        known.update((word, ids + known[marks]) for word, ids, marks in marked)


_encoders: dict[str, WordIds] = {}


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The token ids of each document and ``end_id``, cut into pieces of ``capacity`` only where they are longer.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids_crc32``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = WordIds(tokenizer)  # kept for the worker's next tasks
        encoder = _encoders[tokenizer]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                ids = encoder(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.mapInArrow(encode, PIECES)


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as minimum bin slack finds.

    One row per piece: the columns of ``token_pieces``, ``sequence_id`` and ``offset``. A null or empty
    text is a piece that holds only ``end_id``. Rows that repeat an id are packed once each.
    """
    pieces = cut_lineage(token_pieces(texts(docs, id_col, text_col), tokenizer, capacity, end_id))
    return pack(pieces, capacity, ["doc_id", "piece"])
