"""Encoding and decoding with merge-type SentencePiece vocabularies."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from subledger.llm.texts import texts

SPACE = "▁"
#: A run of spaces and the word behind it. Merge-type vocabularies have no piece that ends one word and begins the next.
WORD = re.compile(" *[^ ]+| +$")
REMEMBERED_WORDS = 1_000_000
#: Words up to this length are merged many at a time, longer ones each on its own.
SHORT_WORD = 32
#: Characters of text whose new words are learnt together.
GROUP_CHARS = 2_000_000
#: The rank of a pair that can't be merged.
NO_MERGE = np.iinfo(np.int32).max


class PieceCodec:
    """Encodes and decodes texts by the pieces and scores of a model file.

    Each distinct word is encoded once and then remembered. Its ids are compared with the sentencepiece
    library's when it is first met, a batch of new words at a time; a difference is an error.
    """

    def __init__(self, path: str, verify: bool = True):
        from sentencepiece import SentencePieceProcessor

        self.library, self.verify = SentencePieceProcessor(model_file=path), verify
        size = self.library.get_piece_size()
        self.pieces = self.library.id_to_piece(list(range(size)))
        self.shown, self.decimal = [p.replace(SPACE, " ") for p in self.pieces], list(map(str, range(size)))
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        self.scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(p[1:-1], 16): i for i, p in enumerate(self.pieces) if self.library.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError(f"{path} has pieces that span words")
        self.known: dict[str, tuple[int, str, str]] = {}
        self._number_pairs()

    def _number_pairs(self) -> None:
        """Number all symbols that merging can meet, and list the pairs of them whose union is a piece."""
        self.symbols = list(self.ids.keys() | set("".join(self.ids)))
        number = {s: i for i, s in enumerate(self.symbols)}
        self.symbol_ids = [self._ids_of(s) for s in self.symbols]
        self.symbol_of = np.full(0x110000, -1, np.int32)
        for symbol, i in number.items():
            if len(symbol) == 1:
                self.symbol_of[ord(symbol)] = i
        rank = {score: i for i, score in enumerate(sorted(set(self.scores.values()), reverse=True))}
        pairs = sorted((number[p[:k]] * len(number) + number[p[k:]], rank[self.scores[p]], number[p])
                       for p in self.ids for k in range(1, len(p)) if p[:k] in number and p[k:] in number)
        # The last entry stands for all pairs that can't be merged.
        pairs.append((np.iinfo(np.int64).max, NO_MERGE, -1))
        self.pair_keys, self.pair_ranks, self.pair_unions = np.array(pairs, np.int64).T.copy()

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where the pairs of symbols stand in the list of pairs. Places behind a word's end hold -1."""
        keys = np.where(right >= 0, left.astype(np.int64) * len(self.symbols) + right, -1)
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, at, len(self.pair_keys) - 1)

    def merge_short(self, words: list[str]) -> list[list[int]]:
        """Ids of many words as ``merge`` finds them, for words whose characters all occur in pieces.

        Each row holds the symbols of a word, and its agenda the ranks of their adjacent pairs by score. In
        every step each word merges its best pair, the leftmost of equals, and so gets one symbol shorter.
        """
        lengths = np.array([len(w) for w in words])
        symbols = np.full((len(words), lengths.max() + 1), -1, np.int32)
        characters = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        symbols[np.arange(symbols.shape[1]) < lengths[:, None]] = self.symbol_of[characters]
        agenda = self.pair_ranks[self._pairs(symbols[:, :-1], symbols[:, 1:])].astype(np.int32)
        word, merged = np.arange(len(words)), [[]] * len(words)
        while len(word):
            row, best = np.arange(len(word)), agenda.argmin(axis=1)
            going = agenda[row, best] < NO_MERGE
            for i, left in zip(word[~going].tolist(), symbols[~going].tolist()):
                merged[i] = [x for s in left if s >= 0 for x in self.symbol_ids[s]]
            word, symbols, agenda, best = word[going], symbols[going], agenda[going], best[going]
            if not len(word):
                break
            row = np.arange(len(word))
            union = self.pair_unions[self._pairs(symbols[row, best], symbols[row, best + 1])]
            before = np.arange(symbols.shape[1] - 1) <= best[:, None]
            symbols = np.where(before, symbols[:, :-1], symbols[:, 1:])
            symbols[row, best] = union
            agenda = np.where(before[:, :-1], agenda[:, :-1], agenda[:, 1:])
            inner = best < agenda.shape[1]
            agenda[row[inner], best[inner]] = self.pair_ranks[
                self._pairs(symbols[row[inner], best[inner]], symbols[row[inner], best[inner] + 1])]
            row, best = row[best > 0], best[best > 0]
            agenda[row, best - 1] = self.pair_ranks[self._pairs(symbols[row, best - 1], symbols[row, best])]
        return merged

    def _ids_of(self, symbol: str) -> list[int]:
        """The id of a piece; a character that is no piece is spelled in bytes, or unknown."""
        if symbol in self.ids:
            return [self.ids[symbol]]
        return [self.bytes[b] for b in symbol.encode("utf-8")] if self.bytes else [self.library.unk_id()]

    def merge(self, word: str) -> list[int]:
        """Ids of one word with its leading spaces.

        An agenda holds the adjacent pairs whose union is a piece. The pair with the highest score is
        merged first, the leftmost of equals; its neighbours then form new pairs.
        """
        symbols, scores = list(word.replace(" ", SPACE)), self.scores
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda = []
        for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])):
            if pair in scores:
                agenda.append((-scores[pair], i, i + 1, pair))
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            if symbols[left] is None or symbols[right] is None or symbols[left] + symbols[right] != pair:
                continue  # one of the two was merged with another neighbour meanwhile
            symbols[left], symbols[right] = pair, None
            after[left] = then = after[right]
            if then < len(symbols):
                before[then] = left
                if (union := pair + symbols[then]) in scores:
                    heappush(agenda, (-scores[union], left, then, union))
            if (first := before[left]) >= 0 and (union := symbols[first] + pair) in scores:
                heappush(agenda, (-scores[union], first, left, union))
        return [i for symbol in filter(None, symbols) for i in self._ids_of(symbol)]

    def spell(self, ids: list[int]) -> str:
        """The text that ids stand for. Byte pieces next to each other form characters together."""
        if not self.byte_of.keys().isdisjoint(ids):
            spelled = b"".join(
                bytes([self.byte_of[i]]) if i in self.byte_of else self.pieces[i].encode() for i in ids)
            return spelled.decode("utf-8", "replace").replace(SPACE, " ")
        return "".join(map(self.shown.__getitem__, ids))

    def _learn(self, words: set[str]) -> None:
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            # Frequent words are met early.
            self.known = dict(islice(self.known.items(), REMEMBERED_WORDS // 2))
        new = [w for w in words if w not in self.known]
        new.sort(key=len)
        encoded = []
        for at in range(0, len(new), 4096):
            encoded += self._merge_all(new[at : at + 4096])
        if self.verify:
            # The library puts one space before a text, so that space is left out here.
            theirs = self.library.encode([w[1:] for w in new], num_threads=1)
            for word, own, other in zip(new, encoded, theirs):
                if own != other and len(word) > 1:
                    raise ValueError(f"ids of {word!r} differ from the library's: {own}, {other}")
        for word, ids in zip(new, encoded):
            self.known[word] = (len(ids), ",".join(map(self.decimal.__getitem__, ids)), self.spell(ids))

    def _merge_all(self, words: list[str]) -> list[list[int]]:
        characters = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(w) for w in words])
        strange = np.logical_or.reduceat(self.symbol_of[characters] < 0, np.cumsum(lengths) - lengths)
        short = ~strange & (lengths <= SHORT_WORD)
        together = iter(self.merge_short([w for w, s in zip(words, short) if s]) if short.any() else ())
        return [next(together) if s else self.merge(w) for w, s in zip(words, short)]

    def words(self, texts: Iterable[str]) -> Iterator[list[tuple[int, str, str]]]:
        """For each word of each text: its number of ids, the ids joined by commas, and what they decode to."""
        group, held = [], 0
        for text in texts:
            group.append(WORD.findall(" " + text.replace(SPACE, " ")) if text else [])
            held += len(text)
            if held >= GROUP_CHARS:
                yield from self._look_up(group)
                group, held = [], 0
        yield from self._look_up(group)

    def _look_up(self, group: list[list[str]]) -> Iterator[list[tuple[int, str, str]]]:
        words = set().union(*group)
        if not words <= self.known.keys():
            self._learn(words)
        for text in group:
            yield list(map(self.known.__getitem__, text))

    def encode(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """The ids of each text."""
        for found in self.words(texts):
            yield [int(i) for _, ids, _ in found for i in ids.split(",")]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the one space that encoding puts first."""
        return self.spell(ids).removeprefix(" ")


_codecs: dict[tuple[str, bool], PieceCodec] = {}


def codec(path: str, verify: bool = True) -> PieceCodec:
    """The codec of a model file, kept for the next tasks of the same worker."""
    if (path, verify) not in _codecs:
        _codecs[path, verify] = PieceCodec(path, verify)
    return _codecs[path, verify]


def encode_texts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add the ids of each text: ``doc_id``, ``ids`` (array), without begin or end ids. A null text has none."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = list(codec(model).encode(t.as_py() for t in batch[1]))
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return texts(docs, id_col, text_col).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """The texts of ``encode_texts``' rows: ``doc_id``, ``text``. Null ids decode to an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [codec(model).decode(ids.as_py() or []) for ids in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(found, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text, decode it again, and return digests of both instead of the ids and texts themselves.

    ``ids_sha256`` is of the decimal ids joined by commas, ``decoded_sha256`` of the decoded text.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha256 = lambda text: hashlib.sha256(text.encode("utf-8")).hexdigest()
        for batch in batches:
            rows = []
            for found in codec(model).words(t.as_py() for t in batch[1]):
                counts, ids, spelled = zip(*found) if found else ((), (), ())
                rows.append((sum(counts), sha256(",".join(ids)), sha256("".join(spelled).removeprefix(" "))))
            n, ids, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return texts(docs, id_col, text_col).mapInArrow(digest, schema)
