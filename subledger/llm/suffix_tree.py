"""A probabilistic suffix tree over words that scores texts.

Its states are contexts: the words before a word, up to ``WORDS_BEFORE``. A context is retained when its next
words are distributed so differently from those of the next shorter context that this outweighs the cost of
describing it, and only contexts that end in a retained one are looked at. A word is scored by the longest
retained context before it. Words that the training texts lack are spelled by a second tree, over bytes.

Both trees grow with the training texts, so they are never in one place. Blocks of texts ask the parts of the
tree for what they need, one context length after another. The tree over bytes is a table of *grams*, ``DEPTH``
bytes and the next one as a number (the last byte lowest).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.llm.hashing import PrefixHash, chunks, lower, mix, words
from subledger.llm.packed import INTS, SQUEEZED, arrays, flat, lengths, order_of, part_of, rows, spark_schema
from subledger.llm.texts import cut_lineage, text_blocks, texts

DEPTH = 5
WORD_END, TEXT_END = 0x20, 0x0A  # white space never occurs within words
BLOCK_BYTES = 8_000_000
#: Contexts that the training texts have less often aren't retained, whatever follows them.
LEAST_COUNT = 2
WORDS_BEFORE = 3


def as_symbols(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts as symbols: words in lower case, each with a word end, then a text end. Also where each text starts.

    In front of every text stand ``DEPTH`` text ends, the context of its first bytes.
    """
    raw = lower(data).tobytes()
    parts = [b" ".join([*raw[a:b].split(), b""]) for a, b in zip(starts, starts[1:])]
    front = bytes([TEXT_END]) * DEPTH
    symbols = np.frombuffer(front + (bytes([TEXT_END]) + front).join(parts) + bytes([TEXT_END]), np.uint8)
    sizes = np.array([len(p) for p in parts], np.int64) + DEPTH + 1
    return symbols, np.cumsum(sizes) - sizes + DEPTH


def grams_of(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The gram of each symbol of the texts, without those in front of them."""
    symbols, first = as_symbols(data, starts)
    gram = np.zeros(len(symbols) - DEPTH, np.int64)
    for k in range(DEPTH + 1):
        gram |= symbols[DEPTH - k : len(symbols) - k].astype(np.int64) << (8 * k)
    counts = np.ones(len(symbols), bool)
    for k in range(1, DEPTH + 1):
        counts[first - k] = False
    return gram[counts[DEPTH:]]


def summed(gram: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different grams, ascending, and the sum of each one's ``n``."""
    gram, which = np.unique(gram, return_inverse=True)
    return gram, np.bincount(which, n, len(gram)).astype(np.int64)


def after(context: np.ndarray, count: np.ndarray, shorter: np.ndarray, total: int) -> tuple[np.ndarray, ...]:
    """The probability of each next symbol after its ``context``, smoothed with the one after the ``shorter`` context.

    Also whether the context is worth retaining, how often it occurs and how many different next symbols it has.
    """
    sums, kinds = np.bincount(context, count), np.bincount(context, count > 0)
    share = count / np.maximum(sums, 1)[context]
    gain = np.bincount(context, count * np.log(np.where(count > 0, share, shorter) / shorter))
    keep = (sums >= LEAST_COUNT) & (gain > kinds * np.log(total + 1) / 2)
    # Smoothed by as much as there are different next symbols.
    smooth = (count + kinds[context] * shorter) / np.maximum(sums + kinds, 1)[context]
    return smooth, keep[context], sums[context], kinds[context]


def refine(gram: np.ndarray, n: np.ndarray, chance: np.ndarray, sizes: range, total: int) -> np.ndarray:
    """The probability of each gram's last byte after contexts of up to the last of ``sizes``.

    ``chance`` is the one after the next shorter context than these. ``gram`` must have all grams that end in
    the same contexts, and ``n`` how often the training texts, of ``total`` symbols, have them.
    """
    for size in sizes:
        cell, one, which = np.unique(gram & ((1 << 8 * (size + 1)) - 1), return_index=True, return_inverse=True)
        count, shorter = np.bincount(which, n, len(cell)), chance[one]
        _, context = np.unique(cell >> 8, return_inverse=True)
        smooth, keep, sums, _ = after(context, count, shorter, total)
        chance = np.where(keep if size else sums > 0, smooth, shorter)[which]
    return chance


FLOATS = pa.list_(pa.float32())
COUNTS = pa.schema([("part", pa.int32()), ("gram", SQUEEZED), ("n", SQUEEZED)])
BRANCHES = pa.schema([("branch", pa.int32()), ("gram", SQUEEZED), ("n", SQUEEZED)])
TREE = pa.schema([("part", pa.int32()), ("gram", SQUEEZED), ("log10", FLOATS)])
ASKED = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("gram", SQUEEZED)])
SPELLING = pa.schema([("to", pa.int32()), ("gram", SQUEEZED), ("spelt", FLOATS)])


def _part_of_grams(gram: np.ndarray, parts: int) -> np.ndarray:
    return part_of(mix(gram.view(np.uint64)), parts)


def grow(documents: DataFrame, parts: int) -> DataFrame:
    """The tree as a table: all grams of ``documents`` (``text``, ``held_out``) with their log10 probability.

    Grams of held-out texts are in it, but only the other texts count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            # The rows' flags take the place of ids.
            for held_out, data, starts in chunks(batch["held_out"].cast(pa.int64()), batch["text"]):
                for flag in (0, 1):
                    chosen = np.flatnonzero(held_out == flag)
                    if len(chosen):
                        own = np.concatenate([data[starts[i] : starts[i + 1]] for i in chosen])
                        gram, n = np.unique(grams_of(own, np.r_[0, np.cumsum(np.diff(starts)[chosen])]), return_counts=True)
                        found.append((gram, n * (1 - flag)))
            if found:
                gram, n = summed(*(np.concatenate(x) for x in zip(*found)))
                yield from rows({"gram": gram, "n": n}, _part_of_grams(gram, parts), {}, "part", COUNTS).to_batches()

    def to_branches(part: pa.Table) -> pa.Table:
        gram, n = summed(flat(part, "gram", np.int64), flat(part, "n", np.int64))
        # A branch has all contexts that end in the same two bytes.
        return rows({"gram": gram, "n": n}, _part_of_grams(gram >> 8 & 0xFFFF, parts), {}, "branch", BRANCHES)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            pair, n = summed(flat(table, "gram", np.int64) & 0xFFFF, flat(table, "n", np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

    counted = documents.select("held_out", "text").mapInArrow(count, spark_schema(COUNTS))
    counted = cut_lineage(counted.groupBy("part").applyInArrow(to_branches, spark_schema(BRANCHES)))
    # Contexts of no or one byte are in several branches. However long the texts, they have at most 65,536 next bytes.
    found = counted.select("gram", "n").mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(1 << 16)
    n[found["pair"].to_numpy()] = found["n"].to_numpy()
    total = int(n.sum())
    after_one = refine(np.arange(1 << 16), n, np.full(1 << 16, 1 / 256), range(2), total)

    def spell(branch: pa.Table) -> pa.Table:
        gram, n = flat(branch, "gram", np.int64), flat(branch, "n", np.int64)
        log10 = np.log10(refine(gram, n, after_one[gram & 0xFFFF], range(2, DEPTH + 1), total))
        return rows({"gram": gram, "log10": log10.astype(np.float32)}, _part_of_grams(gram, parts), {}, "part", TREE)

    return counted.groupBy("branch").applyInArrow(spell, spark_schema(TREE))


def grams_to_spell(block: pa.Table, lacking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grams of the held-out tokens that the training texts are ``lacking``, and how many each of these has."""
    part = block.filter(block["held_out"])
    gram = np.concatenate([np.empty(0, np.int64), *(grams_of(data, starts) for _, data, starts in chunks(part["doc_id"], part["text"]))])
    symbol = gram & 0xFF
    size = np.diff(np.flatnonzero((symbol == WORD_END) | (symbol == TEXT_END)), prepend=-1)
    return gram[np.repeat(lacking, size)], size[lacking]


def spelling_for_blocks(asked: pa.Table, tree: pa.Table) -> pa.Table:
    """Tell each block the log10 probabilities of its grams."""
    asked = asked.filter(pc.is_valid(asked["gram"]))
    known, log10 = flat(tree, "gram", np.int64), flat(tree, "log10", np.float32)
    order = np.argsort(known)
    gram = flat(asked, "gram", np.int64)
    block = np.repeat(asked["block"].to_numpy(), lengths(asked, "gram"))
    found = log10[order][np.searchsorted(known[order], gram)] if len(gram) else np.empty(0, np.float32)
    return rows({"gram": gram, "spelt": found}, block, {}, "to", SPELLING)


WORDS = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("word", SQUEEZED), ("n", SQUEEZED)])
TOTALS = pa.schema([("to", pa.int32()), ("part", pa.int32()), ("total", SQUEEZED), ("number", SQUEEZED)])
END = mix(np.array([TEXT_END], np.uint64))[0]


def tokens_of_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts, with an end before the first text and after each, and the row of each."""
    token, of, at = [np.array([END])], [np.array([0])], 0
    for ids, data, starts in chunks(block["doc_id"], block["text"]):
        begin, end, row = words(data, starts)
        last = np.searchsorted(row, np.arange(len(ids)), side="right")
        token.append(np.insert(mix(PrefixHash(lower(data)).between(begin, end)), last, END))
        of.append(at + np.insert(row, last, np.arange(len(ids))))
        at += len(ids)
    return np.concatenate(token), np.concatenate(of)


def words_of_block(block: pa.Table, parts: int) -> pa.Table:
    """The different words of a block, ends too, and how often its training texts have them."""
    token, row = tokens_of_block(block)
    word, which = np.unique(token[1:], return_inverse=True)
    n = np.bincount(which, ~np.asarray(block["held_out"])[row[1:]], len(word)).astype(np.int64)
    return rows({"word": word, "n": n}, part_of(word, parts), {"block": block["block"][0].as_py()}, "part", WORDS)


def _totals(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    _, which = np.unique(flat(part, "word", np.uint64), return_inverse=True)
    return which, np.bincount(which, flat(part, "n", np.int64)).astype(np.int64)


def answers(part: pa.Table, asked: str, columns: dict[str, np.ndarray], schema: pa.Schema) -> pa.Table:
    """A row for each row of questions, with the answers in the order of the values that it ``asked`` about."""
    ends = np.r_[0, np.cumsum(lengths(part, asked))]
    made = {"to": part["block"]} | {name: part[name] for name in part.column_names}
    made |= {k: pa.chunked_array([arrays(v, ends, schema.field(k).type)]) for k, v in columns.items()}
    return pa.table([made[f.name].cast(f.type) for f in schema], schema=schema)


def in_order(told: pa.Table, part: np.ndarray, column: str, kind: type) -> np.ndarray:
    """The answers to a block's questions, which it dealt to each ``part`` in their order."""
    found = np.empty(len(part), kind)
    found[order_of(part)] = flat(told.take(np.argsort(np.asarray(told["part"]))), column, kind)
    return found


def totals_for_blocks(part: pa.Table, parts: int) -> pa.Table:
    """Tell each block how often all training texts have its words, and the words' numbers.

    No two words share a number. Frequent words have small ones, which take little space in questions.
    """
    which, total = _totals(part)
    number = np.empty(len(total), np.int64)
    number[np.argsort(-total, kind="stable")] = np.arange(len(total)) * parts + part["part"][0].as_py()
    return answers(part, "word", {"total": total[which], "number": number[which]}, TOTALS)


def size_of_part(part: pa.Table) -> pa.Table:
    _, total = _totals(part)
    return pa.table({"n": [int(total.sum())], "different": [int((total > 0).sum())]})


CELLS = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("size", pa.int32()), ("all", pa.int64()), ("cell", SQUEEZED),
                   ("shorter", SQUEEZED), ("n", SQUEEZED)])
#: A part is asked about cells or about grams, never about both in one row.
QUESTIONS = pa.schema([*CELLS, ("gram", SQUEEZED)])
TOLD = pa.schema([("to", pa.int32()), ("size", pa.int32()), ("part", pa.int32()), ("log10", SQUEEZED), ("flags", SQUEEZED)])
TEXTS = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                   ("log10_counts", pa.float64()), ("score", pa.float64())])
#: Texts, each with the places of the answers that some of its tokens wait for. Other rows have the questions.
WAITING = pa.schema([*TEXTS, ("answer", INTS), *CELLS])
SCORES = pa.schema([*list(TEXTS)[:4], ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
#: Tokens have their word's number in so many of their highest bits, and a hash of the word in the others.
#: If there are more words than that, the rarest share numbers.
SYMBOL_BITS = 28
BRANCHES_OUT, OCCURS_AGAIN = 1, 2


def packed_log10(log10: np.ndarray) -> np.ndarray:
    """Logarithms of probabilities in steps of a thousandth, which take a quarter of the space."""
    return np.minimum(np.rint(-1024 * log10), 32767).astype(np.int16)


def first_chance(count: np.ndarray, n: int, different: int) -> np.ndarray:
    """The log10 probability of words without context; words that don't occur share that of all of them."""
    return np.log10(np.where(count > 0, count, different + 1) / (n + different + 1))


def follow(token: np.ndarray, log10: np.ndarray, told: pa.Table, parts: int) -> tuple[np.ndarray, ...]:
    """Score tokens by the contexts that the block has been ``told`` about, and find the next longer ones.

    Returns the tokens' log10 probabilities, then which tokens have a longer context to ask for, the different
    *cells* (a context and its next word) of these, which one each has, and the part that knows it.
    """
    log10, context = log10.copy(), np.zeros(len(token), np.uint64)
    sizes = np.asarray(told["size"])
    more = np.ones(len(token), bool)
    more[0] = False
    number = token >> np.uint64(64 - SYMBOL_BITS)
    for size in range(1, WORDS_BEFORE + 1):
        farthest = np.roll(token, size)
        context = mix(context * np.uint64(3) + farthest)
        asked = np.flatnonzero(more)
        before = np.roll(number, 1) if size == 1 else context >> np.uint64(SYMBOL_BITS + 1)
        cell = before[asked] << np.uint64(SYMBOL_BITS) | number[asked]
        # Longer contexts of different parts can share a number, so cells are told apart by all their bits.
        key = cell if size == 1 else mix(mix(context[asked]) ^ token[asked])
        _, one, which = np.unique(key, return_index=True, return_inverse=True)
        if size > 1:
            # Questions take least space in ascending order.
            order = np.argsort(cell[one], kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            one, which = one[order], place[which]
        cell, part = cell[one], part_of(context[asked][one], parts)
        found = np.flatnonzero(sizes == size)
        if not len(found):
            break
        known = in_order(told.take(found), part, "log10", np.int64)[which]
        log10[asked] = np.where(known > 0, known - 1, packed_log10(log10[asked])) / -1024
        flags = in_order(told.take(found), part, "flags", np.int8)[which]
        more[asked] = flags & BRANCHES_OUT > 0
        again = np.ones(len(token), bool)
        again[asked] = flags & OCCURS_AGAIN > 0
        # A longer context is the cell of the token before. No context goes beyond the start of its text.
        more[1:] &= again[:-1]
        more &= farthest != token[0]
    return log10, asked, cell, which, part


def cells_to_ask(block: pa.Table, token: np.ndarray, row: np.ndarray, log10: np.ndarray, told: pa.Table, parts: int, n: int) -> pa.Table:
    """The different cells of a block's next longer contexts and how often its training texts have them."""
    return questions(block, row, follow(token, log10, told, parts), told, n)


def questions(block: pa.Table, row: np.ndarray, followed: tuple[np.ndarray, ...], told: pa.Table, n: int) -> pa.Table:
    """The cells that tokens were ``followed`` to, as rows for the parts that know them."""
    log10, asked, cell, which, part = followed
    learn = ~np.asarray(block["held_out"])
    shorter = np.empty(len(cell))
    shorter[which] = log10[asked]
    count = np.bincount(which, learn[row[asked]], len(cell)).astype(np.int64)
    return rows({"cell": cell, "shorter": packed_log10(shorter), "n": count}, part,
                {"block": block["block"][0].as_py(), "size": 1 + (pc.max(told["size"]).as_py() or 0), "all": n}, "part", CELLS)


def tell_blocks(part: pa.Table) -> pa.Table:
    """Tell each block the probabilities of its cells, and which contexts are worth making longer."""
    part = part.filter(pc.is_valid(part["cell"]))
    if not len(part):
        return TOLD.empty_table()
    cell, one, which = np.unique(flat(part, "cell", np.int64), return_index=True, return_inverse=True)
    count = np.bincount(which, flat(part, "n", np.int64))
    shorter = 10 ** (flat(part, "shorter", np.float64)[one] / -1024)
    _, context = np.unique(cell >> SYMBOL_BITS, return_inverse=True)
    smooth, keep, _, kinds = after(context, count, shorter, part["all"][0].as_py())
    # After a context with a single next word, longer ones have no other.
    flags = BRANCHES_OUT * (keep & (kinds > 1)) + OCCURS_AGAIN * (count >= LEAST_COUNT)
    # One more than the packed logarithm; 0 where the context isn't retained and the shorter one decides.
    log10 = np.where(keep, 1 + packed_log10(np.log10(smooth)).astype(np.int64), 0)[which]
    if part["size"][0].as_py() == WORDS_BEFORE:
        # These answers are the last ones, so they have the shorter context's logarithm too.
        log10 = np.where(log10 > 0, log10, 1 + flat(part, "shorter", np.int64))
    return answers(part, "cell", {"log10": log10, "flags": flags[which]}, TOLD)


def settle(texts: pa.Table, told: pa.Table) -> pa.Table:
    """The scores of a block's texts, once it is ``told`` about the cells that some of their tokens wait for."""
    log10 = (flat(told.take(np.argsort(np.asarray(told["part"]))), "log10", np.int64) - 1) / -1024
    row = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(texts["answer"])))
    late = np.bincount(row, log10[np.asarray(pc.list_flatten(texts["answer"]))], len(texts))
    return texts.set_column(texts.column_names.index("score"), "score", pc.add(texts["score"], pa.array(late))).select(SCORES.names)


def score_texts(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", smoothing: float = 0.1
) -> DataFrame:
    """Score every text by a suffix tree, and by the counts of single words alone for comparison.

    Both learn from the rows that ``held_out`` (a condition on ``docs``) doesn't mark. Words lie between ASCII
    white space, A-Z count as lower case, and the end of a text is one more token. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that the training texts have), ``train_tokens``,
    ``base_score`` (log10 probability by counts with ``smoothing`` added) and ``score`` (by the model). A null
    or empty text is only its end. Rows that repeat an id are scored, and learnt from, once each.
    """
    marked = docs.withColumn("__held_out", F.coalesce(held_out, F.lit(False)))
    documents = marked.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                              F.col("__held_out").alias("held_out"))
    blocks = text_blocks(documents, BLOCK_BYTES, least=64)
    parts = 1 + (blocks.agg(F.max("block")).first()[0] or 0)
    counts = blocks.groupBy("block").applyInArrow(lambda t: words_of_block(t, parts), spark_schema(WORDS)).groupBy("part")
    totals = counts.applyInArrow(lambda t: totals_for_blocks(t, parts), spark_schema(TOTALS))
    sizes = counts.applyInArrow(size_of_part, "n long, different long").agg(
        F.struct(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("different"), F.lit(0)).alias("different")))

    def start(block: pa.Table, known: pa.Table) -> tuple[np.ndarray, ...]:
        """The tokens, their rows, how often the training texts have them, and their log10 probability without context."""
        token, row = tokens_of_block(block)
        known = known.filter(pc.is_valid(known["different"]))
        word, which = np.unique(token, return_inverse=True)
        part = part_of(word, parts)
        count = in_order(known, part, "total", np.int64)[which]
        number = in_order(known, part, "number", np.uint64)[which]
        token = number << np.uint64(64 - SYMBOL_BITS) | token >> np.uint64(SYMBOL_BITS)
        n, different = known["all"][0].as_py(), known["different"][0].as_py()
        return token, row, count, first_chance(count, n, different)

    def lacking(block: pa.Table, row: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Which of the held-out tokens the training texts lack. Only these are spelled."""
        return count[1:][np.asarray(block["held_out"])[row[1:]]] == 0

    def told_before(known: pa.Table) -> pa.Table:
        return known.filter(pc.is_valid(known["size"])) if "size" in known.column_names else TOLD.empty_table()

    def ask(block: pa.Table, known: pa.Table) -> pa.Table:
        token, row, count, log10 = start(block, known)
        told = told_before(known)
        cells = cells_to_ask(block, token, row, log10, told, parts, pc.max(known["all"]).as_py())
        # Spelling is asked for once, with the first cells.
        gram = np.empty(0, np.int64) if len(told) else np.unique(grams_to_spell(block, lacking(block, row, count))[0])
        spell = rows({"gram": gram}, _part_of_grams(gram, parts), {"block": block["block"][0].as_py()}, "part", ASKED)
        return pa.concat_tables([cells, spell], promote_options="default").select(QUESTIONS.names)

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        """Score the texts by all but the longest contexts, and ask for these."""
        token, row, count, log10 = start(block, known)
        told = told_before(known)
        followed = follow(token, log10, told, parts)
        cells = questions(block, row, followed, told, pc.max(known["all"]).as_py())
        log10, asked, _, which, part = followed
        place = np.empty(len(part), np.int32)
        place[order_of(part)] = np.arange(len(part))
        ends = np.r_[0, np.cumsum(np.bincount(row[asked], minlength=len(block)))]
        answer = arrays(place[which], ends, INTS)
        log10[asked] = 0
        gram, size = grams_to_spell(block, lacking(block, row, count))
        row, count, log10 = row[1:], count[1:], log10[1:]
        if len(gram):
            known_gram, spelt = flat(known, "gram", np.int64), flat(known, "spelt", np.float32)
            order = np.argsort(known_gram)
            each = spelt[order][np.searchsorted(known_gram[order], gram)].astype(np.float64)
            log10[np.asarray(block["held_out"])[row] & (count == 0)] += np.add.reduceat(each, np.cumsum(size) - size)
        per_text = lambda values=None: np.bincount(row, values, len(block))
        columns = [per_text(), per_text(count > 0), per_text(np.log10(count + smoothing)), per_text(log10)]
        texts = pa.table([block["doc_id"], block["held_out"], *(pa.array(c).cast(f.type) for c, f in zip(columns, list(TEXTS)[2:])),
                          answer, block["block"]], names=[*TEXTS.names, "answer", "block"])
        return pa.concat_tables([texts, cells], promote_options="default").select(WAITING.names)

    size = sizes.scalar()
    grouped = blocks.groupBy("block")
    # Answers are dealt to the blocks once, and each step reads those of all steps before it.
    known = totals.repartition("to").withColumn("all", size["n"]).withColumn("different", size["different"])
    for step in range(WORDS_BEFORE - 1):
        cells = grouped.cogroup(known.groupBy("to")).applyInArrow(ask, spark_schema(QUESTIONS)).repartition("part").groupBy("part")
        if step == 0:
            spelling = cells.cogroup(grow(documents, parts).groupBy("part")).applyInArrow(spelling_for_blocks, spark_schema(SPELLING))
        told = cells.applyInArrow(tell_blocks, spark_schema(TOLD)).repartition("to")
        known = known.unionByName(told, allowMissingColumns=True)
    known = known.unionByName(spelling.repartition("to"), allowMissingColumns=True)
    n, different = size["n"], size["different"]
    base = F.col("log10_counts") - F.col("n_tokens") * F.log10(n + smoothing * (different + 1))
    # Few tokens have contexts of the greatest length. Only these are kept for the last answers, not the texts.
    scored = grouped.cogroup(known.groupBy("to")).applyInArrow(score, spark_schema(WAITING))
    scored = cut_lineage(scored.withColumns({"train_tokens": n, "base_score": base}))
    told = scored.where("part IS NOT NULL").select(CELLS.names).groupBy("part").applyInArrow(tell_blocks, spark_schema(TOLD))
    waiting = scored.where("part IS NULL").select("block", *SCORES.names, "answer")
    return waiting.groupBy("block").cogroup(told.groupBy("to")).applyInArrow(settle, spark_schema(SCORES))
