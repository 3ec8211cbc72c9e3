"""Scores texts with a weighted backoff automaton trained on the corpus.

States are the runs of up to `order` - 1 words seen in training, arcs the words that followed them.
From a state h, a word w seen after it has an arc of probability (c(h w) + K p(w | h')) / (c(h) + K);
any other word takes h's failure arc, of weight K / (c(h) + K), to h', which is h without its first
word, and so on down to the root. The root gives a word seen c times (1 - u) c / N, and all unknown
words together u, the share of training tokens that were seen once. Probabilities of each state sum
to 1. A text is read once from left to right, from the state after an end to its own end.

No task and no broadcast holds the whole model. Texts are dealt to blocks. Each block lists its
distinct runs of each length as sorted hashes, cut into ranges; for each range one task adds
up the counts of all blocks and hands every block the totals of its own entries. Ranges in which a
block has nothing take no row, so what moves grows with the tokens, however many blocks there are. A
block so gets just the part of the automaton that its texts can reach, and reads them in one
vectorised pass.

Tokens are runs without ASCII white space, with A-Z in lower case, and one end for each text. A
null or blank text is its end alone. With nothing to train on, all words are unknown. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import BATCH_BYTES, written
from tessera.session import ship_package

PRIOR = 20.0
ORDER = 3
BLOCK_BYTES = 12_000_000
# No UTF-8 text holds this byte: a word of its own, it ends a text.
END = b" \xff "


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTES[65:91] = _BYTES[97:123]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def _hashes(joined: bytes) -> np.ndarray:
    """A hash for each word of `joined`: a polynomial in its bytes."""
    data = np.frombuffer(joined, dtype=np.uint8)
    inside = np.concatenate(([False], _IS_WORD[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, sizes = edges[::2], np.diff(edges)[::2]
    offsets = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    place = np.arange(sizes.sum()) - np.repeat(offsets, sizes)
    powers = np.full(sizes.max(), 0xD6E8FEB86659FD93, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    values = _BYTES[data[place + np.repeat(starts, sizes)]] * powers[place]
    return _mixed(np.add.reduceat(values, offsets))


_END_HASH = _hashes(END)[0]
# Hashes of longer runs have 56 bits: of 10^12 different runs, about one in 70,000 shares its hash.
_RUN_BITS = np.uint64(2**64 - 2**8)


def tokens(texts: pa.ChunkedArray) -> np.ndarray:
    """Hashes of all tokens of the texts in order, each text closed by its end."""
    out, held, size = [], [], 0
    for text in texts:
        held.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
        size += len(held[-1])
        if size > BATCH_BYTES:
            out.append(_hashes(END.join(held) + END))
            held, size = [], 0
    if held:
        out.append(_hashes(END.join(held) + END))
    return np.concatenate(out)


def _read(table: pa.Table, order: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray, np.ndarray]:
    """Of a block's texts: runs of 1 to `order` words by their last token, which of those runs lie in one text,
    the text each token is in, and where each text's tokens start.

    The end before a text counts as the word before its first one."""
    grams = [tokens(table["text"])]
    ends = np.flatnonzero(grams[0] == _END_HASH) + 1
    starts = np.concatenate(([0], ends[:-1]))
    text = np.repeat(np.arange(len(ends)), ends - starts)
    place = np.arange(len(text)) - starts[text]
    for _ in range(1, order):
        before = np.concatenate(([_END_HASH], grams[-1][:-1]))
        grams.append(_mixed(before * np.uint64(0x9E3779B97F4A7C15) ^ grams[0]) & _RUN_BITS)
    return grams, [place >= n - 1 for n in range(order)], text, starts


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte, all high bytes together and compressed: small ones take little more than their entropy."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), codec="zstd", asbytes=True)


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    with pa.input_stream(pa.py_buffer(planes), compression="zstd") as stream:
        data = np.frombuffer(stream.read(), dtype=np.uint8)
    return data.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _steps(ascending: np.ndarray) -> np.ndarray:
    """The first number and the steps between them; a running sum gives them back."""
    return np.diff(ascending, prepend=ascending.dtype.type(0))


COUNTED = "block int, part int, grams array<binary>, counts array<binary>"
TOTALS = "block int, part int, totals array<binary>, tokens long, distinct long, once long"
SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _count(order: int, bits: int):
    """Counts a block's runs in training texts, in a row for each range (the first `bits` bits) that has some."""

    def count(key: tuple, table: pa.Table) -> pa.Table:
        grams, inside, text, _ = _read(table, order)
        training = ~table["held_out"].to_numpy()[text]
        found, counts, ranges = [], [], []
        for gram, valid in zip(grams, inside):
            distinct, place = np.unique(gram[valid], return_inverse=True)
            found.append(distinct)
            counts.append(np.bincount(place, training[valid], len(distinct)).astype(np.uint32))
            ranges.append((distinct >> np.uint64(1)) >> np.uint64(63 - bits))
        parts = np.unique(np.concatenate(ranges))
        cuts = [np.searchsorted(r, parts[1:]) for r in ranges]

        def cells(lists: list[np.ndarray], form=np.asarray) -> list[tuple[bytes, ...]]:
            return list(zip(*[[_planes(form(x)) for x in np.split(values, cut)] for values, cut in zip(lists, cuts)]))

        columns = [[key[0].as_py()] * len(parts), parts.astype(np.int32), cells(found, _steps), cells(counts)]
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.binary()), pa.list_(pa.binary())]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["block", "part", "grams", "counts"])

    return count


def _total(table: pa.Table) -> pa.Table:
    """Adds up one range of hashes over all blocks, and gives each block the totals of its entries."""
    out, facts = [], []
    for grams, counts in zip(zip(*table["grams"].to_pylist()), zip(*table["counts"].to_pylist())):
        entries = [np.cumsum(_numbers(x, np.uint64), dtype=np.uint64) for x in grams]
        _, place = np.unique(np.concatenate(entries), return_inverse=True)
        totals = np.bincount(place, np.concatenate([_numbers(x, np.uint32) for x in counts]))
        out.append([_planes(x) for x in np.split(totals[place].astype(np.uint64), np.cumsum([len(e) for e in entries])[:-1])])
        if not facts:
            facts = [int(totals.sum()), int((totals > 0).sum()), int((totals == 1).sum())]
    # What the range holds stands in its first row alone, so that it can be summed.
    rest = [0] * (table.num_rows - 1)
    return pa.table(
        {"block": table["block"], "part": table["part"], "totals": pa.array(list(zip(*out)), pa.list_(pa.binary()))}
        | {name: pa.array([x, *rest], pa.int64()) for name, x in zip(("tokens", "distinct", "once"), facts)}
    )


def _score(order: int, known: int, distinct: int, once: int):
    # At least one token's worth stays for unknown words, and some for known ones.
    unknown = min(max(once, 1.0), 0.5 * known + 1) / (known + 1)

    def score(texts: pa.Table, totals: pa.Table) -> pa.Table:
        grams, inside, _, starts = _read(texts, order)
        held = list(zip(*totals.sort_by("part")["totals"].to_pylist()))
        counts = []
        for gram, valid, planes in zip(grams, inside, held):
            entries = np.concatenate([_numbers(x, np.uint64) for x in planes])
            counts.append(np.zeros(len(gram)))
            counts[-1][valid] = entries[np.unique(gram[valid], return_inverse=True)[1]]
        word = counts[0]
        base = np.log10((word + 1) / (known + distinct + 1))
        chance = np.where(word > 0, (1 - unknown) * word / max(known, 1.0), unknown)
        # The state before a block's first token is that after an end.
        first = word[grams[0] == _END_HASH][0]
        for shorter, longer, valid in zip(counts, counts[1:], inside[1:]):
            state = np.concatenate(([first], shorter[:-1]))
            chance = np.where(valid, (longer + PRIOR * chance) / (state + PRIOR), chance)
        sizes = np.diff(np.append(starts, len(word)))
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "held_out": texts["held_out"],
                "n_tokens": pa.array(sizes, pa.int64()),
                "n_known": pa.array(np.add.reduceat((word > 0).astype(np.int64), starts), pa.int64()),
                "train_tokens": pa.array([known] * len(starts), pa.int64()),
                "base_score": pa.array(np.add.reduceat(base, starts)),
                "score": pa.array(np.add.reduceat(np.log10(chance), starts)),
            }
        )

    return score


def score_texts(docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES, order: int = ORDER) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score (log10).

    The automaton learns from rows where `held_out` is false, runs of up to `order` words. base_score is
    that of single words with one added to every count. `block_bytes` bounds the text that a task holds at once."""
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    parts = int(size // block_bytes) + 1
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("block"),
    )
    blocks = rows.repartitionById(parts, "block").groupBy("block")
    bits = (parts - 1).bit_length()
    counted = blocks.applyInArrow(_count(order, bits), COUNTED)
    totals = written(counted.repartitionById(1 << bits, "part").groupBy("part").applyInArrow(_total, TOTALS))
    facts = [x or 0 for x in totals.agg(F.sum("tokens"), F.sum("distinct"), F.sum("once")).first()]
    own = totals.select("block", "part", "totals").repartitionById(parts, "block").groupBy("block")
    return blocks.cogroup(own).applyInArrow(_score(order, *facts), SCORED)
