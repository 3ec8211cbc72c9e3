"""SentencePiece encoding and decoding in numpy batches.

A BPE model defines its tokens by merges: of all adjacent pieces whose union is a piece, the one of
highest score is merged first, the leftmost of equals, until none is left. Words of equal length
advance together: prefix hashes give the hash of any substring, a binary search in the sorted piece
hashes gives its score, and a row-wise maximum picks the merge of every word at once. Characters
that are no piece become their UTF-8 bytes. No piece crosses from a letter to a space, so words are
encoded apart, each distinct one once.

Words above LONG_WORD characters go to the sentencepiece library one by one.

Only models that take text as it is (no Unicode normalisation, one space put in front, byte
fallback) are accepted. The tokens are those of the library. Decoding gives back every text, but
for U+2581, which stands for a space. A null text has null tokens; an empty one has none.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tessera.llm.common import slices
from tessera.session import ship_package

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
LONG_WORD = 200
# Words remembered by a task before it starts anew; bounds its memory.
REMEMBERED = 200_000
OUT = ["doc_id", "n_tokens", "tokens", "text"]
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
_BASE = np.uint64(0xD6E8FEB86659FD93)


class Pieces(NamedTuple):
    """A model's pieces: sorted hashes with scores and ids, ids of single bytes, texts by id."""

    hashes: np.ndarray
    scores: np.ndarray
    ids: np.ndarray
    byte_ids: list[int]
    texts: list[bytes]
    model: bytes


def _characters(words: list[str]) -> np.ndarray:
    """Words of equal length as rows of scrambled code points."""
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(len(words), -1)
    x = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _prefixes(characters: np.ndarray) -> np.ndarray:
    """Column i holds the hash of the first i characters."""
    out = np.zeros((characters.shape[0], characters.shape[1] + 1), dtype=np.uint64)
    for i in range(characters.shape[1]):
        out[:, i + 1] = out[:, i] * _BASE + characters[:, i]
    return out


def load_pieces(path: str | None = None) -> Pieces:
    """Reads a model; the default is MODEL in the folder that TOKENIZER_DIR names."""
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    ids = range(model.get_piece_size())
    if model.normalize(" a  ﬁ ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}ﬁ{SPACE}" or not any(map(model.is_byte, ids)):
        raise ValueError("the model must leave text as it is and fall back to bytes")
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in ids]
    texts = [b"" if special[i] else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
    for value, i in enumerate(byte_ids):
        texts[i] = bytes([value])
    by_length = defaultdict(list)
    for i in ids:
        if not special[i]:
            by_length[len(model.id_to_piece(i))].append(i)
    order = [i for group in by_length.values() for i in group]
    hashes = np.concatenate([_prefixes(_characters([model.id_to_piece(i) for i in group]))[:, -1] for group in by_length.values()])
    rank = np.argsort(hashes)
    scores = np.array([model.get_score(i) for i in order])
    return Pieces(hashes[rank], scores[rank], np.array(order, dtype=np.int32)[rank], byte_ids, texts, model.serialized_model_proto())


def _encode_equal(words: list[str], pieces: Pieces) -> list[bytes]:
    """Token ids, as packed 32-bit numbers, of words that have the same length."""
    length = len(words[0])
    prefix = _prefixes(_characters(words))
    powers = np.ones(length + 1, dtype=np.uint64)
    powers[1:] = np.multiply.accumulate(np.full(length, _BASE))

    def find(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = prefix[row, end] - prefix[row, start] * powers[end - start]
        place = np.minimum(np.searchsorted(pieces.hashes, key), len(pieces.hashes) - 1)
        return place, pieces.hashes[place] == key

    def score(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        place, found = find(row, start, end)
        return np.where(found, pieces.scores[place], -np.inf)

    rows = np.arange(len(words))
    # For each segment start: where it ends, where the one before starts, and the score of joining the next.
    ends = np.tile(np.arange(1, length + 2), (len(words), 1))
    before = np.tile(np.arange(-1, length), (len(words), 1))
    alive = np.ones((len(words), length), dtype=bool)
    join = np.full((len(words), length), -np.inf)
    for i in range(length - 1):
        join[:, i] = score(rows, np.full(len(words), i), np.full(len(words), i + 2))
    while len(rows):
        left = join[rows].argmax(axis=1)
        going = join[rows, left] > -np.inf
        rows, left = rows[going], left[going]
        middle = ends[rows, left]
        end = ends[rows, middle]
        ends[rows, left] = end
        before[rows, end] = left
        alive[rows, middle] = False
        join[rows, middle] = -np.inf
        join[rows, left] = -np.inf
        more = end < length
        join[rows[more], left[more]] = score(rows[more], left[more], ends[rows[more], end[more]])
        previous = before[rows, left]
        more = previous >= 0
        join[rows[more], previous[more]] = score(rows[more], previous[more], end[more])
    row, start = np.nonzero(alive)
    place, found = find(row, start, ends[row, start])
    ids = pieces.ids[place]
    bounds = np.searchsorted(row, np.arange(len(words) + 1))
    out = [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    for r in np.unique(row[~found]):
        a, b = bounds[r], bounds[r + 1]
        tokens: list[int] = []
        for i, known, at in zip(ids[a:b], found[a:b], start[a:b]):
            tokens += [int(i)] if known else [pieces.byte_ids[x] for x in words[r][at].encode()]
        out[r] = np.array(tokens, dtype=np.int32).tobytes()
    return out


def encode_words(words: Iterable[str], pieces: Pieces) -> dict[str, bytes]:
    """Packed token ids of distinct words, each with its leading spaces as SPACE."""
    groups, out = defaultdict(list), {}
    for word in words:
        groups[len(word)].append(word)
    for length, group in groups.items():
        if length > LONG_WORD:
            model = sentencepiece.SentencePieceProcessor(model_proto=pieces.model)
            out.update((w, np.array(model.encode(w[1:]), dtype=np.int32).tobytes()) for w in group)
            continue
        step = max(1, 500_000 // length)
        for i in range(0, len(group), step):
            out.update(zip(group[i : i + step], _encode_equal(group[i : i + step], pieces)))
    return out


def encode_texts(texts: Iterable[str | None], pieces: Pieces, known: dict[str, bytes]) -> list[np.ndarray | None]:
    """Token ids of each text. `known` remembers words between calls."""
    split = [None if t is None else _WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
    if len(known) > REMEMBERED:
        known.clear()
    known.update(encode_words({w for words in split if words for w in words if w not in known}, pieces))
    return [None if words is None else np.frombuffer(b"".join([known[w] for w in words]), dtype=np.int32) for words in split]


def decode_ids(ids: np.ndarray, texts: list[bytes]) -> str:
    return b"".join([texts[i] for i in ids.tolist()])[1:].decode("utf-8", "replace")


def _token_lists(ids: list[np.ndarray | None]) -> pa.ListArray:
    offsets = np.append(0, np.cumsum([0 if x is None else len(x) for x in ids]))
    missing = np.array([x is None for x in ids] + [False])
    values = np.concatenate([np.zeros(0, np.int32), *(x for x in ids if x is not None)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32(), mask=missing), values)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document: doc_id, n_tokens, tokens, and the text decoded from them."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(load_pieces(path)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = Pieces(*shared.value), {}
        for batch in slices(batches, "text"):
            ids = encode_texts(batch["text"].to_pylist(), pieces, known)
            texts = [None if x is None else decode_ids(x, pieces.texts) for x in ids]
            sizes = pa.array([0 if x is None else len(x) for x in ids], pa.int32())
            yield pa.record_batch([batch["doc_id"], sizes, _token_lists(ids), pa.array(texts, pa.string())], OUT)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_tokens int, tokens array<int>, text string")
