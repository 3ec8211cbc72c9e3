"""Writes documents as files of token ids for training, with an index for reading them in any order.

Documents are sorted by doc_id and cut into files of about FILE_BYTES of text. Every document is one
record, all numbers little-endian:

    length of the data     8 bytes
    checksum of the length 4 bytes
    data                   doc_id (8 bytes), 1 or 0 for a doc_id of null (2 bytes), width of an id (2 bytes), token ids
    checksum of the data   4 bytes
    line feed              1 byte

A checksum is the masked CRC-32: rotated right by 15 bits, plus a constant, so that a file may hold
data with checksums of its own. Spark's text writer puts out the records as they are, ended by the
line feed: it works on every file system, and a task that is lost or run twice leaves one file.

The index is a Parquet table beside the files. It is built by reading them back, which checks
every record, and holds for each document its file and offset; `read_record` reads one document.

A null text counts as empty; an empty one has only the end id. Rows without doc_id come last, repeated
rows are records of their own. An empty table gives an empty index. Extra columns do not matter.
A file is read as one row, so FILE_BYTES bounds the memory of a task, and a document must stay under 2 GB.
"""

from __future__ import annotations

import codecs
import functools
import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import checkpointed, slices
from tessera.operators.joins import broadcast_if_small
from tessera.session import ship_package

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
FILE_BYTES = 32_000_000
# Memory for the pieces that a worker remembers, about; those not used again go first.
REMEMBERED_BYTES = 100_000_000
# What one of them takes, about, and how many characters it has at most.
PIECE_BYTES = 180
REMEMBERED_LENGTH = 50

_LENGTH, _SUM, _KEY = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<qHH")
_HEAD = _LENGTH.size + _SUM.size
# A space between one of these characters and one that is no white space always starts a new token.
_CUT = re.compile(r" (?<=[!-~À-ɏ] )(?=\S)")
_SPACES = re.compile(r" (?:\s|\Z)")
# A line feed between other characters is a token of its own.
_LINE = re.compile(r"\n(?<=\S\n)(?=\S)")
# Latin and Cyrillic letters.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁҊ-ԯ]+").fullmatch
# Signs behind a word are a token of their own.
_MARKED = re.compile("([A-Za-zÀ-ÖØ-öø-ɏЀ-ҁҊ-ԯ]+)([!-/:-@[-`{-~]+)").fullmatch
# The character by which byte-level vocabularies write each byte: itself if it can be seen.
_SEEN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = "".join(chr(b if b in _SEEN else 256 + sum(c not in _SEEN for c in range(b))) for b in range(256))


def id_type(vocabulary_size: int) -> str:
    """Format letter of the narrowest number that holds every id: 2 or 4 bytes."""
    return "H" if vocabulary_size <= 1 << 16 else "I"


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _SUM.pack(((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def make_record(doc_id: int | None, ids: bytes, kind: str) -> bytes:
    """The record of a document, without the line feed that ends it; `ids` are packed numbers of type `kind`."""
    data = _KEY.pack(doc_id or 0, doc_id is not None, struct.calcsize(f"<{kind}")) + ids
    length = _LENGTH.pack(len(data))
    return b"".join((length, masked_checksum(length), data, masked_checksum(data)))


def read_record(stream: BinaryIO, offset: int) -> tuple[int | None, np.ndarray]:
    """doc_id and token ids of the record at `offset`; fails if it is damaged."""
    stream.seek(offset)
    head = stream.read(_HEAD)
    if len(head) < _HEAD or masked_checksum(head[: _LENGTH.size]) != head[_LENGTH.size :]:
        raise ValueError(f"no record at {offset}")
    size = _LENGTH.unpack_from(head)[0]
    data, check = stream.read(size), stream.read(_SUM.size)
    if len(data) < size or masked_checksum(data) != check:
        raise ValueError(f"damaged record at {offset}")
    doc_id, known, width = _KEY.unpack_from(data)
    return doc_id if known else None, np.frombuffer(data, f"<u{width}", offset=_KEY.size).astype("<u4")


class Encoder(dict):
    """Encodes texts piece by piece; each distinct piece, mostly a word, goes through the tokenizer once.

    The dictionary holds the packed token ids of the pieces met so far. A piece stands behind a space. If it
    begins with a line feed or a space, it stands for itself, without that space. Takes byte-level BPE
    vocabularies that leave text as it is and never join a space to the word before it."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.normalizer or not re.match(r"ByteLevel\(add_prefix_space=False,.*use_regex=True", repr(self.tokenizer.pre_tokenizer)):
            raise ValueError(f"not a plain byte-level vocabulary: {path}")
        size = self.tokenizer.get_vocab_size()
        self.tokenize, self.kind = self.tokenizer.model.tokenize, id_type(size)
        self.packed = [self.pack([i]) for i in range(size)]
        self.line = self._whole("\n")
        self.older, self.held = {}, 0

    def pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.kind}", *ids)

    def _whole(self, text: str) -> bytes:
        return self.pack(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def _word(self, word: str, before: str = "") -> bytes:
        """Ids of letters, with or without the sign for a space before them: one token of the pattern."""
        spelled = word if word.isascii() else codecs.charmap_decode(word.encode(), "strict", _BYTES)[0]
        return b"".join([self.packed[t.id] for t in self.tokenize(before + spelled)])

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            if _LETTERS(piece):
                ids = self._word(piece, "Ġ")
            elif piece[:1] == " ":
                ids = self._word(piece[1:]) if _LETTERS(piece, 1) else self._whole(piece[1:])
            elif piece[:1] == "\n":
                ids = self.line + (self._word(piece[1:]) if _LETTERS(piece, 1) else self._whole(piece[1:]))
            elif marked := _MARKED(piece):
                ids = self[marked[1]] + self[" " + marked[2]]
            else:
                ids = self._whole(" " + piece)
        if len(piece) <= REMEMBERED_LENGTH:
            self[piece] = ids
            self.held += PIECE_BYTES
        return ids

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Packed token ids of each text."""
        found = []
        for text in texts:
            if self.held > REMEMBERED_BYTES // 2:
                self.older, self.held = self.copy(), 0
                self.clear()
            # A space before white space may belong to the token before it.
            pieces = _CUT.split(text or "") if _SPACES.search(text or "") else _LINE.sub(" \n", text or "").split(" ")
            pieces[0] = " " + pieces[0]
            found.append(b"".join(map(self.__getitem__, pieces)))
        return found


@functools.cache
def encoder_of(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that later tasks know the words of earlier ones."""
    return Encoder(path)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = END_ID, file_bytes: int = FILE_BYTES) -> None:
    """Writes the records of all documents into `folder`, in ascending order of doc_id."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = encoder_of(path)
        end = encoder.pack([end_id])
        for batch in slices(batches, "text"):
            ids = encoder.encode(batch["text"].to_pylist())
            records = [make_record(i, x + end, encoder.kind) for i, x in zip(batch["doc_id"].to_pylist(), ids)]
            yield pa.record_batch([pa.array(records, pa.binary())], ["record"])

    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    files = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // file_bytes + 1
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    records = rows.repartitionByRange(files, *order).sortWithinPartitions(*order).mapInArrow(encode, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", "\n").text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, file, offset, start (ids of all documents before it), n_tokens and ids_crc32."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                file, content = batch["file"][i].as_py(), batch["content"][i].as_buffer()
                stream, offset, start, rows = pa.BufferReader(content), 0, 0, []
                while offset < content.size:
                    doc_id, ids = read_record(stream, offset)
                    rows.append((doc_id, offset, start, len(ids), zlib.crc32(ids)))
                    offset, start = stream.tell() + 1, start + len(ids)
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.record_batch([pa.repeat(file, len(rows)), *columns], ["file", *names])

    ship_package(spark)
    names = ["doc_id", "offset", "start", "n_tokens", "ids_crc32"]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    files = files.where("length > 0").select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    found = checkpointed(files.mapInArrow(parse, "file string, " + ", ".join(f"{n} long" for n in names)))
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    earlier = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    sizes = found.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    placed = found.join(broadcast_if_small(before), "file").withColumn("start", F.col("start") + F.col("before"))
    return placed.select("doc_id", "file", "offset", "start", "n_tokens", "ids_crc32")


def write_tokens(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = END_ID, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes `folder`/tokens and `folder`/index, and returns the index."""
    write_token_files(docs, f"{folder}/tokens", vocabulary, end_id, file_bytes)
    read_token_files(docs.sparkSession, f"{folder}/tokens").write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")
