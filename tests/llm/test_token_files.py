"""Files of token ids: whole round trips, random reads and damaged records."""

import os
import zlib

import numpy as np
import pytest
from corpora import documents
from tokenizers import Tokenizer

from tessera.llm import token_files


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))


@pytest.mark.parametrize("file_bytes", [32_000_000, 5_000])
def test_records_hold_the_tokens_of_every_document(spark, tokenizer, tmp_path, file_bytes):
    docs = documents(spark)
    index = token_files.write_tokens(docs, str(tmp_path / "out"), file_bytes=file_bytes).collect()
    want = [(r.doc_id, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]) for r in docs.collect()]
    assert len(index) == len(want) and len({r.file for r in index}) > (file_bytes < 10_000)
    got, start = [], 0
    for r in sorted(index, key=lambda r: r.start):
        with open(tmp_path / "out" / "tokens" / r.file, "rb") as stream:
            doc_id, ids = token_files.read_record(stream, r.offset)
        assert (doc_id, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), start) == (r.doc_id, r.n_tokens, r.ids_crc32, r.start)
        got.append((doc_id, ids.tolist()))
        start += len(ids)
    assert sorted(got, key=repr) == sorted(want, key=repr)
    ids = [i for i, _ in got]
    assert ids == sorted(ids, key=lambda i: (i is None, i or 0))


def test_pieces_join_to_the_tokens_of_the_whole_text(tokenizer):
    parts = ["a", "Bc", "é", "'ll", "9", ".", ",", "-", " ", "  ", "\n", "\t", "\u00a0", "\u2003", "\x1c", "\u3000", "中", "<|endoftext|>"]
    rng = np.random.default_rng(2)
    texts = ["".join(parts[i] for i in rng.integers(0, len(parts), 12)) for _ in range(20_000)]
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    want = tokenizer.encode_batch(texts, add_special_tokens=False)
    wrong = [t for t, ids, w in zip(texts, encoder.encode(texts), want) if ids != encoder.pack(w.ids)]
    assert not wrong


def test_known_words_need_no_tokenizer_at_other_places(tokenizer):
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    encoder.encode(["Now één два.\nThen two### één."])
    encoder.tokenizer = encoder.tokenize = None
    text = "Now два###\nThen één.\nThen два. two."
    assert encoder.encode([text]) == [encoder.pack(tokenizer.encode(text, add_special_tokens=False).ids)]


def test_letters_and_signs_join_to_the_tokens_of_the_whole_text(tokenizer):
    letters = [chr(c) for c in range(33, 0x530) if chr(c).isprintable()]
    texts = [f"a{c} {c}b\n{c} {c}.\n{c}{c}, \n{c} x\n\n{c}'s {c}-- '{c}" for c in letters] + ["\nA b\n", " \na", "a \n b", "\n \n", "a" * 60 + " b"]
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    want = tokenizer.encode_batch(texts + texts, add_special_tokens=False)
    wrong = [t for t, ids, w in zip(texts + texts, encoder.encode(texts + texts), want) if ids != encoder.pack(w.ids)]
    assert not wrong


def test_damaged_records_are_refused(tmp_path):
    record = token_files.make_record(5, np.array([1, 2], "<u4").tobytes(), "I")
    for place in range(len(record)):
        path = tmp_path / str(place)
        path.write_bytes(record[:place] + bytes([record[place] ^ 1]) + record[place + 1 :])
        with open(path, "rb") as stream, pytest.raises(ValueError):
            token_files.read_record(stream, 0)


def test_empty_table(spark, tmp_path):
    assert token_files.write_tokens(documents(spark).limit(0), str(tmp_path / "none")).count() == 0
