"""Encoding, packing and token files against the tokenizers library."""

from __future__ import annotations

import hashlib
import zlib
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartwheel.llm.packing import packed
from cartwheel.llm.token_files import from_words, read_token_files, to_words, write_token_files
from cartwheel.llm.token_ids import encoder, tokenizer_file
from cartwheel.llm.word_bpe import encoded_and_decoded, word_bpe

BYTES, WORDS = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")

#: Made up for the test: odd white space, accents, special tokens, digits, repeats.
TEXTS = ["", " ", "a  b", "Two words.", "line one\nline two,\n\nthree \n four\t5", "İstanbul's ΣΑΣ é é \x1c\x1d x\x1ey",
         "<|endoftext|>a<|startoftext|> it's we'll 12345 ###--", "\n\n  lead", "trail \n", "aaaaaaaa bananas " * 9,
         "日本語 テキスト　x", "\r\nwin\r\nlines\x85next", "x" * 5000, "the " * 3000, "thththth ininininin anananan"]


@lru_cache
def unpadded(path: str) -> Tokenizer:
    library = Tokenizer.from_file(path)
    library.no_padding()
    library.no_truncation()
    return library


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "x") for k, text in enumerate([*TEXTS, None, "Two words."])]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


ODD_TEXT = st.text(st.sampled_from(list("aAbthein's ,.\n\t\r 12é́İΣ#<|>\x1c\x85　")), max_size=60)


@settings(max_examples=400, deadline=None)
@given(ODD_TEXT)
def test_wordwise_ids_equal_the_library(text):
    ids = np.array(unpadded(BYTES).encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert encoder(BYTES).encode([text]) == [ids]


@settings(max_examples=400, deadline=None)
@given(ODD_TEXT)
def test_merges_equal_the_library(text):
    library = unpadded(WORDS)
    ids = library.encode(text, add_special_tokens=False).ids
    assert word_bpe(WORDS).encode([text]) == [(" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]


def test_encoded_and_decoded(docs):
    library = unpadded(WORDS)
    for digests in (False, True):
        rows = encoded_and_decoded(docs, WORDS, digests=digests).collect()
        assert len(rows) == len(TEXTS) + 2
        for row in rows:
            text = ([*TEXTS, None, "Two words."][row.doc_id]) or ""
            ids = library.encode(text, add_special_tokens=False).ids
            said = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
            if digests:
                said = tuple(hashlib.sha256(x.encode()).hexdigest() for x in said)
            assert (row.n_tokens, row.ids, row.decoded) == (len(ids), *said)


def document_ids() -> dict[int, list[int]]:
    library = unpadded(BYTES)
    return {k: [*library.encode(text or "", add_special_tokens=False).ids, 0]
            for k, text in enumerate([*TEXTS, None, "Two words."])}


def test_packed_sequences_hold_every_id_once(docs):
    pieces = packed(docs, BYTES, window=64).collect()
    rest = document_ids()
    by_sequence: dict[int, list] = {}
    for doc, ids in rest.items():
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == np.array(ids, "<u4").tobytes()
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert {p.doc_tokens for p in own} == {len(ids)}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for k, spans in by_sequence.items():
        ends = np.cumsum([length for _, length in sorted(spans)])
        assert [offset for offset, _ in sorted(spans)] == [0, *ends[:-1]]
        assert ends[-1] == 64 or k == max(by_sequence) and ends[-1] < 64


def test_token_files_return_what_was_written(spark, docs, scratch):
    write_token_files(docs, BYTES, f"{scratch}/tokens")
    start = 0
    for row, (doc, ids) in zip(sorted(read_token_files(spark, f"{scratch}/tokens").collect()),
                               sorted(document_ids().items()), strict=True):
        assert (row.doc_id, row.start, row.n_tokens) == (doc, start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_no_documents(spark, docs, scratch):
    none = docs.limit(0)
    write_token_files(none, BYTES, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0
    assert packed(none, BYTES).count() == encoded_and_decoded(none, WORDS).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 63).flatmap(lambda b: st.integers(0, (1 << b) * 2 - 1)), max_size=300), st.integers(0, 5000))
def test_words_return_their_ids(ids, zeros):
    values = np.array(ids + [0] * zeros + ids, np.uint64)
    words, blocks = to_words(values)
    assert np.array_equal(from_words(words), values)
    for k, at in enumerate(blocks.tolist()):
        end = blocks[k + 1] if k + 1 < len(blocks) else len(words)
        assert np.array_equal(from_words(words[at:end]), values[4096 * k:4096 * (k + 1)])
