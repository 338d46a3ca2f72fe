"""Token files: every id comes back, and damage is found."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from pawledger.llm import token_coder, token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("ids", [
    [], [7], [65535, 0] * 5000, list(range(10_000)), [3] * 4097,
    # One id outweighs all others, of which there are as many as there can be.
    [0] * 1_000_000 + list(range(1 << 16))])
def test_coder_starttrip(ids):
    ids = np.array(ids, np.int32)
    coded = token_coder.encode(ids)
    assert np.array_equal(token_coder.decode(*coded, len(ids), token_coder.checksums(ids)), ids)


def test_repetition_is_cheap_and_damage_is_found():
    ids = np.array([5, 900, 31, 7] * 2000, np.int32)
    words, counts, known = token_coder.encode(ids)
    assert len(words) * 16 < 0.1 * len(ids) * 16
    words[0] ^= 0x4000
    with pytest.raises(ValueError, match="block 0"):
        token_coder.decode(words, counts, known, len(ids), token_coder.checksums(ids))
    with pytest.raises(ValueError, match="65,536"):
        token_coder.encode(np.array([1 << 16]))


def test_blocks_know_what_follows_elsewhere():
    # No id comes twice within a block.
    ids = np.array(list(range(3000)) * 10, np.int32)
    words, _, _ = token_coder.encode(ids)
    assert len(words) * 16 < 2 * len(ids)


def test_words_are_encoded_once_whatever_mark_follows():
    text = "End end. end, Énd éND! it's 'end' a?! x.y e\u0301. =\u0338 <|endoftext|>. end"
    plain = Tokenizer.from_file(FILE)
    for whole in (False, True):
        if whole:
            plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        words = token_files.WordTokenizer(plain.to_str())
        ids, lengths = words.encode(pa.array([text, "", "end."]))
        want = [plain.encode(t, add_special_tokens=False).ids for t in (text, "", "end.")]
        assert ids.tolist() == sum(want, []) and lengths.tolist() == [len(w) for w in want]
        # A tokenizer that keeps marks at their words gets them whole.
        assert ("end." in words.known) == whole


def test_few_words_stay_known(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_WORDS", 100)
    plain = Tokenizer.from_file(FILE)
    words = token_files.WordTokenizer(plain.to_str())
    for start in "abcde":
        # Made-up words, of which the next texts share the first twenty.
        text = " ".join([f"the{c}" for c in "abcdefghijklmnopqrst"] + [f"{start}{c}{end}" for c in "abcdefghijklmnopqrst" for end in ("X", "é", "7")])
        ids, lengths = words.encode(pa.array([text, text[:50]]))
        assert ids.tolist() == sum((plain.encode(t, add_special_tokens=False).ids for t in (text, text[:50])), [])
        assert 80 <= len(words.known) <= 100


def test_packed_ids_are_the_same(spark):
    docs = spark.createDataFrame([(2, "It's the end."), (1, None), (3, "of it " * 3000)], "doc_id long, text string")
    segments = token_files.write_token_files(docs, FILE, 2)
    whole = {r.doc: np.array(r.ids, "<u4").tobytes() for r in token_files.read_token_files(segments).collect()}
    assert {r.doc: bytes(r.ids) for r in token_files.read_token_files(segments, packed=True).collect()} == whole


def test_files_hold_the_ids_of_whole_texts(spark, monkeypatch):
    texts = [None, "", " \n ", "It's the  END.\nOf\tall, isn't it?", "ΣΑΣ ΟΔΟΣ. É é ́x", "<|endoftext|> a<|endoftext|>b",
             "a b\x1cc\x85d", "日本語 テキスト 12345", "word " * 30_000, "same", "same"]
    rows = [(i * 7 % 50, t, "k") for i, t in enumerate(texts)] + [(None, "no id", "k"), (7, "again", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    got = token_files.read_token_files(token_files.write_token_files(docs, FILE, 2)).collect()
    plain = Tokenizer.from_file(FILE)
    want = sorted((-1 if d is None else d, [*plain.encode(t or "", add_special_tokens=False).ids, 2]) for d, t, _ in rows)
    assert sorted((-1 if r.doc is None else r.doc, r.ids) for r in got) == want
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at
        at += len(r.ids)
    order = [-1 if r.doc is None else r.doc for r in sorted(got, key=lambda r: r.start)]
    assert order == sorted(order)
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), FILE, 2)).count() == 0
