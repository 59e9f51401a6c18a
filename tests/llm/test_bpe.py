"""Byte-level BPE against the tiktoken library, on hand-made texts and on generated ones."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from crmworks.llm import bpe

RANKS = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
TOKENS = {i: token for token, i in RANKS.items()}
#: The published split pattern of the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})
ENCODER = bpe.PieceEncoder(RANKS)

ODD_TEXTS = ["", " ", "  two  spaces ", "it's we'll 'scuse \n\n\tend\n", "Ünïcode ñandú çа mixed", "日本語 text 12345",
             "aaaaaaaaaaaaaaaaaaaa", "a" * 3000 + " b", "<|endoftext|> plain", "x\x00y\x1cz\x85w\u3000v", "e\u0301 \u0301"]


def _ids(text: str) -> list[int]:
    raw = ENCODER.encode([text])[0]
    return [int.from_bytes(raw[i:i + 4], "little") for i in range(0, len(raw), 4)]


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_odd_texts_match_library(text):
    assert _ids(text) == LIBRARY.encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("aeinorst 'hdlm.,\n\té1ß日"), max_size=60))
def test_generated_texts_match_library(text):
    assert _ids(text) == LIBRARY.encode_ordinary(text)


def test_every_code_point_is_cut_as_in_library():
    """Each character stands between a letter and a digit, so that its class decides the cuts."""
    for start in range(0, 0x110000, 0x4000):
        text = " ".join(f"a{chr(c)}1{chr(c)}" for c in range(start, start + 0x4000) if not 0xD800 <= c < 0xE000)
        assert _ids(text) == LIBRARY.encode_ordinary(text), hex(start)


def test_merging_in_rounds_equals_index_of_pairs():
    """Also for pieces whose merges end in different rounds."""
    draw = random.Random(4)
    pieces = ["".join(draw.choices("aeinorsthdl é日", k=draw.randrange(1, 40))).encode() for _ in range(3000)]
    got = ENCODER.merge_in_rounds(pieces)
    assert got == ENCODER.merge(pieces)
    for piece, ids in zip(pieces[:300], got):
        assert b"".join(TOKENS[int.from_bytes(ids[i:i + 4], "little")] for i in range(0, len(ids), 4)) == piece


def test_forgetting_pieces_changes_nothing():
    small = bpe.PieceEncoder(RANKS, remembered=3)
    texts = [" ".join(["one two", str(i), "three four"]) for i in range(20)]
    assert [small.encode([t])[0] for t in texts] == ENCODER.encode(texts)


def test_long_runs_are_not_remembered():
    encoder = bpe.PieceEncoder(RANKS)
    texts = ["short " + "字" * 500 + " " + "ab1" * 200, "字" * 500]
    assert encoder.encode(texts) == encoder.encode(texts) == ENCODER.encode(texts)
    assert max(map(len, encoder.known)) <= bpe.LONGEST_KEPT


def test_digests_of_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate([*ODD_TEXTS, None])] + [(0, "", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = sorted(map(tuple, bpe.token_digests(docs).collect()), key=repr)
    want = []
    for doc_id, text, _ in rows:
        ids = LIBRARY.encode_ordinary(text or "")
        want.append((doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    assert got == sorted(want, key=repr)
    assert bpe.token_digests(docs.limit(0)).collect() == []


def test_decoding_missing_and_empty_ids(spark):
    encoded = spark.createDataFrame([(1, None), (2, []), (3, [RANKS[b"a"], RANKS[b"b"]]), (4, None)], "doc_id long, token_ids array<int>")
    got = bpe.decode(encoded, RANKS).collect()
    assert [(r.doc_id, bytes(r.decoded)) for r in sorted(got)] == [(1, b""), (2, b""), (3, b"ab"), (4, b"")]


def test_one_pass_equals_two(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD_TEXTS, None])], "doc_id long, text string")
    want = sorted(map(tuple, bpe.decode(bpe.encode(docs, RANKS, 3), RANKS, 2).collect()))
    assert sorted(map(tuple, bpe.round_trip(docs, RANKS, 4).collect())) == want
