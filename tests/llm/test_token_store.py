"""Token files: single-token access, round trips, and ids equal to the tokenizers library's."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crmworks.llm import token_store

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE)
LIBRARY = Tokenizer.from_file(PATH)
WORDS = token_store.WordTokenizer(LIBRARY.to_str(), remembered=50)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=700), max_size=4))
def test_every_token_is_addressable(docs):
    ids = [i for d in docs for i in d]
    ends = np.cumsum([len(d) for d in docs])
    file = token_store.TokenFile(token_store.pack_tokens(range(len(docs)), ends, ids))
    assert file.all().tolist() == ids
    assert [file[i] for i in range(len(ids))] == ids
    assert file.ends.tolist() == ends.tolist()
    with pytest.raises(IndexError):
        file[len(ids)]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("aeinrst'  \n\t\x85\xa0.,|19ÉéßΣσ́\x1c日"), max_size=50))
def test_ids_equal_library(text):
    assert np.frombuffer(WORDS.encode([text])[0], "<u4").tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


def test_runs_of_many_texts_are_looked_up_once():
    class Counted(dict):
        reads = 0

        def __getitem__(self, run):
            self.reads += 1
            return super().__getitem__(run)

    words = token_store.WordTokenizer(LIBRARY.to_str())
    words.known = Counted()
    texts = ["the old elm, the red elm\n" * 50, "", "elm", " the\n\nred "] * 20
    assert [np.frombuffer(own, "<u4").tolist() for own in words.encode(texts)] \
        == [LIBRARY.encode(text, add_special_tokens=False).ids for text in texts]
    assert words.known.reads < 20
    assert words.encode([]) == []


def test_special_tokens_and_odd_letters_equal_library():
    for text in ["a<|endoftext|>, b", "<|ENDOFTEXT|>. X", "ΑΣ, ΑΣ Σ", "İstanbul. ẞ!", "it's. 'S \"we'll\"?!", "x²; 5_ a_b- e\u0301, e\u0301", "<|startoftext|><|", "Ǆ; ŉ."]:
        got = np.frombuffer(WORDS.encode([text, text + " more"])[0], "<u4").tolist()
        assert got == LIBRARY.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("text", [
    "\u09b8\u09ae\u09df, \u09b8\u09ae\u09df", "\u092a\u0939\u093e\u095c, \u0958! \u09dc. \u09dd;", "J\u030c x", "H\u0331 x", "\u03aa\u0301 x",
    "J\u030c \u0130, x", "<| \u0130, \u095c, J\u030c."])
def test_composed_letters_equal_library(text):
    assert np.frombuffer(WORDS.encode([text])[0], "<u4").tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" ,.'<|JHWTYAsi\u0130\u03a3\u03aa\u0301\u0307\u030c\u0331\u0338\u095c\u09df\u212a\u037e")), max_size=30))
def test_ids_of_any_characters_equal_library(text):
    assert np.frombuffer(WORDS.encode([text])[0], "<u4").tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


def test_files_hold_all_documents_in_order(spark, tmp_path):
    rng = random.Random(2)
    texts = [None, "", " \n ", "One <|endoftext|> two", "long words " * 20_000] + \
        [" ".join(rng.choices(["the", "Été", "x1", "don't", "\n"], k=rng.randrange(30))) for _ in range(80)]
    rows = [(7 * i % 1000, t, "x") for i, t in enumerate(texts)] + [(7, "again", "x"), (7, "again", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    token_store.write_tokens(docs, str(tmp_path / "files"), LIBRARY.to_str(), file_tokens=100)
    got = sorted(token_store.read_tokens(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    want, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = LIBRARY.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == want


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_store.write_tokens(docs, str(tmp_path / "none"), LIBRARY.to_str())
    assert token_store.read_tokens(spark, str(tmp_path / "none")).collect() == []
