"""Token ids against the tokenizer library; all texts are made up."""

import os

import pyarrow as pa
import pytest
from corpora import odd_rows, words
from tokenizers import Tokenizer

from ticklake.llm.token_ids import TokenIds

ODD = ["", "a", "  ", " a  b   c    d", "\n\n b \n \n\nc", "x\0y\1z <|endoftext|> q", "a <|endoftext|>  b", "it's we'll 'sx  's",
       "ü漢字 ٣٤ ½²", "a\u00a0\u00a0b\u2003 c\x1c\x1d d\x85e", "😀😀 x", "trail  ", "x" * 200 + " " + "!" * 100,
       "\t\tif x:\n\t\t  y\r\n\r\n", "of-the 12,345.67 don'T"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_are_the_librarys(path):
    texts = ODD + [t or "" for _, t in odd_rows()] + [" ".join(words(i, 40)) for i in range(200)]
    library = Tokenizer.from_file(path)
    assert [ids.tolist() for ids in TokenIds(path)(pa.array(texts))] == [
        library.encode(t, add_special_tokens=False).ids for t in texts]
    assert TokenIds(path)(pa.array([], pa.string())) == []
    assert [len(ids) for ids in TokenIds(path)(pa.array(["", ""]))] == [0, 0]


def test_each_different_word_is_merged_once_however_often_it_occurs(path, monkeypatch):
    encode, seen = TokenIds(path), []
    merge = encode._merge
    monkeypatch.setattr(encode, "_merge", lambda raw: seen.append(len(raw)) or merge(raw))
    got = encode(pa.array(["so it goes, and so it went"] * 500 + ["and so it goes"] * 500))
    assert len(got) == 1000 and sum(seen) <= 10
