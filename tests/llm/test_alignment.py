import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from corpora import documents, odd_rows, words

from ticklake.llm import alignment
from ticklake.llm.queries import PIECES, tokenizer_file

# Made-up texts, some of which hold the strings of special tokens or cannot be spelt back.
TEXTS = ["a b", "  a", "a▁b", "x\n\ny\tz  ", "<s> hi <|endoftext|>", "<0x41> don't", "\U0001f642\U0001f642", " ", "l'été 123abc"]


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs TOKENIZER_DIR")
    return tokenizer_file(), tokenizer_file(name=PIECES)


def spans(pieces):
    """(start, end, id) of each token."""
    out, at = [], 0
    for i, piece in pieces:
        out.append((at, at + len(piece), i))
        at += len(piece)
    return out


def plain_alignment(text, files):
    """Token lists, groups and links of one text, by comparing all pairs of tokens."""
    bpe = tokenizers.Tokenizer.from_file(files[0])
    bpe.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=files[1])
    if not text:
        return [], [], [], []
    line = (" " + text).encode()
    found = bpe.encode(" " + text, add_special_tokens=False)
    pieces = alignment.tokenizer(files[0]).pieces.to_pylist()
    a = spans([(i, pieces[i]) for i in found.ids])
    spell = lambda i: (bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                       else model.id_to_piece(i).replace("▁", " ").encode())
    b = spans([(i, spell(i)) for i in model.encode(text)])
    if b"".join(pieces[i] for i in found.ids) != line or b"".join(spell(x[2]) for x in b) != line:
        return [], [], [], []
    borders = sorted({x[1] for x in a} & {x[1] for x in b})
    groups = ["|".join(",".join(str(i) for s, e, i in side if lo <= s and e <= hi) for side in (a, b))
              for lo, hi in zip([0, *borders], borders)]
    links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
    return a, b, groups, links


def test_equals_comparing_all_pairs_of_tokens(spark, files):
    rows = list(enumerate(TEXTS + [" ".join(words(3, 40)), None, ""])) + [(3, TEXTS[3]), (None, TEXTS[0])]
    plain = {t: plain_alignment(t, files) for _, t in rows}
    docs = Counter(pair for _, t in rows for pair in set(plain[t][3]))
    top = {a: max(n for (x, _), n in docs.items() if x == a) for a, _ in docs}
    expected = []
    for i, t in rows:
        a, b, groups, links = plain[t]
        expected.append((i, len(a), len(b), len(groups), len(links), sum(docs[x] == top[x[0]] for x in links),
                         sum(docs[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    got = alignment.align_tokenizers(documents(spark, rows), *files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_keeps_every_odd_row(spark, files):
    docs = documents(spark, odd_rows())
    got = alignment.align_tokenizers(docs, *files).collect()
    assert len(got) == len(odd_rows())
    assert {r["doc_id"]: r["n_a"] > 0 for r in got if r["doc_id"]} == {i: bool(t) for i, t in odd_rows() if i}
    assert alignment.align_tokenizers(docs.where("false"), *files).count() == 0
