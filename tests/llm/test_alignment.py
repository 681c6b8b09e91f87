"""Token alignment against both libraries run on whole texts, pair by pair."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from clickweave.llm.alignment import align_tokenizers, byte_characters

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
# Made-up texts: copies, odd white space, markers of special tokens, other scripts, one long text.
TEXTS = [None, "", " ", "word", "word", "Word, word.", "two  spaces", " lead", "trail ", "tab\tand\n\nlines \n end", "no break  space",
         "<|endoftext|> and <s> or </s>", "naïve Übergröße 12,345.67 it's", "漢字かな交じり文と 日本語", "emoji 👩‍👩‍👧 \x00\x01", "é ﬁ ½ Ａ",
         "word", "the model's tokens, " * 2000]


def brute_force(texts):
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    to_byte = byte_characters()

    def spans(tokens):
        out, at = [], 0
        for i, token in tokens:
            out.append((i, at, at + len(token)))
            at += len(token)
        return out, b"".join(t for _, t in tokens)

    rows, seen = [], Counter()
    for text in texts:
        left = right = []
        if text:
            first = [(i, bytes(to_byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
            second = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                      for i in b.encode(text)]
            (left, whole), (right, other) = spans(first), spans(second)
            if not whole == other == (" " + text).encode():
                left = right = []
        links = [(x, y) for x, s, e in left for y, t, f in right if s < f and t < e] if len(left) < 5000 else \
            [(x, y) for x, s, e in left for y, t, f in near(right, s, e)]
        ends = sorted({e for _, _, e in left} & {e for _, _, e in right})
        groups = []
        for start, end in zip([0, *ends], ends):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in
                                   (near(left, start, end), near(right, start, end))))
        rows.append([len(left), len(right), len(groups), links, ";".join(groups)])
        seen.update(set(links))
    highest = {}
    for (x, _), n in seen.items():
        highest[x] = max(n, highest.get(x, 0))
    return [(n_a, n_b, n_groups, len(links), sum(seen[p] == highest[p[0]] for p in links), sum(seen[p] for p in links),
             hashlib.sha256(groups.encode()).hexdigest() if n_a else "") for n_a, n_b, n_groups, links, groups in rows]


def near(side, start, end):
    """Tokens that overlap start to end, found by bisection."""
    from bisect import bisect_left, bisect_right
    return side[bisect_right(side, start, key=lambda t: t[2]):bisect_left(side, end, key=lambda t: t[1])]


@pytest.mark.parametrize("pairs_at_once", [1_000_000, 7])
def test_alignment_equals_whole_texts_token_by_token(spark, pairs_at_once):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_a string")
    found = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in
             align_tokenizers(docs, *FILES, pairs_at_once=pairs_at_once).collect()}
    assert [found[i] for i in range(len(TEXTS))] == brute_force(TEXTS)


def test_groups_are_returned_when_asked_for(spark):
    docs = spark.createDataFrame([(1, "word")], "doc_id bigint, text string")
    row = align_tokenizers(docs, *FILES, with_groups=True).first()
    assert hashlib.sha256(row.groups.encode()).hexdigest() == row.groups_sha256 and row.groups.count("|") == row.n_groups


def test_no_documents_give_no_rows(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id bigint, text string"), *FILES).collect() == []
