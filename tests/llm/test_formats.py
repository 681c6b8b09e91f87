"""SentencePiece ids, token files, web archives and page texts: round trips and
comparisons with the libraries. All texts and pages are made up for the tests."""

import hashlib
import os
import random
import zipfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs

from clickweave.llm import tokenfiles
from clickweave.llm.pages import leaf_blocks, main_text, extract_text, train_field
from clickweave.llm.sentencepiece import encode_texts
from clickweave.llm.warc import DATA, INDEX, read_archives, write_archives, zip_directory
from clickweave.llm.wordcache import WordTokens

ODD_TEXTS = [None, "", " ", "  two  spaces ", "tab\tand\nline", "日本語 🎉 é", "a▁b", "=" * 40, "x" * 50_000,
             "word " * 50_000, "nul\x00 and �", "<s> </s> <|endoftext|>", "don't we'll", "İstanbul é"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    made = ["".join(rng.choice("abcdest in.-_\n01éß") for _ in range(rng.randint(1, 300))) for _ in range(300)]
    return ODD_TEXTS + made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, "clash") for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string").repartition(3)


def test_sentencepiece_ids_equal_the_library(docs, texts):
    import sentencepiece
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = {r.doc_id: r for r in encode_texts(docs, model).collect()}
    for i, text in enumerate(texts):
        assert found[i * 3].token_ids == library.encode(text or ""), repr(text)[:80]
        assert found[i * 3].round_trip == ("▁" not in (text or ""))
    assert encode_texts(docs.limit(0), model).count() == 0


def test_only_short_words_are_remembered():
    def encode(words):
        sizes = np.array([len(w) for w in words.to_pylist()], np.int64)
        return sizes, np.repeat(sizes, sizes)

    cache = WordTokens(encode)
    words = ["z" * 1000, "ab", "y" * 900, "c", "def"]
    for batch in (words, words[::-1], ["new", *words]):
        starts, lengths, tokens = cache.distinct(pa.array(batch))
        assert [tokens[s:s + n].tolist() for s, n in zip(starts, lengths)] == [[len(w)] * len(w) for w in batch]
    assert set(cache.places) == {"ab", "c", "def", "new"} and len(cache.tokens) == 9


def test_token_files_hold_the_library_ids_in_order(docs, texts):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = [e.ids + [1] for e in Tokenizer.from_file(file).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    segments = tokenfiles.write_token_files(docs, file)
    found = sorted(tokenfiles.read_token_files(segments).collect())
    start = 0
    for i, ids in enumerate(encoded):
        assert tuple(found[i]) == (i * 3, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), repr(texts[i])[:80]
        start += len(ids)
    assert tokenfiles.read_token_files(tokenfiles.write_token_files(docs.limit(0), file)).count() == 0


@pytest.mark.parametrize("counts", [[0, 5], [1], [3, 1, 1, 0, 9], [2 ** i for i in range(40)], list(range(1, 3000))])
def test_huffman_code_round_trip(counts):
    counts = np.array(counts)
    lengths = tokenfiles.code_lengths(counts)
    used = lengths[counts > 0].astype(float)
    assert used.max() <= tokenfiles.LONGEST_CODE and (2.0 ** -used).sum() <= 1
    ids = np.random.default_rng(0).choice(np.flatnonzero(counts), 10_001)
    words, checkpoints = tokenfiles.pack(ids, tokenfiles.canonical_codes(lengths), lengths)
    assert (tokenfiles.unpack(words, checkpoints, len(ids), lengths) == ids).all()


def test_huffman_code_is_the_shortest():
    import heapq
    counts = np.random.default_rng(1).integers(1, 1000, 200)
    heap, total = counts.tolist(), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        joined = heapq.heappop(heap) + heapq.heappop(heap)
        total += joined
        heapq.heappush(heap, joined)
    assert (tokenfiles.code_lengths(counts) * counts).sum() == total


def test_archives_give_every_page_back(spark):
    long, short = "<p>é</p>" * 200, "<p>short</p>"
    pages = [(1, "http://a.test/ä b", long), (5, None, long), (3, "http://a.test/", long), (4, "x", short), (6, "y", short),
             (7, "", None), (8, "z", ""), (9, "big", "ab" * 2_000_000)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    packages = write_archives(df)
    found = {r.page_id: r for r in read_archives(packages).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), found[page_id]
        revisit = page_id in (1, 3)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 5) if revisit else ("response", None))
        assert row.payload == (None if revisit else payload)
    assert read_archives(write_archives(df.limit(0))).count() == 0


def test_zip_directory_reads_large_archive_numbers(tmp_path, monkeypatch):
    # With the limit lowered, every number goes to the ZIP64 fields, as in an archive of many gigabytes.
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = str(tmp_path / "large.wacz")
    with zipfile.ZipFile(path, "w") as package:
        package.writestr(DATA, b"0123456789" * 10)
        package.writestr(INDEX, b"index of records")
        package.comment = b"made for a test"
    with fs.LocalFileSystem().open_input_file(path) as file:
        places = zip_directory(file)
        assert file.read_at(places[INDEX][1], places[INDEX][0]) == b"index of records"
        assert places[DATA][1] == 100


@pytest.fixture(scope="module")
def field():
    return train_field()


def test_page_text_of_a_new_layout(field):
    page = """<!DOCTYPE html><title>No</title><body><div class="cookie notice">We use cookies to count our visitors.</div>
    <nav><ul><li><a href=/>Start</a><li><a href=/x>More</a></ul></nav><script>var t = "</p><p>no";</script>
    <article><h1>Of &amp; bees</h1><p>They   fly<br>far<p>and <b>wor</b>k&nbsp;hard.<!-- <p>hidden --><p>Yes</article>
    <section class="comments"><p>I like bees too, they are good for the garden and the soul.</p></section>
    <form><p>Your mail</p></form><aside>Read next: wasps are not that bad</aside><footer>&copy; Bee news"""
    assert main_text(page, field) == "Of & bees They fly far and work hard. Yes"


def test_labels_equal_the_best_of_all_labelings(field):
    from itertools import product
    from clickweave.llm.pages import describe
    page = "<nav>a</nav><div>One two three four.</div><p>b</p><aside>c</aside><p>Some more words, and an end.</p><footer>d</footer>"
    blocks = leaf_blocks(page)
    gain = [sum(field.weights.get(f, 0) for f in {*b.above, *describe(b)}) for b in blocks]

    def total(labels):
        return field.follows[2][labels[0]] + sum(g for g, y in zip(gain, labels) if y) + sum(
            field.follows[a][b] for a, b in zip(labels, labels[1:]))
    assert tuple(map(int, field.labels(blocks, {}))) == max(product((0, 1), repeat=len(blocks)), key=total)


def test_page_text_of_odd_pages(spark, field):
    pages = [(1, None, "a"), (2, "", "a"), (3, "<article>", "a"), (4, "<article><p>x</p>" + "<p>Long text.</p>" * 20_000, "a"),
             (5, "<" * 2000, "a"), (6, '<article><p title="open>Text', "a"), (7, "</div></p><article><p>Fine.</article>", "a")]
    df = spark.createDataFrame(pages, "page_id bigint, html string, text string")
    found = {r.page_id: r for r in extract_text(df, field).collect()}
    assert [found[i].text for i in (1, 2, 3, 7)] == ["", "", "", "Fine."]
    assert found[4].text == "x" + " Long text." * 20_000
    assert all(r.n_chars == len(r.text) for r in found.values())
