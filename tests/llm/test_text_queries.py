"""The text operators applied to a folder of tables: held-out folds, digests and odd rows.
All rows are made up for the tests."""

import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from clickweave.llm import queries
from clickweave.llm.decontamination import benchmark_hits
from clickweave.llm.embeddings import near_vectors
from clickweave.llm.language import LONGEST_GRAM, predict_language, train_language
from clickweave.llm.pages import extract_text, train_field
from clickweave.llm.simhash import fingerprint
from clickweave.llm.warc import read_archives, write_archives

WORDS = "river boat morning quiet people walk along bank water stone bridge light".split()
PASSAGE = "every tenth visitor asks whether the old mill still grinds any corn today"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents of which ids 3, 13, ... hold a benchmark passage, 50 to 54 are copies, and 90 on are odd."""
    rng = random.Random(2)
    texts = {i: " ".join(rng.choices(WORDS, k=60)) for i in range(50)}
    texts = {i: f"{text} {PASSAGE.upper()}" if i % 10 == 3 else text for i, text in texts.items()}
    texts |= {50 + i: texts[i] for i in range(5)} | {90: None, 91: "", 92: "?! 12"}
    folder = tmp_path_factory.mktemp("tables")
    docs = [(i, text, "en", "clash") for i, text in texts.items()]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, score string").write.parquet(str(folder / "documents.parquet"))
    labels = [(i, i % 2, (i + 1) % 2) for i in texts]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    items = [("q10", PASSAGE), ("q9", f"so {PASSAGE}"), ("q1", "nothing of this is in any document here or elsewhere at all")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder), texts


@pytest.mark.parametrize("job, folds, held", [(queries.quality_scores, 5, 0), (queries.toxicity_scores, 5, 0), (queries.document_languages, 3, 1)])
def test_folds_follow_the_checksum_of_the_id(spark, tables, job, folds, held):
    folder, texts = tables
    rows = job(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % folds == held for i in texts}
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)


def test_benchmark_digest_lists_the_items_in_order(spark, tables):
    folder, texts = tables
    found = {r.doc_id: r for r in queries.benchmark_contamination(spark, folder).collect()}
    assert set(found) == set(texts)
    for i, row in found.items():
        hit = (i % 10 == 3) and i < 90
        items = "q10,q9" if hit else ""
        assert (row.contaminated, row.n_items, row.n_hit) == (hit, 2 * hit, len(PASSAGE.split()) * hit)
        assert row.items_sha256 == hashlib.sha256(items.encode()).hexdigest()


def test_fingerprints_are_sixteen_hex_digits(spark, tables):
    folder, texts = tables
    found = {r.doc_id: r for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{fingerprint(t or '', 3):016x}" for i, t in texts.items()}
    assert all(found[50 + i].component_id == i for i in range(5)) and found[91].component_id == 90


def plain_language(train, text):
    """Word-first backoff written directly: the language and its sum for a text of plain words."""
    counts, langs = Counter((lang, w) for t, lang in train for w in t.split()), sorted({lang for _, lang in train})
    known = {w for _, w in counts}
    grams = [defaultdict(Counter) for _ in range(LONGEST_GRAM + 1)]
    cut = lambda w, n: [g for k in range(len(w) + 3 - n) if (g := f" {w} "[k:k + n]) != " "]
    for lang, w in counts:
        for n in range(1, LONGEST_GRAM + 1):
            for g in cut(w, n):
                grams[n][g][lang] += 1

    def log_share(count, total, size):
        return math.log((count + 0.5) / (total + 0.5 * (size + 1)))

    sums = {}
    for lang in langs:
        sums[lang] = 0
        for w in text.split():
            if w in known:
                sums[lang] += log_share(counts[lang, w], sum(c for (of, _), c in counts.items() if of == lang), len(known))
                continue
            for n in range(LONGEST_GRAM, 0, -1):
                if seen := [g for g in cut(w, n) if g in grams[n]]:
                    total = sum(c[lang] for c in grams[n].values())
                    sums[lang] += sum(log_share(grams[n][g][lang], total, len(grams[n])) for g in seen) / len(seen)
                    break
    top = max(sums.values())
    best = min(lang for lang in langs if sums[lang] == top)
    return best, 1 / sum(math.exp(s - top) for s in sums.values())


def test_languages_equal_a_plain_backoff(spark):
    rng = random.Random(7)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnab"}
    word = lambda lang: "".join(rng.choices(letters[lang], k=rng.randint(1, 7)))
    train = [(" ".join(word(lang) for _ in range(30)), lang) for lang in letters for _ in range(4)]
    asked = [" ".join(rng.choice([word(lang), rng.choice(train)[0].split()[0]]) for _ in range(rng.randint(1, 6)))
             for lang in letters for _ in range(40)]
    model = train_language(spark.createDataFrame([(i, *row) for i, row in enumerate(train)], "doc_id bigint, text string, lang string"))
    found = predict_language(spark.createDataFrame(list(enumerate(asked)), "doc_id bigint, text string"), model).collect()
    for row in found:
        lang, score = plain_language(train, row.text)
        assert row.lang_pred == lang and row.score == pytest.approx(score), row.text


def test_a_passage_deep_in_a_very_long_text_is_found(spark):
    text = "word " * 300_000 + PASSAGE + " word" * 1000
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    items = spark.createDataFrame([(5, PASSAGE)], "item_id bigint, text string")
    row = benchmark_hits(docs, items).first()
    assert (row.n_words, row.n_hit, row.item_ids) == (301_000 + len(PASSAGE.split()), len(PASSAGE.split()), ["5"])
    assert benchmark_hits(docs.limit(0), items).count() == 0


def test_a_quote_left_open_hides_no_text(spark):
    pages = [(5, "<" * 2000), (6, '<article><p title="open>Text</p><p>More text here.</article>')]
    df = spark.createDataFrame(pages, "page_id bigint, html string")
    field = train_field()
    assert {r.page_id: r.text for r in extract_text(df, field).collect()} == {5: "", 6: "Text More text here."}
    assert extract_text(df.limit(0), field).count() == 0


def test_columns_of_clashing_names_change_nothing(spark):
    vectors = [(i, [1.0, 0.01 * i, 0.0, 0.0], 1, "clash", "clash") for i in range(4)]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>, label int, component_id string, n_links string")
    assert {(r.vec_id, r.component_id, r.n_links) for r in near_vectors(df).collect()} == {(i, 0, 3) for i in range(4)}
    pages = [(i, "u", "<p>same</p>" * 100, "clash", "clash") for i in range(3)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string, record_type string, payload string")
    found = {(r.page_id, r.record_type, r.refers_to) for r in read_archives(write_archives(df)).collect()}
    assert found == {(0, "revisit", 2), (1, "revisit", 2), (2, "response", None)}
