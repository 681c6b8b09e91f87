"""Quality, toxicity and language scores. All texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from clickweave.llm.labelled import fit_logistic, logistic
from clickweave.llm.language import predict_language, train_language
from clickweave.llm.quality import score_quality, train_quality
from clickweave.llm.toxicity import build_index, score_toxicity, train_toxicity

WORDS = "the river runs down to sea where old boats wait for morning and people walk along its quiet banks".split()
DOCS = "doc_id bigint, text string, score string, label string"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def corpus(spark):
    """Even ids: plain prose. Odd ids: the same words with signs stuck to them, and an insult word."""
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(300):
        text = prose(rng, rng.randint(20, 200))
        if i % 2:
            text = text.replace(" ", "%%% ").replace("the", "nitwit")
        rows.append((i, text, "x", None))
        labels.append((i, 1 - i % 2, i % 2))
    labels += [(5, None, None), (None, 1, 1), (7, 9, 9)]
    return (spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))


ODD_ROWS = [(1000, None, "x", "y"), (1001, "", "x", None), (1002, "   \n ", None, "y"), (None, "the river", "x", "y"),
            (1003, "the sea " * 200_000, "x", "y"), (1001, "", "x", None)]


def test_quality_tells_held_out_text_apart(spark, corpus):
    docs, labels = corpus
    model = train_quality(docs.where("doc_id % 3 > 0"), labels)
    held = score_quality(docs.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([r.predicted == 1 - r.doc_id % 2 for r in held]) > 0.95


def test_quality_of_odd_rows(spark, corpus):
    docs, labels = corpus
    found = score_quality(spark.createDataFrame(ODD_ROWS, DOCS), train_quality(docs, labels))
    assert found.columns == ["doc_id", "text", "label", "score", "predicted"]
    rows = found.collect()
    assert len(rows) == len(ODD_ROWS) and all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if not r.text}) == 1


def test_quality_without_labels_or_documents(spark, corpus):
    docs, labels = corpus
    model = train_quality(docs, labels.limit(0))
    assert {round(r.score, 6) for r in score_quality(docs.limit(3), model).collect()} == {0.5}
    assert score_quality(docs.limit(0), model).count() == 0


def test_toxicity_finds_the_insult_and_names_examples(spark, corpus):
    docs, labels = corpus
    index = train_toxicity(docs.where("doc_id % 3 > 0"), labels)
    held = score_toxicity(docs.where("doc_id % 3 = 0"), index).collect()
    # A few short texts have neither "the" nor the insult in its place.
    telling = [r for r in held if {"the", "nitwit", "nitwit%%%"} & set(r.text.strip(".%").split())]
    assert len(telling) > 90
    assert all(r.predicted == r.doc_id % 2 for r in telling)
    assert all(e % 2 == r.doc_id % 2 for r in telling for e in r.evidence)


def test_examples_that_share_a_line_all_stay(spark):
    line = "aaa aab aac aad aae"
    rows = [(i, f"{line} {'nitwit' if i % 2 else 'friend'} {chr(97 + i % 26) * 3}", None, None) for i in range(200)]
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(200)], "doc_id bigint, quality int, toxic int")
    index = train_toxicity(spark.createDataFrame(rows, DOCS), labels, least_dependence=1.0)
    assert sorted([*index.ids, *index.plain_ids]) == list(range(200))


def test_toxicity_of_odd_rows(spark, corpus):
    docs, labels = corpus
    rows = score_toxicity(spark.createDataFrame(ODD_ROWS, DOCS), train_toxicity(docs, labels)).collect()
    assert len(rows) == len(ODD_ROWS) and all(r.predicted == 0 for r in rows)
    none = train_toxicity(docs, labels.limit(0))
    assert [r.score for r in score_toxicity(docs.limit(2), none).collect()] == [0.5, 0.5]


def test_nearest_examples_equal_a_full_search():
    rng = np.random.default_rng(3)
    vectors = [{int(t): int(rng.integers(1, 4)) for t in rng.choice(40, rng.integers(1, 9), replace=False)} for _ in range(700)]
    index = build_index(list(range(700)), rng.integers(0, 2, 700), vectors, pa.array([f"w{i}" for i in range(40)]), 0.5)
    dense = np.zeros((700, 40))
    for row, i in enumerate(index.ids):
        terms = np.array(list(vectors[i]))
        dense[row, terms] = index.vector(terms, np.array(list(vectors[i].values())))
    for _ in range(50):
        terms = np.sort(rng.choice(40, 5, replace=False))
        weight = index.vector(terms, rng.integers(1, 4, 5))
        found, cosines = index.nearest(terms, weight, 10)
        full = dense[:, terms] @ weight
        best = np.lexsort((np.arange(700), -np.round(full, 9)))[:10]
        assert found.tolist() == best.tolist()
        assert np.allclose(cosines, full[best])


def test_language_by_words_and_by_parts_of_unseen_words(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([
        ("der Hund und die Katze schlafen unter dem Baum", "de"), ("die Nachbarn sprechen und trinken Kaffee", "de"),
        ("the dog and the cat sleep under the tree", "en"), ("the neighbours are talking and drinking coffee", "en"),
        (None, "fr"), ("lost", None)])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = train_language(docs)
    assert model.languages == ["de", "en"]
    asked = spark.createDataFrame(
        [(1, "UND die Katze!", "a"), (2, "sleeping", "a"), (3, "schlafende", "a"), (4, None, "a"), (5, "12 %% 3", "a"),
         (6, "", None), (7, "the tree " * 100_000, "a"),
         (8, "\u0301 \u0308\u0301", "a")], "doc_id bigint, text string, score string")
    found = {r.doc_id: r for r in predict_language(asked, model).collect()}
    assert [found[i].lang_pred for i in range(1, 9)] == ["de", "en", "de", "und", "und", "und", "en", "und"]
    assert found[4].score == 0 and 0.5 < found[1].score <= 1


def test_language_sample_is_cut_by_hash_and_every_word_of_it_is_known(spark):
    rows = [(i, f"gemeinsam wort{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}", "de") for i in range(600)] + [(1000 + i, "shared", "en") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert len(train_language(docs).words) == 602
    assert 60 < len(train_language(docs, docs_per_language=100).words) - 2 < 140
    assert predict_language(docs.limit(0), train_language(docs)).collect() == []


def test_language_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    assert predict_language(docs, train_language(docs)).first().lang_pred == "und"


def test_logistic_matches_the_overall_share():
    x, y = np.arange(10.0)[:, None], np.array([0] * 5 + [1] * 5)
    w = fit_logistic(x, y, 0.5)
    assert logistic(w[-1]) < 0.1 < 0.9 < logistic(9 * w[0] + w[-1])
    assert np.isclose(logistic(fit_logistic(x[:0], y[:0], 0.2)[-1]), 0.2)
