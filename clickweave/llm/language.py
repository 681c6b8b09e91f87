"""Language identification by known words, then by ever shorter character n-grams.

A word that the model knows adds its log frequency in each language. An unseen
word is read as its character n-grams (with word edges): the longest length at
which the model knows any of them decides, and adds their mean log frequency
per language. The language with the largest sum over the whole text wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from clickweave.llm.arrow import kept_in_worker, row_sums, split_words, text_slices, with_arrow_columns

LONGEST_GRAM = 5
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Languages in order; known words, and sorted n-gram keys for each length,
    with their tables of log frequencies, a column per language."""
    languages: list[str]
    words: pa.Array
    word_logs: np.ndarray
    grams: list[tuple[np.ndarray, np.ndarray]]


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Row bounds, a code per word and the distinct words of texts, cut at spaces
    and line ends. Words are in lower case, and other characters than letters
    separate their parts; a word without letters, or of marks alone, is empty."""
    bounds, codes, raw = split_words(pc.replace_substring(texts, "\n", " "))
    plain = pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(raw), r"[^\pL\pM]+", " "), " ").dictionary_encode()
    words = pc.if_else(pc.match_substring_regex(plain.dictionary, r"\pL"), plain.dictionary, "")
    return bounds, plain.indices.to_numpy()[codes], words


def gram_keys(words: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram of the words, edges marked by a space: its word and its 64-bit key."""
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    joined = " " + "".join(f"{w} " for w in words.to_pylist())
    chars = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), lengths + 1)
    ends = np.cumsum(lengths + 1) + 1
    starts = np.flatnonzero(np.arange(len(word)) + n <= ends[word])
    keys = np.zeros(len(starts), np.uint64)
    for i in range(n):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + chars[starts + i]
    lone_space = keys == np.uint64(ord(" "))
    return word[starts][~lone_space], keys[~lone_space]


def gram_counts(words: pa.Array, present: np.ndarray, n: int, at_once: int = 50_000) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of all n-grams, and how often they occur in the words of each
    language; ``present`` tells which languages have a word. Few words are taken at a time."""
    keys, table = np.zeros(0, np.uint64), np.zeros((0, present.shape[1]))
    for start in range(0, len(words), at_once):
        word, found = gram_keys(words.slice(start, at_once), n)
        keys, at = np.unique(np.concatenate([keys, found]), return_inverse=True)
        added = np.concatenate([table, present[start + word]])
        table = np.column_stack([np.bincount(at, column, len(keys)) for column in added.T])
    return keys, table


def _log_frequencies(counts: np.ndarray, smoothing: float = 0.5) -> np.ndarray:
    """Smoothed log frequency of every row in every column."""
    return np.log((counts + smoothing) / (counts.sum(axis=0) + smoothing * (len(counts) + 1)))


def train_language(docs: DataFrame, docs_per_language: int = 3000) -> LanguageModel:
    """Learns from text and lang of docs; rows without either are left out.

    A sample of about docs_per_language documents, those with the lowest hashes of
    their ids, is read for each language. It bounds the model, which knows every word
    of the sample. Words are counted on the cluster; the driver gets the counts.
    N-grams are counted over distinct words, as they stand for words not seen.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Each language's share of documents is a cut through the range of hashes, so no task ranks them.
    share = known.groupBy("lang").agg((F.lit(docs_per_language) / F.count("*")).alias("_share"))
    chosen = (F.xxhash64("doc_id") / 2.0 ** 64 + 0.5) < F.col("_share")

    def count(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                by_lang = part["lang"].dictionary_encode()
                bounds, codes, words = text_words(part["text"])
                row = np.repeat(by_lang.indices.to_numpy(), np.diff(bounds))
                pairs, n = np.unique(row.astype(np.int64) * len(words) + codes, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [by_lang.dictionary.take(pa.array(pairs // len(words))), words.take(pa.array(pairs % len(words))),
                     pa.array(n)], names=["lang", "word", "n"])

    sample = known.select("doc_id", "lang", "text").join(F.broadcast(share), "lang").where(chosen).select("lang", "text")
    counted = (sample.mapInArrow(count, "lang string, word string, n long").where("word != ''")
                     .groupBy("lang", "word").agg(F.sum("n").alias("n"))).toArrow().sort_by([("word", "ascending"), ("lang", "ascending")])
    languages = sorted(set(counted["lang"].unique().to_pylist()))
    by_word = counted["word"].combine_chunks().dictionary_encode()
    column = pc.index_in(counted["lang"], value_set=pa.array(languages, pa.string())).to_numpy()
    counts = np.zeros((len(by_word.dictionary), len(languages)))
    counts[by_word.indices.to_numpy(), column] = counted["n"].to_numpy()
    known = by_word.dictionary
    grams = []
    for n in range(1, LONGEST_GRAM + 1):
        keys, table = gram_counts(known, counts > 0, n)
        grams.append((keys, _log_frequencies(table)))
    return LanguageModel(languages, known, _log_frequencies(counts), grams)


def word_scores(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """What each word adds per language: its log frequency, or the mean of those
    of its longest known n-grams; nothing for a word without any known character."""
    at = pc.index_in(words, value_set=model.words).fill_null(-1).to_numpy()
    table = np.zeros((len(words), len(model.languages)))
    table[at >= 0] = model.word_logs[at[at >= 0]]
    left = np.flatnonzero((at < 0) & (pc.binary_length(words).to_numpy() > 0))
    for n in range(LONGEST_GRAM, 0, -1):
        keys, logs = model.grams[n - 1]
        if not len(left) or not len(keys):
            continue
        word, found = gram_keys(words.take(pa.array(left)), n)
        row = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
        known = keys[row] == found
        word, row = word[known], row[known]
        hits = np.bincount(word, minlength=len(left))
        sums = np.column_stack([np.bincount(word, column[row], len(left)) for column in logs.T])
        table[left[hits > 0]] = sums[hits > 0] / hits[hits > 0, None]
        left = left[hits == 0]
    return table


def predict_language(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """docs with ``lang_pred`` and ``score``, the chosen language's share of the likelihood.

    Whole texts are read. A text that is null or has no letter is ``und`` with
    score 0, as is every text if no language was learned. On a tie the first
    language by name wins. Columns of docs named lang_pred or score are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def start():
        model = kept_in_worker(shared, lambda fields: LanguageModel(**fields))
        names = pa.array([*model.languages, UNDETERMINED])

        def compute(texts: pa.Array) -> list:
            bounds, codes, words = text_words(texts)
            has_letter = row_sums(pc.binary_length(words).to_numpy()[codes].astype(np.int64), bounds) > 0
            if not model.languages:
                return [names.take(pa.array(np.zeros(len(texts), np.int64))), np.zeros(len(texts))]
            table = word_scores(words, model)
            rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
            total = np.column_stack([np.bincount(rows, column[codes], len(texts)) for column in table.T])
            best = total.argmax(axis=1)
            share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            return [names.take(pa.array(np.where(has_letter, best, len(model.languages)))), np.where(has_letter, share, 0.0)]
        return compute

    return with_arrow_columns(docs, "lang_pred string, score double", "text", start, keep)
