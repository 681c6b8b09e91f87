"""Which tokens of two tokenizers stand for the same bytes of a text.

Copies of a text are tokenised and aligned once: documents are shuffled by their
full text, each distinct text is worked on with the number of its copies, and the
measures are joined back to the documents by the text's SHA-256. Tokens of both
sides are laid over the text's bytes; where a token of each side ends, a group
ends, and two tokens are linked if their bytes overlap. A pair of ids counts in
how many documents of the corpus it is linked.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from clickweave.llm.arrow import kept_in_worker, ranges, row_sums, split_words, text_slices
from clickweave.llm.wordcache import WordTokens
from clickweave.session import cut_lineage

# How byte-level vocabularies cut a text before they merge bytes into tokens.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A space before white space or the end: such a text is not cut into words.
LOOSE_SPACE = r" ([\pZ\t-\r\x{85}]|$)"
# A pair of ids as one number: the first id times this, plus the second.
SECOND_IDS = 1 << 20
# Pair counts that a task holds at a time, 17 bytes each.
PAIRS_AT_ONCE = 2_000_000
# Text bytes aligned at a time, some hundred bytes of memory each.
ALIGNED_BYTES = 1 << 20

MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
_TEXT_TYPE = ("text_key string, n_docs bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
              "groups_sha256 string, groups string, pairs array<bigint>, times array<bigint>")


class Vocabulary(NamedTuple):
    """The bytes of every token, one after another, and where each token's lie."""
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        lengths = np.array([len(t) for t in tokens], np.int64)
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths)


def byte_characters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable Latin-1
    characters stand for themselves, those from U+0100 on for the other bytes."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_tokenizer(content: str) -> tuple[Callable[[list[str]], list[list[int]]], Vocabulary]:
    """A function from texts to ids, and the vocabulary, of a byte-level BPE file.

    Each text gets a space in front. Ids must follow the order of merges, as in
    the public vocabularies of this kind; strings of special tokens are plain text.
    """
    import tiktoken

    model = json.loads(content)
    special = {t["content"] for t in model.get("added_tokens", [])}
    to_byte = byte_characters()
    ids = {bytes(to_byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    merged = [ids[bytes(to_byte[c] for c in "".join(m.split(" ") if isinstance(m, str) else m))] for m in model["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids do not follow the order of its merges")
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token
    encoding = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ids, special_tokens={})
    return lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], Vocabulary.of(tokens)


def piece_tokenizer(content: bytes) -> tuple[Callable[[list[str]], list[list[int]]], Vocabulary]:
    """The same of a SentencePiece model, which puts a space before each text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    tokens = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        tokens.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return lambda texts: model.encode(texts, num_threads=1), Vocabulary.of(tokens)


def _spaced(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise("", texts, " ")


def _flat(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.array([len(x) for x in found], np.int64)
    return counts, np.fromiter((i for x in found for i in x), np.int64, int(counts.sum()))


class _Side:
    """One tokenizer in a worker: ids of texts, by words where texts allow it."""
    remembered = 400_000

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], vocabulary: Vocabulary):
        self.encode, self.vocabulary = encode, vocabulary
        self.words = WordTokens(lambda words: _flat(encode(words.to_numpy(zero_copy_only=False).tolist())), self.remembered)

    def read(self, texts: pa.Array, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
        """Token bounds per text, and all ids."""
        if by_word:
            return self.words.texts(*split_words(texts))
        counts, ids = _flat(self.encode(texts.to_pylist()))
        return np.concatenate([[0], np.cumsum(counts)]), ids

    def spelled(self, bounds: np.ndarray, ids: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the tokens of each text give exactly its bytes in ``data``."""
        lengths = self.vocabulary.lengths[ids]
        same = row_sums(lengths, bounds) == sizes
        of_same = np.repeat(same, np.diff(bounds))
        made = self.vocabulary.data[ranges(self.vocabulary.starts[ids[of_same]], lengths[of_same])]
        wrong = made != data[np.repeat(same, sizes)]
        same[np.repeat(np.flatnonzero(same), sizes[same])[wrong]] = False
        return same


@cache
def _decimals(n: int) -> np.ndarray:
    """The digits of 0 to n - 1 as bytes, a row each, filled up with zero bytes."""
    return np.arange(n).astype(bytes).view(np.uint8).reshape(n, -1)


def _written(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decimal ids, each followed by the character in ``ends`` (0 for none), as
    bytes, and the length of each."""
    text = np.column_stack([_decimals(1 << int(ids.max(initial=1)).bit_length())[ids], ends.astype(np.uint8)])
    shown = text > 0
    return text[shown], shown.sum(axis=1)


def _aligned(a: _Side, b: _Side, texts: pa.Array, by_word: bool, with_groups: bool) -> dict:
    """Measures, groups and linked id pairs of every text."""
    n = len(texts)
    spaced = _spaced(texts).cast(pa.binary())
    sizes = pc.binary_length(spaced).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(spaced.to_pylist()), np.uint8)
    (a_bounds, a_ids), (b_bounds, b_ids) = a.read(texts, by_word), b.read(texts, by_word)
    good = ((sizes > 1) & a.spelled(a_bounds, a_ids, data, sizes) & b.spelled(b_bounds, b_ids, data, sizes))
    n_a, n_b = np.diff(a_bounds) * good, np.diff(b_bounds) * good
    a_ids, b_ids = a_ids[np.repeat(good, np.diff(a_bounds))], b_ids[np.repeat(good, np.diff(b_bounds))]

    # Both sides cover the same bytes, so their ends can be marked on one line of bytes.
    ends_a, ends_b = np.cumsum(a.vocabulary.lengths[a_ids]), np.cumsum(b.vocabulary.lengths[b_ids])
    text_ends = np.cumsum(sizes * good)
    marks = np.zeros((2, int(text_ends[-1]) + 1), bool)
    marks[0, ends_a], marks[1, ends_b] = True, True
    both = marks[0] & marks[1]
    at = np.flatnonzero(marks[0] | marks[1])
    # Between two neighbouring ends lies one token of each side: every such stretch is one link.
    link_a, link_b = (np.cumsum(m[at]) - m[at] for m in marks)
    row = np.searchsorted(text_ends, at)
    group = np.cumsum(both) - both
    group_a, group_b = group[ends_a], group[ends_b]

    # Ids in writing order: a group's tokens of the first side, then those of the second.
    in_a, in_b = (np.bincount(g, minlength=int(both.sum())) for g in (group_a, group_b))
    place_a = np.arange(len(a_ids)) + (np.cumsum(in_b) - in_b)[group_a]
    place_b = np.arange(len(b_ids)) + np.cumsum(in_a)[group_b]
    ids, closing = np.zeros(len(a_ids) + len(b_ids), np.int64), np.full(len(a_ids) + len(b_ids), ord(","))
    ids[place_a], ids[place_b] = a_ids, b_ids
    closing[place_a[both[ends_a]]], closing[place_b[both[ends_b]]] = ord("|"), ord(";")
    last = np.cumsum(n_a + n_b)[good] - 1
    closing[last] = 0
    text, lengths = _written(ids, closing)
    stops = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(n_a + n_b)])]
    view = memoryview(text.tobytes())
    groups = [view[x:y] for x, y in zip(stops[:-1].tolist(), stops[1:].tolist())]

    coded, times = np.unique((row * SECOND_IDS + a_ids[link_a]) * SECOND_IDS + b_ids[link_b], return_counts=True)
    offsets = pa.array(np.searchsorted(coded, np.arange(n + 1) * SECOND_IDS ** 2).astype(np.int32))
    return {
        "n_a": n_a, "n_b": n_b,
        "n_groups": np.bincount(np.searchsorted(text_ends, np.flatnonzero(both)), minlength=n),
        "n_links": np.bincount(row, minlength=n),
        "groups_sha256": [hashlib.sha256(g).hexdigest() if len(g) else "" for g in groups],
        "groups": pa.array([str(g, "ascii") if with_groups else None for g in groups], pa.string()),
        "pairs": pa.ListArray.from_arrays(offsets, pa.array(coded % SECOND_IDS ** 2)),
        "times": pa.ListArray.from_arrays(offsets, pa.array(times)),
    }


def _pair_counts(aligned: DataFrame, most: int) -> DataFrame:
    """pair and n: the number of documents in which each pair of ids is linked.

    A task adds up its own pairs first, ``most`` at a time, so that few rows are shuffled.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, sums = np.zeros(0, np.int64), np.zeros(0)
        for batch in batches:
            new = batch["pairs"].flatten().to_numpy()
            counts = np.repeat(batch["n_docs"].to_numpy(), pc.list_value_length(batch["pairs"]).to_numpy())
            pairs, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            sums = np.bincount(at, np.concatenate([sums, counts]), len(pairs))
            if len(pairs) > most:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(sums.astype(np.int64))], names=["pair", "n"])
                pairs, sums = pairs[:0], sums[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(sums.astype(np.int64))], names=["pair", "n"])

    return aligned.select("n_docs", "pairs").mapInArrow(add_up, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))


def _weighed(aligned: DataFrame, most: int) -> DataFrame:
    """text_key, n_best and count_sum: each text's links measured by the corpus-wide pair counts.

    The counts grow with the two vocabularies, not with the corpus, but have no
    small bound. They are therefore looked up in blocks of about ``most`` pairs,
    each broadcast in its turn, and a text's sums over the blocks are added up.
    """
    counts = cut_lineage(_pair_counts(aligned, most), "pair-counts").withColumn("first_id", F.floor(F.col("pair") / SECOND_IDS))
    highest = counts.groupBy("first_id").agg(F.max("n").alias("highest"))
    known = cut_lineage(counts.join(highest, "first_id").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "pair-counts")
    blocks = max(1, -(-known.count() // most))

    def looked_up(block: int) -> DataFrame:
        rows = known.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).orderBy("pair").toArrow().combine_chunks()
        shared: Broadcast = aligned.sparkSession.sparkContext.broadcast(
            {c: rows[c].to_numpy() for c in ("pair", "n", "best")})

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pair, n, best = (np.append(shared.value[c], end) for c, end in (("pair", -1), ("n", 0), ("best", False)))
            for batch in batches:
                wanted, times = batch["pairs"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
                at = np.searchsorted(pair[:-1], wanted)
                times = times * (pair[at] == wanted)
                bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(batch["pairs"]).to_numpy())])
                yield pa.RecordBatch.from_arrays([batch["text_key"], pa.array(row_sums(times * best[at], bounds)),
                                                  pa.array(row_sums(times * n[at], bounds))], names=["text_key", "n_best", "count_sum"])

        return aligned.select("text_key", "pairs", "times").mapInArrow(measure, "text_key string, n_best bigint, count_sum bigint")

    found = reduce(DataFrame.unionAll, map(looked_up, range(blocks)))
    return found if blocks == 1 else found.groupBy("text_key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, with_groups: bool = False,
                     pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """How the tokens of a byte-level BPE (a) and a SentencePiece model (b) lie over each text of ``docs``.

    Returns doc_id; n_a and n_b, its tokens; n_groups; n_links; n_best, the links
    whose id pair has the highest count among all pairs of its first id, ties
    included; count_sum, the pairs' counts added up over the links; groups_sha256,
    the digest of the groups as `a1,a2|b1;a3|b2,b3`, and with ``with_groups`` that
    text. Null and empty texts, and texts that either tokenizer does not give back
    byte for byte, have no tokens: zeros and an empty digest. Repeated rows each
    count as a document; an empty table gives no rows; other columns are not read.
    """
    spark = docs.sparkSession
    with open(byte_level_file, encoding="utf-8") as first, open(piece_file, "rb") as second:
        shared = spark.sparkContext.broadcast({"a": first.read(), "b": second.read()})

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = kept_in_worker(shared, lambda files: (_Side(*byte_level_tokenizer(files["a"])), _Side(*piece_tokenizer(files["b"]))))
        for batch in batches:
            for part in text_slices(batch, "text", ALIGNED_BYTES):
                loose = pc.match_substring_regex(_spaced(part["text"]), LOOSE_SPACE)
                for by_word, rows in ((True, part.filter(pc.invert(loose))), (False, part.filter(loose))):
                    if rows.num_rows:
                        found = _aligned(a, b, rows["text"], by_word, with_groups)
                        yield pa.RecordBatch.from_pydict({"text_key": rows["text_key"], "n_docs": rows["n_docs"]} | found)

    texts = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("n_docs"))
    aligned = cut_lineage(texts.select("text", "n_docs", F.sha2("text", 256).alias("text_key")).mapInArrow(align, _TEXT_TYPE), "aligned-texts")
    measured = aligned.drop("pairs", "times", "n_docs").join(_weighed(aligned, pairs_at_once), "text_key")
    # Copies of one text are an ordinary skewed join: Spark cuts the documents' side.
    found = docs.select("doc_id", F.sha2("text", 256).alias("text_key")).join(measured, "text_key", "left")
    return found.select("doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in [*MEASURES, "n_best", "count_sum"]],
                        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"), *(["groups"] if with_groups else []))
