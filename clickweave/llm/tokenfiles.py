"""Token ids of a corpus in compact binary files.

Ids are written with one canonical Huffman code for the whole corpus, built
from the counts of all ids and limited in length, so that a single table lookup
decodes an id. A file holds the code's lengths and then segments. A segment has
its documents' ids and token counts, the bits, and a checkpoint, the bit offset,
for every block of ids: blocks decode independently, many at a time.

Layout of a file, numbers little-endian: 8 bytes MAGIC; 4 bytes n; n bytes of
zlib-compressed code lengths, one byte an id; segments. A segment: 4 bytes each
for the length of the documents (an Arrow stream), of the checkpoints and of the
bits in bytes; those three. Bits fill 64-bit words from the highest bit down.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from clickweave.llm.arrow import kept_in_worker, split_words, text_slices
from clickweave.llm.wordcache import WordTokens
from clickweave.session import cut_lineage, new_work_path

MAGIC = b"TOKHUF01"
LONGEST_CODE = 20
BLOCK = 4096
WORDS_AT_ONCE = 4096
PLAIN_WORDS = ["word", "a", "the", "s", "isn", "quickly", "zqxjkv", "internationalisation", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa"]


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Lengths of the best prefix code with none above ``longest`` (package-merge);
    0 for an id that never occurs."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids do not fit into codes of {longest} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    coins = counts[order].astype(np.float64)
    row, levels = coins, [np.zeros(len(coins), bool)]
    for _ in range(longest - 1):
        even = len(row) // 2 * 2
        both = np.concatenate([coins, row[:even:2] + row[1:even:2]])
        rank = np.argsort(both, kind="stable")
        row = both[rank]
        levels.append(rank >= len(coins))
    need = 2 * len(coins) - 2
    for is_package in reversed(levels):
        packages = int(is_package[:need].sum())
        lengths[order[:need - packages]] += 1
        need = 2 * packages
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    sizes = lengths[order].astype(np.int64)
    steps = np.left_shift(1, LONGEST_CODE - sizes)
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(steps) - steps) >> (LONGEST_CODE - sizes)
    return codes


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids' bits as 64-bit words, and the bit offset of every block."""
    if not len(ids):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    offset = ends - size
    code, word = codes[ids], offset >> 6
    over = (offset & 63) + size - 64
    inside = np.where(over <= 0, code << np.maximum(-over, 0).astype(np.uint64), code >> np.maximum(over, 0).astype(np.uint64))
    words = np.zeros(int(ends[-1] + 63) // 64, np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    words[word[first]] = np.add.reduceat(inside, first)
    spilt = np.flatnonzero(over > 0)
    words[word[spilt] + 1] += code[spilt] << (64 - over[spilt]).astype(np.uint64)
    return words, offset[::BLOCK]


def unpack(words: np.ndarray, checkpoints: np.ndarray, n: int, lengths: np.ndarray) -> np.ndarray:
    """The n ids of a segment; all its blocks are decoded side by side."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = np.left_shift(1, LONGEST_CODE - lengths[order].astype(np.int64))
    table = np.zeros(1 << LONGEST_CODE, np.int64)
    table[:spans.sum()] = np.repeat(order, spans)
    words = np.concatenate([words, np.zeros(2, np.uint64)])
    at = checkpoints.copy()
    out = np.zeros((min(BLOCK, n), len(at)), np.int64)
    for i in range(len(out)):
        word, bit = np.minimum(at >> 6, len(words) - 2), (at & 63).astype(np.uint64)
        window = (words[word] << bit) | ((words[word + 1] >> np.uint64(1)) >> (np.uint64(63) - bit))
        out[i] = table[window >> np.uint64(64 - LONGEST_CODE)]
        at += lengths[out[i]]
    return out.T.ravel()[:n]


def _segment(doc_ids: pa.Array, bounds: np.ndarray, checkpoints: np.ndarray, data: np.ndarray) -> bytes:
    batch = pa.RecordBatch.from_arrays([doc_ids, pa.array(np.diff(bounds))], names=["doc_id", "n_tokens"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    parts = [sink.getvalue().to_pybytes(), checkpoints.tobytes(), data.tobytes()]
    return struct.pack("<3I", *map(len, parts)) + b"".join(parts)


def _split(segment: bytes) -> tuple[bytes, bytes, bytes]:
    """The three parts of a segment."""
    docs, marks, _ = struct.unpack("<3I", segment[:12])
    return segment[12:12 + docs], segment[12 + docs:12 + docs + marks], segment[12 + docs + marks:]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def read_segment(path: str, offset: int, size: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """The documents of one segment and all their ids, by two range reads of the file."""
    system, name = _open(path)
    with system.open_input_file(name) as file:
        head = file.read_at(12, 0)
        if head[:8] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        lengths = np.frombuffer(zlib.decompress(file.read_at(struct.unpack("<I", head[8:])[0], 12)), np.uint8)
        docs, checkpoints, words = _split(file.read_at(size, offset))
    batch = pa.ipc.open_stream(docs).read_next_batch()
    checkpoints, words = np.frombuffer(checkpoints, np.int64), np.frombuffer(words, np.uint64)
    return batch, unpack(words, checkpoints, pc.sum(batch["n_tokens"]).as_py() or 0, lengths)


def shared_forms(bounds: np.ndarray, codes: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The same words with a closing full stop or comma as a word of its own and
    A-Z in lower case, so that fewer distinct words are left. Words with "<" stay
    as they are, as they may hold a tokenizer's special tokens."""
    closed = pc.match_substring_regex(words, r"^[\pL\pN]+[.,]$").to_numpy(zero_copy_only=False)
    comma = pc.ends_with(words, ",").to_numpy(zero_copy_only=False)
    base = pc.if_else(pa.array(closed), pc.utf8_slice_codeunits(words, 0, -1), words)
    base = pc.if_else(pc.match_substring(base, "<"), base, pc.ascii_lower(base))
    forms = pa.concat_arrays([base, pa.array([".", ","], base.type)]).dictionary_encode()
    form = forms.indices.to_numpy().astype(np.int64)
    ends = np.cumsum(1 + closed[codes])
    out = np.repeat(form[:-2][codes], 1 + closed[codes])
    last = np.flatnonzero(closed[codes])
    out[ends[last] - 1] = form[-2:][comma[codes[last]].astype(int)]
    return np.concatenate([[0], ends])[bounds], out, forms.dictionary


def _token_reader(shared, end_id: int):
    """A function from texts to token bounds and ids, each text closed by end_id."""
    from tokenizers import Tokenizer

    def prepare(values: dict):
        tokenizer = Tokenizer.from_str(values["tokenizer"])

        def by_library(texts: list[str]) -> list[list[int]]:
            found = []
            for start in range(0, len(texts), WORDS_AT_ONCE):  # the library's results take far more room than the ids
                part = tokenizer.encode_batch_fast(texts[start:start + WORDS_AT_ONCE], add_special_tokens=False)
                found += [e.ids for e in part]
            return found

        # Most tokenizers only prepare other words than those of a to z. These go
        # straight to the tokenizer's model, if that is seen to give the same ids.
        model = tokenizer.model
        direct = all([t.id for t in model.tokenize(w)] == ids for w, ids in zip(PLAIN_WORDS, by_library(PLAIN_WORDS)))

        def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            texts = words.to_numpy(zero_copy_only=False)
            plain = pc.match_substring_regex(words, r"\A[a-z]+\z").to_numpy(zero_copy_only=False) & direct
            found = np.empty(len(texts), object)
            for rows, ids in ((np.flatnonzero(plain), ([t.id for t in model.tokenize(w)] for w in texts[plain])),
                              (np.flatnonzero(~plain), by_library(texts[~plain].tolist()))):
                for row, x in zip(rows.tolist(), ids):
                    found[row] = x
            counts = np.fromiter(map(len, found), np.int64, len(found))
            return counts, np.fromiter(chain.from_iterable(found), np.int64, int(counts.sum()))

        alike = all(encode(pa.array([a]))[1].tolist() == encode(pa.array([b]))[1].tolist()
                    for a, b in (("Word", "word"), ("word,", "word ,"), ("w1.", "w1 .")))
        return WordTokens(encode), alike

    cache, alike = kept_in_worker(shared, prepare)

    def read(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(pc.replace_substring(texts.fill_null(""), "\n", " "))
        bounds, ids = cache.texts(*(shared_forms(*words) if alike else words))
        return bounds + np.arange(len(bounds)), np.insert(ids, bounds[1:], end_id)
    return read


class _Parts:
    """Files of one task, one for each part, written segment by segment."""

    def __init__(self, folder: str, head: bytes = b""):
        self.folder, self.head, self.file, self.rows, self.part = folder, head, None, [], None

    def add(self, part: int, data: bytes, n_tokens: int) -> None:
        if part != self.part:
            self.close()
            self.part, self.number, self.at = part, 0, len(self.head)
            self.path = f"{self.folder}/part-{part:06d}-{uuid.uuid4().hex}.tok"
            system, name = _open(self.path)
            system.create_dir(name.rsplit("/", 1)[0], recursive=True)
            self.file = system.open_output_stream(name)
            self.file.write(self.head)
        self.file.write(data)
        self.rows.append((part, self.number, self.path, self.at, len(data), n_tokens))
        self.number, self.at = self.number + 1, self.at + len(data)

    def close(self) -> None:
        if self.file is not None:
            self.file.close()

    def batch(self) -> dict:
        self.close()
        return dict(zip(SEGMENT, (pa.array(x) for x in zip(*self.rows)))) if self.rows else {}


SEGMENT = ["part", "segment", "path", "offset", "size", "n_tokens"]
_SEGMENT_TYPE = "part bigint, segment bigint, path string, offset bigint, size bigint, n_tokens bigint"


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str | None = None, end_id: int = 1) -> DataFrame:
    """Writes the ids of all documents in ascending doc_id order; returns the segments.

    The tokenizer must drop white space, as its words are encoded one by one.
    Each text gets end_id as its last id; null texts count as empty. Files go to
    ``folder``, a new one in the shared folder by default. The result has a row
    per segment: part and segment (their order), path, offset, size, n_tokens.

    Documents are encoded once, into plain segments in the shared folder, and
    their ids counted; with the code known, the segments are written anew. A
    repeated task writes files of its own, and only those the result names count.
    """
    spark = docs.sparkSession
    folder, plain = folder or new_work_path(spark, "token-files"), new_work_path(spark, "plain-tokens")
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast({"tokenizer": file.read()})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, parts, total = _token_reader(shared, end_id), _Parts(plain), np.zeros(0, np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            for piece in text_slices(batch, "text"):
                bounds, ids = read(piece["text"])
                found = np.bincount(ids, minlength=len(total))
                found[:len(total)] += total
                total = found
                narrow = np.uint16 if ids.max(initial=0) < 1 << 16 else np.uint32
                parts.add(part, _segment(piece["doc_id"], bounds, np.zeros(0, np.int64), ids.astype(narrow)), len(ids))
        if made := parts.batch():
            used = np.flatnonzero(total)
            counts = [[]] * (len(parts.rows) - 1)
            made["ids"] = pa.array([*counts, used], pa.list_(pa.int64()))
            made["counts"] = pa.array([*counts, total[used]], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(made)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = cut_lineage(ordered.mapInArrow(encode, _SEGMENT_TYPE + ", ids array<bigint>, counts array<bigint>"), "plain-segments")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids, counts = (batch[c].flatten().to_numpy() for c in ("ids", "counts"))
            total = np.concatenate([total, np.zeros(max(0, ids.max(initial=-1) + 1 - len(total)), np.int64)])
            np.add.at(total, ids, counts)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    rows = (encoded.select("ids", "counts").mapInArrow(add_up, "id bigint, n bigint")
                   .groupBy("id").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r.id] = r.n
    lengths = code_lengths(counts)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = zlib.compress(lengths.tobytes())
        codes, parts = canonical_codes(lengths), _Parts(folder, MAGIC + struct.pack("<I", len(table)) + table)
        for row in (r for batch in batches for r in batch.to_pylist()):
            system, name = _open(row["path"])
            with system.open_input_file(name) as file:
                docs, _, data = _split(file.read_at(row["size"], row["offset"]))
            batch = pa.ipc.open_stream(docs).read_next_batch()
            ids = np.frombuffer(data, np.uint16 if len(data) == 2 * row["n_tokens"] else np.uint32)
            bounds = np.concatenate([[0], np.cumsum(batch["n_tokens"].to_numpy())])
            words, checkpoints = pack(ids, codes, lengths)
            parts.add(row["part"], _segment(batch["doc_id"], bounds, checkpoints, words), len(ids))
        if made := parts.batch():
            yield pa.RecordBatch.from_pydict(made)

    tasks = max(spark.sparkContext.defaultParallelism, encoded.select("part").distinct().count())
    by_part = encoded.select(SEGMENT).repartition(tasks, "part").sortWithinPartitions("part", "segment")
    return cut_lineage(by_part.mapInArrow(write, _SEGMENT_TYPE), "token-segments")


def read_token_files(segments: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and token_crc32 of each document in the files.

    token_crc32 is that of the ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    placed = segments.withColumn("before", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(parts, "part").select(
        "path", "offset", "size", (F.col("base") + F.col("before")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            docs, ids = read_segment(row["path"], row["offset"], row["size"])
            ends = np.cumsum(docs["n_tokens"].to_numpy())
            starts = ends - docs["n_tokens"].to_numpy()
            data = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([docs["doc_id"], pa.array(starts + row["start"]), docs["n_tokens"], pa.array(sums, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "token_crc32"])

    tasks = segments.sparkSession.sparkContext.defaultParallelism
    return placed.repartition(max(tasks, segments.select("part").distinct().count()), "path", "offset").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, token_crc32 bigint")
