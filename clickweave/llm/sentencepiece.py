"""SentencePiece encoding and decoding in batches of words.

The model is byte-pair encoding: pieces merge in the order of their scores. The
merged result is found by dynamic programming instead. If a word's encoding
ends in piece t, what stands before t is the encoding of the rest, and the piece
before t may stand next to it. Exactly one piece ends each prefix that way, so a
Viterbi pass over the prefixes finds it: words of equal length advance
together, hashes of all their substrings are looked up among the sorted keys of
the pieces, and the maximum over allowed pieces is kept as the backpointer.
A word is first cut wherever no piece holds the two characters that touch there.
In a script without spaces, whose words are whole passages, that is nearly everywhere.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickweave.llm.arrow import kept_in_worker, ranges, split_words, with_arrow_columns
from clickweave.llm.wordcache import WordTokens

SPACE = "▁"
# Characters of equally long words that advance together.
BATCH_CHARS = 1 << 17
# Slots that remember whether two pieces may stand side by side.
PAIR_SLOTS = 1 << 21
# Slots that remember which characters touch in some piece.
TOUCH_SLOTS = 1 << 22
NEVER = np.iinfo(np.int64).max

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _spread(hashes: np.ndarray) -> np.ndarray:
    """Hashes as evenly spread keys; different ones stay different."""
    keys = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def _touching(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The slot of two characters side by side."""
    return (((left << np.uint64(21) | right) * _BASE) >> np.uint64(42)).astype(np.int64)


def _codepoints(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)


@dataclass
class Pieces:
    """A model's pieces as arrays.

    keys and key_ids: spread hashes of the ordinary pieces in order, and their ids.
    touch: by slot, whether two characters touch in an ordinary piece; pairs that
    share a slot with such a pair count too.
    By id: hash, characters, merge order, and the two pieces it is merged from
    (-1 for a single character). text: the bytes each id stands for, with their ends.
    """
    keys: np.ndarray
    key_ids: np.ndarray
    touch: np.ndarray
    hash: np.ndarray
    chars: np.ndarray
    order: np.ndarray
    left: np.ndarray
    right: np.ndarray
    byte_ids: np.ndarray
    text: np.ndarray
    text_ends: np.ndarray
    unknown: int

    def __post_init__(self):
        # What the hash of a text is multiplied by when a piece follows.
        self.shift = np.multiply.accumulate(np.full(self.chars.max() + 1, _BASE))[self.chars - 1]
        # Where the sorted keys with the same first 16 bits begin.
        self.begin = np.searchsorted(self.keys, np.arange(1 << 16, dtype=np.uint64) << np.uint64(48)).astype(np.int32)
        self.most = int(np.diff(self.begin, append=len(self.keys)).max())
        self.padded = np.concatenate([self.keys, np.zeros(self.most, np.uint64)])

    def arrays(self) -> dict:
        """The fields, to build the same pieces elsewhere."""
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these hashes, -1 where there is none."""
        flat = _spread(hashes.ravel())
        found = np.full(len(flat), -1)
        at = self.begin[flat >> np.uint64(48)]
        rows = None
        for i in range(self.most):
            key = self.padded[at]
            same = key == flat
            hit = np.flatnonzero(same)
            found[hit if rows is None else rows[hit]] = self.key_ids[at[hit]]
            # Keys are in order: past a larger one, or the last, there is nothing to find.
            on = np.flatnonzero((key < flat) & (at + 1 < len(self.keys)))
            rows = on if rows is None else rows[on]
            if not len(on):
                break
            flat, at = flat[on], at[on] + 1
        return found.reshape(hashes.shape)

    def joined(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Merge order of the piece that a and b form together, NEVER without one."""
        whole = self.find(self.hash[a] * self.shift[b] + self.hash[b])
        return np.where(whole >= 0, self.order[whole], NEVER)

    def apart(self, a: np.ndarray, b: np.ndarray, below: bool = False) -> np.ndarray:
        """Whether a and b, side by side, stay as they are.

        Goes back in time: undoes the later of the two last merges, and sees
        each time whether the two parts that then touched would have merged
        before the next step. Among equal merges the left one comes first.
        With ``below`` a and b themselves may merge.
        """
        a, b = a.copy(), b.copy()
        fine = np.ones(len(a), bool)
        limit = np.full(len(a), NEVER)
        right_next = np.zeros(len(a), bool)
        rows = np.arange(len(a))
        while len(rows):
            x, y = a[rows], b[rows]
            if not below:
                merge = self.joined(x, y)
                clash = (merge < limit[rows]) | ((merge == limit[rows]) & right_next[rows] & (merge < NEVER))
                fine[rows[clash]] = False
                rows, x, y = rows[~clash], x[~clash], y[~clash]
            below = False
            when_x = np.where(self.left[x] >= 0, self.order[x], -1)
            when_y = np.where(self.left[y] >= 0, self.order[y], -1)
            more = (when_x >= 0) | (when_y >= 0)
            rows, x, y, when_x, when_y = rows[more], x[more], y[more], when_x[more], when_y[more]
            undo_x = when_x > when_y
            limit[rows] = np.maximum(when_x, when_y)
            right_next[rows] = ~undo_x
            a[rows] = np.where(undo_x, self.right[x], x)
            b[rows] = np.where(undo_x, y, self.left[y])
        return fine


def load_pieces(model_file: str) -> Pieces:
    """Reads a byte-pair SentencePiece model whose pieces hold spaces only in front."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.vocab_size()
    names = [model.id_to_piece(i) for i in range(n)]
    is_byte = np.array([model.is_byte(i) for i in range(n)])
    plain = np.array([not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
                      for i in range(n)])
    scores = np.array([model.get_score(i) for i in range(n)])
    if (scores[plain] % 1).any():
        raise ValueError("not a byte-pair model: its scores are not merge positions")
    if any(SPACE in names[i].lstrip(SPACE) for i in np.flatnonzero(plain)):
        raise ValueError("the model has pieces that span several words")
    chars = np.array([len(x) for x in names])
    hashes = np.zeros(n, np.uint64)
    for i in np.flatnonzero(plain):
        for c in names[i]:
            hashes[i] = np.uint64((int(hashes[i]) * int(_BASE) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF)
    ids = np.flatnonzero(plain)
    ids = ids[np.argsort(_spread(hashes[ids]))]
    touch = np.zeros(TOUCH_SLOTS, bool)
    for i in ids[chars[ids] > 1]:
        codes = _codepoints([names[i]])
        touch[_touching(codes[:-1], codes[1:])] = True
    content = [bytes([int(x[3:5], 16)]) if b else x.replace(SPACE, " ").encode() if p else b""
               for x, b, p in zip(names, is_byte, plain)]
    pieces = Pieces(_spread(hashes[ids]), ids, touch, hashes, chars, -scores.astype(np.int64), np.full(n, -1), np.full(n, -1),
                    np.array([i for _, i in sorted((names[i], i) for i in np.flatnonzero(is_byte))]),
                    np.frombuffer(b"".join(content), np.uint8), np.cumsum([len(x) for x in content]), model.unk_id())
    _find_merges(pieces, [names[i] for i in range(n)], plain)
    return pieces


def _find_merges(pieces: Pieces, names: list[str], plain: np.ndarray) -> None:
    """Fills in which two pieces each piece is merged from, shorter pieces first.
    One that merging never reaches is no longer found."""
    by_name = {names[i]: i for i in np.flatnonzero(plain)}
    reached = plain & (pieces.chars == 1)
    for size in range(2, int(pieces.chars[plain].max()) + 1):
        tries = [(i, by_name[names[i][:k]], by_name[names[i][k:]]) for i in np.flatnonzero(plain & (pieces.chars == size))
                 for k in range(1, size) if names[i][:k] in by_name and names[i][k:] in by_name]
        if not tries:
            continue
        whole, a, b = np.array(tries).T
        good = reached[a] & reached[b]
        good[good] = pieces.apart(a[good], b[good], below=True)
        pieces.left[whole[good]], pieces.right[whole[good]] = a[good], b[good]
        reached[whole[good]] = True


class Encoder:
    """Encodes words with the pieces of a model."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        # The last place stands for characters without a piece, whose ids are below 0.
        self.usable = np.append((pieces.left >= 0) | (pieces.chars == 1), True)
        self.pairs = np.full(PAIR_SLOTS, -1, np.int64)
        self.verdicts = np.zeros(PAIR_SLOTS, bool)

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Pieces.apart, with answers remembered by pair."""
        pair = a * len(self.usable) + b
        slot = ((pair.astype(np.uint64) * _BASE) >> np.uint64(43)).astype(np.int64)
        known = self.pairs[slot] == pair
        answer = self.verdicts[slot]
        if not known.all():
            new, where = np.unique(pair[~known], return_inverse=True)
            fresh = self.pieces.apart(new // len(self.usable), new % len(self.usable))
            answer[~known] = fresh[where]
            slot = ((new.astype(np.uint64) * _BASE) >> np.uint64(43)).astype(np.int64)
            # Where pairs share a slot, the same one has to win in both arrays.
            slot, kept = np.unique(slot, return_index=True)
            self.pairs[slot], self.verdicts[slot] = new[kept], fresh[kept]
        return answer

    def viterbi(self, chars: np.ndarray) -> np.ndarray:
        """Ids of words given as columns of equally many characters, from the last
        piece to the first and then -1. A character without a piece is -2 - its code."""
        length, words = chars.shape
        longest = min(length, int(self.pieces.chars[self.pieces.key_ids].max()))
        last = np.full((length + 1, words), -1)
        step = np.zeros((length + 1, words), np.int64)
        found = []
        hashes = np.zeros((length, words), np.uint64)
        for size in range(1, longest + 1):
            hashes = hashes[:length - size + 1] * _BASE + (chars[size - 1:] + np.uint64(1))
            ids = self.pieces.find(hashes)
            found.append(ids)
        found[0] = np.where(found[0] < 0, -2 - chars.astype(np.int64), found[0])
        for end in range(1, length + 1):
            for size in range(min(end, longest), 0, -1):
                piece = found[size - 1][end - size]
                # The longest piece that fits is the maximum, so words that have one are done.
                rows = np.flatnonzero((piece != -1) & (step[end] == 0))
                if not len(rows):
                    continue
                piece, before = piece[rows], last[end - size][rows]
                fits = self.usable[np.maximum(piece, -1)]
                check = np.flatnonzero(fits & (piece >= 0) & (before >= 0))
                fits[check] = self.apart(before[check], piece[check])
                rows, piece = rows[fits], piece[fits]
                step[end][rows], last[end][rows] = size, piece
        out = np.full((length, words), -1)
        at, every = np.full(words, length), np.arange(words)
        for i in range(length):
            out[i] = np.where(at > 0, last[at, every], -1)
            at = at - step[at, every]
            if not at.any():
                break
        return out

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all ids. Each word has a space before it."""
        words = [SPACE + w.replace(" ", SPACE) for w in words.to_pylist()]
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        if not len(ends):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        text = _codepoints(words)
        cut = np.append(True, ~self.pieces.touch[_touching(text[:-1], text[1:])])
        cut[ends[:-1]] = True
        starts = np.flatnonzero(cut)
        counts, ids = self._parts(text, starts, np.diff(starts, append=len(text)))
        first = np.searchsorted(starts, np.append(0, ends[:-1]))
        return self._with_bytes(np.add.reduceat(counts, first), ids)

    def _parts(self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each part of the text, and all ids."""
        counts = np.zeros(len(starts), np.int64)
        order, parts = [], []
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            for i in range(0, len(same), most := max(1, BATCH_CHARS // int(size))):
                rows = same[i:i + most]
                ids = self.viterbi(text[starts[rows] + np.arange(size)[:, None]])[::-1].T
                used = ids != -1
                counts[rows] = used.sum(axis=1)
                order.append(rows)
                parts.append(ids[used])
        order = np.concatenate(order)
        ends = np.cumsum(counts[order])
        begin = np.zeros(len(starts), np.int64)
        begin[order] = ends - counts[order]
        return counts, np.concatenate(parts)[ranges(begin, counts)]

    def _with_bytes(self, counts: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spells characters without a piece as bytes, or as the unknown id if the model has no bytes."""
        strange = np.flatnonzero(ids < 0)
        if not len(strange):
            return counts, ids
        codes, which = np.unique(-2 - ids[strange], return_inverse=True)
        spelled = [self.pieces.byte_ids[list(chr(c).encode())] if len(self.pieces.byte_ids) else np.array([self.pieces.unknown])
                   for c in codes]
        extra = np.ones(len(ids), np.int64)
        extra[strange] = np.array([len(s) for s in spelled])[which]
        source = ids.copy()
        begin = np.cumsum([0] + [len(s) for s in spelled[:-1]])
        source[strange] = begin[which]
        out = source[np.repeat(np.arange(len(ids)), extra)]
        from_bytes = np.repeat(ids < 0, extra)
        inner = ranges(np.zeros(len(ids), np.int64), extra)
        out[from_bytes] = np.concatenate(spelled)[out[from_bytes] + inner[from_bytes]]
        word = np.repeat(np.arange(len(counts)), counts)
        return np.bincount(word, extra, len(counts)).astype(np.int64), out


def spaced_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words that follow one space each, with any further spaces in front kept.
    A text starts as if a space stood before it; an empty one has no words."""
    odd = pc.match_substring_regex(texts, f"^$|^ | $|  |{SPACE}").to_numpy(zero_copy_only=False)
    if not odd.any():
        return split_words(texts)
    lists = pc.split_pattern(texts, " ")
    rows = np.flatnonzero(odd)
    cut = [[w[1:] for w in re.findall(" +[^ ]+| +$", " " + t)] if t else []
           for t in (t.replace(SPACE, " ") for t in texts.take(pa.array(rows)).to_pylist())]
    source = np.arange(len(texts))
    source[rows] = len(texts) + np.arange(len(rows))
    lists = pa.concat_arrays([lists, pa.array(cut, pa.list_(pa.string()))]).take(pa.array(source))
    coded = lists.flatten().dictionary_encode()
    return lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py(), coded.indices.to_numpy(), coded.dictionary


def decode(bounds: np.ndarray, ids: np.ndarray, pieces: Pieces) -> pa.Array:
    """The texts that ids stand for, without the space put before the first word.
    Bytes that are not valid UTF-8 become the replacement character."""
    ends = pieces.text_ends[ids]
    sizes = ends - np.where(ids > 0, pieces.text_ends[ids - 1], 0)
    text = pieces.text[ranges(ends - sizes, sizes)]
    at = np.concatenate([[0], np.cumsum(sizes)])[bounds]
    keep = np.ones(len(text), bool)
    filled = at[:-1][at[1:] > at[:-1]]
    keep[filled[text[filled] == ord(" ")]] = False
    text = text[keep]
    at = np.concatenate([[0], np.cumsum(keep)])[at]
    made = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(text)])
    try:
        return made.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([x.decode(errors="replace") for x in made.to_pylist()], pa.string())


def encode_texts(docs: DataFrame, model_file: str, keep: list[str] | None = None) -> DataFrame:
    """docs with ``token_ids``, ``n_tokens`` and ``round_trip``: whether decoding gives the text back.

    Ids equal those of the sentencepiece library for the model. Null and empty
    texts have no ids. A text with the character U+2581 decodes with spaces in
    its place, so its round_trip is false. Columns of docs with these names are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file).arrays())

    def prepare(arrays: dict):
        pieces = Pieces(**arrays)
        return pieces, WordTokens(Encoder(pieces).encode)

    def start():
        pieces, cache = kept_in_worker(shared, prepare)

        def compute(texts: pa.Array) -> list:
            bounds, ids = cache.texts(*spaced_words(texts))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            same = pc.equal(decode(bounds, ids, pieces), texts)
            return [lists, np.diff(bounds).astype(np.int32), same]
        return compute

    return with_arrow_columns(docs, "token_ids array<int>, n_tokens int, round_trip boolean", "text", start, keep)
