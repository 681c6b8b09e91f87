"""Quality classifier by compression.

Text compresses better with a dictionary built from text like it. Two
zstandard dictionaries are trained, one on good and one on bad labelled text.
A document is cut into blocks, each block is compressed with both, and the
difference of the two total sizes, relative to their sum, says which side the
document resembles. How far it compresses at all is a second input, since
endlessly repeated words compress well with either. A logistic curve fitted on
documents that the dictionaries have not seen turns both into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from clickweave.llm.arrow import with_arrow_columns
from clickweave.llm.labelled import fit_logistic, label_share, labelled_texts, logistic

BLOCK = 2048
LEVEL = 3


@dataclass
class QualityModel:
    """Dictionaries for bad (0) and good (1) text, and the weights of the curve."""
    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    kind = zstandard.DICT_TYPE_AUTO if content else zstandard.DICT_TYPE_RAWCONTENT
    shared = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=kind)
    shared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_checksum=False,
                                    write_content_size=False, write_dict_id=False)


def text_blocks(text: bytes) -> list[bytes]:
    """The whole text in blocks of BLOCK bytes."""
    return [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)]


def features(texts: list[bytes], dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    """Per text: relative size difference (above 0: nearer to good text), log of
    the compressed share, and the difference once more for texts of many blocks."""
    bad, good = (_compressor(d) for d in dictionaries)
    out = np.zeros((len(texts), 3))
    for row, text in enumerate(texts):
        blocks = text_blocks(text)
        if not blocks:
            continue
        b = sum(len(bad.compress(x)) for x in blocks)
        g = sum(len(good.compress(x)) for x in blocks)
        gap = (b - g) / (b + g)
        out[row] = 20 * gap, np.log(min(b, g) / len(text)), 20 * gap * min(1.0, len(text) / BLOCK)
    return out


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    if sum(map(len, samples)) > 20 * size:
        return zstandard.train_dictionary(size, samples).as_bytes()
    return b"".join(samples)[-size:]


def _without_shared_lines(samples: tuple[list[bytes], list[bytes]]) -> list[list[bytes]]:
    """Both sides' blocks without the lines that occur on both. Boilerplate says
    nothing about quality, but a long exact match would outweigh all else."""
    lines = [{line for block in side for line in block.split(b"\n")} for side in samples]
    shared = lines[0] & lines[1]
    kept = [[b"\n".join(line for line in block.split(b"\n") if line not in shared) for block in side]
            for side in samples]
    return [[block for block in side if block] for side in kept]


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = 4000, blocks_per_class: int = 6000,
                  dictionary_bytes: int = 112_640) -> QualityModel:
    """Fits the model on labels.quality (0 or 1; other values are left out).

    At most per_class documents of each label are read. Half of them give the
    dictionaries, from at most blocks_per_class of their blocks each; the other
    half fit the curve. Only those blocks and two numbers a document reach the
    driver, so its memory does not depend on the corpus.
    """
    sample = labelled_texts(docs, labels, "quality", per_class)
    half = F.xxhash64(F.lit("half"), "doc_id") % 2 == 0

    def cut(batches):
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
                blocks = text_blocks((text or "").encode())
                if blocks:
                    yield pa.RecordBatch.from_arrays([pa.array([label] * len(blocks), pa.int32()), pa.array(blocks)],
                                                     names=["label", "block"])

    blocks = sample.where(half).mapInArrow(cut, "label int, block binary")
    samples = tuple([bytes(r.block) for r in blocks.where(F.col("label") == value)
                     .orderBy(F.xxhash64("block")).limit(blocks_per_class).collect()] for value in (0, 1))
    dictionaries = tuple(_dictionary(side, dictionary_bytes) for side in _without_shared_lines(samples))

    rest = with_arrow_columns(sample.where(~half), "x array<double>", "text", keep=["label"],
                              start=lambda: lambda t: [list(features([s.encode() for s in t.to_pylist()], dictionaries))])
    rows = rest.collect()
    x = np.array([r.x for r in rows]).reshape(-1, 3)
    weights = fit_logistic(x, np.array([r.label for r in rows]), label_share(labels, "quality"))
    return QualityModel(dictionaries, weights)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3,
                  keep: list[str] | None = None) -> DataFrame:
    """docs with ``score`` (0 to 1, higher: better text) and ``predicted`` (1 from the threshold on).

    Every text is read whole. A null or empty text has nothing to compress and
    gets the score of two equal sizes. Columns of docs named score or predicted
    are replaced.
    """
    dictionaries, weights = model.dictionaries, model.weights

    def start():
        def compute(texts: pa.Array) -> list:
            x = features([s.encode() for s in texts.to_pylist()], dictionaries)
            score = logistic(x @ weights[:-1] + weights[-1])
            return [score, (score >= threshold).astype(np.int32)]
        return compute

    return with_arrow_columns(docs, "score double, predicted int", "text", start, keep)
