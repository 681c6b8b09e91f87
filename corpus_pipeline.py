"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, sf_dir), works on all that the stage before it
kept, and returns a DataFrame. ``run`` writes every stage's result as Parquet in
the shared folder and reads it again, so a lost executor repeats one stage at
most. All stages but the last return the columns of documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickweave.llm.decontamination import benchmark_hits
from clickweave.llm.language import UNDETERMINED, predict_language, train_language
from clickweave.llm.quality import score_quality, train_quality
from clickweave.llm.sentencepiece import encode_texts
from clickweave.llm.simhash import near_duplicates
from clickweave.session import cut_lineage, read_table


def _scored(score: Callable, docs: DataFrame, model) -> DataFrame:
    """What ``score`` adds to docs, each whole row in ``document``, where no name can clash."""
    return score(docs.select(F.struct("*").alias("document"), "text"), model, keep=["document"])


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts."""
    model = train_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return _scored(score_quality, docs, model).where("predicted = 1").select("document.*")


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a recognisable language, which is filled in where lang is null."""
    model = train_language(read_table(spark, sf_dir, "documents"))
    found = _scored(predict_language, docs, model).where(F.col("lang_pred") != UNDETERMINED)
    lang = F.coalesce("document.lang", "lang_pred")
    return found.select(F.col("document").withField("lang", lang).alias("document")).select("document.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near copies."""
    others = near_duplicates(docs, shingle=3, radius=3).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word passage of a benchmark item."""
    hits = benchmark_hits(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(hits, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their SentencePiece ids; the model lies in the folder TOKENIZER_DIR."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("language identification", keep_known_language),
    ("SimHash near-duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents of sf_dir."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.split()[0].lower())
    return docs
