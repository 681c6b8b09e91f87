"""The text, page and vector operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickweave.llm.alignment import align_tokenizers
from clickweave.llm.decontamination import benchmark_hits
from clickweave.llm.embeddings import near_vectors
from clickweave.llm.labelled import fold
from clickweave.llm.language import predict_language, train_language
from clickweave.llm.pages import extract_text, train_field
from clickweave.llm.quality import score_quality, train_quality
from clickweave.llm.sentencepiece import encode_texts
from clickweave.llm.simhash import near_duplicates
from clickweave.llm.tokenfiles import read_token_files, write_token_files
from clickweave.llm.toxicity import score_toxicity, train_toxicity
from clickweave.llm.urls import ALLOW, BLOCK, Rule, filter_urls
from clickweave.llm.warc import read_archives, write_archives
from clickweave.session import read_table

# Domains and sections that are left out, and exceptions from them.
URL_RULES = [Rule(BLOCK, "net"), Rule(ALLOW, "example.net", "/en/"), Rule(BLOCK, "example.com", "/de/"), Rule(ALLOW, "org", "/fr/")]


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; labels of one document in five are held out."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 5) == 0
    model = train_quality(docs, labels.where(~held_out))
    return score_quality(docs, model, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; one document in three is held out of the training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = train_language(docs.where(~held_out))
    return predict_language(docs, model, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents: three-word shingles, at most three bits apart."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, radius=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, with a digest of the items it shares."""
    docs, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return benchmark_hits(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def sentencepiece_ids(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, decoded again to prove them. The model
    is piece_bpe_32k.model in the folder TOKENIZER_DIR unless given."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, data_dir, "documents"), model_file, keep=["doc_id"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; labels of one document in five are held out."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 5) == 0
    index = train_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, index, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Writes every document's token ids to binary files and describes what they hold.
    The tokenizer is word_bpe_49k.json in the folder TOKENIZER_DIR unless given."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    segments = write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file)
    return read_token_files(segments).withColumnRenamed("token_crc32", "ids_crc32")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs every page into web archives and describes the records read back from them."""
    packages = write_archives(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return read_archives(packages, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, train_field(), keep=["page_id", "url"])


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly parallel vectors of the same label among all embeddings."""
    return near_vectors(read_table(spark, data_dir, "embeddings"), least=0.98)


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model match in every
    document. The files are byte_bpe_50k.json and piece_bpe_32k.model in the folder
    TOKENIZER_DIR unless another is given."""
    files = (os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(read_table(spark, data_dir, "documents"), *files)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by rules for its url or else by its host's place among the links."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
