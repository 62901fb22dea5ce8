"""One function per corpus job, taking the session and a corpus folder.

A corpus folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic) and ``embeddings.parquet`` (vec_id,
embedding). Every job works on whole tables and returns compact results; the
operators behind them also give texts, spans and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm import personal_data, secret_scan
from storeline.llm.embedding_dedup import near_duplicate_vectors
from storeline.llm.labelled import fold
from storeline.llm.middle_filling import fill_in_middle, store_frames, training_text_digests
from storeline.llm.page_text import extract_page_text
from storeline.llm.piece_codec import encode_documents
from storeline.llm.quality_model import fit_quality_model, score_quality
from storeline.llm.quality_rules import apply_quality_rules
from storeline.llm.repeated_text import remove_repeated_text
from storeline.llm.simhash_dedup import near_duplicates
from storeline.llm.source_mix import mix_sources
from storeline.llm.tables import base_spans, read_table, span_count, span_list
from storeline.llm.toxicity import fit_toxicity_model, score_toxicity


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per base kind, a digest of the base spans, and the list of all spans."""
    spans = F.col("spans")
    return found.select("doc_id", *[span_count(spans, k).alias(f"n_{k}") for k in kinds],
                        F.sha2(span_list(base_spans(spans, kinds)), 256).alias("base_sha256"),
                        span_list(spans).alias("spans"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per fixed kind, their digest, and all spans."""
    return _span_report(secret_scan.find_secrets(read_table(spark, folder, "documents")), secret_scan.BASE_KINDS)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per fixed kind, their digest, and all spans."""
    return _span_report(personal_data.find_personal_data(read_table(spark, folder, "documents")),
                        personal_data.BASE_KINDS)


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and line statistics of every document and whether it passes the quality rules."""
    return apply_quality_rules(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rules")


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that small sources weigh more, in a global random order."""
    return mix_sources(read_table(spark, folder, "documents"))


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, folder, "documents"), model, with_ids=False)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and its group of near duplicates, named by the group's smallest id."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _scored(scores: DataFrame, threshold: float) -> DataFrame:
    """Scores with the fold they were held out in and the label they predict."""
    return scores.select("doc_id", (fold() == 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a rule ensemble fitted on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(docs, read_table(spark, folder, "labels"))
    return _scored(score_quality(docs, model), 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document by a classifier fitted on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity_model(docs, read_table(spark, folder, "labels"))
    return _scored(score_toxicity(docs, model), 0.5)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every embedding at a cosine of 0.9 or more, its group, and whether it is kept."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that stand in the corpus more than once."""
    return remove_repeated_text(read_table(spark, folder, "documents"), with_text=False)


def middle_filling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Form and cuts of every document's training text for filling in the middle, with digests
    of it and of the text restored from it."""
    return training_text_digests(fill_in_middle(store_frames(read_table(spark, folder, "documents"))))


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without menus, adverts and other parts of its site."""
    return extract_page_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
