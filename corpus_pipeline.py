"""Prepare a training corpus from a documents table.

Five stages follow one another: toxic documents go, one document of each group of
near duplicates stays, secrets are redacted, sources are mixed to their target
weights, and the texts become token ids. Every stage reads all rows that the stage
before it kept, from a Parquet table in the cluster's shared checkpoint folder, so a
lost executor repeats a part of one stage only.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.piece_codec import encode_documents
from storeline.llm.secret_scan import redact_secrets
from storeline.llm.simhash_dedup import keep_one_of_each
from storeline.llm.source_mix import mix_sources
from storeline.llm.tables import read_table
from storeline.llm.toxicity import drop_toxic, fit_toxicity_model
from storeline.session import checkpoint_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject. NULL and empty texts stay."""
    return drop_toxic(docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return keep_one_of_each(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by their kind and lengths counted anew."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more, in random order."""
    return mix_sources(docs, copy_col=None)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their number and digests."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("source_mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a corpus folder after all stages. The tables between stages
    are written to a new folder below the session's checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
