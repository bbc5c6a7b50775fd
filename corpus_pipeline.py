"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the
last return the columns of the documents, with the language that each text was
found to be in (``lang_pred``, ``lang_score``). ``run`` writes each stage's result
and reads it again for the next one.
"""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.exact_dedup import drop_copies
from topicflow.llm.language import keep_known_languages
from topicflow.llm.mixing import mix
from topicflow.llm.near_texts import drop_near_copies
from topicflow.llm.pieces import encode_texts
from topicflow.session import stage


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that have a letter, each with its nearest language; those without a language get it."""
    return keep_known_languages(docs, pred="lang_pred", score="lang_score")


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_copies(docs)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text.

    The model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", "ids", exact.alias("exact"), "lang_pred", "lang_score")


STAGES = [("language", language), ("exact_copies", exact_copies), ("near_copies", near_copies), ("mixture", mixture),
          ("tokens", tokens)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name)
    return docs
