"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the documents that the one before has kept and writes its
result, so a run can be followed and taken up again stage by stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import byte_pairs, decontamination, language, near_duplicates, quality_classifier
from basketlens.staging import staged
from basketlens.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those unlike every language of the corpus.

    Null and blank texts have no letters. Repeated rows stay or go together.
    """
    return language.identify(docs, language.train(docs)).where("accepted").select("row.*")


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier holds more likely bad than good.

    Without any label all documents would score alike and low, so all go.
    """
    model = quality_classifier.train(docs, read_table(spark, folder, "labels"))
    return quality_classifier.score(docs, model).where("score >= 0.5").select("row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of rows that repeat a number.

    Rows without a number or without words are alike to no other and stay.
    """
    return near_duplicates.one_of_each_group(docs)


def unseen_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark. Null and blank items match nothing."""
    return decontamination.clean_documents(docs, read_table(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the digest of what they decode to, which is that of its text.

    The vocabulary lies in the folder TOKENIZER_DIR. A null text has no tokens, like an empty one.
    """
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    # Written in between, so that a task has one Python worker at a time and not two.
    encoded = staged(byte_pairs.encode(docs, ranks, keep=["doc_id"]))
    decoded = byte_pairs.decode(encoded, ranks)
    return decoded.select("row.doc_id", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", known_languages),
    ("quality", good_texts),
    ("near_duplicates", distinct_texts),
    ("benchmark", unseen_texts),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents of `folder` and return the result of the last."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder))
    return docs
