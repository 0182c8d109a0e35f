"""From raw documents to tokens: filter, deduplicate, decontaminate, mask secrets, encode.

``STAGES`` lists the stages in order.  Each takes the session, the documents that the stage before has kept and the
folder of the other tables.  All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtrace.llm import byte_pairs, decontamination, near_duplicates, quality_classifier, secrets
from curbtrace.llm.frames import shared_folder, table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = quality_classifier.scored(docs, table(spark, tables, "labels"), keep=(*docs.columns,))
    return scored.where(F.col("score") >= quality_classifier.GOOD_SCORE).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; equal rows become one."""
    others = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    found = decontamination.contamination(docs, table(spark, tables, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with live-looking secrets masked."""
    return secrets.without_live_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document, by the vocabulary in the folder named by the environment variable TOKENIZER_DIR."""
    found = byte_pairs.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return found.select("doc_id", (F.length("tokens") / 4).cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("secrets", mask_live_secrets),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages on the documents table; what each stage keeps is written to the shared folder."""
    folder = f"{shared_folder(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = table(spark, tables, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
