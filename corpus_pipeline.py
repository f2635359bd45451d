"""From raw documents to packed training sequences: score, deduplicate, mask secrets, pack.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. ``run`` writes every
stage's rows to the shared work folder and gives them to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jevons.llm import jobs, packing, quality, secret_scan, set_join
from jevons.llm.rows import saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is high enough."""
    return quality.keep_good(docs, jobs.table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return set_join.one_per_group(docs, width=5, percent=80)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a marker."""
    return secret_scan.mask_secrets(docs, jobs.tokenizer_file(jobs.RANKS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 2048 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file(jobs.TOKENIZER), 2048)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
