"""From raw documents to token ids: quality rules, near-duplicate removal, benchmark
decontamination, pseudonyms and byte-level BPE, each stage stored before the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billing_ledger.llm import byte_bpe, decontamination, jobs, pseudonyms, quality_rules, simhash
from billing_ledger.sources.ledger import checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality policy."""
    name = "_quality"
    while name in docs.columns:
        name += "_"
    judged = quality_rules.with_quality(docs, into=name)
    return judged.filter(quality_rules.passes(F.col(f"{name}.failed_rules"), jobs.QUALITY_POLICY)).drop(name)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't made of benchmark passages."""
    return decontamination.without_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def replace_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal values."""
    return pseudonyms.pseudonymize(docs, jobs.pseudonym_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids."""
    words = byte_bpe.read_vocabulary(jobs.rank_file())
    return docs.withColumn("token_ids", byte_bpe.encoder(spark, words)(docs["text"]))


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("pseudonyms", replace_personal_values),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written as
    Parquet to a new folder beside the checkpoints and read again by the next."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
