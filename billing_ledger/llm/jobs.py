"""The text jobs over a folder of tables: each reads its whole table and returns one DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billing_ledger.llm import byte_bpe, chat_snapshots, context_mixing, decontamination, language_id, license_scan, phrases, pseudonyms, quality_rules, ranked_search, repeated_spans, simhash, word_paths

QUALITY_POLICY = 2
PSEUDONYM_KEY = "spark.text.pseudonymKey"


def table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def rank_file() -> str:
    """The published list of byte-level BPE ranks in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that pseudonyms depend on. A session that names none gets one of its own,
    so that nobody can undo its pseudonyms and no other session has the same."""
    if not spark.conf.get(PSEUDONYM_KEY, None):
        spark.conf.set(PSEUDONYM_KEY, secrets.token_hex())
    return spark.conf.get(PSEUDONYM_KEY)


def chat_texts(spark: SparkSession, path: str) -> DataFrame:
    """Logged conversations as chat text, without those that a longer one continues."""
    return chat_snapshots.render_chats(table(spark, path, "conversations"))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Measurements of every document, the rules it fails, and whether it is kept."""
    ledger = quality_rules.with_quality(table(spark, path, "documents").select("doc_id", "text"))
    failed = F.col("quality.failed_rules")
    return ledger.select(
        "doc_id",
        *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~quality_rules.passes(failed, 1)).alias("base_failed"),
        quality_rules.passes(failed, QUALITY_POLICY).alias("kept"),
        "quality.failed_rules",
    )


def token_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    words = byte_bpe.read_vocabulary(rank_file())
    ids = table(spark, path, "documents").select("doc_id", byte_bpe.encoder(spark, words)("text").alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoder(spark, words)("ids"), 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Documents and lines of documents that are a known licence or notice."""
    return license_scan.find_licenses(table(spark, path, "documents"), license_scan.known_licenses())


def benchmark_overlap(spark: SparkSession, path: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = decontamination.find_benchmark_passages(table(spark, path, "documents"), table(spark, path, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(table(spark, path, "documents"))


def pseudonymous_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document with personal numbers, dates and addresses replaced, and how many were."""
    docs = table(spark, path, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, pseudonym_key(spark), count="n_replaced")


def document_likelihood(spark: SparkSession, path: str) -> DataFrame:
    """How likely every document is by a model of six sevenths of them, and by word counts."""
    docs = table(spark, path, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = context_mixing.score_texts(docs, ~held_out)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def document_language(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = table(spark, path, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identifier(docs, model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    found = repeated_spans.without_repeats(table(spark, path, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def bound_phrases(spark: SparkSession, path: str) -> DataFrame:
    """Each language's 2000 most tightly bound phrases."""
    return phrases.collocations(table(spark, path, "documents"))


def repeated_words(spark: SparkSession, path: str) -> DataFrame:
    """How many words of every document repeat earlier ones in long runs, and a digest of the others."""
    found = word_paths.without_repeated_words(table(spark, path, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_neighbours(spark: SparkSession, path: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return ranked_search.best_documents(table(spark, path, "documents"), table(spark, path, "benchmark"))
