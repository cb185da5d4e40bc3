"""The corpus operators applied to whole tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    collocations, embedding_dups, exact_dedup, html_text, mixing, packing, piece_encoding, secrets, simhash, token_counts, toxicity, warc,
)
from tidemark.llm.common import table


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and keeper of every vector."""
    return embedding_dups.near_duplicates(table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    mixed = mixing.taken_words(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by position."""
    found = secrets.scan(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans", "n_random"
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack(table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate group of every document, white space aside."""
    return exact_dedup.duplicates(table(spark, data_dir, "documents"))


def held_out() -> Column:
    """Whether a document's label is kept from training: a third of the ids, by checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model:
    """The lexicon learned from labels that aren't held out."""
    labels = table(spark, data_dir, "labels").where(~held_out())
    return toxicity.learn(table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    scored = toxicity.score(table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract(table(spark, data_dir, "pages"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record reads back from the archives."""
    return warc.round_trip(spark, table(spark, data_dir, "pages"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.token_counts(table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases whose words most keep company."""
    return collocations.collocations(table(spark, data_dir, "documents"))


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens under the public piece model, and its text decoded from them, as digests."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = piece_encoding.round_trip(table(spark, data_dir, "documents"), model)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
