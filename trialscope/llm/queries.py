"""Jobs over a folder of text, page and embedding tables.

Each function takes the session and the folder, applies one operator to the
whole table it is meant for and returns one row per document, page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.config import run_dir
from trialscope.llm import (
    embedding_groups,
    html,
    language_model,
    license_scan,
    mixing,
    neighbours,
    packing,
    periodic_runs,
    personal_data,
    phrase_mining,
    simhash,
    toxicity,
    warc,
)
from trialscope.sources.tables import read_table


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a training mix with set source shares takes of each document."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their fingerprint and group of near copies."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages after a round trip through web archives, repeats stored once."""
    return warc.archived_pages(read_table(spark, data_dir, "pages"), f"{run_dir(spark, 'llm')}/archives")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents cut and packed into sequences of 2,048 tokens."""
    return packing.packed_documents(read_table(spark, data_dir, "documents"), tokenizer_path())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, without the parts that belong to the site."""
    return html.main_text(read_table(spark, data_dir, "pages"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under n-grams of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return language_model.log_probabilities(read_table(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors with their near copies under the same label."""
    return embedding_groups.linked(read_table(spark, data_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every document, with a digest of the plain ones."""
    found = personal_data.find(read_table(spark, data_dir, "documents"), ["doc_id"])
    counts = [personal_data.count_of(F.col("exact"), k).alias(f"n_{k}") for k in personal_data.KINDS]
    digest = F.sha2(personal_data.listed(F.col("exact")), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), personal_data.listed(F.col("spans")).alias("spans"))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document.

    Plain statements are counted and placed; labels also cover licence notices.
    """
    stated = F.filter("matches", lambda m: m.stated)
    starts = F.transform(stated, lambda m: m.start)

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")

    return license_scan.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(stated).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(stated).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m.score)), F.lit(0.0)).alias("score"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of repeated words in each document, and digests of all runs
    and of the text without the repeats."""
    listed = F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n")))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("shortness"), r.start.alias("start"), r.period.alias("period"))))
    return periodic_runs.periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        (-F.col("longest.shortness")).alias("length"),
        "longest.period",
        F.expr("-1000 * longest.shortness div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word sequences of each language that keep together best."""
    return phrase_mining.collocations(read_table(spark, data_dir, "documents"))
