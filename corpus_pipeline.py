"""Prepare a table of documents for model training.

Toxic documents go, one document of each group of near copies stays, personal
data is masked, the sources are mixed to set shares, and what remains is packed
into training sequences.  Each stage's result is written to the shared folder,
so a later stage starts from files and not from the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.llm import mixing, packing, personal_data, simhash, toxicity
from trialscope.llm.queries import tokenizer_path
from trialscope.llm.storage import saved
from trialscope.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
KEY = ("key_0", "key_1")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, fitted to the labelled ones, lets pass."""
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs.select(COLUMNS), model).where("predicted = 0").select(COLUMNS)


def with_key(docs: DataFrame) -> DataFrame:
    """Documents with a key of their whole content, as ids can be missing or repeated."""
    content = [*(F.col(c).isNull() for c in COLUMNS), *COLUMNS]
    return docs.select(*COLUMNS, *(F.xxhash64(F.lit(i), *content).alias(k) for i, k in enumerate(KEY)))


def repeated(keyed: DataFrame, copies: DataFrame) -> DataFrame:
    """Each document as often as ``copies`` has it for its key.

    Rows that are alike in all columns share one number of copies.
    """
    alike = Window.partitionBy(*KEY).orderBy(*KEY)
    found = keyed.join(copies, list(KEY)).withColumn("place", F.row_number().over(alike)).where("place = 1")
    return found.withColumn("copy", F.explode(F.expr("sequence(1L, copies)"))).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group: the one with the smallest id, if any has one."""
    keyed = with_key(docs)
    return repeated(keyed, simhash.representatives(keyed, KEY).withColumn("copies", F.lit(1).cast("long")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with each piece of personal data replaced by its kind."""
    found = personal_data.find(docs, COLUMNS)
    return found.withColumn("text", personal_data.masked(F.col("text"), F.col("spans"))).select(
        *COLUMNS[:-1], F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of the sources takes it."""
    keyed = with_key(docs)
    copies = mixing.mix(keyed, keep=KEY).groupBy(*KEY).agg(F.sum("copies").alias("copies"))
    return repeated(keyed, copies.where("copies > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of the documents' tokens in training sequences."""
    return packing.packed_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
