"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, data_dir)``; its result is written as
Parquet and read again as the next stage's ``docs``.  All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.jobs import HELD_OUT, read_table, vocabulary
from marquee.llm.near_duplicates import near_duplicate_groups
from marquee.llm.packing import pack_documents
from marquee.llm.passages import remove_repeated_passages
from marquee.llm.toxicity import learn_toxicity, with_toxicity
from marquee.session import shared_dir

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below :data:`TOXIC_FROM`; the labels table trains the model."""
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels").where(f"not {HELD_OUT}"))
    score = max(docs.columns, key=len) + " score"  # a name that no column has
    return with_toxicity(docs, model, score).where(F.col(f"`{score}`") < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Of rows with the same id one stays; rows without an id all stay.
    """
    copies = near_duplicate_groups(docs, shingle_words=3, max_bits=2).where("doc_id > component_id").select("doc_id")
    kept = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have too; a document that has nothing else is dropped."""
    kept = remove_repeated_passages(docs)
    return kept.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all training sequences of 2048 tokens, with their token ids."""
    return pack_documents(docs, vocabulary(), size=2048, end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table.  Results are kept in a new folder under the cluster's shared one."""
    folder, docs = f"{shared_dir(spark)}/corpus-{uuid4().hex}", read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
