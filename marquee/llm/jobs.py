"""Ready-to-run jobs over the corpus tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``documents``, ``embeddings``, ``pages``, ``labels`` and
``conversations`` as Parquet.  The jobs that tokenize read the vocabulary file
that :func:`vocabulary` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    exact_search,
    filter_audit,
    infill,
    inverted_index,
    licenses,
    main_text,
    near_duplicates,
    packing,
    passages,
    subwords,
    toxicity,
    web_archives,
)
from marquee.session import materialize, run_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one, by exact integer inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_search.exact_top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5, levels=256)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary(), size=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the twenty nearest embeddings for every twentieth one, through an inverted multi-index."""
    vectors = read_table(spark, data_dir, "embeddings")
    return inverted_index.nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def subword_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and of the text decoded from them."""
    decoded = subwords.encode_documents(read_table(spark, data_dir, "documents"), vocabulary(), decode=True)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents, with its place and how its wording differs."""
    return licenses.license_notices(read_table(spark, data_dir, "documents"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that an earlier document has too."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return main_text.main_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


#: One document in four, by a checksum of its id, never trains the toxicity model.
HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score; those from 0.3 on count as toxic."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(f"not {HELD_OUT}"))
    return toxicity.with_toxicity(docs.select("doc_id", "text"), model).select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def infill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    stored = materialize(infill.store_frames(read_table(spark, data_dir, "documents")))
    return infill.with_digests(infill.fill_in_middle(stored))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all web pages to compressed archives and read them back: each page's payload, and the page it repeats."""
    path = run_path(spark, "web archives")
    web_archives.write_archives(read_table(spark, data_dir, "pages"), path)
    records = web_archives.read_archives(spark, path, payloads=False)
    page_id, refers_to = (web_archives.page_number(c) for c in ("record_id", "refers_to"))
    return records.select(page_id.alias("page_id"), "payload_bytes", "payload_digest", "record_type", refers_to.alias("refers_to"))


def filter_interaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source's documents, in every order."""
    return filter_audit.filter_interactions(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
