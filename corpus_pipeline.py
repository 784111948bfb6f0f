"""From raw documents to packed training sequences.

Each stage takes (session, documents so far, folder of the delivered tables)
and returns what it keeps.  ``run`` writes every stage's result as Parquet and
reads it back for the next one, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decennial.llm import decontamination, packing, quality, queries, simhash, toxicity
from decennial.llm.common import stored


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely good than not, by a model of the rated ones."""
    grades = queries.document_grades(queries.table(spark, folder, "labels"))
    model = quality.train(queries.table(spark, folder, "documents"), grades, "grade", queries.GRADES)
    return quality.keep_good(docs, model)


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    model = toxicity.train(queries.table(spark, folder, "documents"), queries.table(spark, folder, "labels"))
    return toxicity.drop_toxic(docs, model, queries.TOXIC)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, queries.table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048."""
    pieces = packing.token_pieces(docs, packing.Encoder(queries.tokenizer_path()), queries.END_ID, ["doc_id"])
    return packing.pack(pieces)


STAGES = [
    ("quality classifier", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", distinct_texts),
    ("benchmark decontamination", free_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the delivered ``documents`` on."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
