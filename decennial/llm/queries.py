"""The text operators applied to whole delivered tables.

Each job takes the session and the folder of the tables ``documents``,
``labels``, ``pages`` and ``benchmark`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decennial.llm import (decontamination, fill_in_middle, language_model, packing, page_text, quality,
                           simhash, substring_dedup, toxicity, url_filter, warc)
from decennial.llm.common import hash_part, new_folder

GRADES = 3
TOXIC = 0.7             # score from which a document counts as toxic
END_ID = 1              # token that ends a document


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_grades(labels: DataFrame) -> DataFrame:
    """Grade 0: of low quality; 1: good, but marked toxic; 2: good."""
    return labels.select("doc_id", (F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))).alias("grade"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its score and the passage."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"), ["doc_id"])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document, and the smallest id among its near-duplicates."""
    groups = simhash.duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, learnt from the labels of two thirds
    of the ids; ``keep`` selects documents that are more likely good than not."""
    docs = table(spark, folder, "documents")
    held_out = hash_part("doc_id", 3) == 1
    grades = document_grades(table(spark, folder, "labels").where(~held_out))
    model = quality.train(docs, grades, "grade", GRADES)
    return quality.grade_texts(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "expected_grade", F.col("tails")[0].alias("good_probability"),
        (F.col("tails")[0] >= 0.5).alias("keep"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two thirds of the ids."""
    docs = table(spark, folder, "documents")
    held_out = hash_part("doc_id", 3) == 1
    model = toxicity.train(docs, table(spark, folder, "labels").where(~held_out))
    return toxicity.toxicity_scores(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document, its place in the sequences of 2048 tokens
    and a checksum of its token ids."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), packing.Encoder(tokenizer_path()), END_ID, ["doc_id"])
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to fetch each page's url, by the rules above or by its template."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "blocked_share")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page after a round trip through WARC archives, its payload checksummed as read back."""
    path = new_folder(spark, "archives")
    warc.write_archives(warc.page_records(table(spark, folder, "pages")), path)
    page = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1)
    number = lambda name: F.when(page(name) != "", page(name)).cast("long")
    digest = F.coalesce(F.sha2("payload", 256), F.regexp_replace("payload_digest", "^sha256:", ""))
    return warc.read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
        F.col("warc_type").alias("record_type"), number("refers_to").alias("refers_to"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = page_text.main_text(table(spark, folder, "pages"), ["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document, learnt from four fifths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = hash_part("doc_id", 5) == 1
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with checksums of the result
    and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(table(spark, folder, "documents"), ["doc_id"])
    restored = fill_in_middle.restored(F.col("form"), F.col("output"))
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document an earlier one has already, and a checksum of the others."""
    left = substring_dedup.drop_repeats(table(spark, folder, "documents"), ["doc_id"])
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
