"""Ready-to-run jobs over a folder of tables, one for each operator.

Each takes a Spark session and the folder that holds `documents.parquet`,
`pages.parquet`, `benchmark.parquet` and `labels.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billcycle.llm import byte_pairs, language_model, quality_classifier, quality_rules
from billcycle.llm.decontamination import contamination
from billcycle.llm.license_scan import license_notices
from billcycle.llm.line_dedup import LineIndex, without_shared_lines
from billcycle.llm.near_duplicates import near_duplicates
from billcycle.llm.packing import packed, token_pieces
from billcycle.llm.storage import sent_if_small
from billcycle.llm.url_filter import judged_urls
from billcycle.llm.web_archive import read_archives, write_archives


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Documents linked by 85 % or more common 3-word shingles; the first of each group is kept."""
    groups = near_duplicates(_table(spark, source, "documents"), shingle_words=3, similarity=0.85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, source: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document's place in sequences of 2048 tokens, with a checksum of each piece's ids."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    pieces = token_pieces(_table(spark, source, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
    return packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Documents with passages of 13 or more words of a benchmark, from 5 % of their words on contaminated."""
    found = contamination(_table(spark, source, "documents"), _table(spark, source, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Every document's lines before and after those are dropped that an earlier document has."""
    docs = _table(spark, source, "documents").select("doc_id", "text")
    index = LineIndex(spark)
    index.insert(docs, parts=2)  # the second half only looks up lines that the first half's filters may know
    left = without_shared_lines(docs, index)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, source: str) -> DataFrame:
    """Every page's record, as read back from the archives that the pages are written to."""
    records = read_archives(write_archives(_table(spark, source, "pages")))
    return records.select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "path", "place"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """A quality score for every document. A third of the labels, by a checksum of doc_id, is held out for testing."""
    docs, labels = _table(spark, source, "documents"), _table(spark, source, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality_classifier.fit(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    scores = quality_classifier.scored(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """What the quality rules measure in every document, and whether it passes them all."""
    verdicts = quality_rules.judged(_table(spark, source, "documents"))
    base_failed = quality_rules.RULES["few_words"]() | quality_rules.RULES["repeated_phrases"]()
    return verdicts.select(
        *[c for c in verdicts.columns if c not in ("text", "failed_rule")],
        base_failed.alias("base_failed"),
        F.col("failed_rule").isNull().alias("kept"),
        "failed_rule",
    )


#: Whole domains and sections of sites that are known to be wanted or not.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Every page's address, allowed or blocked by a rule or by its template's record."""
    rules = spark.createDataFrame(list(URL_RULES.items()), "rule string, verdict string")
    return judged_urls(_table(spark, source, "pages"), rules)


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """The licence notices of every document, an empty list for most."""
    docs = _table(spark, source, "documents")
    found = license_notices(docs).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("license_id", "containment", "word"))).alias("licenses")
    )
    none = F.array().cast("array<struct<license_id:string,containment:double,word:int>>")
    return docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", F.coalesce("licenses", none).alias("licenses"))


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """How much more every document reads like those labelled good than like all documents."""
    docs = _table(spark, source, "documents").select("doc_id", "text")
    good = _table(spark, source, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    return language_model.scored(docs.join(sent_if_small(good, "good"), "doc_id", "left"), F.col("good"))


def token_round_trip(spark: SparkSession, source: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of their ids and of the text that these give back."""
    ranks = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = byte_pairs.decoded(byte_pairs.encoded(_table(spark, source, "documents"), ranks), ranks)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
