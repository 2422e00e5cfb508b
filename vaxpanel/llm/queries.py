"""The corpus operators applied to stored tables: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxpanel.llm import (extraction, language, mixing, near_dedup, packing, quality, search, secret_scan, substring_dedup,
                          token_files, tokenizer_alignment)
from vaxpanel.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector, in units of 1/256."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", search.floor_scaled(F.col("embedding"), 256).alias("vector"))
    return search.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, with counts by kind."""
    found = secret_scan.scan(_table(spark, folder, "documents"))
    spans = F.col("spans")

    def count(kind: str):
        return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")

    def written(of):
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    base = F.filter(spans, lambda s: s.kind.isin(*secret_scan.BASE_KINDS))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(written(base), 256).alias("base_sha256"),
                        written(spans).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept, judged by the labelled ones."""
    return quality.quality_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, with the size and target of its source."""
    sizes = mixing.document_sizes(_table(spark, folder, "documents"))
    mixed = mixing.with_copies(sizes, mixing.mixing_plan(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    The fifth whose id has a CRC-32 divisible by five is held out to measure accuracy.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = extraction.extract(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; the least id of each is kept."""
    groups = near_dedup.near_duplicates(_table(spark, folder, "documents"), words_per_shingle=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of what is left."""
    cut = substring_dedup.remove_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as binary files and tell, from these, where each document lies."""
    stored = new_run_dir(spark, "token_ids")
    token_files.write_tokens(_table(spark, folder, "documents"), stored)
    return token_files.read_tokens(spark, stored).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def linked_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common the id pairs are that it links."""
    aligned = tokenizer_alignment.align(_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return tokenizer_alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
