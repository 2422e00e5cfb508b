"""From raw documents to packed training sequences, in five stages.

Every stage takes what the one before it kept and, but for the last, returns the
columns of ``documents`` (doc_id, text, lang, source, n_chars), and any others that it
has, whatever their names; an empty table stays empty.  ``run`` writes each
result to the shared checkpoint folder and reads it again, so a lost executor never
costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxpanel.llm import language, mixing, near_dedup, packing, secret_scan
from vaxpanel.llm.names import unused
from vaxpanel.session import new_run_dir

#: Texts whose likeliest language has a lower probability are judged by their letters.
SURE_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those whose letters belong to none of the labelled languages.

    A few words give no language a high probability, so a low one alone drops nothing.
    If no document is labelled, every text with letters stays.
    """
    name, score, known = (unused(column, docs.columns) for column in ("language", "score", "known"))
    found = language.identify(docs, language.train(docs), language_column=name, score_column=score,
                              letters=language.count_letters(docs), sure_score=SURE_LANGUAGE_SCORE, known_column=known)
    return found.where(F.col(known)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of every group that shares 80 % of its five-word shingles.

    Different texts under one id are documents of their own.  Documents without an
    id can't stand for a group; they all stay.
    """
    key = unused("row_key", docs.columns)
    keyed = docs.where("doc_id IS NOT NULL").withColumn(key, F.xxhash64("doc_id", "text"))
    groups = near_dedup.near_duplicates(keyed, words_per_shingle=5, percent=80, id_column=key)
    members = groups.select(F.col("doc_id").alias(key), "component_id").distinct()
    first = (keyed.select("doc_id", key).distinct().join(members, key).groupBy("component_id")
             .agg(F.min(F.struct("doc_id", key)).alias("first")).select("first.*"))
    kept = keyed.join(first, ["doc_id", key], "left_semi").dropDuplicates(["doc_id", key]).drop(key)
    return kept.unionByName(docs.where("doc_id IS NULL")).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials inside the texts; no document is dropped."""
    return secret_scan.redact(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until every source has its share of the words."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048."""
    return packing.pack(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
