"""Turn a folder of documents into tokens for training.

Each stage reads the table that the one before it wrote below the session's
shared folder: texts without a recognisable language go, near copies are
reduced to one, secrets are masked, sources are mixed to their target shares,
and what remains is tokenised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, language_id, mixing, near_text, secret_scan
from ledgerlens.session import run_scoped_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts and texts without a letter, whose language can't be told; without labelled texts to learn from, only those go as well."""
    model = language_id.train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = language_id.identify(docs.select("text", F.struct(*docs.columns).alias("row")), model)
    return told.where(F.col("lang_pred") != language_id.UNKNOWN).select("row.*")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_text.one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; no document is dropped."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_documents(docs)


def tokenize_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return byte_bpe.tokenize(docs, byte_bpe.read_ranks()).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", keep_one_near_copy),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", tokenize_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir`` and return the tokens."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        path = run_scoped_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
