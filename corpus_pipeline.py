"""Cleans and tokenizes a document table for training a language model.

Each stage takes what the one before it kept, as a stored table, and returns the
documents that go on.  ``run`` applies all of them and writes every stage's result
under the session's shared folder, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import byte_bpe, decontamination, personal_data, simhash, toxicity
from jobsift.sinks.files import snapshot
from jobsift.sources.tables import table_path

TOXIC = 0.3         # score from which a document is rejected


def _new_column(docs: DataFrame, name: str) -> str:
    """A column name that no column of ``docs`` begins with."""
    while any(c.lower().startswith(name) for c in docs.columns):
        name = f"_{name}"
    return name


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose nearest labelled examples do not make them toxic."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic")
    scored = toxicity.score(docs, toxicity.fit(docs, labels), to=(to := _new_column(docs, "toxicity")))
    return scored.where(~toxicity.is_toxic(F.col(to), TOXIC)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group whose fingerprints differ in four bits or fewer."""
    return simhash.one_of_each(docs, distance=4, shingle_words=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of ten words from a benchmark item."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = decontamination.find_leaks(docs, items, window=10, to=(to := _new_column(docs, "leaks")))
    return found.where(F.size(F.col(to)["spans"]) == 0).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    to = _new_column(docs, "personal")
    found = personal_data.find(docs, personal_data.learn_contexts(docs), to=to)
    text = personal_data.redact(F.col("text"), F.col(to)["spans"])
    changed = {"text": text}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.size(F.col(to)["spans"]) > 0, F.length(text).cast(kind)).otherwise(F.col("n_chars"))
    return found.withColumns(changed).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token ids and their number, in place of its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(docs.select("doc_id", "lang", "source", "text"), ranks)
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of ``tables_dir`` after all stages."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = snapshot(stage(spark, docs, tables_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
