"""The corpus operators applied to the tables of one folder, as jobs of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import (byte_bpe, decontamination, exact_search, language_spans, minhash, ngram_model,
                          personal_data, simhash, substring_dedup, toxicity, whitening)
from jobsift.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of 13 or more words that an earlier document has."""
    kept = substring_dedup.remove_repeats(_table(spark, tables_dir, "documents"), min_words=13)
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2("kept_text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the bytes that they decode to, as digests."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    tokens = byte_bpe.encode(docs, _ranks_path()).select("doc_id", "token_ids")
    return byte_bpe.decode(tokens, _ranks_path()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), distance=4, shingle_words=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    found = decontamination.find_leaks(_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                       _table(spark, tables_dir, "benchmark"), window=10)
    words = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", F.col("leaks.n_words").alias("n_words"), words.alias("n_hit"),
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("leaks.items"), ","), 256).alias("items_sha256"),
        (words > 0).alias("contaminated"))


def _share(of: int) -> Column:
    """Each document's part of ``of`` equal ones, by a checksum of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(of))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(_share(7) == 2, F.lit(False))
    found = ngram_model.score(docs, ~held_out)
    return found.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors, by inner product of whole numbers, of every hundredth vector."""
    vectors = _table(spark, tables_dir, "embeddings").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    vectors = vectors.select(F.col("vec_id").alias("id"), F.transform(
        "embedding", lambda x: F.floor(1024 * x.cast("double"))).alias("vector"))
    found = exact_search.top_k(vectors.where("id % 100 = 0"), vectors, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(_share(4) == 2, F.lit(False)))
    model = language_spans.fit(docs.where(~F.col("held_out")))
    return language_spans.label(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score of every document, learned from three quarters of the labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    learn = F.coalesce(_share(4) != 2, F.lit(False))
    index = toxicity.fit(docs, _table(spark, tables_dir, "labels").where(learn).select("doc_id", "toxic"))
    scored = toxicity.score(docs, index)
    return scored.select("doc_id", (~learn).alias("held_out"), F.col("toxicity.score").alias("score"),
                         (F.col("toxicity.score") >= 0.3).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: how much of each kind, and where."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find(docs, personal_data.learn_contexts(docs))
    written = lambda spans: F.array_join(F.transform(
        spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("personal.formats", lambda x: x["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in personal_data.KINDS],
                        F.sha2(written(F.col("personal.formats")), 256).alias("base_sha256"),
                        written(F.col("personal.spans")).alias("spans"))


def count_tokens(docs: DataFrame) -> DataFrame:
    """The documents with their number of tokens and the tokenizer's version, in place of their text."""
    return byte_bpe.encode(docs, _ranks_path()).withColumns({
        "tokenizer": F.lit("byte_bpe_50k"), "tokens": F.size("token_ids")}).drop("text", "token_ids")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's place along the eight leading components of all vectors, one row for each."""
    vectors = _table(spark, tables_dir, "embeddings").where(whitening.is_usable(F.col("embedding")))
    vectors = vectors.select("vec_id", F.transform(
        "embedding", lambda x: F.floor(1024 * x.cast("double")) + 100_000).alias("vector"))
    model = whitening.fit(vectors, components=8)
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<long>")
    # Null where the exact sum is greater than a long can be.
    deviation = F.aggregate(
        F.zip_with("vector", sums, lambda x, s: model.n * x - s), F.lit(0).cast("long"),
        lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    found = whitening.whiten(vectors.withColumn("deviation", deviation), model)
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", explained[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def documents_with_similar_shingles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document by its set of shingles, and which one to keep."""
    found = minhash.near_duplicates(_table(spark, tables_dir, "documents"), percent=85, shingle_words=3)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
