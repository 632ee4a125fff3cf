"""The corpus queries: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.llm import centroids, jaccard, language, near_vectors, nearest, packing, pages, passages, pieces, repeated_strings, urls, whitening


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shingle count and its class of near copies (five words, similarity 0.8)."""
    return jaccard.jaccard_join(_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id", "n_links")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer, end_id=2)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    found = pages.extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters that aren't held out."""
    documents = _table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    learned = language.learn_languages(documents.where("not held_out"))
    found = language.identify_language(documents.select("doc_id", "held_out", "text"), learned)
    return found.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), F.col("language").alias("lang_pred"), F.col("margin").alias("score"), "accepted")


URL_RULES = [urls.Rule(urls.BLOCK, "net"), urls.Rule(urls.ALLOW, "example.net", "/en/"), urls.Rule(urls.BLOCK, "example.com", "/de/"), urls.Rule(urls.ALLOW, "org", "/fr/")]


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address: that of the longest rule, else of trees trained on what the rules decide."""
    rows = _table(spark, data_dir, "pages").select("page_id", "url")
    rows = urls.apply_rules(rows.withColumns({"host": urls.host_of(F.col("url")), "path": urls.path_of(F.col("url"))}), URL_RULES)
    judged = urls.judge_urls(rows, rows.select("url", F.col("ruled").alias("verdict")))
    verdict = F.coalesce("ruled", F.when(F.col("blocked") >= 0.5, urls.BLOCK).otherwise(urls.ALLOW))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "blocked")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too, exactly or with small edits."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with the number of its near copies (cosine 0.9) and the class that they form."""
    return near_vectors.link_near_vectors(_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    embeddings = _table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether decoding them gives its text back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = pieces.decode_texts(pieces.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), model), model)
    restored = F.coalesce("decoded", F.lit("")) == F.translate(F.coalesce("text", F.lit("")), pieces.SPACE, " ")
    return found.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", restored.alias("restored"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the four components of largest variance, each scaled to variance 1."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with the nearest of 40 centroids after five rounds."""
    return centroids.cluster_vectors(_table(spark, data_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier too, as a digest."""
    left = repeated_strings.remove_repeated_strings(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
