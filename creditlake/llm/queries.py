"""The language-model data jobs over a folder of tables: each takes (spark, tables_folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm import (decontamination, html_text, jaccard_join, language_id, lexical_search, line_dedup, packing, repeated_text,
                            toxicity, url_filter, vector_search, warc)
from creditlake.session import scratch_path
from creditlake.sources.tables import read_table

#: Host and path rules of the URL filter; the longest that fits decides.
URL_RULES = [
    url_filter.UrlRule("block", "net"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
]


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of the documents are held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train_on(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    scored = toxicity.score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five largest integer inner products for every fiftieth vector, over all vectors."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", vector_search.quantised(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by the model learnt from ruled URLs."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    model = url_filter.fit_url_model(url_filter.labelled_by_rules(pages, URL_RULES))
    return url_filter.judge_urls(pages, URL_RULES, model)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page as a WARC record, read the archives back and list their records."""
    path = scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, sf_dir, "pages"), path)
    records = warc.read_warc(spark, path, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the extent of the best match."""
    return decontamination.find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, by Jaccard similarity of five-word shingles."""
    return jaccard_join.near_duplicates(read_table(spark, sf_dir, "documents"))


def repeated_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The lines of all documents that repeat an earlier line, exactly or nearly."""
    return line_dedup.repeated_lines(read_table(spark, sf_dir, "documents"))


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document lies in 200-byte strings that occur elsewhere too, and a digest of the rest."""
    return repeated_text.cut_repeats(read_table(spark, sf_dir, "documents")).drop("kept")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, without menus, notices, adverts and markup."""
    return html_text.main_text(read_table(spark, sf_dir, "pages"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item's words best."""
    return lexical_search.search_ranked(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), k=50)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train_on(docs.where(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
