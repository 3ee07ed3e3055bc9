"""The corpus jobs: each applies an operator, with production settings, to whole tables of a folder.

Results are digests by document or page, so that a run can be compared with
another one without moving the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from . import (decontamination, lexical_search, near_duplicates, packing, page_text, paragraph_dedup, passage_classifier,
               quality_rules, suffix_dedup, token_files, tokenizer_alignment, url_reputation, warc)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to binary files and describe what the files hold."""
    files = token_files.write_token_files(_table(spark, folder, "documents"), end_id=1)
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 4,096 ids; a row for each piece of a document."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), size=4096, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure all documents, choose thresholds from the labelled ones and say which documents to keep."""
    measures = quality_rules.measure(_table(spark, folder, "documents"))
    stored = f"{run_dir(spark, 'quality')}/measures"
    measures.withColumn("row", F.struct("row.doc_id", "row.lang")).write.parquet(stored)
    measures = spark.read.parquet(stored)
    thresholds = quality_rules.choose_thresholds(measures, _table(spark, folder, "labels"))
    return quality_rules.judge(measures, thresholds).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def find_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Find the passages of all benchmark items in all documents."""
    found = decontamination.find_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = decontamination.matched_items()
    return found.select("row.doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records and describe the records read back."""
    index = warc.write_archives(_table(spark, folder, "pages"))
    return warc.read_records(spark, index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def class_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class all documents by near-duplicate links; the smallest id of each class is kept."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated strings of 200 bytes from all documents and describe what is left."""
    cleaned = suffix_dedup.remove_repeats(_table(spark, folder, "documents"))
    return cleaned.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return page_text.extract_texts(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of all documents by a model learned from labelled ones."""
    documents = _table(spark, folder, "documents")
    model = passage_classifier.learn(documents, _table(spark, folder, "labels"))
    return passage_classifier.score(documents, model).select(
        "doc_id", passage_classifier.held_out().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def find_duplicate_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages: all duplicate paragraphs that cover 16 words or more with their neighbours.

    Short lines that repeat by themselves, such as headings, are written to a table of their own.
    """
    documents = _table(spark, folder, "documents")
    paragraph_dedup.repeated_short_lines(documents).write.parquet(f"{run_dir(spark, 'duplicate_paragraphs')}/short_lines")
    return paragraph_dedup.duplicate_paragraphs(documents).filter(F.col("run_words") >= paragraph_dedup.MIN_WORDS)


#: Rules for URLs that need no judgement, by host and path.
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block the URL of every page, by rules and by the reputation of hosts.

    A page's path ends with the number of the document that it shows; the labels of that document
    are the page's outcome. It is bad if its quality is low or its text is toxic.
    """
    pages = _table(spark, folder, "pages")
    number = F.regexp_extract(url_reputation.host_and_path(F.col("url"))[1], r"/(\d{1,18})(\.html|/)?$", 1).try_cast("long")
    outcomes = pages.select("url", number.alias("doc_id")).join(_table(spark, folder, "labels"), "doc_id").select(
        "url", (F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("bad"))
    return url_reputation.judge_urls(pages, outcomes, URL_RULES)


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), top=10)


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of two tokenizers in all documents."""
    return tokenizer_alignment.align_tokens(_table(spark, folder, "documents"))
