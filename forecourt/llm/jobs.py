"""Corpus jobs over a folder of Parquet tables, with production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.llm.alignment import align_tokens, groups_digest, link_scores, share_tokenizers
from forecourt.llm.decontamination import contaminated
from forecourt.llm.mixing import mix_sources
from forecourt.llm.packing import pack_sequences, token_pieces
from forecourt.llm.quality_rules import judge_quality
from forecourt.llm.repeats import drop_repeats
from forecourt.llm.simhash import near_duplicates
from forecourt.llm.simple8b import file_order, read_token_files, write_token_files
from forecourt.llm.storage import stored
from forecourt.llm.token_counts import count_edited, repeated_line_edits
from forecourt.llm.tokens import share_tokenizer
from forecourt.llm.toxicity import fit_chain
from forecourt.llm.url_filter import UrlRule, judge_urls
from forecourt.llm.warc import capture_history, write_archives

SEQUENCE_TOKENS = 4096
SEQUENCE_END_ID = 1
REPEAT_WORDS = 13


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder. Python workers are told where this package lies,
    for sessions that were not started with it (``--py-files``)."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents cut into token pieces and packed into training sequences."""
    tokenizer = share_tokenizer(spark, tokenizer_path("word_bpe_49k.json"))
    pieces = token_pieces(docs, tokenizer, SEQUENCE_TOKENS, SEQUENCE_END_ID)
    pieces = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pack_sequences(pieces, SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return packed(spark, table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint (16 hex digits) and near-duplicate group of each document."""
    groups = near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    kept = drop_repeats(docs, min_words=REPEAT_WORDS, keep_layout=False)
    return kept.select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text figures and quality verdict of each document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_stop_words", "n_upper_words",
    )


URL_RULES = [
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
]
BLOCKED_HOST_WORDS = ("casino", "poker", "betting", "porn", "xxx", "spam", "viagra", "warez")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, and the rule that says so."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES, BLOCKED_HOST_WORDS).select("page_id", "host", "path", "rule", "verdict")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, however re-parameterised."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def toxicity_scored(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their scores, from models fitted on the folder's labels.

    The labels name two categories: poor quality, which comes first as abuse is
    more frequent in it or less, and toxic.
    """
    labels = table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    return fit_chain(docs, labels, ["poor", "toxic"]).score(docs)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity_scored(spark, docs, data_dir).select("doc_id", "p_poor", "p_toxic", "is_toxic")


TOKEN_FILE_END_ID = 0


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the token id files of all documents hold, read back from them."""
    tokenizer = share_tokenizer(spark, tokenizer_path("byte_bpe_50k.json"))
    path = write_token_files(table(spark, data_dir, "documents"), tokenizer, TOKEN_FILE_END_ID)
    found = stored(
        read_token_files(spark, path).select(
            "doc_id", "file", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
            F.crc32("ids").alias("ids_crc32"),
        )
    )
    # One row for each file; files are numbered in the order of their documents.
    before = Window.orderBy(*file_order()).rowsBetween(Window.unboundedPreceding, -1)
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("size")).select(
        "file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")
    )
    return found.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def page_captures(spark: SparkSession, data_dir: str, captured: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages and list the captures in order of url and time."""
    path = write_archives(table(spark, data_dir, "pages"), captured)
    return capture_history(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured"
    )


def edited_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and what is left of them without repeated lines."""
    tokenizer = share_tokenizer(spark, tokenizer_path("byte_bpe_50k.json"))
    return count_edited(table(spark, data_dir, "documents"), tokenizer, repeated_line_edits)


SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of each document in a mix of half again the corpus's size, in which
    sources are weighted by turns."""
    mix = mix_sources(table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MAX_COPIES)
    return mix.withColumn("taken", F.col("copies") * F.col("size"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document."""
    files = share_tokenizers(spark, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    aligned = align_tokens(table(spark, data_dir, "documents"), files)
    return link_scores(aligned.withColumn("groups_sha256", groups_digest()).drop("groups"))
