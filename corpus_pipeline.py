"""From raw documents to packed training sequences.

Each stage takes (spark, documents, data folder) and returns the documents it
keeps; its result is stored as Parquet and read again by the next one. The last
stage returns where each piece of the remaining documents lies in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import jobs
from forecourt.llm.decontamination import contaminated
from forecourt.llm.repeats import drop_repeats
from forecourt.llm.simhash import near_duplicates
from forecourt.session import scratch_path


def _set_aside(docs: DataFrame) -> DataFrame:
    """Documents with all columns but id and text in one, so that no name can clash."""
    others = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(1).alias("_"), *others).alias("others"))


def _columns_of(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The columns of ``docs``, taken back from what ``_set_aside`` made of them."""
    return found.select(*[F.col(c if c in ("doc_id", "text") else f"others.{c}").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the classifier chain calls toxic.

    Repeated rows stay or go together; a null or empty text is judged like any other.
    """
    return _columns_of(docs, jobs.toxicity_scored(spark, _set_aside(docs), data_dir).where("not is_toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group.

    Rows without id stay. Rows that share an id are one document: all stay or go.
    """
    groups = near_duplicates(docs, shingle_words=3, max_bits=3)
    return docs.join(groups.where("doc_id > component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too out of the texts."""
    kept = drop_repeats(_set_aside(docs), min_words=jobs.REPEAT_WORDS)
    kept = _columns_of(docs, kept)
    return kept.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else kept


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item. Rows without id stay; rows that
    share an id are one document."""
    found = contaminated(docs, jobs.table(spark, data_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' token pieces in training sequences."""
    return jobs.packed(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark items", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    result = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, result, data_dir).write.parquet(path)
        result = spark.read.parquet(path)
    return result
