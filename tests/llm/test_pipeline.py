from __future__ import annotations

import corpus_pipeline as pipeline
from pyspark.sql import functions as F


def test_stages_keep_all_columns_whatever_their_names(spark, docs, tmp_path):
    # Made-up labels: texts with the word "w7" count as toxic.
    toxic = F.coalesce(F.col("text").contains("w7 "), F.lit(False)).cast("int")
    docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select(
        "doc_id", toxic.alias("toxic"), F.lit(1).alias("quality")
    ).write.parquet(str(tmp_path / "labels.parquet"))
    clashing = docs.select("*", *[F.lit("x").alias(c) for c in ("_words", "_vector", "n_words", "p_toxic", "others")])
    ids = {r.doc_id for r in docs.collect()}
    for stage in (pipeline.drop_toxic, pipeline.drop_near_duplicates, pipeline.drop_repeated_passages):
        kept = stage(spark, clashing, str(tmp_path))
        assert kept.columns == clashing.columns
        rows = kept.collect()
        assert rows and {r.doc_id for r in rows} <= ids and {r["n_words"] for r in rows} == {"x"}
    assert pipeline.drop_repeated_passages(spark, clashing, str(tmp_path)).count() == docs.count()
