"""Operational check-lists: sections with their lines in a fixed order.

Sections are ordered by position, then id. Lines are kept as written, repeated
ones included. Numbering lines is a per-row array operation: no shuffle, and no
group is gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.sequence import positions
from forecourt.sources.tables import StationTables


def sections(checklists: DataFrame) -> DataFrame:
    """Sections numbered in their fixed order (``position`` from 1)."""
    return positions(checklists.withColumnRenamed("position", "_place"), ["_place", "id"]).drop("_place")


def checklist_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-list sections with slug, title, description and item count."""
    t = StationTables(spark, data_dir)
    return sections(t.checklists).select(
        "position", "slug", "title", "description",
        F.coalesce(F.array_size("items"), F.lit(0)).alias("item_count"),
    )


def flat_items(section_rows: DataFrame) -> DataFrame:
    return section_rows.select(
        F.col("position").alias("section_position"), "slug", "title",
        F.posexplode("items").alias("pos", "item"),
    ).select(
        "section_position", "slug", "title", (F.col("pos") + 1).alias("item_position"), "item"
    )


def checklist_items(spark: SparkSession, data_dir: str, section_slug: str | None = None) -> DataFrame:
    """Items of one section chosen by its exact slug (the first section by default).

    An unknown slug gives no rows.
    """
    t = StationTables(spark, data_dir)
    if section_slug is not None:
        chosen = t.checklists.where(F.col("slug") == F.lit(section_slug))
    else:
        chosen = t.checklists.orderBy("position", "id").limit(1)
    return flat_items(chosen).select("slug", "item_position", "item")


def checklist_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of every section, one row each, with section and position."""
    t = StationTables(spark, data_dir)
    return flat_items(sections(t.checklists))


CHECKLIST_SECTIONS_SQL = """
SELECT row_number() OVER (ORDER BY position, id) AS position, slug, title, description,
       CAST(len(items) AS INTEGER) AS item_count
FROM checklists
"""

CHECKLIST_FLAT_SQL = """
SELECT s.number AS section_position, s.slug, s.title, CAST(i AS INTEGER) AS item_position, s.items[i] AS item
FROM (SELECT *, row_number() OVER (ORDER BY position, id) AS number FROM checklists) s, range(1, len(s.items) + 1) r(i)
"""

CHECKLIST_ITEMS_SQL = f"""
SELECT slug, item_position, item FROM ({CHECKLIST_FLAT_SQL}) f WHERE section_position = 1
"""
