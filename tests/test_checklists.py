from __future__ import annotations

from forecourt.plans import checklists as C


def test_items_of_a_section_are_found_by_exact_slug(spark, odd_dir):
    rows = {r["slug"]: r for r in C.checklist_sections(spark, odd_dir).collect()}
    flat = C.checklist_flat(spark, odd_dir).collect()
    filled = next(s for s in rows if rows[s]["item_count"] > 2)
    items = C.checklist_items(spark, odd_dir, filled).collect()
    assert sorted((r["item_position"], r["item"]) for r in items) == sorted(
        (r["item_position"], r["item"]) for r in flat if r["slug"] == filled
    )
    assert C.checklist_items(spark, odd_dir, filled + " ").count() == 0
    assert sum(r["item_count"] for r in rows.values()) == len(flat)
