"""Appended loads, new segments, undone loads and the published dashboard."""

from __future__ import annotations

from kipimo.plans import clean, star, yearly
from kipimo.session import table_path


def test_new_segments_leave_old_ids(spark, odd):
    found = yearly.extend_segment_dimension(spark, odd).collect()
    first = sorted(r.segment_id for r in found if r.first_load == 1)
    assert first == list(range(1, len(first) + 1))
    assert sorted(r.segment_id for r in found if r.first_load == 2) == list(range(len(first) + 1, len(found) + 1))
    segments = clean.cleaned_segments(spark, odd)
    whole = {r.segment: (r.category, r.primary_barrier) for r in star.dim_demographic_table(segments).collect()}
    counts = {r.segment: r["count"] for r in segments.groupBy("segment").count().collect()}
    assert {r.segment: (r.category, r.primary_barrier) for r in found} == whole
    assert {r.segment: r.fact_rows for r in found} == counts


def test_a_load_is_taken_back(spark, sf0001):
    rows = yearly.undo_warehouse_load(spark, sf0001).collect()
    assert len(rows) == 9 and all(r.restored and r.rows_before == r.rows_restored for r in rows)
    assert any(r.rows_loaded != r.rows_before for r in rows)
