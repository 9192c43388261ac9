"""Data-quality counts agree with the quarantine and satisfy input = kept + dropped, per source."""

from shopfloor import runs


def test_counts_match_quarantine_and_balance(spark, odd):
    got = {(r.source, r.check): r.rows for r in runs.data_quality_counts(spark, odd).collect()}
    rejected = runs.rejected_rows_quarantine(spark, odd).groupBy("source", "reject_reason").count().collect()
    for r in rejected:
        assert got[(r.source, r.reject_reason)] == r["count"]
    for source in {s for s, _ in got}:
        dropped = sum(v for (s, c), v in got.items() if s == source and c not in ("input", "kept"))
        assert got[(source, "input")] == got[(source, "kept")] + dropped
    assert got[("readings", "kept")] == runs.clean_readings(spark, odd).count()
