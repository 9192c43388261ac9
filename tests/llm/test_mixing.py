import pytest

from shopfloor.llm import mixing
from tests.llm.corpus import documents, odd_documents, prose


def targets_by_definition(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Share by weight, cut at the limits, and share the excess again until nothing is cut."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        level = left / sum(weight[n] for n in free)
        over = {n for n in free if level * weight[n] > most * sizes[n]}
        for n in over or free:
            target[n] = most * sizes[n] if over else level * weight[n]
            left -= target[n]
            free = free - {n}
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 10, "b": 500, "c": 3, None: 90, "é": 7, "\U0001f600": 5, "￿": 8},
    {"a": 0, "b": 10}, {"a": 0}, {None: 5}, {"x": 1, "y": 1000, "z": 1000}])
def test_targets(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(frame).collect()}
    assert got == pytest.approx(targets_by_definition(sizes))


def test_sources_come_near_their_targets(spark):
    texts = [prose(i, 5 + i * i % 400) for i in range(900)]
    docs = documents(spark, texts, source=["big"] * 600 + ["mid"] * 200 + [None] * 100)
    rows = mixing.sample_copies(docs).select("id", "source", "size", "target", "copies").collect()
    assert len(rows) == 900 and all(0 <= r.copies <= 2 for r in rows)
    for source in ("big", "mid", None):
        own = [r for r in rows if r.source == source]
        assert sum(r.copies * r["size"] for r in own) == pytest.approx(own[0].target, abs=2 * max(r["size"] for r in own))
    again = mixing.sample_copies(docs.repartition(5)).select("id", "copies").collect()
    assert {(r.id, r.copies) for r in rows} == {(r.id, r.copies) for r in again}
    mix = mixing.mix_sources(docs)
    assert mix.columns == docs.columns and mix.count() == sum(r.copies for r in rows)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = mixing.sample_copies(docs)
    assert rows.count() == docs.count()
    blank = {r.doc_id for r in docs.where("text is null or text rlike '^[ \\n\\t]*$'").collect()} - {None}
    assert {r["size"] for r in rows.collect() if r.id in blank} == {0} and len(blank) == 3
    key = mixing.sample_copies(docs.where("doc_id = 7").unionByName(docs.where("doc_id = 7")), share=2.0)
    assert [r.copies for r in key.collect()] == [2] * 4
    assert mixing.mix_sources(docs.where("doc_id = 7"), share=2.0).count() == 4  # a repeated row, drawn twice each
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.sample_copies(docs.limit(0)).count() == mixing.mix_sources(docs.limit(0)).count() == 0
