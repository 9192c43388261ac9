from collections import Counter
from itertools import permutations

from shopfloor.llm import interactions
from tests.llm.corpus import documents, odd_documents, prose


def removed_in_order(docs, labels):
    """Every count by running the filters over single documents, one order after the other."""
    first = {}
    for doc_id, text, _ in sorted(docs, key=lambda d: (d[0] is None, d[0] or 0)):
        first.setdefault(text or "", doc_id)
    rows, shapley = {}, Counter()
    judged = []
    for doc_id, text, lang in docs:
        text = text or ""
        fails = set(interactions.failed_rules(text)) | ({"E"} if first[text] != doc_id else set())
        judged.append((doc_id, lang or "", fails))
    for order in map("".join, permutations("ABCDE")):
        for part in {lang for _, lang, _ in judged}:
            alive = [d for d in judged if d[1] == part]
            gone = []
            for step, letter in enumerate(order, 1):
                lost = [d for d in alive if letter in d[2]]
                redundant = sum(letter in d[2] for d in gone)
                alive, gone = [d for d in alive if letter not in d[2]], gone + lost
                rows[part, order, step] = [
                    len(alive), len(lost), redundant, sum(d[2] == {letter} and d[1] == part for d in judged),
                    sum(labels.get(d[0], (0, 0))[0] == 1 for d in lost), sum(labels.get(d[0], (0, 0))[1] == 1 for d in lost)]
                shapley[part, letter] += len(lost)
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_counts_equal_running_every_order(spark):
    long = [prose(i, 230) for i in range(6)]
    texts = [*long, *long[:3], long[0], long[0].upper(), long[1] + " #1", "A b", None, "", " ".join(["again"] * 250), "& " * 300]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "if(doc_id % 5 = 0, null, concat('l', doc_id % 2)) as lang",
                                              "1 as n", "'x' as fails", "'y' as part")
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 14)}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1), (3, None, None)],
                                  "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): (*(r[name] for name in interactions.COUNTS), r.shapley)
           for r in interactions.audit_filters(docs, table).collect()}
    want = removed_in_order([(r.doc_id, r.text, r.lang) for r in docs.collect()], labels)
    assert len(want) == 3 * 600 and got == want


def test_odd_rows_are_counted_once(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = odd_documents(spark)
    rows = interactions.audit_filters(docs, labels).where("step = 1 and filter_order = 'EABCD'").collect()
    assert sum(r.kept + r.removed for r in rows) == docs.count()
    assert sum(r.removed for r in rows) == 3  # two more empty texts, one repeated row
    assert interactions.audit_filters(docs.limit(0), labels).count() == 0


def test_rules_at_their_limits():
    words = [f"w{i}" for i in range(200)]
    assert interactions.failed_rules(" ".join(words)) == ""
    assert interactions.failed_rules(" ".join(words[:199])) == "A"
    assert interactions.failed_rules(" ".join(words[:100] * 2)) == "" and interactions.failed_rules(" ".join(words[:99] * 3)) == "B"
    assert interactions.failed_rules("") == "A" and interactions.failed_rules("x X" * 9 + "|") == "ACD"
