"""Filter audits against filters applied one after the other in every order."""

import random
from itertools import permutations

from pyspark.sql import functions as F

from eventlake.llm.filter_audit import audit, text_failures


def failures(text, doc_id, docs):
    text = text or ""
    words = text.replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {
        name
        for name, failed in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": any(d is not None and doc_id is not None and d < doc_id and (t or "") == text for d, _, t in docs),
        }.items()
        if failed
    }


def test_audit_equals_filters_applied_in_turn(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)] + ["é x", "Big"]

    def text():
        out = rng.choices(words if rng.random() < 0.6 else words[:60], k=rng.choice([50, 220, 300]))
        out += ["LOUD"] * rng.choice([0, 0, 40]) + ["#tag"] * rng.choice([0, 0, 1])
        return rng.choice([" ", "\t", "\n "]).join(out)

    docs = [(i, rng.choice(["a", "b", None]), text()) for i in range(120)]
    docs += [(200 + i, rng.choice("ab"), docs[i % 20][2]) for i in range(60)]
    docs += [(300, "a", None), (301, "b", ""), (302, "c", None), (None, "a", docs[0][2]), (5, "a", docs[5][2])]
    lost = {i for i, _, _ in docs if i is not None and i % 3 == 0}
    table = spark.createDataFrame(docs, "doc_id long, source string, text string").repartition(4)
    judged = text_failures(table.selectExpr("*", "1 AS words", "2 AS part"), F.col("source"))
    found = audit(judged, {c: F.col(c) for c in "ABCDE"}, F.col("part"), {"third": F.col("doc_id") % 3 == 0}).collect()

    per_part = {}
    for i, source, t in docs:
        per_part.setdefault(source or "", []).append((i, failures(t, i, docs)))
    assert len(found) == len(per_part) * 120 * 5
    got = {(r["part"], r["filter_order"], r["step"]): r.asDict() for r in found}
    for part, rows in per_part.items():
        removed_over_orders = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                removed_over_orders[name] += len(gone)
                row = got[part, "".join(order), step]
                assert (row["kept"], row["removed"]) == (len(left), len(gone))
                assert row["redundant"] == sum(name in f for _, f in rows) - len(gone)
                assert row["unique_fails"] == sum(f == {name} for _, f in rows)
                assert row["third"] == sum(i in lost for i, _ in gone)
        assert all(got[part, o, s]["shapley"] == removed_over_orders[o[s - 1]] for p, o, s in got if p == part)


def test_an_empty_table_has_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert audit(text_failures(docs, F.col("source")), {"A": F.col("A")}, F.col("part"), {}).collect() == []
