"""Counts of filters in all orders against a document-by-document replay."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import functions as F

from opinio.llm.filter_audit import FIELD_BITS, audit_filters, packed_outcomes, text_failures, unpack, with_later_copies


def _replay(docs, labels):
    """The same counts, by applying the filters to one document after another."""
    texts = [(i, t or "", lang or "") for i, t, lang in docs]
    fails = []
    for i, text, _ in texts:
        words = text.replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        fails.append({f for f, failed in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": any(t == text and j < i for j, t, _ in texts)}.items() if failed})
    out = {}
    for part in {p for _, _, p in texts}:
        rows = [(i, f) for (i, _, p), f in zip(texts, fails) if p == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                earlier = [r for r in rows if name in r[1] and r not in left]
                left = [r for r in left if r not in gone]
                shapley[name] += len(gone)
                out[part, order, step] = [len(left), len(gone), len(earlier), sum(f == {name} for _, f in rows),
                                          sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone),
                                          sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {key: tuple(row) for key, row in out.items()}


def test_all_orders_match_a_replay(spark):
    long = " ".join(f"w{i}" for i in range(120))
    texts = [long, long, long + " & more", long.upper(), "few words", "few words", None, "", "a " * 150, "A\tB\nC | D", long,
             " ".join(["REPEATED"] * 200) + "*", " ".join(f"w{i}" for i in range(99)), "é" * 10 + "AB"]
    docs = [(i, t, [None, "en", "", "de"][i % 4]) for i, t in enumerate(texts)]
    labels = {i: (i % 2, i % 3 == 0) for i in range(9)}
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("mask", F.lit("clash"))
    table = table.select("*", *[c.alias(f) for f, c in text_failures(F.col("text")).items()])
    marks = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    rows = with_later_copies(table, "doc_id", "text", "E").join(marks, "doc_id", "left")
    found = audit_filters(rows, {f: F.col(f) for f in "ABCDE"}, F.col("lang"), F.col("quality") == 1, F.col("toxic") == 1)
    found = {tuple(r[:3]): tuple(r[3:]) for r in found.collect()}
    assert found == _replay(docs, labels)
    assert len(found) == 3 * 600


def test_fields_never_run_into_each_other():
    packed = packed_outcomes("ABC", 0b101)
    most = (1 << FIELD_BITS - 1) - 1
    counts = unpack(packed * most, "ABC")
    assert set(counts.ravel().tolist()) == {0, most} and (counts.sum(1) == most).all()


def test_rows_with_one_id_and_without_an_id(spark):
    rows = [(1, "x"), (1, "x"), (1, "y"), (2, "x"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.monotonically_increasing_id())
    found = with_later_copies(docs.withColumn("t", F.col("text")), "doc_id", "text", "later").collect()
    assert sorted((r.doc_id or 0, r.t, r.later) for r in found) == [
        (0, "x", False), (1, "x", False), (1, "x", False), (1, "y", False), (2, "x", True)]
    none = audit_filters(docs.limit(0), {"A": F.lit(True)}, F.lit("p"), F.lit(True), F.lit(True))
    assert none.count() == 0
