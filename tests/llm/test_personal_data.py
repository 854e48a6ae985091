"""Personal data against the plain patterns; all addresses, numbers and keys here are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from opinio.llm.personal_data import find_personal_data, redacted


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate({
            "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind == "phone" and not 10 <= len(digits) <= 15
                    or kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits))):
                continue
            found.append((m.start(), rank, m.end(), kind))
    return [(kind, a, b) for a, _, b, kind in sorted(found)]


def test_known_kinds_equal_plain_patterns(documents):
    rng = random.Random(9)
    pieces = ["a@b.co", "é@b-c.d.e", "x.y@z", "@", ".", "a_b@c.d_e@f.gh", "1.2.3.4", "1.2.3.4.5.6.7.8", "999.1.1.1", "007.0.0.255",
              "4532015112830366", "4532 0151-1283 0366", "4532015112830367", "+1 (555) 010-9999", "+12", "+1 555 010 99 99 1234567",
              " ", "\n", "😀", "é", "0", "-", "%", "word", "(", "5"]
    texts = [None, "", "7", "1" * 3000, "a" * 3000 + "@b.c", "+1" + "(" * 500]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(1, 14))) for _ in range(400)]
    for doc, spans in find_personal_data(documents(texts), keep=["doc_id"]).collect():
        assert [tuple(s) for s in spans if s.kind != "key"] == plain_spans(texts[doc]), texts[doc]


def test_patterns_of_seeds_find_other_identifiers(documents):
    keys = [f"{i:02d}ab" * 9 for i in range(12)]
    texts = [f'set token = "{k}" here' for k in keys] + ['my token = "XY-77-ZZ-0" é', "room number 12345678 x", None]
    docs = documents(texts, spans=["clash"] * len(texts))
    found = find_personal_data(docs)
    assert found.columns == ["doc_id", "text", "spans"]
    rows = {r.doc_id: r for r in found.withColumn("clean", redacted(F.col("text"), F.col("spans"))).collect()}
    assert rows[0].clean == 'set token = "<key>" here'
    assert rows[12].clean == 'my token = "<key>" é'
    assert rows[13].clean == texts[13] and rows[14].clean is None
    assert find_personal_data(docs.limit(0)).count() == 0
    both = documents(["+1 (555) 010-9999 by a@b.co."]).select(F.col("text"))
    row = find_personal_data(both).select(redacted(F.col("text"), F.col("spans"))).first()
    assert row[0] == "<phone> by <email>."
