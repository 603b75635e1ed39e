"""Personal data found by form against plain patterns, and words that reveal it. All names and numbers are made up."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from eventlake.llm import personal_data as pd_


def plain(text):
    """The same forms as plain patterns, tried at every character."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
        if 13 <= len(digits) <= 19 and total % 10 == 0:
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append(("phone", *m.span()))
    return out


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="ab.@-_ 0123459+()é\n", max_size=60))
def test_forms_equal_plain_patterns(text):
    assert pd_.find(text) == plain(text)


def test_long_runs_take_no_longer_than_their_length():
    for text in ("a" * 300_000, "1" * 300_000, "1.1.1." * 50_000, "a@" * 100_000, "+1" * 100_000, "1 " * 100_000):
        assert len(pd_.find(text)) < 100_000
    assert pd_.find("4111 1111 1111 1111") == [("card", 0, 19)]


def sentences(i):
    """Text of its own for each row, with common words."""
    return " ".join(f"common{(i * 7 + k * k) % 50}" for k in range(30))


def test_names_beside_an_address_are_hidden(spark):
    rows = [(i, f"{sentences(i)} Zelda common1 zq{i} zelda.{0}@mail.example common2 {sentences(i + 90)}") for i in range(12)]
    rows += [(100 + i, sentences(i)) for i in range(60)]
    # One text copied many times is a single passage: its words reveal nothing.
    rows += [(200 + i, "Copied words stand beside +1 (234) 555-0199 in one text only") for i in range(40)]
    rows += [(300, None), (301, ""), (None, "solo@mail.example"), (0, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = pd_.personal_data(docs).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r["spans"] for r in found}
    text = dict(rows)
    for i in range(12):
        assert [text[i][s["start"] : s["end"]] for s in by_id[i] if s["kind"] == "word"] == ["Zelda"]
        assert [s["kind"] for s in by_id[i]] == ["email", "word"]
    assert [s["kind"] for s in by_id[200]] == ["phone"] and by_id[300] == by_id[301] == [] and len(by_id[None]) == 1
    hidden = pd_.hide_personal_data(docs.selectExpr("*", "1 AS row", "2 AS spans", "3 AS doc"))
    assert hidden.columns == ["doc_id", "text", "row", "spans", "doc"]
    hidden = {r["doc_id"]: r["text"] for r in hidden.collect()}
    assert "Zelda" not in hidden[3] and "[email]" in hidden[3] and hidden[100] == text[100] and hidden[300] is None
    assert hidden[200] == "Copied words stand beside [phone] in one text only"


def test_an_empty_table_has_no_findings(spark):
    assert pd_.personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
