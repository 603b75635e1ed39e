"""Personal data in texts: addresses and numbers by their form, and words that give their owner away.

Email addresses, IP addresses, card numbers and phone numbers are found by
their form. Hiding them isn't enough where a word beside them, such as a name, stands
for the same person. How strongly a word reveals an address or number is
estimated from the whole corpus: the pointwise mutual information of the two,
divided by the information content of the address or number, is 1 where the word never occurs
without it and 0 where the two are independent. Words that reveal at least
``GENERALISED`` are replaced by what kind of word they are, those that reveal
``REMOVED`` by nothing.

Only words within ``NEAR`` words of an address or number are judged, and hidden there. What
they occur with must come from independent passages: copies of one text are
counted by how evenly the passages around them spread, so that a text copied a
thousand times is little more than one passage.

A null text has no findings. Repeated rows have the same findings. Rows without
an id are treated like others. An empty table gives an empty one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.plans.session import saved
from eventlake.tasks import ship_by_value

ship_by_value(__name__)

# Kinds that are found by their form; words that reveal one of them are of the kind "word".
FORMS = ["email", "ip", "card", "phone"]
NEAR = 8
GENERALISED, REMOVED = 0.85, 0.97
# Independent passages that must show a word beside an address or number.
PASSAGES = 2.0
# Distinct words that a task counts before it hands them on.
KEPT_WORDS = 500_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# No other match can start within a run of digits, as the run's first digit would have matched as well.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W_]+")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Email addresses; each ``@`` is looked at once, so that long runs of letters cost no more than others."""
    done = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            done = match.end()
            yield start, done


def find(text: str | None) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of every address and number, kind by kind, each from left to right."""
    if not text:
        return []
    found = [("email", a, b) for a, b in emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _key(*parts: str) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(parts)) - (1 << 63)


def entity_key(text: str, kind: str, start: int, end: int) -> int:
    """One number for an address or number, however it is written."""
    value = text[start:end]
    return _key(kind, value.lower() if kind in ("email", "ip") else _digits(value))


def words_near(text: str, found: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, int, int, int]]:
    """``entity, passage, word, start, end`` of the words near each finding, none of them within a finding.

    ``passage`` is the lowest key among the words around the finding: slightly changed copies mostly share it.
    """
    words = [m.span() for m in _WORD.finditer(text)] if found else []
    spans = [(a, b) for _, a, b in found]
    for kind, start, end in found:
        before, after = bisect_left(words, (start, 0)), bisect_left(words, (end, 0))
        near = words[max(0, before - NEAR) : before] + words[after : after + NEAR]
        near = [(a, b) for a, b in near if not any(x < b and a < y for x, y in spans)]
        keys = [_key(text[a:b].lower()) for a, b in near]
        for (a, b), key in zip(near, keys):
            yield entity_key(text, kind, start, end), min(keys), key, a, b


def redact(text: str | None, spans: list[tuple[str, int, int, float | None]]) -> str | None:
    """The text with its findings (``kind, start, end, disclosure``) replaced by their kind, or removed."""
    if text is None:
        return None
    out, done = [], 0
    for kind, start, end, disclosure in sorted(spans, key=lambda s: (s[1], -s[2])):
        if end <= done:
            continue
        out.append(text[done:max(done, start)])
        if kind != "word":
            out.append(f"[{kind}]")
        elif disclosure < REMOVED:
            word = text[start:end]
            out.append("[number]" if word.isdigit() else "[name]" if word[0].isupper() else "[word]")
        done = end
    return "".join([*out, text[done:]])


def _row(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def _scanned(docs: DataFrame) -> DataFrame:
    """Every document's ``row`` and ``doc_id``, its findings, and the words near them."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans, near = [], []
            for text in batch["text"]:
                found = find(text)
                spans.append([{"entity": entity_key(text, *f), "kind": f[0], "start": f[1], "end": f[2]} for f in found])
                near.append([dict(zip(("entity", "passage", "word", "start", "end"), w)) for w in words_near(text, found)])
            yield pd.DataFrame({"row": batch["row"], "doc_id": batch["doc_id"].astype("Int64"), "spans": spans, "near": near})

    rows = docs.select(_row(docs).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(
        scan, "row long, doc_id long, spans array<struct<entity: long, kind: string, start: int, end: int>>, "
        "near array<struct<entity: long, passage: long, word: long, start: int, end: int>>"
    )


ALL_WORDS = _key("")


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` of all texts, added up within tasks only; ``ALL_WORDS`` counts every word."""

    def handed_on(counts: Counter[str]) -> pd.DataFrame:
        keys = [ALL_WORDS, *(_key(w.lower()) for w in counts)]
        return pd.DataFrame({"word": keys, "n": [counts.total(), *counts.values()]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(_WORD.findall(text))
                if len(counts) >= KEPT_WORDS:
                    yield handed_on(counts)
                    counts.clear()
        yield handed_on(counts)

    return docs.where(F.col("text").isNotNull()).select("text").mapInPandas(count, "word long, n long")


def revealing_words(scanned: DataFrame, docs: DataFrame) -> DataFrame:
    """``entity, word, disclosure`` of the words that reveal an address or number at least as much as ``GENERALISED``."""
    near = scanned.select(F.explode("near").alias("near")).select("near.*")
    passages = near.groupBy("entity", "word", "passage").agg(F.count("*").alias("n"))
    pairs = passages.groupBy("entity", "word").agg(F.sum("n").alias("together"), F.sum(F.col("n") * F.col("n")).alias("squares"))
    # The number of equally frequent passages that would be as diverse as these.
    pairs = saved(pairs.where(F.col("together") * F.col("together") >= PASSAGES * F.col("squares")).drop("squares"), "words-near-entities")
    entities = scanned.select(F.explode("spans.entity").alias("entity")).groupBy("entity").agg(F.count("*").alias("entity_n"))
    asked = pairs.select("word").distinct().unionByName(docs.sparkSession.range(1).select(F.lit(ALL_WORDS).alias("word")))
    words = saved(word_counts(docs).join(asked, "word", "left_semi").groupBy("word").agg(F.sum("n").alias("word_n")), "word-counts")
    every = words.where(F.col("word") == ALL_WORDS).agg(F.max("word_n")).first()[0] or 1
    information = F.log2(every / F.col("entity_n"))
    shared = F.log2(F.col("together") * F.lit(float(every)) / (F.col("entity_n") * F.col("word_n")))
    judged = pairs.join(entities, "entity").join(words, "word").where(F.col("entity_n") < every)
    return judged.select("entity", "word", F.least(shared / information, F.lit(1.0)).alias("disclosure")).where(F.col("disclosure") >= GENERALISED)


def personal_data(docs: DataFrame) -> DataFrame:
    """``row, doc_id, spans`` of every document (``doc_id, text``).

    ``spans`` holds ``kind, start, end, disclosure``: addresses and numbers kind by kind, each from left to
    right (``disclosure`` is null), then the words that reveal one. Offsets count code points; ends are exclusive.
    """
    scanned = saved(_scanned(docs), "findings")
    near = scanned.select("row", F.explode("near").alias("near")).select("row", "near.*")
    words = near.join(revealing_words(scanned, docs), ["entity", "word"]).groupBy("row", "start", "end").agg(F.max("disclosure").alias("disclosure"))
    words = words.groupBy(F.col("row").alias("of")).agg(F.array_sort(F.collect_list(F.struct(F.lit("word").alias("kind"), "start", "end", "disclosure"))).alias("words"))
    spans = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(None).cast("double").alias("disclosure")))
    both = F.when(F.col("words").isNull(), spans).otherwise(F.concat(spans, "words"))
    return scanned.join(words, F.col("row") == F.col("of"), "left").select("row", "doc_id", both.alias("spans"))


def hide_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data in their ``text`` replaced or removed; all other columns are kept."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([redact(t, [tuple(s.values()) for s in found]) for t, found in zip(texts, spans)], dtype=object)

    found = personal_data(docs).where(F.size("spans") > 0).groupBy("row").agg(F.first("spans").alias("spans"))
    rows = docs.select(_row(docs).alias("row"), F.struct("*").alias("doc")).join(found, "row", "left")
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(redacted("doc.text", F.coalesce("spans", F.array())))
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
