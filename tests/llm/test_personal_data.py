"""Personal data found by form against Python's regular expressions, and terms that reveal it."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from stationflow.llm.personal_data import personal_data, personal_data_digests, sanitise

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text: str | None) -> list[tuple]:
    found = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def spans(row) -> list[tuple]:
    return [(s.start, s.end, s.kind) for s in row.spans if s.kind in PATTERNS]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up personal data: well formed, broken, overlapping and side by side."""
    rng = random.Random(4)
    parts = ["a@b.c", "é.x@mail-1.example", "@", ".", "+", " ", "-", "(", ")", "1.2.3.4", "256.1.1.1", "007.08.9.255", "4539 1488 0343 6467", "4539148803436467", "+1 (386) 555-3733", "+", "12", "7", "_", "\n", "word", "ü"]
    return [None, "", "a@b", "a@b.c " * 3_000] + ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(800)]


def test_found_by_form(spark, texts):
    rows = [(None if k % 9 == 0 else k % 700, t, [k], "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, spans array<int>, key string").repartition(3)
    found = personal_data(docs).collect()
    assert sorted((r.doc_id or -1, spans(r)) for r in found) == sorted((r[0] or -1, expected(r[1])) for r in rows)
    digests = personal_data_digests(personal_data(docs.where("doc_id = 5"))).first()
    assert digests.n_email == sum(kind == "email" for *_, kind in expected(texts[5]))
    assert personal_data(docs.where("doc_id < 0")).count() == 0


def test_very_long_texts_take_linear_time(spark):
    """A search that begins anew at every character would need hours for these."""
    long = ["x" * 300_000 + "@", "1" * 300_000, "1 " * 150_000, "1." * 150_000, "+1" + " " * 300_000, "a@b" + ".c" * 150_000]
    docs = spark.createDataFrame(list(enumerate(long)), "doc_id bigint, text string")
    found = {r.doc_id: spans(r) for r in personal_data(docs).collect()}
    assert found == {0: [], 1: [], 2: [], 3: [(k, k + 7, "ip") for k in range(0, 300_000 - 7, 8)], 4: [], 5: [(0, 300_003, "email")]}


def test_a_name_that_reveals_a_number(spark):
    """Ada Quill is made up, and so is the number.  Her name stands beside it in texts that have nothing else in common."""
    rng = random.Random(6)

    def words(n: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=2)) for _ in range(n))

    number = "+44 20 7946 0958"
    told = [f"{words(60)} Quill: {number} {words(60)}" for _ in range(6)]
    copied = [f"{words(60)} Zorn mail zorn@example.org {words(60)}"] * 6  # copies prove nothing
    plain = [words(100) for _ in range(300)] + ["Quill alone"]
    docs = spark.createDataFrame(list(enumerate([*told, *copied, *plain])), "doc_id bigint, text string")
    found = {r.doc_id: [docs_text[s.start : s.end] for s in r.spans] for r in personal_data(docs).collect() for docs_text in [[*told, *copied, *plain][r.doc_id]]}
    assert all(found[k] == ["Quill", number] for k in range(6))
    assert all(found[k] == ["zorn@example.org"] for k in range(6, 12))
    assert not any(found[k] for k in range(12, len(found)))


def test_sanitised_texts_keep_everything_else(spark):
    # made-up personal data
    rows = [(1, "Mail é a@b.cd, or 10.0.0.1!", "s"), (1, "clean", None), (None, None, "s"), (2, "+1 386 555 3733", "s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, spans string")
    clean = sanitise(docs)
    assert clean.columns == docs.columns
    assert {r.text for r in clean.collect()} == {"Mail é [email], or [ip]!", "clean", None, "[phone]"}
    assert clean.where(F.col("spans").isNull()).first().text == "clean"
