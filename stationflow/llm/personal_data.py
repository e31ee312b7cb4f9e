"""Find personal data in texts, and the words around it that give it away.

Emails, IP addresses, card numbers and phone numbers are found by their form; they are the protected entities.
A term can reveal an entity even when the entity itself is masked: a name that stands beside the same phone number
again and again.  How much it reveals is measured on the whole corpus.  A term t tells log2(P(t, e) / (P(t) P(e)))
bits about an entity e, of the -log2 P(e) bits that there are to know.  Terms that tell more than a threshold of
these are generalised in every text that holds the entity, and those that tell nearly all are removed.

Copies of a text prove nothing new, so a term only counts if it meets the entity in several independent
surroundings.  Surroundings are told apart by the least hash of three neighbouring terms: with shares s of
equal ones, there are 1 / sum(s ** 2) independent ones.

All of it is DataFrame work.  Texts are known by their digest, so copies are searched once, and rows need no id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.sinks.storage import Scratch

# Each pattern begins only where a match can begin, and never gives back what it took, so long texts take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
# What a text must hold for any of the patterns to find something valid; cheap to look for.
_HOLDS = [("@", PATTERNS["email"]), ("+", PATTERNS["phone"]), (".", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), ("", r"[0-9](?:[ -]?[0-9]){13}")]

_LETTER = r"\p{L}\p{M}\p{N}"
REACH = 100  # characters on either side of an entity in which terms count as beside it
LEAST_SURROUNDINGS = 3.0
GENERALISED, REMOVED = 0.8, 0.95  # shares of an entity's information
_SALT = 16

SPANS = "array<struct<start: bigint, order: int, end: bigint, kind: string>>"


def luhn_valid(digits: Column) -> Column:
    """Whether a string of at most 20 digits passes the Luhn check."""
    padded = F.lpad(digits, 20, "0")

    def value(place: Column) -> Column:
        digit = F.substring(padded, place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, 2 * digit - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.lit(20)), F.lit(0), lambda total, place: total + value(place)) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(kind == "ip", value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
        .when(kind == "card", F.when(n.between(14, 19), luhn_valid(digits)).otherwise(False))
        .when(kind == "phone", n.between(10, 15))
        .otherwise(True)
    )


def _holds_some(text: Column) -> Column:
    found = F.lit(False)
    for part, pattern in _HOLDS:
        found = found | (F.contains(text, F.lit(part)) & text.rlike(pattern))
    return F.coalesce(found, F.lit(False))


def _matches(texts: DataFrame) -> DataFrame:
    """All matches of ``pattern`` in ``text``, with offsets in code points and what stands beside them.

    The pieces between the matches tell their places, so the work is linear in the text."""
    before, value = F.split("text", F.col("pattern"), -1), F.regexp_extract_all("text", F.col("pattern"), F.lit(0))
    parts = F.posexplode(F.arrays_zip(before.alias("before"), value.alias("value")))
    rows = texts.select("key", "copies", "order", "kind", parts.alias("nth", "part")).select("key", "copies", "order", "kind", "nth", "part.before", "part.value")
    rows = rows.select("*", F.length("before").alias("gap")).withColumns({"left": F.right("before", F.lit(REACH)), "right": F.left("before", F.lit(REACH))}).drop("before")
    order = Window.partitionBy("key", "order").orderBy("nth")
    rows = rows.withColumn("end", F.sum(F.col("gap") + F.coalesce(F.length("value"), F.lit(0))).over(order))
    rows = rows.withColumns({"right": F.lead("right").over(order), "next_gap": F.lead("gap").over(order)})
    return rows.where("value IS NOT NULL").withColumn("start", F.col("end") - F.length("value"))


def _terms(text: Column) -> Column:
    """The terms of a text in order: runs of letters and digits with a letter among them, in lower case."""
    return F.filter(F.split(F.lower(text), f"[^{_LETTER}]+"), lambda t: t.rlike(r"\p{L}"))


def _beside(base: DataFrame) -> DataFrame:
    """(entity, key, copies, term, surroundings): the terms beside each protected entity, once for each text."""
    whole_left = F.when(F.col("gap") > REACH, F.regexp_replace("left", f"^[{_LETTER}]+", "")).otherwise(F.col("left"))
    whole_right = F.when(F.col("next_gap") > REACH, F.regexp_replace("right", f"[{_LETTER}]+$", "")).otherwise(F.col("right"))
    near = base.select("entity", "key", "copies", _terms(F.concat_ws(" ", whole_left, whole_right)).alias("terms"))
    triples = F.transform("terms", lambda t, k: F.xxhash64(t, F.get("terms", k + 1), F.get("terms", k + 2)))
    near = near.select("entity", "key", "copies", F.array_min(triples).alias("surroundings"), F.explode(F.array_distinct("terms")).alias("term"))
    return near.groupBy("entity", "term", "key").agg(F.max("copies").alias("copies"), F.min("surroundings").alias("surroundings"))


def disclosing_terms(docs: DataFrame, base: DataFrame, scratch: Scratch) -> DataFrame:
    """(entity, term, share): the share of what there is to know about an entity that a term beside it tells."""
    equal = _beside(base).groupBy("entity", "term", "surroundings").agg(F.sum("copies").alias("together"), F.count("*").alias("n"))
    pairs = equal.groupBy("entity", "term").agg(F.sum("together").alias("together"), (F.sum("n") ** 2 / F.sum(F.col("n") ** 2)).alias("independent"))
    pairs = scratch.store(pairs.where(F.col("independent") >= LEAST_SURROUNDINGS), "pairs")
    of_entity = base.select("entity", "key", "copies").distinct().groupBy("entity").agg(F.sum("copies").alias("with_entity"))
    words = docs.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
    of_term = words.groupBy("term").agg(F.count("*").alias("with_term"))
    n = F.lit(float(docs.count()))
    told = F.log2(F.col("together") * n / (F.col("with_term") * F.col("with_entity")))
    share = told / F.nullif(F.log2(n / F.col("with_entity")), F.lit(0.0))
    return of_term.join(pairs, "term").join(of_entity, "entity").select("entity", "term", share.alias("share"))


def _spans_by_text(docs: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """(doc_id, key) of all rows, and (key, spans) of the texts that hold personal data."""
    some = _holds_some(F.col("text"))
    marked = docs.select("doc_id", F.when(some, F.col("text")).alias("text"), text_key(F.col("text")).alias("key"))
    marked = scratch.store(marked, "marked", keep=True)
    texts = marked.where("text IS NOT NULL").groupBy("key").agg(F.min("text").alias("text"), F.count("*").alias("copies"))
    texts = scratch.store(texts, "texts")
    kinds = F.array(*[F.struct(F.lit(k).alias("order"), F.lit(kind).alias("kind"), F.lit(pattern).alias("pattern")) for k, (kind, pattern) in enumerate(PATTERNS.items())])
    base = _matches(texts.select("*", F.inline(kinds))).where(_valid(F.col("kind"), F.col("value")))
    plain = F.when(F.col("kind").isin("card", "phone"), F.regexp_replace("value", "[^0-9]", "")).otherwise(F.lower("value"))
    base = scratch.store(base.withColumn("entity", F.concat_ws(":", "kind", plain)), "base")

    told = disclosing_terms(docs, base, scratch).where(F.col("share") >= GENERALISED)
    told = told.join(base.select("entity", "key").distinct(), "entity").groupBy("key", "term").agg(F.max("share").alias("share"))
    order = F.when(F.col("share") >= REMOVED, len(PATTERNS) + 1).otherwise(len(PATTERNS))
    told = told.groupBy("key", order.alias("order")).agg(F.concat_ws("|", F.collect_list("term")).alias("terms"))
    pattern = F.concat(F.lit(f"(?iu)(?<![{_LETTER}])(?:"), "terms", F.lit(f")(?![{_LETTER}])"))
    kind = F.when(F.col("order") == len(PATTERNS), "generalised").otherwise("removed")
    added = _matches(texts.join(told, "key").select("key", "text", "copies", "order", kind.alias("kind"), pattern.alias("pattern")))

    span = F.struct("start", "order", "end", "kind")
    every = base.select("key", span.alias("span")).union(added.select("key", span.alias("span")))
    spans = every.groupBy("key").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    own = f"s.order < {len(PATTERNS)}"
    apart = f"filter(spans, s -> {own} OR NOT exists(spans, b -> b.order < {len(PATTERNS)} AND b.start < s.end AND s.start < b.end))"
    apart = f"IF(exists(spans, s -> NOT {own}), {apart}, spans)"
    return marked.select("doc_id", "key"), scratch.store(spans.select("key", F.expr(apart).cast(SPANS).alias("spans")), "spans", keep=True)


def text_key(text: Column) -> Column:
    """Equal for equal texts; a null text counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")))


def _with_spans(rows: DataFrame, spans: DataFrame, deal_by: Column) -> DataFrame:
    """Add ``spans`` to rows with a ``key``.  A text may have copies without number, so they are dealt to several tasks."""
    several = spans.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(_SALT - 1).cast("bigint"))))
    joined = rows.withColumn("salt", F.pmod(F.xxhash64(deal_by), F.lit(_SALT))).join(several, ["key", "salt"], "left").drop("key", "salt")
    return joined.withColumn("spans", F.coalesce("spans", F.array().cast(SPANS)))


def personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in every text, and the terms that reveal it.

    ``docs`` needs doc_id and text; other columns are not read.  Returns one row for every row: doc_id and spans, by
    start: start and end (code points, end exclusive) and kind, which is email, ip, card or phone, or generalised or
    removed for a term that reveals one of these.  Matches of one kind never overlap, those of different kinds may; a
    term never overlaps them.  A null, empty or clean text has no spans; null and repeated doc_ids are rows like any other."""
    with Scratch(docs.sparkSession, "personal-data") as scratch:
        rows, spans = _spans_by_text(docs.select("doc_id", "text"), scratch)
        return _with_spans(rows, spans, F.col("doc_id"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with its personal data taken out of ``text``; all rows and other columns stay.

    A span is replaced by its kind in brackets, a generalised term by what it is (a name, a number or a word), and a
    removed one by nothing.  Overlapping spans count as one, of the kind of the first."""
    with Scratch(docs.sparkSession, "personal-data") as scratch:
        spans = _spans_by_text(docs.select(F.lit(None).cast("bigint").alias("doc_id"), "text"), scratch)[1]
        kept = docs.select(F.struct(*docs.columns).alias("row")).withColumn("key", text_key(F.col("row.text")))
        held = _with_spans(kept, spans, F.col("row"))
        instead = """CASE s.kind WHEN 'removed' THEN '' WHEN 'generalised' THEN
            CASE WHEN substr(row.text, CAST(s.start + 1 AS int), 1) rlike '\\\\p{Lu}' THEN '[name]'
                 WHEN substr(row.text, CAST(s.start + 1 AS int), CAST(s.end - s.start AS int)) rlike '[0-9]' THEN '[number]' ELSE '[word]' END
            ELSE concat('[', s.kind, ']') END"""
        text = F.expr(f"""aggregate(spans, struct(CAST(0 AS bigint) AS at, CAST(array() AS array<string>) AS parts), (done, s) -> IF(s.start < done.at,
            struct(greatest(done.at, s.end) AS at, done.parts AS parts),
            struct(s.end AS at, concat(done.parts, array(substr(row.text, CAST(done.at + 1 AS int), CAST(s.start - done.at AS int)), {instead})) AS parts)),
            done -> concat(array_join(done.parts, ''), substr(row.text, CAST(done.at + 1 AS int))))""")
        clean = F.when(F.size("spans") == 0, F.col("row.text")).otherwise(text)
        return held.select(*[clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def personal_data_digests(found: DataFrame) -> DataFrame:
    """Per document: how many of each kind, a digest of the spans found by form, and all spans as text."""
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS bigint) AS n_{kind}" for kind in PATTERNS]
    base = listed.format(f"filter(spans, s -> s.order < {len(PATTERNS)})")
    return found.selectExpr("doc_id", *counts, f"sha2({base}, 256) AS base_sha256", f"{listed.format('spans')} AS spans")
