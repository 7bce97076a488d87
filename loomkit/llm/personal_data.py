"""Personal data in texts: fixed forms first, then identifiers that stand in the same contexts.

Addresses, cards and phone numbers of known form are the seeds.  The words in
front of them are candidate patterns; patterns and the identifiers they precede
form a graph on which confidence is passed back and forth a few times.  What
follows a pattern of high confidence is personal data too, whatever its form.
All of it is DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.session import work_dir
from loomkit.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# A match starts where the last one ended or where its first run of characters starts; that and the
# possessive quantifiers find the same matches as the plain forms, in linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})){3}$"
#: What may be an identifier: digits in groups, a run of six characters or more with four digits, or
#: whatever a colon or an equals sign leads to.
IDENTIFIER = (r"(?<![A-Za-z0-9@._%+-])(?:[(+]?[A-Za-z]{0,2}+[0-9]++(?:[ ()./-]{1,2}+[0-9]++)++"
              r"|(?=(?:[A-Za-z@._%+-]*+[0-9]){4})[A-Za-z0-9@._%+-]{6,}+)"
              r"|(?<=[:=] |[:=])[A-Za-z0-9][A-Za-z0-9@._%+-]++(?<=[A-Za-z0-9])")
SPAN = "array<struct<start:bigint,kind:int,end:bigint,value:string,before:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _before(values: Column, merge: Callable[[Column, Column], Column], step: int = 128) -> Column:
    """For each of the longs in ``values``, 0 merged with all that stand before it.

    Totals of ``step`` values each are merged first, so the work grows with the number of
    values and not with its square.
    """
    zero = F.lit(0).cast("long")

    def totals(all_values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.size(all_values) / step).cast("int")), F.array(zero),
            lambda done, k: F.concat(done, F.array(merge(F.element_at(done, -1), F.aggregate(
                F.slice(all_values, k * step + 1, F.lit(step)), zero, merge)))))

    return _let(values, lambda v: _let(totals(v), lambda t: F.transform(v, lambda _, i: F.aggregate(
        F.slice(v, i - i % step + 1, i % step), F.element_at(t, F.floor(i / step).cast("int") + 1), merge))))


def _matches(text: Column, pattern: str, kind: int, possible: Column) -> Column:
    """All matches in order, with character positions and the words in front."""
    found = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                       lambda value, before: F.struct(value.alias("value"), before.alias("before")))

    def span(match: Column, at: Column) -> Column:
        start = at + F.length(match["before"])
        words = F.regexp_extract(F.right(match["before"], F.lit(48)), r"(\S+\s+)?\S+\s*$", 0)
        return F.struct(start.cast("long").alias("start"), F.lit(kind).alias("kind"),
                        (start + F.length(match["value"])).cast("long").alias("end"),
                        match["value"].alias("value"), F.lower(F.trim(words)).alias("before"))

    size = lambda m: (F.length(m["before"]) + F.coalesce(F.length(m["value"]), F.lit(0))).cast("long")
    spans = _let(found, lambda f: F.zip_with(f, _before(F.transform(f, size), lambda a, b: a + b), span))
    return F.when(possible, F.filter(spans, lambda s: s["value"].isNotNull())).otherwise(F.array().cast(SPAN))


def _luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 1, F.element_at(F.array(*(F.lit(2 * d // 10 + 2 * d % 10) for d in range(10))), c.cast("int") + 1)
    ).otherwise(c.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, x: total + x) % 10 == 0


def known_forms(text: Column) -> Column:
    """Spans of the four known forms, by start and then kind; matches that fail their check are dropped."""
    number = text.rlike("[0-9]")
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    ips = F.filter(_matches(text, IP, 1, number), lambda s: s["value"].rlike(IP_PARTS))
    cards = F.filter(_matches(text, CARD, 2, number), lambda s: F.when(
        F.length(digits(s)).between(14, 19), _luhn(digits(s))).otherwise(False))
    phones = F.filter(_matches(text, PHONE, 3, text.contains("+")), lambda s: F.length(digits(s)).between(10, 15))
    return F.array_sort(F.concat(_matches(text, EMAIL, 0, text.contains("@")), ips, cards, phones))


def learn_patterns(spots: DataFrame, rounds: int = 3, confidence: float = 0.8, support: int = 5) -> DataFrame:
    """(kind, before) of the contexts that reliably precede personal data.

    ``spots`` has one row per identifier: ``value``, ``before`` and ``kind`` (null
    unless it has a known form).  In each round a context is trusted as far as
    the different identifiers behind it are, and an unknown identifier as far as
    its best context; contexts need ``support`` trusted identifiers.
    """
    spark = spots.sparkSession
    edges = _stored(spots.where("before != ''").groupBy("before", "value").agg(F.min("kind").alias("kind")), "edges")
    known = edges.where("kind is not null").select("before", "value", "kind", F.lit(1.0).alias("trust"))
    size = edges.groupBy("before").agg(F.count(F.lit(1)).alias("n"))
    patterns = spark.createDataFrame([], "kind int, before string, trust double")
    for _ in range(rounds):
        trusted = (known.groupBy("before", "kind").agg(F.sum("trust").alias("trust"), F.count(F.lit(1)).alias("m"))
                   .where(F.col("m") >= support).join(size, "before")
                   .select("kind", "before", (F.col("trust") / F.col("n")).alias("trust")))
        patterns = _stored(trusted.where(F.col("trust") >= confidence), "patterns")
        reached = (edges.where("kind is null").drop("kind").join(patterns, "before")
                   .groupBy("value", "kind").agg(F.max("trust").alias("trust")))
        spread = edges.where("kind is null").drop("kind").join(reached, "value")
        known = edges.where("kind is not null").select("before", "value", "kind", F.lit(1.0).alias("trust")).unionByName(
            spread.select("before", "value", "kind", "trust"))
    return patterns.groupBy("before").agg(F.min_by("kind", F.struct(-F.col("trust"), "kind")).alias("kind"))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data in every row of ``docs``.

    Returns ``id``, ``text_key`` (a hash of the text), ``base`` (spans of known
    form) and ``spans`` (those and what the learned contexts add, never
    overlapping a span of known form).  A span has start and end in characters
    and a kind, an index into ``KINDS``.  Null counts as empty; rows equal in id
    and text get equal results.
    """
    body = F.coalesce(docs[text], F.lit(""))
    scanned = _stored(docs.select(
        docs[doc_id].alias("id"), F.xxhash64(docs[text]).alias("text_key"), known_forms(body).alias("base"),
        _matches(body, IDENTIFIER, -1, body.rlike("[0-9:=]")).alias("identifiers")), "scanned")
    # An identifier is new unless a span of known form that begins before its end reaches past its start.
    every = scanned.where(F.size("identifiers") > 0).select("id", "text_key", F.explode(F.concat("base", "identifiers")).alias("spot"))
    # Both frames reach back from the current row: frames that reach ahead are worked out anew for every row.
    here = Window.partitionBy("id", "text_key")
    known = lambda field: F.when(F.col("spot.kind") >= 0, F.col(f"spot.{field}"))
    known_end = F.max(known("end")).over(here.orderBy("spot.start", F.desc("spot.kind")).rowsBetween(Window.unboundedPreceding, 0))
    known_start = F.min(known("start")).over(here.orderBy(F.desc("spot.start"), "spot.kind").rowsBetween(Window.unboundedPreceding, 0))
    spots = every.withColumn("_end", known_end).withColumn("_start", known_start).where(
        (F.col("spot.kind") < 0) & (F.coalesce("_end", F.lit(0)) <= F.col("spot.start"))
        & (F.col("_start").isNull() | (F.col("_start") >= F.col("spot.end")))).select("id", "text_key", "spot")
    spots = _stored(spots, "spots")
    seeds = scanned.select(F.explode("base").alias("spot")).select("spot.value", "spot.before", "spot.kind")
    labelled = seeds.unionByName(spots.select("spot.value", "spot.before", F.lit(None).cast("int").alias("kind")))
    patterns = _stored(learn_patterns(labelled), "contexts")
    added = (spots.withColumn("before", F.col("spot.before")).join(patterns, "before")
             .groupBy("id", "text_key").agg(F.collect_set(F.struct(
                 "spot.start", "kind", "spot.end", "spot.value", "spot.before")).alias("added")))
    added = _stored(added, "added").withColumnsRenamed({"id": "_id", "text_key": "_key"})
    both = scanned.join(added, scanned.id.eqNullSafe(added._id) & (scanned.text_key == added._key), "left")
    spans = F.array_sort(F.concat("base", F.coalesce(F.col("added").cast(SPAN), F.array().cast(SPAN))))
    return both.select("id", "text_key", "base", spans.alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans merge into the first."""
    names = F.array(*(F.lit(f"[{kind}]") for kind in KINDS))

    def cut(points: Column, start: Column, end: Column) -> Column:
        # Four bytes a character: any part is copied out without counting from the start.
        return F.decode(F.substring(points, (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")), "UTF-32")

    def clean(points: Column, found: Column) -> Column:
        reached = _before(F.transform(found, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        parts = F.zip_with(found, reached, lambda s, at: F.when(s["start"] >= at, F.concat(
            cut(points, at, s["start"]), F.element_at(names, s["kind"] + 1))).otherwise(F.lit("")))
        rest = F.array_max(F.concat(F.array(F.lit(0).cast("long")), F.transform(found, lambda s: s["end"])))
        return F.concat(F.array_join(parts, ""), cut(points, rest, F.octet_length(points) / 4))

    return _let(spans, lambda found: _let(F.encode(text, "UTF-32"), lambda points: clean(points, found)))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts by known form, their digest and all spans."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(F.col("id").alias("doc_id"), *(count(kind).alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))
