"""Personal data in text: exact patterns, and further identifiers learnt from their contexts.

E-mail addresses, IP addresses, payment cards and phone numbers found by pattern are
seeds.  The word before a seed and the seed's shape form a lexical pattern.  Patterns
and the values that they surround score each other over a few rounds, and values that
confident patterns surround are reported too, although no exact pattern matches them
(a card number with a wrong digit after "card", say).  All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.sources.checkpoints import materialize

KINDS = ("email", "ip", "card", "phone")
LEARNT = "learnt"
ROUNDS = 3
#: A pattern counts from so many distinct seeds, and reports other values from this confidence.
LEAST_SEEDS, CONFIDENCE = 10, 0.95

_OPEN, _CLOSE, _NEUTRAL = "\u0001", "\u0002", "\u0003"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Possessive forms that match what the plain ones match, in time linear in the text.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    LEARNT: r"(?<![^\s\"'(<])[0-9A-Za-z@+][^\s\"'<>()]{4,98}[0-9A-Za-z](?=[\s\"'<>().,;:!?]|$)",
}


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (F.when(kind == "ip", value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"))
            .when(kind == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(9, 15))
            .when(kind == LEARNT, value.rlike("[0-9]"))
            .otherwise(F.lit(True)))


def _found_as(kind: Column, value: Column) -> Column:
    """The kind of a valid match.  Card numbers in spaced groups with a wrong digit are candidates, null is neither.

    Other invalid matches have no spaces, so the candidates' own pattern finds them, or too few or many digits for any seed's shape."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return F.when(_valid(kind, value), kind).when((kind == "card") & value.contains(" ") & digits.between(13, 19), F.lit(LEARNT))


def matches(texts: DataFrame) -> DataFrame:
    """``key, kind, start, end, value, before`` of all matches in ``texts(key, text)``, with the word before each.

    Matches are marked in the text, which is cut at the marks; the lengths of the
    pieces give the places, counted in characters."""
    text = F.translate("text", _OPEN + _CLOSE, _NEUTRAL * 2)
    cut = F.array(*[F.struct(F.lit(kind).alias("kind"), F.split(
        F.regexp_replace(text, pattern, f"{_OPEN}$0{_CLOSE}"), _OPEN).alias("pieces")) for kind, pattern in _PATTERNS.items()])
    piece = F.col("piece")
    value = F.when(F.col("nth") > 0, F.substring_index(piece, _CLOSE, 1))
    pieces = (texts.where(F.col("text").rlike("[0-9@]")).select("key", F.explode(cut).alias("c")).where(F.size("c.pieces") > 1)
              .select("key", "c.kind", F.posexplode("c.pieces").alias("nth", "piece"))
              .select("key", "kind", "nth", value.alias("value"),
                      (F.length(piece) - F.when(F.col("nth") > 0, 1).otherwise(0)).cast("long").alias("length"),
                      F.lower(F.regexp_extract(F.right(piece, F.lit(60)), r"([\p{L}\p{N}]+)[^\p{L}\p{N}\x02]*$", 1)).alias("last_word")))
    order = Window.partitionBy("key", "kind").orderBy("nth")
    start = F.sum("length").over(order) - F.col("length")
    placed = pieces.dropDuplicates(["key", "kind", "nth"]).select(
        "key", "kind", "value", start.alias("start"), F.lag("last_word").over(order).alias("before"))
    return (placed.where("value IS NOT NULL").withColumn("kind", _found_as(F.col("kind"), F.col("value"))).where("kind IS NOT NULL")
            .select("key", "kind", "start", (F.col("start") + F.length("value")).alias("end"), "value", "before"))


def _shape(value: Column) -> Column:
    """Digits as 9, letters as a, runs of letters as one."""
    return F.regexp_replace(F.regexp_replace(value, "[0-9]", "9"), "[A-Za-z]+", "a")


def learnt_spans(found: DataFrame) -> DataFrame:
    """Candidates that no exact match overlaps, and that a confident pattern surrounds."""
    seeds, others = found.where(F.col("kind") != LEARNT), found.where(F.col("kind") == LEARNT)
    seen = Window.partitionBy("key").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy("key").orderBy("start", F.desc("end")).rowsBetween(1, Window.unboundedFollowing)
    seed_end, seed_start = F.when(F.col("kind") != LEARNT, F.col("end")), F.when(F.col("kind") != LEARNT, F.col("start"))
    others = (found.withColumn("upto", F.max(seed_end).over(seen)).withColumn("next", F.min(seed_start).over(ahead))
              .where((F.col("kind") == LEARNT) & (F.coalesce("upto", F.lit(-1)) <= F.col("start"))
                     & (F.coalesce("next", F.col("end")) >= F.col("end"))).drop("upto", "next"))
    edges = materialize(seeds.withColumn("seed", F.lit(1.0)).unionByName(others.withColumn("seed", F.lit(0.0)))
                        .where("before <> ''").groupBy("before", _shape(F.col("value")).alias("shape"), "value")
                        .agg(F.max("seed").alias("seed")))
    values = edges.groupBy("value").agg(F.max("seed").alias("score"))
    pattern = ["before", "shape"]
    for _ in range(ROUNDS):
        patterns = materialize(edges.join(values, "value").groupBy(pattern).agg(
            (F.sum("score") / (F.count("*") + 1)).alias("confidence"), F.sum("seed").alias("seeds"))
            .where((F.col("seeds") >= LEAST_SEEDS)))
        values = materialize(edges.join(patterns, pattern, "left").groupBy("value").agg(
            F.greatest(F.max("seed"), F.coalesce(F.max("confidence"), F.lit(0.0))).alias("score")))
    confident = patterns.where(F.col("confidence") >= CONFIDENCE).select(pattern)
    return others.withColumn("shape", _shape(F.col("value"))).join(confident, pattern, "left_semi").select(found.columns)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, pii_spans`` per row: ``kind, start, end`` by kind, then start.

    Null and empty texts have none; repeated rows get the same spans."""
    key = F.xxhash64(F.col(id_column), F.col(text_column))
    found = materialize(matches(docs.select(key.alias("key"), F.col(text_column).alias("text"))))
    spans = found.where(F.col("kind") != LEARNT).unionByName(learnt_spans(found))
    order = F.array_position(F.array(*map(F.lit, (*KINDS, LEARNT))), F.col("kind"))
    per_text = spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind"))).alias("pii_spans"))
    return docs.select(F.col(id_column).alias("doc_id"), key.alias("key")).join(per_text, "key", "left").select(
        "doc_id", F.coalesce("pii_spans", F.array().cast(per_text.schema["pii_spans"].dataType)).alias("pii_spans"))
