"""Finding benchmark passages in a training corpus with a positional index.

Every window of ten consecutive item words is looked up by its rarest word: only
the postings of those words are read from the corpus.  A posting gives the place
where the window would have to begin, and the words there decide whether it is an
exact match, a near one (most of the window's words close by) or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.sources.checkpoints import materialize

WINDOW_WORDS = 10
NEAR_SHARE = 0.8
#: A list of words is sent to every task only up to so many rows (about 100 MB); a longer one is joined by a shuffle.
BROADCAST_ROWS = 500_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def words_of(text: Column) -> Column:
    """ASCII letters in lower case, digits and all non-ASCII characters make words; null has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), _UPPER + _BETWEEN, _LOWER + " " * len(_BETWEEN))
    return F.array_remove(F.split(spaced, " "), "")


def item_windows(items: DataFrame, size: int = WINDOW_WORDS, id_column: str = "item_id",
                 text_column: str = "text") -> DataFrame:
    """``item_id, phrase, n``: each run of ``size`` words; an item of fewer words is one run."""
    words = items.select(F.col(id_column).alias("item_id"), words_of(F.col(text_column)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (words.where(F.size("words") > 0).select("item_id", "words", F.explode(starts).alias("at"))
            .select("item_id", F.slice("words", F.col("at"), F.lit(size)).alias("window"))
            .select("item_id", F.concat_ws(" ", "window").alias("phrase"), F.size("window").alias("n")).distinct())


def _small(df: DataFrame) -> bool:
    return df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS


def _lookup_words(corpus: DataFrame, phrases: DataFrame) -> DataFrame:
    """Each phrase with the word it is looked up by: the one with the fewest postings.

    Phrases with a word that the corpus lacks go, as they occur nowhere."""
    terms = phrases.select("phrase", "n", F.posexplode(F.split("phrase", " ")).alias("place", "term"))
    wanted = materialize(terms.select("term").distinct())
    wanted = F.broadcast(wanted) if _small(wanted) else wanted
    postings = (corpus.select(F.explode("words").alias("term")).join(wanted, "term")
                .groupBy("term").agg(F.count("*").alias("postings")))
    rarest = F.min(F.struct(F.coalesce("postings", F.lit(0)).alias("postings"), "term", "place")).alias("rarest")
    return (terms.join(postings, "term", "left").groupBy("phrase", "n").agg(rarest)
            .where("rarest.postings > 0").select("phrase", "n", "rarest.term", "rarest.place"))


def phrase_matches(docs: DataFrame, phrases: DataFrame, near_share: float = NEAR_SHARE, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``doc_id, phrase, start, n, exact``: where phrases of ``n`` words occur in whole documents.

    ``start`` counts words from 0.  A match is near when at least ``near_share`` of
    the phrase's distinct words stand within its length of where it would be."""
    corpus = docs.select(F.col(id_column).alias("doc_id"), words_of(F.col(text_column)).alias("words"))
    lookup = materialize(_lookup_words(corpus, phrases.select("phrase", "n").distinct()))
    start = F.col("pos") - F.col("place")
    here = F.when(start >= 0, F.concat_ws(" ", F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("n"))))
    around = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("n"))
    terms = F.array_distinct(F.split("phrase", " "))
    exact = F.coalesce(here == F.col("phrase"), F.lit(False))
    near = F.size(F.array_intersect(terms, around)) >= near_share * F.size(terms)
    if _small(lookup):
        found = (corpus.select("doc_id", "words", F.posexplode("words").alias("pos", "term"))
                 .join(F.broadcast(lookup), "term"))
    else:
        postings = corpus.select("doc_id", F.posexplode("words").alias("pos", "term")).join(lookup, "term")
        found = postings.join(corpus, postings["doc_id"].eqNullSafe(corpus["doc_id"])).drop(corpus["doc_id"])
    return (found.where(exact | near)
            .select("doc_id", "phrase", start.cast("long").alias("start"), "n", exact.alias("exact")))


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, near_share: float = NEAR_SHARE,
                  id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id",
                  item_text_column: str = "text") -> DataFrame:
    """Per document row: its words, those inside an exact match, and the items matched.

    Documents without words and an empty benchmark give rows without hits.  Rows that
    share an id share their hits.  ``n_near`` counts items with near matches only."""
    windows = materialize(item_windows(items, size, item_id_column, item_text_column))
    matches = materialize(phrase_matches(docs, windows, near_share, id_column, text_column).distinct())

    in_doc = Window.partitionBy("doc_id").orderBy("start", "end")
    covered = F.max("end").over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    ends = matches.where("exact").select("doc_id", "start", (F.col("start") + F.col("n")).alias("end")).distinct()
    hits = (ends.withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest(
                "start", F.coalesce(covered, F.lit(0))))).groupBy("doc_id").agg(F.sum("new").alias("n_hit")))

    pairs = (matches.join(windows.select("phrase", "item_id"), "phrase")
             .groupBy("doc_id", "item_id").agg(F.max("exact").alias("exact")))
    ids = F.sort_array(F.collect_list(F.when(F.col("exact"), F.col("item_id").cast("string"))))
    found = pairs.groupBy("doc_id").agg(ids.alias("items"), F.count_if(~F.col("exact")).alias("n_near"))
    found = found.join(hits, found["doc_id"].eqNullSafe(hits["doc_id"]), "left").select(
        found["doc_id"].alias("found_id"), "items", "n_near", "n_hit")

    all_docs = docs.select(F.col(id_column).alias("doc_id"), F.size(words_of(F.col(text_column))).cast("long").alias("n_words"))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return all_docs.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items_found), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"))


def contaminated_ids(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The distinct ids of documents that hold a whole window of an item."""
    matches = phrase_matches(docs, materialize(item_windows(items, size)), near_share=1.01)
    return matches.where("exact").select("doc_id").distinct()
