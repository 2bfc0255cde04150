"""Benchmark decontamination with a positional inverted index of the training texts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.llm.staging import small_or_shuffled, staged, tidy

WINDOW = 10
SLACK = 3
_OTHER_ASCII = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
END = ""  # the term whose posting is a document's end, so its position is the length


def words(column: str) -> Column:
    """Words in order: runs of letters, digits and any non-ASCII characters, A-Z lower-cased."""
    plain = F.translate(column, string.ascii_uppercase + _OTHER_ASCII, string.ascii_lowercase + " " * len(_OTHER_ASCII))
    return F.array_remove(F.split(F.coalesce(plain, F.lit("")), " "), "")


def item_windows(benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """item_id, window (a hash) and terms: each run of `length` words of every item;
    an item with fewer words is one window, one without words has none."""
    items = benchmark.select("item_id", words("text").alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - length + 1, F.lit(1)))
    terms = items.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("all", s, length))).alias("terms"))
    return terms.select("item_id", F.xxhash64("terms").alias("window"), "terms").distinct()


def postings(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The index: doc_id, position and term of every occurrence of a term of `vocabulary`.

    Each document also has a posting of END at its length. Rows stay in the order of the
    documents, so storing them needs no shuffle while the vocabulary is small.
    """
    places = docs.select("doc_id", F.posexplode(F.concat(words("text"), F.array(F.lit(END)))).alias("position", "term"))
    return places.join(small_or_shuffled(vocabulary), "term").select("doc_id", "position", "term")


def phrase_matches(index: DataFrame, windows: DataFrame, slack: int = SLACK) -> DataFrame:
    """Where the two rarest terms of a window occur in one document at about their
    distance: doc_id, window, start and `off`, how far the second is from its place.

    Starts from the rarest term's list, shifted by the term's place in the window, and
    intersects it with the second rarest. A window with a term that no document has
    is skipped.
    """
    frequency = index.groupBy("term").agg(F.count("*").alias("df"))
    ranked = (
        windows.select("window", F.size("terms").alias("n"), F.posexplode("terms").alias("place", "term"))
        .distinct()
        .join(frequency, "term")
        .groupBy("window", "n")
        .agg(F.sort_array(F.collect_list(F.struct("df", "term", "place"))).alias("lists"))
        .where(F.size("lists") == F.col("n"))
        .select("window", F.col("lists")[0].alias("a"), F.col("lists")[F.least(F.col("n") - 1, F.lit(1))].alias("b"))
    )
    ranked = small_or_shuffled(staged(ranked, "windows"))
    first = (
        index.join(ranked.withColumn("term", F.col("a.term")), "term")
        .withColumn("start", F.col("position") - F.col("a.place"))
        .where("start >= 0")
        .select("doc_id", "window", "start", F.col("b.term").alias("term"), (F.col("start") + F.col("b.place")).alias("due"))
    )
    second = index.join(small_or_shuffled(ranked.select(F.col("b.term").alias("term")).distinct()), "term", "left_semi")
    # Rows also meet by stretch of the text, so a word that fills a long text costs no more
    # than its length. A due place reaches into two stretches at most.
    stretch = 2 * slack + 1
    reach = F.array_distinct(F.array(*(F.floor((F.col("due") + d) / stretch) for d in (-slack, slack))))
    first = first.select("*", F.explode(reach).alias("stretch"))
    second = second.withColumn("stretch", F.floor(F.col("position") / stretch))
    return (
        first.join(second, ["doc_id", "term", "stretch"])
        .withColumn("off", F.abs(F.col("position") - F.col("due")))
        .where(F.col("off") <= slack)
        .groupBy("doc_id", "window", "start")
        .agg(F.min("off").alias("off"))
    )


@tidy
def contamination(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """Which documents repeat `length` consecutive words of a benchmark item.

    `docs` has doc_id and text, `benchmark` item_id and text; other columns are ignored.
    Returns per document doc_id, n_words, n_hit (words inside any occurrence of a
    window), n_items, items_sha256 (digest of the item ids, sorted as text and joined by
    commas), contaminated, and n_near (items of which two rare words occur about as far
    apart as in the item, a hint at edited copies). Null and empty texts have no words;
    items without words match nothing; repeated items count once; empty tables give no
    hits, or no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    windows = staged(item_windows(benchmark, length), "windows")
    vocabulary = windows.select(F.explode("terms").alias("term")).union(docs.sparkSession.createDataFrame([(END,)], "term string"))
    index = staged(postings(docs, vocabulary.distinct()), "postings")
    near = staged(phrase_matches(index.where(F.col("term") != END), windows, slack), "near")

    phrases = windows.select("window", F.size("terms").alias("n")).distinct()
    candidates = (
        near.where("off = 0")
        .join(phrases, "window")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "window", "n")).alias("places"))
    )
    candidates = staged(candidates, "candidates")
    texts = docs.join(small_or_shuffled(candidates.select("doc_id")), "doc_id", "left_semi")
    # The words come out of a generator so that they are made once for a document, not once for a place.
    checked = texts.join(candidates, "doc_id").select("doc_id", "places", F.explode(F.array(words("text"))).alias("all"))
    hits = checked.select(
        "doc_id",
        F.explode(F.filter("places", lambda p: F.xxhash64(F.slice("all", p.start + 1, p.n)) == p.window)).alias("at"),
    ).select("doc_id", "at.*")
    hits = staged(hits, "hits")

    covered = hits.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("word")).distinct()
    items = windows.select("window", "item_id").distinct()
    found = hits.select("doc_id", "window").distinct().join(items, "window").groupBy("doc_id")
    names = F.sort_array(F.collect_set(F.col("item_id").cast("string")))
    return (
        index.where(F.col("term") == END)
        .select("doc_id", F.col("position").cast("long").alias("n_words"))
        .join(covered.groupBy("doc_id").agg(F.count("*").alias("n_hit")), "doc_id", "left")
        .join(found.agg(names.alias("names")), "doc_id", "left")
        .join(
            near.select("doc_id", "window").distinct().join(items, "window").groupBy("doc_id").agg(F.count_distinct("item_id").alias("n_near")),
            "doc_id",
            "left",
        )
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce(F.size("names"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce(F.array_join("names", ","), F.lit("")), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
        )
    )
