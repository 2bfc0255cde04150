"""From raw documents to token ids: the stages a training corpus goes through.

Each stage takes the documents that the one before it left. All but the last return the
columns of `documents`; each result is written and read again before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm.contamination import contamination
from txwatch.llm.jaccard_join import similar_groups
from txwatch.llm.queries import piece_model, table
from txwatch.llm.repeats import remove_repeats
from txwatch.llm.staging import small_or_shuffled, staged
from txwatch.llm.subwords import encode
from txwatch.llm.toxicity import toxicity_scores


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among those of `rejected`."""
    ids = staged(rejected.select("doc_id"), "rejected")
    return docs.join(small_or_shuffled(ids), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts; it learns from all labels."""
    scores = toxicity_scores(docs, table(spark, tables_dir, "labels"), F.lit(True))
    return without(docs, scores.where("predicted = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of similar ones."""
    return without(docs, similar_groups(docs).where("doc_id <> component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those with nothing left go.

    Where a cut falls inside a character, its remaining bytes go too.
    """
    cut = remove_repeats(docs, carry=tuple(docs.columns))
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    cut = cut.select("carried.*", "n_removed", rest.alias("rest")).where("n_removed = 0 or trim(rest) <> ''")
    changed = F.col("n_removed") > 0
    new = {"text": F.col("rest"), "n_chars": F.length("rest").cast("long")}
    return cut.select(*(F.when(changed, new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no ten consecutive words of a benchmark item."""
    return without(docs, contamination(docs, table(spark, tables_dir, "benchmark")).where("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their SentencePiece ids."""
    return encode(docs, piece_model(), *docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole table of documents."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs
