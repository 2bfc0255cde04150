"""Named queries over a folder of tables, each one operator on its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm.contamination import contamination
from txwatch.llm.infilling import fill_in_middle
from txwatch.llm.jaccard_join import similar_groups
from txwatch.llm.licenses import known_licenses, license_matches
from txwatch.llm.near_vectors import near_duplicate_vectors
from txwatch.llm.repeated_lines import drop_repeated_lines
from txwatch.llm.repeats import remove_repeats
from txwatch.llm.resampling import resample
from txwatch.llm.source_divergence import source_divergence
from txwatch.llm.subwords import encode_and_decode
from txwatch.llm.toxicity import toxicity_scores
from txwatch.sources.tables import table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def ngram_jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with a similar set of five-word shingles."""
    return similar_groups(table(spark, tables_dir, "documents"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def subword_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, decoded again to check them."""
    return encode_and_decode(table(spark, tables_dir, "documents"), piece_model())


def quality_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four fifths of the documents, drawn to resemble those labelled as good."""
    good = table(spark, tables_dir, "labels").where("quality = 1")
    return resample(table(spark, tables_dir, "documents"), good)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents are, or state in a line."""
    return license_matches(table(spark, tables_dir, "documents"), known_licenses(spark))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat ten consecutive words of a benchmark item."""
    return contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones."""
    kept = remove_repeats(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def fill_in_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-middle example, cut at line ends."""
    made = fill_in_middle(table(spark, tables_dir, "documents"))
    digests = (F.sha2(c, 256).alias(f"{c}_sha256") for c in ("output", "restored"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that five or more share."""
    kept = drop_repeated_lines(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def divergent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the word use of each source is from its peers and its language."""
    return source_divergence(table(spark, tables_dir, "documents"))
