"""Each operator over the whole tables of a folder, reduced to one row of figures for each document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.collocations import collocations
from procura.llm.decontamination import contamination, contamination_report
from procura.llm.exact_dedup import duplicate_groups
from procura.llm.jaccard_join import near_duplicates
from procura.llm.language_id import identify_languages
from procura.llm.language_model import score_texts
from procura.llm.quality import score_quality
from procura.llm.source_mixing import mix_sources
from procura.llm.surrogates import replace_personal_data
from procura.llm.tables import table


def fold(folds: int) -> Column:
    """The part of the corpus that a document's id puts it in, from 0."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each text, by word counts and by the hidden Markov model; one part in seven is held out."""
    scores = score_texts(table(spark, folder, "documents"), fold(7) != 2)
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each text, and its share; one part in four is held out."""
    found = identify_languages(table(spark, folder, "documents"), fold(4) != 2)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is good, and whether it passes at 0.3; one part in five is held out."""
    scores = score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), fold(5) != 0)
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def texts_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every text with personal data replaced by surrogates; the key comes from SURROGATE_KEY, else it is fixed, which only suits public data."""
    return replace_personal_data(table(spark, folder, "documents"), os.environ.get("SURROGATE_KEY", "public").encode())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Texts connected by sharing 85 % of their runs of four words."""
    return near_duplicates(table(spark, folder, "documents"), width=4, percent=85)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical texts; of each, the document with the largest id stays."""
    groups = duplicate_groups(table(spark, folder, "documents"), keep="largest")
    return groups.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten consecutive words of a test item, and of which items."""
    return contamination_report(contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document so that sources reach their target shares."""
    mix = mix_sources(table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return collocations(table(spark, folder, "documents"))
