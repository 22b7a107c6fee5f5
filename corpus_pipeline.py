"""Turn raw documents into packed training windows, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import decontamination, language, ngram_join, packing, quality
from tidepool.llm.frames import staged, unused_name
from tidepool.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents within the usual range of their language and source. Null texts go, as they have no words."""
    return quality.keep_good_documents(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones have. Texts without letters go."""
    return language.keep_known_languages(docs, language.fit_centroids(docs, "doc_id"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of those that repeat an id."""
    return ngram_join.keep_one_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that aren't to a notable part benchmark text. Null items are no text."""
    found = unused_name(docs, "found")
    marked = decontamination.mark_passages(docs, read_table(spark, sf_dir, "benchmark"), into=found)
    return marked.where(~decontamination.is_contaminated(F.col(found))).drop(found)


def window_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training windows."""
    return packing.packed_pieces(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_id),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", window_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before it wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
