"""Turn raw documents into packed training sequences: two quality filters, two deduplication stages, and packing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
a subset of ``docs`` with the rows unchanged. The quality stages drop null and empty texts, exact deduplication
drops duplicate rows, and every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from segmill.llm.exact_dedup import drop_exact_duplicates
from segmill.llm.importance import filter_by_importance
from segmill.llm.queries import MAX_BIT_DISTANCE, SHINGLE_WORDS, training_pieces
from segmill.llm.rules import filter_by_rules
from segmill.llm.simhash import drop_near_duplicates
from segmill.runtime import new_scratch_path
from segmill.sources.tables import read_table_with_inferred_schema


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labeled high quality as the target."""
    return filter_by_importance(
        docs, read_table_with_inferred_schema(spark, sf_dir, "labels")
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base rules and the thresholds validated for their language."""
    return filter_by_rules(
        docs, read_table_with_inferred_schema(spark, sf_dir, "labels")
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates, matched by SimHash fingerprint."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per document chunk with its token ids."""
    return training_pieces(docs)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table_with_inferred_schema(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline over a folder of tables, and write the packed pieces to a new folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a path that does not exist yet")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
