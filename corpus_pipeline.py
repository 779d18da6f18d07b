"""Pipeline that turns raw documents into packed training sequences.

spark-submit corpus_pipeline.py DATA OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import stages
from tallyhouse.session import build_session

STAGES = [
    ("quality_classifier", stages.drop_low_quality),
    ("exact_dedup", stages.drop_exact_copies),
    ("ngram_jaccard_join", stages.drop_near_copies),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("packing", stages.pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training sequences from the ``documents`` table in ``data_dir``."""
    return stages.run_stages(spark, data_dir, (stage for _, stage in STAGES))


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack documents."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
