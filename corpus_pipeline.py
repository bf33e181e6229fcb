"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared dir> corpus_pipeline.py <tables dir> <output dir>

The tables directory must contain ``documents.parquet`` and ``labels.parquet``, and ``TOKENIZER_DIR`` points to the
tokenizer directory. Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Every stage treats null text as empty, never truncates text, accepts extra columns with arbitrary names,
and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.exact_dedup import drop_exact_duplicates
from riskloom.llm.mixing import mix_sources
from riskloom.llm.near_dedup import drop_near_duplicates
from riskloom.llm.packing import assemble_sequences
from riskloom.llm.quality import drop_low_quality
from riskloom.llm.queries import (
    EOS_TOKEN_ID,
    MIN_QUALITY,
    build_production_mixture,
    pack_production_segments,
    fit_production_quality_model,
)
from riskloom.session import get_session
from riskloom.sources.catalog import read_table
from riskloom.sources.outputs import Outputs
from riskloom.sources.scratch import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents.

    If there are no labels, all documents are kept. If the labels contain only one class, every document is assigned
    that class, even if this drops them all.
    """
    return drop_low_quality(
        docs,
        fit_production_quality_model(docs, read_table(spark, sf_dir, "labels")),
        MIN_QUALITY,
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, plus all rows with a null id."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source (including null) to its target, then shuffle. Repeated rows keep their id."""
    return mix_sources(docs, build_production_mixture(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including repeats, into sequences. Return one row per segment with its token ids."""
    return pack_production_segments(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging intermediate results as Parquet tables that are deleted on exit."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace(spark, "corpus-stages") as workspace:
        for _, stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        # Packing materializes the token ids before returning, so its result survives cleanup of the staging tables.
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder for pieces.parquet and sequences.parquet"
    )
    args = parser.parse_args()
    outputs = Outputs(get_session(), args.output)
    outputs.claim(["pieces.parquet", "sequences.parquet"])
    segments_df = run(outputs.spark, args.tables)
    outputs.parquet("pieces.parquet", segments_df.drop("ids"))
    outputs.parquet(
        "sequences.parquet", assemble_sequences(segments_df, pad_id=EOS_TOKEN_ID)
    )


if __name__ == "__main__":
    main()
