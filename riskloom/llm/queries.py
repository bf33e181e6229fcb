"""Predefined jobs that run the corpus operators with production settings over a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from riskloom.llm.embedding_dedup import find_embedding_duplicates
from riskloom.llm.exact_dedup import find_exact_duplicates
from riskloom.llm.mixing import Mixture, assign_cyclic_weights, plan_mix
from riskloom.llm.nbsvm import NbSvm
from riskloom.llm.near_dedup import find_near_duplicates
from riskloom.llm.packing import pack_segments
from riskloom.llm.pii import find_personal_data
from riskloom.llm.pii_labelers import PATTERN_MATCHERS
from riskloom.llm.quality import fit_quality_model, quality_score
from riskloom.llm.sharding import shard_manifest
from riskloom.llm.token_files import TokenFiles
from riskloom.llm.tokenizing import TokenEncoder
from riskloom.llm.url_filter import apply_url_rules
from riskloom.operators.frames import create_local_dataframe
from riskloom.sources.catalog import read_table
from riskloom.sources.scratch import new_scratch_path

SHARDS = 8
MIN_QUALITY = 0.3
HOLDOUT_MODULUS = 5
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards of similar byte size, co-locating identical texts.

    ``law`` is ``bytes``: assignment depends on the whole corpus, so ``grown_shard`` cannot be predicted and is null.
    """
    return shard_manifest(read_table(spark, data_dir, "documents"), SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "cast(NULL AS int) AS grown_shard",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's degree and connected component, linking pairs with cosine similarity of at least 0.9."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the packed 2,048-token sequences and a checksum of its token ids."""
    return pack_production_segments(read_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page with the longest rule that matches its URL. Pages with no matching rule are allowed."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"),
        create_local_dataframe(spark, URL_RULES, "rule string, verdict string"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the production mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, build_production_mixture(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted class, and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(
        fit_production_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    scored_docs = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (col("score") >= MIN_QUALITY).cast("int")
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the base spans."""
    base_spans = F.filter("spans", lambda span: span.base)

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_base_spans(matcher.kind)
            for matcher in PATTERN_MATCHERS
            if matcher.base
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def addressable_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, then read back each document's position and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    token_files = TokenFiles.write(
        docs,
        new_scratch_path(spark, "token-files"),
        load_production_encoder(),
        EOS_TOKEN_ID,
    )
    return token_files.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def fit_production_quality_model(docs: DataFrame, labels: DataFrame) -> NbSvm:
    """Train the quality model, holding out a fixed fifth of the labels for evaluation."""
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def build_production_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture with a budget of 1.5 times the corpus size, using each source at most twice."""
    return Mixture(
        assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.5, max_repeats=2
    )


def load_production_encoder(tokenizer_dir: str | None = None) -> TokenEncoder:
    """Load the production tokenizer. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return TokenEncoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        by_word=True,
    )


def pack_production_segments(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed segments with their token ids and a checksum of those ids."""
    return pack_segments(
        docs, load_production_encoder(tokenizer_dir), EOS_TOKEN_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out() -> Column:
    return coalesce(
        crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0, lit(False)
    )
