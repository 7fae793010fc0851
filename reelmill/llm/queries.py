"""Queries that run each corpus operator on a full table in a data directory, reducing large outputs to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from reelmill.llm import bpe, language_id, packing, quality_ranker, quality_rules
from reelmill.llm.frames import repartition_small_scan, text_or_empty
from reelmill.llm.hamming_search import build_index
from reelmill.llm.jaccard.join import cluster_near_duplicates
from reelmill.llm.pii import redaction
from reelmill.llm.pii.candidates import BASE_KINDS, KINDS
from reelmill.llm.pii.examples import generate_synthetic_examples
from reelmill.llm.token_counts import count_tokens
from reelmill.sources.inputs import input_path

CONTEXT_TOKENS = 4096


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(input_path(data_dir, name))


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with the SHA-256 of its token ids and of the decoded text."""
    docs = repartition_small_scan(read_table(spark, data_dir))
    return docs.select("doc_id", bpe.encode_and_decode("text").alias("coded")).select(
        "doc_id",
        size("coded.ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, its fertility under public vocabularies, and whether it passes the rules."""
    return quality_rules.assess_quality(read_table(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    docs = repartition_small_scan(read_table(spark, data_dir))
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    counts = docs.select(
        "doc_id", n_bytes.alias("n_bytes"), count_tokens("text").alias("n_tokens")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, and report the measured index recall."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = build_index(vectors)
    return index.search(vectors.filter(col("vec_id") % 100 == 0)).withColumn(
        "index_recall", lit(index.recall)
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, ordered by kind and start."""

    def with_sort_key(span: Column) -> Column:
        formatted = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(
            array_position(lit(list(KINDS)), span["kind"]),
            span["start"],
            formatted.alias("name"),
        )

    return array_join(sort_array(transform(spans, with_sort_key))["name"], ",")


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those in the base formats."""
    detections = redaction.detect_pii(
        read_table(spark, data_dir), redaction.train(generate_synthetic_examples(spark))
    )
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = sha2(_format_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        _format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one of five folds from training."""
    held_out = _assign_fold(5) == 0
    grades = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("grade"))
    )
    scored = quality_ranker.classify(read_table(spark, data_dir), grades)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds from training."""
    docs = read_table(spark, data_dir)
    held_out = _assign_fold(3) == 1
    predictions = language_id.identify_languages(
        docs, language_id.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and the CRC-32 of its token ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "padded_length",
    )
