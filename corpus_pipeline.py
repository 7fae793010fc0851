"""Pipeline from raw documents to packed training sequences. Each stage reads the previous stage's full output."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from reelmill.llm import language_id, packing, quality_rules
from reelmill.llm.jaccard.join import drop_near_duplicates
from reelmill.llm.pii import redaction
from reelmill.llm.pii.examples import generate_synthetic_examples
from reelmill.llm.queries import read_table
from reelmill.sources.scratch import materialize_with_metrics

log = logging.getLogger("reelmill")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short or repetitive, or that tokenise abnormally with public vocabularies."""
    return quality_rules.drop_low_quality(docs)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents' language labels and drop texts it cannot confidently classify."""
    return language_id.filter_languages(docs, language_id.train(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No documents are dropped."""
    redacted_df = redaction.redact(
        docs, redaction.train(generate_synthetic_examples(spark))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into 2048-token sequences, with token ids and checksums."""
    return packing.pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("jaccard_join", deduplicate_documents),
    ("pii", redact_pii),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each result in the shared directory."""
    docs = read_table(spark, sf_dir)
    previous_result = None
    for name, stage in STAGES:
        result = materialize_with_metrics(stage(spark, docs, sf_dir))
        log.info("%s gave %d rows", name, result.count)
        if previous_result:
            previous_result.folder.remove()
        docs, previous_result = result.rows, result
    return docs
