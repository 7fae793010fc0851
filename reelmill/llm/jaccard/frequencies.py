"""Corpus-wide document frequencies of shingles.

Shingles outnumber documents by hundreds to one, so they are shuffled as packed arrays, one per document block and
hash bucket. Each block emits a distinct shingle only once, so even very common shingles never become hot keys.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from reelmill.llm import arrays
from reelmill.llm.frames import iter_text_batches
from reelmill.llm.jaccard.shingles import SimilarityConfig, build_shingle_sets

SHINGLES_PER_GROUP = 1_000_000
GROUPS_PER_TASK = 3
# Spark tracks one shuffle block per map/reduce task pair, so cap the task count and put more groups in each task.
MAX_TASKS = 200_000
BYTES_PER_WORD = 6
# Per-document overhead: a profile takes about as much space as the shingles of this many bytes of text.
PROFILE_BYTES = 24
FINGERPRINT_COLUMNS = ("sum_1", "sum_2")

# Block-local document profile: shingle set size, fingerprint, and number of shingles shared with other documents.
PROFILE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("doc_id", "size", *FINGERPRINT_COLUMNS, "shared")]
)
SHARED_COUNT_DTYPE = np.dtype([("doc_id", np.int64), ("shared", np.int32)])
# Placeholder doc_id for a shingle that occurs in multiple documents of the same block.
MULTIPLE_DOCS_SENTINEL = np.iinfo(np.int64).min


def _group_evenly(df: DataFrame, key: str, num_groups: int) -> GroupedData:
    """Group by an integer key below ``num_groups``. Tasks get equal numbers of groups and load one at a time."""
    num_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        min(-(-num_groups // GROUPS_PER_TASK), MAX_TASKS),
    )
    return (
        df.withColumn("task", (col(key) % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", key)
    )


class _BucketedColumns:
    """Equal-length columns sorted by bucket ID, computed as ``keys % buckets``."""

    def __init__(self, keys: np.ndarray, buckets: int, **columns: np.ndarray):
        bucket_ids = (keys % buckets).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        self.bucket = bucket_ids[order]
        self.columns = {name: values[order] for name, values in columns.items()}

    def filled(self) -> np.ndarray:
        return np.append(
            self.bucket[np.flatnonzero(np.diff(self.bucket))], self.bucket[-1:]
        )

    def packed(self, bucket_ids: np.ndarray) -> dict[str, pa.Array]:
        offsets = np.append(np.searchsorted(self.bucket, bucket_ids), len(self.bucket))
        return {
            name: arrays.to_binary_array(values, offsets)
            for name, values in self.columns.items()
        }


def _serialize_buckets(*payloads: _BucketedColumns) -> pa.RecordBatch:
    """Serialize one row per non-empty bucket. The bucket count grows with the corpus, so empty ones must be free."""
    bucket_ids = np.unique(np.concatenate([payload.filled() for payload in payloads]))
    packed = {
        name: values
        for payload in payloads
        for name, values in payload.packed(bucket_ids).items()
    }
    return pa.record_batch({"bucket": bucket_ids.astype(np.int64), **packed})


def _deserialize_column(parcels: pa.Table, name: str, dtype: np.dtype) -> np.ndarray:
    return arrays.get_byte_buffer(parcels[name].combine_chunks())[0].view(dtype)


def _bucket_shingles(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], width)
        doc_ids = batch["doc_id"].to_numpy()
        shingles = arrays.flatten_values(shingle_sets)
        offsets = arrays.get_offsets(shingle_sets)
        is_shared = arrays.is_duplicated(shingles)
        profile_columns = [
            doc_ids,
            np.diff(offsets),
            *compute_fingerprints(shingle_sets),
            arrays.reduce_rows(is_shared, offsets),
        ]
        distinct_shingles = np.concatenate(
            [shingles[~is_shared], pc.unique(shingles[is_shared])]
        )
        shingle_doc_ids = np.full(len(distinct_shingles), MULTIPLE_DOCS_SENTINEL)
        shingle_doc_ids[: len(shingles) - is_shared.sum()] = np.repeat(
            doc_ids, np.diff(offsets)
        )[~is_shared]
        yield _serialize_buckets(
            _BucketedColumns(
                distinct_shingles,
                buckets,
                tokens=(distinct_shingles >> 32).astype(np.int32),
                holders=shingle_doc_ids,
            ),
            _BucketedColumns(
                arrays.mix_hash(doc_ids),
                buckets,
                profiles=np.rec.fromarrays(profile_columns, dtype=PROFILE_DTYPE),
            ),
        )


def _count_shared_shingles(parcels: pa.Table, buckets: int) -> pa.Table:
    """Count each document's shingles that are shared only with other blocks, and pass the profiles through."""
    doc_ids = _deserialize_column(parcels, "holders", np.int64)[
        arrays.is_duplicated(_deserialize_column(parcels, "tokens", np.int32))
    ]
    shared_counts = np.rec.fromarrays(
        np.unique(doc_ids[doc_ids != MULTIPLE_DOCS_SENTINEL], return_counts=True),
        dtype=SHARED_COUNT_DTYPE,
    )
    profiles = _deserialize_column(parcels, "profiles", PROFILE_DTYPE)
    bucketed_counts = _BucketedColumns(
        arrays.mix_hash(shared_counts["doc_id"]), buckets, credits=shared_counts
    )
    return pa.table(
        _serialize_buckets(
            bucketed_counts,
            _BucketedColumns(
                arrays.mix_hash(profiles["doc_id"]), buckets, profiles=profiles
            ),
        )
    )


def _merge_shared_counts(parcels: pa.Table) -> pa.Table:
    """Return one profile per ``doc_id``, with its shared counts summed and its input row count in ``rows``."""
    profiles, shared_counts = _deserialize_column(
        parcels, "profiles", PROFILE_DTYPE
    ), _deserialize_column(parcels, "credits", SHARED_COUNT_DTYPE)
    profiles = profiles[
        np.lexsort([profiles[FINGERPRINT_COLUMNS[0]], -profiles["size"]])
    ]
    doc_ids, first_indices, row_counts = np.unique(
        profiles["doc_id"], return_index=True, return_counts=True
    )
    deduplicated = {name: profiles[name][first_indices] for name in PROFILE_DTYPE.names}
    # A doc_id equal to the sentinel gets no cross-block counts, so all its shingles must be treated as shared.
    shared_totals = np.where(doc_ids == MULTIPLE_DOCS_SENTINEL, deduplicated["size"], 0)
    for records in (profiles, shared_counts):
        np.add.at(
            shared_totals,
            np.searchsorted(doc_ids, records["doc_id"]),
            records["shared"].astype(np.int64),
        )
    return pa.table(deduplicated | {"shared": shared_totals, "rows": row_counts})


def compute_fingerprints(shingle_sets: pa.ListArray) -> list[np.ndarray]:
    """Compute two 64-bit hash sums per set, which together form its fingerprint."""
    hashes = (
        arrays.mix_hash(arrays.flatten_values(shingle_sets), seed)
        for seed in range(len(FINGERPRINT_COLUMNS))
    )
    return [
        arrays.reduce_rows(values, arrays.get_offsets(shingle_sets)).view(np.int64)
        for values in hashes
    ]


def profile_documents(texts: DataFrame, width: int) -> DataFrame:
    """Return the shingle set ``size``, fingerprint and an upper bound on ``shared`` shingles for each ``doc_id``.

    Only 32 bits of each shingle hash are shuffled. Bucket size stays constant as the corpus grows, so collisions
    falsely mark about one shingle in several thousand as shared. There are no false negatives.
    """
    text_bytes = texts.agg(F.sum(octet_length("text") + PROFILE_BYTES)).first()[0] or 0
    buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        text_bytes // (BYTES_PER_WORD * SHINGLES_PER_GROUP),
    )
    schema = "bucket bigint, tokens binary, holders binary, profiles binary"
    by_shingle = texts.mapInArrow(
        lambda batches: _bucket_shingles(batches, width, buckets), schema
    )
    by_document = _group_evenly(by_shingle, "bucket", buckets).applyInArrow(
        lambda parcels: _count_shared_shingles(parcels, buckets),
        "bucket bigint, credits binary, profiles binary",
    )
    schema = ", ".join(f"{name} bigint" for name in (*PROFILE_DTYPE.names, "rows"))
    return _group_evenly(by_document, "bucket", buckets).applyInArrow(
        _merge_shared_counts, schema
    )


def _build_frequency_requests(block: pa.Table, buckets: int) -> pa.Table:
    tokens, counts = np.unique(
        arrays.flatten_values(block["shingles"].combine_chunks()), return_counts=True
    )
    requests = pa.table(
        _serialize_buckets(
            _BucketedColumns(
                tokens, buckets, tokens=tokens, counts=counts.astype(np.int32)
            )
        )
    )
    return requests.append_column("block", pa.repeat(block["block"][0], len(requests)))


def _resolve_frequency_requests(parcels: pa.Table) -> pa.Table:
    """Return the global frequencies of each requesting block's tokens, omitting tokens that occur in only one set."""
    tokens = _deserialize_column(parcels, "tokens", np.int64)
    token_ids = pa.array(tokens).dictionary_encode().indices.to_numpy()
    doc_freqs = np.bincount(
        token_ids, _deserialize_column(parcels, "counts", np.int32)
    ).astype(np.int64)[token_ids]
    offsets = arrays.lengths_to_offsets(doc_freqs > 1)[
        arrays.lengths_to_offsets(pc.binary_length(parcels["tokens"]).to_numpy() // 8)
    ]
    packed = (
        arrays.to_binary_array(values[doc_freqs > 1], offsets)
        for values in (tokens, doc_freqs)
    )
    return pa.table([parcels["block"], *packed], ["asker", "tokens", "totals"])


def _order_by_frequency(
    block: pa.Table, responses: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    shingle_sets = block["shingles"].combine_chunks()
    indices = pc.index_in(
        shingle_sets.flatten(),
        pa.array(_deserialize_column(responses, "tokens", np.int64)),
    )
    shared_tokens = arrays.filter_values(
        shingle_sets, indices.is_valid().to_numpy(zero_copy_only=False)
    )
    doc_freqs = _deserialize_column(responses, "totals", np.int64)[
        indices.drop_null().to_numpy()
    ]
    offsets = arrays.get_offsets(shared_tokens)
    # The sort is stable and the sets are already sorted, so frequency ties break the same way in every set.
    rarest_first = arrays.flatten_values(shared_tokens)[
        np.lexsort([doc_freqs, arrays.get_parent_indices(offsets)])
    ]
    sizes = np.diff(arrays.get_offsets(shingle_sets))
    unique_counts = sizes - np.diff(offsets)
    prefix_lengths = np.maximum(similarity.prefix_length(sizes) - unique_counts, 0)
    min_hashes = [
        arrays.reduce_rows(arrays.mix_hash(rarest_first, seed), offsets, np.minimum)
        for seed in (1, 2)
    ]
    entries = {
        "doc_id": block["doc_id"],
        "size": sizes,
        "oddness": unique_counts / sizes,
        "min_hashes": arrays.to_list_array(
            2 * np.arange(len(shingle_sets) + 1),
            np.column_stack(min_hashes).view(np.int64).ravel(),
        ),
        "prefix": arrays.to_list_array(
            arrays.lengths_to_offsets(prefix_lengths),
            rarest_first[arrays.concat_ranges(offsets[:-1], prefix_lengths)],
        ),
        "indexed": similarity.index_length(sizes) - unique_counts,
        "shingles": shingle_sets,
    }
    return pa.table(entries).filter(prefix_lengths > 0)


def build_frequency_prefixes(
    shingle_sets: DataFrame, total_shingles: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return the sets that could have a match, each with its ``prefix`` in ascending document frequency order.

    Tokens unique to a set sort first. They count towards the prefix length but are omitted from ``prefix``, and
    ``oddness`` is their fraction of the set. Similar sets usually have the same ``min_hashes``. In a matching pair,
    the first common token is among the first ``indexed`` tokens of the smaller set's prefix.
    """
    num_groups = max(
        shingle_sets.sparkSession.sparkContext.defaultParallelism,
        total_shingles // SHINGLES_PER_GROUP,
    )
    blocks = shingle_sets.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(num_groups))
    ).groupBy("block")
    requests = blocks.applyInArrow(
        lambda block: _build_frequency_requests(block, num_groups),
        "bucket bigint, tokens binary, counts binary, block bigint",
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _resolve_frequency_requests, "asker bigint, tokens binary, totals binary"
    )
    return blocks.cogroup(responses.groupBy("asker")).applyInArrow(
        lambda block, block_responses: _order_by_frequency(
            block, block_responses, similarity
        ),
        "doc_id bigint, size bigint, oddness double, min_hashes array<bigint>, prefix array<bigint>, "
        "indexed bigint, shingles array<bigint>",
    )
