"""Near-duplicate detection with SimHash fingerprints (Charikar, STOC 2002).

Finding the groups reads the texts once and never shuffles them. Fingerprints are deduplicated
before the search, so all copies of a text map to a single point in the vantage-point tree.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.documents import DOC_KEY, MAX_ID, doc_key_columns
from daybook.llm.text import apply_to_texts
from daybook.llm.vantage import SHARD_SIZE, find_spanning_edges
from daybook.operators.components import connected_components
from daybook.schemas import BIGINT
from daybook.workspace import stage, stage_and_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a
    shingle counts. A text with fewer than ``shingle_words`` words is a single shingle. A text that
    is null or has no words gets fingerprint 0.
    """

    def hash_text(data: bytes) -> bytes:
        words = data.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(-1, 64)
        return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()

    def hash_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, texts)), ">i8").astype(np.int64)
        )

    return apply_to_texts(hash_batch, text, BIGINT)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in the connected component, and is null only if all of its ids are null. Texts with
    no words share fingerprint 0 and so form one group. Duplicate rows are preserved. No other
    column is read or returned, and empty input produces empty output.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, shard_size)
    component_id = F.nullif(F.col("first.doc"), F.lit(MAX_ID))
    return groups.select("doc_id", "fingerprint", component_id.alias("component_id"))


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group from ``find_near_duplicate_groups``."""
    groups = _assign_groups(docs, shingle_words, max_distance, shard_size)
    canonical_keys = groups.filter(F.struct(*DOC_KEY) == F.col("first")).select(
        *DOC_KEY
    )
    keyed_docs = docs.select(*doc_key_columns(), F.struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(DOC_KEY)
        .join(canonical_keys, list(DOC_KEY), "left_semi")
        .select("row.*")
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's id, ``DOC_KEY`` and fingerprint, and its group's smallest key as ``first``."""
    fingerprinted = stage(
        docs.select(
            "doc_id",
            *doc_key_columns(),
            fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints, count = stage_and_count(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY)).alias("first")
        )
    )
    edges = find_spanning_edges(
        distinct_fingerprints.select("fingerprint"), count, max_distance, shard_size
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    labelled = distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    canonical_keys = labelled.groupBy("component").agg(F.min("first").alias("first"))
    # Stage the aggregate: AQE can split a skewed group in a join of two scans, but not on an aggregate.
    by_fingerprint = (
        labelled.drop("first")
        .join(stage(canonical_keys), "component")
        .drop("component")
    )
    return fingerprinted.join(by_fingerprint, "fingerprint")
