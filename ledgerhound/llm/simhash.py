"""Near-duplicate document detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from ledgerhound.llm.columns import unique_column_name, with_text_fields
from ledgerhound.llm.hamming import FINGERPRINT_BITS, MAX_BUCKET_SIZE, link_fingerprints
from ledgerhound.plans.components import contract_to_stars
from ledgerhound.plans.lineage import stage
from ledgerhound.plans.skew import lookup_join

SHINGLE_WORDS = 3
DISTANCE_BITS = 2
HASH_SEED = 42
LINKS_PER_TASK = 500_000
# Process shingles in chunks so that the uint16 bit counts cannot overflow.
_SHINGLES_PER_CHUNK = 60_000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. The text is split on ASCII whitespace
    and only A-Z is lowercased. Text with too few words forms a single shingle, and text with no words hashes to 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    digests = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while chunk := b"".join(islice(digests, _SHINGLES_PER_CHUNK)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(bit_counts > num_shingles // 2).tobytes(), signed=True
    )


def _link_to_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each non-root node to the minimum node of its local component."""
    edge_batches = [
        np.stack([batch["low"].to_numpy(), batch["high"].to_numpy()])
        for batch in batches
    ]
    if not edge_batches:
        return
    nodes, edges = np.unique(np.hstack(edge_batches), return_inverse=True)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes[parents] != nodes
    yield pa.record_batch(
        {"low": nodes[parents][is_non_root], "high": nodes[is_non_root]}
    )


def _document_key() -> Column:
    """Build the key that identifies and sorts documents: ``doc_id`` (nulls last), with the text hash as tiebreaker."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def _find_duplicate_components(
    docs: DataFrame, shingle_words: int, distance: int, max_bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Fingerprint the documents and find the connected components of near-duplicates.

    Returns two DataFrames: each row's key (``identity``) and ``fingerprint``, and each distinct fingerprint's
    minimum document key (``own``) and component ``root``.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: Iterator[bytes]) -> Iterator[tuple[int]]:
        return ((simhash(text, shingle_words),) for text in texts)

    hashed_docs = with_text_fields(
        docs.select(_document_key().alias("identity"), "text"),
        compute_fingerprints,
        "fingerprint long",
    )
    hashed_docs = stage(hashed_docs.drop("text"))
    # Exact duplicates share a fingerprint, so any number of them collapses to one row here.
    fingerprints = stage(
        hashed_docs.groupBy("fingerprint").agg(F.min("identity").alias("own"))
    )
    edges = stage(
        link_fingerprints(fingerprints.select("fingerprint"), distance, max_bucket_size)
    )
    edges = edges.repartition(edges.count() // LINKS_PER_TASK + 1).mapInArrow(
        _link_to_local_roots, edges.schema
    )
    roots = contract_to_stars(edges).selectExpr("high AS fingerprint", "low AS root")
    fingerprints = stage(
        fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    return hashed_docs, fingerprints


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = DISTANCE_BITS,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` (a long) and ``component_id``, its component's minimum ID.

    Documents are connected, transitively, if the Hamming distance between their fingerprints is at most ``distance``.
    The output has one row per input row, including duplicates. Null texts and texts with no words have fingerprint 0
    and are matched like any other. ``component_id`` is null only if every ID in the component is null.
    """
    hashed_docs, fingerprints = _find_duplicate_components(
        docs, shingle_words, distance, max_bucket_size
    )
    component_ids = fingerprints.groupBy("root").agg(
        F.min("own.doc_id").alias("component_id")
    )
    fingerprint_components = lookup_join(
        fingerprints, component_ids, ["root"], "inner", spread="fingerprint"
    )
    hashed_docs = lookup_join(
        hashed_docs, fingerprint_components, ["fingerprint"], "inner", spread="identity"
    )
    return hashed_docs.select("identity.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = DISTANCE_BITS,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one full row per ``near_duplicate_groups`` component: the one with the smallest ID.

    The texts are shuffled only once, and each task drops its local duplicate rows before the shuffle.
    """
    _, fingerprints = _find_duplicate_components(
        docs, shingle_words, distance, max_bucket_size
    )
    key_col = unique_column_name(docs, "identity")
    row_number_col = unique_column_name(docs, "copy")
    # A string join key needs no cast, so the join can reuse the window's partitioning.
    canonical_keys = fingerprints.groupBy("root").agg(
        to_json(F.min("own")).alias(key_col)
    )
    return (
        docs.withColumn(key_col, to_json(_document_key()))
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(col(row_number_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )
