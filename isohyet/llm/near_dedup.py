"""Near-duplicate clustering: BagMinHash LSH generates candidates, and exact weighted Jaccard verifies them.

Exact duplicates are collapsed to one representative first. LSH buckets with the same minimum id, their *hub*, are
merged into one candidate group, so a text is shuffled once per hub rather than once per band. Candidate groups are
compared in blocks of bounded size, and each block emits a spanning forest of its edges, never all pairs.

Group sizes are not capped. If a group spans several blocks and is not yet a single cluster, as with templated pages,
an exact prefix filter regroups its texts by their rarest shingles. Cross-block comparisons run only in groups that
are still large after that, and only where a pair of texts could still add an edge.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.llm.bag_minhash import compute_signatures
from isohyet.llm.frames import (
    HASH_JOIN,
    Columns,
    hint_shuffle_join,
    map_shards,
    select_doc_bodies,
    packed,
    join_results,
)
from isohyet.llm.id_filter import IdTable
from isohyet.llm.prefix_filter import build_prefix_groups
from isohyet.llm.text import (
    hash_words,
    mix64,
    positions_in_groups,
    run_starts,
    window_hashes,
)
from isohyet.operators.components import connected_components
from isohyet.operators.hot_keys import salted_join
from isohyet.sources.tasks import Record, map_records
from isohyet.sources.workspace import ScratchFolder

Bag = tuple[np.ndarray, np.ndarray]

_SIGNATURE_BATCH_SIZE = 1 << 16
_COMPARISON_BATCH_SIZE = 64
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their lower-case word shingle counts is at least
    ``threshold``. With the default banding, a pair at 0.8 shares a bucket with probability 0.99995. A block holds
    about ``block_docs`` texts, or fewer if they have more than ``block_shingles`` shingles in total.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    block_docs: int = 512
    block_shingles: int = 500_000

    def bag(self, body: bytes) -> Bag:
        """Return shingle hashes and their counts. Short texts, including empty ones, are padded to one shingle."""
        words = (
            body.lower()
            if body.isascii()
            else body.decode(errors="replace").lower().encode()
        ).split()
        words += [b""] * (self.shingle_words - len(words))
        return np.unique(
            window_hashes(hash_words(words), self.shingle_words), return_counts=True
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, the minimum id in the document's connected component, and ``is_duplicate`` if the ids differ.

    Null and empty texts are duplicates of each other. Rows with the same id share a cluster, but that alone does not
    flag them as duplicates. A row with a null id has no cluster.
    """
    with ScratchFolder(docs.sparkSession) as scratch:
        _, duplicates = _cluster_texts(select_doc_bodies(docs), similarity, scratch)
        duplicates = IdTable(duplicates, ScratchFolder(docs.sparkSession))

    def derive_columns(duplicate: Column) -> dict[str, Column]:
        return {
            "class_id": F.coalesce(duplicate.class_id, "doc_id"),
            "is_duplicate": duplicate.isNotNull(),
        }

    candidates, unmatched = duplicates.split(docs)
    defaults = derive_columns(F.lit(None).cast("struct<class_id: long>"))
    return join_results(candidates, duplicates.for_join(), derive_columns).unionByName(
        unmatched.withColumns(defaults)
    )


def without_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row for the minimum id of each cluster (see :func:`cluster_near_duplicates`).

    All rows with a null id are kept. The input columns are preserved, whatever their names. Apart from Bloom filter
    false positives, only near-duplicates and rows with a repeated id are shuffled.
    """
    with ScratchFolder(docs.sparkSession) as scratch:
        ids, duplicates = _cluster_texts(select_doc_bodies(docs), similarity, scratch)
        drop_flags = ids.selectExpr("doc_id", "false AS goes").union(
            duplicates.selectExpr("doc_id", "true")
        )
        flags_by_id = drop_flags.groupBy("doc_id").agg(
            *exprs("bool_or(goes) AS goes", "count(*) AS n_marks")
        )
        dedup_ids = IdTable(
            flags_by_id.where("n_marks > 1").drop("n_marks"),
            ScratchFolder(docs.sparkSession),
        )

    rows = packed(docs, "doc_id")
    candidates, unmatched = dedup_ids.split(rows.where("doc_id IS NOT NULL"))
    retained = (
        candidates.join(dedup_ids.for_join(), "doc_id", "left")
        .where("goes IS NOT TRUE")
        .drop("goes")
    )
    return (
        unmatched.union(retained.dropDuplicates(["doc_id"]))
        .union(rows.where("doc_id IS NULL"))
        .select("given.*")
    )


def _cluster_texts(
    texts: DataFrame, similarity: SimilarityConfig, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame]:
    """Return the ``doc_id`` of every text, and the ``class_id`` of each id that is not its cluster's minimum."""
    signatures = scratch.keep(_compute_lsh_buckets(texts, similarity))
    originals = scratch.keep(
        signatures.groupBy("digest").agg(
            *exprs("min(doc_id) AS original", "count(*) AS count")
        )
    )
    representatives = signatures.join(
        originals.selectExpr("original AS doc_id"), "doc_id", "left_semi"
    )
    members = scratch.keep(_build_candidate_groups(representatives, scratch))
    candidate_ids = IdTable(
        members.selectExpr("explode(array(hub, doc_id)) AS doc_id").distinct(), scratch
    )
    texts = scratch.keep(candidate_ids.concerned(texts).distinct())
    roots = _link_candidates(members, texts, similarity, scratch).withColumnRenamed(
        "node", "original"
    )
    duplicated = originals.join(roots, "original", "left").where(
        "count > 1 OR root IS NOT NULL"
    )
    clusters = scratch.keep(
        duplicated.selectExpr("digest", "count", "coalesce(root, original) AS class_id")
    )
    clustered = salted_join(
        signatures.select("doc_id", "digest"), clusters, ["digest"], "doc_id", scratch
    )
    assignments = clustered.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    return signatures.select("doc_id"), assignments.where("class_id != doc_id")


def _compute_lsh_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle count, a digest of its shingle bag, and one LSH bucket per band."""
    n_hashes = similarity.bands * similarity.band_rows

    def hash_bags(doc_ids: pa.Array, bags: list[Bag]) -> pa.RecordBatch:
        indexed_hashes = compute_signatures(bags, n_hashes).view(np.uint32) + (
            np.arange(n_hashes, dtype=np.uint64) << np.uint64(32)
        )
        buckets = (
            mix64(indexed_hashes)
            .reshape(len(bags), similarity.bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )
        digests = [
            xxhash.xxh3_128_digest(shingles.tobytes() + counts.tobytes())
            for shingles, counts in bags
        ]
        weights = [counts.sum() for _, counts in bags]
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "weight": weights,
                "digest": digests,
                "buckets": list(buckets),
            }
        )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags, n_buffered = [], 0
            for stop, body in enumerate(batch["body"], 1):
                bags.append(similarity.bag(body.as_py()))
                n_buffered += len(bags[-1][0]) + n_hashes
                if n_buffered >= _SIGNATURE_BATCH_SIZE or stop == len(batch):
                    yield hash_bags(batch["doc_id"][stop - len(bags) : stop], bags)
                    bags, n_buffered = [], 0

    return texts.mapInArrow(
        hash_partition, "doc_id long, weight long, digest binary, buckets array<long>"
    )


def _build_candidate_groups(signatures: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Pair each ``hub``, the minimum id of an LSH bucket, with every other ``doc_id`` in its buckets."""
    entries = signatures.selectExpr("doc_id", "weight", "explode(buckets) AS bucket")
    hubs = entries.groupBy("bucket").agg(
        *exprs("min(doc_id) AS hub", "count(*) AS count")
    )
    shared_buckets = scratch.keep(hubs.where("count > 1"))
    members = salted_join(
        entries, shared_buckets, ["bucket"], "doc_id", scratch, hint=HASH_JOIN
    )
    return members.where("doc_id != hub").select("hub", "doc_id", "weight").distinct()


def _link_candidates(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchFolder,
) -> DataFrame:
    """Verify all candidate groups, and map each matched ``node`` to the ``root`` of its cluster."""

    def merge_clusters(keyed: DataFrame, roots: DataFrame | None) -> DataFrame:
        edges = _verify(keyed, texts, similarity)
        return connected_components(
            edges if roots is None else edges.union(roots.select("node", "root")),
            [],
            scratch,
        )

    def cluster_within_blocks(
        candidates: DataFrame, roots: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        blocks = scratch.keep(_assign_blocks(candidates, ["hub"], similarity, scratch))
        hubs = blocks.selectExpr("hub", "block", "hub AS doc_id").distinct()
        keyed = hubs.unionByName(blocks.select(*hubs.columns)).selectExpr(
            "xxhash64(hub, block) AS key", "doc_id"
        )
        roots = merge_clusters(keyed, roots)
        large_groups = blocks.where("n_blocks > 1").select(*candidates.columns)
        return roots, (
            large_groups
            if large_groups.isEmpty()
            else _find_unresolved_members(large_groups, roots, scratch)
        )

    roots, unresolved = cluster_within_blocks(members, None)
    if unresolved.isEmpty():
        return roots
    shingle_sets = scratch.keep(
        _build_shingle_sets(
            texts.join(unresolved.select("doc_id", "root").distinct(), "doc_id"),
            similarity,
        )
    )
    prefix_groups = scratch.keep(
        build_prefix_groups(shingle_sets, similarity.threshold, scratch)
    )
    if prefix_groups.isEmpty():
        return roots
    roots, unresolved = cluster_within_blocks(prefix_groups, roots)
    return (
        roots
        if unresolved.isEmpty()
        else merge_clusters(
            _unresolved_block_pairs(unresolved, similarity, scratch), roots
        )
    )


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return the members of candidate groups that span several clusters.

    Each row has its own cluster's ``root``, and ``main``, the root of the largest cluster in its group.
    """
    labelled = members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    labelled = scratch.keep(labelled.withColumn("root", F.coalesce("root", "doc_id")))
    cluster_sizes = labelled.groupBy("hub", "root").agg(F.count("*").alias("size"))
    aggregates = (
        "max_by(root, struct(size, root)) AS main",
        "sum(size) AS count",
        "count(*) AS n_classes",
    )
    unresolved_groups = (
        cluster_sizes.groupBy("hub")
        .agg(*exprs(*aggregates))
        .where("n_classes > 1")
        .drop("n_classes")
    )
    return scratch.keep(
        salted_join(
            labelled, scratch.keep(unresolved_groups), ["hub"], "doc_id", scratch
        )
    )


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def to_shingle_set(doc: Record) -> list[Record]:
        return [
            {
                **doc,
                "body": None,
                "elements": _bag_to_set(*similarity.bag(doc["body"])).view(np.int64),
            }
        ]

    return map_records(
        texts, to_shingle_set, "doc_id long, root long, elements array<long>"
    )


def _bag_to_set(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Convert a bag to a set by numbering each shingle's occurrences, which preserves intersection sizes."""
    shingle_indices, occurrences = positions_in_groups(counts)
    return shingles[shingle_indices] + mix64(occurrences.astype(np.uint64))


def _assign_blocks(
    members: DataFrame,
    group_cols: list[str],
    similarity: SimilarityConfig,
    scratch: ScratchFolder,
) -> DataFrame:
    """Hash-partition each group into ``n_blocks`` blocks, and add each member's ``block`` index."""
    blocks_needed = F.greatest(
        F.count("*") / similarity.block_docs,
        F.sum("weight") / similarity.block_shingles,
    )
    sizes = members.groupBy(*group_cols).agg(
        F.ceil(blocks_needed).alias("n_blocks"), F.count("*").alias("count")
    )
    with_sizes = salted_join(
        members,
        scratch.keep(sizes.where("n_blocks > 1")),
        group_cols,
        "doc_id",
        scratch,
        "left",
    )
    return with_sizes.fillna({"n_blocks": 1}).withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "n_blocks")
    )


def _unresolved_block_pairs(
    members: DataFrame, similarity: SimilarityConfig, scratch: ScratchFolder
) -> DataFrame:
    """Assign cross-block comparison keys to the members of large candidate groups.

    Two members share a key if either has ``leads`` set and either is outside the largest cluster. These two flags
    are the bits of a member's ``kind``. Each block holds a single kind, and its members are replicated to every
    block pair it belongs to.
    """
    with_kind = members.withColumn("kind", F.expr("2 * int(leads) + int(root != main)"))
    blocks = scratch.keep(
        _assign_blocks(with_kind, ["hub", "kind"], similarity, scratch)
    )
    block_counts = blocks.groupBy("hub").agg(
        *exprs("collect_set(struct(kind, n_blocks)) AS sides", "count(*) AS count")
    )
    replicated = (
        salted_join(blocks, scratch.keep(block_counts), ["hub"], "doc_id", scratch)
        .selectExpr(
            "*", "explode(filter(sides, other -> (other.kind | kind) = 3)) AS side"
        )
        .selectExpr(
            "*",
            "explode(sequence(side.kind, 4 * side.n_blocks - 1, 4)) AS partner",
            "4 * block + kind AS own",
        )
    )
    return replicated.selectExpr(
        "xxhash64(hub, least(own, partner), greatest(own, partner)) AS key", "doc_id"
    )


def _verify(
    keyed: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the texts under each key, and return a spanning forest of the matching pairs as edges ``a``, ``b``."""

    def find_edges(shard: pa.Table) -> Iterator[Columns]:
        doc_ids, roots = shard["doc_id"].to_numpy(), []
        for start, stop in pairwise([*run_starts(shard["key"].to_numpy()), len(shard)]):
            bags = [similarity.bag(body.as_py()) for body in shard["body"][start:stop]]
            roots.append(
                doc_ids[
                    start
                    + _connected_components(
                        weighted_jaccard(bags) >= similarity.threshold
                    )
                ]
            )
        roots = np.concatenate(roots)
        yield {"a": doc_ids[doc_ids != roots], "b": roots[doc_ids != roots]}

    groups = texts.join(hint_shuffle_join(keyed), "doc_id")
    return map_shards(groups, find_edges, "a long, b long", _COMPARISON_BATCH_SIZE)


def weighted_jaccard(bags: list[Bag]) -> np.ndarray:
    """Return the pairwise weighted Jaccard matrix: the sum of minimum counts over the sum of maximum counts."""
    sizes = np.array([counts.sum() for _, counts in bags])
    # Convert the bags to sets so that intersection sizes can be computed as a matrix product.
    elements = _bag_to_set(*map(np.concatenate, zip(*bags)))
    order = np.argsort(elements)
    doc_freqs = np.diff(run_starts(elements[order]), append=len(order))
    rows = np.repeat(np.arange(len(bags)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    columns, _ = positions_in_groups(doc_freqs[doc_freqs > 1])

    overlap = np.zeros((len(bags), len(bags)))
    n_columns = (doc_freqs > 1).sum()
    step = _MATRIX_CELLS // len(bags)
    for start in range(0, n_columns, step):
        chunk = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((len(bags), min(step, n_columns - start)), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlap += incidence @ incidence.T
    np.fill_diagonal(overlap, sizes)
    return overlap / (sizes[:, None] + sizes - overlap)


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the minimum index in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        (
            new_labels := np.minimum(
                labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
            )
        )
        != labels
    ).any():
        labels = new_labels[new_labels]
    return labels
