"""Near-duplicate detection using MinHash LSH banding and sequential Bayesian verification.

Candidate pairs are never materialized as rows. Documents that collide in a band are grouped into
tiles of bounded size, and each tile returns one row per document with its component label.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative that shares a bucket is assigned an *anchor*: the document with the most
   collisions among those in its buckets. Documents with the same anchor are partitioned into
   blocks, and each block is verified together with its anchor. This resolves small clusters as
   well as very large clusters of near-identical documents.
3. Buckets that still contain unconnected documents from different blocks are verified one block
   pair at a time, skipping pairs that are already connected.

Anchors and blocks only determine where a pair is compared, not whether it is compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from spinledger.llm.bayes_lsh import BayesLsh
from spinledger.llm.bloom import bloom_filter_rows
from spinledger.llm.frames import (
    WORD_PATTERN,
    checkpoint_and_clean_shuffle,
    select_texts,
    exclude_doc_ids,
)
from spinledger.operators.graphs import connected_components
from spinledger.operators.joins import skew_join

# Approximate block capacity: this many documents, or this many times _TYPICAL_SHINGLES shingles.
BLOCK_DOCS = 1024
_TYPICAL_SHINGLES = 400

_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest_a long, digest_b long, buckets array<long>"
)


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-6,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Each document is represented by its set of ``shingle_words``-word shingles, with A-Z
    lower-cased; a shorter text is a single shingle. Two documents share an edge if the Jaccard
    similarity of their full sets is greater than or equal to ``threshold``. Each edge is missed
    with probability at most ``miss_probability``. ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true for that document.

    Null texts and texts without words have no shingles and match nothing. Duplicate input rows
    produce duplicate output rows. Shingles are compared by 64-bit hashes.
    """
    method = BayesLsh(threshold, shingle_words, miss_probability)
    texts = select_texts(docs)
    sketches = checkpoint_and_clean_shuffle(
        texts.mapInArrow(method.sketch, _SKETCH_SCHEMA)
    )
    sketch_aggs = [first(name).alias(name) for name in ("n_shingles", "buckets")]
    by_digest = sketches.filter("n_shingles > 0").groupBy(*_DIGEST_COLUMNS)
    representatives = checkpoint_and_clean_shuffle(
        by_digest.agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
    )

    edges = _build_edges(_find_candidates(representatives), texts, method, block_docs)
    members = connected_components(edges.toDF("a", "b"))
    min_ids = members.groupBy("component").agg(F.min("node").alias("smallest"))
    doc_components = skew_join(
        members, min_ids, ["component"], "inner"
    ).withColumnRenamed("node", "doc_id")
    component_id = coalesce("smallest", "doc_id")
    digest_components = representatives.join(doc_components, "doc_id", "left").select(
        *_DIGEST_COLUMNS, component_id.alias("smallest")
    )
    return sketches.join(digest_components, _DIGEST_COLUMNS, "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, **options
) -> DataFrame:
    """Keep one row of ``docs``, with all columns, per cluster from ``cluster_near_duplicates``."""

    def find_duplicates() -> DataFrame:
        return cluster_near_duplicates(docs, threshold, **options).filter(~col("kept"))

    # Duplicate rows are combined map-side before the shuffle, which the join can reuse if needed.
    return exclude_doc_ids(docs.dropDuplicates(["doc_id"]), find_duplicates)


def _find_candidates(representatives: DataFrame) -> DataFrame:
    """Return colliding documents with their ``anchor``, shared buckets and bucket leaders."""
    entries = representatives.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    colliding = checkpoint_and_clean_shuffle(
        skew_join(entries, shared_buckets, ["bucket"], "inner")
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.sum("count").alias("collisions"), collect_list("bucket").alias("buckets")
        )
    ).select("doc_id", "n_shingles", "collisions", explode("buckets").alias("bucket"))

    leaders = colliding.groupBy("bucket").agg(
        F.max(struct("collisions", "doc_id")).alias("best")
    )
    bucket_with_leader = struct("bucket", col("best.doc_id").alias("leader"))
    return checkpoint_and_clean_shuffle(
        skew_join(colliding, leaders, ["bucket"], "inner")
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.max("best")["doc_id"].alias("anchor"),
            collect_list(bucket_with_leader).alias("buckets"),
        )
    )


def _build_edges(
    candidates: DataFrame, texts: DataFrame, method: BayesLsh, block_docs: int
) -> DataFrame:
    """Build (``doc_id``, ``label``) edges with the same components as the similarity graph."""
    texts = bloom_filter_rows(texts, candidates, "xxhash64(doc_id)").filter(
        col("text").rlike(WORD_PATTERN)
    )
    # Deduplicate by doc_id so that repeated rows appear only once in a tile.
    texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    # Use an inner join: a semi-join would be pushed below the filter and shuffle every text.
    texts = checkpoint_and_clean_shuffle(
        texts.join(candidates.select("doc_id").distinct(), "doc_id")
    )
    blocked = checkpoint_and_clean_shuffle(
        _with_blocks(candidates, ["anchor"], block_docs)
    )
    anchor_edges = checkpoint_and_clean_shuffle(
        _verify(_assign_anchor_tiles(blocked), texts, method)
    )
    labelled = blocked.join(
        anchor_edges.withColumnRenamed("tile", "block"), ["block", "doc_id"]
    )

    edges = anchor_edges
    if not (
        unresolved := checkpoint_and_clean_shuffle(_filter_unresolved_buckets(labelled))
    ).isEmpty():
        reblocked = checkpoint_and_clean_shuffle(
            _with_blocks(unresolved, ["anchor", "attached"], block_docs)
        )
        edges = edges.unionByName(
            _verify(_assign_cross_block_tiles(reblocked), texts, method)
        )
    return edges.select("doc_id", "label")


def _with_blocks(docs: DataFrame, keys: list[str], block_docs: int) -> DataFrame:
    """Add ``block`` by hash-partitioning each key's documents according to their total size."""
    weighted_count = (
        F.sum(greatest("n_shingles", lit(_TYPICAL_SHINGLES))) / _TYPICAL_SHINGLES
    )
    block_counts = docs.groupBy(*keys).agg(
        ceil(weighted_count / block_docs).alias("parts")
    )
    block = xxhash64(*keys, pmod(xxhash64("doc_id"), "parts"))
    return (
        skew_join(docs, block_counts, keys, "inner")
        .withColumn("block", block)
        .drop("parts")
    )


def _assign_anchor_tiles(blocked: DataFrame) -> DataFrame:
    """Create one tile per block, containing the block's documents and its anchor."""
    member_id = explode(array("doc_id", "anchor")).alias("doc_id")
    assignments = blocked.select(
        col("block").alias("tile"), "anchor", member_id
    ).distinct()
    return assignments.withColumns({"label": col("doc_id"), "side": col("doc_id")})


def _filter_unresolved_buckets(labelled: DataFrame) -> DataFrame:
    """Return documents with only their buckets that span multiple blocks and multiple labels."""
    doc_cols = ["doc_id", "n_shingles", "anchor", "label"]
    entries = labelled.select(*doc_cols, "block", inline("buckets"))
    is_unresolved = (F.min("block") < F.max("block")) & (
        F.min("label") < F.max("label")
    )
    unresolved_buckets = (
        entries.groupBy("bucket").agg(is_unresolved.alias("is_open")).filter("is_open")
    )
    return (
        skew_join(entries, unresolved_buckets, ["bucket"], "inner")
        .groupBy(*doc_cols)
        .agg(collect_set(struct("bucket", "leader")).alias("buckets"))
        .withColumn("attached", col("label") == col("anchor"))
    )


def _assign_cross_block_tiles(blocked: DataFrame) -> DataFrame:
    """Assign each document to the tiles pairing its block with every block in its buckets.

    Pairs within a bucket's core (the documents already connected to its leader) are skipped.
    """
    in_core = col("attached") & (col("anchor") == col("leader"))
    entries = blocked.select("*", inline("buckets")).withColumn("in_core", in_core)
    bucket_blocks = entries.select(
        "bucket", "in_core", col("block").alias("other")
    ).distinct()
    core_flags_to_match = when(col("in_core"), lit([False])).otherwise(
        lit([False, True])
    )
    probes = entries.withColumn("in_core", explode(core_flags_to_match))
    is_diagonal = col("block") == col("other")
    return (
        skew_join(probes, bucket_blocks, ["bucket", "in_core"], "inner")
        .select(
            xxhash64(least("block", "other"), greatest("block", "other")).alias("tile"),
            when(is_diagonal, col("doc_id")).otherwise(col("block")).alias("side"),
            "anchor",
            "doc_id",
            "label",
        )
        .distinct()
    )


def _verify(seats: DataFrame, texts: DataFrame, method: BayesLsh) -> DataFrame:
    """Return the within-tile component ``label`` for each tile assignment in ``seats``.

    A component uses an anchor's label where possible.
    """

    def label_components(tile: pa.Table) -> pa.Table:
        doc_ids = tile["doc_id"].to_numpy()
        tile = tile.take(np.lexsort((doc_ids, doc_ids != tile["anchor"].to_numpy())))
        labels = tile["label"].to_numpy()
        roots = method.link(
            tile["text"].combine_chunks(), labels, tile["side"].to_numpy()
        )
        return pa.table(
            {"tile": tile["tile"], "doc_id": tile["doc_id"], "label": labels[roots]}
        )

    tiles = seats.join(texts, "doc_id").groupBy("tile")
    return tiles.applyInArrow(label_components, "tile long, doc_id long, label long")
