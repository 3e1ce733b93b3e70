"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingle multisets (bags).

Exact duplicates are collapsed first. Texts whose BagMinHash signatures match on a band share an LSH bucket, and
each is verified against the bucket's representative (its hub) by exact bag overlap. This resolves most buckets with
one comparison per member. If a bucket's other members are still in different components, an exact prefix filter
(Xiao et al., "Efficient similarity joins for near duplicate detection", 2008) selects the remaining candidates,
which are compared in tiles of bounded size. This avoids both capping bucket sizes and generating all pairs.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkledger.llm.corpus import (
    join_results,
    map_texts,
    row_key,
    text_or_empty,
    document_struct,
)
from inkledger.llm.kernels.bagminhash import Bags, band_keys, signatures
from inkledger.llm.kernels.overlaps import find_spanning_edges
from inkledger.llm.kernels.ragged import to_list_array, lengths_to_offsets
from inkledger.llm.kernels.texts import Texts
from inkledger.operators.combine import union_by_name
from inkledger.operators.graph import label_components
from inkledger.operators.skew import shuffle_join, salted_join
from inkledger.sources.workspace import (
    CountedFrame,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release_materialized,
)

# Target units (bag elements) per tile side. Each bag counts as at least 256 units, so a side has up to about 1,024 bags.
BLOCK_UNITS = 1 << 18
_MIN_UNITS = 256

# Candidate pairs per replica of a hub's bag. Replication spreads the join for skewed hubs.
_PAIRS_PER_COPY = 64

# Prevents floating-point rounding from excluding a pair exactly at the threshold.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts match if their bags of ``shingle_words``-word shingles have a similarity of at least ``threshold``.
    With the defaults, LSH misses a pair exactly at the threshold with a probability of about 1 in 20 million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4

    @property
    def share_needed(self) -> float:
        """Minimum overlap for two bags to match, as a fraction of their combined weight."""
        return self.threshold / (1 + self.threshold)


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, unique ``row`` ID, text ``digest``, total ``weight`` and LSH ``buckets``."""
    shingle_size = config.shingle_words
    num_bands = config.bands
    num_hashes = config.bands * config.band_rows

    def hash_batch(texts: Texts) -> tuple:
        bags = Bags.of_shingles(texts, shingle_size)
        bucket_keys = band_keys(signatures(bags, num_hashes), num_bands)
        return bags.totals(), to_list_array(
            bucket_keys.ravel(), num_bands * np.arange(texts.n_texts + 1)
        )

    identity = F.struct(
        row_key(), F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    ).alias("identity")
    hashed_df = map_texts(
        docs, identity, hash_batch, "weight long, buckets array<long>"
    )
    signatures_df = hashed_df.select(
        "identity.*", F.monotonically_increasing_id().alias("row"), "weight", "buckets"
    )
    return materialize(signatures_df, "signatures")


def _deduplicate_texts(rows: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct text, with the ``key`` of the row that has the lowest document ID."""
    key = F.struct(
        F.min("key.doc_id").alias("doc_id"),
        F.min("key.fingerprint").alias("fingerprint"),
    )
    texts_df = rows.groupBy("digest", "weight", "buckets").agg(
        F.coalesce(F.min_by("row", "key.doc_id"), F.min("row")).alias("node"),
        key.alias("key"),
        F.count("*").alias("copies"),
    )
    return materialize(texts_df, "distinct-texts")


def _find_bucket_members(texts_df: DataFrame) -> CountedFrame:
    """Return the members of every bucket that contains more than one text.

    The member with the lowest weight is chosen as the hub because it has the least unique content.
    """
    rank = F.shiftleft("weight", 32) + F.pmod("key.fingerprint", 2**32)
    members = texts_df.select(
        "node", "weight", rank.alias("rank"), F.explode("buckets").alias("bucket")
    )
    buckets_df = members.groupBy("bucket").agg(
        F.min_by("node", "rank").alias("hub"),
        F.min("weight").alias("hub_weight"),
        F.count("*").alias("size"),
    )
    shared_buckets = materialize_with_count(
        buckets_df.where(F.col("size") > 1).drop("size"), "shared-buckets"
    )
    joined_df = salted_join(
        members.drop("rank"),
        shared_buckets.rows,
        ["bucket"],
        ["node"],
        few_rows=shared_buckets.at_most,
    )
    return materialize_with_count(joined_df, "bucket-members")


def _build_shingle_bags(
    docs: DataFrame, texts_df: DataFrame, members: DataFrame, shingle_size: int
) -> DataFrame:
    """Return the shingle bag (``units``) of every ``node`` that shares a bucket."""

    def compute_units(texts: Texts) -> tuple:
        bags = Bags.of_shingles(texts, shingle_size)
        return (
            to_list_array(
                bags.units().view(np.int64), lengths_to_offsets(bags.totals())
            ),
        )

    candidates_df = shuffle_join(
        texts_df.select("node", "key"), members.select("node").distinct(), ["node"]
    )
    candidates = materialize_with_count(candidates_df, "candidates")
    joined_df = join_results(
        docs.select(row_key(), text_or_empty().alias("text")),
        candidates.rows,
        candidates.at_most,
    )
    distinct_df = joined_df.select("node", "text").distinct()
    return materialize(
        map_texts(distinct_df, F.col("node"), compute_units, "units array<long>"),
        "bags",
    )


def _find_hub_edges(
    members: DataFrame, bags_df: DataFrame, config: SimilarityConfig
) -> CountedFrame:
    """Return the (``node``, ``hub``) pairs that meet the similarity threshold."""
    passes_length_filter = (
        config.threshold * F.col("weight") <= F.col("hub_weight") + _TOLERANCE
    )
    candidates_df = members.where(
        (F.col("node") != F.col("hub")) & passes_length_filter
    )
    pairs = materialize_with_count(
        candidates_df.select("node", "hub").distinct(), "pairs"
    )
    if not pairs.at_most:
        return pairs
    replica_counts_df = pairs.rows.groupBy("hub").agg(
        F.ceil(F.count("*") / _PAIRS_PER_COPY).alias("copies")
    )
    pairs_df = salted_join(
        pairs.rows, replica_counts_df, ["hub"], ["node"], few_rows=pairs.at_most
    )
    node_bags_df = join_results(bags_df, pairs_df, pairs.at_most, on="node").withColumn(
        "copy", F.pmod(F.xxhash64("node"), "copies")
    )
    hub_bags_df = join_results(
        bags_df.toDF("hub", "hub_units"), replica_counts_df, pairs.at_most, on="hub"
    ).select(
        "hub",
        "hub_units",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"),
    )
    joined_df = shuffle_join(node_bags_df, hub_bags_df, ["hub", "copy"])
    overlap = F.size(F.array_intersect("units", "hub_units"))
    min_overlap = config.share_needed * (F.size("units") + F.size("hub_units"))
    return materialize_with_count(
        joined_df.where(overlap >= min_overlap - _TOLERANCE).select("node", "hub"),
        "links",
    )


def _join_component_labels(
    rows: DataFrame, labels: CountedFrame, salt_col: str
) -> DataFrame:
    labelled_df = salted_join(
        rows.drop("component"),
        labels.rows,
        ["node"],
        [salt_col],
        "left",
        labels.at_most,
    )
    return labelled_df.withColumn("component", F.coalesce("component", "node"))


def _has_multiple_components() -> Column:
    return (F.min("component") < F.max("component")).alias("mixed")


def _find_unresolved_members(
    members: CountedFrame, labels: CountedFrame
) -> CountedFrame:
    """Return ``node`` and ``component`` for members that may still have an undetected match within a bucket."""
    non_hubs_df = _join_component_labels(
        members.rows.where(F.col("node") != F.col("hub")), labels, "bucket"
    )
    mixed_buckets_df = (
        non_hubs_df.groupBy("bucket").agg(_has_multiple_components()).where("mixed")
    )
    unresolved_df = salted_join(
        non_hubs_df,
        mixed_buckets_df,
        ["bucket"],
        ["node"],
        few_rows=members.at_most // 3,
    )
    return materialize_with_count(
        unresolved_df.select("node", "component").distinct(), "unsettled"
    )


def _prefixes(
    bags_df: DataFrame, nodes: CountedFrame, config: SimilarityConfig
) -> CountedFrame:
    """Build the prefix index, keyed by the rarest units that each node shares with other components.

    If two bags match, their rarest common unit appears in both prefixes. ``spare`` is the number of shared units
    from an entry's position onwards, minus the overlap required to match a bag of equal weight. A text that
    shares boilerplate but is mostly unique gets no entries.
    """
    node_bags_df = join_results(bags_df, nodes.rows, nodes.at_most, on="node")
    units_df = (
        node_bags_df.withColumn("weight", F.size("units"))
        .withColumn("unit", F.explode("units"))
        .drop("units")
    )
    unit_counts_df = units_df.groupBy("unit").agg(
        F.count("*").alias("holders"), _has_multiple_components()
    )
    shared_units = materialize_with_count(
        unit_counts_df.where("mixed").drop("mixed"), "shared-units"
    )
    joined_df = salted_join(
        units_df, shared_units.rows, ["unit"], ["node"], "left", shared_units.at_most
    )
    by_frequency = F.sort_array(
        F.collect_list(
            F.when(F.col("holders").isNotNull(), F.struct("holders", "unit"))
        )
    )
    sorted_units_df = joined_df.groupBy("node", "component", "weight").agg(
        by_frequency["unit"].alias("units"), F.count("holders").alias("shared")
    )
    prefix_length = F.greatest(
        F.floor(F.col("shared") - config.threshold * F.col("weight") + 1 + _TOLERANCE),
        F.lit(0),
    )
    entries_df = sorted_units_df.select(
        "*",
        F.posexplode(F.slice("units", 1, prefix_length.cast("int"))).alias(
            "skipped", "unit"
        ),
    )
    overlap_margin = (
        F.col("shared")
        - F.col("skipped")
        - 2 * config.share_needed * F.col("weight")
        + _TOLERANCE
    )
    return materialize_with_count(
        entries_df.select("unit", "node", "component", overlap_margin.alias("spare")),
        "prefixes",
    )


def _build_candidate_neighbourhoods(prefix_index: CountedFrame) -> CountedFrame:
    """Assign each candidate ``node`` to a ``neighbourhood`` that contains all of its potential matches."""
    unit_stats_df = prefix_index.rows.groupBy("unit").agg(
        F.max_by("node", "spare").alias("hub"),
        F.max("spare").alias("most_spare"),
        _has_multiple_components(),
    )
    # Positional filter: two nodes can match only if their ``spare`` values sum to at least zero.
    candidate_units_df = unit_stats_df.where(
        F.col("mixed") & (F.col("most_spare") >= 0)
    )
    candidates_df = salted_join(
        prefix_index.rows,
        candidate_units_df,
        ["unit"],
        ["node"],
        few_rows=prefix_index.at_most // 2,
    )
    components = label_components(
        candidates_df.where(F.col("spare") + F.col("most_spare") >= 0)
    )
    return CountedFrame(
        components.rows.withColumnRenamed("component", "neighbourhood"),
        components.at_most,
    )


def _compute_grid_sizes(nodes_df: DataFrame) -> DataFrame:
    """Compute the tile grid dimensions for each neighbourhood.

    ``columns`` is the number of blocks needed for all nodes, and ``rows`` for those outside the largest component.
    """
    total_units = F.sum(F.greatest(F.size("units"), F.lit(_MIN_UNITS))).alias("size")
    grids_df = (
        nodes_df.groupBy("neighbourhood", "component")
        .agg(total_units)
        .groupBy("neighbourhood")
        .agg(
            F.max_by("component", "size").alias("largest"),
            F.ceil((F.sum("size") - F.max("size")) / BLOCK_UNITS).alias("rows"),
            F.ceil(F.sum("size") / BLOCK_UNITS).alias("columns"),
        )
    )
    return grids_df.where(F.col("rows") > 0)


def _find_edges_by_tile(
    nodes_df: DataFrame, num_grid_rows: Column, min_overlap_ratio: float
) -> DataFrame:
    """Replicate each node across its grid column and its grid row, if any, then find spanning edges per tile."""
    node_hash = F.xxhash64("node")
    tolerance = _TOLERANCE
    row = F.pmod(node_hash, "rows")
    column = F.pmod(node_hash, "columns")
    column_tiles = F.sequence(column, num_grid_rows * F.col("columns") - 1, "columns")
    row_tiles = F.sequence(row * F.col("columns"), (row + 1) * F.col("columns") - 1)
    has_row = (F.col("component") != F.col("largest")) & (row < num_grid_rows)
    tile = F.explode(
        F.when(has_row, F.array_union(column_tiles, row_tiles)).otherwise(column_tiles)
    )
    tiles = nodes_df.select(
        "neighbourhood", tile.alias("tile"), "node", "units"
    ).groupBy("neighbourhood", "tile")
    return tiles.applyInArrow(
        lambda bags: find_spanning_edges(bags, min_overlap_ratio, tolerance),
        "node long, hub long",
    )


def _resolve_neighbourhoods(
    neighbourhoods: CountedFrame,
    bags_df: DataFrame,
    labels: CountedFrame,
    config: SimilarityConfig,
) -> CountedFrame:
    """Find all matches within each neighbourhood and return the updated component labels.

    The first pass uses only the first row of tiles. That fully resolves small neighbourhoods and merges a large
    group of near-duplicates at linear cost. The second pass compares only the nodes still outside the largest
    component against all other nodes.
    """
    members = join_results(
        bags_df, neighbourhoods.rows, neighbourhoods.at_most, on="node"
    )
    for num_grid_rows in (F.lit(1), F.col("rows")):
        nodes_df = _join_component_labels(members, labels, "neighbourhood")
        grids_df, metrics = materialize_with_metrics(
            _compute_grid_sizes(nodes_df),
            "grids",
            count=F.count("*"),
            most_rows=F.max("rows"),
        )
        grid_nodes_df = salted_join(
            nodes_df, grids_df, ["neighbourhood"], ["node"], few_rows=metrics["count"]
        )
        edges_df = _find_edges_by_tile(
            grid_nodes_df, num_grid_rows, config.share_needed
        )
        labels = label_components(
            union_by_name([labels.rows.withColumnRenamed("component", "hub"), edges_df])
        )
        if (metrics["most_rows"] or 0) <= 1:
            break
        members = grid_nodes_df.where(F.col("rows") > 1).select(members.columns)
    return labels


def _cluster_texts(
    docs: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> CountedFrame:
    members = _find_bucket_members(texts_df)
    bags_df = _build_shingle_bags(docs, texts_df, members.rows, config.shingle_words)
    labels = label_components(_find_hub_edges(members.rows, bags_df, config).rows)
    unresolved = _find_unresolved_members(members, labels)
    release_materialized(members.rows)
    if unresolved.at_most:
        neighbourhoods = _build_candidate_neighbourhoods(
            _prefixes(bags_df, unresolved, config)
        )
        if neighbourhoods.at_most:
            labels = _resolve_neighbourhoods(neighbourhoods, bags_df, labels, config)
    release_materialized(bags_df)
    return labels


def _classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign every row to a cluster and return its ``key``, ``class_id``, ``class_size`` and ``kept`` flag."""
    signatures_df = _compute_signatures(docs, config)
    texts_df = _deduplicate_texts(signatures_df)
    labelled_df = _join_component_labels(
        texts_df, _cluster_texts(docs, texts_df, config), "digest"
    )
    # Rank by ID (nulls last), then by text fingerprint, so the retained row does not depend on input order.
    rank = F.struct(F.col("key.doc_id").isNull(), "key")
    cluster_stats_df = labelled_df.groupBy("component").agg(
        F.min("key.doc_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min_by("node", rank).alias("keeper"),
    )
    clusters = materialize_with_count(
        cluster_stats_df.where(F.col("class_size") > 1), "classes"
    )
    clustered_df = salted_join(
        labelled_df, clusters.rows, ["component"], ["node"], few_rows=clusters.at_most
    )
    members = materialize_with_count(
        clustered_df.select("digest", "class_id", "class_size", "keeper"),
        "class-members",
    )
    release_materialized(texts_df, clusters.rows)
    return salted_join(
        signatures_df.drop("buckets"),
        members.rows,
        ["digest"],
        ["row"],
        "left",
        members.at_most,
    ).select(
        "key",
        F.coalesce("class_id", "key.doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.coalesce("keeper", "row") == F.col("row")).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each row.

    A cluster is a connected component of matching texts. Its ``class_id`` is its lowest document ID, and only that
    row is marked ``kept``. Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than a
    shingle counts as one shingle, so all texts without words, including nulls, form one cluster. Identical rows
    count as duplicates, of which at most one is kept. Null IDs sort last, and a cluster with only null IDs has a
    null ``class_id``. Empty input returns no rows.
    """
    return _classes(docs, config).select("key.doc_id", "class_id", "class_size", "kept")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as ``kept``, with all their original columns."""
    duplicates_df = _classes(docs, config).where(F.col("class_size") > 1)
    key_flags_df = duplicates_df.groupBy("key").agg(
        F.bool_or("kept").alias("keeps_one"), F.bool_and("kept").alias("keeps_all")
    )
    affected_keys_df, metrics = materialize_with_metrics(
        key_flags_df.where(~F.col("keeps_all")),
        "dropped-rows",
        keys=F.count("*"),
        repeated=F.count_if("keeps_one"),
    )
    flagged_df = join_results(
        docs.select(row_key(), document_struct()),
        affected_keys_df,
        metrics["keys"],
        "left",
    )
    retained_dfs = [flagged_df.where(F.col("keeps_one").isNull())]
    if metrics["repeated"]:
        retained_dfs.append(flagged_df.where("keeps_one").dropDuplicates(["key"]))
    return union_by_name(retained_dfs).select("document.*")
