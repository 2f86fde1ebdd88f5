"""Near-duplicate detection using banded LSH over DartMinHash signatures.

Texts that match on an entire band share a bucket. Two such texts are joined by an edge if the exact
weighted Jaccard similarity of their shingles meets the threshold, and each connected component is a
class. A bucket can hold a large part of the corpus, so its pairs are never fully enumerated:

1. Exact duplicates are removed before bucketing.
2. Each text is verified against its nearest neighbour in a bounded tile of each bucket. This is
   linear in the bucket size and finds nearly all connections.
3. Where a bucket still spans several classes, parity bitmaps give an upper bound on the similarity
   of cross-class pairs in each tile, and only pairs that pass this filter are verified. No bucket
   is capped, and work is spent only on pairs that could change the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessmart.llm.dart_minhash import compute_signatures, weighted_shingles
from accessmart.llm.parity_bitmaps import parity_bitmap, similarity_upper_bounds
from accessmart.llm.rows import pack_rows, join_decisions
from accessmart.llm.texts import decode_texts, list_array, batch_texts
from accessmart.operators.components import connected_components
from accessmart.operators.frames import with_columns_no_pushdown
from accessmart.operators.joins import broadcast_if_small, skew_join
from accessmart.storage.scratch import Scratch, stage

# Maps a tile's similarity bounds, block ids and class ids to a mask of candidate pairs.
PairSelector = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity `s` shares a bucket with probability `1 - (1 - s**band_rows)**bands`: by
    default 0.9993 at 0.8 and 0.999997 at 0.85. `block_size` limits tile size, not recall.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 8
    block_size: int = 128


DEFAULT_SIMILARITY = SimilarityConfig()


def near_duplicate_classes(
    docs_df: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return one row per `doc_id` with its `class_id`, the lowest id in its class.

    `is_duplicate` flags the other members, and `repeats` is the row count for the id. Rows that
    share an id are treated as one document, and null ids are dropped. Case and whitespace are
    normalized, so null, empty and blank texts are duplicates of each other. A text shorter than a
    shingle matches only exact duplicates. Long texts are not truncated, other columns are ignored,
    and empty input gives an empty result.
    """
    texts_df = docs_df.select(
        F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")
    )
    texts_df = texts_df.dropna(subset=["id"])
    with Scratch(docs_df.sparkSession, "near-duplicates") as scratch:
        sketches_df = scratch.stage(_compute_sketches(texts_df, config))
        deduped_df = scratch.stage(
            sketches_df.groupBy("content").agg(
                F.min("id").alias("id"),
                F.first("signature").alias("signature"),
                _count(),
            )
        )
        duplicated_df = deduped_df.filter("count > 1").select(
            "content", F.col("id").alias("b")
        )
        exact_matches_df = skew_join(
            sketches_df.select("id", "content"),
            duplicated_df,
            ["content"],
            counts=deduped_df,
        )
        edges_df = _find_similarity_edges(
            texts_df, deduped_df.select("id", "signature"), config, scratch
        )
        components_df = connected_components(
            edges_df.union(exact_matches_df.select("id", "b"))
        )
        by_class = components_df.groupBy("component")
        classes_df = scratch.stage(by_class.agg(F.min("node").alias("low"), _count()))
        min_ids_df = skew_join(
            components_df,
            classes_df,
            ["component"],
            counts=classes_df,
            row_ids=["node"],
        )
        id_counts_df = sketches_df.groupBy(F.col("id").alias("node")).count()
        class_id = F.coalesce("low", "node")
        result_df = id_counts_df.join(
            min_ids_df.select("node", "low"), "node", "left"
        ).select(
            F.col("node").alias("doc_id"),
            class_id.alias("class_id"),
            (class_id != F.col("node")).alias("is_duplicate"),
            F.col("count").alias("repeats"),
        )
        return stage(result_df, "near-duplicate-classes")


def drop_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one unchanged row for the lowest id in each class, plus rows with a null id."""
    decisions_df = near_duplicate_classes(docs_df, config).filter(
        "is_duplicate OR repeats > 1"
    )
    decisions_df = decisions_df.select(
        F.col("doc_id").alias("key"), "is_duplicate", "repeats"
    )
    flagged_df = join_decisions(
        pack_rows(docs_df, F.col("doc_id").cast("long")), decisions_df, "left"
    )
    return flagged_df.filter("is_duplicate IS NOT TRUE").select("row.*")


def _count() -> Column:
    return F.count("*").alias("count")


def _compute_sketches(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's MinHash `signature` and a `content` hash of its shingles."""

    def sketch_texts(texts: list[str]) -> pa.StructArray:
        shingle_sets = weighted_shingles(texts, config.shingle_words)
        content_hashes = list(map(xxhash.xxh3_128_digest, shingle_sets.units()))
        signatures = list(
            map(
                bytes, compute_signatures(shingle_sets, config.bands * config.band_rows)
            )
        )
        return pa.StructArray.from_arrays(
            [content_hashes, signatures], ["content", "signature"]
        )

    @F.arrow_udf("struct<content: binary, signature: binary>")
    def dart_minhash(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_texts(chunk) for chunk in batch_texts(decode_texts(column))]
        )

    return texts_df.select("id", dart_minhash("text").alias("sketch")).select(
        "id", "sketch.*"
    )


def _compute_shingle_profiles(
    texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute each text's `shingles` (one element per occurrence), `size` and parity `bitmap`."""

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in batch_texts(decode_texts(batch["text"])):
                shingles = weighted_shingles(chunk, config.shingle_words).units()
                sizes = list(map(len, shingles))
                yield pa.record_batch(
                    {
                        "id": batch["id"].slice(offset, len(chunk)),
                        "shingles": list_array(
                            np.concatenate(shingles).view(np.int64), sizes
                        ),
                        "size": sizes,
                        "bitmap": list(map(parity_bitmap, shingles)),
                    }
                )
                offset += len(chunk)

    schema = "id bigint, shingles array<bigint>, size bigint, bitmap binary"
    return texts_df.distinct().mapInArrow(build_profiles, schema)


def _find_similarity_edges(
    texts_df: DataFrame,
    signatures_df: DataFrame,
    config: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return edges `a`-`b` that yield the same components as all similar pairs sharing a bucket."""
    members_df = scratch.stage(_shared_buckets(signatures_df, config, scratch))
    candidate_ids_df = broadcast_if_small(
        scratch.stage(members_df.select("id").distinct())
    )
    profiles_df = scratch.stage(
        _compute_shingle_profiles(
            texts_df.join(candidate_ids_df, "id", "left_semi"), config
        )
    )

    nearest_df = scratch.stage(_nearest_pairs(members_df, profiles_df, config))
    components_df = connected_components(_verify_pairs(nearest_df, profiles_df, config))
    cross_class_df = scratch.stage(
        _cross_class_pairs(members_df, profiles_df, components_df, config, scratch)
    )
    return _verify_pairs(cross_class_df, profiles_df, config).union(components_df)


def _shared_buckets(
    signatures_df: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return each `id` in a multi-member `bucket`, with the bucket's `count` and `first` id."""
    band = F.explode(F.sequence(F.lit(0), F.lit(config.bands - 1))).alias("band")
    band_bytes = F.substring(
        "signature", F.col("band") * config.band_rows + 1, config.band_rows
    )
    banded_df = signatures_df.select("*", band).select(
        "id", F.xxhash64("band", band_bytes).alias("bucket")
    )
    bucket_sizes_df = banded_df.groupBy("bucket").agg(
        _count(), F.min("id").alias("first")
    )
    shared_df = scratch.stage(bucket_sizes_df.filter("count > 1"))
    return skew_join(banded_df, shared_df, ["bucket"], counts=shared_df)


def _block_count(count: Column, config: SimilarityConfig) -> Column:
    return F.ceil(count / config.block_size)


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), num_blocks)


def _nearest_pairs(
    members_df: DataFrame, profiles_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each text with the preceding text in its tile that has the highest similarity bound.

    The bucket's first text is replicated to all of its tiles to connect them.
    """

    def select_nearest(bounds: np.ndarray, *_: np.ndarray) -> np.ndarray:
        return bounds.argmax(1)[:, None] == np.arange(len(bounds))

    num_blocks = _block_count(F.col("count"), config)
    all_tiles_if_first = F.when(
        F.col("id") == F.col("first"), F.sequence(F.lit(0), num_blocks - 1)
    )
    tile = F.explode(
        all_tiles_if_first.otherwise(F.array(_block_id(num_blocks)))
    ).alias("tile")
    tiled_df = members_df.select(
        "*", tile, F.lit(0).alias("block"), F.col("id").alias("class")
    )
    return _pairs_in_tiles(tiled_df, profiles_df, config, select_nearest).distinct()


def _cross_class_pairs(
    members_df: DataFrame,
    profiles_df: DataFrame,
    components_df: DataFrame,
    config: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return candidate pairs that share a bucket but belong to different classes.

    A bucket's largest class is assigned to its last blocks. A tile is a pair of blocks, and tiles
    with both blocks in the largest class are skipped.
    """

    def select_cross_class(
        _: np.ndarray, blocks: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        is_single_block = blocks.min() == blocks.max()
        return (classes[:, None] != classes) & (
            is_single_block | (blocks[:, None] != blocks)
        )

    labelled_df = scratch.stage(
        members_df.filter("count > 2")
        .join(components_df.toDF("id", "component"), "id", "left")
        .select("id", "bucket", F.coalesce("component", "id").alias("class"))
    )
    mixed_buckets_df = scratch.stage(
        labelled_df.groupBy("bucket", "class")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("count"),
            F.max(F.struct("count", "class")).alias("largest"),
        )
        .filter("count > largest.count")
    )
    minor_blocks = _block_count(F.col("count") - F.col("largest.count"), config)
    major_blocks = _block_count(F.col("largest.count"), config)
    in_largest = F.col("class") == F.col("largest.class")
    block = F.when(in_largest, minor_blocks + _block_id(major_blocks)).otherwise(
        _block_id(minor_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, minor_blocks).otherwise(minor_blocks + major_blocks) - 1,
    )
    tiled_df = (
        skew_join(labelled_df, mixed_buckets_df, ["bucket"], counts=mixed_buckets_df)
        .select("*", block.alias("block"), F.explode(partner_blocks).alias("partner"))
        .withColumn(
            "tile",
            F.struct(F.least("block", "partner"), F.greatest("block", "partner")),
        )
    )
    return _pairs_in_tiles(tiled_df, profiles_df, config, select_cross_class)


def _pairs_in_tiles(
    tiled_df: DataFrame,
    profiles_df: DataFrame,
    config: SimilarityConfig,
    selector: PairSelector,
) -> DataFrame:
    """Return pairs `a` > `b` chosen by `selector` in each `tile` that could meet the threshold."""

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *numeric_cols, bitmaps = batch["members"].flatten().flatten()
            ids, blocks, classes, sizes = (column.to_numpy() for column in numeric_cols)
            offsets = np.cumsum([0, *batch["members"].value_lengths().to_pylist()])
            pairs = []
            for tile in map(slice, offsets, offsets[1:]):
                bounds = similarity_upper_bounds(bitmaps[tile].to_pylist(), sizes[tile])
                is_candidate = (bounds >= config.threshold) & selector(
                    bounds, blocks[tile], classes[tile]
                )
                pairs.append(ids[tile][np.argwhere(is_candidate)])
            yield pa.record_batch(list(np.concatenate(pairs).T), ["a", "b"])

    member = F.struct("id", "block", "class", "size", "bitmap")
    return (
        tiled_df.join(profiles_df.drop("shingles"), "id")
        .groupBy("bucket", "tile")
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(generate_pairs, "a bigint, b bigint")
        .distinct()
    )


def _verify_pairs(
    pairs_df: DataFrame, profiles_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the pairs whose exact weighted Jaccard similarity meets the threshold."""
    shingles_df = profiles_df.select("id", "shingles")
    joined_df = pairs_df
    for join_key, other_key in ("ab", "ba"):
        renamed_df = shingles_df.toDF(join_key, f"of_{join_key}")
        counts_df = pairs_df.groupBy(join_key).count()
        joined_df = skew_join(
            joined_df, renamed_df, [join_key], counts=counts_df, row_ids=[other_key]
        )
    intersection_size = F.size(F.array_intersect("of_a", "of_b"))
    overlap_df = with_columns_no_pushdown(
        joined_df,
        {"shared": intersection_size, "total": F.size("of_a") + F.size("of_b")},
    )
    similarity = F.col("shared") / (F.col("total") - F.col("shared"))
    return overlap_df.filter(similarity >= config.threshold).select("a", "b")
