"""Detection of benchmark contamination in documents, using only DataFrame operations.

Each item is searched for with windows of roughly its own length. Its windows are indexed by their
SimHash blocks, and documents are probed every few words. A pair of fingerprints within the Hamming
radius aligns the item with a candidate span of the document, which is verified by the exact
weighted Jaccard similarity of their shingles. Documents are scanned without a shuffle; only spans
that contain enough of the item's words to reach the threshold are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessmart.llm.rows import pack_rows, content_key
from accessmart.llm.simhash import window_fingerprints, with_block_keys
from accessmart.operators.frames import with_columns_no_pushdown, union_all
from accessmart.operators.joins import broadcast_if_small, skew_join
from accessmart.storage.scratch import Scratch, stage

# Items of similar length share a window size, which limits the sizes probed per document.
WINDOW_SIZES = (1, 2, 3, 5, 7, 11, 15, 23, 31, 47, 63, 79, 95, 111)

# Longer items are split into equal passages. A match on any passage counts as a leak of the item.
PASSAGE_WORDS = 128

# The index is broadcast in shards of about this many keys. Shards are processed sequentially, with
# one pass over the documents each, so memory use does not grow with the benchmark.
INDEX_PART_KEYS = 2_000_000

_SPAN_IDS = ("doc_id", "start_word")


@dataclass(frozen=True)
class LeakMatchConfig:
    """Similarity and candidate search settings for leak detection.

    Every probed window within `radius` bits of an indexed one is found. Window sizes allow for the
    `stride`, so exact copies and copies edited only at one end are always detected. Copies with
    interior edits are detected if at least one window stays within the radius.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 7
    blocks: int = 4
    stride: int = 4

    def __post_init__(self) -> None:
        if not 1 <= self.stride <= self.shingle_words:
            raise ValueError("the stride must be from 1 to the length of a shingle")
        if self.blocks < 2:
            raise ValueError("a fingerprint needs at least two blocks")


DEFAULT_MATCHING = LeakMatchConfig()


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakMatchConfig = DEFAULT_MATCHING,
) -> DataFrame:
    """Return one row per `doc_id` and `item_id` where the document contains the item's `text`.

    Each row gives the best span's `similarity`, zero-based `start_word` and length `n_words`, with
    ties going to the earliest span. Words are lowercased runs of letters, marks and digits. Texts
    shorter than a shingle, including null and empty ones, never match. Rows that share an id, even
    a null one, are reported once. Items with identical text are searched once and all reported.
    Long texts are searched in full, and other columns are ignored. Clean documents produce no rows,
    and the result is empty if either input is.
    """
    with Scratch(docs_df.sparkSession, "decontamination") as scratch:
        items_df = scratch.stage(_extract_passages(benchmark_df, config))
        passages_df = scratch.stage(items_df.drop("item_id").distinct())
        spans_df = _find_candidate_spans(docs_df, passages_df, config, scratch)
        matches_df = scratch.stage(_verify_spans(spans_df, passages_df, config))
        item_lookup_df = items_df.select("passage", "item_id")
        span = F.struct("similarity", "start_word", "n_words")
        best_span = F.max_by(
            span, F.struct("similarity", -F.col("start_word"), "n_words")
        )
        leaks_df = (
            skew_join(matches_df, item_lookup_df, ["passage"], row_ids=_SPAN_IDS)
            .groupBy("doc_id", "item_id")
            .agg(best_span.alias("best"))
        )
        return stage(leaks_df.select("doc_id", "item_id", "best.*"), "leaks")


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakMatchConfig = DEFAULT_MATCHING,
) -> DataFrame:
    """Drop rows whose own text contains a benchmark item. Null and empty texts are kept."""
    key = content_key("doc_id", "text")
    # Give all items the same id so that a row is reported once, however many items it contains.
    single_id_df = benchmark_df.select(F.lit(0).alias("item_id"), "text")
    leaks_df = find_leaks(
        docs_df.select(key.alias("doc_id"), "text"), single_id_df, config
    )
    leaked_keys_df = broadcast_if_small(leaks_df.select(F.col("doc_id").alias("key")))
    return (
        pack_rows(docs_df, key).join(leaked_keys_df, "key", "left_anti").select("row.*")
    )


def _hash_words(rows: DataFrame, key: str) -> DataFrame:
    """Tokenize `text` and return the `key` column with a `words` array of word hashes."""
    words = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    # Lowercase each word separately: most are ASCII, for which Spark has a fast path.
    hashes = F.transform(words, lambda word: F.xxhash64(F.lower(word)))
    return with_columns_no_pushdown(rows.select(key, "text"), {"words": hashes}).drop(
        "text"
    )


def _extract_passages(benchmark_df: DataFrame, config: LeakMatchConfig) -> DataFrame:
    """Split items into passages, each with `item_id`, `words`, `window` size and `passage` hash."""
    items_df = _hash_words(benchmark_df, "item_id").filter(
        F.size("words") >= config.shingle_words
    )
    n_parts = F.ceil(F.size("words") / PASSAGE_WORDS)
    start, end = (
        F.floor((F.col("part") + step) * F.size("words") / n_parts) for step in (0, 1)
    )
    words = F.slice("words", (start + 1).cast("int"), (end - start).cast("int"))
    exploded_df = items_df.select(
        "*", F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("part")
    )
    passages_df = exploded_df.select("item_id", words.alias("words"))
    # Count the words at one end that can be replaced before similarity falls below the threshold.
    n_shingles = F.size("words") - config.shingle_words + 1
    max_edits = F.floor(
        n_shingles * (1 - config.threshold) / (1 + config.threshold) + 1e-9
    )
    max_window = F.size("words") - max_edits - config.stride + 1
    window_size = F.array_max(
        F.filter(F.lit(list(WINDOW_SIZES)), lambda size: size <= max_window)
    )
    return passages_df.distinct().withColumns(
        {"window": window_size, "passage": F.xxhash64("words")}
    )


def _find_candidate_spans(
    docs_df: DataFrame,
    passages_df: DataFrame,
    config: LeakMatchConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return each document `span`, with its `start_word`, that SimHash aligns with a `passage`."""
    sizes = [
        size for (size,) in passages_df.select("window").distinct().collect()
    ] or WINDOW_SIZES[:1]
    passage_windows_df = window_fingerprints(passages_df, sizes, 1)
    max_bit_flips = config.radius // config.blocks
    index_df = scratch.stage(
        with_block_keys(
            passage_windows_df.filter("size = window"), config.blocks, max_bit_flips
        ).selectExpr(
            "key",
            "passage",
            "fingerprint AS sought",
            "start AS offset",
            "size(words) AS length",
        )
    )
    doc_windows_df = window_fingerprints(
        _hash_words(docs_df, "doc_id"), sizes, config.stride
    )
    probes_df = with_block_keys(doc_windows_df, config.blocks)
    n_shards = index_df.count() // INDEX_PART_KEYS + 1

    def probe_shard(shard: int) -> DataFrame:
        in_shard = F.pmod("passage", F.lit(n_shards)) == shard
        spans_df = _spans_in_radius(probes_df, index_df.filter(in_shard), config)
        return scratch.stage(
            _filter_by_word_overlap(
                spans_df, passages_df.filter(in_shard), config
            ).distinct()
        )

    return union_all(map(probe_shard, range(n_shards)))


def _spans_in_radius(
    probes_df: DataFrame, index_df: DataFrame, config: LeakMatchConfig
) -> DataFrame:
    span = F.expr("slice(words, start_word + 1, length + least(start - offset, 0))")
    return (
        probes_df.join(F.broadcast(index_df), "key")
        .filter(f"bit_count(fingerprint ^ sought) <= {config.radius}")
        .withColumn("start_word", F.expr("greatest(start - offset, 0)"))
        .select("doc_id", "passage", "start_word", span.alias("span"))
    )


def _filter_by_word_overlap(
    spans_df: DataFrame, passages_df: DataFrame, config: LeakMatchConfig
) -> DataFrame:
    """Prune false-positive spans caused by common words, without dropping any true match.

    Each passage word missing from a span rules out at least one shingle, bounding the similarity.
    `passages_df` holds the passages of one index shard, with at most `PASSAGE_WORDS` words each.
    """
    n_shingles = F.size("words") - config.shingle_words + 1
    max_similarity = (n_shingles - F.size(F.array_except("words", "span"))) / n_shingles
    joined_df = spans_df.join(
        F.broadcast(passages_df.select("passage", "words")), "passage"
    )
    return joined_df.filter(max_similarity >= config.threshold).select(spans_df.columns)


def _verify_spans(
    spans_df: DataFrame, passages_df: DataFrame, config: LeakMatchConfig
) -> DataFrame:
    """Return the spans whose exact `similarity` to their passage meets the threshold."""
    passage_shingles_df = passages_df.select(
        "passage", _shingles("words", config).alias("wanted")
    )
    pairs_df = skew_join(spans_df, passage_shingles_df, ["passage"], row_ids=_SPAN_IDS)
    pairs_df = with_columns_no_pushdown(pairs_df, {"found": _shingles("span", config)})
    scored_df = with_columns_no_pushdown(
        pairs_df, {"similarity": _weighted_jaccard("found", "wanted")}
    )
    return scored_df.filter(F.col("similarity") >= config.threshold).select(
        "doc_id", "passage", "similarity", "start_word", F.size("span").alias("n_words")
    )


def _shingles(words: str, config: LeakMatchConfig) -> Column:
    """Hash every word shingle, preserving order and duplicates."""
    starts = F.slice(
        words, 1, F.greatest(F.size(words) - config.shingle_words + 1, F.lit(0))
    )
    return F.transform(
        starts, lambda _, i: F.xxhash64(F.slice(words, i + 1, config.shingle_words))
    )


def _weighted_jaccard(left: str, right: str) -> Column:
    """Compute two arrays' weighted Jaccard similarity: sum of min counts over sum of max counts."""

    def min_count(element: Column) -> Column:
        counts = (
            F.size(side) - F.size(F.array_remove(side, element))
            for side in (left, right)
        )
        return F.least(*counts)

    return F.aggregate(
        F.array_intersect(left, right),
        F.lit(0),
        lambda acc, element: acc + min_count(element),
        lambda overlap: overlap / (F.size(left) + F.size(right) - overlap),
    )
