"""Corpus-wide exact and near-duplicate line removal using only DataFrame operations.

1. Compute a MinHash signature over each distinct line's character shingles, split into LSH bands.
2. Bucket lines by band and verify each against the bucket's pivot (a frequent or long line) using
   exact Jaccard similarity. This resolves most near-duplicates in linear time.
3. Compare lines that share a bucket but are still in different clusters. A bitmap filter prunes
   most pairs and the rest are verified, so the clusters match those from verifying every pair in
   every bucket.
4. Keep the first occurrence in the corpus for each cluster produced by union-find.

Lines and shingles are compared by 64-bit hash. Exact duplicates are also compared by checksum.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_size,
    array_union,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    crc32,
    encode,
    explode,
    explode_outer,
    first,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    ltrim,
    max_by,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    replace,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from martloom.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    evaluate_once,
    corpus_sort_key,
    select_texts,
)
from martloom.llm.staging import (
    broadcast_if_small,
    is_broadcastable,
    join_stored,
    store,
    stored_result,
)
from martloom.llm.union_find import union_find
from martloom.operators.key_filter import KeyFilter
from martloom.operators.sizing import estimated_bytes, shuffle_partitions
from martloom.session import temporary_settings

# A fixed-width encoding lets shingles be sliced by byte offset without scanning characters.
_FIXED_WIDTH, _CHAR_BYTES = "UTF-32", 4

_SHINGLES_PER_ROW = 32
_LINES_PER_SLICE = 1000
_LEAST_CROWD, _SCOUTS_PER_CROWD = 64, 8
_LINES_PER_PROBE = 256
_BYTES_PER_LIST = 1024 * 1024
_LISTS_PER_TASK = 16

# Hashes don't benefit from dictionary encoding, and a row group is the smallest unit a task reads.
_HASH_PARQUET_SETTINGS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(_LISTS_PER_TASK * _BYTES_PER_LIST),
}

# With many groups, ObjectHashAggregate falls back to sorting twice. SortAggregate sorts once.
_SORT_AGGREGATE_SETTINGS = {"spark.sql.execution.useObjectHashAggregateExec": "false"}

# The 64-bit words of a sketch. Separate columns are much faster to compare than array elements.
_SKETCH_COLUMNS = tuple(f"word_{n}" for n in range(16))


@dataclass(frozen=True)
class LineSimilarity:
    """MinHash LSH settings. Lines match if their shingle Jaccard similarity is >= `threshold`.

    A pair with similarity s becomes a candidate with a probability of about
    1 - (1 - s ** rows_per_band) ** bands: by default 99.98% at 0.8, varying slightly with the
    number of shingles. A line shorter than `shingle_chars` counts as a single shingle.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 16
    rows_per_band: int = 4

    def __post_init__(self):
        if self.bands < 2 or (self.bands * self.rows_per_band).bit_count() != 1:
            raise ValueError(
                "bands * rows_per_band must be a power of two, with two bands or more"
            )


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, the original `n_lines` and `n_removed` per row.

    Text is split on line feeds. Each cluster of similar lines keeps the earliest line in the
    document with the smallest id. Null ids sort last, and ties between different texts go to the
    smaller text hash. Blank lines are always kept, and null text counts as one blank line.
    Duplicate rows each get their document's result, other columns are ignored, and empty input
    returns no rows.
    """
    text = col("text")
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    return _with_removed_lines(docs, similarity).select(
        "doc_id",
        _remaining_text().alias("text"),
        (newline_count + 1).cast("long").alias("n_lines"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed"),
    )


def drop_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate as in `dedup_lines`, keeping all columns and dropping rows that become blank."""
    is_unchanged = col("removed").isNull()
    text = when(is_unchanged, col("doc.text")).otherwise(_remaining_text())
    return (
        _with_removed_lines(docs, similarity)
        .filter(is_unchanged | _is_non_blank(_remaining_text()))
        .select(col("doc").withField("text", text).alias("doc"))
        .select("doc.*")
    )


def _with_removed_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    with temporary_settings(docs.sparkSession, _HASH_PARQUET_SETTINGS):
        return join_document_results(docs, _find_duplicate_lines(docs, similarity))


@stored_result
def _find_duplicate_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each affected document's key and its duplicate line numbers as `removed`."""
    lines = (
        select_texts(docs)
        .select(*DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(_is_non_blank(col("line")))
        .withColumn("line_id", xxhash64("line"))
    )
    with temporary_settings(docs.sparkSession, _SORT_AGGREGATE_SETTINGS):
        signatures = store(_signatures(lines, similarity))
    members = _get_bucket_members(signatures)

    # Keep only exact duplicates and LSH candidates. Only the candidates need their text.
    relevant_ids = store(
        signatures.filter(col("copies") > 1)
        .select("line_id", lit(False).alias("is_candidate"))
        .union(members.select("line_id", lit(True)))
        .groupBy("line_id")
        .agg(F.max("is_candidate").alias("is_candidate"))
    )
    if not is_broadcastable(relevant_ids):
        lines = KeyFilter.of(relevant_ids, col("line_id")).possible(
            lines, col("line_id")
        )
    location_cols = ["doc_id", "line_no"]
    occurrences = store(
        join_stored(lines, relevant_ids, ["line_id"], location_cols)
        .withColumn("checksum", crc32("line"))
        .withColumn("line", when(col("is_candidate"), col("line")))
    )
    line_texts = occurrences.filter("is_candidate").select("line_id", "line").distinct()
    clusters = _cluster_similar_lines(members, store(line_texts), similarity)

    clustered = join_stored(
        occurrences.drop("line"), clusters, ["line_id"], location_cols, "left"
    ).withColumns(
        {
            "checksum": when(col("root").isNull(), col("checksum")).otherwise(-1),
            "root": coalesce("root", "line_id"),
        }
    )
    dedup_key = ["root", "checksum"]
    first_occurrences = store(
        clustered.groupBy(*dedup_key).agg(
            F.min(corpus_sort_key("line_no")).alias("first")
        )
    )
    return (
        join_stored(clustered, first_occurrences, dedup_key, location_cols)
        .filter(corpus_sort_key("line_no") != col("first"))
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("line_no").alias("removed"))
    )


def _signatures(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute the LSH `buckets` per `line_id`: one per band, null if its hash range is empty.

    A line's shingle hashes are sorted into a hash ring, with one range assigned to each band.
    Each band is a one-permutation MinHash: the first `rows_per_band` distinct hashes in descending
    order from the top of its range. Buckets therefore depend only on the set of shingles, not on
    their order or frequency.

    A line with few shingles would leave many ranges empty, so it starts a band at every hash
    instead. This may require a second row.

    Each row includes the line's occurrence count as `copies`, and a `weight` that increases with
    that count and with line length.
    """
    bands = similarity.bands
    max_sparse_size = 2 * similarity.bands
    ring = col("ring")
    position = col("place")
    ring_size = size("ring")

    def get_range_index(shingle_hash: Column) -> Column:
        return shiftrightunsigned(shingle_hash, 33 - bands.bit_length())

    def prev_distinct_position(pos: Column) -> Column:
        first_equal = array_position(ring, ring[pos]).cast("int") - 1
        return pmod(
            when(get(ring, pos - 1) == ring[pos], first_equal).otherwise(pos) - 1,
            ring_size,
        )

    is_range_max = ~get_range_index(col("hash")).eqNullSafe(
        get_range_index(get(ring, position + 1))
    )
    band_starts = (
        _build_sorted_shingle_hashes(lines, similarity, max_sparse_size)
        .select("*", posexplode_outer(ring).alias("place", "hash"))
        .filter(is_range_max | (ring_size <= max_sparse_size))
        .withColumn(
            "band",
            when(ring_size <= max_sparse_size, position).otherwise(
                get_range_index(col("hash"))
            ),
        )
    )
    positions = [position]
    for n in range(1, similarity.rows_per_band):
        band_starts = band_starts.withColumn(
            f"place_{n}", prev_distinct_position(positions[-1])
        )
        positions.append(col(f"place_{n}"))

    band = col("band")
    hashes = [ring[pos] for pos in positions]
    bucket_exprs = {"bucket": xxhash64(*hashes)}
    # Similar lines share at least this many consecutive hashes. Very short ones may share no more.
    min_shared_run = 1 + sum(
        similarity.threshold > n / (n + 1) for n in range(1, len(hashes))
    )
    if min_shared_run < len(hashes):
        bucket_exprs["short_bucket"] = when(
            ring_size <= bands, xxhash64(*hashes[:min_shared_run])
        )
    slot = band.bitwiseAND(bands - 1)
    buckets = [
        F.max(when(slot == n, col(name))) for name in bucket_exprs for n in range(bands)
    ]
    return (
        band_starts.withColumns(bucket_exprs)
        .withColumns({"weight": col("copies") * ring_size, "is_second": band >= bands})
        .groupBy("line_id", "copies", "weight", "is_second")
        .agg(array(*buckets).alias("buckets"))
        .drop("is_second")
    )


def _build_sorted_shingle_hashes(
    lines: DataFrame, similarity: LineSimilarity, max_sparse_size: int
) -> DataFrame:
    """Return the occurrence count (`copies`) and sorted shingle hashes (`ring`) per `line_id`.

    Deduplicating costs more than sorting, so duplicate hashes may remain when more than
    `max_sparse_size` are distinct.
    """
    # Shingle each distinct line once. The signature needs no further shuffle after this one.
    distinct_lines = lines.groupBy("line_id").agg(
        count("*").alias("copies"), F.min("line").alias("line")
    )
    hashes = col("hashes")
    is_known_dense = (
        size(array_distinct(F.slice(hashes, 1, max_sparse_size + max_sparse_size // 4)))
        > max_sparse_size
    )
    ring = sort_array(when(is_known_dense, hashes).otherwise(array_distinct(hashes)))
    return (
        _explode_shingle_batches(distinct_lines, similarity)
        .groupBy("line_id")
        .agg(
            first("copies").alias("copies"),
            flatten(collect_list("batch")).alias("hashes"),
        )
        .select("line_id", "copies", ring.alias("ring"))
    )


def _explode_shingle_batches(df: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Explode each `line` into rows that each hold a `batch` of its shingle hashes.

    This form supports codegen, whereas Spark would interpret a `transform` for every shingle.
    """
    chars = col("chars")
    start = col("start")
    last = col("last")
    width = similarity.shingle_chars * _CHAR_BYTES
    stride = _SHINGLES_PER_ROW * _CHAR_BYTES
    hashes = [
        F.hash(_shingle(chars, start + n, similarity))
        for n in range(0, stride, _CHAR_BYTES)
    ]
    remaining = ((last - start) / _CHAR_BYTES).cast("int") + 1
    batch = when(remaining < _SHINGLES_PER_ROW, F.slice("batch", 1, remaining))
    return (
        df.withColumn("chars", encode("line", _FIXED_WIDTH))
        .withColumn("last", greatest(F.length(chars) - width + 1, lit(1)))
        .withColumn("start", explode(sequence(lit(1), last, lit(stride))))
        .withColumn("batch", array(*hashes))
        .withColumn("batch", batch.otherwise(col("batch")))
        .drop("line", "chars", "last", "start")
    )


@stored_result
def _get_bucket_members(signed: DataFrame) -> DataFrame:
    """Return each `line_id` in each multi-line `bucket`, with the bucket's `size` and `pivot`."""
    entries = store(
        _build_shared_bucket_filter(signed).possible(
            _get_bucket_entries(signed), col("bucket")
        )
    )
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"),
        max_by("line_id", "weight").alias("pivot"),
        F.min("line_id").alias("lowest"),
        F.max("line_id").alias("highest"),
    )
    shared_buckets = store(buckets.filter(col("size") > 1))

    # Nearly all buckets have one or two lines and don't need a join.
    pair_ids = explode(array("lowest", "highest")).alias("line_id")
    pair_members = shared_buckets.filter(col("size") == 2).select(
        pair_ids, "bucket", "size", "pivot"
    )
    larger_buckets = store(
        shared_buckets.filter(col("size") > 2).select("bucket", "size", "pivot")
    )
    return pair_members.unionByName(
        join_stored(entries.drop("weight"), larger_buckets, ["bucket"], ["line_id"])
    )


def _get_bucket_entries(signed: DataFrame) -> DataFrame:
    entries = signed.select(
        "line_id", "weight", explode_outer("buckets").alias("bucket")
    )
    return entries.filter(col("bucket").isNotNull())


def _build_shared_bucket_filter(signed: DataFrame) -> KeyFilter:
    """Build a key filter that passes every bucket with more than one line.

    Bucket keys are shuffled as arrays, which is much cheaper than one row per key, and sorted so
    that duplicates are adjacent. A hot bucket would inflate its array, but it shows up as a
    duplicate even in a small sample of lines and can then be left out of the arrays.
    """
    bucket = col("bucket")
    sorted_buckets = col("listed")
    sampled_entries = _get_bucket_entries(
        signed.filter(col("line_id") % _LINES_PER_PROBE == 0)
    )
    hot_bucket_filter = KeyFilter(
        store(KeyFilter.of_repeats(sampled_entries, bucket).words)
    )

    n_lists = estimated_bytes(signed) // _BYTES_PER_LIST + 1
    duplicates = (
        hot_bucket_filter.ruled_out(_get_bucket_entries(signed), bucket)
        .groupBy(pmod(bucket, lit(n_lists)))
        .agg(sort_array(collect_list(bucket)).alias("listed"))
        .select(
            sorted_buckets, posexplode_outer(sorted_buckets).alias("place", "bucket")
        )
        .filter(bucket == get(sorted_buckets, col("place") - 1))
    )
    # Use enough tasks for each to hold its arrays in memory and avoid the sort-based fallback.
    spark = signed.sparkSession
    n_tasks = n_lists // _LISTS_PER_TASK
    settings = {
        "spark.sql.files.minPartitionNum": str(
            max(n_tasks, spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.shuffle.partitions": str(max(n_tasks, shuffle_partitions(spark))),
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(n_lists + 1),
    }
    with temporary_settings(spark, settings):
        return KeyFilter(
            store(hot_bucket_filter.union(KeyFilter.of(duplicates, bucket)).words)
        )


@stored_result
def _cluster_similar_lines(
    members: DataFrame, wordings: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return each `line_id` that has a near-duplicate, with the `root` of its cluster."""
    pivot_pairs = store(_select_distinct_pairs(members, "line_id", "pivot"))
    clusters = union_find(_filter_by_jaccard(pivot_pairs, wordings, similarity))

    non_pivots = members.filter((col("size") > 2) & (col("line_id") != col("pivot")))
    candidates = store(
        _get_mixed_bucket_members(
            non_pivots.select("bucket", "line_id", "size"), clusters
        )
    )
    candidate_ids = broadcast_if_small(store(candidates.select("line_id").distinct()))
    wordings = store(wordings.join(candidate_ids, "line_id", "left_semi"))
    sketches = store(_build_sketches(wordings, similarity))

    def merge_clusters(
        clusters: DataFrame, lines: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        candidate_pairs = store(
            _find_cross_cluster_candidates(lines, candidates, sketches)
        )
        return union_find(
            clusters.union(_filter_by_jaccard(candidate_pairs, wordings, similarity))
        )

    # A small sample links most near-duplicates in a hot bucket, avoiding their pairwise comparison.
    hot_members = candidates.filter(col("size") >= _LEAST_CROWD)
    if hot_members.count():
        sampled_members = hot_members.filter(
            pmod(xxhash64("bucket", "line_id"), "size") < _SCOUTS_PER_CROWD
        )
        clusters = merge_clusters(clusters, sampled_members, hot_members)
        candidates = store(
            _get_mixed_bucket_members(candidates.select("bucket", "line_id"), clusters)
        )
    clusters = merge_clusters(clusters, candidates, candidates)
    return clusters.union(clusters.select("root", "root").distinct()).toDF(
        "line_id", "root"
    )


def _get_mixed_bucket_members(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets, with their `root` and the `largest` cluster's root.

    `slices` is the number of slices to split the lines outside the largest cluster into, so that
    no task holds too many of them.
    """
    clustered = join_stored(
        members, clusters.toDF("line_id", "root"), ["line_id"], ["bucket"], "left"
    )
    clustered = clustered.withColumn("root", coalesce("root", "line_id"))
    n_slices = ceil((F.sum("count") - F.max("count")) / _LINES_PER_SLICE)
    mixed_buckets = (
        clustered.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(max_by("root", "count").alias("largest"), n_slices.alias("slices"))
        .filter(col("slices") > 0)
    )
    return join_stored(clustered, store(mixed_buckets), ["bucket"], ["line_id"])


def _find_cross_cluster_candidates(
    lines: DataFrame, candidates: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Pair `lines` with `candidates` in the same bucket but another cluster, pruning by sketch.

    Only candidates outside the bucket's largest cluster are used, so lines within that cluster
    are never compared with each other.
    """
    lines = join_stored(lines, sketches, ["line_id"], ["bucket"])
    other_lines = candidates.filter(col("root") != col("largest"))
    other_lines = join_stored(other_lines, sketches, ["line_id"], ["bucket"]).select(
        "bucket",
        pmod("line_id", "slices").alias("slice"),
        *(
            col(n).alias(f"other_{n}")
            for n in ("line_id", "root", "leeway", *_SKETCH_COLUMNS)
        ),
    )

    is_cross_cluster = (col("root") == col("largest")) | (
        col("root") < col("other_root")
    )
    hamming_distance = sum(
        bit_count(col(word).bitwiseXOR(col(f"other_{word}")))
        for word in _SKETCH_COLUMNS
    )
    is_within_bound = hamming_distance <= col("leeway") + col("other_leeway")
    slice_ids = explode(sequence(lit(0), col("slices") - 1))
    joined = join_stored(
        _repartition_for_parallelism(lines, "line_id").withColumn("slice", slice_ids),
        store(other_lines),
        ["bucket", "slice"],
        ["line_id"],
        condition=is_cross_cluster & is_within_bound,
    )
    return _select_distinct_pairs(joined, "line_id", "other_line_id")


def _build_sketches(wordings: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Build an XOR bitmap sketch and a distance tolerance (`leeway`) per `line_id`.

    Each distinct shingle flips one bit. For similar lines, the number of differing shingles is at
    most the sum of their tolerances. Shared shingles cancel out, so that sum also bounds the
    Hamming distance between their sketches (Sandes et al., 2020).
    """
    hashes = array_distinct(_shingle_hashes(col("line"), similarity))
    word_index = pmod(shiftright("hash", 6), lit(len(_SKETCH_COLUMNS)))
    bit_index = pmod("hash", lit(64)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    word_bitmaps = (
        _repartition_for_parallelism(wordings, "line_id")
        .select("line_id", explode_outer(hashes).alias("hash"))
        .groupBy("line_id", word_index.alias("word"))
        .agg(bit_xor(bit_mask).alias("bits"), count("*").alias("shingles"))
    )
    words = [
        bit_xor(when(col("word") == n, col("bits")).otherwise(0)).alias(name)
        for n, name in enumerate(_SKETCH_COLUMNS)
    ]
    tolerance = ceil(
        F.sum("shingles") * (1 - similarity.threshold) / (1 + similarity.threshold)
    )
    return word_bitmaps.groupBy("line_id").agg(tolerance.alias("leeway"), *words)


def _select_distinct_pairs(df: DataFrame, left: str, right: str) -> DataFrame:
    pair_cols = least(left, right).alias("one"), greatest(left, right).alias("other")
    return df.filter(col(left) != col(right)).select(*pair_cols).distinct()


def _filter_by_jaccard(
    pairs: DataFrame, wordings: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    id_cols = ["one", "other"]
    pairs = _repartition_for_parallelism(pairs, *id_cols)
    for id_col in id_cols:
        pairs = join_stored(
            pairs, wordings.toDF(id_col, f"{id_col}_line"), [id_col], id_cols
        )
    shingle_cols = {
        f"{id_col}_line": _shingle_hashes(col(f"{id_col}_line"), similarity)
        for id_col in id_cols
    }
    hashed = pairs.withColumns(shingle_cols).withColumn(
        "union", size(array_union(*shingle_cols))
    )

    def meets_threshold(overlap: Column) -> Column:
        return overlap / col("union") >= similarity.threshold

    # The union size bounds the overlap, so most dissimilar pairs skip computing the intersection.
    max_overlap = sum(map(size, shingle_cols)) - col("union")
    is_similar = meets_threshold(max_overlap) & meets_threshold(
        size(array_intersect(*shingle_cols))
    )
    # Use a generator: Spark would push a filter down into the join and compute the shingles twice.
    return hashed.select(inline(when(is_similar, array(struct(*id_cols)))))


def _repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would otherwise run in a few tasks."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def _shingle_hashes(line: Column, similarity: LineSimilarity) -> Column:
    def hash_shingles(chars: Column) -> Column:
        starts = _shingle_starts(chars, similarity)
        return transform(
            starts, lambda start: xxhash64(_shingle(chars, start, similarity))
        )

    return evaluate_once(encode(line, _FIXED_WIDTH), hash_shingles)


def _shingle_count(chars: Column, similarity: LineSimilarity) -> Column:
    length = (F.length(chars) / _CHAR_BYTES).cast("int")
    return greatest(length - similarity.shingle_chars + 1, lit(1))


def _shingle_starts(chars: Column, similarity: LineSimilarity) -> Column:
    return sequence(
        lit(1), _shingle_count(chars, similarity) * _CHAR_BYTES, lit(_CHAR_BYTES)
    )


def _shingle(chars: Column, first_byte: Column, similarity: LineSimilarity) -> Column:
    return chars.substr(first_byte, lit(similarity.shingle_chars * _CHAR_BYTES))


def _is_non_blank(text: Column) -> Column:
    return ltrim(text, lit(" \t\n\v\f\r")) != ""


def _remaining_text() -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(
            transform(retained_indices, lambda line_no: lines[line_no]), "\n"
        )

    deduplicated_text = evaluate_once(split("text", "\n"), join_retained_lines)
    return when(col("removed").isNull(), col("text")).otherwise(deduplicated_text)
