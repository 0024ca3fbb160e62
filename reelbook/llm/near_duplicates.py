"""Detect near-duplicate documents using MinHash with bottom-k sketches (Broder, 1997).

1. Identical texts are deduplicated into one *node*, sketched by its smallest shingle hashes.
2. An inverted index of sketch values generates candidates. Near duplicates share most of their
   sketches, so each node is indexed only by its rarest values (prefix filtering). This keeps
   boilerplate from creating long posting lists, and leaves most nodes out of the index.
3. Posting lists with the same most central member, their *hub*, form one *neighborhood*, which is
   partitioned into tiles.
4. In each tile, similarity estimates from union sketches filter out nodes with no likely match.
5. Only the remaining texts are fetched and compared exactly. A tile returns one edge per node.

A large neighborhood is first tiled around its hub, which resolves a cluster of near duplicates in
linear time. If members remain unresolved, as when many pages share a template, the sketches are too
coarse to separate them. Steps 2 to 5 then rerun for those neighborhoods on full shingle sets. A
member still not connected to its hub is compared with every other member that the positional filter
(Xiao et al., 2008) cannot prune, so no edge is missed.

When unresolved members fill several blocks, as form letters do, every value is common and no
posting list is short. Their sets are then partitioned into more parts than a near-duplicate pair
has differences, so such a pair must agree on some part (Arasu et al., 2006). Buckets of equal parts
then replace the neighborhoods.
"""

from dataclasses import replace
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbook.functions.numbers import quotient
from reelbook.llm.corpus import (
    DOCUMENT_KEYS,
    select_keyed_texts,
    map_texts,
    drop_documents,
)
from reelbook.llm.workers.ragged import bind_group_function
from reelbook.llm.workers.sketches import (
    SimilarityRule,
    link_crowd,
    part_batches,
    screen_tile,
    sketch_batches,
)
from reelbook.operators.graphs import connected_components
from reelbook.operators.joins import semi_join, anti_join, lookup, bloom_prefilter
from reelbook.operators.sequences import Sequences, sum_before
from reelbook.settings import SHUFFLE_PARTITIONS, Setting
from reelbook.workspace import keep, materialize_with_count, materialize_with_cleanup

# Texts per neighborhood block; a tile holds one or two blocks. Does not affect results.
BLOCK_TEXTS = Setting("spark.reelbook.blockTexts", 512)

# A text with more shingles than this occupies multiple slots in its block.
_SHINGLES_PER_SLOT = 1024

_MAX_SHINGLES = 2**30

_SKETCH_SCHEMA = "n_shingles long, sketch array<long>"
_PART_SCHEMA = "part long, part_no long, is_own boolean"
_TILE_KEYS = ["hub", "tile"]


def find_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return each document's `n_shingles`, its `component_id`, and whether it is `kept`.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text shorter than a
    shingle counts as one shingle; a null or blank text has none and matches nothing.
    `component_id` is the minimum id in the connected component of near duplicates, and the document
    with that id is kept. It is null only if the component has no non-null id. Duplicate rows get
    the same result.
    """
    texts = select_keyed_texts(docs)
    clusters = materialize_with_cleanup(
        docs.sparkSession, lambda: _cluster_texts(texts, rule)
    )
    component_id = F.when(F.isnull("n_shingles"), F.col("doc_id")).otherwise(
        F.col("least_id")
    )
    return lookup(texts.select(*DOCUMENT_KEYS), clusters, ["text_key"], "left").select(
        *DOCUMENT_KEYS,
        F.zeroifnull("n_shingles").alias("n_shingles"),
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, unchanged. Duplicate rows appear once."""
    decisions = find_near_duplicates(docs, rule).groupBy(*DOCUMENT_KEYS, "kept").count()
    affected = keep(decisions.where("not kept or count > 1"))
    return drop_documents(
        docs, affected.where("not kept"), repeated=affected.where("kept")
    )


def _cluster_texts(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return `n_shingles` and the component's `least_id` for each non-blank text, by `text_key`."""
    nodes = keep(_sketch_distinct_texts(texts, rule))
    components = connected_components(
        _find_edges(nodes, texts, rule).select("node", "root")
    )
    labeled = nodes.drop("sketch").join(components, "node", "left")
    labeled = labeled.withColumn("component", F.coalesce("component", "node"))
    min_ids = labeled.groupBy("component").agg(F.min("doc_id").alias("least_id"))
    return lookup(labeled, min_ids, ["component"]).select(
        "text_key", "n_shingles", "least_id"
    )


def _find_edges(nodes: DataFrame, texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    link = partial(_link_tiles, nodes=nodes, texts=texts, rule=rule)

    def link_to_hubs(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
        neighborhoods = keep(_build_neighborhoods(entries))
        edges = link(_build_hub_tiles(neighborhoods))
        return edges, keep(_find_unresolved_neighborhoods(neighborhoods, edges))

    edges, unresolved = link_to_hubs(_build_prefix_index(nodes, rule))
    if unresolved.isEmpty():
        return edges

    exact_rule = replace(rule, sketch_size=_MAX_SHINGLES)
    members = semi_join(nodes.select("node", *DOCUMENT_KEYS), unresolved, ["node"])
    shingle_sets = _join_texts(members, texts, ["node"]).select("node", "text")
    shingle_sets = keep(
        map_texts(
            shingle_sets,
            partial(sketch_batches, exact_rule),
            f"node long, {_SKETCH_SCHEMA}",
        )
    )
    extra_edges, unresolved = link_to_hubs(
        _build_prefix_index(shingle_sets, exact_rule)
    )
    if not unresolved.isEmpty():
        extra_edges = extra_edges.union(
            link(_build_unresolved_tiles(unresolved, shingle_sets, rule))
        )
    return edges.union(extra_edges)


def _sketch_distinct_texts(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    sketched = map_texts(
        texts,
        partial(sketch_batches, rule),
        f"doc_id long, text_key binary, {_SKETCH_SCHEMA}",
    )
    distinct = (
        sketched.where("n_shingles > 0")
        .groupBy("text_key", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
    )
    return distinct.withColumn("node", F.monotonically_increasing_id())


def _min_overlap(n_shingles: Column, rule: SimilarityRule) -> Column:
    """Return how many sketch values a set of this size must share with any near duplicate."""
    full_set_overlap = quotient(n_shingles * rule.percent + 99, 100)
    full_set_differences = quotient(n_shingles * (100 - rule.percent), rule.percent)
    max_differences = F.least(full_set_differences, F.lit(rule.most_differences))
    return F.least(full_set_overlap, rule.sketch_size - max_differences)


def _build_prefix_index(nodes: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Build the inverted index: `value`, `node`, `size`, `largest_partner`, `centrality`, `places`.

    If two sketches share n values, the rarest is not among either sketch's n - 1 most frequent. For
    full sets, all rarer values are differences, which bounds the size of a candidate first seen in
    this posting list. Partially sketched sets get bounds that prune nothing.
    """
    entries = nodes.select("node", F.explode("sketch").alias("value"))
    # Materialize so this shares no shuffle with the join, which lets Spark split skewed keys.
    frequencies = keep(entries.groupBy("value").count().where("count > 1"))
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "value")))
    ranked = (
        entries.join(frequencies, "value")
        .groupBy("node")
        .agg(rarest_first.alias("shared"))
    )

    n_shingles = F.col("n_shingles")
    n_shared = F.size("shared")
    n_values = F.least(n_shingles, F.lit(rule.sketch_size)).cast("int")
    prefix_len = n_shared - _min_overlap(n_shingles, rule).cast("int") + 1
    max_overlap = (n_shared - F.col("index")).cast("long")
    size_bound = quotient(max_overlap * (100 + rule.percent), rule.percent) - n_shingles
    is_full_set = n_values == n_shingles
    max_match_size = F.when(is_full_set, F.greatest(size_bound, F.lit(0))).otherwise(
        _MAX_SHINGLES
    )
    return keep(
        ranked.join(nodes.select("node", "n_shingles"), "node")
        .where(prefix_len > 0)
        .withColumn("centrality", _centrality(F.col("shared"), n_values))
        .select(
            "*",
            F.posexplode(F.slice("shared.value", 1, prefix_len)).alias(
                "index", "value"
            ),
        )
        .select(
            "value",
            "node",
            F.when(is_full_set, n_shingles).otherwise(0).alias("size"),
            max_match_size.alias("largest_partner"),
            "centrality",
            F.ceil(n_shingles / _SHINGLES_PER_SLOT).alias("places"),
        )
    )


def _centrality(shared: Column, n_values: Column) -> Column:
    """Count a node's values with at least half its median frequency, minus its other values. The
    score is highest for the original among edited copies, and for the bare template among pages.
    """
    median = F.get(shared, F.size(shared) - 1 - F.shiftright(n_values, 1))["count"]
    return (
        2 * F.size(F.filter(shared, lambda value: 2 * value["count"] >= median))
        - n_values
    )


def _build_neighborhoods(entries: DataFrame) -> DataFrame:
    """Pair each `hub` with each `node` in its posting lists, itself included, and add `n_blocks`."""
    posting_lists = entries.groupBy("value").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("hub"),
        F.min(F.when(_can_be_smaller_set(), F.col("size"))).alias("smallest_host"),
        F.max("largest_partner").alias("largest_guest"),
        F.count("*").alias("length"),
    )
    postings = lookup(entries, posting_lists.where("length > 1"), ["value"])
    members = (
        postings.where(
            "node = hub or (largest_partner >= smallest_host and size <= largest_guest)"
        )
        .groupBy("hub", "node", "places", "size")
        .agg(F.max("largest_partner").alias("largest_partner"))
    )
    sizes = members.groupBy("hub").agg(
        _count_blocks(members, F.lit(True)).alias("n_blocks")
    )
    return lookup(members, sizes, ["hub"])


def _can_be_smaller_set() -> Column:
    """Check whether a node can be the smaller set of a near-duplicate pair.

    Column names use `host` for the smaller set and `guest` for the larger.
    """
    return F.col("largest_partner") >= F.col("size")


def _count_blocks(members: DataFrame, condition: Column) -> Column:
    n_slots = F.sum(F.when(condition, F.col("places")).otherwise(0))
    return F.ceil(n_slots / BLOCK_TEXTS.of(members))


def _build_hub_tiles(neighborhoods: DataFrame) -> DataFrame:
    """Hash-partition each neighborhood into single-block tiles, replicating the hub to each."""
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    node_block = F.pmod(F.xxhash64("node"), F.col("n_blocks"))
    blocks = F.when(F.expr("node = hub"), all_blocks).otherwise(F.array(node_block))
    return neighborhoods.select("hub", "node", F.explode(blocks).alias("tile"))


def _find_unresolved_neighborhoods(
    neighborhoods: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return multi-block neighborhoods with any member not connected to the hub (`is_stray`)."""
    resolved = edges.where("reaches_hub and node != hub").select(
        "hub", "node", "reaches_hub"
    )
    members = neighborhoods.where("n_blocks > 1").join(
        resolved, ["hub", "node"], "left"
    )
    members = members.withColumn(
        "is_stray", F.expr("reaches_hub is null and node != hub")
    )
    return semi_join(members, members.where("is_stray"), ["hub"])


def _build_unresolved_tiles(
    members: DataFrame, shingle_sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Build tiles covering every near-duplicate pair that involves an unresolved member.

    `shingle_sets` holds the members' full sets. Overlapping neighborhoods with many unresolved
    members are merged into groups (`crowd`). Each group is split into buckets, and oversized
    buckets become groups that are split again for as long as that reduces the cost.
    """
    n_blocks = _count_blocks(members, F.col("is_stray") & _can_be_smaller_set()).alias(
        "n_blocks"
    )
    large_hubs, n_large_hubs = materialize_with_count(
        members.groupBy("hub").agg(n_blocks).where("n_blocks > 1")
    )
    if not n_large_hubs:
        return _tiles_for_strays(members)

    group_members = semi_join(members, large_hubs, ["hub"])
    components = connected_components(group_members.select("hub", "node"))
    group_members = group_members.join(components, "node", "left")
    group_members = keep(
        group_members.withColumn("crowd", F.coalesce("component", "node"))
    )
    max_match_size = F.max("largest_partner").alias("largest_partner")
    groups = keep(
        group_members.groupBy("crowd", "node", "places", "size").agg(max_match_size)
    )

    remaining, tiles = [anti_join(members, large_hubs, ["hub"])], []
    for seed in count():
        bucketed, unsplit = _split_merged_groups(groups, shingle_sets, rule, seed)
        if seed == 0:
            remaining.append(semi_join(group_members, unsplit, ["crowd"]))
        else:
            remaining.append(
                unsplit.withColumns({"hub": F.col("crowd"), "is_stray": F.lit(True)})
            )
        is_oversized = F.col("length") > BLOCK_TEXTS.of(members)
        tiles.append(
            bucketed.where(~is_oversized).select("crowd", "node", "tile").distinct()
        )
        oversized = bucketed.where(is_oversized).withColumn(
            "crowd", F.xxhash64("crowd", "part")
        )
        groups, n_rows = materialize_with_count(oversized.select(*groups.columns))
        if not n_rows:
            break
    columns = "hub", "node", "places", "size", "largest_partner", "is_stray"
    remaining = keep(reduce(DataFrame.union, (df.select(*columns) for df in remaining)))
    return keep(reduce(DataFrame.union, tiles, _tiles_for_strays(remaining)))


def _split_merged_groups(
    groups: DataFrame, shingle_sets: DataFrame, rule: SimilarityRule, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Split groups into buckets by `part`. Return the bucketed members, with each bucket's `length`
    and `tile`, and the members of the groups left unsplit.

    A group is split if that at least halves its pairs and at most doubles the slots that all-pairs
    tiling would use. Edited copies of one text share most of their parts, so they stay unsplit.
    """
    block_size = BLOCK_TEXTS.of(groups)
    schema = StructType([*groups.schema, *StructType.fromDDL(_PART_SCHEMA)])
    with_sets = lookup(groups, shingle_sets, ["node"]).select(*groups.columns, "sketch")
    parts = keep(map_texts(with_sets, partial(part_batches, rule, seed), schema))
    buckets = parts.groupBy("crowd", "part").agg(
        F.sum("places").alias("length"),
        F.expr("count(*) > 1 and some(is_own)").alias("is_used"),
    )
    buckets = keep(buckets.where("is_used").drop("is_used"))

    split_costs = buckets.groupBy("crowd").agg(
        F.sum("length").alias("n_seats"), F.sum(F.pow("length", 2)).alias("n_pairs")
    )
    sizes = (
        groups.groupBy("crowd")
        .agg(F.sum("places").alias("total"))
        .join(split_costs, "crowd", "left")
    )
    all_pairs = F.pow("total", 2)
    skip_split = (2 * F.col("n_pairs") > all_pairs) | (
        F.col("n_seats") > 2 * all_pairs / block_size
    )
    sizes = keep(
        sizes.select("crowd", "total", skip_split.eqNullSafe(True).alias("stays_whole"))
    )

    # Pack small buckets into tiles of a quarter block to amortize the per-tile overhead.
    shared_tile = F.xxhash64(
        "part_no", F.pmod("part", F.ceil(4 * F.col("total") / block_size))
    )
    tile = F.when(8 * F.col("length") > block_size, F.col("part")).otherwise(
        shared_tile
    )
    split_buckets = lookup(buckets, sizes.where("not stays_whole"), ["crowd"])
    bucketed = keep(
        lookup(parts, split_buckets, ["crowd", "part"]).withColumn("tile", tile)
    )
    return bucketed, semi_join(groups, sizes.where("stays_whole"), ["crowd"])


def _tiles_for_strays(members: DataFrame) -> DataFrame:
    """Build two-block tiles covering every candidate pair that involves an unresolved member.

    Each tile pairs a left block of smaller sets (`is_host`) with a right block (`is_guest`).
    Members are sorted by the largest left set they could match, so each is compared only with the
    left sets before it. Unresolved left sets are paired with all members; resolved ones form a
    second sequence and are paired only with unresolved members.
    """
    keys = ["hub", "hosts_stray"]
    block_size = BLOCK_TEXTS.of(members)
    sides = members.withColumn("hosts_stray", F.explode(F.lit([True, False]))).select(
        *keys,
        "node",
        "places",
        (
            2 * F.least("size", "largest_partner") - _can_be_smaller_set().cast("int")
        ).alias("turn"),
        (_can_be_smaller_set() & F.expr("is_stray = hosts_stray")).alias("is_host"),
        F.expr("is_stray or hosts_stray").alias("is_guest"),
    )
    sequences = Sequences.by_range(
        sides.where("is_host or is_guest"), keys, ["turn", "node"]
    )
    with_offsets = sequences.scan(
        hosts_before=sum_before(F.expr("if(is_host, places, 0)")),
        guests_before=sum_before(F.expr("if(is_guest, places, 0)")),
    )
    n_right_blocks = _count_blocks(members, F.col("is_guest")).alias("n_guest_blocks")
    with_offsets = lookup(
        with_offsets.rows, sequences.rows.groupBy(*keys).agg(n_right_blocks), keys
    )

    def tile_id(left_block: Column, right_block: Column) -> Column:
        # Hash collisions are harmless: colliding tiles are compared as one.
        return F.xxhash64("hosts_stray", left_block, right_block)

    def block_range(flag_column: str, start: Column, stop: Column) -> Column:
        block_ids = F.when(
            F.col(flag_column) & (start < stop), F.sequence(start, stop - 1)
        )
        return block_ids.otherwise(F.array())

    left_block_id = quotient(F.col("hosts_before"), block_size)
    right_block_id = quotient(F.col("guests_before"), block_size)
    later_right_blocks = block_range("is_host", right_block_id, F.col("n_guest_blocks"))
    earlier_left_blocks = block_range(
        "is_guest", F.lit(0), F.ceil(F.col("hosts_before") / block_size)
    )
    tiles = F.array_union(
        F.transform(later_right_blocks, lambda block: tile_id(left_block_id, block)),
        F.transform(earlier_left_blocks, lambda block: tile_id(block, right_block_id)),
    )
    return keep(with_offsets.select("hub", "node", F.explode(tiles).alias("tile")))


def _link_tiles(
    tiles: DataFrame, nodes: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Prefilter each tile by its sketches, then compare the candidates' full texts to find edges."""
    sketched = lookup(tiles, bloom_prefilter(nodes, tiles, ["node"]), ["node"])
    schema = (
        sketched.drop("sketch", "n_shingles").withColumn("crowd", F.col("node")).schema
    )
    candidates = keep(
        sketched.groupBy(*_TILE_KEYS).applyInArrow(
            bind_group_function(screen_tile, rule), schema
        )
    )

    group_keys = [*_TILE_KEYS, "crowd"]
    groups = _join_texts(candidates, texts, group_keys).groupBy(*group_keys)
    schema = "hub long, node long, root long, reaches_hub boolean"
    return keep(groups.applyInArrow(bind_group_function(link_crowd, rule), schema))


def _join_texts(
    df: DataFrame, texts: DataFrame, partition_keys: list[str]
) -> DataFrame:
    """Join each row to its `text` and drop the `DOCUMENT_KEYS` columns."""
    candidate_texts = (
        bloom_prefilter(texts, df, ["doc_id"])
        .drop("doc_id")
        .dropDuplicates(["text_key"])
    )
    joined = lookup(df, candidate_texts, ["text_key"]).drop(*DOCUMENT_KEYS)
    # Near duplicates compress so well that Spark would coalesce them into too few partitions.
    return joined.repartition(SHUFFLE_PARTITIONS.of(df), *partition_keys)
