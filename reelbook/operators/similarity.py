"""Exact Jaccard set similarity join without an all-pairs comparison.

Sets are represented as (`set_key`, `element`) rows and are never collected into arrays. Three
steps prune the candidate pairs without introducing false negatives:

- Deduplication: identical sets, detected by a 128-bit fingerprint, are compared through a single
  canonical set (the `original` column).
- Prefix filter: with elements sorted by ascending frequency, two similar sets must share an element
  in a short prefix of both (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
  2008). Frequent elements sort last and therefore generate no candidates.
- Bitmap filter: each element flips one bit of its set's signature, so the Hamming distance between
  two signatures is a lower bound on the number of differing elements (Sandes et al.,
  "Bitmap Filter", 2017).

The remaining candidates are verified by computing their exact overlap.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.operators.graphs import connected_components
from reelbook.operators.joins import many_to_many_join, lookup
from reelbook.operators.sequences import Sequences, count_before
from reelbook.settings import TILE_ROWS
from reelbook.workspace import keep

_PAIR_COLUMNS = ["key_a", "key_b", "n_a", "n_b"]
_SIGNATURE_WORDS = 4

# Initial number of sets sampled from a skewed block for comparison, and its growth per round.
_INITIAL_CANDIDATES = 2
_CANDIDATE_GROWTH_FACTOR = 32


class SimilarSets:
    """Finds sets with overlap >= `min_shared` and Jaccard similarity >= `threshold`."""

    def __init__(self, members: DataFrame, threshold: float, min_shared: int):
        if not 0 < threshold <= 1 or min_shared < 1:
            raise ValueError("threshold must be in (0, 1] and min_shared at least 1")
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._min_shared = min_shared
        self._members = keep(members.select("set_key", "element").distinct())
        self._sets = keep(self._describe_sets())
        self._prefixes = keep(self._find_prefixes())

    def pairs(self) -> DataFrame:
        """Return all similar pairs (`key_a` < `key_b`) with sizes `n_a`, `n_b` and `n_shared`."""
        canonical_pairs = self._verified(
            self._candidates(self._prefixes, self._prefixes)
        )
        duplicated_sets = (
            self._sets.where("set_key != original").select("original", "n").distinct()
        )
        pairs = canonical_pairs.union(
            duplicated_sets.select("original", "original", "n", "n", "n")
        )
        pairs = pairs.withColumn("are_copies", F.col("key_a") == F.col("key_b"))
        for key in ("key_a", "key_b"):
            key_mapping = self._sets.select(F.col("original").alias(key), "set_key")
            pairs = (
                many_to_many_join(keep(pairs), key_mapping, [key])
                .drop(key)
                .withColumnRenamed("set_key", key)
            )

        return pairs.where("key_a < key_b or not are_copies").selectExpr(
            "least(key_a, key_b) as key_a",
            "greatest(key_a, key_b) as key_b",
            "if(key_a < key_b, n_a, n_b) as n_a",
            "if(key_a < key_b, n_b, n_a) as n_b",
            "n_shared",
        )

    def groups(self) -> DataFrame:
        """Map each `set_key` to `group_key`, the minimum key in its connected component."""
        roots = self._components().toDF("original", "root")
        with_roots = lookup(self._sets, roots, ["original"], "left")
        return with_roots.select(
            "set_key", F.coalesce("root", "original").alias("group_key")
        )

    def _enough(self, overlap: Column, n_a: Column, n_b: Column) -> Column:
        """Check whether `overlap` meets both thresholds for sets of sizes `n_a` and `n_b`."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return (overlap >= self._min_shared) & (
            overlap * denominator >= (n_a + n_b - overlap) * numerator
        )

    def _describe_sets(self) -> DataFrame:
        """Compute each set's size `n`, `signature` and `original` (lowest key of identical sets)."""
        bit_no = F.pmod(F.hash("element"), F.lit(64 * _SIGNATURE_WORDS))
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_no % 64)
        word_no = F.floor(bit_no / 64)
        words = (
            F.when(word_no == i, bit_mask).otherwise(0) for i in range(_SIGNATURE_WORDS)
        )
        hashes = (F.xxhash64(F.lit(seed), "element") for seed in (1, 2))
        sets = self._members.groupBy("set_key").agg(
            F.count("*").alias("n"),
            F.array(*map(F.bit_xor, words)).alias("signature"),
            F.array(F.count("*"), *map(F.bit_xor, hashes)).alias("fingerprint"),
        )
        eligible_sets = sets.where(F.col("n") >= self._min_shared)
        min_keys = eligible_sets.groupBy("fingerprint").agg(
            F.min("set_key").alias("first")
        )
        canonical_key = F.coalesce("first", "set_key").alias("original")
        joined = lookup(sets, min_keys, ["fingerprint"], "left")
        return joined.select("set_key", "n", "signature", canonical_key)

    def _find_prefixes(self) -> DataFrame:
        """Return the prefix elements: those that could be the rarest one shared with a similar set.
        `remaining` counts the element itself and those after it in ascending frequency order.
        """
        canonical_sets = self._sets.where("set_key = original").drop("original")
        members = lookup(self._members, canonical_sets, ["set_key"], "left_semi")
        frequencies = members.groupBy("element").count().where("count > 1")
        rarity_scores = frequencies.select("element", (-F.col("count")).alias("rarity"))
        shared_members = lookup(members, rarity_scores, ["element"])
        by_frequency_desc = Sequences.by_range(
            shared_members, ["set_key"], ["rarity", "element"]
        )
        ranked = lookup(
            by_frequency_desc.scan(commoner=count_before()).rows,
            canonical_sets,
            ["set_key"],
        )
        remaining = F.col("commoner") + 1
        prefixes = ranked.where(self._enough(remaining, remaining, F.col("n")))
        return prefixes.select(
            "element", *canonical_sets.columns, remaining.alias("remaining")
        )

    def _candidates(self, smaller: DataFrame, larger: DataFrame) -> DataFrame:
        """Generate candidate pairs of a set in `smaller` and one at least as large in `larger`."""
        # The other set is at least as large, so a shorter prefix suffices for the smaller set.
        short_prefixes = smaller.where(
            self._enough(F.col("remaining"), F.col("n"), F.col("n"))
        )
        set_info = F.struct("n", "set_key", "remaining", "signature")
        a = short_prefixes.select("element", set_info.alias("a"))
        b = larger.select("element", set_info.alias("b"))
        n_a, n_b = F.col("a.n"), F.col("b.n")
        hamming_distance = sum(
            F.expr(f"bit_count(a.signature[{n}] ^ b.signature[{n}])")
            for n in range(_SIGNATURE_WORDS)
        )
        max_overlap = F.least(
            "a.remaining", "b.remaining", (n_a + n_b - hamming_distance) / 2
        )
        pairs = (
            many_to_many_join(a, b, ["element"])
            .where(self._enough(max_overlap, n_a, n_b))
            .where("a < b")
        )
        return pairs.select("a.set_key", "b.set_key", n_a, n_b).toDF(*_PAIR_COLUMNS)

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Compute each candidate pair's exact overlap, `n_shared`, and keep the similar pairs."""
        members_a, members_b = (
            self._members.toDF(key, "element") for key in ("key_a", "key_b")
        )
        pair_elements = many_to_many_join(
            keep(candidates.distinct()), members_a, ["key_a"]
        )
        shared_elements = lookup(
            pair_elements, members_b, ["key_b", "element"], "left_semi"
        )
        overlaps = shared_elements.groupBy(*_PAIR_COLUMNS).agg(
            F.count("*").alias("n_shared")
        )
        return overlaps.where(self._enough(*map(F.col, ("n_shared", "n_a", "n_b"))))

    def _components(self) -> DataFrame:
        """Compute the connected components of the similarity graph of canonical sets.

        A cluster of near-duplicates has quadratically many edges, but few are needed to connect it.
        Sets in a skewed block (many sets sharing a prefix element) are therefore compared with a
        small sample of the block first. Those still outside its largest component are compared
        with progressively larger samples, and only the remainder with the entire block.
        """
        prefixes = self._prefixes
        tile_rows = TILE_ROWS.of(prefixes)
        max_block_size = (
            prefixes.groupBy("element").count().agg(F.max("count")).first()[0] or 0
        )
        if max_block_size <= tile_rows:
            edges = self._verified(self._candidates(prefixes, prefixes))
            return connected_components(edges.select("key_a", "key_b"))

        components = prefixes.selectExpr(
            "set_key as node", "set_key as component"
        ).limit(0)
        sample_size = _INITIAL_CANDIDATES
        while sample_size * sample_size <= max_block_size:
            skewed = self._with_crowds(components).where(F.col("crowd") > tile_rows)
            is_sampled = (
                F.pmod(F.xxhash64("set_key", "element"), F.col("crowd")) < sample_size
            )
            components = self._connect(components, skewed, skewed.where(is_sampled))
            sample_size *= _CANDIDATE_GROWTH_FACTOR
        all_prefixes = self._with_crowds(components)
        return self._connect(components, all_prefixes, all_prefixes)

    def _with_crowds(self, components: DataFrame) -> DataFrame:
        """Annotate each prefix row with its element's block size (`crowd`) and whether its set
        belongs to the largest component in that block (`inside`)."""
        with_roots = lookup(
            self._prefixes, components.toDF("set_key", "root"), ["set_key"], "left"
        )
        with_roots = with_roots.withColumn("root", F.coalesce("root", "set_key"))
        component_sizes = with_roots.groupBy("element", "root").count()
        block_stats = component_sizes.groupBy("element").agg(
            F.sum("count").alias("crowd"),
            F.max(F.struct("count", "root")).alias("largest"),
        )
        in_largest = F.col("root") == F.col("largest.root")
        return keep(
            lookup(with_roots, block_stats, ["element"]).withColumn(
                "inside", in_largest
            )
        )

    def _connect(
        self, components: DataFrame, members: DataFrame, targets: DataFrame
    ) -> DataFrame:
        """Merge `components` using the edges between `targets` and the `members` that are outside
        their block's largest component."""
        sources = members.where("not inside")
        candidates = self._candidates(sources, targets).union(
            self._candidates(targets, sources)
        )
        edges = self._verified(candidates).select("key_a", "key_b")
        return connected_components(edges.union(components))
