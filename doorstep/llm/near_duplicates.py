"""Near-duplicate detection by an exact Jaccard self-join on word shingles and connected components.

Shingle sets are compared in bounded-size tiles that cover adjacent size bands. Within a tile,
bitmap signatures give an upper bound on each pair's overlap (Sandes et al. 2020), and the remaining
candidates are intersected as sorted arrays. Four lossless steps decide which texts share a tile:

1. Singleton pruning: a text with too many shingles unique to it cannot match any other.
2. Exact deduplication: identical texts are collapsed to one representative.
3. Prefix filtering: matching texts share one of their rarest shingles (Chaudhuri et al. 2006).
4. Transitive pruning: texts that are already connected need no comparison. *Families* of likely
   duplicates are merged before the rest, so very large clusters are handled in linear time.
"""

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.errors import DoorstepError
from doorstep.llm.frames import map_texts, filter_by_keys, sanitise_text
from doorstep.llm.kernels import shingles
from doorstep.operators.components import link_to_lowest
from doorstep.operators.skew import top_n_per_key, join_lookup, repartition_by_keys
from doorstep.sources.scratch import materialise_step, materialise

# Target number of shingles per block; a tile holds one or two blocks. Each text counts as at least
# _MIN_WEIGHT shingles, which also bounds the number of texts per block.
BLOCK_SHINGLES = 400_000
_MIN_WEIGHT = 400

# Shingles with a document frequency up to this value are treated as equally rare.
_RARE_TEXTS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for texts to match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise DoorstepError(f"{self} is out of range.")

    def sets(self, texts: DataFrame, share: float = 1.0) -> DataFrame:
        """Replace ``text`` with ``n_shingles`` and hashed ``shingles``.

        ``shingles`` contains only the hashes in the lowest ``share`` of the hash space.
        """
        width = self.words
        return map_texts(
            texts,
            lambda chunk: shingles.sizes_and_shingles(chunk, width, share),
            "n_shingles long, shingles array<long>",
        )

    def slack(self) -> Column:
        """Return how many of a text's ``n_shingles`` can be missing from a matching text."""
        return F.expr(f"n_shingles * {100 - self.percent} div 100")

    def band(self) -> Column:
        """Return the size band of ``n_shingles``. Matching texts are at most one band apart."""
        return F.floor(F.log("n_shingles") / math.log(100.1 / self.percent))


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitise_text(), 256))


def _key_row_count() -> Column:
    return F.count("*").alias("key_rows")


def _find_singletons(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id`` and ``n_shingles`` for rows with a unique id and provably no match.

    Document frequencies over one range of the hash space are enough to identify most of them.
    """
    sampled = similarity.sets(docs, share=1.5 * (100 - similarity.percent) / 100)
    unique_shingles = (
        sampled.select("doc_id", "n_shingles", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            *(F.min(name).alias(name) for name in ("doc_id", "n_shingles")),
            _key_row_count(),
        )
        .filter("key_rows = 1")
    )
    unique_counts = unique_shingles.groupBy("doc_id", "n_shingles").count()
    repeated_ids = docs.groupBy("doc_id").count().filter("count > 1")
    return (
        unique_counts.filter(F.col("count") > similarity.slack())
        .drop("count")
        .join(repeated_ids, "doc_id", "anti")
    )


def _build_prefixes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``node`` with ``n_shingles`` and ``prefix``, its slack + 1 rarest shingles."""
    node_shingles = similarity.sets(texts).select(
        "node", F.explode("shingles").alias("shingle")
    )
    common_shingles = (
        node_shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > _RARE_TEXTS)
        .withColumn("key_rows", F.col("holders"))
    )
    sorted_by_frequency = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ]
    common_by_node = (
        join_lookup(
            node_shingles, common_shingles, ["shingle"], spread_by=["node"], how="inner"
        )
        .groupBy("node")
        .agg(sorted_by_frequency.alias("common"))
    )
    rarest_first = F.expr(
        "nvl(concat(array_except(shingles, common), common), shingles)"
    )
    prefix = F.slice(rarest_first, 1, similarity.slack().cast("int") + 1)
    shingle_sets = similarity.sets(texts.join(common_by_node, "node", "left"))
    return shingle_sets.select("node", "n_shingles", prefix.alias("prefix"))


def _build_postings(prefixes: DataFrame) -> DataFrame:
    """Build an inverted index with one row per ``node`` and shared prefix ``shingle``.

    ``first`` is the minimum node whose prefix contains the shingle.
    """
    postings = prefixes.select("node", F.explode("prefix").alias("shingle"))
    stats = postings.groupBy("shingle").agg(
        F.min("node").alias("first"), _key_row_count()
    )
    return join_lookup(
        postings,
        stats.filter("key_rows > 1"),
        ["shingle"],
        spread_by=["node"],
        how="inner",
    )


def _with_block_counts(nodes: DataFrame, *keys: str) -> DataFrame:
    """Add each key's required number of ``blocks`` and its maximum size band, ``top_band``."""
    weight = F.sum(F.greatest("n_shingles", F.lit(_MIN_WEIGHT)))
    sizes = nodes.groupBy(*keys).agg(
        F.least(F.ceil(weight / BLOCK_SHINGLES), F.count("*")).alias("blocks"),
        F.max("band").alias("top_band"),
        _key_row_count(),
    )
    return join_lookup(nodes, sizes, keys, spread_by=["node"])


def _assign_family_blocks(nodes: DataFrame) -> DataFrame:
    """Assign each node to its family's tiles for the adjacent lower and upper size bands.

    All candidate pairs in a single-block family are compared. Larger families are hash-partitioned
    into blocks separately for each band pair, so their tiles overlap and their edges connect.
    """
    upper_band = F.explode(F.array("band", F.col("band") + 1))
    tile = F.xxhash64(
        "family", "upper_band", F.pmod(F.xxhash64("node", "upper_band"), "blocks")
    )
    return (
        nodes.withColumn("upper_band", upper_band)
        .filter("blocks > 1 OR upper_band <= top_band")
        .select("node", F.col("node").alias("label"), tile.alias("tile"))
    )


def _assign_remaining_blocks(
    nodes: DataFrame, postings: DataFrame, edges: DataFrame
) -> DataFrame:
    """Assign each node to a tile with every block that may hold a match the family pass missed.

    A ``circle`` is a set of nodes that need no further comparison with each other: a fully
    compared family, or otherwise one of its connected components. Blocks are partitions of a
    ``cohort``, which is one size band of either a large circle or the rest of a family, so a large
    circle is never compared with itself.
    """
    labelled = nodes.join(edges, F.col("node") == F.col("high"), "left").selectExpr(
        "node",
        "n_shingles",
        "band",
        "family",
        "nvl(low, node) AS label",
        "xxhash64(blocks = 1, if(blocks = 1, family, nvl(low, node))) AS circle",
    )
    with_cohorts = _with_block_counts(labelled, "circle").select(
        *labelled.columns,
        F.expr("xxhash64(if(blocks > 1, circle, family), band) AS cohort"),
    )
    with_blocks = materialise(_with_block_counts(materialise(with_cohorts), "cohort"))

    # Skip shingles whose nodes all belong to one circle, as they yield no new candidates.
    node_circles = with_blocks.select("node", "circle", F.lit(1).alias("key_rows"))
    unresolved = (
        join_lookup(postings, node_circles, ["node"], spread_by=["shingle"])
        .groupBy("shingle")
        .agg(F.expr("min(circle) <> max(circle) AS is_open"), _key_row_count())
        .filter("is_open")
    )
    candidates = join_lookup(
        postings, unresolved, ["shingle"], spread_by=["node"], how="inner"
    )
    candidates = materialise(
        candidates.select("node", "shingle").join(with_blocks, "node")
    )
    targets = candidates.groupBy(
        "shingle", F.struct("cohort", "band", "blocks").alias("host")
    ).agg(F.expr("if(min(circle) = max(circle), min(circle), NULL) AS sole_circle"))
    source_block = F.xxhash64("cohort", F.pmod(F.xxhash64("node"), "blocks"))
    target_block = F.xxhash64("host.cohort", "host_block")
    tile = F.xxhash64(
        F.least(source_block, target_block), F.greatest(source_block, target_block)
    )
    return (
        candidates.join(targets, "shingle")
        .filter("abs(band - host.band) <= 1 AND NOT circle <=> sole_circle")
        .select("node", "label", "cohort", "blocks", "host")
        .distinct()
        .withColumn("host_block", F.expr("explode(sequence(0L, host.blocks - 1))"))
        .select("node", "label", tile.alias("tile"))
    )


def _link_tiles(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(high, low)`` edges between labels, given the tile assignments in ``seats``.

    Each tile emits a spanning forest rather than all of its matching pairs.
    """
    width = similarity.words
    threshold_pct = similarity.percent

    def find_edges(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        merged = labels
        if labels.min() < labels.max():
            merged = shingles.merge_labels(
                tile["text"].combine_chunks(), labels, width, threshold_pct
            )
        return pa.table(
            {"high": labels[merged < labels], "low": merged[merged < labels]}
        )

    tiles = repartition_by_keys(seats.join(texts, "node"), "tile").groupBy("tile")
    return tiles.applyInArrow(find_edges, "high long, low long").distinct()


def _find_components(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's ``node``, ``n_shingles`` and its component's ``lowest`` node."""
    prefixes = materialise(_build_prefixes(texts, similarity))
    sizes = prefixes.select("node", "n_shingles")
    postings = materialise(_build_postings(prefixes))
    families = (
        postings.groupBy("node").agg(F.min("first").alias("family")).join(sizes, "node")
    )
    families = materialise(families.withColumn("band", similarity.band()))
    nodes = _with_block_counts(families, "family")

    edges = link_to_lowest(_link_tiles(_assign_family_blocks(nodes), texts, similarity))
    extra_edges = _link_tiles(
        _assign_remaining_blocks(nodes, postings, edges), texts, similarity
    )
    edges = link_to_lowest(edges.union(extra_edges))
    joined = sizes.join(edges, F.col("node") == F.col("high"), "left")
    return joined.selectExpr("node", "n_shingles", "nvl(low, node) AS lowest")


def _find_groups_with_ids(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute :func:`find_groups` for rows with a non-null id."""
    docs = docs.select(
        F.col("doc_id").cast("long"), sanitise_text().alias("text")
    ).dropna()
    singletons = materialise(_find_singletons(docs, similarity))
    candidate_ids = docs.select("doc_id").join(singletons, "doc_id", "anti")
    candidates = filter_by_keys(docs, F.col("doc_id"), candidate_ids, "semi")
    candidates = materialise(candidates.withColumn("digest", _text_digest()))

    doc_digests = top_n_per_key(
        candidates.select("doc_id", "digest"), ["doc_id"], ["digest"]
    )
    nodes = doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("node"), _key_row_count()
    )
    distinct = (
        top_n_per_key(candidates, ["digest"], ["doc_id"])
        .drop("doc_id")
        .join(nodes, "digest")
    )
    distinct = materialise(distinct)
    components = _find_components(distinct.select("node", "text"), similarity)
    groups = distinct.drop("text").join(components, "node")
    grouped = join_lookup(
        doc_digests, groups, ["digest"], spread_by=["doc_id"]
    ).selectExpr(
        "doc_id", "n_shingles", "if(n_shingles = 0, doc_id, lowest) AS component_id"
    )
    return grouped.union(singletons.withColumn("component_id", F.col("doc_id")))


def find_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (minimum connected id) per document.

    Words are split on ASCII whitespace and ASCII-lowercased, and shingles are compared by 64-bit
    hash. The ``percent`` threshold is inclusive. A text shorter than the shingle size forms one
    shingle; a null or blank text has none and matches nothing. Long texts are not truncated.

    Rows sharing a ``doc_id`` are treated as one document; if their texts differ, the one with the
    lowest SHA-256 is used. Rows with a null id are excluded from matching and get a null
    ``component_id``. Other columns are dropped, and empty input returns no rows.
    """
    null_id_docs = similarity.sets(
        docs.filter("doc_id IS NULL").select("doc_id", "text"), share=0.0
    )
    ungrouped = null_id_docs.select("doc_id", "n_shingles", F.lit(None))
    return materialise_step(
        docs, partial(_find_groups_with_ids, similarity=similarity)
    ).union(ungrouped)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per :func:`find_groups` group, choosing the lowest id.

    All columns are preserved, and rows with a null id are always kept.
    """
    groups = materialise_step(
        docs, partial(_find_groups_with_ids, similarity=similarity)
    )
    drop_ids = groups.filter("doc_id <> component_id").select("doc_id")
    repeated_ids = (
        docs.groupBy("doc_id").agg(F.count("doc_id").alias("rows")).filter("rows > 1")
    )
    repeated_ids = materialise(repeated_ids.select("doc_id"))
    unique_docs = filter_by_keys(
        docs, F.col("doc_id"), drop_ids.union(repeated_ids), "anti"
    )
    if repeated_ids.isEmpty():
        return unique_docs
    tied_docs = filter_by_keys(
        docs, F.col("doc_id"), repeated_ids.subtract(drop_ids), "semi"
    )
    tied_docs = tied_docs.select(
        "doc_id", _text_digest().alias("digest"), F.struct("*").alias("row")
    )
    return unique_docs.union(
        top_n_per_key(tied_docs, ["doc_id"], ["digest", F.to_json("row")]).select(
            "row.*"
        )
    )
