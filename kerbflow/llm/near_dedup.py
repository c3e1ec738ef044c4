"""Near-duplicate detection with bottom-k MinHash sketches.

1. Hash each document's shingles with a single hash function and keep the k smallest as its sketch.
   Documents with identical shingle sets are linked directly and reduced to one representative.
2. Generate candidates from an inverted index of sketch values, with prefix filtering. Sketches that
   share m values must share one outside the m - 1 most frequent of either, so those aren't indexed.
   This keeps common lines and passages from creating long posting lists without losing any pair.
3. Group posting lists with the same minimum document id (the *hub*) into a *neighbourhood*, so each
   text is shuffled once for all of them. Estimate each pair's similarity from the sketch of its
   union, then verify it with exact Jaccard similarity. Already connected pairs are skipped.
4. In large neighbourhoods, first count each member's unique shingles to losslessly prune those that
   only share a long passage. Split the rest into blocks that share a few anchor documents, which
   connects a group of duplicates in linear time. Members left outside the largest component are
   then compared with every block, so blocking loses no links either.

Only ASCII letters are lower-cased, and texts are never truncated. Null or wordless texts have no
shingles and are never linked, nor are rows with a null ``doc_id``. Rows that share an id are treated
as one document with the links of all its texts. Empty input produces an empty result.
"""

import sys
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.bottom_k import (
    LINK_SCHEMA,
    SKETCH_SCHEMA,
    SimilarityConfig,
    link_tile,
    sketch_documents,
)
from kerbflow.llm.components import find_component_roots
from kerbflow.llm.corpus import doc_id, text_or_empty
from kerbflow.llm.execution import map_batches, checkpoint, checkpoint_with_metrics
from kerbflow.llm.groups import (
    filter_duplicate_keys,
    explode_salts,
    compute_salt,
    salt_bitmask,
)

DEFAULT_BLOCK_DOCUMENTS = 512
_SHINGLES_PER_DOCUMENT = 1024
_NUM_ANCHORS = 8


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = DEFAULT_BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the minimum id in the connected component, and that document is kept.
    ``block_documents`` bounds how much a task compares at once and does not affect the result.
    """
    sketches, roots = _sketch_and_link(docs, similarity, block_documents)
    labelled = _with_component(sketches.select("doc_id", "n_shingles"), roots)
    return labelled.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all input columns."""
    _, roots = _sketch_and_link(docs, similarity, DEFAULT_BLOCK_DOCUMENTS)
    return docs.join(roots, docs["doc_id"] == roots["node"], "left_anti")


def _sketch_and_link(
    docs: DataFrame, similarity: SimilarityConfig, block_documents: int
) -> tuple[DataFrame, DataFrame]:
    """Return all sketches and a mapping from each duplicate ``node`` to its root ``parent``."""
    texts = docs.select(doc_id(), text_or_empty())
    sketches = checkpoint(_compute_sketches(texts, similarity))
    linkable = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")

    postings = checkpoint(_build_inverted_lists(linkable, similarity))
    neighbourhoods = filter_duplicate_keys(
        postings, "hub", blocks=F.ceil(F.sum("load") / block_documents)
    )
    memberships = F.collect_list(
        F.struct("hub", "members", "blocks", "n_shingles", "load", "listed")
    )
    candidates = (
        neighbourhoods.groupBy("doc_id")
        .agg(memberships.alias("seats"))
        .join(texts, "doc_id")
    )
    in_large = F.array_max("seats.blocks") > 1
    candidates, metrics = checkpoint_with_metrics(
        candidates.dropDuplicates(["doc_id", "text"]), in_large=F.count_if(in_large)
    )

    single_block = candidates.select("doc_id", "text", F.inline("seats")).filter(
        "blocks = 1"
    )
    links = _link(_build_block_tiles(single_block, F.lit([0])), similarity).union(
        _link_identical_sets(linkable)
    )
    if not metrics["in_large"]:
        return sketches, find_component_roots(checkpoint(links))

    multi_block = checkpoint(
        _filter_link_candidates(
            candidates.filter(in_large), similarity, block_documents
        )
    )
    roots = find_component_roots(
        checkpoint(links.union(_link(_build_anchored_tiles(multi_block), similarity)))
    )
    tiles = _build_unmatched_tiles(multi_block, roots, block_documents)
    new_links, metrics = checkpoint_with_metrics(_link(tiles, similarity).distinct())
    return sketches, (
        find_component_roots(roots.union(new_links))
        if metrics["rows_stored"]
        else roots
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    return map_batches(
        texts, partial(sketch_documents, similarity=similarity), SKETCH_SCHEMA
    )


def _link_identical_sets(sketches: DataFrame) -> DataFrame:
    digests = sketches.select("doc_id", "set_digest")
    duplicates = filter_duplicate_keys(digests, "set_digest", parent=F.min("doc_id"))
    return duplicates.filter("doc_id > parent").selectExpr("doc_id AS node", "parent")


def _build_inverted_lists(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build a prefix-filtered inverted index over one document per distinct shingle set.

    ``listed`` holds the document's indexed values for each ``hub``. ``load`` is its weight in a
    block, measured in typical-sized documents.
    """
    representatives = sketches.groupBy("set_digest", "n_shingles", "sketch").agg(
        F.min("doc_id").alias("doc_id")
    )
    postings = representatives.select(
        "doc_id", "n_shingles", F.explode("sketch").alias("value")
    )
    shared_postings = filter_duplicate_keys(postings, "value", hub=F.min("doc_id"))
    rarest_first = F.sort_array(F.collect_list(F.struct("members", "value", "hub")))
    by_document = shared_postings.groupBy("doc_id", "n_shingles").agg(
        rarest_first.alias("shared")
    )

    small_set_overlap = F.expr(f"(n_shingles * {similarity.percent} + 99) div 100")
    min_overlap = F.least(small_set_overlap, F.lit(similarity.least_agreement))
    prefix_length = F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int")
    load = F.ceil(F.col("n_shingles") / _SHINGLES_PER_DOCUMENT)
    return (
        by_document.select(
            "doc_id", "n_shingles", F.inline(F.slice("shared", 1, prefix_length))
        )
        .groupBy("doc_id", "n_shingles", "hub")
        .agg(F.collect_list("value").alias("listed"))
        .withColumn("load", load)
    )


def _filter_link_candidates(
    candidates: DataFrame, similarity: SimilarityConfig, block_documents: int
) -> DataFrame:
    """Keep the members of large neighbourhoods that share enough shingles to be linked.

    Sets of sizes a <= b with similarity t share at least max(t * b, t * (a + b) / (1 + t))
    shingles. A neighbourhood's ``centre`` is the member with the fewest unique shingles.
    """
    row_key = F.xxhash64("doc_id", "text")
    full_set_config = replace(similarity, sketch_size=sys.maxsize)
    shingle_sets = _compute_sketches(
        candidates.select(row_key.alias("doc_id"), "text"), full_set_config
    )
    unique_shingle_counts = (
        shingle_sets.select("doc_id", F.explode("sketch").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("entry"))
        .filter("holders = 1")
        .groupBy("entry")
        .agg(F.count("*").alias("own"))
    )
    size = F.col("n_shingles")
    num_shared = F.col("n_shingles") - F.col("own")

    def meets_overlap_bound(other_size: Column) -> Column:
        return (100 + similarity.percent) * num_shared >= similarity.percent * (
            size + other_size
        )

    members = (
        candidates.withColumn("entry", row_key)
        .join(unique_shingle_counts, "entry", "left")
        .select("doc_id", "text", F.zeroifnull("own").alias("own"), F.inline("seats"))
        .filter((F.col("blocks") > 1) & (100 * num_shared >= similarity.percent * size))
    )
    return filter_duplicate_keys(
        checkpoint(members.drop("members", "blocks")),
        "hub",
        blocks=F.ceil(F.sum("load") / block_documents),
        centre=F.min(F.struct("own", "doc_id"))["doc_id"],
        least_size=F.min(F.when(meets_overlap_bound(size), size)),
    ).filter(meets_overlap_bound(F.col("least_size")))


def _build_anchored_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, copying the centre and about ``_NUM_ANCHORS`` anchors to each."""
    is_sampled = F.pmod(F.xxhash64("doc_id", "hub"), F.col("members")) < _NUM_ANCHORS
    is_anchor = is_sampled | (F.col("doc_id") == F.col("centre"))
    blocks = F.when(is_anchor, _all_block_ids("blocks")).otherwise(
        F.array(_assign_block("blocks"))
    )
    return _build_block_tiles(members, blocks)


def _build_block_tiles(members: DataFrame, blocks: Column) -> DataFrame:
    assigned = members.withColumns(
        {"block": F.explode(blocks), "component": F.col("doc_id")}
    )
    return _as_tiles(
        assigned, F.lit(0), F.col("block"), seeks=True, offered=True, settled=False
    )


def _build_unmatched_tiles(
    members: DataFrame, roots: DataFrame, block_documents: int
) -> DataFrame:
    """Pair each block of members outside the largest component with each block of all members."""
    members = _with_component(members, roots).withColumn("salt", compute_salt("doc_id"))
    components = members.groupBy("hub", "component").agg(
        F.sum("load").alias("load"), salt_bitmask()
    )
    hub_stats = components.groupBy("hub").agg(
        F.max(F.struct("load", "component"))["component"].alias("largest"),
        F.ceil((F.sum("load") - F.max("load")) / block_documents).alias("stray_blocks"),
        F.bit_or("salts").alias("salts"),
    )
    members = members.join(
        explode_salts(hub_stats.filter("stray_blocks > 0")), ["hub", "salt"]
    )
    in_largest = F.col("component") == F.col("largest")
    unmatched = members.filter(~in_largest).withColumn(
        "block", F.explode(_all_block_ids("blocks"))
    )
    all_members = members.withColumn("block", F.explode(_all_block_ids("stray_blocks")))
    probe_side = _as_tiles(
        unmatched,
        _assign_block("stray_blocks"),
        F.col("block"),
        seeks=True,
        offered=False,
        settled=False,
    )
    build_side = _as_tiles(
        all_members,
        F.col("block"),
        _assign_block("blocks"),
        seeks=False,
        offered=True,
        settled=in_largest,
    )
    return probe_side.union(build_side)


def _assign_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(blocks))


def _all_block_ids(blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def _as_tiles(
    members: DataFrame, tile_row: Column, tile_column: Column, **roles: Column | bool
) -> DataFrame:
    tile_key = ["hub", tile_row.alias("tile_row"), tile_column.alias("tile_column")]
    flags = [F.lit(value).alias(role) for role, value in roles.items()]
    return members.select(*tile_key, "doc_id", "component", "listed", "text", *flags)


def _link(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def find_links(tile: pa.Table) -> pa.Table:
        return link_tile(tile, similarity)

    return tiles.groupBy("hub", "tile_row", "tile_column").applyInArrow(
        find_links, LINK_SCHEMA
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))
