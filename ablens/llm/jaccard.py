"""Exact Jaccard similarity self-join of documents on their word shingles, using a prefix tree.

1. Documents with identical shingle sets collapse into one node, so exact duplicates are never compared.
2. A node is pruned if a slice of the hash space already has too many shingles unique to it to meet the threshold.
3. The remaining nodes' shingles are counted and ordered globally by ascending frequency. Shingles that occur
   in exactly the same nodes are merged into one weighted token.
4. Prefix filtering: two similar sets must share a prefix token. Each token is assigned to a cell keyed by the
   minimum node id containing it, so a node is replicated to few cells. A pair is counted in the cell of its
   first shared token.
5. Each cell's sets are joined through a trie, in blocks of bounded size. A block emits each node's local
   component and link count rather than individual pairs.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    equal_null,
    explode,
    isnotnull,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ablens.llm.arrays import (
    lengths_to_bounds,
    to_list_array,
    concat_ranges,
    iter_task_chunks,
)
from ablens.llm.frames import (
    attach,
    deterministic_uniform,
    apply_per_tile,
    materialize,
    unique_column_name,
    anti_join,
)
from ablens.llm.set_trie import OrderedSets, SetTrie
from ablens.llm.words import shingle_hashes, shingle_starts, split_words
from ablens.plans.components import connected_components
from ablens.plans.joins import lookup_join

# When sizing blocks, this many tokens count as one extra node, so blocks of large sets hold fewer nodes.
_TOKENS_PER_NODE = 256


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    *,
    count_links: bool = True,
    block: int = 1_000,
) -> DataFrame:
    """Cluster ``doc_id, text`` rows by Jaccard similarity, returning ``doc_id, n_shingles, component_id, n_links``.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set is its distinct shingles of
    ``shingle_words`` words, or its whole word sequence if that is shorter. Two documents are linked if their
    Jaccard similarity is at least ``min_percent`` percent. ``component_id`` is the minimum id in the connected
    component, and ``n_links`` counts the linked documents, including exact duplicates.

    Counting links compares all near-duplicates in a group, in parallel tiles of ``block`` by ``block``. If
    ``count_links`` is false, ``n_links`` is omitted and already connected documents are not compared,
    so the cost for a very large group of near-duplicates is linear rather than quadratic.

    Texts that are null or have no words have no links. Rows with a null id are dropped, and duplicate ids
    are resolved by keeping the row whose text sorts last.
    """
    return _compute_classes(
        _deduplicate_by_id(docs), shingle_words, min_percent, count_links, block
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum id in each of the ``similarity_classes``, preserving all columns."""
    docs = _deduplicate_by_id(docs)
    classes = _compute_classes(
        docs, shingle_words, min_percent, count_links=False, block=1_000
    )
    return anti_join(
        docs, col("doc_id"), classes.filter("doc_id != component_id").select("doc_id")
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as flat values and list bounds."""
    words = split_words(texts)
    hashes, (starts, bounds) = words.hashes(), shingle_starts(
        words.bounds, shingle_words
    )
    shingles = shingle_hashes(hashes, starts, shingle_words)
    for length in np.intersect1d(words.counts, np.arange(1, shingle_words)).tolist():
        is_short = words.counts == length
        text_hashes = shingle_hashes(hashes, words.bounds[:-1][is_short], length)
        shingles = np.insert(shingles, bounds[:-1][is_short], text_hashes)
        bounds = bounds + lengths_to_bounds(is_short)

    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, dtype=np.bool_)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[bounds] = True
    return shingles[is_new[:-1]], lengths_to_bounds(is_new)[bounds]


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    docs = docs.filter(isnotnull("doc_id"))
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    rank_col = unique_column_name(docs, "place")
    ranked = docs.withColumn(
        rank_col, row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    )
    return ranked.filter(col(rank_col) == 1).drop(rank_col)


def _compute_classes(
    docs: DataFrame, shingle_words: int, min_percent: int, count_links: bool, block: int
) -> DataFrame:
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            f"Cannot join on {min_percent}% of shingles of {shingle_words} words"
        )
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    profiles = materialize(
        _build_set_profiles(texts, shingle_words, min_percent), "profiles"
    )
    nodes = materialize(_build_nodes(profiles, min_percent), "nodes")
    candidates = attach(
        texts, nodes.select(col("node").alias("doc_id")), ["doc_id"], "inner"
    )
    members = _cell_members(
        _weighted_tokens(candidates, shingle_words), nodes, min_percent
    )

    if count_links:
        star_edges = _join_cells(
            members.withColumn("is_stored", col("leads")), min_percent, block
        )
    else:
        star_edges = _connect_cells(members, min_percent, block)
    link_counts = star_edges.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = nodes.join(_connected_components(star_edges), "node", "left").join(
        link_counts, "node", "left"
    )
    node_classes = labelled.select(
        "fingerprint",
        coalesce("component_id", "node").alias("component_id"),
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
    )
    classes = attach(profiles.drop("slice"), node_classes, ["fingerprint"]).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )
    return classes if count_links else classes.drop("n_links")


def _build_set_profiles(
    texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Compute each shingle set's size, fingerprint and hashes within a slice of the hash space.

    The slice covers about 1.5 times the fraction of unshared shingles that the threshold allows.
    """
    slice_end = min(int(2**64 * 1.5 * (101 - min_percent) / 100), 2**64 - 1) - 2**63

    def compute_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_task_chunks(batches):
            shingles, bounds = shingle_sets(chunk["text"], shingle_words)
            in_slice = shingles <= slice_end
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": np.diff(bounds),
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles[start:end])
                        for start, end in pairwise(bounds)
                    ],
                    "slice": to_list_array(
                        shingles[in_slice], lengths_to_bounds(in_slice)[bounds]
                    ),
                }
            )

    return texts.mapInArrow(
        compute_profiles,
        "doc_id long, n_shingles long, fingerprint binary, slice array<long>",
    )


def _build_nodes(profiles: DataFrame, min_percent: int) -> DataFrame:
    """Return ``node, fingerprint, size, copies`` per distinct set that may have a link, keyed by minimum doc id."""
    unique_shingle_counts = (
        profiles.select("doc_id", explode("slice").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    return (
        profiles.filter("n_shingles > 0")
        .groupBy("fingerprint", col("n_shingles").alias("size"))
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
        .join(unique_shingle_counts, "node", "left")
        .filter(100 * zeroifnull("own") <= (100 - min_percent) * col("size"))
        .drop("own")
    )


def _weighted_tokens(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Merge shingles shared by the same set of nodes into tokens weighted by shingle count.

    Returns ``node, frequency, cell, holders, weight``.
    """

    def compute_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_task_chunks(batches):
            shingles = to_list_array(*shingle_sets(chunk["text"], shingle_words))
            yield pa.record_batch({"node": chunk["doc_id"], "shingles": shingles})

    sets = materialize(
        texts.mapInArrow(compute_shingle_sets, "node long, shingles array<long>"),
        "sets",
    )
    postings = sets.select("node", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("frequency"),
        F.min("node").alias("cell"),
        bit_xor(xxhash64("node")).alias("holders"),
    )
    shared = lookup_join(
        postings,
        materialize(shingle_stats.filter("frequency > 1"), "shared-shingles"),
        ["shingle"],
    )
    return shared.groupBy("node", "frequency", "cell", "holders").agg(
        count("*").alias("weight")
    )


def _cell_members(tokens: DataFrame, nodes: DataFrame, min_percent: int) -> DataFrame:
    """Return ``cell, leads, node, size, copies, tokens`` for each cell in a node's prefix.

    The smaller set of a pair allows fewer mismatches, so it needs only a shorter indexing prefix, whose cells
    are flagged by ``leads``. Members without the flag, such as pages that share only a template, need not be
    compared with each other.
    """
    token = struct("frequency", "cell", "holders", "weight")
    suffix_len, size = col("rest"), col("size")
    ordered_sets = (
        tokens.join(nodes, "node")
        .withColumn(
            "rest",
            F.sum("weight").over(Window.partitionBy("node").orderBy(token.desc())),
        )
        .groupBy("node", "size", "copies")
        .agg(
            sort_array(collect_list(token)).alias("tokens"),
            collect_set(
                when(100 * suffix_len >= min_percent * size, col("cell"))
            ).alias("cells"),
            collect_set(
                when(
                    (100 + min_percent) * suffix_len >= 2 * min_percent * size,
                    col("cell"),
                )
            ).alias("led"),
        )
    )
    members = materialize(
        ordered_sets.filter("size(cells) > 0"), "ordered-sets"
    ).withColumn("cell", explode("cells"))
    return members.withColumn("leads", array_contains("led", col("cell"))).drop(
        "cells", "led"
    )


def _connect_cells(members: DataFrame, min_percent: int, block: int) -> DataFrame:
    """Return star edges with the same connected components as the full similarity graph.

    In a skewed cell, one block of ``leads`` members is first joined with all members. Any link still needed
    then involves a member outside the cell's largest component.
    """
    skewed = materialize(
        members.filter("leads").groupBy("cell").count().filter(col("count") > block),
        "crowded-cells",
    )
    members = attach(members, skewed, ["cell"])
    in_first_block = col("leads") & (
        deterministic_uniform("node") * zeroifnull("count") < block
    )
    star_edges = _join_cells(
        members.withColumn("is_stored", in_first_block), min_percent, block
    )
    if skewed.isEmpty():
        return star_edges

    labelled = attach(
        members.filter(isnotnull("count")), _connected_components(star_edges), ["node"]
    )
    component_sizes = labelled.groupBy("cell", "component_id").agg(
        count("*").alias("members")
    )
    largest_components = component_sizes.groupBy("cell").agg(
        F.max(when(isnotnull("component_id"), struct("members", "component_id"))).alias(
            "commonest"
        ),
        F.sum("members").alias("members"),
    )
    fewer_outside = col("members") - col("commonest.members") < col("count")
    is_stored = when(
        fewer_outside, ~equal_null("component_id", "commonest.component_id")
    ).otherwise(col("leads"))
    second_pass_members = attach(labelled, largest_components, ["cell"]).withColumn(
        "is_stored", is_stored
    )
    return star_edges.unionByName(_join_cells(second_pass_members, min_percent, block))


def _join_cells(members: DataFrame, min_percent: int, block: int) -> DataFrame:
    """Join each cell's ``is_stored`` members with all of its members, returning ``node, centre, links``."""

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, 1 + F.size("tokens") / _TOKENS_PER_NODE)) / block
        )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, min_percent)

    members = members.select("cell", "is_stored", "node", "size", "copies", "tokens")
    cells = members.groupBy("cell").agg(
        count_blocks(col("is_stored")).alias("tries"),
        count_blocks(lit(True)).alias("probes"),
        count("*").alias("members"),
    )
    members = attach(
        members, cells.filter("tries > 0 AND members > 1"), ["cell"], "inner"
    )
    n_blocks = (col("tries"), col("probes"))
    schema = "node long, centre long, links long"
    return materialize(
        apply_per_tile(
            members.filter("is_stored"),
            members,
            "node",
            n_blocks,
            join_tile,
            schema,
            ["cell"],
        ),
        "stars",
    )


def _join_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    is_left, is_stored, sizes, copies = (
        tile[name].to_numpy() for name in ("is_left", "is_stored", "size", "copies")
    )
    nodes, local_ids = np.unique(tile["node"].to_numpy(), return_inverse=True)
    centres = np.arange(len(nodes))
    links = np.zeros(len(nodes), dtype=np.int64)

    build_rows = np.flatnonzero(is_left)
    probe_rows = np.flatnonzero(~is_left)
    if len(build_rows) and len(probe_rows):
        lengths = pc.list_value_length(tile["tokens"]).to_numpy()
        ranks, cells, weights = _rank_tokens(pc.list_flatten(tile["tokens"]))

        def to_ordered_sets(rows: np.ndarray) -> OrderedSets:
            tokens = ranks[
                concat_ranges(lengths_to_bounds(lengths)[rows], lengths[rows])
            ]
            return OrderedSets(
                tokens,
                lengths_to_bounds(lengths[rows]),
                sizes[rows],
                np.where(is_stored, local_ids, -1)[rows],
            )

        trie = SetTrie(to_ordered_sets(build_rows), weights)
        for row, matches in trie.join(
            to_ordered_sets(probe_rows), cells == tile["cell"][0].as_py(), min_percent
        ):
            build_row = build_rows[row]
            matched_rows = probe_rows[matches]
            links[local_ids[build_row]] += copies[matched_rows].sum()
            links[local_ids[matched_rows]] += copies[build_row]
            centres[np.isin(centres, centres[local_ids[matched_rows]])] = centres[
                local_ids[build_row]
            ]
    return pa.table(
        {
            "node": nodes[links > 0],
            "centre": nodes[centres[links > 0]],
            "links": links[links > 0],
        }
    )


def _rank_tokens(tokens: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's dense rank within the tile, and the cell and weight of each rank."""
    fields = np.stack([field.to_numpy() for field in tokens.flatten()])
    order = np.lexsort(fields[2::-1])
    is_new = np.append(True, np.diff(fields[:, order]).any(axis=0))
    ranks = np.empty(len(order), dtype=np.int64)
    ranks[order] = np.cumsum(is_new) - 1
    _, cells, _, weights = fields[:, order[is_new]]
    return ranks, cells, weights


def _connected_components(star_edges: DataFrame) -> DataFrame:
    """Return ``node, component_id`` for the linked nodes, labelling each component with its minimum node id."""
    labels = connected_components(
        star_edges.filter("node != centre").selectExpr("node AS a", "centre AS b")
    )
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    return attach(labels, component_ids, ["component"], "inner").drop("component")
