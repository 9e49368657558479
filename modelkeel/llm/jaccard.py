"""Cluster near-duplicate documents with an exact Jaccard self-join using adaptive prefix filtering (see ``prefixes``).

A cluster of near-duplicates has quadratically many edges, but a spanning tree is enough to connect it.
Each document is therefore first verified against the leaders of its prefix shingles, which connects
clusters in linear time. The full prefix join then runs only across components, since an edge within a
component cannot change the result. This preserves connectivity without self-joining any cluster.

Use ``join_similar`` to get all edges between distinct shingle sets.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelkeel.errors import SettingsError
from modelkeel.llm.components import connected_components
from modelkeel.llm.corpus import select_document_texts, deduplicate_by_id
from modelkeel.llm.execution import salted_join, stored, stores_only_its_result
from modelkeel.llm.prefixes import rank_shingles
from modelkeel.session import new_intermediate_path, temporary_steps

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
LEADERS_PER_DOCUMENT = 2
# Retry with new leaders while the prefix join would compare more than this many pairs per prefix entry.
PAIRS_PER_ENTRY = 32
# Approximate number of documents on each side of a tile when joining documents that share a shingle.
TILE_DOCUMENTS = 512


class SimilarityJoin(NamedTuple):
    """The similarity graph of a corpus, with identical shingle sets grouped into equivalence classes.

    ``members`` has one row per document: ``n_shingles``, ``class_id`` (the minimum ``doc_id`` in its class)
    and ``n_links`` (the number of other similar documents, including exact duplicates). ``links`` has one
    row per pair of similar classes: ``one``, ``other`` (the larger ID) and their ``similarity``.
    """

    members: DataFrame
    links: DataFrame


@stores_only_its_result
def find_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in its connected component.

    Two documents are linked if the Jaccard similarity of their word shingle sets is at least ``similarity``;
    the comparison is exact at the threshold. Text is split on ASCII whitespace, only A-Z is lowercased, and
    shingles are compared as 64-bit hashes. A text with fewer than ``shingle_words`` words yields one shingle;
    a null or blank text yields none and matches nothing. Null IDs are dropped and rows are deduplicated by ID.
    """
    threshold = _validate_threshold(shingle_words, similarity)
    sizes, sets = rank_shingles(select_document_texts(docs), shingle_words, threshold)
    components = _empty_components(docs.sparkSession)
    entries = _prefix_entries(
        sets.withColumn("component_id", F.col("doc_id")), threshold
    )
    max_pairs = math.inf
    for attempt in count():
        links = _verify_pairs(
            _pairs_with_leaders(entries, attempt, threshold), sets, threshold
        )
        components = connected_components(
            components.union(links.select("one", "other"))
        )
        entries = _cross_component_entries(sets, components, threshold)
        n_entries, n_pairs = entries.agg(F.count("*"), F.sum("n_minority")).first()
        if not n_entries or not PAIRS_PER_ENTRY * n_entries < n_pairs <= max_pairs:
            break
        max_pairs = n_pairs / 2
    if n_entries:
        links = _links_by_prefix(entries, sets, threshold)
        components = connected_components(
            components.union(links.select("one", "other"))
        )
    return sizes.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the document with the lowest ID in each ``find_near_copies`` component, preserving all columns."""
    duplicate_ids = (
        find_near_copies(docs, shingle_words, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return deduplicate_by_id(docs).join(stored(duplicate_ids), "doc_id", "left_anti")


def join_similar(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> SimilarityJoin:
    """Return all similar pairs, using the same similarity rule and edge-case handling as ``find_near_copies``.

    Exact duplicates are never compared pairwise, regardless of their number. Distinct near-duplicates are
    compared in tiles distributed across all tasks, so the cost scales with the number of links returned.
    If only the clusters are needed, ``find_near_copies`` is much cheaper. A document with no shingles forms
    a singleton class.
    """
    spark = docs.sparkSession
    threshold = _validate_threshold(shingle_words, similarity)
    members_path = new_intermediate_path(spark)
    links_path = new_intermediate_path(spark)
    with temporary_steps(spark):
        sizes, sets = rank_shingles(
            select_document_texts(docs), shingle_words, threshold
        )
        members = _with_equivalence_classes(sizes, sets)
        representatives = members.filter("doc_id = class_id").select(
            "doc_id", "class_size"
        )
        distinct_sets = stored(sets.join(representatives, "doc_id"))
        entries = _cross_component_entries(
            distinct_sets, _empty_components(spark), threshold
        )
        links = _links_by_prefix(
            entries, distinct_sets, threshold, "class_size"
        ).selectExpr(
            "one",
            "other",
            "overlap / (one_set.size + other_set.size - overlap) AS similarity",
            "one_set.class_size AS n_one",
            "other_set.class_size AS n_other",
        )
        links = stored(links, links_path)
        members = stored(_with_link_counts(members, links), members_path)
    return SimilarityJoin(members, links.drop("n_one", "n_other"))


def _validate_threshold(shingle_words: int, similarity: float) -> Fraction:
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise SettingsError(
            "The similarity must be above 0 and at most 1, and a shingle needs a word."
        )
    return Fraction(similarity).limit_denominator(10**6)


def _empty_components(spark: SparkSession) -> DataFrame:
    return spark.range(0).select(
        F.col("id").alias("doc_id"), F.col("id").alias("component_id")
    )


def _with_equivalence_classes(sizes: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``class_id`` and ``class_size``. A set can equal another only if all its shingles are shared."""
    fully_shared = sets.filter("n_shared = size").select("doc_id", "digest")
    classes = fully_shared.groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    duplicates = salted_join(
        fully_shared,
        stored(classes.filter("class_size > 1")),
        "digest",
        uses="class_size",
        by="doc_id",
    )
    singleton_defaults = {
        "class_id": F.coalesce("class_id", "doc_id"),
        "class_size": F.coalesce("class_size", F.lit(1)),
    }
    return stored(
        sizes.join(duplicates.drop("digest"), "doc_id", "left").withColumns(
            singleton_defaults
        )
    )


def _with_link_counts(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, counting the other members of a document's class and all members of linked classes."""
    intra_class = members.filter("doc_id = class_id").selectExpr(
        "class_id", "class_size", "class_size - 1 AS n"
    )
    inter_class = links.selectExpr(
        "stack(2, one, n_one, n_other, other, n_other, n_one) AS (class_id, class_size, n)"
    )
    counts = (
        intra_class.union(inter_class)
        .filter("n > 0")
        .groupBy("class_id", "class_size")
        .agg(F.sum("n").alias("n_links"))
    )
    members = members.drop("class_size")
    joined = salted_join(
        members, stored(counts), "class_id", uses="class_size", by="doc_id", how="left"
    )
    return joined.select(
        *members.columns, F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def _prefix_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode prefixes into one row per ``shingle`` that could be a set's first match.

    ``entry.left`` is the number of shingles remaining from that position onward.
    """
    entry_columns = ["doc_id", "component_id", "size"]
    exploded = sets.select(
        *entry_columns, "n_shared", F.posexplode("prefix").alias("place", "shingle")
    )
    n_remaining = F.col("n_shared") - F.col("place")
    candidates = exploded.filter(
        n_remaining * threshold.denominator >= F.col("size") * threshold.numerator
    )
    return candidates.select(
        "shingle", F.struct(*entry_columns, n_remaining.alias("left")).alias("entry")
    )


def _required_overlap(size: Column, other_size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap for two sets of the given sizes to meet the threshold."""
    numerator = threshold.numerator
    denominator = threshold.numerator + threshold.denominator
    return F.call_function(
        "div", (size + other_size) * numerator + (denominator - 1), F.lit(denominator)
    )


def _is_candidate_pair(one: Column, other: Column, threshold: Fraction) -> Column:
    """Check that two entries for a shingle are in different components and pass the positional filter as a first match."""
    can_reach_overlap = F.least(one["left"], other["left"]) >= _required_overlap(
        one["size"], other["size"], threshold
    )
    return can_reach_overlap & (one["component_id"] != other["component_id"])


def _pairs_with_leaders(
    entries: DataFrame, attempt: int, threshold: Fraction
) -> DataFrame:
    """Pair each document with the most frequent leaders of its prefix shingles.

    On the first attempt, a shingle's leader is the set with the smallest fraction of rarer shingles,
    typically a cluster's original document. Later attempts pick a pseudorandom set outside the shingle's
    majority component.
    """
    entry, leader = F.col("entry"), F.col("leader")
    sort_key = -entry["left"] / entry["size"]
    if attempt:
        sort_key = F.struct(
            ~F.col("in_minority"), F.xxhash64(entry["doc_id"], F.lit(attempt))
        )
    best_entry = F.min_by("entry", F.struct(sort_key, entry["doc_id"])).alias("leader")
    leaders = stored(
        entries.groupBy("shingle")
        .agg(best_entry, F.count("*").alias("n"))
        .filter("n > 1")
    )
    with_leaders = salted_join(
        entries.select("shingle", "entry"),
        leaders,
        "shingle",
        uses="n",
        by="entry.doc_id",
    )
    votes = (
        with_leaders.filter(_is_candidate_pair(entry, leader, threshold))
        .groupBy(entry["doc_id"].alias("one"), leader["doc_id"].alias("other"))
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("one").orderBy(F.desc("count"), "other")
    )
    return (
        votes.withColumn("place", rank)
        .filter(F.col("place") <= LEADERS_PER_DOCUMENT)
        .select("one", "other")
    )


def _prune_prefix_entries(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep entries with enough remaining shingles to match the smallest candidate set for their shingle."""
    entry = F.col("entry")
    size = entry["size"]
    component = entry["component_id"]
    min_size = F.min(
        F.when(entry["left"] >= _required_overlap(size, size, threshold), size)
    ).alias("smallest")
    spans_components = (F.min(component) != F.max(component)).alias("is_contested")
    shingle_stats = entries.groupBy("shingle").agg(
        min_size, spans_components, F.count("*").alias("n")
    )
    shingle_stats = stored(
        shingle_stats.filter("is_contested AND smallest IS NOT NULL")
    )
    joined = salted_join(entries, shingle_stats, "shingle", uses="n", by="entry.doc_id")
    can_reach_overlap = entry["left"] >= _required_overlap(
        size, F.col("smallest"), threshold
    )
    return stored(joined.filter(can_reach_overlap).select("shingle", "entry"))


def _cross_component_entries(
    sets: DataFrame, components: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return prefix entries for shingles that span multiple components.

    ``n_minority`` counts a shingle's entries outside its largest component. Sets with the same digest are
    equally similar to any other set, so they are deduplicated within each component.
    """
    labeled_sets = sets.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    representative = F.min_by(
        F.struct("doc_id", "size", "n_shared", "matches", "prefix"), "doc_id"
    ).alias("first")
    distinct_sets = (
        labeled_sets.groupBy("component_id", "digest")
        .agg(representative)
        .select("component_id", "first.*")
    )
    entries = _prune_prefix_entries(
        _prefix_entries(stored(distinct_sets), threshold), threshold
    )
    shingle_stats = (
        entries.groupBy("shingle", "entry.component_id")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("n"),
            F.max(F.struct("count", "component_id")).alias("largest"),
        )
        .selectExpr(
            "shingle",
            "n",
            "n - largest.count AS n_minority",
            "largest.component_id AS majority",
        )
    )
    joined = salted_join(
        entries,
        stored(shingle_stats.filter("n_minority > 0")),
        "shingle",
        uses="n",
        by="entry.doc_id",
    )
    return stored(
        joined.withColumn(
            "in_minority", F.col("entry.component_id") != F.col("majority")
        )
    )


def _pairs_by_prefix(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate cross-component candidate pairs that share a prefix shingle and pass the positional filter."""

    def assign_tiles(
        df: DataFrame, alias: str, count_col: str, other_count_col: str
    ) -> DataFrame:
        n_tiles, n_other_tiles = (
            F.ceil(F.col(name) / TILE_DOCUMENTS)
            for name in (count_col, other_count_col)
        )
        return df.select(
            "shingle",
            F.col("entry").withField("in_minority", F.col("in_minority")).alias(alias),
            F.pmod(F.xxhash64("entry.doc_id"), n_tiles).alias(f"tile_by_{count_col}"),
            F.explode(F.sequence(F.lit(0).cast("long"), n_other_tiles - 1)).alias(
                f"tile_by_{other_count_col}"
            ),
        )

    one, other = F.col("one"), F.col("other")
    minority_entries = assign_tiles(
        entries.filter("in_minority"), "one", "n_minority", "n"
    )
    all_entries = assign_tiles(entries, "other", "n", "n_minority")
    pairs = minority_entries.join(
        all_entries, ["shingle", "tile_by_n_minority", "tile_by_n"]
    )
    pairs = pairs.filter(
        _is_candidate_pair(one, other, threshold)
        & (~other["in_minority"] | (one["doc_id"] < other["doc_id"]))
    )
    doc_ids = (one["doc_id"], other["doc_id"])
    return pairs.select(
        F.least(*doc_ids).alias("one"), F.greatest(*doc_ids).alias("other")
    ).distinct()


def _with_sets(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Join ``columns`` from ``sets`` onto both sides of each pair as the structs ``one_set`` and ``other_set``."""
    pairs = stored(pairs)
    pair_counts = (
        pairs.select(F.explode(F.array("one", "other")).alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    paired_sets = stored(
        sets.join(pair_counts, "doc_id").select(
            "doc_id", "count", F.struct(*columns).alias("set")
        )
    )
    for join_key, salt_col in (("other", "one"), ("one", "other")):
        lookup = paired_sets.toDF(join_key, "count", f"{join_key}_set")
        pairs = salted_join(pairs, lookup, join_key, uses="count", by=salt_col).drop(
            "count"
        )
    return pairs


def _filter_by_prefix_matches(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep pairs whose extended prefixes have at least the number of matches required by the larger set.

    The extra shingles are more frequent, so they are used only to filter pairs and never as join keys.
    """
    sides = (F.col("one_set"), F.col("other_set"))
    min_overlap = _required_overlap(*(side["size"] for side in sides), threshold)
    min_matches = F.greatest(
        *(F.struct(side["size"], side["matches"]) for side in sides)
    )["matches"]
    prefixes = (
        F.slice(
            side["prefix"],
            1,
            (side["n_shared"] - min_overlap + min_matches).cast("int"),
        )
        for side in sides
    )
    joined = _with_sets(pairs, sets, "size", "n_shared", "matches", "prefix")
    return joined.filter(F.size(F.array_intersect(*prefixes)) >= min_matches).select(
        "one", "other"
    )


def _links_by_prefix(
    entries: DataFrame, sets: DataFrame, threshold: Fraction, *columns: str
) -> DataFrame:
    """Find all cross-component links among ``entries``, with the same schema as ``_verify_pairs``."""
    candidates = _filter_by_prefix_matches(
        _pairs_by_prefix(entries, threshold), sets, threshold
    )
    return _verify_pairs(candidates, sets, threshold, *columns)


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction, *columns: str
) -> DataFrame:
    """Keep pairs whose exact Jaccard similarity meets the threshold, adding ``overlap`` and both sets' ``columns``."""
    overlap = F.size(F.array_intersect("one_set.shared", "other_set.shared"))
    min_overlap = _required_overlap(
        F.col("one_set.size"), F.col("other_set.size"), threshold
    )
    return (
        _with_sets(pairs, sets, "size", "shared", *columns)
        .filter(overlap >= min_overlap)
        .withColumn("overlap", overlap)
    )
