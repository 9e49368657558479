"""Incremental, reversible line deduplication across documents.

A ``LineIndex`` tracks exactly which documents contain each line. It keeps one cuckoo filter per shard,
containing only lines with a reference count of at least two: a line is inserted when its count reaches
two and deleted when it drops below. Most lines are unique, so the filters let them skip the exact lookup
that verifies filter hits. Source texts are never stored or modified, so when a line's owner is deleted,
the line is restored in the next document that contains it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.llm.corpus import WHITE_SPACE, deduplicate_by_id, text_or_empty
from modelkeel.llm.cuckoo import CuckooFilter
from modelkeel.llm.execution import choose_group_count, salted_join, stored
from modelkeel.session import create_local_df
from modelkeel.sources.folders import Location

MIN_KEY_CHARACTERS = 10
LINES_PER_SHARD = 1 << 20

_TABLE_SCHEMAS = {
    "references": "key binary, doc_id long",
    "counts": "key binary, n_docs long, owner long",
    "filters": "shard int, slots binary",
}
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def drop_duplicate_lines(
    docs: DataFrame, min_characters: int = MIN_KEY_CHARACTERS
) -> DataFrame:
    """Build a line index from ``docs`` and use it to deduplicate their lines. See ``LineIndex.apply``."""
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs)
    lines = _extract_line_keys(docs, min_characters)
    empty_index = LineIndex.empty(
        spark, choose_group_count(spark, lines.count(), LINES_PER_SHARD), min_characters
    )
    return empty_index._with_references(lines)._without_repeats(docs, lines)


@dataclass(frozen=True)
class LineIndex:
    """An inverted index of lines, with per-line reference counts, an ``owner`` (lowest ``doc_id``) and cuckoo filters.

    The index is immutable: ``insert`` and ``delete`` return a new index and write only the deltas to the
    shared directory. ``save`` compacts the deltas into plain tables, so call it every few updates.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    n_shards: int
    min_characters: int

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        n_shards: int,
        min_characters: int = MIN_KEY_CHARACTERS,
    ) -> LineIndex:
        """Create an empty index. Use roughly one shard per million expected lines."""
        return cls(
            *(create_local_df(spark, [], schema) for schema in _TABLE_SCHEMAS.values()),
            n_shards,
            min_characters,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load the index saved at ``path``."""
        tables = (
            spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        )
        return cls(*tables, **(Location(spark, path) / "settings.json").read_json())

    def save(self, path: str) -> LineIndex:
        """Publish the index to a new directory at ``path`` and return the reloaded index."""
        spark = self.counts.sparkSession
        with Location(spark, path).publishing() as staging_dir:
            for name in _TABLE_SCHEMAS:
                getattr(self, name).write.parquet((staging_dir / name).path)
            (staging_dir / "settings.json").write_json(
                {"n_shards": self.n_shards, "min_characters": self.min_characters}
            )
        return self.load(spark, path)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Return a new index with ``docs`` upserted. Existing documents are replaced, so this is idempotent."""
        return self.delete(docs)._with_references(
            _extract_line_keys(deduplicate_by_id(docs), self.min_characters)
        )

    def delete(self, docs: DataFrame) -> LineIndex:
        """Return the index as if the given ``doc_id`` values had never been inserted. Unknown IDs are ignored."""
        deleted_refs = stored(
            self.references.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        if deleted_refs.isEmpty():
            return self
        references = self.references.join(
            stored(deleted_refs.select("doc_id").distinct()), "doc_id", "left_anti"
        )
        old_counts = stored(
            self.counts.join(deleted_refs.select("key").distinct(), "key").selectExpr(
                "key", "n_docs AS n_before"
            )
        )
        remaining_refs = salted_join(
            references, old_counts, "key", uses="n_before", by="doc_id"
        )
        return self._changed(
            references,
            old_counts.join(_count_references(remaining_refs), "key", "left").fillna(
                {"n_docs": 0}
            ),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove lines shared by multiple indexed documents from every ``text`` except the owner's (lowest ID).

        Text is split on line feeds; null or empty text counts as one empty line. Lines are trimmed of ASCII
        whitespace, lowercased (A-Z only) and compared by 128-bit digest. Lines shorter than ``min_characters``
        after trimming are always kept. Adds ``n_lines`` and ``dropped_lines`` (zero-based line numbers) and
        preserves the other columns. Null IDs are dropped and rows are deduplicated by ID.
        """
        docs = deduplicate_by_id(docs)
        return self._without_repeats(
            docs, _extract_line_keys(docs, self.min_characters)
        )

    def _with_references(self, lines: DataFrame) -> LineIndex:
        added_refs = lines.select("key", "doc_id")
        added_counts = stored(_count_references(added_refs))
        old_counts = self.counts.join(added_counts, "key", "left_semi").toDF(
            "key", "n_before", "owner_before"
        )
        changes = added_counts.join(old_counts, "key", "left").fillna({"n_before": 0})
        totals = {
            "n_docs": F.col("n_before") + F.col("n_docs"),
            "owner": F.least("owner", "owner_before"),
        }
        return self._changed(
            self.references.unionByName(added_refs), changes.withColumns(totals)
        )

    def _changed(self, references: DataFrame, changes: DataFrame) -> LineIndex:
        """Return a new index with the reference count ``changes`` (``n_before`` to ``n_docs``) applied."""
        changes = stored(changes.select("key", "n_docs", "owner", "n_before"))
        counts = self.counts.join(changes, "key", "left_anti").unionByName(
            changes.filter("n_docs > 0").drop("n_before")
        )
        filter_changes = changes.filter("(n_docs > 1) != (n_before > 1)").selectExpr(
            "key", "n_docs > 1 AS enters"
        )
        updated = stored(
            self._by_shard(filter_changes, self.filters).applyInArrow(
                _update_filter, _TABLE_SCHEMAS["filters"]
            )
        )
        overflowed = updated.filter("slots IS NULL")
        if not overflowed.isEmpty():
            duplicate_keys = self._sharded(counts.filter("n_docs > 1")).join(
                overflowed, "shard", "left_semi"
            )
            shards_to_rebuild = self._by_shard(
                duplicate_keys.selectExpr("key", "true AS enters"), overflowed
            )
            rebuilt = stored(
                shards_to_rebuild.applyInArrow(
                    _update_filter, _TABLE_SCHEMAS["filters"]
                )
            )
            updated = updated.filter("slots IS NOT NULL").unionByName(rebuilt)
        filters = self.filters.join(updated, "shard", "left_anti").unionByName(updated)
        return LineIndex(
            references, counts, filters, self.n_shards, self.min_characters
        )

    def _sharded(self, keys: DataFrame) -> DataFrame:
        return keys.withColumns(
            {
                "shard": F.pmod(F.hash("key"), F.lit(self.n_shards)),
                "hash": F.xxhash64("key"),
            }
        )

    def _by_shard(self, keys: DataFrame, filters: DataFrame):
        """Cogroup ``keys``, which must be distinct, with ``filters`` by shard."""
        return self._sharded(keys).groupBy("shard").cogroup(filters.groupBy("shard"))

    def _without_repeats(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        keys = lines.groupBy("key").agg(F.count("*").alias("n_uses"))
        candidates = self._by_shard(keys, self.filters).applyInArrow(
            _probe_filter, "key binary, n_uses long"
        )
        duplicate_keys = stored(
            candidates.join(self.counts.filter("n_docs > 1"), "key").select(
                "key", "n_uses", "owner"
            )
        )
        dropped_lines = (
            salted_join(lines, duplicate_keys, "key", uses="n_uses", by="doc_id")
            .filter("doc_id != owner")
            .groupBy("doc_id")
            .agg(
                F.sort_array(F.flatten(F.collect_list("numbers"))).alias(
                    "dropped_lines"
                )
            )
        )
        joined = docs.drop("dropped_lines").join(
            dropped_lines.hint("shuffle_hash"), "doc_id", "left"
        )
        line_columns = {
            "text": F.split(text_or_empty(), "\n"),
            "dropped_lines": F.coalesce("dropped_lines", F.array()),
        }
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size("text") - 1), "dropped_lines"
        )
        deduplicated_text = F.concat_ws(
            "\n", F.transform(retained_indices, lambda index: F.get("text", index))
        )
        return joined.withColumns(line_columns).withColumns(
            {"text": deduplicated_text, "n_lines": F.size("text").cast("long")}
        )


def _extract_line_keys(docs: DataFrame, min_characters: int) -> DataFrame:
    """Materialize one row per document and line ``key`` with its line ``numbers``, skipping short lines."""
    line = F.col("line")
    # ``lower`` is much faster than ``translate`` but also affects non-ASCII letters, so use it only on ASCII lines.
    is_ascii = F.octet_length(line) == F.length(line)
    lowercased = F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, _UPPER_CASE, _UPPER_CASE.lower())
    )
    trimmed_lines = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda raw_line: F.btrim(raw_line, F.lit(WHITE_SPACE)),
    )
    return stored(
        docs.select(
            F.col("doc_id").cast("long"),
            F.posexplode(trimmed_lines).alias("number", "line"),
        )
        .filter(F.length(line) >= min_characters)
        .groupBy(
            "doc_id", F.unhex(F.substring(F.sha2(lowercased, 256), 1, 32)).alias("key")
        )
        .agg(F.collect_list("number").alias("numbers"))
    )


def _count_references(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(
        F.count("*").alias("n_docs"), F.min("doc_id").alias("owner")
    )


def _load_filter(filters: pa.Table) -> CuckooFilter | None:
    return next(
        (
            CuckooFilter.from_bytes(slots)
            for slots in filters["slots"].to_pylist()
            if slots
        ),
        None,
    )


def _update_filter(keys: pa.Table, filters: pa.Table) -> pa.Table:
    """Apply inserts and deletes to a shard's filter. Return no rows if ``keys`` is empty, or null ``slots`` on overflow."""
    hashes = keys["hash"].to_numpy()
    is_insert = keys["enters"].to_numpy().astype(bool)
    cuckoo = _load_filter(filters)
    if cuckoo is None:
        slots = CuckooFilter.holding(np.sort(hashes[is_insert])).to_bytes()
    else:
        cuckoo.delete(hashes[~is_insert])
        slots = cuckoo.to_bytes() if cuckoo.insert(np.sort(hashes[is_insert])) else None
    return pa.table(
        {
            "shard": keys["shard"][:1],
            "slots": pa.array([slots], pa.binary())[: len(keys)],
        }
    )


def _probe_filter(keys: pa.Table, filters: pa.Table) -> pa.Table:
    cuckoo = _load_filter(filters)
    candidates = (
        keys.filter(cuckoo.contains(keys["hash"].to_numpy())) if cuckoo else keys[:0]
    )
    return candidates.select(["key", "n_uses"])
