"""Incremental, reversible deduplication of lines shared across documents, such as menus and licence notices.

A line's key is the line with ASCII whitespace stripped from both ends and A-Z lowercased. If a key has at least
`min_chars` code points and occurs in at least `min_documents` documents, it is kept only in its owner, the document
with the smallest id. Keys are stored as 128-bit BLAKE2 digests. The index never modifies texts, so deleting a
document transfers ownership of its lines to the next document that contains them.

Each update appends to three tables in a single commit:

- `references`: a changelog of the keys added to or removed from each document.
- `counts`: the exact document count (`holders`) and the owner of each key affected by the update.
- `filters`: two cuckoo filters per key shard, one for all present keys (`held`) and one for duplicates (`shared`).
  Most keys are new on arrival and never duplicated, and the filters let these skip the join with `counts`.

Compaction merges all changes into one step and reshards the keys, so cost scales with corpus size, not history.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    broadcast,
    col,
    collect_set,
    least,
    lit,
    max_by,
    pmod,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyshelf.llm.batches import slice_texts
from tallyshelf.llm.cuckoo import CuckooFilter
from tallyshelf.llm.expressions import doc_id, let, index_range, text_or_empty
from tallyshelf.sinks.commits import CommitLog, PendingCommit
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.staging import create_scratch_folder, scratch_scope, stage

KEYS_PER_SHARD = 400_000
# A key is hot if it occurs in over 1/HOT_KEYS of all lines. This bounds the number of hot keys, which are broadcast.
HOT_KEYS = 100_000

_KEY_COLUMNS = ["high", "low"]
_TABLE_SCHEMAS = {
    "references": "doc_id long, high long, low long, change int",
    "counts": "high long, low long, before long, holders long, owner long",
    "filters": "shard long, held binary, shared binary",
}


@dataclass(frozen=True)
class LineIndex:
    """Line deduplication index for a changing corpus, persisted in a folder.

    Shards of a new index are sized from `expected_lines`, or from the first batch if it is not set. Filters that
    fill up return more false positives until `compact` is called. Rows with the same id form one document. Rows
    with a null id are neither indexed nor deduplicated. A null or empty text counts as one empty line, texts are
    never truncated, and extra columns are ignored.
    """

    folder: Folder
    min_chars: int = 10
    min_documents: int = 2
    expected_lines: int = 0

    def insert(self, documents: DataFrame) -> None:
        """Upsert documents into the index. Existing documents are replaced, so the call is idempotent."""
        with scratch_scope():
            self._replace(
                documents.select(doc_id()), stage(self._keyed_lines(documents))
            )

    def delete(self, documents: DataFrame) -> None:
        """Delete documents by `doc_id`, as if they had never been inserted. Unknown ids are ignored."""
        empty_lines = self.folder.spark.createDataFrame(
            [], _TABLE_SCHEMAS["references"]
        )
        with scratch_scope():
            if self._log.recover():
                self._replace(documents.select(doc_id()), empty_lines)

    def deduplicate(self, documents: DataFrame, insert: bool = False) -> DataFrame:
        """Drop duplicate lines owned by other documents.

        Returns `doc_id`, the deduplicated `text`, `n_lines` and `n_dropped` for each input row. With `insert`, the
        documents are upserted first, reusing the same pass over their lines. Empty input gives empty output.
        """
        scratch_folder = create_scratch_folder(self.folder.spark)
        with scratch_scope():
            lines = stage(self._keyed_lines(documents))
            if insert:
                self._replace(documents.select(doc_id()), lines)
            duplicates = self._with_owners(lines).where("doc_id != owner")
            dropped_lines = scratch_folder.write(
                duplicates.groupBy("doc_id", "text_hash").agg(
                    collect_set("line").alias("dropped")
                )
            )
        rows = _with_text_hash(documents).join(
            dropped_lines, ["doc_id", "text_hash"], "left"
        )
        deduped_text = when(col("dropped").isNull(), col("text")).otherwise(
            let(split("text", "\n"), _join_kept_lines)
        )
        return rows.select(
            "doc_id",
            deduped_text.alias("text"),
            size(split("text", "\n")).cast("long").alias("n_lines"),
            zeroifnull(array_size("dropped")).cast("long").alias("n_dropped"),
        )

    def reference_counts(self) -> DataFrame:
        """Return each referenced key (`high` and `low` halves) with its document count (`holders`) and `owner`."""
        return _latest(self._read("counts")).where("holders > 0")

    def compact(self) -> None:
        """Rewrite the index with only live references and counts, resizing the shards. Results are unaffected.

        No files are deleted: the folders in `superseded_steps` are never read again, and cleanup is up to the caller.
        """
        with self._log.transaction() as draft:
            if not self._layout():
                return
            net_references = (
                self._read("references")
                .groupBy("doc_id", *_KEY_COLUMNS)
                .agg(F.sum("change").alias("held"))
            )
            self._append(
                draft,
                "references",
                net_references.where("held > 0").selectExpr(
                    "doc_id", *_KEY_COLUMNS, "1 AS change"
                ),
            )
            initial_counts = self.reference_counts().selectExpr(
                *_KEY_COLUMNS, "0L AS before", "holders", "owner"
            )
            counts = self._append(draft, "counts", initial_counts)
            draft.notes.update(
                self._new_layout(max(self.expected_lines, counts.count())),
                first_step=draft.number,
            )
            self._append(
                draft,
                "filters",
                self._updated_filters(self._filters().limit(0), counts, draft.notes),
            )

    def superseded_steps(self) -> list[str]:
        """Return the paths of the step folders that the index no longer reads."""
        first_live_steps = dict.fromkeys(_TABLE_SCHEMAS, self._first_step()) | {
            "filters": self._log.version()
        }
        return [
            (self.folder / table / f"step={step}").path
            for table, first_step in first_live_steps.items()
            for step in (self.folder / table).values("step")
            if int(step) < first_step
        ]

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.folder)

    def _layout(self) -> dict[str, int]:
        """Return the stored layout, including the `shards` and `buckets` counts. Empty for a new index."""
        metadata = self._log.notes()
        if metadata and (metadata["min_chars"], metadata["min_documents"]) != (
            self.min_chars,
            self.min_documents,
        ):
            raise ValueError(
                f"{self.folder.path} was built with other settings: {metadata}"
            )
        return metadata

    def _first_step(self) -> int:
        return self._log.notes().get("first_step", 1)

    def _read(self, table: str) -> DataFrame:
        is_current = col("step").between(self._first_step(), self._log.version())
        return (
            (self.folder / table)
            .read(f"{_TABLE_SCHEMAS[table]}, step int")
            .where(is_current)
        )

    def _append(self, draft: PendingCommit, table: str, rows: DataFrame) -> DataFrame:
        return draft.instead_of(self.folder / table / f"step={draft.number}").write(
            rows
        )

    def _keyed_lines(self, documents: DataFrame) -> DataFrame:
        """Return the key, source row and line number of each line that meets `min_chars`."""
        min_chars = self.min_chars

        def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slice_texts(batch["text"]):
                    yield _hash_lines(batch[rows], min_chars)

        texts = _with_text_hash(documents).where("doc_id IS NOT NULL")
        return texts.mapInArrow(
            hash_batches, "doc_id long, text_hash long, line int, high long, low long"
        )

    def _replace(self, ids: DataFrame, lines: DataFrame) -> None:
        """Replace all indexed lines of the documents in `ids` with `lines`."""
        with self._log.transaction() as draft:
            references = lines.select(
                "doc_id", *_KEY_COLUMNS, lit(1).alias("wanted"), lit(0).alias("change")
            )
            if self._layout():
                existing = self._read("references").join(
                    ids.distinct(), "doc_id", "left_semi"
                )
                references = references.unionByName(
                    existing.drop("step").withColumn("wanted", lit(0))
                )
            else:
                draft.notes.update(
                    self._new_layout(max(self.expected_lines, lines.count()))
                )
            deltas = references.groupBy("doc_id", *_KEY_COLUMNS).agg(
                (F.max("wanted") - F.sum("change")).cast("int").alias("change")
            )
            changes = self._append(draft, "references", deltas.where("change != 0"))
            counts = self._append(draft, "counts", self._recount(changes))
            self._append(
                draft,
                "filters",
                self._updated_filters(self._filters(), counts, draft.notes),
            )

    def _new_layout(self, lines: int) -> dict[str, int]:
        shards = max(
            lines // KEYS_PER_SHARD + 1,
            2 * int(self.folder.spark.conf.get("spark.sql.shuffle.partitions")),
        )
        buckets = CuckooFilter.buckets_for(lines // shards + 1)
        return {
            "shards": shards,
            "buckets": buckets,
            "min_chars": self.min_chars,
            "min_documents": self.min_documents,
        }

    def _recount(self, changes: DataFrame) -> DataFrame:
        """Compute the new `counts` rows. Map-side aggregation keeps a frequent line from skewing a single task."""
        changed_keys = changes.groupBy(*_KEY_COLUMNS).agg(
            F.sum("change").alias("change"),
            F.min(when(col("change") > 0, col("doc_id"))).alias("first_in"),
            F.min(when(col("change") < 0, col("doc_id"))).alias("first_out"),
        )
        if not self._log.version():
            return changed_keys.selectExpr(
                *_KEY_COLUMNS, "0L AS before", "change AS holders", "first_in AS owner"
            )
        changed_keys = stage(changed_keys)
        previous_count = zeroifnull("holders")
        joined = changed_keys.join(
            self._look_up(changed_keys, "held"), _KEY_COLUMNS, "left"
        )
        counts = stage(
            joined.withColumns(
                {"before": previous_count, "holders": previous_count + col("change")}
            )
        )
        # The remaining references are only needed for keys that lost their owner.
        owner_removed = col("owner") == col("first_out")
        new_owners = (
            self._read("references")
            .drop("step")
            .unionByName(changes)
            .join(
                counts.where(owner_removed & (col("holders") > 0)),
                _KEY_COLUMNS,
                "left_semi",
            )
            .groupBy("doc_id", *_KEY_COLUMNS)
            .agg(F.sum("change").alias("held"))
            .where("held > 0")
            .groupBy(*_KEY_COLUMNS)
            .agg(F.min("doc_id").alias("heir"))
        )
        owner = when(owner_removed, col("heir")).otherwise(least("owner", "first_in"))
        return counts.join(new_owners, _KEY_COLUMNS, "left").select(
            *_KEY_COLUMNS, "before", "holders", owner.alias("owner")
        )

    def _updated_filters(
        self, filters: DataFrame, counts: DataFrame, layout: dict[str, int]
    ) -> DataFrame:
        """Insert keys whose count reaches a filter's threshold, and delete keys whose count drops below it."""
        thresholds = {"held": 1, "shared": self.min_documents}
        buckets = layout["buckets"]

        def update_shard(
            shard: tuple, keys: pa.Table, stored_filters: pa.Table
        ) -> pa.Table:
            hashes, before, after = (
                keys[name].to_numpy() for name in ("low", "before", "holders")
            )
            updated = {"shard": [shard[0].as_py()]}
            for name, threshold in thresholds.items():
                cuckoo_filter = _load_filter(stored_filters, name, buckets)
                cuckoo_filter.delete(
                    hashes[(before >= threshold) & (after < threshold)]
                )
                cuckoo_filter.insert(
                    hashes[(before < threshold) & (after >= threshold)]
                )
                updated[name] = [cuckoo_filter.to_bytes()]
            return pa.table(updated)

        keys = counts.select(_shard_id(layout), "low", "before", "holders")
        return (
            keys.groupBy("shard")
            .cogroup(filters.groupBy("shard"))
            .applyInArrow(update_shard, _TABLE_SCHEMAS["filters"])
        )

    def _filters(self) -> DataFrame:
        return (self.folder / "filters" / f"step={self._log.version()}").read(
            _TABLE_SCHEMAS["filters"]
        )

    def _look_up(self, distinct_keys: DataFrame, name: str) -> DataFrame:
        """Return the exact `holders` and `owner` of the keys that pass the named cuckoo filter."""
        if not (layout := self._layout()):
            return self.reference_counts()
        buckets = layout["buckets"]

        def probe_shard(keys: pa.Table, stored_filters: pa.Table) -> pa.Table:
            is_candidate = _load_filter(stored_filters, name, buckets).might_contain(
                keys["low"].to_numpy()
            )
            return keys.select(_KEY_COLUMNS).filter(pa.array(is_candidate))

        shards = distinct_keys.select(_shard_id(layout), *_KEY_COLUMNS).groupBy("shard")
        filters = self._filters().select("shard", name).groupBy("shard")
        candidates = stage(
            shards.cogroup(filters).applyInArrow(probe_shard, "high long, low long")
        )
        return _latest(self._read("counts").join(candidates, _KEY_COLUMNS, "left_semi"))

    def _with_owners(self, lines: DataFrame) -> DataFrame:
        """Return the lines with a shared key and their `owner`. Hot keys use a broadcast join to avoid a shuffle."""
        key_counts = stage(lines.groupBy(*_KEY_COLUMNS).count())
        owners = stage(
            self._look_up(key_counts, "shared")
            .where(col("holders") >= self.min_documents)
            .drop("holders")
        )
        hot_keys = broadcast(
            key_counts.where(col("count") * HOT_KEYS > lines.count()).select(
                _KEY_COLUMNS
            )
        )
        hot_lines = lines.join(
            broadcast(owners.join(hot_keys, _KEY_COLUMNS, "left_semi")), _KEY_COLUMNS
        )
        return hot_lines.unionByName(
            lines.join(hot_keys, _KEY_COLUMNS, "left_anti").join(owners, _KEY_COLUMNS)
        )


def drop_duplicate_lines(
    documents: DataFrame, min_chars: int = 10, min_documents: int = 2
) -> DataFrame:
    """Run `LineIndex.deduplicate` on a whole corpus in one batch, using a temporary index."""
    index = LineIndex(
        create_scratch_folder(documents.sparkSession), min_chars, min_documents
    )
    return index.deduplicate(documents, insert=True)


def _with_text_hash(documents: DataFrame) -> DataFrame:
    """Select the id, text and `text_hash`. The hash is only used to distinguish rows with the same id."""
    return documents.select(
        doc_id(),
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )


def _hash_lines(batch: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    rows, line_numbers, digests = [], [], []
    for row, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
        # bytes.lower and bytes.strip only affect ASCII. A UTF-8 code point takes at most four bytes.
        for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                rows.append(row)
                line_numbers.append(line_number)
                digests.append(hashlib.blake2b(key, digest_size=16).digest())
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    source_rows = batch.select(["doc_id", "text_hash"]).take(pa.array(rows, pa.int64()))
    columns = [
        *source_rows.columns,
        pa.array(line_numbers, pa.int32()),
        pa.array(high),
        pa.array(low),
    ]
    return pa.record_batch(
        columns, names=[*source_rows.column_names, "line", *_KEY_COLUMNS]
    )


def _shard_id(layout: dict[str, int]) -> Column:
    return pmod("high", lit(layout["shards"])).alias("shard")


def _load_filter(stored_filters: pa.Table, name: str, buckets: int) -> CuckooFilter:
    return CuckooFilter.load(
        stored_filters[name][0].as_py() if len(stored_filters) else None, buckets
    )


def _latest(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_KEY_COLUMNS).agg(
        *(max_by(name, "step").alias(name) for name in ("holders", "owner"))
    )


def _join_kept_lines(lines: Column) -> Column:
    kept_indices = array_except(index_range(size(lines)), col("dropped"))
    return array_join(transform(kept_indices, lambda index: lines[index]), "\n")
