"""Remove every byte of a long passage that occurs more than once in a collection.

A passage of ``length`` bytes is repeated when it also starts anywhere else, in the same
text or another. Comparing the suffixes at every byte would need a row per byte, so the
texts are anchored: each passage belongs to the suffix that starts at the smallest hashed
8 bytes near its beginning, which is the same place in every copy of the passage.

1. Anchored suffixes are range-partitioned by their leading bytes with sampled splitters and
   sorted in each partition. Equal suffix heads become neighbours, also across partition
   boundaries, whose outermost heads are compared as well.
2. Neighbours whose whole run of passages is equal are repeated. Where only the heads are
   equal, the run is cut into groups of 16 passages, then into single ones, and compared
   again in the same way.

Passages never cross texts. Null and empty texts have nothing to remove; texts shorter than
``length`` stay whole. Equal texts are compared once and removed as a whole. Results are
judged on the input: the first copy goes too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.word_hashes import RangeHashes, mix, text_bytes, text_slices
from reviewlens.plans.common import materialize, stored
from reviewlens.sources.tables import load_table

_POSITION_BITS = np.uint64(28)
_RUN = "core: bigint, full: bigint, first: int, last: int, anchor: int"
_GROUP = "core long, full long, text_key long, first int, last int, anchor int"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every window of ``width`` values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def anchored_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring passages with the same anchor, for all texts of a buffer."""
    reach = length // 2
    starts = np.concatenate([np.zeros(0, np.int64), *(
        np.arange(a, b - length + 1) for a, b in zip(bounds[:-1], bounds[1:], strict=True)
        if b - a >= length)])
    if not len(starts):
        return dict.fromkeys(("core", "full", "start", "end", "anchor"), np.zeros(0, np.int64))
    hashes = RangeHashes(data)
    at = np.arange(len(data) - 7)
    keys = (hashes(at, at + 8) >> _POSITION_BITS << _POSITION_BITS) | at.astype(np.uint64)
    anchor = (sliding_minimum(keys, reach)[starts]
              & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (np.diff(anchor) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    start, end, anchor = starts[first], starts[last], anchor[first]
    lead = sum(data[anchor + k].astype(np.uint64) << np.uint64(8 * (7 - k)) for k in range(4))
    head = hashes(anchor, anchor + length - reach + 1) >> np.uint64(32)
    return {"core": (lead | head).view(np.int64), "start": start, "end": end, "anchor": anchor,
            "full": _full(hashes, start, end, anchor, length)}


def _full(hashes: RangeHashes, start, end, fixed, length: int) -> np.ndarray:
    """Key of all passages that start from ``start`` to ``end``, and of their place."""
    place = ((fixed - start) << 32) + (fixed - end)
    return mix(hashes(start, end + length) ^ mix(place.astype(np.uint64))).view(np.int64)


def _list_of_runs(runs: dict, bounds: np.ndarray) -> pa.ListArray:
    row = np.searchsorted(bounds, runs["start"], "right") - 1
    fields = [pa.array(runs["core"]), pa.array(runs["full"])]
    fields += [pa.array((runs[c] - bounds[row]).astype(np.int32)) for c in ("start", "end", "anchor")]
    items = pa.StructArray.from_arrays(fields, names=["core", "full", "first", "last", "anchor"])
    return pa.ListArray.from_arrays(
        np.searchsorted(row, np.arange(len(bounds))).astype(np.int32), items)


def _describe(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, bounds = text_bytes(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["row_key"], batch["text_key"],
                 _list_of_runs(anchored_runs(data, bounds, length), bounds)],
                names=["row_key", "text_key", "runs"])
    return run


def _split(length: int, size: int):
    """Cut the given runs of each text into groups of ``size`` passages, counted from the
    anchor, so that copies are cut at the same places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_key, text, runs in zip(*(batch[c] for c in ("text_key", "text", "runs")), strict=True):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                hashes = RangeHashes(data)
                runs = runs.values.flatten()
                first, last, anchor = (r.to_numpy().astype(np.int64) for r in runs)
                counts = last - first + 1
                run_of = np.repeat(np.arange(len(first)), counts)
                start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + first[run_of]
                group = (anchor[run_of] - start) // size
                new = np.ones(len(start), bool)
                new[1:] = (np.diff(group) != 0) | (np.diff(run_of) != 0)
                begin = np.flatnonzero(new)
                end = start[np.append(begin[1:], len(start)) - 1]
                fixed = (anchor[run_of] - group * size)[begin]
                begin = start[begin]
                core = hashes(fixed, fixed - size + 1 + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(core), pa.array(_full(hashes, begin, end, fixed, length)),
                    pa.array(np.full(len(core), text_key.as_py())),
                    *(pa.array(x.astype(np.int32)) for x in (begin, end, fixed))],
                    names=["core", "full", "text_key", "first", "last", "anchor"])
    return run


def _compare_neighbours(outer: dict[int, tuple]):
    """Mark rows whose sorted neighbour has the same head: ``whole`` where all passages are
    equal, ``partly`` where they are not. ``outer`` has the rows next to each partition."""
    def marked(batch, core, full, before, after):
        cores = np.array([before[0], *core, after[0]], object) if None in (before[0], after[0]) else \
            np.concatenate([[before[0]], core, [after[0]]])
        fulls = np.concatenate([[before[1] or 0], full, [after[1] or 0]])
        same = (cores[1:] == cores[:-1]).astype(bool)
        equal = same & (fulls[1:] == fulls[:-1])
        other = same & ~equal
        whole, partly = equal[1:] | equal[:-1], other[1:] | other[:-1]
        keep = pa.array(whole | partly)
        out = pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("text_key", "first", "last", "anchor")), pa.array(whole), pa.array(partly)],
            names=["text_key", "first", "last", "anchor", "whole", "partly"])
        return out.filter(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, after = outer.get(TaskContext.get().partitionId(), ((None, None), (None, None)))
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            core, full = batch["core"].to_numpy(), batch["full"].to_numpy()
            if held is not None:
                yield marked(*held, before, (core[0], full[0]))
                before = (held[1][-1], held[2][-1])
            held = batch, core, full
        if held is not None:
            yield marked(*held, before, after)
    return run


def repeated_groups(groups: DataFrame) -> DataFrame:
    """Groups of passages whose head occurs again, by sorting all heads in ranges."""
    order = ["core", "full", "text_key", "first"]
    ordered = materialize(groups.repartitionByRange(*order).sortWithinPartitions(*order))
    head = F.struct("core", "full")
    # One row for each partition.
    ends = (ordered.groupBy(F.spark_partition_id().alias("part"))
            .agg(F.min(head).alias("low"), F.max(head).alias("high")).orderBy("part").collect())
    nothing = (None, None)
    outer = {r["part"]: (tuple(ends[i - 1]["high"]) if i else nothing,
                         tuple(ends[i + 1]["low"]) if i + 1 < len(ends) else nothing)
             for i, r in enumerate(ends)}
    return stored(ordered.mapInArrow(
        _compare_neighbours(outer),
        "text_key long, first int, last int, anchor int, whole boolean, partly boolean"), "repeated_passages")


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, text, spans in zip(*(batch[c].to_pylist() for c in ("text_key", "text", "spans")),
                                    strict=True):
            text, merged = text.encode(), []
            for span in spans:
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(span)
            kept, at = [], 0
            for span in merged:
                kept.append(text[at:span["start"]])
                at = span["end"]
            kept = b"".join([*kept, text[at:]])
            rows.append({"text_key": key, "spans": merged, "kept": kept})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("text_key", pa.int64()), ("kept", pa.binary()),
            ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))


def remove_repeated_passages(docs: DataFrame, length: int = 400, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``spans`` and, where there are any, the ``kept``
    bytes of every text; ``whole_sha256`` is the digest of the input text."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"),
                       F.coalesce(F.col(id_col), F.lit(-1)).alias("row_key"))
    runs = stored(docs.where(F.octet_length("text") >= length)
                       .select("row_key", "text_key", "text")
                       .mapInArrow(_describe(length), f"row_key long, text_key long, runs array<struct<{_RUN}>>"), "repeated_passages")
    texts = stored(runs.groupBy("text_key").agg(
        F.min("row_key").alias("row_key"), F.count("*").alias("n_copies"), F.first("runs").alias("runs")),
        "repeated_passages")
    level = repeated_groups(texts.select("text_key", F.inline("runs"))
                            .select("core", "full", "text_key", "first", "last", "anchor"))

    single = texts.where("n_copies = 1").select("text_key")
    involved = (texts.select("text_key", "row_key")
                .join(level.select("text_key").distinct(), "text_key"))
    involved = stored(docs.select("text_key", "row_key", "text").join(involved, ["text_key", "row_key"])
                      .dropDuplicates(["text_key"]).select("text_key", "text"), "repeated_passages")
    found = level.where("whole")
    for size in (16, 1):
        open_runs = (level.where("partly").groupBy("text_key")
                     .agg(F.collect_list(F.struct("first", "last", "anchor")).alias("runs")))
        level = repeated_groups(involved.join(open_runs, "text_key").select("text_key", "text", "runs")
                                .mapInArrow(_split(length, size), _GROUP))
        found = found.union(level.where("whole"))

    spans = (found.join(single, "text_key").groupBy("text_key")
             .agg(F.sort_array(F.collect_set(F.struct(
                 F.col("first").alias("start"), (F.col("last") + length).alias("end")))).alias("spans")))
    cut = stored(involved.join(spans, "text_key").mapInArrow(
        _cut_out, "text_key long, kept binary, spans array<struct<start: int, end: int>>"), "repeated_passages")
    changed = (texts.where("n_copies > 1").select("text_key", F.lit(True).alias("copied"))
               .join(cut, "text_key", "full"))
    size = F.octet_length("text")
    return (docs.select("doc_id", "text_key", size.cast("long").alias("n_bytes"),
                        F.sha2("text", 256).alias("whole_sha256"))
            .join(changed, "text_key", "left")
            .select("doc_id", "n_bytes", "whole_sha256",
                    F.when(F.col("copied") & (F.col("n_bytes") >= length), F.array(F.struct(
                        F.lit(0).alias("start"), F.col("n_bytes").cast("int").alias("end"))))
                    .otherwise(F.coalesce("spans", F.array().cast("array<struct<start: int, end: int>>")))
                    .alias("spans"),
                    F.when(F.col("copied") & (F.col("n_bytes") >= length), F.lit(b"")).otherwise(F.col("kept"))
                    .alias("kept")))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left without passages of 400 bytes that occur twice."""
    cut = remove_repeated_passages(load_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"),
                      F.coalesce(F.sha2("kept", 256), F.col("whole_sha256")).alias("kept_sha256"))
