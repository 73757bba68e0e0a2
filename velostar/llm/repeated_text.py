"""Removing long passages that occur anywhere else in the corpus, byte for byte.

Every possible passage holds short strings; the one with the least hash is its anchor, wherever the
passage occurs. Passages that repeat therefore share an anchor, and only text around anchors that
occur at least twice needs comparing. These stretches are brought together by anchor, sorted by suffix
in blocks of bounded size, and passages are repeated where neighbouring suffixes share their length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velostar.llm.common import cut, if_small, slices, table, with_python_columns
from velostar.llm.suffix_array import common_prefixes, suffix_array
from velostar.llm.words import prefix_sums, range_hashes

LENGTH = 400
#: Bytes of an anchor string.
ANCHOR = 64
#: Bytes of text sorted together.
BLOCK_BYTES = 2 << 20
#: An anchor with more different stretches than this has its passages counted by hash instead.
GROUP_SIZE = 2000


def passage_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all passages of `length` bytes: their hashes, the first passage of each, how
    many passages share it, and the hash of the stretch that these passages cover."""
    none = np.zeros(0, dtype=np.int64)
    passages = len(data) - length + 1
    if passages < 1:
        return none, none, none, none
    sums = prefix_sums(data)
    starts = np.arange(len(data) - ANCHOR + 1)
    hashes = range_hashes(sums, starts, starts + ANCHOR)
    # Hash and place in one number: its minimum is the leftmost least hash.
    least = (hashes >> np.uint64(31) << np.uint64(31)) | starts.astype(np.uint64)
    width, reach = length - ANCHOR + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & np.uint64((1 << 31) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    count = np.diff(first, append=passages)
    stretch = range_hashes(sums, first, first + count + length - 1)
    return hashes[anchor[first]].view(np.int64), first, count, stretch.view(np.int64)


def _anchors(texts: DataFrame, length: int) -> DataFrame:
    names = ["text_key", "anchor", "stretch", "start", "count"]

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                found, keys = [], part.column(0).to_pylist()
                for key, text in zip(keys, part.column(1)):
                    anchor, start, count, stretch = passage_anchors(np.frombuffer((text.as_py() or "").encode(), np.uint8), length)
                    found.append((np.full(len(anchor), key, dtype=np.int64), anchor, stretch, start, count))
                if found:
                    columns = [np.concatenate(c) for c in zip(*found)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return texts.select("text_key", "text").mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _repeats_in_block(stretches: list[bytes], length: int) -> list[np.ndarray]:
    """Per stretch, the starts of the passages that occur elsewhere in the block."""
    text = np.zeros(sum(map(len, stretches)) + len(stretches), dtype=np.int64)
    begins, at = [], 0
    for stretch in stretches:
        begins.append(at)
        text[at : at + len(stretch)] = np.frombuffer(stretch, np.uint8).astype(np.int64) + 1
        at += len(stretch) + 1
    previous, shared = common_prefixes(text, suffix_array(text))
    long = np.flatnonzero(shared >= length)
    repeated = np.zeros(len(text), dtype=bool)
    repeated[long] = repeated[previous[long]] = True
    return [np.flatnonzero(repeated[b : b + len(s)]) for b, s in zip(begins, stretches)]


def _runs(starts: np.ndarray) -> list[dict[str, int]]:
    """Consecutive numbers as ranges."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > 1) + 1
    return [{"first": int(r[0]), "last": int(r[-1])} for r in np.split(starts, breaks)]


_RUNS = "array<struct<first: long, last: long>>"


def _sorted_repeats(stretches: DataFrame, length: int) -> DataFrame:
    """Per stretch (`anchor`, `stretch`) the `runs` of passages in it that occur elsewhere.

    `copies` says how often the whole stretch occurs; a stretch with copies is sorted once, and all
    its passages are as long a common prefix of their copies.
    """
    schema = StructType.fromDDL(f"anchor long, stretch long, runs {_RUNS}")

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)

        def sort(rows: list[tuple]) -> pa.RecordBatch:
            starts = _repeats_in_block([r[3] for r in rows], length)
            runs = [_runs(np.arange(len(r[3]) - length + 1) if r[2] > 1 else s) for r, s in zip(rows, starts)]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array(runs, arrow.field("runs").type)],
                schema=arrow,
            )

        block, size = [], 0
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if size > BLOCK_BYTES and row[0] != block[-1][0]:
                    yield sort(block)
                    block, size = [], 0
                if not block or block[-1][:2] != row[:2]:  # equal texts may bring a stretch twice
                    block.append(row)
                    size += len(row[3])
        if block:
            yield sort(block)

    dealt = stretches.select("anchor", "stretch", "copies", "bytes").repartition("anchor").sortWithinPartitions("anchor", "stretch")
    return dealt.mapInArrow(run, schema)


def _counted_repeats(stretches: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many stretches: their passages are counted by hash."""

    def prepare():
        def columns(batch: pa.RecordBatch) -> dict[str, list]:
            out = []
            for stretch in batch.column(batch.schema.get_field_index("bytes")):
                data = np.frombuffer(stretch.as_py(), np.uint8)
                starts = np.arange(len(data) - length + 1)
                out.append(range_hashes(prefix_sums(data), starts, starts + length).view(np.int64))
            return {"passages": out}

        return columns

    listed = with_python_columns(stretches.dropDuplicates(["anchor", "stretch"]), "passages array<long>", prepare)
    single = cut(listed.select("anchor", "stretch", "copies", F.posexplode("passages").alias("at", "passage")))
    often = single.groupBy("passage").agg(F.sum("copies").alias("times")).filter("times > 1")
    return single.join(often, "passage").groupBy("anchor", "stretch").agg(
        F.collect_list(F.struct(F.col("at").cast("long").alias("first"), F.col("at").cast("long").alias("last"))).alias("runs")
    )


def repeated_passages(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per `text_key`, the `runs` of starts of all passages of `length` bytes that also start anywhere else.

    `texts` has a `text_key` that equal texts share, a `row_key`, and the `text`.
    """
    anchors = _anchors(texts, length)
    often = cut(anchors.groupBy("anchor").agg(F.count("*").alias("times")).filter("times > 1").select("anchor"))
    shared = cut(anchors.join(if_small(often), "anchor"))
    stretches = shared.groupBy("anchor", "stretch").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_key", "start", "count")).alias("place")
    )
    groups = stretches.groupBy("anchor").agg(F.count("*").alias("group"))
    stretches = cut(stretches.join(groups, "anchor").select("anchor", "stretch", "copies", "group", "place.*"))

    # Each stretch is read from one of the equal texts that hold it.
    rows = texts.groupBy("text_key").agg(F.min("row_key").alias("row_key"))
    places = stretches.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "stretch", "copies", "group", "start", "count")).alias("places"))
    read = texts.join(if_small(places.join(rows, "text_key"), 100_000), ["text_key", "row_key"]).select("text", "places")
    fields = "anchor long, stretch long, copies long, `group` long, bytes binary"

    def take(batches):
        for batch in batches:
            for part in slices(batch):
                found = []
                for text, places in zip(part.column(0), part.column(1)):
                    data = text.as_py().encode()
                    for p in places.as_py():
                        found.append((p["anchor"], p["stretch"], p["copies"], p["group"], data[p["start"] : p["start"] + p["count"] + length - 1]))
                if found:
                    types = [pa.int64()] * 4 + [pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=["anchor", "stretch", "copies", "group", "bytes"])

    bytes_ = read.mapInArrow(take, fields)
    runs = _sorted_repeats(bytes_.filter(F.col("group") <= GROUP_SIZE), length)
    if not stretches.filter(F.col("group") > GROUP_SIZE).isEmpty():
        runs = runs.unionByName(_counted_repeats(bytes_.filter(F.col("group") > GROUP_SIZE), length))
    found = shared.select("text_key", "anchor", "stretch", "start").distinct().join(runs.filter(F.size("runs") > 0), ["anchor", "stretch"])
    placed = F.transform("runs", lambda r: F.struct((r["first"] + F.col("start")).alias("first"), (r["last"] + F.col("start")).alias("last")))
    return found.select("text_key", placed.alias("runs")).groupBy("text_key").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")), F.octet_length(text))


def remove_repeated_text(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with `kept` (the text's bytes without those in passages of `length` bytes that also start
    anywhere else), `n_bytes`, `n_removed` and `n_spans` (maximal removed runs), which replace columns
    of the same name.

    All occurrences go, those in repeated rows and in the same document included. NULL texts are
    empty. A run may end within a character, so `kept` is binary.
    """
    keyed = docs.withColumn("__key", _text_key(F.col(text_col)))
    texts = docs.select(_text_key(F.col(text_col)).alias("text_key"), F.xxhash64(id_col).alias("row_key"), F.col(text_col).alias("text"))
    runs = cut(repeated_passages(texts.filter(F.octet_length("text") >= length), length))
    joined = keyed.join(if_small(runs.select(F.col("text_key").alias("__key"), F.col("runs").alias("__runs")), 100_000), "__key", "left")

    def prepare():
        def columns(batch: pa.RecordBatch) -> dict[str, list]:
            out: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            texts, runs = (batch.column(batch.schema.get_field_index(c)) for c in (text_col, "__runs"))
            for text, found in zip(texts, runs):
                data = (text.as_py() or "").encode()
                edges = np.zeros(len(data) + 1, dtype=np.int64)
                for r in found.as_py() or ():
                    edges[r["first"]] += 1
                    edges[r["last"] + length] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                out["n_bytes"].append(len(data))
                out["n_removed"].append(int(gone.sum()))
                out["n_spans"].append(int((gone & ~np.concatenate(([False], gone))[:-1]).sum()))
                out["kept"].append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            return out

        return columns

    done = with_python_columns(joined, "n_bytes long, n_removed long, n_spans long, kept binary", prepare)
    return done.drop("__key", "__runs")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how much of it repeats elsewhere, and a digest of what is left."""
    kept = remove_repeated_text(table(spark, source_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
