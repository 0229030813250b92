"""Near-duplicates by MinHash: many universal hash minima, banding, verification, connected components.

A document's set holds its distinct word shingles.  Documents with equal sets
become one node.  Every node gets the minima of many universal hash functions
over its set; nodes that agree on a whole band of minima share a bucket.

A bucket's members are compared under its smallest node, so all buckets of a
group of copies that have the same smallest node are compared at once.  Where
two signatures agree often enough, the whole sets decide.  Nodes that earlier
links connect are not compared again, so a group yields fewer links than it has
nodes.  Groups beyond a fixed size are dealt into blocks, each pair of blocks a
task of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_metrics.llm.common import DOCUMENT, expanded, identified, squeezed, written
from window_metrics.llm.components import components

BANDS = 30
BAND_MINIMA = 5
#: Bytes of shingle sets that a block of a group aims at.
BLOCK_BYTES = 4 << 20
#: Shingles that the hash functions see together.
_CHUNK = 1024

_RANDOM = np.random.default_rng(11)
#: One odd factor for each word of a shingle.
_PLACES = _RANDOM.integers(0, 1 << 64, 64, np.uint64) | np.uint64(1)
#: The universal hash functions x -> a * x + b modulo 2**32.
_FACTORS = _RANDOM.integers(0, 1 << 32, (BANDS * BAND_MINIMA, 1), np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, (BANDS * BAND_MINIMA, 1), np.uint32)


def _mixed(values: np.ndarray) -> np.ndarray:
    """The same 64-bit numbers, spread evenly."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: bytes, shingle: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles; fewer words make one shingle, none an empty set."""
    words = text.lower().split()
    width = min(shingle, len(words))
    if not width:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    starts = len(words) - width + 1
    sums = np.zeros(starts, np.uint64)
    for place in range(width):
        sums += hashes[place : place + starts] * _PLACES[place]
    return np.unique(_mixed(sums))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of every hash function over a set that is not empty."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    least = [(values[at : at + _CHUNK] * _FACTORS + _SHIFTS).min(axis=1) for at in range(0, len(values), _CHUNK)]
    return np.min(least, axis=0)


def signature(least: np.ndarray) -> bytes:
    """The first byte of every minimum."""
    return (least >> np.uint32(24)).astype(np.uint8).tobytes()


def _signed(text: bytes, shingle: int) -> tuple:
    hashes = shingle_set(text, shingle)
    if not len(hashes):
        return 0, None, None, None
    names = np.array([hashes.sum(), _mixed(hashes + np.uint64(1)).sum()]).view(np.int64).tolist()
    bands = minima(hashes).reshape(BANDS, BAND_MINIMA).astype(np.uint64) @ _PLACES[:BAND_MINIMA]
    return len(hashes), *names, _mixed(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def signed(docs: DataFrame, shingle: int) -> DataFrame:
    """``n_shingles``, a 128-bit name of the set (``first``, ``second``) and the keys of its ``bands``, beside each document's id and hash."""

    @F.pandas_udf("n_shingles long, first long, second long, bands array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_signed(text, shingle) for text in texts], columns=["n_shingles", "first", "second", "bands"], dtype=object)

    return docs.select(*DOCUMENT, sign("text").alias("signed")).select(*DOCUMENT, "signed.*")


def shingle_sets(texts: DataFrame, shingle: int) -> DataFrame:
    """``node``, the hashes of its set and their signature, from squeezed texts."""

    @F.pandas_udf("hashes binary, signature binary")
    def sets(values: pd.Series) -> pd.DataFrame:
        found = [shingle_set(text, shingle) for text in expanded(values)]
        return pd.DataFrame({"hashes": [one.tobytes() for one in found], "signature": [signature(minima(one)) for one in found]})

    return texts.select("node", sets("text").alias("set")).select("node", "set.*")


def least_agreement(similar: int) -> int:
    """Signature bytes that sets of ``similar`` percent share at least, five standard deviations below the mean."""
    count, share = BANDS * BAND_MINIMA, similar / 100
    return max(0, math.floor(count * share - 5 * math.sqrt(count * share * (1 - share))))


def _links(nodes: np.ndarray, sides: np.ndarray, signs: np.ndarray, hashes: list[np.ndarray], similar: int) -> list[tuple[int, int]]:
    """Links that connect all nodes whose sets are similar, of different sides if there are two."""
    # Hashes become places in one table, where a set is marked for others to look it up.
    table, places, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    sizes = np.array([len(one) for one in hashes])
    starts = np.cumsum(sizes) - sizes
    sharable = np.add.reduceat((counts > 1)[places], starts, dtype=np.int64)
    sets, marked = np.split(places.astype(np.int32), starts[1:]), np.zeros(len(table), bool)
    root, both, agreement, found = np.arange(len(nodes)), sides.min() != sides.max(), least_agreement(similar), []
    # The nodes most like all others come first, as they connect most of them.
    typical = np.array([np.bincount(column, minlength=256).argmax() for column in signs.T])
    order = np.argsort(-(signs == typical).sum(axis=1), kind="stable")
    for done, at in enumerate(order[:-1], 1):
        others = order[done:]
        others = others[root[others] != root[at]]
        if both:
            others = others[sides[others] != sides[at]]
        most = np.minimum(sharable[others], sharable[at])
        others = others[100 * most >= similar * (sizes[others] + sizes[at] - most)]
        others = others[(signs[others] == signs[at]).sum(axis=1) >= agreement]
        if not len(others):
            continue
        marked[sets[at]] = True
        common = np.array([np.count_nonzero(marked[sets[other]]) for other in others])
        marked[sets[at]] = False
        for other in others[100 * common >= similar * (sizes[others] + sizes[at] - common)]:
            if root[other] != root[at]:
                root[root == root[other]] = root[at]
                found.append((int(nodes[at]), int(nodes[other])))
    return found


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """``least``, ``node`` for every node and the smallest one of each bucket that it shares, both included."""
    entered = nodes.select("node", F.explode("bands").alias("key"))
    shared = entered.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("greatest")).filter("least < greatest")
    return entered.join(shared, "key").select("least", "node").distinct()


def close_links(groups: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all nodes of each group whose sets have a Jaccard similarity of ``similar`` percent or more."""
    members = groups.join(sets.select("node", F.octet_length("hashes").alias("bytes")), "node")
    blocks = members.groupBy("least").agg(F.ceil(F.sum("bytes") / BLOCK_BYTES).cast("int").alias("blocks"))
    # Every member meets each block of its group once, its own included.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = groups.join(blocks, "least").withColumn("side", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = dealt.select("least", "node", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))

    def compared(key: tuple, rows: pa.Table) -> pa.Table:
        signs = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(len(rows), -1)
        hashes = [np.frombuffer(one.as_buffer(), np.uint64) for one in rows["hashes"]]
        found = _links(rows["node"].to_numpy(), rows["side"].to_numpy(), signs, hashes, similar)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return dealt.join(sets, "node").groupBy("least", "low", "high").applyInArrow(compared, "a long, b long")


def near_duplicates(docs: DataFrame, *, shingle: int = 5, similar: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked if their sets of word shingles have a Jaccard
    similarity of ``similar`` percent or more.  ``component_id`` is the smallest
    id that links reach, and the document with that id is ``kept``.  Documents
    without words, null texts included, are linked with nothing.  Repeated rows
    stay; a null id takes part in links but is no component's smallest, unless
    no other document is in it.
    """
    texts = identified(docs, id_column, text_column)
    prints = written(signed(texts, shingle).withColumn("row", F.monotonically_increasing_id()), "signatures")
    named = prints.filter("n_shingles > 0")
    # The first row with a set stands for all of them.
    nodes = written(named.groupBy("first", "second").agg(F.min("row").alias("node"), F.min("_id").alias("least_id")), "nodes")
    chosen = named.join(nodes.select(F.col("node").alias("row")), "row").withColumnRenamed("row", "node")
    groups = written(shared_buckets(chosen), "groups")
    wanted = chosen.join(groups.select("node").distinct(), "node").select("node", F.struct(*DOCUMENT).alias("document"))
    found = squeezed(texts).select(F.struct(*DOCUMENT).alias("document"), "text").join(wanted, "document").dropDuplicates(["node"])
    links = close_links(groups, written(shingle_sets(found, shingle), "sets"), similar)
    roots = components(links).withColumnRenamed("root", "reached")
    rooted = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("reached", "node"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    grouped = named.join(rooted.join(least, "root").select("first", "second", "component_id"), ["first", "second"])
    alone = prints.filter("n_shingles = 0").withColumn("component_id", F.col("_id"))
    columns = ["_id", "n_shingles", "component_id"]
    every = grouped.select(*columns).unionAll(alone.select(*columns))
    return every.select(F.col("_id").alias(id_column), "n_shingles", "component_id", F.col("_id").eqNullSafe(F.col("component_id")).alias("kept"))
