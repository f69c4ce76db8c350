"""Near-duplicate documents by MinHash.

Texts are compared as sets of word shingles.  One hash per shingle serves every
bin of the signature (one-permutation hashing): the hash's top bits name the
bin and the smallest hash of a bin is its value.  An empty bin borrows the value
of a bin that is not empty, taken in an order of its own (optimal
densification), so short texts get full signatures too.

Signatures are cut into bands.  Documents that agree on a band share a bucket,
and every bucket has a centre: the document that meets the most others over all its
buckets.  Each document is compared with one of its centres, the one that meets the
most, so there are no more comparisons than documents however many copies there are.  Copies
edited in different places are often too far from each other and near enough
only to the text that they come from, and that text meets more of them than they
do.  Proposed links are confirmed on the full shingle sets, and documents joined
by confirmed links form a group.

Documents that share a template meet in one bucket without being near its centre,
and may still be near to each other.  So wherever a bucket's documents are in
several groups after that, its pairs across groups are compared too: first by their
signatures, to find the documents that may have a partner, then on these documents'
full sets.  Both happen inside the bucket, which gives out documents and links but never
pairs; a pair that shares several buckets is compared in the first alone.

Documents with equal shingle sets are one node of the search, so thousands of
copies cost no more than one document after the first aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.llm.words import hashed_words, mix, word_sequences
from revtrail.operators.identity_graph import connected_components
from revtrail.sources.sinks import ensure_checkpoint_dir

BINS = 256
#: Bins of a band.  Sets that overlap by 80% agree on one of the 36 bands all but once in
#: 4,000 times, by 85% once in a million; those that share half meet one time in four.
BAND_BINS = 7
#: Most documents of a bucket that one task compares with as many others.
BLOCK = 1024
#: Most shingles of a block, unless one document alone has more.
BLOCK_SHINGLES = 1 << 21
#: Percent of the bins by which signatures may fall short of the overlap asked for.
#: Sets that overlap enough fall further short about once in a billion times.
SLACK = 15

_random = np.random.default_rng(7)
_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_BIN_STARTS = np.arange(BINS, dtype=np.uint64) << _SHIFT
#: For each bin, the order in which it looks for another bin's value.
_BORROW = np.stack([_random.permutation(BINS) for _ in range(BINS)])
_BAND_WEIGHTS = _random.integers(1, 2**63, BINS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values for each sorted set of hashes; no set may be empty."""
    values = np.zeros((len(sets), BINS), dtype=np.uint64)
    filled = np.zeros((len(sets), BINS), dtype=bool)
    for row, hashes in enumerate(sets):
        first = np.searchsorted(hashes, _BIN_STARTS)
        own = first < len(hashes)
        found = hashes[np.where(own, first, 0)]
        filled[row] = own & (found >> _SHIFT == np.arange(BINS, dtype=np.uint64))
        values[row] = found
    for row in np.flatnonzero(~filled.all(axis=1)):
        lender = _BORROW[np.arange(BINS), filled[row][_BORROW].argmax(axis=1)]
        values[row] = np.where(filled[row], values[row], values[row][lender])
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature; keys of different bands differ."""
    weighted = (values * _BAND_WEIGHTS)[:, : BINS // BAND_BINS * BAND_BINS]
    weighted = weighted.reshape(len(values), -1, BAND_BINS)
    return mix(weighted.sum(axis=2, dtype=np.uint64))


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for _, hashes, bounds in hashed_words(texts):
        shingles, ends = word_sequences(hashes, bounds, width)
        for a, b in zip(ends[:-1], ends[1:]):
            yield np.unique(shingles[a:b])


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, low, high, bands, sketches = [], [], [], [], []
            pending: list[np.ndarray] = []

            def flush() -> None:
                if pending:
                    values = signatures(pending)
                    bands.append(band_keys(values))
                    sketches.extend(row.tobytes() for row in values.astype(np.uint8))
                    pending.clear()

            for shingles in _shingle_sets(batch.column(1), width):
                sizes.append(len(shingles))
                low.append(int(shingles.sum(dtype=np.uint64)))
                high.append(int(mix(shingles ^ np.uint64(width)).sum(dtype=np.uint64)))
                if len(shingles):
                    pending.append(shingles)
                    if len(pending) == 512:
                        flush()
            flush()
            count = np.where(np.array(sizes, dtype=np.int64) > 0, BINS // BAND_BINS, 0)
            keys = np.concatenate(bands).ravel() if bands else np.zeros(0, np.uint64)
            sketch = iter(sketches)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(low, dtype=np.uint64).view(np.int64)),
                    pa.array(np.array(high, dtype=np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(
                        pa.array(np.append(0, np.cumsum(count)), pa.int32()),
                        pa.array(keys.view(np.int64)),
                    ),
                    pa.array([next(sketch) if size else None for size in sizes], pa.binary()),
                ],
                ["id", "n_shingles", "low", "high", "bands", "sketch"],
            )

    return run


#: What a bucket's documents carry into its comparisons.
_BLOCK_KEYS = ["band", "low_block", "high_block"]
_MEMBER = ["id", "n_shingles", "component", "own", "bands", "sketch"]
_MEMBER_TYPES = (
    "band long, low_block long, high_block long, "
    "id long, n_shingles long, component long, own long, bands array<long>, sketch binary"
)


class Bucket:
    """Documents of one or two blocks of a bucket."""

    def __init__(self, rows: pa.Table, percent: int):
        self.ids, self.sizes, self.groups, self.own = (
            rows[name].to_numpy() for name in ("id", "n_shingles", "component", "own")
        )
        self.groups = self.groups.copy()  # changes as links are found
        self.percent = percent
        self.sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8)
        self.sketches = self.sketches.reshape(-1, BINS)
        self.bands = rows["bands"].combine_chunks().flatten().to_numpy()
        self.bands = self.bands.reshape(-1, BINS // BAND_BINS)
        self.band = int(np.flatnonzero(self.bands[0] == rows["band"][0].as_py())[0])
        self.across = rows["low_block"][0] != rows["high_block"][0]

    def partners(self, k: int) -> np.ndarray:
        """Later documents that may be near to the ``k``-th and are in other groups."""
        fits = self.groups != self.groups[k]
        fits[: k + 1] = False
        smaller, larger = np.minimum(self.sizes, self.sizes[k]), np.maximum(self.sizes, self.sizes[k])
        fits &= smaller * 100 >= larger * self.percent
        if self.across:
            fits &= self.own != self.own[k]
        at = np.flatnonzero(fits)
        alike = np.count_nonzero(self.sketches[at] == self.sketches[k], axis=1)
        at = at[alike >= BINS * (self.percent - SLACK) / 100]
        # Every pair belongs to the first band that it shares.
        return at[(self.bands[at] == self.bands[k]).argmax(axis=1) == self.band]


def _may_have_partners(percent: int):
    """Documents of a bucket that the signatures don't rule out."""

    def run(rows: pa.Table) -> pa.Table:
        bucket = Bucket(rows, percent)
        found = np.zeros(len(bucket.ids), dtype=bool)
        for k in range(len(bucket.ids)):
            partners = bucket.partners(k)
            found[partners] = True
            found[k] |= len(partners) > 0
        return rows.filter(pa.array(found))

    return run


def _link(width: int, percent: int):
    """Links between groups of a bucket, confirmed on full sets; enough to join them."""

    def run(rows: pa.Table) -> pa.Table:
        bucket = Bucket(rows, percent)
        sets = list(_shingle_sets(rows["text"].combine_chunks(), width))
        links = []
        for k in range(len(sets)):
            for other in bucket.partners(k).tolist():
                if bucket.groups[other] == bucket.groups[k]:
                    continue
                shared = len(np.intersect1d(sets[k], sets[other], assume_unique=True))
                if 100 * shared >= percent * (len(sets[k]) + len(sets[other]) - shared):
                    links.append((bucket.ids[k], bucket.ids[other]))
                    bucket.groups[bucket.groups == bucket.groups[other]] = bucket.groups[k]
        u, v = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"u": u, "v": v})

    return run


def _confirm(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            pairs = zip(
                _shingle_sets(batch.column(2), width), _shingle_sets(batch.column(3), width)
            )
            for left, right in pairs:
                shared = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return run


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union.

    ``width`` is the number of words in a shingle.  Returns one row per input
    row: the id column, ``n_shingles`` (size of the set), ``component_id``
    (smallest id of the group) and ``kept`` (the row is that document).

    A NULL, empty or blank text has no shingles and is alone in its group, as
    is a text without a near copy.  A text of fewer words than ``width`` is one
    shingle.  Rows repeating an id get the same group.  A row without an id
    never joins a group: its ``component_id`` is NULL and it is kept.  Other
    columns are ignored; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    described = texts.mapInArrow(
        _describe(width),
        "id long, n_shingles long, low long, high long, bands array<long>, sketch binary",
    ).checkpoint()

    def confirmed(proposed: DataFrame) -> DataFrame:
        one_text = texts.join(
            proposed.select(F.explode(F.array("u", "v")).alias("id")).distinct(), "id", "left_semi"
        )
        return (
            proposed.join(
                one_text.select(F.col("id").alias("v"), F.col("text").alias("centre")), "v"
            )
            .join(one_text.select(F.col("id").alias("u"), "text"), "u")
            .select("u", "v", "centre", "text")
            .mapInArrow(_confirm(width, percent), "u long, v long")
        )

    same_set = ["n_shingles", "low", "high"]
    usable = described.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    # Copies have equal bands and sketches, so any row's will do.
    sets = usable.groupBy(*same_set).agg(
        F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
    )
    nodes = sets.select(F.col("id").alias("node"))
    placed = sets.select("id", "n_shingles", F.explode("bands").alias("band"))
    crowds = placed.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1")
    shared = placed.join(crowds, "band").checkpoint()
    reach = shared.groupBy("id").agg(F.sum("members").alias("reach"))
    centres = (
        shared.join(reach, "id")
        .groupBy("band")
        .agg(F.min(F.struct(-F.col("reach"), "id", "n_shingles")).alias("centre"))
    )
    others = shared.join(centres, "band").filter("id != centre.id")
    # A smaller set than `percent` of the larger can't overlap it by that much.
    proposed = (
        others.filter(
            F.least("n_shingles", "centre.n_shingles") * 100
            >= F.greatest("n_shingles", "centre.n_shingles") * percent
        )
        .groupBy(F.col("id").alias("u"))
        .agg(F.min("centre").alias("centre"))
        .select("u", F.col("centre.id").alias("v"))
        .checkpoint()
    )
    stars = connected_components(confirmed(proposed), nodes).checkpoint()

    apart = shared.join(stars.withColumnRenamed("node", "id"), "id")
    unsettled = (
        apart.groupBy("band")
        .agg(
            F.greatest(
                F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
            ).alias("blocks"),
            F.min("component").alias("first"),
            F.max("component").alias("last"),
        )
        .filter("first != last")
        .select("band", "blocks")
    )
    members = (
        apart.select("band", "id", "n_shingles", "component")
        .join(unsettled, "band")
        .join(sets.select("id", "bands", "sketch"), "id")
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low_block", F.least("own", "other"))
        .withColumn("high_block", F.greatest("own", "other"))
        .select(*_BLOCK_KEYS, *_MEMBER)
        .groupBy(*_BLOCK_KEYS)
        .applyInArrow(_may_have_partners(percent), _MEMBER_TYPES)
        .checkpoint()
    )
    across = (
        members.join(texts, "id")
        .groupBy(*_BLOCK_KEYS)
        .applyInArrow(_link(width, percent), "u long, v long")
    )
    groups = connected_components(
        stars.select(F.col("node").alias("u"), F.col("component").alias("v")).union(across),
        nodes,
    )
    labelled = sets.select(*same_set, F.col("id").alias("node")).join(groups, "node")
    return (
        described.drop("bands", "sketch")
        .join(labelled.select(*same_set, "component"), same_set, "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        )
        .withColumn(
            "kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))
        )
    )
