"""Near-duplicate documents by b-bit MinHash.

A document is its set of word shingles. Its signature keeps the two lowest bits
of ``BANDS * ROWS`` minima. Documents that agree on all minima of some band are
candidates; their similarity is estimated from the bits that differ, corrected
for chance agreement, and what comes near the threshold is confirmed on the
full sets, as are all candidates with few shingles.

Groups of copies never turn into all their pairs: equal sets collapse to one
representative, then each document is compared with one leader. Documents around
one leader that are still in different components are looked up by the shingles
that tell them from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sceneflow.llm.components import connected_components
from sceneflow.llm.text import saved
from sceneflow.session import ship_package

# A pair of similarity 0.8 misses every band with probability 5e-6.
BANDS, ROWS = 40, 6
SLOTS = BANDS * ROWS
WORDS64 = (SLOTS + 63) // 64
# Five standard errors of the estimate at similarity 0.8.
SLACK = 0.155
# In smaller sets a few shingles fill all slots, and their low bits agree or differ
# together, so the estimate can be further off.
FEW_SHINGLES = 40
# Documents around one leader that are compared pair by pair.
PAIRED = 16
# Distinct words whose hashes a task remembers, and rows it works on at once.
WORD_CACHE = 200_000
SLICE = 1000

SIGNATURE_SCHEMA = (
    "id bigint, n_shingles bigint, set1 bigint, set2 bigint, "
    + ", ".join(f"p{b}_{i} bigint" for b in range(2) for i in range(WORDS64))
    + ", bands array<bigint>"
)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            yield batch.slice(start, SLICE)


class _WordHashes(dict):
    """Word bytes to a stable 64-bit hash, filled on first use."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= WORD_CACHE:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_set(text: bytes | None, size: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    words = text.lower().split() if text else []  # bytes: only A-Z and ASCII white space count
    if not words:
        return np.empty(0, np.uint64)
    w = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(w))
    h = np.full(len(w) - size + 1, size, np.uint64)
    for i in range(size):
        h = _mixed(h * np.uint64(0x9E3779B97F4A7C15) + w[i : i + len(h)])
    h.sort()
    return h[np.concatenate(([True], h[1:] != h[:-1]))]


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    xor = rng.integers(0, 2**32, SLOTS, dtype=np.uint32)
    return xor[:, None], (rng.integers(0, 2**31, SLOTS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]


def minima(shingles: np.ndarray, xor: np.ndarray, mul: np.ndarray) -> np.ndarray:
    """Smallest permuted hash per slot, in blocks so that long texts need no more memory."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(SLOTS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 1024):
        h = (low[None, i : i + 1024] ^ xor) * mul
        np.minimum(best, h.min(axis=1), out=best)
    return best


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, (xor, mul) = _WordHashes(), _permutations()
        weights = np.arange(1, ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
        names = [f.split()[0] for f in SIGNATURE_SCHEMA.split(", ")]
        for batch in _slices(batches):
            sets = [shingle_set(t, size, hashes) for t in batch.column(1).to_pylist()]
            n = len(sets)
            sums = np.zeros((n, 2), np.uint64)
            best = np.zeros((n, SLOTS), np.uint32)
            for k, s in enumerate(sets):
                if len(s):
                    sums[k] = s.sum(), _mixed(s ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum()
                    best[k] = minima(s, xor, mul)
            bits = np.zeros((2, n, WORDS64 * 64), np.uint8)
            bits[0, :, :SLOTS], bits[1, :, :SLOTS] = best & 1, (best >> np.uint32(1)) & 1
            planes = np.packbits(bits, axis=2).view(np.int64)
            keys = (_mixed(best.reshape(n, BANDS, ROWS).astype(np.uint64)) * weights).sum(axis=2)
            keys = _mixed(keys + np.arange(BANDS, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)).view(np.int64)
            columns = [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                *(pa.array(np.ascontiguousarray(sums[:, j]).view(np.int64)) for j in range(2)),
                *(pa.array(np.ascontiguousarray(planes[b, :, i])) for b in range(2) for i in range(WORDS64)),
                pa.ListArray.from_arrays(np.arange(0, (n + 1) * BANDS, BANDS, dtype=np.int32), keys.ravel()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def _shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in _slices(batches):
            sets = [shingle_set(t, size, hashes).view(np.int64) for t in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int64)
            flat = np.concatenate([np.empty(0, np.int64), *sets])
            lists = pa.LargeListArray.from_arrays(ends, flat).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "shingles"])

    return run


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity from the signature columns of the aliases ``a`` and ``b``.

    Slots agree by chance once in four, which is taken out.
    """
    differ = None
    for i in range(WORDS64):
        x, y = (F.col(f"{a}.p{p}_{i}").bitwiseXOR(F.col(f"{b}.p{p}_{i}")) for p in range(2))
        n = F.bit_count(x.bitwiseOR(y))
        differ = n if differ is None else differ + n
    return 1 - (differ / F.lit(SLOTS)) / F.lit(0.75)


def _may_be_linked(a: str, b: str, percent: int) -> Column:
    """Whether the aliases ``a`` and ``b`` must be compared on their full sets."""
    x, y = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    sizes_fit = 100 * F.least(x, y) >= percent * F.greatest(x, y)
    return sizes_fit & ((F.least(x, y) < FEW_SHINGLES) | (estimated_similarity(a, b) >= percent / 100 - SLACK))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs with 100 * intersection >= percent * union on the full sets."""
    x = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    y = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(x, "a")
        .join(y, "b")
        .select("a", "b", both.alias("both"), (F.size("sa") + F.size("sb")).alias("total"))
        .where(100 * F.col("both") >= percent * (F.col("total") - F.col("both")))
        .select("a", "b")
    )


def _pairs_apart(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) around one leader whose signatures allow a link, in different components."""
    return (
        members.alias("x")
        .join(
            members.alias("y"),
            (F.col("x.leader") == F.col("y.leader"))
            & (F.col("x.id") > F.col("y.id"))
            & (F.col("x.component") != F.col("y.component"))
            & _may_be_linked("x", "y", percent),
        )
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    )


def _pairs_by_difference(spokes: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """(links, pairs to compare) among the members around each leader, by what tells them from it.

    Let dx be the shingles that only one of x and its leader has. With q = 100 + percent,
    r = 100 - percent and f(x) = q |dx| - r |x|, x and y are linked exactly if
    2 q |dx & dy| >= f(x) + f(y). So whatever is linked without common differences is also
    linked with the member of least f. In any other link one member, called far here, is
    not linked with that one, and both share a known number of differences at least. Each
    member is therefore listed under its rarest differences only, as many as it takes for
    two linked members to meet. Copies of one text have few rare differences in common,
    so there are far fewer meetings than pairs.
    """
    q, r = 100 + percent, 100 - percent
    x = sets.select("id", "shingles")
    leaders = spokes.select("leader").distinct()
    base = sets.select(F.col("id").alias("leader"), F.col("shingles").alias("base")).join(leaders, "leader", "left_semi")
    base = saved(base, "leader-sets")
    members = (
        spokes.join(x, "id")
        .join(base, "leader")
        .select(
            "leader",
            "id",
            "component",
            F.size("shingles").cast("long").alias("n"),
            F.concat(F.array_except("shingles", "base"), F.array_except("base", "shingles")).alias("differences"),
        )
        .withColumn("d", F.size("differences").cast("long"))
        .withColumn("f", q * F.col("d") - r * F.col("n"))
    )
    members = saved(members, "differences")
    middle = saved(members.groupBy("leader").agg(F.min(F.struct("f", "id")).alias("middle")), "middles")
    members = members.join(middle, "leader").withColumn("least", F.col("middle.f"))
    links = members.where((F.col("f") + F.col("least") <= 0) & (F.col("id") != F.col("middle.id"))).select(
        F.greatest("id", "middle.id").alias("a"), F.least("id", "middle.id").alias("b")
    )

    # Differences shared with any far member, and by a far member with any other.
    most_apart = F.floor(r * F.col("n") / percent)
    with_far = F.greatest(F.lit(1), F.col("d") - most_apart, F.floor((F.col("f") - F.col("least")) / (2 * q)) + 1)
    with_any = F.greatest(F.lit(1), F.col("d") - most_apart, F.ceil((F.col("f") + F.col("least")) / (2 * q)))
    far = F.col("f") + F.col("least") > 0
    listed = members.select(
        "leader", "id", "component", "n", "d", "f", far.alias("far"),
        (F.col("d") - with_far + 1).alias("narrow"),
        (F.col("d") - F.when(far, with_any).otherwise(with_far) + 1).alias("wide"),
        F.explode("differences").alias("shingle"),
    )
    often = listed.groupBy("leader", "shingle").agg(F.count("*").alias("often"))
    rarest_first = Window.partitionBy("leader", "id").orderBy("often", "shingle")
    listed = (
        listed.join(often.where("often > 1"), ["leader", "shingle"], "left")
        .withColumn("often", F.coalesce("often", F.lit(1)))
        .withColumn("rank", F.row_number().over(rarest_first))
        .where(F.col("rank") <= F.col("wide"))
        .where("often > 1")
    )
    listed = saved(listed, "rare-differences")
    u, v = listed.where("far").alias("x"), listed.where("rank <= narrow").alias("y")
    n, m = F.col("x.n"), F.col("y.n")
    still = F.least(F.col("x.d") - F.col("x.rank"), F.col("y.d") - F.col("y.rank")) + 1
    pairs = u.join(
        v,
        (F.col("x.leader") == F.col("y.leader"))
        & (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.component") != F.col("y.component"))
        & (~F.col("y.far") | ((F.col("x.id") > F.col("y.id")) & (F.col("x.rank") <= F.col("x.narrow"))))
        & (100 * F.least(n, m) >= percent * F.greatest(n, m))
        & (2 * q * still >= F.col("x.f") + F.col("y.f")),
    )
    return links, pairs.select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b"))


def near_duplicates(
    docs: DataFrame, percent: int = 80, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id) for every document.

    Two documents are linked if their shingle sets have a Jaccard similarity of
    at least ``percent`` / 100; a component is named after its smallest id.
    Words are split at ASCII white space and compared without regard to the
    case of A-Z. Texts that are null or have no words are linked with nothing.
    Ids are integers; rows that repeat an id count as one document.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    signatures = saved(texts.mapInArrow(_signatures(shingle), SIGNATURE_SCHEMA), "signatures")

    # One representative for each distinct set.
    same = ["n_shingles", "set1", "set2"]
    classes = signatures.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("rep"), F.max("id").alias("last"))
    classes = saved(classes.where("rep < last").drop("last"), "repeated-sets")
    copies = signatures.where("n_shingles > 0").select("id", *same).join(classes, same).where("id > rep")
    copies = saved(copies.select("id", "rep"), "copies")
    distinct = signatures.where("n_shingles > 0").join(copies, "id", "left_anti")

    # Buckets with more than one member; most documents are in none.
    members = distinct.select("id", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = saved(members.join(sizes, "bucket"), "shared-buckets")
    candidates = saved(shared.select("id").distinct(), "candidates")
    near = saved(distinct.join(candidates, "id", "left_semi"), "candidate-signatures")

    # A bucket's leader is the member that shares most buckets with others: in a group
    # of copies, the text they were made from. Each document is compared with the
    # leader that it meets most often.
    hubs = shared.groupBy("id").agg(F.sum("n").alias("met"))
    leaders = shared.join(hubs, "id").groupBy("bucket").agg(F.max(F.struct("met", "id"))["id"].alias("leader"))
    stars = (
        shared.join(leaders, "bucket")
        .where("id != leader")
        .groupBy("id", "leader")
        .agg(F.count("*").alias("n"))
        .groupBy("id")
        .agg(F.max(F.struct("n", "leader"))["leader"].alias("leader"))
        .select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b"))
        .distinct()
    )
    x, y = near.drop("bands").alias("x"), near.drop("bands").alias("y")
    stars = stars.join(x, F.col("a") == F.col("x.id")).join(y, F.col("b") == F.col("y.id"))
    close = _may_be_linked("x", "y", percent)
    stars = saved(stars.where(close).select("a", "b"), "leader-pairs")
    sets = saved(
        texts.join(candidates.hint("shuffle_hash"), "id", "left_semi").mapInArrow(_shingle_sets(shingle), "id bigint, shingles array<bigint>"),
        "shingle-sets",
    )
    links = saved(_confirmed(stars, sets, percent), "links")
    grouped = saved(connected_components(links), "components")

    # What this did not join: documents that share a leader, in different components.
    spokes = (
        shared.join(saved(leaders, "leaders"), "bucket")
        .select("leader", "id")
        .distinct()
        .join(grouped, "id", "left")
        .select("leader", "id", F.coalesce("component_id", "id").alias("component"))
    )
    spokes = saved(spokes, "spokes")
    around = spokes.groupBy("leader").agg(
        F.count("*").alias("members"), F.min("component").alias("lo"), F.max("component").alias("hi")
    )
    around = saved(around.where("lo < hi").select("leader", "members"), "open-leaders")
    spokes = saved(spokes.join(around, "leader"), "open-spokes")
    few = _pairs_apart(spokes.where(F.col("members") <= PAIRED).join(near.drop("bands"), "id"), percent)
    certain, many = _pairs_by_difference(spokes.where(F.col("members") > PAIRED), sets, percent)
    apart = saved(few.union(many).distinct().join(stars, ["a", "b"], "left_anti"), "pairs-apart")
    late = saved(_confirmed(apart, sets, percent), "late-links")
    pairs = links.union(late).union(certain).union(copies.select(F.col("id").alias("a"), F.col("rep").alias("b")))
    components = saved(connected_components(pairs), "components")
    return (
        signatures.groupBy("id")
        .agg(F.max("n_shingles").alias("n_shingles"))
        .join(components, "id", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
