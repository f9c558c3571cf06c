"""SimHash fingerprints of sliding word windows and a Hamming distance index, in pure Spark SQL.

Each fingerprint bit is the majority vote of that bit across the window's word hashes
(Charikar, "Similarity estimation techniques from rounding algorithms", 2002). All 64 votes are
counted at once using bit slicing: one long holds bit k of all 64 counters, and these bit planes are
summed with bitwise full adders. This takes five operations per word, all in generated code.
"""

from collections.abc import Sequence
from itertools import combinations, count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS

# The JVM does not JIT-compile methods over 8,000 bytes. Spark codegen starts a new method at each
# generator, so a single-row explode is inserted after this many votes.
_VOTES_PER_METHOD = 15


def window_fingerprints(df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return one row per window of the `words` array, with its `start`, `size` and `fingerprint`.

    Window sizes must be odd to avoid tied votes. A longer window reuses the counts of the shorter
    window with the same start.
    """
    sizes, aliases = sorted(sizes), (f"digit_{i}" for i in count())
    hashed = df.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("hashes") - sizes[0], F.lit(0)))
    windows = hashed.withColumn("start", F.explode(starts))
    passthrough_cols, bit_planes = windows.columns, [
        [] for _ in range(sizes[-1].bit_length())
    ]
    for prev_size, size in pairwise(
        sorted({*range(0, sizes[-1], _VOTES_PER_METHOD), *sizes})
    ):
        if prev_size and prev_size % _VOTES_PER_METHOD == 0:
            windows = windows.withColumn("start", F.explode(F.array("start")))
        votes = (
            f"coalesce(get(hashes, start + {offset}), 0L)"
            for offset in range(prev_size, size)
        )
        vote_cols = {next(aliases): vote for vote in votes}
        windows = windows.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in vote_cols.items())
        )
        bit_planes[0] += vote_cols
        while any(len(addends) > 1 for addends in bit_planes):
            layer = [
                {next(aliases): term for term in terms}
                for terms in _carry_save_layer(bit_planes)
            ]
            sums = (
                f"{term} AS {name}" for terms in layer for name, term in terms.items()
            )
            windows, bit_planes = windows.selectExpr(*passthrough_cols, *sums), [
                list(terms) for terms in layer
            ]
        if size in sizes:
            windows = windows.selectExpr(
                "*", f"{_threshold_mask_sql(bit_planes, size // 2 + 1)} AS of_{size}"
            )
            passthrough_cols = [*passthrough_cols, f"of_{size}"]
    cases = " ".join(f"WHEN {size} THEN of_{size}" for size in sizes)
    windows_by_size = windows.withColumn("size", F.explode(F.lit(sizes)))
    return windows_by_size.filter("start + size <= size(hashes)").selectExpr(
        *df.columns, "start", "size", f"CASE size {cases} END AS fingerprint"
    )


def with_block_keys(windows: DataFrame, radius: int = 0) -> DataFrame:
    """Explode each window into rows with a `block_key` join key for each fingerprint block.

    If two fingerprints are within `radius` bits, some block differs by at most `radius // BLOCKS`.
    The indexed side also emits every key within that distance, so the two always share a key
    (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).
    """
    blocks = windows.withColumn("block", F.explode(F.lit(list(range(BLOCKS)))))
    block_value = f"shiftrightunsigned(fingerprint, block * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1}"
    key = F.expr(f"shiftleft(size * {BLOCKS} + block, {BLOCK_BITS}) | ({block_value})")
    if radius < BLOCKS:
        return blocks.select(*windows.columns, key.alias("block_key"))
    flip_masks = [
        sum(1 << bit for bit in bits)
        for distance in range(radius // BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), distance)
    ]
    neighbors = blocks.withColumn("flip", F.explode(F.lit(flip_masks)))
    return neighbors.select(
        *windows.columns, key.bitwiseXOR(F.col("flip")).alias("block_key")
    )


def hamming_distance(left: str, right: str) -> Column:
    """Return the number of bits that differ between two fingerprint columns."""
    return F.bit_count(F.col(left).bitwiseXOR(F.col(right)))


def _carry_save_layer(bit_planes: list[list[str]]) -> list[list[str]]:
    """Reduce every three addends in a bit plane to a sum and a carry into the next plane.

    There are enough planes for the maximum count, so the final carry-out is always zero.
    """
    layer = [[] for _ in range(len(bit_planes) + 1)]
    for bit, addends in enumerate(bit_planes):
        lower_planes_reduced = all(len(plane) < 2 for plane in bit_planes[:bit])
        addends = (
            [*addends, "0L"]
            if len(addends) == 2 and lower_planes_reduced
            else list(addends)
        )
        while len(addends) >= 3:
            a, b, c, *addends = addends
            layer[bit].append(f"{a} ^ {b} ^ {c}")
            layer[bit + 1].append(f"({a} & {b}) | ({c} & ({a} | {b}))")
        layer[bit] += addends
    return layer[:-1]


def _threshold_mask_sql(bit_planes: list[list[str]], threshold: int) -> str:
    """Build SQL for the mask of bits with count >= `threshold`, given bit planes LSB first."""
    mask_sql = "-1L"
    for bit, addends in enumerate(bit_planes):
        for addend in addends:
            mask_sql = f"({addend} {'&' if threshold >> bit & 1 else '|'} {mask_sql})"
    return mask_sql
