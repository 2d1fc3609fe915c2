"""SimHash fingerprints of word windows, and an index for Hamming distance search.

Fingerprints follow Charikar, "Similarity estimation techniques from rounding algorithms" (2002).
The index follows Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
hashing" (2012). Both are implemented purely as SQL expressions.
"""

from collections import defaultdict
from dataclasses import dataclass
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattally.operators.columns import with_column_once

MAX_WINDOW = 63

# Each generator starts a new method in Spark's generated code. Inserting one every few words keeps
# the methods small enough for the JVM to JIT-compile.
_WORDS_PER_STEP = 16


def with_fingerprint(windows: DataFrame, max_size: int = MAX_WINDOW) -> DataFrame:
    """Add the SimHash ``fingerprint`` of the ``size`` elements of ``hashes`` from index ``start``.

    A bit is set if it is set in more than half of the hashes. All 64 bits are counted in parallel
    by a bit-sliced tree of full adders, where each column holds one binary digit of the 64 counts.
    Windows are padded to ``2**d - 1`` votes with alternating all-zero and all-one values that
    cancel out, so the most significant digit is the majority vote.
    """
    num_digits = max_size.bit_length()
    input_cols = windows.columns
    aliases = map("_digit{}".format, count())
    vote_indices = range(2**num_digits - 1)
    pending_cols = defaultdict(list)

    def register_column(digit: int, expression: str) -> str:
        pending_cols[digit].append(next(aliases))
        return f"{expression} AS {pending_cols[digit][-1]}"

    for step_start in vote_indices[::_WORDS_PER_STEP]:
        layer = [
            register_column(
                0, f"if({i} < size, nvl(hashes[start + {i}], 0L), {-(i % 2)}L)"
            )
            for i in vote_indices[step_start : step_start + _WORDS_PER_STEP]
        ]
        while layer:
            windows = windows.selectExpr("*", *layer)
            layer = []
            for digit in reversed(range(num_digits)):
                for _ in range(len(pending_cols[digit]) // 3):
                    a, b, c, *pending_cols[digit] = pending_cols[digit]
                    layer.append(register_column(digit, f"{a} ^ {b} ^ {c}"))
                    layer.append(
                        register_column(digit + 1, f"({a} & {b}) | ({c} & ({a} | {b}))")
                    )
        windows = with_column_once(windows, "size", F.col("size"))
    return windows.select(
        *input_cols, F.col(pending_cols[num_digits - 1][0]).alias("fingerprint")
    )


@dataclass(frozen=True)
class HammingIndex:
    """Generates join keys so that fingerprints within Hamming distance ``radius`` share a key.

    When split into ``blocks`` blocks, two such fingerprints have at least one block that differs
    in at most ``radius // blocks`` bits. The indexed side emits a key for every block variant
    within that distance, and the probe side emits one for each unmodified block. Only windows of
    the same ``size`` share keys.
    """

    radius: int = 7
    blocks: int = 4

    def __post_init__(self):
        if self.blocks not in (2, 4, 8):
            raise ValueError("a fingerprint is cut into 2, 4 or 8 blocks")

    @property
    def flips(self) -> list[int]:
        """The XOR masks that generate a block's variants."""
        bit_masks = [1 << bit for bit in range(64 // self.blocks)]
        max_flips = self.radius // self.blocks
        return [
            sum(masks)
            for num_flips in range(max_flips + 1)
            for masks in combinations(bit_masks, num_flips)
        ]

    def probes(self, windows: DataFrame) -> DataFrame:
        """Explode each window into one row per fingerprint block, with join key ``block``."""
        block_bits = 64 // self.blocks
        key_exprs = [
            f"shiftleft(size * {self.blocks}L + {block}, {block_bits})"
            f" | (shiftright(fingerprint, {block * block_bits}) & {2**block_bits - 1}L)"
            for block in range(self.blocks)
        ]
        return windows.selectExpr(
            "*", f"explode(array({', '.join(key_exprs)})) AS block"
        )

    def entries(self, windows: DataFrame) -> DataFrame:
        """Explode each window into one row per variant of each block, with join key ``block``."""
        variants = self.probes(windows).withColumn("flip", F.explode(F.lit(self.flips)))
        return variants.withColumn("block", F.expr("block ^ flip")).drop("flip")

    def are_near(self, left_col: str, right_col: str) -> Column:
        """Return whether the Hamming distance between two fingerprints is at most ``radius``."""
        return F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col))) <= self.radius
