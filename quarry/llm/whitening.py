"""Whiten vectors by the exact characteristic polynomial of their scatter matrix.

Vectors become whole numbers, so that counts, sums and products add up without rounding on any number
of tasks. The scatter matrix that remains has only the vectors' width, and its characteristic polynomial
is found exactly: modulo many primes by Hessenberg reduction, then by Chinese remaindering. All roots of
it are real, so counting sign changes isolates them to any precision. Inverse iteration then gives the
null space of the matrix less each root, which is a principal component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns, list_array
from quarry.sources.tables import read_table

STEPS = 1024  # whole numbers count steps of this fraction
ROWS = 4096  # rows multiplied at a time
LIMB_BITS = 20  # products of limbs, summed over ROWS rows, are exact in a double
PRIMES_PER_TASK = 32
ROOT_BITS = 64  # bits of a root after the binary point


@dataclass
class Whitening:
    """Fitted on ``n`` vectors with the ``sums`` of their whole numbers. ``axes`` has a column for each
    component, divided by its standard deviation. ``explained`` are the components' shares of the
    variance, and ``identity_error`` is how far the whitened covariance is from the identity at most."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: list[float]
    identity_error: float


def whole_numbers(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vector.isNotNull() & finite


def products(rows: np.ndarray) -> np.ndarray:
    """Exact ``rows.T @ rows`` in Python numbers of any size, by limbs that doubles multiply exactly."""
    size, sign = np.abs(rows), np.sign(rows)
    limbs = []
    while size.any():
        limbs.append(((size & ((1 << LIMB_BITS) - 1)) * sign).astype(np.float64))
        size = size >> LIMB_BITS
    total = np.zeros((rows.shape[1],) * 2, object)
    for i, a in enumerate(limbs):
        for j, b in enumerate(limbs):
            total += (a.T @ b).astype(np.int64).astype(object) << LIMB_BITS * (i + j)
    return total


def scatter(vectors: DataFrame, width: int) -> np.ndarray:
    """Sums of products of all pairs of entries of ``value``, with a leading entry 1 for counts and sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1,) * 2, object)
        for batch in batches:
            entries = batch["value"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            for start in range(0, len(entries), ROWS):
                part = entries[start : start + ROWS]
                total += products(np.hstack([np.ones((len(part), 1), np.int64), part]))
        i, j = np.triu_indices(width + 1)
        sums = pa.array(map(Decimal, total[i, j]), pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], ["i", "j", "total"])

    parts = vectors.mapInArrow(run, "i int, j int, total decimal(38,0)")
    full = np.zeros((width + 1,) * 2, object)
    for i, j, total in parts.groupBy("i", "j").agg(F.sum("total")).collect():  # as many rows as the matrix has entries
        full[i, j] = full[j, i] = int(total)
    return full


def primes(count: int) -> list[int]:
    """The largest primes below 2**31."""
    found, n = [], 2**31 - 1
    while len(found) < count:
        odd = (n - 1) // ((n - 1) & (1 - n))
        if all(_passes(n, base, odd) for base in (2, 3, 5, 7)):  # enough for numbers of this size
            found.append(n)
        n -= 2
    return found


def _passes(n: int, base: int, odd: int) -> bool:
    """Miller-Rabin test of ``n`` for one base."""
    value = pow(base, odd, n)
    while odd < n - 1 and value not in (1, n - 1):
        value, odd = value * value % n, odd * 2
        if value == 1:
            return False
    return value == n - 1 or odd % 2 == 1


def polynomials_mod(matrix: np.ndarray, moduli: list[int]) -> np.ndarray:
    """Characteristic polynomial modulo each prime, lowest power first, by reduction to Hessenberg form."""
    p = np.array(moduli, np.int64)
    h = np.stack([(matrix % m).astype(np.int64) for m in moduli])
    p1, p2, each, d = p[:, None], p[:, None, None], np.arange(len(p)), matrix.shape[0]
    for k in range(1, d - 1):
        pivot = k + (h[:, k:, k - 1] != 0).argmax(axis=1)
        h[each, k], h[each, pivot] = h[each, pivot], h[each, k]
        h[each, :, k], h[each, :, pivot] = h[each, :, pivot], h[each, :, k]
        inverse = np.array([pow(int(v), -1, m) if v else 0 for v, m in zip(h[:, k, k - 1], moduli)])
        factor = h[:, k + 1 :, k - 1] * inverse[:, None] % p1
        h[:, k + 1 :] = (h[:, k + 1 :] - factor[:, :, None] * h[:, k, None] % p2) % p2
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1 :] * factor[:, None] % p2).sum(axis=2)) % p1
    polys = np.zeros((d + 1, len(p), d + 1), np.int64)  # of the leading square of each size
    polys[0, :, 0] = 1
    for k in range(d):
        polys[k + 1, :, 1:] = polys[k, :, :-1]
        below = np.ones(len(p), np.int64)
        for i in range(k, -1, -1):
            polys[k + 1] = (polys[k + 1] - (h[:, i, k] * below % p)[:, None] * polys[i] % p1) % p1
            below = below * h[:, i, i - 1] % p if i else below
    return polys[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest power first, for a matrix of whole numbers without negative roots.

    Tasks share the primes; the driver joins as many residues as the coefficients have digits.
    """
    d = matrix.shape[0]
    bits = d * (int(np.trace(matrix)) // d + 2).bit_length() + 2  # the roots' mean bounds every coefficient
    moduli = primes(bits // 30 + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch["id"].to_pylist():
                chosen = moduli[start : start + PRIMES_PER_TASK]
                yield pa.RecordBatch.from_arrays([pa.array(chosen), list_array(list(polynomials_mod(matrix, chosen)), pa.int64())], ["prime", "rest"])

    tasks = -(-len(moduli) // PRIMES_PER_TASK)
    found = spark.range(0, len(moduli), PRIMES_PER_TASK, tasks).mapInArrow(run, "prime long, rest array<long>").collect()
    product = 1
    for row in found:
        product *= row.prime
    total = [0] * (d + 1)
    for prime, rest in found:
        others = product // prime
        weight = others * pow(others, -1, prime)
        total = [t + weight * r for t, r in zip(total, rest)]
    total = [t % product for t in total]
    return [t - product if t > product // 2 else t for t in total]


def roots_above(polynomial: list[int], place: int) -> int:
    """How many roots exceed ``place``. As all are real, they are as many as the signs change after a shift."""
    shifted = polynomial[:]
    for end in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, end - 1, -1):
            shifted[k] += place * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The largest positive roots times 2**ROOT_BITS, rounded up, repeated as often as they occur."""
    d = len(polynomial) - 1
    zeros = next(k for k, c in enumerate(polynomial) if c)
    scaled = [c << ROOT_BITS * (d - k) for k, c in enumerate(polynomial)]
    high, found = -scaled[d - 1], []  # the sum of the roots
    for k in range(min(count, d - zeros)):
        low = -1
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(scaled, middle) > k else (low, middle)
        found.append(high)
    return found


def null_space(matrix: np.ndarray, roots: list[int]) -> list[np.ndarray]:
    """A unit vector for each root, at right angles to the others, by inverse iteration in long decimals."""
    d, found = matrix.shape[0], []
    exact = np.vectorize(Decimal, otypes=[object])(matrix)
    for k, root in enumerate(roots):
        rows = exact - np.diag([(Decimal(root) - Decimal("0.5")) / (1 << ROOT_BITS)] * d)
        order, factors = np.arange(d), np.zeros((d, d), object)
        for c in range(d):
            pivot = c + int(np.abs(rows[c:, c]).argmax())
            for table in (rows, factors, order):
                table[[c, pivot]] = table[[pivot, c]]
            rows[c, c] = rows[c, c] or Decimal(2) ** (-2 * ROOT_BITS)
            factors[c + 1 :, c] = rows[c + 1 :, c] / rows[c, c]
            rows[c + 1 :, c:] -= factors[c + 1 :, c, None] * rows[c, c:]
        vector = np.array([Decimal(int(v)) for v in np.random.default_rng(k).integers(1, 1000, d)])
        for _ in range(3):
            vector = vector[order]
            for c in range(d):
                vector[c + 1 :] -= factors[c + 1 :, c] * vector[c]
            for c in reversed(range(d)):
                vector[c] /= rows[c, c]
                vector[:c] -= rows[:c, c] * vector[c]
            for _ in range(2):
                for other in found:
                    vector = vector - other * (other @ vector)
                vector = vector / (vector @ vector).sqrt()
        found.append(vector)
    return found


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 8) -> Whitening:
    """Learn the principal components of all usable vectors.

    Vectors that are null or hold null or non-finite entries don't count, nor do those of another length
    than most (the longer one of equally common lengths). Entries are exact up to 2**53 steps. Components
    without variance are left out, so equal vectors, or none at all, give no component.
    """
    rows = vectors.select(F.col(vector_col).alias("value")).where(usable(F.col("value")))
    common = rows.groupBy(F.size("value").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 0
    if not width:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), [], 0.0)
    full = scatter(rows.where(F.size("value") == width).select(whole_numbers(F.col("value")).alias("value")), width)
    n, sums = full[0, 0], full[0, 1:]
    matrix = n * full[1:, 1:] - np.outer(sums, sums)  # n * n times the covariance
    trace = int(np.trace(matrix))
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, matrix), components) if trace else []
    with localcontext() as context:
        context.prec = len(str(trace)) + ROOT_BITS
        values = [Decimal(root) / (1 << ROOT_BITS) for root in roots]
        axes = [vector * n / value.sqrt() for vector, value in zip(null_space(matrix, roots), values)]
        rounded = np.array(axes, np.float64).reshape(len(roots), width).T
        exact = np.vectorize(Decimal, otypes=[object])(rounded) if roots else rounded
        covariance = exact.T @ (np.vectorize(Decimal, otypes=[object])(matrix) @ exact) / (n * n) if roots else np.zeros((0, 0))
        error = max([0.0, *np.abs((covariance - np.eye(len(roots), dtype=int)).astype(float)).flat])
        return Whitening(n, sums.astype(np.int64), rounded, [float(value / trace) for value in values], error)


def add_whitened(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Keep the usable vectors and add ``whitened``, their place on each component, and ``deviation``, n * n
    times the squared distance to the mean (null if it exceeds 64 bits).

    Other columns pass through; columns of these two names are replaced.
    """
    n, sums, axes = model.n, model.sums, model.axes

    def make():
        def compute(values: pa.Array) -> list:
            apart = n * values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1) - sums
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 - 2.0**40
            return [pa.array((apart**2).sum(axis=1), mask=~fits), list_array(list(apart / n @ axes), pa.float64())]

        return compute

    vector = F.col(vector_col)
    rows = vectors.where(usable(vector) & (F.size(vector) == len(sums)) & F.lit(n > 0))
    return add_columns(rows, whole_numbers(vector), "deviation long, whitened array<double>", make, as_arrow=True)


def run_whitening(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding on each of the first eight components."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    model = fit_whitening(vectors)
    explained = F.array(*[F.lit(share) for share in model.explained]).cast("array<double>")
    return add_whitened(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
