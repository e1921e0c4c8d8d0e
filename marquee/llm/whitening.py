"""Whitening of embeddings with exact arithmetic.

Entries become integers, so the scatter of all vectors is an integer matrix, summed
without rounding. Its characteristic polynomial is computed modulo many primes, each by
reduction to Hessenberg form, and put together by Chinese remaindering. All roots are
real, so the sign changes of the shifted polynomial count the roots above any number:
halving intervals isolates every eigenvalue to ``ROOT_BITS`` bits, equal ones included.
Inverse iteration in ``DIGITS`` decimal digits gives the null space of the matrix less an
eigenvalue, the components.

Only sums over all vectors reach the driver: their size depends on the dimensions, not on
the rows. The work on the polynomial grows with the fourth power of the dimensions; it
takes seconds for 64 and is not meant for thousands.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 32
#: An entry c becomes floor(STEPS * c) + ORIGIN.
STEPS = 64
ORIGIN = 1_000_000
ROOT_BITS = 100
DIGITS = 60

#: Products of two parts of this many bits, summed over CHUNK rows, are exact in doubles.
_PART_BITS = 20
_CHUNK = 1 << 13
_DIGIT_BITS = 30


def grid_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, integer vectors less ORIGIN) of the usable vectors, for each length that occurs.

    NULL vectors and those with a NULL, infinite or undefined entry are left out, as are
    vectors without entries. Entries beyond 2**62 are cut there.
    """
    flat, size = column.flatten(), pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = pc.fill_null(flat.cast(pa.float64()), math.nan).to_numpy(zero_copy_only=False)
    start = np.cumsum(size) - size
    for length in np.unique(size[size > 0]):
        rows = np.flatnonzero(size == length)
        vectors = values[start[rows][:, None] + np.arange(length)]
        usable = np.isfinite(vectors).all(axis=1)
        with np.errstate(over="ignore"):
            yield rows[usable], np.clip(np.floor(vectors[usable] * STEPS), -(2.0**62), 2.0**62).astype(np.int64)


def exact_scatter(vectors: np.ndarray) -> np.ndarray:
    """The products of all pairs of columns, summed over the rows, as Python integers."""
    total = np.zeros((vectors.shape[1],) * 2, object)
    for at in range(0, len(vectors), _CHUNK):
        rest, parts = vectors[at : at + _CHUNK], []
        while np.abs(rest).max(initial=0) >= 1 << _PART_BITS:
            parts.append((rest & ((1 << _PART_BITS) - 1)).astype(float))
            rest = rest >> _PART_BITS
        parts.append(rest.astype(float))
        for i, a in enumerate(parts):
            for j, b in enumerate(parts):
                total += (a.T @ b).astype(np.int64).astype(object) << (_PART_BITS * (i + j))
    return total


def _scatters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(length, cell, place, digit) of the scatter of one partition's vectors, a leading 1 added to each."""
    totals = {}
    for batch in batches:
        for _, vectors in grid_vectors(batch.column(0)):
            sums = exact_scatter(np.column_stack([np.ones(len(vectors), np.int64), vectors]))
            totals[vectors.shape[1]] = totals.get(vectors.shape[1], 0) + sums
    rows = []
    for length, sums in totals.items():
        for cell, value in enumerate(sums[np.triu_indices(length + 1)]):
            sign, value, place = (-1 if value < 0 else 1), abs(value), 0
            while value:
                rows.append((length, cell, place, sign * (value & ((1 << _DIGIT_BITS) - 1))))
                value, place = value >> _DIGIT_BITS, place + 1
    columns = zip(*rows, strict=True) if rows else ((), (), (), ())
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["length", "cell", "place", "digit"])


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """(rows, sums, products) over the usable vectors of the most frequent length (the longest of equals)."""
    digits = vectors.mapInArrow(_scatters, "length long, cell long, place long, digit long")
    found = {}
    for length, cell, place, digit in digits.groupBy("length", "cell", "place").agg(F.sum("digit")).collect():
        cells = found.setdefault(length, {})
        cells[cell] = cells.get(cell, 0) + (digit << (_DIGIT_BITS * place))
    if not found:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    length = max(found, key=lambda n: (found[n].get(0, 0), n))
    full = np.zeros((length + 1,) * 2, object)
    for cell, (i, j) in enumerate(zip(*np.triu_indices(length + 1), strict=True)):
        full[i, j] = full[j, i] = found[length].get(cell, 0)
    return full[0, 0], full[0, 1:], full[1:, 1:]


@cache
def _is_prime(number: int) -> bool:
    """Miller-Rabin with bases that decide every number below 3.2 * 10**9."""
    odd, twos = number - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(
        (power := pow(base, odd, number)) in (1, number - 1) or any((power := power * power % number) == number - 1 for _ in range(twos - 1))
        for base in (2, 3, 5, 7)
    )


def primes(bits: int) -> list[int]:
    """The largest primes below 2**31 whose product has more than ``bits`` bits."""
    found, number, product = [], (1 << 31) - 1, 1
    while product.bit_length() <= bits:
        if _is_prime(number):
            found.append(number)
            product *= number
        number -= 2
    return found


def characteristic_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo ``prime``, constant first."""
    a = (matrix % prime).astype(np.int64)
    size = len(a)
    for k in range(size - 2):
        below = np.flatnonzero(a[k + 1 :, k])
        if not len(below):
            continue
        swap = [k + 1 + below[0], k + 1]
        a[swap[::-1]] = a[swap]
        a[:, swap[::-1]] = a[:, swap]
        factors = a[k + 2 :, k] * pow(int(a[k + 1, k]), -1, prime) % prime
        a[k + 2 :] = (a[k + 2 :] - factors[:, None] * a[k + 1] % prime) % prime
        a[:, k + 1] = (a[:, k + 1] + (a[:, k + 2 :] * factors % prime).sum(axis=1)) % prime
    lead = np.zeros((size + 1, size + 1), np.int64)  # row k: polynomial of the leading k x k block
    lead[0, 0] = 1
    for k in range(size):
        lead[k + 1, 1:] = lead[k, :-1]
        lead[k + 1] = (lead[k + 1] - a[k, k] * lead[k] % prime) % prime
        below = 1
        for i in range(k - 1, -1, -1):
            below = below * int(a[i + 1, i]) % prime
            if not below:
                break
            lead[k + 1] = (lead[k + 1] - (below * int(a[i, k]) % prime) * lead[i] % prime) % prime
    return lead[size]


def characteristic(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The characteristic polynomial of a symmetric integer matrix without negative eigenvalues, constant first.

    The primes are dealt out as rows of a table; each yields one coefficient list.
    """
    size, trace = len(matrix), int(np.trace(matrix))
    # The k-th coefficient is at most binomial(size, k) * (trace / size)**k.
    bits = size + 2 + size * max(1, (trace // size + 1).bit_length())
    chosen = primes(bits)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(p, characteristic_modulo(matrix, p).tolist()) for p in batch.column(0).to_pylist()]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in zip(*found, strict=True)], ["prime", "residues"])

    rows = spark.createDataFrame([(p,) for p in chosen], "prime long").mapInArrow(residues, "prime long, residues array<long>").collect()
    product = math.prod(chosen)
    weights = [product // r.prime * pow(product // r.prime, -1, r.prime) for r in rows]
    values = [sum(w * r.residues[k] for w, r in zip(weights, rows, strict=True)) % product for k in range(size + 1)]
    return [v - product if 2 * v > product else v for v in values]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots of a polynomial with real roots only lie above ``at``, repeats counted."""
    shifted = polynomial[::-1]
    for last in range(len(shifted), 1, -1):
        for k in range(1, last):
            shifted[k] += at * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def _sign(polynomial: list[int], at: int) -> int:
    value = 0
    for coefficient in reversed(polynomial):
        value = value * at + coefficient
    return (value > 0) - (value < 0)


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int, int]]:
    """(numerator, bits, multiplicity) of the largest positive roots, falling, until ``count`` are covered.

    A root is numerator / 2**bits, exact to ``ROOT_BITS`` bits. The polynomial (constant
    first) must have real roots without negative ones. Roots that agree in all those bits
    count as equal.
    """
    while len(polynomial) > 1 and not polynomial[0]:
        polynomial = polynomial[1:]  # a root of zero
    degree = len(polynomial) - 1
    if not degree:
        return []
    # The reciprocals of all roots sum to the ratio of the last coefficients, which bounds the smallest root.
    bits = ROOT_BITS + max(0, abs(polynomial[1]).bit_length() - abs(polynomial[0]).bit_length() + 1)
    scaled = [c << (bits * (degree - k)) for k, c in enumerate(polynomial)]
    top = (abs(polynomial[-2]) << bits) + 1
    above, found, covered = {0: degree, top: 0}, [], 0
    while covered < min(count, degree):
        # All roots above ``high`` are found; narrow (low, high] to the next one.
        low = max(x for x, n in above.items() if n > covered)
        high = min(x for x, n in above.items() if n <= covered)
        while high - low > 1 and above[low] - above[high] > 1:
            middle = (low + high) // 2
            above[middle] = roots_above(scaled, middle)
            low, high = (middle, high) if above[middle] > covered else (low, middle)
        many, side = above[low] - above[high], _sign(scaled, high)
        while high - low > 1:
            middle = (low + high) // 2
            sign = _sign(scaled, middle)
            if sign == 0:
                low, high = middle - 1, middle
            elif sign == side:
                high = middle
            else:
                low = middle
            side = side or -sign
        found.append((high, bits, many))
        covered += many
    return found


def null_space(matrix: np.ndarray, root: Decimal, many: int) -> np.ndarray:
    """Orthonormal columns spanning the eigenvectors of ``many`` equal eigenvalues, by inverse iteration."""
    size = len(matrix)
    start = np.random.default_rng(3).integers(-(1 << 20), 1 << 20, (size, many))
    with localcontext(prec=DIGITS):
        decimals = np.frompyfunc(Decimal, 1, 1)
        # One step is enough: the root is exact to many more digits than eigenvalues lie apart.
        a = np.column_stack([decimals(matrix), decimals(start.astype(object))])
        a[np.arange(size), np.arange(size)] -= root
        least = abs(root) * Decimal(10) ** (10 - DIGITS)
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(a[k:, k]).astype(float)))
            a[[k, pivot]] = a[[pivot, k]]
            if abs(a[k, k]) < least:
                a[k, k] = least
            a[k + 1 :, k + 1 :] -= (a[k + 1 :, k] / a[k, k])[:, None] * a[k, k + 1 :]
        vectors = a[:, size:]
        for k in range(size - 1, -1, -1):
            vectors[k] = (vectors[k] - (a[k, k + 1 : size, None] * vectors[k + 1 :]).sum(axis=0)) / a[k, k]
        for j in range(many):
            vectors[:, j] /= np.abs(vectors[:, j]).max()
            for i in range(j):
                vectors[:, j] -= (vectors[:, i] * vectors[:, j]).sum() * vectors[:, i]
            vectors[:, j] /= (vectors[:, j] ** 2).sum().sqrt()
        return vectors.astype(float)


def components(spark: SparkSession, matrix: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """(columns, eigenvalues): unit eigenvectors of an integer scatter by falling eigenvalue.

    An eigenvalue is a fraction (numerator, denominator). Components without variance are
    left out, so there can be fewer than ``count``.
    """
    columns, values = [np.zeros((len(matrix), 0))], []
    if len(matrix) and np.trace(matrix):
        for numerator, bits, many in largest_roots(characteristic(spark, matrix), count):
            with localcontext(prec=DIGITS):
                columns.append(null_space(matrix, Decimal(numerator) / Decimal(1 << bits), many))
            values += [(numerator, 1 << bits)] * many
    return np.column_stack(columns)[:, :count], values[:count]


def _deviations(centred: np.ndarray) -> pa.Array:
    """The sum of squares of each row, exact; NULL where it does not fit a long."""
    if centred.dtype != object and len(centred) and float(np.abs(centred).max()) ** 2 * centred.shape[1] < 2.0**62:
        return pa.array((centred * centred).sum(axis=1))
    return pa.array([s if s < 1 << 63 else None for s in (centred.astype(object) ** 2).sum(axis=1)] if len(centred) else [], pa.int64())


def whitened(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Project every usable vector on the main components, scaled to variance 1.

    ``vectors`` has the columns vec_id and embedding; others are ignored. One row per
    vector and component: vec_id, component (from 1, by falling variance), n (vectors
    fitted), deviation (the exact sum over dimensions of (n * x - sum of x)**2, NULL beyond
    a long), whitened, explained (the component's share of all variance) and identity_error
    (how far the covariance of the whitened values is from the identity). Repeated rows and
    ids count each time. Vectors that are NULL, hold an entry that is NULL or not finite, or
    differ in length from most others give no rows; so do components without variance, and
    with them tables of one vector or of equal ones.
    """
    spark, chosen = vectors.sparkSession, vectors.select("vec_id", "embedding")
    rows, sums, products = scatter(chosen.select("embedding"))
    spread = rows * products - np.outer(sums, sums)
    columns, values = components(spark, spread, count)
    variances = [a / (b * rows * rows) for a, b in values]
    explained = np.array([a / (b * int(np.trace(spread))) for a, b in values])
    weights = columns / np.sqrt(variances)
    covariance = (spread / (rows * rows)).astype(float) if rows else np.zeros((0, 0))
    error = float(np.abs(weights.T @ covariance @ weights - np.eye(len(values))).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, found in grid_vectors(batch.column(1)):
                if not len(at) or not len(values) or found.shape[1] != len(sums):
                    continue
                large = rows * int(np.abs(found).max()) + max(abs(s) for s in sums) >= 1 << 62
                centred = found.astype(object) * rows - sums if large else found * rows - sums.astype(np.int64)
                result = (centred / rows).astype(float) @ weights
                many = len(values)
                repeat = pa.array(np.repeat(np.arange(len(at)), many))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(at)).take(repeat),
                        pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(at))),
                        pa.array(np.full(len(repeat), rows)),
                        _deviations(centred).take(repeat),
                        pa.array(result.ravel()),
                        pa.array(np.tile(explained, len(at))),
                        pa.array(np.full(len(repeat), error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    id_type = chosen.schema["vec_id"].dataType.simpleString()
    return chosen.mapInArrow(project, f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double")
