"""Vector metrics as Spark Column expressions.

Everything here is built-in Spark expressions, so scoring runs in the JVM
with no Python worker.  Dense metrics come in two forms: *compact* (the
default: ``zip_with`` + ``aggregate``, small expression trees that Spark
evaluates element by element) and *unrolled* (``v[0]*q0 + v[1]*q1 + ...``
with ANSI-safe element access, which whole-stage code generation compiles to
straight-line arithmetic).  Unrolled scoring is faster per row but costs
seconds of code generation per plan, so :func:`prefer_unrolled` picks it
for large inputs only.  Both sum left to right in double, so they return
identical values.  Query vectors are small driver-side values
inlined as literals; their norms are computed once on the driver.

Conventions (shared by every search operator):

* all scores are doubles computed from the stored float values;
* a score that is undefined (NULL vector, wrong length, NULL / NaN / infinite
  element, zero norm for cosine, wrong byte length for binary codes) is NULL,
  and NULL scores never qualify for any result;
* binary codes are byte strings read as unsigned bytes, eight dimensions per
  byte;
* sparse vectors are ``map<bigint,float>`` where an absent index is 0.
"""

from __future__ import annotations

import base64
import math
from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column, functions as F, types as T

INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sum(arr: Column) -> Column:
    """Sum of a double array, 0.0 for an empty one."""
    return F.aggregate(arr, F.lit(0.0).cast("double"), lambda s, v: s + v)


# ---------------------------------------------------------------------------
# Dense vectors: array<float>
# ---------------------------------------------------------------------------

# Inputs larger than this (optimizer estimate) get unrolled dense arithmetic:
# its code generation costs a fixed few seconds per plan and pays back only
# when there are enough rows (measured: slower on 14k rows, 1.7x faster on
# 275k rows).
UNROLLED_MIN_BYTES = 256 * 1024 * 1024


def prefer_unrolled(df) -> bool:
    """Whether ``df`` is large enough for unrolled dense scoring.  Reads the
    optimizer's size estimate (no job runs); override with the session
    setting ``spark.quiver.unrolledMinBytes``."""
    conf = df.sparkSession.conf.get("spark.quiver.unrolledMinBytes", None)
    limit = int(conf) if conf else UNROLLED_MIN_BYTES
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return False
    return size >= limit


def dense_literal(values: Sequence[float]) -> Column:
    """A query vector as an ``array<double>`` literal."""
    return F.array(*[F.lit(float(v)).cast("double") for v in values])


def _elem(v: Column, i: int) -> Column:
    """Element ``i`` (0-based) as double; NULL past the end (never an error)."""
    return F.try_element_at(v, F.lit(i + 1)).cast("double")


def _fold(terms) -> Column:
    total = F.lit(0.0)
    for t in terms:
        total = total + t
    return total


def dense_is_valid(v, dim: int, unrolled: bool = False) -> Column:
    """True when ``v`` holds exactly ``dim`` finite, non-NULL elements.

    Always one ``forall``: spelling the check out per element makes the
    expression too large for efficient generated code (measured 6x slower);
    ``unrolled`` is accepted for symmetry with the metric functions."""
    v = _col(v)
    finite = F.forall(v, lambda x: F.coalesce((x > F.lit(-INF)) & (x < F.lit(INF)), F.lit(False)))
    return F.coalesce(v.isNotNull() & (F.size(v) == dim) & finite, F.lit(False))


def dense_dot_raw(v, q: Sequence[float], unrolled: bool = False) -> Column:
    """Unchecked dot product of a float array with a query vector."""
    v = _col(v)
    if unrolled:
        return _fold(_elem(v, i) * F.lit(float(x)) for i, x in enumerate(q))
    return _sum(F.zip_with(v, dense_literal(q), lambda x, y: x.cast("double") * y))


def dense_sq_norm_raw(v, dim: int | None = None, unrolled: bool = False) -> Column:
    v = _col(v)
    if unrolled and dim is not None:
        return _fold(_elem(v, i) * _elem(v, i) for i in range(dim))
    return _sum(F.transform(v, lambda x: x.cast("double") * x.cast("double")))


def dense_ip(v, q: Sequence[float], unrolled: bool = False) -> Column:
    """Inner product; NULL for an invalid vector."""
    return F.when(dense_is_valid(v, len(q), unrolled), dense_dot_raw(v, q, unrolled))


def dense_l2(v, q: Sequence[float], unrolled: bool = False) -> Column:
    """Euclidean (rooted) distance; NULL for an invalid vector."""
    v = _col(v)
    if unrolled:
        sq = _fold((_elem(v, i) - F.lit(float(x))) * (_elem(v, i) - F.lit(float(x))) for i, x in enumerate(q))
    else:
        sq = _sum(F.zip_with(v, dense_literal(q), lambda x, y: (x.cast("double") - y) * (x.cast("double") - y)))
    return F.when(dense_is_valid(v, len(q), unrolled), F.sqrt(sq))


def dense_norm(v, dim: int, unrolled: bool = False) -> Column:
    return F.when(dense_is_valid(v, dim, unrolled), F.sqrt(dense_sq_norm_raw(v, dim, unrolled)))


def dense_cosine(v, q: Sequence[float], unrolled: bool = False) -> Column:
    """Cosine similarity; NULL for an invalid or zero-norm vector."""
    qn = math.sqrt(sum(float(x) * float(x) for x in q))
    if qn == 0.0 or not math.isfinite(qn):
        raise ValueError("query vector must have a finite, nonzero norm")
    norm = F.sqrt(dense_sq_norm_raw(v, len(q), unrolled))
    return F.when(dense_is_valid(v, len(q), unrolled) & (norm > 0),
                  dense_dot_raw(v, q, unrolled) / (norm * F.lit(qn)))


def dense_cosine_cols(a, b, dim: int, unrolled: bool = False) -> Column:
    """Cosine similarity of two vector columns (NULL unless both are valid
    with nonzero norms)."""
    a, b = _col(a), _col(b)
    if unrolled:
        dot = _fold(_elem(a, i) * _elem(b, i) for i in range(dim))
    else:
        dot = _sum(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")))
    na, nb = F.sqrt(dense_sq_norm_raw(a, dim, unrolled)), F.sqrt(dense_sq_norm_raw(b, dim, unrolled))
    ok = dense_is_valid(a, dim, unrolled) & dense_is_valid(b, dim, unrolled) & (na > 0) & (nb > 0)
    return F.when(ok, dot / (na * nb))


# ---------------------------------------------------------------------------
# Binary vectors: binary, unsigned bytes
# ---------------------------------------------------------------------------
# A code is split into 32-bit words (8 hex digits each, the last may have fewer).  Each word fits a
# bigint without sign trouble, so XOR / AND / OR plus bit_count give exact bit
# counts.  Bytes of 0x80 and above are handled because hex() never sign-extends.

def _words_of(b: Column, n_bytes: int) -> list:
    hx = F.hex(b)
    return [F.conv(F.substring(hx, 1 + 8 * i, 8), 16, 10).cast("bigint")
            for i in range(-(-n_bytes // 4))]


def _query_words(code: bytes) -> list:
    return [int.from_bytes(code[i:i + 4], "big") for i in range(0, len(code), 4)]


def _check_code(code: bytes) -> bytes:
    code = bytes(code)
    if not code:
        raise ValueError("binary query codes must not be empty")
    return code


def code_column(name: str, dtype: T.DataType) -> Column:
    """A column of binary codes as bytes; codes may be stored as ``binary`` or
    as arrays of signed bytes (null with a null element)."""
    if isinstance(dtype, T.BinaryType):
        return F.col(name)
    digits = F.transform(name, lambda b: F.lpad(F.hex(b.cast("int").bitwiseAND(F.lit(255))), 2, "0"))
    return F.when(~F.exists(name, F.isnull), F.unhex(F.array_join(digits, "")))


def sign_code(v, n_bytes: int) -> Column:
    """One bit for each of the first ``8 * n_bytes`` elements, set if the element
    is above 0, as an array of signed bytes."""
    v = _col(v)

    def byte(start):
        return F.aggregate(F.slice(v, start, F.lit(8)), F.lit(0),
                           lambda bits, x: bits * 2 + F.when(x > 0, 1).otherwise(0))
    signed = F.transform(F.sequence(F.lit(1), F.lit(8 * n_bytes), F.lit(8)), byte)
    return F.transform(signed, lambda b: F.when(b > 127, b - 256).otherwise(b).cast("tinyint"))


def binary_is_valid(b, n_bytes: int) -> Column:
    b = _col(b)
    return F.coalesce(b.isNotNull() & (F.octet_length(b) == n_bytes), F.lit(False))


def hamming(b, code: bytes) -> Column:
    """Number of differing bits; NULL unless ``b`` has the query's byte length."""
    code = _check_code(code)
    b = _col(b)
    total = sum_cols([F.bit_count(w.bitwiseXOR(F.lit(q)))
                     for w, q in zip(_words_of(b, len(code)), _query_words(code))])
    return F.when(binary_is_valid(b, len(code)), total.cast("int"))


def jaccard(b, code: bytes) -> Column:
    """1 - |a AND q| / |a OR q| over set bits; 0 when neither has a set bit."""
    code = _check_code(code)
    b = _col(b)
    words = _words_of(b, len(code))
    qw = _query_words(code)
    inter = sum_cols([F.bit_count(w.bitwiseAND(F.lit(q))) for w, q in zip(words, qw)])
    union = sum_cols([F.bit_count(w.bitwiseOR(F.lit(q))) for w, q in zip(words, qw)])
    score = F.when(union == 0, F.lit(0.0)).otherwise(1.0 - inter.cast("double") / union.cast("double"))
    return F.when(binary_is_valid(b, len(code)), score)


def set_bits(b) -> Column:
    """Number of 1 bits over all bytes of a binary value (bytes unsigned)."""
    b = _col(b)
    hx = F.hex(b)
    # 32-bit words (the last one may be shorter); conv reads each as unsigned.
    n_words = F.ceil(F.length(hx) / 8)
    words = F.transform(F.sequence(F.lit(0), F.greatest(n_words.cast("int") - 1, F.lit(0))),
                        lambda i: F.conv(F.substring(hx, i * 8 + 1, 8), 16, 10).cast("bigint"))
    return F.when(b.isNull(), None).when(F.length(hx) == 0, F.lit(0)).otherwise(
        F.aggregate(words, F.lit(0), lambda s, w: s + F.bit_count(w)))


def sum_cols(cols: Iterable[Column]) -> Column:
    cols = list(cols)
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def binary_from_base64(text) -> Column:
    """Decode base64 text strictly; NULL when the text is not valid base64."""
    return F.try_to_binary(_col(text), F.lit("base64"))


def code_to_bytes(value) -> bytes:
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, str):
        return base64.b64decode(value)
    return bytes(int(x) & 0xFF for x in value)


# ---------------------------------------------------------------------------
# Sparse vectors: map<bigint,float>
# ---------------------------------------------------------------------------

def sparse_literal(q: Mapping[int, float]) -> Column:
    if not q:
        return F.create_map().cast("map<bigint,double>")
    keys = F.array(*[F.lit(int(k)).cast("bigint") for k in q])
    vals = F.array(*[F.lit(float(v)).cast("double") for v in q.values()])
    return F.map_from_arrays(keys, vals)


def sparse_sq_norm(m) -> Column:
    return _sum(F.transform(F.map_values(_col(m)), lambda x: x.cast("double") * x.cast("double")))


def sparse_ip(m, q: Mapping[int, float]) -> Column:
    """Sum of weight products over shared indices; NULL for a NULL map."""
    m = _col(m)
    qm = sparse_literal(q)
    prods = F.transform(F.map_entries(m), lambda e: F.coalesce(
        e["value"].cast("double") * F.try_element_at(qm, e["key"]), F.lit(0.0)))
    return F.when(m.isNotNull(), _sum(prods))


def sparse_l2(m, q: Mapping[int, float]) -> Column:
    """Euclidean distance over the union of indices (absent = 0)."""
    m = _col(m)
    qm = sparse_literal(q)
    sq = F.map_zip_with(m.cast("map<bigint,double>"), qm, lambda k, x, y: (
        F.coalesce(x, F.lit(0.0)) - F.coalesce(y, F.lit(0.0))) * (
        F.coalesce(x, F.lit(0.0)) - F.coalesce(y, F.lit(0.0))))
    return F.when(m.isNotNull(), F.sqrt(_sum(F.map_values(sq))))


def sparse_cosine(m, q: Mapping[int, float]) -> Column:
    """Shared-index products over both full norms; NULL for NULL / zero norm."""
    qn = math.sqrt(sum(float(v) * float(v) for v in q.values()))
    if qn == 0.0 or not math.isfinite(qn):
        raise ValueError("query term vector must have a finite, nonzero norm")
    m = _col(m)
    norm = F.sqrt(sparse_sq_norm(m))
    return F.when(m.isNotNull() & (norm > 0), sparse_ip(m, q) / (norm * F.lit(qn)))
