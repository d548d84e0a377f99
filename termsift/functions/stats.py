"""Numeric column expressions: the presence chi-square and seeded hash buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def presence_chi_square(a, n_t, n_k, n) -> Column:
    """Pearson chi-square of the 2x2 document table of one class and one term.

    ``a`` documents of the class contain the term, ``n_t`` documents contain
    it, ``n_k`` documents are in the class and ``n`` documents exist.  With
    b = n_t - a, c = n_k - a and d = n - a - b - c the score is
    n (ad - bc)^2 / ((a+b)(c+d)(a+c)(b+d)), and 0.0 when that denominator is 0.

    ad - bc equals a*n - n_t*n_k, which is computed exactly in 38-digit
    decimals (64-bit integers overflow on large corpora) and only then turned
    into a double, so the score is the true quotient to a few ulps.
    """
    a, n_t, n_k, n = (_col(x) for x in (a, n_t, n_k, n))
    x = (a.cast(_WIDE) * n.cast(_WIDE) - n_t.cast(_WIDE) * n_k.cast(_WIDE)).cast("double")
    nd = n.cast("double")
    den = (n_t.cast("double") * (nd - n_t.cast("double"))) * (n_k.cast("double") * (nd - n_k.cast("double")))
    return F.when(den == 0.0, F.lit(0.0)).otherwise(nd * (x * x) / den)


def unit_hash(key, seed: int, salt: str = "") -> Column:
    """A pseudo-random number in [0, 1) that depends only on ``key``, ``seed`` and ``salt``.

    The first 32 bits of md5("<seed><salt>:<key>") divided by 2^32.  It does
    not depend on partitioning or row order, and the same formula is easy to
    state in any SQL engine that has md5.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}{salt}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)
