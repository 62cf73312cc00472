"""Standard normal distribution function as a Spark column expression.

Spark has no ``erf``; this is Hart's double-precision rational approximation
(Hart 1968, as given by West 2005, "Better approximations to cumulative
normal functions"), accurate to about 1e-15 and free of Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart's coefficients, highest power first: numerator P and denominator Q of the
# rational part used below the cut-off 7.07106781186547.
HART_P = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
HART_Q = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
HART_CUTOFF = 7.07106781186547
SQRT_2PI = 2.506628274631


def _horner(z: Column, coefficients: tuple[float, ...]) -> Column:
    acc = F.lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * z + F.lit(c)
    return acc


def normal_cdf(x: Column) -> Column:
    """N(x), the probability that a standard normal variable is at most x."""
    z = F.abs(x)
    gauss = F.exp(-z * z / 2)
    near = gauss * _horner(z, HART_P) / _horner(z, HART_Q)
    cont = z + F.lit(0.65)
    for k in (4, 3, 2, 1):
        cont = z + F.lit(float(k)) / cont
    far = gauss / cont / F.lit(SQRT_2PI)
    tail = F.when(z < HART_CUTOFF, near).when(z <= 37.0, far).otherwise(F.lit(0.0))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x > 0, 1 - tail).otherwise(tail)
