"""Distribution functions the model summary needs and Spark SQL lacks.

Only the Student t distribution is needed: two-sided p-values and intervals of
the fitted coefficients. It is computed through the regularized incomplete beta function,
evaluated with its continued fraction (Lentz's method).
"""

from __future__ import annotations

import math

_EPS = 1e-15
_TINY = 1e-300


def _beta_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function, modified Lentz iteration."""
    c = 1.0
    d = 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        num = m * (b - m) * x / ((a + m2 - 1.0) * (a + m2))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + num / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        num = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1.0))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + num / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            return h
    raise ArithmeticError(f"the beta fraction does not converge for a={a}, b={b}, x={x}")


def _log_beta(a: float, b: float) -> float:
    """ln B(a, b). For b = 1/2 and large a the gamma ratio comes from its
    asymptotic series, since subtracting two huge ``lgamma`` values loses digits."""
    if b == 0.5 and a > 1e3:
        ratio = 0.5 * math.log(a) - 1.0 / (8.0 * a) + 1.0 / (192.0 * a ** 3)
        return math.lgamma(0.5) - ratio
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


def regularized_beta(a: float, b: float, x: float, one_minus_x: float | None = None) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1.

    ``one_minus_x`` may be given when it is known more precisely than ``1 - x``.
    """
    y = 1.0 - x if one_minus_x is None else one_minus_x
    if x <= 0.0:
        return 0.0
    if y <= 0.0:
        return 1.0
    log_front = a * math.log1p(-y) + b * math.log(y) - _log_beta(a, b) if x > 0.5 else \
        a * math.log(x) + b * math.log1p(-x) - _log_beta(a, b)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_fraction(b, a, y) / b


# From this many degrees of freedom on, t is turned into the normal score of equal
# probability. Both ways agree there within 1e-9, so p-values do not jump.
NORMAL_SCORE_DOF = 1e4


def _normal_score(t: float, dof: float) -> float:
    """Hill's expansion (1970) of the normal score that has the tail probability of ``t``."""
    a = dof - 0.5
    b = 48.0 * a * a
    z = math.sqrt(a * math.log1p(t * t / dof))
    first = (z ** 3 + 3.0 * z) / b
    second = (4.0 * z ** 7 + 33.0 * z ** 5 + 240.0 * z ** 3 + 855.0 * z) / (10.0 * b * b)
    return z + first - second


def student_t_two_sided(t: float | None, dof: float | None) -> float | None:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or dof <= 0 or math.isnan(t) or math.isnan(dof):
        return None
    if math.isinf(t):
        return 0.0
    if dof >= NORMAL_SCORE_DOF:
        return math.erfc(_normal_score(t, dof) / math.sqrt(2.0))
    t2 = t * t
    return regularized_beta(dof / 2.0, 0.5, dof / (dof + t2), t2 / (dof + t2))


def student_t_quantile(p: float, dof: float) -> float:
    """The value that Student's t with ``dof`` degrees of freedom stays below with probability ``p`` > 1/2.

    Newton's method from zero: the upper tail is convex there, so the steps
    approach the quantile from below and never pass it.
    """
    log_scale = -_log_beta(0.5 * dof, 0.5) - 0.5 * math.log(dof)
    tail = 1.0 - p
    t = 0.0
    for _ in range(500):
        density = math.exp(log_scale - 0.5 * (dof + 1.0) * math.log1p(t * t / dof))
        step = (0.5 * student_t_two_sided(t, dof) - tail) / density
        t += step
        if abs(step) <= 1e-12 * t:
            break
    return t
