"""SQL expressions for the tail probabilities of test statistics, evaluated on one row per test.

The special functions come from Apache Commons Math, which ships with Spark. A null statistic gives
a null probability.
"""

from __future__ import annotations

# Above this many degrees of freedom, dof / (dof + t^2) is too close to 1 to preserve the precision of t,
# while the normal approximation of Hill (1970, Algorithm 395) is already accurate to nine digits.
LARGE_DOF = 10_000_000


def _call_special_function(class_name: str, method: str, *args: str) -> str:
    double_args = ", ".join(f"double({arg})" for arg in args)
    return f"double(java_method('org.apache.commons.math3.special.{class_name}', '{method}', {double_args}))"


def normal_two_sided(z: str) -> str:
    """Return SQL for twice the standard normal upper-tail probability of ``z``, capped at 1."""
    return f"IF({z} IS NULL, NULL, least(1D, {_call_special_function('Erf', 'erfc', f'{z} / sqrt(2D)')}))"


def student_two_sided(t: str, dof: str) -> str:
    """Return SQL for the two-sided p-value of ``t`` under Student's t-distribution.

    This equals the upper tail of the F-distribution with 1 and ``dof`` degrees of freedom at ``t`` squared.
    """
    t_squared, dof = f"pow({t}, 2)", f"double({dof})"
    central_prob = _call_special_function(
        "Beta",
        "regularizedBeta",
        f"{t_squared} / ({dof} + {t_squared})",
        "0.5",
        f"{dof} / 2",
    )
    tail_prob = _call_special_function(
        "Beta", "regularizedBeta", f"{dof} / ({dof} + {t_squared})", f"{dof} / 2", "0.5"
    )
    return f"""CASE
        WHEN {t_squared} IS NULL OR {dof} IS NULL THEN NULL
        WHEN {dof} > {LARGE_DOF} THEN {normal_two_sided(f"sqrt(({dof} - 0.5) * log1p({t_squared} / {dof}))")}
        WHEN {t_squared} < 1 THEN 1 - {central_prob}
        ELSE {tail_prob} END"""


def upper_tail(statistic: str, two_sided_p: str) -> str:
    """Return SQL that converts a two-sided p-value to the upper-tail probability of a symmetric distribution."""
    return f"IF({statistic} >= 0, {two_sided_p} / 2, 1 - {two_sided_p} / 2)"
