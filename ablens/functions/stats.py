"""Column expressions for test statistics and p-values.

The two special functions come from Apache Commons Math, which ships with Spark.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, reflect, sqrt, try_divide, var_samp, when

# Critical z value for a two-sided 95% confidence interval.
Z_95 = 1.96

# Above this threshold, the corrected normal approximation of the t tail is more accurate than the incomplete beta.
_LARGE_DOF = 1e6


def sample_variance(value: Column) -> Column:
    """Return a sample variance aggregate: null for fewer than two values, exactly 0 if all are equal.

    Merging partial variances can leave a floating-point error of 1e-30, which would be mistaken for real variance.
    """
    is_constant = (count(value) > 1) & (F.min(value) == F.max(value))
    return when(is_constant, 0.0).otherwise(var_samp(value))


def pooled_z(
    successes_a: Column, n_a: Column, successes_b: Column, n_b: Column
) -> Column:
    """Compute the pooled two-proportion z statistic (a minus b); null if a group is empty or all outcomes are equal."""
    pooled_rate = try_divide(successes_a + successes_b, n_a + n_b)
    variance = pooled_rate * (1 - pooled_rate)
    std_error = sqrt(try_divide(variance, n_a) + try_divide(variance, n_b))
    return try_divide(
        try_divide(successes_a, n_a) - try_divide(successes_b, n_b), std_error
    )


def normal_p_value(z: Column) -> Column:
    """Compute the two-sided p-value of a standard normal statistic."""
    return when(
        z.isNotNull(), _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))
    )


def student_p_value(t: Column, dof: Column) -> Column:
    """Compute the two-sided p-value of a t statistic. The degrees of freedom, ``dof``, may be fractional."""
    t_squared = t * t
    # Abramowitz and Stegun, formula 26.7.8.
    z_approx = t * (1 - 0.25 / dof) / sqrt(1 + t_squared / (2 * dof))
    tail_prob = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, lit(0.5)
    )
    # For small t, the tail's argument is so close to 1 that it loses precision, so use the central probability.
    central_prob = _call_special_function(
        "Beta", "regularizedBeta", t_squared / (dof + t_squared), lit(0.5), dof / 2
    )
    return (
        when(t.isNull() | dof.isNull(), None)
        .when(dof > _LARGE_DOF, normal_p_value(z_approx))
        .when(t_squared < 1, 1 - central_prob)
        .otherwise(tail_prob)
    )


def _call_special_function(class_name: str, method: str, *arguments: Column) -> Column:
    qualified_name = lit(f"org.apache.commons.math3.special.{class_name}")
    return reflect(qualified_name, lit(method), *arguments).cast("double")
