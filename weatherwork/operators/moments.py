"""Mergeable means and covariances, and the statistics derived from them.

*Moments* are a struct with the count `n`, a `mean_x` for each variable and a
population covariance `cov_x_y` for each pair. The struct has a fixed size, so groups
of any size are partially aggregated before the shuffle, and a single aggregation fits
a regression per group. A constant variable has a variance of exactly 0.
"""

from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwork.operators.joins import lookup_join
from weatherwork.workspace import checkpoint

# Relative tolerance below which a variance is treated as floating-point error.
NUMERICAL_TOLERANCE = 1e-12


def moments(**variables: Column) -> Column:
    """Aggregate the named variables into a moments struct. They must be null on the same rows."""
    fields = [F.count(next(iter(variables.values()))).alias("n")]
    for name, value in variables.items():
        min_value = F.min(value)
        is_constant = min_value == F.max(value)
        fields += [
            F.when(is_constant, min_value)
            .otherwise(F.avg(value))
            .alias(f"mean_{name}"),
            F.when(is_constant, 0.0)
            .otherwise(F.var_pop(value))
            .alias(f"cov_{name}_{name}"),
        ]
    for x, y in combinations(variables, 2):
        fields.append(F.covar_pop(variables[x], variables[y]).alias(f"cov_{x}_{y}"))
    return F.struct(*fields)


def constant_moments(x: Column, n: Column) -> Column:
    """Return the moments of a constant `x` observed `n` times."""
    return F.struct(n.alias("n"), x.alias("mean_x"), F.lit(0.0).alias("cov_x_x"))


def replicate_moments(stats: Column, n_copies: Column) -> Column:
    """Return the moments with each underlying row repeated `n_copies` times."""
    return stats.withField("n", stats["n"] * n_copies)


def merge_moments(
    partials_df: DataFrame, keys: list[str], columns: list[str], *extra_aggs: Column
) -> DataFrame:
    """Group by `keys`, merging the moments in `columns` and computing any `extra_aggs`.

    Pooled means are computed first and the partial moments are centred on them, which
    avoids the catastrophic cancellation of the sum-of-squares formula.
    """
    partials_df = checkpoint(partials_df)
    variables = {column: _get_variable_names(partials_df, column) for column in columns}
    means_df = partials_df.groupBy(keys).agg(
        *(
            _pooled_mean(column, name)
            for column in columns
            for name in variables[column]
        )
    )
    pooled_aggs = [
        _pooled_moments(column, variables[column]).alias(column) for column in columns
    ]
    return (
        lookup_join(partials_df, means_df, keys)
        .groupBy(keys)
        .agg(*pooled_aggs, *extra_aggs)
    )


def sample_stddev(stats: Column) -> Column:
    """Return the sample standard deviation from the moments of `x`, or null if n < 2."""
    return F.sqrt(F.try_divide(stats["cov_x_x"] * stats["n"], stats["n"] - 1))


def has_unique_plane_fit(stats: Column) -> Column:
    """Check that the fit is unique: at least three rows, with `u` and `v` not collinear."""
    return (stats["n"] >= 3) & (
        _determinant(stats) > stats["cov_u_u"] * stats["cov_v_v"] * NUMERICAL_TOLERANCE
    )


def fit_plane(stats: Column) -> Column:
    """Return the least-squares plane y = a*u + b*v + c as a struct, from moments of u, v and y."""
    determinant = _determinant(stats)
    a = F.try_divide(
        stats["cov_u_y"] * stats["cov_v_v"] - stats["cov_v_y"] * stats["cov_u_v"],
        determinant,
    )
    b = F.try_divide(
        stats["cov_v_y"] * stats["cov_u_u"] - stats["cov_u_y"] * stats["cov_u_v"],
        determinant,
    )
    c = stats["mean_y"] - a * stats["mean_u"] - b * stats["mean_v"]
    return F.struct(a.alias("a"), b.alias("b"), c.alias("c"))


def plane_bias(plane: Column, stats: Column) -> Column:
    """Return the mean error (predicted minus observed) over the rows summarised by `stats`."""
    return (
        plane["a"] * stats["mean_u"]
        + plane["b"] * stats["mean_v"]
        + plane["c"]
        - stats["mean_y"]
    )


def plane_rmse(plane: Column, stats: Column) -> Column:
    """Return the RMSE over the rows summarised by `stats`, whether training or held-out data."""
    a, b = plane["a"], plane["b"]
    variance_terms = (
        a * a * stats["cov_u_u"] + b * b * stats["cov_v_v"] + stats["cov_y_y"]
    )
    residual_var = variance_terms + 2 * (
        a * b * stats["cov_u_v"] - a * stats["cov_u_y"] - b * stats["cov_v_y"]
    )
    residual_std = F.when(
        residual_var <= variance_terms * NUMERICAL_TOLERANCE, 0.0
    ).otherwise(F.sqrt(residual_var))
    return F.hypot(residual_std, plane_bias(plane, stats))


def _determinant(stats: Column) -> Column:
    return stats["cov_u_u"] * stats["cov_v_v"] - stats["cov_u_v"] * stats["cov_u_v"]


def _get_variable_names(df: DataFrame, column: str) -> list[str]:
    fields = df.schema[column].dataType.names
    return [
        field.removeprefix("mean_") for field in fields if field.startswith("mean_")
    ]


def _pooled_mean(column: str, name: str) -> Column:
    mean = f"{column}.mean_{name}"
    pooled_sql = f"if(min({mean}) = max({mean}), min({mean}), {_weighted_mean_sql(column, mean)})"
    return F.expr(pooled_sql).alias(f"{column}_centre_{name}")


def _pooled_moments(column: str, names: list[str]) -> Column:
    deltas = {
        name: f"({column}.mean_{name} - {column}_centre_{name})" for name in names
    }
    fields = [f"coalesce(sum({column}.n), 0) AS n"]
    fields += [f"max({column}_centre_{name}) AS mean_{name}" for name in names]
    for x, y in combinations_with_replacement(names, 2):
        recentred_cov = f"{column}.cov_{x}_{y} + {deltas[x]} * {deltas[y]}"
        fields.append(f"{_weighted_mean_sql(column, recentred_cov)} AS cov_{x}_{y}")
    return F.expr(f"struct({', '.join(fields)})")


def _weighted_mean_sql(column: str, expression: str) -> str:
    return f"try_divide(sum({column}.n * ({expression})), sum({column}.n))"
