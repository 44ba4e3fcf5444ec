"""Ridge regression on sparse named features, with no intercept or standardisation.

MLlib's linear regression scales its penalty by the target's standard deviation and drops constant
features, so it doesn't minimise the plain ridge objective.

The normal equations are solved by conjugate gradient with a Jacobi (diagonal) preconditioner. The
solver is matrix-free and stores vectors as DataFrames, so each iteration collects only a few sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from marketlake.operators.joins import lookup_join
from marketlake.sources.scratch import materialize, replace_materialized

TOLERANCE = 1e-12
MAX_STEPS = 1_000


def ridge_coefficients(entries_df: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Minimise the sum of squared errors plus `penalty` times the sum of squared coefficients.

    `entries_df` is a sparse matrix with a `value` per `row_id` and `feature`. Each matrix row
    represents `n_examples` examples with identical features, whose targets sum to `summed_target`.
    Returns `n_examples` and `coefficient` per feature. Raises ArithmeticError on non-convergence.
    """
    entries_df = materialize(entries_df)
    value = F.col("value")
    residual = F.col("residual")
    direction = F.col("direction")
    diagonal = F.sum(F.col("n_examples") * value * value) + penalty
    rhs = F.sum(value * F.col("summed_target"))
    state_df = materialized_df = materialize(
        entries_df.groupBy("feature").agg(
            F.sum("n_examples").alias("n_examples"),
            F.lit(0.0).alias("coefficient"),
            diagonal.alias("scale"),
            rhs.alias("residual"),
            (rhs / diagonal).alias("direction"),
        )
    )

    initial_error = None
    for _ in range(MAX_STEPS):
        materialized_df, dot_products = _compute_matvec_and_dot_products(
            entries_df, state_df, penalty, spent=materialized_df
        )
        initial_error = initial_error or dot_products["error"]
        if dot_products["error"] <= TOLERANCE**2 * initial_error:
            return materialized_df.select("feature", "n_examples", "coefficient")
        step_size = dot_products["error"] / dot_products["curvature"]
        next_error = (
            dot_products["error"]
            - 2 * step_size * dot_products["overlap"]
            + step_size**2 * dot_products["image"]
        )
        beta = max(next_error, 0) / dot_products["error"]
        state_df = (
            materialized_df.withColumn(
                "coefficient", F.col("coefficient") + step_size * direction
            )
            .withColumn("residual", residual - step_size * F.col("image"))
            .withColumn("direction", residual / F.col("scale") + beta * direction)
            .drop("image")
        )
    raise ArithmeticError(f"The coefficients did not settle in {MAX_STEPS} steps")


def _compute_matvec_and_dot_products(
    entries_df: DataFrame, state_df: DataFrame, penalty: float, spent: DataFrame
) -> tuple[DataFrame, dict[str, float]]:
    """Add `image`, the system matrix times `direction`, and compute an iteration's dot products."""
    value, residual, direction, matvec = map(
        F.col, ("value", "residual", "direction", "image")
    )
    matvec_df = (
        lookup_join(
            entries_df,
            state_df.select("feature", "direction"),
            ["feature"],
            spread_by="row_id",
        )
        .withColumn(
            "prediction", F.sum(value * direction).over(Window.partitionBy("row_id"))
        )
        .groupBy("feature")
        .agg(F.sum(F.col("n_examples") * value * F.col("prediction")).alias("image"))
    )
    terms = {
        "error": residual * residual / F.col("scale"),
        "overlap": residual * matvec / F.col("scale"),
        "image": matvec * matvec / F.col("scale"),
        "curvature": direction * matvec,
    }
    observation = Observation()
    metrics = [F.zeroifnull(F.sum(term)).alias(name) for name, term in terms.items()]
    state_df = state_df.join(matvec_df, "feature").withColumn(
        "image", matvec + penalty * direction
    )
    return (
        replace_materialized(spent, state_df.observe(observation, *metrics)),
        observation.get,
    )
