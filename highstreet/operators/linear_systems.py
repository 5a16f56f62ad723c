"""Solver for large symmetric positive definite systems, with vectors as DataFrame columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highstreet.workspace import ScratchTable

# Adds a `product` column to a DataFrame: the system matrix multiplied by the given column.
MatrixVectorProduct = Callable[[DataFrame, Column], DataFrame]


def conjugate_gradients(
    system: DataFrame,
    matvec: MatrixVectorProduct,
    tolerance: float,
    max_iterations: int = 500,
) -> DataFrame:
    """Solve A * `value` = `target` and return the `value` for each `node`.

    `system` must also have a preconditioner `weight` that approximates the matrix diagonal, and the
    matrix's positive `row_sum`. If no off-diagonal entry is positive, the error in each value is
    bounded by max(|residual| / row_sum); iteration stops once that is within `tolerance`. The
    Chronopoulos and Gear (1989) variant computes both inner products while the state is written,
    so each iteration is a single Spark action.
    """
    residual = F.col("residual")
    preconditioned_residual = residual / F.col("weight")
    zeros = [F.lit(0.0).alias(name) for name in ("value", "direction", "effect")]
    initial = system.select(
        "node", "weight", "row_sum", F.col("target").alias("residual"), *zeros
    )
    state = ScratchTable(
        matvec(initial, preconditioned_residual),
        "solution",
        error=F.sum(residual * preconditioned_residual),
        curvature=F.sum(F.col("product") * preconditioned_residual),
        worst=F.max(F.abs(residual) / F.col("row_sum")),
    )
    previous_gamma, alpha = float("inf"), 1.0
    for _ in range(max_iterations):
        if (state.metrics["worst"] or 0.0) <= tolerance:
            return state.rows.select("node", "value")
        gamma = state.metrics["error"]
        beta = gamma / previous_gamma
        alpha = gamma / (state.metrics["curvature"] - beta * gamma / alpha)
        previous_gamma = gamma
        direction = preconditioned_residual + beta * F.col("direction")
        direction_product = F.col("product") + beta * F.col("effect")
        updated = state.rows.withColumns(
            {
                "value": F.col("value") + alpha * direction,
                "residual": residual - alpha * direction_product,
                "direction": direction,
                "effect": direction_product,
            }
        )
        state.replace(matvec(updated, preconditioned_residual))
    raise ArithmeticError(f"The system did not converge in {max_iterations} steps.")
