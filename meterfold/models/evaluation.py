"""Error metrics for predictions on held-out data."""

from pyspark.sql import DataFrame

from meterfold.operators.relational import aggregate


def absolute_errors(df: DataFrame, label_col: str, *prediction_cols: str) -> DataFrame:
    """Summarize the absolute error per prediction column, skipping rows with a null label."""
    stack_args = ", ".join(
        f"'{name}', abs({name} - {label_col})" for name in prediction_cols
    )
    errors = df.filter(f"{label_col} IS NOT NULL").selectExpr(
        f"stack({len(prediction_cols)}, {stack_args}) AS (prediction, error)"
    )
    return aggregate(
        errors,
        ["prediction"],
        "count(*) AS row_count",
        "sum(error) AS total_error",
        "avg(error) AS mean_error",
    )
