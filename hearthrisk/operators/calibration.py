"""Probability calibration diagnostics and logistic recalibration of model scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hearthrisk.functions.numbers import bucketize
from hearthrisk.functions.risk import SCORE
from hearthrisk.operators.joins import LookupTable, join_lookup
from hearthrisk.operators.ranking import count_classes_by_score
from hearthrisk.operators.segments import compare_predicted_to_actual
from hearthrisk.session import cached
from hearthrisk.sources.storage import checkpoint

MAX_NEWTON_STEPS = 200
# The error of Newton's method is about the square of its last step, so the fit is accurate to 1e-10.
_STEP_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-10


def compute_calibration_bins(
    predictions: DataFrame, group_cols: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compare mean score to actual default rate in equal-width, right-closed bins. Scores of 0 are excluded."""
    width = 1 / num_bins
    bin_number = bucketize(
        SCORE,
        [k * width for k in range(1, num_bins)],
        range(1, num_bins + 1),
        right_closed=True,
    )
    summary = compare_predicted_to_actual(
        predictions.filter(F.col(SCORE) > 0).withColumn("bin", bin_number),
        [*group_cols, "bin"],
    )
    lower = ((F.col("bin") - 1) * width).alias("bin_lower")
    upper = (F.col("bin") * width).alias("bin_upper")
    return summary.select(
        *group_cols, "bin", lower, upper, "n", "avg_predicted", "actual_rate"
    )


def total_log_loss(logit: Column) -> Column:
    """Return an aggregate for the negative log-likelihood of the ``defaults`` and ``sound`` counts given ``logit``."""

    def softplus(value: Column) -> Column:
        return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))

    return F.sum(
        F.col("defaults") * softplus(-logit) + F.col("sound") * softplus(logit)
    )


def fit_calibration(predictions: DataFrame, key: str) -> DataFrame:
    """Fit a logistic regression of the label on the score's log-odds for each group (Cox, 1958).

    Each Newton step updates all groups in a single aggregation. A group whose classes do not
    overlap has no finite solution and gets null coefficients.
    """
    valid_predictions = predictions.filter((F.col(SCORE) > 0) & (F.col(SCORE) < 1))
    aggregates = _newton_aggregates()
    updates = _newton_updates()
    with cached(
        count_classes_by_score(valid_predictions, [key]).withColumn(
            "x", F.log(F.col(SCORE) / (1 - F.col(SCORE)))
        )
    ) as class_counts:
        fits = _initialize_fits(class_counts, key)
        for _ in range(MAX_NEWTON_STEPS):
            progress = Observation()
            fits = checkpoint(
                fits.observe(
                    progress,
                    F.count("*").alias("groups"),
                    F.count_if("open").alias("open"),
                )
            )
            if not progress.get.get("open"):
                coefficient_exprs = ("a - b * centre as intercept", "b as slope")
                return fits.selectExpr(
                    key,
                    "n",
                    *coefficient_exprs,
                    "log_loss_before",
                    "loss as log_loss_after",
                )
            counts_with_fits = join_lookup(
                class_counts, LookupTable(fits, key, progress.get["groups"])
            )
            fits = (
                counts_with_fits.groupBy(*fits.columns)
                .agg(*aggregates)
                .withColumns(updates)
                .select(*fits.columns)
            )
    raise ArithmeticError(
        f"The calibration fit did not converge in {MAX_NEWTON_STEPS} steps"
    )


def _initialize_fits(class_counts: DataFrame, key: str) -> DataFrame:
    """Initialize each fit at the base rate with zero slope.

    ``a`` and ``b`` apply to mean-centred x, which keeps the Newton steps well conditioned.
    """
    n = F.expr("sum(defaults + sound)")
    classes_overlap = F.expr(
        "min(x) filter (where defaults > 0) < max(x) filter (where sound > 0)"
        " and min(x) filter (where sound > 0) < max(x) filter (where defaults > 0)"
    )
    return class_counts.groupBy(key).agg(
        n.alias("n"),
        (total_log_loss(F.col("x")) / n).alias("log_loss_before"),
        (F.expr("sum((defaults + sound) * x)") / n).alias("centre"),
        F.coalesce(classes_overlap, F.lit(False)).alias("open"),
        F.when(
            classes_overlap, F.log(F.try_divide(F.sum("defaults"), F.sum("sound")))
        ).alias("a"),
        F.when(classes_overlap, 0.0).alias("b"),
        *(
            F.lit(None).cast("double").alias(name)
            for name in ("last_a", "last_b", "loss")
        ),
    )


def _newton_aggregates() -> list[Column]:
    """Return aggregates for the loss, log-likelihood gradient ``g`` and negative Hessian ``h`` at ``a``, ``b``."""
    x = F.col("x") - F.col("centre")
    logit = F.col("a") + F.col("b") * x
    p = 1 / (1 + F.exp(-logit))
    q = 1 / (1 + F.exp(logit))
    residual = F.col("defaults") * q - F.col("sound") * p
    weight = F.expr("defaults + sound") * p * q
    return [
        (total_log_loss(logit) / F.col("n")).alias("new_loss"),
        F.sum(residual).alias("g0"),
        F.sum(residual * x).alias("g1"),
        F.sum(weight).alias("h00"),
        F.sum(weight * x).alias("h01"),
        F.sum(weight * x * x).alias("h11"),
    ]


def _newton_updates() -> dict[str, Column]:
    """Return column updates that apply a Newton step from ``_newton_aggregates`` to each unconverged fit.

    If the previous step increased the loss, backtrack by halving that step instead.
    """
    steps = {
        "a": F.expr("try_divide(h11 * g0 - h01 * g1, h00 * h11 - h01 * h01)"),
        "b": F.expr("try_divide(h00 * g1 - h01 * g0, h00 * h11 - h01 * h01)"),
    }
    is_active = F.col("open")
    loss_acceptable = F.isnull("loss") | (
        F.col("new_loss") <= F.col("loss") + _LOSS_TOLERANCE
    )
    step_accepted = is_active & loss_acceptable & steps["a"].isNotNull()
    converged = step_accepted & (
        F.abs(steps["a"]) + F.abs(steps["b"])
        < _STEP_TOLERANCE * F.greatest(F.abs("b"), F.lit(1.0))
    )
    updates = {
        "open": is_active & ~converged,
        "loss": F.when(step_accepted, F.col("new_loss")).otherwise(F.col("loss")),
    }
    for name, step in steps.items():
        current = F.col(name)
        previous = F.col(f"last_{name}")
        updates[name] = (
            F.when(step_accepted, current + step)
            .when(is_active, (current + previous) / 2)
            .otherwise(current)
        )
        updates[f"last_{name}"] = F.when(step_accepted, current).otherwise(previous)
    return updates
