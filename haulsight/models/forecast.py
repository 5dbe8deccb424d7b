"""Twelve-month forecast of monthly warranty cost per truck model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulsight.functions.money import MONEY_TYPE, sum_money
from haulsight.models.supervised import TRAIN_TEST_CUTOFF, report_metrics
from haulsight.session import materialize
from haulsight.sources.store import Store
from haulsight.warranty.records import filter_claims, join_vehicle_model

HORIZON_MONTHS = 12
MIN_TREND_MONTHS = 6

# Hyperparameter grid for the backtest: the trend's lookback window in months and the damping factor for its slope.
TREND_MONTHS_GRID = (12, 24, 36, 48)
DAMPING_GRID = (0.8, 0.9, 0.95, 0.98)


def forecast_cost(
    store: Store,
    service_df: DataFrame,
    vehicles_df: DataFrame,
    cutoff: date = TRAIN_TEST_CUTOFF,
) -> DataFrame:
    """Forecast the twelve months from `cutoff`, which must be the first of a month, and store them with the actuals.

    Uses a damped linear trend fitted on recent months (Gardner and McKenzie, 1985). Hyperparameters are tuned by
    backtesting on the year before the cutoff, so no data from the cutoff onwards leaks into the forecast. The error
    is reported against a baseline of each truck model's mean monthly cost.
    """
    month_offset = (
        F.months_between(F.trunc("service_date", "month"), F.lit(cutoff))
        .cast("int")
        .alias("month")
    )
    monthly_df = materialize(
        join_vehicle_model(filter_claims(service_df, "service_date"), vehicles_df)
        .groupBy("model", month_offset)
        .agg(sum_money("service_amount").alias("amount"))
    )
    best_params = _tune_by_backtest(monthly_df.where(F.col("month") < 0))
    forecast_df = _compute_forecasts(
        monthly_df, [best_params["trend_months"]], [best_params["damping"]]
    ).select(
        "model",
        F.add_months(F.lit(cutoff), "month").alias("month_start"),
        "actual_amount",
        "forecast_amount",
        "baseline_amount",
    )
    with store.transaction() as txn:
        stored_df = txn.replace("cost_forecast", forecast_df)
        error_exprs = (
            F.sum(F.abs(F.col(f"{name}_amount") - F.col("actual_amount"))).alias(
                f"{name}_absolute_error"
            )
            for name in ("forecast", "baseline")
        )
        report_metrics(
            txn,
            "cost_forecast",
            stored_df.agg(*error_exprs).first().asDict() | best_params,
        )
    return stored_df.drop("baseline_amount")


def _tune_by_backtest(history_df: DataFrame) -> dict[str, float]:
    """Return the `trend_months` and `damping` with the lowest error in the last year, or conservative defaults."""
    backtest_df = _compute_forecasts(
        history_df.withColumn("month", F.col("month") + HORIZON_MONTHS),
        TREND_MONTHS_GRID,
        DAMPING_GRID,
    )
    error = F.round(
        F.sum(F.abs(F.col("forecast_amount") - F.col("actual_amount"))), 2
    ).alias("error")
    errors_df = backtest_df.groupBy("trend_months", "damping").agg(error)
    best_row = (
        errors_df.orderBy("error", F.desc("trend_months"), "damping")
        .drop("error")
        .first()
    )
    return (
        best_row.asDict()
        if best_row
        else {"trend_months": max(TREND_MONTHS_GRID), "damping": min(DAMPING_GRID)}
    )


def _compute_forecasts(
    monthly_df: DataFrame, trend_months: Sequence[int], damping_factors: Sequence[float]
) -> DataFrame:
    """Forecast months 0 to 11 from earlier months for each hyperparameter combination, and join the actuals."""
    damping = F.col("damping")
    damped_horizon = damping * (1 - F.pow(damping, F.col("month") + 1)) / (1 - damping)
    return (
        _fit_trends(monthly_df.where(F.col("month") < 0), trend_months)
        .withColumn("damping", F.explode(F.lit(list(damping_factors))))
        .withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_MONTHS - 1))))
        .join(monthly_df, ["model", "month"], "left")
        .withColumn("actual_amount", F.coalesce("amount", F.lit(0)).cast(MONEY_TYPE))
        .withColumn(
            "forecast_amount",
            F.greatest(F.col("level") + F.col("slope") * damped_horizon, F.lit(0.0)),
        )
    )


def _fit_trends(history_df: DataFrame, trend_months: Sequence[int]) -> DataFrame:
    """Compute each truck model's monthly mean and recent trend (slope, level at month -1), zero-filling gaps."""
    month = F.col("month")
    next_month = F.lead(month, default=0).over(
        Window.partitionBy("model").orderBy(month)
    )
    gap_filled_df = history_df.withColumn(
        "span", F.sequence(month, next_month - 1)
    ).select("model", "amount", F.posexplode("span").alias("gap", "month"))
    amount = F.when(F.col("gap") == 0, F.col("amount").cast("double")).otherwise(0.0)
    recent_month = F.when(month >= -F.col("trend_months"), month)
    slope = F.when(
        F.count(recent_month) >= MIN_TREND_MONTHS, F.regr_slope(amount, recent_month)
    ).otherwise(0.0)
    lookback_df = gap_filled_df.withColumn(
        "trend_months", F.explode(F.lit(list(trend_months)))
    )
    return lookback_df.groupBy("model", "trend_months").agg(
        F.avg(amount).alias("baseline_amount"),
        slope.alias("slope"),
        (F.regr_avgy(amount, recent_month) + slope * (-1 - F.avg(recent_month))).alias(
            "level"
        ),
    )
