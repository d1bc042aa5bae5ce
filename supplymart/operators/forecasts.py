"""Forecasts of lead times and demand, learnt from rows before a given day only."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Suppliers with fewer receipts are predicted by the median over all suppliers.
LEAST_RECEIPTS = 3


def lead_time_forecast(deliveries: DataFrame, learn_until: date) -> DataFrame:
    """Predicted lead time of every ordered shipment that had not been received before ``learn_until``.

    ``deliveries`` are shipments with their order's supplier and dates.  The
    prediction is the supplier's median lead time over earlier receipts, by a
    mergeable sketch.  Shipments received since are the ``holdout``; the others are
    ``in_transit``.
    """
    known = deliveries.where((F.col("received_date") < F.lit(learn_until)) & F.col("lead_time_days").isNotNull())
    median = F.percentile_approx("lead_time_days", 0.5, 10_000).cast("double")
    own = known.groupBy("supplier_id").agg(median.alias("own"), F.count("*").alias("receipts"))
    own = own.where(F.col("receipts") >= LEAST_RECEIPTS).drop("receipts")
    overall = known.agg(median).first()[0]  # one number
    asked = deliveries.where(F.col("order_date").isNotNull())
    asked = asked.where(F.col("received_date").isNull() | (F.col("received_date") >= F.lit(learn_until)))
    return asked.join(own, "supplier_id", "left").select(
        "shipment_id",
        "supplier_id",
        F.when(F.col("received_date").isNull(), "in_transit").otherwise("holdout").alias("split"),
        F.col("lead_time_days").alias("actual_days"),
        F.coalesce("own", F.lit(overall), F.lit(0.0)).alias("predicted_days"),
    )


def _demand_rates(snapshots: DataFrame, until: date) -> tuple[DataFrame, Column]:
    """Per SKU the demand of an average day, and a day's share of it by weekday, from days before ``until``.

    Each SKU's sum is divided by the weekday shares of the days it was counted
    on, so a short or patchy history doesn't distort its rate.
    """
    known = snapshots.where((F.col("snapshot_date") < F.lit(until)) & F.col("daily_demand_qty").isNotNull())
    weekdays = known.groupBy(F.weekday("snapshot_date").alias("day")).agg(
        F.sum("daily_demand_qty").alias("total"), F.count("*").alias("days")
    ).collect()  # seven rows at most
    days, total = sum(r.days for r in weekdays), sum(r.total for r in weekdays)
    shares = {r.day: r.total / r.days / (total / days) if total else 1.0 for r in weekdays}
    share = lambda day: F.element_at(F.array(*[F.lit(float(shares.get(d, 1.0))) for d in range(7)]), F.weekday(day) + 1)
    rates = known.groupBy("sku_id").agg(F.try_divide(F.sum("daily_demand_qty"), F.sum(share("snapshot_date"))).alias("rate"))
    overall = F.lit(total / days if days else 0.0)
    return rates, lambda day: F.greatest(F.coalesce("rate", overall) * share(day), F.lit(0.0)).alias("predicted_demand")


def demand_forecast(snapshots: DataFrame, holdout: date, future: date, end: date) -> DataFrame:
    """Predicted daily demand per SKU: for the snapshots from ``holdout`` on, and for each day from ``future`` until ``end``.

    Predictions of the ``holdout`` learn from days before it, those of the
    ``future`` from all days before that.
    """
    rates, predicted = _demand_rates(snapshots, holdout)
    asked = snapshots.where((F.col("snapshot_date") >= F.lit(holdout)) & (F.col("snapshot_date") < F.lit(future)))
    columns = ["sku_id", "demand_date", "split", "actual_demand"]
    measured = asked.join(rates, "sku_id", "left").select(
        "sku_id",
        F.col("snapshot_date").alias("demand_date"),
        F.lit("holdout").alias("split"),
        F.col("daily_demand_qty").alias("actual_demand"),
        predicted("snapshot_date"),
    )
    rates, predicted = _demand_rates(snapshots, future)
    skus = snapshots.where(F.col("snapshot_date") < F.lit(future)).select("sku_id").distinct().join(rates, "sku_id", "left")
    days = F.explode(F.sequence(F.lit(future), F.date_sub(F.lit(end), 1))).alias("demand_date")
    coming = skus.select("sku_id", "rate", days, F.lit("future").alias("split"), F.lit(None).cast("int").alias("actual_demand"))
    return measured.unionByName(coming.select(*columns, predicted("demand_date")))


def forecast_error(forecast: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Rows of the holdout with a known value, and the mean absolute error over them."""
    known = forecast.where((F.col("split") == "holdout") & F.col(actual).isNotNull())
    return known.agg(F.count("*").alias("holdout_rows"), F.avg(F.abs(F.col(actual) - F.col(predicted))).alias("mean_absolute_error"))
