"""Imputation of daily counts during counter outages, based on the counters that were active."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions.calendar import to_wall_clock_date
from pedalcast.operators.gold import filter_cyclists
from pedalcast.operators.joins import look_up, skewed_lookup_join
from pedalcast.session import materialize


def impute_daily_counts(counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the observed (`counted`) and imputed (`amount`) totals for every date in each site's date range.

    A day with a positive count is active, and its `source` is `measured`. A site's level is its mean on active days.
    A group's daily index is the total count of its active sites divided by the sum of their levels. Other days are
    imputed as the level times the `district` index, falling back to the `network` index. If no estimate is
    available, `source` is `none`.
    """
    is_active = F.col("counted") > 0
    site_window = Window.partitionBy("site_id")
    daily_counts = materialize(
        filter_cyclists(counts)
        .filter(F.isnotnull("site_id") & F.isnotnull("start_ts"))
        .groupBy("site_id", to_wall_clock_date("start_ts").alias("date"))
        .agg(F.sum(F.greatest("amount", F.lit(0))).alias("counted"))
        .withColumn(
            "level", F.avg(F.when(is_active, F.col("counted"))).over(site_window)
        )
        .withColumn(
            "gap",
            F.zeroifnull(
                F.datediff(F.lead("date").over(site_window.orderBy("date")), "date") - 1
            ),
        )
        .transform(look_up, sites.select("site_id", "district"), ["site_id"])
    )
    active_totals = materialize(
        daily_counts.filter(is_active)
        .groupBy("district", "date")
        .sum("counted", "level")
    )
    index = F.sum("sum(counted)") / F.sum("sum(level)")
    district_index = active_totals.groupBy("district", "date").agg(
        index.alias("district_index")
    )
    network_index = active_totals.groupBy("date").agg(index.alias("network_index"))

    date_spine = daily_counts.withColumn(
        "later", F.explode(F.sequence(F.lit(0), "gap"))
    ).withColumns(
        {
            "date": F.date_add("date", "later"),
            "counted": F.when(F.col("later") == 0, F.col("counted")).otherwise(0),
        }
    )
    with_indices = skewed_lookup_join(
        skewed_lookup_join(date_spine, district_index, ["district", "date"]),
        network_index,
        ["date"],
    )
    estimates = {
        "measured": F.when(is_active, F.col("counted").cast("double")),
        "district": F.col("level") * F.col("district_index"),
        "network": F.col("level") * F.col("network_index"),
    }
    source = F.coalesce(
        *(F.when(F.isnotnull(value), name) for name, value in estimates.items()),
        F.lit("none")
    )
    amount = F.coalesce(*estimates.values())
    return with_indices.select(
        "site_id", "date", "counted", amount.alias("amount"), source.alias("source")
    )
