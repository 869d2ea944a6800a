"""Trends in the size of the counter network and in traffic per site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.functions.calendar import year_month
from pedalcast.operators.gold import filter_cyclists_with_date, total
from pedalcast.operators.selection import ALL_OPTION

# HyperLogLog sketches with 2^14 buckets have a relative error of about 0.8%.
HLL_LG_CONFIG_K = 14


def compute_year_over_year(
    gold: DataFrame, base_year: int, comparison_year: int
) -> DataFrame:
    """Compute each site's observed days and mean daily cyclists in both years, and the `ratio` of the means."""
    years = [base_year, comparison_year]
    amount_by_year = {
        year: F.when(F.year("date") == year, F.col("amount")) for year in years
    }
    base_mean, comparison_mean = (F.col(f"mean_{year}") for year in years)
    return (
        gold.filter(F.year("date").isin(years))
        .groupBy("site_id", "district", "date")
        .agg(total().alias("amount"))
        .groupBy("site_id", "district")
        .agg(
            *(F.count(amount_by_year[year]).alias(f"days_{year}") for year in years),
            *(F.avg(amount_by_year[year]).alias(f"mean_{year}") for year in years),
        )
        .withColumn("ratio", F.when(base_mean > 0, comparison_mean / base_mean))
    )


def estimate_active_stations(counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Sum cyclists exactly and estimate distinct station names per district and month, and for `All` months."""
    # Hash the names first because the sketch skips empty strings.
    name_hash = F.when(F.isnotnull("name_site"), F.xxhash64("name_site")).alias("name")
    return (
        filter_cyclists_with_date(counts)
        .groupBy("site_id", F.trunc("date", "month").alias("month"))
        .agg(total().alias("amount"))
        .join(
            sites.filter(F.isnotnull("district")).select(
                "site_id", "district", name_hash
            ),
            "site_id",
        )
        .withColumn(
            "period", F.explode(F.array(year_month("month"), F.lit(ALL_OPTION)))
        )
        .groupBy("district", "period")
        .agg(
            total().alias("amount"),
            F.hll_sketch_estimate(F.hll_sketch_agg("name", HLL_LG_CONFIG_K)).alias(
                "stations"
            ),
        )
    )
