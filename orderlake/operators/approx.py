"""Approximate aggregates for very large histories: sketches and samples.

- Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``), exact
  while a group is small and within a fraction of the stated error when large, so
  no (group, value) pair is shuffled.
- Quantiles use ``percentile_approx``, which returns values present in the data.
- Heavy hitters use Spark's frequent-items pass (bounded memory, no false
  negatives) to find candidates, then count only those candidates exactly.
- Sampled revenue draws a stratified Bernoulli sample with a deterministic hash, so
  a re-run task (after an executor loss) draws the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import month_offset, net_amount, percent
from orderlake.operators.reports import customer_months

# Size of distinct-count sketches (2^lg_k buckets): relative standard error about
# 0.4% at 16 and 0.2% at 18, against allowed errors of 5% and 2%.
DISTINCT_LG_K = 16
COHORT_LG_K = 18
# Accuracy parameter of percentile_approx (relative rank error about 1/accuracy).
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# A heavy hitter is on more than this share of lines.
HEAVY_SHARE = 0.01
# Candidate search share: below the heavy share so no heavy product is missed.
CANDIDATE_SHARE = 0.009
# Stratified sample: base rate, minimum expected rows per stratum, seed, and z for 95%.
SAMPLE_FRACTION = 0.1
SAMPLE_MIN_ROWS = 200
SAMPLE_SEED = 42
# Lines above this quantile of |net amount| in their category are always sampled.
SIZE_CUT_QUANTILE = 0.99
Z_95 = 1.959963984540054
_HASH_BUCKETS = 1_000_000


def sketch_distinct(df: DataFrame, keys: list[str], column: str, lg_k: int = DISTINCT_LG_K,
                    name: str = "approx_distinct") -> DataFrame:
    """Estimated distinct non-null ``column`` values per group, from mergeable HLL sketches.

    Each task builds one DataSketches HLL sketch per group and the sketches are
    merged after the shuffle, so no (group, value) pair is ever shuffled. Sketches
    hold exact coupon lists while a group is small, so small counts come out exact;
    large counts have a relative standard error of about 1.04 / sqrt(2^lg_k).
    """
    sketch = F.hll_sketch_agg(F.col(column), lg_k)
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).cast("bigint").alias(name))


def approx_daily_distinct_customers(clean: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct customers per order date (0 when a day has none)."""
    dated = clean.filter(F.col("order_date").isNotNull()).select("order_date", "customer_id")
    return sketch_distinct(dated, ["order_date"], "customer_id", lg_k, name="approx_customers")


def approx_line_total_quantiles(clean: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line totals per category."""
    values = F.percentile_approx(F.col("order_total").cast("double"), list(quantiles), accuracy)
    stats = (clean.filter(F.col("order_total").isNotNull())
             .groupBy("category")
             .agg(F.count(F.lit(1)).alias("lines"), values.alias("q")))
    return stats.select("category", "lines", *[F.col("q")[i].alias(f"p{round(q * 100)}") for i, q in
                                               enumerate(quantiles)])


def heavy_hitter_products(clean: DataFrame, share: float = HEAVY_SHARE,
                          candidate_share: float = CANDIDATE_SHARE) -> DataFrame:
    """Products on more than ``share`` of clean lines that have a product id.

    The frequent-items pass keeps a bounded number of counters per task and returns
    every product above ``candidate_share`` (with possible extras); the candidates'
    lines are then counted exactly.
    """
    lines = clean.filter(F.col("product_id").isNotNull()).select("product_id")
    total = lines.count()
    if total == 0:
        return lines.select("product_id", F.lit(0).cast("bigint").alias("approx_lines")).limit(0)
    found = lines.stat.freqItems(["product_id"], candidate_share).first()[0]
    candidates = [c for c in found if c is not None]
    if not candidates:
        return lines.select("product_id", F.lit(0).cast("bigint").alias("approx_lines")).limit(0)
    counted = (lines.filter(F.col("product_id").isin(candidates))
               .groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines")))
    return counted.filter(F.col("approx_lines") > F.lit(share * total))


def _sample_key(columns) -> F.Column:
    """A uniform number in [0, 1) from a hash of the row and the seed."""
    return F.pmod(F.xxhash64(F.lit(SAMPLE_SEED), *columns), F.lit(_HASH_BUCKETS)) / F.lit(float(_HASH_BUCKETS))


def sampled_category_revenue(clean: DataFrame, fraction: float = SAMPLE_FRACTION,
                             min_rows: int = SAMPLE_MIN_ROWS) -> DataFrame:
    """Estimate net revenue per category from a stratified sample, with 95% intervals.

    Strata are the categories (null included) and, within each, the size of the
    line's net amount y. A line is drawn with probability
    p = min(1, max(f, |y| / cut)), where f = min(1, max(fraction, min_rows / lines))
    is the category's base rate and cut its 99th percentile of |y|: the few very
    large lines (bulk orders) are always taken, so they cannot swing the estimate.
    The estimate is the Horvitz-Thompson total sum(y / p) over the sample, with
    variance estimated by sum((1 - p) / p^2 * y^2).
    """
    row_columns = [F.col(c) for c in clean.columns]
    y = F.coalesce(net_amount("order_total", "is_returned"), F.lit(0)).cast("double")
    lines = clean.select("category", y.alias("y"), _sample_key(row_columns).alias("draw"))
    base = F.least(F.lit(1.0), F.greatest(F.lit(fraction), F.lit(float(min_rows)) / F.col("population_lines")))
    rates = (lines.groupBy("category")
             .agg(F.count(F.lit(1)).alias("population_lines"),
                  F.percentile_approx(F.abs("y"), SIZE_CUT_QUANTILE, QUANTILE_ACCURACY).alias("cut"))
             .withColumn("fraction", base)
             .withColumnRenamed("category", "stratum"))
    keyed = lines.join(rates, lines["category"].eqNullSafe(F.col("stratum")), "inner")
    by_size = F.when(F.col("cut") > 0, F.abs("y") / F.col("cut")).otherwise(F.lit(0.0))
    chance = F.least(F.lit(1.0), F.greatest(F.col("fraction"), by_size))
    sample = keyed.withColumn("p", chance).filter(F.col("draw") < F.col("p"))
    stats = (sample.groupBy("category", "population_lines", "fraction")
             .agg(F.count(F.lit(1)).alias("sampled_lines"),
                  F.sum(F.col("y") / F.col("p")).alias("estimate"),
                  F.sum((F.lit(1.0) - F.col("p")) / (F.col("p") * F.col("p")) * F.col("y") * F.col("y"))
                  .alias("variance")))
    error = F.sqrt("variance")
    return stats.select("category", "population_lines", "sampled_lines", F.col("fraction").alias("sampling_fraction"),
                        F.col("estimate").alias("estimated_net_revenue"), error.alias("standard_error"),
                        (F.col("estimate") - F.lit(Z_95) * error).alias("ci_low"),
                        (F.col("estimate") + F.lit(Z_95) * error).alias("ci_high"))


def approx_cohort_retention(clean: DataFrame, lg_k: int = COHORT_LG_K) -> DataFrame:
    """Cohort retention with distinct customers estimated by sketches.

    The cohort of each customer is exact (the month of the first line), found on the
    map-side-reduced (customer, month) pairs; the distinct customers per cohort and
    month offset are HLL sketch estimates, which can also be merged across months or
    cohorts. Month 0 gives the cohort size, so month 0 is always 100.00.
    """
    months = customer_months(clean).select(
        "customer_id", "cohort_month", month_offset("activity_month", "cohort_month").alias("month_number"))
    periods = sketch_distinct(months, ["cohort_month", "month_number"], "customer_id", lg_k, name="retained_in_month")
    size = F.max(F.when(F.col("month_number") == 0, F.col("retained_in_month"))).over(Window.partitionBy("cohort_month"))
    return (periods.withColumn("initial_cohort_size", size)
            .select("cohort_month", "initial_cohort_size", "month_number", "retained_in_month",
                    percent("retained_in_month", "initial_cohort_size").alias("retention_rate_percent")))
