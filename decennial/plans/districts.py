"""House seats of each jurisdiction, and districts of nearly equal population."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decennial.session import materialize

SEATS = 435
BINS = 4096         # slices of a region, each put in order by itself


def seat_apportionment(panel: DataFrame, seats: int = SEATS, spacing: int = 10) -> DataFrame:
    """Seats of every (state, year) by the method of equal proportions.

    Each state gets one seat; every further one goes to the highest
    ``population / sqrt(k * (k + 1))``, k being the seats a state has by then, ties
    to the first state by name.  As these values only fall with k, the seats go to the
    highest ones over all states and k at once.
    """
    rows = panel.where(F.col("total_population").isNotNull()).groupBy("state", "year").agg(
        F.max("total_population").alias("total_population"))
    per_year = Window.partitionBy("year")
    claims = rows.withColumn("free", F.lit(seats) - F.count("*").over(per_year)).withColumn(
        "k", F.explode(F.sequence(F.lit(0), F.greatest("free", F.lit(0)))))
    priority = F.try_divide("total_population", F.sqrt((F.col("k") * (F.col("k") + 1)).cast("double")))
    further = F.row_number().over(per_year.orderBy(F.col("k") == 0, priority.desc(), "state", "k"))
    won = claims.withColumn("won", (F.col("k") == 0) | (further <= F.col("free")))
    counted = won.groupBy("state", "year", "total_population").agg(F.count_if("won").cast("int").alias("seats"))
    by_year = Window.partitionBy("state").orderBy("year")
    before = F.when(F.lag("year").over(by_year) == F.col("year") - spacing, F.lag("seats").over(by_year))
    return counted.select("state", F.col("year").cast("int").alias("year"), "total_population", "seats",
                          (F.col("total_population") / F.col("seats")).alias("people_per_seat"),
                          (F.col("seats") - before).cast("int").alias("seats_change"))


def district_plan(blocks: DataFrame, seats: DataFrame) -> DataFrame:
    """``district`` of every block, by splitting each state again and again.

    ``blocks`` has state, logrecno, area_code, total_population, latitude and
    longitude; ``seats`` has state and seats.  A region of n districts is cut across
    its longer side where the first part's population comes closest to
    floor(n / 2) / n of the region's, until every region is one district.

    All regions of all states are split at the same time.  Running sums don't need a
    region in one task: it is sliced along the cut's direction, slices are summed, and
    only the blocks within a slice are put in order.
    """
    # At most one row for every jurisdiction.
    open_regions = blocks.join(F.broadcast(seats.select("state", F.col("seats").alias("last"))), "state", "left").select(
        "state", "logrecno", "area_code", "total_population", "latitude", "longitude",
        F.when(F.col("last").isNotNull(), 1).alias("first"), "last")
    finished = []
    while True:
        open_regions = materialize(open_regions)
        split = F.coalesce(F.col("last") > F.col("first"), F.lit(False))
        finished.append(open_regions.where(~split))
        open_regions = open_regions.where(split)
        if open_regions.isEmpty():
            break
        open_regions = _halved(open_regions)
    plan = finished[0]
    for part in finished[1:]:
        plan = plan.unionByName(part)
    return plan.select("state", "logrecno", "area_code", "total_population", F.col("first").cast("int").alias("district"))


def _halved(blocks: DataFrame) -> DataFrame:
    region, columns = ["state", "first"], blocks.columns
    people = F.coalesce("total_population", F.lit(0))
    span = lambda c: F.coalesce(F.max(c) - F.min(c), F.lit(0.0))
    tall = span("latitude") >= span("longitude")
    # At most one row for every district.
    sizes = blocks.groupBy(*region).agg(
        tall.alias("tall"), F.when(tall, F.min("latitude")).otherwise(F.min("longitude")).alias("low"),
        F.when(tall, span("latitude")).otherwise(span("longitude")).alias("span"), F.sum(people).alias("total"))
    at = F.when(F.col("tall"), F.col("latitude")).otherwise(F.col("longitude"))
    slice_no = F.coalesce(F.floor(F.coalesce(F.try_divide(F.col("at") - F.col("low"), "span"),
                                             F.when(F.col("at").isNotNull(), 0.0)) * BINS), F.lit(2 * BINS))
    placed = (blocks.join(F.broadcast(sizes), region).withColumn("at", at).withColumn("slice", slice_no)
              .withColumn("people", people))
    along = Window.partitionBy(*region).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = placed.groupBy(*region, "slice").agg(F.sum("people").alias("sum")).select(
        *region, "slice", F.coalesce(F.sum("sum").over(along), F.lit(0)).alias("before"))
    inside = (Window.partitionBy(*region, "slice").orderBy(F.col("at").asc_nulls_last(), "area_code", "logrecno")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = materialize(placed.join(slices, [*region, "slice"]).withColumn(
        "reached", F.col("before") + F.sum("people").over(inside)))
    n = F.col("last") - F.col("first") + 1
    half = F.floor(n / 2).cast("int")
    miss = lambda reached: F.abs(n * reached - half * F.col("total"))
    # The population of the first part: that of the closest run of blocks, or none at all.
    cut = summed.groupBy(*region).agg(F.min(F.least(
        F.struct(miss(F.col("reached")).alias("miss"), F.col("reached").alias("reached")),
        F.struct(miss(F.lit(0)).alias("miss"), F.lit(0).cast("bigint").alias("reached")))).alias("cut"))
    leading = F.col("reached") - F.col("people") < F.col("cut.reached")
    return summed.join(F.broadcast(cut), region).select(
        *[c for c in columns if c not in ("first", "last")],
        F.when(leading, F.col("first")).otherwise(F.col("first") + half).alias("first"),
        F.when(leading, F.col("first") + half - 1).otherwise(F.col("last")).alias("last"))


def district_profile(plan: DataFrame, seats: DataFrame, extract: DataFrame) -> DataFrame:
    """Population, deviation from the ideal size, and adults by origin and race of every district.

    ``extract`` has the blocks' detailed extract rows, joined by state and record number.
    """
    adults = {"adult_population": "adult_total_population", **{c: c for c in (
        "adult_hispanic", "adult_nh_white", "adult_nh_african_american", "adult_nh_american_indian", "adult_nh_asian")}}
    sums = (plan.where(F.col("district").isNotNull())
            .join(extract.select("state", "logrecno", *adults.values()), ["state", "logrecno"], "left")
            .groupBy("state", "district").agg(
                F.count("*").alias("blocks"), F.sum(F.coalesce("total_population", F.lit(0))).alias("population"),
                *[F.sum(source).alias(name) for name, source in adults.items()]))
    ideal = (F.sum("population").over(Window.partitionBy("state")) / F.col("seats")).alias("ideal_population")
    share = 1 - F.try_divide("adult_nh_white", "adult_population")
    deviation = F.try_divide(F.col("population") - F.col("ideal_population"), "ideal_population") * 100
    return (sums.join(F.broadcast(seats.select("state", "seats")), "state").select("*", ideal)
            .withColumn("minority_share", share).select(
        "state", "district", "blocks", "population", "ideal_population", deviation.alias("deviation_pct"), *adults,
        "minority_share", (F.col("minority_share") > 0.5).alias("majority_minority")))
