"""Which customers will buy enough more poultry within a year to move up a grade.

A logistic regression learns from last year's purchases and who moved up since.  Last
year's customers are split into folds, and each fold is forecast by a model of the
others, so that no forecast has seen its own outcome.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions.numeric import exact_sum
from switchyard.functions.session import side_by_side
from switchyard.operators.labels import POULTRY
from switchyard.operators.segmentation import NO_SEGMENT, percentile

FOLDS = 5
PENALTY = 10.0  # over the number of rows learned from, as few rows say little
PLACES = 6  # of a probability, so that the order of sums does not show


def purchase_habits(lines: DataFrame, anchor: dt.date) -> DataFrame:
    """Per customer and year: how much, how often and how lately poultry was bought, and its trend."""
    end = F.when(F.col("year") == "LY", F.lit(anchor - dt.timedelta(days=364))).otherwise(F.lit(anchor))
    age = F.datediff(end, F.col("txn_date"))
    poultry = F.col("category") == POULTRY

    def bought(when: Column) -> Column:
        return exact_sum(F.when(when, F.greatest("volume", F.lit(0.0))))

    def volume(total: str) -> Column:
        return F.log1p(F.coalesce(exact_sum(total), F.lit(0.0)))

    # by basket first, as two distinct counts side by side would repeat every line
    baskets = lines.groupBy("customer_id", "year", "basket_id").agg(
        bought(poultry).alias("all_year"),
        bought(poultry & (age < 182)).alias("half_year"),
        bought(poultry & (age < 91)).alias("quarter"),
        F.min(F.when(poultry, F.greatest(age, F.lit(0)))).alias("last_bought"),
        F.coalesce(F.bool_or(poultry), F.lit(False)).alias("has_poultry"),
    )
    return baskets.groupBy("customer_id", "year").agg(
        *[volume(c).alias(c) for c in ("all_year", "half_year", "quarter")],
        F.log1p(F.count(F.when(F.col("has_poultry"), F.col("basket_id"))).cast("double")).alias("poultry_baskets"),
        F.log1p(F.count("basket_id").cast("double")).alias("baskets"),
        (F.coalesce(F.min("last_bought"), F.lit(365)) / 365).alias("last_bought"),
    )


def forecast_rows(ranked: DataFrame, segments: DataFrame, movements: DataFrame, habits: DataFrame) -> DataFrame:
    """Segmented customers who can still move up, with what their forecast is made from.

    ``a_up`` is known for customers of last year who were segmented in both years; the
    others of last year have no row."""
    a, b = percentile("rn_a"), percentile("rn_b")
    grade = segments.where((F.col("segment") != NO_SEGMENT) & F.col("grade_a").isin(1, 2)).select(
        "customer_id",
        "year",
        (F.col("grade_a") == 2).cast("double").alias("medium"),
        (F.col("grade_b") == 2).cast("double").alias("medium_b"),
        (F.col("grade_b") == 3).cast("double").alias("heavy_b"),
    )
    outcome = movements.select("customer_id", F.lit("LY").alias("year"), "a_up")
    place = ranked.select("customer_id", "year", a.alias("p_a"), (a * a).alias("p_a_squared"), b.alias("p_b"))
    rows = grade.join(place, ["customer_id", "year"]).join(habits, ["customer_id", "year"])
    rows = rows.withColumns({f"medium_{c}": F.col("medium") * F.col(c) for c in ("p_a", "medium_b", "heavy_b")})
    return rows.join(outcome, ["customer_id", "year"], "left").where("year = 'TY' or a_up is not null")


def upgrade_forecast(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``up_probability`` of each row, strictly between 0 and 1.

    Where nothing can be learned, because all or none moved up, it is the smoothed share
    of those who did."""
    features = [c for c in rows.columns if c not in ("customer_id", "year", "a_up")]
    fold = F.when(F.col("year") == "LY", F.pmod(F.xxhash64("customer_id"), F.lit(folds))).otherwise(F.lit(folds))
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(rows.withColumn("fold", fold))
    known = assembled.where("a_up is not null").withColumn("label", F.col("a_up").cast("double"))
    counts = {r.fold: (r.n, r.up) for r in known.groupBy("fold").agg(F.count("label").alias("n"), F.sum("label").alias("up")).collect()}

    def forecast(left_out: int) -> DataFrame:
        n, up = (sum(c[i] for f, c in counts.items() if f != left_out) for i in (0, 1))
        asked = assembled.where(F.col("fold") == left_out)
        if not 0 < up < n:
            return asked.select("customer_id", "year", F.lit((up + 1) / (n + 2)).alias("p"), "a_up")
        model = LogisticRegression(regParam=PENALTY / n, maxIter=50).fit(known.where(F.col("fold") != left_out))
        return model.transform(asked).select("customer_id", "year", vector_to_array("probability")[1].alias("p"), "a_up")

    # a fit is a long row of short jobs that leave most cores idle, so the fits run side by side
    parts = side_by_side(rows.sparkSession, [partial(forecast, fold) for fold in range(folds + 1)])
    least = 10.0**-PLACES
    bounded = F.least(F.greatest(F.round("p", PLACES), F.lit(least)), F.lit(1 - least))
    return reduce(DataFrame.union, parts).select("customer_id", "year", bounded.alias("up_probability"), "a_up")
