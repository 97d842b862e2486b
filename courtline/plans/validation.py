"""Jobs that tell whether the vote-share models can be trusted.

Each season is predicted by a ridge fit on other seasons only. The sums behind a fit are
taken once per season, so leaving a season out costs a subtraction, not a pass over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.numbers import round_half_even
from courtline.operators.linear import (Moments, fitted_value, grouped_moments,
                                        predict_by_group)
from courtline.operators.metrics import mean_per_group, weighted_rank_differences
from courtline.plans.features import FEATURES
from courtline.plans.models import RIDGE_ALPHA, share_models
from courtline.plans.votes import award_winners
from courtline.session import materialize

GROUP = ["league_id", "season"]
PENALTIES = (0.01, 0.1, 0.5, 1.0, 5.0, 10.0, 50.0)


def without_each(moments: dict[int, Moments]) -> dict[int, Moments]:
    """For each season the sums over all others; nothing where there is only one."""
    if len(moments) < 2:
        return {}
    whole = sum(list(moments.values())[1:], start=next(iter(moments.values())))
    return {season: whole - own for season, own in moments.items()}


def predict_unseen(training: DataFrame, penalty: float = RIDGE_ALPHA) -> DataFrame:
    """``training`` with each row's share as predicted (pred_share) without its season."""
    others = without_each(grouped_moments(training, FEATURES, "share", "season"))
    fits = {season: moments.fit(penalty) for season, moments in others.items()}
    return predict_by_group(training, fits, "season", "pred_share")


def winners(predicted: DataFrame) -> DataFrame:
    """Per league-season the real and the predicted winner, with the model's shares for them."""
    real = F.struct(-F.col("share"), -F.col("first"), "player", "tm")
    named = F.struct(-F.col("pred_share"), "player", "tm")
    row = F.struct("player", "pred_share", "actual_rank")
    picked = predicted.groupBy(*GROUP).agg(
        F.count("*").alias("candidates"), F.min_by(row, real).alias("real"),
        F.min_by(row, named).alias("named"))
    return picked.select(
        *GROUP, "candidates", F.col("real.player").alias("winner"),
        F.col("real.pred_share").alias("winner_pred_share"),
        F.col("named.player").alias("predicted_winner"),
        F.col("named.pred_share").alias("predicted_share"),
        (F.col("named.actual_rank") == 1).alias("hit"))


def award_winner_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Whether the ridge model names each past season's winner when it hasn't seen the season."""
    return winners(predict_unseen(share_models(spark, base).training))


def ridge_penalty_search(spark: SparkSession, base: str,
                         penalties: Sequence[float] = PENALTIES) -> DataFrame:
    """Errors of each ridge penalty, and the one with the lowest error on unseen train seasons.

    The test seasons' error is shown beside it but has no part in the choice.
    """
    rows = share_models(spark, base).linear_split()
    train = rows.where("split = 'train'")
    moments = grouped_moments(train, FEATURES, "share", "season")
    others = without_each(moments)
    schema = T.StructType([T.StructField("season", T.IntegerType()),
                           T.StructField("penalty", T.DoubleType()),
                           T.StructField("_b", T.ArrayType(T.DoubleType()))])
    fits = [(season, float(p), m.fit(p)) for p in penalties for season, m in others.items()]
    if others:
        whole = sum(list(moments.values())[1:], start=next(iter(moments.values())))
        fits += [(None, float(p), whole.fit(p)) for p in penalties]
    table = F.broadcast(spark.createDataFrame(
        [(s, p, [f.intercept, *f.coefficients]) for s, p, f in fits], schema)
        .withColumnRenamed("season", "fit_season"))
    # The fit of a train row leaves out its season; test rows share the fit on all train rows.
    own = F.when(F.col("split") == "train", F.col("season"))
    scored = rows.join(table, own.eqNullSafe(F.col("fit_season"))).withColumn(
        "pred_share", fitted_value(FEATURES, F.col("_b")))
    errors = scored.groupBy("penalty").pivot("split", ["train", "test"]).agg(
        F.sqrt(F.avg(F.pow(F.col("share") - F.col("pred_share"), 2))))
    named = (scored.where("split = 'train'").groupBy("penalty", *GROUP)
             .agg(F.min_by("actual_rank", F.struct(-F.col("pred_share"), "player", "tm"))
                  .alias("rank"))
             .groupBy("penalty").agg(F.count_if(F.col("rank") == 1).alias("winners_named")))
    best = Window.orderBy("cv_rmse", F.desc("penalty"))  # one row per penalty
    return (errors.join(named, "penalty")
            .select("penalty", F.col("train").alias("cv_rmse"), "winners_named",
                    F.col("test").alias("test_rmse"))
            .withColumn("chosen", F.row_number().over(best) == 1))


def repeat_winner_bias(spark: SparkSession, base: str) -> DataFrame:
    """How votes differ from the prediction, by how often a player has won before."""
    predicted = predict_unseen(share_models(spark, base).training)
    won = award_winners(spark, base).select(
        "league_id", "player", F.col("season").alias("won_in")).distinct()
    rows = predicted.select(*GROUP, "player", "tm", "share", "pred_share").withColumn(
        "row", F.monotonically_increasing_id())
    rows = materialize(rows, "predicted")
    earlier = (rows.join(won, ["league_id", "player"]).where("won_in < season")
               .groupBy("row").agg(F.count_distinct("won_in").cast("int").alias("wins")))
    error = F.col("share") - F.col("pred_share")
    return (rows.join(earlier, "row", "left")
            .groupBy(F.coalesce("wins", F.lit(0)).alias("earlier_wins"))
            .agg(F.count("*").alias("candidates"), F.avg("share").alias("mean_share"),
                 F.avg("pred_share").alias("mean_predicted"), F.avg(error).alias("bias"),
                 F.stddev_pop(error).alias("spread")))


def boosted_split_errors(spark: SparkSession, base: str) -> DataFrame:
    """Errors of one boosted fit on its train, validation and test seasons."""
    models = share_models(spark, base)
    return split_errors(models.boosted().predict(models.three_way_split()))


def split_errors(predicted: DataFrame) -> DataFrame:
    """Per split: its size, the RMSE of pred_share and of the mean train share, and the rank error."""
    mean = predicted.where("split = 'train'").agg(F.avg("share").alias("mean_share"))
    ranked = weighted_rank_differences(predicted, "pred_share", "share", GROUP, "rank_error")

    def rmse(prediction: str):
        return round_half_even(F.sqrt(F.avg(F.pow(F.col("share") - F.col(prediction), 2))), 2)

    return ranked.crossJoin(F.broadcast(mean)).groupBy("split").agg(  # the mean is one row
        F.count("*").alias("rows"), F.count_distinct(*GROUP).alias("league_seasons"),
        rmse("pred_share").alias("rmse"), rmse("mean_share").alias("baseline_rmse"),
        mean_per_group(F.col("rank_error"), GROUP).alias("weighted_error"))
