"""Vote-share models: fits, held-out predictions, reports and running-season scores.

Each job stores the training table once in the shared folder, so all of its fits
and reports read the same snapshot, and the next job sees new scrapes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.numbers import round_half_even
from courtline.operators.boosted import BoostedFit, fit_boosted, rank_weight
from courtline.operators.linear import LinearFit, fit_linear
from courtline.operators.metrics import correlation_long, rmse, weighted_rank_error
from courtline.operators.ranking import dense_rank_within, top_n
from courtline.operators.split import attach_split, hash_order_split, seeded_sample
from courtline.plans.features import FEATURES, SOURCES, feature_table_df, features_from_stats
from courtline.plans.season_stats import season_stats_df
from courtline.plans.training import NUMERIC_COLUMNS, season_split, training_from
from courtline.plans.votes import votes_df
from courtline.session import materialize
from courtline.sources.tables import LeagueTables

GROUP = ["league_id", "season"]
PREDICTION_COLUMNS = ["league_id", "season", "player", "tm", "share", "pred_share"]
SCORE_COLUMNS = ["league_id", "player", "tm", "win_contrib", "per", "pred_share",
                 "predicted_rank"]
RIDGE_ALPHA = 0.5
SPLIT_SEED = 42
HELD_OUT_SEASONS = 4
RUNNING_SEASON = 2025


@dataclass
class ShareModels:
    """Fitted vote-share models over one folder of league tables."""

    spark: SparkSession
    base: str
    _cache: dict = field(default_factory=dict)

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def tables(self) -> LeagueTables:
        return LeagueTables(self.spark, self.base)

    @property
    def features(self) -> DataFrame:
        """The feature table; the season statistics behind it are built and stored once."""
        return self._memo("features", lambda: feature_table_df(self.tables))

    @property
    def training(self) -> DataFrame:
        def build():
            return materialize(training_from(votes_df(self.tables.award_ballots), self.features),
                               "training")
        return self._memo("training", build)

    def linear_split(self) -> DataFrame:
        """Training rows labelled test (first 4 seasons in hash order) or train;
        written once, as every fit, prediction and report reads it."""
        def build():
            split = hash_order_split(self.training, "season", SPLIT_SEED,
                                     parts=(("test", HELD_OUT_SEASONS),), rest="train")
            return materialize(attach_split(self.training, split))
        return self._memo("linear_split", build)

    def three_way_split(self) -> DataFrame:
        """Training rows labelled valid, test or train by whole seasons; written once."""
        def build():
            return materialize(attach_split(
                self.training, season_split(self.training, SPLIT_SEED, HELD_OUT_SEASONS)))
        return self._memo("three_way_split", build)

    def linear(self, alpha: float) -> LinearFit:
        def build():
            train = self.linear_split().where(F.col("split") == "train")
            return fit_linear(train, FEATURES, "share", ridge_alpha=alpha)
        return self._memo(("linear", alpha), build)

    def boosted(self) -> BoostedFit:
        def build():
            rows = self.three_way_split().withColumn("_w", rank_weight(F.col("actual_rank")))
            return fit_boosted(rows.where(F.col("split") == "train"),
                               rows.where(F.col("split") == "valid"),
                               FEATURES, "share", "_w")
        return self._memo("boosted", build)

    def linear_test_predictions(self, alpha: float) -> DataFrame:
        test = self.linear_split().where(F.col("split") == "test")
        return test.withColumn("pred_share", self.linear(alpha).predict()) \
            .select(*PREDICTION_COLUMNS)

    def boosted_test_predictions(self) -> DataFrame:
        test = self.three_way_split().where(F.col("split") == "test")
        return self.boosted().predict(test).select(*PREDICTION_COLUMNS)

    def running_season_features(self, season: int = RUNNING_SEASON) -> DataFrame:
        """The running season's lines through the feature rules, scaled on themselves,
        keeping players with more than half the games and half the minutes."""
        return eligible(features_from_stats(season_stats_df(self.tables, season, SOURCES)))


def eligible(features: DataFrame) -> DataFrame:
    """Players with more than half of the games and half of the minutes."""
    return features.where((F.col("g") > 0.5) & (F.col("minutes") > 0.5))


def share_models(spark: SparkSession, base: str) -> ShareModels:
    """Models over the tables as they are now; each is fitted once for one job."""
    return ShareModels(spark, base)


def leaders(scored: DataFrame, n: int = 5) -> DataFrame:
    """Per league the first ``n`` by rounded prediction, then player, then tm, with
    the dense rank of the prediction within the league.

    Any row with a larger prediction than a kept row is itself kept, so the
    dense rank computed over the kept rows equals the rank over the league.
    """
    rounded = scored.withColumn("pred_share", round_half_even(F.col("pred_share"), 2))
    order = [F.col("pred_share").desc(), F.col("player"), F.col("tm"),
             F.col("win_contrib").desc(), F.col("per").desc()]
    top = top_n(rounded, ["league_id"], order, n, "_pos")
    return dense_rank_within(top, ["league_id"], F.col("pred_share").desc(),
                             "predicted_rank").select(*SCORE_COLUMNS)


def ols_share_model(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares vote-share predictions for the held-out seasons."""
    return share_models(spark, base).linear_test_predictions(0.0)


def ridge_share_model(spark: SparkSession, base: str) -> DataFrame:
    """Ridge (penalty 0.5) vote-share predictions for the held-out seasons."""
    return share_models(spark, base).linear_test_predictions(RIDGE_ALPHA)


def ols_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Intercept and coefficients of the least-squares vote-share fit."""
    return share_models(spark, base).linear(0.0).terms(spark)


def ridge_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Intercept and coefficients of the ridge vote-share fit."""
    return share_models(spark, base).linear(RIDGE_ALPHA).terms(spark)


def weighted_rank_error_ols(spark: SparkSession, base: str) -> DataFrame:
    """Weighted rank error of the least-squares predictions (weights by true rank)."""
    preds = ols_share_model(spark, base)
    return weighted_rank_error(preds, "pred_share", "share", GROUP, weight_by="actual")


def weighted_rank_error_swapped(spark: SparkSession, base: str) -> DataFrame:
    """Weighted rank error with weights following the predicted rank."""
    preds = ols_share_model(spark, base)
    return weighted_rank_error(preds, "pred_share", "share", GROUP, weight_by="pred")


def linear_model_report(spark: SparkSession, base: str) -> DataFrame:
    """Test RMSE and weighted rank error of the least-squares and ridge models."""
    models = share_models(spark, base)
    reports = []
    for name, alpha in (("ols", 0.0), ("ridge", RIDGE_ALPHA)):
        preds = models.linear_test_predictions(alpha)
        report = rmse(preds, "share", "pred_share").crossJoin(
            weighted_rank_error(preds, "pred_share", "share", GROUP))
        reports.append(report.select(F.lit(name).alias("model"), "rmse", "weighted_error"))
    return reports[0].unionByName(reports[1])


def _disagreements(scored: DataFrame) -> DataFrame:
    ranked = dense_rank_within(scored, GROUP, F.col("pred_share").desc(), "predicted_rank")
    return (ranked.where(F.col("predicted_rank") != F.col("actual_rank"))
            .select(*GROUP, "player", "actual_rank", "predicted_rank"))


def rank_disagreements(spark: SparkSession, base: str) -> DataFrame:
    """Training rows whose ridge-predicted rank in their league-season differs from
    the actual rank."""
    models = share_models(spark, base)
    scored = models.training.withColumn("pred_share", models.linear(RIDGE_ALPHA).predict())
    return _disagreements(scored)


def boosted_rank_disagreements(spark: SparkSession, base: str) -> DataFrame:
    """Training rows whose boosted-model predicted rank differs from the actual rank."""
    models = share_models(spark, base)
    return _disagreements(models.boosted().predict(models.training))


def score_running_season(spark: SparkSession, base: str) -> DataFrame:
    """Each league's five most likely award winners of the running season (ridge)."""
    models = share_models(spark, base)
    features = models.running_season_features()
    return leaders(features.withColumn("pred_share", models.linear(RIDGE_ALPHA).predict()))


def score_running_season_ols(spark: SparkSession, base: str) -> DataFrame:
    """Each league's five most likely award winners of the running season (least squares)."""
    models = share_models(spark, base)
    features = models.running_season_features()
    return leaders(features.withColumn("pred_share", models.linear(0.0).predict()))


def score_running_season_boosted(spark: SparkSession, base: str) -> DataFrame:
    """Each league's five most likely award winners of the running season (boosted trees)."""
    models = share_models(spark, base)
    return leaders(models.boosted().predict(models.running_season_features()))


def boosted_share_model(spark: SparkSession, base: str) -> DataFrame:
    """Boosted-tree vote-share predictions for the test seasons of the three-way split.

    The errors by round and the test errors are stored beside them.
    """
    models = share_models(spark, base)
    materialize(models.boosted().round_log(spark), "boosted-rounds")
    predictions = materialize(models.boosted_test_predictions(), "boosted-predictions")
    materialize(boosted_report(models, predictions), "boosted-report")
    return predictions


def boosted_round_log(spark: SparkSession, base: str) -> DataFrame:
    """Train and validation RMSE of the boosted fit every tenth round."""
    return share_models(spark, base).boosted().round_log(spark)


def boosted_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Relative importance of each feature in the boosted model (sums to 1)."""
    return share_models(spark, base).boosted().importances(spark)


def boosted_model_report(spark: SparkSession, base: str) -> DataFrame:
    """Test RMSE, weighted rank error and rounds kept for the boosted model; the
    mean-share baseline RMSE alongside."""
    models = share_models(spark, base)
    return boosted_report(models, models.boosted_test_predictions())


def boosted_report(models: ShareModels, preds: DataFrame) -> DataFrame:
    train = models.three_way_split().where(F.col("split") == "train")
    mean_share = train.agg(F.avg("share").alias("_mean"))
    baseline = rmse(preds.crossJoin(F.broadcast(mean_share)), "share", "_mean", None) \
        .withColumnRenamed("rmse", "baseline_rmse")
    return (rmse(preds, "share", "pred_share", None)
            .crossJoin(weighted_rank_error(preds, "pred_share", "share", GROUP))
            .crossJoin(baseline)
            .withColumn("rounds", F.lit(models.boosted().best_rounds)))


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation between all numeric columns of the training table."""
    return correlation_long(share_models(spark, base).training, NUMERIC_COLUMNS)


def season_sample_seeded(spark: SparkSession, base: str, k: int = 4,
                         seed: int = SPLIT_SEED) -> DataFrame:
    """k whole seasons drawn from the contiguous ballot season range min..max with
    Python's seeded sampler (the sampler behind the original group splits)."""
    bounds = LeagueTables(spark, base).award_ballots.agg(
        F.min("season").alias("lo"), F.max("season").alias("hi")).first()
    if bounds["lo"] is None:
        return seeded_sample(spark, 0, -1, 0, seed)
    return seeded_sample(spark, int(bounds["lo"]), int(bounds["hi"]), k, seed)


def _correlation_matrix_sql() -> str:
    """Pearson correlation of every ordered pair of the training table's numeric
    columns, over the rows where both are present; NULL for fewer than two such
    rows or a constant column."""
    from courtline.plans.training import TRAINING_SET_SQL
    cols = NUMERIC_COLUMNS
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs, entries = [], []
    for k, (a, b) in enumerate(pairs):
        both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
        aggs.append(f"count(CASE WHEN {both} THEN 1 END) AS n{k}, "
                    f"covar_pop(CASE WHEN {both} THEN {a} END, CASE WHEN {both} THEN {b} END)"
                    f" AS c{k}, "
                    f"var_pop(CASE WHEN {both} THEN {a} END) * "
                    f"var_pop(CASE WHEN {both} THEN {b} END) AS s{k}")
        value = f"CASE WHEN n{k} >= 2 AND s{k} > 0 THEN c{k} / sqrt(s{k}) END"
        entries.append(f"{{'col_a': '{a}', 'col_b': '{b}', 'corr': {value}}}")
        if a != b:
            entries.append(f"{{'col_a': '{b}', 'col_b': '{a}', 'corr': {value}}}")
    return (f"WITH t AS ({TRAINING_SET_SQL}), m AS (SELECT {', '.join(aggs)} FROM t) "
            f"SELECT e.col_a, e.col_b, CAST(e.corr AS DOUBLE) AS corr "
            f"FROM (SELECT unnest([{', '.join(entries)}]) AS e FROM m)")


# Reference SQL (DuckDB) for the correlation matrix.
CORRELATION_MATRIX_SQL = _correlation_matrix_sql()
