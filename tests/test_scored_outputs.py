"""Laws of the scored table, its CSV export, the split, saved models and the training job."""

import math

from pyspark.sql import functions as F

from cropgap.plans import jobs, modeling


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_export_reads_back_bit_for_bit(spark, odd_dir):
    scored = modeling.score_observations(spark, odd_dir)
    back = modeling.export_predictions_csv(spark, odd_dir)
    assert back.schema.simpleString() == scored.schema.simpleString()
    assert _rows(back, scored.columns) == _rows(scored, scored.columns)


def test_scored_identities(spark, small_dir):
    scored = modeling.score_observations(spark, small_dir)
    for r in scored.collect():
        if r.msp == 0:
            assert r.predicted_margin is None
        else:
            assert r.predicted_margin == (r.predicted_market_price - r.msp) / r.msp * 100
        if r.predicted_margin is not None and r.broker_margin_pct is not None:
            assert r.residual == r.broker_margin_pct - r.predicted_margin
        assert math.isfinite(r.predicted_market_price)


def test_split_size_and_saved_model(spark, small_dir):
    split = modeling.train_test_split(spark, small_dir)
    n, t = split.count(), split.where("is_test").count()
    assert abs(t - 0.2 * n) <= 3 * math.sqrt(0.16 * n) + 1
    same = modeling.model_save_load(spark, small_dir)
    assert same.count() == n
    assert same.where(~F.col("same")).count() == 0


def test_leaderboard_and_summary_agree(spark, small_dir):
    board = {r.name: r for r in modeling.train_price_models(spark, small_dir).collect()}
    summary = modeling.training_summary(spark, small_dir).first()
    primary = board["boosted_trees"]
    assert (summary.r2_test, summary.mae_test, summary.cv_r2_mean) == \
        (primary.r2_test, primary.mae_test, primary.cv_r2)
    assert summary.train_samples + summary.test_samples == summary.total_samples
    cv = modeling.cross_validate(spark, small_dir).where("name = 'boosted_trees'")
    assert cv.agg(F.sum("rows")).first()[0] == summary.train_samples
    assert sorted(r.position for r in board.values()) == [1, 2, 3]


def test_training_job_reruns_equal(spark, small_dir):
    first = _rows(jobs.run_training_job(spark, small_dir), ["file_name", "line_no", "season",
                                                           "predicted_market_price"])
    again = _rows(jobs.run_training_job(spark, small_dir), ["file_name", "line_no", "season",
                                                           "predicted_market_price"])
    assert first == again


def test_least_squares_residuals_are_orthogonal(spark, small_dir):
    from cropgap import schemas
    lin = modeling.train_linear_regression(spark, small_dir).where("not is_test")
    feats = modeling.build_feature_table(spark, small_dir)
    rows = lin.join(feats, ["file_name", "line_no", "season", "is_test"])
    r = F.col("market_price") - F.col("predicted_market_price")
    aggs = [F.sum(r).alias("r"), F.sum(F.abs("market_price")).alias("s")]
    aggs += [F.sum(r * F.col(f)).alias(f) for f in schemas.FEATURES]
    aggs += [F.sum(F.abs(F.col("market_price") * F.col(f))).alias(f"{f}_s") for f in schemas.FEATURES]
    got = rows.agg(*aggs).first()
    assert abs(got["r"]) <= 1e-6 * got["s"]
    for f in schemas.FEATURES:
        assert abs(got[f]) <= 1e-6 * max(got[f"{f}_s"], 1.0)
