"""Work that follows the variety or the size of the data, not the number of its rows, files or copies."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from cropgap import schemas
from cropgap.functions.numbers import WHITESPACE, parse_report_number, strip_space
from cropgap.operators import cells, ingest, models
from cropgap.session import run_path
from cropgap.sources.tables import report_inputs
from cropgap.streaming import ingest_stream, report_stream


@pytest.fixture(scope="module")
def features(spark):
    """Made-up feature rows: 3000 rows of 60 kinds."""
    kind = F.col("id") % 60
    columns = {f: (kind % (i + 2)).cast("double") for i, f in enumerate(schemas.FEATURES)}
    return spark.range(3000).select(
        F.concat(F.lit("file"), F.col("id")).alias("file_name"), F.lit(1).alias("line_no"), F.lit("Rabi").alias("season"),
        *[c.alias(f) for f, c in columns.items()], (kind * 10 + F.col("id") % 7).cast("double").alias(schemas.TARGET))


def test_cells_are_parsed_once(spark):
    assert str(parse_report_number("cell")).count("cell") <= 2
    texts = [f"{w}1,2{w}34.5{w}" for w in WHITESPACE] + [f"{w}1,234.5{w}{w}" for w in WHITESPACE]
    rows = spark.createDataFrame([(t,) for t in [*texts, "1e999", "-1e999", "NaN", "-0", ""]], "cell string")
    got = [r[0] for r in rows.select(parse_report_number("cell")).collect()]
    assert got == [None] * len(WHITESPACE) + [1234.5] * len(WHITESPACE) + [None, None, None, 0.0, None]
    assert {r[0] for r in rows.select(F.length(strip_space("cell"))).limit(len(WHITESPACE)).collect()} == {8}


def test_lines_are_parsed_before_their_only_shuffle(spark, small_dir):
    """Neither text cells nor a sort go into the shuffle of report lines, however large the manifest is."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = ingest.observations(report_inputs(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    above, lines = plan.split("REPARTITION_BY_COL")
    assert plan.count("Exchange hashpartitioning") == 2 and "RLIKE" not in above
    assert "RLIKE" in lines and "SortAggregate" not in lines


def test_forests_keep_the_nodes_of_rows(features):
    """That saves going down every tree again, and gives the same trees."""
    found, _ = models.Trainer(features)._tree_input()
    rows = VectorAssembler(inputCols=cells.BINNED, outputCol="features").transform(cells.cells_without(found, None))
    forest = models._parts(models.ModelSpec("forest", "random_forest", dict(models.LIGHT_FOREST, numTrees=5)), 3000)[0]
    assert forest.getCacheNodeIds()
    kept, anew = forest.fit(rows), forest.copy({forest.cacheNodeIds: False}).fit(rows)
    assert [t.toDebugString.split("\n", 1)[1] for t in kept.trees] == [t.toDebugString.split("\n", 1)[1] for t in anew.trees]


def test_folds_share_their_cells(features):
    bins = cells.fit_bins(features)
    found = cells.training_cells(features, bins, 5)
    assert found.count() == found.select(*cells.BINNED).distinct().count()
    total = features.count()
    held = cells.cells_of(found, 2).agg(F.sum("weight")).first()[0]
    assert 0 < held < total
    assert cells.cells_without(found, 2).agg(F.sum("weight")).first()[0] == total - held
    whole = cells.cells_without(found, None).agg(F.sum("weight"), F.sum(F.col("weight") * F.col(schemas.TARGET))).first()
    assert whole[0] == total
    assert whole[1] == pytest.approx(features.agg(F.sum(schemas.TARGET)).first()[0])


@pytest.mark.parametrize("run, checkpoint", [(ingest_stream.stream_ingest_report_lines, "observations_checkpoint"),
                                             (report_stream.stream_summary_reports, "reports_checkpoint")])
def test_small_files_are_read_together(spark, small_dir, tmp_path, run, checkpoint):
    for name in ("report_manifest", "crop_categories", "diesel_prices"):
        pq.write_table(pq.read_table(f"{small_dir}/{name}.parquet"), tmp_path / f"{name}.parquet")
    lines = pq.read_table(f"{small_dir}/report_lines.parquet")
    (tmp_path / "report_lines.parquet").mkdir()
    for i in range(3):
        pq.write_table(lines.slice(i * 100, 100), tmp_path / "report_lines.parquet" / f"part-{i}.parquet")
    run(spark, str(tmp_path))
    batches = os.listdir(run_path(spark, str(tmp_path), "streams", checkpoint, "commits"))
    assert [b for b in batches if b.isdigit()] == ["0"]
