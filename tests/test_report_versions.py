"""Reports from stored sums, and outputs that are replaced as versions."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cropgap.operators import report_sums
from cropgap.plans import summary
from cropgap.streaming import report_stream
from oracle import assert_same
from test_streaming import FIXED, _copy_fixed, _rows, _split


def test_streamed_reports_equal_a_full_run(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(report_stream.stream_summary_reports(spark, folder), folder, report_sums.SUMMED_REPORTS_SQL)
    crops = report_stream.stream_summary_reports(spark, small_dir).where("report = 'crop'")
    columns = ["category", "avg_margin", "avg_price", "avg_msp"]
    assert _rows(crops.select("label", *columns)) == _rows(summary.crop_analysis(spark, small_dir).select("crop", *columns))


def test_new_files_are_added_to_the_stored_sums(spark, small_dir):
    folder, work = tempfile.mkdtemp(prefix="reports-in-"), tempfile.mkdtemp(prefix="reports-out-")
    _copy_fixed(small_dir, folder, FIXED)
    pieces = _split(small_dir, folder, "report_lines", 4, repeat_first=300)
    run = lambda: report_stream.start_reports(spark, folder, f"{work}/out", f"{work}/ckpt").awaitTermination()
    run()
    assert report_stream.read_reports(spark, f"{work}/out").count() == 0
    for path, piece in pieces[:2]:
        pq.write_table(piece, path)
    run()
    earlier = report_stream.read_reports(spark, f"{work}/out")
    counted = earlier.agg(F.sum("observations")).first()[0]
    for path, piece in pieces[2:]:
        pq.write_table(piece, path)
    run()
    assert_same(report_stream.read_reports(spark, f"{work}/out"), small_dir, report_sums.SUMMED_REPORTS_SQL)
    assert earlier.agg(F.sum("observations")).first()[0] == counted
    # A stop after the last version was published, but before the stream noted its batch.
    last = max((f for f in os.listdir(f"{work}/ckpt/commits") if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{work}/ckpt/commits/{name}")
    run()
    assert_same(report_stream.read_reports(spark, f"{work}/out"), small_dir, report_sums.SUMMED_REPORTS_SQL)
