"""Streaming ingest and scoring: restarts, repeated deliveries and retries across batches."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cropgap.plans import serving, summary
from cropgap.streaming import ingest_stream, score_stream

FIXED = ["report_manifest", "crop_categories", "diesel_prices"]


def _split(src_folder, dst, table, parts, repeat_first=0):
    """Copy ``table`` into ``parts`` files; the first ``repeat_first`` rows are delivered again
    in the last file, as a repeated delivery would be."""
    t = pq.read_table(os.path.join(src_folder, f"{table}.parquet"))
    n = t.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    out = []
    for i in range(parts):
        piece = t.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i == parts - 1 and repeat_first:
            piece = pa.concat_tables([piece, t.slice(0, repeat_first)])
        out.append((os.path.join(dst, f"{table}_{i}.parquet"), piece))
    return out


def _copy_fixed(src, dst, names):
    for name in names:
        pq.write_table(pq.read_table(os.path.join(src, f"{name}.parquet")),
                       os.path.join(dst, f"{name}.parquet"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_ingest_resumes_without_loss_or_repeats(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    work = tempfile.mkdtemp(prefix="stream-out-")
    _copy_fixed(small_dir, folder, FIXED)
    pieces = _split(small_dir, folder, "report_lines", 4, repeat_first=300)
    for path, piece in pieces[:2]:
        pq.write_table(piece, path)
    sink, ckpt = f"{work}/obs", f"{work}/ckpt"
    ingest_stream.start_ingest(spark, folder, sink, ckpt).awaitTermination()
    for path, piece in pieces[2:]:
        pq.write_table(piece, path)
    ingest_stream.start_ingest(spark, folder, sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink)
    want = summary.observations(spark, small_dir)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_stream_scoring_drops_retries_across_batches(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="stream-req-")
    work = tempfile.mkdtemp(prefix="stream-req-out-")
    for path, piece in _split(small_dir, folder, "price_requests", 3, repeat_first=50):
        pq.write_table(piece, path)
    from cropgap.plans import modeling
    t = modeling._trained(spark, small_dir)
    score_stream.start_scoring(spark, folder, t.path("boosted_trees"), f"{work}/out", f"{work}/ckpt") \
        .awaitTermination()
    got = spark.read.schema(score_stream.RESULT_SCHEMA).parquet(f"{work}/out/results")
    want = serving.score_price_requests(spark, small_dir)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_stream_scoring_keeps_requests_of_older_files(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="stream-late-")
    work = tempfile.mkdtemp(prefix="stream-late-out-")
    os.mkdir(f"{folder}/price_requests.parquet")
    newest_first = pq.read_table(f"{small_dir}/price_requests.parquet").sort_by([("received_at", "descending")])
    size = -(-newest_first.num_rows // 3)
    for i in range(3):
        path = f"{folder}/price_requests.parquet/part-{i}.parquet"
        pq.write_table(newest_first.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    from cropgap.plans import modeling
    t = modeling._trained(spark, small_dir)
    score_stream.start_scoring(spark, folder, t.path("boosted_trees"), f"{work}/out", f"{work}/ckpt") \
        .awaitTermination()
    got = spark.read.schema(score_stream.RESULT_SCHEMA).parquet(f"{work}/out/results")
    want = serving.score_price_requests(spark, small_dir)
    assert _rows(got.select(*want.columns)) == _rows(want)


@pytest.mark.parametrize("name", ["stream_ingest_report_lines"])
def test_registered_stream_query_reruns_equal(spark, small_dir, name):
    first = _rows(ingest_stream.stream_ingest_report_lines(spark, small_dir))
    again = _rows(ingest_stream.stream_ingest_report_lines(spark, small_dir))
    assert first == again
