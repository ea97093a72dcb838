"""Streaming ingestion resumes from its checkpoint: restarts neither lose nor repeat lines."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from graphyard.plans import streams
from graphyard.sources import ingest as batch
from graphyard.streaming import ingest as stream
from tests.oracle import assert_same_rows

# Link and article lines made up for the test, with the odd shapes real files have.
LINK_FILES = [
    ["1\t2", "1\t2", "2\t3\r", "", "4"],
    ["3\t1", "1 \t 2", "5\t\t", "2\t3\tx"],
    ["\t9", "9\t1", "1\t2"],
]
ARTICLE_FILES = [
    ["1\tAlpha", "2\tBeta", "", "\tno id"],
    ["1\tAardvark", "3", "2\tBeta\r"],
]


def _write(folder, i, lines):
    """One arriving file of lines."""
    pq.write_table(pa.table({"line": pa.array(lines, pa.string())}),
                   os.path.join(folder, f"part-{i}.parquet"))


def _lines(spark, files):
    return spark.createDataFrame([(x,) for f in files for x in f], "line string")


def test_link_stream_resumes_without_repeats(spark, scratch):
    source, table = os.path.join(scratch, "in"), os.path.join(scratch, "links")
    os.makedirs(source)
    _write(source, 0, LINK_FILES[0])
    _write(source, 1, LINK_FILES[1])
    stream.run_to_end(stream.start_link_stream(spark, source, table, pattern="*.parquet"))
    first = stream.link_table(spark, table).collect()
    links, rejects = batch.ingest_links(_lines(spark, LINK_FILES[:2]))
    assert_same_rows(first, links.collect())

    # A restart with one more file picks up only the new lines.
    _write(source, 2, LINK_FILES[2])
    stream.run_to_end(stream.start_link_stream(spark, source, table, pattern="*.parquet"))
    links, rejects = batch.ingest_links(_lines(spark, LINK_FILES))
    assert_same_rows(stream.link_table(spark, table).collect(), links.collect())
    assert_same_rows(stream.link_stream_rejects(spark, table).collect(), rejects.collect())

    # A restart with nothing new changes nothing.
    stream.run_to_end(stream.start_link_stream(spark, source, table, pattern="*.parquet"))
    assert_same_rows(stream.link_table(spark, table).collect(), links.collect())
    in_counts = {r["id"]: r["lines"] for r in stream.in_degree_table(spark, table).collect()}
    assert in_counts == {"2": 3, "3": 2, "1": 2, " 2": 1}


def test_tables_read_empty_before_any_line(spark, scratch):
    source, table = os.path.join(scratch, "in"), os.path.join(scratch, "links")
    os.makedirs(source)
    stream.run_to_end(stream.start_link_stream(spark, source, table, pattern="*.parquet"))
    assert stream.link_table(spark, table).count() == 0
    assert stream.in_degree_table(spark, table).count() == 0


def test_article_stream_matches_batch_ingest(spark, scratch):
    source, table = os.path.join(scratch, "in"), os.path.join(scratch, "articles")
    os.makedirs(source)
    _write(source, 0, ARTICLE_FILES[0])
    stream.run_to_end(stream.start_article_stream(spark, source, table, pattern="*.parquet"))
    _write(source, 1, ARTICLE_FILES[1])
    stream.run_to_end(stream.start_article_stream(spark, source, table, pattern="*.parquet"))
    articles, rejects = batch.ingest_articles(_lines(spark, ARTICLE_FILES))
    assert_same_rows(stream.article_table(spark, table).collect(), articles.collect())
    assert_same_rows(stream.article_stream_rejects(spark, table).collect(), rejects.collect())
    names = {r["id"]: r["name"] for r in stream.article_table(spark, table).collect()}
    assert names["1"] == "Aardvark" and names["2"] == "Beta" and names["3"] is None


def test_jobs_read_tables_stored_as_folders(spark, scratch):
    for name, files in (("link_lines", LINK_FILES), ("article_lines", ARTICLE_FILES)):
        os.makedirs(os.path.join(scratch, f"{name}.parquet"))
        for i, lines in enumerate(files):
            _write(os.path.join(scratch, f"{name}.parquet"), i, lines)
    assert_same_rows(streams.link_stream_ingest(spark, scratch).collect(), batch.ingest_links(_lines(spark, LINK_FILES))[0].collect())
    assert_same_rows(streams.article_stream_ingest(spark, scratch).collect(), batch.ingest_articles(_lines(spark, ARTICLE_FILES))[0].collect())
    assert streams.streaming_in_degrees(spark, scratch).count() == 4


def test_batch_that_stopped_while_writing_is_done_again(spark, scratch):
    """The table's folder can't be written at first, as a file stands in its way."""
    source, table = os.path.join(scratch, "in"), os.path.join(scratch, "links")
    os.makedirs(source)
    _write(source, 0, LINK_FILES[0])
    stream.run_to_end(stream.start_link_stream(spark, source, table))
    os.rename(os.path.join(table, "data"), os.path.join(table, "aside"))
    open(os.path.join(table, "data"), "w").close()
    _write(source, 1, LINK_FILES[1])
    with pytest.raises(Exception):
        stream.run_to_end(stream.start_link_stream(spark, source, table))
    os.remove(os.path.join(table, "data"))
    os.rename(os.path.join(table, "aside"), os.path.join(table, "data"))
    assert_same_rows(stream.link_table(spark, table).collect(), batch.ingest_links(_lines(spark, LINK_FILES[:1]))[0].collect())
    stream.run_to_end(stream.start_link_stream(spark, source, table, files_per_batch=1))
    assert_same_rows(stream.link_table(spark, table).collect(), batch.ingest_links(_lines(spark, LINK_FILES[:2]))[0].collect())
