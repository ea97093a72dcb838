"""Parsing raw tab-separated lines and setting bad lines aside."""

from graphyard.sources import ingest, lines


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_vertex_lines_keep_text_exactly(spark):
    raw = ["1\tAlpha", "2", "3\t", "4\tDelta\textra", "", '5\t"Quoted"', "007\t padded ",
           "8\tCRLF\r", "9\tTwo\r\r"]
    got = [tuple(r) for r in lines.read_vertices(_lines(spark, raw)).collect()]
    assert got == [("1", "Alpha"), ("2", None), ("3", ""), ("4", "Delta"), ("", None),
                   ("5", '"Quoted"'), ("007", " padded "), ("8", "CRLF"), ("9", "Two\r")]


def test_edge_lines_keep_spaces_and_repeats(spark):
    raw = ["1\t2", "1\t2", "3 \t 4", "5", "6\t7\t8", "\t9"]
    got = [tuple(r) for r in lines.read_edges(_lines(spark, raw)).collect()]
    assert got == [("1", "2"), ("1", "2"), ("3 ", " 4"), ("5", None), ("6", "7"), ("", "9")]


def test_article_ingest_dedupes_by_smallest_name(spark):
    raw = ["1\tb", "1\ta", "1", "2\t", "2\tz", "\tno id", "", "3\r", "01\tzero"]
    articles, rejects = ingest.ingest_articles(_lines(spark, raw))
    assert sorted(tuple(r) for r in articles.collect()) == [
        ("01", "zero"), ("1", "a"), ("2", ""), ("3", None)]
    assert sorted(r.line for r in rejects.collect()) == ["", "\tno id"]


def test_link_ingest_counts_lines_and_reasons(spark):
    raw = ["1\t2", "1\t2\r", "1\t2\textra", "2\t1", "3", "", "\t4", "5\t", "6\t6"]
    links, rejects = ingest.ingest_links(_lines(spark, raw))
    assert sorted(tuple(r) for r in links.collect()) == [("1", "2", 3), ("2", "1", 1), ("6", "6", 1)]
    assert sorted(tuple(r) for r in rejects.collect()) == sorted([
        ("", "one_field"), ("3", "one_field"), ("5\t", "empty_id"), ("\t4", "empty_id")])
