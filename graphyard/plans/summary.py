"""A size and shape summary of all three graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphyard.graph import Graph
from graphyard.operators.structure import summary
from graphyard.sources.graphs import load_article_graph, social_graph, table


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per graph (articles, places, people): vertices, edges, distinct pairs,
    self-loops and vertices without out-edges."""
    people = table(spark, folder, "people"), table(spark, folder, "relations")
    return (summary(load_article_graph(spark, folder, keep_vertices=True), "articles")
            .unionByName(summary(Graph(table(spark, folder, "places"), table(spark, folder, "routes")), "places"))
            .unionByName(summary(social_graph(*people, link=False), "people")))


# Reference SQL (DuckDB dialect) for the summary, over all six graph tables.
GRAPH_SUMMARY_SQL = """
WITH
article_fields AS (
  SELECT string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END,
                      chr(9)) AS f FROM article_lines),
link_fields AS (
  SELECT string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END,
                      chr(9)) AS f FROM link_lines),
av AS (SELECT DISTINCT f[1] AS id FROM article_fields WHERE f[1] <> ''),
ae AS (SELECT f[1] AS src, f[2] AS dst FROM link_fields
       WHERE f[1] IN (SELECT id FROM av) AND f[2] IN (SELECT id FROM av)),
pv AS (SELECT id::VARCHAR AS id FROM places),
pe AS (SELECT src::VARCHAR AS src, dst::VARCHAR AS dst FROM routes
       WHERE src IN (SELECT id FROM places) AND dst IN (SELECT id FROM places)),
sv AS (SELECT DISTINCT id FROM people WHERE id IS NOT NULL),
se AS (SELECT src, dst FROM relations WHERE src IN (SELECT id FROM sv) AND dst IN (SELECT id FROM sv)),
g AS (
  SELECT 'articles' AS graph, (SELECT count(*) FROM av) AS vertices, (SELECT count(*) FROM ae) AS edges,
         (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM ae)) AS distinct_pairs,
         (SELECT count(*) FROM ae WHERE src = dst) AS self_loops,
         (SELECT count(*) FROM av WHERE id NOT IN (SELECT src FROM ae)) AS sinks
  UNION ALL
  SELECT 'places', (SELECT count(*) FROM pv), (SELECT count(*) FROM pe),
         (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM pe)),
         (SELECT count(*) FROM pe WHERE src = dst),
         (SELECT count(*) FROM pv WHERE id NOT IN (SELECT src FROM pe))
  UNION ALL
  SELECT 'people', (SELECT count(*) FROM sv), (SELECT count(*) FROM se),
         (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM se)),
         (SELECT count(*) FROM se WHERE src = dst),
         (SELECT count(*) FROM sv WHERE id NOT IN (SELECT src FROM se)))
SELECT graph, vertices::BIGINT AS vertices, edges::BIGINT AS edges,
       distinct_pairs::BIGINT AS distinct_pairs, self_loops::BIGINT AS self_loops, sinks::BIGINT AS sinks
FROM g"""
