"""Jobs over the article graph, built from raw article and link line files.

Every job takes the session, the folder holding the ``article_lines`` and ``link_lines``
tables, and (for jobs that store results) an optional output folder; without one, results go
to a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphyard.graph import Graph, tagged_union
from graphyard.operators import ranking, structure
from graphyard.operators.components import component_labels
from graphyard.operators.edges import join_end, linked_pairs, numbered
from graphyard.operators.topk import top_k, top_k_sum
from graphyard.plans.common import hops_from_hub, write_table, write_text
from graphyard.session import output_dir, store
from graphyard.sources import ingest, lines
from graphyard.sources.graphs import article_graph, load_article_graph, table


def _lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return table(spark, folder, name)


def read_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Article lines parsed into ``id, name`` text columns, one row per line."""
    return lines.read_vertices(_lines(spark, folder, "article_lines"))


def read_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Link lines parsed into ``src, dst`` text columns, one row per line."""
    return lines.read_edges(_lines(spark, folder, "link_lines"))


def article_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean article table (one row per id, smallest title); rejected lines are quarantined."""
    out = output_dir(spark, "article_ingest", out_dir)
    articles, rejects = ingest.ingest_articles(_lines(spark, folder, "article_lines"))
    write_table(rejects, f"{out}/rejects")
    return write_table(articles, f"{out}/articles")


def link_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Link table, one row per (src, dst) with its number of lines; bad lines quarantined."""
    out = output_dir(spark, "link_ingest", out_dir)
    links, rejects = ingest.ingest_links(_lines(spark, folder, "link_lines"))
    write_table(rejects, f"{out}/rejects")
    return write_table(links, f"{out}/links")


def article_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Article lines that name no article."""
    return ingest.split_articles(_lines(spark, folder, "article_lines"))[1]


def link_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Link lines that cannot form a link, with the reason."""
    return ingest.split_links(_lines(spark, folder, "link_lines"))[1]


def article_title_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Article ids listed with two or more distinct titles, and how many."""
    accepted, _ = ingest.split_articles(_lines(spark, folder, "article_lines"))
    return (accepted.where(F.col("name").isNotNull()).distinct()
            .groupBy("id").agg(F.count(F.lit(1)).alias("titles"))
            .where(F.col("titles") > 1))


def _graph(spark: SparkSession, folder: str) -> Graph:
    return load_article_graph(spark, folder)


def _kept_graph(spark: SparkSession, folder: str) -> Graph:
    """The article graph with its vertex table stored, for jobs that read it repeatedly."""
    return load_article_graph(spark, folder, keep_vertices=True)


def article_text_graph(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The article graph built from plain text files, to which the lines are written first; both
    tables are stored and returned tagged."""
    out = output_dir(spark, "article_text_graph", out_dir)
    for name in ("article_lines", "link_lines"):
        write_text(_lines(spark, folder, name), f"{out}/{name}")
    g = article_graph(lines.read_lines(spark, f"{out}/article_lines", "text"), lines.read_lines(spark, f"{out}/link_lines", "text"))
    stored = Graph(write_table(g.vertices.select("id", "name"), f"{out}/vertices"), write_table(g.edges, f"{out}/edges"))
    return tagged_union(stored).select("kind", "id", "name", "src", "dst")


def wiki_pagerank(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every article with its PageRank at damping 0.85 after 10 rounds, stored as a table."""
    out = output_dir(spark, "wiki_pagerank", out_dir)
    ranks = ranking.pagerank(_kept_graph(spark, folder), 0.85, 10)
    return write_table(ranks.select("id", "name", "pagerank"), f"{out}/ranks")


def top_ranked_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten articles with the highest PageRank (0.85, 10 rounds); ties by id."""
    ranks = ranking.pagerank(_kept_graph(spark, folder), 0.85, 10)
    return top_k(ranks.select("id", "name", "pagerank"), "pagerank", 10)


def top_k_sum_score(spark: SparkSession, folder: str) -> DataFrame:
    """The tuning metric of the default ranking: the sum of its ten largest ranks."""
    ranks = ranking.pagerank(_kept_graph(spark, folder), 0.85, 10)
    return top_k_sum(ranks, "pagerank", 10)


def _snapshots(spark: SparkSession, folder: str) -> ranking.RankSnapshots:
    return ranking.pagerank_snapshots(_kept_graph(spark, folder))


def pagerank_snapshots(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every article's rank at each of the 21 grid settings, stored as a table."""
    out = output_dir(spark, "pagerank_snapshots", out_dir)
    snaps = _snapshots(spark, folder)
    return write_table(snaps.ranks.select("step", "damping", "iterations", "id", "pagerank"),
                       f"{out}/snapshots")


def pagerank_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The 21 grid settings with the top-10 rank sum of each."""
    return ranking.score_grid(_snapshots(spark, folder))


def score_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The grid with each setting's relative score change from the one visited before."""
    return ranking.score_changes(ranking.score_grid(_snapshots(spark, folder)))


def best_setting(spark: SparkSession, folder: str) -> DataFrame:
    """The most stable grid setting: ``damping, iterations, rel_change``."""
    changes = ranking.score_changes(ranking.score_grid(_snapshots(spark, folder)))
    return ranking.best_setting(changes).select("damping", "iterations", "rel_change")


def tuned_top_articles(g: Graph, out: str) -> DataFrame:
    """Tune PageRank on ``g``, store the scored grid and the winning ranks, return its top 10."""
    changes, best, ranks, _ = ranking.tuned_pagerank(g)
    write_table(changes, f"{out}/grid")
    best_ranks = write_table(ranks.select("id", "pagerank"), f"{out}/ranks")
    return best_ranks, changes


def wiki_tuned_pagerank(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The ten top articles at the most stable of the 21 PageRank settings."""
    out = output_dir(spark, "wiki_tuned_pagerank", out_dir)
    g = _kept_graph(spark, folder)
    best_ranks, _ = tuned_top_articles(g, out)
    top = top_k(best_ranks, "pagerank", 10)
    return top.join(g.vertices, "id").select("id", "name", "pagerank")


def pagerank_converged(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank at damping 0.85 iterated until the ranks stop moving."""
    ranks = ranking.pagerank_until_converged(_kept_graph(spark, folder), 0.85)
    return ranks.select("id", "name", "pagerank")


def link_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming and outgoing link counts of every article."""
    return structure.degrees(_kept_graph(spark, folder))


def article_components(spark: SparkSession, folder: str) -> DataFrame:
    """Islands of articles joined by links in either direction, with their sizes."""
    g = _kept_graph(spark, folder)
    vertices, links = numbered(g)
    labels = component_labels(links).withColumnRenamed("id", "number")
    islands = store(vertices.join(labels, "number", "left").select("id", F.coalesce("component", "number").alias("number")), tag="components")
    # The smallest number of an island is that of its smallest id.
    sizes = store(islands.groupBy("number").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("size")), tag="component_sizes")
    return join_end(islands.withColumnRenamed("id", "article"), "number", sizes.withColumnRenamed("number", "id")).select(
        F.col("article").alias("id"), "component", "size")


def article_link_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One text line per article with the number of articles it links to, written to a folder."""
    out = output_dir(spark, "article_link_report", out_dir)
    g = _kept_graph(spark, folder)
    targets = linked_pairs(g).groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    line = F.concat(F.coalesce("name", F.lit("null")), F.lit(" links to "), F.coalesce("n", F.lit(0)).cast("string"), F.lit(" articles"))
    lines = write_table(g.vertices.join(targets, "id", "left").select("id", line.alias("line")), f"{out}/table")
    write_text(lines, f"{out}/text")
    return lines


def top_linked_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten articles with the most incoming links; ties by id."""
    g = _kept_graph(spark, folder)
    deg = structure.degrees(g).join(g.vertices, "id").select("id", "name", "in_degree")
    return top_k(deg, "in_degree", 10)


def dangling_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles without links to other listed articles."""
    return structure.sinks(_graph(spark, folder)).select("id", "name")


def orphan_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link pairs whose source or target is not a listed article, with what is missing."""
    vertices = _graph(spark, folder).vertices
    accepted, _ = ingest.split_links(_lines(spark, folder, "link_lines"))
    return structure.dangling_edges(vertices, ingest.count_links(accepted))


def parallel_links(spark: SparkSession, folder: str) -> DataFrame:
    """Article pairs linked by more than one link line."""
    return structure.parallel_edges(_kept_graph(spark, folder))


def self_links(spark: SparkSession, folder: str) -> DataFrame:
    """Articles linking to themselves, with the number of such links."""
    return structure.self_loops(_graph(spark, folder))


def hub_hop_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Link steps from the most linked-to article to every article."""
    return hops_from_hub(_kept_graph(spark, folder))


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the tables
# ``article_lines`` and ``link_lines``. Each constant names the result it computes.

_LINE_FIELDS = """
article_fields AS (
  SELECT line, string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1]
                                 ELSE line END, chr(9)) AS f
  FROM article_lines),
link_clean AS (
  SELECT line, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS l
  FROM link_lines),
link_fields AS (
  SELECT line, string_split(l, chr(9)) AS f, contains(l, chr(9)) AS tabbed FROM link_clean),
articles AS (
  SELECT f[1] AS id, min(f[2]) AS name FROM article_fields WHERE f[1] <> '' GROUP BY f[1]),
links AS (
  SELECT f[1] AS src, f[2] AS dst FROM link_fields
  WHERE f[1] IN (SELECT id FROM articles) AND f[2] IN (SELECT id FROM articles)),
degree_in AS (SELECT dst AS id, count(*) AS n FROM links GROUP BY dst),
degree_out AS (SELECT src AS id, count(*) AS n FROM links GROUP BY src),
link_degree AS (
  SELECT a.id, coalesce(i.n, 0)::BIGINT AS in_degree, coalesce(o.n, 0)::BIGINT AS out_degree
  FROM articles a LEFT JOIN degree_in i ON i.id = a.id LEFT JOIN degree_out o ON o.id = a.id)"""

_RANK_RECURSION = """
shares AS (
  SELECT src, dst, 1::DOUBLE / count(*) OVER (PARTITION BY src) AS share FROM links
  UNION ALL SELECT id, id, 0::DOUBLE FROM articles),
settings(d, di) AS (VALUES {settings}),
r(d, di, k, id, x) AS (
  SELECT d, di, 0, id, 1::DOUBLE FROM articles, settings
  UNION ALL
  SELECT d, di, k + 1, dst, (1 - d) + d * sum(x * share)
  FROM r JOIN shares ON src = id WHERE k < {max_k} GROUP BY d, di, k, dst),
snap AS (
  SELECT di * {span} + (k - {min_k}) + 1 AS step, d::DOUBLE AS damping, k AS iterations, id,
         x * count(*) OVER (PARTITION BY d, k) / sum(x) OVER (PARTITION BY d, k) AS pagerank
  FROM r WHERE k BETWEEN {min_k} AND {max_k}),
grid AS (
  SELECT step, damping, iterations, sum(pagerank) AS score FROM (
    SELECT *, row_number() OVER (PARTITION BY step ORDER BY pagerank DESC, id) AS pos FROM snap)
  WHERE pos <= 10 GROUP BY step, damping, iterations),
changes AS (
  SELECT *, abs(score - lag(score) OVER (ORDER BY step)) / lag(score) OVER (ORDER BY step) AS rel_change
  FROM grid),
best AS (SELECT * FROM changes ORDER BY rel_change ASC NULLS LAST, step LIMIT 1)"""

_DEFAULT_RANKS = "WITH RECURSIVE" + _LINE_FIELDS + "," + _RANK_RECURSION.format(
    settings="(0.85, 0)", max_k=10, min_k=10, span=1)
_GRID_RANKS = "WITH RECURSIVE" + _LINE_FIELDS + "," + _RANK_RECURSION.format(
    settings="(0.75, 0), (0.85, 1), (0.90, 2)", max_k=14, min_k=8, span=7)

READ_VERTICES_SQL = "WITH" + _LINE_FIELDS + "\nSELECT f[1] AS id, f[2] AS name FROM article_fields"
READ_EDGES_SQL = "WITH" + _LINE_FIELDS + "\nSELECT f[1] AS src, f[2] AS dst FROM link_fields"
ARTICLE_TABLE_SQL = "WITH" + _LINE_FIELDS + "\nSELECT id, name FROM articles"
ARTICLE_REJECTS_SQL = "WITH" + _LINE_FIELDS + "\nSELECT line FROM article_fields WHERE f[1] = ''"
ARTICLE_GRAPH_ROWS_SQL = "WITH" + _LINE_FIELDS + """
SELECT 'vertex' AS kind, id, name, NULL AS src, NULL AS dst FROM articles
UNION ALL SELECT 'edge', NULL, NULL, src, dst FROM links"""
LINK_TABLE_SQL = "WITH" + _LINE_FIELDS + """
SELECT f[1] AS src, f[2] AS dst, count(*)::BIGINT AS lines FROM link_fields
WHERE tabbed AND f[1] <> '' AND f[2] <> '' GROUP BY f[1], f[2]"""
LINK_REJECTS_SQL = "WITH" + _LINE_FIELDS + """
SELECT line, CASE WHEN NOT tabbed THEN 'one_field' ELSE 'empty_id' END AS reason FROM link_fields
WHERE NOT tabbed OR f[1] = '' OR f[2] = ''"""
LINK_IN_COUNTS_SQL = "WITH" + _LINE_FIELDS + """
SELECT f[2] AS id, count(*)::BIGINT AS lines FROM link_fields
WHERE tabbed AND f[1] <> '' AND f[2] <> '' GROUP BY f[2]"""
ARTICLE_TITLE_CONFLICTS_SQL = "WITH" + _LINE_FIELDS + """
SELECT f[1] AS id, count(DISTINCT f[2])::BIGINT AS titles FROM article_fields
WHERE f[1] <> '' AND f[2] IS NOT NULL GROUP BY f[1] HAVING count(DISTINCT f[2]) > 1"""
DEFAULT_RANKS_SQL = _DEFAULT_RANKS + """
SELECT s.id, a.name, s.pagerank FROM snap s JOIN articles a ON a.id = s.id"""
TOP_RANKED_ARTICLES_SQL = DEFAULT_RANKS_SQL + "\nORDER BY pagerank DESC, id LIMIT 10"
TOP_RANK_SUM_SQL = _DEFAULT_RANKS + "\nSELECT score FROM grid"
GRID_SCORES_SQL = _GRID_RANKS + "\nSELECT step::INT AS step, damping, iterations::INT AS iterations, score FROM grid"
GRID_CHANGES_SQL = _GRID_RANKS + """
SELECT step::INT AS step, damping, iterations::INT AS iterations, score, rel_change FROM changes"""
MOST_STABLE_SETTING_SQL = _GRID_RANKS + "\nSELECT damping, iterations::INT AS iterations, rel_change FROM best"
GRID_SNAPSHOTS_SQL = _GRID_RANKS + """
SELECT step::INT AS step, damping, iterations::INT AS iterations, id, pagerank FROM snap"""
TUNED_TOP_ARTICLES_SQL = _GRID_RANKS + """
SELECT s.id, a.name, s.pagerank FROM snap s JOIN articles a ON a.id = s.id
WHERE s.step = (SELECT step FROM best) ORDER BY s.pagerank DESC, s.id LIMIT 10"""
LINK_REPORT_SQL = "WITH" + _LINE_FIELDS + """
SELECT a.id, concat(coalesce(a.name, 'null'), ' links to ', count(DISTINCT l.dst), ' articles') AS line
FROM articles a LEFT JOIN links l ON l.src = a.id GROUP BY a.id, a.name"""
LINK_DEGREES_SQL = "WITH" + _LINE_FIELDS + "\nSELECT * FROM link_degree"
TOP_LINKED_ARTICLES_SQL = "WITH" + _LINE_FIELDS + """
SELECT d.id, a.name, d.in_degree FROM link_degree d JOIN articles a ON a.id = d.id
ORDER BY d.in_degree DESC, d.id LIMIT 10"""
DANGLING_ARTICLES_SQL = "WITH" + _LINE_FIELDS + """
SELECT id, name FROM articles WHERE id NOT IN (SELECT src FROM links)"""
ORPHAN_LINKS_SQL = "WITH" + _LINE_FIELDS + """
SELECT src, dst, lines, CASE WHEN s IS NULL AND d IS NULL THEN 'both' WHEN s IS NULL THEN 'src'
                             ELSE 'dst' END AS missing
FROM (SELECT f[1] AS src, f[2] AS dst, count(*)::BIGINT AS lines FROM link_fields
      WHERE tabbed AND f[1] <> '' AND f[2] <> '' GROUP BY f[1], f[2]) c
LEFT JOIN (SELECT id AS s FROM articles) ON s = src
LEFT JOIN (SELECT id AS d FROM articles) ON d = dst
WHERE s IS NULL OR d IS NULL"""
PARALLEL_LINKS_SQL = "WITH" + _LINE_FIELDS + """
SELECT src, dst, count(*)::BIGINT AS lines FROM links GROUP BY src, dst HAVING count(*) > 1"""
SELF_LINKS_SQL = "WITH" + _LINE_FIELDS + """
SELECT src AS id, count(*)::BIGINT AS lines FROM links WHERE src = dst GROUP BY src"""
HUB_HOPS_SQL = "WITH RECURSIVE" + _LINE_FIELDS + """,
hub AS (SELECT id FROM link_degree ORDER BY in_degree DESC, id LIMIT 1),
h(id, hops) USING KEY (id) AS (
  SELECT id, 0 FROM hub
  UNION ALL
  SELECT l.dst, min(h.hops + 1) FROM h JOIN links l ON l.src = h.id
  LEFT JOIN recurring.h old ON old.id = l.dst WHERE old.id IS NULL GROUP BY l.dst)
SELECT a.id, h.hops::INT AS hops FROM articles a LEFT JOIN h ON h.id = a.id"""
