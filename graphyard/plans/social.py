"""Jobs over the social graph: people (id, name, age) and typed relations between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphyard.functions.text import relationship_kind
from graphyard.graph import Graph, property_graph, tagged_union
from graphyard.operators import messages, neighbourhoods, ranking, structure
from graphyard.operators.topk import top_k
from graphyard.plans.common import hops_from_hub, write_table
from graphyard.plans.articles import tuned_top_articles
from graphyard.session import output_dir
from graphyard.sources.graphs import social_graph, table

PERSON = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
                       T.StructField("age", T.IntegerType())])
RELATION = T.StructType([T.StructField("src", T.StringType()), T.StructField("dst", T.StringType()),
                         T.StructField("relationship", T.StringType())])


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, folder, "people"), table(spark, folder, "relations")


def _graph(spark: SparkSession, folder: str, link: bool = True) -> Graph:
    return social_graph(*_tables(spark, folder), link)


def social_graph_build(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The typed property graph, every row kept; both tables are stored and returned tagged."""
    out = output_dir(spark, "social_graph_build", out_dir)
    people, relations = _tables(spark, folder)
    g = property_graph(people, relations, PERSON, RELATION)
    stored = Graph(write_table(g.vertices.select("id", "name", "age"), f"{out}/vertices"),
                   write_table(g.edges.select("src", "dst", "relationship"), f"{out}/edges"))
    return tagged_union(stored).select("kind", "id", "name", "age", "src", "dst", "relationship")


def social_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Every person's PageRank at damping 0.85 after 10 rounds."""
    return ranking.pagerank(_graph(spark, folder, link=False), 0.85, 10).select("id", "pagerank")


def social_tuned_pagerank(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The ten top people at the most stable of the 21 PageRank settings; the grid is stored."""
    out = output_dir(spark, "social_tuned_pagerank", out_dir)
    best_ranks, _ = tuned_top_articles(_graph(spark, folder, link=False), out)
    return top_k(best_ranks, "pagerank", 10).select("id", "pagerank")


def _kinds_graph(spark: SparkSession, folder: str) -> Graph:
    g = _graph(spark, folder, link=False)
    edges = (g.edges.select("src", "dst", relationship_kind(F.col("relationship")).alias("kind"))
             .where(F.col("kind").isNotNull()))
    return g.with_edges(edges)


def relationship_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank (0.85, 10 rounds) of all people within each relationship kind."""
    ranks = ranking.pagerank(_kinds_graph(spark, folder), 0.85, 10, group="kind")
    return ranks.select(F.col("kind").alias("relationship"), "id", "pagerank")


def top_ranked_per_relationship(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest-ranked people within each relationship kind."""
    return top_k(relationship_pagerank(spark, folder), "pagerank", 3, by=["relationship"])


def mutual_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of people related in both directions."""
    return structure.mutual_pairs(_graph(spark, folder))


def social_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Every relation with the name and age of both people, one row per matching pair of
    people rows."""
    people, relations = _tables(spark, folder)
    g = Graph(people.where(F.col("id").isNotNull()), relations)
    return messages.flat_triplets(g, ("name", "age")).select(
        "src", "dst", "relationship", "src_name", "src_age", "dst_name", "dst_age")


def top_followed_people(spark: SparkSession, folder: str) -> DataFrame:
    """The ten people with the most distinct followers; ties by id."""
    return top_k(structure.distinct_in_neighbours(_follows(spark, folder)), "followers", 10)


def _follows(spark: SparkSession, folder: str) -> Graph:
    g = _graph(spark, folder, link=False)
    return g.with_edges(g.edges.where(relationship_kind(F.col("relationship")) == "follow"))


def follow_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten people for each person to follow: those followed by most of the people they follow."""
    return neighbourhoods.suggestions(_follows(spark, folder), 10)


def social_triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many triangles of mutually acquainted people each person belongs to."""
    return neighbourhoods.triangle_counts(_graph(spark, folder, link=False))


def social_communities(spark: SparkSession, folder: str) -> DataFrame:
    """People in communities: ten rounds in which each joins the group most common among their acquaintances."""
    return neighbourhoods.communities(_graph(spark, folder, link=False), 10)


def people_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Person ids listed with more than one distinct (name, age)."""
    people, _ = _tables(spark, folder)
    return (people.where(F.col("id").isNotNull()).select("id", "name", "age").distinct()
            .groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") > 1))


def social_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming and outgoing relation counts of every person."""
    return structure.degrees(_graph(spark, folder, link=False))


def social_hop_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Degrees of separation from the person with the most incoming relations."""
    return hops_from_hub(_graph(spark, folder, link=False))


def social_fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """All people rows plus an empty person for each unknown relation endpoint."""
    people, relations = _tables(spark, folder)
    g = structure.fill_missing_vertices(Graph(people, relations), {})
    return g.vertices.select("id", "name", "age")


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the tables
# ``people`` and ``relations``. Each constant names the result it computes.

_SOCIAL_GRAPH = """
sv AS (SELECT DISTINCT id FROM people WHERE id IS NOT NULL),
se AS (SELECT src, dst, relationship FROM relations
       WHERE src IN (SELECT id FROM sv) AND dst IN (SELECT id FROM sv)),
sdeg AS (
  SELECT v.id, (SELECT count(*) FROM se WHERE se.dst = v.id)::BIGINT AS in_degree,
         (SELECT count(*) FROM se WHERE se.src = v.id)::BIGINT AS out_degree FROM sv v)"""

_SOCIAL_RANKS = """
kinds AS (SELECT DISTINCT {kind} AS kind FROM se WHERE relationship IS NOT NULL OR {all_edges}),
ke AS (SELECT {kind} AS kind, src, dst FROM se WHERE relationship IS NOT NULL OR {all_edges}),
shares AS (
  SELECT kind, src, dst, 1::DOUBLE / count(*) OVER (PARTITION BY kind, src) AS share FROM ke
  UNION ALL SELECT kind, id, id, 0::DOUBLE FROM sv, kinds),
settings(d, di) AS (VALUES {settings}),
r(d, di, k, kind, id, x) AS (
  SELECT d, di, 0, kind, id, 1::DOUBLE FROM sv, kinds, settings
  UNION ALL
  SELECT d, di, k + 1, r.kind, dst, (1 - d) + d * sum(x * share)
  FROM r JOIN shares s ON s.kind = r.kind AND src = id WHERE k < {max_k}
  GROUP BY d, di, k, r.kind, dst),
snap AS (
  SELECT di * {span} + (k - {min_k}) + 1 AS step, d::DOUBLE AS damping, k AS iterations, kind, id,
         x * count(*) OVER (PARTITION BY d, k, kind) / sum(x) OVER (PARTITION BY d, k, kind) AS pagerank
  FROM r WHERE k BETWEEN {min_k} AND {max_k}),
grid AS (
  SELECT step, damping, iterations, sum(pagerank) AS score FROM (
    SELECT *, row_number() OVER (PARTITION BY step ORDER BY pagerank DESC, id) AS pos FROM snap)
  WHERE pos <= 10 GROUP BY step, damping, iterations),
changes AS (
  SELECT *, abs(score - lag(score) OVER (ORDER BY step)) / lag(score) OVER (ORDER BY step) AS rel_change
  FROM grid),
best AS (SELECT * FROM changes ORDER BY rel_change ASC NULLS LAST, step LIMIT 1)"""

_KIND = "lower(regexp_replace(relationship, '^\\s+|\\s+$', '', 'g'))"

PROPERTY_GRAPH_ROWS_SQL = """
SELECT 'vertex' AS kind, id, name, age, NULL::VARCHAR AS src, NULL::VARCHAR AS dst,
       NULL::VARCHAR AS relationship FROM people
UNION ALL
SELECT 'edge', NULL, NULL, NULL, src, dst, relationship FROM relations"""
PERSON_RANKS_SQL = "WITH RECURSIVE" + _SOCIAL_GRAPH + "," + _SOCIAL_RANKS.format(
    kind="'all'", all_edges="true", settings="(0.85, 0)", max_k=10, min_k=10, span=1) + """
SELECT id, pagerank FROM snap"""
TUNED_TOP_PEOPLE_SQL = "WITH RECURSIVE" + _SOCIAL_GRAPH + "," + _SOCIAL_RANKS.format(
    kind="'all'", all_edges="true", settings="(0.75, 0), (0.85, 1), (0.90, 2)", max_k=14, min_k=8,
    span=7) + """
SELECT id, pagerank FROM snap WHERE step = (SELECT step FROM best) ORDER BY pagerank DESC, id LIMIT 10"""
KIND_RANKS_SQL = "WITH RECURSIVE" + _SOCIAL_GRAPH + "," + _SOCIAL_RANKS.format(
    kind=_KIND, all_edges="false", settings="(0.85, 0)", max_k=10, min_k=10, span=1) + """
SELECT kind AS relationship, id, pagerank FROM snap"""
TOP_PER_KIND_SQL = KIND_RANKS_SQL.replace(
    "\nSELECT kind AS relationship, id, pagerank FROM snap", """
SELECT relationship, id, pagerank FROM (
  SELECT kind AS relationship, id, pagerank,
         row_number() OVER (PARTITION BY kind ORDER BY pagerank DESC, id) AS pos FROM snap)
WHERE pos <= 3""")
MUTUAL_PAIRS_SQL = "WITH" + _SOCIAL_GRAPH + """
SELECT DISTINCT a.src AS person_a, a.dst AS person_b FROM se a JOIN se b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst"""
PERSON_TRIPLETS_SQL = """
SELECT r.src, r.dst, r.relationship, s.name AS src_name, s.age AS src_age, d.name AS dst_name,
       d.age AS dst_age
FROM relations r JOIN people s ON s.id = r.src JOIN people d ON d.id = r.dst"""
TOP_FOLLOWED_SQL = "WITH" + _SOCIAL_GRAPH + """
SELECT dst AS id, count(DISTINCT src)::BIGINT AS followers FROM se
WHERE """ + _KIND + """ = 'follow' AND src <> dst GROUP BY dst ORDER BY followers DESC, id LIMIT 10"""
PERSON_CONFLICTS_SQL = """
SELECT id, count(*)::BIGINT AS versions FROM (SELECT DISTINCT id, name, age FROM people WHERE id IS NOT NULL)
GROUP BY id HAVING count(*) > 1"""
PERSON_DEGREES_SQL = "WITH" + _SOCIAL_GRAPH + "\nSELECT id, in_degree, out_degree FROM sdeg"
SEPARATION_SQL = "WITH RECURSIVE" + _SOCIAL_GRAPH + """,
hub AS (SELECT id FROM sdeg ORDER BY in_degree DESC, id LIMIT 1),
h(id, hops) USING KEY (id) AS (
  SELECT id, 0 FROM hub
  UNION ALL
  SELECT e.dst, min(h.hops + 1) FROM h JOIN se e ON e.src = h.id
  LEFT JOIN recurring.h old ON old.id = e.dst WHERE old.id IS NULL GROUP BY e.dst)
SELECT v.id, h.hops::INT AS hops FROM sv v LEFT JOIN h ON h.id = v.id"""
FILLED_PEOPLE_SQL = """
SELECT id, name, age FROM people
UNION ALL
SELECT id, NULL, NULL FROM (SELECT src AS id FROM relations UNION SELECT dst FROM relations)
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM people WHERE id IS NOT NULL)"""
_ACQUAINTED = _SOCIAL_GRAPH + """,
near AS (SELECT src AS a, dst AS b FROM se WHERE src <> dst UNION SELECT dst, src FROM se WHERE src <> dst)"""
TRIANGLES_SQL = "WITH" + _ACQUAINTED + """,
found AS (
  SELECT x.a, count(*) // 2 AS n FROM near x JOIN near y ON y.a = x.a JOIN near z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT sv.id, coalesce(n, 0)::BIGINT AS triangles FROM sv LEFT JOIN found ON a = id"""
SUGGESTIONS_SQL = "WITH" + _SOCIAL_GRAPH + """,
f AS (SELECT DISTINCT src, dst FROM se WHERE src <> dst AND """ + _KIND + """ = 'follow'),
met AS (
  SELECT x.src AS id, y.dst AS suggested, count(*)::BIGINT AS via FROM f x JOIN f y ON y.src = x.dst
  WHERE x.src <> y.dst AND NOT EXISTS (SELECT 1 FROM f WHERE f.src = x.src AND f.dst = y.dst) GROUP BY ALL)
SELECT id, suggested, via FROM met QUALIFY row_number() OVER (PARTITION BY id ORDER BY via DESC, suggested) <= 10"""
COMMUNITIES_SQL = "WITH RECURSIVE" + _ACQUAINTED + """,
votes AS (SELECT a, b FROM near UNION ALL SELECT id, id FROM sv),
c(k, id, community) AS (
  SELECT 0, id, id FROM sv
  UNION ALL
  SELECT k, id, community FROM (
    SELECT k + 1 AS k, b AS id, community, row_number() OVER (PARTITION BY b ORDER BY count(*) DESC, community) AS pos
    FROM c JOIN votes ON a = id WHERE k < 10 GROUP BY k, b, community)
  WHERE pos = 1)
SELECT id, community FROM c WHERE k = 10"""
