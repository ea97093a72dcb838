"""Building the three graphs the jobs work on from their stored tables.

* The article graph: vertices are the distinct non-empty ids of the article lines, edges the
  link lines whose first two fields are both vertex ids.
* The place graph: vertices are places, edges the routes between two places; the cost graph
  additionally drops routes without a weight.
* The social graph: vertices are the distinct non-NULL person ids, edges the relations
  between two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphyard.graph import Graph
from graphyard.session import store
from graphyard.sources.ingest import dedupe_articles, split_articles
from graphyard.sources.lines import read_edges


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def article_vertices(article_lines: DataFrame) -> DataFrame:
    accepted, _ = split_articles(article_lines)
    return dedupe_articles(accepted)


def article_graph(article_lines: DataFrame, link_lines: DataFrame) -> Graph:
    """Article graph: ``id, name`` vertices and ``src, dst`` edges, parallel links kept."""
    vertices = article_vertices(article_lines)
    edges = read_edges(link_lines).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return Graph(vertices, edges).linked()


def place_graph(places: DataFrame, routes: DataFrame) -> Graph:
    """Places and the routes between two places, with any weight (NULL included)."""
    return Graph(places, routes).linked()


def cost_graph(places: DataFrame, routes: DataFrame, link: bool = True) -> Graph:
    """The place graph without routes whose weight is NULL, weights widened to 64 bits. Without ``link`` it still has the
    routes to unknown places, for operators that drop them themselves."""
    known = routes.where(F.col("weight").isNotNull())
    g = place_graph(places, known) if link else Graph(places, known)
    return g.with_edges(g.edges.withColumn("weight", F.col("weight").cast("bigint")))


def social_graph(people: DataFrame, relations: DataFrame, link: bool = True) -> Graph:
    """Distinct non-NULL person ids and the relations between two of them. Without ``link`` it still
    has the other relations, for operators that drop them themselves."""
    vertices = people.where(F.col("id").isNotNull()).select("id").distinct()
    g = Graph(vertices, relations)
    return g.linked() if link else g


def load_article_graph(spark: SparkSession, folder: str, keep_vertices: bool = False) -> Graph:
    """The article graph of the line tables in ``folder``.

    With ``keep_vertices``, the parsed article table is written once, bucketed by ``id``,
    for jobs that read it several times (edge filtering, the starting state of a loop and
    the final naming of results); they then read the stored table instead of parsing the
    article lines again each time. These jobs drop links to unknown articles themselves, so the
    graph still has them.
    """
    article_lines = table(spark, folder, "article_lines")
    link_lines = table(spark, folder, "link_lines")
    if not keep_vertices:
        return article_graph(article_lines, link_lines)
    vertices = store(article_vertices(article_lines), ["id"], tag="articles", repartition=True)
    edges = read_edges(link_lines).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return Graph(vertices, edges)


def load_place_graph(spark: SparkSession, folder: str) -> Graph:
    return place_graph(table(spark, folder, "places"), table(spark, folder, "routes"))


def load_social_graph(spark: SparkSession, folder: str) -> Graph:
    return social_graph(table(spark, folder, "people"), table(spark, folder, "relations"))
