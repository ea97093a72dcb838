"""Jobs over the route graph: places carrying a label and a value, and weighted routes.

The source place of the route jobs is the place with the smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphyard.graph import Graph, property_graph, tagged_union
from graphyard.operators import labels, messages, paths, propagation, structure
from graphyard.operators.topk import top_k
from graphyard.plans.common import smallest, write_table, write_text
from graphyard.session import output_dir
from graphyard.sources.graphs import cost_graph, place_graph, table


PLACE = T.StructType([T.StructField("id", T.LongType()), T.StructField("label", T.StringType()), T.StructField("value", T.IntegerType())])
ROUTE = T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType()), T.StructField("weight", T.IntegerType())])


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, folder, "places"), table(spark, folder, "routes")


def _place_graph(spark, folder) -> Graph:
    return place_graph(*_tables(spark, folder))


def _all_routes(spark, folder) -> Graph:
    """Places and every route, for operators whose joins drop the routes to unknown places themselves."""
    return Graph(*_tables(spark, folder))


def _cost_graph(spark, folder) -> Graph:
    return cost_graph(*_tables(spark, folder), link=False)


def place_graph_build(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The typed place graph, every row kept; both tables are stored and returned tagged."""
    out = output_dir(spark, "place_graph_build", out_dir)
    g = property_graph(*_tables(spark, folder), PLACE, ROUTE)
    stored = Graph(write_table(g.vertices.select("id", "label", "value"), f"{out}/vertices"),
                   write_table(g.edges.select("src", "dst", "weight"), f"{out}/edges"))
    return tagged_union(stored).select("kind", "id", "label", "value", "src", "dst", "weight")


def fill_missing_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """All places plus a default place (label NULL, value 1) for each unknown route endpoint."""
    places, routes = _tables(spark, folder)
    g = structure.fill_missing_vertices(Graph(places, routes), {"value": F.lit(1)})
    return g.vertices.select("id", "label", "value")


def seed_source(spark: SparkSession, folder: str) -> DataFrame:
    """Starting route state of every place: the source at cost 0, all others unreached."""
    places, _ = _tables(spark, folder)
    return paths.seed_source(places, smallest(places), with_path=True)


def triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Every route between two places with both places' label and value."""
    g = _all_routes(spark, folder)
    return messages.flat_triplets(g, ("label", "value")).select(
        "src", "dst", "weight", "src_label", "src_value", "dst_label", "dst_value")


def dominating_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Routes whose source holds a larger value than the destination: one spreading round."""
    return propagation.dominating_edges(_all_routes(spark, folder), "value")


def _max_messages(g: Graph) -> DataFrame:
    send = F.when(F.col("src.value").isNotNull()
                  & (F.col("dst.value").isNull() | (F.col("src.value") > F.col("dst.value"))),
                  F.col("src.value"))
    return messages.aggregate_messages(g, send, F.max)


def aggregate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One message per place: the largest value offered to it in one spreading round."""
    return _max_messages(_all_routes(spark, folder)).select("id", F.col("msg").cast("int"))


def update_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Every place's value after folding in one round of maximum messages."""
    g = _all_routes(spark, folder)
    msgs = _max_messages(g)
    updated = messages.update_vertices(g, msgs, {"value": F.greatest(F.col("value"), F.col("msg"))})
    return updated.vertices.select("id", "value")


def relax_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Routes that would lower their destination's cost in one round, values taken as costs."""
    g = _all_routes(spark, folder)
    return paths.relax_edges(g, cost="value", weight="weight")


def propagate_max(spark: SparkSession, folder: str) -> DataFrame:
    """Every place with the largest value of itself and all places reaching it."""
    return propagation.propagate_max(_place_graph(spark, folder), "value")


def reachable_max(spark: SparkSession, folder: str) -> DataFrame:
    """Every place with the largest value of itself and all places it reaches."""
    return propagation.reachable_max(_place_graph(spark, folder), "value")


def propagate_min(spark: SparkSession, folder: str) -> DataFrame:
    """The minimum rule written as a caller's own Pregel program over the place graph."""
    g = _place_graph(spark, folder)
    g = g.with_vertices(g.vertices.select("id", "value"))
    send = F.when(F.col("src.value").isNotNull()
                  & (F.col("dst.value").isNull() | (F.col("src.value") < F.col("dst.value"))),
                  F.col("src.value"))
    out = messages.pregel(g, {"value": F.col("value")}, send, F.min,
                          {"value": F.least(F.col("value"), F.col("msg"))})
    return out.select("id", "value")


def max_value_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Spread values to a fixed point, store them, and report the largest value."""
    out = output_dir(spark, "max_value_report", out_dir)
    spread = write_table(propagation.propagate_max(_place_graph(spark, folder), "value"),
                         f"{out}/values")
    return propagation.graph_max(spread, "value")


def shortest_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest route cost from the source place to every place."""
    g = _cost_graph(spark, folder)
    return paths.shortest_costs(g, smallest(g.vertices))


def shortest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """A cheapest route from the source place to every place, with its cost."""
    g = _cost_graph(spark, folder)
    return paths.shortest_paths(g, smallest(g.vertices))


def capped_shortest_costs(spark: SparkSession, folder: str) -> DataFrame:
    """How every place's cheapest cost from the source falls as more routes may be used."""
    g = _cost_graph(spark, folder)
    return paths.costs_by_length(g, smallest(g.vertices))


def route_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Every cheaper route offered to a place, round by round, while cheapest routes spread from the source."""
    places, routes = _tables(spark, folder)
    return paths.route_offers(Graph(places, routes), smallest(places))


def route_path_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """How many routes each place's cheapest route from the source takes."""
    found = shortest_paths(spark, folder)
    return found.select("id", F.when(F.size("path") > 0, F.size("path") - 1).alias("hops"))


def label_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest costs from the source with each place's label."""
    g = _cost_graph(spark, folder)
    costs = paths.shortest_costs(g, smallest(g.vertices))
    return labels.label_vertices(costs, g.vertices).select("id", "cost", "label")


def label_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest routes from the source as ordered lists of place labels."""
    g = _cost_graph(spark, folder)
    routes = paths.shortest_paths(g, smallest(g.vertices))
    return labels.label_paths(routes, g.vertices).select("id", "path_labels")


def route_cost_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One text line per place with its cheapest cost from the source, written to a folder."""
    out = output_dir(spark, "route_cost_report", out_dir)
    g = _cost_graph(spark, folder)
    source = smallest(g.vertices)
    lines = write_table(labels.cost_lines(paths.shortest_costs(g, source), g.vertices, source),
                        f"{out}/table")
    write_text(lines, f"{out}/text")
    return lines


def route_path_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One text line per place with a cheapest route from the source, written to a folder."""
    out = output_dir(spark, "route_path_report", out_dir)
    g = _cost_graph(spark, folder)
    source = smallest(g.vertices)
    lines = write_table(labels.path_lines(paths.shortest_paths(g, source), g.vertices, source),
                        f"{out}/table")
    write_text(lines, f"{out}/text")
    return lines


def top_k_places(spark: SparkSession, folder: str) -> DataFrame:
    """The ten places with the highest value; ties by id."""
    places, _ = _tables(spark, folder)
    return top_k(places.where(F.col("value").isNotNull()).select("id", "label", "value"), "value", 10)


def place_hop_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest routes from the source to every place, ignoring costs."""
    g = _all_routes(spark, folder)
    return paths.hop_counts(g, smallest(g.vertices))


def multi_source_costs(spark: SparkSession, folder: str, hubs: int = 8) -> DataFrame:
    """Cheapest costs from each of the ``hubs`` smallest place ids to every place they reach."""
    g = _cost_graph(spark, folder)
    sources = g.vertices.select("id").orderBy("id").limit(hubs)
    return paths.multi_source_costs(g, sources)


def costs_to_source(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest cost from every place to the source place."""
    g = _cost_graph(spark, folder)
    return paths.costs_to_target(g, smallest(g.vertices))


def negative_cycle_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a negative-cost cycle is reachable from the source place."""
    g = _cost_graph(spark, folder)
    found = paths.has_negative_cycle(g, smallest(g.vertices))
    return spark.createDataFrame([(found,)], "has_negative_cycle boolean")


def ignored_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Route rows the cost jobs skip, with the first reason that applies."""
    places, routes = _tables(spark, folder)
    ids = places.select("id")
    marked = (routes
              .join(ids.select(F.col("id").alias("src"), F.lit(True).alias("_s")), "src", "left")
              .join(ids.select(F.col("id").alias("dst"), F.lit(True).alias("_d")), "dst", "left"))
    reason = (F.when(F.col("_s").isNull(), "missing_src").when(F.col("_d").isNull(), "missing_dst")
              .when(F.col("weight").isNull(), "null_weight"))
    return (marked.select("src", "dst", "weight", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def unreachable_places(spark: SparkSession, folder: str) -> DataFrame:
    """Places no route from the source reaches (routes without a weight do not count)."""
    g = _cost_graph(spark, folder)
    return paths.unreachable(g, smallest(g.vertices)).select("id", "label")


def place_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming and outgoing route counts of every place."""
    return structure.degrees(Graph(*_tables(spark, folder)))


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the tables
# ``places`` and ``routes``. Each constant names the result it computes.

_PLACE_GRAPH = """
pe AS (
  SELECT src, dst, weight FROM routes
  WHERE src IN (SELECT id FROM places) AND dst IN (SELECT id FROM places)),
ce AS (SELECT src, dst, weight::BIGINT AS weight FROM pe WHERE weight IS NOT NULL),
origin AS (SELECT min(id) AS id FROM places),
offers AS (
  SELECT e.dst AS id, max(s.value) AS msg FROM pe e
  JOIN places s ON s.id = e.src JOIN places d ON d.id = e.dst
  WHERE s.value IS NOT NULL AND (d.value IS NULL OR s.value > d.value) GROUP BY e.dst)"""

_COSTS = """
c(id, cost) USING KEY (id) AS (
  SELECT id, 0::BIGINT FROM origin
  UNION ALL
  SELECT e.dst, min(c.cost + e.weight) FROM c JOIN ce e ON e.src = c.id
  LEFT JOIN recurring.c old ON old.id = e.dst
  WHERE old.id IS NULL OR c.cost + e.weight < old.cost GROUP BY e.dst),
costs AS (SELECT p.id, c.cost FROM places p LEFT JOIN c ON c.id = p.id)"""

_ROUTES = """
rt(id, best) USING KEY (id) AS (
  SELECT id, {'cost': 0::BIGINT, 'path': [id]} FROM origin
  UNION ALL
  SELECT e.dst, min({'cost': rt.best.cost + e.weight, 'path': list_append(rt.best.path, e.dst)})
  FROM rt JOIN ce e ON e.src = rt.id LEFT JOIN recurring.rt old ON old.id = e.dst
  WHERE old.id IS NULL OR rt.best.cost + e.weight < old.best.cost GROUP BY e.dst),
routes_found AS (
  SELECT p.id, rt.best.cost AS cost, coalesce(rt.best.path, []::BIGINT[]) AS path
  FROM places p LEFT JOIN rt ON rt.id = p.id),
route_labels AS (
  SELECT r.id, coalesce(l.labels, []::VARCHAR[]) AS path_labels FROM routes_found r
  LEFT JOIN (SELECT u.id, list(p.label ORDER BY u.pos) AS labels
             FROM (SELECT id, unnest(path) AS element, generate_subscripts(path, 1) AS pos
                   FROM routes_found) u
             LEFT JOIN places p ON p.id = u.element GROUP BY u.id) l ON l.id = r.id)"""

_SPREAD = """
s(id, value) USING KEY (id) AS (
  SELECT id, value FROM places
  UNION ALL
  SELECT e.{to}, {agg}(s.value) FROM s JOIN pe e ON e.{fr} = s.id
  JOIN recurring.s old ON old.id = e.{to}
  WHERE s.value IS NOT NULL AND (old.value IS NULL OR s.value {cmp} old.value) GROUP BY e.{to})"""

FILLED_PLACES_SQL = """
SELECT id, label, value FROM places
UNION ALL
SELECT id, NULL, 1 FROM (SELECT src AS id FROM routes UNION SELECT dst FROM routes)
WHERE id NOT IN (SELECT id FROM places)"""
SEEDED_ROUTE_STATE_SQL = """
SELECT id, CASE WHEN id = (SELECT min(id) FROM places) THEN 0::BIGINT END AS cost,
       CASE WHEN id = (SELECT min(id) FROM places) THEN [id] ELSE []::BIGINT[] END AS path
FROM places"""
ROUTE_TRIPLETS_SQL = "WITH" + _PLACE_GRAPH + """
SELECT e.src, e.dst, e.weight, s.label AS src_label, s.value AS src_value, d.label AS dst_label,
       d.value AS dst_value
FROM pe e JOIN places s ON s.id = e.src JOIN places d ON d.id = e.dst"""
DOMINATING_ROUTES_SQL = "WITH" + _PLACE_GRAPH + """
SELECT e.src, e.dst, s.value FROM pe e JOIN places s ON s.id = e.src JOIN places d ON d.id = e.dst
WHERE s.value IS NOT NULL AND (d.value IS NULL OR s.value > d.value)"""
MAX_MESSAGES_SQL = "WITH" + _PLACE_GRAPH + "\nSELECT id, msg FROM offers"
UPDATED_VALUES_SQL = "WITH" + _PLACE_GRAPH + """
SELECT p.id, CASE WHEN o.msg IS NULL THEN p.value ELSE greatest(coalesce(p.value, o.msg), o.msg) END AS value
FROM places p LEFT JOIN offers o ON o.id = p.id"""
RELAXING_ROUTES_SQL = "WITH" + _PLACE_GRAPH + """
SELECT e.src, e.dst, s.value::BIGINT + e.weight AS cost
FROM ce e JOIN places s ON s.id = e.src JOIN places d ON d.id = e.dst
WHERE s.value IS NOT NULL AND (d.value IS NULL OR d.value > s.value::BIGINT + e.weight)"""
CHEAPEST_COSTS_SQL = "WITH RECURSIVE" + _PLACE_GRAPH + "," + _COSTS + "\nSELECT id, cost FROM costs"
LABELLED_COSTS_SQL = "WITH RECURSIVE" + _PLACE_GRAPH + "," + _COSTS + """
SELECT c.id, c.cost, p.label FROM costs c JOIN places p ON p.id = c.id"""
CHEAPEST_ROUTES_SQL = ("WITH RECURSIVE" + _PLACE_GRAPH + "," + _ROUTES
                       + "\nSELECT id, cost, path FROM routes_found")
ROUTE_LABELS_SQL = ("WITH RECURSIVE" + _PLACE_GRAPH + "," + _ROUTES
                    + "\nSELECT id, path_labels FROM route_labels")
COST_REPORT_SQL = "WITH RECURSIVE" + _PLACE_GRAPH + "," + _COSTS + """
SELECT c.id, 'Minimum cost to get from ' || coalesce((SELECT label FROM places WHERE id = (SELECT id FROM origin)), 'null')
       || ' to ' || coalesce(p.label, 'null') || ' is ' || coalesce(c.cost::VARCHAR, 'unreachable') AS line
FROM costs c JOIN places p ON p.id = c.id"""
ROUTE_REPORT_SQL = "WITH RECURSIVE" + _PLACE_GRAPH + "," + _ROUTES + """
SELECT r.id, 'Minimum cost to get from ' || coalesce((SELECT label FROM places WHERE id = (SELECT id FROM origin)), 'null')
       || ' to ' || coalesce(p.label, 'null') || ' is ['
       || array_to_string(list_transform(l.path_labels, lambda x: coalesce(x, 'null')), ', ')
       || '] with cost ' || coalesce(r.cost::VARCHAR, 'unreachable') AS line
FROM routes_found r JOIN places p ON p.id = r.id JOIN route_labels l ON l.id = r.id"""
SPREAD_MAX_SQL = ("WITH RECURSIVE" + _PLACE_GRAPH + ","
                  + _SPREAD.format(to="dst", fr="src", agg="max", cmp=">") + "\nSELECT id, value FROM s")
SPREAD_MIN_SQL = ("WITH RECURSIVE" + _PLACE_GRAPH + ","
                  + _SPREAD.format(to="dst", fr="src", agg="min", cmp="<") + "\nSELECT id, value FROM s")
REACHABLE_MAX_SQL = ("WITH RECURSIVE" + _PLACE_GRAPH + ","
                     + _SPREAD.format(to="src", fr="dst", agg="max", cmp=">") + "\nSELECT id, value FROM s")
LARGEST_VALUE_SQL = "SELECT max(value) AS max_value FROM places"
TOP_VALUED_PLACES_SQL = """
SELECT id, label, value FROM places WHERE value IS NOT NULL ORDER BY value DESC, id LIMIT 10"""
HOP_COUNTS_SQL = "WITH RECURSIVE" + _PLACE_GRAPH + """,
h(id, hops) USING KEY (id) AS (
  SELECT id, 0 FROM origin
  UNION ALL
  SELECT e.dst, min(h.hops + 1) FROM h JOIN pe e ON e.src = h.id
  LEFT JOIN recurring.h old ON old.id = e.dst WHERE old.id IS NULL GROUP BY e.dst)
SELECT p.id, h.hops::INT AS hops FROM places p LEFT JOIN h ON h.id = p.id"""
HUB_COSTS_SQL = "WITH RECURSIVE" + _PLACE_GRAPH + """,
hubs AS (SELECT id FROM places ORDER BY id LIMIT 8),
m(source, id, cost) USING KEY (source, id) AS (
  SELECT id, id, 0::BIGINT FROM hubs
  UNION ALL
  SELECT m.source, e.dst, min(m.cost + e.weight) FROM m JOIN ce e ON e.src = m.id
  LEFT JOIN recurring.m old ON old.source = m.source AND old.id = e.dst
  WHERE old.id IS NULL OR m.cost + e.weight < old.cost GROUP BY m.source, e.dst)
SELECT source, id, cost FROM m"""
COSTS_TO_ORIGIN_SQL = "WITH RECURSIVE" + _PLACE_GRAPH + """,
c(id, cost) USING KEY (id) AS (
  SELECT id, 0::BIGINT FROM origin
  UNION ALL
  SELECT e.src, min(c.cost + e.weight) FROM c JOIN ce e ON e.dst = c.id
  LEFT JOIN recurring.c old ON old.id = e.src
  WHERE old.id IS NULL OR c.cost + e.weight < old.cost GROUP BY e.src)
SELECT p.id, c.cost FROM places p LEFT JOIN c ON c.id = p.id"""
IGNORED_ROUTES_SQL = """
SELECT src, dst, weight,
       CASE WHEN src NOT IN (SELECT id FROM places) THEN 'missing_src'
            WHEN dst NOT IN (SELECT id FROM places) THEN 'missing_dst' ELSE 'null_weight' END AS reason
FROM routes
WHERE src NOT IN (SELECT id FROM places) OR dst NOT IN (SELECT id FROM places) OR weight IS NULL"""
UNREACHABLE_PLACES_SQL = "WITH RECURSIVE" + _PLACE_GRAPH + """,
h(id) AS (SELECT id FROM origin UNION SELECT e.dst FROM h JOIN ce e ON e.src = h.id)
SELECT id, label FROM places WHERE id NOT IN (SELECT id FROM h)"""
ROUTE_DEGREES_SQL = "WITH" + _PLACE_GRAPH + """
SELECT p.id, (SELECT count(*) FROM pe WHERE pe.dst = p.id)::BIGINT AS in_degree,
       (SELECT count(*) FROM pe WHERE pe.src = p.id)::BIGINT AS out_degree FROM places p"""
PLACE_GRAPH_ROWS_SQL = """
SELECT 'vertex' AS kind, id, label, value, NULL::BIGINT AS src, NULL::BIGINT AS dst, NULL::INT AS weight FROM places
UNION ALL
SELECT 'edge', NULL, NULL, NULL, src, dst, weight FROM routes"""
CAPPED_COSTS_SQL = "WITH RECURSIVE" + _PLACE_GRAPH + """,
s(k, id, cost) AS (
  SELECT 0, id, 0::BIGINT FROM origin
  UNION ALL
  SELECT k + 1, id, min(cost) FROM (
    SELECT s.k, e.dst AS id, s.cost + e.weight AS cost FROM s JOIN ce e ON e.src = s.id WHERE s.k < 40)
  GROUP BY k, id),
best AS (SELECT id, k, cost, min(cost) OVER (PARTITION BY id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM s)
SELECT id, k AS routes, cost FROM best WHERE before IS NULL OR cost < before"""
# ``r`` has the best route of exactly k edges, ``falls`` those cheaper than all with fewer edges.
ROUTE_OFFERS_SQL = "WITH RECURSIVE" + _PLACE_GRAPH + """,
r(k, id, best) AS (
  SELECT 0, id, {'cost': 0::BIGINT, 'path': [id]} FROM origin
  UNION ALL
  SELECT k, id, min(offer) FROM (
    SELECT k + 1 AS k, e.dst AS id, {'cost': r.best.cost + e.weight, 'path': list_append(r.best.path, e.dst)} AS offer
    FROM r JOIN ce e ON e.src = r.id WHERE k < 40)
  GROUP BY k, id),
costs AS (
  SELECT *, min(best.cost) OVER (PARTITION BY id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM r),
falls AS (SELECT k, id, best FROM costs WHERE before IS NULL OR best.cost < before)
SELECT f.k + 1 AS round, e.src, e.dst, f.best.cost + e.weight AS cost, list_append(f.best.path, e.dst) AS path
FROM falls f JOIN ce e ON e.src = f.id
WHERE NOT EXISTS (SELECT 1 FROM falls o WHERE o.id = e.dst AND o.k <= f.k AND o.best.cost <= f.best.cost + e.weight)"""
ROUTE_LENGTHS_SQL = ("WITH RECURSIVE" + _PLACE_GRAPH + "," + _ROUTES
                     + "\nSELECT id, CASE WHEN len(path) > 0 THEN (len(path) - 1)::INT END AS hops FROM routes_found")
