"""Every job over the stored tables, checked against its reference SQL run by DuckDB."""

import os

import pytest

from graphyard.plans import articles, places, social, streams, summary
from tests.oracle import assert_same_rows, duckdb_rows

CASES = {
    "read_vertices": (articles.read_vertices, articles.READ_VERTICES_SQL),
    "read_edges": (articles.read_edges, articles.READ_EDGES_SQL),
    "article_ingest": (articles.article_ingest, articles.ARTICLE_TABLE_SQL),
    "link_ingest": (articles.link_ingest, articles.LINK_TABLE_SQL),
    "article_rejects": (articles.article_rejects, articles.ARTICLE_REJECTS_SQL),
    "link_rejects": (articles.link_rejects, articles.LINK_REJECTS_SQL),
    "article_title_conflicts": (articles.article_title_conflicts, articles.ARTICLE_TITLE_CONFLICTS_SQL),
    "wiki_pagerank": (articles.wiki_pagerank, articles.DEFAULT_RANKS_SQL),
    "top_ranked_articles": (articles.top_ranked_articles, articles.TOP_RANKED_ARTICLES_SQL),
    "top_k_sum": (articles.top_k_sum_score, articles.TOP_RANK_SUM_SQL),
    "pagerank_grid": (articles.pagerank_grid, articles.GRID_SCORES_SQL),
    "score_changes": (articles.score_changes, articles.GRID_CHANGES_SQL),
    "best_setting": (articles.best_setting, articles.MOST_STABLE_SETTING_SQL),
    "pagerank_snapshots": (articles.pagerank_snapshots, articles.GRID_SNAPSHOTS_SQL),
    "wiki_tuned_pagerank": (articles.wiki_tuned_pagerank, articles.TUNED_TOP_ARTICLES_SQL),
    "article_link_report": (articles.article_link_report, articles.LINK_REPORT_SQL),
    "place_graph_build": (places.place_graph_build, places.PLACE_GRAPH_ROWS_SQL),
    "link_degrees": (articles.link_degrees, articles.LINK_DEGREES_SQL),
    "top_linked_articles": (articles.top_linked_articles, articles.TOP_LINKED_ARTICLES_SQL),
    "dangling_articles": (articles.dangling_articles, articles.DANGLING_ARTICLES_SQL),
    "orphan_links": (articles.orphan_links, articles.ORPHAN_LINKS_SQL),
    "parallel_links": (articles.parallel_links, articles.PARALLEL_LINKS_SQL),
    "self_links": (articles.self_links, articles.SELF_LINKS_SQL),
    "hub_hop_distances": (articles.hub_hop_distances, articles.HUB_HOPS_SQL),
    "fill_missing_vertices": (places.fill_missing_vertices, places.FILLED_PLACES_SQL),
    "seed_source": (places.seed_source, places.SEEDED_ROUTE_STATE_SQL),
    "triplets": (places.triplets, places.ROUTE_TRIPLETS_SQL),
    "dominating_edges": (places.dominating_edges, places.DOMINATING_ROUTES_SQL),
    "aggregate_messages": (places.aggregate_messages, places.MAX_MESSAGES_SQL),
    "update_vertices": (places.update_vertices, places.UPDATED_VALUES_SQL),
    "relax_edges": (places.relax_edges, places.RELAXING_ROUTES_SQL),
    "shortest_costs": (places.shortest_costs, places.CHEAPEST_COSTS_SQL),
    "label_vertices": (places.label_vertices, places.LABELLED_COSTS_SQL),
    "shortest_paths": (places.shortest_paths, places.CHEAPEST_ROUTES_SQL),
    "label_paths": (places.label_paths, places.ROUTE_LABELS_SQL),
    "route_cost_report": (places.route_cost_report, places.COST_REPORT_SQL),
    "route_path_report": (places.route_path_report, places.ROUTE_REPORT_SQL),
    "propagate_max": (places.propagate_max, places.SPREAD_MAX_SQL),
    "propagate_min": (places.propagate_min, places.SPREAD_MIN_SQL),
    "reachable_max": (places.reachable_max, places.REACHABLE_MAX_SQL),
    "max_value_report": (places.max_value_report, places.LARGEST_VALUE_SQL),
    "top_k_places": (places.top_k_places, places.TOP_VALUED_PLACES_SQL),
    "place_hop_counts": (places.place_hop_counts, places.HOP_COUNTS_SQL),
    "multi_source_costs": (places.multi_source_costs, places.HUB_COSTS_SQL),
    "costs_to_source": (places.costs_to_source, places.COSTS_TO_ORIGIN_SQL),
    "ignored_routes": (places.ignored_routes, places.IGNORED_ROUTES_SQL),
    "unreachable_places": (places.unreachable_places, places.UNREACHABLE_PLACES_SQL),
    "place_degrees": (places.place_degrees, places.ROUTE_DEGREES_SQL),
    "social_graph_build": (social.social_graph_build, social.PROPERTY_GRAPH_ROWS_SQL),
    "social_pagerank": (social.social_pagerank, social.PERSON_RANKS_SQL),
    "social_tuned_pagerank": (social.social_tuned_pagerank, social.TUNED_TOP_PEOPLE_SQL),
    "relationship_pagerank": (social.relationship_pagerank, social.KIND_RANKS_SQL),
    "top_ranked_per_relationship": (social.top_ranked_per_relationship, social.TOP_PER_KIND_SQL),
    "mutual_relations": (social.mutual_relations, social.MUTUAL_PAIRS_SQL),
    "social_triplets": (social.social_triplets, social.PERSON_TRIPLETS_SQL),
    "top_followed_people": (social.top_followed_people, social.TOP_FOLLOWED_SQL),
    "people_conflicts": (social.people_conflicts, social.PERSON_CONFLICTS_SQL),
    "social_degrees": (social.social_degrees, social.PERSON_DEGREES_SQL),
    "social_hop_distances": (social.social_hop_distances, social.SEPARATION_SQL),
    "social_fill_missing": (social.social_fill_missing, social.FILLED_PEOPLE_SQL),
    "capped_shortest_costs": (places.capped_shortest_costs, places.CAPPED_COSTS_SQL),
    "route_path_lengths": (places.route_path_lengths, places.ROUTE_LENGTHS_SQL),
    "article_text_graph": (articles.article_text_graph, articles.ARTICLE_GRAPH_ROWS_SQL),
    "route_offers": (places.route_offers, places.ROUTE_OFFERS_SQL),
    "follow_suggestions": (social.follow_suggestions, social.SUGGESTIONS_SQL),
    "social_triangle_counts": (social.social_triangle_counts, social.TRIANGLES_SQL),
    "social_communities": (social.social_communities, social.COMMUNITIES_SQL),
    "graph_summary": (summary.graph_summary, summary.GRAPH_SUMMARY_SQL),
    "article_stream_ingest": (streams.article_stream_ingest, articles.ARTICLE_TABLE_SQL),
    "link_stream_ingest": (streams.link_stream_ingest, articles.LINK_TABLE_SQL),
    "streaming_in_degrees": (streams.streaming_in_degrees, articles.LINK_IN_COUNTS_SQL),
}

# Quick jobs that are also run on the small copy of the tables with nulls and repeats.
ODD_CASES = ["read_vertices", "article_ingest", "link_ingest", "link_rejects", "orphan_links",
             "fill_missing_vertices", "triplets", "update_vertices", "relax_edges",
             "ignored_routes", "social_triplets", "people_conflicts", "social_fill_missing",
             "mutual_relations", "top_followed_people", "graph_summary", "social_degrees",
             "route_offers", "follow_suggestions", "social_triangle_counts", "social_communities"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, name):
    job, sql = CASES[name]
    folder = os.path.join(data_dir, "sf0.001")
    got = job(spark, folder).collect()
    assert_same_rows(got, duckdb_rows(folder, sql))


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_on_odd_rows(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no copy of the tables with odd rows")
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder).collect(), duckdb_rows(folder, sql))
