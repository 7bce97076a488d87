"""Each query against DuckDB SQL of the same result, on sf0.01 and on the copy with odd rows."""

from __future__ import annotations

import os

import pytest

import oracle
from loomkit.plans import census, checksums, firewall, graph, packets, records, repos, text
from loomkit.streaming import jobs as streams

CASES = [
    (graph.triangle_count, graph.TRIANGLE_COUNT_SQL),
    (graph.triangle_list, graph.TRIANGLE_LIST_SQL),
    (graph.clean_edges, graph.CLEAN_EDGES_SQL),
    (graph.symmetrized_edges, graph.SYMMETRIZED_EDGES_SQL),
    (graph.adjacency_lists, graph.ADJACENCY_LISTS_SQL),
    (graph.adjacency_lists_paged, graph.ADJACENCY_LISTS_PAGED_SQL),
    (firewall.allowed_after_block, firewall.ALLOWED_AFTER_BLOCK_SQL),
    (packets.packets_after_block, packets.PACKETS_AFTER_BLOCK_SQL),
    (packets.tcp_sessions, packets.TCP_SESSIONS_SQL),
    (text.file_keywords, text.FILE_KEYWORDS_SQL),
    (graph.vertex_degrees, graph.VERTEX_DEGREES_SQL),
    (graph.similar_vertices, graph.SIMILAR_VERTICES_SQL),
    (graph.wedge_list, graph.WEDGE_LIST_SQL),
    (graph.closed_wedges, graph.CLOSED_WEDGES_SQL),
    (graph.local_clustering, graph.LOCAL_CLUSTERING_SQL),
    (graph.global_clustering, graph.GLOBAL_CLUSTERING_SQL),
    (graph.connected_components, graph.CONNECTED_COMPONENTS_SQL),
    (graph.degree_distribution, graph.DEGREE_DISTRIBUTION_SQL),
    (graph.component_sizes, graph.COMPONENT_SIZES_SQL),
    (firewall.blocked_destinations, firewall.BLOCKED_DESTINATIONS_SQL),
    (text.top_words_per_file, text.TOP_WORDS_PER_FILE_SQL),
    (firewall.blocked_per_hour, firewall.BLOCKED_PER_HOUR_SQL),
    (packets.destination_ports, packets.DESTINATION_PORTS_SQL),
    (firewall.firewall_log, firewall.FIREWALL_LOG_SQL),
    (firewall.blocked_sources, firewall.BLOCKED_SOURCES_SQL),
    (firewall.firewall_log_sorted, firewall.FIREWALL_LOG_SORTED_SQL),
    (firewall.blocked_sources_numeric, firewall.BLOCKED_SOURCES_NUMERIC_SQL),
    (firewall.verdict_coverage, firewall.VERDICT_COVERAGE_SQL),
    (firewall.conflicting_verdicts, firewall.CONFLICTING_VERDICTS_SQL),
    (firewall.block_rate_by_source, firewall.BLOCK_RATE_BY_SOURCE_SQL),
    (firewall.host_normalization, firewall.HOST_NORMALIZATION_SQL),
    (firewall.conn_trace_validate, firewall.CONN_TRACE_VALIDATE_SQL),
    (firewall.blocked_sources_merge, firewall.BLOCKED_SOURCES_MERGE_SQL),
    (packets.top_tcp_fanout, packets.TOP_TCP_FANOUT_SQL),
    (packets.tcp_fanout, packets.TCP_FANOUT_SQL),
    (packets.destination_fanin, packets.DESTINATION_FANIN_SQL),
    (packets.host_pair_traffic, packets.HOST_PAIR_TRAFFIC_SQL),
    (packets.protocol_mix_by_source, packets.PROTOCOL_MIX_BY_SOURCE_SQL),
    (packets.traffic_per_minute, packets.TRAFFIC_PER_MINUTE_SQL),
    (packets.packet_trace_validate, packets.PACKET_TRACE_VALIDATE_SQL),
    (records.key_value_records, records.KEY_VALUE_RECORDS_SQL),
    (records.record_validation, records.RECORD_VALIDATION_SQL),
    (records.record_bucket_counts, records.RECORD_BUCKET_COUNTS_SQL),
    (records.sort_records, records.SORT_RECORDS_SQL),
    (checksums.file_checksums, checksums.FILE_CHECKSUMS_SQL),
    (checksums.whole_file_checksums, checksums.WHOLE_FILE_CHECKSUMS_SQL),
    (checksums.xor_byte_pairs, checksums.XOR_BYTE_PAIRS_SQL),
    (checksums.byte_range_extract, checksums.BYTE_RANGE_EXTRACT_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.top_bigrams, text.TOP_BIGRAMS_SQL),
    (text.bigram_counts_guarded, text.GUARDED_BIGRAM_COUNTS_SQL),
    (text.bigram_counts_adjacent, text.ADJACENT_BIGRAM_COUNTS_SQL),
    (text.word_frequencies, text.WORD_FREQUENCIES_SQL),
    (text.word_count_by_file, text.WORD_COUNT_BY_FILE_SQL),
    (text.normalized_lines, text.NORMALIZED_LINES_SQL),
    (text.whitespace_tokens, text.WHITESPACE_TOKENS_SQL),
    (text.non_empty_lines, text.NON_EMPTY_LINES_SQL),
    (text.next_word_table, text.NEXT_WORD_TABLE_SQL),
    (streams.stream_top_words, streams.STREAM_TOP_WORDS_SQL),
    (streams.stream_top_bigrams, streams.STREAM_TOP_BIGRAMS_SQL),
    (streams.stream_word_counts, text.WORD_FREQUENCIES_SQL),
    (streams.stream_bigram_counts, text.ADJACENT_BIGRAM_COUNTS_SQL),
    (streams.stream_daily_word_counts, streams.STREAM_DAILY_WORD_COUNTS_SQL),
    (streams.stream_daily_word_counts_bounded, streams.STREAM_DAILY_WORD_COUNTS_SQL),
    (streams.stream_line_ingest, streams.STREAM_LINE_INGEST_SQL),
    (streams.stream_firewall_log, firewall.FIREWALL_LOG_SQL),
    (streams.stream_blocked_sources, streams.STREAM_BLOCKED_SOURCES_SQL),
    (streams.stream_tcp_fanout, streams.STREAM_TCP_FANOUT_SQL),
    (streams.incremental_word_count_merge, text.WORD_FREQUENCIES_SQL),
    (census.top_states_by_land, census.TOP_STATES_BY_LAND_SQL),
    (census.state_land_totals, census.STATE_LAND_TOTALS_SQL),
    (census.state_summary, census.STATE_SUMMARY_SQL),
    (census.tracts_clean, census.TRACTS_CLEAN_SQL),
    (census.population_in_reach, census.POPULATION_IN_REACH_SQL),
    (repos.repo_records, repos.REPO_RECORDS_SQL),
    (repos.language_summary, repos.LANGUAGE_SUMMARY_SQL),
    (repos.repo_lines_validate, repos.REPO_LINES_VALIDATE_SQL),
    (repos.top_repos_per_language, repos.TOP_REPOS_PER_LANGUAGE_SQL),
    (repos.language_star_totals, repos.LANGUAGE_STAR_TOTALS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_duckdb_sql(spark, data_root, scale, fn, sql):
    base = os.path.join(data_root, scale)
    ok, msg = oracle.compare(fn(spark, base), sql, base)
    assert ok, msg
