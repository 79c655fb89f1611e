"""Physical plans: built-in batch queries stay inside the JVM, and scans read only the columns
they need."""

import pytest

from shoal.plans import fish, keyed, markers, ranking, records, sequence, topics, words

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = [
    fish.fish_line_validation, fish.multi_stream_routes, fish.first_route_window_sum,
    fish.fish_state_lines, fish.second_route_running_max, fish.second_route_latest_max,
    fish.third_route_running_fold, fish.third_route_latest_fold, fish.third_route_running_max,
    fish.third_route_running_max_by, fish.third_route_latest_max_by,
    fish.third_route_window_reduce, fish.third_route_window_reduce_doubling,
    fish.third_route_window_cascade, fish.third_route_window_cascade_doubling,
    fish.dozens_window_join, fish.dozens_join_pair_counts, fish.fish_window_count,
    fish.fish_window_sum, fish.route_window_counts, fish.late_fish_window_counts,
    fish.fish_rejection_summary,
    words.word_count, words.document_word_count, words.word_count_per_file,
    words.stream_word_pairs, words.stream_word_totals, words.stream_word_window_counts,
    words.word_count_table_sink, keyed.keyed_line_validation, keyed.keyed_averages,
    keyed.keyed_averages_open_state, markers.marker_line_validation, markers.marker_segments,
    markers.marker_open_buffer, markers.channel_marker_segments,
    markers.channel_marker_open_buffers, sequence.sequence_window_counts,
    sequence.sequence_running_total, sequence.sequence_replay_audit, topics.message_counts,
    topics.topic_record_scan, topics.partition_fetch, topics.topic_publish,
    topics.partition_placement_audit, topics.name_string_hash,
    topics.topic_consumer_positions, topics.topic_partition_window_counts,
    topics.topic_duplicate_deliveries, topics.topic_latest_values, fish.fish_delay_profile,
    fish.fish_validation_quarantine, fish.multi_stream_printed_results,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", JVM_ONLY, ids=lambda q: q.__name__)
def test_no_python_in_builtin_queries(spark, tiny, query):
    plan = _plan(query(spark, tiny))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_record_codec_is_the_python_part(spark, tiny):
    assert "MapInArrow" in _plan(records.record_decode(spark, tiny))


def test_scans_read_only_needed_columns(spark, tiny):
    plan = _plan(words.word_count(spark, tiny))
    assert "ReadSchema: struct<line:string>" in plan
    plan = _plan(topics.message_counts(spark, tiny))
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    assert "EqualTo(topic,tank-notes)" in pushed
    assert "key" not in plan.split("ReadSchema: ")[1].split(">")[0]


def test_page_rank_keeps_python_out(spark, tiny):
    ranks = ranking.page_rank(spark, tiny, iterations=1)
    assert not [n for n in PYTHON_NODES if n in _plan(ranks)]
