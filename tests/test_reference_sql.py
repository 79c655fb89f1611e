"""Every query that has reference SQL returns exactly what DuckDB returns for that SQL over
the same tables, at scale 0.01 and on the small table copy with nulls and repeated rows."""

import math
import os

import duckdb
import pandas as pd
import pytest

from shoal.plans import fish, held, keyed, markers, sequence, topics, words

CASES = {
    "fish_line_validation": (fish.fish_line_validation, fish.FISH_LINE_VALIDATION_SQL),
    "multi_stream_routes": (fish.multi_stream_routes, fish.MULTI_STREAM_ROUTES_SQL),
    "fish_rejection_summary": (fish.fish_rejection_summary, fish.FISH_REJECTION_SUMMARY_SQL),
    "first_route_window_sum": (fish.first_route_window_sum, fish.FIRST_ROUTE_WINDOW_SUM_SQL),
    "fish_state_lines": (fish.fish_state_lines, fish.FISH_STATE_LINES_SQL),
    "second_route_running_max": (fish.second_route_running_max,
                                 fish.SECOND_ROUTE_RUNNING_MAX_SQL),
    "second_route_latest_max": (fish.second_route_latest_max, fish.SECOND_ROUTE_LATEST_MAX_SQL),
    "third_route_running_fold": (fish.third_route_running_fold,
                                 fish.THIRD_ROUTE_RUNNING_FOLD_SQL),
    "third_route_latest_fold": (fish.third_route_latest_fold, fish.THIRD_ROUTE_LATEST_FOLD_SQL),
    "third_route_running_max": (fish.third_route_running_max, fish.THIRD_ROUTE_RUNNING_MAX_SQL),
    "third_route_running_max_by": (fish.third_route_running_max_by,
                                   fish.THIRD_ROUTE_RUNNING_MAX_BY_SQL),
    "third_route_latest_max_by": (fish.third_route_latest_max_by,
                                  fish.THIRD_ROUTE_LATEST_MAX_BY_SQL),
    "third_route_window_reduce": (fish.third_route_window_reduce,
                                  fish.THIRD_ROUTE_WINDOW_REDUCE_SQL),
    "third_route_window_cascade": (fish.third_route_window_cascade,
                                   fish.THIRD_ROUTE_WINDOW_CASCADE_SQL),
    "dozens_window_join": (fish.dozens_window_join, fish.DOZENS_WINDOW_JOIN_SQL),
    "dozens_join_pair_counts": (fish.dozens_join_pair_counts, fish.DOZENS_JOIN_PAIR_COUNTS_SQL),
    "fish_window_count": (fish.fish_window_count, fish.FISH_WINDOW_COUNT_SQL),
    "fish_window_sum": (fish.fish_window_sum, fish.FISH_WINDOW_SUM_SQL),
    "route_window_counts": (fish.route_window_counts, fish.ROUTE_WINDOW_COUNTS_SQL),
    "late_fish_window_counts": (fish.late_fish_window_counts, fish.LATE_FISH_WINDOW_COUNTS_SQL),
    "late_fish_rows": (fish.late_fish_rows, fish.LATE_FISH_ROWS_SQL),
    "stopped_job_state": (held.stopped_job_state, held.STOPPED_JOB_STATE_SQL),
    "file_keywords": (words.file_keywords, words.FILE_KEYWORDS_SQL),
    "word_count": (words.word_count, words.WORD_COUNT_SQL),
    "document_word_count": (words.document_word_count, words.DOCUMENT_WORD_COUNT_SQL),
    "word_count_per_file": (words.word_count_per_file, words.WORD_COUNT_PER_FILE_SQL),
    "stream_word_totals": (words.stream_word_totals, words.STREAM_WORD_TOTALS_SQL),
    "stream_word_window_counts": (words.stream_word_window_counts,
                                  words.STREAM_WORD_WINDOW_COUNTS_SQL),
    "word_count_table_sink": (words.word_count_table_sink, words.WORD_COUNT_TABLE_SINK_SQL),
    "keyed_line_validation": (keyed.keyed_line_validation, keyed.KEYED_LINE_VALIDATION_SQL),
    "keyed_averages": (keyed.keyed_averages, keyed.KEYED_AVERAGES_SQL),
    "keyed_averages_open_state": (keyed.keyed_averages_open_state,
                                  keyed.KEYED_AVERAGES_OPEN_STATE_SQL),
    "marker_line_validation": (markers.marker_line_validation,
                               markers.MARKER_LINE_VALIDATION_SQL),
    "marker_segments": (markers.marker_segments, markers.MARKER_SEGMENTS_SQL),
    "marker_open_buffer": (markers.marker_open_buffer, markers.MARKER_OPEN_BUFFER_SQL),
    "channel_marker_segments": (markers.channel_marker_segments,
                                markers.CHANNEL_MARKER_SEGMENTS_SQL),
    "channel_marker_open_buffers": (markers.channel_marker_open_buffers,
                                    markers.CHANNEL_MARKER_OPEN_BUFFERS_SQL),
    "sequence_window_counts": (sequence.sequence_window_counts,
                               sequence.SEQUENCE_WINDOW_COUNTS_SQL),
    "sequence_running_total": (sequence.sequence_running_total,
                               sequence.SEQUENCE_RUNNING_TOTAL_SQL),
    "sequence_replay_audit": (sequence.sequence_replay_audit, sequence.SEQUENCE_REPLAY_AUDIT_SQL),
    "topic_consumer_positions": (topics.topic_consumer_positions,
                                 topics.TOPIC_CONSUMER_POSITIONS_SQL),
    "topic_duplicate_deliveries": (topics.topic_duplicate_deliveries,
                                   topics.TOPIC_DUPLICATE_DELIVERIES_SQL),
    "topic_partition_window_counts": (topics.topic_partition_window_counts,
                                      topics.TOPIC_PARTITION_WINDOW_COUNTS_SQL),
}


def _value(v):
    if isinstance(v, pd.Timestamp) or isinstance(v, __import__("datetime").datetime):
        v = pd.Timestamp(v)
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).value
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted(v.asDict().items()))
    return v


def _rows(records):
    return sorted((tuple(_value(v) for v in r) for r in records), key=repr)


def _duckdb(base):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base}/{f}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    base = os.path.join(data_root, request.param)
    return base, _duckdb(base)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, dataset, name):
    base, con = dataset
    query, sql = CASES[name]
    got = query(spark, base)
    expected = con.execute(sql)
    assert [d[0] for d in expected.description] == got.columns
    assert _rows(r for r in got.collect()) == _rows(expected.fetchall())
