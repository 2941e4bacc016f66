"""Brute-force DuckDB reference queries for the final results of the track point streaming jobs."""

from sightline.plans.common_sql import build_query

STREAM_TRACK_VISIBILITY = build_query(
    """SELECT point_id, track_id, count(face) AS faces_in_range, count(face) FILTER (NOT los_hidden) AS seen_faces,
        count(DISTINCT box_id) FILTER (NOT los_hidden) AS seen_boxes
    FROM timed_points LEFT JOIN close_verdicts USING (point_id, track_id) GROUP BY ALL"""
)

STREAM_CURRENT_VIEW = build_query(
    """SELECT track_id, point_id, recorded_at, box_id, face, NOT los_hidden AS visible FROM close_verdicts
        WHERE micros_after IS NULL"""
)

STREAM_BOX_VIEWS_HOURLY = build_query(
    """SELECT box_id, to_timestamp(floor(epoch(recorded_at) / 3600) * 3600) AS hour_start,
        count(DISTINCT point_id) AS point_count, count(DISTINCT track_id) AS track_count
    FROM close_verdicts WHERE NOT los_hidden GROUP BY ALL"""
)
