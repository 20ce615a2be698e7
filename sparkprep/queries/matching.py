"""Queries for fuzzy, phonetic, model-based and spatial matching, and for iterative graph traversal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkprep.audit import names
from sparkprep.audit.roster import resolve_management_chains
from sparkprep.operators import spatial
from sparkprep.queries.tables import load, load_log_and_roster
from sparkprep.workspace import new_schema


def _session_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "terminal_sessions").select("session_id", "lon", "lat")


def fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match subject names to senior staff names within an edit distance of two."""
    return names.match_names_by_edit_distance(*load_log_and_roster(spark, data_dir))


def phonetic_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match subject names to senior staff names phonetically."""
    return names.match_names_phonetically(*load_log_and_roster(spark, data_dir))


def learned_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match subject names to senior staff names with a model trained on labels derived from the log's tax IDs."""
    return names.match_names_by_model(
        *load_log_and_roster(spark, data_dir), f"{new_schema(spark, 'names')}.model"
    )


def learned_search_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match abbreviated and reordered names from the search screen to senior staff names with a trained model."""
    searches = load(spark, data_dir, "name_searches")
    roster = load(spark, data_dir, "roster")
    return names.match_names_by_model(
        searches, roster, f"{new_schema(spark, 'names')}.model"
    )


def iterate_match_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subject name spellings into connected components, linking names that are one edit apart."""
    return names.cluster_name_spellings(load(spark, data_dir, "access_log"))


def iterate_management_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employee's top-level manager and hierarchy depth, flagging chains that contain a cycle."""
    return resolve_management_chains(load(spark, data_dir, "roster"))


ITERATE_MANAGEMENT_CHAIN_SQL = """
WITH RECURSIVE links AS (
    SELECT lower(email) AS person, min(lower(manager_email)) FILTER (
        lower(manager_email) <> lower(email)
        AND lower(manager_email) IN (SELECT lower(email) FROM roster WHERE email <> '')) AS boss
    FROM roster WHERE email <> '' GROUP BY person),
below(person, top_email, depth) AS (
    SELECT person, person, 0 FROM links WHERE boss IS NULL
    UNION ALL SELECT links.person, top_email, depth + 1 FROM links JOIN below ON boss = below.person)
SELECT person AS email, top_email, depth, top_email IS NULL AS loops FROM links LEFT JOIN below USING (person)
"""


def spatial_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sessions to territories with a point-in-polygon join."""
    matched = spatial.spatial_match(
        _session_positions(spark, data_dir), load(spark, data_dir, "territories")
    )
    return matched.select("session_id", "territory_id", "territory_name")


SPATIAL_MATCH_SQL = """
WITH edges AS (
    SELECT territory_id, territory_name, unnest(vertices) AS a, unnest(vertices[2:] || vertices[:1]) AS b
    FROM territories
    WHERE len(vertices) >= 3 AND len([v FOR v IN vertices IF isfinite(v.x) AND isfinite(v.y)]) = len(vertices))
SELECT session_id, territory_id, territory_name
FROM terminal_sessions JOIN edges ON lat >= least(a.y, b.y) AND lat < greatest(a.y, b.y)
WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND lon < a.x + (b.x - a.x) * (lat - a.y) / (b.y - a.y)
GROUP BY ALL HAVING count(*) % 2 = 1
"""


def trade_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sessions within each branch's radius."""
    branches = load(spark, data_dir, "branches").select(
        "branch_id", "lon", "lat", "radius_km"
    )
    matched = spatial.trade_area(branches, _session_positions(spark, data_dir))
    return matched.select("branch_id", "session_id", "distance_km")


TRADE_AREA_SQL = """
SELECT b.branch_id, session_id,
       2 * 6371 * asin(sqrt(least(1, sin(radians(s.lat - b.lat) / 2) ^ 2
           + cos(radians(b.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - b.lon) / 2) ^ 2))) AS distance_km
FROM (FROM branches WHERE abs(lon) <= 180 AND abs(lat) <= 90 AND isfinite(radius_km)) b
JOIN (FROM terminal_sessions WHERE abs(lon) <= 180 AND abs(lat) <= 90) s
  ON s.lat BETWEEN b.lat - radius_km / 111 AND b.lat + radius_km / 111
WHERE distance_km <= radius_km
"""
