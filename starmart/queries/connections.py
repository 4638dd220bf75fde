"""Graph and similarity analytics on songs, artists and listeners."""

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import affinity
from starmart.analytics.catalogue import resolve_artist_identities
from starmart.analytics.sessions import (
    compute_track_pagerank,
    compute_transition_probabilities,
)
from starmart.queries.common import (
    read_staged_events,
    read_staged_songs,
    build_staged_star,
)
from starmart.queries.shared_sql import PLAYS_CTE, STAR_CTES


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute song-to-song transition probabilities within sessions, as a basis for autoplay."""
    return compute_transition_probabilities(read_staged_events(spark, data_dir))


SONG_TRANSITIONS_SQL = f"""
WITH {PLAYS_CTE},
steps AS (
    SELECT artist AS from_artist, song AS from_song, lead(artist) OVER in_order AS to_artist,
           lead(song) OVER in_order AS to_song
    FROM (SELECT DISTINCT user_id, session_id, ts, artist, song FROM plays) WHERE COLUMNS(*) IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id, session_id ORDER BY ts, artist, song)
)
SELECT *, transition_count / sum(transition_count) OVER (PARTITION BY from_artist, from_song) AS probability
FROM (SELECT *, count(*) AS transition_count FROM steps WHERE to_song IS NOT NULL GROUP BY ALL)"""


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's PageRank in the song-to-song transition graph."""
    return compute_track_pagerank(read_staged_events(spark, data_dir))


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top five related artists by Jaccard similarity of sessions, to adjust for popularity."""
    return affinity.find_similar_artists(read_staged_events(spark, data_dir))


RELATED_ARTISTS_SQL = f"""
WITH {PLAYS_CTE},
heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS n
    FROM (SELECT DISTINCT user_id, session_id, artist FROM plays) WHERE COLUMNS(*) IS NOT NULL
),
pairs AS (
    SELECT a.artist, b.artist AS related_artist, count(*) AS shared_sessions,
           count(*) / (a.n + b.n - count(*)) AS similarity
    FROM heard a JOIN heard b USING (user_id, session_id) WHERE a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.n, b.n HAVING count(*) >= 2
)
SELECT artist, (row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, related_artist))::INT AS position,
       related_artist, shared_sessions, similarity
FROM pairs QUALIFY position <= 5"""


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-occurring artists as a proxy for genre, which the catalogue lacks."""
    return affinity.find_artist_communities(read_staged_events(spark, data_dir))


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artist ids connected by shared names to identify potential duplicate artists."""
    return resolve_artist_identities(read_staged_songs(spark, data_dir))


ARTIST_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE credits AS (SELECT DISTINCT artist_id, artist_name FROM staging_songs WHERE artist_id IS NOT NULL),
links AS (
    SELECT a.artist_id AS here, b.artist_id AS there
    FROM credits a JOIN credits b USING (artist_name) WHERE artist_name <> ''
),
reach(artist_id, other) AS (
    SELECT artist_id, artist_id FROM credits UNION SELECT artist_id, there FROM reach JOIN links ON here = other
)
SELECT artist_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL"""


def frequent_song_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three songs played in the same session, as playlist candidates."""
    return affinity.find_frequent_song_sets(build_staged_star(spark, data_dir))


FREQUENT_SONG_SETS_SQL = f"""
WITH {STAR_CTES},
members AS (SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, session_id) AS basket, song_id FROM facts),
totals AS (SELECT max(basket) AS baskets, greatest(5, baskets / 1000) AS needed FROM members),
common AS (FROM members QUALIFY count(*) OVER (PARTITION BY song_id) >= (SELECT needed FROM totals)),
pairs AS (
    SELECT basket, a.song_id AS song_a, b.song_id AS song_b
    FROM common a JOIN common b USING (basket) WHERE a.song_id < b.song_id
    QUALIFY count(*) OVER (PARTITION BY song_a, song_b) >= (SELECT needed FROM totals)
)
SELECT *, count(*) AS session_count, count(*) / (SELECT baskets FROM totals) AS support
FROM (
    SELECT song_a, song_b, song_id AS song_c FROM pairs JOIN common USING (basket) WHERE song_b < song_id
    UNION ALL SELECT song_a, song_b, NULL FROM pairs
)
GROUP BY song_a, song_b, song_c HAVING count(*) >= (SELECT needed FROM totals)"""


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of users whose sets of played tracks have a high Jaccard similarity."""
    return affinity.find_similar_listeners(read_staged_events(spark, data_dir))


SIMILAR_LISTENERS_SQL = f"""
WITH {PLAYS_CTE},
heard AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n
    FROM (SELECT DISTINCT user_id, artist, song FROM plays) WHERE COLUMNS(*) IS NOT NULL QUALIFY n >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_tracks,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM heard a JOIN heard b USING (artist, song) WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n, b.n HAVING similarity >= 0.5"""
