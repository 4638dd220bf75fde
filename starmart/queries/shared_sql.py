"""Shared DuckDB SQL for common query inputs: plays, star schema tables and parsed source records."""

from starmart.warehouse.tables import STAGING_EVENTS, STAGING_SONGS, Field, Table

EVENT_COLUMNS = ", ".join(STAGING_EVENTS.columns)
SONG_COLUMNS = ", ".join(STAGING_SONGS.columns)

PLAYS_CTE = """
plays AS (
    SELECT *, epoch_ms(ts::BIGINT) AS start_time FROM staging_events WHERE page = 'NextSong' AND user_id IS NOT NULL
)"""


def build_star_ctes(
    events: str = "staging_events", songs: str = "staging_songs", strict: bool = False
) -> str:
    """Build CTEs for the star schema tables (without surrogate keys) and their unvalidated candidate rows.

    With ``strict``, a play's length must be within two seconds of the song's duration, and only the latest row
    for each user is kept.
    """
    valid_users = (
        "FROM user_candidates WHERE COLUMNS(*) IS NOT NULL AND strlen(gender) <= 1"
    )
    return f"""
fact_candidates AS (
    SELECT epoch_ms(e.ts::BIGINT) AS start_time, e.user_id, e.level, s.song_id, s.artist_id, e.session_id,
           e.location, e.user_agent
    FROM {events} e JOIN {songs} s ON s.title = e.song AND s.artist_name = e.artist
    WHERE e.page = 'NextSong' AND e.user_id IS NOT NULL {"AND abs(length - duration::DOUBLE) < 2" if strict else ""}
),
facts AS (
    FROM fact_candidates WHERE COLUMNS(*) IS NOT NULL AND strlen(location) <= 255 AND strlen(user_agent) <= 255
),
user_candidates AS (
    SELECT DISTINCT user_id, first_name, last_name, gender, level
    FROM {events} WHERE page = 'NextSong' AND user_id IS NOT NULL
),
users AS ({latest_users_sql(events) if strict else valid_users}),
song_candidates AS (SELECT song_id, title, artist_id, year, duration FROM {songs} WHERE song_id IS NOT NULL),
songs AS (FROM song_candidates WHERE COLUMNS(* EXCLUDE year) IS NOT NULL),
artist_candidates AS (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude AS latitude,
           artist_longitude AS longitude
    FROM {songs} WHERE artist_id IS NOT NULL
),
artists AS (FROM artist_candidates WHERE artist_name IS NOT NULL AND coalesce(strlen(artist_location), 0) <= 255),
times AS (
    SELECT t AS start_time, hour(t)::INT AS hour, day(t)::INT AS day, week(t)::INT AS week,
           month(t)::INT AS month, year(t)::INT AS year, dayofweek(t)::INT AS weekday
    FROM (SELECT DISTINCT epoch_ms(ts::BIGINT) AS t FROM {events} WHERE ts IS NOT NULL)
)"""


STAR_CTES = build_star_ctes()


def latest_users_sql(events: str) -> str:
    """Build SQL that selects each user's attributes from their latest valid play in ``events``."""
    return f"""
    SELECT user_id, first_name, last_name, gender, level, ts AS last_ts
    FROM {events}
    WHERE page = 'NextSong' AND COLUMNS(['user_id', 'first_name', 'last_name', 'level']) IS NOT NULL
      AND strlen(gender) <= 1
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY ts DESC NULLS LAST, first_name, last_name, gender, level) = 1"""


def parse_records_sql(table: Table, records_sql: str) -> str:
    """Build SQL that parses non-blank records into typed columns and an ``errors`` list.

    ``records_sql`` must provide the ``raw_record`` and ``paths`` columns.
    """

    def build_value_sql(field: Field) -> str:
        raw_col = f"text_{field.name}"
        if field.type == "string":
            return raw_col
        number_pattern = (
            r"[+-]?\d+"
            if field.type.endswith("int")
            else r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        )
        is_valid = f"regexp_full_match({raw_col}, '{number_pattern}') AND isfinite(try_cast({raw_col} AS DOUBLE))"
        return f"CASE WHEN {is_valid} THEN try_cast({raw_col} AS {field.type}) END"

    def build_error_sql(field: Field) -> str:
        raw_col = f"text_{field.name}"
        is_invalid = (
            f"strlen({raw_col}) > {field.width}"
            if field.width
            else f"{field.name} IS NULL AND {raw_col} <> ''"
        )
        reason = "too_wide" if field.width else "bad_number"
        return f"CASE WHEN {is_invalid} THEN {{column_name: '{field.name}', raw_value: {raw_col}, reason: '{reason}'}} END"

    extract_exprs = (
        f"doc ->> paths[{i}] AS text_{name}"
        for i, name in enumerate(table.columns, start=1)
    )
    return f"""
    SELECT *, CASE WHEN doc IS NULL THEN [{{column_name: NULL, raw_value: NULL, reason: 'malformed'}}]
                   ELSE [e FOR e IN [{", ".join(map(build_error_sql, table.fields))}] IF e IS NOT NULL] END AS errors
    FROM (
        SELECT *, {", ".join(f"{build_value_sql(field)} AS {field.name}" for field in table.fields)}
        FROM (
            SELECT *, {", ".join(extract_exprs)}
            FROM (
                SELECT *, CASE WHEN json_type(try_cast(raw_record AS JSON)) = 'OBJECT' THEN raw_record END AS doc
                FROM ({records_sql}) WHERE regexp_matches(raw_record, '[^ \\t\\r\\n]')
            )
        )
    )"""


_LOG_RECORDS_SQL = """
    SELECT file_path, line_no, modified_at, raw_line AS raw_record,
           (SELECT try_cast(raw_text AS JSON) ->> '$.jsonpaths[*]' FROM path_specs
            WHERE spec_name = 'events_current') AS paths
    FROM log_lines"""

_SONG_RECORDS_SQL = f"""
    SELECT file_path, 1::BIGINT AS line_no, modified_at, raw_text AS raw_record,
           {[f"$.{name}" for name in STAGING_SONGS.columns]} AS paths
    FROM song_files"""

DELIVERY_CTES = f"""
parsed_events AS ({parse_records_sql(STAGING_EVENTS, _LOG_RECORDS_SQL)}),
parsed_songs AS ({parse_records_sql(STAGING_SONGS, _SONG_RECORDS_SQL)}),
delivered_events AS (FROM parsed_events WHERE len(errors) = 0),
delivered_songs AS (FROM parsed_songs WHERE len(errors) = 0)"""
