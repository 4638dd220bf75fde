"""Data quality checks to run on incoming raw data before it is loaded."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    map_from_arrays,
    struct,
    substring,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from starmart.functions.columns import sum_or_zero
from starmart.functions.times import to_date
from starmart.operators.frames import filter_non_null, literal_frame, union_all
from starmart.operators.joins import find_duplicate_candidates
from starmart.plans.periods import TouchedDays
from starmart.sources.path_spec import PathSpec, PathSpecError
from starmart.sources.records import ACCEPTED, REJECTED, parse_records
from starmart.storage.scratch import materialize
from starmart.warehouse.tables import STAGING_EVENTS, Table

_SPEC_EVALUATION_SCHEMA = "spec_name string, usable boolean, accepted_count bigint, rejected_count bigint, null_count bigint"

# Maps a JSON value's first character to its type; any other character indicates a number.
_JSON_TYPES = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def evaluate_path_specs(
    records: DataFrame, table: Table, spec_texts: Mapping[str, str]
) -> DataFrame:
    """Dry-run each named spec and count accepted records, rejected records and null values. Nothing is written.

    A misordered spec produces rejected records, and one that references missing keys produces nulls. An invalid
    spec reads no data and has null counts.
    """
    evaluations, invalid_specs = [], []
    is_accepted = col("outcome") == ACCEPTED
    nulls_per_row = expr(" + ".join(f"int({name} IS NULL)" for name in table.columns))
    for name, text in spec_texts.items():
        try:
            spec = PathSpec.parse(table, text)
        except PathSpecError:
            invalid_specs.append((name, False, None, None, None))
            continue
        evaluation = parse_records(records, spec).agg(
            lit(name).alias("spec_name"),
            lit(True).alias("usable"),
            count_if(is_accepted).alias("accepted_count"),
            count_if(col("outcome") == REJECTED).alias("rejected_count"),
            sum_or_zero(when(is_accepted, nulls_per_row)).alias("null_count"),
        )
        evaluations.append(evaluation)
    return union_all(
        [
            literal_frame(records.sparkSession, invalid_specs, _SPEC_EVALUATION_SCHEMA),
            *evaluations,
        ]
    )


def profile_json_keys(records: DataFrame) -> DataFrame:
    """Count JSON object records per top-level key and value type, with the first and last delivery times."""
    json_fields = try_variant_get(
        try_parse_json("raw_record"), "$", "map<string,variant>"
    )
    key_values = records.select(
        "modified_at", explode(json_fields).alias("json_key", "value")
    )
    type_lookup = map_from_arrays(
        lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values()))
    )
    json_type = coalesce(
        try_element_at(type_lookup, substring(to_json("value"), 1, 1)), lit("number")
    )
    return key_values.groupBy("json_key", json_type.alias("json_type")).agg(
        count("*").alias("record_count"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    )


def measure_event_lateness(
    incoming_events: DataFrame, staged_events: DataFrame
) -> DataFrame:
    """Count incoming events, and how many of them are already staged, per delivery date and age in days.

    Both sides are deduplicated before the join, and only the incoming events' dates are read from staging.
    """
    delivery_date = col("modified_at").cast("date").alias("delivery_date")
    incoming_counts = materialize(
        filter_non_null(incoming_events, "ts")
        .groupBy(*STAGING_EVENTS.columns, delivery_date)
        .count()
    )
    # Use a struct as the join key because its fields are compared with null-safe equality.
    event_key = struct(*STAGING_EVENTS.columns).alias("event")
    same_day_events = staged_events.filter(
        TouchedDays.of(incoming_counts, "ts").cover("ts")
    )
    candidates = find_duplicate_candidates(
        same_day_events, incoming_counts.select(*STAGING_EVENTS.columns)
    )
    staged_keys = candidates.distinct().select(event_key, lit(True).alias("is_staged"))
    age_days = datediff("delivery_date", to_date("ts")).alias("age_days")
    return (
        incoming_counts.select(event_key, "delivery_date", age_days, "count")
        .join(staged_keys, "event", "left")
        .groupBy("delivery_date", "age_days")
        .agg(
            F.sum("count").alias("event_count"),
            sum_or_zero(when(col("is_staged"), col("count"))).alias("staged_count"),
        )
    )
