"""Parse raw JSON into typed columns and report validation errors for each rejected record.

The whole record is rejected if it is not a JSON object, if a string exceeds its column width, or if a numeric
column receives a non-numeric value, a fraction its type cannot hold or an out-of-range value. Numbers may be
quoted. A missing key or JSON null becomes null, as does ``""`` in a numeric column. Keys are case-sensitive,
and unmapped keys are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, from_json, inline, isnotnull, when

from starmart.functions.text import is_blank
from starmart.sources.path_spec import PathSpec
from starmart.warehouse.tables import Field

ACCEPTED = "accepted"
REJECTED = "rejected"
BLANK = "blank"

# Paths cannot contain hyphens, so this name never collides with a mapped key.
_CORRUPT_RECORD_COLUMN = "unreadable-record"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Spark's casts also accept Java formats such as '1d', '0x1p3' and 'NaN', which are invalid here.
_NUMBER_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,4})?$"
_JAVA_EXPONENT_PATTERN = "^-?[0-9][.][0-9]+E-?[0-9]+$"


def parse_records(records: DataFrame, spec: PathSpec) -> DataFrame:
    """Parse ``raw_record`` once and add the table's columns, an ``outcome`` and an array of ``errors``.

    The outcome is ``ACCEPTED``, ``REJECTED`` or ``BLANK``. Only rejected records have errors and keep their
    raw text. All other columns of ``records`` pass through.
    """
    fields = spec.table.fields
    typed_df = _extract_text(records, spec).selectExpr(
        "*", *(f"{_cast_sql(f)} AS {f.name}" for f in fields)
    )
    validation_sql = f"""
        CASE WHEN _blank THEN named_struct('outcome', '{BLANK}', 'errors', NULL)
             WHEN _malformed OR {" OR ".join(map(_is_invalid_sql, fields))}
                 THEN named_struct('outcome', '{REJECTED}', 'errors', {_errors_sql(fields)})
             ELSE named_struct('outcome', '{ACCEPTED}', 'errors', NULL) END"""
    return typed_df.select("*", _expand_struct_once(expr(validation_sql))).select(
        *(name for name in records.columns if name != "raw_record"),
        *spec.table.columns,
        "outcome",
        "errors",
        when(col("outcome") == REJECTED, col("raw_record")).alias("raw_record"),
    )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return parsed_df.filter(col("outcome") == ACCEPTED).drop(
        "outcome", "errors", "raw_record"
    )


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the records that failed validation."""
    return parsed_df.filter(col("outcome") == REJECTED)


def _extract_text(records: DataFrame, spec: PathSpec) -> DataFrame:
    """Extract each column's JSON value as a string, and add the ``_blank`` and ``_malformed`` flags.

    Parsing values as strings is several times faster than as variants, but round-trips fractional numbers through
    a double. Keys that map to a decimal column or have a nested path are therefore parsed as variants.
    """
    field_paths = [
        (field, path.split(".")[1:])
        for field, path in zip(spec.table.fields, spec.paths, strict=True)
    ]
    variant_keys = {
        keys[0]
        for field, keys in field_paths
        if len(keys) > 1 or field.type.startswith("decimal")
    }
    aliases = {
        key: f"_value_{i}"
        for i, key in enumerate(dict.fromkeys(keys[0] for _, keys in field_paths))
    }
    schema = ", ".join(
        f"`{key}` {'variant' if key in variant_keys else 'string'}"
        for key in [*aliases, _CORRUPT_RECORD_COLUMN]
    )

    def build_extract_sql(field: Field, key: str, *nested_keys: str) -> str:
        value_col = aliases[key]
        if key in variant_keys:
            return f"try_variant_get({value_col}, '{'.'.join(['$', *nested_keys])}', 'string')"
        if field.type != "string":
            return value_col
        # Very large or small floats come back in scientific notation (1.5E12). This is rare, so reparse the record.
        reparse_sql = f"coalesce(try_variant_get(try_parse_json(raw_record), '$.{key}', 'string'), {value_col})"
        return f"IF({value_col} RLIKE '{_JAVA_EXPONENT_PATTERN}', {reparse_sql}, {value_col})"

    json_values = _expand_struct_once(
        from_json("raw_record", schema, _STRICT_JSON_OPTIONS)
    ).alias(*aliases.values(), "_unreadable")
    return records.select("*", json_values).select(
        *records.columns,
        is_blank("raw_record").alias("_blank"),
        isnotnull("_unreadable").alias("_malformed"),
        *(
            expr(f"{build_extract_sql(field, *keys)} AS {_text_column_name(field)}")
            for field, keys in field_paths
        ),
    )


def _expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct into columns. The generator stops downstream filters from re-evaluating it."""
    return inline(array(struct))


def _text_column_name(field: Field) -> str:
    return f"_text_{field.name}"


def _cast_sql(field: Field) -> str:
    """Build SQL that casts the field's text to its type, or null on failure. Decimals are rounded half up."""
    text_col = _text_column_name(field)
    if field.type == "string":
        return text_col
    cast_expr = f"try_cast({text_col} AS {field.type})"
    if field.type in ("int", "bigint"):
        return cast_expr
    finite_check = (
        f" AND abs({cast_expr}) < double('inf')" if field.type == "double" else ""
    )
    return f"IF({text_col} RLIKE '{_NUMBER_PATTERN}'{finite_check}, {cast_expr}, NULL)"


def _is_invalid_sql(field: Field) -> str:
    if field.type != "string":
        return (
            f"({field.name} IS NULL AND coalesce({_text_column_name(field)}, '') != '')"
        )
    return (
        f"coalesce(octet_length({field.name}) > {field.width}, false)"
        if field.width
        else "false"
    )


def _errors_sql(fields: tuple[Field, ...]) -> str:
    def build_error_struct(column: str, value: str, reason: str) -> str:
        return f"named_struct('column_name', {column}, 'raw_value', {value}, 'reason', '{reason}')"

    def build_column_error(field: Field) -> str:
        reason = "too_wide" if field.type == "string" else "bad_number"
        return f"IF({_is_invalid_sql(field)}, {build_error_struct(repr(field.name), _text_column_name(field), reason)}, NULL)"

    malformed_error = build_error_struct("string(NULL)", "string(NULL)", "malformed")
    return f"IF(_malformed, array({malformed_error}), array_compact(array({', '.join(map(build_column_error, fields))})))"
