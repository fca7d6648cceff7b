"""Parsing and validation of run requests, whose JSON body specifies a project and report week."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesgap.sources.schemas import require_columns

ACCEPTED = "accepted"

# By default, Spark's parser accepts single quotes and NaN, which are not valid JSON.
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_ISO_DATE_PATTERN = r"r'\A(?!0000)\d{4}-\d{2}-\d{2}\z'"


def _parse_json(json_expr: str, schema: str) -> str:
    return f"from_json({json_expr}, '{schema}', {_STRICT_JSON_OPTIONS})"


def _string_field(name: str) -> str:
    """Return SQL extracting a top-level body field if it is a string. VARIANT distinguishes ``"41"`` from ``41``."""
    variant_expr = f"{_parse_json('body', f'{name} VARIANT')}.{name}"
    return f"CASE WHEN well_formed AND schema_of_variant({variant_expr}) = 'STRING' THEN envelope.body.{name} END"


def validate_requests(run_requests: DataFrame) -> DataFrame:
    """Return each request's project, start date and ``status`` (``accepted`` or the first validation error)."""
    requests_df = require_columns(run_requests, ["request_id", "body"], "run_requests")
    # The parser ignores trailing content after the first JSON value. Wrap the body in both an object
    # and an array: only a body containing exactly one value parses in both forms.
    wrapped_body = """concat('{"body": ', body, '}')"""
    envelope_schema = (
        "body STRUCT<projectId STRING, startDate STRING>, _corrupt_record STRING"
    )
    parsed_df = requests_df.selectExpr(
        "*",
        f"{_parse_json(wrapped_body, envelope_schema)} AS envelope",
        """envelope.body IS NOT NULL AND envelope._corrupt_record IS NULL
           AND json_array_length(concat('[', body, ']')) <=> 1 AS well_formed""",
    )
    fields_df = parsed_df.selectExpr(
        "*",
        f"nullif({_string_field('projectId')}, '') AS project_id",
        f"try_cast(regexp_substr({_string_field('startDate')}, {_ISO_DATE_PATTERN}) AS DATE) AS start_date",
    )
    return fields_df.selectExpr(
        "request_id",
        "project_id",
        "start_date",
        f"""CASE WHEN NOT well_formed THEN 'bad_body'
                 WHEN project_id IS NULL THEN 'no_project'
                 WHEN envelope.body.startDate IS NULL THEN 'no_start_date'
                 WHEN start_date IS NULL THEN 'bad_start_date'
                 ELSE '{ACCEPTED}' END AS status""",
    )
