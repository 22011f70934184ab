"""Column expressions: record times, correlation keys, paths and record rendering."""

from replaywatch.functions.columns import (
    correlation_key,
    from_millis,
    json_string,
    millis,
    process_prefix,
    render_value,
    request_path,
    response_body,
    utc_date,
    utc_hour,
    utc_hour_of_day,
)
