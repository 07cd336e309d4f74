"""Table grain and column descriptions, stored as table metadata."""

MODELS = {
    "raw": "One row per request as it stood when fetched, as untyped text; requests may repeat.",
    "staging": "One row per raw row, typed, with its closure, lateness, duration and location.",
    "mart_hourly_detail": "One row per creation hour, borough, agency, complaint type and status.",
    "mart_daily_borough": "One row per creation day and borough, with its volume and closure.",
    "mart_complaint_type": "One row per complaint type, with its volume, reach and closure.",
    "mart_agency_performance": "One row per agency code and name, with its volume and closure.",
    "mart_daily_geography": (
        "One row per creation day, borough, district, board, agency and complaint type; "
        "blank labels are UNKNOWN."
    ),
}

_REQUEST_COLUMNS = {
    "unique_key": "The number that the source gave the request.",
    "created_date": "When the request was made, as the source's text in local time.",
    "closed_date": "When the request was closed, as the source's text; blank while it is open.",
    "agency": "The code of the office that responds.",
    "agency_name": "The full name of the office that responds.",
    "complaint_type": "The kind of problem reported.",
    "descriptor": "A short detail of the problem.",
    "location_type": "The kind of place where the problem is.",
    "incident_zip": "The postal code of the place, with any leading zeros.",
    "city": "The postal town of the place.",
    "status": "The workflow state that the source shows, which may contradict the closing date.",
    "due_date": "The deadline for closing the request, as the source's text; many have none.",
    "resolution_description": "The responding office's free-text note on the outcome.",
    "resolution_action_updated_date": "When the office last acted, as the source's text.",
    "community_board": "The community board in whose area the place lies.",
    "council_district": "The council district in which the place lies.",
    "police_precinct": "The police precinct in which the place lies.",
    "borough": "The borough in which the place lies; trimmed and upper-cased from staging on.",
    "open_data_channel_type": "How the request came in, such as by phone or online.",
    "latitude": "How far north the place lies, in decimal degrees.",
    "longitude": "How far east the place lies, in decimal degrees.",
    "ingested_at": "When the row was fetched from the source, as text in UTC.",
    "created_datetime": "When the request was made; null if the raw text is no valid time.",
    "closed_datetime": "When the request was closed; null if the raw text is no valid time.",
    "due_datetime": "The deadline for closing; null if the raw text is no valid time.",
    "resolution_action_updated_datetime": "When the office last acted, if that is a valid time.",
    "is_closed": "Whether the raw closing date holds any text, whatever the status says.",
    "has_valid_coordinates": "Whether the point lies in the city's box; null if it is unreadable.",
    "days_to_close": "Clock hours crossed from creation to closure, over 24; null if closed first.",
    "is_late": "Whether closure came strictly after the deadline; null without either time.",
}
_MART_COLUMNS = {
    **_REQUEST_COLUMNS,
    "created_date": "The calendar day on which the counted requests were made.",
    "created_hour": "The start of the clock hour in which the counted requests were made.",
    "request_count": "The rows with a valid creation time, repeats included.",
    "closed_request_count": "The counted rows that have a closing date.",
    "open_request_count": "The counted rows without a closing date.",
    "late_request_count": "The counted rows that were closed after their deadline.",
    "valid_coordinate_count": "The counted rows whose point lies in the city.",
    "borough_count": "How many different boroughs the counted rows name.",
    "agency_count": "How many different agency codes the counted rows name.",
    "complaint_type_count": "How many different complaint types the counted rows name.",
    "avg_days_to_close": "The mean days to close of the rows that have a duration.",
    "median_days_to_close": "The exact median days to close, never interpolated.",
    "p90_days_to_close": "The days within which nine in ten of the timed rows were closed.",
    "request_share": "This row's part of all counted rows, from 0 to 1.",
    "closed_request_share": "Closed rows over all counted rows.",
    "late_closed_request_share": "Late rows over all closed ones, with or without a deadline.",
}


def column_descriptions(model: str | None) -> dict[str, str]:
    """Return descriptions of the columns a model may have, or an empty dict if not in `MODELS`."""
    if model not in MODELS:
        return {}
    return _MART_COLUMNS if model.startswith("mart_") else _REQUEST_COLUMNS
