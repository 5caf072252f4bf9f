"""JSON Lines deliveries: envelope parsing with exact JSON types, and the line quarantine."""

from __future__ import annotations

from touchline.schemas import EVENT_LINE_SCHEMA
from touchline.sources.jsonl import parse_event_lines, quarantined_lines

# Lines are made up for the test, including deliberately broken ones.
LINES = [
    (1, '{"event_id": 3000000001, "event_type": "session_ping", "event_timestamp": 1731000000, "event_data": {"user_id": "u", "type": ""}}'),
    (2, '  {"event_type":"match","event_id":5,"event_timestamp":1731000001,"event_data":{"match_id":"m","home_goals_scored":3,"away_goals_scored":2.5,"x":null}}\r'),
    (3, '{"event_id": "7", "event_type": 8, "event_timestamp": 1.0, "event_data": "text"}'),
    (4, '{"event_id": 99999999999999999999, "event_data": [1, 2]}'),
    (5, "<html><body>502</body></html>"),
    (6, '{"event_id": 9, "event_type": '),
    (7, ""),
    (8, "   "),
    (9, "42"),
    (10, '{"event_id": 10, "event_type": "registration", "event_timestamp": 1731000002, "event_data": {"user_id": "\\u00e9t\\u00e9", "country": "DE"}}'),
    (11, '{"event_id": 11} trailing'),
    (12, '{"event_id": 12}{"event_id": 13}'),
    (13, '{"event_id": 12},{"event_id": 13}'),
    (14, '{"event_id": 12}] ['),
    (15, '{"event_id": 15, "event_data": {"home_goals_scored": 3.0, "away_goals_scored": 1, "x": null, "y": "a"}}'),
]


def _lines(spark):
    return spark.createDataFrame([("f.jsonl", n, text) for n, text in LINES], EVENT_LINE_SCHEMA)


def test_envelope_fields_take_exact_json_types(spark):
    rows = {r.line_no: r for r in parse_event_lines(_lines(spark)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 10, 15]
    assert (rows[1].event_id, rows[1].event_type, rows[1].event_timestamp) == (3000000001, "session_ping", 1731000000)
    assert rows[1].event_data == {"user_id": "u", "type": ""}
    assert rows[2].event_data == {"match_id": "m", "home_goals_scored": "3", "away_goals_scored": "2.5", "x": None}
    assert (rows[3].event_id, rows[3].event_type, rows[3].event_timestamp, rows[3].event_data) == (None, None, None, None)
    assert (rows[4].event_id, rows[4].event_data) == (None, None)
    assert rows[10].event_data["user_id"] == "été"
    assert rows[15].event_data == {"home_goals_scored": "3.0", "away_goals_scored": "1", "x": None, "y": "a"}


def test_bad_lines_go_to_quarantine_and_blank_lines_vanish(spark):
    bad = {r.line_no: r.line for r in quarantined_lines(_lines(spark)).collect()}
    assert sorted(bad) == [5, 6, 9, 11, 12, 13, 14]
    assert bad[5] == "<html><body>502</body></html>"


def test_deliveries_without_events_land_as_no_rows(spark, scratch):
    from touchline.plans.queries import event_log_jsonl_ingest

    for name, lines in {"empty": [], "blank": [("f.jsonl", 1, " \r")]}.items():
        spark.createDataFrame(lines, EVENT_LINE_SCHEMA).write.parquet(f"{scratch}/{name}/event_lines.parquet")
        assert event_log_jsonl_ingest(spark, f"{scratch}/{name}").collect() == []


def test_json_lines_files_read_with_fixed_schemas(spark, scratch):
    import os

    from touchline.sources.jsonl import read_jsonl_events
    from touchline.sources.tables import read_country_zones_jsonl

    events = os.path.join(scratch, "events.jsonl")
    with open(events, "w") as f:
        f.write("\n".join(text for _, text in LINES) + "\n")
    zones = os.path.join(scratch, "zones.jsonl")
    with open(zones, "w") as f:
        f.write('{"country": "US", "timezone": "America/New_York"}\n{"country": "JP", "timezone": "Asia/Tokyo"}\n')
    parsed = read_jsonl_events(spark, events).collect()
    assert sorted(r.event_id for r in parsed if r.event_id is not None) == [5, 10, 15, 3000000001]
    assert {tuple(r) for r in read_country_zones_jsonl(spark, zones).collect()} == {
        ("US", "America/New_York"),
        ("JP", "Asia/Tokyo"),
    }
