"""Numbers of a JSON Lines payload keep the text they have in the line."""

from __future__ import annotations

from touchline.schemas import EVENT_LINE_SCHEMA
from touchline.sources.jsonl import parse_event_lines


def test_numbers_are_kept_as_written(spark):
    # Made-up lines; the last one holds numbers and escaped quotes within text.
    numbers = ["2.50", "1e2", "-0", "0.1000000000000000055", "3.0", "3", "-12", "1E+3", "12345678901234567890123456789012345678901234567890"]
    lines = [f'{{"event_id": 1, "event_data": {{"a" : {n}, "b":"x", "c": null,"d":{n}}}}}' for n in numbers]
    lines.append(r'{"event_id": 2.5, "event_data": {"log": "a\": 2.50, \\", "n": 2.50, "long": "' + "x: 1.0 \\\\ " * 20_000 + '"}}')
    rows = parse_event_lines(spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], EVENT_LINE_SCHEMA)).orderBy("line_no").collect()
    assert [r.event_data for r in rows[:-1]] == [{"a": n, "b": "x", "c": None, "d": n} for n in numbers]
    assert rows[-1].event_id is None
    assert rows[-1].event_data == {"log": 'a": 2.50, \\', "n": "2.50", "long": "x: 1.0 \\ " * 20_000}
