"""Property test: the landed-file parser against a plain-Python reading of the same rules.

All documents are generated for the test.
"""

import json
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fareweather.operators.weather import parse_landing
from tests.builders import landing

ABSENT = object()
EPOCH = datetime(1970, 1, 1)


def opt(values):
    return st.one_of(st.just(ABSENT), st.none(), values)


condition = st.fixed_dictionaries({}, optional={"main": st.sampled_from(["Rain", "Clear", " snow"]), "description": st.sampled_from(["x", "y"])})
doc = st.fixed_dictionaries(
    {},
    optional={
        "dt": st.one_of(st.none(), st.integers(1_640_995_200, 1_704_067_199)),
        "timestamp": st.one_of(st.none(), st.sampled_from(["2023-02-11 19:00:00", "2022-07-01 00:00:00", "not a time"])),
        "main": st.one_of(st.none(), st.fixed_dictionaries({}, optional={"temp": st.one_of(st.none(), st.floats(-20, 40, allow_nan=False)), "humidity": st.one_of(st.none(), st.integers(0, 100))})),
        "temp": st.floats(-20, 40, allow_nan=False),
        "temperature": st.floats(-20, 40, allow_nan=False),
        "humidity": st.integers(0, 100),
        "wind": st.fixed_dictionaries({}, optional={"speed": st.one_of(st.none(), st.floats(0, 30, allow_nan=False))}),
        "wind_speed": st.floats(0, 30, allow_nan=False),
        "weather": st.one_of(st.none(), st.lists(condition, max_size=2), condition),
        "weather_main": st.sampled_from(["Mist", "Snow"]),
        "weather_condition": st.sampled_from(["Fog", "Rain"]),
        "weather_description": st.sampled_from(["d1", "d2"]),
    },
)
body = st.one_of(
    doc.map(json.dumps),
    doc.map(lambda d: json.dumps(d, indent=2)),
    st.sampled_from(["", "{}", "[1, 2]", '{"dt": 16', "null", "  \n"]),
)


def _first(d, paths, default):
    for path in paths:
        cur, ok = d, True
        for key in path:
            if isinstance(cur, dict) and key in cur:
                cur = cur[key]
            else:
                ok = False
                break
        if ok:
            return cur
    return default


def expected(text):
    try:
        d = json.loads(text)
    except ValueError:
        return None
    if not isinstance(d, dict):
        return None
    time = None
    if d.get("dt") is not None:
        time = EPOCH + timedelta(seconds=d["dt"])
    elif isinstance(d.get("timestamp"), str):
        try:
            time = datetime.strptime(d["timestamp"], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            time = None
    if time is None:
        return None
    if "weather" in d:
        w = d["weather"]
        elem = (w[0] if w else None) if isinstance(w, list) else w
        cond = elem.get("main") if isinstance(elem, dict) else None
        desc = elem.get("description") if isinstance(elem, dict) else None
    else:
        cond = _first(d, [("weather_main",), ("weather_condition",)], "Unknown")
        desc = _first(d, [("weather_description",)], "Unknown")
    temp = _first(d, [("main", "temp"), ("temp",), ("temperature",)], 0.0)
    hum = _first(d, [("main", "humidity"), ("humidity",)], 0)
    wind = _first(d, [("wind", "speed"), ("wind_speed",)], 0.0)
    return (time, None if temp is None else round(float(temp), 9), hum, None if wind is None else round(float(wind), 9), cond, desc)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bodies=st.lists(body, min_size=1, max_size=40))
def test_parser_matches_plain_python(spark, bodies):
    rows = [(f"k{i}", datetime(2024, 1, 1) + timedelta(seconds=i), 1, b) for i, b in enumerate(bodies)]
    got = {
        r["object_key"]: r
        for r in parse_landing(landing(spark, rows)).collect()
    }
    for key, _, _, text in rows:
        r = got[key]
        want = expected(text)
        if want is None:
            assert not r["_loadable"], text
            continue
        assert r["_loadable"], text
        actual = (
            r["timestamp"],
            None if r["temperature"] is None else round(r["temperature"], 9),
            r["humidity"],
            None if r["wind_speed"] is None else round(r["wind_speed"], 9),
            r["weather_condition"],
            r["weather_description"],
        )
        assert actual == want, text
