"""Render-then-parse round trips of combined-format lines built from random fields."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyspark.functions.logline import MONTH_ABBREVIATIONS
from tallyspark.operators import logs

_PLAIN = st.text(alphabet="abcXYZ019 /?=&%:;()-_.,*'", min_size=0, max_size=30)
# Quoted text: plain pieces and backslash escapes, never ending in a lone backslash.
_QUOTED = st.lists(st.one_of(_PLAIN, st.just('\\"'), st.just("\\\\")), max_size=5).map("".join)
_TOKEN = st.text(alphabet="abc019.:-_", min_size=1, max_size=12)


@st.composite
def records(draw):
    local = draw(st.datetimes(min_value=datetime.datetime(1990, 1, 1), max_value=datetime.datetime(2030, 12, 31)))
    local = local.replace(microsecond=0)
    sign = draw(st.sampled_from("+-"))
    off_h, off_m = draw(st.integers(0, 14)), draw(st.sampled_from([0, 30, 45]))
    request = draw(st.one_of(_QUOTED, st.builds(lambda m, u, p: f"{m} {u} {p}", _TOKEN, _TOKEN, _TOKEN)))
    pair = draw(st.one_of(st.none(), st.tuples(_QUOTED, _QUOTED)))
    return {
        "ip": draw(st.one_of(st.ip_addresses(v=4).map(str), st.ip_addresses(v=6).map(str), _TOKEN)),
        "identity": draw(st.one_of(st.just("-"), _TOKEN)),
        "auth_user": draw(st.one_of(st.just("-"), _TOKEN)),
        "local": local, "sign": sign, "off_h": off_h, "off_m": off_m,
        "request": request,
        "status": draw(st.one_of(st.just("-"), st.integers(100, 599).map(str))),
        "size": draw(st.one_of(st.just("-"), st.integers(0, 10**12).map(str))),
        "pair": pair,
        "tail": draw(st.sampled_from(["", " ", " trailing words"])),
    }


def render(r) -> str:
    t = r["local"]
    stamp = f"{t:%d}/{MONTH_ABBREVIATIONS[t.month - 1]}/{t:%Y:%H:%M:%S} {r['sign']}{r['off_h']:02d}{r['off_m']:02d}"
    line = f'{r["ip"]} {r["identity"]} {r["auth_user"]} [{stamp}] "{r["request"]}" {r["status"]} {r["size"]}'
    if r["pair"] is not None:
        line += f' "{r["pair"][0]}" "{r["pair"][1]}"'
    return line + r["tail"]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(records(), min_size=1, max_size=40))
def test_rendered_lines_parse_back(spark, recs):
    lines = spark.createDataFrame([(str(i), render(r)) for i, r in enumerate(recs)], "file string, line string")
    got = {row["file"]: row for row in logs.ingest_access_logs(lines).collect()}
    assert len(got) == len(recs)
    for i, r in enumerate(recs):
        row = got[str(i)]
        sign = 1 if r["sign"] == "+" else -1
        offset = datetime.timedelta(hours=r["off_h"], minutes=r["off_m"]) * sign
        pieces = r["request"].split(" ")
        assert (row["ip"], row["identity"], row["auth_user"]) == (r["ip"], r["identity"], r["auth_user"])
        assert row["request"] == r["request"]
        assert row["method"] == pieces[0] and row["url"] == (pieces[1] if len(pieces) >= 3 else "")
        assert row["status"] == (None if r["status"] == "-" else int(r["status"]))
        assert row["size"] == (None if r["size"] == "-" else int(r["size"]))
        assert (row["referrer"], row["agent"]) == (r["pair"] if r["pair"] else ("", ""))
        assert row["date"] == r["local"].date()
        assert row["ts"] == r["local"] - offset
        assert row["datetime"] == f"{r['local']:%Y-%m-%dT%H:%M:%S}{r['sign']}{r['off_h']:02d}:{r['off_m']:02d}"
