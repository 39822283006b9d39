import datetime as dt
import os

import pytest

from telemetra.plans import feature_store as FS
from telemetra.plans import relations as REL

from test_against_python import table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rosters_and_team_pages_match_python(spark, data_dir, scale):
    src = os.path.join(data_dir, scale)
    teams = table(data_dir, scale, "teams")
    kids = {}
    for name in ("team_members", "team_sponsors"):
        per = {}
        for r in table(data_dir, scale, name):
            if r["team_id"] is not None:
                per.setdefault(r["team_id"], []).append((r["id"], r["name"]))
        kids[name] = {k: sorted(v) for k, v in per.items()}
    roster = {r.team_id: ([tuple(m) for m in r.members], [tuple(s) for s in r.sponsors], r.member_count, r.sponsor_count)
              for r in REL.team_roster_job(spark, src).collect()}
    exp = {}
    for t in teams:
        m, s = kids["team_members"].get(t["id"], []), kids["team_sponsors"].get(t["id"], [])
        exp[t["id"]] = (m, s, len(m), len(s))
    assert roster == exp
    eligible = sorted(t["id"] for t in teams if kids["team_members"].get(t["id"]))
    page = REL.paginate_teams_job(spark, src).collect()
    assert sorted(r.team_id for r in page) == eligible[20:40]
    assert all(r.total_teams == len(eligible) and [tuple(m) for m in r.members] == kids["team_members"][r.team_id] for r in page)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spine_queries_match_python(spark, data_dir, scale):
    src = os.path.join(data_dir, scale)
    views = FS.feature_views(spark, src)
    pairs = {(r.vehicle_id, r.event_timestamp) for df in views.values() for r in df.select("vehicle_id", "event_timestamp").collect()
             if r.event_timestamp is not None}
    assert {(r.vehicle_id, r.event_timestamp) for r in FS.entity_spine_job(spark, src).collect()} == pairs
    as_of = dt.datetime(2026, 4, 6)
    got = {r.vehicle_id: (r.window_start, r.window_end, r.aligned) for r in FS.resolve_history_window_job(spark, src).collect()}
    exp = {}
    for v in {p[0] for p in pairs}:
        recent = [t for vv, t in pairs if vv == v and as_of - dt.timedelta(days=30) <= t <= as_of]
        end = max(recent) if recent else as_of
        exp[v] = (end - dt.timedelta(hours=24), end, bool(recent))
    assert got == exp
