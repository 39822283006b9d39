"""Compare jobs with their reference SQL, run in DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from telemetra.plans import devices as DV
from telemetra.plans import documents as DOC
from telemetra.plans import feature_store as FS
from telemetra.plans import relations as REL
from telemetra.plans import stations as ST

CASES = [
    (ST.upsert_weather_points_job, ST.UPSERTED_WEATHER_POINTS_SQL),
    (ST.scan_series_job, ST.HALF_OPEN_SERIES_SCAN_SQL),
    (ST.pivot_fields_job, ST.WIDE_STATION_ROWS_SQL),
    (ST.windowed_means_utc_job, ST.UTC_DAILY_MEANS_SQL),
    (ST.daily_means_offset_job, ST.SHIFTED_DAILY_MEANS_SQL),
    (ST.daily_means_by_zone_job, ST.SEOUL_LOCAL_DAY_MEANS_SQL),
    (REL.join_members_to_teams_job, REL.MEMBERS_WITH_TEAM_SQL),
    (REL.paginate_members_job, REL.MEMBER_PAGE_SQL),
    (REL.find_teams_by_name_job, REL.TEAMS_NAMED_SQL),
    (REL.validate_account_requests_job, REL.ACCOUNT_CHECKS_SQL),
    (REL.pair_sum_join_job, REL.FIRST_PAIR_SUMMING_TO_50_SQL),
    (DOC.word_frequency_job, DOC.WORD_COUNTS_SQL),
    (DOC.top_k_words_job, DOC.TEN_MOST_FREQUENT_WORDS_SQL),
    (DV.subscription_history_job, DV.SESSION_MESSAGE_HISTORY_SQL),
    (ST.windowed_means_filled_job, ST.FILLED_DAILY_MEANS_SQL),
    (REL.flatten_team_members_job, REL.FLATTENED_TEAM_MEMBERS_SQL),
    (DV.subscription_sets_job, DV.CURRENT_SUBSCRIPTION_DEVICES_SQL),
    (FS.feature_catalog_job, FS.FEATURE_CATALOGUE_SQL),
]
TABLES = ["weather_points", "teams", "team_members", "account_requests", "lineitem", "documents", "subscription_messages",
          "feature_view_specs"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_reference_sql(spark, data_dir, job, sql, scale):
    src = os.path.join(data_dir, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src}/{t}.parquet')")
    expected = rows_of(con.execute(sql).fetchall())
    got_df = job(spark, src)
    got = rows_of([tuple(r) for r in got_df.collect()])
    assert len(got) == len(expected)
    assert got == expected
