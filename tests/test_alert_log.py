"""The alert log after the team's actions, on rows made up for the tests."""

import datetime as dt

import pytest

from fleetcare.plans import alert_log


def day(n):
    return dt.datetime(2026, 9, 1) + dt.timedelta(days=n)


ALERT = {"component_type": "battery", "component_id": "A", "severity": "high", "alert_type": "t", "message": "m", "timestamp": day(0)}


def flags(df):
    return {r.id: (r.acknowledged, r.resolved, r.resolved_at, r.resolved_by) for r in df.collect()}


@pytest.fixture
def actions():
    do = lambda i, alert, d, what, who: {"id": i, "alert_id": alert, "timestamp": day(d), "action": what, "actor": who}
    return [
        do(1, 1, 1, "acknowledge", "ann"), do(2, 2, 1, "resolve", "bob"), do(3, 2, 3, "resolve", "cem"), do(4, 3, 1, "resolve", "ann"),
        do(5, 3, 2, "reopen", "bob"), do(6, 4, 9, "resolve", "dee"), do(7, 99, 1, "resolve", "ann"), do(8, 5, 1, "RESOLVE", "ann"),
        do(9, 4, 1, "resolve", "ann"),  # written late
        do(10, 4, 5, "reopen", "bob"), do(11, 6, 1, "reopen", "eva"), do(12, 6, 1, "resolve", "eva")]  # at one time the id decides


EXPECTED = {1: (True, False, None, None), 2: (True, True, day(1), "bob"), 3: (True, False, None, None), 4: (True, True, day(9), "dee"),
            5: (False, False, None, None), 6: (True, True, day(1), "eva"), 7: (True, True, None, None)}


@pytest.mark.parametrize("batches", [1, 3, 12, 50])
def test_actions_in_any_batches(spark, folder, tmp_path, actions, batches):
    f = folder(alerts=[ALERT] * 5 + [ALERT | {"resolved": True}, ALERT | {"resolved": True, "acknowledged": True}], alert_actions=actions)
    assert flags(alert_log.apply_alert_actions(spark, f, f"{tmp_path}/out", batches)) == EXPECTED


def test_later_runs_go_on_and_may_replace_the_log(spark, folder, actions):
    rows = [ALERT] * 5 + [ALERT | {"resolved": True}, ALERT | {"resolved": True, "acknowledged": True}]
    for n in (0, 4, 4, 9, 12):
        f = folder(alerts=rows, alert_actions=actions[:n])
        got = flags(alert_log.apply_alert_actions(spark, f, f))
    assert got == EXPECTED
    assert flags(alert_log.apply_alert_actions(spark, f, f)) == EXPECTED  # on the log that it wrote itself
    log = spark.read.parquet(f"{f}/alerts.parquet")
    assert {r.id: (r.acknowledged, r.resolved, r.message) for r in log.collect()} == {i: (*v[:2], "m") for i, v in EXPECTED.items()}
