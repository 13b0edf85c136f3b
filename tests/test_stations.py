import random

import pytest
from pyspark.sql import functions as F

from ampline.operators import quality, stations
from tests.helpers import rows_of, PAYLOAD_ORDER, STATION_DEFAULTS, change, changes_df, snapshot, snapshots_df

POWER = {1: 150, 2: 150, 3: 150, 4: 350, 5: 350, 6: 150, 7: 7, 8: 150, 9: 350, 10: 50, 11: 62,
         12: 7, 13: 11, 14: 19, 15: 16}
PORTS = {1: 8, 2: 6, 3: 10, 4: 4, 5: 6, 6: 8, 7: 3, 8: 6, 9: 4, 10: 8, 11: 6, 12: 4, 13: 6, 14: 6, 15: 6}


def seed_rows():
    return [change(i, 1, "INSERT", False, i, city=f"City {i}", power_level_kw=POWER[i], num_ports=PORTS[i])
            for i in range(1, 16)]


def scenario_rows():
    return seed_rows() + [
        change(16, 2, "INSERT", False, 17, at="2024-01-02 00:00:00", power_level_kw=62, num_ports=4),
        change(17, 2, "DELETE", True, 3, at="2024-01-02 00:00:00", power_level_kw=150, num_ports=10),
        change(18, 2, "INSERT", True, 3, at="2024-01-02 00:00:00", power_level_kw=350, num_ports=10),
        change(19, 2, "DELETE", False, 7, at="2024-01-02 00:00:01", power_level_kw=7, num_ports=3),
    ]


def summary(state):
    return stations.state_summary(state).first().asDict()


def test_seed_and_three_changes(spark):
    seed = stations.apply_changes(changes_df(spark, seed_rows()))
    assert summary(seed) == dict(state_rows=15, live_rows=15, live_ports=91, dc_fast=8, level2_fast=2,
                                 level2_standard=5)
    after = stations.apply_changes(changes_df(spark, scenario_rows()))
    assert summary(after) == dict(state_rows=16, live_rows=15, live_ports=92, dc_fast=8, level2_fast=3,
                                  level2_standard=4)
    row7 = after.filter("station_id = 7").first()
    assert row7.is_deleted and row7.power_level_kw == 7 and str(row7.merged_at) == "2024-01-02 00:00:01"


def test_incremental_equals_whole_feed(spark):
    seed = stations.apply_changes(changes_df(spark, seed_rows()))
    tail = changes_df(spark, scenario_rows()[15:])
    assert rows_of(stations.apply_changes(tail, prior=seed)) == rows_of(
        stations.apply_changes(changes_df(spark, scenario_rows())))


def test_decision_table(spark):
    rows = scenario_rows() + [
        change(20, 3, "INSERT", False, 7, at="2024-01-03 00:00:00", power_level_kw=99),  # re-insert deleted
        change(21, 3, "INSERT", True, 99, at="2024-01-03 00:00:00"),  # update of an unknown key inserts it
        change(22, 3, "DELETE", False, 98, at="2024-01-03 00:00:00"),  # delete of unknown key
        change(23, 3, "DELETE", True, 1, at="2024-01-03 00:00:00"),  # lone pre-image
        change(24, 3, "INSERT", False, 2, at="2024-01-03 00:00:00", power_level_kw=1),  # insert on live key
    ]
    state = {r.station_id: r for r in stations.apply_changes(changes_df(spark, rows)).collect()}
    assert state[7].is_deleted and state[7].power_level_kw == 7
    assert not state[99].is_deleted
    assert 98 not in state
    assert state[1].power_level_kw == 150 and str(state[1].merged_at) == "2024-01-01 00:00:00"
    assert state[2].power_level_kw == 150
    revived = {r.station_id: r for r in stations.apply_changes(changes_df(spark, rows), revive=True).collect()}
    assert not revived[7].is_deleted and revived[7].power_level_kw == 99
    assert revived[2].power_level_kw == 1


def test_replayed_rows_change_nothing(spark):
    rows = scenario_rows()
    once = stations.apply_changes(changes_df(spark, rows))
    twice = stations.apply_changes(changes_df(spark, rows + rows[-4:]))
    assert rows_of(once) == rows_of(twice)


def _replay(feed):
    """Reference: apply changes one at a time in feed order."""
    state = {}
    for c in sorted(feed, key=lambda r: r[0]):
        cid, _, at, action, upd, key, *payload = c
        if key not in state:
            if action == "INSERT":
                state[key] = [payload, at, False]
        elif action == "INSERT" and upd:
            state[key] = [payload, at, False]
        elif action == "DELETE" and not upd:
            state[key][1], state[key][2] = at, True
    return state


def _random_feed(seed, n=120, keys=8, batches=10):
    rnd = random.Random(seed)
    feed = []
    for cid in range(1, n + 1):
        action = rnd.choice(["INSERT", "DELETE"])
        feed.append(change(cid, 1 + cid * batches // (n + 1), action, rnd.random() < 0.5, rnd.randint(1, keys),
                           at=f"2024-01-01 00:{cid // 60:02d}:{cid % 60:02d}", power_level_kw=rnd.randint(0, 600),
                           num_ports=rnd.choice([None, 1, 2, 3])))
    return feed


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fold_equals_row_by_row_replay(spark, seed):
    feed = _random_feed(seed)
    ref = _replay(feed)
    got = {r.station_id: r for r in stations.apply_changes(changes_df(spark, feed)).collect()}
    assert set(got) == set(ref)
    for key, (payload, at, deleted) in ref.items():
        r = got[key]
        assert [getattr(r, c) for c in PAYLOAD_ORDER] == payload
        assert (r.merged_at, r.is_deleted) == (at, deleted)


@pytest.mark.parametrize("seed", [4, 5])
def test_live_counts_per_batch_equal_prefix_replays(spark, seed):
    feed = _random_feed(seed)
    got = {r.batch_id: (r.live_stations, r.live_ports, r.deleted_stations)
           for r in stations.live_counts_per_batch(changes_df(spark, feed)).collect()}
    for b in sorted({c[1] for c in feed}):
        st = _replay([c for c in feed if c[1] <= b])
        live = [v for v in st.values() if not v[2]]
        ports = sum((v[0][PAYLOAD_ORDER.index("num_ports")] or 0) for v in live)
        assert got[b] == (len(live), ports, len(st) - len(live))


def test_clean_stations_power_bounds_and_text(spark):
    powers = [0, 1, 19, 20, 149, 150, 500, 501, None]
    rows = [change(i + 1, 1, "INSERT", False, i + 1, power_level_kw=p, city=" sedro-woolley ",
                   state="wa", station_name=" Name ", status="active") for i, p in enumerate(powers)]
    silver = stations.clean_stations(stations.apply_changes(changes_df(spark, rows)))
    got = sorted((r.power_level_kw, r.city, r.state, r.station_name, r.station_status) for r in silver.collect())
    assert [g[0] for g in got] == [1, 19, 20, 149, 150, 500]
    assert got[0][1:] == ("Sedro-Woolley", "WA", "Name", "ACTIVE")
    tiers = {r.power_level_kw: r.charging_tier for r in stations.dim_stations(silver).collect()}
    assert tiers == {1: "Level 2 Standard", 19: "Level 2 Standard", 20: "Level 2 Fast", 149: "Level 2 Fast",
                     150: "DC Fast Charging", 500: "DC Fast Charging"}


def test_assertions_flag_unaccepted_state(spark):
    rows = [change(1, 1, "INSERT", False, 1, state="WA"), change(2, 1, "INSERT", False, 2, state=" WA"),
            change(3, 1, "INSERT", False, 3, state="AK")]
    silver = stations.clean_stations(stations.apply_changes(changes_df(spark, rows)))
    got = {r.assertion: (r.failures, r.should_error) for r in quality.station_assertions(silver).collect()}
    assert got["accepted_values_state"] == (2, True)
    assert got["unique_station_id"] == (0, False)
    bad = {r.state: r.stations for r in quality.accepted_state_violations(silver).collect()}
    assert bad == {" WA": 1, "AK": 1}


def _snap_rows():
    return [
        snapshot("2024-01-01 00:00:00", 1), snapshot("2024-01-01 00:00:00", 2),
        snapshot("2024-01-01 00:00:00", 3, num_ports=1),
        snapshot("2024-01-01 00:00:00", 3, num_ports=5),  # repeated id: the greater ports wins
        snapshot("2024-02-01 00:00:00", 1), snapshot("2024-02-01 00:00:00", 2, power_level_kw=7),
        snapshot("2024-02-01 00:00:00", 4, network=None),
        snapshot("2024-03-01 00:00:00", 2, power_level_kw=7), snapshot("2024-03-01 00:00:00", 3),
    ]


def test_diff_snapshots(spark):
    got = sorted((str(r.snapshot_at)[:10], r.station_id, r.cdc_action, r.is_update)
                 for r in stations.diff_snapshots(snapshots_df(spark, _snap_rows())).collect())
    assert got == sorted([
        ("2024-01-01", 1, "INSERT", False), ("2024-01-01", 2, "INSERT", False), ("2024-01-01", 3, "INSERT", False),
        ("2024-02-01", 2, "DELETE", True), ("2024-02-01", 2, "INSERT", True), ("2024-02-01", 3, "DELETE", False),
        ("2024-02-01", 4, "INSERT", False),
        ("2024-03-01", 1, "DELETE", False), ("2024-03-01", 4, "DELETE", False), ("2024-03-01", 3, "INSERT", False),
    ])


def test_rebuild_from_snapshots_round_trip(spark):
    snaps = snapshots_df(spark, _snap_rows())
    state = stations.rebuild_from_snapshots(snaps)
    live = {r.station_id for r in state.filter(~F.col("is_deleted")).collect()}
    # Station 3 was deleted in February and is back in March: it stays deleted.
    assert live == {2}
    dead = {r.station_id for r in state.filter("is_deleted").collect()}
    assert dead == {1, 3, 4}


def test_conform_splits_rows(spark):
    rows = [snapshot("2024-01-01 00:00:00", 1), snapshot("2024-01-01 00:00:00", 2, state="WAS"),
            snapshot("2024-01-01 00:00:00", 3, num_ports=None, status=None)]
    accepted, rejected = stations.conform(snapshots_df(spark, rows))
    assert sorted(r.station_id for r in accepted.collect()) == [1, 3]
    assert [r.violations for r in rejected.collect()] == [["state longer than 2"]]
    assert accepted.filter("station_id = 3").first().num_ports is None


def test_change_activity(spark):
    rows = scenario_rows()
    got = {r.batch_id: r for r in stations.change_activity(changes_df(spark, rows + rows[-2:])).collect()}
    b2 = got[2]
    assert (b2.rows, b2.replayed_rows, b2.inserts, b2.updates, b2.update_preimages, b2.deletes, b2.stations) == (
        4, 2, 1, 1, 1, 1, 3)


def test_payload_defaults_cover_all_columns():
    assert list(STATION_DEFAULTS) == stations.PAYLOAD


def test_rebuild_from_snapshots_law_on_tables(spark, data_dir):
    from ampline.plans import jobs

    root = f"{data_dir}/sf0.01"
    snaps = jobs.lakehouse(spark, root).table("station_snapshots")
    resolved = {}
    for r in stations.resolve_snapshot_duplicates(snaps).collect():
        resolved.setdefault(r.snapshot_at, {})[r.station_id] = tuple(getattr(r, c) for c in PAYLOAD_ORDER)
    times = sorted(resolved)
    expected_live = {}
    for sid, payload in resolved[times[-1]].items():
        first = next(i for i, t in enumerate(times) if sid in resolved[t])
        if all(sid in resolved[t] for t in times[first:]):
            expected_live[sid] = payload
    state = stations.rebuild_from_snapshots(snaps)
    live = {r.station_id: tuple(getattr(r, c) for c in PAYLOAD_ORDER)
            for r in state.filter(~F.col("is_deleted")).collect()}
    assert live == expected_live
    ever = set().union(*[set(v) for v in resolved.values()])
    assert {r.station_id for r in state.collect()} == ever
