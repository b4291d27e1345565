"""Analyses of clean flights against the same figures worked out row by row in Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from statistics import correlation, median

import numpy as np
import pyarrow as pa
import pytest

from tarmac import schemas
from tarmac.operators import disruptions, enrich, network, timetable, validation
from tarmac.plans.common import clean_table
from tarmac.session import materialize
from tarmac.sources.tables import read_table

from conftest import assert_same_rows, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def clean(spark, sf0001):
    return materialize(clean_table(spark, sf0001))


def day_of(text):
    try:
        return date.fromisoformat(text or "")
    except ValueError:
        return None


@pytest.fixture(scope="module")
def flights(clean):
    return clean.collect()


@pytest.fixture(scope="module")
def dated(flights):
    return [(day_of(f.Date), f) for f in flights if day_of(f.Date)]


def scheduled(dated):
    """Flights with their minutes of departure and arrival, counted in local time."""
    minutes = lambda clock: clock // 100 * 60 + clock % 100
    usable = lambda clock: clock is not None and 0 <= clock <= 2400 and clock % 100 < 60
    for day, f in dated:
        if f.CRSElapsedTime != -1 and usable(f.CRSDepTime) and usable(f.CRSArrTime):
            leaves = day.toordinal() * 1440 + minutes(f.CRSDepTime)
            landed = leaves + f.CRSElapsedTime
            due = next(t for t in range(landed - 719, landed + 721) if (t - minutes(f.CRSArrTime)) % 1440 == 0)
            yield leaves, due, f


def test_missed_connections(clean, dated):
    expected = defaultdict(lambda: [0, 0, 0])
    leaving = defaultdict(list)
    planned = list(scheduled(dated))
    for leaves, _, f in planned:
        leaving[f.UniqueCarrier, f.Origin].append((leaves, f))
    for _, due, a in planned:
        for leaves, b in leaving[a.UniqueCarrier, a.Dest]:
            if 45 <= leaves - due <= 240 and b.Dest != a.Origin:
                found = expected[a.Dest, a.UniqueCarrier]
                broken = -1000 in (a.ArrDelay, b.DepDelay)
                found[0] += 1
                found[1] += broken
                found[2] += not broken and due + a.ArrDelay > leaves + b.DepDelay
    rows = [(*key, n, b, m, round(m / (n - b) * 100, 6) if n > b else None) for key, (n, b, m) in expected.items()]
    assert len(rows) > 10
    assert_same_rows(rows_of_spark(timetable.missed_connections(clean)), rows)


def test_missed_connections_are_counted_without_pairing_flights(clean):
    plan = timetable.missed_connections(clean)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("LogicalRDD") == 1


def test_places_stay_whole_across_batches(monkeypatch):
    monkeypatch.setattr(timetable, "EVENTS_AT_ONCE", 3)
    rows = [dict(UniqueCarrier="AA", Airport=a, day=d) for a, d, n in [("X", 1, 2), ("X", 2, 9), ("Y", 2, 1)]
            for _ in range(n)]
    batches = [pa.RecordBatch.from_pylist(rows[i:i + 2]) for i in range(0, len(rows), 2)]
    assert [t.to_pylist() for t in timetable._whole_places(iter(batches))] == [rows[:2], rows[2:]]


def test_count_below():
    random = np.random.default_rng(5)
    values = random.integers(-9, 9, 300)
    first, end = np.sort(random.integers(0, 301, (2, 500)), axis=0)
    limits = random.integers(-12, 12, 500)
    expected = [(values[a:b] < x).sum() for a, b, x in zip(first, end, limits)]
    assert timetable.count_below(values, first, end, limits).tolist() == expected


@pytest.mark.parametrize("change", [45, 600])
def test_earliest_arrivals(clean, dated, change):
    planned = list(scheduled(dated))
    start = Counter(f.Origin for _, _, f in planned).most_common(1)[0][0]
    best, changed = {}, True
    first = min(day.toordinal() for day, _ in dated) * 1440
    while changed:
        changed = False
        for leaves, due, f in planned:
            ready = f.Origin == start and leaves >= first or leaves >= best.get(f.Origin, 1 << 60) + change
            if ready and due < best.get(f.Dest, 1 << 60):
                best[f.Dest], changed = due, True
    text = lambda t: f"{date.fromordinal(t // 1440)} {t % 1440 // 60:02}:{t % 60:02}"
    rows = [(a, text(t)) for a, t in best.items() if a != start]
    assert len(rows) > 20
    assert_same_rows(rows_of_spark(timetable.earliest_arrivals(clean, start, change_minutes=change)), rows)


def test_earliest_arrivals_from_a_given_time(spark):
    flight = lambda day, dep, arr, took, a, b: tuple(dict(
        Date=f"2008-01-0{day}", CRSDepTime=dep, CRSArrTime=arr, CRSElapsedTime=took, Origin=a, Dest=b).get(n)
        for n in schemas.CLEAN_NAMES)
    clean = spark.createDataFrame([
        flight(1, 900, 1000, 60, "AAA", "BBB"), flight(2, 2350, 2330, 40, "AAA", "BBB"),
        flight(3, 14, 100, 46, "BBB", "CCC"), flight(3, 15, 200, 105, "BBB", "CCC")], schemas.CLEAN)
    found = timetable.earliest_arrivals(clean, "AAA", "2008-01-01 09:01")
    assert sorted(rows_of_spark(found)) == [("BBB", "2008-01-02 23:30"), ("CCC", "2008-01-03 02:00")]
    assert timetable.earliest_arrivals(clean.limit(0), "AAA").isEmpty()


def test_airport_importance_matches_a_dense_calculation(spark, clean, flights):
    extra = spark.createDataFrame([tuple({"Origin": "KML", "Dest": "END"}.get(n) for n in schemas.CLEAN_NAMES)] * 9,
                                  schemas.CLEAN)
    pairs = [(f.Origin, f.Dest) for f in flights] + [("KML", "END")] * 9
    airports = sorted({a for pair in pairs for a in pair})
    taken = np.zeros((len(airports), len(airports)))
    for a, b in pairs:
        taken[airports.index(a), airports.index(b)] += 1
    leaving = taken.sum(1, keepdims=True)
    step = 0.85 * np.where(leaving > 0, taken / np.maximum(leaving, 1), 1 / len(airports)) + 0.15 / len(airports)
    share = np.full(len(airports), 1 / len(airports))
    for _ in range(500):
        share = share @ step
    found = dict(network.airport_importance(clean.unionByName(extra)).collect())
    assert found == {a: pytest.approx(s, rel=1e-4) for a, s in zip(airports, share)}
    assert sum(found.values()) == pytest.approx(1)


def test_route_service_periods(clean, dated):
    days = defaultdict(Counter)
    for day, f in dated:
        days[f.UniqueCarrier, f.Origin, f.Dest][day] += 1
    rows = []
    for route, counts in days.items():
        period = []
        for day in [*sorted(counts), date.max]:
            if period and (day - period[-1]).days > 7:
                rows.append((*route, str(period[0]), str(period[-1]), len(period), sum(counts[d] for d in period)))
                period = []
            period.append(day)
    assert_same_rows(rows_of_spark(network.route_service_periods(clean)), rows)


def daily(dated):
    days = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for day, f in dated:
        days[f.Origin][day][0] += 1
        days[f.Origin][day][1] += f.ArrDelay > 0 or f.DepDelay > 0 or f.Cancelled == 1
    return days


def test_unusual_airport_days(clean, dated):
    rows = []
    for airport, days in daily(dated).items():
        for day, (n, disrupted) in days.items():
            before = [days[day - timedelta(k)][1] for k in range(1, 29) if day - timedelta(k) in days]
            if len(before) >= 14:
                typical = median(before)
                deviation = median(abs(b - typical) for b in before)
                if disrupted - typical > 2 * max(deviation, 1):
                    rows.append((airport, str(day), n, disrupted, float(typical), float(deviation)))
    assert rows
    assert_same_rows(rows_of_spark(disruptions.unusual_airport_days(clean, times=2)), rows)


def test_airports_disrupted_together(clean, dated):
    days, rows = daily(dated), []
    for a, b in combinations(sorted(days), 2):
        common = days[a].keys() & days[b].keys()
        if len(common) >= 20:
            shares = [[days[x][d][1] / days[x][d][0] for d in common] for x in (a, b)]
            same = any(len(set(s)) == 1 for s in shares)
            rows.append((a, b, len(common), None if same else pytest.approx(correlation(*shares), abs=6e-5)))
    found = sorted(rows_of_spark(disruptions.airports_disrupted_together(clean, least_days=20)))
    assert rows and found == rows


def test_delay_root_causes(spark, sf0001):
    # without some legs, delays arrive from nowhere
    raw = read_table(spark, sf0001, "rotation_flights").where("FlightNum % 4 <> 0")
    names = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]
    labels = ["Carrier Delay", "Weather Delay", "NAS Delay", "Security Delay"]
    code = lambda c: None if c is None else c.strip(" \t").upper()
    legs = defaultdict(lambda: defaultdict(lambda: [0] * 5))
    for f in raw.collect():
        if f.Cancelled != 1 and f.TailNum not in (None, "", "0", "UNKNOW"):
            leg = legs[f.TailNum, f.Year, f.Month, f.DayofMonth][f.CRSDepTime, f.FlightNum, code(f.Origin), code(f.Dest)]
            leg[:] = [max(a, f[c] or 0) for a, c in zip(leg, names)]
    expected = defaultdict(lambda: [0, 0])
    for day in legs.values():
        order = sorted(day, key=lambda k: tuple((x is not None, x) for x in k))
        for i, key in enumerate(order):
            late = day[key][4]
            while late and day[order[i]][4] > 0 and i and order[i - 1][3] == order[i][2] is not None:
                i -= 1
            if late:
                *own, carried = day[order[i]]
                cause = "Unknown" if carried else labels[own.index(max(own))] if max(own) else "Not Reported"
                expected[order[i][2], cause][0] += 1
                expected[order[i][2], cause][1] += late
    assert {cause for _, cause in expected} >= {"Carrier Delay", "Unknown"}
    assert_same_rows(rows_of_spark(disruptions.delay_root_causes(raw)), [(*k, *v) for k, v in expected.items()])


def test_unknown_airport_corrections(spark, sf0001):
    raw, airports = (read_table(spark, sf0001, name) for name in ("raw_flights", "airports"))
    code = lambda c: None if c is None else c.strip(" \t").upper()
    known = {code(a.iata) for a in airports.collect()}
    legs = [(code(f.Origin), code(f.Dest), f.Distance) for f in raw.collect()]
    lost, linked = Counter(), defaultdict(set)
    for a, b, miles in legs:
        if a in known and b in known:
            linked[a, miles].add(b)
            linked[b, miles].add(a)
        elif None not in (a, b) and (a in known) != (b in known):
            lost[("dest", b, a, miles) if a in known else ("origin", a, b, miles)] += 1
    rows = []
    for key, n in lost.items():
        found = linked[key[2], key[3]] - {key[2]}
        rows.append((*key, n, len(found), min(found) if len(found) == 1 else None))
    assert rows
    assert_same_rows(rows_of_spark(enrich.unknown_airport_corrections(raw, airports)), rows)


def test_flight_record_validation(spark, sf001, duck):
    raw = read_table(spark, sf001, "raw_flights")
    expected = rows_of_duck(duck, validation.FLIGHT_RECORD_VALIDATION_SQL)
    assert_same_rows(rows_of_spark(validation.check_counts(raw)), expected)
    failed = Counter(name for r in raw.select(validation.failed_checks().alias("f")).collect() for name in r.f)
    assert failed == Counter({name: n for name, _, n in expected if n})
