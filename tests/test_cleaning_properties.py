"""Cleaning on random dirty inputs, against a brute-force Python version of the rules.

All rows are generated for the test.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac import schemas
from tarmac.operators import clean as clean_ops
from tarmac.operators import reports

RAW = [n for n, _ in schemas.RAW_FLIGHT_COLUMNS]
ENRICHED = [n for n, _ in schemas.ENRICHED_COLUMNS]

codes = st.sampled_from(["AAA", "BBB", "CCC", "aaa", " BBB", "CCC\t", "\tddd ", "ZZZ", None])
carriers = st.sampled_from(["XX", "YY", "xx", "QQ", None])
small = st.one_of(st.none(), st.integers(-30, 60))
flag = st.sampled_from([0, 1, None])


@st.composite
def raw_row(draw):
    row = {n: None for n in RAW}
    row.update(Year=2008, Month=draw(st.sampled_from([1, 2, None])),
               DayofMonth=draw(st.sampled_from([1, 9, 30, 32])), DayOfWeek=draw(st.integers(1, 7)),
               DepTime=draw(small), CRSDepTime=draw(st.integers(0, 2400)), ArrTime=draw(small),
               CRSArrTime=draw(st.integers(0, 2400)), UniqueCarrier=draw(carriers),
               FlightNum=draw(st.integers(1, 3)), TailNum=draw(st.sampled_from(["N1", "N2", None])),
               ActualElapsedTime=draw(small), CRSElapsedTime=draw(small), AirTime=draw(small),
               ArrDelay=draw(st.one_of(st.none(), st.integers(-3, 3))),
               DepDelay=draw(st.one_of(st.none(), st.integers(-3, 3))),
               Origin=draw(codes), Dest=draw(codes), Distance=draw(st.integers(100, 300)),
               TaxiIn=draw(small), TaxiOut=draw(small), Cancelled=draw(flag),
               CancellationCode=draw(st.sampled_from([None, "", "A", "B"])), Diverted=draw(flag),
               CarrierDelay=draw(small), WeatherDelay=draw(small), NASDelay=draw(small),
               SecurityDelay=draw(small), LateAircraftDelay=draw(small))
    return tuple(row[n] for n in RAW)


AIRPORTS = [("AAA", "Alpha", "Alpha City", "AA", "USA", 1.0, 1.0),
            (" aaa", "Alpha Old", "Alpha City", "AA", "USA", 1.0, 1.0),
            ("BBB", 'Beta, "B"', "Beta City", None, "USA", 2.0, 2.0),
            ("CCC", "Gamma", None, "CC", "USA", 3.0, 3.0),
            ("DDD", "Delta", "Delta City", "DD", "USA", 4.0, 4.0),
            ("DDD\t", "Delta", "Delta City", "DD", "USA", 4.0, 4.0)]
CARRIERS = [("XX", "Ex Air"), ("YY", None), ("xx", "Lower Air")]


def norm(code):
    return None if code is None else code.strip(" \t").upper()


def brute_force_clean(rows):
    out = []
    for r in rows:
        f = dict(zip(RAW, r))
        for o in AIRPORTS:
            if f["Origin"] is None or norm(f["Origin"]) != norm(o[0]) or o[2] is None:
                continue
            for d in AIRPORTS:
                if f["Dest"] is None or norm(f["Dest"]) != norm(d[0]) or d[2] is None:
                    continue
                for c in CARRIERS:
                    if f["UniqueCarrier"] != c[0]:
                        continue
                    e = {k: v for k, v in f.items() if k != "TailNum"}
                    e.update(Origin=norm(f["Origin"]), Dest=norm(f["Dest"]),
                             OriginAirport=o[1], OriginCity=o[2], OriginState=o[3],
                             DestAirport=d[1], DestCity=d[2], DestState=d[3], Description=c[1])
                    for col, marker in schemas.SENTINELS.items():
                        if e[col] is None:
                            e[col] = marker
                    out.append(tuple(e[n] for n in ENRICHED))
    rows_out = []
    for t in set(out):
        e = dict(zip(ENRICHED, t))
        parts = (e["Year"], e["Month"], e["DayofMonth"])
        date = None if None in parts else f"{parts[0]}-{parts[1]:02d}-{parts[2]:02d}"
        a = e["ArrDelay"]
        status = ("Cancelled" if a == -1000 else "On-time" if a == 0 else
                  "Early" if a < 0 else "Delayed")
        rows_out.append(tuple([date] + [e[n] for n in ENRICHED if n not in ("Year", "DayofMonth")]
                              + [status]))
    return rows_out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(raw_row(), min_size=1, max_size=40), st.data())
def test_clean_matches_brute_force(spark, rows, data):
    repeats = data.draw(st.lists(st.sampled_from(rows), max_size=10))
    rows = rows + repeats
    raw = spark.createDataFrame(rows, schemas.RAW_FLIGHTS)
    airports = spark.createDataFrame(AIRPORTS, schemas.AIRPORTS)
    carriers_df = spark.createDataFrame(CARRIERS, schemas.CARRIERS)
    got = clean_ops.clean_flights(raw, airports, carriers_df)
    assert Counter(map(tuple, got.collect())) == Counter(brute_force_clean(rows))
    delayed = sum(1 for r in brute_force_clean(rows)
                  if r[schemas.CLEAN_NAMES.index("ArrDelay")] > 0
                  or r[schemas.CLEAN_NAMES.index("DepDelay")] > 0)
    assert sum(r.DelayedFlights for r in reports.state_delay_rate(got).collect()) == delayed
