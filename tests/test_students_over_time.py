"""Lotteries, past schools, misspelled schools and forecast ranges against plain versions; the paired stream against the batch."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatplan.operators import admissions, history
from seatplan.operators.matching import registration_school_repair
from seatplan.operators.resampling import cohort_forecast_ranges
from seatplan.plans import queries
from seatplan.streaming import file_stream, read_pairs, start_application_registrations_stream
from tests.test_streaming import _arrive

T0 = dt.datetime(2026, 1, 1)


def deferred_acceptance(seats, students):
    """Students propose in turn; ``seats`` has positions of students and open seats, ``students`` their choices."""
    held = {s: [] for s in seats}
    free, nth = list(students), dict.fromkeys(students, 0)
    while free:
        student = free.pop()
        if nth[student] < len(students[student]):
            seat = students[student][nth[student]]
            nth[student] += 1
            positions, open_seats = seats[seat]
            held[seat] = sorted([*held[seat], student], key=lambda s: positions[s])
            free += held[seat][open_seats:]
            held[seat] = held[seat][:open_seats]
    return {(s, seat) for seat, found in held.items() for s in found}


@pytest.mark.parametrize("step", [3, 4096])
def test_lottery_is_the_best_stable_assignment(spark, monkeypatch, step):
    monkeypatch.setattr(admissions, "POSITION_STEP", step)
    rng = random.Random(step)
    names = [f"School {i}" for i in range(6)]
    schools = spark.createDataFrame([(i, f"S{i}", n) for i, n in enumerate(names)], "program_id long, school string, full_name string")
    budget = spark.createDataFrame([(1.0, rng.choice([0, 3, 8, 9, 500]) + i, i, "26-27") for i in range(6)], "grade double, budgeted_enrollment long, program_id long, year string")
    roster = spark.createDataFrame([("S1", 1, "26-27")], "school_name string, grade_level long, year string")
    rows = []
    for student in range(120):
        for name in rng.sample(names, rng.randint(1, 5)):
            status = rng.choice([None, "Waitlisted", "Accepted", "Declined"])
            rows.append((len(rows), student, name, "1", status, "26-27", rng.choice([None, *range(50)]), T0 + dt.timedelta(hours=rng.randint(0, 99))))
    applications = spark.createDataFrame(rows + rows[:20], "application_id long, student_id long, applied_school string, applying_grade string, status string, cohort_r_ string, R_lottery_rank long, submitted_at timestamp")
    got = admissions.admission_lottery(applications, schools, budget, roster).collect()
    assert sorted(r.application_id for r in got) == [r[0] for r in rows if r[4] != "Declined"]
    seats, students = {}, {}
    for r in got:
        seats.setdefault(r.program_id, ({}, r.open_seats))[0][r.student_id] = r.position
    for r in sorted(got, key=lambda r: (rows[r.application_id][7], r.application_id)):
        students.setdefault(r.student_id, []).append(r.program_id)
    assert {(r.student_id, r.program_id) for r in got if r.assigned} == deferred_acceptance(seats, students)


def test_latest_change_before_each_event(spark):
    rng = random.Random(1)
    day = lambda: rng.choice([None] + [T0 + dt.timedelta(days=d) for d in range(40)])
    # One key has most of the rows.
    key = lambda: rng.choice([1, 1, 1, 1, 2, 3, None])
    changes = [(key(), day(), rng.choice([None, 1, 2]), rng.choice([None, "a", "b"])) for _ in range(600)]
    events = [(i, key(), day()) for i in range(400)]
    got = history.as_of(
        spark.createDataFrame(events, "id long, key long, at timestamp"), spark.createDataFrame(changes, "key long, at timestamp, x long, y string"), "key", "at", ["x", "y"], "then"
    ).collect()
    order = lambda c: (c[1], c[2] is not None, c[2] or 0, c[3] is not None, c[3] or "")
    for r in got:
        before = [c for c in changes if None not in (r.key, r.at, c[0], c[1]) and c[0] == r.key and c[1] <= r.at]
        assert (tuple(r.then) if r.then else None) == (max(before, key=order)[1:] if before else None)
    assert sorted(r.id for r in got) == list(range(400))


def test_misspelled_schools_are_placed(spark):
    schools = spark.createDataFrame(
        [(1, "AA", "North Elementary", -1, 5), (2, "AB", "North Middle", 6, 8), (3, "AC", "South Elementary", -1, 5)],
        "program_id long, school string, full_name string, grade_low int, grade_high int",
    )
    rows = [(1, "north  ELEMENTARY ", "K"), (2, "Nrth Elementary", "3"), (3, "North Elementary", "3"), (4, "North", "7"), (5, "South Elementry", "12"), (6, None, "K"), (7, " ", None), (2, "Nrth Elementary", "3")]
    got = registration_school_repair(spark.createDataFrame(rows, "registration_id long, school_name string, grade string"), schools)
    assert {r.registration_id: (r.school, r.distance) for r in got.collect()} == {1: ("AA", 0), 2: ("AA", 1), 4: ("AB", 7), 5: ("AC", 1), 6: (None, None), 7: (None, None)}


def test_ranges_cover_what_resamples_give(spark):
    rng = random.Random(2)
    years, rows = ("24-25", "25-26", "26-27"), []
    for student in range(150):
        grade, first = rng.randint(0, 2), rng.randint(0, 2)
        rows += [(student, "AA", grade + i, years[i]) for i in range(first, 3) if rng.random() < 0.8]
    roster = spark.createDataFrame(rows + rows[:50] + [(999, "ZZ", 1, "26-27")], "student_number long, school_name string, grade_level long, year string")
    schools = spark.createDataFrame([(1, "AA", 0, 4), (2, "BB", 0, 0)], "program_id long, school string, grade_low int, grade_high int")
    got = {(r.program_id, r.grade): r for r in cohort_forecast_ranges(roster, schools).collect()}
    again = cohort_forecast_ranges(roster.orderBy(F.desc("student_number")).repartition(3), schools).collect()
    assert sorted(again) == sorted(got.values())
    assert (got[2, 0].low, got[2, 0].high) == (0, 0)
    ids = sorted({r[0] for r in rows} | {999})
    member = {(g, y): np.array([(i, "AA", g, y) in set(rows) for i in ids]) for g in range(5) for y in years}
    drawn = np.random.default_rng(1).multinomial(len(ids), np.full(len(ids), 1 / len(ids)), 20_000)
    n = {k: drawn @ m for k, m in member.items()}
    for grade in range(5):
        if grade:
            with np.errstate(all="ignore"):
                forecast = (n[grade, "25-26"] + n[grade, "26-27"]) / (n[grade - 1, "24-25"] + n[grade - 1, "25-26"]) * n[grade - 1, "26-27"]
            forecast = forecast[np.isfinite(forecast)]
        else:
            forecast = n[0, "26-27"]
        r = got[1, grade]
        assert np.mean(forecast < r.low - 1e-9) <= 0.07 and np.mean(forecast <= r.low + 1e-9) >= 0.03
        assert np.mean(forecast > r.high + 1e-9) <= 0.07 and np.mean(forecast >= r.high - 1e-9) >= 0.03


def test_pairs_survive_stops_and_late_rows(spark, data_root, fresh_dir):
    tables = os.path.join(data_root, "sf0.001")
    sources = {n: spark.read.parquet(os.path.join(tables, f"{n}.parquet")) for n in ("application_records", "registration_records")}
    inboxes = {n: os.path.join(fresh_dir, n) for n in sources}
    halves = {n: df.randomSplit([1.0, 1.0], seed=5) for n, df in sources.items()}
    for folder in inboxes.values():
        os.makedirs(folder)
    for turn in range(2):
        for name, folder in inboxes.items():
            _arrive(halves[name][turn], folder, 2, f"part{turn}")
        streams = [file_stream(spark, inboxes[n], sources[n].schema, max_files=1) for n in sources]
        start_application_registrations_stream(*streams, os.path.join(fresh_dir, "out"), os.path.join(fresh_dir, "checkpoint")).awaitTermination()
    expected = queries.application_registrations_stream(spark, tables).collect()
    assert sorted(read_pairs(spark, os.path.join(fresh_dir, "out")).collect(), key=str) == sorted(expected, key=str)
    assert any(r.registration_id for r in expected)
