"""Batches of dashboard requests over odd ages."""

from cardiolens.plans.dashboard import dashboard_requests_batch


def test_requests_over_missing_and_huge_ages(spark):
    patients = [(None, 1.0, 0), (40.0, 1.0, 1), (40.5, 0.0, 1), (1e10, 0.0, 2), (-3.0, None, 3)]
    clean = spark.createDataFrame(patients, "age double, sex double, num int")
    bounds = [(None,) * 4, (40.0, None, None, None), (None, 40.2, None, None), (50.0, 40.0, None, None), (None, None, 1.0, None), (None, None, None, None), (1e9, 1e11, 0.0, 0.0)]
    requests = spark.createDataFrame([(i, *b) for i, b in enumerate(bounds)], "request_id long, age_min double, age_max double, sex_min double, sex_max double")
    expected = {}
    for i, (a, b, c, d) in enumerate(bounds):
        for age, sex, num in patients:
            if all(limit is None or (x is not None and sign * x >= sign * limit) for x, limit, sign in ((age, a, 1), (age, b, -1), (sex, c, 1), (sex, d, -1))):
                expected[i, num] = expected.get((i, num), 0) + 1
    assert {(r.request_id, r.nivel_enfermedad): r.pacientes for r in dashboard_requests_batch(clean, requests).collect()} == expected
