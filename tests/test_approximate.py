"""Approximate per-site profiles stay inside their stated error bounds."""

import math

import duckdb

from cardiolens.plans import sites
from cardiolens.schema import FEATURES

from .conftest import data_dir


def test_approx_distinct_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = dict(
        duckdb.sql(
            f"SELECT site_code, COUNT(DISTINCT record_id) FROM '{folder}/exam_records.parquet' GROUP BY 1"
        ).fetchall()
    )
    for r in sites.approx_distinct_records(spark, folder).collect():
        assert abs(r.approx_records - exact[r.site_code]) <= 0.05 * exact[r.site_code]


def test_approx_quartiles_rank_error(spark):
    folder = data_dir("sf0.01")
    con = duckdb.connect()
    con.execute(
        f"""CREATE VIEW cur AS SELECT * FROM '{folder}/exam_records.parquet'
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY file_ts DESC, source_file DESC, source_line DESC) = 1"""
    )
    got = {(r.site_code, r.column_name): r for r in sites.approx_quartiles_by_site(spark, folder).collect()}
    for site in ["CLN-001", "CLN-002"]:
        for col in FEATURES:
            values = sorted(
                v for (v,) in con.execute(f"SELECT {col} FROM cur WHERE site_code = ? AND {col} IS NOT NULL AND NOT isnan({col})", [site]).fetchall()
            )
            r = got[(site, col)]
            n = len(values)
            assert r.n == n
            for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
                target = math.ceil(p * n)
                ranks = [i + 1 for i, v in enumerate(values) if v == q]
                assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
