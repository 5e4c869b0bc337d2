"""The scheduled report writes the same eight answers the single queries give."""

from __future__ import annotations

from cohortlens.plans import jobs as J
from cohortlens.plans import queries as Q


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_report_answers_match_queries(spark, data_dir):
    folder = f"{data_dir}/odd"
    written = {r.answer: r for r in J.failed_attempt_report(spark, folder).collect()}
    assert set(written) == set(J.REPORT_ANSWERS)
    for name in J.REPORT_ANSWERS:
        answer = spark.read.parquet(written[name].path)
        single = getattr(Q, name)(spark, folder)
        assert answer.columns == single.columns
        assert _rows(answer) == _rows(single), name
        assert written[name].n_rows == answer.count()
