"""Reports read from the ingested typed table give the same answers as reports read from the raw log."""

from __future__ import annotations

from cohortlens.operators import activity as M
from cohortlens.operators import segments as S
from cohortlens.operators import sessions as SS
from cohortlens.plans import jobs as J
from cohortlens.plans.inputs import Inputs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_reports_from_ingested_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    path = J.write_typed_actions(spark, folder)
    raw = Inputs.load(spark, folder)
    ingested = Inputs.from_ingested(spark, folder, path)
    assert _rows(raw.segment) == _rows(ingested.segment)
    assert _rows(SS.session_bounds(raw.kept)) == _rows(SS.session_bounds(ingested.kept))
    assert _rows(SS.session_gaps(raw.kept, raw.segment, raw.spec)) == _rows(
        SS.session_gaps(ingested.kept, ingested.segment, ingested.spec)
    )
    assert _rows(M.stickiness(raw.kept)) == _rows(M.stickiness(ingested.kept))
    assert _rows(S.segment_size_by_month(raw.kept, raw.tables.owned_events, raw.spec)) == _rows(
        S.segment_size_by_month(ingested.kept, ingested.tables.owned_events, ingested.spec)
    )
