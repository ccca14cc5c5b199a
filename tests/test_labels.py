"""Display labels: every report column has one, they are distinct, and the
labelled report can be written and read back unchanged."""

import pytest

from lablens import reports
from lablens.functions.labels import CDR_LABELS, COMPOSITION_LABELS, QC_DASHBOARD_LABELS, with_labels
from lablens.plans import qc
from lablens.sources.lab_tables import tables_from


@pytest.mark.parametrize("build,labels", [
    (lambda spark, d: qc.qc_dashboard(tables_from(spark, d), all_parent_panels=True, sort=False), QC_DASHBOARD_LABELS),
    (reports.composition_report, COMPOSITION_LABELS),
    (reports.cdr_report, CDR_LABELS),
])
def test_labels_cover_report_and_round_trip(spark, sf0001, scratch, build, labels):
    df = build(spark, sf0001)
    assert set(df.columns) <= set(labels)
    labelled = with_labels(df, labels)
    assert len(set(labelled.columns)) == len(labelled.columns)
    path = f"{scratch}/labelled"
    labelled.write.parquet(path)
    back = spark.read.parquet(path)
    assert back.columns == labelled.columns
    assert back.count() == df.count()


def test_stored_report_equals_the_report(spark, sf0001, scratch):
    stored = reports.cdr_report_table(spark, sf0001, f"{scratch}/cdrs")
    assert stored.columns == list(CDR_LABELS.values())
    assert sorted(map(repr, map(tuple, stored.collect()))) == sorted(
        map(repr, map(tuple, reports.cdr_report(spark, sf0001).collect())))
