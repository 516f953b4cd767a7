"""The combined profile report carries exactly the numbers of the individual sections."""

import math

from payrisk.plans import profile
from tests.helpers import sf_dir


def test_report_sections_match_jobs(spark):
    folder = sf_dir("sf0.001")
    report = profile.profile_report_job(spark, folder).collect()
    keys = [(r.section, r.column, r.item, r.metric) for r in report]
    assert len(keys) == len(set(keys))
    got = {k: r.value for k, r in zip(keys, report)}
    for r in profile.numeric_summary_job(spark, folder).collect():
        for m in ("count", "mean", "std", "min", "q25", "q50", "q75", "max"):
            x, y = got[("numeric_summary", r.column, None, m)], r[m]
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    for r in profile.histogram_job(spark, folder).collect():
        assert got[("histogram", r.column, str(r.bin), "count")] == r["count"]
    for r in profile.correlation_matrix_job(spark, folder).collect():
        x = got[("correlation_matrix", f"{r.column_a}|{r.column_b}", None, "corr")]
        assert (x is None and r.corr is None) or math.isclose(x, r.corr, rel_tol=1e-9)
    sections = {k[0] for k in keys}
    assert {"overview", "numeric_summary", "categorical_summary", "missing_report", "histogram",
            "density", "quartiles_by_target", "value_counts", "correlation_matrix",
            "target_distribution", "target_crosstab"} <= sections
