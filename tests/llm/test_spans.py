import numpy as np

from trajkit.llm.spans import merge_spans


def test_merge_spans_matches_coverage_mask_on_large_input(spark):
    starts_df = spark.range(60_000).selectExpr(
        "id", "int(id % 9 > 0) AS doc", "pmod(hash(id), 500000) AS start"
    )
    spans_df = starts_df.selectExpr("doc", "start", "start + id % 7 + 1 AS end")
    coverage = np.zeros((2, 500_010), bool)
    for span in spans_df.collect():
        coverage[span.doc, span.start + 1 : span.end + 1] = True
    merged = [
        np.ravel(row.spans).tolist()
        for row in merge_spans(spans_df, "doc").orderBy("doc").collect()
    ]
    assert (
        merged == [np.flatnonzero(np.diff(mask)).tolist() for mask in coverage]
        and len(merged[1]) > 40_000
    )
