"""What a site's other documents add to a document's own probability."""

import pytest

from shockpanel.llm.quality import with_site_evidence


def test_documents_are_left_out_of_their_own_sites_mean(spark):
    alone = [(f"single{i}", "/", 0.9 if i % 2 else 0.2) for i in range(20)]
    good, bad = ([(host, "/a", p)] * 40 for host, p in (("good", 0.9), ("bad", 0.2)))
    odd = [("good", "/a", 0.5), ("bad", "/a", 0.5), (None, None, 0.5)]
    rows = spark.createDataFrame([*alone, *good, *bad, *odd], "host string, path string, own double")
    found = with_site_evidence(rows, "own", "host", "path", "quality").collect()
    assert len(found) == len(alone) + 83
    for r in found:
        if r.host is None or r.host.startswith("single"):
            assert r.quality == pytest.approx(r.own)
    middle = {r.host: r.quality for r in found if r.own == 0.5}
    assert middle["good"] > 0.7 and middle["bad"] < 0.3
    assert with_site_evidence(rows.limit(0), "own", "host", "path", "quality").count() == 0
