"""Landed documents: staging, flattening, direct loads and file reads.

The documents are made up for the tests.
"""

import gzip
import json
import os


def _doc(n, tag="r"):
    return {"meta": {"view": {"name": "made up"}}, "data": [[f"{tag}{i}", i, None] for i in range(n)]}


def test_file_stream_ingest_loads_each_file_once(spark, scratch):
    from ampline.streaming import ingest

    landing = os.path.join(scratch, "landing", "2024", "03", "01")
    os.makedirs(landing)
    with open(os.path.join(landing, "one.json"), "w") as f:
        json.dump(_doc(2), f)
    with gzip.open(os.path.join(landing, "two.json.gz"), "wt") as f:
        json.dump([_doc(1, "g"), {"data": []}], f)
    staging = os.path.join(scratch, "staging")
    chk = os.path.join(scratch, "chk")
    root = os.path.join(scratch, "landing")
    ingest.ingest_stream(spark, ingest.landing_stream_from_files(spark, root), staging, chk)
    ingest.ingest_stream(spark, ingest.landing_stream_from_files(spark, root), staging, chk)
    staged = ingest.read_staging(spark, staging)
    got = sorted((os.path.basename(r.source_file_name), r.doc_index, r.record_count) for r in staged.collect())
    assert got == [("one.json", 0, 2), ("two.json.gz", 0, 1), ("two.json.gz", 1, 0)]
