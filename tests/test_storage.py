from spanload.jobs.storage import extent_overlap_check


def test_extents_with_the_same_first_block_overlap(spark, tmp_path):
    columns = "owner string, segment_name string, partition_name string, extent_id int, relative_fno int, block_id long, blocks long"
    rows = [("B", "T", None, 0, 1, 8, 8), ("A", "T", "P1", 0, 1, 8, 4), ("A", "T", None, 0, 1, 8, 2), ("A", "T", None, 1, 2, 8, 8), ("A", "T", None, 2, 1, 16, 8)]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "seg_extents.parquet"))
    got = sorted((r.block_a, r.block_b, r.segment_a, r.segment_b) for r in extent_overlap_check(spark, str(tmp_path)).collect())
    assert got == [(8, 8, "A.T", "A.T"), (8, 8, "A.T", "B.T"), (8, 8, "A.T", "B.T")]
