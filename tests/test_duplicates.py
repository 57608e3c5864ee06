from scholarlake.operators import duplicates


def test_links_move_to_the_survivor_once(spark):
    papers = spark.createDataFrame(
        [("a", "10.1/X", 3), ("b", " https://doi.org/10.1/x ", 9), ("c", "doi:10.1/x", None), ("d", None, 1), ("e", "", 2)],
        "paper_id string, doi string, cited_by_count int")
    links = spark.createDataFrame(
        [("a", "p", 1), ("b", "p", 2), ("c", "q", 3), ("a", "q", 4), ("d", "p", 5), ("gone", "p", 6)],
        "paper_id string, author_id string, author_position int")
    merged = duplicates.merged_into(papers)
    assert sorted(map(tuple, merged.collect())) == [("a", "b"), ("c", "b")]
    left, moved = duplicates.without_merged(papers, merged), duplicates.moved_links(links, merged)
    assert moved.columns == links.columns
    assert sorted(map(tuple, moved.collect())) == [("b", "p", 2), ("b", "q", 4), ("d", "p", 5), ("gone", "p", 6)]
    assert sorted(map(tuple, duplicates.merge_summary(left, moved, merged).collect())) == [
        ("b", 2, 9, 2), ("d", 0, 1, 1), ("e", 0, 2, 0)]
    assert duplicates.merged_into(left).isEmpty()
