"""Connected components settle whatever the shape of the graph."""

from playstar.operators.components import connected_components


def test_a_long_chain_a_star_and_a_pair(spark):
    links = [(i, i + 1) for i in range(500)] + [(1000 + i, 1000) for i in range(1, 300)] + [(7000, 6000), (6000, 7000), (9, 9)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    want = {i: 0 for i in range(501)} | {1000 + i: 1000 for i in range(300)} | {6000: 6000, 7000: 6000}
    assert got == want


def test_no_links_give_no_rows(spark):
    assert connected_components(spark.createDataFrame([(None, 1), (2, 2)], "a long, b long")).count() == 0
