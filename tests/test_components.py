from gridcase.operators.components import connected_components
from gridcase.operators.network import zone_islands


def test_a_long_chain_a_ring_and_a_single_node(spark):
    chain = [(i, i + 1) for i in range(1, 300)]
    edges = chain + [(1000, 1001), (1001, 1002), (1002, 1000), (5000, 5000), (None, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert got == {**{i: 1 for i in range(1, 301)}, 1000: 1000, 1001: 1000, 1002: 1000, 5000: 5000}


def test_islands_of_a_case_with_many_zones_in_a_row(spark):
    zones = spark.createDataFrame([(1, z) for z in range(1, 121)] + [(2, 1)], "case_id long, zone_no int")
    lines = spark.createDataFrame([(1, z, z + 1, 5.0 if z != 60 else 0.0) for z in range(1, 120)] + [(2, 1, 9, 5.0)],
                                  "case_id long, start_zone int, end_zone int, rating_mw double")
    got = {(r.case_id, r.zone_no): (r.island, r.island_size) for r in zone_islands(zones, lines).collect()}
    assert got == {**{(1, z): (1 if z <= 60 else 61, 60) for z in range(1, 121)}, (2, 1): (1, 1)}
