"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame

from churnkeel.llm.frames import attach, checkpoint_to_storage
from churnkeel.plans.frames import aggregate, project


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the ``a``-``b`` edge list to the smallest node in its ``component``, omitting roots.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the graph converges to stars. The
    edge count never increases, and even a long chain needs only a logarithmic number of iterations.
    """
    edges_df = project(
        pairs_df.filter("a != b"), high="greatest(a, b)", low="least(a, b)"
    )
    while True:
        # Large-star: connect each node's larger neighbours to its smallest neighbour.
        parents_df = aggregate(
            project(edges_df, low="high", parent="low"), ["low"], parent="min(parent)"
        )
        large_star_df = project(
            attach(edges_df, parents_df, ["low"], "left"),
            "high",
            low="coalesce(parent, low)",
            moved="parent IS NOT NULL",
        )
        # Small-star: connect each node and its other smaller neighbours to its smallest neighbour.
        min_neighbours_df = aggregate(large_star_df, ["high"], least="min(low)")
        small_star_df = project(
            attach(large_star_df, min_neighbours_df, ["high"]),
            high="IF(low = least, high, low)",
            low="least",
            moved="moved OR low > least",
        )
        edges_df = checkpoint_to_storage(
            aggregate(small_star_df, ["high", "low"], moved="max(moved)")
        )
        if edges_df.filter("moved").isEmpty():
            return project(edges_df, node="high", component="low")
