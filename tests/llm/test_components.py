import random

from reportloom.llm.components import connected_components
from reportloom.llm.rows import stored
from tests.llm.corpus import classes


def test_finds_components_of_chain_star_and_random_graphs_across_tasks(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(600)]
        + [(900, n) for n in range(700, 1500)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 4000), rng.randrange(2000, 4000)) for _ in range(900)
    ]
    result_df = connected_components(
        stored(spark.createDataFrame(edges, "node long, other long")),
        links_per_task=300,
    )
    roots = dict(result_df.collect())
    components = classes(5001, edges)
    assert roots.keys() == {node for edge in edges for node in edge}
    assert all(
        root in components[node] and root == roots[min(components[node])]
        for node, root in roots.items()
    )
