"""Compare the graph jobs with brute-force results on the materialized co-star graph."""

from collections import Counter, defaultdict

import pytest

from reelstock.plans.catalog import collaboration
from tests.support import (
    assert_same_rows,
    names,
    read_table_rows,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory):
    casts = [
        "Star|b",
        "Star|a|a",
        "Star|Star",
        "b|c",
        "a|c",
        "c|d|e",
        "e|f",
        "x|y",
        "y|x",
        "solo",
        None,
    ]
    rows = [{"movie_id": 1, "cast_list": cast} for cast in casts]
    return write_tables(tmp_path_factory.mktemp("chain"), movies=rows)


@pytest.fixture(params=["sample_dir", "awkward_dir", "chain_dir", "empty_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("many_tasks")
    return request.getfixturevalue(request.param)


def load_costars_and_credits(data_dir: str) -> tuple[dict[str, set[str]], Counter]:
    costars, credits = defaultdict(set), Counter()
    for movie in read_table_rows(data_dir, "movies"):
        cast = names(movie["cast_list"])
        credits.update(cast)
        for actor in cast:
            costars[actor] |= set(cast) - {actor}
    return costars, credits


def shortest_path_lengths(start: str, costars: dict[str, set[str]]) -> dict[str, int]:
    hops, queue = {start: 0}, [start]
    for actor in queue:
        for costar in costars[actor] - hops.keys():
            hops[costar] = hops[actor] + 1
            queue.append(costar)
    return hops


def test_connected_components(spark, data_dir):
    costars, _ = load_costars_and_credits(data_dir)
    expected = {}
    for actor in sorted(costars):
        if actor not in expected:
            component = shortest_path_lengths(actor, costars)
            expected |= {
                member: (member, actor, len(component)) for member in component
            }
    assert_same_rows(
        collect_tuples(collaboration.costar_components(spark, data_dir)),
        expected.values(),
    )


def test_shortest_path_distances(spark, data_dir):
    costars, credits = load_costars_and_credits(data_dir)
    hops = (
        shortest_path_lengths(max(sorted(credits), key=credits.get), costars)
        if credits
        else {}
    )

    def get_predecessor(actor: str) -> str | None:
        predecessors = [
            costar
            for costar in costars[actor]
            if actor in hops and hops[costar] < hops[actor]
        ]
        return min(predecessors, default=None)

    expected = [(actor, hops.get(actor), get_predecessor(actor)) for actor in costars]
    assert_same_rows(
        collect_tuples(collaboration.costar_distance(spark, data_dir)), expected
    )


def test_actor_influence_matches_pagerank(spark, data_dir):
    costars = {
        actor: neighbors
        for actor, neighbors in load_costars_and_credits(data_dir)[0].items()
        if neighbors
    }
    scores = {actor: 1 / len(costars) for actor in costars}
    for _ in range(20):
        contributions = {
            actor: score / len(costars[actor]) for actor, score in scores.items()
        }
        scores = {
            actor: 0.15 / len(costars) + 0.85 * sum(map(contributions.get, neighbors))
            for actor, neighbors in costars.items()
        }
    expected = [(actor, len(costars[actor]), score) for actor, score in scores.items()]
    assert_same_rows(
        collect_tuples(collaboration.actor_influence(spark, data_dir)), expected
    )
