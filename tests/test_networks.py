"""Tests comparing graph analyses with pure-Python references that enumerate every pair."""

import random
from collections import Counter
from itertools import count, pairwise, permutations

import pytest

from presslens.defaults import COUNTRIES
from presslens.operators import networks
from presslens.operators.graphs import connected_components
from presslens.plans import authors, glossaries, publishers
from presslens.sources.tables import literal_table
from tests import plain
from tests.support import articles, assert_same_rows, read_table_rows


def test_connected_components_of_long_chain_star_and_isolated_node(
    spark, beyond_limits
):
    rng = random.Random(1)
    chain = [f"c{n}" for n in rng.sample(range(1000), 300)]
    groups = [
        *map(list, pairwise(chain)),
        *(["hub", f"s{n}"] for n in range(300)),
        ["alone"],
        [],
    ]
    df = literal_table(
        spark, zip(rng.sample(groups, len(groups))), "members array<string>"
    )
    result = connected_components(df).select("component", "node").collect()
    expected = plain.components(map(set, groups))
    assert sorted(map(sorted, plain.group_by_key(result).values())) == sorted(
        map(sorted, expected)
    )


def test_coauthor_groups(spark, data_dir):
    teams = [
        plain.persons(row["author"]) for row in plain.read_distinct_articles(data_dir)
    ]
    groups = plain.components(team for team in teams if len(team) > 1)
    expected = [
        (author, min(group), len(group)) for group in groups for author in group
    ]
    assert_same_rows(authors.coauthor_groups(spark, data_dir), expected)


def test_coauthor_centrality(spark, data_dir):
    teams = [
        plain.persons(row["author"]) for row in plain.read_distinct_articles(data_dir)
    ]
    weights = Counter(pair for team in teams for pair in permutations(team, 2))
    degree = Counter(src for src, _ in weights)
    weighted_degree = Counter(src for src, _ in weights.elements())
    scores = dict.fromkeys(degree, 1.0)
    for _ in range(20):
        contributions = Counter()
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / weighted_degree[src]
        scores = {
            author: 0.15 + 0.85 * total for author, total in contributions.items()
        }
    expected = [(author, degree[author], score) for author, score in scores.items()]
    assert_same_rows(authors.coauthor_centrality(spark, data_dir), expected)


def test_glossary_concepts(spark, data_dir):
    entries = glossaries.extract_glossary(spark, data_dir).collect()
    pages = plain.group_by_key(
        ((e.doc_id, e.page_idx), (e.code, e.term.lower())) for e in entries
    )
    expected = [
        (
            *term,
            ":".join(min(concept)),
            len(concept),
            len({code for code, _ in concept}),
        )
        for concept in plain.components(map(set, pages.values()))
        for term in concept
    ]
    assert_same_rows(glossaries.glossary_concepts(spark, data_dir), expected)


def test_propagated_countries(spark, data_dir):
    host_labels, generic_hosts, edges = {}, set(), set()
    for row in read_table_rows(data_dir, "articles"):
        host = row["publisher"] or ""
        if country := COUNTRIES.get(plain.host_suffix(host)):
            host_labels[host] = (country, 0)
        elif host.endswith((".com", ".net", ".org", ".news")):
            generic_hosts.add(host)
        else:
            continue
        edges |= {(host, author) for author in plain.persons(row["author"])}

    author_labels = {}
    for step in count(1):
        votes = plain.group_by_key(
            (a, host_labels[h][0]) for h, a in edges if h in host_labels
        )
        author_labels = {
            author: plain.most_common_value(labels) for author, labels in votes.items()
        } | author_labels
        votes = plain.group_by_key(
            (h, author_labels[a])
            for h, a in edges
            if a in author_labels and h not in host_labels
        )
        host_labels |= {
            host: (plain.most_common_value(labels), step)
            for host, labels in votes.items()
        }
        if not votes:
            break
    expected = [
        (host, *host_labels.get(host, (None, None)))
        for host in generic_hosts | set(host_labels)
    ]
    assert_same_rows(publishers.propagate_publisher_country(spark, data_dir), expected)


def test_centrality_handles_large_overlapping_teams_without_enumerating_pairs(spark):
    id_ranges = [range(0, 3000), range(2000, 4000), range(2500, 4100)]
    df = articles(
        spark, [{"author": ";".join(f"p {n}" for n in ids)} for ids in id_ranges]
    )
    assert (
        networks._secondary_team_bitsets(*networks._build_indexed_network(df)).count()
        < 200
    )
    result = networks.coauthor_centrality(df, steps=2).collect()
    degrees = Counter(row.n_coauthors for row in result)
    assert degrees == {2999: 2000, 3999: 500, 4099: 500, 2099: 1000, 1599: 100}
    assert sum(row.score for row in result) == pytest.approx(4100)
