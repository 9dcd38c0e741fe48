"""Graph analysis of the co-author and publisher-author networks.

A byline with k authors is stored as k memberships of one team, never as k^2 pairwise edges.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslens.functions.bylines import persons
from presslens.functions.hosts import has_generic_tld
from presslens.operators.articles import filter_not_null, with_country
from presslens.operators.authors import explode_authors, filter_multi_author_bylines
from presslens.operators.graphs import connected_components
from presslens.operators.grouping import (
    mode_per_group,
    count_by,
    get_shuffle_partitions,
)
from presslens.operators.joins import lookup
from presslens.session import session_settings
from presslens.sources.corpus import union_all
from presslens.sources.workspace import materialize

# Target number of membership rows per task.
SEATS_PER_TASK = 100_000

_STEPS_PER_CHECKPOINT = 5


def coauthor_groups(articles: DataFrame) -> DataFrame:
    """Assign each person with a co-author to a connected component of the co-author graph."""
    components = connected_components(_extract_teams(articles))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(components, groups, "component").select(
        F.col("node").alias("person"), "group_id", "group_size"
    )


def coauthor_centrality(
    articles: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the co-author graph, weighting edges by the number of shared articles.

    Scores are initialized to 1 and always sum to the number of authors.
    """
    authors, memberships = _build_indexed_network(articles)
    return (
        authors.join(_compute_pagerank(authors, memberships, steps, damping), "id")
        .join(_count_coauthors(authors, memberships), "id")
        .select("person", "n_coauthors", "score")
    )


def _compute_pagerank(
    authors: DataFrame, memberships: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Run PageRank over the author-team graph and return ``id, score``.

    Each iteration sums member contributions per team and sends the total back to every member. A
    synthetic single-member team with negative weight cancels an author's own contributions. Edges
    are cached twice, partitioned by author and by team, so an iteration shuffles only contributions
    and totals. Authors with very many teams are salted across ``part`` values to limit skew.
    """
    self_corrections = authors.select("id", -1 - F.col("id"), -F.col("n_articles"))
    edges = memberships.select("id", "team", "n_articles").union(self_corrections)
    n_edges, max_teams = authors.agg(
        F.sum(F.col("n_teams") + 1), F.max("n_teams")
    ).first()
    n_partitions = min(
        math.ceil((n_edges or 1) / SEATS_PER_TASK), get_shuffle_partitions(authors)
    )
    join_keys = ["id", "part"] if (max_teams or 0) > SEATS_PER_TASK else ["id"]

    scores = authors.select(
        "id", "strength", F.ceil(F.col("n_teams") / SEATS_PER_TASK), F.lit(1.0)
    )
    scores = scores.toDF("id", "strength", "n_parts", "score")
    edges = materialize(lookup(edges, scores.drop("score"), "id"), "seats")
    edges_by_author = edges.select(
        "id", F.pmod(F.xxhash64("team"), "n_parts").alias("part"), "team"
    )
    edges_by_author = edges_by_author.repartition(n_partitions, *join_keys).persist()
    edges_by_team = edges.repartition(n_partitions, "team").persist()
    salt = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    spark_conf = {
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.adaptive.enabled": "false",
    }
    try:
        with session_settings(authors.sparkSession, spark_conf):
            for step in range(1, steps + 1):
                salted_scores = scores.withColumn("part", salt).hint("shuffle_hash")
                contribution_sum = F.sum(F.col("score") / F.col("strength")).alias(
                    "pot"
                )
                team_totals = (
                    edges_by_author.join(salted_scores, join_keys)
                    .groupBy("team")
                    .agg(contribution_sum)
                    .hint("shuffle_hash")
                )
                incoming_score = F.sum(F.col("n_articles") * F.col("pot"))
                scores = (
                    edges_by_team.join(team_totals, "team")
                    .groupBy("id")
                    .agg(
                        F.max("strength").alias("strength"),
                        F.max("n_parts").alias("n_parts"),
                        (1 - damping + damping * incoming_score).alias("score"),
                    )
                )
                if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
                    scores = materialize(scores, "scores")
    finally:
        edges_by_author.unpersist()
        edges_by_team.unpersist()
    return scores.select("id", "score")


def propagate_publisher_country(articles: DataFrame, countries: DataFrame) -> DataFrame:
    """Infer countries for publishers with a generic TLD by label propagation over shared authors.

    Starting from publishers with a known country, each author takes the most frequent country of
    their publishers, then each publisher the most frequent of its authors, until no new publisher
    is labelled. ``assigned_round`` is the iteration in which a publisher was labelled.
    """
    eligible = with_country(
        filter_not_null(articles, "publisher"), countries, how="left"
    ).filter(F.col("country").isNotNull() | has_generic_tld(F.col("publisher")))
    publishers = materialize(
        eligible.select("publisher", "country").distinct(), "publishers"
    )
    edges = (
        explode_authors(eligible, "publisher").select("publisher", "person").distinct()
    )
    publisher_frontier = filter_not_null(publishers, "country")
    assignments = []
    for step in count():
        assignments.append(publisher_frontier.withColumn("assigned_round", F.lit(step)))
        author_frontier, edges = _propagate_labels(
            edges, publisher_frontier, "publisher", "person"
        )
        publisher_frontier, edges = _propagate_labels(
            edges, author_frontier, "person", "publisher"
        )
        if publisher_frontier.isEmpty():
            return publishers.select("publisher").join(
                union_all(assignments), "publisher", "left"
            )


def _propagate_labels(
    edges: DataFrame, frontier: DataFrame, source: str, target: str
) -> tuple[DataFrame, DataFrame]:
    """Propagate countries one hop from ``frontier``; return labelled targets and remaining edges.

    Earlier frontiers need not be revisited because all their neighbours are already labelled.
    """
    joined_edges = materialize(lookup(edges, frontier, source, how="left"), "ballots")
    remaining_edges = joined_edges.filter(F.col("country").isNull()).drop("country")
    return (
        mode_per_group(filter_not_null(joined_edges, "country"), [target], "country"),
        remaining_edges,
    )


def _extract_teams(articles: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the sorted ``members`` of each byline with at least two authors."""
    members = F.sort_array(persons(F.col("author"))).alias("members")
    return (
        filter_multi_author_bylines(articles)
        .select(*keep_cols, members)
        .filter(F.size("members") > 1)
    )


def _build_indexed_network(articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the author and membership tables, with numeric ``id`` and ``team`` keys.

    ``strength`` is an author's weighted degree. ``circle`` is a hash of their set of teams, shared
    by authors with identical memberships. Author IDs are assigned in order of largest team, so the
    members of a team tend to have contiguous IDs.
    """
    teams = count_by(
        _extract_teams(articles, "article_id").distinct(), "members", into="n_articles"
    )
    team_cols = {
        "team": F.monotonically_increasing_id(),
        "n_others": F.size("members") - 1,
    }
    team_members = (
        teams.withColumns(team_cols)
        .withColumn("person", F.explode("members"))
        .drop("members")
    )
    team_members = materialize(team_members, "teams")
    team_set_hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "team")) for seed in range(2)]
    authors = materialize(
        team_members.groupBy("person")
        .agg(
            F.sum(F.col("n_articles") * F.col("n_others")).alias("strength"),
            F.sum("n_articles").alias("n_articles"),
            F.count("*").alias("n_teams"),
            F.max(F.struct("n_others", "team")).alias("largest"),
            F.struct(*team_set_hashes).alias("circle"),
        )
        .repartition("largest")
        .sortWithinPartitions("largest", "circle", "person")
        .withColumn("id", F.monotonically_increasing_id()),
        "people",
    )
    memberships = lookup(team_members, authors.select("person", "id"), "person")
    return authors, materialize(memberships.select("id", "team", "n_articles"), "teams")


def _count_coauthors(authors: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count distinct co-authors per ``id``: those in the largest team plus those outside it."""
    extra_counts = (
        _secondary_team_bitsets(authors, memberships)
        .groupBy("circle", "team", "word")
        .agg(F.bit_or("bits").alias("further"))
        .join(_build_team_bitsets(memberships), ["team", "word"], "left")
        .groupBy("circle")
        .agg(
            F.sum(F.bit_count(F.expr("further & ~coalesce(bits, 0)"))).alias("n_beyond")
        )
    )
    n_coauthors = F.col("largest.n_others") + F.coalesce("n_beyond", F.lit(0))
    return lookup(authors, extra_counts, "circle", how="left").select(
        "id", n_coauthors.alias("n_coauthors")
    )


def _secondary_team_bitsets(authors: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return bitsets for all teams of a ``circle`` but the largest, whose ID is given as ``team``.

    Using one representative per ``circle`` avoids repeating a bitset for every shared member when
    two large teams overlap.
    """
    representatives = authors.filter(F.col("n_teams") > 1).groupBy("circle")
    representatives = representatives.agg(
        F.min("id").alias("id"), F.min("largest.team").alias("largest")
    )
    secondary_teams = lookup(memberships, representatives, "id").filter(
        F.col("team") != F.col("largest")
    )
    bitsets = secondary_teams.join(_build_team_bitsets(memberships), "team")
    return bitsets.select("circle", F.col("largest").alias("team"), "word", "bits")


def _build_team_bitsets(memberships: DataFrame) -> DataFrame:
    """Encode each team's members as a bitset in ``bits``, with 64 author IDs per ``word``."""
    return memberships.groupBy("team", F.shiftright("id", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(id % 64))")).alias("bits")
    )
