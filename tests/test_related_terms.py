"""Tests for related terms: materialized intermediate tables and blockwise counting."""

import itertools
import random

import pytest

from presslens.learning import related_terms
from presslens.sources.workspace import materialize
from tests.support import articles, assert_same_rows, make_dataframe


@pytest.fixture
def tables(spark):
    # Synthetic texts where "mean ocean height" shares its context words with the only lexicon term.
    rng = random.Random(2)
    context_stems = {
        "sea level": "tide",
        "mean ocean height": "tide",
        "cup final": "goal",
    }
    rows = []
    for phrase, stem in [*context_stems.items()] * 40:
        context = [stem + letter for letter in rng.choices("abcdefgh", k=4)]
        filler = ["any" + letter for letter in rng.choices("abcdefgh", k=20)]
        text = " – ".join(
            [*filler[:10], *context[:2], phrase, *context[2:], *filler[10:]]
        )
        rows.append({"language": "en", "plain_text": text})
    return articles(spark, rows), make_dataframe(
        spark, "lexicon", [("en", "sea level")]
    )


def test_materializes_pairs_only_for_lexicon_terms_and_top_candidates(
    tables, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr(related_terms, "materialize", materialize_spy)
    (top_row,) = related_terms.learn_related_terms(*tables, k=1, reach=3).collect()
    assert (top_row.candidate, top_row.closest_term) == (
        "mean ocean height",
        "sea level",
    )
    pairs = itertools.chain(
        *(df.collect() for df in materialized_dfs if "cue" in df.columns)
    )
    assert len({pair.word for pair in pairs}) == 2


def test_top_k_with_small_blocks_matches_full_ranking(tables, monkeypatch):
    full_ranking = related_terms.learn_related_terms(*tables, k=100, reach=3).collect()
    monkeypatch.setattr(related_terms, "WORDS_PER_BLOCK", 60)
    top_k_df = related_terms.learn_related_terms(*tables, k=2, reach=3)
    assert len(full_ranking) > 6
    assert_same_rows(top_k_df, [row for row in full_ranking if row.rank <= 2])
