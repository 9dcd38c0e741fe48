"""Topic coverage and lexicon audits. See ``operators.topics`` and ``operators.terms``."""

from pyspark.sql import DataFrame, SparkSession

from presslens.jobs import word_index
from presslens.operators import patterns, terms, topics
from presslens.operators.articles import filter_study_partitions
from presslens.plans import sql
from presslens.plans.sql import IN_STUDY, TOPICS
from presslens.sources.tables import read_tables
from presslens.sources.workspace import new_scratch_path

_STUDY_PARTITION_FILTER = f"folder_year {IN_STUDY}"

_COUNTS = """count(*) AS n_articles, count(*) FILTER (on_topic) AS n_topic,
    n_topic / n_articles AS share"""

_MENTIONS = f"""{TOPICS},
mentions AS (
    SELECT article_id, language, lower(plain_text) AS text, held, unnest(held) AS term FROM flagged
)"""


def _read_inputs(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "articles", "lexicon", *extra_tables)


def topic_counts_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per year and language with a Unicode case-insensitive term match."""
    articles, lexicon = _read_inputs(spark, data_dir)
    return patterns.topic_counts(
        filter_study_partitions(articles), lexicon, unicode_case=True
    )


TOPIC_COUNTS_UNICODE_SQL = sql.topic_counts(
    sql.regex_search("lower(plain_text)"), _STUDY_PARTITION_FILTER
)


def topic_counts_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per year and language with a literal (non-regex) term match."""
    articles, lexicon = _read_inputs(spark, data_dir)
    return patterns.topic_counts(
        filter_study_partitions(articles), lexicon, literal=True
    )


TOPIC_COUNTS_LITERAL_SQL = sql.topic_counts(
    f"contains({sql.ASCII_LOWER_TEXT}, term)", _STUDY_PARTITION_FILTER
)


def topic_share_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of on-topic articles per language and year."""
    return topics.topic_share_by_language(*_read_inputs(spark, data_dir))


TOPIC_SHARE_BY_LANGUAGE_SQL = f"""
WITH {TOPICS}
SELECT folder_year AS year, language, {_COUNTS} FROM flagged WHERE covered GROUP BY 1, 2"""


def topic_share_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly and trailing 12-month on-topic share per country."""
    return topics.topic_share_by_country_month(
        *_read_inputs(spark, data_dir, "countries")
    )


TOPIC_SHARE_BY_COUNTRY_MONTH_SQL = f"""
WITH {TOPICS}
SELECT *, sum(n_topic) OVER past_year / sum(n_articles) OVER past_year AS share_12_months
FROM (
    SELECT country, date_trunc('month', strict_date)::DATE AS month, {_COUNTS}
    FROM flagged WHERE covered AND country IS NOT NULL AND year(strict_date) {IN_STUDY}
    GROUP BY 1, 2
)
WINDOW past_year AS (PARTITION BY country ORDER BY month RANGE INTERVAL 11 MONTH PRECEDING)"""


def topic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive weeks where a language's topic share is at least 2x its recent baseline."""
    return topics.topic_bursts(*_read_inputs(spark, data_dir))


TOPIC_BURSTS_SQL = f"""
WITH {TOPICS},
weeks AS (
    SELECT language, date_trunc('week', strict_date)::DATE AS week, {_COUNTS}
    FROM flagged WHERE year(strict_date) {IN_STUDY} GROUP BY 1, 2
),
bursting AS (
    SELECT now.language, now.week, now.n_articles, now.n_topic
    FROM weeks AS now JOIN weeks AS past
        ON past.language = now.language AND past.week BETWEEN now.week - 84 AND now.week - 7
    GROUP BY 1, 2, 3, 4
    HAVING now.n_topic >= 3
        AND now.n_topic * sum(past.n_articles) >= 2 * sum(past.n_topic) * now.n_articles
)
SELECT language, min(week) AS first_week, max(week) AS last_week,
    sum(n_articles)::BIGINT AS n_articles, sum(n_topic)::BIGINT AS n_topic
FROM (
    SELECT *, week - 7 * row_number() OVER (PARTITION BY language ORDER BY week)::INT AS run
    FROM bursting
)
GROUP BY language, run"""


def topic_share_steady_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly on-topic share for publishers that are present in every year."""
    return topics.topic_share_steady_publishers(*_read_inputs(spark, data_dir))


TOPIC_SHARE_STEADY_PUBLISHERS_SQL = f"""
WITH {TOPICS},
outlets AS (
    SELECT publisher, folder_year, {_COUNTS}, count(*) OVER (PARTITION BY publisher) = 9 AS steady
    FROM flagged WHERE covered AND publisher IS NOT NULL AND folder_year {IN_STUDY} GROUP BY 1, 2
)
SELECT folder_year AS year, sum(n_topic) / sum(n_articles) AS share_all,
    count(*) FILTER (steady) AS n_steady,
    sum(n_topic) FILTER (steady) / sum(n_articles) FILTER (steady) AS share_steady,
    avg(share) FILTER (steady) AS mean_steady_share
FROM outlets GROUP BY 1"""


def multi_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles that mention each topic in the body, the headline or either."""
    return topics.multi_topic_counts(
        *read_tables(spark, data_dir, "articles", "topic_lexicons")
    )


MULTI_TOPIC_COUNTS_SQL = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS nth, partition_year AS year, language,
        lower(plain_text) AS body, lower(title) AS title
    FROM articles
),
marks AS (
    SELECT nth, topic, year, language,
        bool_or(contains(body, term)) AS in_body, bool_or(contains(title, term)) AS in_title
    FROM texts JOIN (
        SELECT topic, lower(language) AS language, lower(term) AS term
        FROM topic_lexicons WHERE topic IS NOT NULL AND term <> ''
    ) USING (language)
    GROUP BY ALL
)
SELECT topic, year, language, count(*) FILTER (in_body) AS n_body,
    count(*) FILTER (in_title) AS n_title, count(*) AS n_either
FROM marks WHERE in_body OR in_title GROUP BY ALL"""


def term_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles with substring and whole-word matches per term, including unused terms."""
    return terms.term_hit_counts(*_read_inputs(spark, data_dir))


TERM_HIT_COUNTS_SQL = rf"""
WITH {_MENTIONS}
SELECT language, term, count(text) AS n_articles,
    count(*) FILTER (
        regexp_matches(text, '(^|[^\pL\pM\pN])' || regexp_escape(term) || '($|[^\pL\pM\pN])')
    ) AS n_whole_word,
    count(*) FILTER (len(held) = 1) AS n_sole
FROM terms LEFT JOIN mentions USING (language, term) GROUP BY ALL"""


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute article-level co-occurrence counts and lift for pairs of terms."""
    return terms.term_cooccurrence(*_read_inputs(spark, data_dir))


TERM_COOCCURRENCE_SQL = f"""
WITH {_MENTIONS},
singles AS (SELECT language, term, count(*) AS n FROM mentions GROUP BY ALL),
pairs AS (
    SELECT language, term_a, term_b, count(*) AS n_both
    FROM (SELECT language, term AS term_a, unnest(held) AS term_b FROM mentions)
    WHERE term_a < term_b GROUP BY ALL
)
SELECT pairs.*, n_both * n_all / (n_a * n_b) AS lift
FROM pairs
    JOIN singles AS a(language, term_a, n_a) USING (language, term_a)
    JOIN singles AS b(language, term_b, n_b) USING (language, term_b)
    JOIN (SELECT language, count(*) AS n_all FROM articles GROUP BY ALL) USING (language)"""


def term_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract keyword-in-context snippets for manual review of lexicon matches."""
    return terms.term_contexts(*_read_inputs(spark, data_dir))


TERM_CONTEXTS_SQL = f"""
WITH {_MENTIONS}
SELECT DISTINCT article_id, term, strpos(text, term)::INT AS first_position,
    (len(string_split(text, term)) - 1)::INT AS n_mentions,
    text[greatest(first_position - 40, 1) : first_position + length(term) + 39] AS context
FROM mentions"""


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new lexicon terms, ranked by their association with on-topic articles."""
    return terms.lexicon_candidates(*_read_inputs(spark, data_dir))


LEXICON_CANDIDATES_SQL = rf"""
WITH {TOPICS},
uses AS (
    SELECT language, on_topic,
        unnest(list_distinct(regexp_extract_all(lower(plain_text), '[\pL\pM]+'))) AS word
    FROM flagged
),
scored AS (
    SELECT language, word, count(*) FILTER (on_topic) AS n_topic,
        count(*) FILTER (NOT on_topic) AS n_other, (n_topic + 1) / (n_other + 1) AS score
    FROM uses ANTI JOIN (
        SELECT language, unnest(regexp_extract_all(term, '[\pL\pM]+')) AS word FROM terms
    ) USING (language, word)
    GROUP BY 1, 2 HAVING n_topic >= 3
)
SELECT language, row_number() OVER (PARTITION BY language ORDER BY score DESC, word)::INT AS rank,
    word, n_topic, n_other, score
FROM scored QUALIFY rank <= 20"""


def index_and_search_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index of the articles and search it for every topic lexicon phrase."""
    articles, topic_lexicons = read_tables(
        spark, data_dir, "articles", "topic_lexicons"
    )
    index_path = output or new_scratch_path(spark, "word-index")
    word_index.build_index(articles, index_path)
    return word_index.search_index(index_path, topic_lexicons)


_WORD = r"(?:[^\PL\p{Han}\p{Hiragana}\p{Katakana}]|[\pM\pN])+|\pL"

INDEX_AND_SEARCH_CORPUS_SQL = f"""
WITH places AS (
    SELECT article_id, language, unnest(words) AS word, generate_subscripts(words, 1) AS nth
    FROM (
        SELECT DISTINCT article_id, language,
            regexp_extract_all(lower(plain_text), '{_WORD}') AS words
        FROM articles
    )
),
parts AS (
    SELECT language, array_to_string(words, ' ') AS phrase, len(words) AS n_words,
        unnest(words) AS word, generate_subscripts(words, 1) AS nth
    FROM (
        SELECT DISTINCT lower(language) AS language,
            regexp_extract_all(lower(term), '{_WORD}') AS words
        FROM topic_lexicons
    )
)
SELECT language, phrase, article_id, count(*) AS n_hits, min(start)::INT AS first_pos
FROM (
    SELECT language, phrase, article_id, places.nth - parts.nth AS start
    FROM places JOIN parts USING (language, word) GROUP BY ALL HAVING count(*) = min(n_words)
)
GROUP BY ALL"""
