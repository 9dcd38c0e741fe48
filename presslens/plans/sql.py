"""Shared DuckDB SQL fragments for the ``*_SQL`` queries, mostly CTEs."""

IN_STUDY = "BETWEEN 2016 AND 2024"

_TRIMMED = r"regexp_replace(published_date, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"
_VALID_YEAR = f"NOT starts_with({_TRIMMED}, '0000')"
_DAY = r"\d{4}-\d\d?-\d\d?"
_TIME = r"[ T]([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d(\.\d+)?)?"

# Articles enriched with parsed dates (strict, repaired, lenient), country and author first name.
FACTS = rf"""
facts AS (
    SELECT articles.*, partition_year AS folder_year, domain, country,
        regexp_extract(publisher, '[A-Za-z]+$') AS suffix,
        lower(regexp_extract(author, '^[^ ]*')) AS first_name,
        CASE WHEN regexp_full_match(published_date, '\d{{4}}-\d\d-\d\d') AND {_VALID_YEAR}
            THEN try_cast(published_date AS DATE) END AS strict_date,
        CASE WHEN regexp_full_match(published_date, '{_DAY}') AND {_VALID_YEAR}
            THEN try_cast(published_date AS DATE) END AS repaired_date,
        CASE WHEN NOT {_VALID_YEAR} THEN NULL
            WHEN regexp_full_match({_TRIMMED}, '\d{{4}}')
                THEN try_cast({_TRIMMED} || '-1-1' AS DATE)
            WHEN regexp_full_match({_TRIMMED}, '\d{{4}}-\d\d?')
                THEN try_cast({_TRIMMED} || '-1' AS DATE)
            WHEN regexp_full_match({_TRIMMED}, '{_DAY}({_TIME}Z?)?')
                THEN try_cast(regexp_extract({_TRIMMED}, '{_DAY}') AS DATE)
            WHEN regexp_full_match({_TRIMMED}, '{_DAY}{_TIME}[+-]\d\d(:?\d\d)?')
                THEN make_timestamp(epoch_us(try_cast({_TRIMMED} AS TIMESTAMPTZ)))::DATE
        END AS lenient_date
    FROM articles LEFT JOIN countries ON domain = regexp_extract(publisher, '[A-Za-z]+$')
)"""

# Valid lexicon terms, and the facts enriched with their matched terms and topic flags.
TOPICS = f"""{FACTS},
terms AS (
    SELECT DISTINCT lower(language) AS language, lower(term) AS term
    FROM lexicon WHERE language IS NOT NULL AND term <> ''
),
flagged AS (
    SELECT facts.*, own_terms IS NOT NULL AS covered,
        coalesce(list_filter(own_terms, lambda t: contains(lower(plain_text), t)), []) AS held,
        len(held) > 0 AS on_topic
    FROM facts LEFT JOIN (SELECT language, list(term) AS own_terms FROM terms GROUP BY ALL)
        USING (language)
)"""

# The facts exploded to one row per person in the byline.
PERSONS = f"""{FACTS},
mentions AS (
    SELECT * EXCLUDE (first_name), split_part(person, ' ', 1) AS first_name
    FROM (
        SELECT *, len(persons) AS n_persons, unnest(persons) AS person
        FROM (
            SELECT *, list_distinct([
                trim(piece, ' ')
                FOR piece IN regexp_split_to_array(
                    regexp_replace(lower(author), '^by ', ''), '[;,]| and ')
                IF contains(trim(piece, ' '), ' ')
            ]) AS persons
            FROM facts
        )
    )
)"""

MANIFEST = r"""
manifest AS (
    SELECT (row_number() OVER (ORDER BY listing_id, nth) - 1)::INT AS pos, path,
        regexp_extract(path, '[^/]*$') AS file_name,
        try_cast(regexp_extract(path, '^\d{4}') AS INT) AS partition_year
    FROM (
        SELECT listing_id, unnest(paths) AS path, generate_subscripts(paths, 1) AS nth
        FROM (
            SELECT listing_id,
                regexp_extract_all(body, '"rfilename"\s*:\s*"([^"]*\.parquet)"', 1) AS paths
            FROM shard_listings WHERE corpus = 'full'
        )
    )
)"""

_LINE_BREAK = r"\r\n|[\n\x0b\f\r\x{85}\x{2028}\x{2029}]"
_SPACE = r"[\s\pZ]"
_CODE = "BG|CS|DA|DE|EL|ES|ET|FI|FR|GA|HU|IT|LT|LV|MT|NL|PL|PT|RO|SK|SL|SV"

# Glossary entries, reassembled from the lines of each page.
ENTRIES = f"""
page_lines AS (
    SELECT doc_id, page_idx, len(lines) AS n_lines, generate_subscripts(lines, 1) AS nth,
        regexp_replace(replace(unnest(lines), chr(9), ''), '^{_SPACE}+|{_SPACE}+$', '', 'g') AS line
    FROM (
        SELECT *,
            regexp_split_to_array(regexp_replace(text, '({_LINE_BREAK})$', ''), '{_LINE_BREAK}') AS lines
        FROM glossary_pages QUALIFY page_idx <= max(page_idx) OVER (PARTITION BY doc_id) - 3
    )
),
entries AS (
    SELECT doc_id, page_idx, entry_idx, left(string_agg(line, ' ' ORDER BY nth), 2) AS code,
        regexp_replace(string_agg(line, ' ' ORDER BY nth), '^..{_SPACE}+', '') AS term
    FROM (
        SELECT *, sum(regexp_matches(line, '^({_CODE}){_SPACE}')::INT)
            OVER (PARTITION BY doc_id, page_idx ORDER BY nth)::INT AS entry_idx
        FROM page_lines WHERE nth < n_lines AND line <> ''
    )
    WHERE entry_idx > 0 GROUP BY doc_id, page_idx, entry_idx
)"""

# Male and female row counts and their ratio. Integer arithmetic gives exact half-up rounding.
RATIO = """
    count(*) FILTER (recoded = 'male') AS male, count(*) FILTER (recoded = 'female') AS female,
    ((200 * male + female) // (2 * nullif(female, 0))) / 100 AS male_female_ratio"""


def labels(
    names_table: str, alias: str = "labels", key_expr: str = "lower(trim(name, ' '))"
) -> str:
    """Build a CTE of the most frequent ``gender`` per ``first_name`` and its ``recoded`` label."""
    return f"""
{alias} AS (
    SELECT lower(trim(entry, ' ')) AS first_name, gender,
        CASE gender WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' ELSE gender END AS recoded,
        sum(n) OVER (PARTITION BY entry)::BIGINT AS n_rows,
        count(*) OVER (PARTITION BY entry) AS n_labels
    FROM (
        SELECT {key_expr} AS entry, gender, count(*) AS n
        FROM {names_table} WHERE name IS NOT NULL GROUP BY ALL
    )
    QUALIFY row_number() OVER (PARTITION BY entry ORDER BY n DESC, gender NULLS LAST) = 1
)"""


LABELS_BY_LANGUAGE = labels("names_by_language")
LABELS_BY_COUNTRY = labels("names_by_country")


def ratio_matrix(date_col: str, condition: str = "true") -> str:
    """Build a query for the male/female byline ratio per country, pivoted by ``date_col`` year."""
    pivot_columns = ", ".join(
        f'max(male_female_ratio) FILTER (year = {year}) AS "{year}"'
        for year in range(2016, 2025)
    )
    return f"""
WITH {FACTS}, {LABELS_BY_COUNTRY}
SELECT country, {pivot_columns}
FROM (
    SELECT country, year({date_col}) AS year, {RATIO}
    FROM facts JOIN labels USING (first_name)
    WHERE country IS NOT NULL AND year({date_col}) {IN_STUDY} AND {condition} GROUP BY 1, 2
)
GROUP BY country ORDER BY country"""


ASCII_LOWER_TEXT = (
    "translate(plain_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def regex_search(text_expr: str) -> str:
    """Build a predicate that matches ``term`` as a regex in which ``.`` matches no line break."""
    normalized_text = f"regexp_replace({text_expr}, '{_LINE_BREAK}', chr(10), 'g')"
    return f"try(regexp_matches({normalized_text}, term))"


def topic_counts(match: str, condition: str = "true") -> str:
    """Build a query counting articles with a matching ``term`` per partition year and language."""
    return f"""
WITH {TOPICS}, numbered AS (SELECT *, row_number() OVER () AS nth FROM facts WHERE {condition})
SELECT folder_year AS year, count(DISTINCT nth) AS no_climate_articles, language
FROM numbered JOIN terms USING (language) WHERE {match} GROUP BY ALL"""
