"""Small synthetic test tables covering edge cases and malformed crawl data."""

import json
import random
from datetime import datetime, timedelta

from presslens.defaults import COUNTRIES

EDGE_CASE_DATES = [
    *[
        None,
        "",
        "unknown",
        "20",
        "2020",
        "2020-3",
        "2020-13",
        "05/03/2020",
        "0000-01-01",
    ],
    *["2020-3-5", "2020-03-5", "2021-02-29", "2020-02-29", "2015-12-31", "2041-01-01"],
    *[
        " 2020-03-05 ",
        "2020-03-05\n",
        "2020-03-05 10:00:00",
        "2020-03-05T25:00:00",
        "2020-03-05x",
    ],
    *[
        "2019-12-31T23:30:00.250-05:00",
        "2020-03-01T00:20:00+02:00",
        "2020-06-30T23:59:59Z",
    ],
]
PUBLISHERS = [
    *["big.co.uk"] * 8,
    *[
        "a.de",
        "b.de",
        "c.fr",
        "d.it",
        "e.es",
        "f.nl",
        "g.us",
        "de",
        "h.com",
        "i.org",
        "j.news",
    ],
    *[
        "A.DE",
        "a.de/",
        "a.de ",
        "a.de\n",
        "a.de:80",
        "10.0.0.1",
        "k.pl",
        "x.éde",
        "",
        None,
    ],
]
AUTHORS = [
    *["Anna Berg"] * 6,
    *[
        "JOHN Smith",
        "Kim Lee",
        "Andrea Conti",
        "Élodie Petit",
        "Sam Stone",
        "Noa Roth",
        "Zed Zee",
    ],
    *[
        " Anna Berg",
        "By John Smith",
        "Lee, Anna",
        "Newsdesk",
        "Anna\tBerg",
        "Anna\u00a0Berg",
    ],
    *[
        "Anna Berg; John Smith",
        "by Andrea Conti and Anna Berg, anna berg",
        "Jo Ash, Staff Writer",
    ],
    *["Élodie Petit AND Anna Moor;John Doe;;Kim Lee", '"Jo, jr." Ash', "", None, None],
]
PHRASES = [
    *[
        "Sea Level",
        "sea\nlevel",
        "sea levels rise",
        "COMPUTER",
        "put",
        "aaa",
        "a.a",
        "(put)",
    ],
    *[
        "carbon (CO2)",
        "carbon co2",
        "approx. zero",
        "approxi zero",
        "approx\n zero",
        "heat, dry",
    ],
    *[
        "Ärger",
        "ärger",
        "Klima",
        "klimawandel",
        "ΚΛΊΜΑ",
        "🌍",
        "x|y",
        "2put",
        "cafe\u0301",
    ],
    *["the", "of", "vote", "match", "気候変動", "rain", "market", "und", "der"] * 3,
]
LEXICON = [
    *[
        ("EN", term)
        for term in ["Sea Level", "sea", "put", "aa", "carbon (CO2)", "approx. zero"]
    ],
    *[
        ("EN", term)
        for term in ["heat, dry", "open (", "never used", 'say "no"', " of ", "x|y"]
    ],
    *[
        ("en", "SEA LEVEL"),
        ("DE", "Ärger"),
        ("DE", "klima"),
        ("DE", "klima"),
        ("EL", "κλίμα"),
    ],
    *[
        ("SV", "saknas"),
        ("FR", ""),
        ("FR", None),
        (None, "rain"),
        ("", "vote"),
        (None, None),
    ],
]
NAMES = [
    *[
        ("anna", "F"),
        ("Anna ", "F"),
        ("ANNA", "M"),
        ("john", "M"),
        ("john", "M"),
        ("kim", "?"),
    ],
    *[("andrea", "F"), ("andrea", "M"), ("andrea", "M"), ("Élodie", "F"), ("sam", "M")],
    *[
        ("sam", "F"),
        ("noa", None),
        ("noa", None),
        ("noa", "F"),
        ("jo", None),
        ("jo", "female"),
    ],
    *[("", "male"), ("mary ann", "F"), ('"jo,', "M"), ("two\nlines", "")],
    *[(None, "F"), (None, None)],
]
PAGE_LINES = [
    *[
        "Key terms",
        "DE Klima",
        " DE  ärger\u2003",
        "FR\u00a0mot",
        "EN sea level",
        "EL Κλίμα",
        "",
    ],
    *[
        "\twrapped ",
        "FR\tglued",
        "IT",
        "de lower",
        "DE der",
        "SV a|b, c",
        "\u00a0",
        "17",
        "DEUX",
    ],
]
SHARDS = [
    f"{year}_000{number}.parquet" for year in range(2015, 2026) for number in (0, 6)
]


def build_tables() -> dict[str, list]:
    """Generate deterministic rows for every input table."""
    rng = random.Random(7)
    articles = [_make_article(rng, article_id) for article_id in range(700)]
    articles += [_make_burst_article(article_id) for article_id in range(700, 790)]
    articles += rng.choices(articles, k=30) + [articles[0]] * 60
    country_codes = ["UK", "de", "IT", None]
    return {
        "articles": rng.sample(articles, len(articles)),
        "redelivered_articles": _make_redelivered_articles(articles),
        "names_by_language": [
            (name, "en", gender) for name, gender in NAMES[:-8] + NAMES[-5:]
        ],
        "names_by_country": [
            (name, rng.choice(country_codes), gender) for name, gender in NAMES[1:]
        ],
        "countries": list(COUNTRIES.items()),
        "lexicon": LEXICON,
        "topic_lexicons": [
            (rng.choice(["a", "b", "", None]), *row) for row in LEXICON * 2
        ],
        "glossary_pages": [
            (doc, page, _make_page(rng))
            for doc in range(8)
            for page in range(3 * doc)
            if page != 4
        ],
        "shard_listings": _make_listings(),
        "reload_requests": [
            (name,)
            for name in [
                SHARDS[11],
                SHARDS[11],
                SHARDS[5],
                None,
                "2020_0000.PARQUET",
                "x",
            ]
        ],
    }


def _make_article(rng: random.Random, article_id: int) -> dict:
    shard = rng.choice(SHARDS[:-1])
    year = int(shard[:4])
    crawled_at = datetime(year, 3, 1) + timedelta(hours=84 * rng.randrange(-110, 12))
    text = " ".join(rng.choices(PHRASES, k=rng.choice([1, 3, 6, 40])))
    return {
        "article_id": article_id,
        "shard": shard,
        "partition_year": year if rng.random() < 0.95 else 2020,
        "crawled_at": rng.choice(
            [crawled_at] * 8 + [crawled_at + timedelta(microseconds=1), None]
        ),
        "url": rng.choice([f"u{rng.randrange(300)}"] * 4 + ["hot", "hot", "", None]),
        "publisher": rng.choice(PUBLISHERS),
        "published_date": rng.choice(
            [str(crawled_at.date())] * 2 + [rng.choice(EDGE_CASE_DATES)]
        ),
        "language": rng.choice(
            ["en"] * 9 + ["de"] * 3 + ["el", "fr", "EN", "en-GB", "", None]
        ),
        "author": rng.choice(AUTHORS),
        "category": rng.choice(["world", "sport", "science", "", None]),
        "title": rng.choice([*PHRASES, "", None]),
        "plain_text": rng.choice([text] * 12 + ["", None]),
    }


def _make_burst_article(article_id: int) -> dict:
    """Build one article of a daily series: weeks of no term matches, then weeks of only matches.

    Consecutive articles share an author, forming one long co-authorship chain.
    """
    day = datetime(2021, 6, 7) + timedelta(days=article_id - 700)
    return {
        "article_id": article_id,
        "shard": SHARDS[12],
        "partition_year": 2021,
        "crawled_at": day,
        "publisher": f"chain{article_id // 30}.com" if article_id > 700 else "a.de",
        "published_date": str(day.date()),
        "language": "de",
        "author": f"Link N{article_id}; Link N{article_id + 1}",
        "plain_text": "Klima" if article_id >= 760 else "nichts",
    }


def _make_redelivered_articles(articles: list[dict]) -> list[dict]:
    redelivered = [
        row
        for row in articles
        if row["shard"] in SHARDS[10:12] and row["article_id"] % 7
    ]
    changed = [
        row | {"author": None} if row["article_id"] % 5 == 0 else row
        for row in redelivered
    ]
    unchanged = [row for row in articles if row["shard"] == SHARDS[14]]
    added = [
        articles[1] | {"article_id": 9000 + n, "shard": SHARDS[n]} for n in (11, 21)
    ]
    return changed + unchanged + added


def _make_page(rng: random.Random) -> str | None:
    lines = rng.choices(PAGE_LINES, k=rng.randrange(9))
    text = "".join(
        line + rng.choice(["\n", "\n", "\r\n", "\r", "\u2028"]) for line in lines
    )
    return rng.choice([text, text, text + "12", text + "12", None])


def _make_listings() -> list[tuple]:
    def make_full_body(names: list[str]) -> str:
        return json.dumps({"siblings": [{"rfilename": name} for name in names]})

    def make_sample_body(names: list[str]) -> str:
        return json.dumps([f"https://host.invalid/sample/{name}" for name in names])

    return [
        (
            9,
            "full",
            None,
            make_full_body(
                [SHARDS[4], *SHARDS[13:], "2030_0000.parquet", "cut.parquet"]
            )[:-8],
        ),
        (
            2,
            "full",
            None,
            make_full_body(
                ["notes.md", "stats/all.parquet", *SHARDS[:4], *SHARDS[6:14]]
            ),
        ),
        (3, "full", None, None),
        (
            4,
            "sample",
            2020,
            make_sample_body([SHARDS[10], SHARDS[9], SHARDS[10], "notes.md"]),
        ),
        (
            5,
            "sample",
            2019,
            make_sample_body([SHARDS[9], "gone.parquet", SHARDS[8]])[:-6],
        ),
        (6, "sample", 2021, '{"error": "too many requests"}'),
        (7, "sample", 2015, make_sample_body([SHARDS[0]])),
        (8, "sample", None, None),
    ]
