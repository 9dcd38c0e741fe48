"""Pure-Python reference implementations for brute-force checks of the Spark versions."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable

from tests.support import read_table_rows


def first_name(author: str | None) -> str | None:
    return None if author is None else author.split(" ")[0].lower()


def persons(author: str | None) -> set[str]:
    parts = re.split("[;,]| and ", (author or "").lower().removeprefix("by "))
    return {part.strip(" ") for part in parts if " " in part.strip(" ")}


def host_suffix(host: str) -> str:
    return host[len(host.rstrip(string.ascii_letters)) :]


def most_common_value(values: Iterable[str | None]) -> str | None:
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value is None, value))


def group_by_key(pairs: Iterable[tuple[Hashable, object]]) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def read_distinct_articles(data_dir: str) -> list[dict]:
    """Read the articles, deduplicated by article_id."""
    return list(
        {
            row["article_id"]: row for row in read_table_rows(data_dir, "articles")
        }.values()
    )


def labels(data_dir: str) -> dict[str, str | None]:
    rows = [
        row
        for row in read_table_rows(data_dir, "names_by_language")
        if row["name"] is not None
    ]
    by_name = group_by_key(
        (row["name"].strip(" ").lower(), row["gender"]) for row in rows
    )
    return {name: most_common_value(genders) for name, genders in by_name.items()}


def gendered_bylines(data_dir: str) -> list[tuple[str, int, bool]]:
    """Return (publisher, partition_year, is_female) for each byline labelled M or F."""
    label_by_name = labels(data_dir)
    return [
        (row["publisher"], row["partition_year"], label == "F")
        for row in read_table_rows(data_dir, "articles")
        if (label := label_by_name.get(first_name(row["author"]))) in ("M", "F")
        and row["publisher"] is not None
    ]


def terms(data_dir: str) -> dict[str, list[str]]:
    return group_by_key(
        (row["language"].lower(), row["term"].lower())
        for row in read_table_rows(data_dir, "lexicon")
        if row["term"] and row["language"] is not None
    )


def on_topic(row: dict, lexicon: dict[str, list[str]]) -> bool:
    text = (row["plain_text"] or "").lower()
    return any(term in text for term in lexicon.get(row["language"], []))


def components(groups: Iterable[set]) -> list[set]:
    """Merge overlapping sets into disjoint connected components."""
    component_by_member: dict = {}
    for group in groups:
        merged = set(group).union(
            *(component_by_member.get(member, ()) for member in group)
        )
        component_by_member.update(dict.fromkeys(merged, merged))
    return list(
        {
            id(component): component for component in component_by_member.values()
        }.values()
    )
