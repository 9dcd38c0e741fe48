"""Extract the main text of web pages by removing each site's template.

Every element subtree of a page is hashed, the hashes are counted per host, and subtrees that recur
across many of the host's pages are removed, regardless of their markup. Boilerplate that varies
between pages, such as adverts and reader comments, does not recur. It is detected by tag and class
name instead, which also covers hosts with too few pages to infer a template.

Each page is parsed once. Only hashes are shuffled for counting.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from presslens.llm import arrays, outlines, tables
from presslens.operators.grouping import count_by
from presslens.operators.joins import lookup
from presslens.sources.workspace import materialize

# Articles quote each other, so a plain paragraph is template only if it is on nearly every page.
PROSE_MIN_PAGES = 6
PROSE_MIN_SHARE = 0.8

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_SUBTREE_TYPE = pa.struct({"hash": pa.int64(), "first": pa.int32(), "last": pa.int32()})
_OUTLINE_TYPE = pa.struct(
    {"blocks": pa.list_(pa.string()), "subtrees": pa.list_(_SUBTREE_TYPE)}
)


def extract_main_text(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.3
) -> DataFrame:
    """Map each ``page_id, url, html`` row to ``page_id, url, text, n_chars, n_template_subtrees``.

    A subtree belongs to the template if it occurs in at least ``min_pages`` and ``min_share`` of
    its host's pages. Character references are decoded, whitespace is collapsed, and the remaining
    blocks are joined with spaces in page order.

    Pages are deduplicated by content before counting, so duplicates never turn an article into
    template. Removal is skipped if it would empty the page, and plain paragraphs are retained if
    they make up most of it. Null or empty HTML yields empty text. A page without a host has no
    template. Rows with null or duplicate ids are preserved. Empty input yields empty output, and
    other columns are ignored.
    """
    parsed = materialize(parse_pages(pages), "outlines")
    template_hashes = F.collect_list("hash").alias("template")
    host_templates = (
        find_templates(parsed, min_pages, min_share)
        .groupBy("host")
        .agg(template_hashes)
    )
    joined = lookup(
        parsed, materialize(host_templates, "templates"), "host", how="left"
    )
    schema = (
        joined.select("page_id", "url").schema.add("text", "string").add("n", "integer")
    )
    return joined.mapInArrow(_remove_templates, schema).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        F.col("n").alias("n_template_subtrees"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into ``page_id, url, blocks, subtrees, host`` and a ``content`` hash."""
    raw = pages.select(
        "page_id", F.col("url").cast("string"), tables.text_or_empty("html")
    )
    raw = raw.toDF("page_id", "url", "html")
    schema = raw.drop("html").schema.add("outline", from_arrow_type(_OUTLINE_TYPE))
    parsed = raw.mapInArrow(_parse_batches, schema).select(
        "page_id", "url", "outline.*"
    )
    host = F.nullif(F.regexp_extract(F.lower("url"), _HOST, 1), F.lit(""))
    return parsed.withColumns({"host": host, "content": F.xxhash64("blocks")})


def find_templates(
    parsed: DataFrame, min_pages: int = 3, min_share: float = 0.3
) -> DataFrame:
    """Return ``host, hash, n_pages, n_host_pages`` for each template subtree.

    The row count per host is at most its mean number of subtrees per page divided by ``min_share``.
    """
    subtree_hashes = F.array_distinct("subtrees.hash")
    pages = parsed.filter(F.col("host").isNotNull()).groupBy("host", "content")
    pages = materialize(
        pages.agg(F.min(subtree_hashes).alias("subtrees")), "distinct-pages"
    )
    occurrences = pages.select("host", F.explode("subtrees").alias("hash"))
    subtree_counts = count_by(occurrences, *occurrences.columns, into="n_pages").filter(
        F.col("n_pages") >= min_pages
    )
    host_counts = count_by(pages, "host", into="n_host_pages")

    share = F.col("n_pages") / F.col("n_host_pages")
    meets_prose_threshold = (F.col("n_pages") >= PROSE_MIN_PAGES) & (
        share >= PROSE_MIN_SHARE
    )
    is_prose = F.col("hash") % 2 == 1
    candidates = lookup(
        materialize(subtree_counts, "subtree-counts"), host_counts, "host"
    )
    return candidates.filter((share >= min_share) & (meets_prose_threshold | ~is_prose))


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in arrays.blocks(batches, "html"):
        parsed = pa.array(
            list(map(outlines.outline, block["html"].to_pylist())), _OUTLINE_TYPE
        )
        yield block.drop_columns("html").append_column("outline", parsed)


def _remove_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 512):
            chunk = batch.slice(start, 512)
            texts, counts = zip(
                *map(
                    _strip_page_template,
                    chunk["blocks"],
                    chunk["subtrees"],
                    chunk["template"],
                )
            )
            pages = chunk.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )
            yield pages.append_column("n", pa.array(counts, pa.int32()))


def _strip_page_template(
    blocks: pa.Scalar, subtrees: pa.Scalar, template: pa.Scalar
) -> tuple[str, int]:
    """Return a page's text after template removal, and its number of template subtrees."""
    content, template_subtrees = blocks.as_py(), []
    if template.is_valid:
        template_hashes = set(template.as_py())
        template_subtrees = [
            tree for tree in subtrees.as_py() if tree["hash"] in template_hashes
        ]
    for is_prose, min_remaining_share in (
        [(False, 0.0), (True, 0.5)] if template_subtrees else []
    ):
        remaining = list(content)
        for tree in template_subtrees:
            if tree["hash"] % 2 == is_prose:
                remaining[tree["first"] : tree["last"]] = [None] * (
                    tree["last"] - tree["first"]
                )
        if sum(map(len, filter(None, remaining))) > min_remaining_share * sum(
            map(len, filter(None, content))
        ):
            content = remaining
    return " ".join(filter(None, content)), len(template_subtrees)
