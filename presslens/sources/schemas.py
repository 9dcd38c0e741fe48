"""Input table schemas. All columns are nullable."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ARTICLES = _schema(
    article_id=LongType(),
    shard=StringType(),
    partition_year=IntegerType(),
    crawled_at=TimestampNTZType(),
    url=StringType(),
    publisher=StringType(),
    published_date=StringType(),
    language=StringType(),
    author=StringType(),
    category=StringType(),
    title=StringType(),
    plain_text=StringType(),
)
COUNTRIES = _schema(domain=StringType(), country=StringType())
GLOSSARY_PAGES = _schema(doc_id=LongType(), page_idx=IntegerType(), text=StringType())
LEXICON = _schema(language=StringType(), term=StringType())
NAMES = _schema(name=StringType(), gender=StringType())
RELOAD_REQUESTS = _schema(file_name=StringType())
SHARD_LISTINGS = _schema(
    listing_id=LongType(),
    corpus=StringType(),
    listed_year=IntegerType(),
    body=StringType(),
)

TABLES = {
    "articles": ARTICLES,
    "countries": COUNTRIES,
    "glossary_pages": GLOSSARY_PAGES,
    "lexicon": LEXICON,
    "names_by_country": _schema(
        name=StringType(), code=StringType(), gender=StringType()
    ),
    "names_by_language": _schema(
        name=StringType(), langcode=StringType(), gender=StringType()
    ),
    "redelivered_articles": ARTICLES,
    "reload_requests": RELOAD_REQUESTS,
    "shard_listings": SHARD_LISTINGS,
    "topic_lexicons": _schema(
        topic=StringType(), language=StringType(), term=StringType()
    ),
}


def require_columns(
    actual_schema: StructType, required_fields: Iterable[StructField], source: str
) -> None:
    """Raise a :class:`SchemaError` listing any required columns that are missing or mistyped."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in required_fields
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
