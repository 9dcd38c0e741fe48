"""Streaming reports that update incrementally as shards arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.functions.dates import month_start, week_start
from presslens.functions.hosts import host_suffix
from presslens.functions.numbers import rounded_ratio
from presslens.operators.articles import (
    with_partition_year,
    filter_not_null,
    with_country,
)
from presslens.operators.bylines import count_labelled_bylines, gender_ratio_aggregates
from presslens.operators.grouping import count_by, top_k_per_group
from presslens.operators.matching import TermMatcher
from presslens.operators.names import name_labels
from presslens.operators.topics import count_on_topic, with_share
from presslens.operators.volume import count_months
from presslens.sources.workspace import materialize
from presslens.streaming.base import ShardStream, CompleteModeStream


class MonthlyLanguageCounts(CompleteModeStream):
    """Counts articles per calendar month and language, aggregated across years."""

    def __init__(self, spark: SparkSession, inbox: str, store: str):
        super().__init__(spark, inbox, store)
        self._report = self.table(
            "report", "month int, language string, total_article_count long"
        )

    def transform(self, articles: DataFrame) -> DataFrame:
        return count_months(articles)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._report.publish(batch, batch_id)

    def result(self) -> DataFrame:
        return self._report.read()


class TopCountries(CompleteModeStream):
    """Ranks the top ``k`` countries by article count for each crawl month.

    The state keeps counts for every host suffix, so late articles can move a country back into the
    top ``k``, and additions to the country mapping also apply to past months.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        store: str,
        countries: DataFrame,
        k: int = 5,
    ):
        super().__init__(spark, inbox, store)
        self._countries = countries
        self._k = k
        self._board = self.table(
            "report", "month date, rank int, country string, n_articles long"
        )

    def transform(self, articles: DataFrame) -> DataFrame:
        return count_by(
            filter_not_null(articles, "crawled_at", "publisher"),
            month_start(F.col("crawled_at")).alias("month"),
            host_suffix(F.col("publisher")).alias("domain"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        counts = (
            batch.join(self._countries, "domain")
            .groupBy("month", "country")
            .agg(F.sum("n").alias("n_articles"))
        )
        top_countries = top_k_per_group(
            counts, ["month"], [F.desc("n_articles"), "country"], self._k
        )
        self._board.publish(top_countries, batch_id)

    def result(self) -> DataFrame:
        return self._board.read()


class WeeklyTopicShare(ShardStream):
    """Computes the on-topic share per language in ``n_weeks`` sliding windows starting Mondays."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        store: str,
        lexicon: DataFrame,
        n_weeks: int = 4,
    ):
        super().__init__(spark, inbox, store)
        self._matcher = TermMatcher(lexicon)
        self._n_weeks = n_weeks
        self._windows = self.table(
            "report",
            "window_start date, language string, n_articles long, n_topic long, share double",
        )

    def transform(self, articles: DataFrame) -> DataFrame:
        week = week_start(F.col("crawled_at")).alias("week")
        return filter_not_null(articles, "crawled_at").select(
            week, "language", "plain_text"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._windows.holds(batch_id):
            return
        flagged_articles = self._matcher.flag(self._matcher.covered(batch), "week")
        window_starts = F.array(
            [F.date_sub("week", 7 * offset) for offset in range(self._n_weeks)]
        )
        counts = (
            count_on_topic(flagged_articles, "week", "language")
            .withColumn("window_start", F.explode(window_starts))
            .drop("week")
        )
        totals = self._windows.plus(counts, "window_start", "language")
        self._windows.publish(with_share(totals), batch_id)

    def result(self) -> DataFrame:
        return self._windows.read()


class GenderRatio(ShardStream):
    """Computes male and female byline counts and their ratio per country and partition year."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        store: str,
        names: DataFrame,
        countries: DataFrame,
    ):
        super().__init__(spark, inbox, store)
        self._labels = materialize(name_labels(names), "labels")
        self._countries = countries
        self._ratios = self.table(
            "report",
            "country string, year int, male long, female long, male_female_ratio double",
        )

    def transform(self, articles: DataFrame) -> DataFrame:
        return with_partition_year(filter_not_null(articles, "author")).select(
            "year", "publisher", "author"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._ratios.holds(batch_id):
            return
        male, female = F.col("male"), F.col("female")
        counts = (
            count_labelled_bylines(
                with_country(batch, self._countries), self._labels, "country", "year"
            )
            .groupBy("country", "year")
            .agg(*gender_ratio_aggregates())
            .filter(male + female > 0)
            .drop("male_female_ratio")
        )
        totals = self._ratios.plus(counts, "country", "year")
        ratios = totals.withColumn("male_female_ratio", rounded_ratio(male, female))
        self._ratios.publish(ratios, batch_id)

    def result(self) -> DataFrame:
        return self._ratios.read()
