"""Queries that scrape the fetched shop pages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.lake import Lake
from tarnhouse.sources.tables import load_for_parsing
from tarnhouse.subjects import offers, pages, rates

logger = logging.getLogger(__name__)


def _load_page_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_for_parsing(spark, sf_dir, "page_responses")


def extract_page_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the host, title and link counts from the latest page for each key."""
    return pages.extract_latest_page_fields(_load_page_responses(spark, sf_dir))


def page_link_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's link depth from a home page and the number of other pages that link to it."""
    return pages.compute_link_depths(_load_page_responses(spark, sf_dir))


def find_unfetched_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the crawl frontier: URLs that fetched pages link to but that were never requested."""
    return pages.get_unfetched_links(_load_page_responses(spark, sf_dir))


def scrape_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scrape all product offers from the fetched pages, write them to gold and return the stored dataset."""
    return (
        Lake.scratch(spark)
        .in_gold("offers")
        .overwrite(offers.scrape(_load_page_responses(spark, sf_dir)))
    )


def offer_price_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each offer's price history as intervals of constant price."""
    return offers.build_price_history(
        offers.extract_price_observations(_load_page_responses(spark, sf_dir))
    )


def convert_offer_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each scraped price to QAX using the API exchange rates known as of its page's fetch time."""
    exchange_rates = rates.extract_exchange_rates(
        load_for_parsing(spark, sf_dir, "api_responses"), base="QAX"
    )
    converted_df = offers.convert_prices(
        offers.extract_price_observations(_load_page_responses(spark, sf_dir)),
        exchange_rates,
    )
    return converted_df.withColumnRenamed("base_price", "price_qax")


def classify_offer_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each offer's category from its title, writing the predictions and holdout accuracy to gold."""
    lake = Lake.scratch(spark)
    predictions = offers.with_predicted_categories(_load_page_responses(spark, sf_dir))
    gold_df = lake.in_gold("offer_categories").overwrite(predictions)
    accuracy = lake.in_gold("offer_category_accuracy").overwrite(
        offers.compute_holdout_accuracy(gold_df)
    )
    logger.info("Offer categories: %s", accuracy.first().asDict())
    return gold_df
