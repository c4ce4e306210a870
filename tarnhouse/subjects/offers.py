"""Extract product offers from shop pages, build price history, convert prices and predict categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions import markup, numbers
from tarnhouse.functions.text import bind
from tarnhouse.operators.groups import get_latest_per_key
from tarnhouse.operators.naive_bayes import NaiveBayes
from tarnhouse.operators.ordered import asof_join, find_consecutive_runs
from tarnhouse.operators.reshape import with_pushdown_barrier
from tarnhouse.session import materialize, materialize_with_count

# Source of each offer field: an attribute of the offer's list item, or the element with this (tag, class).
ATTRIBUTES = {"currency": "data-currency", "category": "data-category"}
ELEMENTS = {
    "title": ("a", None),
    "seller": ("span", "seller"),
    "price": ("span", "price"),
}


def extract_observations(
    responses: DataFrame, fields: Sequence[str] = (*ATTRIBUTES, *ELEMENTS)
) -> DataFrame:
    """Return one row per offer on each HTTP 200 page: `response_id`, `fetched_at`, `slot`, `offer_id` and `fields`.

    Duplicate responses produce duplicate offers; deduplicating downstream avoids shuffling the page bodies.
    """
    item = F.col("item")

    def parse_offer_id(element: Column) -> Column:
        return bind(markup.extract_attribute(element, "data-id"), numbers.parse_integer)

    def extract_raw_field(name: str) -> Column:
        if name in ATTRIBUTES:
            return markup.extract_attribute(item, ATTRIBUTES[name])
        return markup.strip_tags(markup.inner_html(item, *ELEMENTS[name]))

    def normalize_field(name: str, text: Column) -> Column:
        text = text if name in ATTRIBUTES else markup.collapse_whitespace(text)
        return numbers.parse_european_price(text) if name == "price" else text

    items = F.transform(
        markup.extract_list_items(
            markup.strip_comments_and_scripts(F.col("body")), "offer"
        ),
        lambda element: F.struct(
            parse_offer_id(element).alias("offer_id"), element.alias("item")
        ),
    )
    exploded_items = F.posexplode(
        F.filter(items, lambda offer: offer["offer_id"].isNotNull())
    ).alias("position", "offer")
    offers = (
        responses.where("http_status = 200")
        .select("response_id", "fetched_at", exploded_items)
        .selectExpr("response_id", "fetched_at", "position + 1 AS slot", "offer.*")
    )
    decoded = with_pushdown_barrier(
        offers,
        "texts",
        F.transform(F.array(*map(extract_raw_field, fields)), markup.decode_entities),
    )
    field_columns = {
        name: normalize_field(name, F.col("texts")[index])
        for index, name in enumerate(fields)
    }
    return decoded.withColumns(field_columns).drop("item", "texts")


def scrape(responses: DataFrame) -> DataFrame:
    """Return the offers of each distinct response, with all fields."""
    return extract_observations(responses).drop("fetched_at").distinct()


def extract_price_observations(responses: DataFrame) -> DataFrame:
    """Return the offer observations that have both a price and a currency."""
    return extract_observations(responses, ["currency", "price"]).dropna(
        subset=["currency", "price"]
    )


def _deduplicate_offers(offers: DataFrame, keys: Sequence[str]) -> DataFrame:
    return get_latest_per_key(
        offers.withColumn("slot", -F.col("slot")), keys, ["response_id", "slot"]
    ).drop("response_id", "slot")


def build_price_history(observations: DataFrame) -> DataFrame:
    """Return each offer's validity intervals of unchanged price and currency, with no overlaps or gaps."""
    deduplicated, n_rows = materialize_with_count(
        _deduplicate_offers(observations, ["offer_id", "fetched_at"])
    )
    return find_consecutive_runs(
        deduplicated, ["offer_id"], ["fetched_at"], ["price", "currency"], n_rows=n_rows
    ).selectExpr(
        "offer_id",
        "start.fetched_at AS valid_from",
        "next_start.fetched_at AS valid_to",
        "price",
        "currency",
        "length AS n_sightings",
    )


def convert_prices(observations: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Add `base_price` to each observation, using the latest exchange rates as of its page's fetch time."""
    joined = asof_join(
        observations.distinct(), exchange_rates, ["currency"], "fetched_at"
    )
    base_price = F.expr("double(price) * base_rate / rate")
    return joined.withColumn("base_price", base_price).drop(
        "fetched_at", "base_rate", "rate"
    )


def with_predicted_categories(responses: DataFrame) -> DataFrame:
    """Return each offer's labelled `category`, its dataset `split` and the category `predicted` from its title.

    Labelled offers with an ID divisible by 5 are held out of training, so `compute_holdout_accuracy` is unbiased.
    """
    split_expr = "CASE WHEN category IS NULL THEN 'unlabelled' WHEN offer_id % 5 = 0 THEN 'test' ELSE 'train' END AS split"
    latest_offers = _deduplicate_offers(
        extract_observations(responses, ["category", "title"]), ["offer_id"]
    )
    offers = materialize(
        latest_offers.selectExpr("offer_id", "category", split_expr, "title AS text")
    )
    model = NaiveBayes.fit(
        offers.where("split = 'train'").selectExpr("text", "category AS label")
    )
    return model.predict(offers).select("offer_id", "category", "split", "predicted")


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test split's size, number of correct predictions and accuracy."""
    return predictions.where("split = 'test'").selectExpr(
        "count(*) AS n_test",
        "count_if(predicted = category) AS n_correct",
        "avg(int(predicted <=> category)) AS accuracy",
    )
