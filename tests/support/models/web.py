"""Reference web queries. These use the standard library's HTML parser to stay independent of the regexes under test."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from html.parser import HTMLParser
from itertools import groupby
from types import SimpleNamespace
from urllib.parse import urlsplit

from tests.support.models import documents
from tests.support.models.common import (
    arrival,
    parse_integer,
    deduplicate_responses,
    max_per_key,
    grouped,
)


class HtmlEventParser(HTMLParser):
    """Parse a page into a list of ("open", tag, attributes), ("close", tag, {}) and ("text", text, {}) events."""

    def __init__(self, page: str):
        super().__init__()
        self.found = []
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        self.found.append(("open", tag, dict(reversed(attrs))))

    def handle_endtag(self, tag):
        self.found.append(("close", tag, {}))

    def handle_data(self, data):
        self.found.append(("text", data, {}))


def opens(event, tag: str, css_class: str | None = None) -> bool:
    return event[:2] == ("open", tag) and (
        css_class is None or css_class in (event[2].get("class") or "").split()
    )


def extract_text(events, tag: str, css_class: str | None = None) -> str | None:
    depth, text_parts = 0, []
    for event in events:
        depth += opens(event, tag, None if depth else css_class)
        if depth and event[0] == "text":
            text_parts.append(event[1])
        if depth and event[:2] == ("close", tag):
            depth -= 1
            if not depth:
                return re.sub(r"\s+", " ", "".join(text_parts), flags=re.ASCII).strip(
                    " "
                )
    return None


def extract_links(events) -> list[str]:
    return [
        event[2]["href"]
        for event in events
        if opens(event, "a") and event[2].get("href") is not None
    ]


def get_successful_pages(tables) -> list:
    return [
        r
        for r in deduplicate_responses(tables, "page_responses")
        if r.http_status == 200 and r.body is not None
    ]


def extract_page_fields(tables):
    for page in max_per_key(
        get_successful_pages(tables), lambda r: r.object_key, arrival
    ):
        events, host = HtmlEventParser(page.body).found, urlsplit(page.url).hostname
        links = extract_links(events)
        external_links = [
            link
            for link in links
            if link.startswith(("http://", "https://"))
            and urlsplit(link).hostname != host
        ]
        counts = len(links), len(set(links)), len(external_links)
        yield page.object_key, page.url, host, extract_text(
            events, "title"
        ) or None, *counts


def get_link_targets(tables) -> dict[str, set[str]]:
    targets = defaultdict(set)
    for page in get_successful_pages(tables):
        url = page.url.split("#")[0]
        origin = re.match(r"(\w+://[^/?]+)?", url).group()
        links = (
            link.split("#")[0]
            for link in extract_links(HtmlEventParser(page.body).found)
        )
        targets[url] |= {
            origin + link if link[:1] == "/" != link[1:2] else link for link in links
        } - {url}
    return targets


def find_unfetched_links(tables):
    requested_urls = {
        response.url.split("#")[0] for response in tables.rows("page_responses")
    }
    inbound_counts = Counter(
        target
        for links in get_link_targets(tables).values()
        for target in links - requested_urls
    )
    return [
        (url, urlsplit(url).hostname, n)
        for url, n in inbound_counts.items()
        if url.startswith(("http://", "https://"))
    ]


def page_link_depth(tables):
    targets = get_link_targets(tables)
    depths = {url: 0 for url in targets if re.fullmatch(r"\w+://[^/?]+/", url)}
    queue = list(depths)
    for url in queue:
        for target in targets[url]:
            if target in targets and target not in depths:
                depths[target] = depths[url] + 1
                queue.append(target)
    inbound_counts = Counter(target for links in targets.values() for target in links)
    return [(url, depths.get(url), inbound_counts[url]) for url in targets]


def extract_item_content(events) -> list | None:
    """Return the events before the matching `</li>`, or None if a sibling item starts or the parent list ends first."""
    list_depth = 0
    for index, event in enumerate(events):
        if list_depth < 0 or (list_depth == 0 and opens(event, "li")):
            return None
        if event[0] != "text" and event[1] in ("ul", "ol"):
            list_depth += 1 if event[0] == "open" else -1
        if event[:2] == ("close", "li") and list_depth <= 0:
            return events[:index]
    return None


def parse_price(text: str | None) -> Decimal | None:
    if not re.fullmatch(r"([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]{2})?", text or ""):
        return None
    price = Decimal(text.replace(".", "").replace(",", "."))
    return price.quantize(Decimal("0.01")) if price < 10**16 else None


def offers(tables) -> list[SimpleNamespace]:
    parsed_offers = []
    for page in get_successful_pages(tables):
        events, slot = HtmlEventParser(page.body).found, 0
        for index, event in enumerate(events):
            offer_id = (
                parse_integer(event[2].get("data-id"))
                if opens(event, "li", "offer")
                else None
            )
            content = (
                None if offer_id is None else extract_item_content(events[index + 1 :])
            )
            if content is not None:
                slot += 1
                offer = SimpleNamespace(
                    page=page, slot=slot, id=offer_id, title=extract_text(content, "a")
                )
                offer.currency, offer.category = event[2].get("data-currency"), event[
                    2
                ].get("data-category")
                offer.seller = extract_text(content, "span", "seller")
                offer.price = parse_price(extract_text(content, "span", "price"))
                parsed_offers.append(offer)
    return parsed_offers


def scrape_offers(tables):
    return [
        (
            o.page.response_id,
            o.slot,
            o.id,
            o.currency,
            o.category,
            o.title,
            o.seller,
            o.price,
        )
        for o in offers(tables)
    ]


def get_priced_offers(tables) -> list[SimpleNamespace]:
    return [
        offer
        for offer in offers(tables)
        if offer.price is not None and offer.currency is not None
    ]


def precedence(offer) -> tuple:
    return offer.page.response_id, -offer.slot


def offer_price_history(tables):
    deduplicated = max_per_key(
        get_priced_offers(tables),
        lambda offer: (offer.id, offer.page.fetched_at),
        precedence,
    )
    for offer_id, observations in grouped(
        sorted(deduplicated, key=lambda offer: offer.page.fetched_at),
        lambda offer: offer.id,
    ).items():
        periods = [
            list(group)
            for _, group in groupby(
                observations, lambda offer: (offer.price, offer.currency)
            )
        ]
        start_times = [period[0].page.fetched_at for period in periods]
        for period, valid_from, valid_to in zip(
            periods, start_times, [*start_times[1:], None]
        ):
            yield offer_id, valid_from, valid_to, period[0].price, period[
                0
            ].currency, len(period)


def convert_offer_prices(tables):
    rate_history = defaultdict(list)
    for snapshot in sorted(documents.parse_snapshots(tables), key=arrival):
        rates = {
            name: documents.at(entry, float, "rate_float") or 0
            for name, entry in documents.entries(snapshot).items()
        }
        for currency, rate in rates.items():
            if rate > 0 and rates.get("QAX", 0) > 0:
                rate_history[currency].append(
                    (snapshot.fetched_at, snapshot.response_id, rates["QAX"], rate)
                )
    for offer in get_priced_offers(tables):
        n_available_rates = bisect_right(
            rate_history[offer.currency],
            offer.page.fetched_at,
            key=lambda quote: quote[0],
        )
        conversion = None, None
        if n_available_rates:
            _, response_id, base_rate, rate = rate_history[offer.currency][
                n_available_rates - 1
            ]
            conversion = response_id, float(offer.price) * base_rate / rate
        yield offer.page.response_id, offer.slot, offer.id, offer.currency, offer.price, *conversion
