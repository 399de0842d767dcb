"""Site-agnostic extraction of text, links and individual fields from pages."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.html import (
    DIV,
    LINK,
    Selector,
    get_attribute,
    find,
    find_all,
    text,
    visible_text,
)
from netledger.functions.keys import content_key
from netledger.functions.text import (
    absolute_url,
    extract_first_match,
    remove_line_feeds,
    strip,
    url_host,
)
from netledger.operators.ordering import first_per_key
from netledger.operators.pages import tidy_pages
from netledger.sources.tables import read_table


class PageField(NamedTuple):
    """An extraction rule that yields the trimmed text of the first matching element, or raw HTML without a selector.

    With a ``pattern``, the value is capture group 1 of the pattern's first match in that text.
    """

    selector: Selector | None = None
    pattern: str | None = None

    def value(self) -> Column:
        source_text = (
            strip(text(find("page", self.selector))) if self.selector else F.col("html")
        )
        return (
            extract_first_match(source_text, self.pattern)
            if self.pattern
            else source_text
        )


COMMON_FIELDS = {
    "title": PageField(Selector("title")),
    "heading": PageField(Selector("h1")),
    "ad_text": PageField(DIV.with_class("ad")),
    "footer_site": PageField(Selector("footer"), r"(?U)\A\S+\s+(\S+)"),
    "track_id": PageField(pattern=r"track\(([0-9]*)"),
}


def page_field_extraction(
    spark: SparkSession, data_dir: str, fields: Mapping[str, PageField] = COMMON_FIELDS
) -> DataFrame:
    """Extract the given fields into one row per page. Missing fields are null and empty fields are ''."""
    pages = tidy_pages(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", *(field.value().alias(name) for name, field in fields.items())
    )


def page_visible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's visible text, ready for pattern matching, and its word count."""
    n_words = F.when(F.col("visible_text") == "", 0).otherwise(
        F.array_size(F.split("visible_text", " "))
    )
    return (
        tidy_pages(read_table(spark, data_dir, "pages"))
        .select("page_id", visible_text("page").alias("visible_text"))
        .withColumn("n_words", n_words.cast("long"))
    )


def page_link_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct navigation links across all pages, each with its first occurrence and occurrence count."""
    links = F.posexplode(find_all(find("page", Selector("nav")), LINK)).alias(
        "pos", "link"
    )
    records = (
        tidy_pages(read_table(spark, data_dir, "pages"))
        .select("page_id", url_host("url").alias("host"), links)
        .select(
            absolute_url(F.col("host"), get_attribute("link", "href")).alias(
                "link_url"
            ),
            strip(remove_line_feeds(text("link"))).alias("label"),
            "page_id",
            "pos",
        )
        .withColumn("content_key", content_key(F.array("link_url", "label")))
    )
    return first_per_key(
        records, ["content_key"], ["page_id", "pos"], n_seen=F.count("*")
    )
