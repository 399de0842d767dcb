"""Infer each field's selector by matching page values against stored values.

A network's ports, facilities, prefixes and neighbours mostly stay the same when its page is
redesigned, so the elements that consistently contain a field's stored values identify its new location.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions import html
from netledger.functions.dates import utc_date
from netledger.functions.text import is_non_empty, remove_line_feeds, strip
from netledger.operators.combine import lookup, union_all
from netledger.operators.history import latest_snapshot
from netledger.operators.ordering import top_per_group
from netledger.operators.pages import tidy_pages
from netledger.plans import datasets as ds
from netledger.plans.records import extract_records
from netledger.session import run_concurrently
from netledger.sources.tables import read_site_pages, read_table
from netledger.storage import Scratch, stage

DATASETS = (ds.PORTS, ds.FACILITIES, ds.PREFIX_V4, ds.PREFIX_V6, ds.PEER_V4, ds.PEER_V6)
LOCATION_COLUMNS = ("site", "block", "selector")

# Identify a container by id or class. Ignore div classes, which mostly mark rows and cells.
_CLASSED_TAGS = "article|aside|dl|footer|form|header|main|nav|ol|section|table|ul"
NAMED_CONTAINER = html.Selector(
    f"div|{_CLASSED_TAGS}", '(?=[^>]*? id="|(?<!<div )[^>]*? class=")'
)


def _normalize_value(value: Column | str) -> Column:
    """Strip the padding, line feeds and URL scheme and host that loads may add or retain."""
    return F.regexp_replace(
        strip(remove_line_feeds(value)), r"\Ahttps?://[^/]*", ""
    ).alias("value")


def _field_names(table: ds.StoredTable) -> list[str]:
    return [f"{table.name}.{field}" for field in table.fields]


def _blocks(page: Column) -> Column:
    """Split a page into (``block``, ``content``) structs: one per named container, plus 'body' for the rest.

    ``content`` excludes nested named containers.
    """

    def build_block(name: Column, element: Column) -> Column:
        return F.struct(
            name.alias("block"),
            html.remove_descendants(element, NAMED_CONTAINER).alias("content"),
        )

    def build_container_block(element: Column) -> Column:
        id_selector = F.concat(
            html.tag_name(element), F.lit("#"), html.get_attribute(element, "id")
        )
        return build_block(F.coalesce(id_selector, html.css_selector(element)), element)

    return F.array_append(
        F.transform(html.find_all(page, NAMED_CONTAINER), build_container_block),
        build_block(F.lit("body"), page),
    )


def extract_page_values(pages: DataFrame) -> DataFrame:
    """Extract every text value and link target, with its nearest named ``block`` and a relative ``selector``.

    Table cells have no names, so their selectors start with the cell's position.
    """

    def build_cell_slots(row: Column) -> Column:
        cells = html.row_cells(row)
        return F.transform(
            cells,
            lambda cell, index: F.struct((index + 1).alias("nth"), cell.alias("slot")),
        )

    table_bodies = html.find_all("content", html.TABLE_BODY)
    table_rows = F.flatten(
        F.transform(table_bodies, lambda body: html.find_all(body, html.TABLE_ROW))
    )
    non_table_slot = F.struct(
        F.lit(None).cast("int").alias("nth"),
        html.remove_descendants("content", html.TABLE_BODY).alias("slot"),
    )
    slots = F.array_append(
        F.flatten(F.transform(table_rows, build_cell_slots)), non_table_slot
    )
    # Include the cell itself as the first element.
    elements = F.array_union(
        F.array(F.when(F.col("nth").isNotNull(), F.col("slot"))),
        html.find_text_elements("slot"),
    )
    path = F.concat_ws(
        " ",
        F.concat(F.lit("td:nth-child("), F.col("nth").cast("string"), F.lit(")")),
        F.when(F.col("index") > 0, html.css_selector("element")),
    )
    values_by_suffix = F.create_map(
        F.lit(""),
        html.text("element"),
        F.lit("::attr(href)"),
        html.get_attribute("element", "href"),
    )
    page_columns = ["site", "page_id", "asn", "snapshot_date"]
    return (
        tidy_pages(pages)
        .withColumn("snapshot_date", utc_date("fetched_at"))
        .select(*page_columns, F.inline(_blocks(F.col("page"))))
        .select(*page_columns, "block", F.inline(slots))
        .select(
            *page_columns,
            "block",
            "nth",
            F.posexplode(elements).alias("index", "element"),
        )
        .select(
            *page_columns,
            "block",
            path.alias("path"),
            F.explode(values_by_suffix).alias("reading", "value"),
        )
        .filter("value IS NOT NULL")
        .select(
            *page_columns,
            "block",
            F.concat("path", "reading").alias("selector"),
            _normalize_value("value"),
        )
    )


def _stored_values(spark: SparkSession, data_dir: str, scratch: Scratch) -> DataFrame:
    return union_all(
        latest_snapshot(read_table(spark, data_dir, table.name), scratch)
        .select(
            "asn",
            F.explode(
                F.map_from_arrays(F.lit(_field_names(table)), F.array(*table.fields))
            ),
        )
        .select(
            F.lit(datasets[0].site).alias("site"),
            "asn",
            F.col("key").alias("field"),
            _normalize_value("value"),
        )
        for table, datasets in ds.group_by_table(DATASETS).items()
    ).distinct()


def _extracted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ds.lookup_by_dataset(
        {dataset: _field_names(dataset.table) for dataset in DATASETS}
    )
    return union_all(
        extract_records(read_table(spark, data_dir, f"{site}_pages"), datasets)
        .select("page_id", F.explode(F.map_from_arrays(fields, "cells")))
        .select(
            "page_id",
            F.col("key").alias("field"),
            _normalize_value("value"),
            F.lit(True).alias("extracted"),
        )
        for site, datasets in ds.group_by_site(DATASETS).items()
    ).distinct()


def _best_selectors(
    page_values: DataFrame,
    stored: DataFrame,
    extracted: DataFrame,
    min_precision: float,
) -> DataFrame:
    values_with_history = lookup(
        page_values.filter(is_non_empty("value")),
        stored.select("site", "asn").distinct(),
        ["site", "asn"],
    )
    matches = lookup(values_with_history, stored, ["site", "asn", "value"])
    scored_selectors = (
        lookup(matches, extracted, ["page_id", "field", "value"], "left")
        .groupBy(*LOCATION_COLUMNS, "field")
        .agg(
            F.count("*").alias("n_matched"),
            F.expr("count_if(extracted IS NULL) AS n_missed"),
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
        )
        .join(
            values_with_history.groupBy(*LOCATION_COLUMNS).agg(
                F.count("*").alias("n_values")
            ),
            list(LOCATION_COLUMNS),
        )
        .withColumn("precision", F.expr("n_matched / n_values"))
        .filter(F.col("precision") >= min_precision)
    )
    rank_order = [
        F.desc(F.expr("n_matched * precision")),
        F.desc(F.length("selector")),
        "selector",
    ]
    return (
        top_per_group(scored_selectors, ["field", "block"], rank_order, 1)
        .withColumn(
            "status", F.expr("if(2 * n_missed > n_matched, 'proposed', 'in_use')")
        )
        .select(
            "field",
            *LOCATION_COLUMNS,
            "status",
            "n_values",
            "n_matched",
            "n_missed",
            "precision",
            "first_seen",
            "last_seen",
        )
    )


def selector_relearning(
    spark: SparkSession, data_dir: str, min_precision: float = 0.5
) -> DataFrame:
    """Return the best selector for each stored field in each block that contains it.

    ``precision`` is the fraction of the selector's values that match stored values of the field,
    measured on pages of networks with a history. ``n_missed`` counts how many of those ``n_matched``
    values the current extraction misses. If it misses most of them, the layout has changed and
    ``status`` is 'proposed' instead of 'in_use'.
    """
    with Scratch(spark) as scratch:
        staged_values = run_concurrently(
            spark,
            [
                lambda: scratch.stage(
                    extract_page_values(read_site_pages(spark, data_dir))
                ),
                lambda: scratch.stage(_stored_values(spark, data_dir, scratch)),
                lambda: scratch.stage(_extracted_values(spark, data_dir)),
            ],
        )
        return stage(_best_selectors(*staged_values, min_precision))
