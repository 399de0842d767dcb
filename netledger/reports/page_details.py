"""Extraction of registry and routing page fields that the loads do not store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.arrays import concat_tagged_arrays
from netledger.functions.html import (
    DIV,
    LINK,
    Selector,
    get_attribute,
    find,
    row_cells,
    table_rows,
    text,
    texts,
)
from netledger.functions.text import strip
from netledger.operators.ordering import first_per_key
from netledger.operators.pages import tidy_pages
from netledger.plans import routing_layout
from netledger.plans.datasets import FACILITIES, PORTS
from netledger.plans.registry_layout import (
    FIELD_ATTRIBUTE,
    extract_list_records,
    field_selector,
    profile_rows,
)
from netledger.sources.tables import read_table


def registry_profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all labelled registry profile fields in long format, keeping the first row per page and field."""
    fields = (
        tidy_pages(read_table(spark, data_dir, "registry_pages"))
        .select(
            "page_id",
            "asn",
            F.posexplode(profile_rows(F.col("page"))).alias("pos", "row"),
        )
        .withColumn("element", find("row", field_selector()))
        .filter("element IS NOT NULL")
        .select(
            "page_id",
            get_attribute("element", FIELD_ATTRIBUTE).alias("field"),
            "asn",
            "pos",
            strip(text(find("row", DIV))).alias("label"),
            strip(text("element")).alias("field_value"),
        )
    )
    return first_per_key(fields, ["page_id", "field"], ["pos"], n_rows=F.count("*"))


def _extract_extra_fields(block: str, *fields: tuple[int, Selector]) -> Column:
    """Extract each row's link target, local ASN and, if a selector is given, route server flag as strings."""
    return F.transform(
        extract_list_records(F.col("page"), block, (0, LINK), *fields),
        lambda elements: F.struct(
            get_attribute(elements[0], "href").alias("href"),
            text(elements[1]).alias("local_asn"),
            text(F.get(elements, 2)).alias("is_rs_peer"),
        ),
    )


def registry_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the link target, local ASN and route server flag of every port and facility record."""
    route_server_flag = 2, DIV.with_attribute("data-edit-type", "bool")
    extra_fields = {
        PORTS.name: _extract_extra_fields(
            "list-exchanges", (0, DIV.with_class("asn")), route_server_flag
        ),
        FACILITIES.name: _extract_extra_fields(
            "list-facilities", (0, DIV.with_only_text())
        ),
    }
    return (
        tidy_pages(read_table(spark, data_dir, "registry_pages"))
        .select(
            "page_id", F.inline(concat_tagged_arrays(extra_fields, "dataset", "extras"))
        )
        .select("page_id", "dataset", "pos", "extras.*")
    )


def routing_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each routing page table row as an array of cells, so adding a column needs no HTML reparsing."""
    rows = {
        block: table_rows(find("page", routing_layout.BLOCKS[block]))
        for block in routing_layout.TABLE_BLOCKS
    }
    cells = F.transform(texts(row_cells("row"), line_break=","), strip)
    return (
        tidy_pages(read_table(spark, data_dir, "routing_pages"))
        .select("page_id", F.inline(concat_tagged_arrays(rows, "block", "row")))
        .select(
            "page_id",
            "block",
            "pos",
            cells.alias("cells"),
            get_attribute(find("row", LINK), "href").alias("href"),
        )
    )
