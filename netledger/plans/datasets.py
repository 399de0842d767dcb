"""Definitions of the six warehouse tables and the nine datasets loaded into them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from netledger.functions.keys import build_snapshot_key
from netledger.functions.text import NULL_TEXT
from netledger.plans import registry_layout, routing_layout
from netledger.sources.tables import SCHEMAS, column_names

# Expected unique key of a dataset's stored rows. The content key alone is not unique because it excludes the ASN.
ROW_KEY = ("asn", "snapshot_date", "content_key")


@dataclass(frozen=True)
class StoredTable:
    """A history table. ``other_fields`` are non-key columns, so deduplication keeps their first value per day."""

    name: str
    key_fields: tuple[str, ...]
    other_fields: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        return self.key_fields + self.other_fields

    @property
    def columns(self) -> list[str]:
        return column_names(SCHEMAS[self.name])

    def expected_key(self) -> Column:
        """Compute the content key from a row's snapshot date and key fields."""
        return build_snapshot_key(F.array(*self.key_fields))

    def fields_from_cells(self) -> list[Column]:
        """Unpack the ``cells`` array into named columns."""
        return [
            F.expr(f"cells[{index}] AS {name}")
            for index, name in enumerate(self.fields)
        ]


@dataclass(frozen=True, eq=False)
class Dataset:
    """A record type extracted from one site's pages.

    ``scope`` holds the discriminator column values that identify its rows in a shared table.
    ``header`` lists its CSV column names, and ``archived_null`` is the null marker used in archived files.
    ``keep_source_in`` is the id of an HTML block that is read as raw markup instead of text.
    """

    name: str
    site: str
    table: StoredTable
    header: tuple[str, ...]
    records: Callable[[Column], Column]
    scope: Mapping[str, str | int] = field(default_factory=dict)
    archived_null: str = ""
    keep_source_in: str | None = None

    def in_scope(self) -> Column:
        """Return a predicate matching the table rows that belong to this dataset."""
        condition = F.lit(True)
        for name, value in self.scope.items():
            condition &= F.col(name) == value
        return condition


PREFIX_COUNTS = StoredTable(
    "prefix_counts", ("ipv4_prefixes", "ipv6_prefixes", "last_updated")
)
PUBLIC_PEERING = StoredTable(
    "public_peering", ("exchange_name", "ipaddr4", "ipaddr6"), ("speed", "url")
)
PRIVATE_PEERING = StoredTable(
    "private_peering", ("facility", "country", "city"), ("url",)
)
PREFIXES = StoredTable("prefixes", ("prefix", "description"))
PEERS = StoredTable("peers", ("description", "other_version", "peer"))
EXCHANGE_PRESENCE = StoredTable(
    "exchange_presence", ("exchange_name", "country_code", "city", "ipv4", "ipv6")
)

STORED_TABLES = (
    PREFIX_COUNTS,
    PUBLIC_PEERING,
    PRIVATE_PEERING,
    PREFIXES,
    PEERS,
    EXCHANGE_PRESENCE,
)

REGISTRY_COUNTS = Dataset(
    name="registry_counts",
    site="registry",
    table=PREFIX_COUNTS,
    scope={"site": "registry"},
    header=("IPv4_Prefixes", "IPv6_Prefixes", "Last_Updated"),
    records=registry_layout.count_records,
)
PORTS = Dataset(
    name="public_peering",
    site="registry",
    table=PUBLIC_PEERING,
    header=("Exchange", "Ipaddr4", "Ipaddr6", "Speed", "Url"),
    records=registry_layout.port_records,
    archived_null=NULL_TEXT,
)
FACILITIES = Dataset(
    name="private_peering",
    site="registry",
    table=PRIVATE_PEERING,
    header=("Facility", "Country", "City", "Url"),
    records=registry_layout.facility_records,
)
PREFIX_V4 = Dataset(
    name="prefix_v4",
    site="routing",
    table=PREFIXES,
    scope={"ip_version": 4},
    header=("Prefix", "Description"),
    records=partial(routing_layout.prefix_records, block="prefixes"),
)
PREFIX_V6 = Dataset(
    name="prefix_v6",
    site="routing",
    table=PREFIXES,
    scope={"ip_version": 6},
    header=("Prefix", "Description"),
    records=partial(routing_layout.prefix_records, block="prefixes6"),
)
PEER_V4 = Dataset(
    name="peer_v4",
    site="routing",
    table=PEERS,
    scope={"ip_version": 4},
    header=("Description", "IPV6", "Peer"),
    records=partial(routing_layout.peer_records, block="peers"),
)
PEER_V6 = Dataset(
    name="peer_v6",
    site="routing",
    table=PEERS,
    scope={"ip_version": 6},
    header=("Description", "IPV4", "Peer"),
    records=partial(routing_layout.peer_records, block="peers6"),
)
EXCHANGES = Dataset(
    name="exchange_presence",
    site="routing",
    table=EXCHANGE_PRESENCE,
    header=("Exchange", "Country_Code", "City", "IPV4", "IPV6"),
    records=routing_layout.exchange_records,
    keep_source_in=routing_layout.EXCHANGE_BLOCK,
)
ROUTING_COUNTS = Dataset(
    name="routing_counts",
    site="routing",
    table=PREFIX_COUNTS,
    scope={"site": "routing"},
    header=("IPv4_Prefixes", "IPv6_Prefixes", "Last_Updated"),
    records=routing_layout.count_records,
)

REGISTRY_DATASETS = (REGISTRY_COUNTS, PORTS, FACILITIES)
ROUTING_DATASETS = (PREFIX_V4, PREFIX_V6, PEER_V4, PEER_V6, EXCHANGES, ROUTING_COUNTS)
ALL_DATASETS = REGISTRY_DATASETS + ROUTING_DATASETS


def group_by_table(
    datasets: tuple[Dataset, ...],
) -> dict[StoredTable, tuple[Dataset, ...]]:
    """Group datasets by target table."""
    return {
        dataset.table: tuple(
            other for other in datasets if other.table is dataset.table
        )
        for dataset in datasets
    }


def group_by_site(datasets: tuple[Dataset, ...]) -> dict[str, tuple[Dataset, ...]]:
    """Group datasets by source site."""
    return {
        dataset.site: tuple(other for other in datasets if other.site == dataset.site)
        for dataset in datasets
    }


def lookup_by_dataset(values: Mapping[Dataset, str | int | list[str]]) -> Column:
    """Map the ``dataset`` column to the corresponding entry in ``values``."""
    pairs = (
        F.lit(item)
        for dataset, value in values.items()
        for item in (dataset.name, value)
    )
    return F.try_element_at(F.create_map(*pairs), F.col("dataset"))


def dataset_of_row(datasets: tuple[Dataset, ...]) -> Column:
    """Return the dataset name for each row of the datasets' shared table, or null if none matches."""
    return F.coalesce(
        *(F.when(dataset.in_scope(), dataset.name) for dataset in datasets)
    )
