"""The natural key that identifies an exchange port across daily snapshots."""

from pyspark.sql import DataFrame

from netledger.functions.text import null_as_empty, strip

PORT_FIELDS = ("exchange_name", "ipaddr4", "ipaddr6")


def normalize_port_key(ports: DataFrame) -> DataFrame:
    """Trim the port key columns and replace nulls with '', so whitespace changes do not create a new port."""
    return ports.withColumns({name: null_as_empty(strip(name)) for name in PORT_FIELDS})
