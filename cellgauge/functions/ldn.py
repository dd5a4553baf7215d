"""Parsing helpers for local distinguished names (LDNs) such as `eNB=7,Cell=2,Peer=9`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellgauge.functions import as_column


def is_missing_node(ldn: Column) -> Column:
    """Check whether the LDN is non-empty but has no `=`, so no node can be extracted."""
    return (ldn != "") & ~ldn.contains("=")


def node_of(ldn: Column) -> Column:
    """Return the value of the LDN's first component, or null if the LDN is null or empty."""
    return F.when(ldn != "", F.regexp_extract(ldn, "=([^,=]*)", 1))


def peer_of(ldn: Column | str) -> Column:
    """Return the target node of a handover relation, or an empty string if the LDN has no peer."""
    return F.regexp_extract(ldn, ",Peer=([^,]*)", 1)


def object_paths(ldn: Column | str) -> Column:
    """Return the LDNs of the object's ancestors, root first, followed by its own LDN."""
    ldn = as_column(ldn)
    depths = F.sequence(F.lit(1), F.array_size(F.split(ldn, ",")))
    return F.transform(
        depths, lambda depth: F.call_function("substring_index", ldn, F.lit(","), depth)
    )
