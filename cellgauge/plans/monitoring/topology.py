"""Network topology analysis: geographic clustering, handover graphs and object hierarchy rollups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.catalog import job
from cellgauge.functions.ldn import object_paths, peer_of
from cellgauge.functions.times import utc_date
from cellgauge.functions.values import all_non_empty, counter_value, number
from cellgauge.operators.components import connected_components
from cellgauge.operators.frames import with_columns_evaluated_once
from cellgauge.operators.proximity import cluster_by_distance
from cellgauge.operators.windows import MergeableAggregate, with_group_aggregates
from cellgauge.sources.cells import (
    is_congested,
    has_valid_position,
    get_latest_readings,
)
from cellgauge.sources.counters import get_latest_samples
from cellgauge.sources.tables import read_table
from cellgauge.workspace import truncate_lineage

HANDOVER_ATTEMPTS = "Ho.Out.Att"
HANDOVER_SUCCESSES = "Ho.Out.Succ"


def find_congested_areas(
    cells: DataFrame, metres: float = 1500.0, min_hours: int = 3
) -> DataFrame:
    """Cluster cells with at least `min_hours` congested hours by their latest valid position."""
    position_time = F.when(has_valid_position(), F.col("hour_start"))
    congested_cells = (
        get_latest_readings(cells, "congested_rate", "latitude", "longitude")
        .groupBy("cell_name")
        .agg(
            F.count_if(is_congested()).alias("congested_hours"),
            *(
                F.max_by(coord, position_time).alias(coord)
                for coord in ("latitude", "longitude")
            ),
        )
        .where((F.col("congested_hours") >= min_hours) & F.col("latitude").isNotNull())
    )
    clustered = cluster_by_distance(congested_cells, "cell_name", metres).select(
        "cell_name", "congested_hours", "cluster_id"
    )
    return with_group_aggregates(
        truncate_lineage(clustered),
        ["cluster_id"],
        "cell_name",
        cluster_cells=MergeableAggregate(F.sum, F.lit(1)),
        cluster_hours=MergeableAggregate(F.sum, F.col("congested_hours")),
    )


def aggregate_handover_relations(radio_counters: DataFrame) -> DataFrame:
    """Sum handover `attempts` and `successes` from each `node_id` to each `peer`."""

    def sum_counter(kpi_name: str) -> Column:
        return F.sum(
            F.when(F.col("kpi_name") == kpi_name, F.col("value")).otherwise(0.0)
        )

    node, peer = F.col("node_id"), F.col("peer")
    handovers = radio_counters.where(
        F.col("kpi_name").isin(HANDOVER_ATTEMPTS, HANDOVER_SUCCESSES) & node.isNotNull()
    )
    samples = get_latest_samples(
        handovers, ["node_id", "meas_obj_ldn", "kpi_name"], number("kpi_value")
    )
    return (
        with_columns_evaluated_once(samples, peer=peer_of("meas_obj_ldn"))
        .where((peer != "") & (peer != node))
        .groupBy(node, peer)
        .agg(
            sum_counter(HANDOVER_ATTEMPTS).alias("attempts"),
            sum_counter(HANDOVER_SUCCESSES).alias("successes"),
        )
    )


def poor_links(
    relations: DataFrame, min_attempts: float, poor_below: float
) -> DataFrame:
    """Return node pairs (`low`, `high`) whose combined two-way handover success rate is below `poor_below`."""
    return (
        relations.groupBy(
            F.least("node_id", "peer").alias("low"),
            F.greatest("node_id", "peer").alias("high"),
        )
        .agg(F.sum("attempts").alias("attempts"), F.sum("successes").alias("successes"))
        .where(
            (F.col("attempts") >= min_attempts)
            & (F.try_divide("successes", "attempts") < poor_below)
        )
    )


def find_one_way_relations(relations: DataFrame, min_attempts: float) -> DataFrame:
    """Find relations with at least `min_attempts` attempts whose peer hands over to other nodes but never back."""
    active_relations = truncate_lineage(relations.where(F.col("attempts") > 0))
    reverse_relations = active_relations.select(
        F.col("peer").alias("node_id"),
        F.col("node_id").alias("peer"),
        F.lit(1).alias("answered"),
    )
    pairs = active_relations.join(reverse_relations, ["node_id", "peer"], "full")
    return (
        with_group_aggregates(
            pairs,
            ["peer"],
            "node_id",
            peer_relations=MergeableAggregate(F.sum, F.col("answered")),
        )
        .where(
            (F.col("attempts") >= min_attempts)
            & F.col("answered").isNull()
            & (F.col("peer_relations") > 0)
        )
        .withColumn("success_ratio", F.col("successes") / F.col("attempts"))
        .select("node_id", "peer", "attempts", "success_ratio", "peer_relations")
    )


def find_failure_zones(links: DataFrame) -> DataFrame:
    """Assign each node on a poor link to a zone: its connected component in the graph of poor links."""
    edges = truncate_lineage(links.select("low", "high"))
    degrees = (
        edges.select(F.explode(F.array("low", "high")).alias("node"))
        .groupBy("node")
        .count()
    )
    nodes = degrees.join(connected_components(edges), "node").toDF(
        "node_id", "poor_links", "zone_id"
    )
    return with_group_aggregates(
        truncate_lineage(nodes),
        ["zone_id"],
        "node_id",
        zone_nodes=MergeableAggregate(F.sum, F.lit(1)),
    )


def rollup_object_hierarchy(radio_counters: DataFrame) -> DataFrame:
    """Sum the attempt and success counters per day for each measured object and each of its ancestors."""
    series_keys = ["meas_obj_ldn", "kpi_name"]
    is_event_counter = F.col("kpi_name").endswith(".Att") | F.col("kpi_name").endswith(
        ".Succ"
    )
    leaf_totals = (
        get_latest_samples(
            radio_counters.where(is_event_counter & all_non_empty("meas_obj_ldn")),
            series_keys,
            counter_value("kpi_value"),
        )
        .groupBy(*series_keys, utc_date("begin_at").alias("event_day"))
        .agg(F.count("*").alias("samples"), F.sum("value").alias("value_sum"))
    )
    return (
        leaf_totals.select(
            "*",
            F.posexplode(object_paths("meas_obj_ldn")).alias("level", "object_path"),
        )
        .groupBy(
            "object_path",
            "kpi_name",
            "event_day",
            (F.col("level") + 1).alias("path_depth"),
        )
        .agg(
            F.count("*").alias("objects"),
            F.sum("samples").alias("samples"),
            F.sum("value_sum").alias("value_sum"),
        )
    )


@job
def congestion_clusters(
    spark: SparkSession, data_dir: str, metres: float = 1500.0, min_hours: int = 3
) -> DataFrame:
    """Cluster frequently congested cells by distance to find areas with insufficient capacity.

    An isolated cell can offload to its neighbours, but a congested area needs a new site. Returns one row
    per congested cell with its cluster, which contains all such cells reachable in hops of at most `metres`.
    """
    return find_congested_areas(
        read_table(spark, data_dir, "cell_kpis"), metres, min_hours
    )


@job
def handover_failure_zones(
    spark: SparkSession,
    data_dir: str,
    min_attempts: float = 50,
    poor_below: float = 0.9,
) -> DataFrame:
    """Find groups of nodes connected by links with poor handover success rates.

    Adjacent poor links usually share a root cause, most often the node with the highest degree. Returns
    one row per node on a poor link, with its zone.
    """
    relations = aggregate_handover_relations(
        read_table(spark, data_dir, "radio_counters")
    )
    return find_failure_zones(poor_links(relations, min_attempts, poor_below))


@job
def one_way_neighbours(
    spark: SparkSession, data_dir: str, min_attempts: float = 50
) -> DataFrame:
    """Find neighbour relations that carry handovers in one direction only.

    Users move in both directions, so the peer is probably missing the reverse relation and dropping calls.
    Returns one row per affected node and peer. Peers that report no handovers at all are excluded.
    """
    return find_one_way_relations(
        aggregate_handover_relations(read_table(spark, data_dir, "radio_counters")),
        min_attempts,
    )


@job
def ldn_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up event counters through the object hierarchy, from neighbour relation to cell to node.

    Success rates at any level can then be computed from the same table. Returns one row per object or
    ancestor, counter and day.
    """
    return rollup_object_hierarchy(read_table(spark, data_dir, "radio_counters"))
