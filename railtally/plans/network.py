"""Graph analysis of the station network, built from actual stops."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtally.functions.basics import is_non_empty
from railtally.functions.times import from_seconds, parse_service_date, to_seconds
from railtally.operators.graphs import connected_components, lowest_costs, page_rank
from railtally.operators.joins import lookup_join
from railtally.operators.sequences import collect_chunked_lists, chunk_number
from railtally.plans.stops import legs
from railtally.schemas import MAIN_STATION, RUN_KEYS
from railtally.sources.inputs import read_table
from railtally.sources.tables import DatePartitionedTable
from railtally.workspace import materialize, new_scratch_path

_RIDE_KEYS = [*RUN_KEYS, "ride"]


def stations(stops: DataFrame) -> DataFrame:
    return stops.filter(is_non_empty("stn_nm")).select("stn_nm").distinct()


def min_rides_from_hub(stops: DataFrame, hub: str = MAIN_STATION) -> DataFrame:
    """Return the minimum ``rides`` from ``hub`` to each station, or null if it is unreachable.

    Times are ignored. Each iteration follows every route from its first stop in the frontier to
    its end, which avoids enumerating the station pairs that a route connects.
    """
    named_stops = stops.filter(is_non_empty("stn_nm")).select(
        *RUN_KEYS, "src_seq", "stn_nm"
    )
    # Deduplicate routes: most runs share a stop sequence, and the search needs each only once.
    route_stops = materialize(
        collect_chunked_lists(named_stops, RUN_KEYS, "src_seq").distinct_items("route")
    )

    def expand_frontier(frontier: DataFrame, _: list) -> DataFrame:
        boardings = materialize(
            lookup_join(route_stops, frontier, ["stn_nm"])
            .groupBy("route")
            .agg(
                F.min("src_seq").alias("boarded_at"),
                (F.min("rides") + 1).alias("rides"),
            )
        )
        return route_stops.join(boardings, "route").filter(
            F.col("src_seq") > F.col("boarded_at")
        )

    initial_costs = (
        stations(route_stops)
        .filter(F.col("stn_nm") == hub)
        .withColumn("rides", F.lit(0))
    )
    return stations(route_stops).join(
        lowest_costs(initial_costs, ["stn_nm"], "rides", expand_frontier),
        "stn_nm",
        "left",
    )


def earliest_arrival(
    stops: DataFrame,
    hub: str = MAIN_STATION,
    start_time: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Return the earliest arrival at every other station per service date, using actual train
    times and starting from ``hub`` at the time of day ``start_time``.

    All dates are searched together, and a date's legs are no longer read once it converges. Each
    iteration follows whole rides, so the iteration count scales with transfers rather than stops.
    """
    rides = _assign_ride_numbers(
        stops.filter(parse_service_date("run_ymd").isNotNull())
    )
    rides_table = DatePartitionedTable(
        stops.sparkSession, new_scratch_path(stops.sparkSession, "rides"), rides.schema
    )
    rides_table.append(rides)
    node_keys = ["run_ymd", "stn_nm"]

    def expand_frontier(frontier: DataFrame, dates: list[str]) -> DataFrame:
        active_legs = rides_table.read_days(dates)
        boardings = materialize(
            lookup_join(
                active_legs.withColumnRenamed("from_stn", "stn_nm"), frontier, node_keys
            )
            .filter(F.col("departs") >= F.col("second"))
            .groupBy(*_RIDE_KEYS)
            .agg(F.min("departs").alias("boarded_at"))
        )
        reachable_legs = active_legs.join(boardings, _RIDE_KEYS).filter(
            F.col("departs") >= F.col("boarded_at")
        )
        return reachable_legs.withColumnsRenamed(
            {"to_stn": "stn_nm", "arrives": "second"}
        )

    start_seconds = to_seconds(
        parse_service_date("run_ymd").cast("timestamp_ntz") + F.lit(start_time)
    )
    initial_costs = (
        rides_table.read()
        .filter(F.col("from_stn") == hub)
        .select("run_ymd", F.lit(hub).alias("stn_nm"), start_seconds.alias("second"))
        .filter(F.col("second").isNotNull())
        .distinct()
    )
    return (
        lowest_costs(
            initial_costs, node_keys, "second", expand_frontier, F.col("run_ymd")
        )
        .filter(F.col("stn_nm") != hub)
        .select(*node_keys, from_seconds("second").alias("arrival_time"))
    )


def network_components(stops: DataFrame, hub: str = MAIN_STATION) -> DataFrame:
    """Return each station's connected component with ``hub`` (``network``) and without (``section``).

    Components are labelled by their minimum station name. Only the sections need a graph search:
    adding the hub back merges the sections adjacent to it and leaves the rest unchanged.
    """
    endpoints = F.least("from_stn", "to_stn").alias("a"), F.greatest(
        "from_stn", "to_stn"
    ).alias("b")
    edges = materialize(legs(stops, timed=False).select(*endpoints).distinct())
    is_hub_edge = (F.col("a") == hub) | (F.col("b") == hub)
    components = connected_components(edges.filter(~is_hub_edge)).withColumnRenamed(
        "node", "stn_nm"
    )
    hub_neighbourhood = edges.filter(is_hub_edge).select(
        F.explode(F.array("a", "b")).alias("stn_nm"), F.lit(True).alias("at_hub")
    )
    station_sections = materialize(
        stations(stops)
        .join(components, "stn_nm", "left")
        .join(hub_neighbourhood.distinct(), "stn_nm", "left")
        .select("stn_nm", F.coalesce("root", "stn_nm").alias("section"), "at_hub")
    )
    sections = station_sections.groupBy("section").agg(
        F.count("*").alias("section_size"),
        F.when(F.bool_or("at_hub"), hub).otherwise(F.col("section")).alias("joins"),
    )
    networks = sections.groupBy("joins").agg(
        F.min("section").alias("network"), F.sum("section_size").alias("network_size")
    )
    return lookup_join(
        station_sections, lookup_join(sections, networks, ["joins"]), ["section"]
    ).select("stn_nm", "network", "network_size", "section", "section_size")


def station_rank(stops: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute each station's PageRank, weighting each directed edge by its number of legs."""
    edges = (
        legs(stops, timed=False)
        .groupBy(F.col("from_stn").alias("source"), F.col("to_stn").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, steps, damping).withColumnRenamed("node", "stn_nm")


def _assign_ride_numbers(stops: DataFrame) -> DataFrame:
    """Return the timed legs, giving contiguous legs of a run the same ``ride`` number.

    A ride ends at a station or time discontinuity, and at each chunk boundary of a long run.
    Splitting a ride does not affect the results, because transfers take no time.
    """
    chunk_window = Window.partitionBy(*RUN_KEYS, "piece_no").orderBy("src_seq")
    is_contiguous = (F.lag("to_stn").over(chunk_window) == F.col("from_stn")) & (
        F.lag("arrives").over(chunk_window) <= F.col("departs")
    )
    return (
        legs(stops)
        .filter(F.col("arrives") > F.col("departs"))
        .withColumn("piece_no", chunk_number("src_seq"))
        .withColumn("opens", ~F.coalesce(is_contiguous, F.lit(False)))
        .withColumn("ride", F.when(F.col("opens"), F.col("src_seq")))
        .withColumn("ride", F.last("ride", ignorenulls=True).over(chunk_window))
        .select(*_RIDE_KEYS, "from_stn", "to_stn", "departs", "arrives")
    )


def query_fewest_trains_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minimum number of trains needed to reach each station from the main station."""
    return min_rides_from_hub(read_table(spark, data_dir, "run_stops"))


def query_earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the earliest arrival at each station, starting from the main station at 06:00."""
    return earliest_arrival(read_table(spark, data_dir, "run_stops"))


def query_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the network's connected components, with and without the main station."""
    return network_components(read_table(spark, data_dir, "run_stops"))


def query_station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's PageRank, weighted by train traffic."""
    return station_rank(read_table(spark, data_dir, "run_stops"))
