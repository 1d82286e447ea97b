"""Connected components and PageRank on the watchlist graph, using channel rows of any timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.operators.components import label_connected_components
from watchlake.operators.keyed import join_lookup
from watchlake.operators.lineage import materialize
from watchlake.operators.pagerank import compute_list_pagerank

DAMPING = 0.85
ITERATIONS = 20


def get_listings(channels: DataFrame) -> DataFrame:
    """Return distinct client-channel pairs, with ``owns`` set if the client was ever the owner."""
    pairs = channels.groupBy("client_name", "channel_id")
    return materialize(pairs.agg(F.bool_or("is_owner").alias("owns")))


def group_client_aliases(listings: DataFrame) -> DataFrame:
    """Group client names into connected components linked by ownership of the same channel."""
    components = label_connected_components(
        listings.filter("owns"), "client_name", via="channel_id"
    )
    clients = materialize(
        listings.select("client_name")
        .distinct()
        .join(components, "client_name", "left")
        .withColumn("component", F.coalesce("component", "client_name"))
    )
    groups = clients.groupBy("component").agg(
        F.min("client_name").alias("group_name"), F.count("*").alias("group_size")
    )
    return join_lookup(clients, groups, ["component"], "inner").drop("component")


def group_channels_into_markets(listings: DataFrame) -> DataFrame:
    """Group channels into connected components linked by shared watchlists."""
    # Label clients, since there are fewer of them and all clients of a channel share a component.
    clients = materialize(
        label_connected_components(listings, "client_name", via="channel_id")
    )
    representative_clients = listings.groupBy("channel_id").agg(
        F.min("client_name").alias("client_name")
    )
    channels = join_lookup(
        representative_clients, clients, ["client_name"], "inner"
    ).drop("client_name")
    groups = (
        channels.unionByName(clients, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min("channel_id").alias("group_id"),
            F.count("channel_id").alias("group_channels"),
            F.count("client_name").alias("group_clients"),
        )
    )
    return join_lookup(channels, groups, ["component"], "inner").drop("component")


def compute_channel_pagerank(listings: DataFrame) -> DataFrame:
    """Compute PageRank, with edges from a client's own channel to all others on its watchlist."""
    memberships = listings.selectExpr(
        "client_name AS list", "channel_id AS node", "owns"
    )
    return compute_list_pagerank(memberships, DAMPING, ITERATIONS).toDF(
        "channel_id", "watchers", "score"
    )
