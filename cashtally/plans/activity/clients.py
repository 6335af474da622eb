"""Connected components of agents linked by shared cards or wallets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally.books import Books, Source
from cashtally.operators.components import find_member_components
from cashtally.operators.joins import skew_join, union_by_name
from cashtally.session import materialize


def linked_client_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group agents who are directly or transitively connected by shared cards or wallets.

    `group_id` is the smallest `client_id` in the group. An agent with no links is its own group.
    """
    books = Books.open(spark, source)
    card_edges = books.table("request_log").selectExpr(
        "client_id", "'card:' || card_no AS link"
    )
    wallet_edges = books.wallet_listings().selectExpr(
        "retailer_id AS client_id", "'wallet:' || wallet_id AS link"
    )
    edges = materialize(
        union_by_name(card_edges, wallet_edges)
        .filter(F.isnotnull("client_id"))
        .distinct()
    )
    components = materialize(find_member_components(edges.dropna(), "client_id"))
    groups = components.groupBy("component").agg(
        F.min("client_id").alias("group_id"), F.count("*").alias("group_size")
    )
    agents = edges.select("client_id").distinct()
    return agents.join(
        skew_join(components, groups, "component"), "client_id", "left"
    ).select(
        "client_id",
        F.coalesce("group_id", "client_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
