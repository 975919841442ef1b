"""Graph analyses of duplicate question links and the asker-answerer network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, desc_nulls_last

from threadmill.operators.graphs import connected_components, follow_pointers, page_rank
from threadmill.operators.joins import join_lookup
from threadmill.operators.ranking import first_per_group
from threadmill.plans.posts import join_answers_to_questions
from threadmill.schema import DUPLICATE_LINK


def _duplicate_edges(links: DataFrame) -> DataFrame:
    edges = links.withColumnsRenamed({"post_id": "src", "related_post_id": "dst"})
    return edges.filter(
        (col("post_link_type_id") == DUPLICATE_LINK) & (col("src") != col("dst"))
    )


def find_duplicate_groups(links: DataFrame) -> DataFrame:
    """Find the connected components of the duplicate link graph, each identified by its lowest post ID."""
    components = connected_components(_duplicate_edges(links)).toDF(
        "post_id", "group_id"
    )
    sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_lookup(components, sizes, "group_id").select(
        "post_id", "group_id", "group_size"
    )


def resolve_canonical_questions(links: DataFrame) -> DataFrame:
    """Return each duplicate's latest target and the canonical question at the end of its link chain."""
    latest_edges = first_per_group(
        _duplicate_edges(links),
        ["src"],
        [desc_nulls_last("created_at"), desc("link_id")],
    )
    return follow_pointers(latest_edges).toDF(
        "post_id", "target_id", "canonical_id", "hops"
    )


def compute_expertise_scores(
    posts: DataFrame, users: DataFrame, iterations: int = 20
) -> DataFrame:
    """Run PageRank over asker-to-answerer edges, so answering users who answer others carries more weight."""
    answers = join_answers_to_questions(posts, col("owner_user_id").alias("src"))
    edges = answers.select("src", col("owner_user_id").alias("dst")).filter(
        col("src") != col("dst")
    )
    ranks = page_rank(edges, iterations).toDF("user_id", "expertise")
    return ranks.join(users.select("user_id", "reputation"), "user_id", "left")
