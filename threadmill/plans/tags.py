"""Tag analyses: usage counts, trends, co-occurrence and contributors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    btrim,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    size,
    sort_array,
    when,
    year,
)

from threadmill.functions.arrays import posexplode_computed
from threadmill.functions.tags import lower_tags, distinct_tags
from threadmill.functions.times import month_start
from threadmill.operators.communities import detect_communities
from threadmill.operators.joins import join_lookup
from threadmill.operators.ordered import with_row_number
from threadmill.operators.ranking import top_k_per_group, top_k_rows
from threadmill.operators.statistics import total
from threadmill.plans.posts import join_answers_to_questions, questions
from threadmill.sources.workspace import materialize


def tag_occurrences(posts: DataFrame) -> DataFrame:
    """Explode questions into one row per tag occurrence, with a lowercase `tag` column."""
    return questions(posts).withColumn("tag", explode(lower_tags()))


def top_tags(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequent question tags, breaking ties by ascending tag name."""
    counts = tag_occurrences(posts).groupBy("tag").agg(count("*").alias("occurrences"))
    return top_k_rows(counts, [desc("occurrences"), "tag"], k)


def count_tags(posts: DataFrame) -> DataFrame:
    """Count occurrences and distinct questions per tag, and rank tags by occurrences."""
    occurrences = (
        questions(posts)
        .select(lower_tags().alias("tags"))
        .select("tags", posexplode_computed("tags"))
    )
    is_first_occurrence = array_position("tags", col("col")) == col("pos") + 1
    counts = occurrences.groupBy(col("col").alias("tag")).agg(
        count("*").alias("occurrences"),
        count_if(is_first_occurrence).alias("questions"),
    )
    return with_row_number(counts, [], [-col("occurrences"), "tag"], "rank")


def count_tag_combinations(posts: DataFrame) -> DataFrame:
    """Return the question `count` for each distinct sorted set of `tags`."""
    tagged_questions = questions(posts).filter(btrim("tags_raw", lit("<>")) != "")
    return tagged_questions.groupBy(sort_array(distinct_tags()).alias("tags")).count()


def count_tag_pairs(combinations: DataFrame) -> DataFrame:
    """Return each co-occurring pair `tag_a` < `tag_b`, with its question count as `together`.

    Pairs are generated only within a question's small tag set, and each combination is exploded once
    regardless of how many questions use it.
    """
    remaining_tags = F.slice("tags", col("place") + 2, size("tags"))
    return (
        combinations.select(
            "tags", "count", posexplode_computed("tags").alias("place", "tag_a")
        )
        .select("tag_a", "count", explode(remaining_tags).alias("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("count").alias("together"))
    )


def compute_tag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Compute each tag pair's `lift`: the ratio of observed co-occurrences to those expected under independence."""
    combinations = materialize(count_tag_combinations(posts))
    tag_counts = (
        combinations.select(explode("tags").alias("tag"), "count")
        .groupBy("tag")
        .agg(F.sum("count"))
    )
    num_tagged_questions = combinations.agg(F.sum("count").cast("double")).scalar()
    pairs = count_tag_pairs(combinations)
    for side in "ab":
        pairs = join_lookup(
            pairs, tag_counts.toDF(f"tag_{side}", f"questions_{side}"), f"tag_{side}"
        )
    lift = (
        col("together")
        * num_tagged_questions
        / (col("questions_a").cast("double") * col("questions_b"))
    )
    return pairs.select(
        "tag_a", "tag_b", "together", "questions_a", "questions_b", lift.alias("lift")
    )


def detect_tag_communities(posts: DataFrame) -> DataFrame:
    """Detect communities in the tag co-occurrence graph, each identified by its lexicographically smallest tag."""
    edges = count_tag_pairs(count_tag_combinations(posts)).toDF("src", "dst", "weight")
    return detect_communities(edges).withColumnRenamed("node", "tag")


def compute_monthly_trends(posts: DataFrame) -> DataFrame:
    """Compute each tag's monthly question count, share and rank, plus its count for the previous month."""
    dated_questions = (
        questions(posts)
        .filter(col("created_at").isNotNull())
        .withColumn("month_start", month_start("created_at"))
    )
    counts = (
        dated_questions.select(explode(distinct_tags()).alias("tag"), "month_start")
        .groupBy("tag", "month_start")
        .agg(count("*").alias("questions"))
    )
    tag_window = Window.partitionBy("tag").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(tag_window) == add_months(
        "month_start", -1
    )
    previous_count = when(
        is_consecutive_month, lag("questions").over(tag_window)
    ).otherwise(0)
    ranked = with_row_number(
        counts, ["month_start"], [-col("questions"), "tag"], "rank"
    )
    return join_lookup(
        ranked, dated_questions.groupBy("month_start").count(), "month_start"
    ).select(
        "tag",
        "month_start",
        "questions",
        (col("questions") / col("count")).alias("share"),
        previous_count.alias("previous_questions"),
        col("rank").cast("int"),
    )


def get_top_answerers(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` users per tag by total answer score."""
    totals = (
        join_answers_to_questions(
            posts,
            col("tags_raw").alias("topic"),
            col("accepted_answer_id").alias("chosen"),
        )
        .filter(col("owner_user_id").isNotNull())
        .withColumn("tag", explode(distinct_tags("topic")))
        .groupBy("tag", col("owner_user_id").alias("user_id"))
        .agg(
            count("*").alias("answers"),
            total("score").alias("total_score"),
            count_if(col("post_id") == col("chosen")).alias("accepted"),
        )
    )
    return top_k_per_group(totals, ["tag"], [desc("total_score"), "user_id"], k)


def estimate_tag_contributors(posts: DataFrame, log2_buckets: int = 13) -> DataFrame:
    """Count contributions and approximate distinct contributors per tag, by year and across `all` years.

    Users are counted with HyperLogLog sketches, with a standard error of about 1% by default. This shuffles
    a few kilobytes per tag and year instead of every user ID. The yearly sketches are then merged.
    """
    columns = ("owner_user_id", "created_at")
    answers = join_answers_to_questions(posts, col("tags_raw").alias("topic")).select(
        *columns, "topic"
    )
    periods = array(col("year").cast("string"), lit("all"))
    return (
        answers.union(questions(posts).select(*columns, "tags_raw"))
        .dropna()
        .withColumn("tag", explode(distinct_tags("topic")))
        .groupBy("tag", year("created_at").alias("year"))
        .agg(
            count("*").alias("count"),
            hll_sketch_agg("owner_user_id", log2_buckets).alias("sketch"),
        )
        .withColumn("period", explode(periods))
        .groupBy("tag", "period")
        .agg(
            F.sum("count").alias("contributions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_users"),
        )
    )
