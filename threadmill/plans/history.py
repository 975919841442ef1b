"""What post history tells: revisions, versions of each field, retagging, closings, votes and migrations.

One post can have a large share of all changes, so its events are followed with `scan_in_order`
rather than a window. A repeated `history_id` counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    when,
    year,
)

from threadmill import schema
from threadmill.functions.codes import decode_code
from threadmill.functions.tags import distinct_tags
from threadmill.functions.times import seconds_between
from threadmill.functions.voters import ALLOW_DUPLICATE_KEYS_CONF, parse_voter_ids
from threadmill.operators.ordered import with_window_columns
from threadmill.operators.ranking import first_per_group
from threadmill.schema import (
    BODY_CHANGES,
    CLOSED,
    REOPENED,
    TAG_CHANGES,
    TITLE_CHANGES,
    MODERATION_CHANGES,
)
from threadmill.session import changed_settings
from threadmill.sources.workspace import materialize

_TYPE_COLUMN = "post_history_type_id"
_EVENT_ORDER = ("created_at", "history_id")
_FIELD_CHANGES = (*TITLE_CHANGES, *BODY_CHANGES, *TAG_CHANGES)

# A migration is described as `from URL` or `to URL`.
_MIGRATION_PATTERN = r"^(from|to) [A-Za-z]+://([^/?#: ]+)"


def _select_events(
    history: DataFrame, kinds: Sequence[int], *columns: str
) -> DataFrame:
    usable = history.filter(
        col(_TYPE_COLUMN).isin(*kinds)
        & col("post_id").isNotNull()
        & col("created_at").isNotNull()
    )
    return usable.select("history_id", "post_id", "created_at", *columns).distinct()


def _changed_field() -> Column:
    kind = col(_TYPE_COLUMN)
    return (
        when(kind.isin(*TITLE_CHANGES), "title")
        .when(kind.isin(*BODY_CHANGES), "body")
        .otherwise("tags")
    )


def build_revisions(history: DataFrame) -> DataFrame:
    """One row per action on a post, numbered from 1, with what it changed and the time since the one before.

    An action writes several history rows that share a `revision_guid`; a row without one stands alone.
    Its time, `history_id` and user are those of its earliest row.
    """
    dated = history.filter(col("post_id").isNotNull() & col("created_at").isNotNull())
    actions = (
        dated.groupBy(
            "post_id",
            "revision_guid",
            when(col("revision_guid").isNull(), col("history_id")),
        )
        .agg(
            F.min(struct(*_EVENT_ORDER, "user_id")).alias("earliest"),
            array_join(
                sort_array(
                    collect_set(decode_code(_TYPE_COLUMN, schema.HISTORY_TYPES))
                ),
                ",",
            ).alias("changes"),
        )
        .select("post_id", "earliest.*", "changes")
    )
    numbered = with_window_columns(
        actions,
        ["post_id"],
        _EVENT_ORDER,
        running={"revision": lit(1)},
        previous={"before": col("created_at")},
    )
    pause = seconds_between("before", "created_at").alias("seconds_since_previous")
    return numbered.select(
        "post_id", "revision", "history_id", "created_at", "user_id", "changes", pause
    )


def get_posts_as_of(history: DataFrame, time: str) -> DataFrame:
    """Each post's title, body and tags as they stood at a time, so that a model can be trained without hindsight."""
    so_far = history.filter(
        col(_TYPE_COLUMN).isin(*_FIELD_CHANGES)
        & col("post_id").isNotNull()
        & (col("created_at") <= lit(time).cast("timestamp_ntz"))
    )
    latest_first = [desc(column) for column in _EVENT_ORDER]
    current = first_per_group(
        so_far.withColumn("field", _changed_field()), ["post_id", "field"], latest_first
    )
    columns = {"title": "title", "body": "body", "tags": "tags_raw"}
    texts = (
        F.max(when(col("field") == field, col("new_text"))).alias(name)
        for field, name in columns.items()
    )
    return current.groupBy("post_id").agg(
        *texts, F.max("created_at").alias("last_changed_at")
    )


def build_field_versions(history: DataFrame) -> DataFrame:
    """Every version of every title, body and tag list, with the period in which it was current.

    Versions are numbered without their texts, which are large and are shuffled only once, at the end.
    """
    versions = with_window_columns(
        _select_events(history, _FIELD_CHANGES, _TYPE_COLUMN).withColumn(
            "field", _changed_field()
        ),
        ["post_id", "field"],
        _EVENT_ORDER,
        running={"version": lit(1)},
        following={"valid_to": col("created_at")},
    )
    texts = history.filter(col(_TYPE_COLUMN).isin(*_FIELD_CHANGES)).select(
        "history_id", "new_text"
    )
    return versions.join(texts.dropDuplicates(["history_id"]), "history_id").select(
        "history_id",
        "post_id",
        "field",
        col("version").cast("int"),
        "new_text",
        col("created_at").alias("valid_from"),
        "valid_to",
    )


def count_tag_changes(history: DataFrame) -> DataFrame:
    """Per tag: on how many posts it stood at first, and how often editors added and removed it."""
    changes = _select_events(
        history.filter(col("new_text").isNotNull()), TAG_CHANGES, "new_text"
    )
    steps = with_window_columns(
        changes, ["post_id"], _EVENT_ORDER, previous={"old_text": col("new_text")}
    )
    was_there, is_there = (
        array_contains(tags, col("tag")) for tags in ("before", "after")
    )
    return (
        steps.select(
            distinct_tags("old_text").alias("before"),
            distinct_tags("new_text").alias("after"),
        )
        .withColumn("tag", explode(array_union(coalesce("before", "after"), "after")))
        .groupBy("tag")
        .agg(
            count_if(col("before").isNull()).alias("initial"),
            count_if(~was_there).alias("added"),
            count_if(~is_there).alias("removed"),
        )
    )


def compute_closed_periods(history: DataFrame) -> DataFrame:
    """When, why and for how long posts were closed. Closing a closed post or reopening an open one is ignored."""
    is_closing = col(_TYPE_COLUMN) == CLOSED
    events = _select_events(
        history, (CLOSED, REOPENED), _TYPE_COLUMN, "close_reason_id"
    )
    with_state = with_window_columns(
        events, ["post_id"], _EVENT_ORDER, previous={"was_closed": is_closing}
    )
    switches = with_state.filter(is_closing != coalesce("was_closed", lit(False)))
    periods = with_window_columns(
        switches,
        ["post_id"],
        _EVENT_ORDER,
        following={"reopened_at": col("created_at")},
    )
    return periods.filter(is_closing).select(
        "history_id",
        "post_id",
        col("created_at").alias("closed_at"),
        "close_reason_id",
        "reopened_at",
        seconds_between("created_at", "reopened_at").alias("closed_seconds"),
    )


def count_moderation_votes(history: DataFrame) -> DataFrame:
    """Per voter and kind of action: their votes, and the different posts that they voted on."""
    voted = history.filter(col(_TYPE_COLUMN).isin(*MODERATION_CHANGES))
    with changed_settings(history.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        voter = explode(parse_voter_ids(col("new_text"))).alias("voter_id")
        votes = materialize(voted.select("history_id", _TYPE_COLUMN, "post_id", voter))
    return (
        votes.distinct()
        .groupBy("voter_id", _TYPE_COLUMN)
        .agg(count("*").alias("votes"), count_distinct("post_id").alias("posts"))
    )


def count_migrations(history: DataFrame) -> DataFrame:
    """Per year, `direction` and other `site`: how many posts moved. Both are null where the text names neither."""
    direction, site = (
        nullif(regexp_extract("new_text", _MIGRATION_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return (
        _select_events(history, [schema.MIGRATED], "new_text")
        .groupBy(
            year("created_at").alias("year"),
            direction.alias("direction"),
            lower(site).alias("site"),
        )
        .agg(count("*").alias("migrations"), count_distinct("post_id").alias("posts"))
    )
