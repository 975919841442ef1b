"""Table schemas and type codes of the dump format, and the validation profile for each analysis."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

BIGINT = "bigint"
INT = "int"
TIME = "timestamp_ntz"
STRING = "string"

# Type codes of the dump format.
QUESTION, ANSWER = 1, 2
UP_VOTE, DOWN_VOTE, FAVORITE_VOTE = 2, 3, 5
DUPLICATE_LINK = 3
TITLE_CHANGES = (1, 4, 7)
BODY_CHANGES = (2, 5, 8)
TAG_CHANGES = (3, 6, 9)
CLOSED, REOPENED = 10, 11
MODERATION_CHANGES = (10, 11, 12, 13, 14, 15)
MIGRATED = 17

# Labels for every documented code of the dump format.
POST_TYPES = {1: "question", 2: "answer"}
LINK_TYPES = {1: "linked", 3: "duplicate"}
CLOSE_REASONS = {
    1: "duplicate",
    2: "off topic",
    3: "subjective",
    4: "no real question",
    7: "too narrow",
}
VOTE_TYPES = {
    1: "accepted",
    2: "up",
    3: "down",
    4: "offensive",
    5: "favorite",
    6: "close",
    7: "reopen",
    8: "bounty start",
    9: "bounty close",
    10: "delete",
    11: "undelete",
    12: "spam",
    13: "flag",
}
HISTORY_TYPES = {
    1: "first title",
    2: "first body",
    3: "first tags",
    4: "title edited",
    5: "body edited",
    6: "tags edited",
    7: "title rolled back",
    8: "body rolled back",
    9: "tags rolled back",
    10: "closed",
    11: "reopened",
    12: "deleted",
    13: "undeleted",
    14: "locked",
    15: "unlocked",
    16: "community owned",
    17: "migrated",
    18: "merged",
    19: "protected",
    20: "unprotected",
    21: "owner removed",
    22: "unmerged",
}


class Field(NamedTuple):
    """A typed column and its source XML attribute; `fallback` is an alternative attribute name."""

    column: str
    attribute: str
    type: str
    fallback: str | None = None

    @property
    def spellings(self) -> tuple[str, ...]:
        return (self.attribute, self.fallback) if self.fallback else (self.attribute,)


@dataclass(frozen=True)
class Table:
    """The declared schema of one record type."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        return list(
            dict.fromkeys(name for field in self.fields for name in field.spellings)
        )

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.column} {field.type}" for field in self.fields)

    def only(self, *columns: str) -> Table:
        """Project the schema to the given columns, so no others are converted."""
        field_by_column = {field.column: field for field in self.fields}
        return Table(
            self.name,
            tuple(field_by_column[column] for column in dict.fromkeys(columns)),
        )

    def of_type(self, *types: str) -> list[str]:
        return [field.column for field in self.fields if field.type in types]


POSTS = Table(
    "posts",
    (
        Field("post_id", "Id", BIGINT),
        Field("post_type_id", "PostTypeId", INT),
        Field("parent_id", "ParentID", BIGINT, fallback="ParentId"),
        Field("accepted_answer_id", "AcceptedAnswerId", BIGINT),
        Field("created_at", "CreationDate", TIME),
        Field("score", "Score", BIGINT),
        Field("view_count", "ViewCount", BIGINT),
        Field("body", "Body", STRING),
        Field("owner_user_id", "OwnerUserId", BIGINT),
        Field("last_editor_user_id", "LastEditorUserId", BIGINT),
        Field("last_editor_display_name", "LastEditorDisplayName", STRING),
        Field("last_edit_date", "LastEditDate", TIME),
        Field("last_activity_date", "LastActivityDate", TIME),
        Field("community_owned_date", "CommunityOwnedDate", TIME),
        Field("closed_date", "ClosedDate", TIME),
        Field("title", "Title", STRING),
        Field("tags_raw", "Tags", STRING),
        Field("answer_count", "AnswerCount", BIGINT),
        Field("comment_count", "CommentCount", BIGINT),
        Field("favorite_count", "FavoriteCount", BIGINT),
    ),
)

USERS = Table(
    "site_users",
    (
        Field("user_id", "Id", BIGINT),
        Field("reputation", "Reputation", BIGINT),
        Field("created_at", "CreationDate", TIME),
        Field("display_name", "DisplayName", STRING),
        Field("email_hash", "EmailHash", STRING),
        Field("last_access_date", "LastAccessDate", TIME),
        Field("website_url", "WebsiteUrl", STRING),
        Field("user_location", "Location", STRING),
        Field("age", "Age", INT),
        Field("about_me", "AboutMe", STRING),
        Field("profile_views", "Views", BIGINT),
        Field("up_votes", "UpVotes", BIGINT),
        Field("down_votes", "DownVotes", BIGINT),
    ),
)

VOTES = Table(
    "votes",
    (
        Field("vote_id", "Id", BIGINT),
        Field("post_id", "PostId", BIGINT),
        Field("vote_type_id", "VoteTypeId", INT),
        Field("created_at", "CreationDate", TIME),
        Field("user_id", "UserId", BIGINT),
        Field("bounty_amount", "BountyAmount", BIGINT),
    ),
)

COMMENTS = Table(
    "post_comments",
    (
        Field("comment_id", "Id", BIGINT),
        Field("post_id", "PostId", BIGINT),
        Field("score", "Score", BIGINT),
        Field("comment_text", "Text", STRING),
        Field("created_at", "CreationDate", TIME),
        Field("user_id", "UserId", BIGINT),
    ),
)

HISTORY = Table(
    "post_history",
    (
        Field("history_id", "Id", BIGINT),
        Field("post_history_type_id", "PostHistoryTypeId", INT),
        Field("post_id", "PostId", BIGINT),
        Field("revision_guid", "RevisionGUID", STRING),
        Field("created_at", "CreationDate", TIME),
        Field("user_id", "UserId", BIGINT),
        Field("user_display_name", "UserDisplayName", STRING),
        Field("edit_comment", "Comment", STRING),
        Field("new_text", "Text", STRING),
        Field("close_reason_id", "CloseReasonId", INT),
    ),
)

LINKS = Table(
    "post_links",
    (
        Field("link_id", "Id", BIGINT),
        Field("created_at", "CreationDate", TIME),
        Field("post_id", "PostId", BIGINT),
        Field("related_post_id", "RelatedPostId", BIGINT),
        Field("post_link_type_id", "PostLinkTypeId", INT),
    ),
)

BADGES = Table(
    "badges",
    (
        Field("user_id", "UserId", BIGINT),
        Field("badge_name", "Name", STRING),
        Field("awarded_at", "Date", TIME),
    ),
)

RECORD_ID = Field("record_id", "Id", BIGINT)
ANY_RECORD = Table("records", (RECORD_ID,))

TABLE_BY_FOLDER = {
    "posts": POSTS,
    "train": POSTS,
    "test": POSTS,
    "users": USERS,
    "votes": VOTES,
    "comments": COMMENTS,
    "badges": BADGES,
    "posthistory": HISTORY,
    "postlinks": LINKS,
}

# Question engagement metrics, mapped to their short names in reports.
METRICS = {
    "score": "score",
    "view_count": "views",
    "answer_count": "answers",
    "favorite_count": "favorites",
}


@dataclass(frozen=True)
class ValidationProfile:
    """Record validation rules for one analysis.

    A record is valid if every `required` column is non-null and no `optional` column is malformed. Each
    analysis has its own profile, because one shared cleaning step would drop rows that others can use.
    """

    name: str
    source: Table
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def table(self) -> Table:
        return self.source.only(*self.required, *self.optional)


def project_table_for_profiles(profiles: Sequence[ValidationProfile]) -> Table:
    """Project the source table to the union of the profiles' columns."""
    return profiles[0].source.only(
        *(column for profile in profiles for column in profile.table.columns)
    )


_DATED_POST_COLUMNS = ("owner_user_id", "post_type_id", "created_at")

FAVORITE_POSTS = ValidationProfile("favorites", POSTS, ("favorite_count", "score"))
OWNED_POSTS = ValidationProfile(
    "answer_share", POSTS, ("owner_user_id", "post_type_id")
)
DATED_POSTS = ValidationProfile("first_question", POSTS, _DATED_POST_COLUMNS)
POSTS_WITH_METRICS = ValidationProfile(
    "veterans", POSTS, _DATED_POST_COLUMNS, tuple(METRICS)
)
TAGGED_POSTS = ValidationProfile(
    "tags", POSTS, (*_DATED_POST_COLUMNS, "tags_raw"), tuple(METRICS)
)
TRAINING_POSTS = ValidationProfile(
    "classifier", POSTS, ("post_id", "post_type_id", "body", "tags_raw")
)
SCORABLE_POSTS = ValidationProfile(
    "scoring", POSTS, ("post_id", "post_type_id", "body")
)

RANKED_USERS = ValidationProfile("ranked_users", USERS, ("user_id", "reputation"))
DATED_USERS = ValidationProfile("dated_users", USERS, ("user_id", "created_at"))
RANKED_DATED_USERS = ValidationProfile(
    "ranked_dated_users", USERS, ("user_id", "reputation", "created_at")
)
