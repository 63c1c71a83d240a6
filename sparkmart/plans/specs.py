"""Specifications of the 15 clean tables and the 12 warehouse tables."""

from __future__ import annotations

from sparkmart.spec import AS_OF, ForeignKey, TableSpec, schema_of

C, N, B = "cascade", "set_null", "block"


def _fk(column: str, parent: str, parent_column: str, on_delete: str, on_update: str) -> ForeignKey:
    return ForeignKey(column, parent, parent_column, on_delete, on_update)


CLEAN_SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec(
            "users",
            schema_of(
                "user_id long, display_id long, display_name string, age int, about_me string, "
                "location string, website_url string, profile_image_url string, reputation int, "
                "views int, upvotes int, downvotes int, created_time timestamp, "
                "last_accessed_time timestamp"
            ),
            primary_key=("user_id",),
            required=("display_name",),
            lengths={"display_name": 255, "location": 255, "website_url": 255, "profile_image_url": 255},
            defaults={"reputation": 0, "views": 0, "upvotes": 0, "downvotes": 0, "created_time": AS_OF},
        ),
        TableSpec(
            "badges",
            schema_of("badge_id long, name string"),
            primary_key=("badge_id",),
            required=("name",),
            lengths={"name": 255},
        ),
        TableSpec(
            "users_badges",
            schema_of("badge_granted_id long, user_id long, badge_id long, granted_time timestamp"),
            primary_key=("badge_granted_id",),
            required=("user_id", "badge_id"),
            foreign_keys=(
                _fk("user_id", "users", "user_id", C, C),
                _fk("badge_id", "badges", "badge_id", C, C),
            ),
            defaults={"granted_time": AS_OF},
        ),
        TableSpec(
            "post_types",
            schema_of("post_type_id int, name string, description string"),
            primary_key=("post_type_id",),
            required=("name",),
            lengths={"name": 255},
        ),
        TableSpec(
            "posts",
            schema_of(
                "post_id long, post_type_id int, owner_user_id long, owner_display_name string, "
                "title string, body string, score int, view_count int, answer_count int, "
                "comment_count int, favorite_count int, last_editor_user_id long, "
                "last_editor_display_name string, created_time timestamp, "
                "last_activity_time timestamp, last_edited_time timestamp, "
                "community_owned_time timestamp, closed_time timestamp"
            ),
            primary_key=("post_id",),
            required=("post_type_id",),
            lengths={"owner_display_name": 255, "last_editor_display_name": 255},
            foreign_keys=(
                _fk("post_type_id", "post_types", "post_type_id", B, B),
                _fk("owner_user_id", "users", "user_id", B, B),
                _fk("last_editor_user_id", "users", "user_id", B, B),
            ),
            defaults={
                "score": 0, "view_count": 0, "answer_count": 0, "comment_count": 0,
                "favorite_count": 0, "created_time": AS_OF,
            },
        ),
        TableSpec(
            "posts_answers",
            schema_of(
                "post_id long, answer_post_id long, is_accepted_answer string, answered_time timestamp"
            ),
            primary_key=("post_id", "answer_post_id"),
            lengths={"is_accepted_answer": 3},
            foreign_keys=(
                _fk("post_id", "posts", "post_id", C, C),
                _fk("answer_post_id", "posts", "post_id", B, B),
            ),
            defaults={"is_accepted_answer": "NO", "answered_time": AS_OF},
        ),
        TableSpec(
            "comments",
            schema_of(
                "comment_id long, post_id long, user_id long, user_display_name string, "
                "body string, score int, created_time timestamp"
            ),
            primary_key=("comment_id",),
            lengths={"user_display_name": 255},
            foreign_keys=(
                _fk("post_id", "posts", "post_id", C, C),
                _fk("user_id", "users", "user_id", N, C),
            ),
            defaults={"score": 0, "created_time": AS_OF},
        ),
        TableSpec(
            "tags",
            schema_of("tag_id long, name string, usage_count int, excerpt string, description string"),
            primary_key=("tag_id",),
            required=("name",),
            lengths={"name": 255},
            defaults={"usage_count": 0},
        ),
        TableSpec(
            "posts_tags",
            schema_of("post_id long, tag_id long, tagged_time timestamp"),
            primary_key=("post_id", "tag_id"),
            foreign_keys=(
                _fk("post_id", "posts", "post_id", C, C),
                _fk("tag_id", "tags", "tag_id", C, C),
            ),
            defaults={"tagged_time": AS_OF},
        ),
        TableSpec(
            "vote_types",
            schema_of("vote_type_id int, name string, description string"),
            primary_key=("vote_type_id",),
            required=("name",),
            lengths={"name": 255},
        ),
        TableSpec(
            "votes",
            schema_of(
                "vote_id long, user_id long, post_id long, vote_type_id int, bounty_amount int, "
                "created_time timestamp"
            ),
            primary_key=("vote_id",),
            foreign_keys=(
                _fk("user_id", "users", "user_id", C, C),
                _fk("post_id", "posts", "post_id", C, C),
                _fk("vote_type_id", "vote_types", "vote_type_id", C, C),
            ),
            defaults={"created_time": AS_OF},
        ),
        TableSpec(
            "post_link_types",
            schema_of("link_type_id int, name string, description string"),
            primary_key=("link_type_id",),
            required=("name",),
            lengths={"name": 255},
        ),
        TableSpec(
            "post_links",
            schema_of(
                "post_link_id long, link_type_id int, post_id long, related_post_id long, "
                "created_time timestamp"
            ),
            primary_key=("post_link_id",),
            foreign_keys=(
                _fk("link_type_id", "post_link_types", "link_type_id", C, C),
                _fk("post_id", "posts", "post_id", C, C),
                _fk("related_post_id", "posts", "post_id", B, B),
            ),
            defaults={"created_time": AS_OF},
        ),
        TableSpec(
            "post_history_types",
            schema_of("post_history_type_id int, name string, description string"),
            primary_key=("post_history_type_id",),
            required=("name",),
            lengths={"name": 255},
        ),
        TableSpec(
            "post_histories",
            schema_of(
                "post_history_id long, post_history_type_id int, revision_guid string, "
                "user_id long, user_display_name string, post_id long, text string, "
                "comment string, created_time timestamp"
            ),
            primary_key=("post_history_id",),
            required=("revision_guid",),
            lengths={"revision_guid": 255, "user_display_name": 255},
            foreign_keys=(
                _fk("post_history_type_id", "post_history_types", "post_history_type_id", C, C),
                _fk("post_id", "posts", "post_id", C, C),
                _fk("user_id", "users", "user_id", N, C),
            ),
            defaults={"created_time": AS_OF},
        ),
    ]
}

# Parents before children.
CLEAN_ORDER: tuple[str, ...] = tuple(CLEAN_SPECS)


WAREHOUSE_SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec(
            "date_dim",
            schema_of(
                "date_key int, the_date date, day int, month int, year int, quarter string, "
                "day_of_week string, month_name string, is_weekend string"
            ),
            primary_key=("date_key",),
            required=("the_date", "day", "month", "year", "quarter", "day_of_week", "month_name", "is_weekend"),
            lengths={"quarter": 2, "day_of_week": 20, "month_name": 20, "is_weekend": 10},
        ),
        TableSpec(
            "month_dim",
            schema_of(
                "month_key int, month_year string, month int, quarter string, year int, month_name string"
            ),
            primary_key=("month_key",),
            required=("month_year", "month", "quarter", "year", "month_name"),
            lengths={"month_year": 7, "quarter": 2, "month_name": 20},
        ),
        TableSpec(
            "time_dim",
            schema_of("time_key int, the_time string, hour int, minute int, time_of_day string"),
            primary_key=("time_key",),
            required=("the_time", "hour", "minute", "time_of_day"),
            lengths={"time_of_day": 20},
        ),
        TableSpec(
            "user_demographic_dim",
            schema_of("user_demographic_key int, age_range string, reputation_range string"),
            primary_key=("user_demographic_key",),
            required=("age_range", "reputation_range"),
            lengths={"age_range": 20, "reputation_range": 20},
        ),
        TableSpec(
            "user_dim",
            schema_of(
                "user_key long, user_id long, display_id long, display_name string, location string, "
                "current_user_demographic_key int, created_date_key int, created_time_key int"
            ),
            primary_key=("user_key",),
            required=("user_id", "display_name", "current_user_demographic_key", "created_date_key", "created_time_key"),
            lengths={"display_name": 255, "location": 255},
            foreign_keys=(
                _fk("current_user_demographic_key", "user_demographic_dim", "user_demographic_key", B, B),
                _fk("created_date_key", "date_dim", "date_key", B, C),
                _fk("created_time_key", "time_dim", "time_key", B, C),
            ),
        ),
        TableSpec(
            "post_dim",
            schema_of(
                "post_key long, post_id long, post_type string, title string, body string, "
                "created_date_key int, created_time_key int"
            ),
            primary_key=("post_key",),
            required=("post_id", "post_type", "created_date_key", "created_time_key"),
            lengths={"post_type": 8},
            foreign_keys=(
                _fk("created_date_key", "date_dim", "date_key", B, C),
                _fk("created_time_key", "time_dim", "time_key", B, C),
            ),
        ),
        TableSpec(
            "tag_dim",
            schema_of("tag_key long, tag_id long, name string, excerpt string, description string"),
            primary_key=("tag_key",),
            required=("tag_id", "name"),
            lengths={"name": 255},
        ),
        TableSpec(
            "question_post_tag_bridge",
            schema_of("question_post_key long, tag_key long"),
            primary_key=("question_post_key", "tag_key"),
            foreign_keys=(
                _fk("question_post_key", "post_dim", "post_key", C, C),
                _fk("tag_key", "tag_dim", "tag_key", C, C),
            ),
        ),
        TableSpec(
            "user_activity_type_dim",
            schema_of("user_activity_type_key int, name string, description string"),
            primary_key=("user_activity_type_key",),
            required=("name",),
            lengths={"name": 255},
        ),
        TableSpec(
            "user_activities_fact",
            schema_of(
                "user_key long, post_key long, user_demographic_key int, user_activity_type_key int, "
                "activity_date_key int, activity_time_key int, user_activity_id long"
            ),
            primary_key=(
                "user_key", "post_key", "user_activity_type_key", "activity_date_key",
                "activity_time_key", "user_activity_id",
            ),
            required=("user_demographic_key",),
            foreign_keys=(
                _fk("user_key", "user_dim", "user_key", B, C),
                _fk("post_key", "post_dim", "post_key", B, B),
                _fk("user_demographic_key", "user_demographic_dim", "user_demographic_key", B, B),
                _fk("user_activity_type_key", "user_activity_type_dim", "user_activity_type_key", B, B),
                _fk("activity_date_key", "date_dim", "date_key", B, B),
                _fk("activity_time_key", "time_dim", "time_key", B, B),
            ),
        ),
        TableSpec(
            "monthly_activities_fact",
            schema_of(
                "user_key long, user_demographic_key int, month_key int, user_activity_type_key int, "
                "total_count long"
            ),
            primary_key=("user_key", "month_key", "user_activity_type_key"),
            required=("user_demographic_key", "total_count"),
            foreign_keys=(
                _fk("user_key", "user_dim", "user_key", B, C),
                _fk("user_demographic_key", "user_demographic_dim", "user_demographic_key", B, B),
                _fk("month_key", "month_dim", "month_key", B, B),
                _fk("user_activity_type_key", "user_activity_type_dim", "user_activity_type_key", B, B),
            ),
        ),
        TableSpec(
            "question_post_life_cycle_fact",
            schema_of(
                "question_post_key long, owner_user_key long, owner_user_demographic_key int, "
                "created_date_key int, created_time_key int, "
                "first_activity_date_key int, first_activity_time_key int, "
                "latest_activity_date_key int, latest_activity_time_key int, "
                "first_answer_date_key int, first_answer_time_key int, "
                "accepted_answer_date_key int, accepted_answer_time_key int, "
                "community_owned_date_key int, community_owned_time_key int, "
                "closed_date_key int, closed_time_key int, question_post_id long, "
                "created_to_first_activity_time_lag long, created_to_first_answer_time_lag long, "
                "first_activity_to_latest_activity_time_lag long, "
                "first_answer_to_accepted_answer_time_lag long, "
                "created_to_accepted_answer_time_lag long, created_to_community_owned_time_lag long, "
                "created_to_closed_time_lag long, score int, view_count int, answer_count int, "
                "comment_count int, favorite_count int"
            ),
            primary_key=("question_post_key",),
            required=(
                "owner_user_key", "owner_user_demographic_key", "created_date_key",
                "created_time_key", "question_post_id",
            ),
            foreign_keys=(
                _fk("question_post_key", "post_dim", "post_key", B, B),
                _fk("owner_user_key", "user_dim", "user_key", B, C),
                _fk("owner_user_demographic_key", "user_demographic_dim", "user_demographic_key", B, B),
                *[
                    fk
                    for m in (
                        "created", "first_activity", "latest_activity", "first_answer",
                        "accepted_answer", "community_owned", "closed",
                    )
                    for fk in (
                        _fk(f"{m}_date_key", "date_dim", "date_key", B, B),
                        _fk(f"{m}_time_key", "time_dim", "time_key", B, B),
                    )
                ],
            ),
        ),
    ]
}

WAREHOUSE_ORDER: tuple[str, ...] = tuple(WAREHOUSE_SPECS)
