"""Schemas of the library's input and output tables, and the catalog's column length limits."""

from dataclasses import dataclass

# Maximum lengths of the catalog's text columns, in code points.
TITLE_LIMIT = 255
RELEASE_DATE_LIMIT = 50
NAME_LIMIT = 255
CHARACTER_LIMIT = 255
DEPARTMENT_LIMIT = 100
JOB_LIMIT = 100

RESPONSE_SCHEMA = "status int, body string, error string, fetched_at timestamp_ntz"
_MOVIE_SCHEMA = (
    "id bigint, title string, release_date string,"
    " popularity double, vote_average double, vote_count bigint"
)
_CAST_MEMBER_SCHEMA = (
    "cast_id bigint, name string, character_name string, cast_order bigint"
)
_CREW_MEMBER_SCHEMA = "department string, job string, name string"

SCHEMAS = {
    "pull_runs": "run_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz",
    "page_responses": f"run_id bigint, page bigint, {RESPONSE_SCHEMA}",
    "credit_responses": f"run_id bigint, page bigint, pos int, id bigint, {RESPONSE_SCHEMA}",
    "movies": _MOVIE_SCHEMA,
    "movie_cast": f"id bigint, movie_id bigint, {_CAST_MEMBER_SCHEMA}",
    "movie_crew": f"id bigint, movie_id bigint, {_CREW_MEMBER_SCHEMA}",
    "incoming_movies": f"arrival_id bigint, seen_at timestamp_ntz, {_MOVIE_SCHEMA}",
    "incoming_credits": (
        "arrival_id bigint, seen_at timestamp_ntz, movie_id bigint,"
        f" cast_members array<struct<{_CAST_MEMBER_SCHEMA}>>, crew_members array<struct<{_CREW_MEMBER_SCHEMA}>>"
    ),
}

CATALOG_TABLES = ("movies", "movie_cast", "movie_crew")
MOVIE_ATTRIBUTES = ("title", "release_date", "popularity", "vote_average", "vote_count")
MOVIE_COLUMNS = ("id", *MOVIE_ATTRIBUTES)
CREDIT_VALUE_COLUMNS = (
    "name",
    "cast_id",
    "character_name",
    "cast_order",
    "department",
    "job",
)

PAGE_KEY = ["run_id", "page"]
OCCURRENCE_KEY = ["run_id", "page", "pos"]


@dataclass(frozen=True)
class CreditField:
    """A credit field's column name, JSON key in the feed, and storage type.

    Fields with a ``limit`` are text. All others are integers and use ``default`` for a missing key.
    """

    column: str
    key: str
    limit: int | None = None
    default: int | None = None
    identifying: bool = True

    @property
    def is_text(self) -> bool:
        return self.limit is not None


@dataclass(frozen=True)
class CreditType:
    """A credit type, cast or crew. Both follow the same rules and differ only in their fields."""

    name: str
    table: str
    fields: tuple[CreditField, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def text_fields(self) -> list[CreditField]:
        return [field for field in self.fields if field.is_text]

    @property
    def identity(self) -> list[CreditField]:
        """The key fields used to compare two credit lists for equality."""
        return [field for field in self.fields if field.identifying]


CAST = CreditType(
    name="cast",
    table="movie_cast",
    fields=(
        CreditField("cast_id", "cast_id"),
        CreditField("name", "name", limit=NAME_LIMIT),
        CreditField(
            "character_name", "character", limit=CHARACTER_LIMIT, identifying=False
        ),
        CreditField("cast_order", "order", default=0, identifying=False),
    ),
)
CREW = CreditType(
    name="crew",
    table="movie_crew",
    fields=(
        CreditField("department", "department", limit=DEPARTMENT_LIMIT),
        CreditField("job", "job", limit=JOB_LIMIT),
        CreditField("name", "name", limit=NAME_LIMIT),
    ),
)
CREDIT_TYPES = (CAST, CREW)

TEXT_LIMITS = {
    "title": TITLE_LIMIT,
    "release_date": RELEASE_DATE_LIMIT,
    **{
        field.column: field.limit
        for credit_type in CREDIT_TYPES
        for field in credit_type.text_fields
    },
}
