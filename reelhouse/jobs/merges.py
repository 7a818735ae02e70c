"""Incremental appends and upserts into a published catalog.

Each job publishes one version, so a failure at any point leaves the previous tables readable.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from reelhouse.functions import named
from reelhouse.jobs.refresh import create_catalog, utc_now
from reelhouse.operators import incoming_credits, incoming_movies
from reelhouse.operators.incoming_movies import LINEAGE_SCHEMA
from reelhouse.schemas import CREDIT_TYPES
from reelhouse.scratch import materialize, scratch_scope
from reelhouse.sources.store import TableStore, Snapshot

_APPLIED = "applied_lists"
_LIST_KEY = ["arrival_id", "side"]


def append_rows(store: TableStore, tables: Mapping[str, DataFrame]) -> Snapshot:
    """Append rows to catalog tables unchanged. Empty input writes nothing."""
    version = create_catalog(store)
    non_empty = {name: df for name, df in tables.items() if not df.isEmpty()}
    return version.publish(append=store.stage_all(non_empty)) if non_empty else version


def insert_absent_movies(store: TableStore, incoming: DataFrame) -> Snapshot:
    """Insert movies with new ids. The first write of an id wins; existing rows are never updated.

    Rejected records are written to ``refused_movies``, and the counts to ``insert_log``.
    """
    version = create_catalog(store)
    if incoming.isEmpty():
        return version
    staged = store.stage_all(
        {
            "movies": incoming_movies.get_new_movies(version.table("movies"), incoming),
            **_get_rejected_movies(version, incoming),
        }
    )
    inserted = f"{staged['movies'].rows}L"
    counts = incoming_movies.get_accepted_records(incoming).agg(
        *named(
            at=utc_now(),
            inserted=inserted,
            skipped=f"count(DISTINCT arrival_id) - {inserted}",
        )
    )
    return version.publish(
        append={**staged, "insert_log": store.stage("insert_log", counts)}
    )


def upsert_movies(store: TableStore, incoming: DataFrame) -> Snapshot:
    """Upsert each movie from its latest record, regardless of arrival order.

    The rewritten table records what this merge did to each row in the metadata column ``action``.
    """
    version = create_catalog(store)
    merged = incoming_movies.upserted_movies(
        version.table("movies", LINEAGE_SCHEMA), incoming
    )
    staged = store.stage_all(
        {"movies": merged, **_get_rejected_movies(version, incoming)}
    )
    return version.publish(replace={"movies": staged.pop("movies")}, append=staged)


def append_credits(store: TableStore, deliveries: DataFrame) -> Snapshot:
    """Append each delivered credit list atomically, continuing the existing row numbering.

    Rejected lists are written to ``refused_lists``, and saved row counts per movie to
    ``credits_saved``. Lists already recorded in ``applied_lists`` by an earlier merge are skipped.
    """
    version = create_catalog(store)
    if deliveries.isEmpty():
        return version
    with scratch_scope(store.spark):
        movies = version.table("movies")
        validated = incoming_credits.validate_lists(
            deliveries, movies, allow_null_movie=True
        )
        if _APPLIED in version.tables:
            validated = materialize(
                validated.join(version.table(_APPLIED), _LIST_KEY, "left_anti")
            )
        tables = {
            _APPLIED: validated.filter("reason IS NULL").select(*_LIST_KEY),
            "credits_saved": incoming_credits.count_saved_rows_per_movie(validated),
            **_get_rejected_lists(version, validated, deliveries),
        }
        for credit_type in CREDIT_TYPES:
            lists = incoming_credits.get_accepted_lists(validated, credit_type)
            existing = version.table(credit_type.table)
            tables[credit_type.table] = incoming_credits.build_credit_rows(
                lists, deliveries, existing, credit_type
            )
        return version.publish(append=store.stage_all(tables))


def replace_credits(store: TableStore, deliveries: DataFrame) -> Snapshot:
    """Replace each movie's cast or crew with its latest valid list.

    Empty and rejected lists replace nothing, so a failed fetch cannot delete existing credits.
    """
    version = create_catalog(store)
    with scratch_scope(store.spark):
        movies = version.table("movies")
        validated = incoming_credits.validate_lists(
            deliveries, movies, allow_null_movie=False
        )
        tables, applied_keys = {}, []
        for credit_type in CREDIT_TYPES:
            existing = version.table(
                credit_type.table, f"{LINEAGE_SCHEMA}, replacement boolean"
            )
            lists = incoming_credits.get_replacement_lists(
                validated, existing, credit_type
            )
            new_rows = incoming_credits.build_credit_rows(
                lists, deliveries, existing, credit_type
            )
            unchanged_rows = existing.join(lists, "movie_id", "left_anti")
            replacement_rows = new_rows.selectExpr("*", "true AS replacement")
            tables[credit_type.table] = replacement_rows.unionByName(unchanged_rows)
            applied_keys.append(lists.select(*_LIST_KEY))
        audit_tables = _get_rejected_lists(version, validated, deliveries)
        audit_tables |= _exclude_existing_rows(
            version, _APPLIED, reduce(DataFrame.union, applied_keys), _LIST_KEY
        )
        staged = store.stage_all(tables | audit_tables)
    return version.publish(
        append={name: staged.pop(name) for name in audit_tables}, replace=staged
    )


def _get_rejected_movies(
    version: Snapshot, incoming: DataFrame
) -> dict[str, DataFrame]:
    rejected = incoming_movies.get_rejected_records(incoming)
    return _exclude_existing_rows(version, "refused_movies", rejected, ["arrival_id"])


def _get_rejected_lists(
    version: Snapshot, validated: DataFrame, deliveries: DataFrame
) -> dict[str, DataFrame]:
    rejected = incoming_credits.refused_lists(validated, deliveries)
    return _exclude_existing_rows(version, "refused_lists", rejected, _LIST_KEY)


def _exclude_existing_rows(
    version: Snapshot, table_name: str, df: DataFrame, join_keys: Sequence[str]
) -> dict[str, DataFrame]:
    if table_name in version.tables:
        df = df.join(version.table(table_name), list(join_keys), "left_anti")
    return {table_name: df}
