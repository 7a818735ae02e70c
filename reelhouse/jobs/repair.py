"""Write repaired copies of landed credits and of a catalog, without modifying the inputs."""

from reelhouse.analytics.duplicates import find_duplicate_clusters, merge_credits
from reelhouse.operators.integrity import flag_known_movies
from reelhouse.operators.repair import plan_repairs, apply_repairs
from reelhouse.schemas import OCCURRENCE_KEY, CREDIT_TYPES
from reelhouse.scratch import scratch_scope
from reelhouse.sources.store import TableStore, Snapshot
from reelhouse.sources.tables import Catalog, LandingZone


def repair_credits(landing: LandingZone, store: TableStore) -> Snapshot:
    """Fill in failed and missing credits from successful responses for the same movie.

    Publishes ``credit_responses``, which a load reads through ``LandingZone.repairs``; ``refetch``,
    the requests that could not be repaired; and ``repairs``, the action taken for each occurrence.
    """
    store.check_writable()
    with scratch_scope(store.spark):
        staged = store.stage_all(
            {"repairs": plan_repairs(landing.pages(), landing.credits())}
        )
    plan = store.read(staged["repairs"])
    tables = {
        "credit_responses": apply_repairs(plan, landing.table("credit_responses")),
        "refetch": plan.filter("action = 'unrepaired'").select(*OCCURRENCE_KEY, "id"),
    }
    return store.current().publish(replace=staged | store.stage_all(tables))


def merge_duplicates(catalog: Catalog, store: TableStore) -> Snapshot:
    """Publish a deduplicated catalog that keeps each movie under its lowest id.

    In addition to the three catalog tables, ``movie_ids`` maps every original ``id`` to its
    ``kept_id`` and counts that movie's ``copies``. Credits with no matching movie are written to
    ``movie_cast_orphans`` and ``movie_crew_orphans``.
    """
    store.check_writable()
    with scratch_scope(store.spark):
        clusters = find_duplicate_clusters(catalog).toDF("id", "kept_id", "copies")
        staged = store.stage_all({"movie_ids": clusters})
    id_mapping = store.read(staged["movie_ids"])
    tables = {
        "movies": catalog.movies.join(
            id_mapping.filter("id = kept_id"), "id", "left_semi"
        )
    }
    for credit_type in CREDIT_TYPES:
        credits = catalog.credits(credit_type)
        tables[credit_type.table] = merge_credits(credits, id_mapping)
        orphans = flag_known_movies(credits, catalog.movies).filter("NOT known")
        tables[f"{credit_type.table}_orphans"] = orphans.drop("known")
    return store.current().publish(replace=staged | store.stage_all(tables))
