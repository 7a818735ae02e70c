"""Jobs that publish cleaned tables, quarantine tables, reports and model results."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelhouse.analytics import cleaning, people, popularity, quality
from reelhouse.functions import named
from reelhouse.models import ModelRun
from reelhouse.operators.integrity import check_foreign_key
from reelhouse.schemas import CREDIT_TYPES
from reelhouse.sources.store import TableStore, Snapshot
from reelhouse.sources.tables import Catalog


def publish_reports(catalog: Catalog, store: TableStore) -> Snapshot:
    """Rebuild and replace the validation, cleaning and analysis reports from one catalog state."""
    store.check_writable()
    return store.replace(
        {
            "quality_checks": quality.count_rule_violations(catalog),
            "movies_clean": cleaning.clean_movies(catalog.movies),
            "movie_rankings": popularity.get_top_rated_movies(catalog),
            "actor_stats": people.actor_stats(catalog),
            "crew_role_stats": people.compute_crew_role_stats(catalog.crew),
            "popularity_by_decade": popularity.aggregate_by_decade(catalog.movies),
            "popularity_by_month": popularity.aggregate_by_month(catalog.movies),
            "director_release_patterns": people.compute_release_patterns(catalog),
        }
    )


def build_report_index(version: Snapshot) -> DataFrame:
    """Return one row per published report, with its row count and storage location."""
    entries = (
        version.table(name)
        .agg(*named(row_count="count(*)"))
        .select(
            lit(name).alias("report"),
            "row_count",
            lit(",".join(version.store.paths(files))).alias("location"),
        )
        for name, files in version.tables.items()
    )
    return reduce(DataFrame.union, entries)


def publish_clean_credits(catalog: Catalog, store: TableStore) -> Snapshot:
    """Publish the cleaned credit tables, and the rows dropped from each as ``<table>_removed``."""
    cleaned = store.stage_all(
        {
            credit_type.table: cleaning.clean_credits(catalog, credit_type)
            for credit_type in CREDIT_TYPES
        }
    )
    removed = {
        f"{credit_type.table}_removed": cleaning.removed_credits(
            catalog, credit_type, store.read(cleaned[credit_type.table])
        )
        for credit_type in CREDIT_TYPES
    }
    return store.current().publish(replace={**cleaned, **store.stage_all(removed)})


def quarantine_orphans(catalog: Catalog, store: TableStore) -> Snapshot:
    """Split each credit table, in one pass, into ``<table>`` and ``<table>_orphans``."""
    validated = {
        credit_type.table: check_foreign_key(
            catalog.credits(credit_type), catalog.movies
        )
        for credit_type in CREDIT_TYPES
    }
    tables = {}
    for name, staged in store.stage_all(validated, split_by="accepted").items():
        tables[name] = store.part(staged, "accepted", "true")
        tables[f"{name}_orphans"] = store.part(staged, "accepted", "false")
    return store.current().publish(replace=tables)


def publish_model_run(name: str, run: ModelRun, store: TableStore) -> Snapshot:
    """Publish a model's predictions as ``<name>`` together with ``<name>_report``."""
    return store.replace({name: run.predictions, f"{name}_report": run.report})
