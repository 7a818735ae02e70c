"""Impute crew departments from the job title and the person's other credits.

A department's score is the job's training credit count in that department, boosted by each credit
the person has in it. Only the job's most frequent department or one of the person's own can score
highest, so only those are scored. Confidence is the top score divided by the sum of all scores.
"""

from pyspark.sql import DataFrame

from reelhouse.functions import named
from reelhouse.functions.text import is_blank, is_not_blank
from reelhouse.models import ModelRun
from reelhouse.operators.skew import SkewAwareGrouping
from reelhouse.scratch import materialize

TEST_SPLIT_MODULUS = 5

# Added to a department's score multiplier for each training credit the person has in it.
PERSON_WEIGHT = 20.0
# Smoothing count for job and department pairs that do not occur in the training set.
UNSEEN_PSEUDOCOUNT = 0.1


def impute_departments(crew: DataFrame) -> ModelRun:
    """Predict each credit's department and report test accuracy against a job-only baseline."""
    credits = _with_split(crew)
    training = credits.filter("split = 'train'").withColumnRenamed(
        "actual", "department"
    )
    job_counts = materialize(
        training.groupBy("job", "department").agg(*named(in_job="count(*)"))
    )

    grouping = SkewAwareGrouping.of(credits, "job", "person")
    job_person_pairs = credits.select("job", "person").distinct()
    person_scores = grouping.reusable(
        _score_person_departments(job_person_pairs, training, job_counts)
    )
    scored = grouping.join(credits, person_scores, "left").join(
        _get_modal_departments(credits, job_counts), "job"
    )

    use_person_department = "own.score > in_usual"
    prediction_cols = named(
        predicted=f"IF({use_person_department}, own.department, usual)",
        confidence=f"IF({use_person_department}, own.score, in_usual) / (job_total + nvl(own_extra, 0))",
    )
    predictions = materialize(
        scored.select("id", "split", "actual", "usual", *prediction_cols)
    )
    metrics = named(
        test_credits="count(*)",
        accuracy="avg(double(predicted = actual))",
        baseline_accuracy="avg(double(usual = actual))",
    )
    return ModelRun(
        predictions.drop("usual"), predictions.filter("split = 'test'").agg(*metrics)
    )


def _with_split(crew: DataFrame) -> DataFrame:
    """Assign each credit a ``split``. The job is wrapped in a struct to make joins null-safe."""
    split_expr = f"""CASE
        WHEN {is_blank("department")} THEN 'missing'
        WHEN pmod(id, {TEST_SPLIT_MODULUS}) = 0 THEN 'test'
        ELSE 'train'
    END"""
    return crew.select(
        "id",
        *named(
            split=split_expr,
            actual=f"IF({is_not_blank('department')}, department, NULL)",
            job="struct(job AS title)",
            person=f"IF({is_not_blank('name')}, name, '')",
        ),
    )


def _get_modal_departments(credits: DataFrame, job_counts: DataFrame) -> DataFrame:
    """Return each job's modal department (``usual``), its count (``in_usual``) and ``job_total``.

    A null or unseen job falls back to the overall department distribution, scaled to one credit.
    """

    def build_stats_expr(divisor: str) -> str:
        return f"""struct(
            min_by(department, struct(-in_job, department)) AS usual,
            max(in_job) / {divisor} AS in_usual,
            sum(in_job) / {divisor} AS job_total
        )"""

    department_counts = job_counts.groupBy("department").agg(
        *named(in_job="sum(in_job)")
    )
    overall_stats = (
        department_counts.selectExpr(build_stats_expr("sum(in_job)"))
        .scalar()
        .alias("overall")
    )
    job_stats = (
        job_counts.filter("job.title IS NOT NULL")
        .groupBy("job")
        .agg(*named(seen=build_stats_expr("1")))
    )
    jobs = (
        credits.select("job")
        .distinct()
        .join(job_stats, "job", "left")
        .select("*", overall_stats)
    )
    return materialize(jobs.selectExpr("job", "inline(array(coalesce(seen, overall)))"))


def _score_person_departments(
    job_person_pairs: DataFrame, training: DataFrame, job_counts: DataFrame
) -> DataFrame:
    """Score the person's departments for each job and person pair.

    ``own`` is the top-scoring department, and ``own_extra`` is the total score that the person's
    departments add on top of the job's counts.
    """
    person_counts = (
        training.filter("person <> ''")
        .groupBy("person", "department")
        .agg(*named(times="count(*)"))
    )
    score_expr = f"nvl(in_job, {UNSEEN_PSEUDOCOUNT}D) * (1 + {PERSON_WEIGHT}D * times)"
    return (
        job_person_pairs.join(person_counts, "person")
        .join(job_counts.filter("job.title IS NOT NULL"), ["job", "department"], "left")
        .select("*", *named(score=score_expr))
        .groupBy("job", "person")
        .agg(
            *named(
                own="max(struct(score, department))",
                own_extra="sum(score - nvl(in_job, 0))",
            )
        )
    )
