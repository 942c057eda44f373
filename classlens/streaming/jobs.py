"""Streaming jobs over extract files arriving in a folder.

Each job reads its extract as a file stream (Parquet files appearing under a path or glob),
keeps offsets and state in ``checkpoint`` and publishes its result table after every
micro-batch. With ``available_now`` the job processes everything that has arrived and
stops, which is how scheduled runs use it; without it the job keeps running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from classlens import __version__
from classlens.config import FLAG_PARTICIPANTS_CENSORED
from classlens.operators import anomalies, reports
from classlens.operators.cleaning import corrected_tracked_rows, decode_enrolment
from classlens.plans.anomaly_check import FIND_ANOMALIES_SQL
from classlens.plans.enrolment_jobs import ENROLMENT_AUDIT, merge_revisions, read_revisions
from classlens.schemas import ENROLMENT_TABLE
from classlens.sources.sinks import append_rows, read_stored
from classlens.sources.versions import read_current, write_version
from classlens.sources.storage import job_dir
from classlens.sources.tables import Tables
from classlens.plans.inputs import REPORT_YEAR, edition_registry


def file_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the rows of Parquet files arriving under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(
    stream: DataFrame,
    checkpoint: str,
    mode: str,
    publish: Callable[[DataFrame, int], None],
    available_now: bool,
) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _publish_to(table: str) -> Callable[[DataFrame, int], None]:
    # Each batch's complete result becomes a new version of the table; a batch replayed
    # after a restart writes the same rows again.
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.sparkSession, batch, table)

    return publish


REPORT = T.StructType(
    [T.StructField("classes", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in reports.SELECTED_COLUMNS[1:]]
)


def selected_adoptions_stream(
    adoptions: DataFrame,
    registry: DataFrame,
    tracked_books: DataFrame,
    isbn_fixes: DataFrame,
    year: int,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the tracked-book report over streaming adoption rows.

    The static lookups (fixes, tracked ISBNs, the registry of the year) are joined to each
    micro-batch; the per-group counts live in the state store, and the complete report
    becomes a new version of the ``output`` table after every batch. A batch replayed after a restart rewrites the same
    report, so every row counts exactly once.
    """
    rows = corrected_tracked_rows(adoptions, tracked_books, isbn_fixes, year)
    pairs = reports.attach_school(rows, reports.registry_of_year(registry, year))
    keyed = pairs.drop("school_code").withColumnRenamed("reg_school_code", "school_code")
    report = keyed.groupBy(*reports.REPORT_KEYS).agg(
        F.count(F.lit(1)).alias("classes"),
        F.min("institute_code").alias("institute_code"),
        F.min("province").alias("province"),
    )
    return _run(report, checkpoint, "complete", _publish_to(output), available_now)


def enrolment_audit_stream(
    enrolment_counts: DataFrame,
    source_files: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the per-file enrolment load audit over streaming enrolment rows."""
    decoded = decode_enrolment(enrolment_counts)
    years = source_files.select("source_file", "school_year")
    audit = (
        decoded.drop("school_year")
        .join(years, "source_file", "left")
        .groupBy("source_file", "school_year")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("quality_flag").alias("n_censored"),
            F.coalesce(F.sum("students"), F.lit(0)).alias("students"),
            F.coalesce(
                F.sum(
                    F.when(
                        F.col("quality_flag") == FLAG_PARTICIPANTS_CENSORED, F.col("students")
                    )
                ),
                F.lit(0),
            ).alias("students_participant_censored"),
        )
    )
    return _run(audit, checkpoint, "complete", _publish_to(output), available_now)


def enrolment_revisions_stream(
    enrolment_counts: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert streaming enrolment rows into the versioned latest-counts table.

    Each micro-batch is merged by school and year; the merge keeps the latest publication
    whatever the arrival order, and merging a replayed batch again changes nothing.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        merge_revisions(batch.sparkSession, batch, table)

    return _run(enrolment_counts, checkpoint, "append", publish, available_now)


SCHOOL_FLAGS = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("school_code", T.StringType()),
        T.StructField("inconsistent", T.BooleanType()),
    ]
)


def anomaly_streams(
    enrolment_counts: DataFrame,
    registry: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Keep the anomaly check up to date while enrolment years arrive in any order.

    One stream appends the decoded rows to ``<output>/rows``. The other keeps each school's
    usable shares as state, a few a year, and judges a school anew whenever one arrives, so that
    a late year can raise a flag or lift it; verdicts go to ``<output>/flags``, the last one of
    a school counts. ``flagged_rows`` puts both together.
    """
    decoded = decode_enrolment(enrolment_counts)
    rows = decoded.writeStream.format("parquet").option("path", f"{output}/rows").option(
        "checkpointLocation", f"{checkpoint}/rows")
    if available_now:
        rows = rows.trigger(availableNow=True)
    rows = rows.start()
    cohort = anomalies.cohort_codes(registry)

    def judge(batch: DataFrame, batch_id: int) -> None:
        shares = batch.select("school_code", F.explode("shares").alias("s")).select("school_code", "s.*")
        verdicts = anomalies.ratio_changes(shares, cohort).groupBy("school_code").agg(
            F.bool_or("jump").alias("inconsistent"))
        append_rows(verdicts.select(
            F.lit(batch_id).cast("long").alias("batch"), "school_code", "inconsistent"),
            f"{output}/flags")

    share = F.struct(*anomalies.SERIES_ORDER, "ratio")
    series = anomalies.participation_ratios(decoded).groupBy("school_code").agg(
        F.collect_set(share).alias("shares"))
    flags = _run(series, f"{checkpoint}/flags", "update", judge, available_now)
    if available_now:
        rows.awaitTermination()
    return [rows, flags]


def flagged_rows(spark: SparkSession, output: str) -> DataFrame:
    """All enrolment rows that ``anomaly_streams`` has stored, with the present flags."""
    rows = read_stored(spark, f"{output}/rows", ENROLMENT_TABLE)
    flags = read_stored(spark, f"{output}/flags", SCHOOL_FLAGS)
    last = flags.groupBy("school_code").agg(F.max_by("inconsistent", "batch").alias("_flagged"))
    return anomalies.mark_schools(rows, last.where("_flagged"))


def _progress(base: str) -> str:
    # A stream's state fits one release of its plan; another release starts over.
    return f"{base}/checkpoint-{__version__}"


def _arrivals(t: Tables, name: str) -> str:
    # The extract files of a table as they arrive: the table's own files, matched by a glob
    # so that a single-file table and a folder of files are read alike.
    return t.path(name) + "*"


def stream_selected_adoptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming tracked-book report over the arrived 2024/25 adoptions."""
    t = Tables(spark, data_dir)
    base = job_dir(spark, data_dir, "stream_selected_adoptions")
    stream = file_stream(spark, _arrivals(t, "book_adoptions"), t.book_adoptions.schema)
    selected_adoptions_stream(
        stream.where(F.col("edition") == REPORT_YEAR), edition_registry(t), t.tracked_books,
        t.isbn_fixes, REPORT_YEAR, f"{base}/report", _progress(base),
    )
    report = read_current(spark, f"{base}/report", REPORT)
    return reports.order_by_classes(report).select(*reports.SELECTED_COLUMNS)


def stream_enrolment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming enrolment load audit over the arrived enrolment rows."""
    t = Tables(spark, data_dir)
    base = job_dir(spark, data_dir, "stream_enrolment_audit")
    stream = file_stream(spark, _arrivals(t, "enrolment_counts"), t.enrolment_counts.schema)
    enrolment_audit_stream(stream, t.source_files, f"{base}/audit", _progress(base))
    return read_current(spark, f"{base}/audit", ENROLMENT_AUDIT).select(
        *ENROLMENT_AUDIT.fieldNames()
    )


def stream_enrolment_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming restatement merge over the arrived enrolment rows."""
    t = Tables(spark, data_dir)
    base = job_dir(spark, data_dir, "stream_enrolment_revisions")
    table = f"{base}/enrolment_latest"
    stream = file_stream(spark, _arrivals(t, "enrolment_counts"), t.enrolment_counts.schema)
    enrolment_revisions_stream(stream, table, _progress(base))
    return read_revisions(spark, table)


def stream_find_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming anomaly check over the arrived enrolment rows and store its table."""
    t = Tables(spark, data_dir)
    base = job_dir(spark, data_dir, "stream_find_anomalies")
    stream = file_stream(spark, _arrivals(t, "enrolment_counts"), t.enrolment_counts.schema)
    output = f"{base}/{__version__}"
    anomaly_streams(stream, t.school_registry, output, _progress(base))
    write_version(spark, flagged_rows(spark, output), f"{base}/enrolment_checked", ["school_year"])
    return read_current(spark, f"{base}/enrolment_checked", ENROLMENT_TABLE).select(
        *ENROLMENT_TABLE.fieldNames())


# After all rows have arrived, the stream's table equals the batch check.
STREAM_FIND_ANOMALIES_SQL = FIND_ANOMALIES_SQL
