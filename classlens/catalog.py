"""The named queries and jobs, by name, for the command line and for programs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from classlens.plans import (
    adoption_reports as ar,
    anomaly_check as ac,
    book_reports as br,
    editions as ed,
    enrolment_jobs as ej,
    enrolment_reports as er,
    estimates as es,
    publishing as pb,
    registry_checks as rc,
    school_jobs as sc,
)
from classlens.streaming import jobs as sj

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    f.__name__: f
    for f in (
        ar.selected_adoptions, ar.selected_adoptions_2025, ar.primary_adoptions,
        ar.classes_per_school, ar.adoptions_with_school, ar.adoptions_with_institute,
        ar.correct_isbns, ar.tracked_adoption_rows, ar.primary_registry, ar.keep_subjects,
        ar.adoptions_by_region, ar.tracked_adoptions_by_grade, ar.tracked_share_by_province, ar.edition_adoption_changes,
        ar.title_isbn_groups, ar.distinct_classes_per_school, ar.isbn_title_conflicts,
        ar.subject_inventory, ar.orphan_adoptions, ar.adoption_price_summary,
        er.enrolment_summary, er.coverage_report, er.participation_ratios,
        er.mean_participants, er.non_participants_by_region, er.censoring_by_region,
        er.ratio_by_region, er.schools_without_alternative_books,
        er.alternative_coverage_by_region, er.enrolment_audit, er.orphan_enrolment,
        er.duplicate_enrolment_keys, er.enrolment_revision_deltas, er.invalid_enrolment_rows,
        ac.school_cohort, ac.cohort_enrolment, ac.ratio_changes, ac.ratio_jumps,
        ac.flagged_schools, ac.anomaly_summary, ac.school_series, ac.flagged_history,
        ac.mean_ratio, ac.cycle_length, ac.flagged_schools_by_region, ac.flagged_enrolment, ac.flag_reason_counts,
        rc.load_registry, rc.rows_per_source_file, rc.dangling_institute_codes,
        rc.duplicate_registry_keys, rc.school_type_changes, rc.registry_year_churn,
        rc.institute_children,
        ed.build_edition_2024, ed.build_edition_2025, ed.refresh_edition_files,
        ed.compact_adoptions, ed.build_edition_from_csv, ed.build_alternative_edition,
        pb.publish_report_views,
        sc.match_unregistered_schools, sc.repair_school_codes, sc.match_school_successors,
        sc.build_school_history, sc.build_school_dataset,
        br.untracked_alternative_books, br.propose_isbn_fixes, br.class_book_costs,
        br.alternative_demand_by_grade, ac.lasting_ratio_shifts, sj.stream_find_anomalies,
        ej.ingest_enrolment, ej.find_anomalies, ej.validate_enrolment,
        ej.apply_enrolment_revisions,
        sj.stream_selected_adoptions, sj.stream_enrolment_audit, sj.stream_enrolment_revisions,
        es.approx_schools_per_isbn, es.approx_ratio_quantiles,
        es.approx_distinct_titles_by_region,
    )
}
