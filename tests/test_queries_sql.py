"""Every named query against the SQL that states its result, run by DuckDB over the same
tables: the sf0.01 set and the small ``odd`` set with nulls, repeated rows and keys."""

from __future__ import annotations

import os

import pytest

from classlens.plans import (
    adoption_reports as ar,
    anomaly_check as ac,
    book_reports as br,
    editions as ed,
    enrolment_jobs as ej,
    enrolment_reports as er,
    publishing as pb,
    registry_checks as rc,
    school_jobs as sc,
)
from classlens.streaming import jobs as sj
from tests.helpers import bag, duckdb_over

CASES = [
    (ar.selected_adoptions, ar.SELECTED_ADOPTIONS_SQL),
    (ar.selected_adoptions_2025, ar.SELECTED_ADOPTIONS_2025_SQL),
    (ar.primary_adoptions, ar.PRIMARY_ADOPTIONS_SQL),
    (ar.classes_per_school, ar.CLASSES_PER_SCHOOL_SQL),
    (ar.adoptions_with_school, ar.ADOPTIONS_WITH_SCHOOL_SQL),
    (ar.adoptions_with_institute, ar.ADOPTIONS_WITH_INSTITUTE_SQL),
    (ar.correct_isbns, ar.CORRECT_ISBNS_SQL),
    (ar.tracked_adoption_rows, ar.TRACKED_ADOPTION_ROWS_SQL),
    (ar.primary_registry, ar.PRIMARY_REGISTRY_SQL),
    (ar.keep_subjects, ar.KEEP_SUBJECTS_SQL),
    (ar.adoptions_by_region, ar.ADOPTIONS_BY_REGION_SQL),
    (ar.tracked_share_by_province, ar.TRACKED_SHARE_BY_PROVINCE_SQL),
    (ar.tracked_adoptions_by_grade, ar.TRACKED_ADOPTIONS_BY_GRADE_SQL),
    (ac.flagged_schools_by_region, ac.FLAGGED_SCHOOLS_BY_REGION_SQL),
    (ar.edition_adoption_changes, ar.EDITION_ADOPTION_CHANGES_SQL),
    (ar.title_isbn_groups, ar.TITLE_ISBN_GROUPS_SQL),
    (ar.distinct_classes_per_school, ar.DISTINCT_CLASSES_PER_SCHOOL_SQL),
    (ar.isbn_title_conflicts, ar.ISBN_TITLE_CONFLICTS_SQL),
    (ar.subject_inventory, ar.SUBJECT_INVENTORY_SQL),
    (ar.orphan_adoptions, ar.ORPHAN_ADOPTIONS_SQL),
    (er.enrolment_summary, er.ENROLMENT_SUMMARY_SQL),
    (er.coverage_report, er.COVERAGE_REPORT_SQL),
    (er.participation_ratios, er.PARTICIPATION_RATIOS_SQL),
    (er.mean_participants, er.MEAN_PARTICIPANTS_SQL),
    (er.non_participants_by_region, er.NON_PARTICIPANTS_BY_REGION_SQL),
    (er.censoring_by_region, er.CENSORING_BY_REGION_SQL),
    (er.ratio_by_region, er.RATIO_BY_REGION_SQL),
    (er.schools_without_alternative_books, er.SCHOOLS_WITHOUT_ALTERNATIVE_BOOKS_SQL),
    (er.alternative_coverage_by_region, er.ALTERNATIVE_COVERAGE_BY_REGION_SQL),
    (er.enrolment_audit, er.ENROLMENT_AUDIT_SQL),
    (er.orphan_enrolment, er.ORPHAN_ENROLMENT_SQL),
    (er.duplicate_enrolment_keys, er.DUPLICATE_ENROLMENT_KEYS_SQL),
    (er.invalid_enrolment_rows, er.INVALID_ENROLMENT_ROWS_SQL),
    (ac.school_cohort, ac.SCHOOL_COHORT_SQL),
    (ac.cohort_enrolment, ac.COHORT_ENROLMENT_SQL),
    (ac.ratio_changes, ac.RATIO_CHANGES_SQL),
    (ac.ratio_jumps, ac.RATIO_JUMPS_SQL),
    (ac.flagged_schools, ac.FLAGGED_SCHOOLS_SQL),
    (ac.anomaly_summary, ac.ANOMALY_SUMMARY_SQL),
    (ac.school_series, ac.SCHOOL_SERIES_SQL),
    (ac.flagged_history, ac.FLAGGED_HISTORY_SQL),
    (ac.mean_ratio, ac.MEAN_RATIO_SQL),
    (ac.cycle_length, ac.CYCLE_LENGTH_SQL),
    (ac.flagged_enrolment, ac.FIND_ANOMALIES_SQL),
    (ac.flag_reason_counts, ac.FLAG_REASON_COUNTS_SQL),
    (rc.load_registry, rc.LOAD_REGISTRY_SQL),
    (rc.rows_per_source_file, rc.ROWS_PER_SOURCE_FILE_SQL),
    (rc.dangling_institute_codes, rc.DANGLING_INSTITUTE_CODES_SQL),
    (rc.duplicate_registry_keys, rc.DUPLICATE_REGISTRY_KEYS_SQL),
    (rc.school_type_changes, rc.SCHOOL_TYPE_CHANGES_SQL),
    (rc.registry_year_churn, rc.REGISTRY_YEAR_CHURN_SQL),
    (rc.institute_children, rc.INSTITUTE_CHILDREN_SQL),
    (ed.build_edition_2024, ed.BUILD_EDITION_2024_SQL),
    (ed.build_edition_2025, ed.BUILD_EDITION_2025_SQL),
    (ed.refresh_edition_files, ed.BUILD_EDITION_2024_SQL),
    (ed.compact_adoptions, ed.COMPACT_ADOPTIONS_SQL),
    (ed.build_alternative_edition, ed.BUILD_ALTERNATIVE_EDITION_SQL),
    (pb.publish_report_views, pb.PUBLISH_REPORT_VIEWS_SQL),
    (sc.match_unregistered_schools, sc.MATCH_UNREGISTERED_SCHOOLS_SQL),
    (sc.repair_school_codes, sc.REPAIR_SCHOOL_CODES_SQL),
    (sc.match_school_successors, sc.MATCH_SCHOOL_SUCCESSORS_SQL),
    (sc.build_school_history, sc.BUILD_SCHOOL_HISTORY_SQL),
    (sc.build_school_dataset, sc.BUILD_SCHOOL_DATASET_SQL),
    (br.untracked_alternative_books, br.UNTRACKED_ALTERNATIVE_BOOKS_SQL),
    (br.propose_isbn_fixes, br.PROPOSE_ISBN_FIXES_SQL),
    (br.class_book_costs, br.CLASS_BOOK_COSTS_SQL),
    (br.alternative_demand_by_grade, br.ALTERNATIVE_DEMAND_BY_GRADE_SQL),
    (ac.lasting_ratio_shifts, ac.LASTING_RATIO_SHIFTS_SQL),
    (sj.stream_find_anomalies, sj.STREAM_FIND_ANOMALIES_SQL),
    (ej.ingest_enrolment, er.INGESTED_ENROLMENT_SQL),
    (ej.find_anomalies, ac.FIND_ANOMALIES_SQL),
    (ej.validate_enrolment, er.INVALID_ENROLMENT_ROWS_SQL),
    (ej.apply_enrolment_revisions, ej.APPLY_ENROLMENT_REVISIONS_SQL),
    (sj.stream_selected_adoptions, ar.SELECTED_ADOPTIONS_SQL),
    (sj.stream_enrolment_audit, er.ENROLMENT_AUDIT_SQL),
    (sj.stream_enrolment_revisions, ej.APPLY_ENROLMENT_REVISIONS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_sql(spark, data_dir, query, sql):
    result = query(spark, data_dir)
    con = duckdb_over(data_dir)
    cursor = con.execute(sql)
    expected = bag(cursor.fetchall())
    assert result.columns == [d[0] for d in cursor.description]
    assert bag(result.collect()) == expected
