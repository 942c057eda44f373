"""Shared pieces of the DuckDB SQL that states what the queries return, used in tests.

Each query module keeps the SQL that states its result as a top-level constant built from
these common table expressions; the SQL runs over views named after the extract tables.
"""

# Adoption rows with known ISBN errors corrected.
CORRECTED = """
fixes AS (SELECT DISTINCT edition AS f_edition, wrong_isbn, right_isbn FROM isbn_fixes),
ca AS (
  SELECT a.* REPLACE (coalesce(f.right_isbn, a.isbn) AS isbn)
  FROM book_adoptions a LEFT JOIN fixes f ON a.edition = f.f_edition AND a.isbn = f.wrong_isbn
)"""

# The aligned registry of one edition; {edition} and {sector_filter} are filled in.
_REGISTRY = """
reg{edition} AS (
  SELECT r.school_year, r.geo_area, r.region, r.province,
         CASE WHEN s.sector = 'PARITARIA' THEN '§' ELSE r.institute_code END AS institute_code,
         r.school_code, r.school_name, r.address, r.postcode, r.municipality_code,
         r.municipality, r.school_type, r.email, r.certified_email, r.website, s.sector
  FROM school_registry r
  JOIN source_files s ON r.source_file = s.source_file
  WHERE s.edition = {edition} AND s.dataset = 'registry'{sector_filter}
)"""
REGISTRY_2024 = _REGISTRY.format(edition=202425, sector_filter="")
REGISTRY_2025 = _REGISTRY.format(edition=202526, sector_filter=" AND s.sector = 'PUBBLICA'")

_DIGITS = "regexp_full_match({c}, '[0-9]+')"


def _parse(c: str) -> str:
    return f"CASE WHEN {_DIGITS.format(c=c)} THEN TRY_CAST({c} AS BIGINT) END"


# Decoded enrolment rows.
DECODED = f"""
enr AS (
  SELECT school_year, school_code,
         CASE WHEN students = '<=3' THEN CAST(3 AS BIGINT) ELSE {_parse('students')} END AS students,
         CASE WHEN students = '<=3' THEN {_parse('participants')}
              WHEN participants = '<=3' THEN CAST(3 AS BIGINT)
              ELSE {_parse('participants')} END AS participants,
         CASE WHEN students = '<=3' THEN 'NUMEROSTUDENTI<=3'
              WHEN participants = '<=3' THEN 'STUDENTIIRC<=3' END AS quality_flag,
         source_file
  FROM enrolment_counts
)"""

# Usable participation shares.
RATIOS = """
ratios AS (
  SELECT school_year, school_code, students, participants,
         CAST(participants AS DOUBLE) / students AS ratio
  FROM enr WHERE quality_flag IS NULL AND students > 0 AND participants IS NOT NULL
)"""

# Cohort school codes.
COHORT = """
cohort AS (SELECT DISTINCT school_code FROM school_registry WHERE school_year IN (202122, 202223))"""

# Consecutive usable pairs of cohort schools.
CHANGES = """
series AS (
  SELECT r.*, row_number() OVER (PARTITION BY school_code
                                 ORDER BY school_year, students, participants) AS pos
  FROM ratios r WHERE school_code IN (SELECT school_code FROM cohort)
),
paired AS (
  SELECT s.school_code, s.pos, s.school_year, p.school_year AS prev_school_year,
         s.ratio, p.ratio AS prev_ratio
  FROM series s JOIN series p ON s.school_code = p.school_code AND p.pos = s.pos - 1
),
changes AS (
  SELECT *, CASE WHEN ratio > 0 AND prev_ratio > 0
                   THEN greatest(abs(ratio - prev_ratio) / prev_ratio,
                                 abs(prev_ratio - ratio) / ratio)
                 WHEN ratio = 0 AND prev_ratio = 0 THEN 0.0 END AS change
  FROM paired
),
jumps AS (SELECT *, (change IS NULL OR change > 0.75) AS jump FROM changes)"""

# Decoded enrolment joined to the registry of the same school and year.
SUMMARY = """
summary AS (
  SELECT e.school_year, e.school_code, e.students, e.participants,
         e.students - coalesce(e.participants, 0) AS non_participants,
         r.geo_area, r.region, r.province, r.postcode, r.municipality_code, r.municipality,
         r.school_name, r.school_type, r.sector, e.quality_flag
  FROM enr e LEFT JOIN reg202425 r
    ON e.school_code = r.school_code AND e.school_year = r.school_year
)"""


def with_ctes(*ctes: str) -> str:
    """A ``WITH`` clause made of the given common table expressions."""
    return "WITH " + ",".join(ctes) + "\n"
