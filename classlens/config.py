"""Constants of the school data and the presets of the two yearly editions."""

from __future__ import annotations

from dataclasses import dataclass

# Column names of the aligned 16-column school registry, in order.
REGISTRY_COLUMNS = [
    "school_year", "geo_area", "region", "province", "institute_code", "school_code",
    "school_name", "address", "postcode", "municipality_code", "municipality", "school_type",
    "email", "certified_email", "website", "sector",
]

# Layout columns present in some registry extracts only; dropped when aligning.
OPTIONAL_REGISTRY_COLUMNS = [
    "site_flag", "institute_name", "school_feature", "head_office_flag", "omni_flag",
]

# Columns of an adoption row as extracted (16 fields), then the load columns.
ADOPTION_FIELDS = [
    "school_code", "grade", "section", "school_level", "track", "subject", "isbn", "authors",
    "title", "subtitle", "volume", "publisher", "price", "new_adoption", "to_buy",
    "recommended",
]
ADOPTION_COLUMNS = ADOPTION_FIELDS + ["edition", "source_file", "published_at"]

# Columns of the decoded enrolment table.
ENROLMENT_COLUMNS = [
    "school_year", "school_code", "students", "participants", "quality_flag", "source_file",
]

# Header names used by the ministry's open-data CSV files, mapped to our column names.
REGISTRY_HEADER_NAMES = {
    "ANNOSCOLASTICO": "school_year",
    "AREAGEOGRAFICA": "geo_area",
    "REGIONE": "region",
    "PROVINCIA": "province",
    "CODICEISTITUTORIFERIMENTO": "institute_code",
    "CODICESCUOLA": "school_code",
    "DENOMINAZIONESCUOLA": "school_name",
    "INDIRIZZOSCUOLA": "address",
    "CAPSCUOLA": "postcode",
    "CODICECOMUNESCUOLA": "municipality_code",
    "DESCRIZIONECOMUNE": "municipality",
    "DESCRIZIONETIPOLOGIAGRADOISTRUZIONESCUOLA": "school_type",
    "INDIRIZZOEMAILSCUOLA": "email",
    "INDIRIZZOPECSCUOLA": "certified_email",
    "SITOWEBSCUOLA": "website",
    "SEDESCOLASTICA": "site_flag",
    "DENOMINAZIONEISTITUTORIFERIMENTO": "institute_name",
    "DESCRIZIONECARATTERISTICASCUOLA": "school_feature",
    "INDICAZIONESEDEDIRETTIVO": "head_office_flag",
    "INDICAZIONESEDEOMNICOMPRENSIVO": "omni_flag",
}

PUBLIC_SECTOR = "PUBBLICA"
PRIVATE_SECTOR = "PARITARIA"
# Private-school extracts carry no parent institute; this placeholder stands in for it.
PRIVATE_INSTITUTE_PLACEHOLDER = "§"

PRIMARY_SCHOOL_TYPE = "SCUOLA PRIMARIA"

# A head count of 1 to 3 is published as this text; it is decoded as 3.
CENSORED_TOKEN = "<=3"
CENSORED_VALUE = 3

# Quality flags of the enrolment table.
FLAG_STUDENTS_CENSORED = "NUMEROSTUDENTI<=3"
FLAG_PARTICIPANTS_CENSORED = "STUDENTIIRC<=3"
FLAG_TEMPORAL_INCONSISTENCY = "INCOERENZE TEMPORALI"

# Labels of the coverage report ("yes" is S followed by U+00CC).
COVERAGE_YES = "SÌ"
COVERAGE_NO = "NO"
COVERAGE_TOTAL = "TOTALE"

# The anomaly check: schools registered in these years, jumps strictly above the threshold.
COHORT_YEARS = (202122, 202223)
JUMP_THRESHOLD = 0.75

# Dataset names of the source-file listing.
DATASET_REGISTRY = "registry"
DATASET_ADOPTIONS = "adoptions"
DATASET_ENROLMENT = "enrolment"


@dataclass(frozen=True)
class Edition:
    """Settings of one yearly build.

    ``sectors`` are the registry sectors loaded; ``correct_isbns`` applies the known ISBN
    fixes before writing; ``publish_views`` registers the report views after the build;
    ``only_kept_subjects`` stores only the alternative activity's adoptions.
    """

    year: int
    sectors: tuple[str, ...]
    correct_isbns: bool
    publish_views: bool
    only_kept_subjects: bool = False


EDITION_2024 = Edition(202425, (PUBLIC_SECTOR, PRIVATE_SECTOR), True, True)
EDITION_2025 = Edition(202526, (PUBLIC_SECTOR,), False, False)
EDITIONS = {e.year: e for e in (EDITION_2024, EDITION_2025)}
