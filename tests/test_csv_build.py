"""An edition built from CSV extracts equals the one built from the extract tables.

The smallest table set is written out as one CSV file per extract, in the published
layouts: header names of the open-data files, private-school registry files without the
institute column, optional layout columns only where the file has them. CSV cannot tell an
empty field from a missing value, so text NULLs of the tables compare as empty text.
"""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classlens.config import (
    ADOPTION_COLUMNS,
    ADOPTION_FIELDS,
    EDITION_2024,
    OPTIONAL_REGISTRY_COLUMNS,
    PRIVATE_SECTOR,
    REGISTRY_HEADER_NAMES,
)
from classlens.plans import editions
from classlens.sources.csv import read_adoptions_csv, read_enrolment_csv, read_registry_csv
from classlens.sources.tables import Tables
from classlens.sources.versions import current
from tests.helpers import bag

HEADER_OF = {ours: theirs for theirs, ours in REGISTRY_HEADER_NAMES.items()}


def write_csv(df, folder: str, name: str) -> str:
    """Write ``df`` as a single CSV file called ``name`` inside ``folder``."""
    staging = os.path.join(folder, "_staging_" + name)
    (
        df.coalesce(1).write.mode("overwrite")
        .option("header", True).option("escape", '"').option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(staging)
    )
    part = next(f for f in os.listdir(staging) if f.startswith("part-"))
    target = os.path.join(folder, name)
    os.replace(os.path.join(staging, part), target)
    return target


def blank_nulls(df):
    return df.select(
        [
            F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def test_edition_from_csv_matches_edition_from_tables(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    files = t.source_files.where("edition = 202425").collect()
    reg_paths, ado_paths = [], []
    for f in files:
        if f.dataset == "registry":
            rows = t.school_registry.where(F.col("source_file") == f.source_file)
            drop = ["source_file", "published_at"]
            if f.sector == PRIVATE_SECTOR:
                drop += ["institute_code", *OPTIONAL_REGISTRY_COLUMNS]
            else:
                drop += [c for c in OPTIONAL_REGISTRY_COLUMNS if rows.where(F.col(c).isNotNull()).limit(1).count() == 0]
            out = rows.drop(*drop)
            out = out.select([F.col(c).cast("string").alias(HEADER_OF[c]) for c in out.columns])
            reg_paths.append(write_csv(out, landing, f.source_file))
        elif f.dataset == "adoptions":
            rows = t.book_adoptions.where(F.col("source_file") == f.source_file)
            out = rows.select([F.col(c).cast("string") for c in ADOPTION_FIELDS])
            ado_paths.append(write_csv(out, landing, f.source_file))
    raw_registry = read_registry_csv(spark, reg_paths, t.source_files)
    raw_adoptions = read_adoptions_csv(spark, ado_paths, 202425, t.source_files)

    from_csv, from_tables = str(tmp_path / "csv"), str(tmp_path / "tables")
    counts_csv = editions.build_edition(
        spark, raw_registry, raw_adoptions, t.source_files, t.isbn_fixes, from_csv, EDITION_2024
    )
    counts_tables = editions.build_edition(
        spark, t.school_registry, t.book_adoptions, t.source_files, t.isbn_fixes, from_tables,
        EDITION_2024,
    )
    assert bag(counts_csv.collect()) == bag(counts_tables.collect())
    for stored in (editions.stored_registry, editions.stored_adoptions):
        a = blank_nulls(stored(spark, from_csv, 202425))
        b = blank_nulls(stored(spark, from_tables, 202425))
        assert bag(a.collect()) == bag(b.collect())
    assert editions.stored_adoptions(spark, from_csv, 202425).select(*ADOPTION_COLUMNS).count() > 0


def test_enrolment_csv_stamps_the_files_year(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    paths = []
    for f in t.source_files.where("dataset = 'enrolment'").collect():
        rows = t.enrolment_counts.where(F.col("source_file") == f.source_file).select(
            F.col("school_code").alias("CODICESCUOLA"),
            F.col("students").alias("NUMEROSTUDENTI"),
            F.col("participants").alias("STUDENTIIRC"),
        )
        paths.append(write_csv(rows, landing, f.source_file))
    got = read_enrolment_csv(spark, paths, t.source_files)
    assert bag(got.collect()) == bag(blank_nulls(t.enrolment_counts).collect())


REGISTRY_FIELDS = [
    "school_year", "geo_area", "region", "province", "institute_code", "school_code",
    "school_name", "address", "postcode", "municipality_code", "municipality", "school_type",
    "email", "certified_email", "website",
]


def land_small_edition(folder) -> None:
    """Three registry layouts, an extract in two parts and awkward text, made up for the test."""
    private = [c for c in REGISTRY_FIELDS if c != "institute_code"]
    files = {
        "source_files.csv": [
            "source_file,dataset,sector,edition,school_year,published_at",
            "state.csv,registry,PUBBLICA,202425,202425,2024-09-01 00:00:00",
            "north.csv,registry,PUBBLICA,202425,202425,2024-09-01 00:00:00",
            "private.csv,registry,PARITARIA,202425,202425,2024-09-01 00:00:00",
            "books.csv,adoptions,,202425,202425,2024-09-01 00:00:00",
            "other.csv,adoptions,,202526,202526,2025-09-01 00:00:00",
        ],
        "isbn_fixes.csv": ["edition,wrong_isbn,right_isbn", "202425,111,222", "202526,333,444"],
        "state.csv": [",".join([*REGISTRY_FIELDS, "omni_flag"]),
                      '202425,NORD,R,P,I1,S1,"SCUOLA ""A"", SUD",,00100,M1,ROMA,SCUOLA PRIMARIA,,,,NO'],
        "north.csv": [",".join(["site_flag", *REGISTRY_FIELDS]),
                      "SI,202425,NORD,R,P,I2,S2,B,,00100,M1,ROMA,SCUOLA PRIMARIA,,,"],
        "private.csv": [",".join(private), "202425,NORD,R,P,S3,C,,00100,M1,ROMA,SCUOLA PRIMARIA,,,"],
        "books.csv/part-0.csv": [",".join(ADOPTION_FIELDS),
                                 'S1,1,A,EE,T,"X ",111,,"two\nlines",,U,P,"12,40",Si,Si,No'],
        "books.csv/part-1.csv": [",".join(ADOPTION_FIELDS), "S2,,B,EE,T,,333,,t,,U,P,,Si,Si,No"],
    }
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_one_call_builds_an_edition_from_a_folder(spark, tmp_path):
    land_small_edition(tmp_path / "csv")
    wh = str(tmp_path / "wh")
    rows = editions.build_from_csv(spark, str(tmp_path / "csv"), wh, 202425)
    assert sorted(map(tuple, rows.collect())) == [
        ("S1", 1, "A", "EE", "T", "X ", "222", "", "two\nlines", "", "U", "P", "12,40", "Si", "Si",
         "No", 202425, "books.csv"),
        ("S2", None, "B", "EE", "T", "", "333", "", "t", "", "U", "P", "", "Si", "Si", "No", 202425,
         "books.csv"),
    ]
    registry = editions.stored_registry(spark, wh, 202425)
    assert {(r.school_code, r.institute_code, r.school_name, r.sector, r.website) for r in registry.collect()} == {
        ("S1", "I1", 'SCUOLA "A", SUD', "PUBBLICA", ""), ("S2", "I2", "B", "PUBBLICA", ""),
        ("S3", "§", "C", "PARITARIA", "")}


def test_extracts_are_stored_without_a_shuffle(spark, tmp_path, monkeypatch):
    land_small_edition(tmp_path / "csv")
    wh, plans = str(tmp_path / "wh"), {}
    write = DataFrameWriter.parquet

    def noting_the_plan(self, path, *args, **kwargs):
        plans[path] = self._df._jdf.queryExecution().executedPlan().toString()
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noting_the_plan)
    rows = editions.build_from_csv(spark, str(tmp_path / "csv"), wh, 202425)
    assert rows.count() == 2
    for table in (editions.registry_table(wh, 202425), editions.adoptions_table(wh, 202425)):
        plan = plans[current(spark, table)[1]]
        assert "FileScan csv" in plan and "REBALANCE" not in plan and "SortMergeJoin" not in plan


def test_a_task_reads_rows_of_one_extract(spark, tmp_path):
    names = ["a.csv", "b.csv", "c.csv"]
    for name in names:
        # Made up for the test.
        lines = [",".join(ADOPTION_FIELDS), "S1,1,A,EE,T,X,1,,t,,U,P,,Si,Si,No"]
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        rows = read_adoptions_csv(spark, [str(tmp_path / name) for name in names], 202425)
        read = rows.select(F.spark_partition_id().alias("task"), "source_file").collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sorted(r.source_file for r in read) == names
    assert len({r.task for r in read}) == len(names)


@pytest.mark.parametrize("name,line", [
    ("north.csv", "SI,202425,NORD,R,P,I2,S9,B,,00100,M1,ROMA,SCUOLA PRIMARIA,,"),
    ("north.csv", "SI,202425,NORD,R,P,I2,S9,B,,00100,M1,ROMA,SCUOLA PRIMARIA,,,,more"),
    ("books.csv/part-1.csv", "S2,1,B,EE,T,,333,,t,,U,P,,Si,Si"),
    ("books.csv/part-1.csv", "S2,1,B,EE,T,,333,,t,,U,P,,Si,Si,No,more"),
])
def test_a_wrong_number_of_fields_leaves_the_old_edition(spark, tmp_path, name, line):
    folder, wh = tmp_path / "csv", str(tmp_path / "wh")
    land_small_edition(folder)
    before = bag(editions.build_from_csv(spark, str(folder), wh, 202425).collect())
    with (folder / name).open("a", encoding="utf-8") as out:
        out.write(line + "\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_CSV_RECORD"):
        editions.build_from_csv(spark, str(folder), wh, 202425)
    stored = editions.stored_adoptions(spark, wh, 202425).drop("published_at")
    assert bag(stored.collect()) == before
    for table in (editions.registry_table(wh, 202425), editions.adoptions_table(wh, 202425)):
        assert current(spark, table)[0] == 0


def test_a_listed_file_must_be_there(spark, tmp_path):
    land_small_edition(tmp_path)
    (tmp_path / "north.csv").rename(tmp_path / "south.csv")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        editions.build_from_csv(spark, str(tmp_path), str(tmp_path / "wh"), 202425)
