"""CSV extract reading: quoting, empty fields, layouts, compression and malformed rows."""

from __future__ import annotations

import gzip

import pytest

from classlens.config import REGISTRY_COLUMNS
from classlens.operators.cleaning import align_registry
from classlens.sources.csv import read_adoptions_csv, read_enrolment_csv, read_registry_csv, scan_csv, text_schema

SCHEMA = text_schema(["a", "b", "c"])


def write(path, text, compress=False):
    data = text.encode("utf-8")
    if compress:
        path.write_bytes(gzip.compress(data))
    else:
        path.write_bytes(data)
    return str(path)


def test_quotes_empty_fields_and_newlines(spark, tmp_path):
    # Made-up values exercising quoting, empty fields and accents.
    path = write(
        tmp_path / "x.csv",
        'a,b,c\n"say ""hi"", ok",,""\n"two\nlines",pad ,00100\n§,Città,x\n',
    )
    rows = scan_csv(spark, path, SCHEMA).select("a", "b", "c").collect()
    assert [tuple(r) for r in rows] == [
        ('say "hi", ok', "", ""),
        ("two\nlines", "pad ", "00100"),
        ("§", "Città", "x"),
    ]


def test_gzipped_file_reads_the_same(spark, tmp_path):
    text = 'a,b,c\n1,"x, y",3\n4,5,6\n'
    plain = scan_csv(spark, write(tmp_path / "p.csv", text), SCHEMA).select("a", "b", "c")
    zipped = scan_csv(spark, write(tmp_path / "p.csv.gz", text, compress=True), SCHEMA).select("a", "b", "c")
    assert sorted(plain.collect()) == sorted(zipped.collect())


@pytest.mark.parametrize("body", ["1,2\n", "1,2,3,4\n"])
def test_wrong_field_count_fails_the_load(spark, tmp_path, body):
    path = write(tmp_path / "bad.csv", "a,b,c\n1,2,3\n" + body)
    with pytest.raises(Exception):
        scan_csv(spark, path, SCHEMA).collect()


REGISTRY_HEADER = [
    "ANNOSCOLASTICO", "AREAGEOGRAFICA", "REGIONE", "PROVINCIA", "CODICEISTITUTORIFERIMENTO",
    "CODICESCUOLA", "DENOMINAZIONESCUOLA", "INDIRIZZOSCUOLA", "CAPSCUOLA", "CODICECOMUNESCUOLA",
    "DESCRIZIONECOMUNE", "DESCRIZIONETIPOLOGIAGRADOISTRUZIONESCUOLA", "INDIRIZZOEMAILSCUOLA",
    "INDIRIZZOPECSCUOLA", "SITOWEBSCUOLA",
]


def test_registry_layouts_align_without_shifting(spark, tmp_path):
    # The schools, addresses and e-mail addresses below are made up for the test.
    # Public layout with two optional columns in the middle and at the end.
    public_header = REGISTRY_HEADER[:6] + ["SEDESCOLASTICA"] + REGISTRY_HEADER[6:] + ["INDICAZIONESEDEOMNICOMPRENSIVO"]
    public_row = ["202425", "NORD", "R", "P", "I1", "S1", "SI", "Scuola \"Uno\"", "Via 1", "00100",
                  "M1", "Town", "SCUOLA PRIMARIA", "a@x", "", "", "N"]
    # Private layout: no institute column and no optional columns.
    private_header = [h for h in REGISTRY_HEADER if h != "CODICEISTITUTORIFERIMENTO"]
    private_row = ["202425", "SUD", "R2", "P2", "S2", "Privata", "Via 2", "09100", "M2", "Town2",
                   "scuola primaria", "", "", "Non Disponibile"]

    def line(values):
        return ",".join('"' + v.replace('"', '""') + '"' for v in values)

    pub = write(tmp_path / "anagrafe_statali_202425.csv", line(public_header) + "\n" + line(public_row) + "\n")
    pri = write(tmp_path / "anagrafe_paritarie_202425.csv", line(private_header) + "\n" + line(private_row) + "\n")
    files = spark.createDataFrame(
        [("anagrafe_statali_202425.csv", "registry", "PUBBLICA", 202425, 202425, None),
         ("anagrafe_paritarie_202425.csv", "registry", "PARITARIA", 202425, 202425, None)],
        "source_file string, dataset string, sector string, edition int, school_year int, published_at timestamp",
    )
    raw = read_registry_csv(spark, [pub, pri], files)
    aligned = {r.school_code: r for r in align_registry(raw, files, 202425).collect()}
    assert list(aligned["S1"].asDict()) == REGISTRY_COLUMNS
    s1, s2 = aligned["S1"], aligned["S2"]
    assert (s1.institute_code, s1.school_name, s1.postcode, s1.website, s1.sector) == (
        "I1", 'Scuola "Uno"', "00100", "", "PUBBLICA",
    )
    assert (s2.institute_code, s2.postcode, s2.school_type, s2.website, s2.sector) == (
        "§", "09100", "scuola primaria", "Non Disponibile", "PARITARIA",
    )
    assert s1.school_year == 202425


def test_adoption_and_enrolment_files(spark, tmp_path):
    # Made-up adoption and enrolment rows.
    header = ",".join(f"H{i}" for i in range(16))
    row = ",".join(["S1", "2", "A", "EE", "T", "SUB ", "9790000000001", "Rossi, Bianchi".join('""'),
                    "Titolo", "", "U", "Ed", "12,40".join('""'), "No", "Si", "No"])
    ado = write(tmp_path / "adozioni_x_202425.csv", header + "\n" + row + "\n")
    rows = read_adoptions_csv(spark, [ado], 202425).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.grade, r.subject, r.authors, r.price, r.edition, r.source_file) == (
        2, "SUB ", "Rossi, Bianchi", "12,40", 202425, "adozioni_x_202425.csv",
    )
    enr = write(tmp_path / "studenti_202223.csv", "CODICESCUOLA,NUMEROSTUDENTI,STUDENTIIRC\nS1,<=3,\n")
    files = spark.createDataFrame(
        [("studenti_202223.csv", 202223, None)], "source_file string, school_year int, published_at timestamp"
    )
    e = read_enrolment_csv(spark, [enr], files).first()
    assert (e.school_year, e.students, e.participants) == (202223, "<=3", "")
