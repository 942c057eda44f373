"""Fingerprints of edited texts against those of the same texts taken whole."""

from __future__ import annotations

from classlens.llm.fingerprints import sample_edits, sample_terms

# Made-up texts, cut within words, between them and around odd characters.
EDITS = [
    (1, "the quick bro", "wn fox, the fox", "ther left the quick brother"),
    (2, "", "", ""),
    (3, "one two ", " two", "three"),
    (4, "...", "!", "word"),
    (5, "ÀÉ ß ΑΣ", "ΟΣ 42", ""),
    (6, "same same ", "same", "same"),
]


def test_edited_texts_get_the_fingerprints_of_whole_texts(spark):
    edits = spark.createDataFrame(EDITS, "id int, start string, end string, new_end string")
    got = {r.id: (list(r.own), list(r.edited)) for r in sample_edits(edits, ["id"]).collect()}
    whole = {}
    for column in ("end", "new_end"):
        texts = edits.selectExpr("id", f"start || {column} AS text")
        whole[column] = {r.id: list(r.samples) for r in sample_terms(texts, ["id"]).collect()}
    assert got == {i: (whole["end"][i], whole["new_end"][i]) for i in whole["end"]}
    assert len(got) == len(EDITS)
